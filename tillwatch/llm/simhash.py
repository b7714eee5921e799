"""Near-duplicate detection using 64-bit SimHash fingerprints and deletion-variant signatures.

Fingerprints are split into only ``k // 2 + 1`` segments, so any two within Hamming distance ``k``
differ by at most one bit in at least one segment. Those segments share the variant with that bit
masked, which an equi-join can find. Long segments keep false-positive candidates rare.

No step is quadratic in group size. Identical fingerprints are deduplicated first. Variants are
generated from distinct segment values, so at most two values share a variant. Fingerprints in dense
buckets are connected with star edges instead of being compared pairwise.
"""

from collections.abc import Iterator
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.relational import skew_aware_left_join
from tillwatch.operators.graphs import connected_components
from tillwatch.workspace import Scratch, materialize_to_parquet

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42

# Matching segment values form a dense bucket if their combined fingerprint count exceeds this.
DENSE_BUCKET_THRESHOLD = 128

_BITS = 64
_MAX_SUPPORTED_DISTANCE = 4
_SHINGLE_BATCH_SIZE = 50_000


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of the full text as a signed long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace and only A-Z is lowercased. A text with fewer than ``shingle_words`` words forms
    a single shingle. Nulls and texts without words return 0.
    """

    @F.arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = (scalar.as_py() or b"" for scalar in batch.cast(pa.large_binary()))
            packed = b"".join(_compute_simhash(text, shingle_words) for text in texts)
            yield pa.array(np.frombuffer(packed, ">i8").astype(np.int64))

    return simhash(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for each ``(doc_id, text)`` row.

    ``component_id`` is the smallest ID in the connected component of similar fingerprints. Null and
    empty texts have fingerprint 0 and are matched normally. Duplicate rows are preserved. Rows with
    a null ID still contribute edges, but ``component_id`` is null only if every ID in the component
    is null. Other columns are ignored.
    """
    fingerprints = docs.select(
        "doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    )
    return group_fingerprints(materialize_to_parquet(fingerprints), max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate group, with all columns.

    An ID identifies one document, so rows sharing a retained ID are deduplicated too. Texts are
    joined only to IDs that have rows to drop, which avoids shuffling them when Spark can broadcast
    those IDs.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    # Wrap the ID in a struct to make the join key null-safe.
    join_key = F.struct("doc_id").alias("key")
    is_representative = F.col("doc_id").eqNullSafe(F.col("component_id"))
    duplicate_keys = materialize_to_parquet(
        groups.groupBy(join_key)
        .agg(F.bool_or(is_representative).alias("stays"), F.count("*").alias("rows"))
        .filter(~F.col("stays") | (F.col("rows") > 1))
    )
    keyed_docs = docs.select(join_key, F.struct("*").alias("row"))
    deduplicated = keyed_docs.join(duplicate_keys, "key", "left_anti")
    retained_keys = duplicate_keys.filter("stays")
    if not retained_keys.isEmpty():
        duplicates_by_key = keyed_docs.join(retained_keys, "key", "left_semi").groupBy(
            "key"
        )
        deduplicated = deduplicated.union(
            duplicates_by_key.agg(F.min_by("row", F.xxhash64("row.text")))
        )
    return deduplicated.select("row.*")


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    dense_threshold: int = DENSE_BUCKET_THRESHOLD,
) -> DataFrame:
    """Add ``component_id`` to a materialized ``(doc_id, fingerprint)`` table."""
    min_doc_id = F.min("doc_id").alias("first")
    row_count = F.count("*").alias("uses")
    with Scratch() as scratch:
        distinct = scratch.store(
            fingerprints.groupBy("fingerprint").agg(min_doc_id, row_count)
        )
        edges = find_fingerprint_edges(
            distinct.select("fingerprint"), max_distance, dense_threshold
        )
        labels = connected_components(edges).toDF("fingerprint", "component")
        connected = scratch.store(
            distinct.join(_force_shuffle_join(labels), "fingerprint").drop("uses")
        )
        component_ids = scratch.store(
            connected.groupBy("component").agg(F.min("first").alias("name"), row_count)
        )
        members = skew_aware_left_join(
            connected.drop("first"), component_ids, "component", is_long=True
        )
        assignments = distinct.join(_force_shuffle_join(members), "fingerprint", "left")
        component_id = F.coalesce("name", "first").alias("component_id")
        groups = materialize_to_parquet(
            assignments.select("fingerprint", component_id, "uses")
        )
    grouped = skew_aware_left_join(fingerprints, groups, "fingerprint", is_long=True)
    return grouped.select("doc_id", "fingerprint", "component_id")


def find_fingerprint_edges(
    distinct_fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    dense_threshold: int = DENSE_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return edges ``(a, b)`` between fingerprints within Hamming distance ``max_distance``.

    Every such pair is connected, directly or transitively. ``dense_threshold`` only selects the
    matching strategy and does not affect connectivity.
    """
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"max_distance must be between 0 and {_MAX_SUPPORTED_DISTANCE}"
        )
    num_segments = max_distance // 2 + 1
    spans = [
        range(*bounds)
        for bounds in pairwise(
            _BITS * i // num_segments for i in range(num_segments + 1)
        )
    ]
    segment_values = [F.col("fingerprint").bitwiseAND(_bitmask(span)) for span in spans]
    segments = distinct_fingerprints.select(
        "*", F.posexplode(F.array(segment_values)).alias("segment", "value")
    )
    matches = materialize_to_parquet(
        _match_segment_values(segments.groupBy("segment", "value").count(), spans)
    )

    is_sparse = F.col("fingerprints") <= dense_threshold
    verified_pairs = (
        matches.filter(is_sparse)
        .join(
            _force_shuffle_join(segments.toDF("a", "segment", "low")),
            ["segment", "low"],
        )
        .join(
            _force_shuffle_join(segments.toDF("b", "segment", "high")),
            ["segment", "high"],
        )
        .filter((F.col("low") != F.col("high")) | (F.col("a") < F.col("b")))
        .filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    )
    dense_buckets = matches.filter(~is_sparse).select(
        "segment", F.explode(F.array("low", "high")).alias("value")
    )
    dense_members = segments.join(
        _force_shuffle_join(dense_buckets), ["segment", "value"], "left_semi"
    )
    star_edges = _build_star_edges(
        dense_members.select("fingerprint").distinct(), max_distance
    )
    return verified_pairs.select("a", "b").unionByName(star_edges)


def _force_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side is broadcast.

    Spark estimates a table's size from its compressed source files, even after an explode, and
    would otherwise broadcast millions of rows as if they were a few megabytes.
    """
    return df.hint("merge")


def _match_segment_values(value_counts: DataFrame, spans: list[range]) -> DataFrame:
    """Find value pairs ``(low, high)`` within a segment that are equal or differ by one bit."""
    bits = F.array(
        [F.sequence(F.lit(span.start), F.lit(span.stop - 1)) for span in spans]
    )
    wildcard_mask = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit"))
    variants = value_counts.withColumn(
        "bit", F.explode(bits[F.col("segment")])
    ).withColumn("signature", F.col("value").bitwiseAND(F.bitwise_not(wildcard_mask)))
    is_bit_clear = F.col("signature") == F.col("value")
    clear_variants = variants.filter(is_bit_clear).select(
        "bit", "signature", "count", "segment"
    )
    set_variants = variants.filter(~is_bit_clear).select(
        "bit", "signature", F.col("count").alias("more")
    )
    one_bit_matches = clear_variants.join(
        _force_shuffle_join(set_variants), ["bit", "signature"]
    ).select(
        "segment",
        "signature",
        F.col("signature").bitwiseOR(wildcard_mask),
        F.expr("count + more"),
    )
    exact_matches = value_counts.filter(F.col("count") > 1).select(
        "segment", "value", "value", "count"
    )
    return exact_matches.union(one_bit_matches).toDF(
        "segment", "low", "high", "fingerprints"
    )


def _build_star_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Connect similar fingerprints through their Hamming midpoints, using linear work.

    A fingerprint within ``ceil(max_distance / 2)`` of a midpoint is within ``max_distance`` of any
    fingerprint within ``floor(max_distance / 2)`` of it, so one of the latter can serve as the hub.
    """

    def expand_hamming_ball(radius: int) -> DataFrame:
        flip_masks = [
            _bitmask(bits)
            for n in range(radius + 1)
            for bits in combinations(range(_BITS), n)
        ]
        mask_array = F.from_json(F.lit(str(flip_masks)), "array<long>")
        return fingerprints.withColumn("flip", F.explode(mask_array)).select(
            "fingerprint",
            F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("midpoint"),
        )

    hubs = (
        expand_hamming_ball(max_distance // 2)
        .groupBy("midpoint")
        .agg(F.min("fingerprint").alias("a"))
    )
    spokes = expand_hamming_ball((max_distance + 1) // 2).withColumnRenamed(
        "fingerprint", "b"
    )
    edges = hubs.join(_force_shuffle_join(spokes), "midpoint")
    return edges.filter(F.col("a") != F.col("b")).select("a", "b")


def _bitmask(bits: range | tuple[int, ...]) -> int:
    """Return the signed 64-bit integer with exactly the given bits set."""
    return sum(-(2**bit) if bit == _BITS - 1 else 2**bit for bit in bits)


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted_words = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    num_shingles = 0
    while packed := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(packed, np.uint8)).reshape(-1, _BITS)
        bit_counts = bit_counts + bits.sum(axis=0, dtype=np.uint16)
        num_shingles = num_shingles + len(bits)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()
