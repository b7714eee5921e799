"""Detection of exact and fuzzy matches of benchmark items in training text.

Rare word n-grams from each item serve as seeds. For every seed hit in a document, the surrounding
passage is joined to the items with that seed and scored with a Smith-Waterman alignment.

An n-gram is rare if it has a low probability under a unigram model of the whole corpus. Its own
count is deliberately not used: an item that leaked a million times would appear common. The number
of items containing it is also ignored, because many questions may share one passage. Items are
deduplicated by word sequence before the search, and their ids are joined back after alignment.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.alignment import MATCH, align
from tillwatch.llm.tokens import Tokens, iter_chunks, tokenize_words
from tillwatch.workspace import Scratch, materialize_to_parquet

# Seeds and items are broadcast if the benchmark has at most this many words, and salted otherwise.
MAX_BROADCAST_WORDS = 2_000_000
_NUM_SALTS = 32

# Tasks prefilter hashes with a Bloom filter of this many 64-bit cells; the joins remove false
# positives. A hash's low bits select its cell, and the six bits at each of these shifts select a
# bit within that cell.
_BLOOM_FILTER_SIZE = 2**20
_BLOOM_FILTER_SHIFTS = (32, 38, 44)

# A task emits partial word counts once it has buffered this many words.
_WORD_COUNT_BATCH_SIZE = 2_000_000


@dataclass(frozen=True)
class LeakSettings:
    """Seed selection settings and match thresholds.

    A seed is an n-gram of ``seed_words`` words with a per-position probability of at most
    ``max_seed_chance``, independent of corpus size. An item's ``min_seeds`` rarest n-grams are
    always seeds, as is the rarest in each window of ``seeded_run_words`` consecutive words. The
    window shrinks if fewer words are enough for a match.

    A match must reach the fraction ``min_score`` of an exact match's alignment score, or score at
    least as high as ``min_run_words`` exactly matching words.
    """

    seed_words: int = 3
    max_seed_chance: float = 1e-8
    min_seeds: int = 4
    min_score: float = 0.5
    min_run_words: int = 13
    seeded_run_words: int = 5


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: LeakSettings = LeakSettings(),
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Return the best ``(doc_id, item_id, score, first_word, end_word)`` per document and item.

    The inputs are ``(doc_id, text)`` and ``(item_id, text)``; other columns are ignored. Matching
    ignores case and punctuation. ``score`` is 1 for an exact match, ties go to the earliest match,
    and word offsets are zero-based. Texts are never truncated. Null texts and texts shorter than a
    seed match nothing. Rows with the same id, including null, are reported as one.
    """
    item_key, row_key = (
        F.monotonically_increasing_id().alias(name) for name in ("item", "row")
    )
    with Scratch() as scratch:
        test_set = benchmark.select("item_id", "text").distinct()
        test_set = _tokenize(test_set, settings.seed_words).withColumnRenamed(
            "words", "item_words"
        )
        test_set = scratch.store(test_set.drop("places"))
        items = scratch.store(test_set.drop("item_id").distinct().select("*", item_key))
        broadcast = (
            test_set.agg(F.sum(F.size("item_words"))).first()[0] or 0
        ) <= max_broadcast_words
        seeds = scratch.store(_select_rare_seeds(items, docs, settings, scratch))
        texts = docs.select("doc_id", "text")
        bloom = _Sieve.of(seeds, "gram")
        candidates = scratch.store(
            _tokenize(texts, settings.seed_words, bloom).select("*", row_key)
        )

        hit = F.inline(F.arrays_zip("grams", "places")).alias("gram", "place")
        spans = _build_candidate_passages(
            _join_benchmark(candidates.select("row", hit), seeds, "gram", broadcast)
        )
        passage = F.slice("words", F.col("start") + 1, F.expr("stop - start")).alias(
            "passage"
        )
        passages = spans.join(candidates, "row").select(
            "row", "doc_id", "item", "start", passage
        )
        pairs = _join_benchmark(passages, items.drop("grams"), "item", broadcast)
        item_ids = test_set.join(items, "item_words").select("item", "item_id")
        matches = _join_benchmark(
            _verify_candidates(pairs, settings), item_ids, "item", broadcast
        )
        return materialize_to_parquet(_select_best_matches(matches))


def build_leak_report(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return a ``contaminated`` flag, leaked item count and top match for each row of ``docs``."""
    match = F.struct("item_id", "score", "first_word", "end_word")
    leaks_by_doc = leaks.groupBy(F.col("doc_id").alias("leaky")).agg(
        F.count("*").alias("items"),
        F.min_by(match, F.struct(-F.col("score"), "item_id")).alias("worst"),
    )
    return (
        docs.select("doc_id")
        .join(leaks_by_doc, F.col("doc_id").eqNullSafe(F.col("leaky")), "left")
        .select(
            "doc_id",
            F.col("items").isNotNull().alias("contaminated"),
            F.zeroifnull("items").alias("items"),
            "worst.*",
        )
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` appears in ``leaks``, preserving all columns."""
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["doc_id"]), "left_anti")


@dataclass(frozen=True, eq=False)
class _Sieve:
    """A sparse Bloom filter of at most 16 MB, with no false negatives and few false positives."""

    cells: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "_Sieve":
        bit_positions = [
            F.shiftright(column, shift).bitwiseAND(63).cast("int")
            for shift in _BLOOM_FILTER_SHIFTS
        ]
        cell_masks = (
            df.withColumn("place", F.explode(F.array(bit_positions)))
            .groupBy(F.col(column).bitwiseAND(_BLOOM_FILTER_SIZE - 1))
            .agg(F.expr("bit_or(shiftleft(1L, place))"))
            .toArrow()
        )
        return cls(*(values.to_numpy() for values in cell_masks.columns))

    def unpacked(self) -> np.ndarray:
        bitset = np.zeros(_BLOOM_FILTER_SIZE, np.int64)
        bitset[self.cells] = self.bits
        return bitset


def _passes(bitset: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    signed = hashes.view(np.int64)
    cells = bitset.take(signed & (_BLOOM_FILTER_SIZE - 1))
    hits = np.flatnonzero(cells)
    for shift in _BLOOM_FILTER_SHIFTS:
        hits = hits[(cells[hits] >> ((signed[hits] >> shift) & 63)) & 1 == 1]
    return hits


def _tokenize(df: DataFrame, seed_words: int, bloom: _Sieve | None = None) -> DataFrame:
    """Replace ``text`` with its ``words``, n-grams (``grams``) and n-gram offsets (``places``).

    If a Bloom filter is given, only n-grams that pass it are kept. Rows with none are dropped.
    """

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bitset = bloom.unpacked() if bloom else None
        for batch in batches:
            for rows, texts in iter_chunks(batch["text"]):
                unigrams = tokenize_words(texts)
                ngrams = (
                    unigrams.grams(*range(1, seed_words))
                    if seed_words > 1
                    else unigrams
                )
                hits = (
                    _passes(bitset, ngrams.values)
                    if bloom
                    else np.arange(len(ngrams.values))
                )
                if not len(hits):
                    continue
                text_ids = ngrams.owners[hits]
                columns = {
                    "words": unigrams,
                    "grams": Tokens(ngrams.values[hits], text_ids),
                    "places": Tokens(
                        hits - np.searchsorted(ngrams.owners, text_ids), text_ids
                    ),
                }
                lists = {
                    name: tokens.to_lists(len(texts))
                    for name, tokens in columns.items()
                }
                yield pa.record_batch({key.name: batch[0][rows]} | lists).take(
                    np.unique(text_ids)
                )

    key = df.schema[0]
    token_schema = "words array<long>, grams array<long>, places array<long>"
    return df.mapInArrow(
        tokenize_partition, f"{key.name} {key.dataType.simpleString()}, {token_schema}"
    )


def _count_words(docs: DataFrame, bloom: _Sieve) -> DataFrame:
    """Return corpus-wide ``(word, count)`` rows for the words that pass the Bloom filter.

    The row with a null word holds the total count of all words.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def aggregate_buffer() -> pa.RecordBatch:
            words, counts = np.unique(np.concatenate(buffer), return_counts=True)
            words = pa.concat_arrays(
                [pa.array(words.view(np.int64)), pa.nulls(1, pa.int64())]
            )
            return pa.record_batch(
                {"word": words, "count": np.append(counts, total_words)}
            )

        bitset, buffer, buffer_size, total_words = bloom.unpacked(), [], 0, 0
        for batch in batches:
            for _, texts in iter_chunks(batch["text"]):
                hashes = tokenize_words(texts).values
                buffer.append(hashes[_passes(bitset, hashes)])
                buffer_size, total_words = buffer_size + len(
                    buffer[-1]
                ), total_words + len(hashes)
                if buffer_size >= _WORD_COUNT_BATCH_SIZE:
                    yield aggregate_buffer()
                    buffer, buffer_size, total_words = [], 0, 0
        if buffer:
            yield aggregate_buffer()

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "word long, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _select_rare_seeds(
    items: DataFrame, docs: DataFrame, settings: LeakSettings, scratch: Scratch
) -> DataFrame:
    """Return ``(gram, item, offset, length)``: each seed with its offset and its item's length."""
    length = F.size("item_words").alias("length")
    item_tokens = items.select(
        "item", "grams", length, F.posexplode("item_words").alias("offset", "word")
    )
    item_tokens = item_tokens.withColumn("gram", F.get("grams", "offset")).drop("grams")
    word_counts = scratch.store(_count_words(docs, _Sieve.of(item_tokens, "word")))
    total_words = (
        word_counts.filter(F.col("word").isNull()).agg(F.sum("count")).first()[0] or 1
    )

    ngram_window = (
        Window.partitionBy("item")
        .orderBy("offset")
        .rowsBetween(0, settings.seed_words - 1)
    )
    # An n-gram with a word missing from the corpus cannot match, so it must not take a seed slot.
    candidates = (
        item_tokens.join(word_counts, "word", "left")
        .withColumn(
            "log_chance", F.sum(F.log(F.col("count") / total_words)).over(ngram_window)
        )
        .withColumn("known", F.count("count").over(ngram_window))
        .filter(F.col("known") == settings.seed_words)
    )
    is_rare = F.col("log_chance") <= math.log(settings.max_seed_chance)
    rarity_window = Window.orderBy("log_chance", "offset")
    return (
        candidates.withColumn(
            "rank", F.row_number().over(rarity_window.partitionBy("item"))
        )
        .withColumn("run", F.explode(_covering_window_starts(settings)))
        .withColumn(
            "run_rank", F.row_number().over(rarity_window.partitionBy("item", "run"))
        )
        .filter(
            is_rare | (F.col("rank") <= settings.min_seeds) | (F.col("run_rank") == 1)
        )
        .select("gram", "item", "offset", "length")
        .distinct()
    )


def _covering_window_starts(settings: LeakSettings) -> Column:
    """Return the start offsets of the seeding windows that contain the n-gram at ``offset``."""
    offset, length = F.col("offset"), F.col("length")
    max_window_size = F.lit(min(settings.seeded_run_words, settings.min_run_words))
    window_size = F.least(max_window_size, F.ceil(length * settings.min_score), length)
    window_size = F.greatest(window_size, F.lit(settings.seed_words))
    first_start = F.greatest(offset + settings.seed_words - window_size, F.lit(0))
    return F.sequence(first_start, F.least(offset, length - window_size))


def _build_candidate_passages(hits: DataFrame) -> DataFrame:
    """Return word ranges ``(row, item, start, stop)`` covering any match that contains a seed hit.

    Each hit implies a start offset for the item. Offsets are grouped into buckets one item length
    wide. Hits in a bucket share a passage, padded by one item length on each side for insertions.
    """
    length = F.col("length")
    bucket = F.floor((F.col("place") - F.col("offset")) / length)
    return hits.select(
        "row",
        "item",
        F.greatest((bucket - 1) * length, F.lit(0)).cast("int").alias("start"),
        ((bucket + 3) * length).cast("int").alias("stop"),
    ).distinct()


def _join_benchmark(
    df: DataFrame, benchmark: DataFrame, key: str, broadcast: bool
) -> DataFrame:
    """Use a broadcast or salted join to avoid skew from items that leaked into many rows."""
    if broadcast:
        return df.join(F.broadcast(benchmark), key)
    salted = df.withColumn("salt", F.pmod(F.hash("row"), F.lit(_NUM_SALTS)))
    replicated = benchmark.withColumn("salt", F.explode(F.lit(list(range(_NUM_SALTS)))))
    return salted.join(replicated, [key, "salt"]).drop("salt")


def _verify_candidates(pairs: DataFrame, settings: LeakSettings) -> DataFrame:
    """Return ``(row, doc_id, item, copy)`` for pairs whose alignment meets a match threshold."""
    raw_score = F.col("found")[0]
    match = F.struct(
        (raw_score / (MATCH * F.size("item_words"))).alias("score"),
        (F.col("start") + F.col("found")[1]).alias("first_word"),
        (F.col("start") + F.col("found")[2]).alias("end_word"),
    )
    return (
        pairs.withColumn("found", _align_passage(F.col("item_words"), F.col("passage")))
        .filter(
            (match["score"] >= settings.min_score)
            | (raw_score >= MATCH * settings.min_run_words)
        )
        .select("row", "doc_id", "item", match.alias("copy"))
    )


def _select_best_matches(matches: DataFrame) -> DataFrame:
    match = F.col("copy")
    return (
        matches.groupBy("doc_id", "item_id")
        .agg(F.min_by(match, F.struct(-match["score"], match)).alias("copy"))
        .select("doc_id", "item_id", "copy.*")
    )


def _align_passage(item: Column, passage: Column) -> Column:
    @F.arrow_udf("array<long>")
    def smith_waterman(items: pa.Array, passages: pa.Array) -> pa.Array:
        result = align(
            *(lists.to_numpy(zero_copy_only=False) for lists in (items, passages))
        )
        return pa.ListArray.from_arrays(
            np.arange(0, result.size + 1, 3, np.int32), result.ravel()
        )

    # Prevent the optimizer from evaluating the UDF twice, in the filter and in the projection.
    return smith_waterman.asNondeterministic()(item, passage)
