"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from tests.llm.support import generate_text, texts
from tests.support import get_physical_plan
from tillwatch.llm import jobs, simhash
from tillwatch.sources.literals import create_small_dataframe


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        2**bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def partition(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if a not in components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def find_close_pairs(fingerprints, max_distance):
    return [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]


def to_signed_int64(value):
    return value - 2**64 * (value >= 2**63)


def generate_clustered_fingerprints():
    """Generate fingerprints by random bit-flip walks to cover chains, dense clusters and near misses."""
    rng = random.Random(8)
    fingerprints = {0, 2**63, 2**64 - 1}
    for start in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(6))]:
        cluster = [start]
        for _ in range(25):
            flipped_bits = rng.sample(range(64), rng.randint(1, 4))
            cluster.append(rng.choice(cluster) ^ sum(2**bit for bit in flipped_bits))
        fingerprints |= set(cluster)
    return sorted(map(to_signed_int64, fingerprints))


@pytest.mark.parametrize(
    ("max_distance", "crowd_size"),
    [(0, 5), (1, 5), (2, 1), (2, 3), (2, 1_000), (3, 4), (4, 1_000)],
)
def test_edges_give_same_connected_components_as_brute_force(
    spark, max_distance, crowd_size
):
    fingerprints = generate_clustered_fingerprints()
    fingerprints_df = create_small_dataframe(
        spark, zip(fingerprints), "fingerprint long"
    )
    edges = simhash.find_fingerprint_edges(
        fingerprints_df, max_distance, crowd_size
    ).collect()
    assert all(hamming_distance(a, b) <= max_distance for a, b in edges)
    assert partition(fingerprints, edges) == partition(
        fingerprints, find_close_pairs(fingerprints, max_distance)
    )


def test_variants_are_not_broadcast_even_for_small_input(spark):
    fingerprints_df = create_small_dataframe(
        spark, zip(generate_clustered_fingerprints()), "fingerprint long"
    )
    assert "Broadcast" not in get_physical_plan(
        simhash.find_fingerprint_edges(fingerprints_df)
    )


def test_transitive_matches_are_grouped_under_smallest_id(spark):
    rows = [
        (7, 0b0),
        (3, 0b11),
        (9, 0b1111),
        (None, 0b111111),
        (8, 0b11111111),
        (8, 0b11111111),
        (1, -1),
    ]
    actual = simhash.group_fingerprints(
        create_small_dataframe(spark, rows, "doc_id long, fingerprint long")
    )
    assert sorted(actual.collect(), key=lambda row: row[1]) == [
        (1, -1, 1),
        *[(*row, 3) for row in rows[:-1]],
    ]


def test_group_join_broadcasts_only_hot_fingerprints(spark):
    fingerprints_df = create_small_dataframe(
        spark, [(1, 0), (2, 0), (3, -1)], "doc_id long, fingerprint long"
    )
    plan = get_physical_plan(simhash.group_fingerprints(fingerprints_df))
    assert re.findall(r"(\w+Join) .*LeftOuter", plan) == ["SortMergeJoin"]


def test_fingerprints_match_reference_implementation(spark):
    input_texts = [
        None,
        "",
        " \n",
        "One",
        "two  WORDS",
        "É é\xa0É\x0bx\x1cy\x00",
        "a b c a b c",
        generate_text(1, 70_000),
    ]
    docs = texts(spark, list(enumerate(input_texts)))
    actual = dict(docs.select("doc_id", simhash.fingerprint(docs["text"])).collect())
    assert actual == {
        n: to_signed_int64(reference_fingerprint(text))
        for n, text in enumerate(input_texts)
    }


def test_keeps_one_row_per_group_with_all_columns(spark):
    long_text = generate_text(2, 3_000)
    rows = [(1, long_text), (4, generate_text(4)), (6, None), (None, generate_text(9))]
    docs = texts(
        spark,
        [*rows, (2, long_text.upper()), (3, long_text + " more"), rows[1], (7, "")],
    )
    assert set(simhash.drop_near_duplicates(docs).collect()) == set(docs.collect()[:4])
    assert simhash.drop_near_duplicates(docs.limit(0)).collect() == []


def test_drops_small_duplicate_set_without_shuffling_texts(spark):
    deduplicated = simhash.drop_near_duplicates(
        texts(
            spark, [(1, generate_text(1)), (2, generate_text(1)), (3, generate_text(3))]
        )
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(deduplicated)
    assert sorted(row["doc_id"] for row in deduplicated.collect()) == [1, 3]


def test_deduplicates_rows_with_null_ids(spark):
    def deduplicate(rows):
        deduplicated = simhash.drop_near_duplicates(texts(spark, rows))
        return deduplicated.select("doc_id", "text").collect()

    assert deduplicate([(None, "a b"), (None, "a b")]) == [(None, "a b")]
    assert deduplicate([(None, "a b"), (5, "a b")]) == [(5, "a b")]


def test_sample_groups_match_brute_force(spark, tiny_sample_dir):
    docs = (
        jobs.read_input(spark, tiny_sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in docs}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", min(group))
        for doc_id, group in partition(fingerprints, edges).items()
    ]
    assert sorted(
        jobs.group_near_duplicates(spark, tiny_sample_dir).collect()
    ) == sorted(expected)
