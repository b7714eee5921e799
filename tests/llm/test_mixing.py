"""Tests for source mixing: targets against a pure Python reference, and schedule properties."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.support import documents
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_records,
    override_spark_conf,
)
from tillwatch.llm import mixing
from tillwatch.llm.jobs import SOURCE_WEIGHTS

SETTINGS = mixing.MixSettings(block_words=16)

# Sorted by code point with null last, so the source weights are 3, 1, 2, 3, 1 and 2.
DOCUMENTS_BY_SOURCE = {
    "B": 3,
    "a": 150,
    "b": 40,
    "empty": 0,
    "\U0001f600": 60,
    None: 45,
}


def reference_targets(sizes, weights):
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        scale = (1.5 * sum(sizes.values()) - sum(capped_targets.values())) / sum(
            uncapped_weights.values()
        )
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped_weights
            if scale * uncapped_weights[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped_targets | {
                source: scale * weight for source, weight in uncapped_weights.items()
            }
        capped_targets |= newly_capped


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    sources = [
        source for source, count in DOCUMENTS_BY_SOURCE.items() for _ in range(count)
    ]
    rows = [
        (n, "w\xa0w\t" * rng.randint(1, 40), None, source)
        for n, source in enumerate(sources)
    ]
    edge_cases = [
        (900, None, None, "empty"),
        (901, " ", None, "a"),
        (None, "no id", None, "a"),
    ]
    return [*rows, *edge_cases, rows[5], (902, "long " * 2_000, None, "a")]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return mixing.mix_sources(documents(spark, rows), SOURCE_WEIGHTS, SETTINGS)


@pytest.fixture(scope="module")
def pieces(mix):
    return collect_records(mix.pieces)


def test_each_source_meets_target_word_count(mix, rows):
    sizes, sampled_words = Counter(), Counter()
    for _, text, _, source in rows:
        sizes[source] += len((text or "").encode().split())
    targets = reference_targets(sizes, dict(zip(DOCUMENTS_BY_SOURCE, [3, 1, 2] * 2)))
    usage = collect_records(mix.usage())
    assert Counter(row["doc_id"] for row in usage) == Counter(row[0] for row in rows)
    for row in usage:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert 0 <= row["taken"] <= 2 * row["size"]
        sampled_words[row["source"]] += row["taken"]
    assert dict(sampled_words) == pytest.approx(targets, abs=0.5)


def test_slots_follow_golden_ratio_sequence_with_fixed_block_size(mix, pieces):
    sources = sorted(collect_records(mix.sources), key=lambda source: source["stream"])
    block_streams = [
        source["stream"] for source in sources for _ in range(source["blocks"])
    ]
    remaining_blocks = Counter(block_streams)
    expected = {}
    for slot in range(2 * len(block_streams)):
        stream = block_streams[int(slot * (5**0.5 - 1) / 2 % 1 * len(block_streams))]
        if remaining_blocks[stream]:
            remaining_blocks[stream], expected[slot] = (
                remaining_blocks[stream] - 1,
                stream,
            )
    assert {piece["slot"]: piece["stream"] for piece in pieces} == expected

    words_by_slot = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["position"]):
        assert piece["position"] == words_by_slot[piece["slot"]]
        words_by_slot[piece["slot"]] += piece["words"]
    assert sum(
        num_words != SETTINGS.block_words for num_words in words_by_slot.values()
    ) < len(sources)


def test_source_proportions_hold_over_sliding_windows(pieces):
    schedule = [
        stream
        for _, stream in sorted({(piece["slot"], piece["stream"]) for piece in pieces})
    ]
    for start in range(0, len(schedule) - 100, 50):
        for stream, count in Counter(schedule).items():
            assert (
                abs(
                    schedule[start : start + 100].count(stream)
                    - 100 * count / len(schedule)
                )
                < 4
            )


def test_mix_is_independent_of_row_order_and_partitioning(spark, mix, rows):
    shuffled = documents(spark, rows[::-1]).repartition(5)
    assert_same_rows(
        mixing.mix_sources(shuffled, SOURCE_WEIGHTS, SETTINGS).usage(), mix.usage()
    )


def test_passage_lengths_match_sampled_word_counts(spark, mix, rows, pieces):
    passages = collect_records(mix.passages(documents(spark, rows)))
    assert all(len(row["text"].encode().split()) == row["taken"] for row in passages)
    assert sum(row["taken"] for row in passages) == sum(
        piece["words"] for piece in pieces
    )


def test_truncation_preserves_whitespace(spark):
    docs = documents(spark, [(1, " one\n\n\ttwo  three four\n", None, "web")])
    passages = mixing.mix_sources(docs, SOURCE_WEIGHTS).passages(docs)
    assert dict(passages.select("epoch", "text").collect()) == {
        1: " one\n\n\ttwo  three four\n",
        2: " one\n\n\ttwo",
    }


def test_passages_shuffle_texts_once(spark, mix, rows):
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(mix.passages(documents(spark, rows)))
    # One exchange shuffles the texts; the other shuffles their positions in the mix.
    assert len(re.findall(r"Exchange hashpartitioning\(.*identity", plan)) == 2


def test_excludes_sources_without_a_weight(spark):
    docs = documents(
        spark,
        [(1, "a b", None, "kept"), (2, "c d e", None, "other"), (3, "f", None, None)],
    )
    usage = mixing.mix_sources(docs, mixing.named_weights({"kept": 1})).usage()
    assert dict(usage.select("doc_id", "taken").collect()) == {1: 4, 2: 0, 3: 0}


def test_empty_input_returns_empty_mix(spark):
    assert (
        mixing.mix_sources(documents(spark, []), SOURCE_WEIGHTS).usage().collect() == []
    )


def test_plan_has_no_python_udfs(mix):
    assert not any(
        name in get_physical_plan(mix.usage()) for name in ("Python", "Arrow", "Pandas")
    )
