"""Tests for local alignment against a reference implementation and for benchmark leak detection."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import generate_text, table, texts
from tests.support import assert_same_rows, index_by_key, collect_records
from tillwatch.llm import decontamination, jobs
from tillwatch.llm.alignment import GAP, MATCH, MISMATCH, align

ITEM_SCHEMA = "item_id long, text string"

ITEM = generate_text("item", 30).split()
OTHER = generate_text("other", 20).split()
STOCK_PHRASE = "which of these is"

SEQUENCES = st.lists(st.integers(2, 5), max_size=12)


def reference_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, a in enumerate(item):
        for j, b in enumerate(passage):
            diagonal = scores[i, j] + (MATCH if a == b else MISMATCH)
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
            )
    return scores.max()


@given(st.lists(st.tuples(SEQUENCES, SEQUENCES), min_size=1, max_size=4))
@settings(deadline=None)
def test_alignment_matches_reference_implementation(pairs):
    items, passages = (
        [np.array(pair[side], np.int64) for pair in pairs] for side in (0, 1)
    )
    for (item, passage), (score, start, stop) in zip(pairs, align(items, passages)):
        assert (
            score
            == reference_alignment_score(item, passage)
            == reference_alignment_score(item, passage[start:stop])
        )


@given(SEQUENCES, st.lists(SEQUENCES, min_size=1, max_size=5), SEQUENCES, SEQUENCES)
@settings(deadline=None)
def test_batch_with_shared_prefix_matches_individual_alignments(
    prefix, suffixes, passage_a, passage_b
):
    items = [
        np.array(prefix + suffix, np.int64) for suffix in suffixes for _ in range(2)
    ]
    passages = [
        np.array(passage, np.int64) for passage in (passage_a, passage_b)
    ] * len(suffixes)
    expected = [
        align([item], [passage])[0].tolist() for item, passage in zip(items, passages)
    ]
    assert align(items, passages).tolist() == expected


def embed_in_random_text(seed, words):
    return f"{generate_text(seed, 100)} {' '.join(words)} {generate_text(-seed, 100)}"


@pytest.fixture(scope="module")
def docs(spark):
    texts_by_id = {
        1: embed_in_random_text(1, ITEM),
        2: embed_in_random_text(2, [f"{word.upper()}," for word in ITEM]),
        3: embed_in_random_text(
            3, ["swapped" if n % 5 == 2 else word for n, word in enumerate(ITEM)]
        ),
        4: embed_in_random_text(
            4, [*ITEM[:8], *ITEM[11:20], "four", "words", "put", "in", *ITEM[20:]]
        ),
        5: f"{generate_text(5, 100_000)} {' '.join(ITEM)}",
        6: embed_in_random_text(6, [*OTHER, *ITEM, *OTHER]),
        7: embed_in_random_text(7, ITEM[:6]),
        8: embed_in_random_text(8, ITEM[::-1]),
        9: None,
        10: "",
        None: " ".join(OTHER),
    }
    clean_rows = [(n, f"{STOCK_PHRASE} {generate_text(n)}") for n in range(100, 160)]
    return texts(spark, [*texts_by_id.items(), (1, texts_by_id[1]), *clean_rows])


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [
        (1, " ".join(ITEM)),
        (2, " ".join(OTHER)),
        (3, f"{STOCK_PHRASE} {generate_text('unused', 20)}"),
    ]
    return table(
        spark, [*items, items[0], (4, None), (5, "ka ti"), (None, "")], ITEM_SCHEMA
    )


@pytest.fixture(scope="module")
def leaks(docs, benchmark):
    return decontamination.find_leaks(docs, benchmark)


def test_finds_only_verbatim_and_edited_copies(leaks):
    assert set(leaks.collect()) == {
        (1, 1, 1.0, 100, 130),
        (2, 1, 1.0, 100, 130),
        (3, 1, (24 * 2 - 6) / 60, 100, 130),
        (4, 1, (27 * 2 - 3 - 4) / 60, 100, 131),
        (5, 1, 1.0, 100_000, 100_030),
        (6, 1, 1.0, 120, 150),
        (6, 2, 1.0, 100, 120),
        (None, 2, 1.0, 0, 20),
    }


def test_finds_same_leaks_when_benchmark_exceeds_broadcast_limit(
    docs, benchmark, leaks
):
    assert_same_rows(
        decontamination.find_leaks(docs, benchmark, max_broadcast_words=0), leaks
    )


def test_reports_every_row_and_keeps_clean_rows_unchanged(docs, leaks):
    report = collect_records(decontamination.build_leak_report(docs, leaks))
    assert len(report) == docs.count()
    assert [(row["items"], row["item_id"]) for row in report if row["doc_id"] == 6] == [
        (2, 1)
    ]
    assert {row["doc_id"] for row in report if row["contaminated"]} == {
        1,
        2,
        3,
        4,
        5,
        6,
        None,
    }
    clean_docs = decontamination.drop_contaminated(docs, leaks)
    assert set(clean_docs.collect()) == set(docs.filter("doc_id > 6").collect())


def test_finds_item_when_every_document_is_a_copy(spark, benchmark):
    copies = texts(spark, [(n, " ".join(OTHER)) for n in range(2_000)])
    assert decontamination.find_leaks(copies, benchmark).count() == 2_000


@pytest.mark.parametrize(
    "max_broadcast_words", [decontamination.MAX_BROADCAST_WORDS, 0]
)
def test_shared_passage_matches_every_item_containing_it(spark, max_broadcast_words):
    # Synthetic questions. The corpus contains all their words, but never in this order.
    questions = [[f"q{n}w{position}" for position in range(8)] for n in range(60)]
    items = [(n, " ".join(ITEM + question)) for n, question in enumerate(questions)]
    items += [
        (60, items[0][1].upper()),
        (None, items[0][1]),
        (61, " ".join(questions[1] + ITEM)),
    ]
    contaminated_rows = [
        (1, embed_in_random_text(1, ITEM)),
        (2, embed_in_random_text(2, ITEM + questions[0])),
    ]
    clean_rows = [
        (n, embed_in_random_text(n, question[::-1]))
        for n, question in enumerate(questions, 100)
    ]
    actual = decontamination.find_leaks(
        texts(spark, contaminated_rows + clean_rows),
        table(spark, items, ITEM_SCHEMA),
        max_broadcast_words=max_broadcast_words,
    )
    expected = {
        (doc_id, item_id): (30 / 38, 100, 130)
        for doc_id in (1, 2)
        for item_id, _ in items
    }
    expected |= {(2, item_id): (1.0, 100, 138) for item_id in (0, 60, None)}
    assert {row[:2]: row[2:] for row in actual.collect()} == expected
    assert actual.count() == len(expected)


@pytest.mark.parametrize("repeats", [1, 200])
def test_finds_partial_copies_regardless_of_corpus_size(spark, repeats):
    # Synthetic words. Both items start with their rarest words, which no copy contains.
    rare = [f"rare{n}" for n in range(4)]
    common = [f"common{n}" for n in range(24)]
    items = [(1, " ".join(rare + common)), (2, " ".join(rare + common[:4]))]
    excerpts = [common[start : start + 13] for start in range(12)]
    edited = ["swapped" if n % 6 == 0 else word for n, word in enumerate(common)]
    corpus = texts(
        spark, list(enumerate(map(" ".join, [*excerpts, edited, rare[::-1]]))) * repeats
    )
    actual = decontamination.find_leaks(corpus, table(spark, items, ITEM_SCHEMA))
    assert {row[:2] for row in actual.collect()} == {(n, 1) for n in range(13)} | {
        (0, 2)
    }


def test_empty_tables_have_no_leaks(docs, benchmark):
    assert decontamination.find_leaks(docs.limit(0), benchmark).collect() == []
    assert decontamination.find_leaks(docs, benchmark.limit(0)).collect() == []


def test_flags_exactly_the_sample_documents_containing_an_item(spark, sample_dir):
    def read_normalized_texts(table_name):
        rows = jobs.read_input(spark, sample_dir, table_name).collect()
        return {
            row[0]: "".join(filter(str.isalnum, row["text"].casefold())) for row in rows
        }

    items = read_normalized_texts("benchmark").values()
    report = index_by_key(jobs.find_benchmark_leaks(spark, sample_dir), "doc_id")
    for doc_id, text in read_normalized_texts("documents").items():
        assert report[doc_id]["contaminated"] == any(item in text for item in items)
