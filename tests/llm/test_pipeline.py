"""End-to-end tests of the five-stage pipeline on a corpus with rows for each filter to remove."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import documents, generate_text, table

ITEM = generate_text("item", 30)

# Synthetic test data.
INSULTS = "grubnork snivwit dolthax"


def write_inputs(spark, data_dir, docs):
    labels = [(n, int(n >= 100)) for n in [*range(80), *range(100, 125)]]
    tables = {
        "documents": docs,
        "labels": table(spark, [*labels, (None, None)], "doc_id long, toxic int"),
        "benchmark": table(spark, [(1, ITEM), (2, None)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_expected_rows_and_keeps_clean_documents(spark, tmp_path):
    clean_rows = [
        (n, generate_text(n, lang=lang), lang, f"source {n % 3}")
        for n, lang in enumerate(["aa", "bb"] * 45)
    ]
    clean_rows += [
        (90, generate_text(90, 50_000), None, None),
        (None, generate_text(91), "aa", "source 0"),
    ]
    removed_by_stage = {
        "language_id": [
            (200, None, "aa", None),
            (201, "", None, None),
            (202, "4 8 15", "bb", None),
        ],
        "toxicity": [
            (n, f"{generate_text(n)} {INSULTS}", "aa", None) for n in range(100, 130)
        ],
        "simhash_near_dedup": [
            (300, clean_rows[0][1].upper(), "aa", "source 1"),
            clean_rows[1],
        ],
        "decontamination": [(400, f"{generate_text(400)} {ITEM}", "aa", "source 2")],
    }
    rows = [*clean_rows, *sum(removed_by_stage.values(), [])]
    docs = documents(spark, rows)
    training_mix = corpus_pipeline.run(
        spark, write_inputs(spark, tmp_path / "in", docs), str(tmp_path / "out")
    )

    expected = Counter(rows)
    for stage, removed_rows in removed_by_stage.items():
        stage_output, expected = spark.read.parquet(
            str(tmp_path / "out" / stage)
        ), expected - Counter(removed_rows)
        assert stage_output.columns == docs.columns
        assert Counter(row[:4] for row in stage_output.collect()) == expected
    passages = training_mix.collect()
    assert {row["doc_id"] for row in passages} <= {row[0] for row in clean_rows}
    total_words = sum(len(row["text"].split()) for row in passages)
    assert total_words == pytest.approx(
        1.5 * sum(len(row[1].split()) for row in clean_rows), abs=2
    )


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    data_dir = write_inputs(spark, tmp_path, documents(spark, []))
    assert corpus_pipeline.run(spark, data_dir).collect() == []
