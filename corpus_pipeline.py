"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. Filter stages return retained rows unchanged, including
extra columns. Every stage returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillwatch.llm import decontamination, language, mixing, simhash, toxicity
from tillwatch.llm.jobs import SOURCE_WEIGHTS, read_input
from tillwatch.session import build_session
from tillwatch.sources.tables import write_parquet
from tillwatch.workspace import resolve_job_folder


def filter_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or do not confidently match a corpus language."""
    return language.filter_by_language(docs, language.train_language_model(docs))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Keep all documents if none is labelled toxic."""
    model = toxicity.train_toxicity_model(docs, read_input(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, along with any rows that share their id."""
    leaks = decontamination.find_leaks(docs, read_input(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, leaks)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the non-empty training passages, one row per use, with their position in the mix."""
    return mixing.mix_sources(docs, SOURCE_WEIGHTS).passages(docs)


STAGES = [
    ("language_id", filter_known_languages),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated_documents),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the input documents, writing each result to Parquet for the next stage."""
    job_dir = resolve_job_folder(spark, "corpus_pipeline", output_dir)
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_parquet(stage(spark, docs, sf_dir), f"{job_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=run.__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir)
