"""Jobs that run each corpus operator on the full tables in a data directory.

``documents``   ``(doc_id, text, lang, source, ...)``
``labels``      ``(doc_id, quality, toxic)``: 0/1 labels for a subset of the documents
``benchmark``   ``(item_id, text)``: test items that must be excluded from training
``pages``       ``(page_id, url, html)``
``embeddings``  ``(vec_id, embedding)``
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.basics import apply_threshold
from tillwatch.llm import (
    decontamination,
    language,
    licences,
    mixing,
    neighbours,
    quality,
    simhash,
    toxicity,
    url_filter,
    warc,
)
from tillwatch.llm.url_filter import ALLOW, BLOCK, ListedRule
from tillwatch.workspace import resolve_job_folder

__all__ = [
    "judge_urls",
    "identify_languages",
    "archive_pages",
    "score_toxicity",
    "scan_licences",
    "score_quality",
    "group_near_duplicates",
    "search_neighbours",
    "mix_corpus",
    "find_benchmark_leaks",
]

LISTED_RULES = (
    ListedRule(ALLOW, "com", "/"),
    ListedRule(BLOCK, "example.com", "/en/"),
    ListedRule(ALLOW, "www.example.com", "/en/"),
    ListedRule(BLOCK, "net", "/es/"),
    ListedRule(BLOCK, "net", "/fr/"),
)

SOURCE_WEIGHTS = mixing.repeating_weights([3, 1, 2])

# Vectors whose id is a multiple of this are used as queries.
QUERY_STRIDE = 100

# DuckDB reference query for the expected output of :func:`archive_pages`.
ARCHIVED_PAGES_SQL = """
SELECT page_id, payload_bytes, payload_digest,
       if(page_id = original, 'response', 'revisit') AS record_type,
       nullif(original, page_id) AS refers_to
FROM (
    SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
           if(payload_bytes < 100, page_id, min(page_id) OVER (PARTITION BY payload)) AS original
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
"""


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the listed rules and rules mined from the pages they block."""
    pages = read_input(spark, data_dir, "pages")
    mined_rules = url_filter.mine_block_rules(
        url_filter.labels_from_list(pages, LISTED_RULES)
    )
    return url_filter.filter_urls(pages, LISTED_RULES, mined_rules)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a third of the documents held out of training."""
    docs = read_input(spark, data_dir, "documents")
    held_out = _assign_fold(3) == 1
    model = language.train_language_model(docs.filter(~held_out))
    predictions = docs.select("doc_id", model.identify(F.col("text")).alias("found"))
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        "found.score",
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back, and return the verified records' metadata."""
    archive_dir = f"{resolve_job_folder(spark, 'archive_pages', output_dir)}/archives"
    warc.write_warc(read_input(spark, data_dir, "pages"), archive_dir)
    records = warc.read_warc(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, with a fifth of the labels held out of training."""
    docs = read_input(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    labels = read_input(spark, data_dir, "labels").filter(~held_out)
    score = toxicity.train_toxicity_model(docs, labels).score(F.col("text"))
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", apply_threshold(F.col("score"), toxicity.THRESHOLD)
    )


def scan_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licence families declared in each document."""
    docs = read_input(spark, data_dir, "documents")
    notices = licences.find_notices(docs, licences.train_licence_model(docs))
    return licences.build_licence_report(docs, notices)


def score_quality(
    spark: SparkSession, data_dir: str, url_column: str | None = None
) -> DataFrame:
    """Score each document's quality, with a fifth of the labels held out of training.

    Evidence is pooled by the host and first path segment of ``url_column``. Without a URL column,
    ``source`` is used as the host and ``lang`` as the site section.
    """
    docs = read_input(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    labels = read_input(spark, data_dir, "labels").filter(~held_out)
    model = quality.train_quality_model(docs, labels)
    site = (
        quality.extract_site(F.col(url_column))
        if url_column
        else (F.col("source"), F.col("lang"))
    )
    output_columns = {
        "predicted": apply_threshold(F.col("score"), 0.5),
        "held_out": held_out,
    }
    return quality.score_documents(docs, model, *site).withColumns(output_columns)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_input(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def search_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of every hundredth vector."""
    vectors = read_input(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return neighbours.nearest_neighbours(vectors, queries)


def mix_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources at their target weights and report how many words each document contributes."""
    return mixing.mix_sources(
        read_input(spark, data_dir, "documents"), SOURCE_WEIGHTS
    ).usage()


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document matches a benchmark item."""
    docs = read_input(spark, data_dir, "documents")
    leaks = decontamination.find_leaks(docs, read_input(spark, data_dir, "benchmark"))
    return decontamination.build_leak_report(docs, leaks)


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
