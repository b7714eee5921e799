"""Helpers for building small test corpora. All texts, words and insults are synthetic."""

import random

from pyspark.sql import functions as F

from tillwatch.sources.literals import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "aa": ["ka", "ti", "mu", "ro", "sa", "ne"],
    "bb": ["schl", "üng", "ber", "ach", "ein", "pf"],
    "cc": ["жи", "ло", "да", "ще", "ру", "нь"],
}

# Column names that the operators use internally.
_CLASHING_NAMES = (
    "row count uses key label ticket score size words word gram item salt start stop fingerprint"
    " component host path rule verdict kind digest payload length rank stream range evidence found"
    " family paragraph content identity"
).split()


def generate_text(seed, num_words=60, lang="aa"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def table(spark, rows, schema):
    """Create a DataFrame from the rows, adding extra columns to expose column name collisions."""
    extra_columns = {name: F.lit("extra") for name in [*_CLASHING_NAMES, "odd.name"]}
    return (
        create_small_dataframe(spark, rows, schema)
        .withColumns(extra_columns)
        .coalesce(2)
    )


def texts(spark, rows):
    return table(spark, rows, "doc_id long, text string")


def documents(spark, rows):
    return table(spark, rows, DOCUMENT_SCHEMA)
