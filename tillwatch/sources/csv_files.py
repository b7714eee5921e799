"""Lossless readers and writers for CSV files with a header row.

Fields may contain line breaks, so the files are not splittable. Writers therefore cap the rows
per file, and large inputs should be supplied as multiple files.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType, TimestampType

from tillwatch.functions.basics import column
from tillwatch.functions.parsing import (
    MISSING_TOKENS,
    TIME_FORMAT,
    null_if_missing,
    parse_as,
    add_missing_seconds,
)
from tillwatch.operators.running import with_running_totals, sum_before
from tillwatch.operators.slicing import Slicing
from tillwatch.sources import folders
from tillwatch.sources.inference import infer_schema
from tillwatch.workspace import materialize_to_parquet

ROWS_PER_FILE = 1_000_000

# RFC 4180 quoting. By default Spark would trim fields, and treat backslashes and NULs as escapes.
_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}

# Spark reads any field equal to its null token as null. A sentinel of Unicode non-characters
# distinguishes a quoted empty string from an unquoted empty field.
_UNUSED_NULL_TOKEN = "\ufdd0null\ufdd0"


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the CSV table at ``path`` and read it back."""
    folders.require_replaceable(df.sparkSession, path)
    df.write.mode("overwrite").options(
        **_DIALECT,
        lineSep="\n",
        emptyValue='""',
        timestampFormat=TIME_FORMAT,
        timestampNTZFormat=TIME_FORMAT.removesuffix("XXX"),
        maxRecordsPerFile=ROWS_PER_FILE,
    ).csv(path)
    return read_written_csv(df.sparkSession, path, df.schema)


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table written by :func:`write_csv`, preserving strings such as ``NA``."""
    return spark.read.options(
        **_DIALECT,
        multiLine=True,
        lineSep="\n",
        nullValue=_UNUSED_NULL_TOKEN,
        mode="FAILFAST",
    ).csv(path, schema=schema)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
    strict: bool = True,
    row_number: str | None = None,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Read an external CSV file, or a folder of files with the same header.

    Columns are matched to ``schema`` by header name, regardless of order. Types of undeclared
    columns are inferred from all values, which costs an extra pass. Unparseable values fail the
    job, or become null if ``strict`` is false. If the header lacks the ``row_number`` column, it
    is added with each row's position across the files. For files with malformed records, see
    :mod:`tillwatch.sources.csv_lines`.

    Timestamps must be ISO 8601, with or without seconds, or match one of ``time_formats``.
    """
    raw_df = _read_fields(spark, path)
    column_names = raw_df.columns
    if row_number and row_number not in column_names:
        raw_df = with_row_numbers(raw_df, row_number)
    raw_df = raw_df.withColumns(
        {name: null_if_missing(column(name), missing_tokens) for name in column_names}
    )

    column_types = {
        field.name: field.dataType
        for field in schema or []
        if field.name in column_names
    }
    undeclared_columns = [
        column(name) for name in column_names if name not in column_types
    ]
    if undeclared_columns:
        column_types |= {
            field.name: field.dataType
            for field in infer_schema(raw_df.select(undeclared_columns))
        }

    typed_columns = {}
    for name, data_type in column_types.items():
        value = column(name)
        if isinstance(data_type, IntegralType):
            # DataFrame libraries write integers as 1.0 when the column contains nulls.
            value = F.regexp_replace(value, r"\.0+\z", "")
        elif isinstance(data_type, TimestampType):
            value = add_missing_seconds(value)
        typed_columns[name] = parse_as(value, data_type, strict, time_formats)
    return raw_df.withColumns(typed_columns)


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of a CSV table."""
    return _read_fields(spark, path).columns


def with_row_numbers(scan_df: DataFrame, column_name: str) -> DataFrame:
    """Add 1-based row numbers to a file scan, ordered by file name, then position in the file.

    IDs are consecutive within each file split, so offsets from per-split row counts avoid a
    global sort. The scan is materialized first because Spark's split boundaries depend on the
    executors currently available.
    """
    split_keys = ["_file", "_start"]
    position_columns = {
        "_file": F.col("_metadata.file_path"),
        "_start": F.col("_metadata.file_block_start"),
        "_place": F.monotonically_increasing_id(),
    }
    indexed_df = materialize_to_parquet(scan_df.withColumns(position_columns))
    split_stats = materialize_to_parquet(
        indexed_df.groupBy(split_keys).agg(
            F.min("_place").alias("_first"), F.count("*").alias("_rows")
        )
    )
    slicing = Slicing.measure(split_stats, [], list(map(F.col, split_keys)))
    offsets = with_running_totals(
        split_stats, slicing, {"_before": sum_before(F.col("_rows"))}
    )
    offsets = offsets.select(
        *split_keys, F.expr("_before + 1 - _first").alias("_shift")
    )
    return indexed_df.join(offsets, split_keys, "left").select(
        (F.col("_place") + F.col("_shift")).alias(column_name),
        *map(column, scan_df.columns),
    )


def _read_fields(spark: SparkSession, path: str) -> DataFrame:
    reader = spark.read.options(
        **_DIALECT, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(path)
