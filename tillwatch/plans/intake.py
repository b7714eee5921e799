"""Jobs for CSV ingestion, timestamp parsing, validation and export."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampType

from tillwatch.functions.basics import flag
from tillwatch.functions.parsing import is_unparseable, null_if_missing, parse_as
from tillwatch.operators.frames import sort_events, union_all, union_labelled
from tillwatch.operators.profiling import profile_columns_exact
from tillwatch.operators.validation import run_quality_checks
from tillwatch.sources import csv_files, csv_lines, schemas, tables
from tillwatch.sources.csv_lines import TRANSACTION_FORMAT, USER_FORMAT, LineFormat
from tillwatch.sources.inference import profile_value_types
from tillwatch.workspace import resolve_job_folder, materialize, run_concurrently

__all__ = [
    "load_csv_splits",
    "read_user_csv",
    "read_transaction_csv",
    "quarantine_csv_lines",
    "infer_csv_schema",
    "parse_export_times",
    "validate_inputs",
    "export_sorted_transactions",
]

_LINE_FORMATS = (USER_FORMAT, TRANSACTION_FORMAT)


def load_csv_splits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the four input tables as CSV, read them back by header name, and profile each column.

    The output directory can be used as ``data_dir`` for any other job.
    """
    job_dir = resolve_job_folder(spark, "csv_splits", output_dir)
    if job_dir == data_dir.rstrip("/"):
        raise FileExistsError(
            f"Will not store copies of the inputs in {data_dir} itself"
        )

    def write_and_profile(spec: schemas.TableSpec) -> tuple[str, DataFrame]:
        df = tables.read_table(spark, data_dir, spec, add_optional=False)
        csv_files.write_csv(df, f"{job_dir}/{spec.name}.csv")
        return spec.name, profile_columns_exact(
            tables.read_table(spark, job_dir, spec, add_optional=False)
        )

    specs = [*schemas.USERS.values(), *schemas.TRANSACTIONS.values()]
    profiles = run_concurrently(
        spark, *[partial(write_and_profile, spec) for spec in specs]
    )
    return union_labelled("table_name", dict(profiles))


def read_user_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw user lines into a typed table and quarantine malformed lines."""
    return ingest_lines(
        spark, data_dir, USER_FORMAT, resolve_job_folder(spark, "users", output_dir)
    )


def read_transaction_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw transaction lines into a typed table and quarantine malformed lines."""
    job_dir = resolve_job_folder(spark, "transactions", output_dir)
    return ingest_lines(spark, data_dir, TRANSACTION_FORMAT, job_dir)


def quarantine_csv_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine all malformed user and transaction lines with their rejection reasons."""
    rejected = union_all(
        csv_lines.get_rejected_lines(
            _read_parsed_lines(spark, data_dir, line_format), line_format
        )
        for line_format in _LINE_FORMATS
    )
    return tables.write_parquet(
        rejected, f"{resolve_job_folder(spark, 'lines', output_dir)}/quarantine"
    )


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type from all its values, and include the supporting counts."""
    type_profiles = {}
    for line_format in _LINE_FORMATS:
        lines = tables.read_table(spark, data_dir, line_format.table)
        type_profiles[line_format.source] = profile_value_types(
            csv_lines.extract_raw_fields(lines, line_format)
        )
    return union_labelled("source", type_profiles)


def parse_export_times(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse the merged export's timestamps and flag whether each row passes ``strict`` parsing."""
    raw_names = {name: f"{name}_text" for name in tables.EXPORT_TIME_COLUMNS}
    parsed_columns = {
        name: parse_as(F.col(raw_name), TimestampType(), strict)
        for name, raw_name in raw_names.items()
    }
    parse_failures = [
        is_unparseable(F.col(raw_name), F.col(name))
        for name, raw_name in raw_names.items()
    ]
    return (
        tables.read_table(spark, data_dir, schemas.MERGED_EXPORT)
        .withColumnsRenamed(raw_names)
        .withColumns(parsed_columns)
        .select(
            "tx_id",
            *parsed_columns,
            flag(~F.greatest(*parse_failures)).alias("strict_ok"),
        )
    )


def validate_inputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the four input schemas and count the rows that feature jobs would drop or fill."""
    check_results = {
        split: run_quality_checks(
            tables.read_users(spark, data_dir, split),
            tables.read_transactions(spark, data_dir, split),
        )
        for split in schemas.SPLITS
    }
    job_dir = resolve_job_folder(spark, "validation", output_dir)
    return tables.write_parquet(
        union_labelled("split", check_results), f"{job_dir}/validation_report"
    )


def export_sorted_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the training transactions as CSV sorted by user and time, then read them back.

    ``row_no`` is each row's position in the files. As in any CSV load, empty strings become null.
    """
    schema = schemas.TRANSACTION_SCHEMA
    sorted_transactions = sort_events(
        tables.read_transactions(spark, data_dir).select(schema.names)
    )
    path = f"{resolve_job_folder(spark, 'export', output_dir)}/sorted_transactions"
    string_columns = [field.name for field in schema if field.dataType == StringType()]
    return csv_files.with_row_numbers(
        csv_files.write_csv(sorted_transactions, path), "row_no"
    ).withColumns({name: null_if_missing(F.col(name), [""]) for name in string_columns})


def ingest_lines(
    spark: SparkSession, data_dir: str, line_format: LineFormat, folder: str
) -> DataFrame:
    """Ingest one CSV source into a typed table and a quarantine table, and return the typed table."""
    # Parse once for both tables, and retain the raw text only for rejected lines.
    rejected_text = F.when(F.col("outcome") == csv_lines.REJECTED, F.col("raw_line"))
    parsed = materialize(
        _read_parsed_lines(spark, data_dir, line_format).withColumn(
            "raw_line", rejected_text
        )
    )
    path = f"{folder}/{line_format.source}"
    accepted = csv_lines.get_accepted_rows(parsed, line_format)
    rejected = csv_lines.get_rejected_lines(parsed, line_format)
    typed_table, _ = run_concurrently(
        spark,
        lambda: tables.write_parquet(accepted, path),
        lambda: tables.write_parquet(rejected, f"{path}_quarantine"),
    )
    return typed_table


def _read_parsed_lines(
    spark: SparkSession, data_dir: str, line_format: LineFormat
) -> DataFrame:
    return csv_lines.parse_lines(
        tables.read_table(spark, data_dir, line_format.table), line_format
    )
