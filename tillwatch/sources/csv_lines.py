"""Line-by-line CSV parsing that quarantines malformed lines instead of failing the load.

The input has one row per line: ``line_id``, ``file_name`` and ``raw_line``. Every line is either
skipped (empty or a header), accepted, or rejected with a reason.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tillwatch.functions.parsing import is_unparseable, null_if_missing, parse_as
from tillwatch.sources import schemas
from tillwatch.sources.csv_files import with_row_numbers

SKIPPED = "skipped"
ACCEPTED = "accepted"
REJECTED = "rejected"

_LINE_COLUMNS = schemas.LINE_SCHEMA.names

# A field and its trailing comma. Possessive quantifiers keep matching linear on long lines.
_FIELD_PATTERN = r'((?:[^,"]++|"[^"]*+")*+),'


@dataclass(frozen=True)
class LineFormat:
    """A CSV record format: its source table, ordered field schema and row ID column."""

    source: str
    table: schemas.TableSpec
    fields: StructType
    id_column: str

    @property
    def header(self) -> str:
        return ",".join(self.fields.names)


USER_FORMAT = LineFormat("users", schemas.USER_LINES, schemas.USER_SCHEMA, "line_id")
TRANSACTION_FORMAT = LineFormat(
    "transactions", schemas.TRANSACTION_LINES, schemas.TRANSACTION_SCHEMA[1:], "tx_id"
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into one row per line, with IDs increasing in file order."""
    scan_df = spark.read.text(path).withColumn(
        "file_name", F.col("_metadata.file_name")
    )
    return with_row_numbers(scan_df, "line_id").select(
        "line_id", "file_name", F.col("value").alias("raw_line")
    )


def parse_lines(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Parse each line into typed fields, adding its ``outcome`` and any rejection ``reason``."""
    fields = line_format.fields
    raw_fields = F.col("texts")
    typed_columns = [
        parse_as(raw_fields[field.name], field.dataType).alias(field.name)
        for field in fields
    ]
    parse_errors = [
        F.when(
            is_unparseable(raw_fields[field.name], F.col(field.name)),
            f"bad_{field.name}",
        )
        for field in fields
        if field.dataType != StringType()
    ]
    outcome = (
        F.when(F.col("skipped"), SKIPPED)
        .when(F.col("reason").isNull(), ACCEPTED)
        .otherwise(REJECTED)
    )
    return (
        _split_lines(lines, line_format)
        .select("*", _prevent_inlining(*typed_columns))
        .withColumn("reason", F.coalesce(F.col("fault"), *parse_errors))
        .withColumn("outcome", outcome)
        .drop("skipped", "texts", "fault")
    )


def get_accepted_rows(parsed_df: DataFrame, line_format: LineFormat) -> DataFrame:
    """Return the accepted, typed rows from the output of :func:`parse_lines`."""
    return parsed_df.filter(F.col("outcome") == ACCEPTED).select(
        F.col("line_id").alias(line_format.id_column), *line_format.fields.names
    )


def get_rejected_lines(parsed_df: DataFrame, line_format: LineFormat) -> DataFrame:
    """Return the lines to quarantine from the output of :func:`parse_lines`."""
    return parsed_df.filter(F.col("outcome") == REJECTED).select(
        F.lit(line_format.source).alias("source"),
        "line_id",
        "file_name",
        "raw_line",
        "reason",
    )


def extract_raw_fields(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Return the raw string fields of all well-formed data lines, with missing values as null."""
    tokenized_df = _split_lines(lines, line_format)
    return tokenized_df.filter(~F.col("skipped") & F.col("fault").isNull()).select(
        "texts.*"
    )


def _split_lines(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Tokenize lines into the ``texts`` struct, adding ``skipped`` and any structural ``fault``."""
    line = F.col("raw_line")
    tokens = F.col("pieces")
    field_names = line_format.fields.names
    is_skipped = line.isin("", line_format.header)
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    raw_tokens = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN))
    tokens_expr = (
        F.when(is_skipped, F.array())
        .when(~line.contains('"'), F.split(line, ","))
        .when(quote_count % 2 == 0, F.transform(raw_tokens, _unquote))
    )
    has_extra_fields = F.size(tokens) > len(field_names)
    format_error = F.when(tokens.isNull(), "open_quote").when(
        has_extra_fields, "surplus_fields"
    )
    raw_fields = [
        null_if_missing(F.get(tokens, index)).alias(name)
        for index, name in enumerate(field_names)
    ]
    new_columns = (
        is_skipped.alias("skipped"),
        format_error.alias("fault"),
        F.struct(raw_fields).alias("texts"),
    )
    return lines.withColumn("pieces", tokens_expr).select(
        *_LINE_COLUMNS, _prevent_inlining(*new_columns)
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
        field
    )


def _prevent_inlining(*columns: Column) -> Column:
    """Emit columns through a generator so downstream filters cannot inline and re-evaluate them."""
    return F.inline(F.array(F.struct(*columns)))
