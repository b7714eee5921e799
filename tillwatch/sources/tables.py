"""Read input tables from a data directory and write Parquet output.

A table ``name`` is read from ``<name>.parquet``, falling back to ``<name>.csv``. Either may be a
single file or a directory of files.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tillwatch.functions.parsing import parse_as
from tillwatch.sources import folders, schemas
from tillwatch.sources.csv_files import read_csv
from tillwatch.sources.csv_lines import read_lines

EXPORT_TIME_COLUMNS = ("timestamp_tr", "timestamp_reg")

# Session config listing extra Spark datetime patterns for parsing timestamps, separated by "|".
TIME_FORMATS_SETTING = "spark.tillwatch.timeFormats"


def read_table(
    spark: SparkSession,
    data_dir: str,
    spec: schemas.TableSpec,
    add_optional: bool = True,
) -> DataFrame:
    """Read an input table and conform it to ``spec``.

    CSV transactions without a ``tx_id`` use their row number across the files instead. Raw line
    tables contain the unparsed lines of their CSV files.
    """
    parquet_path, csv_path = (
        f"{data_dir}/{spec.name}.{suffix}" for suffix in ("parquet", "csv")
    )
    if folders.exists(spark, parquet_path):
        df = spark.read.parquet(parquet_path)
    elif not folders.exists(spark, csv_path):
        raise FileNotFoundError(
            f"{data_dir} has neither {spec.name}.parquet nor {spec.name}.csv"
        )
    elif spec.schema == schemas.LINE_SCHEMA:
        df = read_lines(spark, csv_path)
    else:
        row_number = "tx_id" if spec.schema.names[0] == "tx_id" else None
        formats = get_time_formats(spark)
        df = read_csv(
            spark, csv_path, spec.schema, row_number=row_number, time_formats=formats
        )
    return schemas.conform(df, spec, add_optional)


def read_users(
    spark: SparkSession,
    data_dir: str,
    split: str = "train",
    needs: Sequence[str] | None = None,
) -> DataFrame:
    """Read a split's users. Test labels are always null, even if the source table has them.

    If ``needs`` is given, only those columns, the ID and the label are required. Other missing
    columns are filled with null.
    """
    spec = schemas.USERS[split].needing(needs and ["id_user", "is_fraud", *needs])
    users = read_table(spark, data_dir, spec)
    return (
        users
        if split == "train"
        else users.withColumn("is_fraud", F.lit(None).cast("int"))
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``id_user`` and ``is_fraud`` for the training users."""
    return read_users(spark, data_dir, needs=["is_fraud"]).select("id_user", "is_fraud")


def read_transactions(
    spark: SparkSession,
    data_dir: str,
    split: str = "train",
    needs: Sequence[str] | None = None,
) -> DataFrame:
    """Read a split's transactions (payment attempts).

    If ``needs`` is given, only those columns, ``tx_id`` and ``id_user`` are required. Other missing
    columns are filled with null.
    """
    spec = schemas.TRANSACTIONS[split].needing(needs and ["tx_id", "id_user", *needs])
    return read_table(spark, data_dir, spec)


def read_merged_export(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Read the merged export and parse its timestamps.

    Invalid timestamps become null, or raise an error if ``strict`` is set.
    """
    formats = get_time_formats(spark)
    return read_table(spark, data_dir, schemas.MERGED_EXPORT).withColumns(
        {
            c: parse_as(F.col(c), TimestampType(), strict, formats)
            for c in EXPORT_TIME_COLUMNS
        }
    )


def get_time_formats(spark: SparkSession) -> list[str]:
    """Return the datetime patterns this session accepts in addition to ISO 8601."""
    return [
        pattern
        for pattern in spark.conf.get(TIME_FORMATS_SETTING, "").split("|")
        if pattern
    ]


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    folders.require_replaceable(df.sparkSession, path)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
