"""Full-scan schema inference, with value counts by type for each column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from tillwatch.functions.basics import column
from tillwatch.functions.parsing import parse_decimal, parse_integer, parse_timestamp
from tillwatch.sources.literals import pad_groups

_VALUE_TYPES = ("missing", "integer", "decimal", "time", "other")


def profile_value_types(df: DataFrame) -> DataFrame:
    """Count each string column's values by type and infer a type compatible with all of them.

    Each value counts towards the first matching type. Empty or all-null columns are ``double``.
    """
    column_names = df.columns
    text = F.col("text")
    value_type = (
        F.when(text.isNull(), "missing")
        .when(parse_integer(text).isNotNull(), "integer")
        .when(parse_decimal(text).isNotNull(), "decimal")
        .when(parse_timestamp(text).isNotNull(), "time")
        .otherwise("other")
    )
    type_counts = (
        df.unpivot([], [column(name) for name in column_names], "column_name", "text")
        .groupBy("column_name", value_type.alias("kind"))
        .count()
    )
    count_exprs = [
        F.sum(F.when(F.col("kind") == type_name, F.col("count")).otherwise(0)).alias(
            f"n_{type_name}"
        )
        for type_name in _VALUE_TYPES
    ]
    n_integer, n_decimal, n_time, n_other = (
        F.col(f"n_{type_name}") for type_name in _VALUE_TYPES[1:]
    )
    inferred_type = (
        F.when((n_integer > 0) & (n_decimal + n_time + n_other == 0), "bigint")
        .when(n_time + n_other == 0, "double")
        .when(n_integer + n_decimal + n_other == 0, "timestamp")
        .otherwise("string")
    )
    return (
        pad_groups(type_counts, ["column_name"], zip(column_names))
        .groupBy("column_name")
        .agg(*count_exprs)
        .withColumn("inferred_type", inferred_type)
    )


def infer_schema(df: DataFrame) -> StructType:
    """Infer a schema from all values in a DataFrame of string columns."""
    inferred_types = dict(
        profile_value_types(df).select("column_name", "inferred_type").collect()
    )
    return StructType(
        [
            StructField(name, DataType.fromDDL(inferred_types[name]))
            for name in df.columns
        ]
    )
