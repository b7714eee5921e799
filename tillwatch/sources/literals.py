"""Small DataFrames built from local Python rows, such as a model's nodes."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame via Arrow, which gives Spark size statistics and avoids Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def pad_groups(
    df: DataFrame, keys: Sequence[str], groups: Iterable[Sequence]
) -> DataFrame:
    """Add a null-filled row for each of ``groups`` so that aggregations include empty groups."""
    schema = StructType([StructField(key, df.schema[key].dataType) for key in keys])
    return df.unionByName(
        create_small_dataframe(df.sparkSession, groups, schema),
        allowMissingColumns=True,
    )
