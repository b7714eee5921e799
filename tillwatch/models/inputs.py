"""Feature column selection and ordinal encoding of categorical features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType

from tillwatch.operators.joins import lookup_join
from tillwatch.operators.profiling import unpivot_categories
from tillwatch.operators.running import with_running_totals, sum_before
from tillwatch.operators.slicing import Slicing
from tillwatch.operators.user_features import NUMERIC_USER_FEATURES
from tillwatch.sources.literals import create_small_dataframe
from tillwatch.workspace import materialize

LABEL = "is_fraud"

# User ID, registration time and email address are deliberately excluded from the features.
NON_FEATURE_COLUMNS = ("split", "id_user", "timestamp_reg", "email", LABEL, "fold")
CATEGORICAL_FEATURES = (
    "gender",
    "reg_country",
    "traffic_type",
    "card_type",
    "transaction_type",
)
USER_MODEL_FEATURES = (*NUMERIC_USER_FEATURES, *CATEGORICAL_FEATURES)

CATEGORY_SCHEMA = "feature string, value string, code int"

MAX_BROADCAST_CATEGORIES = 100_000


def get_feature_columns(features: DataFrame) -> list[str]:
    """Return the string, numeric and boolean columns, excluding :data:`NON_FEATURE_COLUMNS`."""
    supported_types = (StringType, NumericType, BooleanType)
    names = (
        field.name
        for field in features.schema
        if isinstance(field.dataType, supported_types)
    )
    return [name for name in names if name not in NON_FEATURE_COLUMNS]


def get_string_columns(df: DataFrame, names: Sequence[str]) -> list[str]:
    """Return the string columns among ``names``, which are treated as categorical."""
    return [name for name in names if isinstance(df.schema[name].dataType, StringType)]


def build_category_mapping(
    train: DataFrame, columns: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Return ``(feature, value, code)``, indexing each column from 0 in code point order."""
    if not columns:
        return create_small_dataframe(train.sparkSession, [], CATEGORY_SCHEMA)
    categories = materialize(unpivot_categories(train, columns, []).distinct())
    slicing = Slicing.measure(categories, ["feature"], [F.col("value")])
    indexed = with_running_totals(categories, slicing, {"code": sum_before(F.lit(1))})
    return indexed.withColumn("code", F.col("code").cast("int"))


def encode_categories(
    df: DataFrame,
    category_mapping: DataFrame,
    columns: Sequence[str] = CATEGORICAL_FEATURES,
    max_broadcast: int = MAX_BROADCAST_CATEGORIES,
) -> DataFrame:
    """Replace each column with ``<column>_code``, which is null for null or unseen values."""
    can_broadcast = category_mapping.count() <= max_broadcast
    encoded = df
    for name in columns:
        codes = category_mapping.filter(F.col("feature") == name).select(
            "value", "code"
        )
        codes = codes.toDF(name, f"{name}_code")
        if can_broadcast:
            encoded = encoded.join(F.broadcast(codes), name, "left")
        else:
            encoded = lookup_join(
                encoded, codes, Slicing.measure(df, [name], [F.col("id_user")])
            )
    return encoded.drop(*columns)
