"""Schema definitions and validation for the input tables."""

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tillwatch.functions.parsing import TIME_FORMAT, parse_as


class SchemaError(ValueError):
    """Raised when an input is missing a required column or has an incompatible column type."""


@dataclass(frozen=True)
class TableSpec:
    """An input table's name and schema. Undeclared columns are allowed and passed through."""

    name: str
    schema: StructType
    optional: tuple[str, ...] = ()

    @property
    def required(self) -> list[str]:
        return [name for name in self.schema.names if name not in self.optional]

    def needing(self, columns: Iterable[str] | None) -> "TableSpec":
        """Return a spec in which every column not in ``columns`` is optional."""
        if columns is None:
            return self
        unused = [name for name in self.required if name not in columns]
        return replace(self, optional=(*self.optional, *unused))


def struct_of(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


USER_SCHEMA = struct_of(
    id_user=LongType(),
    timestamp_reg=TimestampType(),
    email=StringType(),
    gender=StringType(),
    reg_country=StringType(),
    traffic_type=StringType(),
    is_fraud=IntegerType(),
)

TRANSACTION_SCHEMA = struct_of(
    tx_id=LongType(),
    id_user=LongType(),
    timestamp_tr=TimestampType(),
    amount=DoubleType(),
    status=StringType(),
    error_group=StringType(),
    card_mask_hash=StringType(),
    card_holder=StringType(),
    card_type=StringType(),
    card_country=StringType(),
    payment_country=StringType(),
    transaction_type=StringType(),
)

# The merged export stores both timestamps as strings in mixed formats.
MERGED_SCHEMA = StructType(
    [
        (
            StructField(field.name, StringType())
            if field.dataType == TimestampType()
            else field
        )
        for field in [*TRANSACTION_SCHEMA, *USER_SCHEMA[1:]]
    ]
)

FEED_SCHEMA = StructType(
    [*struct_of(change_id=LongType(), changed_at=TimestampType()), *TRANSACTION_SCHEMA]
)

LINE_SCHEMA = struct_of(
    line_id=LongType(), file_name=StringType(), raw_line=StringType()
)

NODE_SCHEMA = struct_of(
    node=IntegerType(),
    feature=StringType(),
    threshold=DoubleType(),
    categories=ArrayType(StringType()),
    left_child=IntegerType(),
    right_child=IntegerType(),
    cover=LongType(),
    leaf_value=DoubleType(),
)

TREE_SCHEMA = struct_of(
    tree_id=LongType(),
    fold=IntegerType(),
    boost_round=IntegerType(),
    nodes=ArrayType(NODE_SCHEMA),
)

SPLITS = ("train", "test")

USERS = {
    "train": TableSpec("train_users", USER_SCHEMA),
    "test": TableSpec("test_users", USER_SCHEMA, optional=("is_fraud",)),
}
TRANSACTIONS = {
    split: TableSpec(f"{split}_transactions", TRANSACTION_SCHEMA) for split in SPLITS
}
MERGED_EXPORT = TableSpec(
    "merged_export",
    MERGED_SCHEMA,
    ("transaction_type", "gender", "traffic_type", "is_fraud"),
)
TRANSACTION_FEED = TableSpec("transaction_feed", FEED_SCHEMA)
USER_LINES = TableSpec("user_lines", LINE_SCHEMA)
TRANSACTION_LINES = TableSpec("transaction_lines", LINE_SCHEMA)
MODEL_TREES = TableSpec("model_trees", TREE_SCHEMA)


def require_columns(
    present: Iterable[str], required: Iterable[str], table_name: str
) -> None:
    """Raise :class:`SchemaError` if any required columns are missing, listing all of them."""
    present = list(present)
    missing = [name for name in required if name not in present]
    if missing:
        raise SchemaError(
            f"{table_name} lacks required columns {missing}; it has {present}"
        )


def conform(df: DataFrame, spec: TableSpec, add_optional: bool = True) -> DataFrame:
    """Validate ``df`` against ``spec`` and cast its columns to their declared types.

    NaN becomes null, missing optional columns are added as null, and extra columns are preserved.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    require_columns(actual_types, spec.required, spec.name)
    casts = {}
    for field in spec.schema:
        if field.name not in actual_types:
            if add_optional:
                casts[field.name] = F.lit(None).cast(field.dataType)
        elif (
            actual_types[field.name] != field.dataType or field.dataType == DoubleType()
        ):
            casts[field.name] = _cast_column(field, actual_types[field.name], spec.name)
    return df.withColumns(casts) if casts else df


def _cast_column(field: StructField, actual_type: DataType, table_name: str) -> Column:
    value = F.col(field.name)
    expected_type = field.dataType
    match actual_type, expected_type:
        case NumericType(), DoubleType():
            return F.nanvl(value.cast(expected_type), F.lit(None))
        case (
            (IntegralType(), IntegralType())
            | (ArrayType(), ArrayType())
            | (NullType(), _)
        ):
            return value.cast(expected_type)
        case StringType() | TimestampNTZType(), TimestampType():
            return parse_as(value.cast("string"), expected_type, strict=True)
        case TimestampType(), StringType():
            return F.date_format(value, TIME_FORMAT)
    raise SchemaError(
        f"{table_name}.{field.name} must be {expected_type.simpleString()}, not {actual_type.simpleString()}"
    )
