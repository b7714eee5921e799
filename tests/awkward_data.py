"""Generate a small test dataset of edge cases.

All names, addresses and malformed lines are synthetic. The data is skewed: one user and one card
each account for a third of the transactions. It also has tied timestamps, ids that overlap across
splits, and nulls in any value.
"""

import csv
import io
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillwatch.models.inputs import CATEGORICAL_FEATURES, USER_MODEL_FEATURES
from tillwatch.sources import schemas

HOT_USER, HOT_CARD = 2**40, "wallet"

_START = datetime(2025, 3, 8, 23, tzinfo=UTC)
_COUNTRIES = ["US", "US", "DE", "DE", "us", "DE ", "NA", "unknown", "", None]
_TEXTS = {
    "email": [
        *[
            "Ana77@Mail.example",
            "bo@mail.example ",
            "no-at-sign",
            "a@b@c",
            "ends@",
            "UNKNOWN",
        ],
        *["x٣²@ñ.example", "ÉVA@mail.example", "unknown@mail.example", "", None],
    ],
    "gender": ["f", "m", "F", " m", "\U0001f600", "￮", None],
    "reg_country": _COUNTRIES,
    "traffic_type": ["ads", "organic", "#tag", "null", None],
    "status": [
        "success",
        "success",
        "fail",
        "fail",
        "Approved",
        "FAIL",
        "success ",
        "",
        None,
    ],
    "error_group": [
        *[
            None,
            None,
            None,
            "no funds",
            "Invalid CVV",
            "cvv",
            'said "no", twice',
            "back\\slash\\",
        ],
        *[
            "two\nlines",
            "dos\r\nlines",
            "lone\rreturn",
            '\\"',
            " padded ",
            "long, " * 900,
        ],
    ],
    "card_holder": [
        *[
            "ANA DIAZ",
            " Bo  Lee",
            "Éva Kiss",
            "ana\tdiaz",
            "   ",
            "Valued Customer",
            "no name",
        ],
        *["cardholder ", "UNKNOWN", "unknown", "", None],
    ],
    "card_type": ["debit", "credit", "PREPAID", "virtual", "prepaid ", "unknown", None],
    "card_country": _COUNTRIES,
    "payment_country": _COUNTRIES,
    "transaction_type": ["card", "card", "wallet", "Card", None],
}
_AMOUNTS = [
    0.0,
    -0.0,
    1.99,
    2.0,
    9.99,
    10.0,
    -5.0,
    0.1 + 0.2,
    1e-7,
    12345678.9,
    float("nan"),
    None,
]
_EDGE_CASE_TIMESTAMPS = [
    *["2025-03-09", " 2025-03-09 02:30:00 ", "2025-03-09T02:30:00.123456789+05:30"],
    *[
        "2025-03-09 02:30:00-00:45",
        "2025-03-09T02:30:00+23:59",
        "2024-02-29T00:00:00.5Z",
    ],
    *[
        "2025-02-29",
        "2025-03-09 24:00:00",
        "2025-03-09 10:00:60",
        "2025-3-9",
        "2025-03-09Z",
    ],
    *[
        "2025-03-09 10:00",
        "2025-03-09t10:00:00",
        "2025-03-09 10:00:00.",
        "0000-01-01",
        "now",
    ],
    *[
        "2025-03-09 10:00:00.1234567890",
        "2025-03-09 10:00:00+0530",
        "٢٠٢٥-03-09",
        "\t2025-03-09",
    ],
]
_EDGE_CASE_NUMBERS = [
    *[
        "+7",
        " 7 ",
        "-0",
        "007",
        "7.0",
        "7.",
        ".5",
        "1e3",
        "1E+400",
        "1d",
        "0x10",
        "Infinity",
        "٧",
    ],
    *[
        "9223372036854775807",
        "9223372036854775808",
        "3000000000",
        " ",
        "#N/A N/A",
        " NA",
        "nan",
    ],
]


def generate_tables(seed: int = 0) -> dict[str, pa.Table]:
    rng = random.Random(seed)
    train_ids = [HOT_USER, *range(-2, 90)]
    test_ids = list(range(80, 130))
    train_transactions = [
        _make_transaction(rng, tx, train_ids) for tx in rng.sample(range(999), 400)
    ]
    train_transactions += [
        {**row, "tx_id": 1000 + row["tx_id"]} for row in train_transactions[:15]
    ]
    feed = [
        {
            "change_id": n,
            "changed_at": _START,
            **_make_transaction(rng, rng.randrange(150), train_ids),
        }
        for n in rng.sample(range(500), 60)
    ]
    return {
        "train_users": table(
            [_make_user(rng, n) for n in train_ids], schemas.USER_SCHEMA
        ),
        "test_users": table(
            [_make_user(rng, n) for n in test_ids], schemas.USER_SCHEMA[:-1]
        ),
        "train_transactions": table(train_transactions, schemas.TRANSACTION_SCHEMA),
        "test_transactions": table(
            [_make_transaction(rng, tx, test_ids) for tx in range(200)],
            schemas.TRANSACTION_SCHEMA,
        ),
        "transaction_feed": table(feed + feed[:10], schemas.FEED_SCHEMA),
        "merged_export": table(
            [_make_export_row(rng, tx) for tx in range(300)], schemas.MERGED_SCHEMA
        ),
        "user_lines": _make_csv_lines(
            rng, [_make_user(rng, rng.randrange(60)) for _ in range(150)]
        ),
        "transaction_lines": _make_csv_lines(
            rng, [_make_transaction(rng, 0, range(60)) for _ in range(300)]
        ),
        "model_trees": table(_make_trees(rng), schemas.TREE_SCHEMA),
    }


def table(rows: list[dict], schema) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def write_tables(
    data_dir: Path, tables: dict[str, pa.Table], num_files: int = 2
) -> None:
    for name, rows in tables.items():
        for part in range(num_files):
            append_parquet_file(
                data_dir,
                name,
                rows.take(pa.array(range(part, len(rows), num_files), pa.int64())),
            )


def append_parquet_file(data_dir: Path, table_name: str, rows: pa.Table) -> None:
    path = data_dir / f"{table_name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, path / f"part-{len(list(path.iterdir()))}.parquet")


def _random_timestamp(rng):
    seconds = rng.choice([0, 0, 300, 600, 600.000001, 1200, rng.uniform(0, 4e5)])
    return rng.choices([_START + timedelta(seconds=seconds), None], [9, 1])[0]


def _make_row(rng, schema, **values):
    return {
        name: values[name] if name in values else rng.choice(_TEXTS[name])
        for name in schema.names
    }


def _make_user(rng, id_user):
    values = {
        "id_user": id_user,
        "timestamp_reg": _random_timestamp(rng),
        "is_fraud": int(rng.random() < 0.2),
    }
    return _make_row(rng, schemas.USER_SCHEMA, **values)


def _make_transaction(rng, tx_id, user_ids):
    id_user = rng.choices(
        [HOT_USER, None, 777, rng.choice(user_ids[:-8])], [10, 3, 1, 16]
    )[0]
    card = rng.choices(
        [HOT_CARD, None, "", f"card{rng.randrange(250)}"], [30, 8, 1, 51]
    )[0]
    values = {
        "timestamp_tr": _random_timestamp(rng),
        "amount": rng.choice(_AMOUNTS),
        "card_mask_hash": card,
    }
    return _make_row(
        rng, schemas.TRANSACTION_SCHEMA, tx_id=tx_id, id_user=id_user, **values
    )


def _make_export_row(rng, tx_id):
    row = _make_user(rng, None) | _make_transaction(rng, tx_id, range(50))
    for column in ("timestamp_tr", "timestamp_reg"):
        iso_timestamp = row[column] and row[column].isoformat(rng.choice("T "))
        row[column] = (
            rng.choice([*_EDGE_CASE_TIMESTAMPS, "", "2025-03-09\n"])
            if rng.random() < 0.25
            else iso_timestamp
        )
    return row | {"is_fraud": rng.choice([0, 0, 0, 0, 1, None])}


def _make_csv_lines(rng, rows):
    columns = [column for column in rows[0] if column != "tx_id"]
    lines = []
    for row in rows:
        texts = ("" if row[column] is None else str(row[column]) for column in columns)
        fields = [" ".join(text.splitlines()) for text in texts]
        for index, column in enumerate(columns):
            if column not in _TEXTS and rng.random() < 0.12:
                fields[index] = rng.choice(
                    _EDGE_CASE_TIMESTAMPS
                    if "timestamp" in column
                    else _EDGE_CASE_NUMBERS
                )
        fields = rng.choices(
            [fields, fields[:3], [*fields, ""], [*fields, "x"]], [20, 1, 1, 1]
        )[0]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        line = buffer.getvalue()
        lines += rng.choices(
            [line, f'"{line}', "", " ", ",".join(columns)], [30, 1, 1, 1, 1]
        )
    rows = [
        {"line_id": line_id, "file_name": f"file{line_id // 70}.csv", "raw_line": line}
        for line_id, line in enumerate(lines + lines[:5])
    ]
    return table(rows, schemas.LINE_SCHEMA)


def _make_trees(rng):
    def build_subtree(nodes, depth, cover):
        node = {"node": len(nodes), "cover": cover}
        nodes.append(node)
        if depth == 4 or cover < 2 or rng.random() < 0.15:
            node["leaf_value"] = rng.uniform(-1, 1)
            return node["node"]
        node["feature"] = feature = rng.choice(USER_MODEL_FEATURES[1:])
        if feature in CATEGORICAL_FEATURES:
            node["categories"] = rng.sample(sorted(set(_TEXTS[feature]) - {None}), 2)
        else:
            node["threshold"] = rng.choice([0.0, 0.5, 1.0, 2.0, 7.77])
        left_cover = rng.randrange(1, cover)
        node["left_child"] = build_subtree(nodes, depth + 1, left_cover)
        node["right_child"] = build_subtree(nodes, depth + 1, cover - left_cover)
        return node["node"]

    trees = []
    for fold in range(1, 6):
        for boost_round in range(1, 4 + fold):
            build_subtree(nodes := [], 0, 500)
            trees.append({"fold": fold, "boost_round": boost_round, "nodes": nodes})
    rng.shuffle(trees)
    return [{"tree_id": tree_id, **tree} for tree_id, tree in enumerate(trees)]
