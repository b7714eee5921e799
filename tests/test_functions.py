"""Tests for row-level column expressions. All names and addresses are synthetic."""

from datetime import UTC, datetime
from functools import partial

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tests.support import override_spark_conf
from tillwatch.functions import basics, geography, parsing, payments, times
from tillwatch.sources.literals import create_small_dataframe


def assert_expression_results(spark, expression, input_types, expected):
    """Apply the expression to each key of ``expected`` and compare with its value."""
    input_rows = [key if isinstance(key, tuple) else (key,) for key in expected]
    df = create_small_dataframe(
        spark,
        input_rows,
        ", ".join(f"c{n} {dtype}" for n, dtype in enumerate(input_types)),
    )
    values = (
        df.select(expression(*map(F.col, df.columns))).toArrow().column(0).to_pylist()
    )
    assert dict(zip(expected, values, strict=True)) == expected


def utc_datetime(*parts):
    return datetime(*parts, tzinfo=UTC)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_parses_supported_timestamp_formats_in_any_session_time_zone(spark, zone):
    valid_cases = {
        "2025-03-09": utc_datetime(2025, 3, 9),
        " 2025-03-09 02:30:00 ": utc_datetime(2025, 3, 9, 2, 30),
        "2025-03-09T02:30:00Z": utc_datetime(2025, 3, 9, 2, 30),
        "2025-03-09T02:30:00.9999999": utc_datetime(2025, 3, 9, 2, 30, 0, 999999),
        "2025-03-09T12:30:00.5+05:45": utc_datetime(2025, 3, 9, 6, 45, 0, 500000),
        "2025-03-09T06:30:00-00:45": utc_datetime(2025, 3, 9, 7, 15),
        "2025-03-09T23:59:00+23:59": utc_datetime(2025, 3, 9),
        "2024-02-29": utc_datetime(2024, 2, 29),
        "1582-10-10": utc_datetime(1582, 10, 10),
    }
    invalid_inputs = [
        *[
            None,
            "",
            "2025",
            "2025-3-9",
            "2025-02-29",
            "2025-03-09 24:00:00",
            "2025-03-09 10:00",
        ],
        *[
            "2025-03-09Z",
            "2025-03-09\n",
            "2025-03-09 10:00:00+24:00",
            "20250309T010203",
            "now",
        ],
    ]
    with override_spark_conf(spark, {"spark.sql.session.timeZone": zone}):
        assert_expression_results(
            spark,
            parsing.parse_timestamp,
            ["string"],
            valid_cases | dict.fromkeys(invalid_inputs),
        )


def test_parse_timestamp_accepts_additional_formats(spark):
    assert_expression_results(
        spark,
        lambda text: parsing.parse_timestamp(
            text, ["yyyyMMdd'T'HHmmss", "dd/MM/yyyy HH:mm"]
        ),
        ["string"],
        {
            "20240101T010203": utc_datetime(2024, 1, 1, 1, 2, 3),
            "31/01/2025 10:00": utc_datetime(2025, 1, 31, 10),
            "2025-01-31": utc_datetime(2025, 1, 31),
            "31/02/2025 10:00": None,
        },
    )


def test_strict_parsing_accepts_null_but_raises_on_malformed_input(spark):
    def parse_strict(text):
        return parsing.parse_as(text, TimestampType(), strict=True)

    assert_expression_results(
        spark,
        parse_strict,
        ["string"],
        {None: None, "2025-01-01": utc_datetime(2025, 1, 1)},
    )
    with pytest.raises(SparkRuntimeException, match="Cannot read 'soon' as timestamp"):
        create_small_dataframe(spark, [("soon",)], "text string").select(
            parse_strict(F.col("text"))
        ).collect()


def test_numeric_parsing_accepts_only_in_range_ascii_numbers(spark):
    integers = {
        " +07 ": 7,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
    }
    assert_expression_results(
        spark,
        parsing.parse_integer,
        ["string"],
        integers | dict.fromkeys(["7.0", "٧", "\t7"]),
    )
    decimals = {"1e3": 1000.0, ".5": 0.5, "-5.": -5.0}
    invalid_inputs = ["1e400", "1d", "Infinity", "0x1p3", ".", "1,5"]
    assert_expression_results(
        spark,
        parsing.parse_decimal,
        ["string"],
        decimals | dict.fromkeys(invalid_inputs),
    )


def test_missing_value_tokens_match_exactly_and_are_configurable(spark):
    assert_expression_results(
        spark,
        parsing.null_if_missing,
        ["string"],
        {"NA": None, "na": "na", " NA": " NA"},
    )
    null_if_empty = partial(parsing.null_if_missing, tokens=[""])
    assert_expression_results(spark, null_if_empty, ["string"], {"NA": "NA", "": None})


def test_date_parts_use_utc_before_and_after_epoch(spark):
    sunday_night = utc_datetime(2024, 1, 7, 23, 59, 59, 999999)
    pre_epoch = utc_datetime(1969, 12, 22, 5, 30)
    with override_spark_conf(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        assert_expression_results(
            spark,
            times.hour_of_day,
            ["timestamp"],
            {sunday_night: 23, pre_epoch: 5, None: None},
        )
        assert_expression_results(
            spark,
            times.day_of_week,
            ["timestamp"],
            {sunday_night: 6, pre_epoch: 0, None: None},
        )
        assert_expression_results(
            spark,
            times.start_of_hour,
            ["timestamp"],
            {pre_epoch: utc_datetime(1969, 12, 22, 5)},
        )


def test_null_country_counts_as_mismatch(spark):
    def get_mismatch_score(*countries):
        return geography.geo_mismatch_flags(*countries)["geo_mismatch_score"]

    scores = {("US", "US", "US"): 0, ("US", "US", "us"): 2, (None, None, None): 3}
    assert_expression_results(spark, get_mismatch_score, ["string"] * 3, scores)


def test_is_fail_and_not_approved_status_flags(spark):
    assert_expression_results(
        spark,
        payments.is_fail,
        ["string"],
        {"fail": 1, "FAIL": 0, "pending": 0, None: 0},
    )
    assert_expression_results(
        spark,
        payments.not_approved,
        ["string"],
        {"Approved": 0, "success ": 1, None: 1},
    )


def test_amount_features(spark):
    assert_expression_results(
        spark,
        payments.is_micro_payment,
        ["double"],
        {1.99: 1, 2.0: 0, -3.0: 1, None: 0},
    )
    assert_expression_results(
        spark,
        payments.is_round_amount,
        ["double"],
        {-3.0: 1, 1e300: 1, 0.5: 0, None: 0},
    )
    ratios = {(1.0, 0.0, 1): 1000.0, (1.0, -0.001, 1): None, (1.0, 0.0, 0): None}
    assert_expression_results(
        spark, payments.ratio_to_mean, ["double", "double", "int"], ratios
    )


def test_numeric_edge_cases_do_not_raise(spark):
    assert_expression_results(
        spark, basics.safe_rate, ["int", "int"], {(0, 0): 0.0, (1, 4): 0.25}
    )
    assert_expression_results(
        spark, basics.log_scale, ["double"], {0.0: 0.0, -1.0: None, -2.0: None}
    )
    assert_expression_results(
        spark, basics.sigmoid, ["double"], {0.0: 0.5, -1e6: 0.0, 1e6: 1.0}
    )
