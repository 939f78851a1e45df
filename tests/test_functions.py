"""Tests for column expressions, checked against Python and NumPy arithmetic and date handling."""

from __future__ import annotations

from datetime import date

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from lanegauge.functions import bands, dates, rates, text
from lanegauge.functions.delivery import payment_bucket
from lanegauge.functions.logic import is_not_null_and_not_in
from lanegauge.period import key_to_date
from lanegauge.reports.cleaning import normalize_payment
from tests.support import settings


@pytest.fixture
def evaluate(spark):
    """Apply a column function to lists of values."""

    def run(function, *columns):
        df = spark.createDataFrame(
            pa.table({f"c{i}": values for i, values in enumerate(columns)})
        )
        return [
            value for (value,) in df.select(function(*map(col, df.columns))).collect()
        ]

    return run


def test_key_date_accepts_only_valid_eight_digit_dates(evaluate):
    keys = [
        year * 10000 + mmdd
        for year in (999, 1000, 1582, 1900, 2023, 2024)
        for mmdd in range(1400)
    ]
    keys += [0, -20240101, 99991231, 100000101, 2**31 - 1]

    def expected(key):
        try:
            return key_to_date(key) if len(str(key)) == 8 else None
        except ValueError:
            return None

    assert evaluate(dates.key_date, pa.array(keys, pa.int32())) == [
        expected(key) for key in keys
    ]


def test_date_key_ignores_session_time_zone(spark, evaluate):
    timestamps = ["2024-01-31 23:59:59.999999", "2024-02-01 00:00:00", None]
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Kiritimati"}):
        keys = evaluate(lambda ts: dates.date_key(ts.cast("timestamp_ntz")), timestamps)
    assert keys == [20240131, 20240201, None]


def test_seconds_between_ignores_dst_transition(spark, evaluate):
    def elapsed(start, end):
        return dates.seconds_between(
            start.cast("timestamp_ntz"), end.cast("timestamp_ntz")
        )

    with settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        assert evaluate(
            elapsed, ["2024-03-31 01:30:00"], ["2024-03-31 02:30:00.5"]
        ) == [3600.5]


def test_day_label_passes_invalid_dates_through(evaluate):
    keys = ["20240105", "20240229", "20230229", "20241399", "00000000"]
    assert evaluate(dates.day_label, keys) == ["05 Jan", "29 Feb", *keys[2:]]


def test_weeks_start_on_monday_across_year_boundary(evaluate):
    days = [date(2023, 12, 31), date(2024, 1, 1), date(2025, 1, 1)]
    assert evaluate(dates.week_start, days) == [
        date(2023, 12, 25),
        days[1],
        date(2024, 12, 30),
    ]


def test_parse_number_accepts_only_finite_decimals(evaluate):
    valid = {
        "3": 3,
        "007": 7,
        "3.5": 3.5,
        "5.": 5,
        ".25": 0.25,
        "+4": 4,
        "-2": -2,
        "1E2": 100,
    }
    valid |= {"\xa07\t": 7, "12345678901234": 12345678901234, "1e-999": 0}
    # Synthetic malformed values.
    invalid = [
        "",
        ".",
        "-",
        "abc",
        "12d",
        "1f",
        "0x1F",
        "0x1p3",
        "1,204",
        "1 2",
        "1e",
        "45%",
    ]
    invalid += [
        "inf",
        "Infinity",
        "NaN",
        "1e999",
        "\x015",
        "\N{ARABIC-INDIC DIGIT THREE}",
        None,
    ]
    parsed = text.parse_number("c0")
    assert evaluate(lambda _: parsed, list(valid)) == list(valid.values())
    assert evaluate(lambda _: parsed, invalid) == [None] * len(invalid)


def test_missing_tokens_are_matched_exactly(evaluate):
    non_missing = [" NA", "na", "none", " ", "0"]
    values = [*text.MISSING_TOKENS, *non_missing]
    assert (
        evaluate(text.null_if_missing, values)
        == [None] * len(text.MISSING_TOKENS) + non_missing
    )


def test_strip_space_removes_only_unicode_whitespace(evaluate):
    no_space = "\N{ZERO WIDTH SPACE}x"
    assert evaluate(text.strip_space, [f"{text.WHITE_SPACE}a b\n", no_space]) == [
        "a b",
        no_space,
    ]


def test_build_and_load_normalize_payment_types_differently(evaluate):
    payments = ["PREPAID", " prepaid", "Cod\t", "pos", None]
    assert evaluate(payment_bucket, payments) == ["prepaid", "cod", "cod", "cod", "cod"]
    assert evaluate(normalize_payment, payments) == [
        "Prepaid",
        "Prepaid",
        "COD",
        None,
        None,
    ]


def test_not_in_check_rejects_null_even_with_empty_list(evaluate):
    assert evaluate(lambda code: is_not_null_and_not_in(code, []), ["A", None]) == [
        True,
        False,
    ]


def test_percentages_are_uncapped_and_zero_for_non_positive_denominator(evaluate):
    numerators = [1.0, 1.0, 5.0, 5.0, 3.0, 1.0]
    denominators = [3.0, 32.0, 0.0, -1.0, 2.0, 20000.0]
    assert evaluate(rates.table_pct, numerators, denominators) == [
        33.33,
        3.12,
        0,
        0,
        150,
        0,
    ]
    assert evaluate(rates.headline_pct, numerators, denominators) == [
        33.33,
        3.12,
        0,
        0,
        150,
        0.01,
    ]


def test_rounding_matches_numpy_and_python_near_ties(evaluate):
    grid = np.meshgrid(
        np.arange(-50.0, 1500.0), [7.0, 32.0, 160.0, 800.0, 4000.0, 20000.0]
    )
    numerators, denominators = (axis.ravel() for axis in grid)
    percents = numerators / denominators * 100
    assert (
        evaluate(rates.table_pct, numerators, denominators)
        == np.round(percents, 2).tolist()
    )
    assert evaluate(rates.headline_pct, numerators, denominators) == [
        round(p, 2) for p in percents.tolist()
    ]


@pytest.mark.parametrize("decimals", [0, 1, 2])
def test_format_fixed_point_matches_python(evaluate, decimals):
    numbers = [hundredths / 100 for hundredths in range(-300, 3000)] + [
        1234567.5,
        -12345.25,
    ]
    actual = evaluate(
        lambda value: rates.format_fixed_point(value, decimals, grouped=True), numbers
    )
    assert actual == [f"{number:,.{decimals}f}" for number in numbers]


def test_plain_number_round_trips_exactly(evaluate):
    numbers = [0.1, 1e-9, 1e7, -10000000.000000002, 123456789012.25, 1e22, 1e300]
    formatted = evaluate(rates.plain_number, numbers)
    assert list(map(float, formatted)) == numbers
    assert formatted[2:5] == ["10000000.0", "-10000000.000000002", "123456789012.25"]


@pytest.mark.parametrize(
    ("band", "grades"),
    [
        (
            bands.breach_band,
            {-1: "good", 5: "good", 5.01: "warn", 10: "warn", 10.01: "bad"},
        ),
        (bands.zrto_band, {1.5: "good", 1.51: "warn", 3: "warn", 3.01: "bad"}),
        (
            bands.success_band,
            {-1: "bad", 49.99: "bad", 50: "warn", 69.99: "warn", 70: "good"},
        ),
        (bands.volume_band, {-1: "active", 0.5: "active"}),
    ],
)
def test_bands_at_threshold_boundaries(evaluate, band, grades):
    values = [0.0, None, float("nan"), *map(float, grades)]
    assert evaluate(band, values) == ["none"] * 3 + list(grades.values())
