from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cohortsmith import DateWindow, InvalidJobError
from cohortsmith.functions import numeric, temporal, text
from tests.support import collect_rows


@pytest.fixture
def evaluate(frame):
    """Return a helper that checks a column expression against `(*inputs, expected)` cases."""

    def assert_expression(expression, schema, *cases):
        actual = collect_rows(
            frame(schema, *(case[:-1] for case in cases)).select(expression)
        )
        assert actual == [case[-1:] for case in cases]

    return assert_expression


def test_ratio_rounds_in_double_precision_and_returns_zero_when_undefined(evaluate):
    evaluate(
        numeric.safe_ratio("num", "den"),
        "num bigint, den bigint",
        (1001, 2000, 0.5),
        (1, 16, 0.063),
        (-1, 16, -0.063),
        (1, 0, 0.0),
        (None, 3, 0.0),
        (3, None, 0.0),
        (2**62, 1, float(2**62)),
    )


def test_ratio_accepts_decimals_and_rounds_half_away_from_zero(evaluate):
    evaluate(
        numeric.safe_ratio("num", "den", scale=0),
        "num decimal(9, 1), den int",
        (Decimal(5), 2, 3.0),
        (Decimal(-5), 2, -3.0),
    )


def test_parse_instant_requires_full_iso_timestamp_with_timezone(evaluate):
    evaluate(
        temporal.parse_instant("text"),
        "text string",
        ("2026-03-05T12:00:00Z", datetime(2026, 3, 5, 12)),
        ("2026-03-05T12:00:00.25+05:30", datetime(2026, 3, 5, 6, 30, 0, 250_000)),
        ("2026-03-05T12:00:00-0600", datetime(2026, 3, 5, 18)),
        ("2026-03-05T12:00:00,5Z", datetime(2026, 3, 5, 12, 0, 0, 500_000)),
        ("20260305T120000+0100", datetime(2026, 3, 5, 11)),
        *(
            (invalid, None)
            for invalid in ("20260305T12:00:00Z", "20260305T120000", "20261305T120000Z")
        ),
        *(
            (invalid, None)
            for invalid in (
                "2026",
                "2026-03-05T12:00:00",
                "2026-03-05T12:00Z",
                "",
                None,
            )
        ),
        *(
            (invalid, None)
            for invalid in ("2026-02-30T12:00:00Z", " 2026-03-05T12:00:00Z")
        ),
    )


def test_local_date_handles_daylight_saving_time(evaluate):
    evaluate(
        temporal.local_date(temporal.parse_instant("text"), "America/Chicago"),
        "text string",
        ("2024-03-10T05:30:00Z", date(2024, 3, 9)),
        ("2024-07-10T05:30:00Z", date(2024, 7, 10)),
        ("1970-01-01T05:59:59.5Z", date(1969, 12, 31)),
    )


def test_elapsed_seconds_uses_wall_clock_time_and_truncates_toward_zero(evaluate):
    earlier = datetime(2026, 3, 8, 0, 0, 0, 900_000)
    later = datetime(2026, 3, 8, 0, 0, 2, 100_000)
    evaluate(
        temporal.elapsed_seconds("start", "stop"),
        "start timestamp_ntz, stop timestamp_ntz",
        (earlier, later, 1),
        (later, earlier, -1),
        (earlier, None, None),
        (datetime(2026, 3, 8, 1, 30), datetime(2026, 3, 8, 2, 30), 3600),
    )


def test_week_ending_returns_friday_on_or_after_date(evaluate):
    friday, saturday, next_friday = (date(2026, 3, day) for day in (13, 14, 20))
    evaluate(
        temporal.week_ending("day"),
        "day date",
        (friday, friday),
        (saturday, next_friday),
    )


def test_canonical_id_accepts_ascii_digits_of_any_length(evaluate):
    evaluate(
        text.canonical_id("raw"),
        "raw string",
        ("007", "7"),
        ("000", "0"),
        ("0" + "9" * 40, "9" * 40),
        *((invalid, None) for invalid in ("", "7 ", "7\n", "-7", "٣", "ivr", None)),
    )


def test_entity_day_key_propagates_nulls(evaluate):
    day = date(2026, 3, 5)
    evaluate(
        text.entity_day_key("id", F.col("day")),
        "id string, day date",
        ("007", day, "007-2026-03-05"),
        (None, day, None),
        ("7", None, None),
    )


@pytest.mark.parametrize("run_date", ["2026-03-07", "2026-03-12", date(2026, 3, 13)])
def test_run_window_spans_fifteen_days_ending_on_friday(run_date):
    assert DateWindow.for_run(run_date) == DateWindow("2026-02-27", "2026-03-13")


def test_date_window_rejects_invalid_date_format():
    with pytest.raises(InvalidJobError, match="yyyy-MM-dd"):
        DateWindow("03/05/2026", "2026-03-13")
