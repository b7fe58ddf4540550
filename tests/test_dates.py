"""Tests for strict and lenient date parsing and date arithmetic. The malformed dates are synthetic."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from shelflife import periods
from shelflife.functions.dates import date_parse_status, elapsed_days, parse_timestamp
from shelflife.functions.free_form_dates import parse_free_form_date
from shelflife.plans.quality.queries import read_dates, read_free_form_dates
from shelflife.policy import COMMON_DATE_FORMATS
from tests.support import assert_rows_equal, make_df, write_tables

PARSEABLE_DATES = {
    "2024-06-29": datetime(2024, 6, 29),
    "  2024-06-29 08:15:00 ": datetime(2024, 6, 29, 8, 15),
    "2024-06-29t08:15:00.5": datetime(2024, 6, 29, 8, 15, 0, 500_000),
    "2261-12-31T23:59:59.999999": datetime(2261, 12, 31, 23, 59, 59, 999_999),
    "1678-01-01": datetime(1678, 1, 1),
    "2023-10-01T00:30:00": datetime(2023, 10, 1, 0, 30),
    "2/29/2024": datetime(2024, 2, 29),
    "03/05/2021": datetime(2021, 3, 5),
    "MAY 05, 2021": datetime(2021, 5, 5),
    "sep 5, 2021": datetime(2021, 9, 5),
    "December 31, 1999": datetime(1999, 12, 31),
}
OUT_OF_RANGE_DATES = [
    "1677-12-31",
    "2262-01-01",
    "2/29/1900",
    "13/1/2021",
    "2024-06-29T24:00:00",
    "2024-06-29 08:15:60",
]
UNSUPPORTED_TIME_FORMATS = [
    "2024-06-29T08:15",
    "2024-06-29T08:15:00Z",
    "2024-06-29T08:15:00.",
    "2024-06-29 08:15:00.1234567",
]
UNSUPPORTED_DATE_FORMATS = [
    "2024",
    "2024-6-29",
    "6/29/24",
    "Sept 5, 2021",
    "May 5 2021",
    "6/1/2024\n",
    "\t6/1/2024",
    "٦/1/2024",
]


def test_strict_parsing(spark):
    expected = [
        *((text, timestamp, "readable") for text, timestamp in PARSEABLE_DATES.items()),
        *(
            (text, None, "unreadable")
            for text in OUT_OF_RANGE_DATES
            + UNSUPPORTED_TIME_FORMATS
            + UNSUPPORTED_DATE_FORMATS
        ),
        *((text, None, "missing") for text in (None, "", "   ")),
    ]
    df = make_df(spark, [row[:1] for row in expected], "text string")
    assert_rows_equal(
        df.select(
            "text", parse_timestamp(F.col("text")), date_parse_status(F.col("text"))
        ),
        expected,
    )


def test_extra_formats_are_parsed_strictly_and_time_zones_are_dropped(spark):
    morning = datetime(2024, 6, 9, 8, 15)
    midnight = datetime(2024, 6, 9)
    expected = {
        **PARSEABLE_DATES,
        **dict.fromkeys(
            ["2024-06-09T08:15", " 2024-06-09t08:15:00z ", "2024-06-09T08:15:00+14:30"],
            morning,
        ),
        **dict.fromkeys(
            ["2024/06/09", "09 JUN 2024", "06/09/2024 12:00:00 am"], midnight
        ),
        "06/09/2024 08:15:00 PM": datetime(2024, 6, 9, 20, 15),
        "06/09/2024 12:15:00 PM": datetime(2024, 6, 9, 12, 15),
        **dict.fromkeys(
            [
                "2024/6/9",
                "9 Jun 2024",
                "09 June 2024",
                "2024/02/30",
                "9999/12/31",
                "2024-06-09T24:00",
            ]
        ),
        **dict.fromkeys(
            [
                "06/09/2024 13:15:00 PM",
                "2024-06-09T08:15:60Z",
                "2024-06-09T08:15:00+0400",
                None,
            ]
        ),
    }
    df = make_df(spark, [(text,) for text in expected], "text string")
    assert (
        dict(
            df.select(
                "text", parse_timestamp(F.col("text"), COMMON_DATE_FORMATS)
            ).collect()
        )
        == expected
    )


@pytest.mark.parametrize("date_format", ["yyyy-MM", "yy-MM-dd", "yyyy-MM-ddTHH"])
def test_invalid_date_format_raises(spark, date_format):
    with pytest.raises(ValueError, match="date format"):
        parse_timestamp(F.col("text"), [date_format])


def test_elapsed_days_are_floored(spark):
    start = datetime(2023, 9, 25, 12)
    epsilon = timedelta(microseconds=1)
    deltas = [
        timedelta(days) + n * epsilon
        for days in (-13.75, -1, -0.5, 0, 13.75, 14, 80_000)
        for n in (-1, 0, 1)
    ]
    df = make_df(
        spark,
        [(start, start + delta) for delta in deltas],
        "start timestamp_ntz, end timestamp_ntz",
    )
    assert_rows_equal(
        df.select("end", elapsed_days(F.col("start"), F.col("end"))),
        [(start + delta, delta.days) for delta in deltas],
    )


def _recover_dates(spark, date_strings):
    df = make_df(spark, [(text,) for text in date_strings], "text string")
    return dict(
        df.select("text", parse_free_form_date(df.text, latest_year=2025)).collect()
    )


def test_lenient_parsing_handles_numeric_and_text_formats(spark):
    numeric_formats = [
        "%Y/%m/%d",
        "%Y.%m.%d",
        "%Y%m%d",
        "%m-%d-%Y",
        "%m/%d/%y",
        "%m.%d.%Y 10:30 PM",
        "%Y-%m-%dT23:59:59-05:00",
    ]
    text_formats = [
        "%d %B %Y",
        "%d-%b-%y",
        "%d%b%Y",
        "%b. %d %Y",
        "%A, %B %d, %Y",
        "%Y %b %d",
        "%a %b %d 08:15:00 %Y",
    ]
    dates = [date(1999, 1, 1) + timedelta(97 * i) for i in range(90)]
    expected = {
        day.strftime(fmt): (day, "day")
        for day in dates
        for fmt in numeric_formats + text_formats
    }
    assert _recover_dates(spark, expected) == expected


def test_lenient_parsing_handles_free_text_typos_and_partial_dates(spark):
    expected = {
        "May 4, 2-021": (date(2021, 5, 4), "day"),
        "went live on the 3rd of\xa0Sept, 2019 (pilot)": (date(2019, 9, 3), "day"),
        "August 1st '98\n": (date(1998, 8, 1), "day"),
        "25/12/2020": (date(2020, 12, 25), "day"),
        "March 2021": (date(2021, 3, 1), "month"),
        "2021-03": (date(2021, 3, 1), "month"),
        "3/2021": (date(2021, 3, 1), "month"),
        "Q3 2019": (date(2019, 7, 1), "quarter"),
        "2019Q4": (date(2019, 10, 1), "quarter"),
        "some time in 2015": (date(2015, 1, 1), "year"),
        "by the mayor's office since 2015": (date(2015, 1, 1), "year"),
        " 2015 ": (date(2015, 1, 1), "year"),
        "May 5 2021 10.30.15": (date(2021, 5, 5), "day"),
        "March 2021, rev 1.2.10": (date(2021, 3, 1), "month"),
        **dict.fromkeys(
            [
                "v1.2.10",
                "Room 1900",
                "ticket #1987",
                "call 212-555-2020",
                "call 555-12-2020",
                "1.2/2020",
            ]
        ),
        **dict.fromkeys(
            ["mayor's office, 2015", "order 20210305", "10.1.2.10", "31st April 2023"]
        ),
        **dict.fromkeys(
            [
                None,
                "",
                "TBD",
                "2/30/2021",
                "13/13/2021",
                "9999-12-31",
                "0000-00-00",
                "May 4",
                "120155",
            ]
        ),
    }
    assert _recover_dates(spark, expected) == expected


def test_lenient_parsing_reports_precision_and_parse_status(spark, tmp_path):
    expected = [
        ("a", "3/5/2021", date(2021, 3, 5), "day", "readable"),
        ("b", "spring 2021", date(2021, 1, 1), "year", "recovered"),
        ("c", " ", None, None, "missing"),
        ("d", "see notes", None, None, "unreadable"),
    ]
    assets = [{"uid": row[0], "update_datemadepublic": row[1]} for row in expected]
    assert_rows_equal(
        read_free_form_dates(spark, write_tables(tmp_path, asset_inventory=assets)),
        expected,
    )


def test_lenient_parsing_returns_superset_of_strict_results(spark, medium_dir):
    strict_rows, lenient_rows = (
        set(query(spark, medium_dir).select("uid", "made_public").dropna().collect())
        for query in (read_dates, read_free_form_dates)
    )
    assert strict_rows < lenient_rows


@pytest.mark.parametrize(
    ("day", "quarter_start", "next_quarter_end", "month_ends"),
    [
        (
            date(2024, 6, 30),
            date(2024, 4, 1),
            date(2024, 9, 30),
            [date(2024, 5, 31), date(2024, 6, 30)],
        ),
        (
            date(2024, 3, 30),
            date(2024, 1, 1),
            date(2024, 6, 30),
            [date(2024, 1, 31), date(2024, 2, 29)],
        ),
        (
            date(2023, 10, 1),
            date(2023, 10, 1),
            date(2024, 3, 31),
            [date(2023, 8, 31), date(2023, 9, 30)],
        ),
    ],
)
def test_period_boundaries(day, quarter_start, next_quarter_end, month_ends):
    assert periods.quarter_start(day) == quarter_start
    assert periods.next_quarter_end(day) == next_quarter_end
    assert periods.month_ends(day, 2) == month_ends
