"""Date parsing and arithmetic, independent of the session time zone."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelflife.functions.text import is_blank

MONTHS = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

# Matches years 1678 to 2261. Dates outside this range, such as 9999-12-31, are treated as placeholders.
YEAR_PATTERN = r"167[89]|16[89]\d|1[7-9]\d\d|2[01]\d\d|22[0-5]\d|226[01]"

_MONTH_NAME_PATTERN = "|".join(f"{month[:3]}(?:{month[3:]})?" for month in MONTHS)
_ISO_DATE_PATTERN = (
    rf"\A(?:{YEAR_PATTERN})-\d\d-\d\d(?:[Tt ]\d\d:\d\d:\d\d(?:\.\d{{1,6}})?)?\z"
)
_SLASH_DATE_PATTERN = rf"\A(\d\d?)/(\d\d?)/({YEAR_PATTERN})\z"
_NAMED_MONTH_DATE_PATTERN = (
    rf"(?i)\A(?:{_MONTH_NAME_PATTERN}) (\d\d?), ({YEAR_PATTERN})\z"
)

# Regex for each date format token. Time zone offsets are accepted but ignored.
_FORMAT_FIELDS = {
    "yyyy": f"(?<year>{YEAR_PATTERN})",
    "MMMM": f"(?<month>{'|'.join(MONTHS)})",
    "MMM": f"(?<month>{'|'.join(month[:3] for month in MONTHS)})",
    "MM": r"(?<month>\d\d)",
    "M": r"(?<month>\d\d?)",
    "dd": r"(?<day>\d\d)",
    "d": r"(?<day>\d\d?)",
    "HH": r"(?<hour>\d\d)",
    "H": r"(?<hour>\d\d?)",
    "hh": r"(?<hour>0[1-9]|1[0-2])",
    "h": r"(?<hour>0?[1-9]|1[0-2])",
    "mm": r"(?<minute>\d\d)",
    "ss": r"(?<second>[0-5]\d)",
    "SSS": r"(?<fraction>\d{1,6})",
    "a": "(?<half>[ap])m",
    "XXX": r"(?:z|[+-]\d\d:\d\d)",
}


def month_number(month_name: Column) -> Column:
    """Return 1 to 12 if the text starts with a three-letter English month abbreviation, otherwise 0."""
    abbreviations = F.lit(",".join(month[:3] for month in MONTHS))
    return F.find_in_set(F.lower(F.substring(month_name, 1, 3)), abbreviations)


def _format_to_regex(date_format: str) -> str:
    """Convert a date format made of `_FORMAT_FIELDS` tokens, 'quoted literals' and punctuation to a regex."""

    def token_to_regex(token: re.Match) -> str:
        if token["letter"] and token[0] not in _FORMAT_FIELDS:
            raise ValueError(
                f"The date format {date_format!r} has the unknown field {token[0]!r}."
            )
        return _FORMAT_FIELDS.get(token[0]) or re.escape(token["quoted"] or token[0])

    pattern = re.sub(
        r"'(?P<quoted>[^']+)'|(?P<letter>[A-Za-z])(?P=letter)*|.",
        token_to_regex,
        date_format,
    )
    if any(pattern.count(f"<{name}>") != 1 for name in ("year", "month", "day")):
        raise ValueError(
            f"The date format {date_format!r} needs one year, one month and one day."
        )
    return rf"(?i)\A{pattern}\z"


def _normalize_to_iso(text: Column, date_format: str) -> Column:
    """Rewrite text as an ISO-style string that Spark can cast, or null if it does not match `date_format`."""
    pattern = _format_to_regex(date_format)

    def extract_field(name: str) -> Column:
        return (
            F.regexp_replace(text, pattern, f"${{{name}}}")
            if f"<{name}>" in pattern
            else F.lit("0")
        )

    month = (
        month_number(extract_field("month"))
        if "MMM" in date_format
        else extract_field("month")
    )
    hour = extract_field("hour")
    if "<half>" in pattern:
        hour = hour.cast("int") % 12 + F.when(
            F.lower(extract_field("half")) == "p", 12
        ).otherwise(0)
    parts = (
        extract_field("year"),
        month,
        extract_field("day"),
        hour,
        extract_field("minute"),
        extract_field("second"),
        extract_field("fraction"),
    )
    return F.when(text.rlike(pattern), F.format_string("%s-%s-%s %s:%s:%s.%s", *parts))


def parse_timestamp(text: Column, extra_formats: Sequence[str] = ()) -> Column:
    """Parse a date string as `timestamp_ntz`, returning null if it is missing or unparseable.

    Accepts `2021-03-05` with optional time and fractional seconds, `3/5/2021`, `March 5, 2021` and
    `Mar 5, 2021`, ignoring case and surrounding spaces. Regexes validate the format, since Spark's cast
    alone would also accept `2021` or a time zone; the cast then rejects invalid dates and times.

    Args:
        extra_formats: Additional formats to accept, such as `dd MMM yyyy`. The first match is used.
    """
    text = F.trim(text)
    named_month_iso = F.concat_ws(
        "-",
        F.substring(text, -4, 4),
        month_number(text).cast("string"),
        F.regexp_extract(text, _NAMED_MONTH_DATE_PATTERN, 1),
    )
    iso_text = (
        F.when(text.rlike(_ISO_DATE_PATTERN), F.replace(text, F.lit("t"), F.lit("T")))
        .when(
            text.rlike(_SLASH_DATE_PATTERN),
            F.regexp_replace(text, _SLASH_DATE_PATTERN, "$3-$1-$2"),
        )
        .when(text.rlike(_NAMED_MONTH_DATE_PATTERN), named_month_iso)
    )
    return F.coalesce(
        iso_text, *(_normalize_to_iso(text, fmt) for fmt in extra_formats)
    ).try_cast("timestamp_ntz")


def parse_date(text: Column, extra_formats: Sequence[str] = ()) -> Column:
    """Parse text with `parse_timestamp` and cast the result to a date."""
    return parse_timestamp(text, extra_formats).cast("date")


def is_unparseable_date(text: Column, extra_formats: Sequence[str] = ()) -> Column:
    """Return whether the text fails to parse as a date. Null and blank values are not flagged."""
    return ~is_blank(text) & parse_timestamp(text, extra_formats).isNull()


def date_parse_status(text: Column, extra_formats: Sequence[str] = ()) -> Column:
    """Classify a date string as "missing", "readable" or "unreadable"."""
    return (
        F.when(parse_timestamp(text, extra_formats).isNotNull(), "readable")
        .when(is_blank(text), "missing")
        .otherwise("unreadable")
    )


def elapsed_days(start: Column, end: Column) -> Column:
    """Return the days between two `timestamp_ntz` values, floored: 13.75 gives 13 and -0.5 gives -1."""
    interval = end - start
    truncated_days = F.extract(F.lit("DAY"), interval)
    return truncated_days - (interval < F.make_dt_interval(truncated_days)).cast("int")


def start_of_day(day: Column) -> Column:
    """Return midnight at the start of `day` as `timestamp_ntz`."""
    return day.cast("timestamp_ntz")


def in_trailing_window(timestamp: Column, as_of: Column, days: int) -> Column:
    """Return whether `timestamp` is in the window `(as_of - days, as_of]`, with both bounds at start of day."""
    return (timestamp > start_of_day(F.date_sub(as_of, days))) & (
        timestamp <= start_of_day(as_of)
    )
