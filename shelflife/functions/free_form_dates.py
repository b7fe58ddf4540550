"""Date extraction from free-form text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelflife.functions.binding import bind_once
from shelflife.functions.dates import MONTHS, YEAR_PATTERN, month_number

_YEAR = rf"(?<y>{YEAR_PATTERN})"
_ANY_YEAR = rf"'?(?<y>{YEAR_PATTERN}|\d\d)"
_MONTH = r"(?<m>\d\d?)"
_MONTH_NAME = (
    "(?<![a-z])(?<m>"
    + "|".join((*MONTHS, "sept", *(month[:3] for month in MONTHS)))
    + ")(?![a-z])"
)
_QUARTER = r"(?<![a-z])q(?<m>[1-4])"
_DAY = r"(?<d>\d\d?)"
_GAP = r"[-/.,\s]{1,3}"
_OPTIONAL_SEPARATOR = r"[-/.,\s]{0,3}"

# A numeric date must use a consistent separator and not be part of a longer identifier, such as a phone number.
_SEPARATOR = r"(?<s> ?[-/.] ?| )"
_SAME_SEPARATOR = r"\k<s>"
_CODE_START, _CODE_END = r"(?<![a-z#])(?<!\w[-/.])", r"(?![a-z]|[-/.]\d)"

# A bare number is parsed as a date only if it appears alone or follows one of these keywords.
_DATE_KEYWORDS = (
    "about",
    "around",
    "autumn",
    "circa",
    "date",
    "dated",
    "during",
    "early",
    "fall",
    "from",
    "fy",
    "in",
    "late",
    "mid",
    "on",
    "published",
    "released",
    "since",
    "spring",
    "summer",
    "winter",
    "year",
)
_DATE_CONTEXT_PREFIX = (
    rf"(?:\A[ (\[~]*(?=\d+[ )\].?]*\z)|\b(?:{'|'.join(_DATE_KEYWORDS)})[-:, ]{{0,2}})"
)

# Patterns to search for anywhere in the text, in priority order. Month names take precedence, since nearby digits
# are likely unrelated. Only the first match is used, so an invalid date such as 2/30/2021 does not fall back
# to month or year precision.
_DATE_PATTERNS = (
    ("day", _MONTH_NAME + _OPTIONAL_SEPARATOR + _DAY + _GAP + _ANY_YEAR),
    ("day", _DAY + _OPTIONAL_SEPARATOR + _MONTH_NAME + _OPTIONAL_SEPARATOR + _ANY_YEAR),
    ("day", _YEAR + _OPTIONAL_SEPARATOR + _MONTH_NAME + _OPTIONAL_SEPARATOR + _DAY),
    ("month", _MONTH_NAME + _OPTIONAL_SEPARATOR + _YEAR),
    (
        "day",
        _CODE_START + _YEAR + _SEPARATOR + _MONTH + _SAME_SEPARATOR + _DAY + _CODE_END,
    ),
    (
        "day",
        _CODE_START
        + _MONTH
        + _SEPARATOR
        + _DAY
        + _SAME_SEPARATOR
        + _ANY_YEAR
        + _CODE_END,
    ),
    ("day", _DATE_CONTEXT_PREFIX + _YEAR + r"(?<m>\d\d)(?<d>\d\d)" + _CODE_END),
    ("month", _YEAR + _OPTIONAL_SEPARATOR + _MONTH_NAME),
    ("quarter", _QUARTER + _OPTIONAL_SEPARATOR + _YEAR),
    ("quarter", _YEAR + _OPTIONAL_SEPARATOR + _QUARTER),
    ("month", _CODE_START + _MONTH + "[-/.]" + _YEAR + _CODE_END),
    ("month", _CODE_START + _YEAR + "[-/.]" + _MONTH + _CODE_END),
    ("year", _DATE_CONTEXT_PREFIX + _YEAR + _CODE_END),
)

# As in C's strptime, two-digit years 69 to 99 map to the 1900s.
TWO_DIGIT_YEAR_CUTOFF = 2068

# Applied in order to the lowercased text before matching the date patterns.
_CLEANUP_RULES = (
    (r"(?U)\s+", " "),
    (
        r"(?<![\d-])([12])-(\d{3})(?![\d-])",
        "$1$2",
    ),  # A stray hyphen in the year: 2-021.
    (
        r"t?(?<!\d)\d\d?:\d\d(?::\d\d(?:\.\d+)?)?(?: ?[+-]\d\d:?\d\d)?",
        " ",
    ),  # A time of day and its UTC offset.
    (
        r"(?<=\d)(?:st|nd|rd|th)\b| of\b",
        "",
    ),  # Ordinal suffixes and "of", as in "5th of March".
    (
        r"\b(?:v|ver|version|rev|revision|build)\.? ?\d+(?:\.\d+)+",
        " ",
    ),  # A version number.
)


def _extract_date_parts(text: Column) -> Column:
    """Return an array of the precision and the raw year, month and day, or null if no pattern matches."""
    candidates = []
    for precision, date_pattern in _DATE_PATTERNS:
        pattern = rf"(?<!\d){date_pattern}(?!\d)"
        replacement = f"{precision} ${{y}} {'${m}' if '<m>' in date_pattern else 1} {'${d}' if '<d>' in date_pattern else 1}"
        candidates.append(
            F.when(
                text.rlike(pattern),
                F.regexp_replace(text, rf"\A.*?{pattern}.*", replacement),
            )
        )
    return F.split(F.coalesce(*candidates), " ")


def _build_date_struct(parts: Column, latest_year: int) -> Column:
    precision = parts[0]
    year = parts[1].cast("int")
    raw_month = parts[2]
    day = parts[3].cast("int")
    year = F.when(
        year < 100, latest_year - F.pmod(latest_year - year, F.lit(100))
    ).otherwise(year)
    month_or_quarter = raw_month.try_cast("int")
    month = F.when(precision == "quarter", month_or_quarter * 3 - 2).otherwise(
        F.coalesce(month_or_quarter, month_number(raw_month))
    )
    is_day_first = (precision == "day") & (month > 12)
    ordered_parts = F.when(is_day_first, F.array(year, day, month)).otherwise(
        F.array(year, month, day)
    )
    parsed_date = F.array_join(ordered_parts.cast("array<string>"), "-").try_cast(
        "date"
    )
    return F.when(
        parsed_date.isNotNull(),
        F.struct(parsed_date.alias("day"), precision.alias("precision")),
    )


def parse_free_form_date(
    text: Column, latest_year: int = TWO_DIGIT_YEAR_CUTOFF
) -> Column:
    """Extract a date from free-form text as a struct of `day` and `precision`, or null if none is found.

    Surrounding words, weekdays, ordinal suffixes, times and time zones are ignored. Numeric dates are parsed
    month-first unless only day-first is valid. A month, quarter or year resolves to its first day, and a two-digit
    year to the latest matching year up to `latest_year`. Room, ticket, phone and version numbers are not matched.
    """
    cleaned = F.lower(text)
    for pattern, replacement in _CLEANUP_RULES:
        cleaned = F.regexp_replace(cleaned, pattern, replacement)
    return bind_once(
        bind_once(cleaned, _extract_date_parts),
        lambda parts: _build_date_struct(parts, latest_year),
    )
