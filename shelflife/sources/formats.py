"""Reader and writer options that let string values round-trip unchanged."""

from __future__ import annotations

from uuid import uuid4

FILE_FORMATS = ("parquet", "orc", "json", "csv")

# Spark's CSV defaults trim values and escape quotes with backslashes. Whitespace is significant in labels
# such as "Biannually ", and spreadsheets expect doubled quotes.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_options(file_format: str) -> dict[str, str]:
    """Return writer options. CSV writes nulls as empty fields and empty strings as `""`; JSON keeps null fields."""
    timestamp_options = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    options = {
        "csv": _CSV_OPTIONS | timestamp_options,
        "json": {"ignoreNullFields": "false"} | timestamp_options,
    }
    return options.get(file_format, {})


def read_options(file_format: str, line_separator: str | None = None) -> dict[str, str]:
    """Return reader options that match `write_options` and fail on malformed records.

    If `line_separator` is omitted, the CSV reader detects it and normalizes it to a line feed, even inside values.
    """
    if file_format == "csv":
        # The reader converts every field equal to nullValue to null, quoted or not. Use a sentinel that
        # matches no real value so that only unquoted empty fields become null.
        options = {
            **_CSV_OPTIONS,
            "multiLine": "true",
            "nullValue": uuid4().hex,
            "mode": "FAILFAST",
        }
        return {**options, "lineSep": line_separator} if line_separator else options
    return {"mode": "FAILFAST"} if file_format == "json" else {}
