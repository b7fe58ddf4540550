"""Strict parsing of single CSV records in string columns.

`from_csv` silently repairs stray and unclosed quotes. To quarantine such records, ingestion must
validate them against the CSV grammar, which can be expressed as a regex.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelflife.functions.binding import bind_once

# Possessive quantifiers never backtrack, so matching is linear and a long field cannot overflow the stack.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).when(field != "", field)


def parse_csv_record(text: Column, field_names: Sequence[str]) -> Column:
    """Parse a CSV record into a struct of strings, or null if it is malformed or has the wrong field count.

    Quoted fields may contain commas, line breaks and doubled quotes. An empty field is null unless it is
    quoted. Backslashes are literal and whitespace is preserved.
    """
    is_well_formed = text.rlike(
        rf"\A(?:(?>{_FIELD_PATTERN}),){{{len(field_names) - 1}}}(?>{_FIELD_PATTERN})\z"
    )
    record = bind_once(
        F.regexp_extract_all(
            F.concat(text, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),"), 1
        ),
        lambda fields: F.struct(
            *(
                _unquote_field(fields[i]).alias(name)
                for i, name in enumerate(field_names)
            )
        ),
    )
    return F.when(is_well_formed, record)
