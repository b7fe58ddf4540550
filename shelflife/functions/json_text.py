"""Strict parsing of JSON in string columns.

Values are returned as strings: JSON strings are unescaped, and other values become compact JSON in source order.
Keys are matched case-sensitively. Decimals are formatted as doubles, so 1.50 becomes 1.5, unless their precision
or exponent may exceed what a double can represent, in which case the original text is preserved.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelflife.functions.binding import bind_once

NO_LINK = "NA"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}
_SENTINEL_KEY = "fence_5c1e0b7a94d3"
_SENTINEL_JSON = f'{{"{_SENTINEL_KEY}":""}}'

# The parser would round numbers that do not fit a double, so they are passed through as strings wrapped in markers.
_LONG_NUMBER = r"-?(?=[\d.]{17}|[\d.]++[eE][-+]?\d{3})(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?+(?:[eE][-+]?\d++)?+(?!\s*:)"
_BEFORE_LONG_NUMBER = (
    rf'\G(?:"(?:[^"\\]++|\\.)*+"|[^-"\d]++|(?!{_LONG_NUMBER})[-+.\deE]++)*+'
)
_NUMBER_MARKER = "number_8d41f6c2a07e"


def _strip_markers(value: Column) -> Column:
    return F.when(
        value.contains(_NUMBER_MARKER),
        F.regexp_replace(value, f'"?{_NUMBER_MARKER}(.*?){_NUMBER_MARKER}"?', "$1"),
    ).otherwise(value)


def _strip_map_markers(members: Column) -> Column:
    return F.transform_values(members, lambda _, value: _strip_markers(value))


def _strip_struct_markers(record: Column, keys: Sequence[str]) -> Column:
    return F.when(
        record.isNotNull(),
        F.struct(*(_strip_markers(record[key]).alias(key) for key in keys)),
    )


def _is_sentinel(item: Column) -> Column:
    return item[_SENTINEL_KEY].isNotNull()


def _parse_strict(
    text: Column,
    data_type: str,
    sentinel: str = _SENTINEL_JSON,
    is_sentinel: Callable[[Column], Column] = _is_sentinel,
) -> Column:
    """Parse exactly one JSON value of `data_type`, returning null for any other input.

    `from_json` ignores trailing content after the first value, so `{"a":1} oops` would pass. To detect this,
    the text is parsed as `[sentinel, text, sentinel]` and both sentinels must be in their expected positions.
    """

    def extract_value(parsed: Column) -> Column:
        first, value, last = (F.get(parsed["items"], index) for index in range(3))
        is_well_formed = parsed["damaged"].isNull() & (F.size(parsed["items"]) == 3)
        return F.when(is_well_formed & is_sentinel(first) & is_sentinel(last), value)

    marked_text = F.regexp_replace(
        text,
        f"({_BEFORE_LONG_NUMBER})({_LONG_NUMBER})",
        f'$1"{_NUMBER_MARKER}$2{_NUMBER_MARKER}"',
    )
    document = F.concat(
        F.lit(f'{{"items":[{sentinel},'), marked_text, F.lit(f",{sentinel}]}}")
    )
    return bind_once(
        F.from_json(
            document, f"items array<{data_type}>, damaged string", _STRICT_JSON_OPTIONS
        ),
        extract_value,
    )


def _record_schema(keys: Sequence[str]) -> str:
    return (
        "struct<"
        + ", ".join(f"`{key}`: string" for key in (*keys, _SENTINEL_KEY))
        + ">"
    )


def _parse_object_array(
    text: Column, object_type: str, strip_markers: Callable[[Column], Column]
) -> Column:
    """Parse exactly one JSON array containing only objects, returning null for any other input."""
    parsed = _parse_strict(
        text,
        f"array<{object_type}>",
        f"[{_SENTINEL_JSON}]",
        lambda item: _is_sentinel(F.get(item, 0)),
    )
    return bind_once(
        parsed,
        lambda objects: F.when(
            F.forall(objects, F.isnotnull), F.transform(objects, strip_markers)
        ),
    )


def parse_json_map(text: Column) -> Column:
    """Parse a JSON object into a map, or null if invalid. Key order and duplicate keys are preserved."""
    return _strip_map_markers(_parse_strict(text, "map<string,string>"))


def parse_json_maps(text: Column) -> Column:
    """Parse a JSON array of objects into an array of maps (see `parse_json_map`), or null for any other input."""
    return _parse_object_array(text, "map<string,string>", _strip_map_markers)


def parse_json_record(text: Column, keys: Sequence[str]) -> Column:
    """Parse a JSON object into a struct with one field per key, or null if invalid. Duplicates keep the last value."""
    return bind_once(
        _parse_strict(text, _record_schema(keys)),
        lambda record: _strip_struct_markers(record, keys),
    )


def parse_json_records(text: Column, keys: Sequence[str]) -> Column:
    """Parse a JSON array of objects into an array of structs (see `parse_json_record`), or null for any other input."""
    return _parse_object_array(
        text, _record_schema(keys), lambda record: _strip_struct_markers(record, keys)
    )


def first_link(text: Column) -> Column:
    """Return the first value of a non-empty JSON object regardless of its key, or "NA" for any other input."""
    return bind_once(
        parse_json_map(text),
        lambda members: F.when(F.size(members) > 0, F.map_values(members)[0]).otherwise(
            NO_LINK
        ),
    )
