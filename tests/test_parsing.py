"""Fuzz-test the strict JSON and CSV parsers against plain Python reference implementations."""

import json
from random import Random

from pyspark.sql import functions as F

from shelflife.functions.csv_text import parse_csv_record
from shelflife.functions.json_text import (
    first_link,
    parse_json_record,
    parse_json_records,
)
from shelflife.functions.measures import format_ratio
from tests.support import assert_rows_equal, make_df

KEYS = ("a", "b")
JSON_OBJECTS = [
    '{"a":"x","b":1}',
    ' {"b" : {"z": [true, null], "a": "é"}, "a": "\\u00e9\\n\\"", "c": "skipped"} ',
    '{"a":"first","A":"other","a":null,"b":""}',
    '{"c":{"a":"inner"},"b":false}',
    "{}",
]


def _fuzz_texts(texts, alphabet, count):
    rng = Random(7)
    variants = set(texts)
    while len(variants) < count:
        text = rng.choice(texts)
        for _ in range(rng.randint(1, 2)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(alphabet)
                + text[position + rng.choice([0, 0, 1, 99]) :]
            )
        variants.add(text)
    return [*variants, None]


def _fuzz_json_texts(texts):
    return _fuzz_texts(
        texts, [*"{}[],:\"'\\\t 0x", "", ",{}", "]}", '],"items":[{', "NaN"], 3000
    )


def _reject_json_constant(constant):
    raise ValueError(constant)


def _try_load_json(text, **options):
    try:
        return json.loads(text or "", parse_constant=_reject_json_constant, **options)
    except ValueError:
        return None


def _as_text(value):
    is_text = value is None or isinstance(value, str)
    return (
        value
        if is_text
        else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    )


def _record(value):
    return (
        tuple(_as_text(value.get(key)) for key in KEYS)
        if isinstance(value, dict)
        else None
    )


def _apply_parser(spark, texts, parser):
    return dict(
        make_df(spark, [(text,) for text in texts], "text string")
        .select("text", parser(F.col("text")))
        .collect()
    )


def test_parse_json_record_matches_reference(spark):
    for text, record in _apply_parser(
        spark,
        _fuzz_json_texts(JSON_OBJECTS),
        lambda text: parse_json_record(text, KEYS),
    ).items():
        assert (record and record[:2]) == _record(_try_load_json(text)), text


def test_parse_json_record_preserves_numbers_not_representable_as_doubles(spark):
    decimal = "12345678901234567890.123"
    expected = {
        f'{{"a":{decimal},"b":-1e400}}': (decimal, "-1e400"),
        f'{{"a": {{"x": [{decimal}, 7, "{decimal}"]}}, "b": "\\" {decimal}"}}': (
            f'{{"x":[{decimal},7,"{decimal}"]}}',
            f'" {decimal}',
        ),
        '{"a":123456789012345678901234567890,"b":0.5}': (
            "123456789012345678901234567890",
            "0.5",
        ),
        **dict.fromkeys(
            [f"{{{decimal}:1}}", f'{{"a":0{decimal}}}', f'{{"a":{decimal}.1}}']
        ),
    }
    assert (
        _apply_parser(spark, expected, lambda text: parse_json_record(text, KEYS))
        == expected
    )


def test_parse_json_records_matches_reference(spark):
    pages = [
        "[]",
        "[1]",
        "[{},null]",
        '[{},""]',
        "[[{}]]",
        JSON_OBJECTS[0],
        f"[{JSON_OBJECTS[0]},{JSON_OBJECTS[2]}]",
    ]
    for text, records in _apply_parser(
        spark, _fuzz_json_texts(pages), lambda text: parse_json_records(text, KEYS)
    ).items():
        page = _try_load_json(text)
        is_valid = isinstance(page, list) and all(
            isinstance(entry, dict) for entry in page
        )
        expected = [_record(entry) for entry in page] if is_valid else None
        assert (records and [record[:2] for record in records]) == expected, text


def test_first_link_requires_valid_non_empty_object(spark):
    for text, link in _apply_parser(
        spark, _fuzz_json_texts(JSON_OBJECTS), first_link
    ).items():
        parsed = _try_load_json(text)
        assert (link != "NA") == (isinstance(parsed, dict) and parsed != {}), text


def test_first_link_returns_first_value_in_document_order(spark):
    expected = {
        '{"url":"u","description":"d"}': "u",
        '{"description":"d","url":"u"}': "d",
        '{"url":"first","url":"second"}': "first",
        '{"url": {"b": 1, "a": [ ]}}': '{"b":1,"a":[]}',
        '{"url":null}': None,
        "{}": "NA",
        None: "NA",
    }
    assert _apply_parser(spark, expected, first_link) == expected


def _split_csv(text):
    """Parse a three-field CSV record in plain Python, returning None if it is malformed."""
    fields, rest = [], text + ","
    while rest:
        if rest.startswith('"'):
            end = 1
            while end < len(rest) and (rest[end] != '"' or rest[end + 1] == '"'):
                end += 2 if rest[end] == '"' else 1
            if rest[end : end + 2] != '",':
                return None
            field = rest[1:end].replace('""', '"')
            rest = rest[end + 2 :]
        else:
            field, rest = rest.split(",", 1)
            if '"' in field:
                return None
            field = field or None
        fields.append(field)
    return tuple(fields) if len(fields) == 3 else None


def test_parse_csv_record_matches_reference(spark):
    texts = _fuzz_texts(
        ['a,"b,""c""\n", d\\ ', ',"",', '"""","é😀",\\N'], [*'",\n\\ x', "", '""'], 1500
    )
    texts.append('a,b,"' + 'long ""text"" ' * 20_000 + '"')
    for text, record in _apply_parser(
        spark, texts, lambda text: parse_csv_record(text, ["x", "y", "z"])
    ).items():
        assert record == (None if text is None else _split_csv(text)), text


def test_format_ratio_rounds_half_up(spark):
    expected = [
        (2, 3, "0.666667"),
        (1, 128, "0.007813"),
        (1, 2_000_000, "0.000001"),
        (1, 2_000_001, "0.000000"),
        (1_000_001, 2_000_000, "0.500001"),
        (5, 5, "1.000000"),
        (0, 0, None),
    ]
    counts = make_df(spark, [row[:2] for row in expected], "part long, whole long")
    assert_rows_equal(counts.select("*", format_ratio("part", "whole")), expected)
