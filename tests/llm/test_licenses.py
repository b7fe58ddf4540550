"""Test license detection on known notices and against brute-force template matching, using synthetic documents."""

import re
from fractions import Fraction
from itertools import pairwise
from random import Random
from textwrap import fill, indent

import pytest

from shelflife.llm import queries
from shelflife.llm.license_templates import LICENSE_TEXTS, standard_templates
from shelflife.llm.licenses import scan_licenses
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    generate_sentence,
    load_sample_texts,
)
from tests.support import assert_rows_equal, assert_scalable, make_df

pytestmark = pytest.mark.usefixtures("native")

TEMPLATES_SCHEMA = "license string, text string"


def test_each_standard_template_matches_itself(spark):
    templates = standard_templates()
    licenses_df = scan_licenses(
        documents(spark, {doc_id: text for doc_id, (_, text) in enumerate(templates)})
    )
    assert_scalable(licenses_df)
    assert_rows_equal(
        licenses_df,
        [(doc_id, name, 1.0, [name]) for doc_id, (name, _) in enumerate(templates)],
    )


def test_tolerates_formatting_spelling_and_copyright_variations(spark):
    commented_license = "\n".join(
        f"# {line}" for line in LICENSE_TEXTS["Apache-2.0"].splitlines()
    )
    cases = [
        (f"Copyright (c) 2031 Made Up Ltd\n\n{LICENSE_TEXTS['MIT'].upper()}", ["MIT"]),
        (f"{commented_license}\n\n{generate_sentence(1, 500)}", ["Apache-2.0"]),
        (
            f"{generate_sentence(1, 99)}\nreleased under the MIT licence\nLicensed under CC BY 4.0",
            ["CC-BY-4.0", "MIT"],
        ),
        (
            "© 2031 Somebody Invented and Partners. All rights reserved.",
            ["LicenseRef-All-Rights-Reserved"],
        ),
        (
            LICENSE_TEXTS["BSD-3-Clause"].replace(
                "the copyright holder nor", "Made Up nor"
            ),
            ["BSD-3-Clause"],
        ),
        ("She was released under the terms of her parole, and lost her license.", []),
    ]
    licenses_df = scan_licenses(
        documents(spark, {doc_id: text for doc_id, (text, _) in enumerate(cases)})
    )
    assert_rows_equal(
        licenses_df.select("doc_id", "licenses"),
        [(doc_id, names) for doc_id, (_, names) in enumerate(cases)],
    )


def test_detects_notice_embedded_in_long_line(spark):
    templates = standard_templates()
    lines = (
        f"{generate_sentence(doc_id, 80)} {' '.join(text.split())}. {generate_sentence(-doc_id, 80)}"
        for doc_id, (_, text) in enumerate(templates)
    )
    licenses_df = scan_licenses(documents(spark, enumerate(lines))).select(
        "doc_id", "license", "dice"
    )
    assert_rows_equal(
        licenses_df, [(doc_id, name, 1.0) for doc_id, (name, _) in enumerate(templates)]
    )


def test_detects_wrapped_multi_paragraph_license_in_long_text(spark):
    def format_as_comment(text):
        paragraphs = re.split(
            r"\n\n|\n(?=\d)",
            text.replace("the copyright holder nor", "Made Up Ltd nor"),
        )
        return "\n *\n".join(
            indent(fill(paragraph, 60, break_on_hyphens=False), " * ")
            for paragraph in paragraphs
        )

    texts = (
        f"{generate_sentence(1, 900)}\n/*\n{format_as_comment(text)}\n */\n{generate_sentence(2, 900)}"
        for text in LICENSE_TEXTS.values()
    )
    licenses_df = scan_licenses(documents(spark, enumerate(texts))).select(
        "doc_id", "licenses"
    )
    assert_rows_equal(
        licenses_df, [(doc_id, [name]) for doc_id, name in enumerate(LICENSE_TEXTS)]
    )


@pytest.mark.parametrize("percent", [50, 80])
def test_size_filter_has_no_false_negatives(cluster, percent):
    rng = Random(percent)
    words = generate_sentence(1, 60).rstrip(".").split(" ")

    def sample_passage():
        start = rng.randrange(12)
        return " ".join(words[start : start + rng.randrange(45)])

    def find_best_match(text):
        candidates = []
        for name, template in templates:
            text_bigrams = set(pairwise(text.split()))
            template_bigrams = set(pairwise(template.split()))
            if template_bigrams and 200 * len(
                text_bigrams & template_bigrams
            ) >= percent * (len(text_bigrams) + len(template_bigrams)):
                candidates.append(
                    (
                        -Fraction(
                            2 * len(text_bigrams & template_bigrams),
                            len(text_bigrams) + len(template_bigrams),
                        ),
                        -len(template_bigrams),
                        name,
                    )
                )
        return (
            (min(candidates)[2], float(-min(candidates)[0]))
            if candidates
            else (None, None)
        )

    templates = [(f"L{n}", sample_passage()) for n in range(8)]
    texts = {doc_id: sample_passage() for doc_id in range(400)}
    licenses_df = scan_licenses(
        documents(cluster, texts),
        make_df(cluster, templates, TEMPLATES_SCHEMA),
        percent,
    )
    assert_rows_equal(
        licenses_df.drop("licenses"),
        [(doc_id, *find_best_match(text)) for doc_id, text in texts.items()],
    )


def test_handles_edge_case_rows_and_empty_inputs(spark):
    templates = [
        ("B", EDGE_CASE_TEXTS[4]),
        ("A", EDGE_CASE_TEXTS[4]),
        ("A", EDGE_CASE_TEXTS[4]),
        (None, EDGE_CASE_TEXTS[3]),
        ("C", None),
    ]
    licenses_df = scan_licenses(
        make_edge_case_documents(spark),
        make_df(spark, [*templates, ("D", EDGE_CASE_TEXTS[6])], TEMPLATES_SCHEMA),
    )
    assert_rows_equal(
        licenses_df.select("doc_id", "license"),
        [(doc_id, {4: "A", 6: "D"}.get(doc_id)) for doc_id in EDGE_CASE_TEXTS],
    )
    assert_rows_equal(scan_licenses(documents(spark, {})), [])
    assert_rows_equal(
        scan_licenses(
            documents(spark, {1: "a b"}), make_df(spark, [], TEMPLATES_SCHEMA)
        ),
        [(1, None, None, [])],
    )


def test_detects_notices_in_sample_documents(spark, medium_dir):
    license_markers = {
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "GPL-3.0": "GNU General",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "MIT License",
    }
    texts = load_sample_texts(medium_dir)
    expected = [
        (doc_id, [name for name in license_markers if license_markers[name] in text])
        for doc_id, text in texts.items()
    ]
    assert_rows_equal(
        queries.document_licenses(spark, medium_dir).select("doc_id", "licenses"),
        expected,
    )
