import pytest

from tests.llm.corpora import (
    documents,
    replace_random_words,
    sort_rows,
    make_edge_case_rows,
    generate_prose,
)
from tillstream.llm.license_templates import TEMPLATES, Template
from tillstream.llm.licenses import compute_min_bands, scan_licenses


def test_identifies_correct_license_for_every_template_and_offset(spark):
    cases = [(template, offset) for template in TEMPLATES for offset in (0, 1, 2, 30)]
    texts = [
        f"{generate_prose(i, offset)} {template.text} {generate_prose(-i, i % 3)}"
        for i, (template, offset) in enumerate(cases)
    ]
    result = (
        scan_licenses(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    actual = [
        (row.licenses, row.matches[0].start, row.matches[0].containment)
        for row in result
    ]
    assert actual == [([template.license], offset, 1) for template, offset in cases]


def test_tolerates_edits_and_formatting_but_rejects_scattered_words(spark):
    mit_text = next(
        template.text
        for template in TEMPLATES
        if template.text.startswith("Permission is hereby")
    )
    words = mit_text.split()
    cases = {
        replace_random_words(mit_text, 1, 2): ["MIT"],
        "\n * ".join(words).upper(): ["MIT"],
        " ".join(words[:20] + ["and", "also", "then"] + words[20:]): ["MIT"],
        f"CC BY-NC 4.0. {generate_prose('far', 20_000)} all rights\nreserved": [
            "All-Rights-Reserved",
            "CC-BY-NC-4.0",
        ],
        " ".join(words[:25]): [],
        " ".join([*words[:25], generate_prose("gap", 200), *words[24:]]): [],
        "All rights were argued over, and none of the rights reserved for later.": [],
    }
    result = scan_licenses(
        documents(spark, [*((9004, text) for text in cases), *make_edge_case_rows()])
    )
    expected = [(9004, bool(licenses), licenses) for licenses in cases.values()] + [
        (row[0], False, []) for row in make_edge_case_rows()
    ]
    assert sort_rows(result.drop("matches").collect()) == sort_rows(expected)


def test_false_negative_rate_for_shortest_templates_is_within_bound(spark):
    templates = [Template(f"L{i}", f"alpha{i} beta{i} gamma{i}") for i in range(600)]
    rows = [
        (i, f"{generate_prose(i, 9 + i % 3)} {template.text} {generate_prose(-i, 9)}")
        for i, template in enumerate(templates)
    ]
    assert compute_min_bands(4, 0.2) == 13
    false_negatives = (
        scan_licenses(documents(spark, rows), templates, miss_probability=0.2)
        .where("NOT has_license")
        .count()
    )
    assert 0 < false_negatives <= 0.22 * len(rows)


def test_rejects_templates_shorter_than_three_words(spark):
    with pytest.raises(ValueError, match="three words"):
        scan_licenses(documents(spark, []), [Template("MIT", "MIT License")])


def test_empty_table(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
