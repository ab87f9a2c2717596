"""Tests that the license scan locates embedded license texts and distinguishes similar licenses."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, text_of
from tests.support.compare import to_sorted_rows
from tillroll.llm import queries
from tillroll.llm.alignment import GAP, MATCH, MISMATCH, align, winnow
from tillroll.llm.license_scan import TemplateIndex, scan_licenses
from tillroll.llm.license_templates import Template, default_templates

TEMPLATES = default_templates()
INDEX = TemplateIndex(TEMPLATES, 0.7)


def strip_template_markers(template: Template) -> str:
    return template.text.replace("[[", "").replace("]]", "")


def scan_text(text: str) -> list[dict]:
    return INDEX.scan(pa.array([text]))[0]


def test_winnow_selects_minimum_of_each_window():
    hashes = np.random.default_rng(0).integers(0, 50, 400)
    selected = set(winnow(hashes, 4))
    assert all(
        any(
            hashes[pos] == min(hashes[i : i + 4])
            for pos in selected & set(range(i, i + 4))
        )
        for i in range(397)
    )
    assert len(selected) < 200


def test_wide_band_alignment_matches_full_alignment_score():
    rng = np.random.default_rng(1)
    for _ in range(50):
        template = rng.integers(1, 5, 12)
        text = rng.integers(1, 5, 20)
        scores = np.zeros((13, 21), int)
        for i, j in np.ndindex(12, 20):
            diagonal = scores[i, j] + (MATCH if template[i] == text[j] else MISMATCH)
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
            )
        alignment = align(template, text, 0, 25)
        assert alignment.score == scores.max()
        assert (template[alignment.in_template] == text[alignment.in_text]).all()


@pytest.mark.parametrize(
    "template", TEMPLATES, ids=lambda template: f"{template.license}-{template.kind}"
)
def test_detects_each_template_with_correct_span(template):
    license_text = (
        strip_template_markers(template).upper().replace("\n", "\n# ").strip("#. \n")
    )
    text = f"😀 é {text_of(1, 50)}\n{license_text}\n{text_of(2, 50)}"
    [match] = scan_text(text)
    assert (match["license"], match["kind"], match["coverage"]) == (
        template.license,
        template.kind,
        1,
    )
    assert text[match["span_start"] : match["span_end"]] == license_text


def test_edits_reduce_coverage_and_fragments_do_not_match():
    words = strip_template_markers(
        next(t for t in TEMPLATES if (t.license, t.kind) == ("MIT", "text"))
    ).split()
    # Synthetic edits: replace one passage with a longer one and delete another.
    [match] = scan_text(
        " ".join(words[:70] + ["made", "up"] * 6 + words[75:120] + words[130:])
    )
    assert match["license"] == "MIT" and 0.85 < match["coverage"] < 0.95
    assert scan_text(" ".join(words[:70])) == []


def test_license_name_and_version_must_match():
    assert (
        scan_text(
            "Released under the Example License. Licensed under the Apache License, Version 1.1."
        )
        == []
    )


def test_handles_edge_cases_and_repeated_notices(spark):
    notice = "All rights reserved. "
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, notice),
        (20, notice * 40),
        (20, notice * 40),
    ]
    rows.append((21, f"{text_of(1, 300_000)} Released under the MIT License. {notice}"))
    actual = (
        scan_licenses(documents(spark, rows))
        .selectExpr("doc_id", "matches.license AS licenses", "score")
        .collect()
    )
    assert [len(row.licenses) for row in actual] == [0] * len(EDGE_CASE_TEXTS) + [
        1,
        40,
        40,
        2,
    ]
    assert tuple(actual[-1]) == (21, ["MIT", "All-Rights-Reserved"], "extra")
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_matches_exactly_the_sample_documents_that_mention_licenses(spark, sample_shop):
    expected_df = queries.read_table(spark, sample_shop, "documents").filter(
        "text RLIKE 'License|rights reserved'"
    )
    matched_df = (
        queries.license_matches(spark, sample_shop)
        .filter("n_matches > 0")
        .select("doc_id")
        .distinct()
    )
    assert to_sorted_rows(matched_df) == to_sorted_rows(expected_df, "doc_id") != []
