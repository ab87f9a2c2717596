"""Detection of license texts and notices in documents.

An inverted index holds the winnowed fingerprints of the templates. Every word trigram of a document
is looked up in it, and each hit votes for a template and a start offset. Banded alignment against
the template runs only at offsets with enough votes. No shuffle is needed.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from tillroll.llm.alignment import Alignment, align, winnow
from tillroll.llm.arrays import (
    count_values,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from tillroll.llm.license_templates import Template, default_templates
from tillroll.llm.tasks import add_computed_columns
from tillroll.llm.words import ALPHANUMERIC_RUN, TokenizedBatch, split_words

NGRAM_SIZE = 3
MAX_WINNOWING_WINDOW = 4
MAX_BAND = 32
MAX_TEMPLATE_BYTES = 16 * 2**20

# Align at an offset only if it has this fraction of the votes a contiguous match at minimum coverage would get.
MIN_VOTE_SHARE = 0.2

_PREFILTER_SIZE = 2**20
_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "kind": pa.string(),
            "coverage": pa.float64(),
            "matched_words": pa.int64(),
            "span_start": pa.int64(),
            "span_end": pa.int64(),
        }
    )
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    min_coverage: float = 0.7,
) -> DataFrame:
    """Add a ``matches`` column listing the templates found in each ``text``, in order of appearance.

    Each match has the template's ``license`` and ``kind``, the ``matched_words`` count, the fraction of the
    template matched as ``coverage``, and the span ``text[span_start:span_end]`` in code points. Matching
    ignores punctuation, line breaks and ASCII case. Among overlapping matches, the highest alignment score
    wins; ties are broken by higher coverage and then by template order.

    A null or empty text has no matches. Rows are processed independently. An existing ``matches`` column is
    replaced, and all others are preserved. The templates are broadcast, so their total size is limited.
    """
    templates = default_templates() if templates is None else templates
    if (
        not templates
        or sum(len(template.text.encode()) for template in templates)
        > MAX_TEMPLATE_BYTES
    ):
        raise ValueError(
            f"give between 1 and {MAX_TEMPLATE_BYTES} bytes of templates for one scan"
        )
    index = docs.sparkSession.sparkContext.broadcast(
        TemplateIndex(templates, min_coverage)
    )

    def scan(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            [pa.array(index.value.scan(texts), _MATCHES_TYPE)], ["matches"]
        )

    return add_computed_columns(
        docs, scan, f"matches {from_arrow_type(_MATCHES_TYPE).simpleString()}", "text"
    )


@dataclass(frozen=True)
class _Pattern:
    """A template compiled to word hashes, with the positions of its fingerprints and required words."""

    template: Template
    words: np.ndarray
    required: frozenset[int]
    positions: np.ndarray
    fingerprints: np.ndarray

    @classmethod
    def of(cls, template: Template) -> "_Pattern":
        words = split_words(pa.array([template.text]), ALPHANUMERIC_RUN)
        if len(words.hashes) < NGRAM_SIZE:
            raise ValueError(
                f"a template of {template.license} has fewer than {NGRAM_SIZE} words"
            )
        segments = split_words(
            pa.array(re.split(r"\[\[|]]", template.text)), ALPHANUMERIC_RUN
        )
        required = frozenset(
            concat_ranges(segments.offsets[1:-1:2], segments.counts[1::2]).tolist()
        )
        _, ngrams = words.shingles(NGRAM_SIZE)
        # One changed word invalidates three trigrams, so short notices keep all their trigrams.
        positions = winnow(ngrams, min(MAX_WINNOWING_WINDOW, 1 + len(ngrams) // 16))
        return cls(template, words.hashes, required, positions, ngrams[positions])

    def coverage(self, alignment: Alignment) -> float:
        return len(alignment.in_template) / len(self.words)

    def occurrences(
        self, word_hashes: np.ndarray, diagonals: np.ndarray, min_coverage: float
    ) -> Iterator[Alignment]:
        """Yield matching alignments, most-voted diagonal first. ``diagonals`` must be sorted ascending."""
        band = min(MAX_BAND, 2 + len(self.words) // 4)
        offsets, votes = count_values(diagonals)
        support = np.searchsorted(
            diagonals, offsets + band, side="right"
        ) - np.searchsorted(diagonals, offsets - band)
        is_candidate = support >= MIN_VOTE_SHARE * min_coverage * len(self.positions)
        unmatched_hashes = word_hashes.copy() if is_candidate.any() else word_hashes
        for offset in offsets[is_candidate][
            np.argsort(-votes[is_candidate], kind="stable")
        ].tolist():
            alignment = align(self.words, unmatched_hashes, offset, band)
            if (
                alignment.score
                and self.coverage(alignment) >= min_coverage
                and self.required.issubset(alignment.in_template)
            ):
                unmatched_hashes[alignment.in_text[0] : alignment.in_text[-1] + 1] = 0
                yield alignment


class TemplateIndex:
    """An inverted index from fingerprints to their templates and positions."""

    def __init__(self, templates: Sequence[Template], min_coverage: float):
        self.patterns = [_Pattern.of(template) for template in templates]
        self.min_coverage = min_coverage
        fingerprints = np.concatenate(
            [pattern.fingerprints for pattern in self.patterns]
        )
        order = np.argsort(fingerprints)
        self.fingerprints = fingerprints[order]
        self.positions = np.concatenate(
            [pattern.positions for pattern in self.patterns]
        )[order]
        self.owners = np.repeat(
            np.arange(len(templates)),
            [len(pattern.positions) for pattern in self.patterns],
        )[order]
        self.screen = np.zeros(_PREFILTER_SIZE, bool)
        self.screen[fingerprints.view(np.int64) & (_PREFILTER_SIZE - 1)] = True

    def scan(self, texts: pa.Array) -> list[list[dict]]:
        """Return the license matches for each text."""
        words = split_words(texts, ALPHANUMERIC_RUN)
        candidates_by_row = [[] for _ in range(len(texts))]
        for row, pattern, diagonals in self._candidates(words):
            word_hashes = words.hashes[words.offsets[row] : words.offsets[row + 1]]
            candidates_by_row[row] += [
                (pattern, alignment)
                for alignment in pattern.occurrences(
                    word_hashes, diagonals, self.min_coverage
                )
            ]
        return [
            _select_best_matches(words, row, candidates) if candidates else []
            for row, candidates in enumerate(candidates_by_row)
        ]

    def _candidates(
        self, words: TokenizedBatch
    ) -> Iterator[tuple[int, _Pattern, np.ndarray]]:
        positions, ngrams = words.shingles(NGRAM_SIZE)
        prefilter_hits = np.flatnonzero(
            self.screen[ngrams.view(np.int64) & (_PREFILTER_SIZE - 1)]
        )
        starts = np.searchsorted(self.fingerprints, ngrams[prefilter_hits])
        lengths = (
            np.searchsorted(self.fingerprints, ngrams[prefilter_hits], side="right")
            - starts
        )
        postings = concat_ranges(starts, lengths)
        positions = np.repeat(positions[prefilter_hits], lengths)
        rows = words.text_of(positions)
        group_keys = rows * len(self.patterns) + self.owners[postings]
        diagonals = positions - words.offsets[rows] - self.positions[postings]
        order = np.lexsort((diagonals, group_keys))
        group_offsets = run_offsets(group_keys[order])
        for start, end in zip(group_offsets[:-1], group_offsets[1:], strict=True):
            row, pattern_index = divmod(
                int(group_keys[order[start]]), len(self.patterns)
            )
            yield row, self.patterns[pattern_index], diagonals[order[start:end]]


def _select_best_matches(
    words: TokenizedBatch, row: int, candidates: list[tuple[_Pattern, Alignment]]
) -> list[dict]:
    row_slice = slice(words.offsets[row], words.offsets[row + 1])
    starts = words.starts[row_slice] - words.text_starts[row]
    ends = words.ends[row_slice] - words.text_starts[row]
    encoded = np.frombuffer(words.data, np.uint8, ends[-1], words.text_starts[row])
    code_point_offsets = lengths_to_offsets(encoded & 0xC0 != 0x80)

    is_covered = np.zeros(len(starts), bool)
    matches = []
    for pattern, alignment in sorted(
        candidates,
        key=lambda candidate: (
            -candidate[1].score,
            -candidate[0].coverage(candidate[1]),
        ),
    ):
        first = alignment.in_text[0]
        last = alignment.in_text[-1]
        if is_covered[first : last + 1].mean() < 0.5:
            is_covered[first : last + 1] = True
            matches.append(
                {
                    "license": pattern.template.license,
                    "kind": pattern.template.kind,
                    "coverage": pattern.coverage(alignment),
                    "matched_words": len(alignment.in_text),
                    "span_start": code_point_offsets[starts[first]],
                    "span_end": code_point_offsets[ends[last]],
                }
            )
    return sorted(matches, key=lambda match: match["span_start"])
