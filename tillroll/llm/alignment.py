"""Winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003) and banded local alignment of hashed words."""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

MATCH, MISMATCH, GAP = 2, -1, -1


@dataclass(frozen=True)
class Alignment:
    """An alignment score and the positions of the matching words in each sequence, in ascending order."""

    score: int
    in_template: list[int]
    in_text: list[int]


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct positions of the minimum hash in each sliding window, taking the rightmost on ties."""
    windows = sliding_window_view(hashes, min(window, len(hashes)))
    return np.unique(
        np.arange(len(windows)) + windows.shape[1] - 1 - windows[:, ::-1].argmin(axis=1)
    )


def align(
    template: np.ndarray, text: np.ndarray, diagonal: int, band: int
) -> Alignment:
    """Return the best banded Smith-Waterman alignment.

    Template word ``i`` can only align with text words within ``band`` positions of ``i + diagonal``.
    """
    width = 2 * band + 1
    positions = diagonal - band + np.arange(len(template))[:, None] + np.arange(width)
    is_match = (
        (positions >= 0)
        & (positions < len(text))
        & (text.take(positions, mode="clip") == template[:, None])
    )
    match_scores = np.where(is_match, MATCH, MISMATCH)

    # In band coordinates, a diagonal step stays in the same column. The last column is zero padding.
    scores = np.zeros((len(template) + 1, width + 1), np.int64)
    gap_costs = GAP * np.arange(width)
    for row, row_match_scores in enumerate(match_scores):
        best = np.maximum(
            np.maximum(scores[row, :-1] + row_match_scores, scores[row, 1:] + GAP), 0
        )
        scores[row + 1, :-1] = np.maximum.accumulate(best - gap_costs) + gap_costs

    row, column = divmod(int(scores.argmax()), width + 1)
    template_positions, text_positions = [], []
    while scores[row, column] > 0:
        if (
            scores[row, column]
            == scores[row - 1, column] + match_scores[row - 1, column]
        ):
            row -= 1
            if is_match[row, column]:
                template_positions.append(row)
                text_positions.append(int(positions[row, column]))
        elif scores[row, column] == scores[row - 1, column + 1] + GAP:
            row, column = row - 1, column + 1
        else:
            column -= 1
    return Alignment(int(scores.max()), template_positions[::-1], text_positions[::-1])
