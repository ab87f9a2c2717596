"""Candidate verification within one cell of the Jaccard join: a bounded batch of potentially similar sets."""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from tillroll.llm.arrays import (
    factorise,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    unpack,
)
from tillroll.llm.prefix_signatures import signatures


class SetBatch:
    """A batch of sets and their signatures, built from a table with ``size``, ``tokens`` and ``levels`` columns."""

    def __init__(self, sets: pa.Table | pa.RecordBatch, threshold: Fraction):
        self.threshold = threshold
        self.sizes = sets["size"].to_numpy()
        self.tokens, self.offsets = unpack(sets["tokens"], np.uint64)
        self.levels, _ = unpack(sets["levels"], np.uint8)
        spans = zip(
            self.offsets[:-1], self.offsets[1:], self.sizes.tolist(), strict=True
        )
        set_signatures = [
            signatures(self.tokens[a:b], self.levels[a:b], size, threshold)
            for a, b, size in spans
        ]
        self.signatures, self.reaches = map(
            np.concatenate, zip(*set_signatures, strict=True)
        )
        self.signature_offsets = lengths_to_offsets(
            [len(values) for values, _ in set_signatures]
        )
        self.signature_owners = offsets_to_row_indices(self.signature_offsets)


def find_component_roots(sets: pa.Table, threshold: Fraction) -> np.ndarray:
    """Return the lowest row index in each set's connected component. Sets sharing a ``label`` are already connected.

    Verification skips candidates in the same component. Members of the largest component need not probe
    the index, since their edges are found from the other endpoint. A group of near-duplicates thus takes linear time.
    """
    _, first_rows, labels = np.unique(
        sets["label"].to_numpy(), return_index=True, return_inverse=True
    )
    roots = first_rows[labels]
    if len(first_rows) == 1:
        return roots
    search = _ComponentSearch(SetBatch(sets, threshold))
    search.connect(0, roots)
    for row in np.flatnonzero(roots != np.bincount(roots).argmax()):
        search.connect(row, roots)
    return roots


class _ComponentSearch:
    def __init__(self, batch: SetBatch):
        self.batch = batch
        distinct_tokens, self.token_ids = factorise(batch.tokens)
        self.held = np.zeros(len(distinct_tokens), bool)
        self.searched = np.zeros(len(batch.sizes), bool)
        order = np.argsort(batch.signatures)
        self.index = batch.signatures[order]
        self.owners = batch.signature_owners[order]
        self.reaches = batch.reaches[order]

    def connect(self, row: int, roots: np.ndarray) -> None:
        """Merge the component of ``row`` with those of all matching sets, updating ``roots`` in place."""
        self.searched[row] = True
        is_pending = (roots != roots[row]) & ~self.searched
        if not is_pending.any():
            return
        matches = self._verified(
            row, np.flatnonzero(self._candidates(row) & is_pending)
        )
        if len(matches):
            merged_roots = np.append(roots[matches], roots[row])
            roots[np.isin(roots, merged_roots)] = merged_roots.min()

    def _candidates(self, row: int) -> np.ndarray:
        batch = self.batch
        probe_slice = slice(*batch.signature_offsets[row : row + 2])
        starts = np.searchsorted(self.index, batch.signatures[probe_slice])
        lengths = (
            np.searchsorted(self.index, batch.signatures[probe_slice], side="right")
            - starts
        )
        postings = concat_ranges(starts, lengths)
        hits = self.owners[postings]
        max_sizes = np.repeat(batch.reaches[probe_slice], lengths)
        is_candidate = np.zeros(len(batch.sizes), bool)
        is_candidate[
            hits[
                (self.reaches[postings] >= batch.sizes[row])
                & (max_sizes >= batch.sizes[hits])
            ]
        ] = True
        return is_candidate

    def _verified(self, row: int, candidates: np.ndarray) -> np.ndarray:
        batch = self.batch
        if not len(candidates):
            return candidates
        probe_token_ids = self.token_ids[batch.offsets[row] : batch.offsets[row + 1]]
        lengths = batch.offsets[candidates + 1] - batch.offsets[candidates]
        self.held[probe_token_ids] = True
        is_shared = self.held[
            self.token_ids[concat_ranges(batch.offsets[candidates], lengths)]
        ]
        self.held[probe_token_ids] = False
        overlap = np.add.reduceat(
            is_shared, lengths_to_offsets(lengths)[:-1], dtype=np.int64
        )
        union = batch.sizes[row] + batch.sizes[candidates] - overlap
        return candidates[
            overlap * batch.threshold.denominator >= union * batch.threshold.numerator
        ]
