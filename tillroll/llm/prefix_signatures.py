"""Prefix filtering with token combinations (the k-wise signatures of Wang et al., SIGMOD 2016).

Tokens are sorted rarest first and partitioned into classes. Class k is indexed by combinations of k tokens:
rare tokens individually, frequent ones in pairs, very frequent ones in triples. To limit the number of
combinations, each frequent class is hashed into groups, and only tokens in the same group are combined.

Two sets that share no combination from a group with m tokens in the prefix differ in at least
m - k + 1 of them. The prefix is extended until these guaranteed mismatches exceed what the threshold
allows. Sets that meet the similarity threshold therefore always share a signature.
"""

from fractions import Fraction
from functools import cache
from itertools import combinations

import numpy as np

from tillroll.llm.arrays import mix64, concat_ranges, run_offsets

# Tokens with a document frequency above 2**5 are indexed in pairs, and those above 2**10 in triples.
CLASS_BOUNDARIES = np.array([5, 10])

# A set's size divided by its number of groups per class is between this value and twice this value.
TOKENS_PER_GROUP = 4


def rarity_levels(document_counts: np.ndarray) -> np.ndarray:
    """Return ceil(log2(count)) for each document count: 0 for a token that occurs in only one document."""
    return np.frexp(document_counts - 1)[1].astype(np.uint8)


def max_missing_tokens(size, threshold: Fraction):
    """Return the maximum number of a set's tokens that can be missing from a matching set."""
    return size * (threshold.denominator - threshold.numerator) // threshold.denominator


def signatures(
    tokens: np.ndarray, levels: np.ndarray, size: int, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the signatures of a set of ``size`` tokens, of which only ``tokens`` also occur in other sets.

    Also return, for each signature, the size of the largest matching set for which it can be the first
    shared signature. This combines the length filter and the positional filter into one bound.
    """
    n_unshared = size - len(tokens)
    required_mismatches = max_missing_tokens(size, threshold) + 1 - n_unshared
    order = np.lexsort((tokens, levels))
    tokens = tokens[order]
    classes = 1 + np.searchsorted(CLASS_BOUNDARIES, levels[order])

    n_single = min(required_mismatches, int(np.searchsorted(classes, 2)))
    signature_chunks, mismatch_chunks = [], []
    if n_single < required_mismatches:
        n_rare = n_single
        for n_groups in _group_counts(size, threshold):
            hashes, prior_mismatches, is_complete = _build_prefix_combinations(
                tokens[n_rare:],
                classes[n_rare:],
                required_mismatches - n_rare,
                n_groups,
            )
            signature_chunks += hashes
            mismatch_chunks += [n_rare + count for count in prior_mismatches]
            if not is_complete:
                # Sets with a complete prefix match this one on combinations; the others match on single tokens.
                n_single = required_mismatches

    max_overlap = (
        size - n_unshared - np.concatenate([np.arange(n_single), *mismatch_chunks])
    )
    max_match_sizes = (
        max_overlap
        * (threshold.numerator + threshold.denominator)
        // threshold.numerator
        - size
    )
    return np.concatenate([tokens[:n_single], *signature_chunks]), max_match_sizes


def _group_counts(size: int, threshold: Fraction) -> set[int]:
    """Return the group counts of this set and any smaller match, since a pair uses its smaller set's grouping."""
    min_match_size = size - max_missing_tokens(size, threshold)
    powers = range(min_match_size.bit_length() - 1, size.bit_length())
    return {max(1, 2**power // TOKENS_PER_GROUP) for power in powers}


def _build_prefix_combinations(
    tokens: np.ndarray, classes: np.ndarray, required_mismatches: int, n_groups: int
) -> tuple[list, list, bool]:
    """Return the extended prefix's combinations, the guaranteed mismatches before each, and whether it is complete."""
    groups = classes * n_groups + (tokens % np.uint64(n_groups)).astype(np.int64)
    group_order = np.argsort(groups, kind="stable")
    group_sizes = np.diff(run_offsets(groups[group_order]))
    rank_in_group = concat_ranges(np.zeros_like(group_sizes), group_sizes)
    tokens = tokens[group_order]
    classes = classes[group_order]

    ends_combination = rank_in_group >= classes - 1
    end_flags_by_rarity = np.zeros(len(tokens), np.int64)
    end_flags_by_rarity[group_order] = ends_combination
    prior_mismatches = np.cumsum(end_flags_by_rarity)[group_order] - 1
    end_indices = np.flatnonzero(
        ends_combination & (prior_mismatches < required_mismatches)
    )

    signature_chunks, mismatch_chunks = [], []
    for k, rank in set(
        zip(
            classes[end_indices].tolist(),
            rank_in_group[end_indices].tolist(),
            strict=True,
        )
    ):
        indices = end_indices[
            (classes[end_indices] == k) & (rank_in_group[end_indices] == rank)
        ]
        offsets = _combination_offsets(k, rank)
        signature_chunks.append(
            mix64(
                tokens[indices[:, None, None] - offsets].sum(axis=2).ravel()
                + np.uint64(n_groups)
            )
        )
        mismatch_chunks.append(np.repeat(prior_mismatches[indices], len(offsets)))
    return signature_chunks, mismatch_chunks, len(end_indices) == required_mismatches


@cache
def _combination_offsets(k: int, earlier: int) -> np.ndarray:
    """Return all combinations of a token with k - 1 of the ``earlier`` tokens in its group, as backward offsets."""
    return np.array(
        [(0, *offsets) for offsets in combinations(range(1, earlier + 1), k - 1)]
    )
