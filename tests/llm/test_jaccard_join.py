"""Test that the Jaccard join finds the same groups as a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    split_words,
    generate_words,
    text_of,
)
from tests.support.compare import to_sorted_rows
from tillroll.llm import jaccard_join, queries, shingle_sets
from tillroll.llm.jaccard_join import find_near_duplicate_groups
from tillroll.llm.prefix_signatures import max_missing_tokens, signatures

THRESHOLD = Fraction(4, 5)


def brute_force_groups(
    rows: list[tuple], shingle_size: int = 5, threshold: Fraction = THRESHOLD
) -> Counter:
    word_lists = [split_words(ascii_lower(text)) for _, text in rows]
    shingles = [
        {
            " ".join(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in word_lists
    ]
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        min_size, max_size = sorted((len(shingles[a]), len(shingles[b])))
        if (
            min_size
            and min_size * threshold.denominator >= max_size * threshold.numerator
            and groups[a] is not groups[b]
        ):
            overlap = len(shingles[a] & shingles[b])
            if (
                overlap * threshold.denominator
                >= (min_size + max_size - overlap) * threshold.numerator
            ):
                merged = groups[a] | groups[b]
                for i in merged:
                    groups[i] = merged
    component_ids = [
        min({rows[i][0] for i in group} - {None}, default=None) for group in groups
    ]
    return Counter(
        (rows[i][0], len(shingles[i]), component_ids[i], len(groups[i]))
        for i in range(len(rows))
    )


def apply_random_edits(words: list[str], rng: random.Random, n_edits: int) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = rng.choices(
            ["ka", "zo", f"new{rng.random()}"], k=1
        )
    return words


@pytest.mark.parametrize("threshold", [Fraction(1, 2), THRESHOLD, Fraction(1)])
def test_sets_at_threshold_share_signature_after_size_filter(threshold):
    rng = np.random.default_rng(1)
    for _ in range(600):
        size = int(rng.choice([1, 2, 3, 5, 9, 17, 40, 70, 300]))
        tokens = rng.integers(0, 2**63, size).astype(np.uint64)
        levels = rng.choice(
            [[1, 8, 14], [8, 14], [14], [1]][rng.integers(4)], size
        ).astype(np.uint8)
        # Make the sets differ as much as the threshold allows, often in their rarest tokens.
        order = (
            np.lexsort((tokens, levels))
            if rng.random() < 0.5
            else rng.permutation(size)
        )
        membership = np.zeros(size, int)
        membership[order[: max_missing_tokens(size, threshold)]] = rng.choice(
            [1, rng.integers(1, 3)], 1
        )[0]
        membership[(membership > 0) & (rng.random(size) < rng.random())] = 2
        x, y = (np.flatnonzero(membership != excluded) for excluded in (1, 2))
        eligible_signatures = []
        for indices, other_indices in ((x, y), (y, x)):
            signature_hashes, max_match_sizes = signatures(
                tokens[indices], levels[indices], len(indices), threshold
            )
            eligible_signatures.append(
                set(signature_hashes[max_match_sizes >= len(other_indices)])
            )
        assert eligible_signatures[0] & eligible_signatures[1]


def test_frequent_tokens_are_indexed_only_as_bounded_number_of_combinations():
    tokens = np.random.default_rng(2).integers(0, 2**63, 50_000).astype(np.uint64)
    signature_hashes, _ = signatures(
        tokens, np.full(len(tokens), 14, np.uint8), len(tokens), THRESHOLD
    )
    assert not set(signature_hashes) & set(tokens)
    assert len(signature_hashes) < 2 * len(tokens)


def test_groups_near_threshold_match_brute_force_across_blocks_and_tiles(
    spark, cluster_like, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "TILE_TOKENS", 12_000)
    monkeypatch.setattr(shingle_sets, "BLOCK_BYTES", 20_000)
    rng = random.Random(3)
    shared_prefix = generate_words(0, 80)
    word_lists = []
    for seed, (length, n_variants) in enumerate(
        [(50, 250), (70, 150), (135, 120), (30, 40), (9, 20)], start=1
    ):
        word_lists += [
            apply_random_edits(generate_words(seed, length), rng, rng.randint(1, 3))
            for _ in range(n_variants)
        ]
    for _ in range(60):
        word_lists.append(
            apply_random_edits(
                word_lists[-1] if len(word_lists[-1]) > 90 else generate_words(9, 100),
                rng,
                1,
            )
        )
    word_lists += [
        shared_prefix + generate_words(100 + i, rng.randint(1, 25)) for i in range(120)
    ]
    rows = list(
        zip(
            rng.sample(range(10_000), len(word_lists)),
            map(" ".join, word_lists),
            strict=True,
        )
    )
    expected = brute_force_groups(rows)
    assert 100 < len({row[2] for row in expected}) < 600
    assert (
        Counter(to_sorted_rows(find_near_duplicate_groups(documents(spark, rows))))
        == expected
    )


def test_edge_case_rows_and_threshold_boundaries(spark):
    long_text = text_of(1, 200_000)
    words = [f"w{i}" for i in range(14)]
    rows = [*enumerate(EDGE_CASE_TEXTS * 2), (20, long_text), (21, long_text + " more")]
    rows += [(22, "A b"), (23, "a\nB"), (24, "b a")]
    # A Jaccard similarity of 8/10 is exactly at the threshold; 6/8 is below it.
    rows += [
        (30, " ".join(words)),
        (31, " ".join(words[:12])),
        (32, " ".join(words[:10])),
    ]
    rows += [
        (None, "a b"),
        (None, "alone"),
        (40, "twice"),
        (40, "twice"),
        (40, "other text"),
    ]
    actual = to_sorted_rows(find_near_duplicate_groups(documents(spark, rows)))
    assert Counter(actual) == brute_force_groups(rows)
    assert {(31, 8, 30, 2), (32, 6, 32, 1), (8, 0, 8, 1), (None, 1, 22, 3)} <= set(
        actual
    )


def test_empty_input_produces_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_groups_match_brute_force_on_sample_corpus(spark, small_shop):
    rows = to_sorted_rows(
        queries.read_table(spark, small_shop, "documents"), "doc_id", "text"
    )
    assert Counter(
        to_sorted_rows(queries.near_duplicates(spark, small_shop))
    ) == brute_force_groups(rows)
