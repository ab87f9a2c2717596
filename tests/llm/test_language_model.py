"""Test that sampled table counts follow the exact distribution and that the model learns a valid distribution."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    documents,
    split_words,
    text_of,
)
from tests.support.compare import assert_same_rows
from tillroll.llm import language_model, queries, seating
from tillroll.llm.gibbs import Prior
from tillroll.llm.language_model import LanguageModel

END_TOKEN = None


def tokenize(text: str | None) -> list[str | None]:
    return [*split_words(ascii_lower(text)), END_TOKEN]


def get_bigrams(text: str) -> list[tuple]:
    return list(zip([END_TOKEN, *tokenize(text)], tokenize(text), strict=False))


def generate_markov_text(seed: int, n_words: int) -> str:
    """Generate text from a Markov chain in which the previous word usually determines the next."""
    rng, word_ids = random.Random(seed), [0]
    while len(word_ids) < n_words:
        word_ids.append(
            (3 * word_ids[-1] + 1) % 31
            if rng.random() < 0.6
            else int(rng.paretovariate(0.7)) % 200
        )
    return " ".join(f"w{word_id}" for word_id in word_ids)


class ReferenceRestaurant:
    """Reference Pitman-Yor Chinese restaurant process sampler that adds or removes one customer at a time."""

    def __init__(self, discount: float, strength: float, parent, rng: random.Random):
        self.discount = discount
        self.strength = strength
        self.parent = parent
        self.chance = rng
        self.seats = defaultdict(list)
        self.customers = 0
        self.tables = 0

    def new_table(self, word) -> float:
        base_probability = (
            self.parent.probability(word)
            if isinstance(self.parent, ReferenceRestaurant)
            else self.parent
        )
        return (self.strength + self.discount * self.tables) * base_probability

    def probability(self, word) -> float:
        discounted_count = sum(self.seats[word]) - self.discount * len(self.seats[word])
        return (discounted_count + self.new_table(word)) / (
            self.strength + self.customers
        )

    def move(self, word, delta: int) -> None:
        table_sizes = self.seats[word]
        weights = (
            [*(size - self.discount for size in table_sizes), self.new_table(word)]
            if delta > 0
            else [*table_sizes, 0]
        )
        updated_sizes = [*table_sizes, 0]
        updated_sizes[
            self.chance.choices(range(len(updated_sizes)), weights)[0]
        ] += delta
        self.seats[word], self.customers = [
            size for size in updated_sizes if size
        ], self.customers + delta
        if len(self.seats[word]) != len(table_sizes):
            self.tables += delta
            if isinstance(self.parent, ReferenceRestaurant):
                self.parent.move(word, delta)


def compute_reference_scores(
    train_texts: list[str], eval_texts: list[str], prior: Prior
) -> list[float]:
    rng = random.Random(0)
    train_bigrams = [bigram for text in train_texts for bigram in get_bigrams(text)]
    parent = ReferenceRestaurant(
        prior.parent_discount,
        prior.parent_strength,
        1 / (len({w for _, w in train_bigrams}) + 1),
        rng,
    )
    restaurants = defaultdict(
        lambda: ReferenceRestaurant(prior.discount, prior.strength, parent, rng)
    )
    mean_probabilities = dict.fromkeys(
        (bigram for text in eval_texts for bigram in get_bigrams(text)), 0.0
    )
    for sweep in range(30):
        for context, word in train_bigrams:
            for delta in (-1, 1) if sweep else (1,):
                restaurants[context].move(word, delta)
        for context, word in mean_probabilities if sweep >= 10 else ():
            mean_probabilities[context, word] += (
                restaurants[context].probability(word) / 20
            )
    return [
        sum(math.log10(mean_probabilities[bigram]) for bigram in get_bigrams(text))
        for text in eval_texts
    ]


def test_table_counts_match_exact_distribution_for_three_customers():
    samples = seating.sample_table_counts(
        np.full(60_000, 3), np.full(60_000, 0.8), 0.5, np.random.default_rng(0)
    )
    weights = np.array([0.8 * 0.5 * 1.5, 3 * 0.8**2 * 0.5, 0.8**3])
    assert np.bincount(samples)[1:] / len(samples) == pytest.approx(
        weights / weights.sum(), abs=0.01
    )


@pytest.mark.parametrize("weight", [1e-6, 0.5, 20, 200, 2000, 1e6])
def test_table_counts_approximate_exact_distribution_for_many_customers(weight):
    n_customers, table_counts = 600, np.arange(601)
    log_weights = seating.log_stirling(0.75, n_customers)[
        n_customers
    ] + table_counts * np.log(weight)
    exact_pmf = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = exact_pmf @ table_counts
    samples = seating.sample_table_counts(
        np.full(9000, n_customers),
        np.full(9000, weight),
        0.75,
        np.random.default_rng(0),
    )
    assert samples.mean() == pytest.approx(mean, rel=0.03)
    assert samples.std() == pytest.approx(
        math.sqrt(exact_pmf @ (table_counts - mean) ** 2), rel=0.1, abs=0.05
    )


def test_scores_match_reference_sampler_regardless_of_partitioning(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(language_model, "TOKENS_PER_CELL", 300)
    train_texts = [generate_markov_text(seed, 40) for seed in range(60)]
    eval_texts = [generate_markov_text(seed, 400) for seed in range(100, 104)]
    prior = Prior(parent_strength=5)
    docs = documents(spark, enumerate(eval_texts))
    LanguageModel.fit(documents(spark, enumerate(train_texts)), prior).save(
        str(tmp_path / "model")
    )
    scores_df = LanguageModel.load(spark, str(tmp_path / "model")).score(docs)
    actual = [row.score for _, row in sorted(collect_by_id(scores_df).items())]
    assert actual == pytest.approx(
        compute_reference_scores(train_texts, eval_texts, prior), rel=0.01
    )
    reordered_df = documents(spark, enumerate(reversed(train_texts))).repartition(7)
    assert_same_rows(LanguageModel.fit(reordered_df, prior).score(docs), scores_df)


def test_edge_case_rows_and_empty_training_set(spark):
    rows = [*enumerate([*EDGE_CASE_TEXTS, text_of(1, 300_000)]), (None, "x"), (4, "x")]
    docs = documents(spark, rows)
    model = LanguageModel.fit(docs, burn_in=1, samples=1)
    actual = model.score(docs).collect()
    assert Counter((row.doc_id, row.n_known) for row in actual) == Counter(
        (i, len(tokenize(text))) for i, text in rows
    )
    assert all(-math.inf < row.score < 0 and row.perplexity > 1 for row in actual)
    assert model.score(documents(spark, [])).isEmpty()
    empty_model_scores = (
        LanguageModel.fit(documents(spark, []), burn_in=1, samples=1)
        .score(docs)
        .collect()
    )
    assert {(row.n_known, row.base_score, row.score) for row in empty_model_scores} == {
        (0, 0, 0)
    }


def test_sample_corpus_counts_are_exact_and_held_out_scores_beat_unigram_baseline(
    spark, sample_shop
):
    tokens_by_id = {
        row.doc_id: tokenize(row.text)
        for row in queries.read_table(spark, sample_shop, "documents").collect()
    }
    held_out_ids = {
        doc_id for doc_id in tokens_by_id if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    token_counts = Counter(
        token
        for doc_id in tokens_by_id.keys() - held_out_ids
        for token in tokens_by_id[doc_id]
    )
    total_tokens = token_counts.total()
    actual = collect_by_id(queries.model_scores(spark, sample_shop))
    for doc_id, tokens in tokens_by_id.items():
        assert actual[doc_id][1:5] == (
            doc_id in held_out_ids,
            len(tokens),
            sum(token in token_counts for token in tokens),
            total_tokens,
        )
        unigram_score = sum(
            math.log10(
                (token_counts[token] + 0.1)
                / (total_tokens + 0.1 * (len(token_counts) + 1))
            )
            for token in tokens
        )
        assert actual[doc_id].base_score == pytest.approx(unigram_score, rel=1e-10)
    assert (
        sum(actual[doc_id].score - actual[doc_id].base_score for doc_id in held_out_ids)
        > 0
    )
