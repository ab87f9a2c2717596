"""Tests that compiled quality rules match a pure Python reference and run without Python UDFs or shuffles."""

import random
import re
from collections import Counter

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, split_words, text_of
from tests.support.compare import to_sorted_rows
from tillroll.llm import queries
from tillroll.llm.quality_rules import Rule, apply_quality_rules

COUNT_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"


def brute_force_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def generate_sentence(seed: int, n_words: int = 30) -> str:
    return " ".join("the" if i % 5 == 0 else f"word{seed}x{i}" for i in range(n_words))


def failed_rules(spark, texts: list[str], **options) -> list[list[str]]:
    results = (
        apply_quality_rules(documents(spark, enumerate(texts)), **options)
        .select("quality.*")
        .collect()
    )
    assert all(row.kept == (not row.failed_rules) for row in results)
    return [row.failed_rules for row in results]


def test_counts_match_reference_on_edge_cases_and_repetitive_text(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a ", "a ", "a\n", "b ", "A\t", "|😀\r\n"], k=size))
        for size in range(120)
    ]
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *texts, "a " * 8, "a " * 9, f"{text_of(1, 60_000)} " * 2]
        ),
        (None, "x"),
        (4, "x"),
    ]
    actual_df = apply_quality_rules(documents(spark, rows)).select(
        "doc_id", "quality.*"
    )
    assert Counter(to_sorted_rows(actual_df, "doc_id", *COUNT_COLUMNS)) == Counter(
        (doc_id, *brute_force_counts(text)) for doc_id, text in rows
    )
    assert apply_quality_rules(documents(spark, [])).isEmpty()


def test_each_rule_flags_its_violation_and_boundary_values_pass(spark):
    cases = {
        generate_sentence(0, 20): [],
        generate_sentence(0, 19): ["too_few_words"],
        f"{generate_sentence(0, 9)} {generate_sentence(1, 42)[4:]} x {generate_sentence(0, 9)}": [],
        f"{generate_sentence(0, 9)} {generate_sentence(1, 41)[4:]} x {generate_sentence(0, 9)}": [
            "repeated_passages"
        ],
        generate_sentence(0).replace("word", "word" * 5): ["odd_word_length"],
        generate_sentence(0).replace("x", "$"): ["many_symbols"],
        generate_sentence(0).replace("the", "thy"): ["few_stop_words"],
        " ".join(f"{word} {word}" for word in generate_sentence(0).split()): [
            "stuttering"
        ],
        "\n".join([generate_sentence(0), *["again and"] * 4]): ["repeated_lines"],
        "\n".join(f"- {generate_sentence(seed, 5)}" for seed in range(9)): [
            "mostly_bullets"
        ],
        f"{generate_sentence(0)}... \n{generate_sentence(1)}": ["trailing_off"],
        generate_sentence(0).upper(): ["shouting"],
    }
    assert failed_rules(spark, list(cases)) == list(cases.values())


def test_thresholds_and_stop_words_are_configurable(spark):
    options = {
        "rules": [Rule("not_dutch", "n_stop_words", at_least=1, at_most=2)],
        "stop_words": ["het"],
    }
    texts = ["Het huis", "the house", "het het het"]
    assert failed_rules(spark, texts, **options) == [[], ["not_dutch"], ["not_dutch"]]
    assert failed_rules(spark, [None], rules=[]) == [[]]


def test_quality_verdicts_use_native_plan_and_match_sample_labels(
    spark, sample_shop, capsys
):
    verdicts_df = queries.quality_verdicts(spark, sample_shop)
    verdicts_df.explain()
    assert not re.search("Exchange|Python|Arrow|Generate", capsys.readouterr().out)
    labelled = verdicts_df.join(
        queries.read_table(spark, sample_shop, "labels"), "doc_id"
    ).collect()
    assert all(
        row.base_failed
        == (row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words)
        for row in labelled
    )
    assert sum(
        row.kept != (row.quality and not row.base_failed) for row in labelled
    ) <= 0.01 * len(labelled)
