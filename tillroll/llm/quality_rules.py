"""Heuristic quality rules: a table of thresholds, compiled into one projection of built-in Spark functions.

No Python UDFs, shuffles or explodes are needed. Each document's signals are computed with array
functions over its own words and lines.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    get,
    greatest,
    least,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 8

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by this are at from have not or
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch
    de la le et les des en un du une que est pour qui dans par sur pas au avec ne
    de la que el en y los se del las un por con no una su para es al lo como
    """.split())


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on a quality signal. A document fails the rule if its signal is out of bounds."""

    name: str
    signal: str
    at_least: float | None = None
    at_most: float | None = None


BASE_RULES = (
    Rule("too_few_words", "n_words", at_least=20),
    Rule("repeated_passages", "repeat_word_ratio", at_most=0.3),
)

RULES = (
    *BASE_RULES,
    Rule("odd_word_length", "mean_word_length", at_least=2.5, at_most=14),
    Rule("many_symbols", "symbol_ratio", at_most=0.1),
    Rule("few_stop_words", "stop_word_ratio", at_least=0.04),
    Rule("stuttering", "stutter_ratio", at_most=0.3),
    Rule("repeated_lines", "dup_line_ratio", at_most=0.5),
    Rule("mostly_bullets", "bullet_line_ratio", at_most=0.9),
    Rule("trailing_off", "ellipsis_line_ratio", at_most=0.3),
    Rule("shouting", "shouted_ratio", at_most=0.5),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add a ``quality`` struct with all signals for the full ``text``, the ``failed_rules`` names and a ``kept`` flag.

    Counts: ``n_words`` (split on ASCII whitespace), ``word_chars``, ``n_symbols``, ``n_stop_words``,
    ``n_lines`` (non-blank lines), ``n_dup_lines`` (duplicates of an earlier line) and ``n_repeat_words``
    (words in 8-grams that occur more than once). Ratios: ``mean_word_length``; ``symbol_ratio``,
    ``stop_word_ratio``, ``repeat_word_ratio`` and ``stutter_ratio`` (consecutive duplicates) per word;
    ``dup_line_ratio``, ``bullet_line_ratio`` and ``ellipsis_line_ratio`` per line; and ``shouted_ratio``,
    the fraction of bytes in all-uppercase lines.

    Every signal is 0 for null or empty text. Rows are evaluated independently. An existing
    ``quality`` column is replaced, and all other columns are preserved.
    """
    signals = _evaluate_once(
        _compute_counts(coalesce("text", lit("")), stop_words), _compute_signals
    )
    return docs.withColumn(
        "quality",
        _evaluate_once(signals, lambda values: _evaluate_rules(values, rules)),
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and apply ``func`` to it. The optimiser would inline a plain column at every use."""
    return transform(array(value), lambda computed: func(computed))[0]


def _build_struct(fields: dict[str, Column]) -> Column:
    return struct(*[value.alias(name) for name, value in fields.items()])


def _compute_counts(text: Column, stop_words: Collection[str]) -> Column:
    stop_word_forms = sorted(
        {
            form
            for word in stop_words
            for form in (word, word.capitalize(), word.upper())
        }
    )

    def build_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        uppercase_lines = F.filter(
            lines, lambda line: ~line.rlike(r"[\p{Ll}\p{Lo}]") & line.rlike(r"\p{Lu}")
        )
        counts = {
            "n_words": size(words),
            "word_chars": F.length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL)),
            "n_stop_words": size(
                F.filter(words, lambda word: word.isin(stop_word_forms))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_stutters": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(r"^\s*+[-*•‣◦]\s"))
            ),
            "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
            "line_bytes": octet_length(array_join(lines, "")),
            "shouted_bytes": octet_length(array_join(uppercase_lines, "")),
        }
        return _build_struct(
            {name: count.cast("long") for name, count in counts.items()}
        )

    words = regexp_extract_all(text, lit(WORD), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return _evaluate_once(_build_struct({"words": words, "lines": lines}), build_counts)


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated n-grams. A cheap hash check rules out most texts; the rest are compared exactly."""
    starts = sequence(lit(1), size(words) - REPEAT_WINDOW + 1)

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start, REPEAT_WINDOW)

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram["words"] == get(sorted_ngrams, i - 1)["words"]) | (
                ngram["words"] == get(sorted_ngrams, i + 1)["words"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(positions: Column) -> Column:
        lengths = transform(
            positions,
            lambda pos, i: least(get(positions, i + 1) - pos, lit(REPEAT_WINDOW)),
        )
        return aggregate(lengths, lit(0), lambda acc, length: acc + length)

    hashes = transform(starts, lambda start: xxhash64(get_ngram(start)))
    ngrams = transform(
        starts,
        lambda start: _build_struct(
            {"words": array_join(get_ngram(start), " "), "start": start}
        ),
    )
    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(size(array_distinct(hashes)) == size(words) - REPEAT_WINDOW + 1, 0)
        .otherwise(
            _evaluate_once(
                _evaluate_once(sort_array(ngrams), find_duplicate_starts),
                count_covered_words,
            )
        )
    )


def _compute_signals(counts: Column) -> Column:
    def ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / greatest(counts[denominator], lit(1))

    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_stop_words",
        "n_lines",
        "n_dup_lines",
        "n_repeat_words",
    )
    ratios = {
        "mean_word_length": ratio("word_chars", "n_words"),
        "symbol_ratio": ratio("n_symbols", "n_words"),
        "stop_word_ratio": ratio("n_stop_words", "n_words"),
        "repeat_word_ratio": ratio("n_repeat_words", "n_words"),
        "stutter_ratio": ratio("n_stutters", "n_words"),
        "dup_line_ratio": ratio("n_dup_lines", "n_lines"),
        "bullet_line_ratio": ratio("n_bullet_lines", "n_lines"),
        "ellipsis_line_ratio": ratio("n_ellipsis_lines", "n_lines"),
        "shouted_ratio": ratio("shouted_bytes", "line_bytes"),
    }
    return _build_struct({name: counts[name] for name in count_fields} | ratios)


def _evaluate_rules(signals: Column, rules: Sequence[Rule]) -> Column:
    def is_violated(rule: Rule) -> Column:
        return (signals[rule.signal] < lit(rule.at_least)) | (
            signals[rule.signal] > lit(rule.at_most)
        )

    failed = array_compact(
        array(*[when(is_violated(rule), rule.name) for rule in rules]).cast(
            "array<string>"
        )
    )
    return signals.withField("failed_rules", failed).withField(
        "kept", size(failed) == 0
    )
