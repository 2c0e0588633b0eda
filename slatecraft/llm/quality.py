"""Quality rules: a table of thresholds, compiled into one expression of built-in functions."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    concat_ws,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from slatecraft.llm.text import WORD_CHARACTER, split_words

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8

# The most common function words in English, German, French and Spanish.
STOP_WORDS = tuple("""
    the of and to a in is that it for on was with as be this by at are from have
    der die und den von zu das mit sich des auf für ist im nicht dem eine ein als
    de la le et les en un du une que est pour qui dans au sur par pas
    el y los se del las por con no una para su es al lo
    """.split())

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_non_letters",
    "n_stop_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)

RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "non_letter_ratio": ("n_non_letters", "word_chars"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


class Threshold(NamedTuple):
    """Inclusive bounds on a count or ratio, applied to texts of at least `from_words` words."""

    measure: str
    low: float = float("-inf")
    high: float = float("inf")
    from_words: int = 0


THRESHOLDS = (
    Threshold("n_words", low=20),
    Threshold("mean_word_length", low=2, high=15),
    Threshold("symbols_per_word", high=0.1),
    Threshold("capital_ratio", high=0.4),
    Threshold("non_letter_ratio", high=0.4),
    Threshold("stop_word_ratio", low=0.02, from_words=50),
    Threshold("repeat_word_ratio", high=0.3),
    Threshold("dup_line_ratio", high=0.5),
    Threshold("bullet_line_ratio", high=0.9),
    Threshold("ellipsis_line_ratio", high=0.5, from_words=50),
)


def apply_quality_rules(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add the `COUNT_COLUMNS`, the names of out-of-bounds metrics (`failed_rules`) and `kept`.

    Lengths are in code points. Blank lines are ignored, and a line is a duplicate if it equals an
    earlier one. `n_repeat_words` counts the words covered by any 8-gram that occurs more than once
    in the text. Pass lowercase `stop_words` for languages the default list does not cover.

    Rows are evaluated independently, so duplicate rows and null ids are preserved, and empty input
    gives empty output. All counts are 0 for null or empty text. Ratios with a zero denominator and
    values exactly on a bound pass. Texts are processed without truncation in O(n log n) time.
    Existing columns with the same names as the added ones are overwritten.
    """
    unknown = {threshold.measure for threshold in thresholds} - {
        *COUNT_COLUMNS,
        *RATIOS,
    }
    if unknown:
        raise ValueError(f"unknown measures: {', '.join(sorted(unknown))}")
    text = coalesce("text", lit(""))
    report = _let(
        _counts(text, stop_words),
        lambda counts: _evaluate_thresholds(counts, thresholds),
    )
    # Expand the report with `inline` so it is evaluated once per row, even when filtering on `kept`.
    return docs.drop(*COUNT_COLUMNS, "failed_rules", "kept").select(
        "*", inline(array(report))
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once however often `body` or its loops use it."""
    return transform(array(value), body)[0]


def _evaluate_thresholds(counts: Column, thresholds: Sequence[Threshold]) -> Column:
    def get_metric(name: str) -> Column:
        return (
            try_divide(*(counts[n] for n in RATIOS[name]))
            if name in RATIOS
            else counts[name]
        )

    def check_rule(rule: Threshold) -> Column:
        applies = counts["n_words"] >= rule.from_words
        return when(
            applies & ~get_metric(rule.measure).between(rule.low, rule.high),
            rule.measure,
        )

    failed_rules = array_compact(
        array(*map(check_rule, thresholds)).cast("array<string>")
    )
    return _let(
        failed_rules,
        lambda rule_names: struct(
            *(counts[name].cast("long").alias(name) for name in COUNT_COLUMNS),
            rule_names.alias("failed_rules"),
            (size(rule_names) == 0).alias("kept"),
        ),
    )


def _counts(text: Column, stop_words: Sequence[str]) -> Column:
    def count_if(values: Column, condition: Callable[[Column], Column]) -> Column:
        return size(F.filter(values, condition))

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_non_letters": regexp_count(text, lit(r"[^\p{L}\s\p{M}]")),
            "n_stop_words": count_if(
                words, lambda word: lower(word).isin(list(stop_words))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": count_if(
                lines, lambda line: line.rlike(r"^\s*[-*•‣◦]\s")
            ),
            "n_ellipsis_lines": count_if(lines, _ends_with_ellipsis),
        }
        return struct(*(value.alias(name) for name, value in counts.items()))

    nonblank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER)
    )
    return _let(
        split_words(text),
        lambda words: _let(nonblank_lines, lambda lines: build_counts(words, lines)),
    )


def _ends_with_ellipsis(line: Column) -> Column:
    return line.endswith("...") | line.endswith("…")


def _count_repeated_words(words: Column) -> Column:
    def get_ngram(start: Column) -> Column:
        return concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )

    def count_covered(ngrams: Column) -> Column:
        has_repeats = size(array_distinct(ngrams)) < size(ngrams)
        return when(
            has_repeats,
            _let(_find_repeated_window_starts(ngrams), _count_covered_words),
        ).otherwise(0)

    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)
    is_long_enough = size(words) > REPEAT_WINDOW
    return when(
        is_long_enough, _let(transform(starts, get_ngram), count_covered)
    ).otherwise(0)


def _find_repeated_window_starts(ngrams: Column) -> Column:
    """Return ascending start positions of repeated n-grams, by sorting and comparing neighbours."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            preceding, following = (
                get(sorted_entries, i + step)["words"] for step in (-1, 1)
            )
            return (entry["words"] == preceding) | (entry["words"] == following)

        return sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    entries = transform(
        ngrams, lambda ngram, i: struct(ngram.alias("words"), i.alias("start"))
    )
    return _let(sort_array(entries), find_duplicate_starts)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at the sorted `starts`, counting overlaps once."""
    increments = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW))
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)
