from collections import Counter

import pytest

from slatecraft.llm.quality import Threshold, apply_quality_rules
from slatecraft.llm.queries import quality_verdicts
from tests.llm.made_up import documents, generate_prose, words


def run_quality_rules(spark, texts, *args):
    return (
        apply_quality_rules(documents(spark, texts), *args).orderBy("doc_id").collect()
    )


def test_low_quality_text_fails_expected_rule(spark):
    clean = generate_prose(120, seed=0)
    # Synthetic text, deliberately corrupted to violate each rule.
    invalid_text_by_rule = {
        "n_words": generate_prose(19, seed=0),
        "mean_word_length": " ".join(word * 9 for word in clean.split()),
        "symbols_per_word": clean.replace(" ", " | "),
        "capital_ratio": clean.upper(),
        "non_letter_ratio": " ".join(words(120, seed=0)),
        "stop_word_ratio": clean.replace(" ", "x "),
        "repeat_word_ratio": f"{clean} {clean}",
        "dup_line_ratio": clean + "\nmenu" * 5,
        "bullet_line_ratio": "- " + clean.replace(" the ", "\n- "),
        "ellipsis_line_ratio": clean.replace(" the ", "...\n"),
    }
    clean_row, *rejected_rows = run_quality_rules(
        spark, [clean, *invalid_text_by_rule.values()]
    )
    assert clean_row.kept and clean_row.failed_rules == []
    for rule, row in zip(invalid_text_by_rule, rejected_rows):
        assert rule in row.failed_rules and not row.kept


def test_repeated_word_count_matches_brute_force(spark):
    texts = [words(n, seed=n, vocabulary=2) for n in (7, 8, 9, 10, 20, 40, 60, 200)] + [
        ["a"] * 9
    ]
    for text, row in zip(
        texts, run_quality_rules(spark, [" ".join(text) for text in texts])
    ):
        ngrams = [tuple(text[i : i + 8]) for i in range(len(text) - 7)]
        counts = Counter(ngrams)
        covered = {
            i + j
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for j in range(8)
        }
        assert row.n_repeat_words == len(covered)


def test_long_text_is_measured_without_truncation(spark):
    text = words(150_000, seed=0)
    [row] = run_quality_rules(spark, [" ".join(text + text[:100])])
    assert (row.n_words, row.n_repeat_words) == (150_100, 200)


def test_custom_thresholds_have_inclusive_bounds(spark):
    rows = run_quality_rules(
        spark, [None, "a", "a b", "a b c", "a b c d"], [Threshold("n_words", 2, 3, 1)]
    )
    assert [row.kept for row in rows] == [True, False, True, True, False]
    assert run_quality_rules(spark, [None], [])[0].kept
    with pytest.raises(ValueError, match="n_wrods"):
        run_quality_rules(spark, ["a"], [Threshold("n_wrods")])


def test_query_plan_has_no_python_udf_or_shuffle_and_splits_text_once(spark, small_dir):
    passed_df = quality_verdicts(spark, small_dir).filter("kept")
    plan = passed_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
    assert plan.count(r"\x0D]+") == 1


def test_verdicts_agree_with_labels(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    joined_df = (
        quality_verdicts(spark, sample_dir)
        .filter("not base_failed")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = Counter((row.quality, row.kept) for row in joined_df.collect())
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    ), confusion_matrix
    assert (
        confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    ), confusion_matrix
