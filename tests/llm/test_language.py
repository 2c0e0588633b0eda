from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, when

from slatecraft.llm.language import identify_language, learn_profiles
from slatecraft.llm.queries import language_id, read_corpus_table
from tests.comparing import assert_same_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, documents

EXAMPLES = [
    ("en", "The weather was fine, and they thought of nothing other than the journey."),
    ("en", "Nothing is worth having without the thinking."),
    ("de", "Das Wetter war schön, und sie dachten an nichts anderes als die Reise."),
    ("ru", "Погода была хорошей, и они думали только о поездке."),
    (None, "zzz zzz zzz"),
    ("xx", None),
    ("yy", "123"),
]


def reference_profile(text, size):
    padded = [
        f" {w} "
        for w in "".join(c if c.isalpha() else " " for c in text.lower()).split()
    ]
    ngrams = Counter(
        w[i : i + n] for w in padded for n in (1, 2, 3) for i in range(len(w) - n + 1)
    )
    return sorted(
        ngrams.keys() - {" "}, key=lambda ngram: (-ngrams[ngram], len(ngram), ngram)
    )[:size]


def reference_prediction(text, lang_profile_size, text_profile_size):
    text_profile = reference_profile(text or "", text_profile_size)
    if not text_profile:
        return "und", 0.0
    distances = {}
    for lang in ("de", "en", "ru"):
        lang_profile = reference_profile(
            " ".join(t for label, t in EXAMPLES if label == lang), lang_profile_size
        )
        distances[lang] = sum(
            (
                abs(lang_profile.index(ngram) - i)
                if ngram in lang_profile
                else lang_profile_size
            )
            for i, ngram in enumerate(text_profile)
        )
    best_lang = min(distances, key=distances.get)
    return best_lang, 1 - distances[best_lang] / (len(text_profile) * lang_profile_size)


def test_predictions_match_reference_out_of_place_distance(spark):
    profiles = learn_profiles(
        spark.createDataFrame(EXAMPLES, "lang string, text string"), size=60
    )
    assert sorted(profiles) == ["de", "en", "ru"]
    digit_prefixed_text = "1 " * 10**5 + "поездке"
    texts = [
        *EDGE_CASE_TEXTS,
        "the other thing",
        "die schöne Reise",
        "они были",
        digit_prefixed_text,
    ]
    rows = (
        identify_language(documents(spark, texts), profiles, 25)
        .orderBy("doc_id")
        .collect()
    )
    for text, row in zip(texts, rows):
        lang, score = reference_prediction(text, 60, 25)
        assert (row.lang_pred, row.score) == (lang, pytest.approx(score))
    assert [row.lang_pred for row in rows[-4:]] == ["en", "de", "ru", "ru"]


def test_ties_break_alphabetically_and_empty_profiles_return_undetermined(spark):
    tied_df = spark.createDataFrame(
        [("b", "same"), ("a", "same")], "lang string, text string"
    )
    docs_df = documents(spark, ["same"])
    assert identify_language(docs_df, learn_profiles(tied_df)).first()[2:] == (1.0, "a")
    assert identify_language(docs_df, {}).first()[2:] == (0.0, "und")


def test_held_out_accuracy_meets_threshold(spark, sample_dir):
    predictions_df = language_id(spark, sample_dir).join(
        read_corpus_table(spark, sample_dir), "doc_id"
    )
    is_correct = (col("lang_pred") == col("lang")).cast("int")
    assert predictions_df.filter("held_out").agg(avg(is_correct)).first()[0] >= 0.97


def test_held_out_labels_do_not_affect_predictions(spark, small_dir, tmp_path):
    predictions_df = language_id(spark, small_dir)
    docs_df = read_corpus_table(spark, small_dir).join(
        predictions_df.select("doc_id", "held_out"), "doc_id"
    )
    relabelled_df = docs_df.withColumn(
        "lang", when(col("held_out"), "xx").otherwise(col("lang"))
    )
    relabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(language_id(spark, str(tmp_path)), predictions_df)
