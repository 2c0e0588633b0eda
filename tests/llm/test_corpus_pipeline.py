import pytest
from pyspark.sql.functions import col, length, lit, when

import corpus_pipeline
from slatecraft.sources.scratch import materialize
from tests.llm.brute_force import as_bytes, whole_text_encoder
from tests.llm.made_up import documents, generate_prose


def test_each_stage_applies_only_its_expected_changes(spark):
    passage = generate_prose(60, seed=99)
    # The junk and foreign-language texts are synthetic test data.
    texts = {
        "clean": f"{generate_prose(200, seed=1)}\n{passage}",
        "also clean": generate_prose(200, seed=2),
        "junk": generate_prose(200, seed=3).replace(" ", "### "),
        "null": None,
        "foreign": " ".join(
            "αβγδεζηθικλμνξοπρστυφχψωάέήίόύώ"[i : i + 5] for i in range(25)
        ),
        "near copy": generate_prose(195, seed=2),
        "quoting": f"{generate_prose(100, seed=4)} {passage} end",
    }
    names = list(texts)
    conflicting_cols = dict.fromkeys(
        ["kept", "score", "row", "n_words", "spans", "length"], lit("mine")
    )
    metadata_cols = {
        "lang": when(col("doc_id") < 2, "en"),
        "n_chars": length("text").cast("long"),
    }
    docs_df = documents(spark, list(texts.values())).withColumns(
        metadata_cols | conflicting_cols
    )
    dropped_by_stage = [{"junk", "null"}, {"foreign"}, {"near copy"}, set()]
    schema = docs_df.dtypes
    for (name, stage), dropped in zip(corpus_pipeline.STAGES, dropped_by_stage):
        docs_df = materialize(stage(spark, docs_df, ""))
        texts = {key: text for key, text in texts.items() if key not in dropped}
        if name == "substring_dedup":
            texts["quoting"] = f"{generate_prose(100, seed=4)} end"
        rows = docs_df.collect()
        assert (
            docs_df.dtypes == schema
            and {names[row.doc_id]: row.text for row in rows} == texts
        )
        assert all(
            row.n_chars == len(row.text) and set(row[4:]) == {"mine"} for row in rows
        )

    chunks = corpus_pipeline.STAGES[-1][1](spark, docs_df, "").collect()
    encode = whole_text_encoder("word_bpe_49k.json")
    expected = {name: as_bytes([*encode(text), 1]) for name, text in texts.items()}
    assert {names[chunk.doc_id]: chunk.ids for chunk in chunks} == expected
    assert {chunk.sequence_id for chunk in chunks} == {0}


# Among the valid documents, 15 and 20 onward are duplicates, and 17 only repeats a prefix of 14.
@pytest.mark.parametrize(
    "folder, ids", [("odd_corpus", {None, 14, 16, 18, 19}), ("empty_corpus", set())]
)
def test_pipeline_handles_edge_case_and_empty_tables(spark, request, folder, ids):
    chunks_df = corpus_pipeline.run_pipeline(spark, request.getfixturevalue(folder))
    assert {chunk.doc_id for chunk in chunks_df.collect()} == ids
