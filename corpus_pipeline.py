"""Build packed training sequences from raw documents: filter, deduplicate, tokenize and pack.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>

Each stage takes the session, the previous stage's full output, and the tables directory. All but
the last preserve their input columns, regardless of names or nulls; the last reads only `doc_id`
and `text`. Every stage reads untruncated text, treats null text as empty, and returns empty output
for empty input. The two filters evaluate each row independently, including duplicates and null ids.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, struct, when

from slatecraft.llm.language import UNDETERMINED, identify_language, learn_profiles
from slatecraft.llm.near_duplicates import drop_near_duplicates
from slatecraft.llm.packing import split_into_chunks, pack_chunks
from slatecraft.llm.quality import apply_quality_rules
from slatecraft.llm.shingles import SimilaritySettings
from slatecraft.llm.substrings import remove_repeated_passages
from slatecraft.llm.tokenizing import resolve_vocabulary_path
from slatecraft.session import build_session
from slatecraft.sources.scratch import ScratchTable
from slatecraft.sources.tables import publish_tables, table_path

# Below this score, almost none of a text's n-grams match a language in the corpus.
MIN_LANGUAGE_SCORE = 0.1


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return _unwrap_rows(apply_quality_rules(_wrap_rows(docs)).filter("kept"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in `lang`.

    A document is not dropped for having a null or incorrect label. If there are no labels to
    learn profiles from, the input is returned unchanged.
    """
    profiles = learn_profiles(docs)
    if not profiles:
        return docs
    is_known = (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
    return _unwrap_rows(identify_language(_wrap_rows(docs), profiles).filter(is_known))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% similarity on 5-word shingles), keeping each cluster's lowest id.

    Rows that share an id are deduplicated. Rows with a null id or no words are never clustered.
    """
    return drop_near_duplicates(docs, SimilaritySettings(5, percent=80))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 13-word spans seen in an earlier document, and drop documents this leaves empty.

    `n_chars` is recomputed for modified rows. Other rows pass through unchanged, including those
    with a null id or no words.
    """
    cleaned = remove_repeated_passages(_wrap_rows(docs), window=13)
    is_modified = col("n_removed") > 0
    remaining = cleaned.filter(~is_modified | (col("n_removed") < col("n_words")))
    if "n_chars" in docs.columns:
        new_length = length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(is_modified, new_length).otherwise(col("row.n_chars"))
        remaining = remaining.withColumn(
            "row", col("row").withField("n_chars", n_chars)
        )
    return _unwrap_rows(remaining)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids, checksum and position in a sequence.

    Empty text yields one chunk containing only the end token. Chunks of equal length are assigned
    to slots in arbitrary order.
    """
    chunks = split_into_chunks(
        docs, resolve_vocabulary_path("word_bpe_49k.json"), end_id=1
    )
    return pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is written to the shared directory as Parquet and read back, after which
    the previous stage's output is released.
    """
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    scratch_table = None
    for _, stage in STAGES:
        scratch_table = ScratchTable(
            stage(spark, docs, sf_dir), replacing=scratch_table
        )
        docs = scratch_table.rows
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, nesting the rest in `row` to avoid column name collisions."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )


def _unwrap_rows(df: DataFrame) -> DataFrame:
    return df.select(col("row").withField("text", col("text")).alias("row")).select(
        "row.*"
    )


def main() -> None:
    """Run the pipeline and publish its result as the table `pieces`."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the folder to publish a new version in")
    args = parser.parse_args()
    spark = build_session()
    print(
        publish_tables(spark, args.output, {"pieces": run_pipeline(spark, args.tables)})
    )


if __name__ == "__main__":
    main()
