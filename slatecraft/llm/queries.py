"""Predefined queries that apply each operator to a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, floor, octet_length, sha2

from slatecraft.llm.bpe import BytePairCodec, read_ranks
from slatecraft.llm.language import identify_language, learn_profiles
from slatecraft.llm.licenses import scan_licenses
from slatecraft.llm.near_duplicates import find_near_duplicates
from slatecraft.llm.packing import split_into_chunks, pack_chunks
from slatecraft.llm.quality import apply_quality_rules
from slatecraft.llm.shingles import SimilaritySettings
from slatecraft.llm.substrings import remove_repeated_passages
from slatecraft.llm.text import split_words
from slatecraft.llm.token_store import TokenStore, write_token_store
from slatecraft.llm.tokenizing import resolve_vocabulary_path
from slatecraft.llm.url_filter import (
    ALLOW,
    BLOCK,
    apply_url_rules,
    build_keyword_rules,
    build_site_rules,
)
from slatecraft.llm.vector_search import quantize, top_inner_products
from slatecraft.sources.scratch import scratch_path
from slatecraft.sources.tables import table_path

SITES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)

# Hostname substrings that indicate gambling, adult, drug and advertising sites.
SPAM_KEYWORDS = (
    "casino",
    "poker",
    "-bets",
    "porn",
    "adult-",
    "viagra",
    "pills",
    "spam",
    ".ads-",
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the `documents`, `embeddings` or `pages` table, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, name))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity over 5-word shingles."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir), SimilaritySettings(5, percent=85)
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained with a 20% holdout."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", held_out)
    predictions = identify_language(docs, learn_profiles(docs.filter(~col("held_out"))))
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 inner product neighbours of every 50th embedding, quantized to 1/256."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 256).alias("vector"))
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by the longest matching `SITES` rule, falling back to `SPAM_KEYWORDS`."""
    rules = [*build_site_rules(SITES), *build_keyword_rules(BLOCK, SPAM_KEYWORDS)]
    evaluated = apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules)
    return evaluated.select("page_id", "host", "path", "rule", "verdict", "glob")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's key counts and verdict. `base_failed` flags short or repetitive text."""
    evaluated = apply_quality_rules(read_corpus_table(spark, data_dir))
    n_words = col("n_words")
    base_failed = (n_words < 20) | (100 * col("n_repeat_words") > 30 * n_words)
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    verdict_columns = [base_failed.alias("base_failed"), "kept", "failed_rules"]
    return evaluated.select("doc_id", *count_columns, *verdict_columns)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's multilingual BPE token ids and decoded text."""
    codec = BytePairCodec(
        spark, read_ranks(resolve_vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    )
    round_trips = read_corpus_table(spark, data_dir).withColumn(
        "trip", codec.round_trip("text")
    )
    return round_trips.select(
        "doc_id",
        floor(octet_length("trip.ids") / 4).alias("n_tokens"),
        sha2("trip.ids", 256).alias("ids_sha256"),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-grams seen in earlier documents; return word counts and a cleaned-text digest."""
    cleaned = remove_repeated_passages(read_corpus_table(spark, data_dir), window=13)
    digest = sha2(array_join(split_words("text"), " "), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new token store and read back each document's offset and checksum."""
    store_dir = scratch_path(spark, "tokens")
    tokenizer_path = resolve_vocabulary_path("byte_bpe_50k.json")
    write_token_store(
        read_corpus_table(spark, data_dir), store_dir, tokenizer_path, end_id=0
    )
    stored = TokenStore(spark, store_dir).read_all()
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching license, if any, and all of its license matches."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir))
    return scanned.select(
        "doc_id", "license", "category", "coverage", "license_matches"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk with its checksum and position in a 4096-token sequence."""
    tokenizer_path = resolve_vocabulary_path("word_bpe_49k.json")
    chunks = split_into_chunks(
        read_corpus_table(spark, data_dir), tokenizer_path, end_id=1
    )
    return pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))
