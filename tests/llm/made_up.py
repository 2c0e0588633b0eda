"""Small synthetic corpora for tests."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "One\tTWO  three\nfour",
    "one two three four",
    "1234 5678 !!! ???",
    "ÉCOLE école Straße İstanbul ΟΔΥΣΣΕΥΣ",
    "日本語のテキスト 😀😀 é no break em\u0085next\x1c\x1f \x00nul",
    "it's don't I'LL  we've   \n\n  indented\r\n\ttabbed  ",
    "<|endoftext|> and <|startoftext|>",
    "a" * 3000,
    "again " * 400,
    "same line\nsame line\n \nsame line \n \nsame line",
]


def words(count: int, seed: int, vocabulary: int = 10**6) -> list[str]:
    """Generate random words. With the default vocabulary, different seeds share no word sequences."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def generate_prose(count: int, seed: int) -> str:
    """Generate synthetic English-like text that passes the quality rules."""
    rng = random.Random(seed)
    syllables = "th er an re on in ing tion ble st ea ou ly ed".split()

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to", "in", "is", "with"])
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    return " ".join(generate_word() for _ in range(count))


def documents(spark, texts, ids=None, partitions: int = 3):
    """Create a documents DataFrame from texts, with sequential IDs from 0 unless ids are given."""
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(partitions)


def write_corpus(output_dir: Path, empty: bool = False) -> str:
    """Write the test tables as Parquet files and return the directory path.

    The tables include nulls, long values, ties, duplicate rows, and column
    names that collide with output columns.
    """
    long_text = generate_prose(6000, seed=1)
    duplicate_texts = [generate_prose(80, seed % 4) for seed in range(8)]
    texts = [*EDGE_CASE_TEXTS, long_text, long_text + " more", *duplicate_texts]
    docs = [(i, text, ["en", "de", None][i % 3]) for i, text in enumerate(texts)]
    docs += [
        docs[-1],
        (docs[-2][0], generate_prose(60, seed=9), "en"),
        (None, generate_prose(80, seed=0), "en"),
    ]

    rng = random.Random(0)
    vectors = [[rng.uniform(-2, 2) for _ in range(4)] for _ in range(160)]
    vectors[3:7] = None, [1.0, None, 0.0, 0.0], [float("nan")] * 4, [float("inf")] * 4
    vectors[7] = vectors[8] = [2.0] * 4
    vectors[50], vectors[100] = [0.0] * 4, None
    embeddings = [
        *enumerate(vectors),
        (0, vectors[0]),
        (7, vectors[7]),
        (None, vectors[1]),
    ]

    urls = [
        None,
        "",
        "example.org/es/no-scheme",
        "http://org/",
        "http://a.org",
        "http://notorg/",
        "HTTP://WWW.Example.ORG/es/1?x=/y#z",
        "http://example.org/ES/1",
        "http://myexample.org/es/",
        "http://a.example.org/en/19#top",
        "http://example.org:80/es/",
        "http://a.com?/de/",
        "http://a.net/b.com/de/",
        "http://É.com/de/é\n",
        "x?y=://casino.com/fr/://z",
        "http://casino.net",
        "http://ads-x.net/",
        "http://cheap-pills.net/" + "long/" * 2000,
    ]
    pages = [*enumerate(urls), (3, urls[3]), (None, urls[6])]

    conflicting_columns = "kept Score ids length start rank host verdict license n_words component_id a.b".split()
    tables = {
        "documents": (
            docs,
            {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()},
        ),
        "embeddings": (
            embeddings,
            {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
        ),
        "pages": (pages, {"page_id": pa.int64(), "url": pa.string()}),
    }
    for name, (rows, fields) in tables.items():
        table = pa.Table.from_struct_array(
            pa.array([] if empty else rows, pa.struct(fields))
        )
        for column in conflicting_columns:
            table = table.append_column(column, pa.repeat("clash", table.num_rows))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
