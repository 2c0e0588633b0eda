"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile is the most frequent character 1-, 2- and 3-grams of a text or of a language, in order.
A text's distance from a language sums how far out of place each of its n-grams is there.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, sort_array, struct

from slatecraft.llm.batches import PerWorker, column_function, run_starts, slices
from slatecraft.llm.text import as_text
from slatecraft.operators.ranking import top_rows

UNDETERMINED = "und"
LANGUAGE_PROFILE_SIZE = 1000
TEXT_PROFILE_SIZE = 300

# More labels than there are languages mean a wrong column, and too many profiles to collect.
MAX_LANGUAGES = 10_000

# An n-gram is one integer: its code points side by side, in this many bits each.
_POINT_BITS = 21
_SPACE = ord(" ")

Profiles = Mapping[str, Sequence[int]]


def learn_profiles(labelled: DataFrame, size: int = LANGUAGE_PROFILE_SIZE) -> Profiles:
    """The `size` most frequent n-grams of each `lang`, counted over all of its `text`.

    Rows with a null `lang` or without a letter teach nothing, and repeated rows count each time.
    Among equally frequent n-grams the shorter comes first, and then the lower in code points.
    """
    examples = labelled.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), as_text("text").alias("text")
    )
    if examples.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    counts = (
        examples.mapInArrow(_count_by_language, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    ranked = top_rows(counts, size, [desc("n"), "gram"], per=["lang"])
    in_order = sort_array(collect_list(struct("rank", "gram")))["gram"]
    return dict(ranked.groupBy("lang").agg(in_order).collect())


def identify_language(
    docs: DataFrame, profiles: Profiles, text_profile_size: int = TEXT_PROFILE_SIZE
) -> DataFrame:
    """Add `lang_pred`, the language whose profile is nearest to that of the text, and `score`.

    The score is 1 if no n-gram is out of place and 0 if the language has none of them. A tie
    goes to the first language by name. A text that is null or has no letter is `und` with score
    0, as is every text if there are no profiles. Whole texts are read, and nothing but the text,
    so repeated rows and null ids stay. Input columns of the two names are replaced.
    """
    identifier = PerWorker(
        docs.sparkSession, _Identifier, dict(profiles), text_profile_size
    )
    identify = column_function(
        lambda texts: identifier.get().identify(texts), "lang_pred string, score double"
    )
    found = docs.withColumn("score", identify(as_text("text")))
    return found.withColumns(
        {name: col("score")[name] for name in ("lang_pred", "score")}
    )


class _GramCounter:
    """Counts the n-grams of lower-cased words, each word being letters between two spaces."""

    def __init__(self):
        self._is_letter = np.strings.isalpha(
            np.arange(0x110000, dtype="<u4").view("<U1")
        )

    def count(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The distinct n-grams of a text in ascending order, and how often each occurs."""
        points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4").astype(
            np.int64
        )
        is_letter = self._is_letter[points]
        stays = np.concatenate([[True], is_letter[1:] | is_letter[:-1]])
        singles = np.where(is_letter, points, _SPACE)[stays]
        pairs = singles[:-1] << _POINT_BITS | singles[1:]
        triples = pairs[:-1] << _POINT_BITS | singles[2:]
        in_word = singles != _SPACE
        grams = np.sort(
            np.concatenate([singles[in_word], pairs, triples[in_word[1:-1]]])
        )
        firsts = run_starts(grams)
        return grams[firsts], np.diff(firsts, append=len(grams))


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counter = _GramCounter()
    for batch in batches:
        counted = []
        for part in slices(batch["text"]):
            groups = pa.table(batch[part]).group_by("lang", use_threads=False)
            for group in groups.aggregate([("text", "list")]).to_pylist():
                grams, counts = counter.count(" ".join(group["text_list"]))
                langs = pa.repeat(group["lang"], len(grams))
                counted.append(pa.table({"lang": langs, "gram": grams, "n": counts}))
        if counted:
            groups = pa.concat_tables(counted).group_by(
                ["lang", "gram"], use_threads=False
            )
            yield from groups.aggregate([("n", "sum")]).rename_columns(
                {"n_sum": "n"}
            ).to_batches()


class _Identifier:
    """All profiles as a matrix of ranks: a row per known n-gram and a column per language."""

    def __init__(self, profiles: Profiles, text_profile_size: int):
        self._counter = _GramCounter()
        self._languages = sorted(profiles)
        self._text_profile_size = text_profile_size
        self._penalty = max([text_profile_size, *map(len, profiles.values())])
        # The last row stands for every n-gram that no language has.
        self._grams = np.array([*sorted(set().union(*profiles.values())), 2**63 - 1])
        self._ranks = np.full(
            (len(self._grams), len(profiles)), 2 * self._penalty, np.int32
        )
        for column, language in enumerate(self._languages):
            rows = np.searchsorted(self._grams, profiles[language])
            self._ranks[rows, column] = np.arange(len(rows))

    def identify(self, texts: pa.Array) -> pa.Array:
        found = [self._nearest(text) for text in texts.to_pylist()]
        return pa.array(
            found, pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        )

    def _nearest(self, text: str) -> tuple[str, float]:
        grams, counts = self._counter.count(text)
        if not len(grams) or not self._languages:
            return UNDETERMINED, 0.0
        profile = grams[np.argsort(-counts, kind="stable")[: self._text_profile_size]]
        rows = np.searchsorted(self._grams, profile)
        rows[self._grams[rows] != profile] = -1
        out_of_place = np.abs(self._ranks[rows] - np.arange(len(profile))[:, None])
        distances = np.minimum(out_of_place, self._penalty).sum(axis=0)
        best = distances.argmin()
        return self._languages[best], 1 - distances[best] / (
            len(profile) * self._penalty
        )
