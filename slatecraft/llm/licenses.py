"""License detection using patience alignment of text against templates."""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from math import ceil
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, get, lit
from pyspark.sql.pandas.types import from_arrow_type

from slatecraft.llm.batches import WorkerSingleton, make_arrow_udf
from slatecraft.llm.license_texts import TEMPLATES, LicenseTemplate
from slatecraft.llm.patience import align
from slatecraft.llm.text import as_text

MIN_COVERAGE = 0.8

_WORD_PATTERN = re.compile(r"[^\W_]+")
_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "category": pa.string(),
            "coverage": pa.float64(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
    )
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Add `license_matches`, plus the `license`, `category` and `coverage` of the best match.

    Matching is case-insensitive and uses alphanumeric words. Coverage is the fraction of template
    words that align with a single span of the text; `start` and `end` are that span's zero-based
    character offsets. Matches are sorted best first by aligned word count, then by coverage,
    position and license name. Matches that overlap a better one are dropped.

    Text with no match, including null or empty text, gets an empty array, a null license and
    category, and coverage 0. Text is never truncated. Rows are scanned independently, so duplicate
    rows and null ids are preserved. The four output columns are overwritten if they already exist.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("min_coverage must be above 0 and 1 at most")
    scanner = WorkerSingleton(
        docs.sparkSession, _LicenseScanner, list(map(tuple, templates)), min_coverage
    )
    scan_udf = make_arrow_udf(
        lambda texts: scanner.get().scan(texts), from_arrow_type(_MATCHES_TYPE)
    )
    best_match = get("license_matches", 0)
    return docs.withColumn("license_matches", scan_udf(as_text("text"))).withColumns(
        {
            "license": best_match["license"],
            "category": best_match["category"],
            "coverage": coalesce(best_match["coverage"], lit(0.0)),
        }
    )


def _fold_case(text: str) -> str:
    """Lowercase text while preserving its length. Only the dotted I would otherwise expand."""
    return text.replace("İ", "i").lower()


class _Alignment(NamedTuple):
    """An alignment of a template with the words at indices `first` through `last` of a text."""

    template: LicenseTemplate
    n_aligned: int
    coverage: float
    first: int
    last: int


class _CompiledTemplate:
    """A license template that is tokenized and indexed for matching."""

    def __init__(self, template: LicenseTemplate, min_coverage: float):
        self._template = template
        self._words = _WORD_PATTERN.findall(_fold_case(template.text))
        self._counts = Counter(self._words)
        self._required = set(_WORD_PATTERN.findall(_fold_case(template.required)))
        self._n_needed = ceil(round(min_coverage * len(self._words), 9))
        # Index enough anchor words that every match has one. Prefer long words, which are likely rarer.
        positions_by_length = sorted(
            range(len(self._words)), key=lambda pos: -len(self._words[pos])
        )
        self.keys: dict[str, list[int]] = {}
        for pos in positions_by_length[: len(self._words) - self._n_needed + 1]:
            self.keys.setdefault(self._words[pos], []).append(pos)

    def could_match(self, vocabulary: set[str]) -> bool:
        """Return whether `vocabulary` contains enough of the template's words to allow a match."""
        if not self._required <= vocabulary or vocabulary.isdisjoint(self.keys):
            return False
        return (
            sum(n for word, n in self._counts.items() if word in vocabulary)
            >= self._n_needed
        )

    def alignments(self, words: list[str]) -> Iterator[_Alignment]:
        """Align the template against a window around each anchor word.

        Few words are unique in a long text or one that repeats a license, so each window is
        limited to the template's length, padded by a third on each side to allow for insertions.
        """
        size = len(self._words)
        padding = len(self._words) // 3
        starts = {
            i - pos for i, word in enumerate(words) for pos in self.keys.get(word, ())
        }
        for start in starts:
            window_start = max(0, start - padding)
            window = words[window_start : start + size + padding]
            pairs = align(self._words, window) if self.could_match(set(window)) else []
            if len(pairs) >= self._n_needed and self._required <= {
                window[j] for _, j in pairs
            }:
                span = window_start + pairs[0][1], window_start + pairs[-1][1]
                yield _Alignment(self._template, len(pairs), len(pairs) / size, *span)


class _LicenseScanner:
    def __init__(self, templates: Sequence[tuple], min_coverage: float):
        self._patterns = [
            _CompiledTemplate(LicenseTemplate(*row), min_coverage) for row in templates
        ]
        self._keys = {key for pattern in self._patterns for key in pattern.keys}

    def scan(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self._matches(_fold_case(text)) for text in texts.to_pylist()],
            _MATCHES_TYPE,
        )

    def _matches(self, text: str) -> list[tuple]:
        words = _WORD_PATTERN.findall(text)
        if self._keys.isdisjoint(words):
            return []
        vocabulary = set(words)
        candidates = (
            pattern for pattern in self._patterns if pattern.could_match(vocabulary)
        )
        alignments = [
            alignment
            for pattern in candidates
            for alignment in pattern.alignments(words)
        ]
        alignments.sort(
            key=lambda a: (
                -a.n_aligned,
                -a.coverage,
                a.first,
                a.template.license,
                a.last,
            )
        )
        word_spans = (
            [match.span() for match in _WORD_PATTERN.finditer(text)]
            if alignments
            else []
        )
        matches, matched_positions = [], set()
        for template, _, coverage, first, last in alignments:
            if matched_positions.isdisjoint(range(first, last + 1)):
                matched_positions.update(range(first, last + 1))
                span = word_spans[first][0], word_spans[last][1]
                matches.append((template.license, template.category, coverage, *span))
        return matches
