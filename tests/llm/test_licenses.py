from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from slatecraft.llm.license_texts import TEMPLATES, LicenseTemplate
from slatecraft.llm.licenses import scan_licenses
from slatecraft.llm.patience import align, longest_increasing_subsequence
from slatecraft.llm.queries import license_scan, read_corpus_table
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_prose

MIT_GRANT = TEMPLATES[0].text


def run_license_scan(spark, texts, *args):
    return scan_licenses(documents(spark, texts), *args).orderBy("doc_id").collect()


@given(st.lists(st.integers(0, 20), unique=True, max_size=9))
def test_longest_increasing_subsequence_is_optimal(values):
    subsequence = [
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    ]
    assert subsequence == sorted(subsequence)
    assert not any(
        list(other) == sorted(other)
        for other in combinations(values, len(subsequence) + 1)
    )


@given(st.text("abcdef"), st.text("abcdef"))
def test_align_pairs_equal_words_in_order(left, right):
    pairs = align(left, right)
    assert all(left[i] == right[j] for i, j in pairs)
    assert all(i < k and j < m for (i, j), (k, m) in zip(pairs, pairs[1:]))
    assert align(left, left) == [(i, i) for i in range(len(left))]


def test_align_matches_repeated_words_between_anchors():
    assert align("aXaYa", "-a-X-a-Y-a-") == [(0, 1), (1, 3), (2, 5), (3, 7), (4, 9)]


def test_each_template_matches_only_its_own_license(spark):
    texts = [
        f"{generate_prose(50, seed=1)}\n{template.text}\n{generate_prose(50, seed=2)}"
        for template in TEMPLATES
    ]
    actual = [
        (row.license, row.coverage, len(row.license_matches))
        for row in run_license_scan(spark, texts)
    ]
    assert actual == [(template.license, 1.0, 1) for template in TEMPLATES]


def test_coverage_decreases_with_edits_and_depends_on_word_order(spark):
    edited = (
        MIT_GRANT.upper()
        .replace("HEREBY", "NOW")
        .replace("MERGE,", "")
        .replace("\n", "\n # ")
    )
    reversed_words = " ".join(reversed(MIT_GRANT.split()))
    unknown_license = "Released under the Imaginary License"
    match, *unmatched = run_license_scan(
        spark,
        [edited, reversed_words, MIT_GRANT[:300], unknown_license, *EDGE_CASE_TEXTS],
    )
    assert match.license == "MIT" and 0.95 < match.coverage < 1
    assert all(
        (row.license, row.coverage, row.license_matches) == (None, 0, [])
        for row in unmatched
    )


def test_locates_every_license_span_in_long_text(spark):
    text = f"İ {generate_prose(50_000, seed=0)} {'All rights reserved. ' * 3} {MIT_GRANT} {MIT_GRANT}"
    [row] = run_license_scan(spark, [text])
    spans = [text[match.start : match.end] for match in row.license_matches]
    assert spans == [MIT_GRANT[:-1]] * 2 + ["All rights reserved"] * 3


def test_ties_break_alphabetically_and_zero_min_coverage_raises(spark):
    templates = [
        LicenseTemplate(name, "made up", "free for all to use") for name in ("B", "A")
    ]
    assert (
        run_license_scan(spark, ["Free for all to use!"], templates)[0].license == "A"
    )
    with pytest.raises(ValueError, match="min_coverage"):
        run_license_scan(spark, [""], templates, 0)


def test_detects_all_sample_notices_without_false_positives(spark, sample_dir):
    notices = {
        "under the GNU General Public License, version 3": "GPL-3.0",
        "All rights reserved": "All-Rights-Reserved",
        "under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "under the MIT License": "MIT",
        "under the Apache License, Version 2.0": "Apache-2.0",
    }
    scanned_df = license_scan(spark, sample_dir).join(
        read_corpus_table(spark, sample_dir), "doc_id"
    )
    for row in scanned_df.collect():
        expected = {name for notice, name in notices.items() if notice in row.text}
        assert {match.license for match in row.license_matches} == expected
