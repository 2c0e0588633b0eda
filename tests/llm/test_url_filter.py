import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slatecraft.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_url_rules,
    build_site_rules,
)
from slatecraft.llm.wildcards import NO_MATCH, GlobAutomaton, escape


def glob_to_regex(glob):
    wildcards = {"**": ".*", "*": "[^/]*", "?": "[^/]"}
    return "".join(
        wildcards.get(part) or re.escape(part) for part in re.findall(r"\*\*|.", glob)
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab/é*?", max_size=8), max_size=40),
    st.lists(st.text("ab/é😀", max_size=9)),
)
def test_automaton_first_match_agrees_with_regex(globs, subjects):
    expected = [
        next(
            (
                i
                for i, glob in enumerate(globs)
                if re.fullmatch(glob_to_regex(glob), subject)
            ),
            NO_MATCH,
        )
        for subject in subjects
    ]
    assert GlobAutomaton(globs).first_match(subjects).tolist() == expected


def test_globs_match_across_bitset_word_boundaries():
    hosts = [f"{'x' * (i % 150)}{i}.net" for i in range(600)]
    automaton = GlobAutomaton([f"*.{host}/**" for host in hosts])
    assert automaton.first_match([f".www.{host}/a/b" for host in hosts]).tolist() == [
        *range(600)
    ]


def test_escaped_wildcards_are_literal():
    matches = GlobAutomaton([escape("a*?\\")]).first_match(["a*?\\", "abc\\"])
    assert matches.tolist() == [0, NO_MATCH]


def test_rule_precedence_is_longest_site_then_list_order_then_default(spark):
    sites = [(ALLOW, "net", "/"), (BLOCK, "a.net", "/"), (ALLOW, "net", "/ok")]
    rules = [*build_site_rules(sites), UrlRule(ALLOW, "*/**.pdf")]
    urls = [
        "http://b.net/",
        "http://A.net/ok",
        "http://b.net/ok",
        "http://c.io/x/y.pdf?z",
        None,
    ]
    pages_df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    result_df = (
        apply_url_rules(pages_df, rules, default=BLOCK)
        .orderBy("page_id")
        .select("rule", "verdict")
    )
    assert result_df.collect() == [
        ("net/", ALLOW),
        ("a.net/", BLOCK),
        ("net/ok", ALLOW),
        (None, ALLOW),
        (None, BLOCK),
    ]


def test_site_rule_path_requires_leading_slash():
    with pytest.raises(ValueError, match="start with /"):
        build_site_rules([(BLOCK, "example.org", "")])
