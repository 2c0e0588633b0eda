"""URL allowlist and blocklist filtering, with all rules compiled into one glob automaton.

Rules are globs over the *canonical URL*: a dot, the lowercased host, and the path. The leading
dot lets `*.example.org/**` match both the host itself and its subdomains.
"""

import string
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, regexp_extract, translate

from slatecraft.llm.batches import WorkerSingleton, make_arrow_udf
from slatecraft.llm.text import as_text
from slatecraft.llm.wildcards import NO_MATCH, GlobAutomaton, escape

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """A verdict for canonical URLs that match a glob, with an optional name for reporting."""

    verdict: str
    glob: str
    rule: str | None = None


def build_site_rules(sites: Iterable[tuple[str, str, str]]) -> list[UrlRule]:
    """Build rules from (verdict, host, path) tuples, named `host + path`, longest name first.

    Each rule matches URLs on its host or any subdomain whose path starts with the rule's path.
    Rules with names of equal length keep their input order.
    """
    rules = [
        UrlRule(verdict, f"*.{escape(host.lower() + path)}**", host + path)
        for verdict, host, path in sites
    ]
    if any("/" not in rule.rule for rule in rules):
        raise ValueError("a site's path must start with /")
    return sorted(rules, key=lambda rule: -len(rule.rule))


def build_keyword_rules(verdict: str, keywords: Iterable[str]) -> list[UrlRule]:
    """Build unnamed rules matching hosts that contain any keyword, with or without a path."""
    host_globs = (f"*{escape(keyword)}*" for keyword in keywords)
    return [
        UrlRule(verdict, host + path) for host in host_globs for path in ("", "/**")
    ]


def apply_url_rules(
    pages: DataFrame, rules: Sequence[UrlRule], default: str = ALLOW
) -> DataFrame:
    """Add `host` and `path` from `url`, and `verdict`, `glob` and `rule` from the first match.

    The host extends from the first `://` to the next `/`, `?`, `#` or the end, with A-Z lowercased.
    The path follows it, up to `?`, `#` or the end. Both are empty if the URL is null or has no
    `://`. If no rule matches, the verdict is `default`, and `glob` and `rule` are null.

    URLs are never truncated. Rows are evaluated independently, so duplicate rows and null ids are
    preserved, and empty input yields empty output. The five added columns overwrite input columns
    of the same name.
    """
    matcher = WorkerSingleton(
        pages.sparkSession, _UrlRuleMatcher, [tuple(rule) for rule in rules], default
    )
    match_udf = make_arrow_udf(
        lambda urls: matcher.get().decide(urls),
        "verdict string, glob string, rule string",
    )
    host, path = (
        regexp_extract(as_text("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return (
        pages.withColumns({"host": host, "path": path})
        .withColumn("verdict", match_udf(concat(lit("."), "host", "path")))
        .withColumns({name: col("verdict")[name] for name in UrlRule._fields})
    )


class _UrlRuleMatcher:
    def __init__(self, rules: Sequence[tuple], default: str):
        self._automaton = GlobAutomaton([glob for _, glob, _ in rules])
        result_type = pa.struct(dict.fromkeys(UrlRule._fields, pa.string()))
        self._outcomes = pa.array([(default, None, None), *rules], result_type)

    def decide(self, canonical_urls: pa.Array) -> pa.Array:
        return self._outcomes.take(
            self._automaton.first_match(canonical_urls.to_pylist()) - NO_MATCH
        )
