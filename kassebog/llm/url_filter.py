"""URL allowlists and blocklists that scale to any number of pattern rules.

Each rule is indexed by its literal token that occurs in the fewest URLs. URLs are joined to
candidate rules on token, and only those candidates' regular expressions are evaluated.

A rule has a ``host``, a ``path``, a ``verdict`` and a ``priority``. It matches URLs on its host or
any subdomain whose path starts with the rule's path. In both parts, ``*`` matches any characters
and ``^`` matches a token boundary, where a token is a run of ASCII letters and digits. Host
matching is ASCII case-insensitive; path matching is case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassebog.llm.staging import stage

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string, priority int"

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_TOKEN_PATTERN = "[A-Za-z0-9]+"
# Skip tokens adjacent to a wildcard, since they may match only part of a URL token.
_LITERAL_TOKEN_PATTERN = "(?<![A-Za-z0-9*])[A-Za-z0-9]++(?![*])"
_TOKEN_BOUNDARY = "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"
# Sentinel token added to every URL; the join key for rules that have no literal token.
_ANY_URL = "*"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``priority`` and ``verdict`` per page.

    ``pages`` must have ``page_id`` and ``url``, and ``rules`` must follow ``RULE_SCHEMA``. Matching
    rules are ranked by highest priority, then longest rule, then block over allow, then reverse
    alphabetical order. If none match, ``rule`` is null and the verdict is ``default``.

    A URL that is null or lacks ``://`` has an empty host and path. Long URLs are not truncated, and
    every row is evaluated regardless of its ID. In a rule, a null host or path matches everything
    and a null priority defaults to 0. Rules with a verdict other than ``allow`` or ``block`` are
    ignored, as are other columns. Empty input produces empty output.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    parsed_pages = pages.select(
        "page_id",
        _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )
    distinct_urls = stage(parsed_pages.select("host", "path").distinct(), "urls")
    url_tokens = distinct_urls.withColumn(
        "token", F.explode(_extract_tokens("host", "path", _TOKEN_PATTERN))
    )
    rule_index = stage(
        index_rules(rules, url_tokens.groupBy("token").count()), "url-rules"
    )
    precedence = F.struct("priority", F.length("rule"), "verdict", "rule")
    best_matches = (
        url_tokens.join(rule_index, "token")
        .filter(F.regexp_like(F.concat("host", "path"), F.col("regex")))
        .groupBy("host", "path")
        .agg(F.max(precedence).alias("winner"))
    )
    # Force a sort-merge join: verdicts grow with the page count, but compress so well that Spark
    # would consider them small enough to broadcast.
    verdicts = stage(best_matches, "url-verdicts").hint("merge")
    return parsed_pages.join(verdicts, ["host", "path"], "left").select(
        "page_id",
        "host",
        "path",
        "winner.rule",
        "winner.priority",
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
    )


def index_rules(rules: DataFrame, token_counts: DataFrame) -> DataFrame:
    """Return each distinct rule with its ``regex`` and its rarest ``token`` (longest on ties)."""
    host = F.coalesce(_ascii_lower(F.col("host")), F.lit("*"))
    path = F.coalesce("path", F.lit(""))
    regex = F.concat(
        F.lit(r"(?s)\A(?:[^/]*\.)?"),
        _wildcard_to_regex(host, "[^/]*"),
        F.lit(r"(?=/|\z)"),
        _wildcard_to_regex(path, ".*"),
    )
    rule_tokens = rules.filter(F.col("verdict").isin(ALLOW, BLOCK)).select(
        F.concat(host, path).alias("rule"),
        "verdict",
        F.zeroifnull("priority").alias("priority"),
        regex.alias("regex"),
        F.explode(
            _extract_tokens(host, F.concat(path, F.lit("*")), _LITERAL_TOKEN_PATTERN)
        ).alias("token"),
    )
    token_rank = F.struct(F.zeroifnull("count"), -F.length("token"), "token")
    return (
        rule_tokens.join(token_counts, "token", "left")
        .groupBy("rule", "verdict", "priority", "regex")
        .agg(F.min_by("token", token_rank).alias("token"))
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def _extract_tokens(host: Column | str, path: Column | str, pattern: str) -> Column:
    """Return the distinct host and path tokens plus ``_ANY_URL``; path tokens get a ``/`` prefix."""
    host_tokens, path_tokens = (
        F.regexp_extract_all(part, F.lit(pattern), 0) for part in (host, path)
    )
    prefixed_path_tokens = F.transform(
        path_tokens, lambda token: F.concat(F.lit("/"), token)
    )
    return F.array_distinct(
        F.concat(F.array(F.lit(_ANY_URL)), host_tokens, prefixed_path_tokens)
    )


def _wildcard_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    escaped = F.regexp_replace(pattern, r"[\p{Punct}&&[^*^]]", r"\\$0")
    with_boundaries = F.replace(escaped, F.lit("^"), F.lit(_TOKEN_BOUNDARY))
    return F.regexp_replace(with_boundaries, r"\*+", wildcard_regex)
