"""Allow or block URLs by pattern rules, using only built-in Spark expressions.

A rule is a regular expression over a URL's *address* (host, path and query), together with the
literal tokens that every match must contain. Each rule is indexed by its rarest token in the
corpus. Joining a URL's tokens to this inverted index selects the few candidate rules to evaluate,
so the cost per URL is nearly independent of the number of rules.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revloom.operators.skew import join_dimension
from revloom.sources.storage import pin

_HOST_PATH_QUERY_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_SEPARATOR_PATTERN = "[^A-Za-z0-9]"
# Skip tokens next to a wildcard or an unanchored end, as they may match only part of a URL token.
_WHOLE_TOKEN_PATTERN = r"(?<=[^A-Za-z0-9*])[A-Za-z0-9]+(?=[^A-Za-z0-9*])"
# Added to every URL as the join key for rules that have no whole token.
_MATCH_ALL_TOKEN = ""


def create_rules_table(
    spark: SparkSession, rows: Sequence[Sequence[str]], columns: Sequence[str]
) -> DataFrame:
    """Create a DataFrame from a small in-memory list of rules."""
    structs = [
        F.struct(
            *[
                F.lit(value).cast("string").alias(name)
                for name, value in zip(columns, row)
            ]
        )
        for row in rows
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _escape_regex(text: Column) -> Column:
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")


def _compile_rules(
    rules: DataFrame, kind: str, name: Column, regex: Column, literal: Column
) -> DataFrame:
    return rules.select(
        name.alias("rule"),
        F.lit(kind).alias("kind"),
        "action",
        F.concat(F.lit("(?s)"), regex).alias("regex"),
        F.regexp_extract_all(literal, F.lit(_WHOLE_TOKEN_PATTERN), 0).alias("tokens"),
    ).dropna()


def compile_site_rules(rules: DataFrame) -> DataFrame:
    """Compile rules from ``host``, ``path`` and ``action``, treating a null path as empty.

    A site rule matches URLs on its host or any subdomain whose path starts with the rule's path.
    """
    host = _lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    regex = F.concat(
        F.lit(r"^(?:[^/?]*\.)?"),
        _escape_regex(host),
        F.lit(r"(?![^/?])"),
        _escape_regex(path),
    )
    literal = F.concat(F.lit("."), host, F.lit("/"), path)
    return _compile_rules(rules, "site", F.concat(host, path), regex, literal)


def compile_pattern_rules(rules: DataFrame) -> DataFrame:
    """Compile rules from ``pattern`` and ``action`` that match anywhere in the address.

    ``*`` matches any text. ``^`` matches one character other than A-Z, a-z and 0-9, or either end
    of the address. Each segment between wildcards is an atomic group that takes its first match
    without backtracking, so matching is linear in the address length for any number of wildcards.
    """
    pattern = F.col("pattern")
    segments = F.replace(_escape_regex(pattern), F.lit(r"\*"), F.lit(")(?>.*?"))
    # Try the start anchor first because it consumes no input that a later segment may need.
    segments = F.replace(
        segments, F.lit(r"\^"), F.lit(rf"(?:\A|{_SEPARATOR_PATTERN}|\z)")
    )
    regex = F.concat(F.lit(r"\A(?>.*?"), segments, F.lit(")"))
    return _compile_rules(rules, "pattern", pattern, regex, pattern)


def _index_by_rarest_token(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return one row per rule, keyed by its ``token`` that occurs in the fewest URLs."""
    rule_tokens = rules.withColumn("token", F.explode_outer("tokens")).fillna(
        {"token": _MATCH_ALL_TOKEN}
    )
    matched_tokens = join_dimension(
        url_tokens.select("token"),
        rule_tokens.select("token").distinct(),
        "token",
        "left_semi",
    )
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    return (
        rule_tokens.join(matched_tokens.groupBy("token").count(), "token", "left")
        .groupBy("rule", "kind", "action", "regex")
        .agg(F.min_by("token", sort_key).alias("token"))
    )


def filter_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the matched ``rule``, its ``kind`` and ``verdict``.

    ``rules`` come from :func:`compile_site_rules` and :func:`compile_pattern_rules`. Precedence
    goes to site rules over patterns, then the longest rule, then ``block``, then the rule that
    sorts last. If no rule matches, ``rule`` is null and the verdict is ``default``.

    The host follows the first ``://`` and is ASCII-lowercased. A ``url`` that is null or lacks
    ``://`` has an empty host and path. URLs are never truncated. Duplicate rows and null ids are
    preserved, other columns are ignored, and empty input gives empty output.
    """
    url = F.coalesce("url", F.lit(""))
    host, path, query = (
        F.regexp_extract(url, _HOST_PATH_QUERY_PATTERN, group) for group in (1, 2, 3)
    )
    parsed = pages.select(
        "page_id",
        _lower_ascii(host).alias("host"),
        path.alias("path"),
        query.alias("query"),
    ).withColumn("address", F.concat("host", "path", "query"))

    token_array = F.array_union(
        F.split("address", f"{_SEPARATOR_PATTERN}+"), F.array(F.lit(_MATCH_ALL_TOKEN))
    )
    url_tokens = parsed.select("address", F.explode(token_array).alias("token"))
    candidates = join_dimension(
        url_tokens, pin(_index_by_rarest_token(rules, url_tokens)), "token", "inner"
    )
    precedence = F.struct(
        F.col("kind") == "site", F.length("rule"), "action", "rule", "kind"
    )
    best_matches = (
        candidates.filter(F.regexp_like("address", F.col("regex")))
        .groupBy("address")
        .agg(F.max(precedence).alias("winner"))
    )
    return join_dimension(parsed, best_matches, "address").select(
        "page_id",
        "host",
        "path",
        "winner.rule",
        "winner.kind",
        F.coalesce("winner.action", F.lit(default)).alias("verdict"),
    )
