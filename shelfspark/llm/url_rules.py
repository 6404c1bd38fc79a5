"""Allow and block rules for URLs, indexed by their rarest literal token.

A pattern is a host with an optional path prefix: ``example.net/en/``. It matches URLs on that host
or its subdomains whose path starts with the prefix. ``*`` matches any characters within the host or
the path, and ``^`` matches a word boundary, so ``*^casino^*`` matches any host with that word.

A token is a run of ASCII letters and digits. Each rule is indexed by its complete token that occurs
in the fewest addresses (host plus path). Addresses are joined to the index on their tokens, and
only the candidate rules' regexes are evaluated. A rule with no complete token is checked against
every address.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.joins import lookup_join, skew_join
from shelfspark.llm.documents import workspace
from shelfspark.sources.scratch import materialize

RULE_SCHEMA = "pattern string, verdict string, priority int"

_TOKEN_PATTERN = "[A-Za-z0-9]+"
# Skip tokens next to a wildcard, since they may match only part of a token in the address.
_WHOLE_TOKEN_PATTERN = "(?<![A-Za-z0-9*])[A-Za-z0-9]++(?![*])"
_MATCH_ALL_TOKEN = ""


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return _ascii_lower(_url_part(url, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _url_part(url, 2)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    key_col: str = "page_id",
    default_verdict: str = "allow",
) -> DataFrame:
    """Return each URL's ``host``, ``path``, best ``pattern``, ``priority`` and ``verdict``.

    ``rules`` follows ``RULE_SCHEMA`` and may be of any size. Matching rules are ranked by highest
    priority, then longest pattern, then block over allow, then lexicographically last pattern. Each
    distinct address is evaluated once, and the result is joined back to every input row.

    A ``url`` that is null or lacks ``://`` has an empty host and path. If no rule matches, the
    pattern is null and the verdict is ``default_verdict``. Rules with a null pattern or verdict are
    ignored, and a null priority ranks lowest. Either DataFrame may be empty.
    """
    parsed_urls = pages.select(
        F.col(key_col).alias("key"),
        url_host("url").alias("host"),
        url_path("url").alias("path"),
    ).withColumn("address", F.concat("host", "path"))
    with workspace(pages.sparkSession) as scratch:
        addresses = scratch.store(parsed_urls.groupBy("address").count())
        rule_index = scratch.store(build_rule_index(rules, addresses))
        candidates = lookup_join(
            _explode_tokens(addresses), rule_index, "token", "address"
        )
        rank = F.struct(
            "priority", F.length("pattern").alias("length"), "verdict", "pattern"
        )
        matches = candidates.filter(F.regexp_like("address", "regex"))
        best_matches = matches.groupBy("address").agg(F.max(rank).alias("best"))
        return materialize(
            skew_join(
                parsed_urls, best_matches, "address", "key", "left", counts=addresses
            ).select(
                F.col("key").alias(key_col),
                "host",
                "path",
                "best.pattern",
                "best.priority",
                F.coalesce("best.verdict", F.lit(default_verdict)).alias("verdict"),
            )
        )


def build_rule_index(rules: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return each distinct rule with its ``regex`` and its rarest ``token`` in ``addresses``."""
    rule_cols = ["pattern", "verdict", "priority"]
    host = _ascii_lower(F.substring_index("pattern", "/", 1))
    path = F.regexp_extract("pattern", "(?s)/.*", 0)
    prefix_pattern = F.concat(host, path, F.when(path == "", "").otherwise("*"))
    tokens = F.regexp_extract_all(prefix_pattern, F.lit(_WHOLE_TOKEN_PATTERN), 0)
    rule_tokens = rules.dropna(subset=["pattern", "verdict"]).select(
        *rule_cols, F.explode_outer(tokens).alias("token")
    )
    frequencies = (
        _explode_tokens(addresses).groupBy("token").agg(F.count("*").alias("frequency"))
    )
    rarest_token = F.min(F.struct(F.coalesce("frequency", F.lit(0)), "token"))["token"]
    regex = F.concat(
        F.lit(r"(?s)\A(?:[^/]*\.)?"),
        _wildcard_to_regex(host, wildcard="[^/]*"),
        F.lit(r"(?=/|\z)"),
        _wildcard_to_regex(path, wildcard=".*"),
    )
    return (
        skew_join(rule_tokens, frequencies, "token", "pattern", "left")
        .groupBy(*rule_cols)
        .agg(F.coalesce(rarest_token, F.lit(_MATCH_ALL_TOKEN)).alias("token"))
        .withColumn("regex", regex)
    )


def _explode_tokens(addresses: DataFrame) -> DataFrame:
    tokens = F.array_distinct(F.regexp_extract_all("address", F.lit(_TOKEN_PATTERN), 0))
    return addresses.withColumn(
        "token", F.explode(F.array_append(tokens, _MATCH_ALL_TOKEN))
    )


def _wildcard_to_regex(pattern: Column, wildcard: str) -> Column:
    escaped = F.regexp_replace(pattern, r"[\p{Punct}&&[^*^]]", r"\\$0")
    with_boundaries = F.replace(
        escaped, F.lit("^"), F.lit("(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))")
    )
    return F.replace(with_boundaries, F.lit("*"), F.lit(wildcard))


def _url_part(url: Column | str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group), F.lit(""))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
