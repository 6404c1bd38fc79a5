"""All URLs in these tests are synthetic."""

from __future__ import annotations

import random
from fnmatch import fnmatchcase

from shelfspark.llm import recipe
from shelfspark.llm.url_rules import RULE_SCHEMA, apply_url_rules, build_rule_index
from tests.llm.corpus import with_conflicting_columns


def collect_url_decisions(spark, urls: list[str | None], rules_df) -> list:
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    pages = with_conflicting_columns(pages, "path", "address", "verdict")
    return apply_url_rules(pages, rules_df).orderBy("page_id").collect()


def test_standard_rules_handle_edge_case_urls(spark):
    long_path = "/en/" + "x" * 100_000
    cases = {
        "https://A.Example.NET/en/x?q#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://a.net?x=/en/": ("a.net", "", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "http://planet/a.net/": ("planet", "/a.net/", None, "allow"),
        "x?u=a://É.org/fr/\n://b": ("É.org", "/fr/\n://b", "org/fr/", "allow"),
        "http://my-casino.org/": ("my-casino.org", "/", "*^casino^*", "block"),
        "http://my-casino.org/fr/": ("my-casino.org", "/fr/", "org/fr/", "allow"),
        "http://roads.org/ads/": ("roads.org", "/ads/", None, "allow"),
        f"http://example.net{long_path}": (
            "example.net",
            long_path,
            "example.net/en/",
            "allow",
        ),
        "example.net/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    decisions = collect_url_decisions(
        spark, list(cases) * 2, recipe.standard_url_rules(spark)
    )
    assert [(r.host, r.path, r.pattern, r.verdict) for r in decisions] == list(
        cases.values()
    ) * 2


def test_indexed_rule_lookup_matches_brute_force(wide_spark):
    rng = random.Random(2)

    def join_random_parts(parts: list[str], separator: str) -> str:
        return separator.join(rng.choices(parts, k=rng.randint(1, 3)))

    segments = ["a", "ab", "b-a", "c+", "(c"]
    addresses = [
        (
            join_random_parts(segments, "."),
            "/" + join_random_parts([*segments, ""], "/"),
        )
        for _ in range(400)
    ]
    addresses += addresses[:1] * 200
    globs = [*segments, *segments, "*", "a*", "*b"]
    patterns = {
        join_random_parts(globs, ".")
        + rng.choice(["", "/" + join_random_parts(globs, "/")])
        for _ in range(80)
    }
    verdicts = ["allow", "block"]
    rules = [
        (pattern, rng.choice(verdicts), rng.randint(0, 1))
        for pattern in sorted(patterns)
    ]

    def find_best_pattern(host: str, path: str) -> str | None:
        def matches_url(pattern: str) -> bool:
            host_pattern, slash, path_prefix = pattern.partition("/")
            host_matches = fnmatchcase(host, host_pattern) or fnmatchcase(
                host, f"*.{host_pattern}"
            )
            return host_matches and fnmatchcase(path, f"{slash}{path_prefix}*")

        candidates = [
            (priority, len(pattern), verdict, pattern)
            for pattern, verdict, priority in rules
            if matches_url(pattern)
        ]
        return max(candidates)[-1] if candidates else None

    rules_df = wide_spark.createDataFrame(
        [*rules, *rules[:5], (None, "block", 9)], RULE_SCHEMA
    )
    decisions = collect_url_decisions(
        wide_spark, [f"http://{host}{path}" for host, path in addresses], rules_df
    )
    assert [row.pattern for row in decisions] == [
        find_best_pattern(*address) for address in addresses
    ]
    assert len({row.pattern for row in decisions}) > 10


def test_rule_is_indexed_by_its_rarest_complete_token(spark):
    expected_tokens = {
        "shop.com/en/": "shop",
        "com/en/sal": "en",
        "*shop.com": "com",
        "*sho*": "",
    }
    rules_df = spark.createDataFrame(
        [(pattern, "block", 0) for pattern in expected_tokens], RULE_SCHEMA
    )
    addresses_df = spark.createDataFrame(
        [("shop.com/en/",), ("a.com/en/",), ("b.com/",)], ["address"]
    )
    assert (
        dict(
            build_rule_index(rules_df, addresses_df)
            .select("pattern", "token")
            .collect()
        )
        == expected_tokens
    )


def test_handles_empty_pages_or_rules(spark):
    assert collect_url_decisions(spark, [], recipe.standard_url_rules(spark)) == []
    (page,) = collect_url_decisions(
        spark, ["http://a.net/"], spark.createDataFrame([], RULE_SCHEMA)
    )
    assert page.verdict == "allow"
