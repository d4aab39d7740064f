import random
import re

from pyspark.sql.functions import lit

from factorloom.llm.jobs import SITE_RULES, url_verdicts
from factorloom.llm.url_filter import RULE_SCHEMA, index_rules, apply_url_rules
from factorloom.sources.tables import create_small_table
from tests.llm.corpus import (
    sort_rows,
    collect_sorted_rows,
    read_table_rows,
    with_clashing_columns,
)

# Synthetic URLs.
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "http://net",
    "http://net/",
    "HTTP://WWW.Example.NET/en/x",
    "http://example.net/EN/",
    "http://notexample.net/en/",
    "http://example.net:80/en/",
    "http://a.org?next=http://example.com/de/",
    "http://a.com#://b.net/",
    "http://a.com/x.net/",
    "://É.org/fr/\nmore",
    "http://example.com/de",
    "http://casino.example.org/fr/",
    "http://x.example.com/de/" + "long/" * 50_000,
]


def split_url(url: str | None) -> tuple[str, str]:
    rest = (url or "").partition("://")[2]
    host = re.split("[/?#]", rest)[0]
    return (
        re.sub("[A-Z]", lambda match: match[0].lower(), host),
        re.split("[?#]", rest[len(host) :])[0],
    )


def find_site_rule(host: str, path: str) -> str | None:
    def matches_rule(rule: str) -> bool:
        domain, path_prefix = rule.split("/", 1)
        return f".{host}".endswith(f".{domain}") and path.startswith(f"/{path_prefix}")

    return max(filter(matches_rule, SITE_RULES), key=len, default=None)


def matches_pattern(pattern: str, address: str) -> bool:
    """Match the pattern one character at a time, tracking all reachable positions in the address."""
    host = re.split("[/?]", address)[0]
    label_starts = {0, *(i + 1 for i, char in enumerate(host) if char == ".")}
    positions = (
        label_starts if pattern.startswith("||") else set(range(len(address) + 1))
    )
    for pattern_char in pattern.removeprefix("||").removesuffix("|"):
        if pattern_char == "*":
            positions = set(
                range(min(positions, default=len(address) + 1), len(address) + 1)
            )
        elif pattern_char == "^":
            boundaries = positions & {0, len(address)}
            positions = {
                i + 1
                for i in positions
                if i < len(address) and not address[i].isalnum()
            } | boundaries
        else:
            positions = {i + 1 for i in positions if address[i : i + 1] == pattern_char}
    return len(address) in positions if pattern.endswith("|") else bool(positions)


def test_indexed_rule_matching_agrees_with_brute_force(spark, either_join):
    rng = random.Random(1)
    addresses = [
        f"{rng.choice(['a', 'b.a', 'ab.b'])}/{''.join(rng.choices('ab1/.?+(', k=7))}"
        for _ in range(400)
    ]
    patterns = {
        rng.choice(["{}", "{}", "||{}", "{}|", "||{}|"]).format(
            "".join(rng.choices("aabb1/.?+(*^", k=3 + i % 4))
        )
        for i in range(900)
    }
    patterns = {
        pattern
        for pattern in patterns
        if sum(matches_pattern(pattern, address) for address in addresses[:50]) < 4
    }
    rules = [
        (pattern, pattern, rng.choice(["allow", "block"]), rng.choice([None, 0, 1]))
        for pattern in sorted(patterns)
    ]
    ranked_rules = sorted(
        rules, key=lambda rule: (-(rule[3] or 0), -len(rule[1]), rule[2], rule[0])
    )
    default_rule = (None, None, "allow")
    best_matches = [
        next(
            (rule for rule in ranked_rules if matches_pattern(rule[1], address)),
            default_rule,
        )
        for address in addresses
    ]
    invalid_rules = [
        ("no pattern", None, "block", 9),
        ("empty", "", "block", 9),
        ("no verdict", "*", None, 9),
    ]
    pages_df = create_small_table(
        spark,
        enumerate(f"http://{address}" for address in addresses),
        "page_id int, url string",
    )
    result_df = apply_url_rules(
        with_clashing_columns(pages_df),
        create_small_table(spark, rules + rules[:9] + invalid_rules, RULE_SCHEMA),
    )
    expected = [(i, rule[0], rule[2], "mine") for i, rule in enumerate(best_matches)]
    assert (
        collect_sorted_rows(result_df, "page_id", "rule", "verdict", "address")
        == expected
        and len(set(best_matches)) > 30
    )


def test_rule_is_indexed_by_rarest_complete_token(spark):
    tokens_df = create_small_table(
        spark, [("example",)] * 9 + [("com",)] * 9 + [("de",)] * 2, "token string"
    )
    rules = [
        (pattern, pattern, "block", 0)
        for pattern in ("||example.com/de/", "||example.com/rare*", "ad*")
    ]
    index_df = index_rules(create_small_table(spark, rules, RULE_SCHEMA), tokens_df)
    expected = {"||example.com/de/": "de", "||example.com/rare*": "example", "ad*": ""}
    assert dict(collect_sorted_rows(index_df, "rule", "token")) == expected


def test_handles_empty_pages_or_rules(spark):
    pages_df = create_small_table(spark, [("http://a/",)], "url string")
    rules_df = create_small_table(spark, [], RULE_SCHEMA)
    assert collect_sorted_rows(
        apply_url_rules(pages_df, rules_df, default="block")
    ) == [("http://a/", "a", "/", None, "block")]
    assert apply_url_rules(pages_df.filter(lit(False)), rules_df).count() == 0


def test_job_prioritizes_longest_site_rule_over_patterns(spark, small_dir, tmp_path):
    rows = [row[:2] for row in read_table_rows(small_dir, "pages")] + [
        (None, url) for url in EDGE_CASE_URLS * 2
    ]
    create_small_table(spark, rows, "page_id bigint, url string").write.parquet(
        str(tmp_path / "pages.parquet")
    )
    actual = collect_sorted_rows(url_verdicts(spark, str(tmp_path)))
    expected = sort_rows(
        (page_id, *split_url(url), find_site_rule(*split_url(url)))
        for page_id, url in rows
    )
    assert [row[:4] for row in actual] == expected
    for _, host, _, rule, verdict, pattern in actual:
        has_blocked_keyword = (
            re.search("casino|bets|pills|adult|spam|ads-", host) is not None
        )
        assert verdict == SITE_RULES.get(
            rule, "block" if has_blocked_keyword else "allow"
        )
        assert (pattern is not None) == (has_blocked_keyword and rule is None)
