"""URL filtering with allow and block rules, each indexed by its rarest literal token.

URLs are joined to candidate rules by token, and only those rules' regular expressions are evaluated, so the cost
is nearly independent of the number of rules. Only built-in DataFrame functions are used; no row leaves the JVM.

Patterns use ad-block filter syntax and are matched against the URL's host, path and query string:

    ||example.com/de/    this host or a subdomain, with this path prefix
    /banner/*.gif|       `*` matches any text, and `|` anchors the end
    ^casino^             `^` matches anything but an ASCII letter or digit, or either end
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    substr,
    translate,
    when,
    zeroifnull,
)

from factorloom.llm.rows import AliasedFrame, null_to_empty
from factorloom.plans.joins import join_lookup
from factorloom.plans.lineage import pin

RULE_SCHEMA = "rule string, pattern string, verdict string, priority int"
_URL_PARTS = "://([^/?#]*)([^?#]*)([^#]*)"
_TOKEN = "[A-Za-z0-9]+"
# A pattern token that is also a whole token of every matching URL: it is not next to a wildcard or unanchored end.
_LITERAL_TOKEN = "(?<=[^A-Za-z0-9*])[A-Za-z0-9]+(?=[^A-Za-z0-9*])"
# Sentinel token added to every URL. It is the join key for rules without a literal token.
_ANY_TOKEN = ""


def _lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _tokens(text: Column, token_regex: str) -> Column:
    return array_distinct(regexp_extract_all(_lower_ascii(text), lit(token_regex), 0))


def url_parts(url: Column) -> dict[str, Column]:
    """Extract `host` (ASCII-lowercased), `path` and `query`. All are empty if the URL is null or lacks `://`."""
    host, path, query = (
        regexp_extract(null_to_empty(url), _URL_PARTS, group) for group in (1, 2, 3)
    )
    return {"host": _lower_ascii(host), "path": path, "query": query}


def pattern_regex(pattern: Column) -> Column:
    """Convert a rule pattern to a regular expression."""
    is_host_anchored = pattern.startswith("||")
    body = regexp_replace(pattern, r"\A\|\||\|\z", "")
    host = when(is_host_anchored, regexp_extract(body, "[^/?^*]*", 0)).otherwise("")
    body = concat(_lower_ascii(host), substr(body, length(host) + 1))
    body = regexp_replace(body, r"[\p{Punct}&&[^*^]]", r"\\$0")
    body = replace(
        regexp_replace(body, r"\*+", ".*"), lit("^"), lit(r"(?:[^A-Za-z0-9]|\A|\z)")
    )
    prefix = when(is_host_anchored, r"\A(?:[^/?]*\.)?").otherwise("")
    return concat(
        lit("(?s)"), prefix, body, when(pattern.endswith("|"), r"\z").otherwise("")
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each valid rule with its `regex`, keyed by the literal `token` that occurs in the fewest URLs."""
    valid_rules = rules.filter(
        (col("pattern") != "") & col("verdict").isin("allow", "block")
    )
    rule_columns = ["rule", "pattern", "verdict", "priority"]
    literal_token = explode_outer(_tokens(col("pattern"), _LITERAL_TOKEN))
    rule_tokens = valid_rules.select(
        *rule_columns, literal_token.alias("token")
    ).fillna({"token": _ANY_TOKEN})
    matched_tokens = join_lookup(
        url_tokens, rule_tokens.select("token").distinct(), ["token"], "left_semi"
    )
    sort_key = struct(zeroifnull("count"), -length("token"), "token")
    return pin(
        join_lookup(
            rule_tokens, pin(matched_tokens.groupBy("token").count()), ["token"]
        )
        .groupBy(*rule_columns)
        .agg(min_by("token", sort_key).alias("token"))
        .withColumn("regex", pattern_regex(col("pattern")))
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", url_column: str = "url"
) -> DataFrame:
    """Evaluate each row's URL against `rules`, a table of any size with the schema `RULE_SCHEMA`.

    Matching rules are ranked by highest priority, then longest pattern, then allow before block, then rule name.
    Adds `host`, `path`, the top-ranked `rule` (or null) and its `verdict` (or `default`), overwriting existing
    columns with those names. Each distinct address is evaluated once, and no step groups by host.

    A null or empty URL, or one without `://`, has an empty host and path. URLs are never truncated for matching.
    Duplicate rows are preserved, and other columns pass through. Rules without a pattern or a verdict of
    allow or block are ignored, and a null priority is treated as 0. Empty input produces empty output.
    """
    aliased = AliasedFrame(pages)
    parts = url_parts(aliased[url_column])
    parsed_df = aliased.rows.withColumns(parts).withColumn("address", concat(*parts))
    addresses = pin(parsed_df.select("address").distinct())
    tokens = addresses.withColumn(
        "token", explode(array_append(_tokens(col("address"), _TOKEN), _ANY_TOKEN))
    )
    precedence = struct(-zeroifnull("priority"), -length("pattern"), "verdict", "rule")
    best_matches = pin(
        join_lookup(tokens, index_rules(rules, tokens), ["token"], "inner")
        .filter(regexp_like("address", col("regex")))
        .groupBy("address")
        .agg(F.min(precedence).alias("winner"))
    )
    joined_df = parsed_df.join(best_matches, "address", "left")
    verdict = coalesce("winner.verdict", lit(default))
    return aliased.release(
        joined_df, "host", "path", rule=col("winner.rule"), verdict=verdict
    )
