"""URL allowlist and blocklist matching via an equi-join on hashed host and path keys.

Each URL is expanded into the host suffixes and path prefixes that could match a rule. These are
joined to the rules on the first four bytes of their SHA-256, and matches are verified against the
full digest. Only shapes (host depth and path length) present in the rules are expanded, so the
work per URL does not grow with the number of rules, and host and path depth are not capped.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelight.functions.vectors import array_literal
from placelight.llm.words import text_or_empty
from placelight.operators.bounded import collect_at_most
from placelight.operators.joins import lookup, materialize_for_size_estimate
from placelight.operators.skew import repeat_rows

RULE_SCHEMA = "host string, path string, verdict string"
VERDICTS = ("allow", "block")

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = "allow",
    prefix_bytes: int = 4,
    max_shapes: int = 100_000,
    key: str = "page_id",
    url: str = "url",
) -> DataFrame:
    """Return the key, ``host``, ``path``, best-matching ``rule`` and ``verdict`` for each row.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path
    runs from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. A rule
    matches its host and all subdomains when its path is a prefix of the URL path. The longest rule
    takes precedence; ties go to the longer host, then to ``block``. If nothing matches, the rule
    is null and the verdict is ``default``. Duplicates are preserved; empty input returns no rows.

    Args:
        rules: Any number of `RULE_SCHEMA` rows. A null path matches every path. Rules with no
            host or with a verdict not in `VERDICTS` are ignored.
        prefix_bytes: Number of digest bytes in the join key, from 1 to 7. Does not affect results.
        max_shapes: Maximum number of distinct (host depth, path length) pairs in the rules.
            Exceeding it raises an error.
    """
    if default not in VERDICTS or not 1 <= prefix_bytes <= 7:
        raise ValueError("The default is allow or block, and a prefix has 1 to 7 bytes")
    host, path = (
        F.regexp_extract(text_or_empty(url), _HOST_AND_PATH, group) for group in (1, 2)
    )
    urls = pages.select(F.col(key), _ascii_lower(host), path).toDF(
        "key", "host", "path"
    )
    rules = rules.filter(
        (F.col("host") != "") & F.col("verdict").isin(*VERDICTS)
    ).select(
        _ascii_lower(F.col("host")).alias("suffix"),
        text_or_empty("path").alias("start"),
        "verdict",
    )
    hashed_rules = (
        _hashed(rules, prefix_bytes)
        .groupBy("prefix", F.col("digest").alias("listed_digest"))
        .agg(F.max(F.col("verdict") == "block").alias("blocks"))
    )
    # Collapse duplicates into counts. If the rules are broadcast, this is the only large shuffle.
    urls = urls.groupBy(*urls.columns).count()
    url_keys = _hashed(_build_rule_join_keys(urls, rules, max_shapes), prefix_bytes)
    hashed_rules = materialize_for_size_estimate(hashed_rules, "url-rules")
    candidates = lookup(url_keys, hashed_rules, ["prefix"], spread_by=urls.columns)
    rule = F.concat("suffix", "start")
    precedence = F.struct(
        F.length(rule), F.length("suffix"), "blocks", rule.alias("rule")
    )
    verified_match = F.when(F.col("digest") == F.col("listed_digest"), precedence)
    best_matches = candidates.groupBy(*urls.columns).agg(
        F.max(verified_match).alias("winner")
    )
    is_blocked = F.coalesce("winner.blocks", F.lit(default == "block"))
    return repeat_rows(best_matches, "count", "copy").select(
        F.col("key").alias(key),
        "host",
        "path",
        "winner.rule",
        F.when(is_blocked, "block").otherwise("allow").alias("verdict"),
    )


def _build_rule_join_keys(
    urls: DataFrame, rules: DataFrame, max_shapes: int
) -> DataFrame:
    """Explode each URL into a host ``suffix`` and path prefix (``start``) per rule shape.

    Both are null if no rule shape applies to the URL.
    """
    shapes = rules.select(
        _host_depth("suffix").alias("depth"), F.length("start").alias("length")
    )
    shapes = collect_at_most(shapes.distinct(), max_shapes, "shapes of URL rules")
    applicable_shapes = F.filter(
        array_literal(
            (shape.asDict() for shape in shapes), "struct<depth: int, length: int>"
        ),
        lambda shape: (shape["depth"] <= F.col("depth"))
        & (shape["length"] <= F.col("length")),
    )
    return (
        urls.withColumns({"depth": _host_depth("host"), "length": F.length("path")})
        .select(*urls.columns, F.inline_outer(applicable_shapes))
        .withColumn("suffix", F.expr("substring_index(host, '.', -depth)"))
        .withColumn("start", F.left("path", "length"))
    )


def _hashed(df: DataFrame, prefix_bytes: int) -> DataFrame:
    # "#" is a safe delimiter because it cannot appear in a parsed host or path.
    digest = F.unhex(F.sha2(F.concat_ws("#", "suffix", "start"), 256))
    prefix = F.conv(F.hex(F.substring("digest", 1, prefix_bytes)), 16, 10).cast("long")
    return df.withColumn("digest", digest).withColumn("prefix", prefix)


def _host_depth(host: str) -> Column:
    return F.size(F.split(host, r"\."))


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
