"""Tests for URL filtering against a brute-force comparison of every URL with every rule."""

import itertools

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from placelight.llm import queries, url_filter
from placelight.llm.__main__ import main
from placelight.llm.definitions import load_sql_definition
from placelight.operators.bounded import create_local_dataframe
from tests.llm.corpus import write_rows
from tests.support import assert_same_rows, collect_sorted_rows, run_sql

PAGES_SCHEMA = pa.schema({"page_id": pa.int64(), "url": pa.string()})
EXPECTED_BY_URL = {
    "https://A.Example.NET/en/1?x=/de/": (
        "a.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/#/en/": ("example.net", "/EN/", "net/", "block"),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "http://example.net?/en/": ("example.net", "", None, "allow"),
    "http://example.com/de": ("example.com", "/de", None, "allow"),
    "x://example.com/de/://org/": (
        "example.com",
        "/de/://org/",
        "example.com/de/",
        "block",
    ),
    "://É.org/fr/\n": ("É.org", "/fr/\n", "org/fr/", "allow"),
    "http://net.example/": ("net.example", "/", None, "allow"),
    "http://" + "a." * 9000 + "net/": ("a." * 9000 + "net", "/", "net/", "block"),
    "example.net/de/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_url_verdicts_match_expected_values(spark, tmp_path):
    pages = [*enumerate(EXPECTED_BY_URL), (0, next(iter(EXPECTED_BY_URL))), (None, "")]
    verdicts = queries.page_url_verdicts(
        spark, write_rows(tmp_path, "pages", PAGES_SCHEMA, pages)
    )
    assert_same_rows(
        verdicts.collect(), [(page_id, *EXPECTED_BY_URL[url]) for page_id, url in pages]
    )


def test_sample_pages_match_sql_definition(spark, medium_tables, tmp_path):
    main(["page_url_verdicts", "--data", medium_tables, "--output", str(tmp_path)])
    verdicts = queries.read_corpus_table(spark, str(tmp_path), "page_url_verdicts")
    columns, expected = run_sql(medium_tables, load_sql_definition("page_url_verdicts"))
    assert verdicts.columns == columns
    assert_same_rows(verdicts.collect(), expected)


def test_prefix_collisions_and_skew_do_not_affect_verdicts(large_spark):
    hosts = [
        ".".join(labels)
        for n in (1, 2, 3)
        for labels in itertools.product("abc", repeat=n)
    ]
    addresses = list(
        itertools.product(hosts, ["", "/", "/x", "/x/", "/xy", "/x/y", "/y"])
    )
    rules = [(*address, "allow") for address in addresses[9::5]]
    rules += [(*address, "block") for address in addresses[9::3]]
    invalid_rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("a", "/", "maybe"),
        ("a", "/", None),
    ]
    pages = list(enumerate(addresses + addresses[-1:] * 150))

    def get_expected_verdict(host, path):
        matching_rules = [
            (len(suffix + prefix), len(suffix), verdict, suffix + prefix)
            for suffix, prefix, verdict in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        _, _, verdict, rule = max(matching_rules, default=(0, 0, "block", None))
        return host, path, rule, verdict

    urls = [(page_id, f"http://{host}{path}") for page_id, (host, path) in pages]
    verdicts = url_filter.apply_url_rules(
        create_local_dataframe(large_spark, urls, "page_id long, url string"),
        create_local_dataframe(
            large_spark, rules + invalid_rules, url_filter.RULE_SCHEMA
        ),
        default="block",
        prefix_bytes=1,
    )
    assert_same_rows(
        verdicts.collect(),
        [(page_id, *get_expected_verdict(*address)) for page_id, address in pages],
    )


def test_duplicate_rows_are_spread_across_partitions(spark):
    pages = spark.range(3_000_000).selectExpr("1 AS page_id", "'http://a.net/' AS url")
    rules = create_local_dataframe(spark, queries.URL_RULES, url_filter.RULE_SCHEMA)
    verdicts = url_filter.apply_url_rules(pages, rules).withColumn(
        "task", F.spark_partition_id()
    )
    partition_counts = verdicts.groupBy("task", "verdict").count().collect()
    assert (
        sum(row["count"] for row in partition_counts if row.verdict == "block")
        == 3_000_000
    )
    assert max(row["count"] for row in partition_counts) < 1_000_000


@pytest.mark.parametrize("pages", [[], [(1, "http://a/")]])
def test_empty_rule_set_allows_all_pages(spark, pages):
    rules = create_local_dataframe(spark, [], url_filter.RULE_SCHEMA)
    verdicts = url_filter.apply_url_rules(
        create_local_dataframe(spark, pages, "page_id long, url string"), rules
    )
    assert collect_sorted_rows(verdicts) == [(1, "a", "/", None, "allow")] * len(pages)
