"""Tests for URL, numeric and text column expressions."""

import itertools
import re

import pytest
from pyspark.sql import functions as F

from placelight.functions import numbers, text, urls
from placelight.functions.vectors import array_literal, vector_sum
from placelight.operators.bounded import create_local_dataframe
from placelight.scoring.searches import to_points

ALIASES = [("long-name.example", "ln.example")]


@pytest.fixture
def evaluate(spark):
    def apply(column_fn, values, data_type="string"):
        df = create_local_dataframe(
            spark, [(value,) for value in values], f"value {data_type}"
        )
        return dict(df.select("value", column_fn(F.col("value"))).collect())

    return apply


def generate_all_strings(parts, max_parts):
    lengths = range(max_parts + 1)
    return {
        "".join(sequence)
        for n in lengths
        for sequence in itertools.product(parts, repeat=n)
    }


def test_url_domain(evaluate):
    expected = {
        " https://www.shop.example/a.b.c/ ": "shop.example",
        "a.co.test": "co.test",
        "a.b.c.d:80/x": "b.c.d:80",
        "HTTP://Shop.Example": "Shop.Example",
        "shop.example/go?to=http://other.example/": "other.example",
        "://": "",
        "": "",
        None: None,
    }
    assert evaluate(urls.url_domain, expected) == expected


def test_url_domain_matches_stepwise_extraction(evaluate):
    def extract_stepwise(url):
        return urls.extract_domain(urls.extract_host(urls.strip_scheme(F.trim(url))))

    values = generate_all_strings(["a", ".", "/", "://", " ", "\n"], 5)
    assert evaluate(urls.url_domain, values) == evaluate(extract_stepwise, values)


def test_alias_with_www_prefix_resolves_only_for_homepages(evaluate):
    values = ["http://long-name.example/", "http://www.long-name.example/"]
    results = evaluate(lambda url: urls.normalize_result_url(url, ALIASES), values)
    homepages = evaluate(lambda url: urls.normalize_homepage(url, ALIASES), values)
    assert [results[value] for value in values] == ["ln.example", "long-name.example"]
    assert [homepages[value] for value in values] == ["ln.example", "ln.example"]


def test_is_homepage_resolves_aliases(evaluate):
    expected = {
        "https://long-name.example/": True,
        "www.ln.example": True,
        "ln.example/a": False,
    }
    homepage = F.lit("ln.example")
    assert (
        evaluate(lambda url: urls.is_homepage(url, homepage, ALIASES), expected)
        == expected
    )


def test_scraped_number_handles_malformed_input(evaluate):
    expected = {" 4.5 ": 4.5, "12": 12.0, "": 0.0, "  ": 0.0, "No reviews": 0.0}
    invalid_values = [
        "no",
        "1,204",
        "1e3",
        "NaN",
        "-1",
        "4.",
        ".5",
        "3\n",
        "\t",
        "٣",
        None,
    ]
    expected |= dict.fromkeys(invalid_values)
    assert evaluate(numbers.scraped_number, expected) == expected


def test_to_points_clamps_values_and_preserves_nulls(evaluate):
    expected = {
        -9.0: 0,
        0.0: 160,
        1.0: 190,
        2 - 1e-12: 300,
        7.0: 850,
        7.03: 851,
        50.0: 999,
    }
    expected[None] = None
    assert evaluate(to_points, expected, "double") == expected


def test_split_pieces_matches_regex_split(evaluate):
    values = generate_all_strings(["É", ".", " ", "\x0b", "\u00a0"], 6)
    expected = {
        value: re.split(r"[.\s]\s*", value.lower(), flags=re.ASCII) for value in values
    }
    assert evaluate(text.split_pieces, values) == expected
    meets_minimum = {value: len(tokens) >= 5 for value, tokens in expected.items()}
    assert (
        evaluate(lambda value: text.has_min_tokens(value, 5), values) == meets_minimum
    )


def test_ngrams_span_punctuation_and_stop_words(evaluate):
    expected = {
        "Big fee, and a X_1": [
            "big",
            "fee",
            "x_1",
            "big fee",
            "fee x_1",
            "big fee x_1",
        ],
        "ünï": ["ünï"],
        "a b": [],
    }
    assert (
        evaluate(lambda value: text.ngrams(text.content_words(value), 3), expected)
        == expected
    )


def test_contains_any_is_false_for_empty_list(evaluate):
    assert evaluate(lambda value: text.contains_any(value, []), ["x"]) == {"x": False}


def test_array_literals_are_exact(spark):
    strings = ['"', "\\", "😀\n", ""]
    doubles = [0.1, 1 / 3, 1e-300]
    df = spark.range(1).select(
        array_literal(strings, "string"), array_literal(doubles, "double")
    )
    assert tuple(df.first()) == (strings, doubles)


def test_vector_sum_applies_weights_and_skips_nulls(spark):
    rows = [([1.0, 2.0], 2), ([3.0, 4.0], 1), (None, 5)]
    df = create_local_dataframe(spark, rows, "v array<double>, n int")
    assert df.agg(vector_sum("v", 2, "n")).first()[0] == [5.0, 8.0]
