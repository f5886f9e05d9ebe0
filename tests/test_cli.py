"""Tests for the command-line interface."""

import json

import pytest

from placelight.cli import main
from placelight.queries.catalog import QUERIES
from placelight.sources.warehouse import Warehouse
from tests.support import assert_matches_definition


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == QUERIES.keys()


@pytest.mark.parametrize("name", ["homepage_counts", "term_volumes"])
def test_query_writes_output_under_query_name(spark, odd_tables, tmp_path, name):
    main(["query", name, "--data", odd_tables, "--output", str(tmp_path)])
    assert_matches_definition(
        Warehouse(spark, str(tmp_path)).read(name), odd_tables, name
    )
