"""End-to-end tests of a scoring run over seven locations against hand-calculated reports."""

from datetime import date, datetime

import pytest

from placelight.cli import main
from placelight.operators.bounded import create_local_dataframe
from placelight.plans.scoring_job import EXTRA_TABLES, PUBLISHED_TABLES
from placelight.queries.results import source_match_score
from placelight.sources.schemas import TABLE_COLUMNS
from placelight.sources.warehouse import Warehouse
from tests.support import assert_matches_definition, assert_same_rows, write_table

MAPS = "MAPS_PLACES"
# Location 1 has no homepage; location 7's uses the same URL format as the search results.
HOMEPAGES = [None, "birch.example", "c.example", "d.example", "e.example", "f.example"]
HOMEPAGES += ["https://g.example"]


def result(
    result_id: int, location_id: int, term: str, rank: int, url: str, **extra_fields
) -> dict:
    search_fields = {"tenant_id": 1, "location_code": str(location_id), "term": term}
    result_fields = {
        "result_id": result_id,
        "result_rank": rank,
        "url": f"https://{url}",
    }
    return (
        search_fields
        | result_fields
        | extra_fields
        | {"loaded_at": datetime(2024, 1, 1)}
    )


RESULTS = [
    result(1, 1, "alder", 1, "alder.example/", indent_count=4),
    result(2, 1, "alder", 2, "alder-care.example/", indent_count=4),
    *[
        result(
            3, 1, "alder", 3, "rater.example/alder", rating="0.9", review_link_text="30"
        )
    ]
    * 2,
    result(4, 1, "alder", -1, "alder.example/ad", map_link=""),
    result(5, 1, "alder", -1, "stars.example/alder"),
    result(6, 1, "alder", 3, "dust.example/alder"),
    result(7, 1, "alder", 1, "alder.example/", indent_count=4),
    result(
        8, 1, "town", 3, "rater.example/alder", map_link="https://atlas.example/alder"
    ),
    result(10, 2, "birch", 1, "birch.example/"),
    result(
        11, 2, "birch", 2, "rater.example/birch", rating="0.8", review_link_text="18"
    ),
    result(
        12, 2, "birch", 2, "rater.example/other", rating="0.7", review_link_text="17"
    ),
    result(
        13, 2, "birch", 3, "rater.example/third", rating="0.8", review_link_text="23"
    ),
    result(14, 2, "birch", -1, "rater.example/ad"),
    result(15, 2, "birch", -1, "stars.example/birch"),
    result(30, 3, "care", 1, "news.example", total_search_count=1_000_000),
    result(
        40, 4, "dogwood", 1, "news.example", total_search_count=999_999, indent_count=1
    ),
    result(50, 5, "clinic", 1, "news.example"),
    result(60, 6, "clinic", 1, "news.example"),
    result(70, 7, "clinic", 1, "g.example/"),
]
SOURCE_WEIGHTS = {"RATER": 0.25, "STARS": 0.25, MAPS: 0.3, "TINY": 0.01, "DUST": 0.009}
LOCATION_SOURCE_WEIGHTS = {
    1: {"RATER": 0.3, MAPS: 0.3, "STARS": 0.01, "DUST": 0.009},
    2: {"RATER": 0.4, "STARS": 0.2, MAPS: 0.2, "TINY": 0.1},
}
OTHER_TABLES = {
    "tenants": [(1, "care")],
    "locations": [
        (n, 1, str(n), f"No. {n}", "US", None, url)
        for n, url in enumerate(HOMEPAGES, 1)
    ],
    "location_urls": [
        (2, "RATER", "https://rater.example/birch", "F"),
        (2, "STARS", "https://stars.example/birch", "F"),
        (2, "STARS", "https://stars.example/annex", "F"),
        (2, MAPS, "https://atlas.example/rival", "T"),
        (2, "TINY", "https://tiny.example/birch", "F"),
        (2, "DUST", "https://dust.example/birch", "F"),
    ],
    "rating_summaries": [
        (1, "https://rater.example/birch", 20, 18, 20, 4.0),
        (2, "https://stars.example/birch", 10, 10, 10, 3.0),
        (3, "https://stars.example/annex", 30, 20, 30, 5.0),
    ],
    "source_weights": [
        (code, "care", "US", weight) for code, weight in SOURCE_WEIGHTS.items()
    ],
    "location_source_weights": [
        (location_id, "US", "care", *row)
        for location_id, weights in LOCATION_SOURCE_WEIGHTS.items()
        for row in weights.items()
    ],
    "position_weights": [(1, 2.0), (2, 2.0), (3, 1.0)],
    "industry_thresholds": [],
    "bad_domains": [],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("example")
    write_table(data_dir, "search_results", RESULTS)
    for name, rows in OTHER_TABLES.items():
        write_table(
            data_dir, name, (dict(zip(TABLE_COLUMNS[name], row)) for row in rows)
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def mirror(spark, tables, tmp_path_factory) -> Warehouse:
    """Seed an ORC warehouse with a stale table, then publish a scoring run to it via the CLI."""
    output_dir = tmp_path_factory.mktemp("delivery")
    warehouse = Warehouse(spark, str(output_dir / "mirror"), "orc")
    warehouse.publish(
        "term_volumes", create_local_dataframe(spark, [("stale",)], "term string")
    )
    args = [
        "score",
        "--data",
        tables,
        "--output",
        str(output_dir / "files"),
        "--as-of",
        "2024-04-01",
    ]
    main(
        [
            *args,
            "--mirror",
            warehouse.root,
            "--mirror-format",
            "orc",
            "--extras",
            *EXTRA_TABLES,
        ]
    )
    return warehouse


def assert_rows(df, columns: str, expected) -> None:
    assert_same_rows(df.select(*columns.split()).collect(), expected)


def test_mirror_includes_extra_tables(mirror, tables):
    assert set(mirror.names()) == {*PUBLISHED_TABLES, *EXTRA_TABLES}
    for name in EXTRA_TABLES:
        assert_matches_definition(mirror.read(name), tables, name)


def test_homepage_suggestions_include_tied_domains(mirror):
    domains = {1: "alder.example", 2: "alder-care.example", 4: "alder.example"}
    expected = [(result_id, domain, 0.95) for result_id, domain in domains.items()]
    assert_rows(
        mirror.read("homepage_suggestions"), "result_id domain max_hp_score", expected
    )


def test_suggests_missing_sources_from_best_search_at_or_above_min_weight(mirror):
    expected = [(3, "RATER", 0.3, "0.9"), (5, "STARS", 0.01, None)]
    assert_rows(
        mirror.read("source_suggestions"),
        "result_id source_code weight rating",
        expected,
    )


def test_map_suggestions_include_ads_with_empty_map_links(mirror):
    assert_rows(
        mirror.read("map_suggestions"), "result_id result_rank map_link", [(4, -1, "")]
    )


def test_top_sources_include_ties_and_ignore_ads(mirror):
    assert_rows(
        mirror.read("top_source_summary"),
        "term source_code src_rank is_my_src no_db_url avg_display_ratings avg_rating min_rank",
        [
            ("alder", "RATER", 1, 0, 1, None, None, 3),
            ("alder", MAPS, 1, None, 1, None, None, 99),
            ("town", "RATER", 1, None, 1, None, None, 99),
            ("town", MAPS, 1, 0, 1, None, None, 3),
            ("birch", "RATER", 1, 1, 0, 18.0, 4.0, 2),
            ("birch", "STARS", 2, None, 0, 15.0, 4.0, 99),
            ("birch", MAPS, 2, None, 1, None, None, 99),
        ],
    )


def test_best_results_include_rank_ties_and_unmatched_listings(mirror):
    assert_rows(
        mirror.read("top_source_best_results").filter("location_id = 2"),
        "db_url result_id is_my_src",
        [
            ("https://rater.example/birch", 11, 1),
            ("https://rater.example/birch", 12, 0),
            ("https://stars.example/birch", None, None),
            ("https://stars.example/annex", None, None),
            (None, None, None),
        ],
    )


def test_overview_warning_flags_at_threshold_boundaries(mirror):
    assert_rows(
        mirror.read("location_overview"),
        "location_id term_ct broad_term bad_term missing_map hp_group src1 src1_cat src2 src2_rank",
        [
            (1, 1, 0, 0, 0, -1, MAPS, -1, "RATER", 3),
            (2, 1, 0, 0, 1, 1, "RATER", 1, MAPS, 99),
            (3, 1, 1, 1, 0, 0, None, None, None, None),
            (4, 1, 0, 0, 0, 0, None, None, None, None),
            (5, 3, 1, 1, 0, 0, None, None, None, None),
            (6, 3, 1, 1, 0, 0, None, None, None, None),
            (7, 3, 0, 0, 1, 1, None, None, None, None),
        ],
    )


def test_slot_union_deduplicates_results_and_adds_unmatched_listings_and_homepages(
    mirror,
):
    slots_df = mirror.read("slot_union")
    first_crawl_ids = {(row["result_id"],) for row in RESULTS} - {(7,)}
    assert_rows(slots_df.filter("kind = 'found'"), "result_id", first_crawl_ids)
    assert_rows(
        slots_df.filter("kind = 'listing'"),
        "url is_comp weight2 is_map overall_rating result_rank term search_date",
        [
            (
                "https://stars.example/annex",
                "F",
                0.25,
                0,
                5.0,
                -1,
                "No. 2",
                date(2024, 4, 1),
            ),
            (
                "https://atlas.example/rival",
                "T",
                0.3,
                1,
                None,
                -1,
                "No. 2",
                date(2024, 4, 1),
            ),
            (
                "https://tiny.example/birch",
                "F",
                0.01,
                0,
                None,
                -1,
                "No. 2",
                date(2024, 4, 1),
            ),
        ],
    )
    unmatched_homepages = [
        (n, url, 1.0, -1.0) for n, url in enumerate(HOMEPAGES[:6], 1)
    ]
    assert_rows(
        slots_df.filter("kind = 'homepage'"),
        "location_id url weight2 rating_num",
        unmatched_homepages,
    )


def test_review_counts_match_only_strictly_within_fifteen_percent(spark, tables):
    assert_rows(
        source_match_score(spark, tables).filter(
            "result_id = 3 OR result_id BETWEEN 11 AND 15"
        ),
        "result_id sum_srcs src_rating src_revs src_match_score",
        [
            (3, 0, 0.0, 0.0, 0.0),
            (11, 1, 4.0, 20.0, 1.0),
            (12, 1, 4.0, 20.0, 0.6),
            (13, 1, 4.0, 20.0, 0.7),
            (14, 1, 4.0, 20.0, -0.1),
            (15, 2, 4.0, 20.0, 0.5),
        ],
    )
