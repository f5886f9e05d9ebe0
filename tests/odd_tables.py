"""Small source tables with nulls, blanks, ties, duplicate rows and duplicate or orphaned keys.

All names, addresses and review texts are synthetic. Values are sampled from short lists, so
that rows collide on join and grouping keys in every possible way.
"""

import random
from datetime import date, datetime
from pathlib import Path

from tests.support import write_table

_INDUSTRIES = ["care", "care", "care", "food", "Care", "", None]
_COUNTRIES = ["US", "US", "US", "GB", "gb", "", None]
_SOURCES = [
    "RATER",
    "RATER",
    "GUIDE",
    "MAPS_PLACES",
    "MAPS_PLACES",
    "OLD_MAPS",
    "rater",
    "",
    None,
]
_WEIGHTS = [0.0, 0.01, 0.02, 0.2, 0.2, 0.25, 0.4, None]
_TENANTS = [1, 1, 1, 2, 2, 3, 4, 9, None]
_CODES = ["HQ", "HQ", "a", "b", "c", "d", "hq", "", None]
_DAYS = [date(2024, 1, 8), date(2024, 1, 14), date(2024, 2, 20), None]

_HOMEPAGES = [
    "http://www.home.example/",
    "https://home.example",
    " shop.example ",
    "www.quillmerecare.example",
    "qmc.example",
    "quillmerecare.example/",
    "a.b.co.test/x",
    "",
]
_MAP_LINKS = [
    "https://maps.atlas.example/p/1",
    "https://maps.atlas.example/p/12",
    "atlas.example",
]
_LISTINGS = [
    *_MAP_LINKS,
    "https://www.rater.example/",
    "https://www.rater.example/biz/1",
    "https://www.rater.example/biz/12",
    "www.rater.example/biz/1",
    "HTTPS://WWW.RATER.EXAMPLE/BIZ/1",
    "http://guide.example/p_%/ü😀",
    "http://guide.example/p_%",
    "www",
    "😀😀😀",
    "",
    None,
]
_RESULT_URLS = [
    *_HOMEPAGES,
    *_LISTINGS,
    "https://gripes.example/a",
    "https://www.moans.example:8080/a://b//",
    "x/y://moans.example/",
    "://",
    "..",
    " ",
    "line\nbreak://sub.home.example/\n",
    "https://www.rater.example/biz/1?" + "q" * 2000,
]
_RATINGS = [
    "0.9",
    "0.2",
    "0.4",
    " 4.5 ",
    "3",
    "0",
    "",
    " ",
    "No rating",
    "4,5",
    "NaN",
    "1\n",
    None,
]
_REVIEW_COUNTS = [
    "5",
    "17",
    "20",
    "23",
    "90",
    "1,204",
    "12 reviews",
    "No reviews",
    "1e3",
    "",
    None,
]

_WORDS = """
    doctor doctor history history records wait bill parking kind rude The AND was I café CAFÉ
    well-known "quoted" back\\slash 😀 x 42 under_score it's dentist
""".split()
_SEPARATORS = [
    " ",
    " ",
    " ",
    " ",
    ", ",
    ". ",
    "!!",
    "\r\n",
    "\t",
    "\u00a0",
    "; ",
    " + ",
]
_LABELS = [
    "billing",
    "Billing",
    "medical_history",
    "family_medical_history",
    "waiting ",
    "",
    "é",
]


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> None:
    """Generate all source tables and write them to ``data_dir``."""
    rng = random.Random(seed)

    def generate_rows(
        num_rows: int, id_column: str | None = None, **choices
    ) -> list[dict]:
        rows = [
            {name: rng.choice(values) for name, values in choices.items()}
            for _ in range(num_rows)
        ]
        return (
            [row | {id_column: i} for i, row in enumerate(rows, 1)]
            if id_column
            else rows
        )

    def with_duplicates(table: list[dict]) -> list[dict]:
        return table + rng.sample(table, len(table) // 10)

    def generate_text() -> str:
        length = rng.choice([1, 3, 4, 5, 12, 20, 20, 40])
        return "".join(
            rng.choice(_WORDS) + rng.choice(_SEPARATORS) for _ in range(length)
        )

    searches = generate_rows(
        150,
        search_term_type=["name", "name", "city", None],
        term=["alpha", "alpha", "Alpha", "", None],
        search_date=_DAYS,
        tenant_id=_TENANTS,
        location_code=_CODES,
    )
    results = generate_rows(
        900,
        "result_id",
        result_rank=[-1, 0, 1, 1, 2, 3, 4, 30, 120, None],
        subrank=[0, 0, 1, -1, None],
        has_map=[True, False, False, False, None],
        page=[1, None],
        has_indents=[True, None],
        indent_count=[0, 0, 2, 5, 9, -1, None],
        url=_RESULT_URLS,
        rating=[*_RATINGS, None, None],
        review_link_text=_REVIEW_COUNTS,
        map_link=[*_MAP_LINKS, "", *[None] * 8],
        total_search_count=[5, 9_000_000, None],
        loaded_at=[
            datetime(2024, 1, 9, 23),
            datetime(2024, 1, 10),
            datetime(2024, 2, 12),
        ],
    )
    results = [row | rng.choice(searches) for row in results]
    rerun = {"loaded_at": datetime(2024, 3, 1)}
    results += [row | rerun | {"result_id": -row["result_id"]} for row in results[::15]]
    location_ids = range(1, 34)
    texts = [
        *(generate_text() for _ in range(150)),
        "",
        None,
        "the and was it me my " * 3,
        "." * 60,
    ]

    tables = {
        "search_results": with_duplicates(results),
        "locations": generate_rows(
            30,
            "location_id",
            tenant_id=_TENANTS,
            location_code=_CODES,
            location_name=["North", "", None],
            country=_COUNTRIES,
            industry=_INDUSTRIES,
            web=[*_HOMEPAGES, *[None] * 4],
            rep_score=[0.0, 0.31, 0.9, None],
        ),
        "tenants": [
            {"tenant_id": tenant_id, "industry": industry}
            for tenant_id, industry in enumerate(["care", "food", None, ""], 1)
        ],
        "location_urls": with_duplicates(
            generate_rows(
                200,
                location_id=location_ids,
                source_code=_SOURCES,
                url=_LISTINGS,
                is_competitor=["F", "F", "F", "T", "T", "f", "", None],
            )
        ),
        "location_source_weights": generate_rows(
            260,
            location_id=location_ids,
            country=_COUNTRIES,
            industry=_INDUSTRIES,
            source_code=_SOURCES,
            weight=_WEIGHTS,
        ),
        "rating_summaries": generate_rows(
            35,
            "summary_id",
            url=_LISTINGS,
            num_ratings=[0, 20, 20, 100, None],
            num_display_ratings=[3, 8, None],
            num_scored_ratings=[1, None],
            overall_rating=[0.0, 2.0, 4.5, None],
            created_date=_DAYS,
        ),
        "source_weights": generate_rows(
            120,
            source_code=_SOURCES[:-1],
            industry=_INDUSTRIES,
            country=_COUNTRIES,
            weight=_WEIGHTS,
        ),
        "industry_thresholds": generate_rows(
            14,
            industry=_INDUSTRIES[:-1],
            country=["DEFAULT", "DEFAULT", "US", None],
            category=["Health", "é", None],
            average_star_rating=[3.5, 4.0, None],
            characteristic_frequency=[1.5, None],
            ideal_review_num=[10, 20, None],
            min_number_total_reviews=[2, None],
        ),
        "position_weights": generate_rows(
            24,
            result_rank=[-1, 0, 1, 2, 3, 4, None],
            pos_parameter=[2.0, 1.25, 0.5, 0.0, None],
        ),
        "bad_domains": generate_rows(
            12,
            domain_name=["gripes.example", "moans.example", "GRIPES.EXAMPLE", "", None],
            bad_value=[-1.0, -2.5, None],
        ),
        "reviews": with_duplicates(
            generate_rows(
                400,
                "review_id",
                comment_text=texts,
                industry=[
                    *["health-care-physicians"] * 9,
                    "Health-Care-Physicians",
                    None,
                ],
                location_name=[*["Dr. Vale"] * 9, "Dr. SPANOS", "", None],
                tenant_id=[*[1] * 12, 4634, None],
                tenant_type=[*["customer"] * 9, "Demo", "demo", None],
            )
        ),
        "labelled_reviews": generate_rows(
            60,
            "unit_id",
            comment_text=texts,
            topics=[
                None,
                *("\n".join(rng.choices(_LABELS, k=n % 4)) for n in range(20)),
            ],
            trusted_judgments=[3, 3, 4, 9, None],
            topic_confidence=[0.0, 0.35, 0.6, 1.0, None],
        ),
        "embeddings": generate_rows(
            260,
            "vec_id",
            embedding=[
                *([rng.gauss(0, 1) for _ in range(64)] for _ in range(90)),
                *([value] * 64 for value in (0.0, None, float("nan"), float("inf"))),
                [1.0] * 63,
                None,
            ],
            label=[0, 1, 2, None],
        ),
    }
    for name, table in tables.items():
        write_table(data_dir, name, table)
