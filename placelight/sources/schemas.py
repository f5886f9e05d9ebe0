"""Schema definitions for the source tables."""

TABLE_COLUMNS: dict[str, dict[str, str]] = {
    "search_results": {
        "result_id": "bigint",
        "search_term_type": "string",
        "term": "string",
        "search_date": "date",
        "result_rank": "int",
        "subrank": "int",
        "has_map": "boolean",
        "page": "int",
        "has_indents": "boolean",
        "indent_count": "int",
        "url": "string",
        "rating": "string",
        "review_link_text": "string",
        "map_link": "string",
        "tenant_id": "bigint",
        "location_code": "string",
        "total_search_count": "bigint",
        "loaded_at": "timestamp_ntz",
    },
    "locations": {
        "location_id": "bigint",
        "tenant_id": "bigint",
        "location_code": "string",
        "location_name": "string",
        "country": "string",
        "industry": "string",
        "web": "string",
        "rep_score": "double",
    },
    "tenants": {"tenant_id": "bigint", "industry": "string"},
    "location_urls": {
        "location_id": "bigint",
        "source_code": "string",
        "url": "string",
        "is_competitor": "string",
    },
    "location_source_weights": {
        "location_id": "bigint",
        "country": "string",
        "industry": "string",
        "source_code": "string",
        "weight": "double",
    },
    "rating_summaries": {
        "summary_id": "bigint",
        "url": "string",
        "num_ratings": "int",
        "num_display_ratings": "int",
        "num_scored_ratings": "int",
        "overall_rating": "double",
        "created_date": "date",
    },
    "source_weights": {
        "source_code": "string",
        "industry": "string",
        "country": "string",
        "weight": "double",
    },
    "industry_thresholds": {
        "industry": "string",
        "country": "string",
        "category": "string",
        "average_star_rating": "double",
        "characteristic_frequency": "double",
        "ideal_review_num": "int",
        "min_number_total_reviews": "int",
    },
    "position_weights": {"result_rank": "int", "pos_parameter": "double"},
    "bad_domains": {"domain_name": "string", "bad_value": "double"},
    "reviews": {
        "review_id": "bigint",
        "comment_text": "string",
        "industry": "string",
        "location_name": "string",
        "tenant_id": "bigint",
        "tenant_type": "string",
    },
    "labelled_reviews": {
        "unit_id": "bigint",
        "comment_text": "string",
        "topics": "string",
        "trusted_judgments": "int",
        "topic_confidence": "double",
    },
    "embeddings": {"vec_id": "bigint", "embedding": "array<float>", "label": "int"},
}

SCORING_TABLES = (
    "search_results",
    "locations",
    "tenants",
    "location_urls",
    "location_source_weights",
    "rating_summaries",
    "source_weights",
    "industry_thresholds",
    "position_weights",
    "bad_domains",
)


def table_schema(table_name: str) -> str:
    """Return a source table's schema as a DDL string for Spark readers."""
    return ", ".join(
        f"{column} {dtype}" for column, dtype in TABLE_COLUMNS[table_name].items()
    )
