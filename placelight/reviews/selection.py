"""Filter reviews for similarity search and clean reviews for export."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelight.functions.numbers import fill_null
from placelight.functions.text import ascii_only, contains_any


@dataclass(frozen=True)
class ReviewFilter:
    """Criteria for selecting comparable reviews. A null in any tested column excludes the review.

    Attributes:
        industries: Industries to include.
        excluded_names: Case-insensitive substrings the location name must not contain.
        excluded_words: Case-insensitive substrings the review text must not contain.
        excluded_tenants: Tenant IDs to exclude.
        excluded_tenant_types: Tenant types to exclude.
        longer_than: Texts of this many characters or fewer are excluded as uninformative.
    """

    industries: tuple[str, ...]
    excluded_names: tuple[str, ...] = ()
    excluded_words: tuple[str, ...] = ()
    excluded_tenants: tuple[int, ...] = ()
    excluded_tenant_types: tuple[str, ...] = ("demo",)
    longer_than: int = 50

    def condition(self) -> Column:
        """Return the filter as a single predicate on review rows, with the cheap checks first."""
        return (
            F.col("industry").isin(*self.industries)
            & ~F.col("tenant_id").isin(*self.excluded_tenants)
            & ~F.col("tenant_type").isin(*self.excluded_tenant_types)
            & (F.length("comment_text") > self.longer_than)
            & ~contains_any(F.col("location_name"), self.excluded_names)
            & ~contains_any(F.col("comment_text"), self.excluded_words)
        )


# Selects reviews of individual physicians; the excluded names drop practices and related services.
PHYSICIAN_REVIEW_FILTER = ReviewFilter(
    industries=("health-care-physicians",),
    excluded_names=tuple(
        "physician clinic emergency center health massage spa dental wellness".split()
    ),
    excluded_words=("dental", "dentist"),
    excluded_tenants=(4634, 3054),
)


def deduplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Return distinct review IDs and texts. Rows that share an ID are exact duplicates."""
    return reviews.select("review_id", "comment_text").distinct()


def select_candidates(
    reviews: DataFrame, review_filter: ReviewFilter = PHYSICIAN_REVIEW_FILTER
) -> DataFrame:
    """Return the ID and text of each distinct review that passes the filter."""
    return deduplicate_reviews(reviews.filter(review_filter.condition()))


def strip_non_ascii(reviews: DataFrame) -> DataFrame:
    """Remove all non-ASCII characters from ``comment_text``, and count them in ``n_removed``."""
    text = F.col("comment_text")
    ascii_text = ascii_only(text)
    n_removed = fill_null(F.length(text) - F.length(ascii_text), 0)
    return reviews.withColumns({"comment_text": ascii_text, "n_removed": n_removed})
