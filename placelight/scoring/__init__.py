"""Scores for slots, domains and searches, and the reports and suggestions built on them."""

# Columns that identify the search term and date.
SEARCH_COLUMNS = ["search_term_type", "term", "search_date"]
# Key for a location and search term, across all dates.
TERM_KEY = ["location_id", "search_term_type", "term"]
# Key for a single search of a known location.
DATED_TERM_KEY = [*TERM_KEY, "search_date"]
# Key for any single search. Industry only distinguishes searches that match no known location.
SEARCH_KEY = ["location_id", "industry", *SEARCH_COLUMNS]

# Sentinel rank used in reports for items that never appeared in search results.
NOT_SHOWN_RANK = 99
