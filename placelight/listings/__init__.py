"""Location profiles, known listings, and matching of search results to both."""
