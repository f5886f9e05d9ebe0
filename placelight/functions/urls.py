"""URL normalization. Every step preserves case and nulls, and never truncates long strings.

Each step references its input column once, so chaining steps does not multiply the per-row cost.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Aliases = Sequence[tuple[str, str]]

_SCHEME = r"(?s:.*?)://"
_SUBDOMAIN = r"[^./]*\.(?=[^./]*\.)"


def strip_scheme(url: Column) -> Column:
    """Remove everything up to and including the first ``://``, if present."""
    return F.regexp_replace(url, rf"\A{_SCHEME}", "")


def strip_trailing_slash(url: Column) -> Column:
    """Remove a single trailing ``/``."""
    return F.regexp_replace(url, r"/\z", "")


def strip_www(url: Column) -> Column:
    """Remove a single leading ``www.``."""
    return F.regexp_replace(url, r"\Awww\.", "")


def apply_aliases(url: Column, aliases: Aliases) -> Column:
    """Replace a host with its alias when the entire string matches that host."""
    for host, alias in aliases:
        url = F.regexp_replace(url, rf"\A{re.escape(host)}\z", re.escape(alias))
    return url


def extract_host(schemeless_url: Column) -> Column:
    """Return the host before the first ``/``, including any port and ``www.`` prefix."""
    return F.substring_index(schemeless_url, "/", 1)


def extract_domain(host: Column) -> Column:
    """Drop the first label if the host has three or more. Does not use a public suffix list."""
    return F.regexp_replace(host, rf"\A{_SUBDOMAIN}", "")


def url_domain(url: Column) -> Column:
    """Extract a raw URL's domain, removing the scheme, first subdomain and path in one regex."""
    return F.regexp_extract(
        F.trim(url), rf"\A(?:{_SCHEME})?+(?:{_SUBDOMAIN})?+([^/]*)", 1
    )


def normalize_result_url(url: Column, aliases: Aliases) -> Column:
    """Normalize a search result URL for comparison with homepages.

    Aliases are applied before ``www.`` is stripped, so they only match the bare host.
    """
    return strip_www(
        apply_aliases(strip_scheme(strip_trailing_slash(F.trim(url))), aliases)
    )


def is_homepage(url: Column, homepage: Column, aliases: Aliases) -> Column:
    """Check if a raw search result URL matches a normalized homepage.

    Normalization only strips text or applies aliases, so a substring prefilter can skip most URLs.
    """
    is_candidate = url.contains(homepage)
    for host, _ in aliases:
        is_candidate |= url.contains(host)
    return is_candidate & (normalize_result_url(url, aliases) == homepage)


def normalize_homepage(url: Column, aliases: Aliases) -> Column:
    """Normalize a customer-entered homepage for comparison with search result URLs."""
    return apply_aliases(
        strip_www(strip_trailing_slash(strip_scheme(F.trim(url)))), aliases
    )
