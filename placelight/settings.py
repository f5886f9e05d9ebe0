"""Business settings for the scoring run."""

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class ScoringSettings:
    """Settings that a deployment can override without changing the scoring formulas.

    Attributes:
        as_of: Date assigned to slots missing from all searches; fixed so reruns are reproducible.
        map_domain: Domain of the search engine's own map service.
        map_source: Source that map results are attributed to.
        map_source_marker: Substring that identifies a ``source_code`` as part of the map service.
        host_aliases: ``(host, alias)`` pairs used to normalize hosts for comparison.
        max_homepage_sharers: Maximum number of locations that can share a page for it to still
            count as a home page.
        min_source_weight: Sources below this weight are neither ranked nor reported as missing.
        search_share: Weight of the search score in a location's overall score.
    """

    as_of: date = date(2024, 4, 1)
    map_domain: str = "atlas.example"
    map_source: str = "MAPS_PLACES"
    map_source_marker: str = "MAPS"
    host_aliases: tuple[tuple[str, str], ...] = (
        ("quillmerecare.example", "qmc.example"),
    )
    max_homepage_sharers: int = 3
    min_source_weight: float = 0.01
    search_share: float = 0.05


DEFAULT_SETTINGS = ScoringSettings()
