"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from placelight.queries import (
    listings,
    results,
    reviews,
    scores,
    streams,
    topics,
    warehouse,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (warehouse, results, listings, scores, reviews, topics, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
