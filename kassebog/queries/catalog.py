"""Registry of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kassebog.queries import (
    accounts,
    budget,
    cards,
    features,
    jobs,
    models,
    rules,
    scores,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (accounts, cards, rules, budget, features, scores, models, jobs, streams)


def build_catalog() -> dict[str, Query]:
    """Return the query modules' public functions by name, in definition order."""
    return {
        name: obj
        for module in MODULES
        for name, obj in vars(module).items()
        if inspect.isfunction(obj)
        and obj.__module__ == module.__name__
        and name[0] != "_"
    }
