"""Registry of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from linepulse.plans import (
    baselines,
    dashboard,
    faults,
    health,
    ingestion,
    live_feed,
    live_records,
    models,
    network,
    sessions,
    storage,
    subscribers,
)

_TOPIC_MODULES = [
    ingestion,
    health,
    sessions,
    dashboard,
    faults,
    baselines,
    network,
    subscribers,
    models,
    storage,
    live_feed,
    live_records,
]


@dataclass(frozen=True)
class Query:
    """A built-in query and its equivalent reference SQL, if any."""

    topic: str
    run: Callable[..., DataFrame]
    sql: str | None

    @property
    def summary(self) -> str:
        return inspect.getdoc(self.run).partition("\n")[0]


QUERIES = {
    name: Query(
        module.__name__.rpartition(".")[2],
        member,
        getattr(module, f"{name.upper()}_SQL", None),
    )
    for module in _TOPIC_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
