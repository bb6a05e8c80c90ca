"""DataFrame metrics observed during a write, avoiding an extra pass over the data."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count

_METRICS_TIMEOUT_SECONDS = 2


class ObservedMetrics:
    """Aggregates computed during the first write of the ``rows`` DataFrame.

    A retried task may count rows twice, so the aggregates must be insensitive to duplicates, such as a maximum.
    """

    def __init__(self, df: DataFrame, *aggregates: Column) -> None:
        self._observation = Observation()
        self.rows = df.observe(self._observation, count("*"), *aggregates)

    def figures(self) -> list | None:
        """Return the aggregate values after the write.

        Returns None if Spark reports no rows, which does not guarantee that the input was empty.
        """
        # ``Observation.get`` would block forever if the write was skipped or a busy cluster dropped the metrics event.
        java_observation = self._observation._jo
        deadline = time.monotonic() + _METRICS_TIMEOUT_SECONDS
        while not java_observation.future().isCompleted():
            if time.monotonic() > deadline:
                return None
            time.sleep(0.01)
        # Adaptive query execution prunes a stage with empty output, along with its metrics.
        if not java_observation.getRow().length():
            return None
        row_count, *metrics = self._observation.get.values()
        return metrics if row_count else None
