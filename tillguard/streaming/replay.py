"""Replay stored tables through a streaming job in their original arrival order."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_percentile, expr, lit
from pyspark.sql.streaming import StreamingQuery

from tillguard.session import concurrently


@dataclass(frozen=True)
class ReplaySource:
    """A table to replay, the SQL expression for each row's arrival time, and the target inbox."""

    rows: DataFrame
    arrived_at: str
    inbox: str

    def deliver(self, boundaries: list[str], batch_index: int) -> None:
        after_boundary_flags = [
            expr(f"int({self._clock} > TIMESTAMP_NTZ '{boundary}')")
            for boundary in boundaries
        ]
        self.rows.filter(sum(after_boundary_flags, lit(0)) == batch_index).write.mode(
            "append"
        ).parquet(self.inbox)

    def borders(self, num_batches: int) -> list[str]:
        """Return the boundary timestamps that split the rows into roughly equal batches."""
        quantiles = lit(
            [batch_index / num_batches for batch_index in range(1, num_batches)]
        )
        boundaries = approx_percentile(expr(self._clock), quantiles).cast(
            "array<string>"
        )
        return self.rows.select(boundaries).first()[0] or []

    @property
    def _clock(self) -> str:
        return f"CAST({self.arrived_at} AS timestamp_ntz)"


def replay(
    start_query: Callable[[], StreamingQuery], *sources: ReplaySource, batches: int = 3
) -> None:
    """Write the sources to their inboxes in batches, restarting the query after each batch.

    The first source determines the batch boundaries for all sources. Every run after the first
    resumes from the job's checkpoint, as a scheduled run would.
    """
    spark = sources[0].rows.sparkSession
    boundaries = sources[0].borders(batches)
    for batch_index in range(len(boundaries) + 1):
        concurrently(
            spark,
            *(partial(source.deliver, boundaries, batch_index) for source in sources),
        )
        start_query().awaitTermination()
