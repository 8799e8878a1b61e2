"""Base class and query lifecycle management for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable
from contextlib import ExitStack
from dataclasses import dataclass
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from metricmill.sources.schemas import LOG_TABLES
from metricmill.sources.tables import stream_logs

BYTES_PER_BATCH = 16 << 30

# Sentinel batch id that ``finish`` uses to flush pending results; greater than any real batch id.
FINAL_BATCH = 2**62


@dataclass(frozen=True)
class RunningJob:
    """A handle for managing a job's streaming queries as a single query."""

    queries: list[StreamingQuery]

    @classmethod
    def of(cls, pending_queries: Iterable[StreamingQuery]) -> Self:
        """Start all queries. If one fails to start, stop those already running."""
        queries = []
        with ExitStack() as on_failure:
            for query in pending_queries:
                on_failure.callback(query.stop)
                queries.append(query)
            on_failure.pop_all()
        return cls(queries)

    def awaitTermination(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            active_queries = self.queries
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            self.stop()

    def processAllAvailable(self) -> None:
        """Block until all available input has been processed and written."""
        for query in self.queries:
            query.processAllAvailable()

    def stop(self) -> None:
        """Stop all queries. They resume from their checkpoints on the next start."""
        for query in self.queries:
            query.stop()


class StreamingJob(ABC):
    """Base class for jobs that read logs as file streams and maintain tables under ``output``.

    On restart, Spark replays an uncommitted batch with the same batch id. Each job's ``store`` is
    idempotent, so no row is lost or double-counted.
    """

    logs: ClassVar[tuple[str, ...]] = tuple(LOG_TABLES)
    columns: ClassVar[tuple[str, ...]]

    # Whether the result depends on files arriving in ``loaded_at`` order.
    needs_arrival_order: ClassVar[bool] = False

    # Maximum number of expiring state entries per input row; 0 if the job has no expiring state.
    expiring_entries: int = 0

    # Whether an aggregation emits a group on every change (``update``) or on expiry (``append``).
    output_mode: ClassVar[str] = "update"

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.output = output
        self.checkpoint = f"{output}/checkpoint"

    def transform(self, events: DataFrame) -> DataFrame:
        """Build the streaming plan over the selected ``columns`` of the job's ``logs``."""
        return events

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of new and updated rows to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the output tables."""

    def finish(self) -> None:
        """Finalize pending results once no more input will arrive."""

    def start(
        self,
        data_dir: str,
        every: str | None = None,
        bytes_per_batch: int = BYTES_PER_BATCH,
    ) -> RunningJob:
        """Start streaming the files in ``data_dir``, resuming from the checkpoint if one exists.

        If ``every`` is a trigger interval such as ``'1 minute'``, the query keeps running.
        Otherwise it processes the available files and terminates. A backlog is processed in batches
        of whole files, up to ``bytes_per_batch`` per batch.
        """
        events = stream_logs(
            self.spark, data_dir, self.logs, self.columns, bytes_per_batch
        )
        return self.consume(events, every)

    def consume(self, events: DataFrame, every: str | None = None) -> RunningJob:
        """Like ``start``, but for any stream with the job's ``columns`` and a ``log`` column."""
        return RunningJob([self._query(events, self.store, every)])

    def _query(
        self,
        events: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        every: str | None,
        name: str = "",
    ) -> StreamingQuery:
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.transform(events)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(write_batch)
            .option("checkpointLocation", f"{self.checkpoint}/{name}")
            .trigger(**trigger)
            .start()
        )
