"""Shared building blocks for streaming jobs: workspace checkpoints and idempotent writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from parcelyard.jobs.intake import Intake
from parcelyard.jobs.polling import Inbox
from parcelyard.jobs.workspace import Workspace
from parcelyard.operators.feeds import DELIVERY_COLUMN
from parcelyard.operators.joins import lookup, materialize_with_stats
from parcelyard.sources.csv_files import with_line_numbers
from parcelyard.sources.schemas import FEED_LINES_SCHEMA
from parcelyard.sources.scratch import scratch_scope, materialize
from parcelyard.sources.versions import KeyedTable


class StreamingJob(ABC):
    """A streaming job that resumes from its checkpoint when restarted in the same workspace.

    ``inputs`` lists the shop tables that the job consumes, in argument order.
    """

    name: str
    inputs: tuple[str, ...]

    def __init__(self, workspace: Workspace):
        self.workspace = workspace

    @abstractmethod
    def writer(self, *inputs: DataFrame) -> DataStreamWriter:
        """Build the streaming computation and its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output for all input processed so far."""

    def start(self, *inputs: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 minutes"``, or ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        checkpoint_path = self.workspace.path_of(f"streams/{self.name}/checkpoint")
        writer = self.writer(*inputs).option("checkpointLocation", checkpoint_path)
        return writer.trigger(**trigger).start()

    def run(
        self,
        *inputs: DataFrame,
        inboxes: Collection[Inbox] = (),
        every: str | None = None,
    ) -> None:
        """Run the query until it terminates, polling any inboxes first and then every interval."""

        def poll_inboxes() -> None:
            for inbox in inboxes:
                inbox.land()

        poll_inboxes()
        query = self.start(*inputs, every=every)
        while every and not query.awaitTermination(self._seconds_in(every)):
            poll_inboxes()
        query.awaitTermination()

    def catch_up(
        self, *inputs: DataFrame, inboxes: Collection[Inbox] = ()
    ) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self.run(*inputs, inboxes=inboxes)
        return self.result()

    def _seconds_in(self, interval: str) -> float:
        trigger_class = getattr(
            self.workspace.spark._jvm, "org.apache.spark.sql.streaming.Trigger"
        )
        return max(trigger_class.ProcessingTime(interval).intervalMs() / 1000, 1)


class UpsertStreamingJob(StreamingJob):
    """A streaming job that upserts each micro-batch into keyed tables.

    Writes are labelled with the batch ID, so replaying a micro-batch is idempotent.
    """

    def prepare(self, *inputs: DataFrame) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to ``apply``."""
        (input_df,) = inputs
        return input_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Write one micro-batch, using ``label`` for every write."""

    def writer(self, *inputs: DataFrame) -> DataStreamWriter:
        @scratch_scope()
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.apply(batch_df, f"{self.name}-{batch_id}")

        return (
            self.prepare(*inputs)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
        )

    def table(
        self, name: str, schema: str, key: tuple[str, ...], *merge_exprs: Column
    ) -> KeyedTable:
        """Return a keyed table scoped to this stream."""
        return self.workspace.table(
            f"streams/{self.name}/{name}", schema, key, *merge_exprs
        )


class FeedReader:
    """Reads a feed whose files may be split across micro-batches at any line.

    Headers are stored for parsing later lines. Lines that arrive before their header are also
    stored, and remain quarantined until it arrives.
    """

    def __init__(self, job: UpsertStreamingJob, intake: Intake):
        self.intake = intake
        self._file = ["file_name", DELIVERY_COLUMN]
        schema = f"{FEED_LINES_SCHEMA}, {DELIVERY_COLUMN} string"
        self._held = job.table("held_lines", schema, (*self._file, "line_no"))

    def records(self, label: str, batch_df: DataFrame) -> DataFrame:
        """Return the records that become parseable with this micro-batch."""
        is_header = F.col("line_no") == 1
        lines_df = with_line_numbers(batch_df).withColumn("is_retry", F.lit(False))
        if DELIVERY_COLUMN not in lines_df.columns:
            lines_df = lines_df.withColumn(DELIVERY_COLUMN, F.lit(""))
        available_df = lines_df
        if self._held.exists():
            # Retry a file's buffered lines when its header arrives; otherwise fetch its header.
            files_df = lines_df.groupBy(*self._file).agg(
                F.bool_or(is_header).alias("is_retry")
            )
            buffered_df = lookup(self._held.unmerged(), files_df, self._file, "inner")
            available_df = lines_df.unionByName(
                materialize(buffered_df.filter(is_header != F.col("is_retry")))
            )
        records_df = self.intake.take(label, available_df, F.col("is_retry"))

        pending_df = lookup(
            lines_df,
            materialize_with_stats(available_df.filter(is_header)),
            self._file,
            "left_anti",
        )
        self._held.upsert(
            label, pending_df.union(lines_df.filter(is_header)).drop("is_retry")
        )
        return records_df


class FeedClock:
    """Tracks a feed's latest ``received_at``, which the stream uses as the current time."""

    def __init__(self, job: UpsertStreamingJob):
        schema = "day date, received_at timestamp_ntz"
        self.latest = F.max("received_at").alias("received_at")
        self.days = job.table("clock", schema, ("day",), self.latest)

    def advance(self, label: str, lines_df: DataFrame) -> None:
        """Update the clock from the given lines. Late data never moves it backwards."""
        day = F.col("received_at").cast("date").alias("day")
        self.days.upsert(label, lines_df.groupBy(day).agg(self.latest))

    def now(self) -> Column:
        """Return the current time as a scalar subquery; null until the first line arrives."""
        return self.days.read().agg(self.latest).scalar()
