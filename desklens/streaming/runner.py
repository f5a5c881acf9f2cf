"""Base class that manages the lifecycle of streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from desklens.session import session_settings
from desklens.sources.filesystem import join_path
from desklens.sources.workspace import scratch_scope


class StreamingJob(ABC):
    """A streaming job that stores its checkpoint and output tables in one folder."""

    output_mode = "append"

    # Session config overrides for this query only. A query copies the session config at startup.
    settings: Mapping[str, str] = {}

    def __init__(self, folder: str) -> None:
        self.folder = folder

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that precede :meth:`write_batch`."""
        return stream

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, since a failed batch may be retried."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``"1 minute"``) or availableNow."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", join_path(self.folder, "_checkpoint"))
            .foreachBatch(self._write_and_tidy)
            .trigger(**trigger)
        )
        with session_settings(stream.sparkSession, self.settings):
            return writer.start()

    def run(self, stream: DataFrame, every: str | None = None) -> DataFrame:
        """Call :meth:`start`, wait for the query to terminate and return :meth:`result`."""
        self.start(stream, every).awaitTermination()
        return self.result()

    def _write_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            self.write_batch(batch_df, batch_id)
