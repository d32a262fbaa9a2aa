"""Base class and schemas for streaming jobs that ingest a file source into a keyed table."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from greensward.runtime import work_folder
from greensward.sources.tables import KeyedTable

SURVEY_REPLY_SCHEMA = (
    "response_id bigint, survey_year int, state string, county string, fetched_at timestamp, "
    "http_status int, body string"
)
EDIT_SCHEMA = (
    "edit_id bigint, element string, id bigint, version int, place_id bigint, edit_type string, "
    "edited_at timestamp, received_at timestamp, tags map<string,string>, srid int, geometry string"
)

# State is never evicted, so keep it on disk and checkpoint only the changelog to shared storage.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class FeedJob(ABC):
    """A streaming job that stores its output table and checkpoint under ``path``.

    The table keeps the row with the greatest ``newest_by`` per ``key``; the last write breaks ties.
    """

    feed_schema: str
    table_schema: str
    key: Sequence[str]
    newest_by: Sequence[str] = ()

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self.table = KeyedTable(
            spark, f"{path}/table", self.key, [*map(F.desc, self.newest_by)]
        )
        self.table.create(self.table_schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, which may be stateful."""
        return stream_df

    @abstractmethod
    def absorb(self, batch_df: DataFrame) -> None:
        """Merge one prepared micro-batch into the table. Implementations must be idempotent."""

    def result(self) -> DataFrame:
        """Return the result for the data processed so far."""
        return self.table.read()

    def start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start a query on a stream matching ``feed_schema``, resuming from any checkpoint."""
        return (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.path}/progress")
            .foreachBatch(lambda batch_df, _: self.absorb(batch_df))
            .trigger(**trigger or {"availableNow": True})
            .start()
        )

    def catch_up(self, folder: str, files_per_batch: int = 1000) -> DataFrame:
        """Ingest the Parquet files added to ``folder`` since the last run."""
        reader = self._own_session().readStream.schema(self.feed_schema)
        stream_df = reader.option("maxFilesPerTrigger", files_per_batch).parquet(
            str(folder)
        )
        self.start(stream_df).awaitTermination()
        return self.result()

    def backfill(self, source_path: str, batches: int = 3) -> DataFrame:
        """Replay the Parquet table at ``source_path`` through a new job in several micro-batches.

        The table is read in place unless it has too few files, in which case it is split first.
        """
        reader = self.spark.read.schema(self.feed_schema)
        df = reader.parquet(str(source_path))
        if len(df.inputFiles()) < max(batches, 2):
            source_path = work_folder(self.spark, "feed")
            df.write.option("maxRecordsPerFile", df.count() // batches + 1).parquet(
                source_path
            )
            df = reader.parquet(source_path)
        return self.catch_up(source_path, max(1, -(-len(df.inputFiles()) // batches)))

    def _own_session(self) -> SparkSession:
        """Return a copy of the session with one shuffle partition per core.

        State partitions are never coalesced, and each one writes files in every micro-batch.
        """
        session = self.spark.newSession()
        inherited_conf = dict(
            self.spark.conf.getAll.items() - session.conf.getAll.items()
        )
        shuffle_conf = {
            "spark.sql.shuffle.partitions": session.sparkContext.defaultParallelism
        }
        for name, value in (STATE_SETTINGS | inherited_conf | shuffle_conf).items():
            session.conf.set(name, value)
        return session
