"""Start or resume a streaming job and read its result."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyplate.session import configured, is_local
from tallyplate.sources.files import child

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class LiveJob:
    """A streaming DataFrame with its micro-batch writer and result reader.

    The checkpoint is stored in `output_dir`, alongside the result. On restart, Spark replays the
    unfinished batch with the same ID; `store_batch` returns False if it was already committed.
    `state_per_order` indicates that state grows with order volume and belongs on disk, in RocksDB.
    """

    updates: DataFrame
    store_batch: Callable[[DataFrame, int], bool]
    read: Callable[[], DataFrame]
    output_dir: str
    state_per_order: bool = False

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the job, passing any keyword arguments to `DataStreamWriter.trigger`."""
        writer = (
            self.updates.writeStream.outputMode("update")
            .option("checkpointLocation", child(self.output_dir, "progress"))
            .foreachBatch(self._handle)
        )
        spark = self.updates.sparkSession
        # A query copies the session config when it starts, so a temporary override is enough.
        with configured(spark, self._settings(spark)):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the stored result."""
        self.start(availableNow=True).awaitTermination()
        return self.read()

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.store_batch(batch_df, batch_id):
            # Spark commits state only when a batch is consumed, so consume replayed batches too.
            batch_df.write.format("noop").mode("append").save()

    def _settings(self, spark: SparkSession) -> dict[str, str]:
        defaults = _ROCKSDB_STATE_CONF if self.state_per_order else {}
        settings = {key: spark.conf.get(key, value) for key, value in defaults.items()}
        if is_local(spark):
            # State partitions are never coalesced, and each one commits files in every batch.
            cores = spark.sparkContext.defaultParallelism
            settings[_SHUFFLE_PARTITIONS_SETTING] = str(
                min(int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)), cores)
            )
        return settings
