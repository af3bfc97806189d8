"""Standalone and chained streaming jobs that commit each micro-batch to a warehouse exactly once."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marginlens.sources.filesystem import Folder
from marginlens.sources.tables import READ_ALL_FILES_OPTIONS
from marginlens.sources.warehouse import Warehouse

# State never expires, so keep it on disk in RocksDB and checkpoint only what each batch changed.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that calls ``write`` to apply each micro-batch of ``stream`` to ``warehouse``.

    A batch's writes and its ID are committed atomically, so replaying it after a restart is idempotent.
    The checkpoint is stored inside the warehouse because neither is valid without the other.
    When ``output_mode`` is "update", ``write`` receives only the aggregate rows that changed.
    """

    name: str
    warehouse: Warehouse
    stream: DataFrame
    write: Callable[[DataFrame], object]
    output_mode: str = "append"

    def follow(self, interval: str = "1 minute") -> StreamingQuery:
        """Start processing new data every ``interval`` until the returned query is stopped."""
        return _start_query(self, self._writer().trigger(processingTime=interval))

    def catch_up(self) -> Warehouse:
        """Process all data that has arrived since the last run, then stop."""
        _start_query(self, self._writer().trigger(availableNow=True)).awaitTermination()
        if self.warehouse.last_batch(self.name) is None:
            # No data has arrived yet, so write an empty batch to create the tables that readers expect.
            with self.warehouse.transaction():
                self.write(self.warehouse.spark.createDataFrame([], self.stream.schema))
        return self.warehouse

    def _writer(self) -> DataStreamWriter:
        return self.stream.writeStream.foreachBatch(self._commit).outputMode(
            self.output_mode
        )

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        with self.warehouse.turn, self.warehouse.transaction():
            if self.warehouse.claim_batch(self.name, batch_id):
                self.write(batch_df)
            else:
                # Already committed, but Spark only updates its state store if the batch is computed.
                batch_df.write.format("noop").mode("append").save()


@dataclass(frozen=True)
class StreamLog:
    """Appends ``stream`` exactly once to Parquet files, which downstream queries can :meth:`read`.

    This lets one stateful step fan out to several others, which a single streaming query cannot do.
    """

    name: str
    warehouse: Warehouse
    stream: DataFrame

    def follow(self, interval: str = "1 minute") -> StreamingQuery:
        return _start_query(self, self._writer().trigger(processingTime=interval))

    def catch_up(self) -> Warehouse:
        _start_query(self, self._writer().trigger(availableNow=True)).awaitTermination()
        return self.warehouse

    def read(self) -> DataFrame:
        Folder(self.warehouse.spark, self._path()).create()
        return (
            self.warehouse.spark.readStream.schema(self.stream.schema)
            .options(**READ_ALL_FILES_OPTIONS)
            .parquet(self._path())
        )

    def _writer(self) -> DataStreamWriter:
        return self.stream.writeStream.format("parquet").option("path", self._path())

    def _path(self) -> str:
        return f"{self.warehouse.root}/_streams/{self.name}-log"


@dataclass(frozen=True)
class JobChain:
    """Streaming jobs that share a warehouse and run together. Each may read the logs of earlier jobs in the chain."""

    jobs: Sequence[StreamJob | StreamLog]

    def follow(self, interval: str = "1 minute") -> RunningChain:
        with ExitStack() as cleanup_stack:
            queries = []
            for job in self.jobs:
                queries.append(job.follow(interval))
                cleanup_stack.callback(queries[-1].stop)
            cleanup_stack.pop_all()
        return RunningChain(queries)

    def catch_up(self) -> Warehouse:
        for job in self.jobs:
            job.catch_up()
        return self.jobs[-1].warehouse


@dataclass(frozen=True)
class RunningChain:
    """The queries of a :class:`JobChain`, controlled like a single ``StreamingQuery``."""

    queries: Sequence[StreamingQuery]

    def processAllAvailable(self) -> None:
        for query in self.queries:
            query.processAllAvailable()

    def awaitTermination(self) -> None:
        """Wait until any query terminates, stop the others, and raise its exception if it failed."""
        while all(query.isActive for query in self.queries):
            time.sleep(1)
        self.stop()
        for query in self.queries:
            query.awaitTermination()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def _start_query(
    job: StreamJob | StreamLog, writer: DataStreamWriter
) -> StreamingQuery:
    conf = job.stream.sparkSession.conf
    # The query copies the session config at startup, so the caller's config can be restored afterwards.
    missing_keys = [key for key in STATE_STORE_DEFAULTS if conf.get(key, None) is None]
    for key in missing_keys:
        conf.set(key, STATE_STORE_DEFAULTS[key])
    try:
        return writer.option(
            "checkpointLocation", f"{job.warehouse.root}/_streams/{job.name}"
        ).start()
    finally:
        for key in missing_keys:
            conf.unset(key)
