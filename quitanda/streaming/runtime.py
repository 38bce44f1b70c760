"""Shared streaming utilities: state store config, skew mitigation and exactly-once report sinks."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from quitanda.operators.joins import is_broadcastable
from quitanda.session import checkpointed, settings, get_shuffle_partitions
from quitanda.sources.versioned import VersionedTable

# Use RocksDB to keep unbounded state on disk instead of on the executor heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Session config key for the state partition count, which is fixed once a query first starts.
STATE_PARTITIONS = "spark.quitanda.statePartitions"


def pre_aggregate(
    stream: DataFrame, key_cols: Sequence[str], sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Group each Arrow batch by ``key_cols`` and sum ``sum_cols``, without a shuffle.

    Streaming joins and deduplication shuffle all rows for a key to one task with no partial
    aggregation. This map-side combine reduces a hot key to one row per Arrow batch.
    """
    key_cols, sum_cols = list(key_cols), list(sum_cols)

    def aggregate_batches(batches):
        import pyarrow

        for batch in batches:
            grouped = pyarrow.Table.from_batches([batch]).group_by(
                key_cols, use_threads=False
            )
            aggregated = grouped.aggregate([(c, "sum") for c in sum_cols])
            aggregated = aggregated.select(key_cols + [f"{c}_sum" for c in sum_cols])
            yield from aggregated.rename_columns(key_cols + sum_cols).to_batches()

    projected_df = stream.select(*key_cols, *(F.col(c).cast("long") for c in sum_cols))
    return projected_df.mapInArrow(aggregate_batches, projected_df.schema)


def make_static_join(
    static_df: DataFrame, join_key: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins each micro-batch to a checkpointed copy of ``static_df``.

    The narrow copy is materialized once. It is broadcast if small enough, and otherwise
    partitioned by the join key so that only the micro-batch is shuffled.
    """
    if is_broadcastable(static_df):
        lookup_df = F.broadcast(checkpointed(static_df))
        return lambda batch_df: batch_df.join(lookup_df, join_key)
    num_partitions = get_shuffle_partitions(static_df.sparkSession)
    # A checkpoint preserves its partitioning and sort order only when AQE is disabled.
    with settings(static_df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        lookup_df = checkpointed(
            static_df.repartition(num_partitions, join_key).sortWithinPartitions(
                join_key
            )
        )
    # Repartition the batch, or Spark may shuffle the static side to the stream's partition count.
    return lambda batch_df: batch_df.repartition(num_partitions, join_key).join(
        lookup_df, join_key
    )


def _build_state_conf(spark: SparkSession, small_state: bool) -> dict[str, str]:
    if small_state:
        return {"spark.sql.shuffle.partitions": "1"}
    # Each micro-batch commits every state partition, so use one per core if the core count is known.
    is_dynamic = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true"
    )
    default_partitions = (
        get_shuffle_partitions(spark)
        if is_dynamic
        else spark.sparkContext.defaultParallelism
    )
    defaults = {
        key: value
        for key, value in _ROCKSDB_STATE_CONF.items()
        if not spark.conf.get(key, None)
    }
    return {
        **defaults,
        "spark.sql.shuffle.partitions": spark.conf.get(
            STATE_PARTITIONS, str(default_partitions)
        ),
    }


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_path: str,
    interval: str | None,
    small_state: bool = False,
) -> StreamingQuery:
    """Start a query that triggers every ``interval``, or uses ``availableNow`` if none is given.

    Set ``small_state`` for report-sized state, which needs only one partition. Otherwise state
    is kept in RocksDB, unless the session configures another state store provider.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    # A query copies the session config at startup, so a temporary override is enough.
    with settings(spark, _build_state_conf(spark, small_state)):
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def make_idempotent_writer(
    table: VersionedTable, write_batch: Callable[[DataFrame, int], None]
) -> Callable[[DataFrame, int], None]:
    """Wrap a batch writer so that a micro-batch replayed after a restart is not written twice."""

    def write_if_new(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # A replayed batch must still be evaluated to update the query's state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, batch_id)

    return write_if_new


def _open_report_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(spark, f"{folder}/report")


def read_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest totals committed to ``folder``. Safe to call while the job is running."""
    return _open_report_table(spark, folder).read()


def publish_totals(
    totals: DataFrame, folder: str, interval: str | None
) -> StreamingQuery:
    """Overwrite the report with a complete low-cardinality aggregate after every micro-batch."""
    table = _open_report_table(totals.sparkSession, folder)
    table.create(totals.schema)
    writer = totals.writeStream.outputMode("complete")
    writer = writer.foreachBatch(make_idempotent_writer(table, table.overwrite))
    return start(
        totals.sparkSession, writer, f"{folder}/checkpoint", interval, small_state=True
    )


def accumulate_totals(
    stream: DataFrame,
    transform_batch: Callable[[DataFrame], DataFrame],
    key_ddl: str,
    sum_cols: Sequence[str],
    folder: str,
    interval: str | None,
) -> StreamingQuery:
    """Apply ``transform_batch`` to each micro-batch and add the result to the stored totals.

    ``key_ddl`` is the DDL schema of the grouping columns, and ``sum_cols`` lists the integer
    columns to sum. A micro-batch is a static DataFrame, so its joins get the usual skew handling.
    """
    table = _open_report_table(stream.sparkSession, folder)
    schema = StructType.fromDDL(
        ", ".join([key_ddl, *(f"{c} BIGINT" for c in sum_cols)])
    )
    key_cols = [c for c in schema.names if c not in sum_cols]
    table.create(schema)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        combined_df = (
            transform_batch(batch_df).select(schema.names).unionByName(table.read())
        )
        table.overwrite(
            combined_df.groupBy(key_cols).agg(*(F.sum(c).alias(c) for c in sum_cols)),
            batch_id,
        )

    writer = stream.writeStream.foreachBatch(make_idempotent_writer(table, merge_batch))
    return start(stream.sparkSession, writer, f"{folder}/checkpoint", interval)
