"""Streaming queries paired with the output tables they maintain."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cohortsmith.operators.aggregates import ratio_metric, top_per_entity, union_feeds
from cohortsmith.operators.joins import null_safe_join
from cohortsmith.session import use_default_settings
from cohortsmith.sinks.keyed_table import KeyedTable
from cohortsmith.sinks.scratch import temporary_table
from cohortsmith.sources.parameters import create_empty_like

Transform = Callable[[DataFrame], DataFrame]

# State is never evicted, so store it on disk with RocksDB instead of on the heap.
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
STATE_SETTINGS = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # With version 3, a join uses one RocksDB instance per partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


@dataclass(frozen=True)
class LiveTable:
    """A streaming job that can be stopped and restarted from its checkpoint."""

    spark: SparkSession
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, **trigger: Any) -> StreamingQuery:
        """Start the query with a Spark trigger, such as `processingTime="5 minutes"`."""
        configured_provider = self.spark.conf.get(_STATE_STORE_PROVIDER_KEY, None)
        with use_default_settings(
            self.spark, {} if configured_provider else STATE_SETTINGS
        ):
            return self.writer.trigger(**trigger).start()


def process_available_data(table: LiveTable) -> None:
    """Process all currently available data, then stop the query."""
    query = table.start(availableNow=True)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def build_append_table(
    stream: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> LiveTable:
    """Append each row of a stream to a Parquet table exactly once."""
    spark = stream.sparkSession
    path = f"{folder}/table"
    writer = (
        _create_checkpointed_writer(stream, folder)
        .format("parquet")
        .option("path", path)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    reader = spark.read.schema(stream.schema)
    return LiveTable(
        spark, writer, lambda: reader.parquet(path).select(*stream.columns)
    )


def build_upsert_table(
    aggregates: DataFrame,
    folder: str,
    keys: Sequence[str],
    keep: Column | None = None,
    split_by: str | None = None,
) -> LiveTable:
    """Upsert a streaming aggregate into a table, retaining a group only while it satisfies `keep`."""
    table = KeyedTable(
        aggregates.sparkSession, f"{folder}/table", aggregates.schema, keys, split_by
    )

    def write_batch(updates: DataFrame, change_id: str) -> None:
        table.upsert(updates, change_id, keep)

    return _build_foreach_batch_table(
        aggregates, folder, lambda batch: batch, write_batch, table
    )


def build_top_row_table(
    stream: DataFrame,
    folder: str,
    *,
    candidates: Transform,
    keys: Sequence[str],
    order: Sequence[Column],
    split_by: str | None = None,
) -> LiveTable:
    """Maintain the top row per key, ranked by `order`, across the `candidates` of all batches.

    Each batch is compared only with the stored top rows in the partitions it affects.
    """

    def select_top_rows(df: DataFrame) -> DataFrame:
        return top_per_entity(df, keys, order).drop("place")

    schema = candidates(create_empty_like(stream)).schema
    table = KeyedTable(stream.sparkSession, f"{folder}/table", schema, keys, split_by)

    def write_batch(updates: DataFrame, change_id: str) -> None:
        table.upsert(
            select_top_rows(updates.unionByName(_read_existing_rows(table, updates))),
            change_id,
        )

    return _build_foreach_batch_table(
        stream,
        folder,
        lambda batch: select_top_rows(candidates(batch)),
        write_batch,
        table,
    )


def build_deduplicated_ratio_table(
    stream: DataFrame,
    folder: str,
    *,
    evidence: Transform,
    keys: Sequence[str],
    unit: Sequence[str],
    merge: Mapping[str, Callable[[str], Column]],
    num: Column,
    den: Column,
    baseline: Callable[[], DataFrame] | None = None,
) -> LiveTable:
    """Maintain a ratio per `keys`, counting each `unit` (such as a call or a contact) once.

    `evidence` transforms a batch into unit-level rows. `merge` maps columns to the aggregate
    functions that combine them across batches, and `num` and `den` are evaluated on the result.
    Each batch applies only its units' deltas to the stored sums and reads only their partitions.

    `baseline` supplies initial unit-level rows, so units are counted before any data arrives.
    """
    spark = stream.sparkSession
    unit_keys = [*keys, *unit]

    def aggregate_by_unit(df: DataFrame) -> DataFrame:
        return df.groupBy(*unit_keys).agg(
            *(agg_func(name).alias(name) for name, agg_func in merge.items())
        )

    def compute_deltas(df: DataFrame, sign: int) -> DataFrame:
        return df.select(*keys, (sign * num).alias("num"), (sign * den).alias("den"))

    empty_units = aggregate_by_unit(evidence(create_empty_like(stream)))
    unit_table = KeyedTable(spark, f"{folder}/units", empty_units.schema, unit_keys)
    ratio_table = KeyedTable(
        spark, f"{folder}/table", ratio_metric(empty_units, keys, num, den).schema, keys
    )

    def write_batch(updates: DataFrame, change_id: str) -> None:
        with temporary_table(_read_existing_rows(unit_table, updates)) as existing:
            merged = aggregate_by_unit(updates.unionByName(existing))
            terms = union_feeds(
                [
                    _read_existing_rows(ratio_table, updates),
                    compute_deltas(merged, 1),
                    compute_deltas(existing, -1),
                ]
            )
            # Upsert the sums first: a retried batch needs the old unit rows to compute its deltas.
            ratio_table.upsert(ratio_metric(terms, keys, "num", "den"), change_id)
            unit_table.upsert(merged, change_id)

    if baseline and not unit_table.has_applied("baseline"):
        with temporary_table(aggregate_by_unit(baseline())) as baseline_units:
            write_batch(baseline_units, "baseline")
    return _build_foreach_batch_table(
        stream,
        folder,
        lambda batch: aggregate_by_unit(evidence(batch)),
        write_batch,
        ratio_table,
    )


def _read_existing_rows(table: KeyedTable, df: DataFrame) -> DataFrame:
    """Return the rows of `table` whose keys appear in `df`."""
    lookup_keys = df.select(*table.keys).distinct()
    return null_safe_join(table.read_around(df), lookup_keys, table.keys, "left_semi")


def _build_foreach_batch_table(
    stream: DataFrame,
    folder: str,
    reduce_batch: Transform,
    write_batch: Callable[[DataFrame, str], None],
    table: KeyedTable,
) -> LiveTable:
    """Reduce and materialize each batch, then call `write_batch` with an ID stable across retries.

    Materializing consumes the batch exactly once, which Spark needs in order to commit its state.
    It also moves the data out of the streaming session, where AQE cannot split a skewed key.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with temporary_table(reduce_batch(batch), table.spark) as updates:
            write_batch(updates, f"batch-{batch_id}")

    writer = (
        _create_checkpointed_writer(stream, folder)
        .outputMode("update")
        .foreachBatch(process_batch)
    )
    return LiveTable(table.spark, writer, table.read)


def _create_checkpointed_writer(stream: DataFrame, folder: str) -> DataStreamWriter:
    return stream.writeStream.option("checkpointLocation", f"{folder}/checkpoint")
