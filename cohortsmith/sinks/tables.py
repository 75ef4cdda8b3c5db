"""Plain Parquet tables, written once to a new path."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    group_rows: int | None = None,
) -> DataFrame:
    """Write `df` to `path`, which must not exist, and return the written table.

    `group_rows` limits the rows per Parquet row group, the smallest unit a task can read.
    """
    options = {"parquet.block.row.count.limit": group_rows} if group_rows else {}
    _create_writer(df, partition_by).options(**options).save(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_catalog_table(
    df: DataFrame, name: str, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Save `df` as the new catalog table `name`, with its files under `path`."""
    _create_writer(df, partition_by).option("path", path).saveAsTable(name)


def _create_writer(df: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
    if not partition_by:
        return df.write.format("parquet")
    # Rebalance to write one file per small partition while splitting large ones across tasks.
    return (
        df.hint("rebalance", *partition_by)
        .write.format("parquet")
        .partitionBy(*partition_by)
    )
