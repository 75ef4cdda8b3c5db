"""Test physical plan properties that affect performance on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from cohortsmith import CatalogTable, DateWindow, Scope, Source, SourceKinds, Warehouse
from cohortsmith.analytics.sketches import heavy_keys
from cohortsmith.metrics.kpi import kpi_by_window
from cohortsmith.operators.joins import (
    skewed_left_join,
    join_effective_dated,
    lookup_join,
    restrict_to_cohort,
)
from cohortsmith.operators.ranking import percentile_rank
from cohortsmith.queries import standard
from cohortsmith.queries.warehouse import resolve_entity
from cohortsmith.session import size_tasks_by_rows
from cohortsmith.sinks.tables import write_catalog_table, write_table
from tests.support import get_physical_plan, collect_values


@pytest.fixture
def nothing_is_small(settings):
    """Simulate large tables by disabling auto-broadcast and lowering the AQE skew thresholds."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which one hot key accounts for a third of the rows."""
    key_col = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000)
    padding_col = F.sha2(F.col("id").cast("string"), 256).alias("padding")
    return spark.range(60_000, numPartitions=8).select(
        key_col.alias("key"), padding_col
    )


def find_file_scan(plan, table_name):
    return next(
        line for line in plan.splitlines() if "FileScan" in line and table_name in line
    )


def test_catalog_table_partitions_are_pruned_to_window_dates(
    spark, small_dir, tmp_path
):
    tables = Warehouse.from_folder(spark, small_dir)
    write_catalog_table(
        tables["metric_facts"], "by_date", f"{tmp_path}/facts", ["metric_date"]
    )
    scopes = [Scope(DateWindow(day, day)) for day in ("2026-02-02", "2026-03-02")]
    plan = get_physical_plan(
        kpi_by_window(tables.bind(metric_facts=CatalogTable("by_date")), scopes)
    )
    assert "InMemoryFileIndex(2 paths)" in find_file_scan(plan, "by_date")


def test_heavy_keys_merges_sketches_in_two_stages(spark, skewed):
    heavy_df = heavy_keys(skewed.repartition(300), F.col("key").cast("string"))
    ((key, estimate),) = heavy_df.collect()
    assert key == "0" and 20_000 <= estimate < 20_030
    assert "approx_top_k_combine" in get_physical_plan(
        heavy_df
    ) and "SinglePartition" not in get_physical_plan(heavy_df)
    assert (
        heavy_keys(skewed.filter("key < 0"), F.col("key").cast("string")).collect()
        == []
    )


def test_tasks_are_sized_by_row_count_before_and_after_shuffle(
    spark, settings, tmp_path
):
    settings({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"})
    keys_df = spark.range(400_000, numPartitions=1).select(
        F.xxhash64("id"), F.xxhash64(-F.col("id"))
    )
    table_df = write_table(
        keys_df.toDF("one", "other"), f"{tmp_path}/keys", group_rows=2500
    )
    original_conf = spark.conf.getAll
    with size_tasks_by_rows(table_df, 10_000):
        for df in (table_df, table_df.distinct()):
            partition_sizes = collect_values(
                df.groupBy(F.spark_partition_id()).count(), "count"
            )
            assert sum(partition_sizes) == 400_000 and max(partition_sizes) <= 15_000
    assert spark.conf.getAll == original_conf


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    ("kind", "inputs"),
    [
        ("adherence", standard.SUPPORT_CODES),
        ("override", standard.MOBILITY),
        ("transfer", standard.SUPPORT),
    ],
)
def test_plan_scans_each_fact_table_once_and_avoids_unscalable_operators(
    spark, small_dir, kind, inputs
):
    tables = Warehouse.from_folder(spark, small_dir)
    result_df = SourceKinds().open(Source(kind, inputs), standard.DATE_PARAMS, tables)
    result_df.collect()
    plan = get_physical_plan(result_df)
    scanned_tables = [
        name
        for name in re.findall(r"FileScan.*?/(\w+)\.parquet", plan)
        if name != "routing_dim"
    ]
    assert scanned_tables and len(scanned_tables) == len(set(scanned_tables))
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python|Broadcast", plan)


@pytest.mark.usefixtures("nothing_is_small")
def test_matched_and_unmatched_actions_share_one_scan(spark, small_dir):
    resolved_df = resolve_entity(spark, small_dir)
    resolved_df.collect()
    assert get_physical_plan(resolved_df).count("override_actions.parquet") == 1


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    "step",
    [
        lambda df: lookup_join(df, df.groupBy("key").count(), ["key"], "left"),
        lambda df: skewed_left_join(df.select("key").distinct(), df, ["key"]),
        lambda df: join_effective_dated(
            df.select("key").distinct(),
            df.withColumns({"valid_from": F.col("key"), "valid_to": F.col("key")}),
            "key",
            at="key",
            crowded=True,
        ),
        lambda df: restrict_to_cohort(df, df, "key"),
        lambda df: percentile_rank(df, "key"),
    ],
    ids=["lookup", "right side", "dated right side", "restriction", "ranking"],
)
def test_hot_key_triggers_skew_join_without_single_partition_stage(skewed, step):
    result_df = step(skewed)
    assert len(result_df.collect()) == 60_000
    assert "skew=true" in get_physical_plan(result_df)
    assert "SinglePartition" not in get_physical_plan(result_df)
