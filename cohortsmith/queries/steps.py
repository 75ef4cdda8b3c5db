"""Queries that apply individual operators to warehouse tables, for inspecting one job stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortsmith.functions import numeric, temporal, text
from cohortsmith.metrics import adherence, calls, events, exemplars, overrides
from cohortsmith.metrics.kpi import kpi_by_window, kpi_metric, prepare_ranking_rows
from cohortsmith.operators import (
    aggregates,
    comparison,
    durations,
    filters,
    selection,
    windows,
)
from cohortsmith.operators.selection import Labels, Selection
from cohortsmith.queries.standard import (
    KPI_COLUMNS,
    SLOWEST_QUARTILE,
    SUPPORT,
    THIS_WEEK,
    get_eligible_rows,
    build_programme_scope,
)
from cohortsmith.scope import Scope
from cohortsmith.sinks.scratch import materialize
from cohortsmith.sources.warehouse import Warehouse

_TOP_QUINTILE = Selection("percentile", 0.8, "higher_is_good", "best")


def scope_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return this week's daily resolution time facts for the standard programme."""
    facts_df = Warehouse.from_folder(spark, data_dir)["metric_facts"]
    return filters.scope_filter(
        facts_df, build_programme_scope("resolution time"), "metric_date"
    )


def ratio_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily ratio per programme and metric."""
    facts_df = Warehouse.from_folder(spark, data_dir)["metric_facts"]
    group_keys = ["client", F.lower("metric").alias("metric"), "metric_date"]
    return aggregates.ratio_metric(facts_df, group_keys)


def validity_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return this week's metric rows with a denominator of at least 50."""
    return filters.validity_filter(
        _get_metric_rows(spark, data_dir), denominator_limit=50
    )


def exclude_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return this week's metric rows, excluding training and remote sites."""
    return filters.exclude_contains(
        _get_metric_rows(spark, data_dir), ["trn", "remote"]
    )


def column_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find this week's rows where reversals made a normally non-negative numerator negative."""
    rules = [
        {"column": "metric_key", "op": "!=", "value": "promoter score"},
        {"column": "num", "op": "<", "value": 0},
    ]
    kpi_df = _get_metric_rows(spark, data_dir).withColumn(
        "metric_key", F.lower(F.trim("metric"))
    )
    return filters.column_filters(kpi_df, rules).drop("metric_key")


def select_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select experts with a sentiment score of at least 90 across all programmes."""
    eligible_df = get_eligible_rows(
        Warehouse.from_folder(spark, data_dir), ["sentiment"]
    ).drop("metric_key")
    return selection.select_cohort(
        eligible_df, Selection("calc", 90, "higher_is_good", "best")
    )


def select_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each programme's top quintile by first call fix rate."""
    eligible_df = get_eligible_rows(
        Warehouse.from_folder(spark, data_dir), ["first call fix"]
    )
    return selection.select_cohort(
        eligible_df.drop("metric_key"), _TOP_QUINTILE, by=["client"]
    )


def label_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the standard programme's top quintile by first call fix rate as the praise cohort."""
    kpi_df = kpi_metric(
        Warehouse.from_folder(spark, data_dir), build_programme_scope("first call fix")
    )
    cohort_df = selection.select_cohort(
        prepare_ranking_rows(kpi_df).drop("metric_key"), _TOP_QUINTILE
    )
    return selection.label_cohort(
        cohort_df, Labels("2", "Praise", "https://reports.example.invalid/praise")
    )


def flag_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the praise cohort, flagging members with a promoter score of at least 20."""
    cohort_df = materialize(label_cohort(spark, data_dir))
    scores_df = kpi_metric(
        Warehouse.from_folder(spark, data_dir), build_programme_scope("promoter score")
    )
    comparison_df = materialize(
        comparison.attach_comparison(cohort_df, scores_df, "promoter")
    )
    promoter_selection = Selection("calc", 20, "higher_is_good", "best")
    return comparison.flag_comparison_outliers(
        comparison_df, "promoter", promoter_selection
    )


def keep_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the praise cohort to members flagged for a high promoter score."""
    return comparison.keep_flagged(flag_comparison(spark, data_dir), "promoter")


def promote_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the full praise cohort by promoter score, keeping its original measures as `primary__*`."""
    return comparison.promote_metrics(flag_comparison(spark, data_dir), "promoter")


def enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the praise cohort's default report link with each member's longest call recording."""
    tables = Warehouse.from_folder(spark, data_dir)
    longest_calls_df = exemplars.longest_call(tables, Scope(THIS_WEEK, **SUPPORT))
    return comparison.enrich(label_cohort(spark, data_dir), longest_calls_df)


def segment_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter both sales feeds to the rows in scope for the sales programme."""
    funnel_df = Warehouse.from_folder(spark, data_dir)["sales_funnel"]
    return filters.segment_filter(funnel_df, calls.SALES_CALL_RULES.sales)


def min_duration_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return segments lasting at least 1,500 seconds, for use as long-call examples."""
    segments_df = Warehouse.from_folder(spark, data_dir)["call_segments"]
    long_segments_df = filters.min_duration_filter(
        segments_df, "segstart", "segstop", seconds=1500
    )
    return long_segments_df.select(
        "reservation_id", "answering_id", "segstart", "length_sec"
    )


def default_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged lines per client and business unit, filling nulls with default labels."""
    staging_df = Warehouse.from_folder(spark, data_dir)["action_staging"]
    filled_df = filters.default_dimensions(staging_df, overrides.UNKNOWN_LABELS)
    return filled_df.groupBy(*overrides.UNKNOWN_LABELS).agg(F.count("*").alias("lines"))


def bind_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count call segments by direction in each of the overlapping date windows."""
    segments_df = Warehouse.from_folder(spark, data_dir)["call_segments"]
    windowed_df = windows.bind_window(
        segments_df, [w.window for w in SLOWEST_QUARTILE.weeks], "event_date"
    )
    return windowed_df.groupBy(*windows.WINDOW, "direction").agg(
        F.count("*").alias("segments")
    )


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union call segments and outbound follow-up legs. Only legs have a `parent_id`."""
    tables = Warehouse.from_folder(spark, data_dir)
    common_columns = (
        "disposition",
        "segstart",
        calls.handling_seconds().alias("seconds"),
    )
    segments_df = tables["call_segments"].select("reservation_id", *common_columns)
    legs_df = tables["outbound_legs"].select(
        F.col("outbound_reservation_id").alias("reservation_id"),
        F.col("inbound_reservation_id").alias("parent_id"),
        *common_columns,
    )
    return aggregates.union_feeds([segments_df, legs_df])


def first_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each interaction to the employee, call and route of its earliest segment."""
    segments_df = Warehouse.from_folder(spark, data_dir)["call_segments"]
    attribution_columns = ["answering_id", "reservation_id", "routing_key"]
    return aggregates.first_touch(
        segments_df, ["interaction_id"], "segstart", attribution_columns
    )


def join_call_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join this week's transfers to each call's tag count and recording link."""
    tables = Warehouse.from_folder(spark, data_dir)
    transfers_df = tables["call_transfers"].filter(
        THIS_WEEK.covers(F.col("event_date"))
    )
    tagged_df = calls.join_call_tags(transfers_df, tables)
    columns = (
        "reservation_id",
        "dialed_number",
        "outdial_segstart",
        "tags",
        "recording_link",
    )
    return tagged_df.select(*columns)


def attach_call_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join this week's segments to each call's sales outcome and checklist score."""
    tables = Warehouse.from_folder(spark, data_dir)
    segments_df = windows.bind_window(
        tables["call_segments"], [THIS_WEEK], "event_date"
    )
    return calls.join_call_facts(
        segments_df, calls.call_facts(tables, [THIS_WEEK])
    ).select(
        "reservation_id",
        "segstart",
        numeric.null_to_zero("opportunity").alias("opportunity"),
        numeric.null_to_zero("sale").alias("sale"),
        events.SALES_CHECKLIST.score().alias("behaviours"),
    )


def checklist_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute checklist adherence by client, business unit and language."""
    calls_df = calls.stitch_calls(Warehouse.from_folder(spark, data_dir), [THIS_WEEK])
    return adherence.checklist_score(
        calls_df, ["client_code", "unit_code", "lang_code"]
    )


def merge_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the account lock and override flags to one row per interaction."""
    actions_df = Warehouse.from_folder(spark, data_dir)["override_actions"]
    return aggregates.merge_flags(
        actions_df, ["interaction_id"], ["flagged", "overridden"]
    )


def dedup_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily override rate across all staff, deduplicated by interaction."""
    actions_df = overrides.staff_actions(
        Warehouse.from_folder(spark, data_dir)["override_actions"]
    )
    return aggregates.dedup_rate(
        actions_df,
        ["action_date"],
        unit="interaction_id",
        num_flag="overridden",
        den_flag="flagged",
    )


def mean_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean seconds from dial to hang-up by client, outdial type and disposition."""
    tables = Warehouse.from_folder(spark, data_dir)
    group_keys = ["outdial_type", "disposition"]
    start_events = durations.TimedEvents(
        tables["call_transfers"], "outdial_segstart", by=group_keys
    )
    end_events = durations.TimedEvents(tables["call_tags"], "segstop", by=["client"])
    return durations.mean_duration(
        start_events, end_events, on="reservation_id", counted="dialed_number"
    )


def scalar_map_math(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feed's share of events with a note, and flag feeds missing any reservation ID."""
    payload = F.col("payload")
    has_note = numeric.indicator(F.nullif(payload["note"], F.lit("")).isNotNull())
    missing_id_count = F.sum(numeric.indicator(payload["reservation_id"].isNull()))
    return aggregates.ratio_metric(
        Warehouse.from_folder(spark, data_dir)["behaviour_events"],
        ["feed"],
        num=has_note,
        den=F.lit(1),
        scale=5,
        also=[numeric.clamp_to_flag(missing_id_count).alias("lacks_ids")],
    )


def scalar_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event count, time span and week end by feed and UTC, local and fixed-offset date."""
    parsed_df = events.parse_events(
        Warehouse.from_folder(spark, data_dir)["behaviour_events"]
    )
    event_time = F.col("event_time")
    event_time_ntz = temporal.to_utc_timestamp_ntz("event_time")
    daily_df = parsed_df.groupBy(
        "feed",
        temporal.iso_date(temporal.utc_date(event_time)).alias("utc_day"),
        temporal.local_date(event_time, events.LOCAL_ZONE).alias("local_date"),
        temporal.shifted_date(event_time_ntz, events.FIXED_SHIFT_HOURS).alias(
            "shifted_date"
        ),
    ).agg(
        F.count("*").alias("events"),
        temporal.elapsed_seconds(F.min(event_time_ntz), F.max(event_time_ntz)).alias(
            "span_sec"
        ),
    )
    return daily_df.withColumn("week_end", temporal.week_ending("local_date"))


def scalar_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's raw employee ID, normalised keys, direction code and transfer flag."""
    transfer_filter = filters.Segment(like={"disposition": "%transfer"})
    return Warehouse.from_folder(spark, data_dir)["call_segments"].select(
        "answering_id",
        text.canonical_id("answering_id").alias("expert_id"),
        text.entity_day_key("answering_id", "event_date").alias("employee_day"),
        text.normalize_key("routing_key").alias("route"),
        text.dimension_code("direction", 3).alias("direction_code"),
        transfer_filter.condition().alias("transferred"),
    )


def _get_metric_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Warehouse.from_folder(spark, data_dir)
    return kpi_by_window(tables, [Scope(THIS_WEEK)]).select(*KPI_COLUMNS)
