"""Coaching reports on each expert's stitched calls, and outcomes of coaching assignments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortsmith.functions.numeric import null_to_zero, safe_divide
from cohortsmith.metrics.events import SALES_CHECKLIST, Checklist
from cohortsmith.operators.joins import lookup_join
from cohortsmith.sinks.scratch import materialize


def behaviour_gaps(
    calls: DataFrame, checklist: Checklist = SALES_CHECKLIST
) -> DataFrame:
    """Return how often each expert showed each scored behaviour on calls with a sales opportunity.

    `gap_rank` is 1 for the expert's most frequently missed behaviour. Behaviours are ranked by
    sorting an array within each expert's row, which avoids a second shuffle.
    """
    opportunities = calls.filter(
        (F.col("opportunity") == 1) & F.col("expert_id").isNotNull()
    )
    behaviour_counts = [
        F.struct(F.sum(checklist.shows(name)).alias("shown"), F.lit(name).alias("name"))
        for name in checklist.scored
    ]
    experts = opportunities.groupBy("expert_id").agg(
        F.count("*").alias("calls"),
        F.array_sort(F.array(*behaviour_counts)).alias("gaps"),
    )
    return experts.select(
        "expert_id", "calls", F.posexplode("gaps").alias("place", "gap")
    ).select(
        "expert_id",
        F.col("gap.name").alias("behaviour"),
        "calls",
        "gap.shown",
        (F.col("gap.shown") / F.col("calls")).alias("shown_share"),
        (F.col("place") + 1).alias("gap_rank"),
    )


def expert_day_summary(calls: DataFrame) -> DataFrame:
    """Return daily call totals and the rolling 7-day sales conversion rate for each expert.

    The window runs over daily aggregates, so it stays small even for high-volume shared accounts.
    """
    daily_totals = (
        calls.filter(F.col("expert_id").isNotNull())
        .groupBy("expert_id", "call_date")
        .agg(
            F.count("*").alias("calls"),
            F.sum("legs").alias("legs"),
            F.sum("total_sec").alias("total_sec"),
            F.sum("opportunity").alias("opportunities"),
            F.sum("sale").alias("sold"),
            F.sum("behaviours").alias("behaviours"),
        )
    )
    last_7d = (
        Window.partitionBy("expert_id")
        .orderBy(F.unix_date("call_date"))
        .rangeBetween(-6, 0)
    )
    conversion = safe_divide(
        F.sum("sold").over(last_7d), F.sum("opportunities").over(last_7d)
    )
    return daily_totals.withColumn("conversion_7d", conversion)


def coaching_outcomes(
    assignments: DataFrame, sessions: DataFrame, days: int = 14
) -> DataFrame:
    """Return the outcome of each assignment within `days` after its job's `date_end`.

    `assignments` must have one row per expert. `outcome` is "coached" if a session was held on the
    assigned topic, "other_topic" if only other sessions were held, and otherwise "not_held" or
    "not_booked". The `sessions` column counts distinct bookings held on the topic, and `wait_days`
    is the number of days until the first one.
    """
    columns = ["expert_id", "job_no", "coaching_override"]
    assignments = materialize(assignments.select(*columns, "date_end"))
    wait_days = F.datediff("session_date", "date_end")
    is_held = F.col("status") == "held"
    is_coached = is_held & (F.col("topic") == F.col("coaching_override"))
    outcome = F.when(F.bool_or(is_coached), "coached").when(
        F.bool_or(is_held), "other_topic"
    )
    bookings = sessions.select(
        "expert_id", "booking_id", "session_date", "status", "topic"
    )
    outcomes = (
        lookup_join(bookings, assignments, ["expert_id"])
        .filter(wait_days.between(1, days))
        .groupBy("expert_id")
        .agg(
            outcome.otherwise("not_held").alias("outcome"),
            F.count_distinct(F.when(is_coached, F.col("booking_id"))).alias("sessions"),
            F.min(F.when(is_coached, wait_days)).alias("wait_days"),
        )
    )
    return assignments.join(outcomes, "expert_id", "left").select(
        *columns,
        F.coalesce("outcome", F.lit("not_booked")).alias("outcome"),
        null_to_zero("sessions").alias("sessions"),
        "wait_days",
    )
