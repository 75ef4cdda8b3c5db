"""Predict which experts will be in a rolling cohort two weeks from now."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortsmith.analytics.movement import MEMBER_KEYS, weekly_percentiles
from cohortsmith.errors import InvalidJobError
from cohortsmith.functions.numeric import indicator
from cohortsmith.models.logistic import (
    TEST,
    TRAIN,
    LogisticModel,
    Predictions,
    predict_with_saved_model,
)
from cohortsmith.plans.rolling import RollingCohort, build_weeks
from cohortsmith.scope import WEEK
from cohortsmith.sinks.scratch import materialize
from cohortsmith.sources.warehouse import Warehouse

HORIZON = 2 * WEEK

# An expert's percentile in the current window and in the latest window that barely overlaps it.
FEATURES = ("percentile", "earlier_percentile")


def cohort_entry_risk(
    tables: Warehouse,
    cohort: RollingCohort,
    train_week: date,
    test_week: date,
    model_path: str,
) -> Predictions:
    """Predict the `risk` of each ranked expert in the windows ending on the two given Fridays.

    The model is trained on `train_week` and saved. Its labels must be known by `test_week`
    to prevent leakage of future data. The baseline uses only the current percentile.
    """
    if train_week + HORIZON > test_week:
        raise InvalidJobError(
            "the training week's outcome must be known by the test week"
        )
    folds = {train_week: TRAIN, test_week: TEST}
    required_weeks = build_weeks(
        {week + HORIZON * offset for week in folds for offset in (-1, 0, 1)}
    )
    examples_df = materialize(
        _examples(replace(cohort, weeks=required_weeks).ranked(tables), folds)
    )
    train_df = examples_df.filter(F.col("fold") == TRAIN)
    LogisticModel.fit(train_df, FEATURES, "selected_later").save(
        tables.spark, model_path
    )
    baseline = LogisticModel.fit(train_df, ["percentile"], "selected_later")
    return predict_with_saved_model(
        examples_df, "selected_later", model_path, baseline.probability(), "risk"
    )


def _examples(ranked_df: DataFrame, folds: dict[date, str]) -> DataFrame:
    """Build one labelled row per expert and fold week, using a small per-expert map of weeks."""
    percentiles_df = weekly_percentiles(
        ranked_df, F.bool_or("selected").alias("selected")
    )
    entries = F.collect_list(F.struct("window_end", F.struct("percentile", "selected")))
    experts_df = percentiles_df.groupBy(*MEMBER_KEYS).agg(
        F.map_from_entries(entries).alias("weeks")
    )
    fold_by_week = F.create_map(
        *(F.lit(value) for entry in folds.items() for value in entry)
    )

    def get_week(offset: int) -> Column:
        return F.col("weeks")[F.date_add("window_end", HORIZON.days * offset)]

    return (
        experts_df.select(
            *MEMBER_KEYS, "weeks", F.explode(fold_by_week).alias("window_end", "fold")
        )
        .filter(get_week(0).isNotNull())
        .select(
            *MEMBER_KEYS,
            "window_end",
            "fold",
            get_week(0)["percentile"].alias("percentile"),
            F.coalesce(get_week(-1)["percentile"], get_week(0)["percentile"]).alias(
                "earlier_percentile"
            ),
            indicator(get_week(1)["selected"]).alias("selected_later"),
        )
    )
