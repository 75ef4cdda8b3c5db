"""Predict sale propensity from the checklist behaviours detected on a call."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from cohortsmith.functions.numeric import clamp_to_flag
from cohortsmith.metrics.calls import SALES_CALL_RULES, CallRules, funnel_rows
from cohortsmith.metrics.events import behaviour_masks
from cohortsmith.models.logistic import (
    TEST,
    TRAIN,
    LogisticModel,
    Predictions,
    predict_with_saved_model,
)
from cohortsmith.scope import DateWindow
from cohortsmith.sinks.scratch import materialize
from cohortsmith.sources.warehouse import Warehouse


def sale_propensity(
    tables: Warehouse,
    window: DateWindow,
    train_until: date,
    model_path: str,
    rules: CallRules = SALES_CALL_RULES,
) -> Predictions:
    """Predict the `probability` of a sale for every sales opportunity, and save the model.

    The model is trained on calls first booked by `train_until`. The baseline is their sale rate.
    """
    checklist = rules.checklist
    opportunities_df = (
        funnel_rows(tables["sales_funnel"], [window], rules)
        .filter(F.col("reservation_id").isNotNull())
        .groupBy("reservation_id")
        .agg(
            F.max("opportunity").alias("opportunity"),
            F.when(F.min("event_date") <= train_until, TRAIN)
            .otherwise(TEST)
            .alias("fold"),
            clamp_to_flag(F.max("sale_count")).alias("sold"),
        )
        .filter("opportunity > 0")
    )
    masks_df = behaviour_masks(tables["behaviour_events"], window, checklist)
    joined_df = opportunities_df.join(
        masks_df, F.col("reservation_id") == F.col("call_id"), "left"
    )
    features = [checklist.shows(name).alias(name) for name in checklist.scored]
    calls_df = materialize(
        joined_df.select("reservation_id", "fold", "sold", *features)
    )
    model = LogisticModel.fit(
        calls_df.filter(F.col("fold") == TRAIN), checklist.scored, "sold"
    )
    model.save(tables.spark, model_path)
    return predict_with_saved_model(
        calls_df, "sold", model_path, F.lit(model.base_rate), "probability"
    )
