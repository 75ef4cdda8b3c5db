"""Streaming job that computes override rates from account actions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortsmith.metrics.overrides import (
    FLAGS,
    OVERRIDE_KEYS,
    staff_actions_in_window,
    attribute_actions,
)
from cohortsmith.scope import Scope
from cohortsmith.sources.warehouse import Warehouse
from cohortsmith.streaming.live_table import LiveTable, build_deduplicated_ratio_table


def live_override_rate(tables: Warehouse, scope: Scope, folder: str) -> LiveTable:
    """Maintain override rates per client, unit and expert from the `override_actions` stream.

    A contact counts once even if its actions arrive in different batches.
    """

    def attribute_batch(actions: DataFrame) -> DataFrame:
        return attribute_actions(actions, tables, [scope])

    return build_deduplicated_ratio_table(
        staff_actions_in_window(tables["override_actions"], scope.window),
        folder,
        evidence=attribute_batch,
        keys=OVERRIDE_KEYS,
        unit=["interaction_id"],
        merge=dict.fromkeys(FLAGS, F.max),
        num=F.col("overridden"),
        den=F.col("flagged"),
    )
