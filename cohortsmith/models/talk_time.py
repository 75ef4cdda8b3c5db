"""Model a call's expected talk time from its routing key and hour."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortsmith.functions.numeric import indicator
from cohortsmith.functions.text import canonical_id
from cohortsmith.metrics.calls import SALES_CALL_RULES
from cohortsmith.operators.joins import lookup_join
from cohortsmith.sinks.scratch import materialize
from cohortsmith.sources.parameters import create_parameter_frame

HOURS = 24


def expected_talk_time(
    segments_df: DataFrame,
    model_dir: str,
    max_seconds: int = SALES_CALL_RULES.max_call_seconds,
) -> DataFrame:
    """Return each expert's actual mean log talk time and the expected mean for their call mix.

    Log talk time is fitted by exact least squares as a routing key effect plus an hour effect.
    The effects are saved to `<model_dir>/routing_keys` and `<model_dir>/hours`.
    """
    spark = segments_df.sparkSession
    aggregated_df = materialize(_aggregate_segments(segments_df, max_seconds))
    key_stats_df = materialize(_routing_key_stats(aggregated_df))
    hour_effects = _solve_hour_effects(key_stats_df)
    hour_effects_col = F.lit(hour_effects)

    hour_effect_sum = F.aggregate(
        F.zip_with("by_hour", hour_effects_col, lambda count, effect: count * effect),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    key_effect = (F.col("log_sum") - hour_effect_sum) / F.col("segments")
    key_stats_df.select("routing_key", key_effect.alias("effect")).write.parquet(
        f"{model_dir}/routing_keys"
    )
    hour_effects_df = create_parameter_frame(
        spark, enumerate(hour_effects), "hour int, effect double"
    )
    hour_effects_df.write.parquet(f"{model_dir}/hours")

    fitted = F.col("effect") + hour_effects_col[F.col("hour")]
    return (
        lookup_join(
            aggregated_df,
            spark.read.parquet(f"{model_dir}/routing_keys"),
            ["routing_key"],
        )
        .groupBy(canonical_id("answering_id").alias("expert_id"))
        .agg(
            F.sum("segments").alias("segments"),
            (F.sum("log_sum") / F.sum("segments")).alias("actual_log"),
            (F.sum(fitted * F.col("segments")) / F.sum("segments")).alias(
                "expected_log"
            ),
        )
    )


def _aggregate_segments(segments_df: DataFrame, max_seconds: int) -> DataFrame:
    valid_df = segments_df.filter(
        (F.col("direction") == "inbound")
        & F.col("talk_sec").between(1, max_seconds)
        & F.col("routing_key").isNotNull()
        & F.col("segstart").isNotNull()
    )
    return valid_df.groupBy(
        "answering_id",
        F.lower("routing_key").alias("routing_key"),
        F.hour("segstart").alias("hour"),
    ).agg(F.count("*").alias("segments"), F.sum(F.log("talk_sec")).alias("log_sum"))


def _routing_key_stats(aggregated_df: DataFrame) -> DataFrame:
    """Sum segment counts and log talk time per routing key, overall and by hour of day."""
    hour_flags = [indicator(F.col("hour") == hour) for hour in range(HOURS)]
    return aggregated_df.groupBy("routing_key").agg(
        F.array(*(F.sum(F.col("segments") * flag) for flag in hour_flags)).alias(
            "by_hour"
        ),
        F.array(*(F.sum(F.col("log_sum") * flag) for flag in hour_flags)).alias(
            "log_by_hour"
        ),
        F.sum("segments").alias("segments"),
        F.sum("log_sum").alias("log_sum"),
    )


def _solve_hour_effects(key_stats_df: DataFrame) -> list[float]:
    """Solve the normal equations with the key effects eliminated (Frisch-Waugh-Lovell).

    Spark aggregates over the routing keys, so the driver solves only 24 equations regardless of
    key cardinality.
    """
    share = F.col("count") / F.col("segments")
    terms_df = (
        key_stats_df.select("*", F.posexplode("by_hour").alias("hour", "count"))
        .groupBy("hour")
        .agg(
            F.sum("count"),
            F.array(
                *(
                    F.sum(share * F.col("by_hour")[other_hour])
                    for other_hour in range(HOURS)
                )
            ),
            F.sum(F.col("log_by_hour")[F.col("hour")] - share * F.col("log_sum")),
        )
    )
    counts = np.zeros(HOURS)
    cross_terms = np.zeros((HOURS, HOURS))
    rhs = np.zeros(HOURS)
    for hour, *sums in terms_df.collect():
        counts[hour], cross_terms[hour], rhs[hour] = sums
    # After scaling by the counts, the eigenvalues lie between 0 and 1. Zero eigenvalues are
    # dropped: they correspond to unidentifiable constant offsets between key and hour effects.
    scale = 1.0 / np.sqrt(np.maximum(counts, 1.0))
    eigenvalues, eigenvectors = np.linalg.eigh(
        (np.diag(counts) - cross_terms) * np.outer(scale, scale)
    )
    is_identifiable = eigenvalues > 1e-11
    basis = eigenvectors[:, is_identifiable]
    return (
        scale * (basis @ (basis.T @ (scale * rhs) / eigenvalues[is_identifiable]))
    ).tolist()
