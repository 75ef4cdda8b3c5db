"""Compute built-in sources for a batch of jobs, running each kind once and in isolation."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Hashable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortsmith.operators.aggregates import union_feeds
from cohortsmith.operators.windows import WINDOW
from cohortsmith.plans.job_table import Measurement
from cohortsmith.plans.kinds import BuiltInSource
from cohortsmith.plans.report import JOB_FAILURES, raise_if_cancelled
from cohortsmith.sinks.scratch import materialize
from cohortsmith.sources.parameters import create_parameter_frame
from cohortsmith.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_SCOPE_SCHEMA = """
    source_no int, window_start date, window_end date, client string, business_unit string,
    metric string"""

# A batch of measurements of one kind, with its materialized DataFrame or the error it raised.
_Attempt = tuple[Sequence[Measurement], DataFrame | Exception]


@dataclass(frozen=True)
class MeasurementResults:
    """The rows of all successful measurements, and the error for each failed one."""

    rows: DataFrame
    errors: Mapping[Measurement, Exception]


def measure_all(
    kinds: Mapping[str, BuiltInSource],
    source_nos: Mapping[Measurement, int],
    warehouse: Warehouse,
    schema: str,
    *args: Any,
) -> MeasurementResults:
    """Materialize the `schema` columns of each measurement, tagged with its `source_no`.

    Source kinds run concurrently. A failed batch is split and retried within its own kind, so
    a failure never forces another kind to rescan its tables.
    """
    spark = warehouse.spark
    empty_df = create_parameter_frame(spark, [], schema)

    def measure_with_retry(batch: Sequence[Measurement]) -> list[_Attempt]:
        kind = kinds[batch[0].kind]
        try:
            df = kind.measure(
                warehouse, [measurement.scope for measurement in batch], *args
            )
            tagged_df = _attach_source_no(
                df, {m: source_nos[m] for m in batch}, kind.dimensions
            )
            return [
                (
                    batch,
                    materialize(
                        union_feeds([empty_df, tagged_df]).select(*empty_df.columns)
                    ),
                )
            ]
        except JOB_FAILURES as error:
            raise_if_cancelled(error)
            splits = _split_for_retry(batch, error)
            if len(splits) == 1:
                return [(batch, error)]
        logger.warning(
            "the source %r failed; trying it in %d parts", batch[0].kind, len(splits)
        )
        return [attempt for split in splits for attempt in measure_with_retry(split)]

    with ThreadPoolExecutor(len(kinds)) as pool:
        batches = _group_measurements(
            list(source_nos), lambda measurement: measurement.kind
        )
        futures = [
            pool.submit(inheritable_thread_target(spark)(measure_with_retry), batch)
            for batch in batches
        ]
    attempts = [attempt for future in futures for attempt in future.result()]
    return MeasurementResults(
        union_feeds(
            [
                empty_df,
                *(result for _, result in attempts if isinstance(result, DataFrame)),
            ]
        ),
        {
            m: result
            for batch, result in attempts
            if isinstance(result, Exception)
            for m in batch
        },
    )


def _split_for_retry(
    batch: Sequence[Measurement], error: Exception
) -> list[Sequence[Measurement]]:
    """Split a failed batch by date window for file read errors, and in half otherwise.

    Only a different date range can avoid an unreadable file.
    """
    if "FAILED_READ_FILE" in str(error):
        return _group_measurements(batch, lambda measurement: measurement.scope.window)
    midpoint = len(batch) // 2
    return [half for half in (batch[:midpoint], batch[midpoint:]) if half]


def _group_measurements(
    measurements: Sequence[Measurement], key: Callable[[Measurement], Hashable]
) -> list[Sequence[Measurement]]:
    groups = defaultdict(list)
    for measurement in measurements:
        groups[key(measurement)].append(measurement)
    return list(groups.values())


def _attach_source_no(
    df: DataFrame, source_nos: Mapping[Measurement, int], dimensions: Sequence[str]
) -> DataFrame:
    scopes = [
        (source_no, measurement.scope) for measurement, source_no in source_nos.items()
    ]
    scope_rows = [
        (n, s.window.start, s.window.end, s.client, s.business_unit, s.metric)
        for n, s in scopes
    ]
    join_keys = {f"_{d}": F.lower(d) if d == "metric" else F.col(d) for d in dimensions}
    scopes_df = create_parameter_frame(
        df.sparkSession, scope_rows, _SCOPE_SCHEMA
    ).withColumns(join_keys)
    return df.withColumns(join_keys).join(
        scopes_df.select("source_no", *WINDOW, *join_keys), [*WINDOW, *join_keys]
    )
