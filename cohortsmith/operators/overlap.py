"""Membership overlap between cohorts.

All results derive from one row per member with an array of that member's cohorts. The array size
is bounded by the number of cohorts, regardless of how many rows or members each cohort has.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortsmith.errors import InvalidJobError, require_columns
from cohortsmith.functions.columns import column
from cohortsmith.operators.aggregates import union_feeds
from cohortsmith.operators.ranking import number_rows
from cohortsmith.sinks.scratch import materialize
from cohortsmith.sources.parameters import create_parameter_frame


def distinct_members(
    cohorts: Mapping[str, DataFrame], id_col: str = "expert_id"
) -> DataFrame:
    """Return one row per non-null id, cast to string, with its cohort indices in `cohorts`."""
    if not cohorts:
        raise InvalidJobError("an overlap needs at least one cohort")
    for name, cohort in cohorts.items():
        require_columns(cohort, [id_col], f"cohort {name!r}")
    cohort_rows = union_feeds(
        cohort.select(
            column(id_col).cast("string").alias(id_col), F.lit(index).alias("_cohort")
        )
        for index, cohort in enumerate(cohorts.values())
    )
    return memberships(cohort_rows, id_col, "_cohort")


def memberships(df: DataFrame, id_col: str, cohort_col: str) -> DataFrame:
    """Aggregate a long-format table to one row per non-null id with a sorted `cohorts` array."""
    members = df.filter(column(id_col).isNotNull())
    sorted_cohorts = F.array_sort(F.collect_set(column(cohort_col)))
    return members.groupBy(column(id_col)).agg(sorted_cohorts.alias("cohorts"))


def shared_members(members: DataFrame, all_cohorts: DataFrame) -> DataFrame:
    """Return `cohort_a, cohort_b, shared` for every ordered pair of cohorts, including zeros.

    Members are pre-aggregated by their cohort array, so pairs are exploded once per distinct
    array instead of once per member. `all_cohorts` is a single row listing every cohort. It is
    added with a count of zero so that every pair appears in the result.
    """
    counts = members.groupBy("cohorts").agg(F.count("*").alias("members"))
    counts = counts.unionByName(all_cohorts.withColumn("members", F.lit(0)))
    return (
        counts.withColumn("cohort_a", F.explode("cohorts"))
        .withColumn("cohort_b", F.explode("cohorts"))
        .groupBy("cohort_a", "cohort_b")
        .agg(F.sum("members").alias("shared"))
    )


def cohort_similarity(df: DataFrame, id_col: str, cohort_col: str) -> DataFrame:
    """Compute sizes, overlap and Jaccard index for each pair of cohorts in a long-format table."""
    members = materialize(memberships(df, id_col, cohort_col))
    exploded = members.select(F.explode("cohorts").alias("cohort"))
    matrix = shared_members(
        members, exploded.agg(F.collect_set("cohort").alias("cohorts"))
    )
    matrix = materialize(matrix)
    a = F.col("cohort_a")
    b = F.col("cohort_b")
    shared = F.col("shared")
    sizes = matrix.filter(a == b)
    return (
        matrix.filter(a < b)
        .join(sizes.select(a, shared.alias("size_a")), "cohort_a")
        .join(sizes.select(b, shared.alias("size_b")), "cohort_b")
        .select(a, b, "size_a", "size_b", shared)
        .withColumn("jaccard", shared / (F.col("size_a") + F.col("size_b") - shared))
    )


@dataclass(frozen=True)
class Overlap:
    """Views of how named cohorts overlap. The cohorts are read once, by `Overlap.of`."""

    names: Sequence[str]
    id_col: str
    members: DataFrame

    @classmethod
    def of(cls, cohorts: Mapping[str, DataFrame], id_col: str = "expert_id") -> Overlap:
        return cls(
            list(cohorts), id_col, materialize(distinct_members(cohorts, id_col))
        )

    @cached_property
    def presence_matrix(self) -> DataFrame:
        """One row per member, with a boolean column for each cohort."""
        membership_flags = [
            F.array_contains("cohorts", index).alias(name)
            for index, name in enumerate(self.names)
        ]
        return self.members.select(column(self.id_col), *membership_flags)

    @cached_property
    def membership_summary(self) -> DataFrame:
        """Each member's cohorts in input order, with rows numbered by descending cohort count."""
        summary = self.members.select(
            column(self.id_col),
            F.size("cohorts").cast("long").alias("total_files"),
            F.transform("cohorts", lambda index: self._name(index)).alias("files_list"),
        )
        return number_rows(summary, [F.desc("total_files"), column(self.id_col).asc()])

    @cached_property
    def pairwise(self) -> DataFrame:
        """Shared member counts per cohort pair. A cohort paired with itself gives its size."""
        return self._shared.select(
            self._name(F.col("cohort_a")).alias("cohort_a"),
            self._name(F.col("cohort_b")).alias("cohort_b"),
            "shared",
        )

    @cached_property
    def pairwise_matrix(self) -> DataFrame:
        """`pairwise` pivoted to a square matrix, with the cohorts in input order."""
        pivot_cols = [
            F.max(F.when(F.col("cohort_b") == index, F.col("shared"))).alias(
                f"_{index}"
            )
            for index in range(len(self.names))
        ]
        pivoted = self._shared.groupBy("cohort_a").agg(*pivot_cols).orderBy("cohort_a")
        labelled = pivoted.withColumn("cohort_a", self._name(F.col("cohort_a")))
        return labelled.toDF("cohort", *self.names)

    @cached_property
    def _shared(self) -> DataFrame:
        all_cohorts = [(list(range(len(self.names))),)]
        return shared_members(
            self.members,
            create_parameter_frame(
                self.members.sparkSession, all_cohorts, "cohorts array<int>"
            ),
        )

    def _name(self, index: Column) -> Column:
        return F.lit(list(self.names))[index]
