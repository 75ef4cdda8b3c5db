import random

import hypothesis
import pandas as pd
import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortsmith import InvalidJobError, MissingColumnError, Selection
from cohortsmith.operators.ranking import number_rows, percentile_rank
from cohortsmith.operators.selection import cohort_order, select_cohort
from tests.support import collect_rows, collect_values

NAN, INFINITY = float("nan"), float("inf")


@pytest.fixture(scope="module")
def scored(frame):
    """Return a factory that gives experts 1, 2, ... the supplied scores and a valid denominator."""

    def build_scores(*values):
        rows = [
            (expert_id, value, 10) for expert_id, value in enumerate(values, start=1)
        ]
        return frame("expert_id int, calc double, den bigint", *rows)

    return build_scores


def picked(df, selection):
    sort_cols = cohort_order(selection.sort_value(), ["expert_id"])
    return collect_values(select_cohort(df, selection).orderBy(*sort_cols), "expert_id")


def assert_ranks_match_pandas(frame, pairs):
    rows = [(row_id, *pair) for row_id, pair in enumerate(pairs)]
    ranked_df = percentile_rank(
        frame("id int, peer string, calc double", *rows), by=["peer"]
    )
    input_pdf = pd.DataFrame(rows, columns=["id", "peer", "calc"]).astype(
        {"calc": float}
    )
    expected = input_pdf.groupby("peer", dropna=False)["calc"].rank(pct=True)
    actual = dict(collect_rows(ranked_df, "id", "percentile"))
    assert actual == {
        row_id: None if pd.isna(pct) else pct for row_id, pct in enumerate(expected)
    }


def test_ties_get_average_rank_and_missing_values_get_null(scored):
    ranked_df = percentile_rank(scored(10, 20, 20, 40, None, NAN)).orderBy("expert_id")
    assert collect_values(ranked_df, "percentile") == [
        0.25,
        0.625,
        0.625,
        1.0,
        None,
        None,
    ]


def test_ranks_are_exact_across_buckets_signs_and_extreme_values(frame):
    rng = random.Random(5)
    edge_cases = [
        0.0,
        -0.0,
        5e-324,
        -5e-324,
        1.7e308,
        -1.7e308,
        INFINITY,
        -INFINITY,
        NAN,
        None,
    ]
    values = edge_cases * 5 + [0.0] * 1000
    values += [1 + rng.randrange(-50, 50) * 2.0**-52 for _ in range(500)]
    values += [rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(500)]
    values += [round(rng.gauss(2000, 3), 1) for _ in range(1000)]
    assert_ranks_match_pandas(frame, [(rng.choice(["a", "", None]), v) for v in values])


@hypothesis.settings(max_examples=8, deadline=None, database=None, derandomize=True)
@hypothesis.given(
    st.lists(st.tuples(st.sampled_from(["a", None]), st.floats()), min_size=1)
)
def test_ranks_match_pandas_for_arbitrary_doubles(frame, pairs):
    assert_ranks_match_pandas(frame, pairs)


@pytest.mark.parametrize(
    ("direction", "side", "members"),
    [
        ("higher_is_good", "best", [2, 3]),
        ("higher_is_good", "worst", [1, 3]),
        ("lower_is_good", "best", [1, 3]),
        ("LOWER_is_good", "Worst", [2, 3]),
    ],
)
def test_threshold_is_inclusive_and_sorts_most_extreme_first(
    scored, direction, side, members
):
    selection = Selection("calc", 0.4, direction, side)
    assert picked(scored(0.1, 0.6, 0.4, NAN, None), selection) == members
    assert "percentile" not in select_cohort(scored(1), selection).columns


def test_percentile_cutoff_is_inclusive(scored):
    assert picked(scored(10, 20, 30, 40), Selection(cut=0.75, side="best")) == [4, 3]


def test_default_cutoff_is_not_inverted_for_lower_tail(scored):
    assert picked(scored(*range(20)), Selection()) == list(range(1, 20))


def test_two_tailed_lower_cutoff_uses_floating_point_arithmetic(scored):
    assert picked(scored(*range(10)), Selection(cut=0.9, side="both")) == [10, 9]
    assert picked(scored(*range(4)), Selection(cut=0.75, side="both")) == [4, 3, 1]


def test_ranking_excludes_rows_with_denominator_null_or_below_one(frame):
    df = frame(
        "id int, score int, n double",
        (1, 1, 0.0),
        (2, 2, 0.5),
        (3, 3, 1.0),
        (4, 4, None),
    )
    cohort_df = select_cohort(df, Selection(cut=1.0, calc_col="score", den_col="n"))
    assert collect_rows(cohort_df, "id", "percentile") == [(3, 1.0)]


def test_empty_input_returns_empty_cohort_with_percentile_column(scored):
    cohort_df = select_cohort(scored(), Selection())
    assert cohort_df.isEmpty() and "percentile" in cohort_df.columns


@pytest.mark.parametrize(
    "options",
    [
        {"basis": "calc", "side": "both"},
        {"basis": "median"},
        {"direction": "up"},
        {"side": "middle"},
        {"cut": "high"},
    ],
)
def test_selection_rejects_invalid_options(options):
    with pytest.raises(InvalidJobError):
        Selection(**options)


def test_select_cohort_rejects_missing_column(scored):
    with pytest.raises(MissingColumnError, match="den"):
        select_cohort(scored(1).drop("den"), Selection())


def test_row_numbers_are_consecutive_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = number_rows(spark.range(1000), [F.desc("id")])
    assert sorted(collect_rows(numbered_df)) == [
        (row_id, 1000 - row_id) for row_id in range(1000)
    ]
