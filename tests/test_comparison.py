import pytest

from cohortsmith import InvalidJobError, MissingColumnError, Selection
from cohortsmith.operators import comparison
from cohortsmith.operators.joins import restrict_to_cohort
from tests.support import assert_rows_equal

HIGH_SELECTION = Selection("calc", 0.5, "lower_is_good", "worst")


@pytest.fixture(scope="module")
def cohort(frame):
    return frame(
        "expert_id int, site string, num int, den int, calc double, recording_link string",
        (1, "a", 1, 10, 0.1, "report"),
        (1, None, 2, 10, 0.2, "report"),
        (2, "a", 3, 10, 0.3, "report"),
        (None, "a", 4, 10, 0.4, "report"),
    )


@pytest.fixture(scope="module")
def second(frame):
    return frame(
        "expert_id int, site string, den int, calc double",
        (1, None, 5, 0.9),
        (1, "b", 5, 0.1),
        (None, "a", 5, 0.9),
    )


def test_single_outlier_flags_all_joined_rows_for_expert(cohort, second):
    joined_df = comparison.attach_comparison(cohort, second, "x")
    flagged_df = comparison.flag_comparison_outliers(joined_df, "x", HIGH_SELECTION)
    assert_rows_equal(
        flagged_df.select("expert_id", "x__is_outlier"),
        [*[(1, True)] * 4, (2, False), (None, False)],
    )


def test_join_is_null_safe_on_site_but_not_on_expert_id(cohort, second):
    joined_df = comparison.attach_comparison(
        cohort, second, "x", ["expert_id", "site"], "outer"
    )
    assert_rows_equal(
        joined_df.select("expert_id", "site", "calc", "x__calc"),
        [
            (1, "a", 0.1, None),
            (1, None, 0.2, 0.9),
            (1, "b", None, 0.1),
            (2, "a", 0.3, None),
            (None, "a", 0.4, None),
        ],
    )


def test_comparison_name_allows_spaces_and_dots(cohort, second):
    name = "cancel rate v1.2"
    joined_df = comparison.attach_comparison(cohort, second, name)
    outliers_df = comparison.keep_flagged(
        comparison.flag_comparison_outliers(joined_df, name, HIGH_SELECTION), name
    )
    assert_rows_equal(
        comparison.promote_metrics(outliers_df, name).select("calc"),
        [(0.9,), (0.1,)] * 2,
    )


def test_promotion_without_numerator_keeps_or_drops_primary_columns(cohort, second):
    joined_df = comparison.attach_comparison(
        cohort.drop("recording_link", "site"), second, "x"
    )
    comparison_cols = ["x__site", "x__den", "x__calc"]
    primary_cols = ["primary__num", "primary__den", "primary__calc"]
    with_primary_df = comparison.promote_metrics(joined_df, "x")
    assert with_primary_df.columns == [
        "expert_id",
        *primary_cols,
        *comparison_cols,
        "den",
        "calc",
    ]
    without_primary_df = comparison.promote_metrics(joined_df, "x", keep_original=False)
    assert without_primary_df.columns == ["expert_id", *comparison_cols, "den", "calc"]


def test_enrich_overwrites_link_even_with_null_unless_remapped(frame, cohort):
    lookup_df = frame("expert_id int, recording_link string, den int", (2, "call", 7))
    overwritten_df = comparison.enrich(cohort, lookup_df).select(
        "expert_id", "recording_link", "den__enr"
    )
    assert_rows_equal(
        overwritten_df,
        [(1, None, None), (1, None, None), (2, "call", 7), (None, None, None)],
    )
    remapped_df = comparison.enrich(
        cohort, lookup_df, {"recording_link": "example"}
    ).filter("expert_id = 2")
    assert_rows_equal(
        remapped_df.select("recording_link", "example"), [("report", "call")]
    )


def test_restrict_to_cohort_does_not_duplicate_rows_or_match_null_keys(cohort, second):
    assert_rows_equal(
        restrict_to_cohort(second, cohort).select("expert_id"), [(1,), (1,)]
    )


def test_operators_raise_on_missing_columns(cohort, second):
    unflagged_df = comparison.attach_comparison(cohort, second.drop("den"), "x")
    for transform in (comparison.keep_flagged, comparison.promote_metrics):
        with pytest.raises(MissingColumnError):
            transform(unflagged_df, "x")
    with pytest.raises(MissingColumnError, match="x__den"):
        comparison.flag_comparison_outliers(unflagged_df, "x", HIGH_SELECTION)
    with pytest.raises(MissingColumnError, match="x__is_outlier"):
        comparison.flag_distribution(unflagged_df, ["x"])


def test_rejects_unknown_join_type_and_duplicate_comparison_name(cohort, second):
    with pytest.raises(InvalidJobError, match="unknown join"):
        comparison.attach_comparison(cohort, second, "x", how="cross")
    with pytest.raises(InvalidJobError, match="already has"):
        comparison.attach_comparison(
            comparison.attach_comparison(cohort, second, "x"), second, "x"
        )
