"""Test fitted models against NumPy reference solutions and known simulated effects."""

import json
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortsmith import DateWindow, Warehouse
from cohortsmith.models import course
from cohortsmith.models.entry_risk import cohort_entry_risk
from cohortsmith.models.logistic import LogisticModel
from cohortsmith.models.propensity import sale_propensity
from cohortsmith.models.segments import segment_experts
from cohortsmith.models.talk_time import expected_talk_time
from cohortsmith.models.uplift import coaching_uplift
from cohortsmith.queries import metrics_sql, models, standard, standard_sql, weekly_sql
from cohortsmith.queries.analysis import pace_outcomes
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_data_folder,
    run_duckdb_query,
    fact,
    collect_rows,
)


def log_loss(labels, probabilities):
    return -np.mean(np.log(np.where(labels == 1, probabilities, 1 - probabilities)))


def compute_min_log_loss(features, labels):
    """Return the log loss of an unpenalised logistic regression fitted by Newton's method."""
    design_matrix = np.column_stack([np.ones(len(labels)), features])
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(25):
        probabilities = 1 / (1 + np.exp(-design_matrix @ weights))
        hessian = design_matrix.T @ (
            design_matrix * (probabilities * (1 - probabilities))[:, None]
        )
        weights += np.linalg.lstsq(hessian, design_matrix.T @ (labels - probabilities))[
            0
        ]
    return log_loss(labels, probabilities)


def test_sale_propensity_scores_every_opportunity(spark, tangled_dir):
    sql = f"""
        SELECT reservation_id, if(min(event_date) <= DATE '2026-03-08', 'train', 'test') AS fold,
            if(max(sale_count) > 0, 1, 0) AS sold
        FROM ({metrics_sql.SALES_ROWS})
        WHERE event_date {standard_sql.THIS_WEEK} AND reservation_id IS NOT NULL
        GROUP BY reservation_id HAVING max(opportunity) > 0"""
    scored_df = models.sale_propensity(spark, tangled_dir).filter(
        "probability BETWEEN 0 AND 1"
    )
    assert_matches_sql(scored_df.drop("probability"), tangled_dir, sql)


def test_sale_propensity_minimises_log_loss_and_beats_baseline_on_test_set(
    spark, tmp_path
):
    tables = Warehouse.from_folder(spark, get_data_folder("sf0.1"))
    fit = sale_propensity(
        tables, standard.THIS_WEEK, date(2026, 3, 8), f"{tmp_path}/model"
    )
    calls_pdf = fit.scored.toArrow().to_pandas()
    train_pdf = calls_pdf[calls_pdf.fold == "train"]
    test_pdf = calls_pdf[calls_pdf.fold == "test"]
    min_loss = compute_min_log_loss(
        train_pdf[standard_sql.SCORED_BEHAVIOURS].to_numpy(), train_pdf.sold.to_numpy()
    )
    assert log_loss(train_pdf.sold, train_pdf.probability) == pytest.approx(
        min_loss, abs=1e-4
    )
    assert fit.test_log_loss == pytest.approx(
        log_loss(test_pdf.sold, test_pdf.probability)
    )
    assert fit.test_log_loss < fit.baseline_log_loss
    saved_metrics = json.loads((tmp_path / "model/_evaluations/1.json").read_text())
    assert list(saved_metrics.values()) == [fit.test_log_loss, fit.baseline_log_loss]


@pytest.mark.parametrize(
    ("examples", "expected"),
    [
        ([], [0.5, 0.5]),
        ([(0, 1), (1, 1)], [1.0, 1.0]),
        ([(0, 0), (1, 0)], [0.0, 0.0]),
        ([(0, 0), (1, 1)], [0.0, 1.0]),
        ([(0, 0), (0, 1), (0, 1), (0, 1)], [0.75, 0.75]),
    ],
)
def test_logistic_model_handles_degenerate_training_data(
    spark, frame, tmp_path, examples, expected
):
    LogisticModel.fit(frame("x int, y int", *examples), ["x"], "y").save(
        spark, f"{tmp_path}/model"
    )
    probability_col = LogisticModel.load(spark, f"{tmp_path}/model").probability()
    actual = [
        value
        for (value,) in collect_rows(frame("x int", (0,), (1,)).select(probability_col))
    ]
    assert actual == pytest.approx(expected, abs=1e-3)


def test_entry_risk_has_correct_labels_and_no_future_data_leakage(
    spark, medium_dir, tmp_path
):
    def fit_entry_risk(tables, name):
        weeks = date(2026, 2, 27), date(2026, 3, 13)
        return cohort_entry_risk(
            tables, standard.SLOWEST_QUARTILE, *weeks, f"{tmp_path}/{name}"
        )

    tables = Warehouse.from_folder(spark, medium_dir)
    fit = fit_entry_risk(tables, "all")
    sql = f"""
        WITH weeks AS (
            SELECT client, expert_id, window_end, max(percentile) AS percentile
            FROM ({weekly_sql.build_rolling_ranks_sql()}) WHERE expert_id IS NOT NULL GROUP BY ALL)
        SELECT a.client, a.expert_id, a.window_end,
            if(a.window_end = DATE '2026-02-27', 'train', 'test') AS fold, a.percentile,
            if(b.percentile >= 0.75, 1, 0) AS selected_later
        FROM weeks a LEFT JOIN weeks b ON a.client = b.client AND a.expert_id = b.expert_id
            AND b.window_end = a.window_end + 14
        WHERE a.window_end IN (DATE '2026-02-27', DATE '2026-03-13')"""
    assert_matches_sql(fit.scored.drop("earlier_percentile", "risk"), medium_dir, sql)

    train_pdf = fit.scored.filter("fold = 'train'").toArrow().to_pandas()
    single_feature_loss = compute_min_log_loss(
        train_pdf.percentile.to_numpy(), train_pdf.selected_later.to_numpy()
    )
    assert (
        log_loss(train_pdf.selected_later, train_pdf.risk) <= single_feature_loss + 1e-4
    )
    assert fit.test_log_loss <= fit.baseline_log_loss + 0.03

    past_facts_df = tables["metric_facts"].filter(
        F.col("metric_date") <= date(2026, 3, 13)
    )
    past_only_fit = fit_entry_risk(tables.bind(metric_facts=past_facts_df), "early")
    risk_cols = ("client", "expert_id", "window_end", "risk")
    assert_rows_equal(
        past_only_fit.scored.select(*risk_cols), collect_rows(fit.scored, *risk_cols)
    )


def test_expected_talk_time_matches_dense_least_squares(spark, tangled_dir):
    sql = f"""
        SELECT {standard_sql.build_canonical_id_sql("answering_id")}, lower(routing_key), hour(segstart),
            ln(talk_sec)
        FROM call_segments
        WHERE direction = 'inbound' AND talk_sec BETWEEN 1 AND 28800
            AND routing_key IS NOT NULL AND segstart IS NOT NULL"""
    experts, routing_keys, hours, target = map(
        np.array, zip(*collect_rows(run_duckdb_query(tangled_dir, sql)))
    )
    design_matrix = (
        np.hstack(
            [values[:, None] == np.unique(values) for values in (routing_keys, hours)]
        )
        * 1.0
    )
    fitted = design_matrix @ np.linalg.lstsq(design_matrix, target)[0]
    expert_masks = {expert: experts == expert for expert in set(experts)}
    assert_rows_equal(
        models.expected_talk_time(spark, tangled_dir),
        [
            (expert, int(mask.sum()), target[mask].mean(), fitted[mask].mean())
            for expert, mask in expert_masks.items()
        ],
    )


def test_talk_time_handles_collinear_routing_keys_and_hours(warehouse, tmp_path):
    segments = [
        {
            "answering_id": str(hour),
            "routing_key": f"key {hour}",
            "direction": "inbound",
            "segstart": datetime(2026, 3, 8, hour),
            "talk_sec": 100 * hour,
        }
        for hour in (1, 2, 2, 3)
    ]
    result_df = expected_talk_time(
        warehouse(call_segments=segments)["call_segments"], str(tmp_path)
    )
    assert_rows_equal(
        result_df.select("expert_id", "expected_log"),
        collect_rows(result_df, "expert_id", "actual_log"),
    )


def test_segments_converge_near_best_of_ten_kmeans_restarts(
    spark, medium_dir, tmp_path
):
    segments_pdf = (
        models.expert_segments(spark, medium_dir, str(tmp_path)).toArrow().to_pandas()
    )
    points = segments_pdf.filter(like="_pct").to_numpy()
    actual_labels = segments_pdf.segment.to_numpy()

    def compute_squared_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def compute_kmeans_cost(seed):
        labels = np.random.default_rng(seed).integers(5, size=len(points))
        for _ in range(100):
            labels = compute_squared_distances(labels).argmin(axis=1)
        return compute_squared_distances(labels).min(axis=1).sum()

    assert set(actual_labels) == set(range(5))
    assert (
        np.mean(
            compute_squared_distances(actual_labels).argmin(axis=1) == actual_labels
        )
        >= 0.99
    )
    assert compute_squared_distances(actual_labels).min(axis=1).sum() <= 1.25 * min(
        map(compute_kmeans_cost, range(10))
    )
    sizes_df = spark.read.parquet(f"{tmp_path}/segment_centres").select(
        "segment", "experts"
    )
    assert_rows_equal(sizes_df, enumerate(np.bincount(actual_labels).tolist()))


@pytest.mark.parametrize("distinct", [0, 1, 5, 6])
def test_assigns_one_segment_per_distinct_point_up_to_k(frame, tmp_path, distinct):
    points = [
        (float(x), 0.5) for x in range(distinct) for _ in range(1 + 40 * (x == 0))
    ]
    profiles_df = frame("x double, y double", *points, (None, 0.5))
    assignments = set(
        collect_rows(
            segment_experts(profiles_df, ["x", "y"], f"{tmp_path}/c"), "x", "segment"
        )
    )
    assert len(assignments) == distinct
    assert {segment for _, segment in assignments} == set(range(min(distinct, 5)))


def test_uplift_recovers_simulated_effect_despite_regression_to_mean(frame):
    rng = np.random.default_rng(7)
    num_experts = 20_000
    effects = {"a": 0.0, "b": -80.0}
    rows = []
    for client, effect in effects.items():
        skill = rng.normal(2000, 150, num_experts)
        before = skill + rng.normal(0, 150, num_experts)
        percentile = (before.argsort().argsort() + 1) / num_experts
        after = skill + rng.normal(0, 150, num_experts) + effect * (percentile >= 0.75)
        observations = zip(percentile.tolist(), before.tolist(), after.tolist())
        rows += [
            (client, pct, pct >= 0.75, pre, 1, post, 1)
            for pct, pre, post in observations
        ]
    schema = """
        client string, percentile double, in_cohort boolean, before_num double, before_den int,
        after_num double, after_den int"""
    outcomes_df = frame(schema, *rows, ("lone", 1.0, True, 5.0, 1, 4.0, 1))
    outcomes_df = outcomes_df.withColumn("calc", F.col("before_num"))

    estimates = {
        row.client: row for row in coaching_uplift(outcomes_df, cut=0.75).collect()
    }
    for client, effect in effects.items():
        assert (
            abs(estimates[client].uplift - effect)
            < 3 * estimates[client].std_error
            < 30
        )
        assert estimates[client].regression_to_mean < -100
    assert (
        estimates["lone"].picked,
        estimates["lone"].others,
        estimates["lone"].uplift,
    ) == (1, 0, None)


def test_uplift_matches_linear_regression_discontinuity(spark, medium_dir):
    outcomes_pdf = (
        pace_outcomes(Warehouse.from_folder(spark, medium_dir)).toArrow().to_pandas()
    )
    outcomes_pdf["change"] = outcomes_pdf.eval(
        "after_num / after_den - before_num / before_den"
    )
    estimates = models.coaching_uplift(spark, medium_dir).dropna().collect()
    assert estimates
    for row in estimates:
        client_pdf = outcomes_pdf[outcomes_pdf.client == row.client]
        treated_pdf, control_pdf = (
            client_pdf[client_pdf.in_cohort],
            client_pdf[~client_pdf.in_cohort],
        )
        cutoff = (treated_pdf.calc.min() + control_pdf.calc.max()) / 2
        near_cutoff = [
            pdf[abs(pdf.percentile - 0.75) <= 0.2] for pdf in (treated_pdf, control_pdf)
        ]
        treated_pred, control_pred = (
            np.polyval(np.polyfit(pdf.calc, pdf.change, 1), cutoff)
            for pdf in near_cutoff
        )
        assert row.uplift == pytest.approx(treated_pred - control_pred)
        assert row.naive_change == pytest.approx(
            treated_pdf.change.mean() - control_pdf.change.mean()
        )


def test_course_effect_is_recovered_despite_selection_bias(warehouse):
    rng = np.random.default_rng(3)
    num_experts = 4_000
    course_window = DateWindow("2026-03-28", "2026-04-03")
    skill = rng.normal(7.5, 0.1, num_experts)
    baseline, before, after = (
        skill + rng.normal(0, 0.1, num_experts) for _ in range(3)
    )
    is_attendee = (before > np.quantile(before, 0.75)) & (rng.random(num_experts) < 0.7)
    days = [date(2026, 3, 1), date(2026, 3, 27), date(2026, 4, 4)]
    facts = [
        fact(
            str(expert),
            round(100 * np.exp(log_value)),
            100,
            metric=metric,
            metric_date=day,
        )
        for metric, multiplier in [("Pace", 0.9), ("Placebo", 1.0)]
        for day, log_values in zip(
            days, (baseline, before, after + np.log(multiplier) * is_attendee)
        )
        for expert, log_value in enumerate(log_values)
    ]
    facts += [fact("1", 5, metric="lone", metric_date=day) for day in days]
    sessions = [
        (i, str(i), course_window.end, "HELD" if attended else "missed", "pace ")
        for i, attended in enumerate(is_attendee)
    ]
    tables = warehouse(metric_facts=facts, coaching_sessions=sessions * 2)
    attendees_df = course.attendees(tables["coaching_sessions"], "Pace", course_window)
    estimates = {
        row.metric: row
        for row in course.course_effect(
            tables["metric_facts"], attendees_df, course_window
        ).collect()
    }
    for metric, effect in [("pace", -0.1), ("placebo", 0.0)]:
        assert estimates[metric].attended == is_attendee.sum()
        assert (
            estimates[metric].low - 0.005
            < effect
            < estimates[metric].high + 0.005
            < effect + 0.03
        )
        assert estimates[metric].naive_effect < effect - 0.05
    assert estimates["lone"].effect is None
