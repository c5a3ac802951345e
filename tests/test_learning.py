"""Tests for the ML jobs, covering accuracy on held-out data and data leakage."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from kithscope.jobs import learning
from kithscope.operators.learning import (
    automation,
    forecasts,
    hobby_inference,
    logistic,
    recommendations,
)
from kithscope.operators.learning.logistic import AS_OF, fit_logistic
from kithscope.operators.learning.segments import COUNT_COLUMNS
from kithscope.plans.shapes import create_local_df
from kithscope.queries import estimates, sql_parts
from kithscope.queries.dataset import paths, read
from kithscope.sources.sinks import read_summary
from tests.support import assert_rows_equal, run_sql

NETWORK_TABLES = ("user_profiles", "follow_edges", "activity_log")


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    n_positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - n_positives * (n_positives + 1) / 2)
        / n_positives
        / (~labels).sum()
    )


def read_quality_metrics(spark, output_dir) -> dict[str, float]:
    return {
        name: float(value)
        for name, value in read_summary(
            spark, f"{output_dir}/{learning.QUALITY}"
        ).items()
    }


def test_inactivity_forecast_beats_constant_baseline(spark, medium_dir, tmp_path):
    users = learning.forecast_inactivity(
        spark, *paths(medium_dir, *NETWORK_TABLES[::-1]), str(tmp_path)
    ).toPandas()
    auc = area_under_roc(users.risk, users.went_quiet)
    mse = ((users.risk - users.went_quiet) ** 2).mean()
    assert auc >= 0.8 and mse <= 0.8 * users.went_quiet.var(ddof=0)
    metrics = read_quality_metrics(spark, tmp_path)
    assert (metrics["area_under_roc"], metrics["mean_squared_error"]) == pytest.approx(
        (auc, mse)
    )
    assert "log_idle" in learning.load_model(spark, str(tmp_path)).weights


def test_inactivity_forecast_does_not_leak_future_data(spark, odd_dir):
    profiles, follows, activity = read(spark, odd_dir, *NETWORK_TABLES)
    full_data_rows = forecasts.inactivity_forecast(
        activity, follows, profiles
    ).rows.collect()
    history_forecast = forecasts.inactivity_forecast(
        activity.where(col("action_time") < AS_OF),
        follows.where(col("date_of_relation") < AS_OF),
        profiles,
    )
    assert_rows_equal(
        history_forecast.rows.drop("went_quiet"), [row[:2] for row in full_data_rows]
    )
    assert all(0 <= row["risk"] <= 1 for row in full_data_rows)
    reference_sql = """SELECT by_who, max(action_time) < 800000 FROM activity_log WHERE by_who IS NOT NULL
                   GROUP BY 1 HAVING min(action_time) < 800000"""
    assert_rows_equal(
        [(row["by_who"], row["went_quiet"]) for row in full_data_rows],
        run_sql(reference_sql, odd_dir)[1],
    )


def test_follow_back_forecast_ranks_reciprocated_follows_higher(
    spark, medium_dir, tmp_path
):
    input_paths = paths(medium_dir, "follow_edges", "user_profiles")
    pairs = learning.forecast_follow_backs(
        spark, *input_paths, str(tmp_path)
    ).toPandas()
    auc = area_under_roc(pairs.score, pairs.followed_back)
    assert auc >= 0.68 and read_quality_metrics(spark, tmp_path)[
        "area_under_roc"
    ] == pytest.approx(auc)


def test_follow_back_forecast_does_not_leak_future_data(spark, odd_dir):
    profiles, follows = read(spark, odd_dir, *NETWORK_TABLES[:2])
    full_data_rows = forecasts.follow_back_forecast(follows, profiles).rows.collect()
    history_forecast = forecasts.follow_back_forecast(
        follows.where(col("date_of_relation") < AS_OF), profiles
    ).rows
    assert_rows_equal(
        history_forecast.drop("followed_back"), [row[:3] for row in full_data_rows]
    )
    assert all(0 <= row["score"] <= 1 for row in full_data_rows)
    reference_sql = """
    WITH f AS (SELECT id1, id2, min(date_of_relation) AS since FROM follow_edges WHERE id1 <> id2 GROUP BY ALL)
    SELECT f.id1, f.id2, back.since IS NOT NULL FROM f LEFT JOIN f back ON back.id1 = f.id2 AND back.id2 = f.id1
    WHERE f.since < 800000 AND coalesce(back.since >= 800000, true)"""
    assert_rows_equal(
        [(*row[:2], row["followed_back"]) for row in full_data_rows],
        run_sql(reference_sql, odd_dir)[1],
    )


def test_fit_logistic_handles_single_class(spark):
    train_df = spark.range(50).selectExpr(
        "id AS size", "1 AS constant", "true AS outcome"
    )
    model = fit_logistic(train_df, ["size", "constant"], "outcome")
    assert train_df.agg(F.min(model.probability())).first()[0] > 0.9


@pytest.mark.parametrize("overshoots", [False, True])
def test_fit_logistic_with_sample_weights_recovers_observed_rates(
    spark, monkeypatch, overshoots
):
    if overshoots:
        monkeypatch.setattr(logistic, "_WEIGHT_UNIT", 1.0)
    counts = [
        (0, True, 10**7),
        (0, False, 99 * 10**7),
        (1, True, 10**6),
        (1, False, 4 * 10**6),
    ]
    train_df = create_local_df(spark, counts, "kind int, hit boolean, n bigint")
    model = fit_logistic(train_df, ["kind"], "hit", copies="n")
    assert dict(
        train_df.select("kind", model.probability()).collect()
    ) == pytest.approx({0: 0.01, 1: 0.2}, rel=0.05)


def test_hobby_inference_beats_majority_class_baseline(spark, medium_dir, tmp_path):
    predictions = (
        learning.infer_hobbies(
            spark, *paths(medium_dir, *NETWORK_TABLES[:2]), str(tmp_path)
        )
        .dropna()
        .toPandas()
    )
    accuracy = (predictions.actual_hobby == predictions.predicted_hobby).mean()
    metrics = read_quality_metrics(spark, tmp_path)
    baseline_accuracy = predictions.actual_hobby.value_counts(normalize=True).max()
    assert accuracy >= baseline_accuracy + 0.2
    assert (metrics["accuracy"], metrics["baseline_accuracy"]) == pytest.approx(
        (accuracy, baseline_accuracy)
    )


def test_hobby_inference_does_not_leak_held_out_labels(spark, odd_dir):
    profiles, follows = read(spark, odd_dir, *NETWORK_TABLES[:2])
    relabelled_profiles = profiles.withColumn(
        "hobby", when(col("id") % 5 == 0, "knitting").otherwise(col("hobby"))
    )
    predictions = (
        hobby_inference.infer_hobbies(profiles, follows).drop("actual_hobby").collect()
    )
    assert_rows_equal(
        hobby_inference.infer_hobbies(relabelled_profiles, follows).drop(
            "actual_hobby"
        ),
        predictions,
    )
    expected_ids = [
        row["id"]
        for row in profiles.collect()
        if row["id"] % 5 == 0 or not (row["hobby"] or "").strip(" \t")
    ]
    assert sorted(row["id"] for row in predictions) == sorted(expected_ids) and all(
        row["predicted_hobby"] for row in predictions
    )


def _visited_pages_by_user(activity, condition) -> dict[int, set[int]]:
    pages = defaultdict(set)
    for user, page in (
        activity.where(condition).select("by_who", "what_page").dropna().collect()
    ):
        pages[user].add(page)
    return pages


def _assert_full_lists_of_new_pages(rows, history: dict[int, set[int]], k: int) -> None:
    known_pages = set().union(*history.values())
    recs_by_user = defaultdict(dict)
    for user, rank, page in rows:
        recs_by_user[user][rank] = page
    assert set(recs_by_user) <= set(history) and sum(
        map(len, recs_by_user.values())
    ) == len(rows)
    for user, visited in history.items():
        assert sorted(recs_by_user[user]) == list(
            range(1, min(k, len(known_pages - visited)) + 1)
        )
        assert len(set(recs_by_user[user].values()) & (known_pages - visited)) == len(
            recs_by_user[user]
        )


def test_recommendations_beat_popularity_baseline(spark, medium_dir, tmp_path):
    [activity] = read(spark, medium_dir, "activity_log")
    history = _visited_pages_by_user(activity, f"action_time < {AS_OF}")
    holdout = _visited_pages_by_user(activity, f"action_time >= {AS_OF}")
    rows = learning.recommend_pages(
        spark, *paths(medium_dir, "activity_log"), str(tmp_path)
    ).collect()
    _assert_full_lists_of_new_pages(rows, history, 10)
    visitor_counts = Counter(page for pages in history.values() for page in pages)
    popular_pages = sorted(
        visitor_counts, key=lambda page: (-visitor_counts[page], page)
    )
    baseline_recs = {
        user: [page for page in popular_pages if page not in visited][:10]
        for user, visited in history.items()
    }
    baseline_hits = sum(
        page in holdout[user] for user, pages in baseline_recs.items() for page in pages
    )
    hits = sum(page in holdout[user] for user, _, page in rows)
    assert hits >= 1.1 * baseline_hits
    assert read_quality_metrics(spark, tmp_path) == {
        "hits": hits,
        "baseline_hits": baseline_hits,
    }


def test_recommendations_use_only_history_and_fill_top_k_when_possible(spark, odd_dir):
    [activity] = read(spark, odd_dir, "activity_log")
    rows = recommendations.recommend_pages(activity).rows.collect()
    _assert_full_lists_of_new_pages(
        rows, _visited_pages_by_user(activity, f"action_time < {AS_OF}"), 10
    )
    assert_rows_equal(
        recommendations.recommend_pages(activity.where(f"action_time < {AS_OF}")).rows,
        rows,
    )


def test_recommendations_do_not_broadcast_highly_compressed_visits(spark, monkeypatch):
    plans = []
    original_materialize = recommendations.materialize

    def materialize_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_materialize(df)

    monkeypatch.setattr(recommendations, "materialize", materialize_spy)
    original_threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    columns = (
        "id % 100000 AS by_who",
        "-1L - pmod(hash(id), 50000) AS what_page",
        "0L AS action_time",
    )
    assert (
        recommendations.recommend_pages(
            spark.range(300_000).selectExpr(*columns), k=1
        ).rows.count()
        == 100_000
    )
    anti_joins = [
        line for plan in plans for line in plan.splitlines() if "LeftAnti" in line
    ]
    assert anti_joins and not any("Broadcast" in line for line in anti_joins)
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == original_threshold


def test_two_hop_candidates_count_all_pages_of_high_degree_host(spark):
    shared_page = 9000
    visits = [(1, 2), (1, 3), (2, shared_page), (3, shared_page)]
    visits += 2 * (
        [(2, page) for page in range(100, 160)]
        + [(3, page) for page in range(1000, 1600)]
    )
    candidates = recommendations._generate_candidates(
        create_local_df(spark, visits, "by_who long, what_page long"), k=2
    )
    two_hop_candidates = candidates.where(
        "by_who = 1 AND reason = 'visited_by_hosts'"
    ).select("what_page", "strength")
    assert_rows_equal(two_hop_candidates, [(shared_page, 2.0), (100, 1.0)])


def test_segments_are_compact_and_saved_model_scores_new_users(
    spark, medium_dir, odd_dir, tmp_path
):
    model_path = str(tmp_path / "model")
    segmented_df = learning.segment_users(
        spark, *paths(medium_dir, *NETWORK_TABLES), model_path
    )
    users = segmented_df.toPandas()
    features = np.log1p(users[list(COUNT_COLUMNS)].to_numpy(float))
    features /= features.std(axis=0)
    centroids = np.array(
        [features[users.segment == segment].mean(axis=0) for segment in range(6)]
    )
    squared_distances = np.square(features[:, None] - centroids).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == users.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(users)), users.segment].mean()
        <= 0.42 * features.var(axis=0).sum()
    )

    rescored_df = learning.segment_users(
        spark,
        *paths(medium_dir, *NETWORK_TABLES),
        str(tmp_path / "again"),
        model=model_path,
    )
    assert_rows_equal(rescored_df, segmented_df.collect())
    new_users_df = learning.segment_users(
        spark,
        *paths(odd_dir, *NETWORK_TABLES),
        str(tmp_path / "others"),
        model=model_path,
    )
    reference_sql = """
    SELECT id, (SELECT count(*) FROM follow_edges WHERE id2 = id), (SELECT count(*) FROM follow_edges WHERE id1 = id),
           (SELECT count(*) FROM activity_log WHERE by_who = id),
           (SELECT count(*) FROM activity_log WHERE what_page = id)
    FROM user_profiles"""
    assert_rows_equal(
        new_users_df.where("segment BETWEEN 0 AND 5").drop("segment"),
        run_sql(reference_sql, odd_dir)[1],
    )


def test_bot_detection_flags_injected_bots_but_not_humans(spark, medium_dir):
    profiles, follows, activity = read(spark, medium_dir, *NETWORK_TABLES)
    # Two synthetic bots: one polls three pages around the clock, the other crawls 600 pages in a burst.
    poller = spark.range(600).selectExpr(
        "-id - 1", "-1L", "id % 3", "'viewed'", "id * 1500"
    )
    crawler = spark.range(600).selectExpr(
        "-id - 1001", "-2L", "id", "'viewed'", "id * 2"
    )
    # A synthetic human with no profile, whose only activity is 21 views of three pages in one session.
    human = spark.range(21).selectExpr(
        "-id - 2001", "-3L", "id % 3", "'viewed'", "id * 100"
    )
    activity = activity.union(poller).union(crawler).union(human)
    scores = (
        automation.automated_accounts(activity, follows, profiles)
        .toPandas()
        .set_index("by_who")
    )
    assert scores.is_automated[[-1, -2]].all() and scores.is_automated.mean() < 0.01
    assert not scores.is_automated[-3]


def test_bot_scores_cover_all_users_with_activity_and_ignore_duplicates(spark, odd_dir):
    profiles, follows, activity = read(spark, odd_dir, *NETWORK_TABLES)
    scores = automation.automated_accounts(activity, follows, profiles).where(
        "score BETWEEN 0 AND 1"
    )
    reference_sql = """
    SELECT by_who, count(DISTINCT action_id), count(DISTINCT what_page)
    FROM activity_log WHERE by_who IS NOT NULL GROUP BY 1"""
    assert_rows_equal(
        scores.select("by_who", "actions", "distinct_pages"),
        run_sql(reference_sql, odd_dir)[1],
    )


@pytest.mark.parametrize("dataset", ["small_dir", "odd_dir"])
def test_top_pages_exclude_exactly_the_flagged_bots(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    scores = estimates.automated_account_detection(spark, data_dir).collect()
    bot_ids = [row["by_who"] for row in scores if row["is_automated"]]
    reference_sql = f"""
    SELECT row_number() OVER (ORDER BY visits DESC, what_page) AS place, what_page, {sql_parts.profile_label("nick_name")},
           visits, excluded
    FROM (SELECT what_page, count(*) FILTER (by_who IN {bot_ids}) AS excluded, count(*) - excluded AS visits
          FROM activity_log WHERE what_page IS NOT NULL GROUP BY 1)
    LEFT JOIN user_profiles p ON id = what_page WHERE visits > 0 QUALIFY place <= 10"""
    assert bot_ids
    assert_rows_equal(
        estimates.top_pages_without_robots(spark, data_dir),
        run_sql(reference_sql, data_dir)[1],
    )
