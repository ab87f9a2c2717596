"""Test churn models for data leakage, agreement with reference implementations and holdout accuracy."""

import os
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext
from pyspark.sql.functions import col, expr

from tests.support.awkward_shop import generate_edge_case_tables
from tests.support.compare import assert_same_rows, to_sorted_rows, run_duckdb
from tests.support.jobs import REFERENCE_SQL
from tests.support.tables import append_input_files, line, create_sales_df
from tillroll.operators import churn_features, churn_models, evaluation, learning
from tillroll.operators.churn_features import BASIC_FEATURES, CUTOFF, MODEL_FEATURES
from tillroll.plans import churn
from tillroll.plans.shared_sql import FEED_SALES
from tillroll.sources.models import has_model, load_model
from tillroll.streaming import customers
from tillroll.validation import ValidationError

# How far a model's AUC may fall below the baseline that ranks customers by recency alone.
AUC_MARGIN = 0.02


def pairwise_auc(
    pdf: pd.DataFrame, score_col: str, label_col: str = "churned"
) -> float:
    positive_scores, negative_scores = (
        pdf.loc[pdf[label_col] == label, score_col].to_numpy() for label in (1, 0)
    )
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


def fit_newton_logistic(
    features: pd.DataFrame, labels: pd.Series, penalty: float
) -> np.ndarray:
    """Return the intercept and coefficients that minimise the summed log loss; the L2 penalty excludes the intercept."""
    design = np.column_stack([np.ones(len(features)), features])
    ridge = np.diag([0.0] + [penalty] * features.shape[1])
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (probabilities - labels.to_numpy()) + ridge @ weights
        weights -= np.linalg.solve(
            (design.T * probabilities * (1 - probabilities)) @ design + ridge, gradient
        )
    return weights


def query_by_customer(shop: str, job_name: str) -> pd.DataFrame:
    return (
        run_duckdb(shop, REFERENCE_SQL[job_name])
        .to_pandas()
        .set_index("customer_id")
        .sort_index()
    )


@pytest.fixture(scope="module")
def members(habit_shop) -> pd.DataFrame:
    return query_by_customer(habit_shop, "churn_training_frame")


def test_auc_gives_half_credit_for_ties(spark):
    scored_df = spark.createDataFrame(
        [(0.9, 1), (0.5, 1), (0.5, 0), (0.1, 0)], "churn_score double, churned int"
    )
    assert to_sorted_rows(evaluation.auc(scored_df)) == [(2, 2, 0.875)]
    assert to_sorted_rows(evaluation.auc(scored_df.where("churned = 1"))) == [
        (2, 0, None)
    ]


def test_leakage_check_detects_customers_filtered_on_future_sales(spark):
    sales_df = create_sales_df(
        spark,
        [
            line(1, customer=1),
            line(2, customer=2),
            line(3, customer=2, at="2025-07-01"),
        ],
    )

    def build_repeat_buyer_features(df, cutoff):
        repeat_buyers_df = df.groupBy("customer_id").count().where(col("count") > 1)
        return churn_features.labelled_features(df, cutoff).join(
            repeat_buyers_df, "customer_id", "left_semi"
        )

    with pytest.raises(ValidationError, match="depend on sales"):
        churn_features.check_no_leak(
            build_repeat_buyer_features(sales_df, CUTOFF),
            build_repeat_buyer_features,
            sales_df,
            CUTOFF,
        )


def test_rows_on_or_after_cutoff_do_not_affect_population_or_scores(
    spark, awkward_shop, data_dir
):
    past_lines = [
        row
        for row in generate_edge_case_tables()["invoice_lines"]
        if row["invoice_ts"] < datetime(2025, 6, 1)
    ]
    future_lines = [
        line(9000 + n, customer=n, quantity=500, at="2025-06-01") for n in range(200)
    ]
    original_df, modified_df = (
        churn.churn_backtest(spark, shop, cutoffs=[date(2024, 12, 1), CUTOFF]).drop(
            "churned"
        )
        for shop in (
            awkward_shop,
            append_input_files(data_dir, invoice_lines=past_lines + future_lines),
        )
    )
    assert_same_rows(modified_df, original_df)


def test_backtest_rejects_cutoffs_closer_than_label_window(spark, small_shop):
    with pytest.raises(ValueError, match="apart"):
        churn.churn_backtest(spark, small_shop, cutoffs=[date(2024, 12, 2), CUTOFF])


def test_both_models_are_evaluated_on_same_holdout_set(
    spark, habit_shop, members, output
):
    result = (
        churn.churn_prediction(spark, habit_shop, output.path)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )
    holdout = members[members["is_test"]]
    assert result["churned"].equals(holdout["churned"])

    aucs = dict(
        to_sorted_rows(output.table("churn_model_comparison").read(), "model", "auc")
    )
    thresholds = (
        churn.churn_threshold_report(spark, habit_shop)
        .toPandas()
        .set_index(["model", "threshold"])
    )
    for model in churn.MODELS:
        assert set(result[f"{model}_auc"]) == {aucs[model]}
        assert aucs[model] == pytest.approx(pairwise_auc(result, f"{model}_score"))
        assert aucs[model] > pairwise_auc(holdout, "recency_days") - AUC_MARGIN
        flagged = result.loc[result[f"{model}_score"] >= 0.5, "churned"]
        assert list(
            thresholds.loc[(model, 0.5), ["flagged_count", "precision", "recall"]]
        ) == pytest.approx(
            [len(flagged), flagged.mean(), flagged.sum() / result["churned"].sum()]
        )
    assert set(result["best_model"]) == {max(churn.MODELS, key=aucs.get)}


def test_single_class_training_set_falls_back_to_base_rate(spark, data_dir):
    shop = append_input_files(
        data_dir, invoice_lines=[line(n, customer=n) for n in (1, 2, 5)]
    )
    assert to_sorted_rows(churn.churn_prediction(spark, shop)) == [
        (5, 1, 0.75, 0.75, None, None, "logistic")
    ]
    assert to_sorted_rows(churn.churn_logistic_fit(spark, shop)) == []


@pytest.mark.parametrize("shop_name", ["sample_shop", "awkward_shop"])
def test_logistic_fit_matches_newtons_method(spark, request, shop_name):
    shop = request.getfixturevalue(shop_name)
    training = query_by_customer(shop, "churn_training_frame").query("not is_test")
    log_features = np.log1p(training[list(BASIC_FEATURES)])
    weights = fit_newton_logistic(
        (log_features - log_features.mean()) / log_features.std(ddof=0),
        training["churned"],
        penalty=1,
    )
    assert {
        term: tuple(values)
        for term, *values in to_sorted_rows(churn.churn_logistic_fit(spark, shop))
    } == {
        term: (pytest.approx(np.exp(weight), rel=1e-11), len(training))
        for term, weight in zip(["intercept", *BASIC_FEATURES], weights, strict=True)
    }


def test_cross_validation_scores_each_customer_once_per_depth(
    spark, habit_shop, members
):
    result = churn.churn_forest_tuning(spark, habit_shop, depths=[1, 4]).toPandas()
    assert (result["fold"] == result["customer_id"] % 5).all()
    for _, scores in result.groupby("max_depth"):
        assert sorted(scores["customer_id"]) == list(members.index)
        assert list(scores["cv_auc"].unique()) == [
            pytest.approx(pairwise_auc(scores, "churn_score"))
        ]
    assert result["is_best"].equals(result["cv_auc"] == result["cv_auc"].max())
    assert result["cv_auc"].max() > pairwise_auc(members, "recency_days") - AUC_MARGIN


def test_backtest_writes_auc_per_cutoff(spark, habit_shop, members, output):
    result = churn.churn_backtest(spark, habit_shop, output.path).toPandas()
    aucs = {
        cutoff: pairwise_auc(scores, "churn_score")
        for cutoff, scores in result.groupby("cutoff_date")
    }
    assert list(aucs) == list(churn.BACKTEST_CUTOFFS[1:])
    assert dict(
        to_sorted_rows(output.table("churn_backtest_auc").read(), "cutoff_date", "auc")
    ) == pytest.approx(aucs)
    assert aucs[CUTOFF] > pairwise_auc(members, "recency_days") - AUC_MARGIN


def test_saved_model_predicts_inactivity_in_feed(spark, habit_shop, output):
    assert not has_model(output.file("churn_model"))
    result = churn.churn_score_customers(spark, habit_shop, output.path).toPandas()
    assert "StandardScalerModel" in [
        type(stage).__name__ for stage in load_model(output.file("churn_model")).stages
    ]

    current_rfm = query_by_customer(habit_shop, "rfm_segmentation")
    ranked = result.join(current_rfm, on="customer_id").sort_values(
        ["churn_score", "customer_id"], ascending=[False, True]
    )
    active_ids = run_duckdb(
        habit_shop, f"WITH {FEED_SALES} SELECT customer_id FROM feed_sales"
    )[0].to_pylist()
    assert list(ranked["risk_rank"]) == list(range(1, len(current_rfm) + 1))
    assert (ranked["silent_in_feed"] == ~ranked["customer_id"].isin(active_ids)).all()
    model_auc, recency_auc = (
        pairwise_auc(ranked, name, "silent_in_feed")
        for name in ("churn_score", "recency_days")
    )
    assert model_auc > recency_auc - AUC_MARGIN


def test_top_deciles_capture_most_churners(spark, habit_shop, members):
    gains = churn.churn_gains_table(spark, habit_shop).toPandas().sort_values("decile")
    holdout = members[members["is_test"]]
    assert list(gains["customer_count"]) == [
        len(group) for group in np.array_split(holdout.index, 10)
    ]
    assert list(gains["captured_share"]) == pytest.approx(
        gains["churn_count"].cumsum() / holdout["churned"].sum()
    )
    assert gains["mean_score"].is_monotonic_decreasing
    assert gains["churn_count"].head(3).sum() > 2 * gains["churn_count"].tail(3).sum()


def test_churn_drivers_identify_known_predictive_feature(spark, data_dir):
    # All customers have the same first purchase. Only those who last bought in May buy again, so recency is the true signal.
    lines = [line(n, customer=n, at="2023-01-01") for n in range(200)]
    lines += [
        line(1000 + n, customer=n, at="2025-05-25" if n % 2 else "2025-03-05")
        for n in range(200)
    ]
    lines += [line(2000 + n, customer=n, at="2025-07-01") for n in range(1, 200, 2)]
    drivers = churn.churn_drivers(
        spark, append_input_files(data_dir, invoice_lines=lines)
    ).toPandas()

    assert set(drivers.query("driver_rank == 1")["feature"]) == {"recency_days"}
    for model in churn.MODELS:
        ranking = drivers[drivers["scope"] == model]
        assert (sorted(ranking["feature"]), ranking["weight"].sum()) == (
            sorted(MODEL_FEATURES),
            pytest.approx(1),
        )
    at_risk = drivers[drivers["scope"] == "customer"]
    assert set(at_risk["customer_id"]) == set(range(0, 200, 2))
    assert at_risk["churn_score"].min() >= churn_models.HIGH_RISK_THRESHOLD


def test_streaming_scores_match_unpenalised_fit_on_current_features(
    spark, habit_shop, members
):
    result = (
        customers.stream_churn_scores(spark, habit_shop)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )
    totals = query_by_customer(habit_shop, "upsert_customer_totals")
    assert result["frequency"].equals(totals["order_count"])
    assert np.allclose(result["monetary"], totals["revenue"])
    (last_day,) = run_duckdb(
        habit_shop, f"WITH {FEED_SALES} SELECT max(day) FROM feed_sales"
    )[0].to_pylist()
    assert list(result["recency_days"]) == [
        (last_day - last_ts.date()).days + 1 for last_ts in totals["last_ts"]
    ]

    features = list(customers.LIVE_FEATURES)
    intercept, *weights = fit_newton_logistic(
        np.log1p(members[features]), members["churned"], penalty=0
    )
    expected = 1 / (1 + np.exp(-intercept - np.log1p(result[features]) @ weights))
    assert np.allclose(result["churn_score"], expected, atol=0.002)


def test_scores_are_calibrated_on_large_holdout_set(spark):
    gains = churn.churn_gains_table(
        spark, f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    ).toPandas()
    assert gains["customer_count"].sum() >= 1000
    assert (
        gains["mean_score"] - gains["churn_count"] / gains["customer_count"]
    ).abs().mean() <= 0.08


def test_models_do_not_depend_on_the_number_of_cores(spark, monkeypatch):
    def fit_and_score(cores: int) -> list[tuple]:
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        df = spark.range(26_000, numPartitions=cores).selectExpr(
            "id AS customer_id", "pmod(hash(id), 997) AS a", "pmod(hash(-id), 89) AS b"
        )
        df = df.withColumn("churned", expr("int(a + customer_id % 500 > 700)"))
        clustered_df = learning.with_cluster(df, ["a", "b"])
        return to_sorted_rows(
            churn_models.with_score(
                clustered_df, churn_models.fit_forest(df, ["a", "b"])
            )
        )

    assert fit_and_score(2) == fit_and_score(5)


def test_combined_fit_matches_separate_fits_and_releases_cache(spark):
    columns = (
        "id AS customer_id",
        "id % 17 AS a",
        "id % 5 AS b",
        "int(id % 17 + id % 7 > 11) AS churned",
    )
    df = spark.range(600, numPartitions=3).selectExpr(*columns)
    features = ["a", "b"]
    separate_models = churn_models.fit_logistic(df, features), churn_models.fit_forest(
        df, features
    )
    for model_pair in zip(
        separate_models, churn_models.fit_logistic_and_forest(df, features), strict=True
    ):
        scores = [
            dict(
                to_sorted_rows(
                    churn_models.with_score(df, model), "customer_id", "churn_score"
                )
            )
            for model in model_pair
        ]
        assert scores[1] == pytest.approx(scores[0])
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
