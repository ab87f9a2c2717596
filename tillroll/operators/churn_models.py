"""Train, apply and explain the churn models.

Training makes many passes over its input, so the input should be materialised. Each model is an
MLlib pipeline that includes its own feature scaling.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial, reduce
from itertools import chain

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    arrays_zip,
    avg,
    col,
    count,
    desc,
    exp,
    expr,
    inline,
    lit,
    struct,
    transform,
)

from tillroll.functions.arithmetic import share_of_total, total
from tillroll.operators.churn_features import FOLDS, MODEL_FEATURES, fold
from tillroll.operators.learning import (
    SEED,
    repartition_deterministically,
    build_log_scaling_stages,
)
from tillroll.operators.ordering import top_per_group
from tillroll.operators.spines import single_row_df
from tillroll.session import run_concurrently
from tillroll.sources.scratch import materialise

L2_PENALTY = 1.0

# Newton's method converges quadratically, so a step this small leaves only rounding error.
NEWTON_TOLERANCE = 1e-7
MAX_NEWTON_STEPS = 10

FOREST_TREES = 20
FOREST_DEPTH = 5
MIN_LEAF_CUSTOMERS = 10
HIGH_RISK_THRESHOLD = 0.7


def fit_logistic(
    train_df: DataFrame,
    features: Sequence[str] = MODEL_FEATURES,
    penalty: float = L2_PENALTY,
) -> PipelineModel:
    """Fit an L2-regularised logistic regression to log-scaled features.

    Minimises the summed loss plus ``penalty`` times half the sum of the squared coefficients, with
    coefficients expressed per population standard deviation.
    """
    return _fit_pipelines(train_df, partial(_logistic_stages, features, penalty))[0]


def fit_forest(
    train_df: DataFrame,
    features: Sequence[str] = MODEL_FEATURES,
    max_depth: int = FOREST_DEPTH,
) -> PipelineModel:
    """Fit a random forest. Tree splits are scale-invariant, so the features need no scaling."""
    return _fit_pipelines(train_df, partial(_forest_stages, features, max_depth))[0]


def fit_logistic_and_forest(
    train_df: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> list[PipelineModel]:
    """Fit the ``fit_logistic`` and ``fit_forest`` models, counting and shuffling the training data only once."""
    return _fit_pipelines(
        train_df,
        partial(_logistic_stages, features, L2_PENALTY),
        partial(_forest_stages, features, FOREST_DEPTH),
    )


def with_score(
    customers: DataFrame, model: PipelineModel, output_col: str = "churn_score"
) -> DataFrame:
    """Add each customer's predicted churn probability."""
    return model.transform(customers).select(
        *customers.columns, _churn_probability().alias(output_col)
    )


def compute_odds_ratios(train_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the churn odds ratio per standard deviation of each log-scaled feature, fitted to convergence."""
    model = fit_logistic(train_df, features)
    spark = train_df.sparkSession
    classifier = model.stages[-1]
    if not isinstance(classifier, LogisticRegressionModel):
        return spark.createDataFrame(
            [], "term string, odds_ratio double, train_count bigint"
        )

    customer_count = train_df.count()
    stddev_correction = math.sqrt((customer_count - 1) / customer_count)
    scaled = transform(
        vector_to_array(col("features")), lambda value: value / stddev_correction
    )
    design_matrix = materialise(
        model.transform(train_df).select(
            "churned", array_prepend(scaled, 1.0).alias("x")
        )
    )
    weights = np.append(
        classifier.intercept, classifier.coefficients.toArray() * stddev_correction
    )
    for _ in range(MAX_NEWTON_STEPS):
        step = _compute_newton_step(design_matrix, weights)
        weights -= step
        if np.abs(step).max() < NEWTON_TOLERANCE:
            break
    ratios = _create_named_values_df(
        spark, ["intercept", *features], np.exp(weights)
    ).toDF("term", "odds_ratio")
    return ratios.withColumn("train_count", lit(customer_count).cast("bigint"))


def compute_out_of_fold_scores(df: DataFrame, depths: Sequence[int]) -> DataFrame:
    """Score every customer at each depth with a random forest trained on the other folds."""

    def score_fold(holdout_fold: int) -> list[DataFrame]:
        stage_builders = [
            partial(_forest_stages, MODEL_FEATURES, depth) for depth in depths
        ]
        return [
            with_score(df.filter(fold() == holdout_fold), model).withColumn(
                "max_depth", lit(depth)
            )
            for depth, model in zip(
                depths,
                _fit_pipelines(df.filter(fold() != holdout_fold), *stage_builders),
                strict=True,
            )
        ]

    fold_scores = run_concurrently(
        df.sparkSession,
        [partial(score_fold, holdout_fold) for holdout_fold in range(FOLDS)],
    )
    scored = reduce(DataFrame.unionByName, chain.from_iterable(fold_scores))
    return scored.select(
        "customer_id", "max_depth", fold().alias("fold"), "churned", "churn_score"
    )


def explain_models(
    customers: DataFrame,
    logistic: PipelineModel,
    forest: PipelineModel,
    top_n: int = 3,
    risk_threshold: float = HIGH_RISK_THRESHOLD,
) -> DataFrame:
    """Return global and per-customer explanations for two models fitted to ``MODEL_FEATURES``.

    Rows with ``scope`` 'forest' or 'logistic' rank the features by normalised importance: impurity
    decrease for the forest, mean absolute contribution for the regression. Rows with scope 'customer'
    list the ``top_n`` features that most increase a high-risk customer's log-odds relative to an
    average customer. Constant fallback models produce no rows.
    """
    spark = customers.sparkSession
    explanations = spark.createDataFrame(
        [],
        "scope string, customer_id bigint, churn_score double, driver_rank int, "
        "feature string, feature_value double, weight double",
    )
    if not isinstance(logistic.stages[-1], LogisticRegressionModel):
        return explanations

    contributions = _compute_log_odds_contributions(customers, logistic)
    importances = forest.stages[-1].featureImportances.toArray()
    weights_by_scope = {
        "forest": _create_named_values_df(spark, MODEL_FEATURES, importances).toDF(
            "feature", "weight"
        ),
        "logistic": contributions.groupBy("feature")
        .agg(avg(F.abs("weight")).alias("weight"))
        .withColumn("weight", share_of_total("weight")),
        "customer": contributions.filter(
            (col("churn_score") >= risk_threshold) & (col("weight") > 0)
        ),
    }
    for scope, weights in weights_by_scope.items():
        group_cols, limit = (
            (["customer_id"], top_n)
            if scope == "customer"
            else ([], len(MODEL_FEATURES))
        )
        ranked = top_per_group(
            weights, "driver_rank", [desc("weight"), "feature"], group_cols, limit
        )
        explanations = explanations.unionByName(
            ranked.withColumn("scope", lit(scope)), allowMissingColumns=True
        )
    return explanations


def _logistic_stages(features: Sequence[str], penalty: float, customers: int) -> list:
    # MLlib averages the loss and scales by the sample standard deviation.
    reg_param = penalty * (customers - 1) / customers**2
    classifier = LogisticRegression(
        labelCol="churned", regParam=reg_param, tol=1e-5, maxIter=200
    )
    return [*build_log_scaling_stages(features), classifier]


def _forest_stages(features: Sequence[str], max_depth: int, _customers: int) -> list:
    forest = RandomForestClassifier(
        labelCol="churned",
        numTrees=FOREST_TREES,
        maxDepth=max_depth,
        minInstancesPerNode=MIN_LEAF_CUSTOMERS,
        seed=SEED,
    )
    return [VectorAssembler(inputCols=list(features), outputCol="features"), forest]


def _fit_pipelines(
    train_df: DataFrame, *stage_builders: Callable[[int], list]
) -> list[PipelineModel]:
    """Fit one pipeline per stage builder, falling back to the smoothed churn rate if either class is missing."""
    customer_count, churner_count = train_df.agg(count("*"), total("churned")).first()
    if churner_count in (0, customer_count):
        rate = (churner_count + 1) / (customer_count + 2)
        constant = SQLTransformer(
            statement=f"SELECT *, {1 - rate}D AS stays, {rate}D AS leaves FROM __THIS__"
        )
        assembler = VectorAssembler(
            inputCols=["stays", "leaves"], outputCol="probability"
        )
        return [PipelineModel([constant, assembler]) for _ in stage_builders]
    # Declaring the two classes in the label metadata saves MLlib a pass to count them.
    labelled = train_df.withMetadata(
        "churned", {"ml_attr": {"type": "nominal", "num_vals": 2}}
    )
    # Caching preserves the partitioning, unlike writing a table, and lost partitions are recomputed.
    repartitioned = repartition_deterministically(labelled, customer_count).persist()
    try:
        repartitioned.count()
        fit_jobs = [
            partial(Pipeline(stages=build_stages(customer_count)).fit, repartitioned)
            for build_stages in stage_builders
        ]
        return run_concurrently(train_df.sparkSession, fit_jobs)
    finally:
        repartitioned.unpersist()


def _compute_newton_step(design_matrix: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Compute a Newton step, aggregating the gradient and Hessian in one pass.

    MLlib stops once the loss plateaus, before the coefficients reach full precision.
    """
    terms = range(len(weights))
    log_odds = sum(col("x")[term] * float(weights[term]) for term in terms)
    gradient_exprs = [expr(f"sum(x[{term}] * (chance - churned))") for term in terms]
    hessian_exprs = [
        expr(f"sum(x[{row}] * x[{column}] * chance * (1 - chance))")
        for row in terms
        for column in terms
    ]
    sums = design_matrix.withColumn("chance", 1 / (1 + exp(-log_odds))).agg(
        array(*gradient_exprs), array(*hessian_exprs)
    )
    gradient, hessian = sums.first()
    ridge = np.diag([L2_PENALTY if term else 0.0 for term in terms])
    return np.linalg.solve(
        np.reshape(hessian, ridge.shape) + ridge, gradient + ridge @ weights
    )


def _create_named_values_df(
    spark: SparkSession, names: Sequence[str], values: np.ndarray
) -> DataFrame:
    return single_row_df(spark).select(
        inline(arrays_zip(lit(list(names)), lit(values.tolist())))
    )


def _churn_probability() -> Column:
    return vector_to_array(col("probability"))[1]


def _compute_log_odds_contributions(
    customers: DataFrame, logistic: PipelineModel
) -> DataFrame:
    """Return one row per customer and feature. A customer's weights plus the intercept sum to their log-odds."""
    scaled = vector_to_array(col("features"))
    coefficients = logistic.stages[-1].coefficients
    contributions = [
        struct(
            lit(name).alias("feature"),
            col(name).cast("double").alias("feature_value"),
            (scaled[index] * float(coefficients[index])).alias("weight"),
        )
        for index, name in enumerate(MODEL_FEATURES)
    ]
    scored = logistic.transform(customers).withColumn(
        "churn_score", _churn_probability()
    )
    return scored.select("customer_id", "churn_score", inline(array(*contributions)))
