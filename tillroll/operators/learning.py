"""Shared helpers for MLlib customer models, and customer clustering."""

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

SEED = 7

ROWS_PER_TASK = 250_000


def build_log_scaling_stages(feature_cols: Sequence[str]) -> list:
    """Build pipeline stages that apply log1p to the columns and standardise them into ``features``.

    Spend and order counts are long-tailed, so a few resellers would otherwise dominate the fit.
    """
    log_exprs = ", ".join(f"log1p({name}) AS log_{name}" for name in feature_cols)
    return [
        SQLTransformer(statement=f"SELECT *, {log_exprs} FROM __THIS__"),
        VectorAssembler(
            inputCols=[f"log_{name}" for name in feature_cols], outputCol="unscaled"
        ),
        StandardScaler(inputCol="unscaled", outputCol="features", withMean=True),
    ]


def repartition_deterministically(customers: DataFrame, row_count: int) -> DataFrame:
    """Repartition by ``customer_id`` and sort within each partition.

    MLlib samples by row position, so a fixed order keeps samples reproducible across runs and task
    retries after executor loss. The partition count is two plus one per ``ROWS_PER_TASK`` customers,
    which also makes the model independent of cluster size.
    """
    return customers.repartition(
        2 + row_count // ROWS_PER_TASK, "customer_id"
    ).sortWithinPartitions("customer_id")


def with_cluster(
    customers: DataFrame, feature_cols: Sequence[str], num_clusters: int = 8
) -> DataFrame:
    """Fit k-means on materialised ``customers`` and add the predicted ``cluster_id``."""
    row_count = customers.count()
    if row_count == 0:
        return customers.withColumn("cluster_id", lit(0))
    # MLlib's block solver fails when there are fewer distinct points than clusters.
    k_means = KMeans(
        k=num_clusters,
        maxIter=50,
        tol=0.01,
        seed=SEED,
        solver="row",
        predictionCol="cluster_id",
    )
    model = Pipeline(stages=[*build_log_scaling_stages(feature_cols), k_means]).fit(
        repartition_deterministically(customers, row_count)
    )
    return model.transform(customers).select(*customers.columns, "cluster_id")
