"""Streaming jobs that maintain per-customer RFM metrics, reactivations and churn scores."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, inline, lit

from tillroll.functions.arithmetic import cast_to_doubles, sum_if
from tillroll.functions.dates import to_date, days_since
from tillroll.operators import lifecycle
from tillroll.operators.churn_features import CUTOFF, labelled_features
from tillroll.operators.churn_models import fit_logistic, with_score
from tillroll.operators.cleaning import known
from tillroll.sources.increments import get_latest_records, with_version
from tillroll.sources.models import has_model, load_model, publish_model
from tillroll.sources.sales import read_sales, stream_feed_sales, stream_sales
from tillroll.sources.scratch import materialise
from tillroll.sources.tables import Output
from tillroll.streaming.runner import Flow, run_flows
from tillroll.streaming.sightings import (
    get_first_occurrences,
    is_new,
    is_new_line,
    get_first_occurrences_with_history,
)

LIVE_FEATURES = ("recency_days", "frequency", "monetary")

_CUSTOMER = ["customer_id"]
_PURCHASE = ("customer_id", "invoice", "invoice_ts", "amount")


def stream_customer_rfm(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each known customer's recency, frequency and monetary value (RFM) from the feed.

    Recency changes for all customers whenever the feed reaches a new day, so it is computed at read time.
    Anonymous sales are aggregated into one stored row, which counts towards the feed's latest sale date.
    """
    table = Output(spark, output_dir).table("live_customers")
    sales = stream_feed_sales(spark, data_dir).select("line_id", *_PURCHASE)
    totals = _aggregate_customer_totals(
        get_first_occurrences(sales, _CUSTOMER, ["invoice"])
    )
    run_flows(spark, Flow(totals, table, versioned=True), interval=interval)

    customers = get_latest_records(table.read(), _CUSTOMER)
    recency = days_since("last_ts", _get_last_sale_date(customers).scalar())
    return (
        known(customers)
        .withColumn("recency_days", recency)
        .withColumns(cast_to_doubles("monetary"))
    )


def stream_reactivations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a table of customers who reactivated after more than 180 days of inactivity.

    Each customer's purchase dates, from history and the feed, are kept in streaming state, so a late line that
    falls in a gap corrects or retracts a previously published reactivation. Returns the reactivations
    on days with a sale in the feed, with that day's revenue.
    """
    output = Output(spark, output_dir)
    reactivations_table = output.table("comebacks")
    revenue_table = output.table("feed_purchase_days")
    day_key = ["customer_id", "return_date"]

    feed = known(stream_feed_sales(spark, data_dir))
    purchases = feed.select(*_PURCHASE).union(
        stream_sales(spark, data_dir).select(*_PURCHASE)
    )
    dated_sales = feed.select(
        "line_id", "customer_id", to_date().alias("return_date"), "amount"
    )
    daily_revenue = (
        dated_sales.dropDuplicates(["line_id"])
        .groupBy(*day_key)
        .agg(F.sum("amount").alias("revenue"))
    )
    inactivity_flow = Flow(
        lifecycle.silences(purchases), reactivations_table, versioned=True
    )
    run_flows(
        spark,
        inactivity_flow,
        Flow(daily_revenue, revenue_table, versioned=True),
        interval=interval,
    )

    reactivations = get_latest_records(reactivations_table.read(), _CUSTOMER).select(
        "customer_id", inline("silences")
    )
    return reactivations.join(
        get_latest_records(revenue_table.read(), day_key), day_key
    ).withColumns(cast_to_doubles("revenue"))


def stream_churn_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Maintain churn probabilities by applying a model trained once on history to features updated from the feed.

    The feature aggregates are kept in streaming state, and each micro-batch rescores the customers it updates.
    All customers are rescored when the latest sale date advances, since that changes everyone's recency.
    """
    output = Output(spark, output_dir)
    totals_table, scores_table = (
        output.table(f"live_churn/{name}") for name in ("totals", "scores")
    )
    model_dir = output.file("live_churn/model")
    if not has_model(model_dir):
        training_df = materialise(
            labelled_features(read_sales(spark, data_dir), cutoff)
        )
        publish_model(fit_logistic(training_df, LIVE_FEATURES, penalty=0.0), model_dir)
    model = load_model(model_dir)

    def score_customers(customers: DataFrame, last_sale_date: str | None) -> DataFrame:
        recency = days_since("last_ts", lit(last_sale_date).cast("date")).alias(
            "recency_days"
        )
        features = known(customers).select(
            "customer_id", recency, "frequency", col("monetary").cast("double")
        )
        return with_score(features, model)

    def rescore(updated_customers: DataFrame, label: str) -> None:
        scored_date = next(
            (
                load.removeprefix("day#")
                for load in scores_table.loads()
                if load.startswith("day#")
            ),
            None,
        )
        (batch_date,) = _get_last_sale_date(updated_customers).first()
        batch_id = int(label.partition("#")[2])
        if batch_date and batch_date.isoformat() > (scored_date or ""):
            all_scores = score_customers(
                get_latest_records(totals_table.read(), _CUSTOMER),
                batch_date.isoformat(),
            )
            scores_table.replace(
                with_version(all_scores, batch_id), f"day#{batch_date.isoformat()}"
            )
        else:
            scores_table.append(
                with_version(score_customers(updated_customers, scored_date), batch_id),
                label,
            )

    feed = stream_feed_sales(spark, data_dir).select("line_id", *_PURCHASE)
    occurrences = get_first_occurrences_with_history(
        feed, stream_sales(spark, data_dir).select(*_PURCHASE), _CUSTOMER, ["invoice"]
    )
    run_flows(
        spark,
        Flow(
            _aggregate_customer_totals(occurrences),
            totals_table,
            rescore,
            versioned=True,
        ),
        interval=interval,
    )
    return get_latest_records(scores_table.read(), _CUSTOMER)


def _aggregate_customer_totals(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy("customer_id").agg(
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
        count_if(is_new("invoice")).alias("frequency"),
        sum_if(is_new_line(), "amount").alias("monetary"),
    )


def _get_last_sale_date(customers: DataFrame) -> DataFrame:
    return customers.agg(to_date(F.max("last_ts")))
