"""Persisted per-customer totals, updated incrementally as new sales arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit

from tillroll.operators.customers import aggregate_customer_orders
from tillroll.sources.increments import (
    INITIAL_LOAD,
    accumulate_totals,
    append_with_new_flag,
    get_latest_records,
)
from tillroll.sources.tables import Output

# Invoice numbers increase over time, so storing orders by invoice means each load overlaps few existing orders.
_ORDER_KEY = ("invoice", "customer_id")
_NON_ADDITIVE_AGGREGATES = {
    "first_ts": F.min,
    "last_ts": F.max,
    "in_history": F.max,
    "in_feed": F.max,
}


class CustomerLedger:
    """Maintains a per-customer ``totals`` table and an ``orders`` table of previously processed orders.

    ``orders`` deduplicates the order count when an invoice's lines span multiple loads. Anonymous sales are
    aggregated under a null customer ID, so the totals also capture the timestamp of the latest sale overall.
    """

    INPUT = ("customer_id", "invoice", "invoice_ts", "amount")

    def __init__(self, output: Output):
        self.totals = output.table("customer_totals")
        self.orders = output.table("customer_orders")

    def current(self) -> DataFrame:
        """Return each customer's totals as of the latest load."""
        return get_latest_records(self.totals.read(), ["customer_id"])

    def start_from(self, historical_sales: DataFrame) -> None:
        """Run the initial load from historical sales, unless it has already been applied."""
        self.add(historical_sales, INITIAL_LOAD)

    def add(self, sales: DataFrame, load: str) -> DataFrame:
        """Merge a load into the totals and return the changed rows. ``sales`` must not overlap any other load."""
        flagged_orders = append_with_new_flag(
            self.orders, aggregate_customer_orders(sales), _ORDER_KEY, load
        )
        increments = flagged_orders.groupBy("customer_id").agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            count_if("is_new").alias("order_count"),
            F.sum("amount").alias("revenue"),
            lit(load == INITIAL_LOAD).alias("in_history"),
            lit(load != INITIAL_LOAD).alias("in_feed"),
        )
        return accumulate_totals(
            self.totals, increments, ["customer_id"], load, _NON_ADDITIVE_AGGREGATES
        )
