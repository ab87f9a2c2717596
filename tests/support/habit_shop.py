"""Generate synthetic retail data with a learnable signal: each customer orders at their own rate until they churn."""

from datetime import datetime, timedelta
from random import Random

from tests.support.awkward_shop import generate_edge_case_tables
from tests.support.tables import make_feed_line, line

OPENING = datetime(2021, 12, 1)
FEED_START = datetime(2025, 12, 10)
CLOSING = datetime(2026, 6, 1)

# Avoid collisions with the customer, invoice and line IDs of the edge-case dataset, which is also included.
FIRST_ID = 10_000


def generate_purchase_pattern_tables(n_customers: int = 900) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(4)
    tables = generate_edge_case_tables()
    orders = []
    for customer_id in range(FIRST_ID, FIRST_ID + n_customers):
        order_ts = OPENING + timedelta(days=rng.randrange((FEED_START - OPENING).days))
        churn_ts = min(order_ts + timedelta(days=rng.expovariate(1 / 700)), CLOSING)
        mean_interval_days = rng.uniform(15, 200)
        while order_ts < churn_ts:
            orders.append(
                {
                    "customer": customer_id,
                    "at": order_ts,
                    "quantity": rng.randint(1, 40),
                }
            )
            order_ts += timedelta(days=rng.expovariate(1 / mean_interval_days))

    for order_id, order in enumerate(orders, FIRST_ID):
        if order["at"] < FEED_START:
            tables["invoice_lines"].append(line(order_id, **order))
        else:
            tables["line_feed"].append(
                make_feed_line(order_id, invoice=order_id, **order)
            )
    return tables
