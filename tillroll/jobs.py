"""Job registry, keyed by name. A job is a public function in a job module that takes ``(spark, data_dir, ...)``."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tillroll.plans import (
    baskets,
    business,
    churn,
    dashboard,
    forecasts,
    full_run,
    ingest,
    loading,
    quality,
    retention,
    segments,
    updates,
)
from tillroll.streaming import customers, intake, pairs, sales

Job = Callable[..., DataFrame]

_MODULES = (
    *(ingest, quality, loading, updates),
    *(business, dashboard, segments, retention, churn, baskets, forecasts, full_run),
    *(intake, sales, customers, pairs),
)


def _discover_jobs(module: ModuleType) -> dict[str, Job]:
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS: dict[str, Job] = {
    name: job for module in _MODULES for name, job in _discover_jobs(module).items()
}
