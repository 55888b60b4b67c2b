"""Registry of the queries and jobs that run on a directory of raw tables, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tallyplate.delivery import queries as delivery
from tallyplate.loyalty import queries as loyalty
from tallyplate.models import queries as models
from tallyplate.orders import queries as orders
from tallyplate.plans import daily_sales, loading, order_export, recall, reports
from tallyplate.quality import queries as quality
from tallyplate.recipes import queries as recipes
from tallyplate.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]
Job = Callable[[SparkSession, str, str], DataFrame]


def _discover_queries(*modules: ModuleType) -> dict[str, Query]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


ANALYSES = _discover_queries(loyalty, orders, delivery, recipes, quality)
MODELS = _discover_queries(models)
BACKFILLS = _discover_queries(streaming)
QUERIES = ANALYSES | MODELS | BACKFILLS

# Unlike a query, a job writes its own tables to the given output directory.
JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        reports.loyalty_report,
        reports.order_metrics_report,
        reports.delivery_report,
        reports.ingredient_report,
        loading.load_source_tables,
        loading.clean_order_lines,
        loading.clean_deliveries,
        daily_sales.daily_sales_refresh,
        order_export.export_order_documents,
        recall.trace_ingredient_recall,
    )
}
