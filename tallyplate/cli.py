"""Command-line interface to run batch and streaming jobs, trace recalls and maintain tables."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyplate.plans import retention
from tallyplate.plans.merges import OrderStatuses, PointsBalances
from tallyplate.plans.recall import trace_ingredient_recall
from tallyplate.registry import BACKFILLS, JOBS, QUERIES
from tallyplate.session import get_session
from tallyplate.sources import ConcurrentWriteError, SourceError, Tables, store
from tallyplate.sources.files import child
from tallyplate.sources.versions import list_stored_results
from tallyplate.streaming.jobs import LIVE_JOBS, live_sources


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv`, or the command-line arguments by default, and run the selected command."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        _list_jobs()
        return
    try:
        options.action(get_session(f"tallyplate {options.name}"), options)
    except (SourceError, ConcurrentWriteError, retention.ErasurePendingError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyplate", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="name and describe everything that can be run")

    run = commands.add_parser(
        "run", help="run a query or job on the raw tables as they are"
    )
    run.add_argument("name", choices=[*QUERIES, *JOBS], metavar="NAME")
    run.add_argument("data_dir", help="the folder of raw tables")
    run.add_argument(
        "--output", help="store the result in a folder of its name below this one"
    )
    run.set_defaults(action=_run_job)

    follow = commands.add_parser(
        "follow", help="keep a stored table current as raw files land"
    )
    follow.add_argument("name", choices=LIVE_JOBS, metavar="NAME")
    follow.add_argument(
        "data_dir", help="the folder of raw tables, the growing ones as folders"
    )
    follow.add_argument(
        "--output", required=True, help="where the table and its progress are kept"
    )
    follow.add_argument(
        "--every", help="such as '1 minute'; without it, catch up once and stop"
    )
    follow.set_defaults(action=_run_streaming_job)

    recall = commands.add_parser(
        "recall", help="list the orders and customers of a food recall"
    )
    recall.add_argument("ingredient", help="the exact name of the topping")
    recall.add_argument("first_day", type=date.fromisoformat, help="such as 2021-03-01")
    recall.add_argument(
        "last_day", type=date.fromisoformat, help="the last day that is included"
    )
    recall.add_argument("data_dir", help="the folder of raw tables")
    recall.add_argument(
        "--output", required=True, help="the folder for this recall's lists"
    )
    recall.set_defaults(name="recall", action=_run_recall)

    merge = commands.add_parser(
        "merge", help="add a batch to stored balances or order statuses"
    )
    merge.add_argument(
        "table", choices=["purchases", "customer_orders", "runner_orders"]
    )
    merge.add_argument(
        "batch_id", type=int, help="a batch that was merged before is skipped"
    )
    merge.add_argument(
        "data_dir", help="the folder of the batch; purchases need the menu too"
    )
    merge.add_argument(
        "--output", required=True, help="the merged tables lie below this folder"
    )
    merge.set_defaults(name="merge", action=_merge_batch)

    forget = commands.add_parser(
        "forget", help="take inactive customers out of stored tables"
    )
    forget.add_argument(
        "cutoff", type=date.fromisoformat, help="keep those seen from this day on"
    )
    forget.add_argument(
        "store_dir", help="the folder of the stored purchases and members"
    )
    forget.add_argument(
        "--load", metavar="DATA_DIR", help="first store copies of these raw tables"
    )
    forget.set_defaults(name="forget", action=_purge_inactive_customers)
    return parser


def _list_jobs() -> None:
    for command, jobs in {"run": QUERIES | JOBS, "follow": LIVE_JOBS}.items():
        print(f"{command}:")
        for name, func in sorted(jobs.items()):
            print(f"  {name:34}{_get_doc_summary(func)}")


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    output_dir = child(options.output, options.name) if options.output else None
    if job := (JOBS | BACKFILLS).get(options.name):
        result = job(spark, options.data_dir, output_dir)
    else:
        result = QUERIES[options.name](spark, options.data_dir)
        result = store(result, output_dir) if output_dir else result
    _show_result(result, output_dir)


def _run_recall(spark: SparkSession, options: argparse.Namespace) -> None:
    recall_args = options.ingredient, options.first_day, options.last_day
    orders = trace_ingredient_recall(
        spark, options.data_dir, options.output, *recall_args
    )
    _show_result(orders, options.output)


def _merge_batch(spark: SparkSession, options: argparse.Namespace) -> None:
    tables = Tables(spark, options.data_dir)
    batch_df = getattr(tables, options.table)
    if options.table == "purchases":
        target = PointsBalances(spark, child(options.output, "points_balances"))
        is_new = target.merge_purchases(batch_df, tables.menu, options.batch_id)
    else:
        target = OrderStatuses(spark, child(options.output, "order_statuses"))
        merge = (
            target.merge_lines
            if options.table == "customer_orders"
            else target.merge_reports
        )
        is_new = merge(batch_df, options.batch_id)
    # Print only the status: showing the table would need a full scan, which the merge avoids.
    print(
        f"batch {options.batch_id}: {'merged' if is_new else 'skipped, as it was merged before'}"
    )


def _purge_inactive_customers(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.load:
        retention.copy_tables_to_store(spark, options.load, options.store_dir)
    retention.forget_inactive_customers(spark, options.store_dir, options.cutoff)
    print(
        f"{options.store_dir} holds no id of a customer last seen before {options.cutoff}"
    )


def _run_streaming_job(spark: SparkSession, options: argparse.Namespace) -> None:
    sources = live_sources(spark, options.data_dir)
    job = LIVE_JOBS[options.name](sources, child(options.output, options.name))
    if options.every:
        job.start(processingTime=options.every).awaitTermination()
    else:
        job.catch_up().show(40, truncate=60)


def _show_result(result: DataFrame, folder: str | None) -> None:
    result.show(40, truncate=60)
    for stored_result in (
        list_stored_results(result.sparkSession, folder) if folder else []
    ):
        print(f"current:  {stored_result.current()}")
        for outdated_version in stored_result.outdated():
            print(f"outdated: {outdated_version}")


def _get_doc_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]
