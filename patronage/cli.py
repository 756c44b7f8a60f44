"""The command line: ``python -m patronage <command>``, or the same arguments under ``spark-submit``."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from patronage.models import clusters, lifetime
from patronage.operators.cleaning import clean_customers
from patronage.operators.selection import AllExcept, Facet, Selection
from patronage.plans import (
    batch_report,
    customer_measures,
    customer_tables,
    dashboard,
    modelling,
    validation,
)
from patronage.plans.intake import Layout
from patronage.plans.profiles import build_profiles
from patronage.queries.catalog import QUERIES
from patronage.sources.deliveries import read_lines, watch_deliveries
from patronage.sources.feeds import BATCH_BYTES, read_table_stream
from patronage.sources.folders import publish_parquet
from patronage.sources.tables import read_table
from patronage.streaming.bursts import PurchaseBursts
from patronage.streaming.deliveries import DeliveryIngest, HeaderImport
from patronage.streaming.inactivity import InactivityAlerts
from patronage.streaming.purchases import DailyActivity, LiveCustomers
from patronage.streaming.scores import LiveSegments, ScoreAlerts
from patronage.streaming.winback import WinbackMatches

_EXPORT_COMMANDS = {
    "flagged": dashboard.export_flagged,
    "selection": dashboard.export_selection,
}

_PREDICTION_COMMANDS = {
    "churn": modelling.predict_churn,
    "spend": modelling.predict_future_spend,
    "lifetime": modelling.customer_lifetime_value,
}

_SEGMENTATION_METHODS = {
    "quintiles": lambda export, folder: modelling.rescore_customers(
        clean_customers(export), folder
    ),
    "clusters": lambda export, *settings: modelling.discover_segments(
        clean_customers(export), *settings
    ),
    "missing": modelling.predict_missing_segments,
}

# Each streaming job and the tables whose folders it watches.
_STREAMING_JOBS = {
    "score-alerts": (ScoreAlerts, ["rfm_updates"]),
    "segments": (LiveSegments, ["rfm_updates"]),
    "customers": (LiveCustomers, ["purchases"]),
    "daily-activity": (DailyActivity, ["purchases"]),
    "bursts": (PurchaseBursts, ["purchases"]),
    "inactivity": (InactivityAlerts, ["purchases"]),
    "winback": (WinbackMatches, ["rfm_updates", "purchases"]),
}

_FACETS = ("segments", "countries", "tiers")
_BY_HEADER_HELP = "find each file's columns by name, not by position"


def _build_selection(args: Namespace) -> Selection:
    def facet(name: str) -> Facet:
        unticked = getattr(args, f"not_{name}")
        return getattr(args, name) if unticked is None else AllExcept(unticked)

    return Selection(*map(facet, _FACETS), id_search=args.search)


def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the whole batch report from delivered CSV files or a scored export."""
    return batch_report.run_batch_report(
        spark, args.input_dir, args.output_dir, layout=args.layout
    )


def load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load delivered CSV files or a scored export into the dashboard's table."""
    return dashboard.load_dashboard(
        spark, args.input_dir, args.table, layout=args.layout
    )


def refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write every dashboard panel for a selection of the loaded table."""
    return dashboard.refresh_dashboard(
        spark.read.parquet(args.table), args.output_dir, **vars(_build_selection(args))
    )


def export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export a selection of the loaded table, or its flagged customers, as CSV."""
    return _EXPORT_COMMANDS[args.what](
        spark.read.parquet(args.table), args.output_dir, _build_selection(args)
    )


def validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Split the lines of delivered CSV files into accepted and quarantined."""
    return validation.validate_deliveries(
        read_lines(spark, args.input_dir), args.output_dir
    )


def merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Bring the table of current customers up to date with the score feed."""
    tables = (
        read_table(spark, args.data_dir, name)
        for name in ("rfm_customers", "rfm_updates")
    )
    return customer_tables.merge_customer_updates(
        *tables, args.job_dir, args.months_per_batch
    )


def history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Bring the segment history up to date with the score feed."""
    updates = read_table(spark, args.data_dir, "rfm_updates")
    return customer_tables.update_segment_history(
        updates, args.job_dir, args.months_per_batch
    )


def measures(spark: SparkSession, args: Namespace) -> DataFrame:
    """Derive every buyer's measures from purchases, as of a day."""
    purchases = read_table(spark, args.data_dir, "purchases")
    return customer_measures.build_customer_table(purchases, args.as_of, args.table)


def score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Make a complete scored export from purchases, as of a day."""
    tables = (
        read_table(spark, args.data_dir, name)
        for name in ("purchases", "rfm_customers")
    )
    return customer_measures.export_from_purchases(*tables, args.as_of, args.table)


def profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build one profile per customer from the export, the score feed and purchases."""
    tables = (
        read_table(spark, args.data_dir, name)
        for name in ("rfm_customers", "rfm_updates", "purchases")
    )
    return build_profiles(*tables, args.export_day, args.as_of, args.table)


def backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Derive every buyer's measures at each month end of a period."""
    purchases = read_table(spark, args.data_dir, "purchases")
    months = customer_measures.list_month_ends(args.first, args.last)
    return customer_measures.backfill_months(
        purchases, months, args.table, redo=months if args.redo else ()
    )


def predict(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train a model on purchases up to a day, and store it with its predictions."""
    settings = (args.years, args.discount_rate) if args.what == "lifetime" else ()
    return _PREDICTION_COMMANDS[args.what](
        read_table(spark, args.data_dir, "purchases"),
        args.as_of,
        args.job_dir,
        *settings,
    )


def segment(spark: SparkSession, args: Namespace) -> DataFrame:
    """Learn scores, groups or missing segments from the export, and store the model with its predictions."""
    settings = (
        (args.clusters, args.cells_per_deviation) if args.what == "clusters" else ()
    )
    predictions = _SEGMENTATION_METHODS[args.what](
        read_table(spark, args.data_dir, "rfm_customers"), args.job_dir, *settings
    )
    return publish_parquet(predictions, f"{args.job_dir}/predictions")


def ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean, label and append the CSV files that arrive in a folder, each once."""
    job = (HeaderImport if args.by_header else DeliveryIngest)(spark, args.job_dir)
    job.start(
        watch_deliveries(spark, args.input_dir, args.batch_bytes), every=args.every
    ).awaitTermination()
    return job.result()


def stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming job over the Parquet files that arrive in the tables' folders."""
    job_type, tables = _STREAMING_JOBS[args.what]
    job = job_type(spark, args.job_dir)
    if isinstance(job, ScoreAlerts):
        job.fix_thresholds(read_table(spark, args.data_dir, "rfm_customers"))
    feeds = [
        read_table_stream(spark, args.data_dir, name, args.batch_bytes)
        for name in tables
    ]
    job.start(*feeds, every=args.every).awaitTermination()
    return job.result()


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one of the ready-made queries."""
    result = QUERIES[args.what](spark, args.data_dir)
    return publish_parquet(result, args.table) if args.table else result


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="patronage", description="Customer recency, frequency and spend analytics."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *paths: str, what: Collection[str] = (), days: Sequence[str] = ()
    ) -> ArgumentParser:
        summary = inspect.getdoc(run)
        options = commands.add_parser(run.__name__, help=summary, description=summary)
        options.set_defaults(run=run)
        if what:
            options.add_argument(
                "what", choices=list(what), metavar="what", help="one of: %(choices)s"
            )
        for path in paths:
            options.add_argument(path)
        for day in days:
            options.add_argument(
                day, type=date.fromisoformat, required=True, metavar="YYYY-MM-DD"
            )
        options.add_argument(
            "--show", type=int, default=20, metavar="N", help="result rows to print"
        )
        return options

    for options in command(report, "input_dir", "output_dir"), command(
        load, "input_dir", "table"
    ):
        either = options.add_mutually_exclusive_group()
        for flag, layout, text in (
            ("--by-header", Layout.HEADER, _BY_HEADER_HELP),
            (
                "--from-export",
                Layout.EXPORT,
                "read a Parquet table such as the score command writes",
            ),
        ):
            either.add_argument(
                flag, dest="layout", action="store_const", const=layout, help=text
            )
        options.set_defaults(layout=Layout.POSITION)
    for options in command(refresh, "table", "output_dir"), command(
        export, "table", "output_dir", what=_EXPORT_COMMANDS
    ):
        for name in _FACETS:
            either = options.add_mutually_exclusive_group()
            either.add_argument(
                f"--{name}", nargs="*", metavar="VALUE", help="tick only these"
            )
            either.add_argument(
                f"--not-{name}", nargs="+", metavar="VALUE", help="tick all but these"
            )
        options.add_argument("--search", metavar="REGEX", help="search customer ids")
    command(validate, "input_dir", "output_dir")
    for options in command(merge, "data_dir", "job_dir"), command(
        history, "data_dir", "job_dir"
    ):
        options.add_argument("--months-per-batch", type=int, default=1, metavar="N")
    command(measures, "data_dir", "table", days=["--as-of"])
    command(score, "data_dir", "table", days=["--as-of"])
    command(profile, "data_dir", "table", days=["--export-day", "--as-of"])
    options = command(backfill, "data_dir", "table", days=["--first", "--last"])
    options.add_argument(
        "--redo", action="store_true", help="replace these months if they are there"
    )
    options = command(
        predict, "data_dir", "job_dir", what=_PREDICTION_COMMANDS, days=["--as-of"]
    )
    options.add_argument(
        "--years",
        type=int,
        default=lifetime.HORIZON_YEARS,
        help="lifetime: how far ahead to count",
    )
    options.add_argument(
        "--discount-rate",
        type=float,
        default=lifetime.DISCOUNT_RATE,
        help="lifetime: per year",
    )
    options = command(segment, "data_dir", "job_dir", what=_SEGMENTATION_METHODS)
    options.add_argument(
        "--clusters", type=int, default=10, metavar="N", help="clusters: how many"
    )
    options.add_argument(
        "--cells-per-deviation",
        type=int,
        default=clusters.CELLS_PER_DEVIATION,
        help="clusters: the grid to learn on",
    )
    arrivals = command(ingest, "input_dir", "job_dir")
    arrivals.add_argument(
        "--by-header",
        action="store_true",
        help=f"{_BY_HEADER_HELP}, and list unusable files",
    )
    for options in arrivals, command(
        stream, "data_dir", "job_dir", what=_STREAMING_JOBS
    ):
        options.add_argument(
            "--every",
            metavar="INTERVAL",
            help='keep running, for example every "5 minutes"',
        )
        options.add_argument(
            "--batch-bytes",
            type=int,
            default=BATCH_BYTES,
            metavar="N",
            help="input per micro-batch",
        )
    command(query, "data_dir", what=QUERIES).add_argument(
        "--table", help="also store the result here"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its result."""
    args = _build_parser().parse_args(argv)
    new_session = SparkSession.builder.appName("patronage").config(
        "spark.ui.enabled", "false"
    )
    spark = SparkSession.getActiveSession() or new_session.getOrCreate()
    args.run(spark, args).show(args.show, truncate=40)
