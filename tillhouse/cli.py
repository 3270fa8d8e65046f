"""The command line. Every command works in one output folder, in which each stage has a subfolder."""

import argparse
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.churn.campaign import CAMPAIGN_THRESHOLD
from tillhouse.churn.retention import risk_distribution
from tillhouse.churn.selection import Grid
from tillhouse.operators.rules import DataQualityError
from tillhouse.plans import (
    acceptance,
    cleaning,
    end_to_end,
    exports,
    features,
    incremental,
    intake,
    reports,
    scoring,
    star_refresh,
    training,
    warehouse,
    winback,
)
from tillhouse.session import build_session
from tillhouse.settings import CALENDAR, CHURN_HORIZON_DAYS, FEATURE_CUTOFF, Period
from tillhouse.sources.feeds import read_feed
from tillhouse.sources.schemas import LANDED_SCHEMAS
from tillhouse.sources.tables import read_table, table_path
from tillhouse.streaming import (
    customer_activity,
    daily_sales,
    priced_lines,
    reengagement,
    runtime,
)
from tillhouse.warehouse.clean import build_analytical_mart
from tillhouse.warehouse.customers import clean_customers
from tillhouse.warehouse.products import clean_products
from tillhouse.warehouse.quality import stored_text_check

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and print its summary. Returns 1 if an input is missing or the data fails a check."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        summary = options.command(build_session(options.master), options)
    except (FileNotFoundError, DataQualityError) as problem:
        print(f"error: {problem}", file=sys.stderr)
        return 1
    if summary is not None:
        summary.show(options.rows, truncate=False)
    return 0


def _run(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run all stages from the raw feeds to retention actions, resuming an unfinished run."""
    calendar = Period(*options.calendar)
    search = _training_settings(options)
    settings = end_to_end.RunSettings(
        options.strict,
        calendar,
        options.cutoff,
        options.horizon,
        search,
        options.by_day,
    )
    return risk_distribution(
        end_to_end.run_all(
            spark, options.input, options.output, settings, not options.restart
        )
    )


def _intake(spark: SparkSession, options: Namespace) -> DataFrame:
    """Land delivered CSV files as typed tables."""
    log = intake.run_intake(
        spark, options.input, f"{options.output}/landing", options.after_position
    )
    return log.orderBy("feed_name", "file_name")


def _clean(spark: SparkSession, options: Namespace) -> DataFrame:
    """Clean and validate the raw feeds."""
    return cleaning.run_cleaning(
        spark, options.input, f"{options.output}/clean", options.strict
    )


def _load(spark: SparkSession, options: Namespace) -> DataFrame:
    """Build, check and publish the star from the clean tables."""
    folders = f"{options.output}/clean", f"{options.output}/warehouse"
    return warehouse.run_warehouse_load(
        spark, *folders, Period(*options.calendar), options.by_day
    )


def _refresh(spark: SparkSession, options: Namespace) -> DataFrame:
    """Apply one landed delivery of all three feeds to a star that is kept current."""
    delivery = {
        feed: _read_landed_feed(spark, options.input, feed) for feed in LANDED_SCHEMAS
    }
    folder = f"{options.output}/incremental/star"
    return star_refresh.refresh_star(
        spark, {options.batch: delivery}, folder, Period(*options.calendar)
    )


def _report(spark: SparkSession, options: Namespace) -> DataFrame:
    """Refresh the standing reports from the published star."""
    return reports.run_reports(
        spark, f"{options.output}/warehouse", f"{options.output}/reports"
    )


def _sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a Spark SQL statement over the published star, and keep its whole result if asked to."""
    if options.file is not None:
        result = warehouse.run_sql_file(
            spark, f"{options.output}/warehouse", options.file
        )
    else:
        result = warehouse.run_sql(spark, f"{options.output}/warehouse", options.text)
    return (
        result
        if options.save is None
        else exports.export_result(result, options.save, options.format)
    )


def _features(spark: SparkSession, options: Namespace) -> None:
    """Build the churn features from the clean tables."""
    folders = f"{options.output}/clean", f"{options.output}/features"
    features.run_features(spark, *folders, options.cutoff, options.horizon)


def _backfill(spark: SparkSession, options: Namespace) -> DataFrame:
    """Build the churn features for past cutoffs."""
    clean = cleaning.read_clean(spark, f"{options.output}/clean")
    history = features.backfill_features(
        clean, f"{options.output}/features", options.cutoffs, options.horizon
    )
    return history.groupBy("cutoff_date").count().orderBy("cutoff_date")


def _train(spark: SparkSession, options: Namespace) -> DataFrame:
    """Compare, tune and store the churn model."""
    folders = f"{options.output}/features", f"{options.output}/model"
    return training.run_training(spark, *folders, _training_settings(options))


def _score(spark: SparkSession, options: Namespace) -> DataFrame:
    """Give every customer a churn probability, a risk tier and an action."""
    model = options.model or f"{options.output}/model/{training.MODEL}"
    folders = f"{options.output}/features", f"{options.output}/scores"
    return risk_distribution(scoring.run_scoring(spark, model, *folders))


def _winback(spark: SparkSession, options: Namespace) -> DataFrame:
    """Score the customers who fall due on the given dates, and export those worth contacting."""
    model = options.model or f"{options.output}/model/{training.MODEL}"
    paths = f"{options.output}/clean", model, f"{options.output}/winback"
    due = winback.run_winback(spark, *paths, options.dates, options.threshold)
    return (
        due.filter(due.run_date.isin(options.dates))
        .groupBy("run_date", "is_targeted")
        .count()
        .orderBy("run_date")
    )


def _check_text(spark: SparkSession, options: Namespace) -> DataFrame:
    """Report the published star's text that is not in its documented form."""
    return stored_text_check(warehouse.open_star(spark, f"{options.output}/warehouse"))


def _check(spark: SparkSession, options: Namespace) -> None:
    """Check the stored clean tables and features."""
    checks = acceptance.run_acceptance_checks(
        spark, f"{options.output}/clean", f"{options.output}/features"
    ).collect()
    for check in checks:
        print(
            f"{check.check_name}: {check.violations} violations in {check.checked_rows} rows"
        )
    if failed := [check.check_name for check in checks if not check.passed]:
        raise DataQualityError(f"Checks failed: {', '.join(failed)}")


def _export(spark: SparkSession, options: Namespace) -> DataFrame | None:
    """Export the mart, the dashboard's measures or the marketing list."""
    folder = f"{options.output}/exports"
    if options.what == "mart":
        return exports.export_mart(
            build_analytical_mart(
                cleaning.read_clean(spark, f"{options.output}/clean")
            ),
            folder,
        )
    star = warehouse.open_star(spark, f"{options.output}/warehouse")
    if options.what == "dashboard":
        exports.refresh_dashboard(star, folder)
    else:
        exports.export_activation_list(
            star, scoring.read_scores(spark, f"{options.output}/scores"), folder
        )
    return None


def _merge(spark: SparkSession, options: Namespace) -> None:
    """Apply one landed delivery to an incrementally loaded table."""
    folder = f"{options.output}/incremental/{options.what}"
    if options.what == "customer-keys":
        incremental.merge_customer_keys(
            spark,
            {options.batch: _read_landed_feed(spark, options.input, "customers")},
            folder,
        )
        return
    delivery = {options.batch: _read_landed_feed(spark, options.input, "orders")}
    products = clean_products(
        read_feed(spark, options.catalog or options.input, "products")
    )
    if options.what == "lines":
        incremental.load_lines(spark, delivery, products, folder)
    else:
        customers = clean_customers(
            read_feed(spark, options.catalog or options.input, "customers")
        )
        incremental.merge_orders(spark, delivery, customers, products, folder)


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Keep a table current from the landed order feed."""
    orders = runtime.read_order_stream(
        spark, table_path(options.input, "raw_orders"), options.files_per_batch
    )
    folder = f"{options.output}/streams/{options.what}"
    match options.what:
        case "priced-lines":
            products = clean_products(read_feed(spark, options.input, "products"))
            runtime.await_queries(
                priced_lines.start(orders, products, folder, options.every)
            )
        case "daily-sales":
            runtime.await_queries(*daily_sales.start(orders, folder, options.every))
        case "customer-activity":
            runtime.await_queries(
                customer_activity.start(orders, folder, options.every)
            )
        case "triggers":
            runtime.await_queries(reengagement.start(orders, folder, options.every))


def _read_landed_feed(spark: SparkSession, input_dir: str, feed: str) -> DataFrame:
    """A delivery as a table. Read straight from CSV files, its positions would start over."""
    return read_table(spark, input_dir, f"raw_{feed}", LANDED_SCHEMAS[feed])


def _training_settings(options: Namespace) -> training.TrainingSettings:
    axes = (
        options.rounds,
        options.learning_rates,
        options.depths,
        options.l2_penalties,
    )
    return training.TrainingSettings(grid=Grid(*map(tuple, axes)))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Retail sales and customer analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master, such as local[8]; leave out under spark-submit"
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="rows of the result to print"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Command, reads_feeds: bool = False, what: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_").replace("_", "-")
        sub = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command)
        if what:
            sub.add_argument("what", choices=what)
        if reads_feeds:
            sub.add_argument("input", help="folder with the raw feeds")
        sub.add_argument("output", help="folder with the outputs of all stages")
        return sub

    run, land, clean, refresh = (
        add(command, reads_feeds=True) for command in (_run, _intake, _clean, _refresh)
    )
    load, _, sql, feature, backfill, train, score, campaign, _, _ = map(
        add,
        (
            _load,
            _report,
            _sql,
            _features,
            _backfill,
            _train,
            _score,
            _winback,
            _check,
            _check_text,
        ),
    )
    add(_export, what=("mart", "dashboard", "activation-list"))
    merge = add(_merge, reads_feeds=True, what=("lines", "orders", "customer-keys"))
    stream = add(
        _stream,
        reads_feeds=True,
        what=("priced-lines", "daily-sales", "customer-activity", "triggers"),
    )

    day, grid = date.fromisoformat, Grid()
    for sub in (run, clean):
        sub.add_argument(
            "--strict",
            action="store_true",
            help="stop at any invalid row instead of quarantining it",
        )
    for sub in (run, load):
        sub.add_argument(
            "--by-day",
            action="store_true",
            help="store the facts in one folder per day",
        )
    for sub in (run, load, refresh):
        sub.add_argument(
            "--calendar", type=day, nargs=2, default=CALENDAR, metavar=("FIRST", "LAST")
        )
    for sub in (run, feature):
        sub.add_argument(
            "--cutoff",
            type=day,
            default=FEATURE_CUTOFF,
            help="history ends at the start of this day",
        )
    for sub in (run, feature, backfill):
        sub.add_argument(
            "--horizon",
            type=int,
            default=CHURN_HORIZON_DAYS,
            help="quiet days that count as churn",
        )
    for sub in (run, train):
        sub.add_argument("--rounds", type=int, nargs="+", default=grid.rounds)
        sub.add_argument(
            "--learning-rates", type=float, nargs="+", default=grid.learning_rates
        )
        sub.add_argument("--depths", type=int, nargs="+", default=grid.max_depths)
        sub.add_argument(
            "--l2-penalties", type=float, nargs="+", default=grid.l2_penalties
        )
    run.add_argument(
        "--restart",
        action="store_true",
        help="run every stage even if an unfinished run did some",
    )
    land.add_argument(
        "--after-position",
        type=int,
        default=0,
        help="the highest feed_seq of earlier deliveries",
    )
    statement = sql.add_mutually_exclusive_group(required=True)
    statement.add_argument("--text", help="the statement")
    statement.add_argument("--file", help="a UTF-8 file that holds the statement")
    sql.add_argument(
        "--save", metavar="FOLDER", help="keep the whole result in this folder"
    )
    sql.add_argument(
        "--format",
        choices=exports.FILE_FORMATS,
        default="parquet",
        help="of the saved result",
    )
    backfill.add_argument("cutoffs", type=day, nargs="+")
    campaign.add_argument("dates", type=day, nargs="+")
    campaign.add_argument(
        "--threshold",
        type=float,
        default=CAMPAIGN_THRESHOLD,
        help="lowest probability to contact",
    )
    for sub in (score, campaign):
        sub.add_argument(
            "--model",
            help="a saved model or a scorecard table; by default the model trained last",
        )
    for sub in (merge, refresh):
        sub.add_argument(
            "--batch",
            required=True,
            help="the delivery's name; names must sort in delivery order",
        )
    merge.add_argument(
        "--catalog",
        help="folder with the product and customer feeds, if not the input folder",
    )
    stream.add_argument(
        "--every",
        help="trigger interval, such as '1 minute'; without it, stop once caught up",
    )
    stream.add_argument("--files-per-batch", type=int)
    return parser
