"""Daily win-back job: score customers on the day they reach the inactivity threshold and export the targets.

Output is partitioned by month. A run rewrites only the affected months and preserves rows for other dates,
so both daily runs and multi-year backfills write a small number of large files.
"""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.churn.campaign import CAMPAIGN_THRESHOLD
from tillhouse.churn.features import model_inputs
from tillhouse.churn.models import PROBABILITY_COL
from tillhouse.churn.scoring import ChurnModel, load_model, score_customers
from tillhouse.functions.columns import is_false_or_null, is_completed, alias_all
from tillhouse.functions.numbers import MONEY_TYPE
from tillhouse.functions.times import year_month
from tillhouse.operators.frames import create_empty_table, run_concurrently
from tillhouse.plans.cleaning import read_clean
from tillhouse.settings import INACTIVITY_DAYS
from tillhouse.sources import files
from tillhouse.sources.publication import Publication
from tillhouse.sources.schemas import to_ddl
from tillhouse.sources.scratch import materialize, temporary_copies
from tillhouse.sources.tables import read_table, table_path, write_csv, write_table
from tillhouse.warehouse.clean import CleanTables

DUE_TABLE = "due_customers"
TARGET_EXPORT = "targeted"
DUE_CUSTOMERS_SCHEMA = {
    "run_date": "date",
    "customer_id": "string",
    "email": "string",
    "recency_days": "double",
    "frequency": "bigint",
    "total_net_spend": MONEY_TYPE,
    PROBABILITY_COL: "double",
    "risk_tier": "string",
    "prescribed_action": "string",
    "is_targeted": "boolean",
}


def run_winback(
    spark: SparkSession,
    clean_dir: str,
    model_path: str,
    campaign_dir: str,
    run_dates: Collection[date],
    threshold: float = CAMPAIGN_THRESHOLD,
) -> DataFrame:
    """Run ``write_campaign`` on the persisted clean tables, using a saved model or scorecard table."""
    clean = read_clean(spark, clean_dir)
    model = load_model(spark, model_path)
    return write_campaign(clean, model, campaign_dir, run_dates, threshold)


@temporary_copies()
def write_campaign(
    clean: CleanTables,
    model: ChurnModel,
    campaign_dir: str,
    run_dates: Collection[date],
    threshold: float = CAMPAIGN_THRESHOLD,
) -> DataFrame:
    """Overwrite the run dates' rows in ``due_customers`` and ``targeted.csv``, and return all published due customers.

    Each run date uses only order lines up to midnight at the start of that date. All dates are computed in one pass.
    """
    spark = clean.lines.sparkSession
    due_df = materialize(
        compute_due_dates(clean.lines).filter(F.col("cutoff_date").isin(*run_dates))
    )
    scored_df = materialize(
        score_customers(model_inputs(clean, due_df), model)
        .join(clean.customers.select("customer_id", "email"), "customer_id", "left")
        .withColumns(
            {
                "run_date": F.col("cutoff_date"),
                "is_targeted": F.col(PROBABILITY_COL) >= threshold,
            }
        )
        .select(*DUE_CUSTOMERS_SCHEMA, year_month("run_date").alias("month")),
        partition_by=["month"],
        compact=True,
    )

    def overwrite_month(month: str) -> None:
        publication = _monthly_publication(spark, campaign_dir, month)
        month_df = scored_df.filter(F.col("month") == month).drop("month")
        if publication.is_published():
            existing_df = read_table(
                spark, publication.current(), DUE_TABLE, DUE_CUSTOMERS_SCHEMA
            )
            month_df = month_df.union(
                existing_df.filter(~F.col("run_date").isin(*run_dates))
            )
        with publication.replacement() as output_dir:
            write_csv(
                write_table(month_df, output_dir, DUE_TABLE).filter("is_targeted"),
                output_dir,
                TARGET_EXPORT,
            )

    run_concurrently(
        spark,
        [
            partial(overwrite_month, month)
            for month in {f"{run_date:%Y-%m}" for run_date in run_dates}
        ],
    )
    return read_campaign(spark, campaign_dir)


def read_campaign(spark: SparkSession, campaign_dir: str) -> DataFrame:
    """Read the due customers from all published months."""
    publications = (
        _monthly_publication(spark, campaign_dir, month)
        for month in files.list_folder(spark, campaign_dir)
    )
    paths = [
        table_path(publication.current(), DUE_TABLE)
        for publication in publications
        if publication.is_published()
    ]
    return (
        spark.read.schema(to_ddl(DUE_CUSTOMERS_SCHEMA)).parquet(*paths)
        if paths
        else create_empty_table(spark, DUE_CUSTOMERS_SCHEMA)
    )


def compute_due_dates(
    lines: DataFrame, inactivity_days: int = INACTIVITY_DAYS
) -> DataFrame:
    """Return each ``customer_id`` and ``cutoff_date`` where the last purchase is ``inactivity_days`` old at midnight.

    Purchases are first deduplicated by day, so a customer's window holds at most one row per calendar day.
    """
    is_at_midnight = F.col("order_timestamp") == F.col("order_date").cast(
        "timestamp_ntz"
    )
    effective_date = F.when(is_at_midnight, F.col("order_date")).otherwise(
        F.date_add("order_date", 1)
    )
    purchases = (
        lines.filter(is_completed())
        .select("customer_id", effective_date.alias("seen_on"))
        .distinct()
    )
    next_purchase_date = F.lead("seen_on").over(
        Window.partitionBy("customer_id").orderBy("seen_on")
    )
    gaps = purchases.select(
        "customer_id",
        *alias_all(
            cutoff_date=F.date_add("seen_on", inactivity_days),
            following=next_purchase_date,
        ),
    )
    return gaps.filter(
        is_false_or_null(F.col("following") <= F.col("cutoff_date"))
    ).drop("following")


def _monthly_publication(
    spark: SparkSession, campaign_dir: str, month: str
) -> Publication:
    return Publication(spark, f"{campaign_dir}/{month}", "win-back list")
