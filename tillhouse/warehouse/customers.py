"""Deduplicate, validate and normalize customer records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import all_not_null, case_when
from tillhouse.functions.text import fill_unknown, strip
from tillhouse.functions.times import parse_date
from tillhouse.operators.duplicates import first_per_key
from tillhouse.operators.medians import integer_median
from tillhouse.operators.rules import Rules, filter_valid_rows
from tillhouse.sources.schemas import CLEAN_CUSTOMERS_SCHEMA

AGE_RANGE = (18, 100)

# (inclusive upper bound, label) pairs. Ages above the last bound fall into OLDEST_AGE_GROUP.
AGE_GROUPS = ((25, "18-25"), (35, "26-35"), (50, "36-50"), (65, "51-65"))
OLDEST_AGE_GROUP = "65+"

_REQUIRED_TEXT_COLUMNS = (
    "first_name",
    "last_name",
    "email",
    "region",
    "acquisition_channel",
    "loyalty_tier",
)


def clean_customers(raw_df: DataFrame) -> DataFrame:
    """Return one valid record per customer, including the age group."""
    return valid_customers(prepare_customer_records(raw_df))


def prepare_customer_records(raw_df: DataFrame) -> DataFrame:
    """Keep each customer's first raw row and add ``whole_age`` in years, imputing missing ages with the median.

    Text validation flags are computed before the shuffle, so a query that only checks validity shuffles a few
    flags per customer instead of names and email addresses.
    """
    flagged_df = raw_df.withColumns(
        {
            "has_text": all_not_null(*_REQUIRED_TEXT_COLUMNS),
            "has_at_sign": F.col("email").contains("@"),
            "acquired_on": parse_date("acquisition_date"),
        }
    )
    deduplicated_df = first_per_key(flagged_df, "customer_id")
    age = F.col("age")
    median_age = integer_median(deduplicated_df, "age").scalar()
    imputed_age = F.when(age.isNull() | F.isnan(age), median_age).otherwise(
        age.try_cast("int")
    )
    return deduplicated_df.withColumn("whole_age", imputed_age)


def customer_rules() -> Rules:
    """Return the validation rules for the output of ``prepare_customer_records``."""
    return {
        "age_range": F.col("whole_age").between(*AGE_RANGE),
        "email_has_at": F.col("has_at_sign"),
        "date_valid": F.col("acquired_on").isNotNull(),
        "text_present": F.col("has_text"),
    }


def valid_customers(records: DataFrame) -> DataFrame:
    """Return the records that pass validation, with normalized text, a parsed acquisition date and the age group."""
    age = F.col("whole_age")
    normalized_columns = {
        "age": age,
        **{name: strip(name) for name in _REQUIRED_TEXT_COLUMNS},
        "email": F.lower(strip("email")),
        "income_bracket": fill_unknown("income_bracket"),
        "acquisition_date": F.col("acquired_on"),
        "age_group": case_when(
            ((age <= max_age, label) for max_age, label in AGE_GROUPS), OLDEST_AGE_GROUP
        ),
    }
    return (
        filter_valid_rows(records, customer_rules())
        .withColumns(normalized_columns)
        .select(*CLEAN_CUSTOMERS_SCHEMA)
    )
