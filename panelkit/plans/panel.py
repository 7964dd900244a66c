"""Loading and preprocessing steps shared by most panel jobs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from panelkit.functions.sql import literal
from panelkit.operators.columns import with_sql_columns, select_columns
from panelkit.operators.dedup import keep_first
from panelkit.operators.joins import join_lookup
from panelkit.operators.missing import fill_midpoint
from panelkit.schema import (
    AVERAGE_BALANCE,
    FIRST_BALANCE,
    KEY,
    LAST_BALANCE,
    MONEY_COLUMNS,
)
from panelkit.sources.tables import read_table

# Placeholder for an unknown category.
MISSING = "Missing"

HAS_KEY = "client_id IS NOT NULL AND month IS NOT NULL"


def read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed panel without any cleaning."""
    return read_table(spark, data_dir, "client_months")


def deduplicate_panel(panel: DataFrame, arrival: str = "row_seq") -> DataFrame:
    """Keep the first row per client and month, ordered by `arrival`. Rows with a null key column are dropped."""
    return keep_first(panel.where(HAS_KEY), KEY, [arrival])


def read_deduplicated_panel(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Read the key and the given columns of the deduplicated panel. Unused columns are not read or shuffled."""
    return select_columns(
        deduplicate_panel(read_panel(spark, data_dir)), [*KEY, *columns]
    )


def get_month_snapshot(df: DataFrame, month: date, columns: Sequence[str]) -> DataFrame:
    """Select `client_id` and the given columns for one month."""
    return select_columns(
        df.where(f"month = {literal(month)}"), ["client_id", *columns]
    )


def impute_average_balance(df: DataFrame) -> DataFrame:
    """Impute a missing average balance as the midpoint of the month's first and last balances."""
    return fill_midpoint(df, AVERAGE_BALANCE, FIRST_BALANCE, LAST_BALANCE)


def with_price_index(df: DataFrame, price_index: DataFrame) -> DataFrame:
    """Add `cer`, the price index for the row's month, or null if the month has none."""
    return join_lookup(df, price_index, ["month"])


def deflate_money_columns(df: DataFrame, price_index: DataFrame) -> DataFrame:
    """Replace the money columns with inflation-adjusted values, which are null in months with no price index."""
    return with_sql_columns(
        with_price_index(df, price_index),
        {name: f"{name} / cer" for name in MONEY_COLUMNS},
    )


def with_region_name(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add the standardized `region_name`, looked up by an exact match on `region`."""
    joined_df = join_lookup(
        df, aliases.withColumnRenamed("spelling", "region"), ["region"]
    )
    return joined_df.fillna(MISSING, ["region_name"])
