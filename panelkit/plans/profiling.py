"""Profile the raw panel before cleaning, including duplicates and rows with null keys."""

from pyspark.sql import DataFrame, SparkSession

from panelkit.campaign import DEFAULT_CAMPAIGN, Campaign
from panelkit.functions.scalars import last_character
from panelkit.operators import profile
from panelkit.operators.columns import (
    aggregate,
    with_sql_columns,
    filter_column_names,
    select_columns,
    create_small_df,
)
from panelkit.operators.dedup import find_duplicate_keys
from panelkit.operators.group_stats import group_stats
from panelkit.operators.ordering import with_row_numbers
from panelkit.plans.panel import HAS_KEY, read_panel
from panelkit.schema import DATA_COLUMNS, DEBIT_COUNT, KEY, NUMERIC_COLUMNS
from panelkit.sources.workspace import Workspace

__all__ = [
    "table_summary",
    "head_rows",
    "null_report",
    "category_shares",
    "value_combinations",
    "history_lengths",
    "id_last_digit",
    "duplicate_conflicts",
    "describe_numeric",
    "describe_all",
    "exact_quantiles",
    "approx_quantiles",
    "approx_distinct_counts",
    "narrow_types",
    "prediction_window_stats",
    "converter_extract",
]


def _read_data_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_columns(read_panel(spark, data_dir), DATA_COLUMNS)


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, column and cell counts, plus exact distinct counts of clients, client-months and rows."""
    distinct_keys = {
        "n_clients": ["client_id"],
        "n_client_targets": ["client_id", "target"],
        "n_client_months": KEY,
    }
    return profile.table_summary(_read_data_columns(spark, data_dir), distinct_keys)


def head_rows(spark: SparkSession, data_dir: str, *, n_rows: int = 5) -> DataFrame:
    """Return the first `n_rows` rows in ingestion order, numbered from 0."""
    head_df = read_panel(spark, data_dir).orderBy("row_seq").limit(n_rows)
    sorted_df = head_df.selectExpr("sort_array(collect_list(struct(*))) AS rows")
    return sorted_df.selectExpr("posexplode(rows) AS (n, row)").selectExpr(
        "bigint(n) AS row_num", "row.*"
    )


def null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column to identify the columns that need cleaning."""
    return profile.null_report(_read_data_columns(spark, data_dir))


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of rows by sex, region, month, target, age group and card product, for pie charts."""
    columns = [
        "sex",
        "region",
        "month",
        "target",
        "client_age_grp",
        "creditcard_product",
    ]
    return profile.category_shares(read_panel(spark, data_dir), columns)


def value_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by target and email flag to show how many converters are reachable by email."""
    return profile.value_counts(read_panel(spark, data_dir), ["target", "email"])


def history_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clients by their number of dated rows and distinct months. A mismatch indicates duplicates."""
    df = read_panel(spark, data_dir).where("client_id IS NOT NULL")
    lengths_df = aggregate(
        df,
        ["client_id"],
        {"n_month_rows": "count(month)", "n_months": "count(DISTINCT month)"},
    )
    return aggregate(
        lengths_df, ["n_month_rows", "n_months"], {"n_clients": "count(*)"}
    )


def id_last_digit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and clients by the last digit of `client_id` to check that IDs are uniformly distributed."""
    df = read_panel(spark, data_dir).where("client_id IS NOT NULL")
    clients_df = with_sql_columns(
        df.groupBy("client_id").count(), {"last_digit": last_character("client_id")}
    )
    return aggregate(
        clients_df, ["last_digit"], {"n_rows": "sum(count)", "n_clients": "count(*)"}
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate client-months and whether keeping the first row would drop conflicting values or targets."""
    duplicates_df = find_duplicate_keys(
        read_panel(spark, data_dir).where(HAS_KEY), KEY, "row_seq", watched="target"
    )
    return duplicates_df.selectExpr(
        *KEY,
        "n_rows",
        "n_versions",
        "n_watched AS n_targets",
        "first AS first_row_seq",
        "last AS last_row_seq",
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles for the target and numeric columns."""
    return profile.describe_numeric(
        read_panel(spark, data_dir), ["target", *NUMERIC_COLUMNS]
    )


def describe_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's type, with summary statistics for numeric columns and the mode for strings and dates."""
    return profile.describe_all(_read_data_columns(spark, data_dir))


def exact_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric column's exact 5th percentile, median and 95th percentile."""
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    stats_df = profile.column_distributions(
        read_panel(spark, data_dir), NUMERIC_COLUMNS, quantiles
    )
    return stats_df.select("column_name", *quantiles)


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each numeric column's percentiles per month in a single scan, to monitor distribution drift."""
    dated_df = read_panel(spark, data_dir).where("month IS NOT NULL")
    return profile.approx_percentiles(
        dated_df, ["month"], NUMERIC_COLUMNS, [5, 25, 50, 75, 95]
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's number of distinct values in a single scan."""
    return profile.approx_distinct_counts(_read_data_columns(spark, data_dir))


def narrow_types(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cast floating-point columns that hold only whole numbers to integers, and list each column's old and new type.

    Writes the `retyped_panel` table.
    """
    panel_df = read_panel(spark, data_dir)
    cast_df = Workspace.open(spark, out_dir, "narrow_types").write_table(
        "retyped_panel", profile.narrow_types(panel_df)
    )
    old_types = dict(panel_df.dtypes)
    new_types = dict(cast_df.dtypes)
    type_changes = [(name, old_types[name], new_types[name]) for name in DATA_COLUMNS]
    return create_small_df(
        spark,
        type_changes,
        "column_name string, stored_type string, narrow_type string",
    )


def prediction_window_stats(
    spark: SparkSession, data_dir: str, *, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Compare the external card payments and debits of converters and non-converters in each prediction month."""
    df = read_panel(spark, data_dir).where(campaign.in_prediction_window)
    return group_stats(
        df, ["month", "target"], ["creditcard_payment_external", DEBIT_COUNT]
    )


def converter_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract account and spending columns for converters with no active package, with panel-wide row numbers."""
    selected_columns = {
        *filter_column_names(DATA_COLUMNS, containing=["savingaccount", "active"]),
        *filter_column_names(DATA_COLUMNS, suffix="amounts"),
        *filter_column_names(DATA_COLUMNS, containing=["spend"]),
    }
    columns_sql = ", ".join(
        [*KEY, *(name for name in DATA_COLUMNS if name in selected_columns)]
    )
    # Every row must be numbered, so null out the payload of non-matching rows to keep the shuffle small.
    extract_expr = f"if(target = 1 AND NOT package_active <=> 'Yes', struct({columns_sql}), NULL) AS extract"
    df = read_panel(spark, data_dir).selectExpr("row_seq", extract_expr)
    numbered_df = with_row_numbers(df, [], ["row_seq"], "row_num", start=0)
    return numbered_df.where("extract IS NOT NULL").select(
        "row_num", "row_seq", "extract.*"
    )
