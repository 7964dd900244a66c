"""Inflation adjustment and per-client statistics for the money columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.campaign import DEFAULT_CAMPAIGN, Campaign
from panelkit.functions import series
from panelkit.operators.columns import (
    aggregate,
    with_sql_columns,
    unpivot_columns,
    with_column_name,
)
from panelkit.operators.group_stats import attach_group_stats
from panelkit.operators.outliers import Bounds, sigma_bounds
from panelkit.operators.quantiles import summarize
from panelkit.operators.series_summary import SUMMARY_WIDTH, summarize_series
from panelkit.plans.histories import (
    build_cohort_histories,
    explode_monthly_amounts,
    report_missing_price_index,
)
from panelkit.plans.panel import (
    deduplicate_panel,
    read_deduplicated_panel,
    read_panel,
    with_price_index,
    with_region_name,
)
from panelkit.schema import (
    AVERAGE_BALANCE,
    CARD_SPENDING,
    KEY,
    MONEY_COLUMNS,
    MONEY_FLOORS,
    NUMERIC_COLUMNS,
)
from panelkit.sources.tables import read_table
from panelkit.sources.workspace import Workspace
from panelkit.storage import materialize

__all__ = [
    "deflate_money",
    "money_features",
    "real_money_by_region",
    "client_percentiles",
    "client_distinct_values",
    "attach_client_stats",
]


def get_summary_column_names(column: str) -> list[str]:
    """Return a money column's summary names in order: first non-null clipped and real amounts, then statistics of each."""
    variants = (column, f"{column}_cer")
    return [
        *variants,
        *(
            f"{variant}_{statistic}"
            for variant in variants
            for statistic in series.STATISTICS
        ),
    ]


def with_money_summaries(
    histories: DataFrame, bounds: Bounds, column_counts_expr: str | None = None
) -> DataFrame:
    """Add the `summaries` array read by `summary_value_expr` and `summary_slice_expr`.

    `column_counts_expr` gives the number of leading money columns each entry of `months` contributes to (default: all).
    """
    floors, caps = (
        [limits[name] for name in MONEY_COLUMNS]
        for limits in (bounds.floors, bounds.caps)
    )
    column_counts = F.expr(
        column_counts_expr or f"array_repeat({len(MONEY_COLUMNS)}, size(months))"
    )
    summaries = summarize_series(
        F.col("months.money"), F.col("months.cer"), column_counts, floors, caps
    )
    return histories.withColumn("summaries", summaries)


def summary_value_expr(column: str, place: int) -> str:
    """Return SQL for a money column's summary value at index `place` in `get_summary_column_names`."""
    return f"get(summaries, {MONEY_COLUMNS.index(column) * SUMMARY_WIDTH + place})"


def summary_slice_expr(column: str, place: int) -> str:
    """Return SQL for the array slice of a money column's summary from index `place` to the end."""
    return f"slice(summaries, {MONEY_COLUMNS.index(column) * SUMMARY_WIDTH + place + 1}, {SUMMARY_WIDTH - place})"


def fit_money_bounds(histories: DataFrame) -> Bounds:
    """Return clipping bounds with the default floors and caps fitted on all months in the histories."""
    return sigma_bounds(explode_monthly_amounts(histories), MONEY_FLOORS)


def deflate_money(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Adjust each client's monthly amounts for inflation so that they are comparable across months.

    Rows whose month has no price index are written to `unindexed_rows` and reported rather than imputed.
    """
    indexed_df = with_price_index(
        read_panel(spark, data_dir), read_table(spark, data_dir, "price_index")
    )
    unindexed_df = deduplicate_panel(indexed_df.where("cer IS NULL").drop("cer"))
    Workspace.open(spark, out_dir, "deflate_money").set_aside(
        "unindexed_rows", unindexed_df
    )
    deflated_exprs = (f"{name} / cer AS {name}_cer" for name in MONEY_COLUMNS)
    return deduplicate_panel(indexed_df.where("cer IS NOT NULL")).selectExpr(
        *KEY, *deflated_exprs
    )


def money_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    campaign: Campaign = DEFAULT_CAMPAIGN,
) -> DataFrame:
    """Clip and deflate the cohort's money columns, then summarize the monthly values per client.

    Each money column holds its first non-null value; COLUMN_stats holds the rest of `get_summary_column_names`.
    """
    price_index = read_table(spark, data_dir, "price_index")
    histories = build_cohort_histories(
        read_panel(spark, data_dir), price_index, campaign
    )
    histories = materialize(histories.select("client_id", "months"))
    report_missing_price_index(
        histories, Workspace.open(spark, out_dir, "money_features")
    )
    return with_money_summaries(histories, fit_money_bounds(histories)).selectExpr(
        "client_id",
        *(f"{summary_value_expr(name, 0)} AS {name}" for name in MONEY_COLUMNS),
        *(f"{summary_slice_expr(name, 1)} AS {name}_stats" for name in MONEY_COLUMNS),
    )


def real_money_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inflation-adjusted total card spending and median balance by standardized region and month."""
    deduplicated_df = read_deduplicated_panel(
        spark, data_dir, ["region", CARD_SPENDING, AVERAGE_BALANCE]
    )
    indexed_df = with_price_index(
        deduplicated_df, read_table(spark, data_dir, "price_index")
    ).where("cer IS NOT NULL")
    group_keys = ["region_name", "month"]
    deflated_df = materialize(
        with_region_name(
            indexed_df, read_table(spark, data_dir, "region_aliases")
        ).selectExpr(
            *group_keys,
            f"{CARD_SPENDING} / cer AS spending",
            f"{AVERAGE_BALANCE} / cer AS value",
        )
    )
    spending_df = aggregate(
        deflated_df,
        group_keys,
        {"n_clients": "count(*)", "spending_cer_sum": "coalesce(sum(spending), 0)"},
    )
    balances_df = summarize(
        deflated_df, group_keys, {"balance_cer_median": 0.5}
    ).select(*group_keys, "balance_cer_median")
    return spending_df.join(balances_df, group_keys)


def _collect_client_series(kept: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per client and `column_name`, with the client's monthly values in the `value` array."""
    struct_fields = ", ".join(f"double({name}) AS {name}" for name in columns)
    clients = aggregate(
        kept, ["client_id"], {"months": f"collect_list(struct({struct_fields}))"}
    )
    return with_column_name(
        unpivot_columns(
            clients, (f"months.{name}" for name in columns), keep=["client_id"]
        ),
        columns,
    )


CLIENT_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def client_percentiles(
    spark: SparkSession,
    data_dir: str,
    *,
    quantiles: Mapping[str, float] = CLIENT_QUANTILES,
) -> DataFrame:
    """Compute the mean and exact percentiles of every numeric column across each client's months."""
    series_df = _collect_client_series(
        read_deduplicated_panel(spark, data_dir, NUMERIC_COLUMNS), NUMERIC_COLUMNS
    )
    return with_sql_columns(
        series_df, {"known": series.sorted_non_null("value")}
    ).selectExpr(
        "client_id",
        "column_name",
        "bigint(size(known)) AS n_values",
        f"{series.mean('known')} AS mean_value",
        *(
            f"{series.quantile('known', probability)} AS {name}"
            for name, probability in quantiles.items()
        ),
    )


def client_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each client's distinct amounts in each money column, such as successive card limits."""
    series_df = _collect_client_series(
        read_deduplicated_panel(spark, data_dir, MONEY_COLUMNS), MONEY_COLUMNS
    )
    distinct_df = series_df.selectExpr(
        "client_id",
        "column_name",
        f"{series.sorted_distinct('value')} AS distinct_values",
    )
    return with_sql_columns(distinct_df, {"n_distinct": "size(distinct_values)"})


def attach_client_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add per-client card spending statistics to every raw panel row."""
    spending_df = read_panel(spark, data_dir).select("row_seq", *KEY, CARD_SPENDING)
    return attach_group_stats(spending_df, "client_id", CARD_SPENDING)
