"""End-to-end cleaning pipeline, from the raw panel to a labelled profile of each eligible client."""

from pyspark.sql import DataFrame, Row, SparkSession

from panelkit.campaign import DEFAULT_CAMPAIGN, Campaign
from panelkit.functions import series
from panelkit.functions.scalars import clip_to_bounds
from panelkit.functions.sql import array_of, literal_array
from panelkit.operators.columns import aggregate, with_sql_columns, collect_aggregates
from panelkit.operators.dedup import require_unique
from panelkit.operators.quantiles import summarize
from panelkit.plans.cleaning import is_valid_row, quarantine_invalid_rows
from panelkit.plans.cohorts import (
    filter_cohort_members,
    compute_funnel_counts,
    summarize_clients,
)
from panelkit.plans.panel import deflate_money_columns, deduplicate_panel, read_panel
from panelkit.schema import NUMERIC_COLUMNS
from panelkit.sources.tables import read_table
from panelkit.sources.workspace import Workspace
from panelkit.storage import spool

__all__ = ["panel_to_client_profiles"]

OUTLIER_QUANTILES = {"low": 0.05, "high": 0.95}
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def panel_to_client_profiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    campaign: Campaign = DEFAULT_CAMPAIGN,
) -> DataFrame:
    """Clean the panel and summarize every numeric column per eligible client over the training months.

    Invalid rows go to `quarantine`, duplicates are dropped and money columns are deflated. Nulls are forward-filled per
    client, falling back to the column mean, and outliers are winsorized at the 5th and 95th percentiles. Writes the means
    and quartiles, in column order, to `client_profiles`, and reports row and client counts after every stage.
    """
    workspace = Workspace.open(spark, out_dir, "panel_to_client_profiles")
    panel = read_panel(spark, data_dir)
    quarantine_invalid_rows(panel, campaign, workspace)
    deflated_df = deflate_money_columns(
        deduplicate_panel(panel.where(is_valid_row(campaign))),
        read_table(spark, data_dir, "price_index"),
    )
    clients = spool(_collect_training_months(deflated_df, campaign))

    cohort = filter_cohort_members(clients, campaign)
    require_unique(cohort, ["client_id"])
    statistic_exprs = {"mean": series.mean("known")} | {
        name: series.quantile("known", q) for name, q in QUARTILES.items()
    }
    summary_exprs = (
        f"transform(tamed, known -> {expression}) AS {name}_values"
        for name, expression in statistic_exprs.items()
    )
    winsorized_df = with_sql_columns(cohort, {"tamed": _fit_clean_series_expr(cohort)})
    profiles = workspace.write_table(
        "client_profiles", winsorized_df.selectExpr("client_id", "tgt", *summary_exprs)
    )
    _report_stage_counts(panel, clients, campaign, workspace)
    return profiles


def _collect_training_months(df: DataFrame, campaign: Campaign) -> DataFrame:
    """Collect each client's `months` up to the cutoff, with original (`given`) and forward-filled (`carried`) values."""
    forward_fill_exprs = (
        f"last({name}, true) OVER (PARTITION BY client_id ORDER BY month)"
        for name in NUMERIC_COLUMNS
    )
    arrays_df = with_sql_columns(
        df,
        {"given": array_of(NUMERIC_COLUMNS), "carried": array_of(forward_fill_exprs)},
    )
    months_expr = (
        f"collect_list(struct(given, carried)) FILTER (WHERE {campaign.up_to_cutoff})"
    )
    return summarize_clients(arrays_df, campaign, {"months": months_expr})


def _fit_clean_series_expr(cohort: DataFrame) -> str:
    """Fit each column's mean and outlier bounds, and return SQL for a client's imputed, clipped and sorted series."""

    def explode_values(field: str) -> DataFrame:
        monthly_df = cohort.selectExpr(f"explode(months.{field}) AS numbers")
        return monthly_df.selectExpr("posexplode(numbers) AS (column_no, value)")

    def statistic_lookup_expr(stats_rows: list[Row], statistic: str) -> str:
        values_by_column = {row.column_no: row[statistic] for row in stats_rows}
        return f"cast({literal_array(map(values_by_column.get, range(len(NUMERIC_COLUMNS))))} AS array<double>)[column_no]"

    mean_expr = statistic_lookup_expr(
        aggregate(
            explode_values("given"), ["column_no"], {"mean": "avg(value)"}
        ).collect(),
        "mean",
    )
    imputed_df = with_sql_columns(
        explode_values("carried"), {"value": f"coalesce(value, {mean_expr})"}
    )
    bounds = summarize(imputed_df, ["column_no"], OUTLIER_QUANTILES).collect()
    clipped_expr = clip_to_bounds(
        f"coalesce(month.carried[column_no], {mean_expr})",
        statistic_lookup_expr(bounds, "low"),
        statistic_lookup_expr(bounds, "high"),
    )
    series_expr = series.sorted_non_null(f"transform(months, month -> {clipped_expr})")
    return f"transform(sequence(0, {len(NUMERIC_COLUMNS) - 1}), column_no -> {series_expr})"


def _report_stage_counts(
    panel: DataFrame, clients: DataFrame, campaign: Campaign, workspace: Workspace
) -> None:
    count_exprs = {
        "loaded": "array(count(*), count(DISTINCT client_id))",
        "n_sound": f"count_if({is_valid_row(campaign)})",
    }
    raw_counts = collect_aggregates(panel, count_exprs)
    funnel_counts = compute_funnel_counts(clients, campaign)
    n_members = funnel_counts["no_package"][1]
    stage_counts = {
        "loaded": raw_counts["loaded"],
        "sound": [raw_counts["n_sound"], funnel_counts["deduplicated"][1]],
        **funnel_counts,
        "training_months": [n_members * campaign.training_months, n_members],
        "client_profiles": [n_members, n_members],
    }
    workspace.report(
        "stages",
        [
            {"stage": name, "n_rows": counts[0], "n_clients": counts[1]}
            for name, counts in stage_counts.items()
        ],
    )
