"""Aggregate all feature inputs into one row per cohort client.

After this step, building a base table requires no further join or shuffle. Each history row contains:

- `client_id` and the label `tgt`;
- `at_cutoff`, the cutoff month's values;
- `later`, the region and card product in the first prediction month, or null if that month is missing;
- `months`, one (`row_seq`, `month`, `cer`, `money`) struct per deduplicated row in arrival order, where `money`
  lists the amounts in the order of `MONEY_COLUMNS`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from panelkit.campaign import EXCLUDING_PRODUCTS, Campaign
from panelkit.functions.sql import array_of, literal, struct_of
from panelkit.plans.cohorts import filter_cohort_members, summarize_clients
from panelkit.plans.panel import (
    deduplicate_panel,
    impute_average_balance,
    with_price_index,
)
from panelkit.schema import DATA_COLUMNS, KEY, MONEY_COLUMNS
from panelkit.sources.workspace import Workspace

PREDICTION_MONTH_COLUMNS = ("region", "creditcard_product")


def prediction_month_values_expr(campaign: Campaign) -> str:
    """Return SQL for a struct of `PREDICTION_MONTH_COLUMNS` in the first prediction month, and null otherwise."""
    return f"if(month = {literal(campaign.prediction_window[0])}, {struct_of(PREDICTION_MONTH_COLUMNS)}, NULL)"


def build_cohort_histories(
    panel: DataFrame,
    price_index: DataFrame,
    campaign: Campaign,
    n_months: int | None = None,
) -> DataFrame:
    """Build the cohort's histories from a raw panel, imputing missing average balances."""
    return filter_cohort_members(
        build_client_histories(panel, price_index, campaign), campaign, n_months
    )


def build_client_histories(
    panel: DataFrame,
    price_index: DataFrame,
    campaign: Campaign,
    monthly_exprs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Build histories and funnel columns for all clients, in the cohort or not. `monthly_exprs` adds fields to `months`."""
    monthly_exprs = {"money": array_of(MONEY_COLUMNS), **(monthly_exprs or {})}
    cutoff_values = struct_of(
        name for name in DATA_COLUMNS if name not in ("client_id", "target")
    )
    # Most columns are needed for only one month, so drop their values in the other months before any shuffle.
    projected_df = impute_average_balance(panel).selectExpr(
        "row_seq",
        *KEY,
        "target",
        *EXCLUDING_PRODUCTS,
        f"if({campaign.at_cutoff}, {cutoff_values}, NULL) AS at_cutoff",
        f"{prediction_month_values_expr(campaign)} AS later",
        *(f"{expression} AS {name}" for name, expression in monthly_exprs.items()),
    )
    agg_exprs = {
        "at_cutoff": "first(at_cutoff, true)",
        "later": "first(later, true)",
        "months": f"sort_array(collect_list({struct_of(['row_seq', 'month', 'cer', *monthly_exprs])}))",
    }
    return summarize_clients(
        with_price_index(deduplicate_panel(projected_df), price_index),
        campaign,
        agg_exprs,
    )


def explode_monthly_amounts(
    histories: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Explode `months` into one row per client and month, with a column for each struct field and each amount."""
    monthly_df = histories.selectExpr(
        "client_id", *passthrough_columns, "inline(months)"
    )
    return monthly_df.selectExpr(
        "*", *(f"money[{i}] AS {name}" for i, name in enumerate(MONEY_COLUMNS))
    )


def report_missing_price_index(histories: DataFrame, workspace: Workspace) -> None:
    """Record rows whose month has no price index in `unindexed_rows`. Their inflation-adjusted values are null."""
    unindexed_df = histories.selectExpr(
        "client_id", "inline(filter(months, entry -> entry.cer IS NULL))"
    )
    workspace.set_aside("unindexed_rows", unindexed_df.select(*KEY))
