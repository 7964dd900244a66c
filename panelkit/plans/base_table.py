"""The analytical base table (ABT): one wide, labelled row per client in the cohort.

The table is written flat, with 319 columns. Jobs return it with its three large groups of numeric features packed
into arrays by `pack_feature_arrays`.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from panelkit.campaign import DEFAULT_CAMPAIGN, Campaign
from panelkit.functions.sql import array_of, literal
from panelkit.operators.columns import with_sql_columns
from panelkit.operators.dedup import require_unique
from panelkit.operators.outliers import Bounds
from panelkit.plans.activity import FEATURE_GROUPS, RATIOS, with_percent_shares
from panelkit.plans.histories import build_cohort_histories, report_missing_price_index
from panelkit.plans.identity import IdentityFeatureConfig
from panelkit.plans.money import (
    fit_money_bounds,
    get_summary_column_names,
    summary_value_expr,
    with_money_summaries,
)
from panelkit.plans.panel import read_panel
from panelkit.schema import COUNT_COLUMNS, MONEY_COLUMNS
from panelkit.sources.tables import read_table
from panelkit.sources.workspace import Workspace
from panelkit.storage import spool

__all__ = ["abt_build", "abt_cutoff_money", "abt_point_in_time"]

BASE_TABLE = "base_table"


@dataclass(frozen=True)
class BaseTableConfig:
    """Configuration for a base table variant.

    `sees_future`: include months after the cutoff when computing money caps and statistics.
    `cutoff_money`: use cutoff-month amounts for the base money columns instead of the first non-null clipped amounts.
    `money_leads`: place the base money columns before the counts, so they take priority in correlation pruning.
    """

    identity: IdentityFeatureConfig = IdentityFeatureConfig()
    sees_future: bool = True
    cutoff_money: bool = False
    money_leads: bool = False

    def visible(self, histories: DataFrame, campaign: Campaign) -> DataFrame:
        """Filter out months after the cutoff from each history, unless `sees_future` is set."""
        if self.sees_future:
            return histories
        return with_sql_columns(
            histories,
            {
                "months": f"filter(months, entry -> entry.month <= {literal(campaign.cutoff)})"
            },
        )

    def assemble(self, histories: DataFrame, bounds: Bounds) -> DataFrame:
        """Build the flat base table as a row-wise projection of the histories returned by `visible`."""
        summarized = with_money_summaries(histories, bounds)
        cutoff_rows = summarized.select(
            "client_id", "tgt", "later", "at_cutoff.*", "summaries"
        )
        with_shares = with_percent_shares(cutoff_rows)
        activity_cols = with_shares.columns[len(cutoff_rows.columns) :]

        statistic_exprs = {
            name: summary_value_expr(column, index)
            for column in MONEY_COLUMNS
            for index, name in enumerate(get_summary_column_names(column))
        }
        money_exprs = {name: statistic_exprs.pop(name) for name in MONEY_COLUMNS}
        if self.cutoff_money:
            money_exprs = {name: f"coalesce({name}, 0)" for name in MONEY_COLUMNS}

        column_exprs = {
            "client_id": "client_id",
            "package_active": "package_active",
            **(money_exprs if self.money_leads else {}),
            **{name: f"coalesce({name}, 0)" for name in COUNT_COLUMNS},
            **{name: name for name in activity_cols},
            **{name: f"coalesce({ratio}, 0)" for name, ratio in RATIOS.items()},
            "tgt": "tgt",
            **{name: name for name in self.identity.columns},
            **self.identity.expressions,
            **money_exprs,
            **statistic_exprs,
        }
        return with_shares.selectExpr(
            *(f"{expression} AS {name}" for name, expression in column_exprs.items())
        )


ORIGINAL_SPEC = BaseTableConfig()
CUTOFF_MONEY = BaseTableConfig(cutoff_money=True, money_leads=True)
POINT_IN_TIME = BaseTableConfig(
    IdentityFeatureConfig(from_later=(), insured="Yes"),
    sees_future=False,
    cutoff_money=True,
)


def read_histories(spark: SparkSession, data_dir: str, campaign: Campaign) -> DataFrame:
    """Materialize the cohort histories once, so validation and cap fitting read only the columns they need."""
    price_index = read_table(spark, data_dir, "price_index")
    return spool(
        build_cohort_histories(read_panel(spark, data_dir), price_index, campaign)
    )


def store_base_table(
    histories: DataFrame,
    recipe: BaseTableConfig,
    campaign: Campaign,
    workspace: Workspace,
) -> tuple[DataFrame, Bounds]:
    """Build, validate and write the flat base table. Return the table and its fitted money bounds."""
    visible_histories = recipe.visible(histories, campaign)
    report_missing_price_index(visible_histories, workspace)
    bounds = fit_money_bounds(visible_histories)
    table = recipe.assemble(visible_histories, bounds)
    require_unique(table, ["client_id"])
    return workspace.write_table(BASE_TABLE, table), bounds


def build_base_table(
    spark: SparkSession,
    data_dir: str,
    recipe: BaseTableConfig,
    campaign: Campaign,
    workspace: Workspace,
) -> DataFrame:
    """Build the flat base table from the typed panel and write it to the workspace."""
    table, _ = store_base_table(
        read_histories(spark, data_dir, campaign), recipe, campaign, workspace
    )
    return table


def pack_feature_arrays(df: DataFrame) -> DataFrame:
    """Pack the activity, base money and money statistic columns into one array each, preserving column order."""
    array_columns = {
        "activity": [
            name
            for name in df.columns
            if name in FEATURE_GROUPS or name.endswith("_vs_total")
        ],
        "money_values": MONEY_COLUMNS,
        "money_stats": [
            name
            for column in MONEY_COLUMNS
            for name in get_summary_column_names(column)[1:]
        ],
    }
    array_exprs = {
        name: f"{array_of(columns)} AS {array_name}"
        for array_name, columns in array_columns.items()
        for name in columns
    }
    return df.selectExpr(
        *dict.fromkeys(array_exprs.get(name, name) for name in df.columns)
    )


def abt_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    campaign: Campaign = DEFAULT_CAMPAIGN,
) -> DataFrame:
    """Build the base table with cutoff-month activity, the label, identity features and full-history money statistics.

    Writes `base_table` and `unindexed_rows`. Some features leak data from after the cutoff; see `abt_point_in_time`.
    """
    workspace = Workspace.open(spark, out_dir, "abt_build")
    return pack_feature_arrays(
        build_base_table(spark, data_dir, ORIGINAL_SPEC, campaign, workspace)
    )


def abt_cutoff_money(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    campaign: Campaign = DEFAULT_CAMPAIGN,
) -> DataFrame:
    """Build the base table using unclipped cutoff-month amounts as the base money columns."""
    workspace = Workspace.open(spark, out_dir, "abt_cutoff_money")
    return pack_feature_arrays(
        build_base_table(spark, data_dir, CUTOFF_MONEY, campaign, workspace)
    )


def abt_point_in_time(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    campaign: Campaign = DEFAULT_CAMPAIGN,
) -> DataFrame:
    """Build the base table using only features available at the cutoff, so a model trained on it can be deployed."""
    workspace = Workspace.open(spark, out_dir, "abt_point_in_time")
    return pack_feature_arrays(
        build_base_table(spark, data_dir, POINT_IN_TIME, campaign, workspace)
    )
