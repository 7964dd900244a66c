"""Panel cleaning jobs for duplicates, invalid rows, missing values and outliers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from panelkit.campaign import DEFAULT_CAMPAIGN, Campaign
from panelkit.functions.sql import array_of, is_in
from panelkit.operators import missing, outliers
from panelkit.operators.columns import with_sql_columns, collect_aggregates
from panelkit.operators.dedup import first_non_null
from panelkit.plans.panel import (
    HAS_KEY,
    deduplicate_panel,
    read_deduplicated_panel,
    read_panel,
    impute_average_balance,
)
from panelkit.schema import (
    AVERAGE_BALANCE,
    DATA_COLUMNS,
    FIRST_BALANCE,
    FLAG_COLUMNS,
    KEY,
    LAST_BALANCE,
    MONEY_FLOORS,
    NUMERIC_COLUMNS,
)
from panelkit.sources.workspace import Workspace
from panelkit.storage import materialize

__all__ = [
    "panel_dedup",
    "panel_inconsistencies",
    "fill_constant",
    "fill_balance_midpoint",
    "fill_mean",
    "fill_forward",
    "first_known_values",
    "money_clip",
    "drop_below_then_cap",
    "distribution_outliers",
]


def panel_dedup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the panel, keeping the first ingested row for each client and month.

    Writes the `panel` table and reports the number of duplicate and null-key rows.
    """
    workspace = Workspace.open(spark, out_dir, "panel_dedup")
    raw = read_panel(spark, data_dir)
    deduplicated = workspace.write_table(
        "panel", deduplicate_panel(raw), partition_by=["month"]
    )
    counts = collect_aggregates(
        raw, {"n_rows": "count(*)", "n_keyed": f"count_if({HAS_KEY})"}
    )
    n_deduplicated = deduplicated.count()
    workspace.report(
        "dedup",
        {
            "n_kept": n_deduplicated,
            "n_repeats": counts["n_keyed"] - n_deduplicated,
            "n_without_key": counts["n_rows"] - counts["n_keyed"],
        },
    )
    return deduplicated


def consistency_rules(campaign: Campaign) -> dict[str, str]:
    """Map each rule name to a SQL predicate matching the rows that violate it."""
    return {
        "missing_key": f"NOT ({HAS_KEY})",
        "month_outside": f"NOT {is_in('month', campaign.calendar)}",
        "bad_target": "target IS NULL OR target NOT IN (0, 1)",
        "bad_flag": " OR ".join(
            f"{flag} NOT IN ('Yes', 'No')" for flag in FLAG_COLUMNS
        ),
        "dates_reversed": "last_product_dt < first_product_dt",
    }


def is_valid_row(campaign: Campaign) -> str:
    """Return a SQL predicate matching rows with no rule violations. It never evaluates to null."""
    return (
        "NOT coalesce("
        + " OR ".join(
            f"({violation})" for violation in consistency_rules(campaign).values()
        )
        + ", false)"
    )


def quarantine_invalid_rows(
    panel: DataFrame, campaign: Campaign, workspace: Workspace
) -> DataFrame:
    """Write invalid rows to `quarantine`, listing each row's violations in `broken_rules`."""
    violated_rules = array_of(
        f"if({violation}, '{name}', NULL)"
        for name, violation in consistency_rules(campaign).items()
    )
    invalid_rows = with_sql_columns(
        panel.where(f"NOT ({is_valid_row(campaign)})"),
        {"broken_rules": f"array_compact({violated_rules})"},
    )
    return workspace.set_aside("quarantine", invalid_rows)


def panel_inconsistencies(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    campaign: Campaign = DEFAULT_CAMPAIGN,
) -> DataFrame:
    """Validate the panel and return one row per rule violation.

    Each input row is written exactly once: to `quarantine` with its `broken_rules`, or to `sound_rows` if valid.
    """
    workspace = Workspace.open(spark, out_dir, "panel_inconsistencies")
    panel = read_panel(spark, data_dir)
    workspace.write_table("sound_rows", panel.where(is_valid_row(campaign)))
    invalid_rows = quarantine_invalid_rows(panel, campaign, workspace)
    return invalid_rows.selectExpr(
        "row_seq", "explode(broken_rules) AS rule_name", *KEY
    )


def fill_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill numeric nulls with 0 and string nulls with '0', for tools that do not accept nulls."""
    return missing.fill_constant(read_panel(spark, data_dir))


def fill_balance_midpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null average balances as the midpoint of the month's first and last balance, and flag imputed rows."""
    balances = read_deduplicated_panel(
        spark, data_dir, [FIRST_BALANCE, LAST_BALANCE, AVERAGE_BALANCE]
    )
    imputed = impute_average_balance(
        with_sql_columns(balances, {"was_missing": f"{AVERAGE_BALANCE} IS NULL"})
    )
    return imputed.selectExpr(
        *KEY,
        AVERAGE_BALANCE,
        f"was_missing AND {AVERAGE_BALANCE} IS NOT NULL AS was_filled",
    )


def fill_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute numeric nulls with the column mean of the deduplicated panel, leaving the means unchanged."""
    return missing.fill_mean(
        materialize(read_deduplicated_panel(spark, data_dir, NUMERIC_COLUMNS)),
        NUMERIC_COLUMNS,
    )


def fill_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill nulls within each client. The target is excluded because it records an event."""
    columns = [name for name in DATA_COLUMNS if name not in (*KEY, "target")]
    return missing.fill_forward(
        read_panel(spark, data_dir).where(HAS_KEY),
        "client_id",
        ["month", "row_seq"],
        columns,
    )


def first_known_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per client with each column's first non-null value in ingestion order."""
    panel = read_panel(spark, data_dir).where("client_id IS NOT NULL")
    return first_non_null(
        panel,
        ["client_id"],
        "row_seq",
        [name for name in DATA_COLUMNS if name != "client_id"],
    )


def money_clip(
    spark: SparkSession,
    data_dir: str,
    *,
    floors: Mapping[str, float] = MONEY_FLOORS,
    sigmas: float = outliers.SIGMAS,
) -> DataFrame:
    """Clip each money column between its floor and `sigmas` standard deviations, keeping every client-month."""
    amounts = materialize(read_deduplicated_panel(spark, data_dir, list(floors)))
    return outliers.sigma_bounds(amounts, floors, sigmas).clip(amounts)


def drop_below_then_cap(
    spark: SparkSession,
    data_dir: str,
    *,
    floors: Mapping[str, float] = MONEY_FLOORS,
    sigmas: float = outliers.SIGMAS,
) -> DataFrame:
    """Drop client-months with a null or below-floor amount, and cap the rest at `sigmas` standard deviations."""
    return outliers.drop_below_then_cap(
        materialize(read_deduplicated_panel(spark, data_dir, list(floors))),
        floors,
        sigmas,
    )


def distribution_outliers(
    spark: SparkSession, data_dir: str, *, lower: float = 0.05, upper: float = 0.95
) -> DataFrame:
    """Winsorize each numeric column at its exact `lower` and `upper` quantiles, keeping every client-month."""
    numeric_panel = materialize(
        read_deduplicated_panel(spark, data_dir, NUMERIC_COLUMNS)
    )
    return outliers.quantile_bounds(numeric_panel, NUMERIC_COLUMNS, lower, upper).clip(
        numeric_panel
    )
