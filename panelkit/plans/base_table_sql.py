"""DuckDB reference queries for the base table jobs."""

from panelkit.plans.activity_sql import PERCENT_SHARES, RATIOS
from panelkit.plans.identity_sql import build_identity_features_sql
from panelkit.plans.money_sql import IMPUTED_COHORT, build_money_features_sql
from panelkit.plans.panel_sql import (
    AT_CUTOFF,
    alias_expressions,
    expand_template,
    with_cohort_cte,
)
from panelkit.schema import COUNT_COLUMNS, MONEY_COLUMNS


def base_table(
    panel: str = "client_months",
    *,
    cutoff_money: bool = False,
    point_in_time: bool = False,
) -> str:
    """Return a query that builds the base table from a raw panel, with features packed into arrays."""
    money_template = (
        "coalesce(january.@, 0)" if cutoff_money or point_in_time else "money.@"
    )
    money_values = (
        f"[{expand_template(money_template, MONEY_COLUMNS)}] AS money_values,"
    )
    money_source = (
        "filled WHERE month <= DATE '2019-01-01'" if point_in_time else "filled"
    )
    return f"""{with_cohort_cte(panel)},
    filled AS ({IMPUTED_COHORT}),
    january AS (SELECT *, {alias_expressions(PERCENT_SHARES)}, {alias_expressions(RATIOS)} FROM filled WHERE {AT_CUTOFF}),
    identities AS ({build_identity_features_sql("2019-01-01", "Yes") if point_in_time else build_identity_features_sql()}),
    money AS ({build_money_features_sql(money_source)})
    SELECT client_id, package_active, {money_values if cutoff_money else ""}
        {expand_template("coalesce(@, 0) AS @", COUNT_COLUMNS)}, [{expand_template("@", PERCENT_SHARES)}] AS activity,
        {expand_template("coalesce(@, 0) AS @", RATIOS)}, tgt, identities.* EXCLUDE (client_id),
        {"" if cutoff_money else money_values} flatten([{expand_template("@_stats", MONEY_COLUMNS)}]) AS money_stats
    FROM january JOIN members USING (client_id) JOIN identities USING (client_id) JOIN money USING (client_id)"""


ABT_BUILD = base_table()
ABT_CUTOFF_MONEY = base_table(cutoff_money=True)
ABT_POINT_IN_TIME = base_table(point_in_time=True)
