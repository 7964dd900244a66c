"""DuckDB reference queries for the end-to-end pipelines that do not train a model."""

from panelkit.plans.activity_sql import RATIOS
from panelkit.plans.base_table_sql import base_table
from panelkit.plans.cleaning_sql import drop_below_then_cap_sql
from panelkit.plans.exports_sql import EXPORTED_PANEL
from panelkit.plans.money_sql import IMPUTED_COHORT, nominal_and_real_statistics
from panelkit.plans.panel_sql import alias_expressions, expand_template, with_cohort_cte
from panelkit.schema import MONEY_COLUMNS, OPERATIONS_COLUMNS

EXPORT_TO_ABT = base_table(EXPORTED_PANEL)

_STATISTICS = f"[@ / cer, {nominal_and_real_statistics('OVER (PARTITION BY client_id)')}]::DOUBLE[] AS @_stats"

_MONEY_STEPS = ", ".join(
    f"""step{i + 1} AS MATERIALIZED (
        SELECT *, {expand_template(_STATISTICS, [name])} FROM ({drop_below_then_cap_sql(f"step{i}", name)}))"""
    for i, name in enumerate(MONEY_COLUMNS)
)

_FLOORED_SHARE = "(CASE WHEN operations = 0 THEN 0 ELSE floor(@ / operations) END)::BIGINT AS operations_@_vs_total"

EXPORT_TO_MONEY_PANEL = f"""{with_cohort_cte(EXPORTED_PANEL)},
step0 AS (
    SELECT client_id, month, cer, {expand_template("@", OPERATIONS_COLUMNS, " + ")} AS operations,
        {expand_template(_FLOORED_SHARE, OPERATIONS_COLUMNS)}, {alias_expressions(RATIOS)}, {expand_template("@", MONEY_COLUMNS)}
    FROM ({IMPUTED_COHORT})),
{_MONEY_STEPS}
SELECT * EXCLUDE (cer) FROM step16"""
