"""DuckDB reference queries for the money jobs."""

from panelkit.plans.cleaning_sql import clip_money_sql
from panelkit.plans.panel_sql import (
    MIDPOINT_BALANCE,
    alias_expressions,
    expand_template,
    build_statistic_exprs,
    expand_union_all,
    with_cohort_cte,
    with_dedup_cte,
)
from panelkit.schema import MONEY_COLUMNS, NUMERIC_COLUMNS

DEFLATE_MONEY = f"""{with_dedup_cte()}
SELECT client_id, month, {expand_template("@ / cer AS @_cer", MONEY_COLUMNS)} FROM kept JOIN price_index USING (month)"""

IMPUTED_COHORT = f"""SELECT * REPLACE ({MIDPOINT_BALANCE} AS savingaccount_balance_average)
    FROM cohort LEFT JOIN price_index USING (month)"""


def nominal_and_real_statistics(over_clause: str = "") -> str:
    """Return a SQL template for the seven nominal and seven real statistics of the money column `@`."""
    return ", ".join(
        [
            *build_statistic_exprs("@", over_clause).values(),
            *build_statistic_exprs("@ / cer", over_clause).values(),
        ]
    )


def build_money_features_sql(cohort_table: str) -> str:
    """Build the money features query over `cohort_table`, which must include `cer`."""
    first_non_null = "first({0} ORDER BY row_seq) FILTER ({0} IS NOT NULL)"
    stats_template = f"[{first_non_null.format('@ / cer')}, {nominal_and_real_statistics()}]::DOUBLE[] AS @_stats"
    return f"""SELECT client_id, {expand_template(first_non_null.format("@") + " AS @", MONEY_COLUMNS)}, {expand_template(stats_template, MONEY_COLUMNS)}
        FROM ({clip_money_sql(cohort_table)}) GROUP BY client_id"""


MONEY_FEATURES = f"{with_cohort_cte()}, filled AS ({IMPUTED_COHORT}) {build_money_features_sql('filled')}"

REAL_MONEY_BY_REGION = f"""{with_dedup_cte()}
SELECT coalesce(region_name, 'Missing') AS region_name, month, count(*) AS n_clients,
    coalesce(sum(creditcard_total_spending / cer), 0) AS spending_cer_sum,
    median(savingaccount_balance_average / cer) AS balance_cer_median
FROM kept JOIN price_index USING (month) LEFT JOIN region_aliases ON region = spelling GROUP BY 1, 2"""

CLIENT_PERCENTILES = f"""{with_dedup_cte()}
SELECT client_id, column_name, count(v) AS n_values, avg(v) AS mean_value,
    {expand_template("quantile_cont(v, 0.@) AS p@", ["05", "25", "50", "75", "95"])}
FROM ({expand_union_all("SELECT client_id, '@' AS column_name, @::DOUBLE AS v FROM kept", NUMERIC_COLUMNS)})
GROUP BY client_id, column_name"""

CLIENT_DISTINCT_VALUES = f"""{with_dedup_cte()}
SELECT client_id, column_name, coalesce(list(DISTINCT v ORDER BY v) FILTER (v IS NOT NULL), []) AS distinct_values,
    count(DISTINCT v)::INTEGER AS n_distinct
FROM ({expand_union_all("SELECT client_id, '@' AS column_name, @ AS v FROM kept", MONEY_COLUMNS)})
GROUP BY client_id, column_name"""

ATTACH_CLIENT_STATS = f"""
SELECT row_seq, client_id, month, creditcard_total_spending, stats.* EXCLUDE (client_id)
FROM client_months JOIN (
    SELECT client_id, {alias_expressions(build_statistic_exprs("creditcard_total_spending"), "creditcard_total_spending_")}
    FROM client_months GROUP BY client_id) stats USING (client_id)"""
