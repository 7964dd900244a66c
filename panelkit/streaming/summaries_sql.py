"""DuckDB reference queries that compute the summary streams' final tables from the full input."""

from panelkit.plans.panel_sql import (
    AT_CUTOFF,
    LABEL,
    alias_expressions,
    build_statistic_exprs,
    with_dedup_cte,
)

STREAM_COHORT_STATUS = f"""{with_dedup_cte()}
SELECT client_id, count(*) AS n_months,
    CASE WHEN count(*) != 9 THEN 'not_nine_months'
        WHEN count(*) FILTER ({AT_CUTOFF}) = 0 THEN 'no_cutoff_row'
        WHEN count(*) FILTER ({AT_CUTOFF} AND creditcard_cobranding = 'No') = 0 THEN 'cobranding'
        WHEN count(*) FILTER ({AT_CUTOFF} AND package_active = 'No') = 0 THEN 'package'
        ELSE 'eligible' END AS status,
    {LABEL} AS tgt
FROM kept GROUP BY client_id"""

STREAM_CLIENT_MONEY_STATS = f"""{with_dedup_cte()}
SELECT client_id, count(*) AS n_months, {alias_expressions(build_statistic_exprs("creditcard_total_spending / cer"), "spending_cer_")}
FROM kept LEFT JOIN price_index USING (month) GROUP BY client_id"""

STREAM_MONTH_SUMMARY = """
SELECT month, count(*) AS n_rows, count(DISTINCT client_id) AS n_clients,
    count(DISTINCT client_id) FILTER (target = 1) AS n_takers,
    coalesce(sum(creditcard_total_spending), 0) AS spending_sum
FROM client_months WHERE client_id IS NOT NULL AND month IS NOT NULL GROUP BY month"""
