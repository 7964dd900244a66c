"""DuckDB reference query for the end-to-end cleaning pipeline."""

from panelkit.plans.cleaning_sql import PANEL_INCONSISTENCIES
from panelkit.plans.panel_sql import expand_template, with_cohort_cte
from panelkit.schema import COUNT_COLUMNS, MONEY_COLUMNS

_CONSISTENT_ROWS = f"(SELECT * FROM client_months WHERE row_seq NOT IN (SELECT row_seq FROM ({PANEL_INCONSISTENCIES})))"

PANEL_TO_CLIENT_PROFILES = f"""{with_cohort_cte(_CONSISTENT_ROWS)},
cells AS (
    SELECT client_id, month, unnest(range(25)) AS n,
        unnest([{expand_template("@ / cer", MONEY_COLUMNS)}, {expand_template("@::DOUBLE", COUNT_COLUMNS)}]) AS x
    FROM cohort LEFT JOIN price_index USING (month) WHERE month <= DATE '2019-01-01'),
filled AS (
    SELECT client_id, n, coalesce(last_value(x IGNORE NULLS) OVER (PARTITION BY client_id, n ORDER BY month),
        avg(x) OVER (PARTITION BY n)) AS x
    FROM cells),
bounds AS (SELECT n, quantile_cont(x, 0.05) AS low, quantile_cont(x, 0.95) AS high FROM filled GROUP BY n),
tamed AS (SELECT client_id, n, least(greatest(x, low), high) AS x FROM filled JOIN bounds USING (n)),
summaries AS (
    SELECT client_id, n, avg(x) AS mean, quantile_cont(x, 0.25) AS p25, median(x) AS p50, quantile_cont(x, 0.75) AS p75
    FROM tamed GROUP BY ALL)
SELECT client_id, tgt, {expand_template("list(@ ORDER BY n) AS @_values", ["mean", "p25", "p50", "p75"])}
FROM summaries JOIN members USING (client_id) GROUP BY ALL"""
