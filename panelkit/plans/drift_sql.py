"""DuckDB reference query for the drift job."""

from panelkit.plans.panel_sql import expand_union_all, with_dedup_cte
from panelkit.schema import COUNT_COLUMNS, MONEY_COLUMNS, TEXT_COLUMNS

FEATURE_DRIFT = f"""{with_dedup_cte()},
priced AS (SELECT *, month <= DATE '2019-01-01' AS is_base FROM kept LEFT JOIN price_index USING (month)
    WHERE month >= DATE '2018-08-01'),
numbers AS ({expand_union_all("SELECT month, is_base, '@' AS column_name, @ / cer AS x FROM priced", MONEY_COLUMNS)}
    UNION ALL {expand_union_all("SELECT month, is_base, '@', @ FROM priced", COUNT_COLUMNS)}),
texts AS ({expand_union_all("SELECT month, is_base, '@' AS column_name, @ AS x FROM priced", TEXT_COLUMNS)}),
sorted AS (SELECT column_name, list_sort(list(x)) AS xs FROM numbers WHERE is_base AND x IS NOT NULL GROUP BY ALL),
cuts AS (SELECT column_name, [xs[ceil(k * len(xs) / 10)::BIGINT] FOR k IN range(1, 10)] AS edges FROM sorted),
binned AS (
    SELECT month, is_base, column_name,
        CASE WHEN x IS NULL THEN 'null' ELSE coalesce(len([e FOR e IN edges IF e < x]), 0)::VARCHAR END AS bin
    FROM numbers LEFT JOIN cuts USING (column_name)
    UNION ALL
    SELECT month, is_base, column_name, CASE WHEN x IS NULL THEN 'null'
        WHEN bool_or(is_base) OVER (PARTITION BY column_name, x) THEN '=' || x ELSE 'unseen' END
    FROM texts),
counts AS MATERIALIZED (SELECT month, is_base, column_name, bin, count(*) AS n FROM binned GROUP BY ALL),
cells AS (
    SELECT later.month, column_name, bin, coalesce(sum(n) FILTER (NOT is_base), 0) AS now,
        coalesce(sum(n) FILTER (is_base), 0) AS base
    FROM (SELECT DISTINCT month FROM priced WHERE NOT is_base) later
        JOIN counts ON is_base OR counts.month = later.month
    GROUP BY ALL),
shares AS (SELECT *, greatest(now / sum(now) OVER whole, 0.0001) AS a,
        greatest(base / nullif(sum(base) OVER whole, 0), 0.0001) AS b
    FROM cells WINDOW whole AS (PARTITION BY month, column_name))
SELECT month, column_name, sum(now)::BIGINT AS n_rows, coalesce(sum(now) FILTER (bin = 'null'), 0)::BIGINT AS n_nulls,
    CASE WHEN sum(base) > 0 THEN sum((a - b) * ln(a / b)) END AS psi
FROM shares GROUP BY ALL"""
