"""DuckDB reference queries for the fitted transforms. Pruning and encoding are tested against pandas instead."""

from panelkit.plans.panel_sql import expand_template, with_dedup_cte
from panelkit.schema import CATEGORY_COLUMNS, NUMERIC_COLUMNS

_WITH_TRAINING_CTE = f"{with_dedup_cte()}, early AS (SELECT * FROM kept WHERE month <= DATE '2019-01-01')"

STANDARDIZE_FITTED = f"""{_WITH_TRAINING_CTE},
scales AS (SELECT {expand_template("avg(@) AS @_mean, coalesce(nullif(stddev_pop(@), 0), 1) AS @_scale", NUMERIC_COLUMNS)}
    FROM early)
SELECT client_id, month,
    {expand_template("(@ - (SELECT @_mean FROM scales)) / (SELECT @_scale FROM scales) AS @", NUMERIC_COLUMNS)}
FROM kept"""

_UNPIVOTED_CATEGORIES = " UNION ALL ".join(
    f"SELECT client_id, month, {i} AS column_no, {name} AS v FROM kept"
    for i, name in enumerate(CATEGORY_COLUMNS)
)

ONE_HOT_FITTED = f"""{with_dedup_cte()}, cells AS ({_UNPIVOTED_CATEGORIES}),
levels AS (SELECT column_no, v, (row_number() OVER (ORDER BY column_no, v) - 1)::INTEGER AS number
    FROM cells WHERE v IS NOT NULL AND month <= DATE '2019-01-01' GROUP BY column_no, v)
SELECT client_id, month, (SELECT count(*) FROM levels)::INTEGER AS n_levels,
    coalesce(list(number ORDER BY number) FILTER (number IS NOT NULL), []) AS hot_positions
FROM cells LEFT JOIN levels USING (column_no, v) GROUP BY client_id, month"""
