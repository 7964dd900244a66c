"""DuckDB reference queries for the cleaning jobs."""

from panelkit.plans.panel_sql import MIDPOINT_BALANCE, expand_template, with_dedup_cte
from panelkit.schema import (
    DATA_COLUMNS,
    FLAG_COLUMNS,
    MONEY_COLUMNS,
    MONEY_FLOORS,
    NUMERIC_COLUMNS,
    TEXT_COLUMNS,
)

PANEL_DEDUP = f"{with_dedup_cte()} SELECT * FROM kept"

_RULE_VIOLATIONS = {
    "missing_key": "client_id IS NULL OR month IS NULL",
    "month_outside": "day(month) != 1 OR month NOT BETWEEN DATE '2018-08-01' AND DATE '2019-04-01'",
    "bad_target": "target IS DISTINCT FROM 0 AND target IS DISTINCT FROM 1",
    "bad_flag": expand_template("(@ != 'Yes' AND @ != 'No')", FLAG_COLUMNS, " OR "),
    "dates_reversed": "first_product_dt > last_product_dt",
}

PANEL_INCONSISTENCIES = " UNION ALL ".join(
    f"SELECT row_seq, '{rule}' AS rule_name, client_id, month FROM client_months WHERE {violation}"
    for rule, violation in _RULE_VIOLATIONS.items()
)

FILL_CONSTANT = f"""
SELECT * REPLACE ({expand_template("coalesce(@, 0) AS @", ["client_id", "target", *NUMERIC_COLUMNS])},
    {expand_template("coalesce(@, '0') AS @", TEXT_COLUMNS)})
FROM client_months"""

FILL_BALANCE_MIDPOINT = f"""{with_dedup_cte()}
SELECT client_id, month, {MIDPOINT_BALANCE} AS savingaccount_balance_average,
    kept.savingaccount_balance_average IS DISTINCT FROM {MIDPOINT_BALANCE} AS was_filled
FROM kept"""

FILL_MEAN = f"""{with_dedup_cte()}
SELECT client_id, month, {expand_template("coalesce(kept.@::DOUBLE, avg(kept.@) OVER ()) AS @", NUMERIC_COLUMNS)},
    {expand_template("(kept.@ IS NULL AND count(kept.@) OVER () > 0)::INTEGER", NUMERIC_COLUMNS, " + ")} AS n_filled
FROM kept"""

FILL_FORWARD = f"""
SELECT row_seq, client_id, target, month, {expand_template("last_value(@ IGNORE NULLS) OVER earlier AS @", DATA_COLUMNS[3:])}
FROM client_months WHERE client_id IS NOT NULL AND month IS NOT NULL
WINDOW earlier AS (PARTITION BY client_id ORDER BY month, row_seq ROWS UNBOUNDED PRECEDING)"""

FIRST_KNOWN_VALUES = f"""
SELECT client_id, {expand_template("first(@ ORDER BY row_seq) FILTER (@ IS NOT NULL) AS @", DATA_COLUMNS[1:])}
FROM client_months WHERE client_id IS NOT NULL GROUP BY client_id"""


def clip_money_sql(source: str) -> str:
    """Return a query that floors and then caps the money columns of `source`."""
    floored = ", ".join(
        f"CASE WHEN {name} < {floor} THEN {floor} ELSE {name} END AS {name}"
        for name, floor in MONEY_FLOORS.items()
    )
    cap = "3 * stddev_samp(@) OVER ()"
    capped = expand_template(
        f"CASE WHEN @ > {cap} THEN {cap} ELSE @ END AS @", MONEY_COLUMNS
    )
    return (
        f"SELECT * REPLACE ({capped}) FROM (SELECT * REPLACE ({floored}) FROM {source})"
    )


MONEY_CLIP = f"{with_dedup_cte()} SELECT client_id, month, {expand_template('@', MONEY_COLUMNS)} FROM ({clip_money_sql('kept')})"


def drop_below_then_cap_sql(source: str, column: str) -> str:
    """Return a query that drops rows where a money column is null or below its floor, then caps that column."""
    floor = MONEY_FLOORS[column]
    cap = f"3 * stddev_samp({column}) FILTER ({column} > {floor}) OVER ()"
    return f"SELECT * REPLACE (least({column}, {cap}) AS {column}) FROM {source} WHERE {column} >= {floor}"


_DROP_STEPS = ", ".join(
    f"step{i + 1} AS MATERIALIZED ({drop_below_then_cap_sql(f'step{i}', name)})"
    for i, name in enumerate(MONEY_COLUMNS)
)

DROP_BELOW_THEN_CAP = f"""{with_dedup_cte()},
step0 AS (SELECT client_id, month, {expand_template("@", MONEY_COLUMNS)} FROM kept), {_DROP_STEPS}
SELECT * FROM step16"""

_WINSORIZED_COLUMNS = expand_template(
    """CASE WHEN @ IS NOT NULL THEN least(greatest(@::DOUBLE, (SELECT quantile_cont(@::DOUBLE, 0.05) FROM kept)),
        (SELECT quantile_cont(@::DOUBLE, 0.95) FROM kept)) END AS @""",
    NUMERIC_COLUMNS,
)

DISTRIBUTION_OUTLIERS = (
    f"{with_dedup_cte()} SELECT client_id, month, {_WINSORIZED_COLUMNS} FROM kept"
)
