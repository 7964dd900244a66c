"""DuckDB SQL equivalents of the profiling jobs."""

from panelkit.plans.panel_sql import (
    IN_PREDICTION_WINDOW,
    expand_template,
    expand_union_all,
)
from panelkit.schema import DATA_COLUMNS, DATA_TYPES, MONEY_COLUMNS, NUMERIC_COLUMNS

_DATA_COLUMN_LIST = expand_template("@", DATA_COLUMNS)

TABLE_SUMMARY = f"""
SELECT count(*) AS n_rows, 53 AS n_columns, count(*) * 53 AS n_cells,
    (SELECT count(*) FROM (SELECT DISTINCT client_id FROM client_months)) AS n_clients,
    (SELECT count(*) FROM (SELECT DISTINCT client_id, target FROM client_months)) AS n_client_targets,
    (SELECT count(*) FROM (SELECT DISTINCT client_id, month FROM client_months)) AS n_client_months,
    (SELECT count(*) FROM (SELECT DISTINCT {_DATA_COLUMN_LIST} FROM client_months)) AS n_distinct_rows
FROM client_months"""

HEAD_ROWS = "SELECT row_number() OVER (ORDER BY row_seq) - 1 AS row_num, * FROM client_months ORDER BY row_seq LIMIT 5"

NULL_REPORT = expand_union_all(
    """SELECT '@' AS column_name, count(*) - count(@) AS n_nulls, count(*) > count(@) AS has_nulls,
        (count(*) - count(@)) / nullif(count(*), 0) AS null_share FROM client_months""",
    DATA_COLUMNS,
)

_CATEGORY_COUNTS = expand_union_all(
    """SELECT '@' AS column_name, @::VARCHAR AS value_text, count(*) AS n_rows
        FROM client_months WHERE @ IS NOT NULL GROUP BY @""",
    ["sex", "region", "month", "target", "client_age_grp", "creditcard_product"],
)

CATEGORY_SHARES = f"""
SELECT *, floor(1000 * n_rows / sum(n_rows) OVER (PARTITION BY column_name) + 0.5) / 10 AS percentage,
    (row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, value_text))::INTEGER AS frequency_rank
FROM ({_CATEGORY_COUNTS})"""

VALUE_COMBINATIONS = """
SELECT target, email, count(*) AS n_rows,
    (row_number() OVER (ORDER BY count(*) DESC, target, email))::INTEGER AS frequency_rank
FROM client_months WHERE target IS NOT NULL AND email IS NOT NULL GROUP BY target, email"""

HISTORY_LENGTHS = """
SELECT n_month_rows, n_months, count(*) AS n_clients
FROM (SELECT count(month) AS n_month_rows, count(DISTINCT month) AS n_months
    FROM client_months WHERE client_id IS NOT NULL GROUP BY client_id)
GROUP BY n_month_rows, n_months"""

ID_LAST_DIGIT = """
SELECT abs(client_id % 10)::VARCHAR AS last_digit, count(*) AS n_rows, count(DISTINCT client_id) AS n_clients
FROM client_months WHERE client_id IS NOT NULL GROUP BY 1"""

DUPLICATE_CONFLICTS = f"""
SELECT client_id, month, count(*) AS n_rows, count(DISTINCT row({_DATA_COLUMN_LIST})) AS n_versions,
    count(DISTINCT [target]) AS n_targets, min(row_seq) AS first_row_seq, max(row_seq) AS last_row_seq
FROM client_months WHERE client_id IS NOT NULL AND month IS NOT NULL
GROUP BY client_id, month HAVING count(*) > 1"""

_DISTRIBUTION = """count(@) AS n_values, avg(@) AS mean_value, stddev_samp(@) AS std_value,
    min(@)::DOUBLE AS min_value, quantile_cont(@::DOUBLE, 0.25) AS p25, quantile_cont(@::DOUBLE, 0.5) AS p50,
    quantile_cont(@::DOUBLE, 0.75) AS p75, max(@)::DOUBLE AS max_value"""

DESCRIBE_NUMERIC = expand_union_all(
    f"SELECT '@' AS column_name, {_DISTRIBUTION} FROM client_months",
    ["target", *NUMERIC_COLUMNS],
)


def build_text_statistics_sql(table: str) -> str:
    """Build SQL for the count, distinct count, mode and mode frequency of the placeholder column `@`."""
    mode_sql = f"FROM {table} WHERE @ IS NOT NULL GROUP BY @ ORDER BY count(*) DESC, @::VARCHAR LIMIT 1"
    return f"""count(@) AS n_values, count(DISTINCT @) AS n_distinct,
        (SELECT @::VARCHAR {mode_sql}) AS top_value, (SELECT count(*) {mode_sql}) AS top_count"""


DESCRIBE_ALL = " UNION ALL BY NAME ".join(
    f"""SELECT '@' AS column_name, '{dtype}' AS data_type,
        {build_text_statistics_sql("client_months") if dtype in ("string", "date") else _DISTRIBUTION}
    FROM client_months""".replace("@", name) for name, dtype in DATA_TYPES.items()
)

EXACT_QUANTILES = expand_union_all(
    """SELECT '@' AS column_name, quantile_cont(@::DOUBLE, 0.05) AS p05, quantile_cont(@::DOUBLE, 0.5) AS p50,
        quantile_cont(@::DOUBLE, 0.95) AS p95 FROM client_months""",
    NUMERIC_COLUMNS,
)

NARROW_TYPES = " UNION ALL ".join(
    [
        expand_union_all(
            """SELECT '@' AS column_name, 'double' AS stored_type,
                CASE WHEN count(*) FILTER (@ IS DISTINCT FROM try_cast(@ AS BIGINT)) = 0 THEN 'bigint' ELSE 'double' END
                AS narrow_type FROM client_months""",
            MONEY_COLUMNS,
        ),
        *(
            f"SELECT '{name}', '{dtype}', '{dtype}'"
            for name, dtype in DATA_TYPES.items()
            if dtype != "double"
        ),
    ]
)

_WINDOW_STATISTICS = expand_template(
    """coalesce(sum(@), 0)::BIGINT AS @___sum, max(@) AS @___amax, min(@) AS @___amin, avg(@) AS @___mean,
    median(@::DOUBLE) AS @___median, count(*) FILTER (@ IS DISTINCT FROM 0) AS @___count_nonzero,
    count(DISTINCT @) AS @___nunique""",
    ["creditcard_payment_external", "savingaccount_debits_transactions"],
)

PREDICTION_WINDOW_STATS = f"""
SELECT month, target, count(*) AS n_rows, {_WINDOW_STATISTICS}
FROM client_months WHERE {IN_PREDICTION_WINDOW} AND target IS NOT NULL GROUP BY month, target"""

CONVERTER_EXTRACT = """
SELECT row_num, row_seq, client_id, month, savingaccount_active_arg_salary, savingaccount_active_arg,
    savingaccount_active_dollar, savingaccount_debitcard_spend_amount, savingaccount_credits_amounts,
    savingaccount_debits_amounts, creditcard_total_spending
FROM (SELECT row_number() OVER (ORDER BY row_seq) - 1 AS row_num, * FROM client_months)
WHERE target = 1 AND package_active IS DISTINCT FROM 'Yes'"""
