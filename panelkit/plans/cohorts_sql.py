"""DuckDB reference queries for the cohort jobs."""

from panelkit.plans.panel_sql import (
    AT_CUTOFF,
    IN_PREDICTION_WINDOW,
    LABEL,
    expand_template,
    expand_union_all,
    with_cohort_cte,
    with_dedup_cte,
)
from panelkit.schema import TEXT_COLUMNS

ELIGIBLE_COHORT = f"{with_cohort_cte()} SELECT * FROM cohort"


def funnel_sql(panel: str) -> str:
    """Return a query that counts a raw panel's rows and clients at each funnel stage."""
    stages = {
        "loaded": f"{panel} WHERE client_id IS NOT NULL AND month IS NOT NULL",
        "deduplicated": "kept",
        "nine_months": "complete",
        "no_cobranding": "without_card",
        "no_package": "cohort",
    }
    counts = " UNION ALL ".join(
        f"""SELECT {stage_no} AS stage_no, '{stage}' AS stage, count(*) AS n_rows, count(DISTINCT client_id) AS n_clients
        FROM {source}"""
        for stage_no, (stage, source) in enumerate(stages.items(), start=1)
    )
    return f"""{with_cohort_cte(panel)},
    complete AS (SELECT * FROM kept QUALIFY count(*) OVER (PARTITION BY client_id) = 9),
    without_card AS (SELECT * FROM complete
        WHERE client_id IN (SELECT client_id FROM kept WHERE {AT_CUTOFF} AND creditcard_cobranding = 'No'))
    {counts}"""


COHORT_FUNNEL = funnel_sql("client_months")

WINDOW_LABEL = f"""{with_dedup_cte()}
SELECT client_id, {LABEL} AS tgt, (count(*) FILTER ({IN_PREDICTION_WINDOW}))::INTEGER AS window_rows
FROM kept GROUP BY client_id"""

PERIOD_ROLES = f"""{with_dedup_cte()}
SELECT client_id, month,
    date_diff('month', DATE '2019-01-01', date_trunc('month', month))::INTEGER AS months_from_cutoff,
    CASE WHEN months_from_cutoff BETWEEN -5 AND 0 THEN 'training' WHEN months_from_cutoff = 1 THEN 'lead'
        WHEN months_from_cutoff IN (2, 3) THEN 'prediction' ELSE 'outside' END AS period_role
FROM kept"""

_COMPARISON_COLUMNS = [
    "target",
    "savingaccount_debits_transactions",
    "creditcard_total_spending",
]

PREDICTION_MONTHS_SIDE_BY_SIDE = f"""{with_dedup_cte()}
SELECT client_id, {expand_template("march.@ AS @_x", _COMPARISON_COLUMNS)}, {expand_template("april.@ AS @_y", _COMPARISON_COLUMNS)},
    {expand_template("january.@", _COMPARISON_COLUMNS)}
FROM kept march JOIN kept april USING (client_id) JOIN kept january USING (client_id)
WHERE march.month = DATE '2019-03-01' AND april.month = DATE '2019-04-01' AND january.month = DATE '2019-01-01'"""

_COHORTS_BY_CUTOFF = expand_union_all(
    """SELECT DATE '@' AS cutoff, client_id,
        max(CASE WHEN month >= DATE '@' + INTERVAL 2 MONTH AND target = 1 THEN 1 ELSE 0 END) AS tgt,
        avg(creditcard_total_spending / cer) FILTER (month <= DATE '@') AS spending_cer_mean,
        avg(savingaccount_balance_average / cer) FILTER (month <= DATE '@') AS balance_cer_mean
    FROM kept LEFT JOIN price_index USING (month)
    WHERE day(month) = 1 AND month BETWEEN DATE '@' - INTERVAL 2 MONTH AND DATE '@' + INTERVAL 3 MONTH
    GROUP BY client_id
    HAVING count(*) = 6 AND bool_or(month = DATE '@' AND creditcard_cobranding = 'No' AND package_active = 'No')""",
    ["2018-10-01", "2018-11-01", "2018-12-01", "2019-01-01"],
)

ROLLING_CUTOFF_COHORTS = f"{with_dedup_cte()} {_COHORTS_BY_CUTOFF}"

_SEGMENTS = expand_union_all(
    f"""SELECT '@' AS column_name, coalesce(@, 'Missing') AS value_text, tgt
    FROM cohort JOIN members USING (client_id) WHERE {AT_CUTOFF}""",
    TEXT_COLUMNS,
)

CONVERSION_BY_SEGMENT = f"""{with_cohort_cte()}
SELECT column_name, value_text, count(*) AS n_clients, sum(tgt)::BIGINT AS n_positive, avg(tgt) AS positive_rate,
    avg(tgt) / (SELECT nullif(avg(tgt), 0) FROM members) AS lift
FROM ({_SEGMENTS}) GROUP BY column_name, value_text"""
