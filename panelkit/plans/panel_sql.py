"""Shared DuckDB SQL fragments, with the default campaign's dates hard-coded."""

from collections.abc import Iterable

AT_CUTOFF = "month = DATE '2019-01-01'"
IS_ELIGIBLE = f"{AT_CUTOFF} AND creditcard_cobranding = 'No' AND package_active = 'No'"
IN_PREDICTION_WINDOW = "month IN (DATE '2019-03-01', DATE '2019-04-01')"
LABEL = f"max(CASE WHEN {IN_PREDICTION_WINDOW} AND target = 1 THEN 1 ELSE 0 END)"
MIDPOINT_BALANCE = """coalesce(savingaccount_balance_average,
    (savingaccount_balance_firstdate + savingaccount_balance_lastdate) / 2)"""


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render the template once per name, substituting the name for every `@`, and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def expand_union_all(template: str, names: Iterable[str]) -> str:
    return expand_template(template, names, " UNION ALL ")


def with_dedup_cte(panel_table: str = "client_months") -> str:
    """Start a WITH clause that defines `kept`, the deduplicated panel."""
    return f"""WITH kept AS MATERIALIZED (
        SELECT * FROM {panel_table} WHERE client_id IS NOT NULL AND month IS NOT NULL
        QUALIFY row_seq = min(row_seq) OVER (PARTITION BY client_id, month))"""


def with_cohort_cte(panel_table: str = "client_months") -> str:
    """Start a WITH clause that defines `kept`, `members` (labelled cohort clients) and `cohort` (their rows)."""
    return f"""{with_dedup_cte(panel_table)},
    members AS (SELECT client_id, {LABEL} AS tgt FROM kept GROUP BY client_id
        HAVING count(*) = 9 AND count(*) FILTER ({IS_ELIGIBLE}) = 1),
    cohort AS (SELECT * FROM kept WHERE client_id IN (SELECT client_id FROM members))"""


def build_statistic_exprs(value_expr: str, over_clause: str = "") -> dict[str, str]:
    """Return SQL for the seven per-client statistics of `value_expr`, keyed by column name suffix."""
    return {
        "sum": f"coalesce(sum({value_expr}) {over_clause}, 0)",
        "amax": f"max({value_expr}) {over_clause}",
        "min": f"min({value_expr}) {over_clause}",
        "mean": f"avg({value_expr}) {over_clause}",
        "median": f"median({value_expr}) {over_clause}",
        "count_nonzero": f"count(*) FILTER ({value_expr} IS DISTINCT FROM 0) {over_clause}",
        "var": f"var_samp({value_expr}) {over_clause}",
    }


def alias_expressions(expressions: dict[str, str], prefix: str = "") -> str:
    return ", ".join(
        f"{expression} AS {prefix}{name}" for name, expression in expressions.items()
    )
