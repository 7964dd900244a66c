"""DuckDB reference queries for the activity jobs."""

from panelkit.plans.panel_sql import alias_expressions, expand_template, with_dedup_cte
from panelkit.schema import OPERATIONS_COLUMNS

# Source columns for each feature group, keyed by the short name used in share column names.
_FEATURE_GROUP_COLUMNS = {
    "operations": {name: name for name in OPERATIONS_COLUMNS},
    "transactions": {
        "debits": "savingaccount_debits_transactions",
        "credits": "savingaccount_credits_transactions",
        "service_payment": "savingaccount_service_payment_transactions",
    },
    "payments": {
        "salary_payment_amount": "savingaccount_salary_payment_amount",
        "service_payment_amount": "savingaccount_service_payment_amount",
        "creditcard_payment_amount": "savingaccount_creditcard_payment_amount",
        "creditcard_payment_external": "creditcard_payment_external",
        "service_payment": "savingaccount_service_payment_transactions",
    },
}


def _percent_share_exprs(feature_group: str, columns: dict[str, str]) -> dict[str, str]:
    return {
        feature_group: f"trunc({expand_template('coalesce(@::DOUBLE, 0)', columns.values(), ' + ')})::BIGINT"
    } | {
        f"{feature_group}_{short_name}_vs_total": f"coalesce(trunc({column}::DOUBLE / nullif({feature_group}, 0) * 100), 0)::BIGINT"
        for short_name, column in columns.items()
    }


def _fractional_share_exprs(feature_group: str) -> dict[str, str]:
    return {
        feature_group: expand_template(
            "@::DOUBLE", _FEATURE_GROUP_COLUMNS[feature_group].values(), " + "
        )
    } | {
        f"{feature_group}_{short_name}_vs_total": f"CASE WHEN {feature_group} = 0 THEN 0 ELSE {column} / {feature_group} END"
        for short_name, column in _FEATURE_GROUP_COLUMNS[feature_group].items()
    }


PERCENT_SHARES = (
    _percent_share_exprs("operations", _FEATURE_GROUP_COLUMNS["operations"])
    | _percent_share_exprs("transactions", _FEATURE_GROUP_COLUMNS["transactions"])
    | _percent_share_exprs(
        "payments",
        _FEATURE_GROUP_COLUMNS["payments"]
        | {"transactions_service_payment": "transactions_service_payment_vs_total"},
    )
)

RATIOS = {
    "card_debit_vs_credit": """creditcard_total_spending
        / CASE WHEN savingaccount_debitcard_spend_amount = 0 THEN 1 ELSE savingaccount_debitcard_spend_amount END""",
    "savingaccount_debit_vs_credit": """savingaccount_credits_amounts
        / CASE WHEN savingaccount_debits_amounts = 0 THEN 1 ELSE savingaccount_debits_amounts END""",
}

ACTIVITY_SHARES = f"{with_dedup_cte()} SELECT client_id, month, {alias_expressions(PERCENT_SHARES)} FROM kept"

ACTIVITY_SHARE_FRACTIONS = f"""{with_dedup_cte()}
SELECT client_id, month, {", ".join(alias_expressions(_fractional_share_exprs(feature_group)) for feature_group in _FEATURE_GROUP_COLUMNS)} FROM kept"""

DEBIT_CREDIT_RATIOS = (
    f"{with_dedup_cte()} SELECT client_id, month, {alias_expressions(RATIOS)} FROM kept"
)
