"""Table schemas and the client panel column groups shared across jobs."""

from collections.abc import Mapping

KEY = ("client_id", "month")

DATE_COLUMNS = ("month", "first_product_dt", "last_product_dt")

# Flag and categorical columns, in table order.
TEXT_COLUMNS = (
    "creditcard_cobranding",
    "package_active",
    "creditcard_premium",
    "creditcard_active",
    "loan_active",
    "mortgage_active",
    "savingaccount_active_arg_salary",
    "savingaccount_active_arg",
    "savingaccount_active_dollar",
    "debitcard_active",
    "investment_active",
    "insurance_life",
    "insurance_home",
    "insurance_accidents",
    "insurance_mobile",
    "insurance_atm",
    "insurance_unemployment",
    "sex",
    "client_age_grp",
    "mobile",
    "email",
    "region",
    "creditcard_product",
)
CATEGORY_COLUMNS = ("sex", "client_age_grp", "region", "creditcard_product")
FLAG_COLUMNS = tuple(name for name in TEXT_COLUMNS if name not in CATEGORY_COLUMNS)
INSURANCE_COLUMNS = tuple(
    name for name in FLAG_COLUMNS if name.startswith("insurance_")
)

# Client attributes, in base table order: all date and text columns except `package_active`.
IDENTITY_COLUMNS = (
    *DATE_COLUMNS,
    "creditcard_premium",
    "creditcard_cobranding",
    *TEXT_COLUMNS[TEXT_COLUMNS.index("creditcard_active") :],
)

# Nominal monetary amounts (not adjusted for inflation), in table order.
MONEY_COLUMNS = (
    "savingaccount_balance_firstdate",
    "savingaccount_balance_lastdate",
    "savingaccount_balance_average",
    "savingaccount_salary_payment_amount",
    "savingaccount_transfer_in_amount",
    "savingaccount_atm_extraction_amount",
    "savingaccount_service_payment_amount",
    "savingaccount_creditcard_payment_amount",
    "savingaccount_transfer_out_amount",
    "savingaccount_debitcard_spend_amount",
    "savingaccount_total_amount",
    "savingaccount_credits_amounts",
    "savingaccount_debits_amounts",
    "creditcard_balance_arg",
    "creditcard_total_limit",
    "creditcard_total_spending",
)

# Monthly counts, in table order.
COUNT_COLUMNS = (
    "savingaccount_debits_transactions",
    "creditcard_payment_external",
    "savingaccount_credits_transactions",
    "savingaccount_service_payment_transactions",
    "operations_web",
    "operations_mobile",
    "operations_branch",
    "operations_atm",
    "operations_telex",
)
OPERATIONS_COLUMNS = tuple(
    name for name in COUNT_COLUMNS if name.startswith("operations_")
)

# Short names for columns referenced by several jobs.
FIRST_BALANCE = "savingaccount_balance_firstdate"
LAST_BALANCE = "savingaccount_balance_lastdate"
AVERAGE_BALANCE = "savingaccount_balance_average"
CARD_SPENDING = "creditcard_total_spending"
DEBIT_COUNT = "savingaccount_debits_transactions"

# Minimum plausible value for each monetary column.
MONEY_FLOORS = {
    name: 150.0 if name == AVERAGE_BALANCE else 0.0 for name in MONEY_COLUMNS
}

NUMERIC_COLUMNS = MONEY_COLUMNS + COUNT_COLUMNS

# Every data column and its type, in export order.
DATA_TYPES = {
    "client_id": "bigint",
    "target": "int",
    **dict.fromkeys(DATE_COLUMNS, "date"),
    **dict.fromkeys(TEXT_COLUMNS, "string"),
    **dict.fromkeys(MONEY_COLUMNS, "double"),
    **dict.fromkeys(COUNT_COLUMNS, "bigint"),
}
DATA_COLUMNS = tuple(DATA_TYPES)

TABLE_TYPES = {
    "client_months": {"row_seq": "bigint", **DATA_TYPES},
    "export_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    "month_corrections": {
        "correction_id": "bigint",
        "issued_at": "timestamp_ntz",
        **DATA_TYPES,
    },
    "model_scores": {
        "score_id": "bigint",
        "model_name": "string",
        "split_name": "string",
        "client_id": "bigint",
        "score": "double",
        "outcome": "int",
        "scored_at": "timestamp_ntz",
    },
    "price_index": {"month": "date", "cer": "double"},
    "region_aliases": {"spelling": "string", "region_name": "string"},
}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
