"""Monthly client activity features: channel, transaction and payment shares, and credit-to-debit ratios."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from panelkit.functions import shares
from panelkit.functions.scalars import safe_divide
from panelkit.operators.columns import (
    with_sql_columns,
    drop_columns,
    filter_column_names,
    select_columns,
)
from panelkit.plans.panel import read_deduplicated_panel
from panelkit.schema import CARD_SPENDING, KEY, NUMERIC_COLUMNS

__all__ = ["activity_shares", "activity_share_fractions", "debit_credit_ratios"]

# A column belongs to a feature group if its name contains all of the group's keywords.
FEATURE_GROUPS = {
    "operations": ("operations",),
    "transactions": ("savingaccount", "transactions"),
    "payments": ("payment",),
}

# Despite their names, both ratios are credit divided by debit.
RATIOS = {
    "card_debit_vs_credit": safe_divide(
        CARD_SPENDING, "savingaccount_debitcard_spend_amount"
    ),
    "savingaccount_debit_vs_credit": safe_divide(
        "savingaccount_credits_amounts", "savingaccount_debits_amounts"
    ),
}


def _share_column_name(feature_group: str, column: str) -> str:
    short_name = (
        column.removeprefix("savingaccount_")
        .removesuffix("_transactions")
        .removesuffix("_vs_total")
    )
    return f"{feature_group}_{short_name}_vs_total"


def with_group_shares(
    df: DataFrame,
    feature_group: str,
    candidate_cols: Sequence[str],
    total: Callable[[Sequence[str]], str],
    share: Callable[[str, str], str],
) -> DataFrame:
    """Find the feature group's columns in `candidate_cols`, then add the group total and each column's share of it."""
    columns = filter_column_names(
        candidate_cols, containing=FEATURE_GROUPS[feature_group]
    )
    with_total = with_sql_columns(df, {feature_group: total(columns)})
    return with_sql_columns(
        with_total,
        {
            _share_column_name(feature_group, column): share(column, feature_group)
            for column in columns
        },
    )


def with_percent_shares(df: DataFrame) -> DataFrame:
    """Add each feature group's integer total and its columns' integer percentages.

    Groups are matched in order, including against columns added for earlier groups, so the service payment share of
    transactions is itself included in the payments group.
    """
    for feature_group in FEATURE_GROUPS:
        df = with_group_shares(
            df, feature_group, df.columns, shares.whole_total, shares.percent_share
        )
    return df


def with_fractional_shares(df: DataFrame) -> DataFrame:
    """Add each feature group's exact total and its columns' fractional shares. Only input columns are matched."""
    candidate_cols = df.columns
    for feature_group in FEATURE_GROUPS:
        df = with_group_shares(
            df,
            feature_group,
            candidate_cols,
            shares.fractional_total,
            shares.fractional_share,
        )
    return df


def activity_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute operation, transaction and payment totals per client-month, with each type's integer percentage."""
    return drop_columns(
        with_percent_shares(read_deduplicated_panel(spark, data_dir, NUMERIC_COLUMNS)),
        NUMERIC_COLUMNS,
    )


def activity_share_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unrounded share of each channel, transaction type and payment type per client-month."""
    return drop_columns(
        with_fractional_shares(
            read_deduplicated_panel(spark, data_dir, NUMERIC_COLUMNS)
        ),
        NUMERIC_COLUMNS,
    )


def debit_credit_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute card and savings account credit-to-debit ratios per client-month."""
    return select_columns(
        with_sql_columns(
            read_deduplicated_panel(spark, data_dir, NUMERIC_COLUMNS), RATIOS
        ),
        [*KEY, *RATIOS],
    )
