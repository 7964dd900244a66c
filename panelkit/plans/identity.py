"""Client identity features at the cutoff: attributes, age code, product counts and tenure."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from panelkit.campaign import DEFAULT_CAMPAIGN, Campaign
from panelkit.functions.scalars import any_flag, count_flags, recode, tenure_months
from panelkit.functions.sql import literal, struct_of
from panelkit.operators.columns import with_sql_columns, select_columns
from panelkit.plans.cohorts import get_cohort_clients, value_at_cutoff
from panelkit.plans.histories import (
    PREDICTION_MONTH_COLUMNS,
    prediction_month_values_expr,
)
from panelkit.plans.panel import MISSING, deduplicate_panel, read_panel
from panelkit.schema import IDENTITY_COLUMNS, INSURANCE_COLUMNS

__all__ = ["identity_features", "age_band_ordinals"]

# Ordinal code for each age band.
AGE_CODES = {
    "Menor a 18 años": 1800,
    "Entre 18 y 29 años": 1829,
    "Entre 30 y 39 años": 3039,
    "Entre 40 y 49 años": 4049,
    "Entre 50 y 59 años": 5059,
    "Entre 60 y 64 años": 6064,
    "Entre 65 y 69 años": 6569,
    "Mayor a 70 años": 7000,
}

# Flags included in a client's product count, apart from insurance.
PRODUCT_FLAGS = (
    "loan_active",
    "mortgage_active",
    "creditcard_active",
    "savingaccount_active_arg",
    "savingaccount_active_dollar",
    "debitcard_active",
)


@dataclass(frozen=True)
class IdentityFeatureConfig:
    """Configuration for deriving identity features.

    `from_later` lists the attributes read from the first prediction month, where they are less often null, instead of
    the cutoff. `insured` is the flag value for a client with any insurance. Existing base tables spell it 'Ÿes',
    which excludes insurance from `active_products`; use 'Yes' to include it.
    """

    from_later: Sequence[str] = PREDICTION_MONTH_COLUMNS
    insured: str = "Ÿes"

    @property
    def expressions(self) -> dict[str, str]:
        """SQL expressions for the imputed and derived columns, evaluated on a cutoff row with the `later` struct."""
        region, card = (
            f"coalesce({'later.' if name in self.from_later else ''}{name}, {literal(MISSING)})"
            for name in PREDICTION_MONTH_COLUMNS
        )
        n_insurances = count_flags(INSURANCE_COLUMNS)
        is_insured = any_flag(n_insurances, self.insured)
        return {
            "region": region,
            "creditcard_product": f"if(creditcard_active = 'No', 'No', {card})",
            "client_age_grp_ordinal": recode("client_age_grp", AGE_CODES),
            "active_insurances": n_insurances,
            "active_insurance": is_insured,
            "active_products": count_flags([*PRODUCT_FLAGS, is_insured]),
            "last_first_product_months": tenure_months(
                "first_product_dt", "last_product_dt"
            ),
            "month_first_product_months": tenure_months("first_product_dt", "month"),
            "month_last_product_months": tenure_months("last_product_dt", "month"),
        }

    @property
    def columns(self) -> list[str]:
        return list(dict.fromkeys([*IDENTITY_COLUMNS, *self.expressions]))

    def describe(self, clients: DataFrame) -> DataFrame:
        """Compute identity features from client rows that have the `at_cutoff` and `later` structs."""
        cutoff_df = clients.select("client_id", "later", "at_cutoff.*")
        return select_columns(
            with_sql_columns(cutoff_df, self.expressions), ["client_id", *self.columns]
        )


def identity_features(
    spark: SparkSession, data_dir: str, *, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Compute each cohort client's cutoff features: imputed region and card, age code, product counts and tenure."""
    agg_exprs = {
        "at_cutoff": value_at_cutoff(struct_of(IDENTITY_COLUMNS), campaign),
        "later": f"first({prediction_month_values_expr(campaign)}, true)",
    }
    return IdentityFeatureConfig().describe(
        get_cohort_clients(
            deduplicate_panel(read_panel(spark, data_dir)), campaign, agg_exprs
        )
    )


def age_band_ordinals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode each row's age band so that models can compare ages. Unknown bands map to null."""
    age_bands_df = read_panel(spark, data_dir).select("row_seq", "client_age_grp")
    return with_sql_columns(
        age_bands_df, {"client_age_grp_ordinal": recode("client_age_grp", AGE_CODES)}
    )
