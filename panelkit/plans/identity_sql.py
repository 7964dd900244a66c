"""DuckDB reference queries for the identity jobs."""

from panelkit.plans.identity import AGE_CODES, PRODUCT_FLAGS
from panelkit.plans.panel_sql import AT_CUTOFF, expand_template, with_cohort_cte
from panelkit.schema import IDENTITY_COLUMNS, INSURANCE_COLUMNS

_AGE_CODE = (
    "CASE client_age_grp "
    + " ".join(f"WHEN '{band}' THEN {code}" for band, code in AGE_CODES.items())
    + " END"
)
_IS_YES = "CASE WHEN @ = 'Yes' THEN 1 ELSE 0 END"

AGE_BAND_ORDINALS = f"SELECT row_seq, client_age_grp, {_AGE_CODE} AS client_age_grp_ordinal FROM client_months"


def build_identity_features_sql(
    attribute_month: str = "2019-03-01", insured_flag: str = "Ÿes"
) -> str:
    """Build a query that computes each client's identity features from the `cohort` CTE."""
    return f"""
    SELECT client_id, {expand_template("@", IDENTITY_COLUMNS[:-2])}, coalesce(known_region, 'Missing') AS region,
        CASE WHEN creditcard_active = 'No' THEN 'No' ELSE coalesce(known_card, 'Missing') END AS creditcard_product,
        {_AGE_CODE} AS client_age_grp_ordinal,
        {expand_template(_IS_YES, INSURANCE_COLUMNS, " + ")} AS active_insurances,
        CASE WHEN active_insurances > 0 THEN '{insured_flag}' ELSE 'No' END AS active_insurance,
        {expand_template(_IS_YES, [*PRODUCT_FLAGS, "active_insurance"], " + ")} AS active_products,
        (last_product_dt - first_product_dt) / 30 AS last_first_product_months,
        (month - first_product_dt) / 30 AS month_first_product_months,
        (month - last_product_dt) / 30 AS month_last_product_months
    FROM cohort LEFT JOIN (SELECT client_id, region AS known_region, creditcard_product AS known_card
        FROM cohort WHERE month = DATE '{attribute_month}') USING (client_id)
    WHERE {AT_CUTOFF}"""


IDENTITY_FEATURES = f"{with_cohort_cte()} {build_identity_features_sql()}"
