"""Monitor the panel for feature drift that calls for retraining."""

from pyspark.sql import DataFrame, SparkSession

from panelkit.campaign import DEFAULT_CAMPAIGN, Campaign
from panelkit.functions.sql import literal
from panelkit.operators.stability import stability_index
from panelkit.plans.panel import deflate_money_columns, read_deduplicated_panel
from panelkit.schema import NUMERIC_COLUMNS, TEXT_COLUMNS
from panelkit.sources.tables import read_table
from panelkit.storage import spool

__all__ = ["feature_drift"]


def feature_drift(
    spark: SparkSession, data_dir: str, *, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Measure each numeric and text column's drift from the training window for every month after the cutoff.

    `psi` is the population stability index; above about 0.25 the model should be retrained. Money columns are
    compared at constant prices, so inflation alone does not register as drift.
    """
    columns = [*NUMERIC_COLUMNS, *TEXT_COLUMNS]
    deduplicated = read_deduplicated_panel(spark, data_dir, columns).where(
        f"month >= {literal(campaign.training_window[0])}"
    )
    deflated = deflate_money_columns(
        deduplicated, read_table(spark, data_dir, "price_index")
    )
    features = spool(
        deflated.selectExpr(
            f"if({campaign.up_to_cutoff}, NULL, month) AS period", *columns
        )
    )
    return stability_index(features, NUMERIC_COLUMNS, TEXT_COLUMNS).withColumnRenamed(
        "period", "month"
    )
