"""Prepare tables for modelling: drop redundant columns and encode the rest as numeric features."""

from pyspark.sql import DataFrame, SparkSession

from panelkit.campaign import DEFAULT_CAMPAIGN, Campaign
from panelkit.operators.columns import select_columns, create_small_df
from panelkit.operators.correlation import CORRELATION_THRESHOLD, Pruning
from panelkit.operators.encoding import Encoder, Levels, Scaler
from panelkit.operators.joins import join_lookup
from panelkit.plans.base_table import ORIGINAL_SPEC, build_base_table
from panelkit.plans.panel import read_deduplicated_panel
from panelkit.schema import CATEGORY_COLUMNS, KEY, NUMERIC_COLUMNS
from panelkit.sources.workspace import Workspace
from panelkit.storage import materialize

__all__ = [
    "abt_prune",
    "abt_correlations",
    "abt_encode",
    "standardize_fitted",
    "one_hot_fitted",
]

# The only non-feature columns in the base table, which contains neither `row_seq` nor the raw `target`.
NON_FEATURE_COLUMNS = ("client_id", "tgt")


def fit_encoder(df: DataFrame, pruning: Pruning) -> Encoder:
    """Fit an encoder on the features retained by `pruning`, which must have been fitted on the same rows."""
    return Encoder.fit(
        df,
        [name for name in pruning.kept if name not in NON_FEATURE_COLUMNS],
        pruning.ranges,
    )


def write_correlation_matrix(pruning: Pruning, workspace: Workspace) -> None:
    """Write `correlations` as delimited text for manual review, unless all columns are constant."""
    if pruning.correlations.columns:
        workspace.write_delimited("correlations", pruning.correlations.square())


def abt_prune(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    threshold: float = CORRELATION_THRESHOLD,
) -> DataFrame:
    """Drop the base table's constant and highly correlated columns, and return each column's pruning decision.

    Writes `pruned_base_table`.
    """
    workspace = Workspace.open(spark, out_dir, "abt_prune")
    base_df = build_base_table(spark, data_dir, ORIGINAL_SPEC, campaign, workspace)
    pruning = Pruning.fit(base_df, NON_FEATURE_COLUMNS, threshold)
    workspace.write_table("pruned_base_table", select_columns(base_df, pruning.kept))
    schema = "column_name string, column_no int, verdict string, max_abs_corr double"
    return create_small_df(spark, pruning.verdicts, schema)


def abt_correlations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    campaign: Campaign = DEFAULT_CAMPAIGN,
) -> DataFrame:
    """Compute pairwise correlations of the base table's non-constant features and write the `correlations` matrix."""
    workspace = Workspace.open(spark, out_dir, "abt_correlations")
    pruning = Pruning.fit(
        build_base_table(spark, data_dir, ORIGINAL_SPEC, campaign, workspace),
        NON_FEATURE_COLUMNS,
    )
    write_correlation_matrix(pruning, workspace)
    return pruning.correlations.pairs().withColumnRenamed("n_rows", "n_clients")


def abt_encode(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    campaign: Campaign = DEFAULT_CAMPAIGN,
) -> DataFrame:
    """Encode the pruned base table as numeric features, returning one row per client and feature.

    Writes `feature_matrix`, with one array per client, and `feature_names`, which maps array positions to names.
    """
    workspace = Workspace.open(spark, out_dir, "abt_encode")
    base_df = build_base_table(spark, data_dir, ORIGINAL_SPEC, campaign, workspace)
    encoder = fit_encoder(base_df, Pruning.fit(base_df, NON_FEATURE_COLUMNS))
    matrix_df = workspace.write_table(
        "feature_matrix", encoder.transform(base_df, "client_id", ["tgt"])
    )
    feature_names_df = workspace.write_table("feature_names", encoder.feature_names())
    exploded_df = matrix_df.selectExpr(
        "client_id", "tgt", "posexplode(features) AS (position, feature_value)"
    )
    return join_lookup(exploded_df, feature_names_df, ["position"]).select(
        "client_id", "feature", "feature_value", "tgt"
    )


def standardize_fitted(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    campaign: Campaign = DEFAULT_CAMPAIGN,
) -> DataFrame:
    """Fit and save `scaler` on data up to the cutoff, then standardize the numeric columns for all months."""
    numeric_df = read_deduplicated_panel(spark, data_dir, NUMERIC_COLUMNS)
    scaler = Scaler.fit(numeric_df.where(campaign.up_to_cutoff), NUMERIC_COLUMNS)
    scaler.save(Workspace.open(spark, out_dir, "standardize_fitted"), "scaler")
    return scaler.transform(numeric_df)


def one_hot_fitted(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    campaign: Campaign = DEFAULT_CAMPAIGN,
) -> DataFrame:
    """Fit and save category `levels` on data up to the cutoff, then one-hot encode all months in sparse form."""
    categorical_df = materialize(
        read_deduplicated_panel(spark, data_dir, CATEGORY_COLUMNS)
    )
    levels = Levels.fit(categorical_df.where(campaign.up_to_cutoff), CATEGORY_COLUMNS)
    levels.save(Workspace.open(spark, out_dir, "one_hot_fitted"), "levels")
    return levels.transform(categorical_df, KEY).selectExpr(
        *KEY, f"{levels.size} AS n_levels", "hot_positions"
    )
