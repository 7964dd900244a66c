"""Evaluate previous models from the score log, against their logged outcomes and the current cohort."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.campaign import DEFAULT_CAMPAIGN, Campaign
from panelkit.operators import evaluation
from panelkit.operators.dedup import keep_first
from panelkit.operators.ordering import top_k
from panelkit.plans.cohorts import get_cohort_clients, value_at_cutoff
from panelkit.plans.panel import deduplicate_panel, read_panel, with_region_name
from panelkit.sources.tables import read_table
from panelkit.storage import materialize

__all__ = [
    "roc_auc",
    "approx_roc_auc",
    "roc_curve",
    "score_log_loss",
    "score_deciles",
    "approx_score_deciles",
    "decile_report",
    "top_scored_clients",
    "attach_scores",
    "backtest_by_region",
]

RUN_KEY = ("model_name", "split_name")


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")


def get_latest_scores(scores_df: DataFrame) -> DataFrame:
    """Return the latest non-null score for each model and client."""
    newest_first = [F.desc("scored_at"), F.desc("score_id")]
    latest_df = keep_first(
        scores_df.where("score IS NOT NULL"), ["model_name", "client_id"], newest_first
    )
    return latest_df.select("model_name", "client_id", "score_id", "score")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each model and split."""
    return evaluation.roc_auc(_read_scores(spark, data_dir), RUN_KEY)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ROC AUC for each model and split in a single scan, for routine monitoring."""
    return evaluation.approx_roc_auc(_read_scores(spark, data_dir), RUN_KEY)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC curve and cumulative AUC for each model and split, dropping redundant points."""
    return evaluation.roc_curve(_read_scores(spark, data_dir), RUN_KEY)


def score_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log loss for each model and split. Unlike ROC AUC, it also reflects calibration."""
    return evaluation.log_loss(_read_scores(spark, data_dir), RUN_KEY)


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each score its exact percentile, decile and sort position within its model and split."""
    scores_df = _read_scores(spark, data_dir).select(
        "score_id", *RUN_KEY, "client_id", "score"
    )
    return evaluation.score_deciles(scores_df, RUN_KEY, tiebreak="score_id")


def approx_score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each score an approximate decile within its model and split, without sorting the log."""
    return evaluation.approx_score_deciles(
        _read_scores(spark, data_dir).select("score_id", *RUN_KEY, "score"), RUN_KEY
    )


def decile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and converters per score decile to show the lift from targeting the top deciles first."""
    return evaluation.decile_report(_read_scores(spark, data_dir), RUN_KEY)


def top_scored_clients(
    spark: SparkSession, data_dir: str, *, n_clients: int = 25
) -> DataFrame:
    """Return the top `n_clients` clients for each model, ranked by latest score."""
    latest_df = get_latest_scores(_read_scores(spark, data_dir))
    top_df = top_k(
        latest_df,
        ["model_name"],
        [F.desc("score"), "client_id"],
        n_clients,
        "score_rank",
    )
    return top_df.select("model_name", "score_rank", "client_id", "score")


def attach_scores(
    spark: SparkSession, data_dir: str, *, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Join each model's latest score for a cohort client to that client's current label."""
    labels_df = get_cohort_clients(
        deduplicate_panel(read_panel(spark, data_dir)), campaign
    )
    latest_df = get_latest_scores(_read_scores(spark, data_dir))
    return latest_df.join(labels_df, "client_id").select(*latest_df.columns, "tgt")


def backtest_by_region(
    spark: SparkSession, data_dir: str, *, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Backtest previous models on the current cohort, reporting ROC AUC per standardized region."""
    deduped_df = deduplicate_panel(read_panel(spark, data_dir))
    clients_df = get_cohort_clients(
        deduped_df, campaign, {"region": value_at_cutoff("region", campaign)}
    )
    clients_df = with_region_name(
        clients_df, read_table(spark, data_dir, "region_aliases")
    )
    group_keys = ["model_name", "region_name"]
    scored_df = get_latest_scores(_read_scores(spark, data_dir)).join(
        clients_df, "client_id"
    )
    auc_df = evaluation.roc_auc(
        materialize(scored_df.selectExpr(*group_keys, "score", "tgt AS outcome")),
        group_keys,
    )
    return auc_df.selectExpr(
        *group_keys, "n_positive + n_negative AS n_clients", "n_positive", "auc"
    )
