"""Cohort selection, labelling and training splits.

The cohort consists of clients with a complete history who hold none of the excluding products at the cutoff. The
label `tgt` is 1 if the client accepted the offer in a prediction month. These transformations expect deduplicated
input (`kept`), with at most one row per client and month, so grouping by client does not cause skew.
"""

from collections.abc import Mapping
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from panelkit.campaign import DEFAULT_CAMPAIGN, EXCLUDING_PRODUCTS, Campaign
from panelkit.errors import DataCheckError
from panelkit.functions.sql import array_of, is_in, literal, struct_of
from panelkit.operators import sampling
from panelkit.operators.columns import (
    aggregate,
    with_sql_columns,
    collect_aggregates,
    create_small_df,
    unpivot_columns,
    with_column_name,
)
from panelkit.operators.joins import join_with_suffixes
from panelkit.plans.panel import (
    HAS_KEY,
    MISSING,
    deduplicate_panel,
    read_deduplicated_panel,
    read_panel,
    get_month_snapshot,
    with_price_index,
)
from panelkit.schema import AVERAGE_BALANCE, CARD_SPENDING, DEBIT_COUNT, TEXT_COLUMNS
from panelkit.sources.tables import read_table
from panelkit.storage import materialize

__all__ = [
    "eligible_cohort",
    "cohort_funnel",
    "window_label",
    "period_roles",
    "prediction_months_side_by_side",
    "rolling_cutoff_cohorts",
    "conversion_by_segment",
    "train_test_split",
    "stratified_folds",
]


def filter_cohort_rows(kept: DataFrame, campaign: Campaign) -> DataFrame:
    """Return the full history of every client in the cohort."""
    client_window = "OVER (PARTITION BY client_id)"
    in_cohort = f"count(*) {client_window} = {campaign.history_length} AND bool_or({campaign.qualifies}) {client_window}"
    return (
        with_sql_columns(kept, {"_in_cohort": in_cohort})
        .where("_in_cohort")
        .drop("_in_cohort")
    )


def get_cohort_clients(
    kept: DataFrame,
    campaign: Campaign,
    extra_aggregates: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one row per cohort client with `tgt` and any `extra_aggregates`."""
    return filter_cohort_members(
        summarize_clients(kept, campaign, extra_aggregates), campaign
    )


def summarize_clients(
    kept: DataFrame,
    campaign: Campaign,
    extra_aggregates: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute `tgt`, the `funnel_aggregates` and any `extra_aggregates` per client in a single shuffle."""
    aggregates = {
        "tgt": f"max({campaign.took_offer})",
        **(extra_aggregates or {}),
        **funnel_aggregates(campaign),
    }
    return aggregate(kept, ["client_id"], aggregates)


def filter_cohort_members(
    clients: DataFrame, campaign: Campaign, n_months: int | None = None
) -> DataFrame:
    """Filter the output of `summarize_clients` to the cohort and drop the funnel aggregate columns.

    `n_months` overrides the campaign's history length when later months are not yet available.
    """
    members = clients.where(
        f"n_months = {n_months or campaign.history_length} AND qualifies"
    )
    return members.drop(*funnel_aggregates(campaign))


def value_at_cutoff(expression: str, campaign: Campaign) -> str:
    """Return a SQL aggregate that selects `expression` at the cutoff from a client's deduplicated rows."""
    return f"first(if({campaign.at_cutoff}, {expression}, NULL), true)"


class FunnelStage(NamedTuple):
    stage_no: int
    stage: str
    n_rows: int
    n_clients: int


STAGE_SCHEMA = "stage_no int, stage string, n_rows bigint, n_clients bigint"


def funnel_aggregates(campaign: Campaign) -> dict[str, str]:
    """Return the SQL aggregates that determine a client's funnel stage from their deduplicated rows."""
    return {
        "n_months": "count(*)",
        "lacks_card": f"bool_or({campaign.at_cutoff} AND creditcard_cobranding <=> 'No')",
        "qualifies": f"bool_or({campaign.qualifies})",
    }


def compute_funnel_counts(
    clients: DataFrame, campaign: Campaign
) -> dict[str, list[int]]:
    """Count rows and clients at each stage from deduplication onward, using the per-client `funnel_aggregates`."""
    is_complete = f"n_months = {campaign.history_length}"
    conditions = {
        "deduplicated": "true",
        "nine_months": is_complete,
        "no_cobranding": f"{is_complete} AND lacks_card",
        "no_package": f"{is_complete} AND qualifies",
    }
    return collect_aggregates(
        clients,
        {
            name: f"array(coalesce(sum(if({condition}, n_months, 0)), 0), count_if({condition}))"
            for name, condition in conditions.items()
        },
    )


def count_stages(
    loaded: DataFrame,
    kept: DataFrame,
    campaign: Campaign,
    expected_clients: Mapping[str, int] | None = None,
) -> list[FunnelStage]:
    """Count rows and clients at each funnel stage, from the loaded panel to the cohort.

    Raises `DataCheckError` if deduplication dropped a client or a stage's count differs from `expected_clients`.
    """
    stage_counts = collect_aggregates(
        loaded, {"loaded": "array(count(*), count(DISTINCT client_id))"}
    )
    stage_counts |= compute_funnel_counts(
        aggregate(kept, ["client_id"], funnel_aggregates(campaign)), campaign
    )
    stages = [
        FunnelStage(stage_no, name, *counts)
        for stage_no, (name, counts) in enumerate(stage_counts.items(), start=1)
    ]

    client_counts = {stage.stage: stage.n_clients for stage in stages}
    if client_counts["deduplicated"] != client_counts["loaded"]:
        raise DataCheckError(
            f"Removing repeats left {client_counts['deduplicated']} of {client_counts['loaded']} clients"
        )
    for name, expected in (expected_clients or {}).items():
        if name not in client_counts:
            raise KeyError(
                f"No stage is called {name!r}; choose from {list(client_counts)}"
            )
        if client_counts[name] != expected:
            raise DataCheckError(
                f"Expected {expected} clients at stage {name!r}, found {client_counts[name]}"
            )
    return stages


def eligible_cohort(
    spark: SparkSession, data_dir: str, *, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Return the deduplicated rows of clients who are eligible for the offer and have a complete history."""
    return filter_cohort_rows(deduplicate_panel(read_panel(spark, data_dir)), campaign)


def cohort_funnel(
    spark: SparkSession,
    data_dir: str,
    *,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    expected_clients: Mapping[str, int] | None = None,
) -> DataFrame:
    """Count rows and clients at each stage from the typed panel to the cohort, failing on an unexpected count."""
    keyed = read_panel(spark, data_dir).where(HAS_KEY)
    return create_small_df(
        spark,
        count_stages(keyed, deduplicate_panel(keyed), campaign, expected_clients),
        STAGE_SCHEMA,
    )


def window_label(
    spark: SparkSession, data_dir: str, *, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Label every client, regardless of eligibility, and count their rows in the prediction window."""
    aggregates = {
        "tgt": f"max({campaign.took_offer})",
        "window_rows": f"int(count_if({campaign.in_prediction_window}))",
    }
    return aggregate(
        read_deduplicated_panel(spark, data_dir, ["target"]), ["client_id"], aggregates
    )


def period_roles(
    spark: SparkSession, data_dir: str, *, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Classify each client-month as training, lead, prediction or outside the campaign's windows."""
    period_columns = {
        "months_from_cutoff": campaign.months_from_cutoff,
        "period_role": campaign.period_role,
    }
    return with_sql_columns(
        read_panel(spark, data_dir).select("client_id", "month").dropna().distinct(),
        period_columns,
    )


def prediction_months_side_by_side(
    spark: SparkSession, data_dir: str, *, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Join the first (`_x`) and last (`_y`) prediction months to the cutoff month, for clients with all three."""
    columns = ["target", DEBIT_COUNT, CARD_SPENDING]
    months = [
        campaign.prediction_window[0],
        campaign.prediction_window[-1],
        campaign.cutoff,
    ]
    panel = materialize(
        read_deduplicated_panel(spark, data_dir, columns).where(is_in("month", months))
    )
    first, last, cutoff = (
        get_month_snapshot(panel, month, columns) for month in months
    )
    return join_with_suffixes(
        join_with_suffixes(first, last, ["client_id"]), cutoff, ["client_id"]
    )


def rolling_cutoff_cohorts(
    spark: SparkSession,
    data_dir: str,
    *,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    n_cutoffs: int = 4,
    recent_months: int = 3,
) -> DataFrame:
    """Build labelled cohorts with recent inflation-adjusted spending and balance for out-of-time validation.

    The rolling cutoffs end at the campaign's. Each requires a full history from the lookback to the prediction window.
    """
    windows = [
        replace(campaign, cutoff=campaign.month(-offset), training_months=recent_months)
        for offset in range(n_cutoffs)
    ]
    cutoff_flags = array_of(
        f"""struct({literal(window.cutoff)} AS cutoff, {is_in("month", window.calendar)} AS belongs,
            {window.up_to_cutoff} AS is_recent, {window.qualifies} AS qualifies, {window.took_offer} AS took_offer)"""
        for window in windows
    )
    deduplicated = read_deduplicated_panel(
        spark, data_dir, ["target", *EXCLUDING_PRODUCTS, CARD_SPENDING, AVERAGE_BALANCE]
    )
    panel = with_price_index(deduplicated, read_table(spark, data_dir, "price_index"))
    # Repartition by client first so that rows are exploded per cutoff after the shuffle rather than before it.
    clients = aggregate(
        panel.repartition("client_id")
        .selectExpr("*", f"inline({cutoff_flags})")
        .where("belongs"),
        ["cutoff", "client_id"],
        {
            "tgt": "max(took_offer)",
            "spending_cer_mean": f"avg(if(is_recent, {CARD_SPENDING} / cer, NULL))",
            "balance_cer_mean": f"avg(if(is_recent, {AVERAGE_BALANCE} / cer, NULL))",
            "in_cohort": f"count(*) = {windows[0].history_length} AND bool_or(qualifies)",
        },
    )
    return clients.where("in_cohort").drop("in_cohort")


def conversion_by_segment(
    spark: SparkSession, data_dir: str, *, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Compute the conversion rate and lift over the cohort average for each flag and category at the cutoff."""
    segments = value_at_cutoff(struct_of(TEXT_COLUMNS), campaign)
    clients = get_cohort_clients(
        deduplicate_panel(read_panel(spark, data_dir)), campaign, {"segments": segments}
    )
    unpivoted = unpivot_columns(
        clients,
        (f"coalesce(segments.{name}, {literal(MISSING)})" for name in TEXT_COLUMNS),
        keep=["tgt"],
    )
    counts = materialize(
        aggregate(
            unpivoted,
            ["column_no", "value"],
            {"n_clients": "count(*)", "n_positive": "sum(tgt)"},
        )
    )
    overall_rate = collect_aggregates(
        counts, {"rate": "try_divide(sum(n_positive), sum(n_clients))"}
    )["rate"]
    rates = counts.selectExpr(
        "column_no",
        "value AS value_text",
        "n_clients",
        "n_positive",
        "n_positive / n_clients AS positive_rate",
        f"try_divide(n_positive / n_clients, {literal(overall_rate)}) AS lift",
    )
    return with_column_name(rates, TEXT_COLUMNS)


def _load_labelled_cohort(
    spark: SparkSession, data_dir: str, campaign: Campaign
) -> DataFrame:
    return materialize(
        get_cohort_clients(deduplicate_panel(read_panel(spark, data_dir)), campaign)
    )


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    *,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    seed: int = sampling.SEED,
) -> DataFrame:
    """Hold out a random 20% of the cohort for testing. The split is deterministic for the same clients and seed."""
    return sampling.train_test_split(
        _load_labelled_cohort(spark, data_dir, campaign), "client_id", seed=seed
    )


def stratified_folds(
    spark: SparkSession,
    data_dir: str,
    *,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    n_folds: int = sampling.N_FOLDS,
) -> DataFrame:
    """Split the cohort into cross-validation folds, stratified by label."""
    return sampling.stratified_folds(
        _load_labelled_cohort(spark, data_dir, campaign), "client_id", "tgt", n_folds
    )
