"""Streaming jobs that incrementally update per-client and per-month aggregates of the panel."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from panelkit.campaign import DEFAULT_CAMPAIGN, Campaign
from panelkit.functions import series
from panelkit.functions.sql import let_binding, struct_of
from panelkit.operators.columns import aggregate, with_sql_columns
from panelkit.plans.panel import HAS_KEY, deduplicate_panel, with_price_index
from panelkit.schema import CARD_SPENDING, KEY
from panelkit.sources.stored_table import StoredTable
from panelkit.sources.tables import FILES_PER_BATCH, read_table, stream_table
from panelkit.sources.workspace import Workspace
from panelkit.storage import materialize
from panelkit.streaming.batches import process_available

__all__ = ["stream_cohort_status", "stream_client_money_stats", "stream_month_summary"]


def _upsert_clients(
    table: StoredTable,
    batch_df: DataFrame,
    batch: int,
    state_exprs: Mapping[str, str],
    summarize: Callable[[DataFrame], DataFrame],
) -> None:
    """Upsert the state and metrics of the clients in a micro-batch.

    Each client's `months` array stores `state_exprs` evaluated on the earliest row seen for each month. This is enough
    state for a late-arriving earlier row to replace an entry, and `summarize` derives the client's metrics from it.
    """
    if table.has_batch(batch):
        return
    month_struct = struct_of(
        [
            "month",
            "row_seq",
            *(f"{expr} AS {name}" for name, expr in state_exprs.items()),
        ]
    )
    clients = aggregate(
        deduplicate_panel(batch_df),
        ["client_id"],
        {"months": f"sort_array(collect_list({month_struct}))"},
    )
    if table.exists():
        earliest_per_month = let_binding(
            "merged",
            "sort_array(concat(months, coalesce(stored, array())))",
            "filter(merged, (entry, n) -> NOT entry.month <=> get(merged, n - 1).month)",
        )
        clients = materialize(clients)
        joined_df = clients.join(
            table.matching(clients).selectExpr("client_id", "months AS stored"),
            "client_id",
            "left",
        )
        clients = (
            with_sql_columns(joined_df, {"months": earliest_per_month})
            .where("NOT months <=> stored")
            .drop("stored")
        )
    table.upsert(
        summarize(with_sql_columns(clients, {"n_months": "bigint(size(months))"})),
        batch,
    )


def stream_cohort_status(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain each client's history length, label, and eligibility or first exclusion reason in `cohort_status`."""
    workspace = Workspace.open(spark, out_dir, "stream_cohort_status")
    table = workspace.table("cohort_status", ["client_id"])
    state_exprs = {
        "took_offer": campaign.took_offer,
        "standing": f"""CASE WHEN NOT {campaign.at_cutoff} THEN NULL
            WHEN NOT creditcard_cobranding <=> 'No' THEN 'cobranding'
            WHEN NOT package_active <=> 'No' THEN 'package' ELSE 'eligible' END""",
    }
    metric_exprs = {
        "status": f"""CASE WHEN n_months != {campaign.history_length} THEN 'not_nine_months'
            ELSE coalesce({series.first_non_null_element("months.standing")}, 'no_cutoff_row') END""",
        "tgt": "array_max(months.took_offer)",
    }

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        _upsert_clients(
            table,
            batch_df,
            batch,
            state_exprs,
            lambda clients: with_sql_columns(clients, metric_exprs),
        )

    panel_stream = stream_table(spark, data_dir, "client_months", files_per_batch)
    process_available(panel_stream, process_batch, workspace, "cohort_status")
    return table.read().drop("months")


def _with_spending_statistics(clients: DataFrame) -> DataFrame:
    metric_exprs = {
        f"spending_cer_{name}": f"statistics[{i}]"
        for i, name in enumerate(series.STATISTICS)
    }
    metric_exprs["spending_cer_count_nonzero"] = (
        f"bigint({metric_exprs['spending_cer_count_nonzero']})"
    )
    return with_sql_columns(
        with_sql_columns(clients, {"statistics": series.statistics("months.spending")}),
        metric_exprs,
    ).drop("statistics")


def stream_client_money_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain each client's inflation-adjusted card spending statistics in `spending_stats`."""
    workspace = Workspace.open(spark, out_dir, "stream_client_money_stats")
    table = workspace.table("spending_stats", ["client_id"])
    price_index = read_table(spark, data_dir, "price_index")

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        state_exprs = {"spending": f"{CARD_SPENDING} / cer"}
        _upsert_clients(
            table,
            with_price_index(batch_df, price_index),
            batch,
            state_exprs,
            _with_spending_statistics,
        )

    panel_stream = stream_table(spark, data_dir, "client_months", files_per_batch)
    process_available(panel_stream, process_batch, workspace, "money_stats")
    return table.read().drop("months")


def stream_month_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain monthly row counts, distinct client and offer-taker counts, and card spending in `month_totals`.

    `seen_clients` tracks the clients already counted, which keeps the distinct counts exact.
    """
    workspace = Workspace.open(spark, out_dir, "stream_month_summary")
    totals = workspace.table("month_totals")
    seen_clients = workspace.table("seen_clients", KEY, partition_by=["month"])
    metric_columns = ("n_rows", "n_clients", "n_takers", "spending_sum")
    client_aggs = {
        "n_rows": "count(*)",
        "took": "bool_or(target <=> 1)",
        "spending_sum": f"coalesce(sum({CARD_SPENDING}), 0)",
    }

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        if seen_clients.has_batch(batch):
            return
        clients = materialize(aggregate(batch_df.where(HAS_KEY), KEY, client_aggs))
        if seen_clients.exists():
            stored_df = seen_clients.matching(clients).withColumnRenamed(
                "took", "took_before"
            )
            clients = materialize(clients.join(stored_df, list(KEY), "left"))
        else:
            clients = with_sql_columns(clients, {"took_before": "boolean(NULL)"})
        increment_exprs = {
            "n_clients": "bigint(took_before IS NULL)",
            "n_takers": "bigint(took AND NOT took_before <=> true)",
        }
        increments_df = with_sql_columns(clients, increment_exprs)

        # Write the totals first: until `seen_clients` commits the batch, a replay computes the same increments.
        if not totals.has_batch(batch):
            subtotals_df = increments_df.select("month", *metric_columns)
            subtotals_df = (
                subtotals_df.unionByName(totals.read())
                if totals.exists()
                else subtotals_df
            )
            totals.replace(
                aggregate(
                    subtotals_df,
                    ["month"],
                    {name: f"sum({name})" for name in metric_columns},
                ),
                batch,
            )
        seen_clients.upsert(
            increments_df.where("n_clients + n_takers > 0").select(*KEY, "took"), batch
        )

    panel_stream = stream_table(spark, data_dir, "client_months", files_per_batch)
    process_available(panel_stream, process_batch, workspace, "month_summary")
    return totals.read()
