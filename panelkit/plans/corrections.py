"""Apply restated and late-arriving rows to the stored panel and base table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.campaign import DEFAULT_CAMPAIGN, Campaign
from panelkit.functions.sql import literal
from panelkit.operators.columns import (
    with_sql_columns,
    collect_aggregates,
    select_columns,
)
from panelkit.operators.dedup import keep_first, require_unique
from panelkit.operators.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    has_at_most_rows,
)
from panelkit.operators.key_filter import KeyFilter, anti_join_keys
from panelkit.operators.outliers import Bounds
from panelkit.plans.base_table import (
    ORIGINAL_SPEC,
    BASE_TABLE,
    pack_feature_arrays,
    store_base_table,
)
from panelkit.plans.histories import build_cohort_histories, report_missing_price_index
from panelkit.plans.money import fit_money_bounds
from panelkit.plans.panel import HAS_KEY, deduplicate_panel, read_panel
from panelkit.schema import DATA_COLUMNS, KEY, MONEY_COLUMNS
from panelkit.sources.stored_table import StoredTable
from panelkit.sources.tables import read_table
from panelkit.sources.workspace import Workspace
from panelkit.storage import materialize, spool

__all__ = ["panel_upsert", "abt_refresh"]

HISTORIES_TABLE = "histories"
UNCORRECTED_LABELS_TABLE = "uncorrected_labels"
APPLIED_CORRECTIONS_TABLE = "applied_corrections"
LOWEST_CAPS_TABLE = "lowest_caps"
CLIENT_KEY = ["client_id"]


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Materialize the latest correction for each client-month, ignoring rows with a null key."""
    return materialize(
        keep_first(
            corrections.where(HAS_KEY),
            KEY,
            [F.desc("issued_at"), F.desc("correction_id")],
        )
    )


def merge_corrections(table: StoredTable, corrections: DataFrame) -> None:
    """Upsert only corrections that are newer than the stored rows, making the merge idempotent.

    Reads only the table's key and version columns, and writes only changed rows.
    """
    latest_corrections = get_latest_corrections(corrections)
    stored_versions = table.matching(latest_corrections).selectExpr(
        *KEY, "row_seq", "struct(issued_at, correction_id) AS stored_stamp"
    )
    joined = latest_corrections.join(stored_versions, list(KEY), "left")
    updates = joined.where(
        "stored_stamp.issued_at IS NULL OR struct(issued_at, correction_id) > stored_stamp"
    )
    table.upsert(updates.drop("stored_stamp"))


def panel_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert restated and late-arriving rows into the stored panel, and return each row with its `merge_action`.

    The first run initializes the `corrected_panel` table from the deduplicated panel.
    """
    corrections = read_table(spark, data_dir, "month_corrections")
    table = Workspace.open(spark, out_dir, "panel_upsert").table(
        "corrected_panel", KEY, partition_by=["month"]
    )
    if not table.exists():
        uncorrected = deduplicate_panel(read_panel(spark, data_dir))
        table.replace(
            uncorrected.unionByName(corrections.limit(0), allowMissingColumns=True)
        )
    merge_corrections(table, corrections)
    action = """CASE WHEN correction_id IS NULL THEN 'unchanged' WHEN row_seq IS NULL THEN 'inserted'
        ELSE 'updated' END"""
    return table.read().selectExpr(
        *DATA_COLUMNS, "row_seq", "correction_id", f"{action} AS merge_action"
    )


def build_corrected_panel(
    panel: DataFrame, latest_corrections: DataFrame, clients: DataFrame
) -> DataFrame:
    """Return the corrected panel for `clients`, which must include every client in `latest_corrections`.

    `row_seq` is renumbered per client: updated rows keep their position and inserts follow in `correction_id` order.
    """
    if has_at_most_rows(clients, MAX_BROADCAST_ROWS):
        deduplicated = deduplicate_panel(
            panel.join(F.broadcast(clients), "client_id", "left_semi")
        )
    else:
        # Deduplicate before the join, since duplicates would skew the shuffle by client.
        deduplicated = deduplicate_panel(KeyFilter.fit(clients).candidates(panel)).join(
            clients, "client_id", "left_semi"
        )
    combined = deduplicated.unionByName(
        latest_corrections, allowMissingColumns=True
    ).repartition("client_id")
    sequenced = with_sql_columns(
        combined, {"row_seq": "max(row_seq) OVER (PARTITION BY client_id, month)"}
    )
    corrected = keep_first(sequenced, KEY, [F.desc_nulls_last("correction_id")])
    row_seq_expr = "bigint(row_number() OVER (PARTITION BY client_id ORDER BY row_seq NULLS LAST, correction_id))"
    return select_columns(
        with_sql_columns(corrected, {"row_seq": row_seq_expr}), panel.columns
    )


def refresh_base_table(
    panel: DataFrame,
    corrections: DataFrame,
    price_index: DataFrame,
    campaign: Campaign,
    workspace: Workspace,
) -> None:
    """Incrementally apply pending corrections, writing only the rows that change.

    Only affected clients' histories are rebuilt. Caps are refitted on the stored amounts, so other clients with an
    amount above a cap may also change. Corrections are marked as applied last, so they are retried after a failure.
    """
    applied = workspace.table(APPLIED_CORRECTIONS_TABLE, ["correction_id"])
    correction_ids = (
        corrections.where(HAS_KEY).select("correction_id", "client_id").distinct()
    )
    pending = materialize(
        correction_ids.join(applied.read(), "correction_id", "left_anti")
    )
    if pending.isEmpty():
        return

    clients = materialize(pending.select("client_id").distinct())
    latest_corrections = get_latest_corrections(
        corrections.join(broadcast_if_small(clients), "client_id", "left_semi")
    )
    rebuilt_histories = spool(
        build_cohort_histories(
            build_corrected_panel(panel, latest_corrections, clients),
            price_index,
            campaign,
        )
    )
    deleted_keys = materialize(
        clients.join(rebuilt_histories, "client_id", "left_anti")
    )
    workspace.table(HISTORIES_TABLE, CLIENT_KEY).upsert(
        rebuilt_histories, deleted=deleted_keys
    )
    report_cohort_changes(clients, rebuilt_histories, workspace)

    histories = workspace.table(HISTORIES_TABLE).read()
    report_missing_price_index(histories, workspace)
    bounds = fit_money_bounds(histories)
    above_cap = anti_join_keys(histories, clients).where(
        _exceeds_any_cap(_update_lowest_caps(bounds, workspace))
    )
    candidates = rebuilt_histories.unionByName(above_cap)
    _upsert_changed_rows(
        workspace.table(BASE_TABLE, CLIENT_KEY),
        materialize(ORIGINAL_SPEC.assemble(candidates, bounds)),
        deleted_keys,
    )
    applied.upsert(pending.select("correction_id"))


def _update_lowest_caps(
    bounds: Bounds, workspace: Workspace
) -> dict[str, float | None]:
    """Save and return each column's lowest cap across runs. No stored amount at or below it has been capped."""
    lowest_caps = {
        name: min(
            (cap for cap in (stored_cap, bounds.caps[name]) if cap is not None),
            default=None,
        )
        for name, stored_cap in workspace.load(LOWEST_CAPS_TABLE).items()
    }
    workspace.save(LOWEST_CAPS_TABLE, lowest_caps)
    return lowest_caps


def _exceeds_any_cap(caps: dict[str, float | None]) -> str:
    exceeds_cap = " OR ".join(
        f"money[{i}] > {literal(caps[name])}" for i, name in enumerate(MONEY_COLUMNS)
    )
    return f"exists(months.money, money -> {exceeds_cap})"


def _upsert_changed_rows(
    table: StoredTable, updates: DataFrame, deleted_keys: DataFrame
) -> None:
    require_unique(updates, CLIENT_KEY)
    stored = table.matching(
        spool(updates.select(*CLIENT_KEY).union(deleted_keys))
    ).selectExpr(*CLIENT_KEY, "struct(*) AS stored")
    joined = updates.selectExpr(*CLIENT_KEY, "struct(*) AS current").join(
        stored, CLIENT_KEY, "left"
    )
    changed = joined.where("NOT current <=> stored").select("current.*")
    table.upsert(changed, deleted=deleted_keys.join(stored, CLIENT_KEY, "left_semi"))


def report_cohort_changes(
    clients: DataFrame, histories: DataFrame, workspace: Workspace
) -> None:
    """Update `cohort_changes` for the given clients and report counts by change type.

    The table tracks cumulative changes ('entered', 'left' or 'relabelled') relative to the uncorrected panel.
    """
    original_labels = (
        workspace.table(UNCORRECTED_LABELS_TABLE, CLIENT_KEY)
        .matching(clients)
        .selectExpr("client_id", "tgt AS tgt_before")
    )
    labels = original_labels.join(
        histories.selectExpr("client_id", "tgt AS tgt_after"), "client_id", "full"
    )
    change_expr = "CASE WHEN tgt_before IS NULL THEN 'entered' WHEN tgt_after IS NULL THEN 'left' ELSE 'relabelled' END"
    changed = materialize(
        with_sql_columns(
            labels.where("NOT tgt_before <=> tgt_after"), {"change": change_expr}
        )
    )
    table = workspace.table("cohort_changes", CLIENT_KEY)
    table.upsert(changed, deleted=clients.join(changed, "client_id", "left_anti"))
    counts = {
        change_type: f"count_if(change = '{change_type}')"
        for change_type in ("entered", "left", "relabelled")
    }
    workspace.report("cohort_changes", collect_aggregates(table.read(), counts))


def abt_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    campaign: Campaign = DEFAULT_CAMPAIGN,
) -> DataFrame:
    """Incrementally refresh the stored base table with corrections, producing the same result as a full rebuild.

    The first run writes `histories` and `base_table` from the uncorrected panel. Later runs build on them, so the
    panel must not change and the corrections feed must be append-only. A run with no new corrections writes nothing.
    """
    workspace = Workspace.open(spark, out_dir, "abt_refresh")
    panel = read_panel(spark, data_dir)
    price_index = read_table(spark, data_dir, "price_index")
    corrections = read_table(spark, data_dir, "month_corrections")
    if not workspace.table(APPLIED_CORRECTIONS_TABLE).exists():
        histories = workspace.write_table(
            HISTORIES_TABLE, build_cohort_histories(panel, price_index, campaign)
        )
        workspace.save(
            LOWEST_CAPS_TABLE,
            store_base_table(histories, ORIGINAL_SPEC, campaign, workspace)[1].caps,
        )
        empty_labels = workspace.write_table(
            UNCORRECTED_LABELS_TABLE, histories.select("client_id", "tgt")
        ).limit(0)
        report_cohort_changes(empty_labels, empty_labels, workspace)
        workspace.write_table(
            APPLIED_CORRECTIONS_TABLE, corrections.select("correction_id").limit(0)
        )
    refresh_base_table(panel, corrections, price_index, campaign, workspace)
    return pack_feature_arrays(workspace.table(BASE_TABLE).read())
