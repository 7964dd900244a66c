"""DuckDB reference queries for the correction jobs."""

from panelkit.plans.base_table_sql import base_table
from panelkit.plans.panel_sql import expand_template, with_dedup_cte
from panelkit.schema import DATA_COLUMNS

LATEST_CORRECTIONS = """
SELECT * FROM month_corrections WHERE client_id IS NOT NULL AND month IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY client_id, month ORDER BY issued_at DESC, correction_id DESC) = 1"""

PANEL_UPSERT = f"""{with_dedup_cte()}, winners AS ({LATEST_CORRECTIONS})
SELECT {expand_template("CASE WHEN correction_id IS NULL THEN kept.@ ELSE winners.@ END AS @", DATA_COLUMNS)},
    row_seq, correction_id,
    CASE WHEN row_seq IS NULL THEN 'inserted' WHEN correction_id IS NULL THEN 'unchanged' ELSE 'updated' END
        AS merge_action
FROM kept FULL JOIN winners ON kept.client_id = winners.client_id AND kept.month = winners.month"""

ABT_REFRESH = base_table(
    f"""(SELECT * EXCLUDE (correction_id, merge_action)
        REPLACE (row_number() OVER (ORDER BY row_seq NULLS LAST, correction_id) AS row_seq) FROM ({PANEL_UPSERT}))"""
)
