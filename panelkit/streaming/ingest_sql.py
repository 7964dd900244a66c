"""DuckDB reference queries that compute the ingest streams' final tables from the full input."""

from panelkit.plans.corrections_sql import LATEST_CORRECTIONS
from panelkit.plans.exports_sql import FIRST_VALID_ROWS
from panelkit.plans.panel_sql import expand_template
from panelkit.schema import DATA_COLUMNS

STREAM_EXPORT_INGEST = FIRST_VALID_ROWS

STREAM_CORRECTIONS_UPSERT = f"""
SELECT {expand_template("@", DATA_COLUMNS)}, correction_id, n_corrections
FROM ({LATEST_CORRECTIONS})
JOIN (SELECT client_id, month, count(DISTINCT correction_id) AS n_corrections FROM month_corrections GROUP BY ALL)
USING (client_id, month)"""
