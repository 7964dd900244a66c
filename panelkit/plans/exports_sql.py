"""DuckDB reference queries for the export jobs."""

from panelkit.plans.cohorts_sql import funnel_sql
from panelkit.plans.panel_sql import expand_template, expand_union_all
from panelkit.plans.profiling_sql import build_text_statistics_sql
from panelkit.schema import DATA_COLUMNS, DATA_TYPES

_DUCKDB_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "date": "DATE",
    "string": "VARCHAR",
}
_IS_DECIMAL = r"regexp_full_match(@, '-?[0-9]+(\.[0-9]+)?')"
_TYPE_CHECKS = {
    "bigint": "regexp_full_match(@, '-?[0-9]+') AND try_cast(@ AS BIGINT) IS NOT NULL",
    "int": "regexp_full_match(@, '-?[0-9]+') AND try_cast(@ AS INTEGER) IS NOT NULL",
    "double": f"{_IS_DECIMAL} AND coalesce(isfinite(try_cast(@ AS DOUBLE)), false)",
    "date": "regexp_full_match(@, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND coalesce(year(try_cast(@ AS DATE)) > 0, false)",
    "string": "true",
}

_FIELDS = ", ".join(
    f"CASE WHEN fields[{i}] NOT IN ('', 'NULL', 'NA', 'NaN') THEN fields[{i}] END AS {name}"
    for i, name in enumerate(DATA_COLUMNS, start=1)
)
_FIRST_INVALID_COLUMN = " ".join(
    f"WHEN @ IS NOT NULL AND NOT ({_TYPE_CHECKS[dtype]}) THEN '@'".replace("@", name)
    for name, dtype in DATA_TYPES.items()
)

_PARSED_LINES = rf"""(
SELECT *, len(fields)::INTEGER AS n_fields,
    regexp_full_match(line_text, '\([0-9]+ rows affected\)') AS is_trailer,
    line_no != 1 AND line_text != '' AND NOT is_trailer AS is_data,
    CASE WHEN n_fields != 53 THEN NULL {_FIRST_INVALID_COLUMN} END AS bad_column,
    CASE WHEN n_fields != 53 THEN 'field_count' WHEN bad_column IS NOT NULL THEN 'bad_value'
        WHEN client_id IS NULL OR month IS NULL THEN 'missing_key' END AS reason
FROM (SELECT *, {_FIELDS} FROM (SELECT *, string_split(line_text, '|') AS fields FROM export_lines)))"""

_TYPED_COLUMNS = ", ".join(
    f"try_cast({name} AS {_DUCKDB_TYPES[dtype]}) AS {name}"
    for name, dtype in DATA_TYPES.items()
)
_VALID_ROWS = f"(SELECT line_id, file_name, {_TYPED_COLUMNS} FROM {_PARSED_LINES} WHERE is_data AND reason IS NULL)"

FIRST_VALID_ROWS = f"SELECT * FROM {_VALID_ROWS} QUALIFY line_id = min(line_id) OVER (PARTITION BY client_id, month)"

EXPORTED_PANEL = (
    f"(SELECT line_id AS row_seq, * EXCLUDE (line_id, file_name) FROM {_VALID_ROWS})"
)

EXPORT_INGEST = f"SELECT * EXCLUDE (file_name) FROM ({FIRST_VALID_ROWS})"

EXPORT_REJECTS = f"""
SELECT line_id, file_name, line_no, n_fields, reason, bad_column FROM {_PARSED_LINES} WHERE is_data AND reason IS NOT NULL"""

EXPORT_RECONCILIATION = f"""
SELECT file_name, count(*) FILTER (is_data) AS n_data_lines, count(reason) FILTER (is_data) AS n_invalid,
    try_cast(regexp_extract(arg_max(line_text, line_no) FILTER (is_trailer), '[0-9]+') AS BIGINT) AS declared_rows,
    CASE WHEN declared_rows = n_data_lines THEN 'ok' WHEN declared_rows IS NULL THEN 'no_trailer'
        ELSE 'count_differs' END AS status
FROM {_PARSED_LINES} GROUP BY file_name"""

EXPORT_COHORT_FUNNEL = funnel_sql(EXPORTED_PANEL)

EXPORT_DEBIT_BANDS = f"""
SELECT line_id, client_id, coalesce(savingaccount_debits_transactions > 100, false)::INTEGER AS over_100,
    CASE WHEN savingaccount_debits_transactions > 6 THEN 2 WHEN savingaccount_debits_transactions > 4 THEN 1 ELSE 3 END
        AS band
FROM {_VALID_ROWS}"""

_TEXT_STATISTICS = expand_union_all(
    f"SELECT '@' AS column_name, count(*) AS n_rows, {build_text_statistics_sql('texts')} FROM texts",
    DATA_COLUMNS,
)

EXPORT_EXPLORATION = f"""
WITH texts AS MATERIALIZED (SELECT * FROM {_PARSED_LINES} WHERE line_no > 1 AND n_fields = 53
    QUALIFY line_id = min(line_id) OVER (PARTITION BY target, month, client_id))
{_TEXT_STATISTICS}"""

_TYPE_COUNTS = expand_union_all(
    f"""SELECT '@' AS column_name,
        {expand_template("count(*) FILTER (kind = '@') AS n_@", ["null", "integer", "decimal", "date", "other"])}
    FROM (SELECT CASE WHEN @ IS NULL THEN 'null' WHEN {_TYPE_CHECKS["bigint"]} THEN 'integer'
        WHEN {_IS_DECIMAL} THEN 'decimal' WHEN {_TYPE_CHECKS["date"]} THEN 'date' ELSE 'other' END AS kind FROM texts)""",
    DATA_COLUMNS,
)

EXPORT_SCHEMA_INFERENCE = f"""
WITH texts AS MATERIALIZED (SELECT * FROM {_PARSED_LINES} WHERE line_no > 1 AND n_fields = 53 AND fields[1] != 'client_id')
SELECT *, CASE n_integer + n_decimal + n_date + n_other WHEN 0 THEN 'string' WHEN n_integer THEN 'bigint'
    WHEN n_integer + n_decimal THEN 'double' WHEN n_date THEN 'date' ELSE 'string' END AS inferred_type
FROM ({_TYPE_COUNTS})"""

_COLUMN_NAMES = str(list(DATA_COLUMNS))


def _with_headers_cte(lines_table: str) -> str:
    """Start a WITH clause that defines `headed`: each line with its `fields`, file `header` and `is_data` flag."""
    return f"""WITH files AS (
        SELECT file_name, max(line_no) AS last_line,
            string_split(regexp_replace(max(line_text) FILTER (line_no = 1), '^' || chr(65279), ''), '|') AS header
        FROM {lines_table} GROUP BY file_name),
    layouts AS (SELECT *, [n FOR n IN range(1, len(header) + 1)
            IF header[n] NOT IN {_COLUMN_NAMES} OR list_position(header, header[n]) < n] AS extra_places
        FROM files),
    headed AS (SELECT *, string_split(line_text, '|') AS fields,
            line_no > 1 AND line_no < last_line AND line_text != '' AS is_data
        FROM {lines_table} JOIN layouts USING (file_name))"""


def build_layout_check_sql(lines_table: str) -> str:
    return f"""{_with_headers_cte(lines_table)},
    counts AS (SELECT file_name, max(line_text) FILTER (line_no > 1 AND line_no = last_line) AS footer_text,
            count(*) FILTER (is_data) AS n_data_lines,
            count(*) FILTER (is_data AND len(fields) != len(header)) AS n_misfit
        FROM headed GROUP BY file_name),
    orders AS (SELECT *, [header[n] FOR n IN range(1, len(header) + 1) IF n NOT IN extra_places] AS known,
            [name FOR name IN {_COLUMN_NAMES} IF name IN header] AS in_order
        FROM layouts)
    SELECT file_name, [name FOR name IN {_COLUMN_NAMES} IF name NOT IN header] AS missing_columns,
        [header[n] FOR n IN extra_places] AS extra_columns,
        [known[n] FOR n IN range(1, len(known) + 1) IF known[n] != in_order[n]] AS moved_columns,
        footer_text, n_data_lines, n_misfit
    FROM orders JOIN counts USING (file_name)"""


def build_load_by_header_sql(lines_table: str) -> str:
    all_types_valid = " AND ".join(
        f"(@ IS NULL OR {_TYPE_CHECKS[dtype]})".replace("@", name)
        for name, dtype in DATA_TYPES.items()
    )
    return f"""{_with_headers_cte(lines_table)},
    known AS (SELECT *, [CASE WHEN f NOT IN ('', 'NULL', 'NA', 'NaN') THEN f END FOR f IN fields] AS own
        FROM headed WHERE is_data AND len(fields) = len(header)),
    named AS (SELECT *, {expand_template("own[list_position(header, '@')] AS @", DATA_COLUMNS)} FROM known),
    typed AS (SELECT line_no, file_name, {_TYPED_COLUMNS},
            [header[n] || '=' || own[n] FOR n IN extra_places IF own[n] IS NOT NULL] AS extra_values,
            coalesce(list_sum([try_cast(own[n] AS BIGINT) FOR n IN range(1, len(own) + 1)
                IF contains(header[n], 'operations') AND regexp_full_match(own[n], '-?[0-9]+')]), 0)::BIGINT
                AS operations
        FROM named WHERE client_id IS NOT NULL AND month IS NOT NULL AND {all_types_valid})
    SELECT * EXCLUDE (line_no) FROM typed
    QUALIFY row_number() OVER (PARTITION BY client_id, month ORDER BY file_name, line_no) = 1"""


EXPORT_LAYOUT_CHECK = build_layout_check_sql("export_lines")
EXPORT_LOAD_BY_HEADER = build_load_by_header_sql("export_lines")
