"""Parse the numbered lines of a database export into typed rows, and report every rejected line.

An export file consists of a header, unquoted data lines, an empty line and a trailer such as `(412 rows affected)`.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.fields import (
    field_kind,
    fits,
    known_fields,
    matches,
    plainly_fits,
)
from panelkit.functions.sql import let_binding, literal, literal_array, quoted
from panelkit.operators.columns import aggregate, with_sql_columns, reindex_by_column

DELIMITER = "|"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

_TRAILER = r"\(([0-9]+) rows affected\)"
_IS_TRAILER = f"(startswith(line_text, '(') AND {matches('line_text', _TRAILER)})"
_IS_DATA = f"(line_no != 1 AND line_text != '' AND NOT {_IS_TRAILER})"
_FIELD_TYPES = ("null", "integer", "decimal", "date", "other")


@dataclass(frozen=True)
class ExportFormat:
    """The declared schema of an export: ordered column names and types, and the required (non-null) columns."""

    types: Mapping[str, str]
    required: Sequence[str] = ()
    delimiter: str = DELIMITER

    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Replace `line_text` with typed columns, or with a `reject` struct holding the raw text if it is invalid.

        Parsing does not need line numbers, so it can run in the first scan. `filter_valid_lines` and
        `filter_rejected_lines` can share the result.
        """
        passthrough_columns = [
            quoted(name) for name in lines_df.columns if name != "line_text"
        ]
        fields_df = with_sql_columns(lines_df, {"fault": self._fault()}).selectExpr(
            *passthrough_columns,
            "if(fault IS NULL, NULL, struct(fault.*, line_text)) AS reject",
            f"if(fault IS NULL, {known_fields('line_text', self.delimiter)}, NULL) AS fields",
        )
        return fields_df.selectExpr(*passthrough_columns, "reject", *self._values())

    def valid_rows(self, lines_df: DataFrame) -> DataFrame:
        """Return `line_id`, `file_name` and the typed columns of every valid data line, including duplicates."""
        valid_df = lines_df.where(f"{_IS_DATA} AND {self._fault()} IS NULL")
        fields_df = valid_df.selectExpr(
            "line_id",
            "file_name",
            f"{known_fields('line_text', self.delimiter)} AS fields",
        )
        return fields_df.selectExpr("line_id", "file_name", *self._values())

    def rejects(self, lines_df: DataFrame) -> DataFrame:
        """Return each invalid data line unchanged, with `n_fields`, the first failure `reason` and any `bad_column`."""
        return filter_rejected_lines(self.parse(lines_df))

    def reconcile(self, lines_df: DataFrame) -> DataFrame:
        """Count total and invalid data lines per file, and reconcile the total with the file's last trailer."""
        declared_count = (
            f"try_cast(regexp_extract(line_text, {literal(_TRAILER)}) AS bigint)"
        )
        flagged_df = lines_df.selectExpr(
            "file_name",
            f"{_IS_DATA} AS is_data",
            f"{_IS_DATA} AND {self._fault()} IS NOT NULL AS is_invalid",
            f"if({_IS_TRAILER}, line_no, NULL) AS trailer_no",
            f"if({_IS_TRAILER}, {declared_count}, NULL) AS stated",
        )
        file_stats_df = aggregate(
            flagged_df,
            ["file_name"],
            {
                "n_data_lines": "count_if(is_data)",
                "n_invalid": "count_if(is_invalid)",
                "declared_rows": "max_by(stated, trailer_no)",
            },
        )
        status_expr = """CASE WHEN declared_rows IS NULL THEN 'no_trailer'
            WHEN declared_rows = n_data_lines THEN 'ok' ELSE 'count_differs' END"""
        return with_sql_columns(file_stats_df, {"status": status_expr})

    def _values(self) -> list[str]:
        columns = enumerate(self.types.items())
        return [
            f"try_cast(get(fields, {i}) AS {dtype}) AS {quoted(name)}"
            for i, (name, dtype) in columns
        ]

    def _fault(self) -> str:
        """Build a SQL expression that returns a line's validation error as a struct, or null if the line is valid."""
        names = list(self.types)
        dtypes = list(self.types.values())
        type_cases = " ".join(
            f"WHEN {literal(dtype)} THEN {fits('field', dtype)}"
            for dtype in dict.fromkeys(dtypes)
        )
        checks = f"zip_with(fields, {literal_array(dtypes)}, (field, kind) -> field IS NULL OR CASE kind {type_cases} END)"
        first_bad_column = (
            f"get({literal_array(names)}, int(array_position({checks}, false)) - 1)"
        )
        is_missing_key = (
            " OR ".join(
                f"fields[{names.index(name)}] IS NULL" for name in self.required
            )
            or "false"
        )

        def build_error(reason: str, column: str = "string(NULL)") -> str:
            return f"struct(size(fields) AS n_fields, {literal(reason)} AS reason, {column} AS bad_column)"

        error_expr = f"""CASE
            WHEN size(fields) != {len(names)} THEN {build_error("field_count")}
            WHEN unfit IS NOT NULL THEN {build_error("bad_value", "unfit")}
            WHEN {is_missing_key} THEN {build_error("missing_key")} END"""
        error_expr = let_binding(
            "fields",
            known_fields("line_text", self.delimiter),
            let_binding("unfit", first_bad_column, error_expr),
        )
        field_specs = [
            (dtype, name in self.required) for name, dtype in self.types.items()
        ]
        return f"if({plainly_fits('line_text', field_specs, self.delimiter)}, NULL, {error_expr})"


def filter_valid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the valid data lines from the output of `ExportFormat.parse`."""
    return parsed_df.where("line_no != 1 AND reject.reason IS NULL").drop("reject")


def filter_unparsed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return all lines that failed to parse, with their raw text: headers, trailers, empty and malformed lines."""
    return parsed_df.where("reject.reason IS NOT NULL").select(
        "line_id", "file_name", "line_no", "reject.*"
    )


def filter_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed data lines from the output of `ExportFormat.parse`."""
    return filter_unparsed_lines(parsed_df).where(_IS_DATA)


def read_header(lines_df: DataFrame, delimiter: str = DELIMITER) -> list[str]:
    """Return the column names from the most common header, or an empty list if there are no files."""
    header = F.regexp_replace("line_text", f"^{BYTE_ORDER_MARK}", "").alias("header")
    header_counts_df = lines_df.where("line_no = 1").groupBy(header).count()
    most_common = header_counts_df.orderBy(
        F.desc("count"), F.desc(F.length("header")), "header"
    ).first()
    return most_common.header.split(delimiter) if most_common else []


def parse_as_strings(
    lines_df: DataFrame, names: Sequence[str], delimiter: str = DELIMITER
) -> DataFrame:
    """Return `line_id` and all columns as strings, for lines after the header with the expected field count."""
    fields_df = _split_complete_lines(lines_df, len(names), delimiter)
    return fields_df.selectExpr(
        "line_id", *(f"get(fields, {i})" for i in range(len(names)))
    ).toDF("line_id", *names)


def infer_types(
    lines_df: DataFrame, names: Sequence[str], delimiter: str = DELIMITER
) -> DataFrame:
    """Count each column's values by type and report the narrowest compatible type as `inferred_type`."""
    fields_df = _split_data_lines(lines_df, names, delimiter).selectExpr(
        "posexplode(fields) AS (column_no, field)"
    )
    types_df = fields_df.selectExpr("column_no", f"{field_kind('field')} AS kind")
    counts_df = aggregate(
        types_df,
        ["column_no"],
        {f"n_{kind}": f"count_if(kind = '{kind}')" for kind in _FIELD_TYPES},
    )
    type_expr = """CASE
        WHEN n_other > 0 OR n_integer + n_decimal + n_date = 0 THEN 'string'
        WHEN n_decimal + n_date = 0 THEN 'bigint'
        WHEN n_date = 0 THEN 'double'
        WHEN n_integer + n_decimal = 0 THEN 'date'
        ELSE 'string' END"""
    return with_sql_columns(
        reindex_by_column(counts_df, names).fillna(0), {"inferred_type": type_expr}
    )


def parse_with_inferred_schema(
    lines_df: DataFrame, delimiter: str = DELIMITER
) -> DataFrame:
    """Parse an export of unknown schema, reading column names from the header and inferring types from all values."""
    names = read_header(lines_df, delimiter)
    if not names:
        return lines_df.select("line_id").limit(0)
    column_types = {
        row.column_name: row.inferred_type
        for row in infer_types(lines_df, names, delimiter).collect()
    }
    cast_exprs = (
        f"cast(get(fields, {i}) AS {column_types[name]})"
        for i, name in enumerate(names)
    )
    return (
        _split_data_lines(lines_df, names, delimiter)
        .selectExpr("line_id", *cast_exprs)
        .toDF("line_id", *names)
    )


def _split_complete_lines(
    lines_df: DataFrame, n_fields: int, delimiter: str
) -> DataFrame:
    delimiter_bytes = f"octet_length(line_text) - octet_length(replace(line_text, {literal(delimiter)}))"
    complete_df = lines_df.where(
        f"line_no > 1 AND {delimiter_bytes} = {(n_fields - 1) * len(delimiter.encode())}"
    )
    return with_sql_columns(
        complete_df, {"fields": known_fields("line_text", delimiter)}
    )


def _split_data_lines(
    lines_df: DataFrame, names: Sequence[str], delimiter: str
) -> DataFrame:
    """Split lines that have the expected field count, skipping trailers and headers repeated mid-file."""
    data_lines_df = lines_df.where(_IS_DATA).where(
        ~F.col("line_text").startswith(names[0] + delimiter)
    )
    return _split_complete_lines(data_lines_df, len(names), delimiter)
