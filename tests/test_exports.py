"""Tests for reading export files and for the tables and reports that export jobs produce."""

import pytest

from panelkit import Campaign
from panelkit.errors import DataCheckError
from panelkit.plans.cohorts import count_stages
from panelkit.plans.panel import deduplicate_panel, read_panel
from panelkit.schema import DATA_COLUMNS
from tests import made_up
from tests.made_up import (
    HEADER,
    JANUARY,
    MARCH,
    MONTHS,
    export_line,
    make_client_history,
    make_panel_row,
)


def _write_files(folder, files: dict[str, list[str]], line_ending: str = "\n") -> str:
    folder.mkdir()
    for name, lines in files.items():
        (folder / name).write_bytes(
            "".join(line + line_ending for line in lines).encode()
        )
    return str(folder)


@pytest.fixture(scope="module")
def delivery(tmp_path_factory) -> dict[str, str]:
    """Return job arguments for two synthetic files. Clients 1 and 5 are eligible; 2, 3 and 4 each fail one rule."""
    rows = [
        *make_client_history(
            1,
            {
                JANUARY: {"creditcard_active": "Yes"},
                MARCH: {"region": "SOUTH", "creditcard_product": "Later"},
            },
        ),
        *make_client_history(2, months=MONTHS[1:]),
        *make_client_history(3, {JANUARY: {"creditcard_cobranding": "Yes"}}),
        *make_client_history(4, {JANUARY: {"package_active": "Yes"}}),
        *make_client_history(5, {MARCH: {"savingaccount_debits_transactions": 101}}),
    ]
    duplicate_line = export_line(make_panel_row(1, JANUARY, package_active="Yes"))
    files = {
        "a.csv": [HEADER, *map(export_line, rows), "", "(44 rows affected)"],
        "b.csv": [HEADER, duplicate_line, "cut|line"],
    }
    folder = tmp_path_factory.mktemp("delivery")
    return {
        "data_dir": made_up.write_tables(folder, {}),
        "export_dir": _write_files(folder / "export", files),
    }


def test_funnel_detects_client_lost_in_deduplication(spark, tmp_path):
    data_dir = made_up.write_tables(
        tmp_path,
        {
            "client_months": made_up.add_row_seq(
                make_client_history(1) + make_client_history(2)
            )
        },
    )
    panel = read_panel(spark, data_dir)
    with pytest.raises(DataCheckError, match="left 1 of 2 clients"):
        count_stages(panel, deduplicate_panel(panel).where("client_id = 1"), Campaign())


@pytest.fixture(scope="module")
def mixed_layouts(tmp_path_factory) -> dict[str, str]:
    """Return job arguments for three synthetic files: expected schema, swapped/missing/extra columns, header only."""
    column_names = [
        {"region": "sex", "sex": "region"}.get(name, name)
        for name in DATA_COLUMNS
        if name != "email"
    ]
    column_names += ["operations_phone", "note", "target"]
    row = make_panel_row(2, JANUARY, operations_phone=4, note="NA")
    files = {
        "a.csv": [HEADER, export_line(make_panel_row(1, JANUARY)), "", "1 fila"],
        "b.csv": [
            "|".join(column_names),
            "|".join(str(row[name]) for name in column_names),
            "cut|line",
            export_line(row),
        ],
        "c.csv": [HEADER],
    }
    folder = tmp_path_factory.mktemp("layouts")
    return {
        "data_dir": made_up.write_tables(folder, {}),
        "export_dir": _write_files(folder / "export", files),
    }


MISMATCHED_LAYOUT = (
    "b.csv",
    ["email"],
    ["operations_phone", "note", "target"],
    ["region", "sex"],
)
