"""Builders for small test tables. All clients, amounts and malformed lines are synthetic."""

import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from panelkit import Campaign
from panelkit.plans.identity import AGE_CODES
from panelkit.schema import (
    COUNT_COLUMNS,
    DATA_COLUMNS,
    FLAG_COLUMNS,
    MONEY_COLUMNS,
    TABLE_TYPES,
)

MONTHS = Campaign().calendar
JANUARY, FEBRUARY, MARCH, APRIL = MONTHS[5:]
MAY = date(2019, 5, 1)
HEADER = "|".join(DATA_COLUMNS)
SKEWED_CLIENT_ID = 7_000_000_000_001

_REGIONS = [
    "NORTH",
    "North",
    "SOUTH",
    "Missing",
    "${env:HOME}",
    "\N{FULLWIDTH TILDE}",
    "\N{ROCKET}",
]
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_parquet_file(path: Path, table_name: str, rows: Iterable[dict]) -> None:
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[dtype])
            for column, dtype in TABLE_TYPES[table_name].items()
        ]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[dict]]) -> str:
    """Write the given tables and the two lookup tables as Parquet, and return the directory path."""
    for table_name, rows in {**make_lookup_tables(), **tables}.items():
        write_parquet_file(data_dir / f"{table_name}.parquet", table_name, rows)
    return str(data_dir)


def make_lookup_tables() -> dict[str, list[dict]]:
    aliases = {"NORTH": "NORTH", "North": "NORTH", "SOUTH": "SOUTH"}
    return {
        "price_index": [
            {"month": month, "cer": 2 + i / 4} for i, month in enumerate(MONTHS)
        ],
        "region_aliases": [
            {"spelling": spelling, "region_name": name}
            for spelling, name in aliases.items()
        ],
    }


def make_panel_row(client_id: int | None, month: date | None, **values) -> dict:
    """Build a valid row for an eligible, non-converting client, with ``values`` overriding the defaults."""
    return {
        "client_id": client_id,
        "target": 0,
        "month": month,
        "first_product_dt": date(2018, 1, 1),
        "last_product_dt": date(2018, 7, 1),
        **dict.fromkeys(FLAG_COLUMNS, "No"),
        "sex": "F",
        "client_age_grp": "Entre 30 y 39 años",
        "region": "NORTH",
        "creditcard_product": "Plain",
        **dict.fromkeys(MONEY_COLUMNS, 200.0),
        **dict.fromkeys(COUNT_COLUMNS, 1),
        **values,
    }


def make_client_history(
    client_id: int,
    overrides: Mapping[date, dict] | None = None,
    months: Iterable[date] = MONTHS,
) -> list[dict]:
    return [
        make_panel_row(client_id, month, **(overrides or {}).get(month, {}))
        for month in months
    ]


def add_row_seq(rows: Iterable[dict]) -> list[dict]:
    return [{"row_seq": 10 * i, **row} for i, row in enumerate(rows)]


def export_line(row: dict, missing: str = "NULL") -> str:
    return "|".join(
        missing if row[name] is None else str(row[name]) for name in DATA_COLUMNS
    )


def export_lines(lines_by_file: Mapping[str, Iterable[str]]) -> list[dict]:
    rows = [
        {"file_name": file_name, "line_no": line_no, "line_text": line}
        for file_name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    return [{"line_id": line_id, **row} for line_id, row in enumerate(rows, start=1)]


def _random_row(rng: random.Random, client_id: int | None, month: date | None) -> dict:
    values = {
        "target": rng.choice([0, 0, 0, 1, 2]),
        "first_product_dt": rng.choice(
            [date(1900, 1, 1), date(2012, 2, 29), date(2018, 5, rng.randint(1, 31))]
        ),
        "last_product_dt": date(2018, rng.randint(1, 12), 28),
        **{
            name: rng.choice(["No"] * 16 + ["Yes", "Yes", "NO", "No "])
            for name in FLAG_COLUMNS
        },
        "sex": rng.choice(["F", "M", ""]),
        "client_age_grp": rng.choice(
            [*AGE_CODES, "Entre 18 y 29 an\N{COMBINING TILDE}os"]
        ),
        "region": rng.choice(_REGIONS),
        "creditcard_product": rng.choice(
            ["Plain", 'The "Gold"', "v2.0", "it's `new`", "back\\slash", "note " * 400]
        ),
        **{name: rng.choice([0, 1, 5, 6, 7, 29, 71, 140]) for name in COUNT_COLUMNS},
    }
    for name in MONEY_COLUMNS:
        is_edge_case = rng.random() < 0.12
        values[name] = (
            rng.choice([0.0, 0.0, -0.0, 150.0, -40.5])
            if is_edge_case
            else round(rng.lognormvariate(8, 1.5), 2)
        )
    values |= {"creditcard_total_limit": 5000.0, "operations_telex": 0}
    values |= {name: None for name in values if rng.random() < 0.02}
    if month in MONTHS[:6]:
        values["operations_branch"] = None
    return make_panel_row(client_id, month, **values)


def _make_dirty_panel(rng: random.Random) -> list[dict]:
    calendars = [MONTHS] * 6 + [
        MONTHS[1:],
        [*MONTHS, MAY],
        [*MONTHS[1:], MAY],
        [*MONTHS[:7], APRIL, date(2019, 3, 15)],
    ]
    keys = [
        (client_id, month)
        for client_id in range(-2, 68)
        for month in calendars[client_id % len(calendars)]
    ]
    keys += rng.sample(keys, 60) + [
        (None, JANUARY),
        (None, JANUARY),
        (3, None),
        (900, None),
        (None, None),
        (901, MAY),
    ]
    keys += [(SKEWED_CLIENT_ID, rng.choice(MONTHS)) for _ in range(len(keys) // 2)]
    rows = [_random_row(rng, *key) for key in keys]
    rows += rng.sample(rows, 20) + make_client_history(
        500, dict.fromkeys(MONTHS, dict.fromkeys(MONEY_COLUMNS + COUNT_COLUMNS))
    )
    rng.shuffle(rows)
    return rows


def make_malformed_lines() -> dict[str, tuple[str, str | None] | None]:
    """Map malformed lines to their expected (rejection reason, column). Valid edge cases map to None."""

    def make_line(**values) -> str:
        return export_line(make_panel_row(800, JANUARY) | values)

    spending_col = "creditcard_total_spending"
    invalid_amounts = ["1,5", "1e3", ".5", "5.", " 5", "nan", "9" * 400]
    return {
        make_line()[:90]: ("field_count", None),
        make_line(region="A|B"): ("field_count", None),
        " ": ("field_count", None),
        "(12 rows affected) ": ("field_count", None),
        "Warning: " + "x|" * 10_000: ("field_count", None),
        HEADER: ("bad_value", "client_id"),
        "\N{ZERO WIDTH NO-BREAK SPACE}" + HEADER: ("bad_value", "client_id"),
        make_line(client_id=2**63): ("bad_value", "client_id"),
        make_line(client_id="+5"): ("bad_value", "client_id"),
        make_line(client_id="\N{ARABIC-INDIC DIGIT THREE}"): ("bad_value", "client_id"),
        make_line(target=2**31): ("bad_value", "target"),
        make_line(month="2019-02-29"): ("bad_value", "month"),
        make_line(month="2019-1-01"): ("bad_value", "month"),
        make_line(first_product_dt="0000-01-01"): ("bad_value", "first_product_dt"),
        make_line(last_product_dt="2018-04-31", operations_web="x"): (
            "bad_value",
            "last_product_dt",
        ),
        make_line(client_id=None, operations_web="2.5"): (
            "bad_value",
            "operations_web",
        ),
        make_line(operations_telex="0\r"): ("bad_value", "operations_telex"),
        **{
            make_line(**{spending_col: amount}): ("bad_value", spending_col)
            for amount in invalid_amounts
        },
        make_line(client_id="NaN"): ("missing_key", None),
        make_line(month=""): ("missing_key", None),
        make_line(client_id=2**63 - 1): None,
        make_line(client_id="0" * 30 + "801", target="-0"): None,
        make_line(first_product_dt="2000-02-29", last_product_dt="9999-12-31"): None,
        make_line(region='"quoted', sex=" NULL", **{spending_col: "NaN"}): None,
    }


def _make_dirty_export(rng: random.Random) -> list[dict]:
    lines = [
        export_line(row, rng.choice(["", "NULL", "NA", "NaN"]))
        for row in _make_dirty_panel(rng)
    ]
    lines_by_file = {
        "z first|odd name.csv": [
            "\N{ZERO WIDTH NO-BREAK SPACE}" + HEADER,
            *lines[:400],
            "",
            "(400 rows affected)",
        ],
        "damaged.csv": [
            HEADER,
            *make_malformed_lines(),
            "(3 rows affected)",
            "",
            "(1 rows affected)",
        ],
        "cut.csv": [HEADER, *lines[380:]],
        "empty.csv": [HEADER, "", "(0 rows affected)"],
        "huge_count.csv": [HEADER, "(0 rows affected)", f"({10**20} rows affected)"],
        "only_trailer.csv": ["(0 rows affected)"],
    }
    return [
        line | {"line_id": 3 * line["line_id"]} for line in export_lines(lines_by_file)
    ]


def _make_dirty_corrections(rng: random.Random) -> list[dict]:
    keys = [(rng.randrange(25), rng.choice([*MONTHS, MAY])) for _ in range(50)] + [
        (None, MARCH),
        (4, None),
    ]
    keys += (
        [(600, month) for month in MONTHS]
        + [(26, MONTHS[0])]
        + [(SKEWED_CLIENT_ID, MARCH)] * 30
    )
    rng.shuffle(keys)
    rows = [
        {
            "correction_id": 7 * i,
            "issued_at": datetime(2019, 6, 1) + timedelta(days=rng.randrange(3)),
        }
        | (_random_row(rng, *key) if key != (600, JANUARY) else make_panel_row(*key))
        for i, key in enumerate(keys)
    ]
    return rows + rng.sample(rows, 15)


def _make_dirty_scores(rng: random.Random) -> list[dict]:
    score_generators = {
        "smooth": rng.random,
        "coarse": lambda: rng.choice([0.0, 0.5, 0.5, 1.0]),
        "crowded": lambda: rng.random() / 1e9,
    }
    rows = []
    for i in range(9_000):
        model_name = rng.choice(list(score_generators))
        rows.append(
            {
                "score_id": 3 * i,
                "model_name": model_name,
                "split_name": rng.choice(["train", "train", "test"]),
                "client_id": rng.choice(
                    [SKEWED_CLIENT_ID, rng.randrange(90), rng.randrange(90)]
                ),
                "score": (
                    None if rng.random() < 0.03 else score_generators[model_name]()
                ),
                "outcome": rng.choice([0, 0, 0, 0, 1, 1, None, 2]),
                "scored_at": datetime(2018, 6, rng.randint(1, 3)),
            }
        )
    base_row = {"split_name": "test", "client_id": 1, "scored_at": datetime(2018, 6, 1)}
    edge_cases = [
        ("one_class", 0.3, 0),
        ("failed", None, 1),
        ("one_score", 0.4, 0),
        ("one_score", 0.4, 1),
    ]
    for i, (model_name, score, outcome) in enumerate(edge_cases, start=1):
        rows.append(
            base_row
            | {
                "score_id": -i,
                "model_name": model_name,
                "score": score,
                "outcome": outcome,
            }
        )
    return rows


def make_dirty_tables() -> dict[str, list[dict]]:
    """Build shuffled tables with nulls, duplicates, off-calendar months and skew (one client has a third of the rows)."""
    rng = random.Random(7)
    tables = {
        "client_months": add_row_seq(_make_dirty_panel(rng)),
        "export_lines": _make_dirty_export(rng),
        "month_corrections": _make_dirty_corrections(rng),
        "model_scores": _make_dirty_scores(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def make_learnable_tables() -> dict[str, list[dict]]:
    """Build a dirty panel and its export in which heavy web usage predicts conversion."""
    rng = random.Random(11)
    rows = []
    for client_id in range(1_000, 1_600):
        is_heavy_user = rng.random() < 0.3
        converts = rng.random() < (0.9 if is_heavy_user else 0.05)
        for month in MONTHS:
            visits = (
                None if rng.random() < 0.05 else rng.randrange(10) + 10 * is_heavy_user
            )
            signal_values = {
                "operations_web": visits,
                "target": int(converts and month == MARCH),
            }
            rows.append(_random_row(rng, client_id, month) | signal_values)
    rows += _make_dirty_panel(rng)
    lines = [HEADER, *map(export_line, rows), *make_malformed_lines()]
    return {
        "client_months": add_row_seq(rows),
        "export_lines": export_lines({"all.csv": lines}),
    }
