"""Small test tables populated with edge-case rows.

All names, phone numbers and addresses are synthetic test data, and the malformed CSV lines are
intentional.
"""

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starwharf.sales import RAW_TABLES
from starwharf.sources.dataset import RAW_ZONE_WATERMARK, SCHEMAS

EVENTS_SCHEMA = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string"

TEXTS = [
    "",
    " ",
    " pad ",
    "NULL",
    'a"b',
    '","',
    '"',
    "a,b",
    "x\r\ny",
    "\n",
    "\\",
    '\\"',
    "\t",
    "007",
    "#1",
]
TEXTS += ["岚栎", "🚂", " \u0085", "﻿a", "a\x00b"]
PRODUCT_CODES = [
    "P1",
    "p1",
    "P1 ",
    "P2",
    "P3",
    "P4",
    "P5",
    "P6",
    'Q"7',
    "Q,8",
    "�",
    "🚂",
    "Z" * 15,
]
PRODUCT_LINES = ["Trams", "trams", "Tugs, Boats", "Unused"]
STATUSES = ["Dispatched", "Dispatched", "Open", "Voided", "voided", "Held "]
PHONES = [
    "555-000 111",
    "(555) 000111",
    "555000222",
    "555 000 333",
    "12-34",
    "1234",
    "none",
    "٥٥٥٠٠٠١١١",
]
CUSTOMER_NUMBERS = [-1, 0, *range(1, 12), 2**63 - 1]


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    for name, ddl in {**SCHEMAS, "events": EVENTS_SCHEMA}.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def csv_line(row: Sequence) -> str:
    fields = ("" if value is None else str(value) for value in row)
    return ",".join(
        '"' + field.replace('"', '""').replace("\r", " ").replace("\n", " ") + '"'
        for field in fields
    )


def make_archive_rows(
    *files: tuple[str, date, Sequence[Sequence | str]]
) -> list[tuple]:
    """Build landed_lines rows from one (table name, batch date, records) tuple per file.

    Each record is either a row or a raw CSV line.
    """
    return [
        (
            file_id,
            line_no,
            table_name,
            batch_date,
            record if isinstance(record, str) else csv_line(record),
        )
        for file_id, (table_name, batch_date, records) in enumerate(files, 1)
        for line_no, record in enumerate(['"any","header"', *records], 1)
    ]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = Random(seed)
    source_tables = _make_source_tables(rng)
    order_dates = {order[0]: order[1] for order in source_tables["orders"]}
    raw_tables = {name: source_tables[name] for name in RAW_TABLES}
    raw_tables["productlines"] = [
        (*row[:3], "AAEC") for row in source_tables["productlines"]
    ]
    raw_tables["orderdetails"] = [
        (*line, order_dates.get(line[0])) for line in source_tables["orderdetails"]
    ]
    timestamps = [
        datetime(2024, 3, 31, 23, 59, 59),
        datetime(1969, 12, 31, 23),
        datetime(2024, 1, 1),
        None,
    ]
    return {
        **{f"src_{name}": rows for name, rows in source_tables.items()},
        **{
            f"raw_{name}": _make_dirty_rows(rng, name, rows)
            for name, rows in raw_tables.items()
        },
        "landed_lines": _make_landed_lines(rng, raw_tables),
        "events": [
            (n // 2, rng.choice(timestamps), None, text, 1.5, text * 2)
            for n, text in enumerate(TEXTS)
        ],
    }


def _make_source_tables(rng: Random) -> dict[str, list[tuple]]:
    choice = rng.choice

    def random_amount(*cents: int) -> Decimal:
        return Decimal(choice(cents)).scaleb(-2)

    def random_date() -> date:
        boundary_days = choice([-500, -365, -182, -135, -45, -30, 0, 14, 95, 154, 184])
        return RAW_ZONE_WATERMARK + timedelta(boundary_days + choice([0, 1, 7, 8]))

    def make_order(number: int) -> tuple:
        order_date = random_date()
        shipped_date = choice(
            [None, *(order_date + timedelta(days) for days in (-2, 0, 3, 7, 30))]
        )
        required_date = order_date + timedelta(choice([-3, 0, 7]))
        customer_number = choice([*CUSTOMER_NUMBERS[2:], 99, *[1] * 6])
        return (
            number,
            order_date,
            required_date,
            shipped_date,
            choice(STATUSES),
            choice([None, "long " * 5000, *TEXTS]),
            customer_number,
        )

    def make_customer(number: int) -> tuple:
        street = choice(["1 Row", " 1 ROW ", "2 Öl Yard", "2 öl yard", " "])
        postcode = choice(["001", "001", None])
        address = (
            street,
            choice([None, *TEXTS]),
            choice(TEXTS),
            None,
            postcode,
            choice(["Norvask", "NORVASK ", ""]),
        )
        credit_limit = choice([None, random_amount(0, 10_000, 50_000, 200_000)])
        return (
            number,
            choice(TEXTS),
            choice(TEXTS),
            "🚂" * 50,
            choice(PHONES),
            *address,
            choice([None, 1, 3, 6, 9, 99]),
            credit_limit,
        )

    def make_product(code: str) -> tuple:
        attributes = (
            choice(TEXTS),
            choice([*PRODUCT_LINES[:3], "Unknown"]),
            "1:43",
            choice(["Acme", "acme "]),
            choice(TEXTS),
        )
        return (
            code,
            *attributes,
            choice([-1, 0, 1, 5, 2**31 - 1]),
            random_amount(-100, 0, 999),
            random_amount(0, 1, 2000),
        )

    order_numbers = [-5, *range(0, 240, 3), 2**63 - 1]
    order_lines = [
        (
            number,
            code,
            choice([-2, 0, 1, 2, 5]),
            random_amount(0, -500, 333, 1000, 1000, 1001, 3000, 10_000),
            line_no,
        )
        for number in [*order_numbers, 1000]
        for line_no, code in enumerate(
            rng.sample([*PRODUCT_CODES[:-1], "GONE"], choice([0, 1, 2, 3, 9, 12])), 1
        )
    ]
    return {
        "productlines": [
            (name, choice([None, "é" * 4000, *TEXTS]), choice(TEXTS), image)
            for name, image in zip(
                PRODUCT_LINES, [None, b"", b"\x00\xff", bytes(range(256))]
            )
        ],
        "products": [make_product(code) for code in PRODUCT_CODES],
        "customers": [make_customer(number) for number in CUSTOMER_NUMBERS],
        "orders": [make_order(number) for number in order_numbers],
        "orderdetails": order_lines,
        "payments": [
            (
                choice([*CUSTOMER_NUMBERS, 98, 1, 1, 1]),
                f"{choice(PRODUCT_CODES)}{n}",
                random_date(),
                random_amount(-30_000, 0, 1, 1000, 5000, 60_000),
            )
            for n in range(60)
        ],
    }


def _corrupt_row(
    rng: Random,
    table_name: str,
    row: tuple,
    rows: Sequence[tuple],
    null_keys: bool = False,
) -> tuple:
    """Return a copy of the row with one random field set to null or to its value in a random row."""
    spec = RAW_TABLES[table_name]
    field_index = rng.randrange(0 if null_keys else len(spec.keys), len(row))
    nullable = field_index < len(spec.keys) or not spec.fields[field_index].required
    value = None if nullable and rng.random() < 0.5 else rng.choice(rows)[field_index]
    return *row[:field_index], value, *row[field_index + 1 :]


def _make_dirty_rows(
    rng: Random, table_name: str, rows: Sequence[tuple]
) -> list[tuple]:
    sampled_rows = rng.sample(rows, len(rows) * 3 // 4)
    corrupted_rows = [
        _corrupt_row(rng, table_name, rng.choice(sampled_rows), rows, null_keys=True)
        for _ in range(len(rows) // 2)
    ]
    deleted_row = (
        777 if isinstance(sampled_rows[0][0], int) else "Deleted",
        *sampled_rows[0][1:],
    )
    return [
        *sampled_rows,
        *corrupted_rows,
        *[sampled_rows[0]] * 5,
        *[(None, *sampled_rows[1][1:])] * 2,
        deleted_row,
    ]


def _make_landed_lines(
    rng: Random, tables: Mapping[str, Sequence[tuple]]
) -> list[tuple]:
    batch_dates = [date(2024, 7, day) for day in (14, 1, 28, 21)]
    files = []
    for name, rows in tables.items():
        batches = [
            [
                _corrupt_row(rng, name, row, rows)
                for row in rng.sample(rows, len(rows) * 2 // 3)
            ]
            for _ in batch_dates
        ]
        valid_line = csv_line(rows[0])
        new_row = (555 if isinstance(rows[0][0], int) else "Fresh", *rows[0][1:])
        malformed_records = [
            "",
            " ",
            valid_line[:-1],
            f'{valid_line},""',
            f"{valid_line}\r\n{valid_line}",
            f"{valid_line}\n",
            f" {valid_line}",
        ]
        malformed_records += [
            ("", *rows[0][1:]),
            ("x" * 51, *rows[0][1:]),
            (*rows[0][:-1], "+1"),
        ]
        files += [
            (name, batch_dates[0], [*batches[0], new_row]),
            (name, batch_dates[1], [*batches[1], new_row]),
            (name, batch_dates[1], [_corrupt_row(rng, name, new_row, rows)]),
            (name, batch_dates[2], [*batches[2], new_row, new_row]),
            (name, batch_dates[3], [*batches[3], *malformed_records]),
            (name, date(2024, 8, 1), []),
        ]
    employee_manager_pairs = [
        (1, None),
        (2, 1),
        (3, 2),
        (3, 1),
        (4, 3),
        (4, 3),
        (5, 6),
        (6, 7),
        (7, 5),
        (8, 7),
        (8, 4),
    ]
    employee_manager_pairs += [(9, 9), (10, 99), (11, 10), ("012", 11), ("twelve", 1)]
    employees = [
        (number, "Last", "First", "", "", "", manager, "Agent")
        for number, manager in employee_manager_pairs
    ]
    return make_archive_rows(
        *files,
        ("employees", batch_dates[0], employees),
        ("Orders", batch_dates[0], ["not a known table"]),
    )
