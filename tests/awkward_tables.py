"""Generators for small edge-case input tables. All values, including the malformed CSV lines, are synthetic.

Measures fall on rule thresholds, timestamps fall on window boundaries, and the data is skewed so that one
customer accounts for a third of the rows in each table.
"""

import csv
import io
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patronage.sources.tables import SCHEMAS, table_path

HEADER = ",CustomerID,Frequency,Recency,Monetary,rankR,rankF,rankM,groupRFM,Country,Customer_Segment"
SKEWED_CUSTOMER_ID = 1207

NAN, INF = float("nan"), float("inf")
FREQUENCIES = [None, 0, 1, 1, 2, 2, 3, 3, 4, 5, 7, 12, 20, 40, 499, 500, 2500]
RECENCIES = [
    None,
    -1,
    0,
    1,
    30,
    31,
    90,
    91,
    180,
    181,
    270,
    271,
    300,
    301,
    365,
    999,
    1000,
]
SPENDS = [
    *(
        None,
        NAN,
        INF,
        -INF,
        -900000.0,
        -1.0,
        -0.5,
        -0.0,
        0.0,
        0.0,
        0.125,
        1.005,
        2.675,
        199.99,
        200.0,
        200.01,
    ),
    *(
        999.995,
        1000.0,
        4999.99,
        5000.0,
        5000.005,
        5000.015,
        7200.5,
        999999.0,
        1000000.0,
    ),
]
COUNTRIES = [
    *(
        "Valdrenia",
        "Valdrenia",
        "Valdrenia",
        "Valdrenia",
        "valdrenia",
        " Valdrenia ",
        "Norhavel",
        None,
        "",
        "NA",
    ),
    *(
        "Kestria, Republic of",
        'Isle of "Merrow"',
        '"',
        "East\\",
        "#1",
        "São Velmar",
        "São Velmar",
        "Ａ",
        "😀",
    ),
]
SEGMENTS = [
    *(
        "Loyal Customers",
        "Loyal Customers",
        "At Risk",
        "At Risk",
        "At Risk",
        "About To Sleep",
        "Need Attention",
    ),
    *(
        "Champion",
        "Promising",
        "Lost Lowest",
        "At Risk ",
        "Réactivé",
        None,
        "",
        "NULL",
        " NULL",
        "null",
        "N/A",
    ),
]
NUMERIC_STRINGS = [
    *(
        "2.7",
        "-0.9",
        " 12 ",
        "+5",
        "1e2",
        "2.5E-1",
        "5.",
        ".5",
        "30.5",
        "200417.0",
        "3000000000",
        "1e999",
    ),
    *(
        "guest",
        "12 days",
        "1,204.50",
        "£7",
        "NULL",
        "NaN",
        "Infinity",
        "12d",
        "0x10",
        "\t4",
        " ",
        "1 2",
        "٣",
    ),
]


def _generate_customer_id(rng: random.Random, num_customers: int) -> int | None:
    return rng.choices(
        [SKEWED_CUSTOMER_ID, None, -35, rng.randrange(390, 390 + num_customers)],
        [33, 4, 1, 62],
    )[0]


def _generate_customer_record(rng: random.Random, num_customers: int) -> tuple:
    ranks = [rng.choice([None, 0, 1, 2, 3, 3, 5, 5]) for _ in range(3)]
    measures = [rng.choice(values) for values in (FREQUENCIES, RECENCIES, SPENDS)]
    rfm_group = rng.choice([None, *range(111, 124)])
    return (
        _generate_customer_id(rng, num_customers),
        *measures,
        *ranks,
        rfm_group,
        rng.choice(COUNTRIES),
        rng.choice(SEGMENTS),
    )


def _generate_csv_line(rng: random.Random, index: int) -> str:
    fields = [index, *_generate_customer_record(rng, 900)]
    if rng.random() < 0.4:
        fields[rng.randrange(0, 9)] = rng.choice(NUMERIC_STRINGS)
    fields = rng.choices(
        [fields, fields[:3], fields[:10], [*fields, "surplus"], ["   "], []],
        [90, 2, 2, 2, 2, 2],
    )[0]
    buffer = io.StringIO()
    csv.writer(
        buffer,
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        lineterminator="",
    ).writerow(fields)
    return buffer.getvalue()


def _generate_csv_lines(rng: random.Random) -> list[tuple]:
    headers = {
        1: HEADER,
        2: HEADER.replace("Country", "Land"),
        3: "",
        4: HEADER,
        -7: f"{HEADER},Notes",
    }
    lines = [(file_id, 1, header) for file_id, header in headers.items()]
    for file_id, num_lines in {1: 400, 2: 60, 3: 20, 5: 30, -7: 10}.items():
        lines += [
            (file_id, 2 + 3 * i, _generate_csv_line(rng, i)) for i in range(num_lines)
        ]
    return lines


def _generate_updates(rng: random.Random) -> list[tuple]:
    days = [
        date(2023, 12, 31),
        date(2024, 1, 1),
        date(2024, 1, 31),
        date(2024, 2, 29),
        date(2024, 3, 9),
    ]
    days += [date(2024, 3, 31), date(2024, 6, 30), date(2024, 7, 1), date(2025, 1, 31)]
    updates = []
    for update_id in rng.sample(range(10_000), 500):
        day = rng.choice(days)
        sent_at = datetime(day.year, day.month, day.day, 2, 30) + timedelta(
            days=rng.choice([1, 1, 1, 70, 200])
        )
        updates.append((update_id, day, sent_at, *_generate_customer_record(rng, 30)))
    return updates + rng.sample(updates, 60)


def _generate_purchases(rng: random.Random) -> list[tuple]:
    # The first timestamp falls in the US daylight saving time gap, so it does not exist in local time.
    base_timestamps = [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 4, 9, 2, 30),
        datetime(2024, 1, 1),
        datetime(2025, 7, 1),
    ]
    microsecond = timedelta(microseconds=1)
    amounts = [
        None,
        "-40.00",
        "-0.01",
        "0.00",
        "0.10",
        "12.50",
        "199.90",
        "200.00",
        "800.00",
        "2500.00",
        "5000.00",
    ]
    purchases = []
    for purchase_id in range(900):
        if rng.random() < 0.4:
            event_time = (
                rng.choice(base_timestamps)
                + rng.randrange(-9, 10) * timedelta(minutes=30)
                + rng.choice([-1, 0, 0, 1]) * microsecond
            )
        else:
            event_time = datetime(2023, 10, 1, 9) + timedelta(
                days=sum(rng.choices([0, 1, 30, 91, 180, 181, 300, 301], k=3))
            )
        received_at = event_time + rng.choice(
            [
                -microsecond,
                microsecond,
                microsecond,
                timedelta(hours=168),
                timedelta(hours=168) + microsecond,
            ]
        )
        amount = rng.choice(amounts)
        purchased_at = None if rng.random() < 0.03 else event_time
        row = (
            purchase_id,
            _generate_customer_id(rng, 110),
            purchased_at,
            received_at,
            amount and Decimal(amount),
        )
        purchases.append((*row, rng.choice(COUNTRIES)))
    return purchases + rng.sample(purchases, 120)


SELECTIONS = [
    (1, None, None, None, None),
    (2, [], None, None, "7"),
    (
        3,
        ["At Risk", "At Risk", None, "at risk"],
        None,
        ["Premium", "Low Value", "Premium"],
        "^4|7$",
    ),
    (4, None, ["Valdrenia", "NA", None, "😀"], [None], ""),
    (5, None, ['Isle of "Merrow"', "Valdrenia"], None, "(12"),
    (6, None, None, [], "["),
    (7, ["Champion", "NULL"], None, ["Unknown", "Mid Value"], r"\d{4}"),
    (8, None, None, None, ".*"),
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Return the rows of all five input tables in random order, keyed by table name."""
    rng = random.Random(seed)
    records = [_generate_customer_record(rng, 300) for _ in range(700)]
    tables = {
        "rfm_customers": [
            (3 * i - 5, *record) for i, record in enumerate(records + records[:25])
        ],
        "rfm_csv_lines": _generate_csv_lines(rng),
        "rfm_updates": _generate_updates(rng),
        "purchases": _generate_purchases(rng),
        "saved_selections": list(SELECTIONS),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def write_rows(path: str, table_name: str, rows: Sequence[tuple]) -> None:
    """Write rows to a Parquet file using the schema of the given input table."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(
    data_dir: str, tables: Mapping[str, Sequence[tuple]], files: int = 3
) -> str:
    """Write all five input tables as Parquet directories and return ``data_dir``. Omitted tables are written empty."""
    for name in SCHEMAS:
        table_dir = Path(table_path(data_dir, name))
        table_dir.mkdir()
        for part in range(files):
            write_rows(
                str(table_dir / f"{part}.parquet"),
                name,
                tables.get(name, [])[part::files],
            )
    return data_dir
