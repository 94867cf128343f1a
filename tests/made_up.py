"""Input tables for the tests. All names, ids and malformed lines in this file are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillsight.plans.folders import INPUT_SCHEMAS, table_path
from tillsight.sources.schemas import MERCHANTS

HEADER = ",".join(MERCHANTS.names)

IDS = [f"m{index}" for index in range(30)] + [None, "", "M1", " m2 "]
NAMES = [
    None,
    "",
    " ",
    "m3",
    "Corner Shop",
    "corner  shop ",
    "CORNER SHOP",
    "Corner Shops",
    "Corner Ship",
    'The "Best", Really',
    "Back\\slash\\",
    "Two\nLines",
    "#1 Store",
    "Caf\N{LATIN SMALL LETTER E WITH ACUTE}",
    "Cafe\N{COMBINING ACUTE ACCENT}",
    "Cafe",
    "\N{SHOPPING TROLLEY}",
    "\N{FULLWIDTH TILDE}",
    "long " * 250 + "a",
    "long " * 250 + "b",
]
GRADES = ["A", "B", "B", "C", "D", "E", None, "a", "B "]
NUMERIC_VALUES = [None, 0.0, 1.5, -2.25, 1e300, float("nan"), float("inf")]
CITIES = [1, 1, 1, 2, 3, -1, None]
AMOUNTS = [
    None,
    0.0,
    0.01,
    0.02,
    -0.03,
    0.1,
    0.2,
    0.3,
    1.01,
    10.0,
    10.0,
    19.99,
    -19.99,
    25.5,
    87_654_321.09,
]
CATEGORIES = ["A", "A", "B", "C", None, "", "a", "B ", "Unknown category"]
INSTALLMENTS = [0, 1, 1, 2, 3, 7, 12, 13, -1, 999, None]
EDGE_CASE_DATES = [
    None,
    "",
    "soon",
    "17.06.2023 14:05",
    "2023-02-30 10:00:00",
    "2023-05-05 25:00:00",
    "2023-03-12 02:30:00",
    "2023-11-05 01:30:00",
    "2024-03-10T02:15:00",
    "2023-06-01",
    "2023-06-01 00:00:00.000",
    "2023-06-01 00:00:00.001",
    "2023-12-31 23:59:59.999999",
    "2024-02-29 12:00:00",
    "1969-12-31 23:30:00",
    "2031-01-01 08:00:00",
]


def create_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input schema. Columns missing from a row are null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[table_name]))


def create_input_df(
    spark: SparkSession, table_name: str, rows: list[dict]
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def make_rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for table_name in INPUT_SCHEMAS:
        pq.write_table(
            create_arrow_table(table_name, tables.get(table_name, [])),
            table_path(str(data_dir), table_name),
        )
    return str(data_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate small tables with many nulls, ties, duplicates and invalid values.

    A third of the purchases are duplicates of a single row.
    """
    rng = random.Random(seed)
    purchases = [
        _random_purchase(rng, datetime(2023, 1, 1), timedelta(days=425))
        for _ in range(900)
    ]
    purchases += [
        {
            **purchases[0],
            "merchant_id": "m1",
            "purchase_date": "2023-09-09 09:09:09",
            "city_id": 1,
        }
    ] * 450
    merchants = [_random_merchant(rng) for _ in range(60)]
    merchants += merchants[:5] + [
        {**merchant, "active_months_lag12": None} for merchant in merchants[5:10]
    ]
    merchants += [{"merchant_id": "idle", "city_id": -1}] * 2 + [{}]
    updates = [
        {
            "update_id": update_id,
            "effective_at": datetime(2023, rng.randint(1, 12), 1),
            **_random_merchant(rng),
        }
        for update_id in range(120)
    ]
    noop_updates = [
        {
            **update,
            "update_id": -1 - update["update_id"],
            "effective_at": update["effective_at"] + timedelta(hours=1),
        }
        for update in updates[:20]
    ]
    return {
        "purchases": rng.sample(purchases, len(purchases)),
        "merchants": merchants,
        "merchant_updates": updates + updates[:10] + noop_updates,
        "purchase_feed": generate_edge_case_feed(rng),
        "merchant_csv_lines": _random_csv_lines(rng),
    }


def generate_edge_case_feed(rng: random.Random) -> list[dict]:
    """Generate a feed of purchases around a month boundary, including duplicate deliveries and corrections."""
    feed = []
    for record_id in range(-5, 300):
        received_at = datetime(2024, 3, 1) + timedelta(minutes=30 * rng.randrange(600))
        for _ in range(rng.choice([1, 1, 2, 3])):
            received_at += timedelta(days=rng.choice([0, 0, 25]), minutes=30)
            purchase = _random_purchase(rng, datetime(2024, 2, 29), timedelta(days=2))
            purchase["merchant_id"] = rng.choice(["m1", "m2", purchase["merchant_id"]])
            feed += [
                {"record_id": record_id, "received_at": received_at, **purchase}
            ] * rng.choice([1, 1, 2])
    return rng.sample(feed, len(feed))


def _random_purchase(rng: random.Random, start: datetime, period: timedelta) -> dict:
    purchase_time = start + timedelta(minutes=30) * rng.randrange(
        period // timedelta(minutes=30)
    )
    return {
        "merchant_id": rng.choice(IDS + ["stranger"]),
        "purchase_date": (
            rng.choice(EDGE_CASE_DATES) if rng.random() < 0.15 else str(purchase_time)
        ),
        "purchase_amount": rng.choice(AMOUNTS),
        "category": rng.choice(CATEGORIES),
        "city_id": rng.choice(CITIES),
        "state_id": rng.choice([7, 8, -1, None]),
        "installments": rng.choice(INSTALLMENTS),
        "merchant_category_id": rng.choice([10, 20, None]),
        "subsector_id": rng.choice([1, 2, None]),
    }


def _random_merchant(rng: random.Random) -> dict:
    values_by_type = {
        "int": [1, 2, None],
        "bigint": [5, 2**40, None],
        "double": NUMERIC_VALUES,
        "string": GRADES,
    }
    record = {
        field.name: rng.choice(values_by_type[field.dataType.simpleString()])
        for field in MERCHANTS
    }
    name = rng.choice(NAMES) if rng.random() < 0.7 else f"Shop {rng.randrange(100)}"
    return {
        **record,
        "merchant_id": rng.choice(IDS),
        "merchant_name": name,
        "city_id": rng.choice(CITIES),
    }


def _random_csv_lines(rng: random.Random) -> list[dict]:
    texts = [
        "plain",
        "",
        '""',
        " padded ",
        '"a,b"',
        '"say ""hi"""',
        '""""',
        "back\\",
        '"back\\"',
        "\N{SNOWMAN}",
    ]
    numbers = [
        "1",
        "+7",
        "-007",
        "",
        '"3"',
        "2147483648",
        "9" * 20,
        "1.",
        ".5",
        "1e3",
        '"1,5"',
        " 1",
        "NaN",
        "1d",
        ".",
    ]

    def generate_fields() -> list[str]:
        dirty_numbers = rng.choices(numbers, k=7)
        clean_numbers = [
            rng.choice(["1", "-2"]),
            rng.choice(["1", "2147483648"]),
            rng.choice(["1", "9" * 20]),
            "",
        ]
        return (
            rng.choices(texts, k=2)
            + rng.choices(numbers, k=5)
            + rng.choices(texts, k=2)
            + dirty_numbers
            + clean_numbers
        )

    malformed_lines = [
        None,
        "",
        "m1,short",
        ",".join(generate_fields() + ["surplus"]),
        "," * 18,
        "," * 20,
    ]
    malformed_lines += [
        ",".join([first_field, *generate_fields()[1:]])
        for first_field in ('"unclosed', 'in"side', '"closed"early', ' "spaced"')
    ]
    well_formed_lines = [",".join(generate_fields()) for _ in range(40)] + [
        "," * 19,
        '"' + 'x""' * 5000 + '"' + "," * 19,
    ]
    files = {
        "a.csv": ["not,a,header", *well_formed_lines[:5]],
        "b.csv": [HEADER, *well_formed_lines, *malformed_lines],
        "c.csv": [HEADER.upper()],
    }
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": line}
        for file_name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
