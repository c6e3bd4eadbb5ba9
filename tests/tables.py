"""Builders for small test tables. All names, addresses, e-mails and malformed records are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructField, StructType

from martwright.schema import (
    BIGINT,
    CUSTOMER,
    DAY,
    INT,
    PRODUCT,
    RAW_SCHEMA,
    SCHEMAS,
    SELLER,
    RAW_TO_STAR_COLUMNS,
    STORE,
    SUPPLIER,
    Dimension,
)

Rows = list[dict]

EDGE_CASE_TEXTS = [
    None,
    "",
    "   ",
    "a",
    " a ",
    "A",
    "\ta",
    "a\N{NO-BREAK SPACE}",
    "B",
    "a|1|b",
    "-1",
    "\N{LATIN SMALL LETTER E WITH ACUTE}",
    "e\N{COMBINING ACUTE ACCENT}",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    "\N{FISH}",
    'say "hi",\r\nthen \\ go\n',
    "it's",
    "x" * 255,
    "+1 (23) 4",
    "1234",
]
HEADER = ",".join(RAW_SCHEMA.names)


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    """Build an Arrow table from dict rows, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession,
    rows: Iterable[dict | tuple],
    schema: StructType | str = RAW_SCHEMA,
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    dict_rows = (
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    )
    return spark.createDataFrame(make_arrow_table(dict_rows, schema), schema)


def write_tables(folder: Path, **tables: Rows) -> str:
    """Write every declared table under `folder` as a directory of two Parquet files, empty unless rows are given."""
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        add_file(folder, name, rows[::2], schema)
        add_file(folder, name, rows[1::2], schema)
    return str(folder)


def add_file(
    folder: Path, table: str, rows: Rows, schema: StructType | None = None
) -> Path:
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(rows, schema or SCHEMAS[table]), path)
    return path


def make_date_row(key: int, day: date) -> dict:
    return {
        "date_key": key,
        "sale_date": day,
        "year": day.year,
        "month": day.month,
        "day": day.day,
        "quarter": (day.month + 2) // 3,
        "day_of_week": day.strftime("%A"),
    }


def make_star_tables(sales: Rows, **members: Rows) -> dict[str, Rows]:
    """Build a valid star schema from sales that specify a `day`, measures and foreign keys (default 1).

    Referenced dimension members that are not passed under their table's name get a row without attributes.
    """
    fact_rows = []
    for sales_key, sale in enumerate(sales, start=1):
        keys = {dimension.key: 1 for dimension in (CUSTOMER, SELLER, STORE, PRODUCT)}
        fact_rows.append(
            {
                "sales_key": sales_key,
                **keys,
                "date_key": sale.get("day", date(2024, 1, 1)).toordinal(),
                **sale,
            }
        )
    date_keys = sorted({sale["date_key"] for sale in fact_rows})
    tables = {
        "fact_sales": fact_rows,
        "dim_date": [make_date_row(key, date.fromordinal(key)) for key in date_keys],
    }
    for dimension in (CUSTOMER, SELLER, STORE, PRODUCT, SUPPLIER):
        referencing_rows = tables[PRODUCT.table] if dimension is SUPPLIER else fact_rows
        overrides = {
            row[dimension.key]: row for row in members.get(dimension.table, [])
        }
        keys = sorted({*overrides, *(row[dimension.key] for row in referencing_rows)})
        tables[dimension.table] = [
            {SUPPLIER.key: 1, dimension.key: key, **overrides.get(key, {})}
            for key in keys
        ]
    return tables


def make_csv_record(**fields: str) -> str:
    """Build a 50-field CSV record from the given raw values, leaving the other fields empty."""
    return ",".join(fields.get(name, "") for name in RAW_SCHEMA.names)


def as_csv(sale: dict) -> str:
    def format_field(value: object) -> str:
        return (
            '"' + value.replace('"', '""') + '"'
            if isinstance(value, str)
            else str(value)
        )

    return make_csv_record(
        **{
            name: format_field(value)
            for name, value in sale.items()
            if value is not None
        }
    )


def make_csv_file_rows(name: str, records: Iterable[str], header: str = HEADER) -> Rows:
    texts = [header, *records]
    return [
        {"file_name": name, "record_no": number, "record_text": text}
        for number, text in enumerate(texts, start=1)
    ]


def make_edge_case_tables(seed: int = 7) -> dict[str, Rows]:
    """Build tables with nulls, ties, duplicates, extreme values, sparse keys and orphaned foreign keys.

    The data is skewed: about a third of the sales share one hot key in each dimension.
    """
    rng = random.Random(seed)
    days = [
        date(2021, 11, 27) + timedelta(days)
        for days in (0, 1, 6, 7, 27, 28, 40, 125, 365, 372, 400, 700, 790)
    ]
    members = {
        dim: _make_edge_case_members(rng, dim)
        for dim in (CUSTOMER, SELLER, STORE, SUPPLIER, PRODUCT)
    }

    tables = {"dim_date": [make_date_row(100 - i, day) for i, day in enumerate(days)]}
    for dimension, member_rows in members.items():
        dim_rows = [_trim_strings(member) for member in member_rows[:16]] + member_rows[
            14:18
        ]
        keys = rng.sample([*range(-3, 40), 1 << 40], len(dim_rows))
        tables[dimension.table] = [
            {dimension.key: key, **member} for key, member in zip(keys, dim_rows)
        ]
    supplier_keys = [row[SUPPLIER.key] for row in tables[SUPPLIER.table]]
    for i, product in enumerate(tables[PRODUCT.table]):
        product[SUPPLIER.key] = 999 + i % 2 if i > 16 else supplier_keys[i // 2]

    def pick_skewed(choices: list):
        return choices[0] if rng.random() < 1 / 3 else rng.choice(choices)

    def make_measures() -> dict:
        prices = [
            None,
            "0.00",
            "1.25",
            "1.26",
            "-1.25",
            "-1.26",
            "7.00",
            "19.99",
            "250.10",
        ]
        price = "9999999999.99" if rng.random() < 0.005 else rng.choice(prices)
        return {
            "sale_quantity": rng.choice([None, -2, 0, 1, 1, 2, 5]),
            "sale_total_price": price and Decimal(price),
        }

    tables["fact_sales"] = []
    for sales_key in rng.sample(range(5000), 900):
        keys = {
            f"{name}_key": (
                777
                if rng.random() < 0.01
                else pick_skewed(tables[f"dim_{name}"])[f"{name}_key"]
            )
            for name in ("customer", "seller", "store", "product", "date")
        }
        sale = {
            "sales_key": sales_key,
            **keys,
            **make_measures(),
            "original_id": rng.choice([None, 1, 2]),
        }
        tables["fact_sales"].append(sale)

    raw_names = {
        star_name: raw_name for raw_name, star_name in RAW_TO_STAR_COLUMNS.items()
    }
    sales = []
    for _ in range(200):
        sale = {"id": rng.choice([None, 1, 2, 3]), **make_measures()}
        sale["sale_date"] = rng.choice(
            [None, date(1, 1, 1), date(9999, 12, 31), date(2024, 2, 29), *days]
        )
        for member_rows in members.values():
            sale.update(
                {
                    raw_names.get(name, name): value
                    for name, value in pick_skewed(member_rows).items()
                }
            )
        sales.append(sale)
    tables["raw_sales"] = [
        *sales,
        *sales[:5],
        {},
        {},
        *[{**sales[0], "sale_date": days[0]}] * 100,
    ]
    rng.shuffle(tables["raw_sales"])

    valid = [as_csv(sale) for sale in sales]
    invalid = [
        "",
        HEADER,
        valid[0] + ",",
        'a"b' + valid[1],
        valid[2] + '"cut',
        make_csv_record(sale_date="2/30/2024"),
    ]
    tables["csv_records"] = [
        *make_csv_file_rows("plain.csv", valid[:80]),
        *make_csv_file_rows("plain (1).csv", valid[:20]),
        *make_csv_file_rows(
            "_a/b [é]*%+=.csv", valid[80:160], header='an "unchecked\nheader'
        ),
        *make_csv_file_rows("header only.csv", []),
        *(
            row
            for i, record in enumerate(invalid)
            for row in make_csv_file_rows(
                f"bad{i}.csv", [valid[170], record, valid[171]]
            )
        ),
    ]
    rng.shuffle(tables["csv_records"])
    return tables


def _make_edge_case_members(rng: random.Random, dimension: Dimension) -> Rows:
    """Generate mostly distinct members: one all null, some random, and variants that differ in a single attribute."""
    fields = [dimension.schema[name] for name in dimension.attributes]
    members = [
        {field.name: _pick_edge_case_value(rng, field) for field in fields}
        for _ in range(12)
    ]
    members.insert(3, dict.fromkeys(dimension.attributes))
    for _ in range(12):
        field = rng.choice(fields)
        members.append(
            {**rng.choice(members), field.name: _pick_edge_case_value(rng, field)}
        )
    return members


def _pick_edge_case_value(rng: random.Random, field: StructField) -> object:
    if isinstance(field.dataType, DecimalType):
        return rng.choice(
            [None, *map(Decimal, ("0.00", "-1.00", "1.25", "1.26", "4.50", "9.99"))]
        )
    choices = {
        BIGINT: [None, -(1 << 63), (1 << 63) - 1, *range(9)],
        INT: [None, -1, 0, 3, 40, (1 << 31) - 1],
        DAY: [None, date(1, 1, 1), date(1999, 12, 31), date(9999, 12, 31)],
    }
    return rng.choice(choices.get(field.dataType, EDGE_CASE_TEXTS))


def _trim_strings(member: dict) -> dict:
    return {
        name: value.strip(" ") if isinstance(value, str) else value
        for name, value in member.items()
    }
