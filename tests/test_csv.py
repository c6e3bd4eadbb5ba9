"""Test CSV ingestion. All records are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import gzip
import random
import re
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from martwright.plans.ingest import sql
from martwright.plans.ingest.deliveries import (
    LOADED_SCHEMA,
    QUARANTINE_SCHEMA,
    QUARANTINE_TABLE,
    get_invalid_records,
    load_files,
    load_records,
    load_files_with_quarantine,
)
from martwright.runtime import materialize
from martwright.schema import (
    CSV_RECORDS_SCHEMA,
    CSV_RECORDS_TABLE,
    RAW_SCHEMA,
    RAW_TABLE,
)
from martwright.sources.csv_files import (
    RECORDS_PER_PART_FILE,
    CsvFileListing,
    write_csv_files,
)
from martwright.sources.csv_records import parse_records
from martwright.sources.tables import TableFolder
from martwright.sources.warehouse import Warehouse
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    get_query_plan,
    collect_rows,
)
from tests.fakes import Stopped
from tests.tables import (
    HEADER,
    as_csv,
    make_csv_file_rows,
    make_csv_record,
    make_df,
    make_edge_case_tables,
    write_tables,
)

GOOD_FIELDS = [
    ("store_name", "", None),
    ("store_name", '""', ""),
    ("store_name", "  a\\ ", "  a\\ "),
    ("store_name", '"""a"",\r\nb"', '"a",\r\nb'),
    ("store_name", "\N{FISH}" * 255, "\N{FISH}" * 255),
    ("store_name", '"' + '""' * 255 + '"', '"' * 255),
    ("supplier_country", '"last\n"', "last\n"),
    ("product_description", '"' + 'a""' * 50_000 + '"', 'a"' * 50_000),
    ("id", "-9223372036854775808", -(1 << 63)),
    ("id", '" +' + "0" * 60 + '7 "', 7),
    ("product_price", "1.005", Decimal("1.01")),
    ("product_price", "-1.005", Decimal("-1.01")),
    ("product_price", "0" * 60 + "1.004" + "9" * 60, Decimal("1.00")),
    ("product_rating", " 9.994 ", Decimal("9.99")),
    ("sale_date", "2/29/2024", date(2024, 2, 29)),
    ("sale_date", '" 01/02/0001 "', date(1, 1, 2)),
    ("sale_date", "1582-10-10", date(1582, 10, 10)),
]
BAD_FIELDS = [
    *(
        ("id", text)
        for text in (
            '""',
            " ",
            "1.0",
            "1e3",
            "\t1",
            "9223372036854775808",
            "\N{ARABIC-INDIC DIGIT ONE}",
        )
    ),
    ("customer_age", "2147483648"),
    *(("product_rating", text) for text in ("9.995", ".5", "5.", "NaN", "9" * 60)),
    *(
        ("sale_date", text)
        for text in (
            "2/30/2024",
            "2024-1-05",
            "1/1/24",
            "0000-01-01",
            "2024-01-05T00",
            "13/1/2024",
        )
    ),
    ("store_name", "x" * 256),
]
BAD_RECORDS = [
    *(
        (make_csv_record(**{name: text}), "bad_value", name)
        for name, text in BAD_FIELDS
    ),
    (
        make_csv_record(sale_date="never", customer_age="old"),
        "bad_value",
        "customer_age",
    ),
    (HEADER, "bad_value", "id"),
    *(
        (text, "field_count", None)
        for text in ("", make_csv_record()[1:], make_csv_record(id="x") + ",")
    ),
    *(
        (make_csv_record(store_name=text), "quoting", None)
        for text in ('a"b', '"a"b', ' "a"', '"open', "a\nb")
    ),
    (make_csv_record() + "\r", "quoting", None),
    ('1,"cut', "quoting", None),
]


def parse_test_records(spark, records: list[str]):
    return materialize(
        parse_records(
            make_df(spark, make_csv_file_rows("a.csv", records)[1:], CSV_RECORDS_SCHEMA)
        )
    )


def write_csv(folder: Path, name: str, *records: str) -> None:
    (folder / name).write_bytes(
        "".join(f"{record}\n" for record in (HEADER, *records)).encode()
    )


def read_loaded_ids(warehouse) -> list[tuple]:
    return sorted(
        collect_rows(
            warehouse.read(RAW_TABLE, LOADED_SCHEMA).select(
                "file_name", "record_no", "id"
            )
        )
    )


def test_valid_fields_are_cast_to_schema_types(spark):
    rows = (
        parse_test_records(
            spark, [make_csv_record(**{name: text}) for name, text, _ in GOOD_FIELDS]
        )
        .orderBy("record_no")
        .collect()
    )
    actual = [(row.is_good, row[name]) for row, (name, _, _) in zip(rows, GOOD_FIELDS)]
    assert actual == [(True, value) for _, _, value in GOOD_FIELDS]


def test_invalid_records_report_first_applicable_reason(spark):
    invalid_df = get_invalid_records(
        parse_test_records(spark, [text for text, _, _ in BAD_RECORDS])
    ).orderBy("record_no")
    assert (
        collect_rows(invalid_df.select("record_text", "reason", "bad_column"))
        == BAD_RECORDS
    )


def test_randomly_corrupted_records_are_loaded_or_quarantined_once(
    spark, warehouse, tmp_path
):
    rng, records = random.Random(5), []
    for text in [as_csv(sale) for sale in make_edge_case_tables()[RAW_TABLE]] * 5:
        pos = rng.choice([i for i, char in enumerate(text) if char != "x"])
        records.append(
            text[:pos]
            + rng.choice(['"', '""', ",", "\n", " ", "-", ".", "/", "9", ""])
            + text[pos + 1 :]
        )
    data_dir = write_tables(
        tmp_path, csv_records=make_csv_file_rows("damaged.csv", records)
    )
    for _ in range(2):
        load_records(
            TableFolder(spark, data_dir).read(CSV_RECORDS_TABLE), warehouse, "monday"
        )
    valid_sql = f"SELECT {', '.join(LOADED_SCHEMA.names)} FROM ({sql.VALIDATED_RECORDS}) WHERE reason IS NULL"
    assert_matches_sql(warehouse.read(RAW_TABLE, LOADED_SCHEMA), data_dir, valid_sql)
    assert_matches_sql(
        warehouse.read(QUARANTINE_TABLE, QUARANTINE_SCHEMA),
        data_dir,
        sql.QUARANTINED_RECORDS,
    )


def test_edge_case_sales_round_trip_through_csv(warehouse, tmp_path):
    sales = make_edge_case_tables()[RAW_TABLE]
    write_csv(tmp_path, "sales [1] (2)+%20é.csv", *map(as_csv, sales))
    assert load_files(str(tmp_path), warehouse).isEmpty()
    expected = [
        ("sales [1] (2)+%20é.csv", number, *map(sale.get, RAW_SCHEMA.names))
        for number, sale in enumerate(sales, 2)
    ]
    assert_same_rows(collect_rows(warehouse.read(RAW_TABLE, LOADED_SCHEMA)), expected)


def with_split_settings(spark, split_bytes: int, batch_lines: int = 10_000):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_lines))
    return session


def assemble_records_sequentially(lines: list[str]) -> list[str]:
    """Assemble data lines into CSV records by scanning forward from the start of each record."""
    open_quote_re = re.compile(r'(?:"(?:[^"]|"")*+"[^,]*,|(?!")[^,]*,)*+"(?:[^"]|"")*+')
    continuation_re = re.compile(r'(?:[^"]|"")*+(?:"(?:,.*)?)?')
    records, start = [], 0
    while start < len(lines):
        end = start + 1
        while open_quote_re.fullmatch("\n".join(lines[start:end])):
            if end == len(lines) or not continuation_re.fullmatch(lines[end]):
                end = start + 1
                break
            end += 1
        records.append("\n".join(lines[start:end]))
        start = end
    return records


def test_multiline_records_are_reassembled_across_split_boundaries(spark, tmp_path):
    records = [
        f'{number},"' + 'a ""line""\r\n' * (number % 7) ** 2 + '"' if number % 9 else ""
        for number in range(40)
    ]
    write_csv(tmp_path, "large.csv", *records)
    write_csv(tmp_path, "small.csv", records[1])
    expected = [
        ("large.csv", number, text) for number, text in enumerate(records, 2)
    ] + [("small.csv", 2, records[1])]
    assert_same_rows(
        collect_rows(
            CsvFileListing.at(with_split_settings(spark, 300), str(tmp_path)).records()
        ),
        expected,
    )


@pytest.mark.parametrize(
    "split_bytes, batch_lines", [(1 << 20, 10_000), (1 << 20, 1), (400, 7)]
)
def test_random_quoting_matches_sequential_parser_at_any_split_size(
    spark, tmp_path, split_bytes, batch_lines
):
    rng = random.Random(11)
    lines = ["".join(rng.choices('"",,a', k=rng.randrange(5))) for _ in range(1500)]
    content = "".join(f"{line}\n" for line in ('a,"header', *lines)).encode()
    (tmp_path / "plain.csv").write_bytes(content)
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(content))
    records = list(enumerate(assemble_records_sequentially(lines), 2))
    result_df = CsvFileListing.at(
        with_split_settings(spark, split_bytes, batch_lines), str(tmp_path)
    ).records()
    assert_same_rows(
        collect_rows(result_df),
        [
            (name, *record)
            for name in ("plain.csv", "packed.csv.gz")
            for record in records
        ],
    )


@pytest.mark.parametrize("split_bytes", [1000, 1 << 20])
def test_stray_or_unclosed_quote_quarantines_only_affected_record(
    spark, tmp_path, split_bytes
):
    stray_quote = make_csv_record(product_name='5" bowl')
    valid = make_csv_record(store_name='"North"')
    write_csv(
        tmp_path,
        "a.csv",
        stray_quote,
        *[valid] * 50,
        '"open',
        *[valid] * 50,
        '"open to the end',
        *[make_csv_record()] * 50,
    )
    warehouse = Warehouse.scratch(with_split_settings(spark, split_bytes))
    quarantined_df = load_files_with_quarantine(
        str(tmp_path), warehouse, "monday"
    ).select("record_no", "record_text")
    assert sorted(collect_rows(quarantined_df)) == [
        (2, stray_quote),
        (53, '"open'),
        (104, '"open to the end'),
    ]
    assert warehouse.read(RAW_TABLE).count() == 150


def test_load_files_with_quarantine_matches_reference_sql(
    spark, warehouse, sample_dir, tmp_path
):
    write_csv_files(
        TableFolder(spark, sample_dir).read(CSV_RECORDS_TABLE),
        str(tmp_path / "delivery"),
    )
    assert_matches_sql(
        load_files_with_quarantine(str(tmp_path / "delivery"), warehouse, "all"),
        sample_dir,
        sql.QUARANTINED_RECORDS,
    )
    valid_sql = f"SELECT {', '.join(LOADED_SCHEMA.names)} FROM ({sql.VALIDATED_RECORDS}) WHERE reason IS NULL"
    assert_matches_sql(warehouse.read(RAW_TABLE, LOADED_SCHEMA), sample_dir, valid_sql)


def test_only_boundary_records_are_shuffled(spark, tmp_path):
    write_csv(tmp_path, "large.csv", *[make_csv_record()] * 100)
    plan = get_query_plan(
        CsvFileListing.at(with_split_settings(spark, 1000), str(tmp_path)).records()
    )
    assert len(re.findall("hashpartitioning", plan)) == 1 and re.search(
        r"Join condition: .*AND partial#", plan
    )


def test_large_file_with_long_name_is_written_in_parts_and_read_as_one(spark, tmp_path):
    records_df = spark.range(1, 2 * RECORDS_PER_PART_FILE + 6).selectExpr(
        "'_' || repeat('я', 100) || ': */.csv' AS file_name",
        "id AS record_no",
        "string(id) AS record_text",
    )
    write_csv_files(records_df, str(tmp_path / "delivery"))
    assert (
        sum(
            part_file.stat().st_size > 0
            for part_file in tmp_path.glob("delivery/part-*")
        )
        == 3
    )
    listing = CsvFileListing.at(spark, str(tmp_path / "delivery"))
    assert_same_rows(collect_rows(listing.records()), collect_rows(records_df)[1:])
    assert listing.hidden == []


def test_hidden_files_are_reported(warehouse, tmp_path):
    (tmp_path / "_SUCCESS").touch()
    (tmp_path / "empty folder").mkdir()
    for name in ("я" * 100, "_b.csv", ".c.csv"):
        write_csv(tmp_path, name, make_csv_record(id="1"))
    rejected_df = load_files(str(tmp_path), warehouse).select("file_name", "reason")
    assert sorted(collect_rows(rejected_df)) == [
        (".c.csv", "hidden_name"),
        ("_b.csv", "hidden_name"),
    ]
    assert read_loaded_ids(warehouse) == [("я" * 100, 2, 1)]


def test_loaded_file_is_not_read_again(warehouse, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n{make_csv_record(id='1')}".encode())
    )
    load_files(str(tmp_path), warehouse)
    (tmp_path / "a.csv.gz").write_bytes(b"reading this would fail")
    write_csv(tmp_path, "b.csv", make_csv_record(id="2"))
    for _ in range(2):
        assert load_files(str(tmp_path), warehouse).isEmpty()
    assert read_loaded_ids(warehouse) == [("a.csv.gz", 2, 1), ("b.csv", 2, 2)]


def test_file_loads_are_atomic_and_idempotent(warehouse, tmp_path, stop_before_commit):
    write_csv(tmp_path, "a.csv", make_csv_record(id="1"), make_csv_record(id="1"))
    write_csv(tmp_path, "b.csv", make_csv_record(id="2"), make_csv_record(id="two"), "")
    stop_before_commit(RAW_TABLE)
    with pytest.raises(Stopped):
        load_files(str(tmp_path), warehouse)
    assert read_loaded_ids(warehouse) == []

    assert collect_rows(load_files(str(tmp_path), warehouse)) == [
        ("b.csv", 2, 3, "bad_value", "id")
    ]
    assert read_loaded_ids(warehouse) == [("a.csv", 2, 1), ("a.csv", 3, 1)]

    write_csv(tmp_path, "b.csv", make_csv_record(id="2"))
    assert load_files(str(tmp_path), warehouse).isEmpty()
    assert read_loaded_ids(warehouse) == [
        ("a.csv", 2, 1),
        ("a.csv", 3, 1),
        ("b.csv", 2, 2),
    ]


def test_files_with_same_name_in_different_folders_are_both_loaded(warehouse, tmp_path):
    for sale_id, month in enumerate(("may 24", "june")):
        (tmp_path / month).mkdir()
        write_csv(tmp_path / month, "sales.csv", make_csv_record(id=str(sale_id)))
        load_files(str(tmp_path), warehouse)
    assert read_loaded_ids(warehouse) == [
        ("june/sales.csv", 2, 1),
        ("may 24/sales.csv", 2, 0),
    ]


def test_crlf_line_endings_are_opt_in(warehouse, tmp_path):
    write_csv(tmp_path, "a.csv", make_csv_record(supplier_country='"Pe\r\nru"') + "\r")
    assert load_files(str(tmp_path / "a.csv"), warehouse).first().reason == "quoting"
    assert load_files(str(tmp_path / "a.csv"), warehouse, crlf=True).isEmpty()
    sale = warehouse.read(RAW_TABLE, LOADED_SCHEMA).first()
    assert (sale.file_name, sale.supplier_country) == ("a.csv", "Pe\r\nru")
