"""Tests for CSV ingestion into Bronze and Silver. The malformed lines are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col, raise_error

from starmart import ConstraintViolation
from starmart.plans import bronze, silver
from starmart.schema import BRONZE, SHEET_LINES, SILVER
from starmart.session import temporary_settings
from starmart.sources.sheets import (
    archive_sheets,
    data_lines,
    parse_lines,
    restore_sheets,
)
from starmart.streaming.layers import feed_bronze
from tests.compare import assert_same_rows, collect_rows, values
from tests.sales import FIRST_LOAD, HEADER, LINES, SALES, make_df, write_sheet

BAD_DATE_AND_PRICE = (
    LINES[0].replace("2024-02-20", "2024-02-30").replace("1000.00", "1e3")
)


def test_parse_lines_preserves_field_values(spark):
    expected = {
        "": None,
        "\\N": None,
        '"\\N"': None,
        '""': "",
        " 007 ": " 007 ",
        '"15"", grey"': '15", grey',
        '"ends in \\"': "ends in \\",
        "#1": "#1",
        "\N{BYTE ORDER MARK}a": "\N{BYTE ORDER MARK}a",
        '"' + 'a""' * 50_000 + '"': 'a"' * 50_000,
    }
    lines_df = make_df(
        spark, "raw_line string", [(",".join([field] * 29),) for field in expected]
    )
    parsed = [set(row.values()) for row in collect_rows(parse_lines(lines_df))]
    assert parsed == [{value} for value in expected.values()]


def test_arbitrary_text_round_trips_through_csv(spark, warehouse, tmp_path):
    rng = random.Random(4)
    alphabet = [
        '"',
        ",",
        "\\",
        " ",
        "\t",
        "\0",
        "#",
        "'",
        "a",
        "💻",
        "\N{BYTE ORDER MARK}",
    ]
    sales = [
        tuple("".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(29))
        for _ in range(2_000)
    ]

    def escape_csv_field(text: str) -> str:
        needs_quotes = not text or '"' in text or "," in text
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    lines = [",".join(map(escape_csv_field, sale)) for sale in sales]
    bronze.load_bronze(warehouse, write_sheet(tmp_path / "in", "sales.csv", lines))
    assert values(warehouse[BRONZE]) == sorted(sales)


def test_malformed_lines_are_quarantined_with_file_name(spark, warehouse, tmp_path):
    malformed = [
        LINES[0] + ",",
        LINES[0][:40],
        '"' + LINES[0],
        LINES[0].replace("M1", 'M1"'),
    ]
    folder = write_sheet(tmp_path / "in", "day 1+2%.csv", [*malformed, "", *LINES])
    windows_export = f"\N{BYTE ORDER MARK}Any Header\r\n{LINES[0]}\r\n{LINES[0]}"
    (tmp_path / "in" / "other.csv").write_bytes(windows_export.encode())
    bronze.load_bronze(warehouse, folder)
    assert warehouse[BRONZE].count() == len(LINES) + 2
    assert values(warehouse[bronze.MALFORMED_LINES]) == sorted(
        ("day 1+2%.csv", line) for line in malformed
    )


def stream_bronze(warehouse, folder):
    feed_bronze(warehouse, folder).awaitTermination()


batch_and_stream = pytest.mark.parametrize("load", [bronze.load_bronze, stream_bronze])


@batch_and_stream
def test_only_first_line_and_empty_lines_are_skipped(spark, warehouse, tmp_path, load):
    folder = write_sheet(
        tmp_path / "in", "glued.csv", [" ", *LINES * 10, "\t", "", HEADER]
    )
    (tmp_path / "in" / "blank.csv").write_text("\n".join(["", *LINES[:2]]))
    (tmp_path / "in" / "headless.csv").write_text("\n".join([LINES[0]] * 2))
    (tmp_path / "in" / "nothing.csv").touch()
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        load(warehouse, folder)
    file_counts_df = warehouse.with_lineage(BRONZE).groupBy("file_name").count()
    assert values(file_counts_df) == [
        ("blank.csv", 2),
        ("glued.csv", 61),
        ("headless.csv", 1),
    ]
    assert values(warehouse[bronze.MALFORMED_LINES]) == [
        ("glued.csv", "\t"),
        ("glued.csv", " "),
    ]


@batch_and_stream
@pytest.mark.parametrize("name", ["_june.csv", "may/.late.csv", "_old/june.csv"])
def test_paths_spark_treats_as_hidden_are_rejected(
    spark, warehouse, tmp_path, load, name
):
    folder = write_sheet(tmp_path / "in", "july.csv", LINES)
    hidden_path = tmp_path / "in" / name
    write_sheet(hidden_path.parent, hidden_path.name, LINES)
    with pytest.raises(ConstraintViolation, match="unreadable name"):
        load(warehouse, folder)
    with pytest.raises(ConstraintViolation, match="unreadable name"):
        archive_sheets(spark, folder)


@batch_and_stream
def test_dropped_line_fails_row_count_check(warehouse, tmp_path, monkeypatch, load):
    def drop_one_line(*args):
        return data_lines(*args).filter(col("raw_line") != LINES[0])

    monkeypatch.setattr(bronze, "data_lines", drop_one_line)
    with pytest.raises(Exception, match=bronze.LOST_LINES):
        load(warehouse, write_sheet(tmp_path / "in", "sales.csv", LINES))
    assert warehouse[BRONZE].isEmpty()


def test_archive_numbers_lines_across_file_splits(spark, tmp_path):
    lines = [f"line {number}" if number % 7 else "" for number in range(2_000)]
    folder = write_sheet(tmp_path / "in box", "long.csv", lines)
    write_sheet(tmp_path / "in box" / "may", "short one.csv", ["x"])
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        archive = values(archive_sheets(spark, folder))
    assert archive == [
        *(
            ("long.csv", number, line)
            for number, line in enumerate([HEADER, *lines], start=1)
        ),
        ("may/short one.csv", 1, HEADER),
        ("may/short one.csv", 2, "x"),
    ]


def test_sheets_restored_in_chunks_read_back_exactly(spark, warehouse, tmp_path):
    names = ["a/b=c %41+é.csv", ""]
    archive = [
        (name, number, f"row,{number}") for name in names for number in range(1, 12)
    ]
    folder = str(tmp_path / "sheets")
    restore_sheets(make_df(spark, SHEET_LINES.ddl, archive), folder, lines_per_chunk=4)
    bronze.load_bronze(warehouse, folder)
    assert values(warehouse[bronze.MALFORMED_LINES]) == sorted(
        (name, line) for name, number, line in archive if number > 1
    )


def test_silver_is_typed_and_replaced_on_a_rerun(spark, warehouse, tmp_path):
    folder = write_sheet(tmp_path / "in", "sales.csv", [*LINES, BAD_DATE_AND_PRICE])
    bronze.load_bronze(warehouse, folder)
    silver.load_silver(warehouse, warehouse[BRONZE].repartition(3))
    assert warehouse[SILVER].select("load_date_time").distinct().count() == 1
    silver.load_silver(warehouse, warehouse[BRONZE], loaded_at=FIRST_LOAD)
    assert_same_rows(collect_rows(warehouse[SILVER]), SALES)
    assert values(warehouse[silver.QUARANTINE], "sale_price", "bad_columns") == [
        ("1e3", "sale_price,purchase_date")
    ]

    with pytest.raises(ConstraintViolation) as exc_info:
        silver.load_silver(warehouse, warehouse[BRONZE], strict=True)
    assert exc_info.value.violations == {
        "invalid sale_price": 1,
        "invalid purchase_date": 1,
    }
    failing_df = warehouse[BRONZE].withColumn(
        "ram", raise_error("planned").cast("string")
    )
    with pytest.raises(Exception, match="planned"):
        silver.load_silver(warehouse, failing_df)
    assert_same_rows(collect_rows(warehouse[SILVER]), SALES)


def test_one_invalid_line_rejects_the_whole_sheet(spark, warehouse, tmp_path):
    sheets = {
        "cut.csv": [*LINES, " "],
        "good.csv": [*LINES, ""],
        "invalid.csv": [BAD_DATE_AND_PRICE, *LINES],
        "nothing.csv": [],
    }
    for name, lines in sheets.items():
        folder = write_sheet(tmp_path / "in", name, lines)
    assert values(
        silver.append_valid_sheets(warehouse, archive_sheets(spark, folder))
    ) == [
        ("cut.csv", 7, 1, False, 0, 0),
        ("good.csv", 6, 0, True, 6, 3),
        ("invalid.csv", 7, 1, False, 0, 0),
        ("nothing.csv", 0, 0, True, 0, 0),
    ]
    assert_same_rows(collect_rows(warehouse[SILVER]), SALES, ignore=["load_date_time"])
