"""End-to-end CLI tests, from CSV ingestion to reporting."""

from __future__ import annotations

from datetime import date

from starmart import Warehouse
from starmart.cli import main
from starmart.registry import QUERIES
from starmart.schema import BRONZE, FACT, SILVER
from tests.compare import values
from tests.sales import LINES, write_sheet


def test_commands_run_pipeline_from_csv_to_report(spark, tmp_path, capsys):
    location = str(tmp_path / "store")
    output = str(tmp_path / "result")
    input_dir = write_sheet(
        tmp_path / "in", "sales.csv", [*LINES, LINES[5].replace("Osaka", "")]
    )
    assert main(["ingest", location, input_dir]) == main(["clean", location]) == 0
    assert main(["refresh-gold", location, "--strict"]) == 1
    assert main(["append-gold", location]) == 0
    assert "|FactSales|6|3|" in capsys.readouterr().out.replace(" ", "")

    assert main(["query", "avg_days_to_ship", location, "--output", output]) == 0
    assert values(spark.read.parquet(output)) == [(15,)]


def test_replayed_sale_updates_ship_date_without_duplication(spark, tmp_path):
    location = str(tmp_path / "store")
    replayed_line = LINES[1].replace("N/A", "2024-03-09")
    for command, *arguments in [
        ["setup"],
        ["ingest", write_sheet(tmp_path / "may", "sales.csv", [LINES[1]])],
        ["clean"],
        ["refresh-gold"],
        ["ingest", write_sheet(tmp_path / "june", "sales.csv", [replayed_line])],
        ["clean"],
        ["append-gold", "--skip-replays"],
        ["merge-ship-dates"],
        ["export"],
        ["clear-gold"],
    ]:
        assert main([command, location, *arguments, "--name", "resending"]) == 0
    exported_df = spark.table("resending_warehouse.flat_sales")
    assert values(exported_df, "sale_id", "ship_date") == [(1, date(2024, 3, 9))]
    assert spark.table("resending_warehouse.fact_sales").isEmpty()


def test_alternating_batch_and_streaming_loads_do_not_duplicate_sales(spark, tmp_path):
    location = str(tmp_path / "store")
    input_dir = write_sheet(tmp_path / "in", "first.csv", LINES[:5])

    def run_and_count_rows(*commands: str) -> list[int]:
        for command in commands:
            input_args = (
                [input_dir]
                if command in ("refresh", "stream", "load", "ingest")
                else []
            )
            assert main([command, location, *input_args]) == 0
        return [
            Warehouse(spark, location)[table].count()
            for table in (BRONZE, SILVER, FACT)
        ]

    assert run_and_count_rows("refresh") == [5] * 3
    write_sheet(tmp_path / "in", "second.csv", LINES[5:])
    assert run_and_count_rows("stream", "append-gold", "compact", "load") == [6] * 3
    assert (
        run_and_count_rows("clean", "append-gold", "ingest", "clean", "append-gold")
        == [6] * 3
    )
    write_sheet(tmp_path / "in", "third.csv", LINES[:1])
    assert run_and_count_rows("ingest", "stream") == [7] * 3


def test_audit_reports_first_malformed_line(spark, tmp_path, capsys):
    assert (
        main(
            ["audit", write_sheet(tmp_path / "in", "sales.csv", [LINES[0], "cut,off"])]
        )
        == 0
    )
    assert "|sales.csv|2|1|1|3|" in capsys.readouterr().out.replace(" ", "")


def test_list_prints_every_query_with_its_docstring(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions == {name: query.__doc__ for name, query in QUERIES.items()}
