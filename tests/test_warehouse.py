"""Tests for warehouse table storage: setup, replace, append, upsert and compaction."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, raise_error

from starmart import Warehouse
from starmart.plans.compaction import compact
from starmart.schema import LAYER_TABLES, Table
from starmart.session import run_concurrently
from starmart.sources.folders import Folder
from starmart.sources.scratch import ScratchSpace
from tests.compare import values
from tests.sales import make_df
from tests.stops import fail_at_each_rename

ITEMS = Table.of("items", "Gold", id="int", label="string")
NOTES = Table.of("notes", "Silver", id="int", label="string")


def items(spark, *rows):
    return make_df(spark, ITEMS.ddl, rows)


def test_create_registers_eight_tables_in_two_databases(spark, tmp_path):
    Warehouse(spark, str(tmp_path), "retail").create()
    staging_tables = [
        table.name for table in spark.catalog.listTables("retail_staging")
    ]
    assert sorted(staging_tables) == ["cleaned_sales", "staging_sales"]
    for table in LAYER_TABLES:
        database = "retail_warehouse" if table.layer == "Gold" else "retail_staging"
        table_df = spark.table(f"{database}.{table.name}")
        assert table_df.dtypes == [(field.name, field.type) for field in table.fields]
        assert table_df.isEmpty()


def test_create_rejects_name_used_by_another_warehouse(spark, warehouse, tmp_path):
    warehouse.create([ITEMS])
    with pytest.raises(ValueError, match="already exists"):
        Warehouse(spark, str(tmp_path / "other"), warehouse.name).create([ITEMS])


def test_warehouse_can_be_reopened_from_location(spark, tmp_path):
    location = str(tmp_path / "it's a warehouse")
    writer = Warehouse(spark, location)
    writer.replace({ITEMS: items(spark, (1, "old"))})
    writer.replace({ITEMS: items(spark, (2, "new"))})
    writer.append({ITEMS: make_df(spark, "label string, id int", [("by name", 3)])})
    assert values(Warehouse(spark, location, "reopened")[ITEMS]) == [
        (2, "new"),
        (3, "by name"),
    ]


def test_reader_sees_commits_from_another_instance(spark, warehouse):
    reader = Warehouse(spark, warehouse.root.path, "reader")
    assert reader[ITEMS].isEmpty()
    warehouse.replace({ITEMS: items(spark, (1, "a"))})
    assert values(reader[ITEMS]) == [(1, "a")]
    warehouse.append({ITEMS: items(spark, (2, "b"))})
    assert values(reader[ITEMS]) == [(1, "a"), (2, "b")]


@pytest.mark.parametrize("batch", ["_hidden", "../elsewhere", "day=1"])
def test_append_rejects_batch_names_that_would_lose_data(spark, warehouse, batch):
    with pytest.raises(ValueError, match="not a batch name"):
        warehouse.append({ITEMS: items(spark, (1, "a"))}, batch)


def test_failed_replace_changes_no_table_and_leaves_no_staged_files(spark, warehouse):
    warehouse.replace({ITEMS: items(spark, (1, "a")), NOTES: items(spark, (1, "a"))})
    failing_df = spark.range(1).select(
        "id", raise_error("planned failure").alias("label")
    )
    with pytest.raises(Exception, match="planned failure"):
        warehouse.replace({ITEMS: items(spark, (2, "b")), NOTES: failing_df})
    assert values(warehouse[ITEMS]) == values(warehouse[NOTES]) == [(1, "a")]
    assert (warehouse.root / "drafts").names() == []


def test_replace_can_read_its_target_and_preserves_reader_snapshots(spark, warehouse):
    warehouse.replace({ITEMS: items(spark, (1, "a"))})
    snapshot_df = warehouse[ITEMS]
    warehouse.replace({ITEMS: snapshot_df.withColumn("id", col("id") + 1)})
    assert (values(snapshot_df), values(warehouse[ITEMS])) == ([(1, "a")], [(2, "a")])


def test_named_batch_append_is_idempotent(spark, warehouse):
    for batch in ["monday", "monday", None, None]:
        warehouse.append({ITEMS: items(spark, (1, batch))}, batch)
    assert values(warehouse[ITEMS]) == [(1, None), (1, None), (1, "monday")]
    assert values(warehouse.batch_rows(ITEMS, "monday")) == [(1, "monday")]


def test_upsert_writes_only_incoming_rows(spark, warehouse):
    keyed_table = ITEMS.upserted_by("id")
    warehouse.append({keyed_table: items(spark, (1, "a"), (2, "b"), (3, "c"))}, "first")
    for _ in range(2):
        warehouse.append(
            {keyed_table: items(spark, (3, "changed"), (5, "new"))}, "second"
        )
    expected = [(1, "a"), (2, "b"), (3, "changed"), (5, "new")]
    assert (
        values(warehouse[keyed_table]) == expected
        and warehouse.read_parts(keyed_table).count() == 5
    )
    compact(warehouse, [keyed_table])
    assert values(warehouse.read_parts(keyed_table), *keyed_table.columns) == expected
    warehouse.append({keyed_table: items(spark, (5, "newer"))})
    assert values(spark.table(warehouse.catalog_name(keyed_table)))[-1] == (5, "newer")


def test_compaction_preserves_rows_and_batch_history(spark, warehouse):
    rows = [(1, "a"), (1, "a"), (2, None)]
    for index, row in enumerate(rows):
        warehouse.append({ITEMS: items(spark, row)}, f"day-{index}")
    for _ in fail_at_each_rename(lambda: compact(warehouse, [ITEMS])):
        assert values(warehouse[ITEMS]) == rows
    assert warehouse.expire(ITEMS) == [] and warehouse.stored_files(ITEMS) == 1

    reopened = Warehouse(spark, warehouse.root.path, "compacted")
    compacted_files = reopened[ITEMS].inputFiles()
    reopened.append({ITEMS: items(spark, rows[0])}, "day-0")
    compact(reopened, [ITEMS])
    assert (
        values(reopened[ITEMS]) == rows
        and reopened[ITEMS].inputFiles() == compacted_files
    )


def test_compaction_does_not_rewrite_large_files(spark, warehouse):
    warehouse.append(
        {ITEMS: spark.range(0, 9_000, 1, 1).selectExpr("id", "md5(string(id)) label")}
    )
    [large_file] = warehouse[ITEMS].inputFiles()
    for label in "abc":
        warehouse.append({ITEMS: items(spark, (0, label))})
    compact(warehouse, [ITEMS], file_bytes=100_000)
    assert (
        len(warehouse[ITEMS].inputFiles()) == 2
        and large_file in warehouse[ITEMS].inputFiles()
    )
    assert warehouse[ITEMS].count() == 9_003


def test_expire_deletes_only_versions_written_entirely_by_same_instance(
    spark, warehouse
):
    other_writer = Warehouse(spark, warehouse.root.path)
    other_writer.replace({ITEMS: items(spark, (1, "theirs"))})
    warehouse.replace({ITEMS: items(spark, (2, "shared"))})
    other_writer.append({ITEMS: items(spark, (2, "shared"))})
    for row in [(3, "own"), (4, "current")]:
        warehouse.replace({ITEMS: items(spark, row)})
    assert [path[-7:] for path in warehouse.expire(ITEMS)] == ["v000001", "v000002"]
    assert (warehouse.root / "warehouse/items").names() == [
        "v000001",
        "v000002",
        "v000004",
    ]
    assert values(warehouse[ITEMS]) == [(4, "current")]


def test_scratch_space_uses_checkpoint_dir_and_deletes_only_its_own_folder(spark):
    with ScratchSpace(spark) as other_scratch:
        with ScratchSpace(spark) as scratch:
            assert values(scratch.materialize(spark.range(2))) == [(0,), (1,)]
        assert other_scratch.exists() and not scratch.exists()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch.path.startswith(Folder(spark, checkpoint_dir).path)


def test_concurrent_actions_all_finish_before_a_failure_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
