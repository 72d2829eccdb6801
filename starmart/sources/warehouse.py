"""Parquet warehouse tables in the Spark catalog, updated with the write-audit-publish pattern.

An in-place Parquet overwrite loses data if the job fails, and a retried append duplicates it.
Each load therefore writes and validates a draft, then publishes each table with one rename::

    <location>/<database>/<table>/v000003/<batch>/part-*.parquet

A replace points the catalog at a new version and retains the old one for active readers. An append
adds a named batch to the current version and is a no-op if that batch already exists.
A rewrite replaces selected folders within the current version.
Concurrent writes to the same table are not supported.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from functools import partial
from hashlib import sha256
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_extract

from starmart.schema import LAYER_TABLES, SURROGATE_KEY_TABLES, Table
from starmart.session import run_concurrently
from starmart.sources.folders import Folder, ManagedFolder, TemporaryFolder
from starmart.sources.scratch import ScratchSpace
from starmart.sources.tables import ParquetTables, Tables, read_parquet_stream
from starmart.sources.versions import REWRITTEN_ROWS, Version, write_last_id_marker

_DATABASE_BY_LAYER = {"Bronze": "staging", "Silver": "staging", "Gold": "warehouse"}
_VERSION_PATTERN = re.compile(r"v([0-9]+)")


class Warehouse:
    """Manages the ``<name>_staging`` and ``<name>_warehouse`` databases under ``location``.

    Tables are registered in the catalog on first use, so a session without a metastore can reopen
    a warehouse from its location alone. If ``name`` is omitted, it is derived from the location.
    """

    def __init__(self, spark: SparkSession, location: str, name: str | None = None):
        self.spark = spark
        self.root = Folder(spark, location)
        self.name = name or f"sales_{sha256(self.root.path.encode()).hexdigest()[:12]}"
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", self.name):
            raise ValueError(f"not a database name: {self.name!r}")
        self._checked_databases: set[str] = set()
        self._registered_at: dict[Table, str] = {}
        self._own_folders: set[str] = set()

    def __getitem__(self, table: Table) -> DataFrame:
        """Read the table's current version, including writes from other processes."""
        self._register(table)
        return self.spark.table(self.catalog_name(table))

    def with_lineage(self, table: Table, batch: str | None = None) -> DataFrame:
        """Read the table with its lineage columns, which are null if a load did not set them.

        If ``batch`` has its own non-empty folder, only that folder is scanned.
        """
        version = self._version(table).create()
        has_folder = batch is not None and (version / batch).names()
        path = (version / batch).path if has_folder else version.location()
        return self._read(table, path)

    def follow(self, table: Table) -> DataFrame:
        """Stream the table's appended rows, with lineage columns, until it is replaced."""
        return read_parquet_stream(
            self.spark, table.traced, self._version(table).create().path
        )

    def catalog_name(self, table: Table) -> str:
        return f"{self.name}_{_DATABASE_BY_LAYER[table.layer]}.{table.name}"

    def create(self, tables: Iterable[Table] = LAYER_TABLES) -> None:
        """Create any missing databases and tables without modifying existing data."""
        for table in tables:
            self._register(table)

    def draft(self) -> Draft:
        return Draft(self)

    def replace(self, table_dfs: Mapping[Table, DataFrame]) -> None:
        """Overwrite tables once all writes succeed. Inputs may read the tables they replace."""
        with self.draft() as draft:
            draft.write_all(table_dfs)
            draft.replace(*table_dfs)

    def append(
        self, table_dfs: Mapping[Table, DataFrame], batch: str | None = None
    ) -> None:
        """Append rows by column name. A named ``batch`` is appended at most once per table.

        If a table has an ``upsert_key``, input rows must be unique on that key. They are stored as
        a new revision and readers see the latest per key, so an upsert writes only its input rows.
        """
        with self.draft() as draft:
            draft.write_all(
                {table: self._revised(table, df) for table, df in table_dfs.items()}
            )
            draft.append(*table_dfs, batch=batch)

    def rewrite(
        self,
        table: Table,
        parts: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
        batches: Collection[str] = (),
    ) -> None:
        """Rewrite the given parts by applying ``transform``, without scanning other parts.

        ``batches`` lists the batches merged in by the transform, which are recorded as appended.
        """
        if not parts and not batches:
            return
        with self.draft() as draft:
            rewrite = draft / table.name
            df = _prepare_for_write(transform(self.read_parts(table, parts)), table)
            _write(df, table, rewrite / REWRITTEN_ROWS)
            self._own_folders.add(
                self._version(table).add_rewrite(rewrite, parts, batches).path
            )
        self._register(table)

    def save(self, name: str, layer: str, df: DataFrame) -> DataFrame:
        """Save a derived DataFrame as a table and return the saved table."""
        table = Table.like(name, layer, df)
        self.replace({table: df})
        return self[table]

    def clear(self, *tables: Table) -> None:
        """Truncate the tables in the given order, preserving their schemas."""
        for table in tables:
            self._own_folders.add(self._version(table, ahead=1).create().path)
            self._register(table)

    def batches(self, table: Table) -> set[str]:
        """Return the names of the batches committed to the table."""
        return self._version(table).batches()

    def batch_rows(self, table: Table, batch: str) -> DataFrame:
        """Read the rows that the given batch appended to the table."""
        return self._read(table, self._batch(table, batch).path).select(*table.columns)

    def last_id(self, table: Table) -> int:
        """Return the maximum surrogate key, or 0 if empty, using batch markers when available."""
        max_id = self._version(table).last_id()
        return (
            max_id
            if max_id is not None
            else self[table].agg(F.max(table.id)).first()[0] or 0
        )

    def parts(self, table: Table) -> list[str]:
        """List the table's data folders: one per batch, or per month partition of a batch."""
        return self._version(table).parts()

    def part_sizes(self, table: Table) -> dict[str, tuple[int, int]]:
        """Return the file count and size in bytes of each part."""
        version = self._version(table)
        folders = {part: version / part for part in version.parts()}
        return {part: (f.count("*.parquet"), f.size()) for part, f in folders.items()}

    def read_parts(self, table: Table, parts: Iterable[str] | None = None) -> DataFrame:
        """Read the given parts (all by default) with lineage columns and a ``part`` column."""
        version = self._version(table)
        paths = [
            f"{version.path}/{part}"
            for part in (version.parts() if parts is None else parts)
        ]
        part_pattern = rf".*/{table.name}/v[0-9]+/(.*)/"
        part = regexp_extract("_metadata.file_path", part_pattern, 1)
        return self._read(table, *paths).withColumn("part", part)

    def stored_files(self, table: Table) -> int:
        """Count the table's data files, including superseded ones."""
        return sum(
            self._folder(table).count("*/" * depth + "*.parquet")
            for depth in range(2, 6)
        )

    def expire(self, table: Table, spare_versions: int = 0) -> list[str]:
        """Delete superseded folders published by this instance and return the skipped paths.

        Call this only after their readers have finished. Data written by an earlier run or another
        writer is never deleted here; the returned paths are safe to remove manually.
        """
        *previous, current = self._versions(table)
        skipped_paths = []
        for folder in [
            *previous[: max(len(previous) - spare_versions, 0)],
            *current.superseded(),
        ]:
            if self._is_own(folder):
                ManagedFolder(self.spark, folder.path).remove()
            else:
                skipped_paths.append(folder.path)
        return skipped_paths

    def adopt_version(self, table: Table, folder: Folder) -> None:
        """Publish a folder of batches by moving it into place as the table's next version."""
        target = self._version(table, ahead=1)
        batches = folder.names()
        folder.move_to(target)
        self._own_folders.update(
            [target.path], (f"{target.path}/{batch}" for batch in batches)
        )
        self._register(table)

    def adopt_batch(self, table: Table, folder: Folder, batch: str) -> None:
        """Move a folder of Parquet files into the table as a batch, unless that batch exists."""
        target = self._batch(table, batch)
        if batch not in self.batches(table):
            folder.move_to(target)
            self._own_folders.add(target.path)
        self._register(table)

    def _is_own(self, folder: Folder) -> bool:
        """Return whether this instance published the folder and all of its contents."""
        if isinstance(folder, Version):
            children = [*folder.matching("[!_]*"), *folder.matching("_*/*")]
            return self._own_folders >= {
                folder.path,
                *(f"{folder.path}/{c}" for c in children),
            }
        return (
            re.sub(rf"(/{REWRITTEN_ROWS})?/month=[^/]*\Z", "", folder.path)
            in self._own_folders
        )

    def _revised(self, table: Table, df: DataFrame) -> DataFrame:
        if not table.upsert_key:
            return df
        return df.withColumn("revision", lit(len(self.batches(table)) + 1))

    def _read(self, table: Table, *paths: str) -> DataFrame:
        return self.spark.read.schema(table.traced.ddl).parquet(
            *paths, recursiveFileLookup=True
        )

    def _batch(self, table: Table, batch: str) -> Folder:
        # Spark ignores folders whose names start with an underscore or a period.
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", batch):
            raise ValueError(f"not a batch name: {batch!r}")
        return self._version(table) / batch

    def _folder(self, table: Table) -> Folder:
        return self.root / f"{_DATABASE_BY_LAYER[table.layer]}/{table.name}"

    def _versions(self, table: Table) -> list[Version]:
        folder = self._folder(table)
        return [_get_version(folder, number) for number in _version_numbers(folder)]

    def _version(self, table: Table, ahead: int = 0) -> Version:
        """Return the table's current version folder, offset by ``ahead`` versions."""
        folder = self._folder(table)
        return _get_version(folder, _version_numbers(folder)[-1] + ahead)

    def _register(self, table: Table) -> None:
        """Create or refresh the catalog entry so it points to the table's current version."""
        name = self.catalog_name(table) + ("_revisions" if table.upsert_key else "")
        location = self._version(table).create().location()
        if self._registered_at.get(table) == location:
            self.spark.catalog.refreshTable(name)
            return
        self._create_database(_DATABASE_BY_LAYER[table.layer])
        if self.spark.catalog.tableExists(name):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote_path(location)}")
        else:
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} "
                f"({table.traced.ddl if table.upsert_key else table.ddl}) USING parquet "
                f"OPTIONS (recursiveFileLookup 'true') LOCATION {_quote_path(location)}"
            )
        if table.upsert_key:
            self.spark.sql(
                f"CREATE VIEW IF NOT EXISTS {self.catalog_name(table)} AS "
                f"SELECT {', '.join(table.columns)} FROM (SELECT *, row_number() OVER "
                f"(PARTITION BY {', '.join(table.upsert_key)} ORDER BY revision DESC) AS age "
                f"FROM {name}) WHERE age = 1"
            )
        self._registered_at[table] = location

    def _create_database(self, suffix: str) -> None:
        if suffix in self._checked_databases:
            return
        name = f"{self.name}_{suffix}"
        folder = self.root / suffix
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_quote_path(folder.path)}"
        )
        actual_location = unquote(self.spark.catalog.getDatabase(name).locationUri)
        if Folder(self.spark, actual_location).path != folder.path:
            raise ValueError(f"database {name} already exists at {actual_location}")
        self._checked_databases.add(suffix)


class Draft(TemporaryFolder):
    """Staged table writes that are not yet visible to readers. Unpublished data is discarded."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.spark, f"{warehouse.root.path}/drafts")
        self._warehouse = warehouse
        self._own_batch = uuid4().hex

    def __getitem__(self, table: Table) -> DataFrame:
        reader = self.spark.read.schema(table.ddl)
        return reader.parquet(self._rows(table).path, recursiveFileLookup=True)

    def write(self, table: Table, df: DataFrame) -> None:
        df = _prepare_for_write(df, table)
        if table.month:
            # Rebalance so that each task does not write a small file to every month partition.
            df = df.hint("rebalance", "month")
        if table not in SURROGATE_KEY_TABLES:
            _write(df, table, self._rows(table))
            return
        observation = Observation()
        _write(
            df.observe(observation, F.max(table.id).alias("last_id")),
            table,
            self._rows(table),
        )
        write_last_id_marker(self._rows(table), observation.get["last_id"] or 0)

    def write_all(self, table_dfs: Mapping[Table, DataFrame]) -> None:
        run_concurrently(
            self.spark, *(partial(self.write, *item) for item in table_dfs.items())
        )

    def write_judged(
        self, table: Table, df: DataFrame, quarantine_table: Table
    ) -> None:
        """Write valid and rejected rows in a single pass over ``df``.

        For invalid rows, the ``rejected`` column holds a struct to write to ``quarantine_table``.
        It is null for valid rows, which are written to ``table``.
        """
        split_folder = self / uuid4().hex
        flagged_df = _conform(df, table, "rejected", "rejected IS NULL AS passed")
        flagged_df.write.parquet(split_folder.path, partitionBy="passed")
        (split_folder / "passed=true").create().move_to(self._rows(table))
        reader = self.spark.read.schema(df.select("rejected").schema)
        rejected_df = reader.parquet((split_folder / "passed=false").create().path)
        self.write(quarantine_table, rejected_df.select("rejected.*"))

    def replace(self, *tables: Table, batches: Collection[str] = ()) -> None:
        """Overwrite the tables with the staged rows, in the given order.

        ``batches`` lists the source batches, which are recorded so they cannot be appended again.
        """
        for table in tables:
            for batch in batches:
                (self / f"{table.name}/{batch}").create()
            self._warehouse.adopt_version(table, self / table.name)

    def append(self, *tables: Table, batch: str | None = None) -> None:
        """Append the staged rows to the tables as a new batch, in the given order."""
        for table in tables:
            self._warehouse.adopt_batch(
                table, self._rows(table), batch or self._own_batch
            )

    def _rows(self, table: Table) -> Folder:
        return self / f"{table.name}/{self._own_batch}"


def collect_part_names(df: DataFrame) -> list[str]:
    """Collect the distinct part names from a ``Warehouse.read_parts`` result."""
    return [row.part for row in df.select("part").distinct().collect()]


def open_tables(spark: SparkSession, location: str) -> Tables:
    """Open a warehouse or a folder of ``<name>.parquet`` tables at ``location``."""
    folder = Folder(spark, location)
    if any(
        (folder / database).exists() for database in set(_DATABASE_BY_LAYER.values())
    ):
        return Warehouse(spark, location)
    return ParquetTables(spark, location)


def sandbox(
    spark: SparkSession, data_dir: str, tables_to_copy: Sequence[Table] = ()
) -> tuple[Tables, Warehouse]:
    """Return the source tables and a temporary warehouse seeded with ``tables_to_copy``.

    The warehouse is stored in the shared scratch folder for the lifetime of the application.
    """
    source = open_tables(spark, data_dir)
    warehouse = Warehouse(spark, ScratchSpace(spark).path)
    if tables_to_copy:
        warehouse.replace({table: source[table] for table in tables_to_copy})
    return source, warehouse


def _version_numbers(folder: Folder) -> list[int]:
    matches = filter(None, map(_VERSION_PATTERN.fullmatch, folder.names()))
    return sorted(int(match[1]) for match in matches) or [0]


def _get_version(folder: Folder, number: int) -> Version:
    return Version.inside(folder, f"v{number:06d}")


def _conform(df: DataFrame, table: Table, *extra_exprs: str) -> DataFrame:
    """Select and cast columns by name to match the table schema, then add ``extra_exprs``."""
    fields = [
        *table.fields,
        *(field for field in table.lineage if field.name in df.columns),
    ]
    cast_exprs = (
        f"CAST({field.name} AS {field.type}) AS {field.name}" for field in fields
    )
    return df.selectExpr(*cast_exprs, *extra_exprs)


def _prepare_for_write(df: DataFrame, table: Table) -> DataFrame:
    return _conform(df, table, *([f"{table.month} AS month"] if table.month else []))


def _write(df: DataFrame, table: Table, folder: Folder) -> None:
    df.write.parquet(folder.path, partitionBy="month" if table.month else None)


def _quote_path(path: str) -> str:
    escaped = path.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
