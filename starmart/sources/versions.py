"""Storage layout of a table version: a directory of named batches and optional rewrites::

    v000003/<batch>/[month=202401/]part-*.parquet
    v000003/_rewrites/000001/rows/[month=202401/]part-*.parquet
    v000003/_rewrites/000001/contents.json

A part is an immutable directory of data files. A rewrite adds new parts and a manifest listing
all active parts. Like a batch, it is committed atomically with a single rename.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Collection
from typing import NamedTuple

from starmart.sources.folders import Folder

REWRITTEN_ROWS = "rows"

_REWRITES_DIR = "_rewrites"
_MANIFEST_FILE = "contents.json"
_LAST_ID_PREFIX = "_last_id_"


class _Manifest(NamedTuple):
    """A snapshot of a version's contents immediately after a rewrite."""

    batches: list[str]
    parts: list[str]
    last_id: int | None


class Version(Folder):
    """A table version directory. Parts are identified by their relative paths."""

    def batches(self) -> set[str]:
        """Return all committed batch names, including those whose directories no longer exist."""
        return {*self._contents().batches, *self.names()} - {_REWRITES_DIR}

    def parts(self) -> list[str]:
        """Return the active parts, which hold the table's current rows."""
        manifest = self._contents()
        return manifest.parts + _list_parts(self, self._batches_since(manifest))

    def location(self) -> str:
        """Return the path for Spark to read or, after a rewrite, a glob of only the active parts."""
        rewrites = self._rewrites()
        if not rewrites:
            return self.path
        parts = self.parts() or [f"{rewrites[-1]}/{REWRITTEN_ROWS}"]
        return f"{self.path}/{{{','.join(parts)}}}"

    def last_id(self) -> int | None:
        """Return the largest ID ever stored, or None if any batch lacks a last-ID marker."""
        manifest = self._contents()
        last_id_by_batch = dict(
            path.split(f"/{_LAST_ID_PREFIX}")
            for path in self.matching(f"*/{_LAST_ID_PREFIX}*")
        )
        ids = [
            manifest.last_id,
            *map(last_id_by_batch.get, self._batches_since(manifest)),
        ]
        return None if None in ids else max(map(int, ids))

    def add_rewrite(
        self,
        rewrite_dir: Folder,
        replaced_parts: Collection[str],
        new_batches: Collection[str],
    ) -> Folder:
        """Commit a rewrite that supersedes ``replaced_parts`` and includes ``new_batches``."""
        rewrite_path = f"{_REWRITES_DIR}/{int(max((self / _REWRITES_DIR).names(), default=0)) + 1:06d}"
        retained_parts = sorted(set(self.parts()) - set(replaced_parts))
        new_parts = [
            f"{rewrite_path}/{part}"
            for part in _list_parts(rewrite_dir, [REWRITTEN_ROWS])
        ]
        manifest = _Manifest(
            sorted({*self.batches(), *new_batches}),
            retained_parts + new_parts,
            self.last_id(),
        )
        rewrite_dir.write_text(_MANIFEST_FILE, json.dumps(manifest._asdict()))
        rewrite_dir.move_to(self / rewrite_path)
        return self / rewrite_path

    def superseded(self) -> list[Folder]:
        """Return the batch, rewrite and month partition directories that are no longer active."""
        active_parts = set(self.parts())
        active_dirs = {part.partition("/month=")[0] for part in active_parts}
        batches = [name for name in self.names() if name != _REWRITES_DIR]
        stale_paths = [batch for batch in batches if batch not in active_dirs]
        previous_rewrites = self._rewrites()[:-1]
        stale_paths += [
            name
            for name in previous_rewrites
            if f"{name}/{REWRITTEN_ROWS}" not in active_dirs
        ]
        partitions = [
            *self.matching("*/month=*"),
            *self.matching(f"{_REWRITES_DIR}/*/*/month=*"),
        ]
        stale_paths += [
            path
            for path in partitions
            if path not in active_parts and path.rpartition("/")[0] in active_dirs
        ]
        return [self / path for path in stale_paths]

    def _rewrites(self) -> list[str]:
        return [f"{_REWRITES_DIR}/{name}" for name in (self / _REWRITES_DIR).names()]

    def _contents(self) -> _Manifest:
        rewrites = self._rewrites()
        if not rewrites:
            return _Manifest([], [], 0)
        return _Manifest(**json.loads((self / rewrites[-1]).read_text(_MANIFEST_FILE)))

    def _batches_since(self, manifest: _Manifest) -> list[str]:
        return sorted(set(self.names()) - {_REWRITES_DIR, *manifest.batches})


def write_last_id_marker(batch_dir: Folder, last_id: int) -> None:
    """Record a batch's largest ID in a marker so later loads do not have to scan for it."""
    (batch_dir / f"{_LAST_ID_PREFIX}{last_id}").create()


def is_rewritten(part: str) -> bool:
    return part.startswith(_REWRITES_DIR)


def month_of(part: str) -> str:
    """Return the month partition value, or an empty string if not partitioned by month."""
    return part.partition("/month=")[2]


def _list_parts(base_dir: Folder, batches: list[str]) -> list[str]:
    partitions_by_batch = defaultdict(list)
    for path in base_dir.matching("*/month=*"):
        partitions_by_batch[path.partition("/")[0]].append(path)
    return [part for batch in batches for part in partitions_by_batch[batch] or [batch]]
