"""Versioned table store that layers job output on top of read-only input tables.

A single rating updates five tables, and publishing a model must be atomic with marking its
examples as consumed. Each job therefore writes plain Parquet to new directories and then commits a
small manifest that lists them. Readers use the latest manifest, so they see all of a job's writes
or none, an interrupted job leaves only unreferenced directories, and older versions stay readable.
Data is never overwritten or deleted.
"""

from __future__ import annotations

import copy
import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from functools import cached_property, partial
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfactor.functions import named_columns
from reelfactor.operators.lookup import Lookup
from reelfactor.scratch import create_local_dataframe, scratch_dir
from reelfactor.sources.folders import Folder
from reelfactor.sources.schemas import OPTIONAL_INPUTS, QUEUE_KEYS, SCHEMAS
from reelfactor.tasks import run_concurrently

# Upserts are stored as merge-on-read patches. Beyond this many, the table is compacted.
MAX_PATCHES = 16
# Tiered compaction: this many appended parts at one level are merged into one at the next level.
PARTS_PER_MERGE = 16


class Append(NamedTuple):
    table: str
    rows: DataFrame


class Replace(NamedTuple):
    table: str
    rows: DataFrame


class Upsert(NamedTuple):
    """Insert or replace rows by ``key``, keeping the rest. ``rows`` must have one row per key."""

    table: str
    rows: DataFrame
    key: str = "user_id"


class MetadataEntry(NamedTuple):
    """A small JSON value, such as a counter, committed atomically with the tables."""

    name: str
    value: Any


class StagedChange(NamedTuple):
    """A change whose rows have been written but are not visible to readers until commit."""

    table: str
    entry: dict[str, Any]


class Backlog(NamedTuple):
    """The pending ``rows`` of a queue. Committing it consumes them, except those in ``kept``.

    ``end`` is the end offset: the discovered input files and the store version. ``has_files``
    indicates whether new files have arrived. ``kept_at`` is the version that requeued rows, or 0.
    ``receipts`` holds the IDs of the rows read from input files.
    """

    table: str
    rows: DataFrame
    end: dict[str, Any]
    has_files: bool
    kept_at: int
    receipts: DataFrame | None
    kept: DataFrame | None = None

    def keeping(self, rows: DataFrame) -> Backlog:
        return self._replace(kept=rows.select(self.rows.columns))

    def records(self) -> Iterator[Append | Replace]:
        if self.receipts is not None:
            yield Append(f"{self.table}_receipts", self.receipts)
        if self.kept is not None:
            yield Replace(f"{self.table}_kept", self.kept)


Change = Append | Replace | Upsert | MetadataEntry | StagedChange | Backlog


class Store:
    """A snapshot of all tables that advances only when this instance commits.

    ``data_dir`` holds the read-only inputs as ``<table>.parquet``. All writes go to ``root``,
    which defaults to a new directory under ``spark.checkpoint.dir``.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str | None = None, root: str | None = None
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.root = root or scratch_dir(spark, "store")
        self._manifest = self._load(self._newest_version() if root else 0)

    @property
    def version(self) -> int:
        return self._manifest["version"]

    def at(self, version: int) -> Store:
        """Return the snapshot as of ``version``. Version 0 contains only the inputs."""
        snapshot = copy.copy(self)
        snapshot._manifest = self._load(version)
        return snapshot

    def has_written(self, table: str) -> bool:
        return table in self._manifest["tables"]

    def written_at(self, table: str) -> int:
        """Return the version that last modified the table, or 0 if it was never written."""
        return self._manifest["tables"].get(table, {"version": 0})["version"]

    def note(self, name: str, default: Any = None) -> Any:
        return self._manifest["notes"].get(name, default)

    def read(self, table: str, schema: str | None = None) -> DataFrame:
        """Read a table. If ``schema`` is given, a table that does not exist yet reads as empty."""
        entry = self._entry(table, schema)
        base_df = self._scan(
            entry["schema"], self._input_paths(table) + self._locate(entry["parts"])
        )
        if not entry["patches"]:
            return base_df
        patches = self._scan(
            f"{entry['schema']}, _version int", self._locate(entry["patches"])
        )
        key = entry["key"]
        latest_df = (
            _get_latest_records(patches, key)
            if len(entry["patches"]) > 1
            else patches.drop("_version")
        )
        return latest_df.unionByName(_exclude_keys(base_df, patches, key))

    def backlog(self, queue: str, end: dict[str, Any] | None = None) -> Backlog:
        """Return the unconsumed rows of a queue, optionally up to an earlier ``end`` offset.

        An input file modified since it was consumed is read again. If the queue has a unique
        key, previously consumed rows are excluded.
        """
        entry = self._entry(queue, None)
        files = self._input_files(queue)
        start = self._manifest["consumed"].get(
            queue, {"inputs": {}, "version": 0, "kept_at": 0}
        )
        end = end or {"inputs": files, "version": self.version}
        pending_files = {
            name for name, _ in end["inputs"].items() - start["inputs"].items()
        }
        if any(files.get(name) != end["inputs"][name] for name in pending_files):
            raise RuntimeError(
                f"a file of {queue!r} has changed while it was being worked off"
            )
        rows = self._scan(
            entry["schema"],
            [f"{self.data_dir}/{name}" for name in sorted(pending_files)],
        )
        key = QUEUE_KEYS.get(queue)
        if key and start["inputs"].items() - end["inputs"].items():
            rows = rows.join(self.read(f"{queue}_receipts"), key, "left_anti")
        input_ids = rows.select(key) if key and pending_files else None

        parts = [part for part in entry["parts"] if part["version"] > start["version"]]
        if parts:
            appended_df = self._scan(
                f"{entry['schema']}, _version int", self._locate(parts)
            )
            version_filter = f"coalesce(_version, 1) BETWEEN {start['version'] + 1} AND {end['version']}"
            rows = rows.unionByName(appended_df.filter(version_filter).drop("_version"))
        if start["kept_at"]:
            rows = rows.unionByName(self.read(f"{queue}_kept"))
        return Backlog(
            queue, rows, end, bool(pending_files or parts), start["kept_at"], input_ids
        )

    def commit(self, step: str, *changes: Change) -> None:
        """Write all ``changes`` and publish them atomically as the next version.

        This is a no-op if there are no changes. Raises ``FileExistsError`` if another job has
        committed since this store was opened.
        """
        if not changes:
            return
        manifest = copy.deepcopy(self._manifest) | {
            "version": self.version + 1,
            "step": step,
        }
        writes = [
            change
            for change in changes
            if isinstance(change, Append | Replace | Upsert)
        ]
        writes += [
            write
            for change in changes
            if isinstance(change, Backlog)
            for write in change.records()
        ]
        if len({change.table for change in writes}) < len(writes):
            raise ValueError(f"step {step!r} writes a table twice")
        staged = run_concurrently(
            self.spark, *(partial(self.stage, change) for change in writes)
        )
        for change in (*changes, *staged):
            if isinstance(change, StagedChange):
                manifest["tables"][change.table] = change.entry
            elif isinstance(change, MetadataEntry):
                manifest["notes"][change.name] = change.value
            elif isinstance(change, Backlog):
                requeue_version = 0 if change.kept is None else manifest["version"]
                manifest["consumed"][change.table] = change.end | {
                    "kept_at": requeue_version
                }
            elif isinstance(change, Replace):
                manifest["consumed"].pop(change.table, None)
        manifest_json = json.dumps(manifest, indent=1)
        self._manifests.create(_manifest_name(manifest["version"]), manifest_json)
        self._manifest = json.loads(manifest_json)

    def stage(self, change: Append | Replace | Upsert) -> StagedChange:
        """Write a change to a new directory. The result is valid only for the next commit."""
        rows, version = change.rows, self.version + 1
        schema = ", ".join(f"`{name}` {dtype}" for name, dtype in rows.dtypes)
        entry = copy.deepcopy(self._entry(change.table, schema))
        part_dir = f"{change.table}/v{version:06d}-{uuid.uuid4().hex[:8]}"
        part = {"folder": part_dir, "version": version, "merges": 0}
        if isinstance(change, Append):
            rows = rows.withColumn("_version", F.lit(version))
            while (
                len(level_parts := _parts_at_same_merge_level(entry["parts"], part))
                == PARTS_PER_MERGE - 1
            ):
                existing_df = self._scan(
                    f"{entry['schema']}, _version int", self._locate(level_parts)
                )
                rows, part["merges"] = existing_df.unionByName(rows), part["merges"] + 1
                del entry["parts"][-len(level_parts) :]
            entry["parts"].append(part)
        elif isinstance(change, Upsert) and len(entry["patches"]) < MAX_PATCHES:
            rows = rows.withColumn("_version", F.lit(version))
            entry |= {"key": change.key, "patches": [*entry["patches"], part]}
        else:
            if isinstance(change, Upsert):
                rows = rows.unionByName(
                    _exclude_keys(self.read(change.table), rows, change.key)
                )
            entry = {"schema": schema, "input": False, "parts": [part], "patches": []}
        rows.write.parquet(f"{self.root}/{part_dir}")
        return StagedChange(change.table, entry | {"version": version})

    def _entry(self, table: str, schema: str | None) -> dict:
        if self.has_written(table):
            return self._manifest["tables"][table]
        schema = SCHEMAS.get(table, schema)
        if schema is None:
            raise KeyError(
                f"{table!r} is neither an input nor a table under {self.root}"
            )
        return {"schema": schema, "input": table in SCHEMAS, "parts": [], "patches": []}

    def _input_paths(self, table: str) -> list[str]:
        if table not in SCHEMAS or not self._entry(table, None)["input"]:
            return []
        if self.data_dir is None:
            raise ValueError(f"reading {table!r} needs the folder of input tables")
        name = f"{table}.parquet"
        if table in OPTIONAL_INPUTS and name not in Folder(self.spark, self.data_dir):
            return []
        return [f"{self.data_dir}/{name}"]

    def _input_files(self, table: str) -> dict[str, str]:
        """Return fingerprints by relative path, so moving the inputs causes no reprocessing."""
        table_path = f"{table}.parquet"
        files = self._scan(SCHEMAS[table], self._input_paths(table)).inputFiles()
        paths = sorted(
            table_path + unquote(file).rpartition(f"/{table_path}")[2] for file in files
        )
        input_dir = Folder(self.spark, self.data_dir) if paths else None
        return {path: input_dir.fingerprint(path) for path in paths}

    def _locate(self, parts: list[dict]) -> list[str]:
        return [f"{self.root}/{part['folder']}" for part in parts]

    def _scan(self, schema: str, paths: list[str]) -> DataFrame:
        if not paths:
            return create_local_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    @cached_property
    def _manifests(self) -> Folder:
        return Folder(self.spark, f"{self.root}/_versions")

    def _newest_version(self) -> int:
        """Binary search the contiguous versions for the latest, to avoid listing all manifests."""
        upper_bound = 1
        while _manifest_name(upper_bound) in self._manifests:
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda version: _manifest_name(version) not in self._manifests,
        )

    def _load(self, version: int) -> dict:
        if version == 0:
            return {
                "version": 0,
                "step": None,
                "tables": {},
                "notes": {},
                "consumed": {},
            }
        return json.loads(self._manifests.read(_manifest_name(version)))


def _manifest_name(version: int) -> str:
    return f"{version:06d}.json"


def _parts_at_same_merge_level(parts: list[dict], part: dict) -> list[dict]:
    return [other for other in parts if other["merges"] == part["merges"]]


def _exclude_keys(rows: DataFrame, changed: DataFrame, key: str) -> DataFrame:
    return Lookup.of(changed.select(key), key).join(rows, "left_anti")


def _get_latest_records(patches: DataFrame, key: str) -> DataFrame:
    value_columns = [name for name in patches.columns if name not in (key, "_version")]
    agg_exprs = {name: f"max_by(`{name}`, _version)" for name in value_columns}
    return patches.groupBy(key).agg(*named_columns(**agg_exprs))
