"""Atomic updates to Parquet tables using the write-audit-publish pattern.

A run writes all its outputs as new tables in a catalog database. Readers resolve the live tables
through the ``release`` view, which a run redefines in one catalog operation after passing its
checks. Until then, or if the run fails, readers continue to see the old tables.

Each run persists its state in the ``journal__<run id>`` view, so another application sharing the
catalog can resume it, roll it back or clean up its tables. Only one run may publish at a time.

For a range-partitioned table, the catalog table holds the partition listing.
"""

from __future__ import annotations

import json
import re
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping
from functools import partial
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from readdress.concurrency import concurrently
from readdress.errors import BadInput, TableOwnershipError, RunConflict
from readdress.schema import LEDGER, SNAPSHOT_TABLES
from readdress.sources.ranges import RangePartitionedTable
from readdress.sources.scratch import new_scratch_path, temporary_tables
from readdress.sources.tables import (
    get_bucket_spec,
    open_table,
    prune_partitions,
    rows_of,
    scan_table,
    snapshot_table,
)

# Words joined by single underscores. Double underscores delimit the parts of a table name.
_NAME = re.compile(r"[a-z0-9]+(_[a-z0-9]+)*")

# Tables that a run retains only for rollback.
_UNDO_TABLES = (LEDGER, *SNAPSHOT_TABLES.values())

_SOURCE_OF = {snapshot: table for table, snapshot in SNAPSHOT_TABLES.items()}

# Journal key prefixes for stored tables and for tables that were later dropped.
_TABLE, _DROPPED = "table.", "dropped."

Stage = (
    DataFrame | RangePartitionedTable | Callable[[], DataFrame | RangePartitionedTable]
)


class Database:
    """A catalog database whose readers always see one consistent release of the tables."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = plain_name(name)
        self._release = _MetadataView(spark, f"{name}.release")

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        name: str,
        tables: Mapping[str, str],
        location: str | None = None,
    ) -> Database:
        """Create a database with ``tables`` (name to path or catalog table) as its first release.

        The sources are not copied, and no job ever writes to them.
        """
        database = cls(spark, name)
        location_clause = (
            f" LOCATION {_sql_string_literal(location)}" if location else ""
        )
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{location_clause}")
        if database._release.exists():
            raise RunConflict(f"database {name} is already set up")
        database._release.create(tables)
        return database

    @classmethod
    def sandbox(cls, spark: SparkSession, tables: Mapping[str, str]) -> Database:
        """Create a database over ``tables`` in the shared scratch directory for trial runs."""
        name = f"sandbox_{uuid.uuid4().hex}"
        return cls.create(spark, name, tables, new_scratch_path(spark, "sandbox"))

    def release(self) -> dict[str, str]:
        """Return the current path or catalog name of each live table."""
        if not self._release.exists():
            raise BadInput(f"database {self.name} has not been set up")
        return self._release.read()

    def read(self, table: str) -> DataFrame:
        """Read a live table."""
        return self.read_all(table)[0]

    def read_all(self, *tables: str) -> list[DataFrame]:
        """Read multiple live tables from the same release."""
        release = self.release()
        return [scan_table(self.spark, release[table]) for table in tables]

    def require_unused(self, run_id: str) -> None:
        """Raise ``RunConflict`` if ``run_id`` has already been used."""
        if Run(self, run_id)._journal.exists():
            raise RunConflict(f"run id {run_id} was already used in {self.name}")

    def switch(self, old: Mapping[str, str], new: Mapping[str, str]) -> None:
        """Replace release ``old`` with ``new``, failing if another run has published since."""
        if self.release() not in (old, new):
            raise RunConflict(
                f"the tables of {self.name} have been changed by another run"
            )
        self._release.replace(new)


class Run:
    """One execution of a job: its pinned inputs, its settings and the tables it has stored."""

    def __init__(self, database: Database, run_id: str):
        self.database = database
        self.spark = database.spark
        self.run_id = plain_name(run_id)
        self._journal = _MetadataView(self.spark, f"{database.name}.journal__{run_id}")
        self._entries: dict[str, str] = {}
        self._opened: dict[str, DataFrame | RangePartitionedTable] = {}
        self._lock = threading.Lock()

    @classmethod
    def start(
        cls,
        database: Database,
        run_id: str,
        job: str,
        settings: Mapping[str, Any] | None = None,
    ) -> Run:
        """Register ``run_id`` and pin the current release. Fail if the id was already used."""
        database.require_unused(run_id)
        run = cls(database, run_id)
        run._entries = {
            "job": job,
            "status": "started",
            "attempt": "1",
            "settings": json.dumps(dict(settings or {})),
            "inputs": json.dumps(database.release()),
        }
        run._journal.create(run._entries)
        return run

    @classmethod
    def open(cls, database: Database, run_id: str) -> Run:
        """Load a run from its journal."""
        run = cls(database, run_id)
        if not run._journal.exists():
            raise RunConflict(f"{database.name} has no run {run_id}")
        run._entries = run._journal.read()
        return run

    @classmethod
    def resume(cls, database: Database, run_id: str, job: str) -> Run:
        """Start a new attempt for an unfinished run of ``job``.

        Each attempt uses its own table names, so partially written files are never read.
        """
        run = cls.open(database, run_id)
        if run.job != job or run.finished:
            raise RunConflict(f"run {run_id} is not an unfinished {job}")
        run._note("attempt", str(int(run._entries["attempt"]) + 1))
        return run

    @property
    def job(self) -> str:
        return self._entries["job"]

    @property
    def finished(self) -> bool:
        return self._entries["status"] == "finished"

    @property
    def undone_by(self) -> str | None:
        """The id of the run that rolled this one back, if any."""
        return self._entries.get("undone_by")

    @property
    def settings(self) -> dict[str, Any]:
        return json.loads(self._entries["settings"])

    @property
    def old_release(self) -> dict[str, str]:
        """The release that the run started from."""
        return json.loads(self._entries["inputs"])

    @property
    def new_release(self) -> dict[str, str]:
        """``old_release`` updated with the versions of live tables stored by this run."""
        return {
            name: self.tables().get(name, old_source)
            for name, old_source in self.old_release.items()
        }

    def input(self, table: str) -> DataFrame:
        """Read a live table as of the start of the run."""
        return rows_of(self._open_in(self.old_release, table))

    def inputs(self, *tables: str) -> list[DataFrame]:
        """Read multiple input tables, listing their files concurrently."""
        return concurrently(
            self.spark, *(partial(self.input, table) for table in tables)
        )

    def output(self, table: str) -> DataFrame:
        """Read this run's version of a live table, falling back to the input version."""
        return self.table(table) if self.has(table) else self.input(table)

    def input_near(self, table: str, column: str, ids: DataFrame) -> DataFrame:
        """Read ``input``, pruning range partitions where ``column`` matches none of ``ids``."""
        return prune_partitions(self._open_in(self.old_release, table), column, ids)

    def output_near(self, table: str, column: str, ids: DataFrame) -> DataFrame:
        """Read ``output``, pruning range partitions where ``column`` matches none of ``ids``."""
        return prune_partitions(self._open_in(self.new_release, table), column, ids)

    def ranged_input(self, table: str) -> RangePartitionedTable | None:
        """Return the input version of a live table if it is range-partitioned, else ``None``."""
        return self._ranged(self.old_release.get(table))

    def ranged_versions(
        self, table: str
    ) -> tuple[RangePartitionedTable, RangePartitionedTable] | None:
        """Return a table's ``(after, before)`` versions if their range partitioning matches."""
        after = self._ranged(self.new_release.get(table))
        before = self.ranged_input(table)
        return (
            (after, before)
            if after and before and after.width == before.width
            else None
        )

    def later_runs(self) -> list[Run]:
        """Return the runs whose changes were applied to the live tables after this run's.

        Lineage is traced backwards: a stored table's name identifies the run that wrote it, and
        that run's journal identifies the previous version.
        """
        runs_by_id: dict[str, Run] = {}
        for name, table in self.database.release().items():
            while table != self.new_release[name]:
                if not table.startswith(f"{self.database.name}.{name}__"):
                    break
                run_id = table.split("__")[1]
                runs_by_id[run_id] = runs_by_id.get(run_id) or Run.open(
                    self.database, run_id
                )
                table = runs_by_id[run_id].old_release[name]
        return list(runs_by_id.values())

    def tables(self) -> dict[str, str]:
        """Map each table that the run has finished writing to its catalog name."""
        entries = self._entries.items()
        return {
            key.removeprefix(_TABLE): table
            for key, table in entries
            if key.startswith(_TABLE)
        }

    def has(self, name: str) -> bool:
        """Return whether the run has finished writing the table ``name``."""
        return name in self.tables()

    def table_name(self, name: str) -> str:
        """Return the catalog name of a table stored by this run."""
        if not self.has(name):
            raise RunConflict(f"run {self.run_id} has not stored {name}")
        return self.tables()[name]

    def table(self, name: str) -> DataFrame:
        """Read a table stored by this run."""
        if _DROPPED + name in self._entries:
            raise RunConflict(f"{name} of run {self.run_id} has been cleaned up")
        return rows_of(self._open(self.table_name(name)))

    def target(self, name: str) -> str:
        """Return the catalog name under which this attempt writes the table ``name``."""
        attempt = self._entries["attempt"]
        suffix = "" if attempt == "1" else f"__{attempt}"
        return f"{self.database.name}.{plain_name(name)}__{self.run_id}{suffix}"

    def folder(self, name: str) -> str:
        """Return this attempt's output directory for the range partitions of table ``name``."""
        database, table = self.target(name).split(".")
        return f"{unquote(self.spark.catalog.getDatabase(database).locationUri)}/{table}.ranges"

    def store(
        self, name: str, stage: Stage, partition_by: str | None = None
    ) -> DataFrame:
        """Write ``stage`` as ``name`` unless an earlier attempt did, and return the stored table.

        Pass a callable if building the DataFrame itself triggers Spark jobs. New versions and
        snapshots of a live table preserve its bucketing to avoid a shuffle in later runs. A new
        version of a range-partitioned table reuses all unchanged partitions.
        """
        if not self.has(name):
            target = self.target(name)
            result = stage() if callable(stage) else stage
            if isinstance(result, DataFrame) and (
                partitioned_table := self.ranged_input(name)
            ):
                result = partitioned_table.replaced(result, self.folder(name))
            if isinstance(result, RangePartitionedTable):
                snapshot_table(result.listing(), target)
            else:
                source = self.old_release.get(_SOURCE_OF.get(name, name))
                bucket_spec = get_bucket_spec(self.spark, source) if source else None
                self._opened[target] = snapshot_table(
                    result, target, partition_by, bucket_spec
                )
            self._note(_TABLE + name, target)
        return self.table(name)

    def change(
        self,
        table: str,
        keys: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        undoing: Run | None = None,
    ) -> DataFrame:
        """Apply ``transform`` to a live table and ``store`` the result.

        ``transform`` must only affect rows matching ``keys``. For a range-partitioned table, only
        the partitions covering those keys are read. When rolling back the run ``undoing``,
        partitions unchanged since that run are restored without being read.
        """
        if not (partitioned_table := self.ranged_input(table)):
            return self.store(table, partial(transform, self.input(table)))

        def build_next_version() -> RangePartitionedTable:
            base_version = partitioned_table
            remaining_keys = keys
            rollback_versions = undoing and undoing.ranged_versions(table)
            if (
                rollback_versions
                and rollback_versions[0].width == partitioned_table.width
            ):
                base_version, remaining_keys = partitioned_table.rewound(
                    keys, *rollback_versions
                )
            return base_version.changed(remaining_keys, transform, self.folder(table))

        with temporary_tables():
            return self.store(table, build_next_version)

    def store_all(self, stages: Mapping[str, Stage]) -> list[DataFrame]:
        """Store independent stages concurrently."""
        return concurrently(
            self.spark, *(partial(self.store, *item) for item in stages.items())
        )

    def publish(self) -> None:
        """Atomically publish this run's versions of the live tables and finish the run."""
        self.database.switch(self.old_release, self.new_release)
        self.finish()

    def finish(self) -> None:
        """Mark the run as finished. It can no longer be resumed."""
        self._note("status", "finished")

    def mark_undone(self, rollback_run: Run) -> None:
        """Record that ``rollback_run`` rolled back this run."""
        self._note("undone_by", rollback_run.run_id)

    def drop(self, name: str) -> bool:
        """Drop a table stored by this run and return whether it existed. Fail if it is live."""
        table = self.table_name(name)
        if table in self.database.release().values():
            raise TableOwnershipError(f"{table} is live")
        existed = self.spark.catalog.tableExists(table)
        self._note(_DROPPED + name, table)
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        return existed

    def _open(self, source: str) -> DataFrame | RangePartitionedTable:
        if source not in self._opened:
            self._opened[source] = open_table(self.spark, source)
        return self._opened[source]

    def _open_in(
        self, release: Mapping[str, str], table: str
    ) -> DataFrame | RangePartitionedTable:
        if table not in release:
            raise BadInput(f"{self.database.name} has no table {table}")
        return self._open(release[table])

    def _ranged(self, source: str | None) -> RangePartitionedTable | None:
        opened_table = source and self._open(source)
        return opened_table if isinstance(opened_table, RangePartitionedTable) else None

    def _note(self, key: str, value: str) -> None:
        with self._lock:
            # Reload a finished run's journal, since other writers may have added entries.
            entries = (self._journal.read() if self.finished else self._entries) | {
                key: value
            }
            self._journal.replace(entries)
            self._entries = entries


def drop_run_tables(run: Run, tables: Iterable[str] | None = None) -> list[str]:
    """Drop a finished run's ledger and snapshots, or the subset listed in ``tables``.

    Ownership is checked against the run's journal; requesting any other table raises before
    anything is dropped. The operation is idempotent. Return the dropped tables' catalog names.
    """
    if not run.finished:
        raise RunConflict(f"run {run.run_id} is unfinished and still needs its tables")
    owned_tables = {
        run.table_name(name): name for name in _UNDO_TABLES if run.has(name)
    }
    requested_tables = list(owned_tables if tables is None else tables)
    if invalid_tables := [
        table for table in requested_tables if table not in owned_tables
    ]:
        raise TableOwnershipError(
            f"not a ledger or snapshot of run {run.run_id}: {', '.join(invalid_tables)}"
        )
    return [table for table in requested_tables if run.drop(owned_tables[table])]


def table_inventory(run: Run) -> DataFrame:
    """Return ``table_name``, ``present`` and ``row_count`` for each table stored by a run."""

    def build_status_query(name: str, table: str) -> str:
        if run.spark.catalog.tableExists(table):
            return f"SELECT '{name}', true, count(*) FROM {table}"
        return f"SELECT '{name}', false, bigint(NULL)"

    query = " UNION ALL ".join(
        build_status_query(*entry) for entry in run.tables().items()
    )
    return run.spark.sql(query).toDF("table_name", "present", "row_count")


class _MetadataView:
    """A small string key-value store backed by a view that the catalog replaces atomically."""

    def __init__(self, spark: SparkSession, view: str):
        self._spark = spark
        self._view = view

    def exists(self) -> bool:
        return self._spark.catalog.tableExists(self._view)

    def read(self) -> dict[str, str]:
        return dict(self._spark.table(self._view).collect())

    def create(self, entries: Mapping[str, str]) -> None:
        self._define("CREATE", entries)

    def replace(self, entries: Mapping[str, str]) -> None:
        self._define("ALTER", entries)

    def _define(self, ddl_command: str, entries: Mapping[str, str]) -> None:
        rows = ", ".join(
            f"({_sql_string_literal(key)}, {_sql_string_literal(value)})"
            for key, value in entries.items()
        )
        self._spark.sql(
            f"{ddl_command} VIEW {self._view} AS VALUES {rows} AS entries(name, value)"
        )


def plain_name(name: str) -> str:
    """Validate ``name`` as a database, run or table identifier and return it."""
    if not _NAME.fullmatch(name):
        raise ValueError(
            f"{name!r}: use lower-case letters, digits and single underscores"
        )
    return name


def _sql_string_literal(text: str) -> str:
    return "'" + re.sub(r"(['\\{])", r"\\\1", text) + "'"
