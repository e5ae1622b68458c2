"""Write the MySQL scripts that an administrator runs before and after a migration script.

Each script is a directory of text part files, to be run in filename order:

1. ``backup``, then ``check_backup``, before the migration;
2. ``check_migration`` after it;
3. ``rollback``, then ``check_rollback``, only to revert it;
4. ``cleanup`` once a rollback is no longer needed.

Each check prints its name and ``passed``, which is 1 on success. The scope's ids are batched
across multiple statements to stay within the server's statement size limit.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readdress.concurrency import concurrently
from readdress.functions import bucket_of
from readdress.operators.counts import row_count
from readdress.operators.dedupe import distinct_keys
from readdress.operators.keys import assign_ids
from readdress.operators.stacking import union_with_label
from readdress.plans.script import qualified, write_script
from readdress.schema import (
    ADDRESSES,
    CUSTOMERS,
    DEFAULT_ADDRESS_COLUMNS,
    LEDGER,
    BACKUP_ADDRESSES,
    BACKUP_CUSTOMERS,
    SNAPSHOT_TABLES,
)
from readdress.sources.scratch import materialize

MUTATING_SCRIPTS = ("backup", "rollback", "cleanup")


def write_undo_scripts(
    scope: DataFrame, database: str, output_dir: str, ids_per_statement: int = 1000
) -> DataFrame:
    """Write all scripts to ``output_dir``; return their ``script``, ``position`` and ``statement``.

    ``scope`` lists the migrated customers as ``entity_id``; nulls and duplicates are ignored.
    Raises ``ChecksFailedError`` if any written script does not have the expected byte count.
    """
    id_batches = materialize(_batch_ids(scope, ids_per_statement))
    table = partial(qualified, database)
    backup_checks = _backup_checks(database)
    backup_statements = [
        f"CREATE TABLE {table(backup)} AS SELECT * FROM {table(live)};"
        for live, backup in SNAPSHOT_TABLES.items()
    ]
    drop_statements = [
        f"DROP TABLE {table(name)};" for name in (LEDGER, *SNAPSHOT_TABLES.values())
    ]
    scripts = {
        "backup": _build_script(id_batches, None, backup_statements),
        "check_backup": _build_script(id_batches, None, backup_checks),
        "check_migration": _build_script(id_batches, *_migration_checks(database)),
        "rollback": _build_script(id_batches, *_rollback_statements(database)),
        "check_rollback": _build_script(id_batches, None, backup_checks),
        "cleanup": _build_script(id_batches, None, drop_statements),
    }
    write_tasks = (
        partial(write_script, df, f"{output_dir}/{name}")
        for name, df in scripts.items()
    )
    concurrently(scope.sparkSession, *write_tasks)
    return union_with_label("script", scripts)


def _batch_ids(scope: DataFrame, batch_size: int) -> DataFrame:
    """Split the sorted, distinct ids into batches; return ``position`` and ``ids`` per batch."""
    numbered = assign_ids(
        distinct_keys(scope, "entity_id"), batch_size, "entity_id", name="nth"
    )
    ids = F.array_join(
        F.sort_array(F.collect_list("entity_id")).cast("array<string>"), ", "
    )
    return numbered.groupBy(bucket_of("nth", batch_size).alias("position")).agg(
        ids.alias("ids")
    )


def _build_script(
    id_batches: DataFrame, batch_prefix: str | None, static_statements: Sequence[str]
) -> DataFrame:
    """Build one statement per id batch from ``batch_prefix``, if set, then add ``static_statements``."""
    one_row = id_batches.sparkSession.range(1, numPartitions=1)
    static_rows = one_row.select(
        F.posexplode(F.lit(list(static_statements))).alias("nth", "statement")
    )
    start_position = (
        row_count(id_batches).scalar() + 1 if batch_prefix else F.lit(1).cast("long")
    )
    trailing_rows = static_rows.select(
        (start_position + F.col("nth")).alias("position"), "statement"
    )
    if batch_prefix is None:
        return trailing_rows
    batch_statement = F.concat(F.lit(f"{batch_prefix} ("), "ids", F.lit(");"))
    return trailing_rows.union(id_batches.select("position", batch_statement))


def _rollback_statements(database: str) -> tuple[str, list[str]]:
    table = partial(qualified, database)
    assignments = ", ".join(f"c.{name} = b.{name}" for name in DEFAULT_ADDRESS_COLUMNS)
    restore_prefix = (
        f"UPDATE {table(CUSTOMERS)} c JOIN {table(BACKUP_CUSTOMERS)} b ON c.entity_id = b.entity_id"
        f" SET {assignments} WHERE c.entity_id IN"
    )
    ledger_subquery = f"SELECT address_entity_id FROM {table(LEDGER)}"
    return restore_prefix, [
        f"DELETE FROM {table(ADDRESSES)} WHERE entity_id IN ({ledger_subquery});"
    ]


def _backup_checks(database: str) -> list[str]:
    """Build SQL checks that the live tables match their backups.

    The checksum sums a hash per customer, so it covers nulls and ids and cannot be truncated by a
    length limit.
    """
    column_exprs = ", ".join(
        f"COALESCE(CAST({name} AS CHAR), '')" for name in DEFAULT_ADDRESS_COLUMNS
    )
    checksum = (
        f"COALESCE(SUM(CRC32(MD5(CONCAT_WS(':', entity_id, {column_exprs})))), 0)"
    )
    compare = partial(_comparison_sql, database)
    return [
        f"SELECT {_named_check_sql('checksums_match', compare(checksum, CUSTOMERS, '=', BACKUP_CUSTOMERS))};",
        f"SELECT {_named_check_sql('counts_match', compare('COUNT(*)', ADDRESSES, '=', BACKUP_ADDRESSES))};",
    ]


def _migration_checks(database: str) -> tuple[str, list[str]]:
    """Build SQL checks that all in-scope default addresses are in the ledger and rows were added."""
    ledger_subquery = f"SELECT address_entity_id FROM {qualified(database, LEDGER)}"
    in_ledger = " AND ".join(
        f"{name} IN ({ledger_subquery})" for name in DEFAULT_ADDRESS_COLUMNS
    )
    defaults_check_prefix = (
        f"SELECT {_named_check_sql('default_addresses', 'COUNT(*) = 0')}, COUNT(*) AS offenders"
        f" FROM {qualified(database, CUSTOMERS)} WHERE ({in_ledger}) IS NOT TRUE AND entity_id IN"
    )
    count_increased = _comparison_sql(
        database, "COUNT(*)", ADDRESSES, ">", BACKUP_ADDRESSES
    )
    return defaults_check_prefix, [
        f"SELECT {_named_check_sql('new_addresses_added', count_increased)};"
    ]


def _comparison_sql(
    database: str, figure: str, table: str, relation: str, other: str
) -> str:
    subqueries = (
        f"(SELECT {figure} FROM {qualified(database, name)})" for name in (table, other)
    )
    return f" {relation} ".join(subqueries)


def _named_check_sql(check_name: str, condition: str) -> str:
    return f"'{check_name}' AS check_name, {condition} AS passed"
