"""Bulk, reversible changes to a shop's customer and address tables.

The exit status is 0 only if the whole command succeeded. A refusal, such as a failed check, gives
status 1 with the reason; readers then still see the tables as they were.
"""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readdress.errors import BadInput, ReaddressError, RunConflict
from readdress.operators.feed import exported_customers
from readdress.operators.summaries import hash_rows
from readdress.plans import (
    backup,
    change_log,
    exchange,
    external,
    migration,
    purge,
    ranging,
    rollback,
    script,
    transfer,
    undo_scripts,
    verification,
)
from readdress.plans.database_commit import commit_to_database
from readdress.plans.publishing import CHECKS, raise_on_failed_checks
from readdress.plans.rehearsal import rehearse
from readdress.queries import all_queries
from readdress.schema import (
    ADDRESSES,
    CUSTOMERS,
    DEFAULT_COUNTRY,
    DEFAULT_ADDRESS_COLUMNS,
    EXPORT_SEPARATOR,
    FEED_SEPARATOR,
    LEDGER,
    BACKUP_ADDRESSES,
    BACKUP_CUSTOMERS,
    SCOPE,
)
from readdress.session import get_session
from readdress.sources import delimited
from readdress.sources.catalog import Database, Run, drop_run_tables, plain_name
from readdress.sources.jdbc import JdbcDatabase
from readdress.sources.tables import scan_table, exclude_shared_partitions, write_table

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("readdress").setLevel(logging.INFO)
    # Runs live in the catalog, so commands that follow one another need one that persists.
    settings = {"spark.sql.catalogImplementation": "hive"} if "database" in args else {}
    if args.work_dir:
        settings["spark.checkpoint.dir"] = args.work_dir
    spark = spark or get_session(settings=settings)
    try:
        args.handler(spark, args)
    except (ReaddressError, AnalysisException) as refusal:
        print(f"readdress: {refusal}", file=sys.stderr)
        return 1
    return 0


def _import(spark: SparkSession, args: Arguments) -> None:
    """Copy a table of the relational database to a new Parquet folder."""
    transfer.import_table(_build_jdbc_database(spark, args), args.table, args.out)


def _init(spark: SparkSession, args: Arguments) -> None:
    """Set up a database over the customer and address tables. Nothing is copied."""
    tables = {CUSTOMERS: args.customers, ADDRESSES: args.addresses}
    Database.create(spark, args.database, tables, args.location)


def _split(spark: SparkSession, args: Arguments) -> None:
    """Store both tables by key range, so that later runs write only the ranges that they change."""
    _print_run_status(
        ranging.partition_by_key_range(
            Database(spark, args.database), args.run_id, args.width
        )
    )


def _extract(spark: SparkSession, args: Arguments) -> None:
    """Export the customers that a feed names, and their ids."""
    database = Database(spark, args.database)
    strict = args.on_reject == "fail"
    transfer.extract_from_files(database, args.feed, args.out, args.feed_sep, strict)


def _fetch(spark: SparkSession, args: Arguments) -> None:
    """Export the customers that a feed names straight from the relational database."""
    transfer.extract_from_database(
        _read_feed(spark, args), _build_jdbc_database(spark, args), args.out
    )


def _script(spark: SparkSession, args: Arguments) -> None:
    """Write the migration, its backup, checks and rollback as scripts for an administrator."""
    export = _get_delivery_rows(
        delimited.read_customer_export(spark, args.export, args.export_sep), args
    )
    inputs = _read_feed(spark, args), exported_customers(export)
    script.write_migration_script(*inputs, args.for_database, args.out, args.country)
    found = scan_table(spark, f"{args.out}/scope")
    undo_scripts.write_undo_scripts(found, args.for_database, args.out)


def _rehearse(spark: SparkSession, args: Arguments) -> None:
    """Migrate, purge and undo both in a sandbox, leaving the database alone."""
    feed = _read_feed(spark, args)
    sandbox = Database.sandbox(spark, Database(spark, args.database).release())
    print(f"rehearsing in database {sandbox.name}, which is kept for inspection")
    rehearse(sandbox, feed).show(truncate=False)


def _backup(spark: SparkSession, args: Arguments) -> None:
    """Snapshot both tables, or only a scope's rows, and verify the snapshots."""
    scope = scan_table(spark, args.scope) if args.scope else None
    _print_run_status(
        backup.backup_tables(Database(spark, args.database), args.run_id, scope)
    )


def _migrate(spark: SparkSession, args: Arguments) -> None:
    """Give each buyer of a feed their first address, as both defaults."""
    options = migration.MigrationOptions(
        args.country, args.on_reject, args.replace, args.start
    )
    database = Database(spark, args.database)
    run = migration.migrate_files(
        database,
        args.run_id,
        args.feed,
        args.export,
        options,
        args.feed_sep,
        args.export_sep,
    )
    _print_run_status(run)


def _purge(spark: SparkSession, args: Arguments) -> None:
    """Delete the non-default addresses of a migration's customers, or of a scope."""
    database = Database(spark, args.database)
    if args.scope:
        scope = scan_table(spark, args.scope)
    else:
        scope = Run.open(database, args.after).table(SCOPE)
    keep = DEFAULT_ADDRESS_COLUMNS if args.keep_shipping else purge.BILLING_ONLY.keep
    options = purge.PurgeOptions(args.per_customer, keep, not args.allow_leftovers)
    _print_run_status(purge.purge(database, args.run_id, scope, options))


def _resume(spark: SparkSession, args: Arguments) -> None:
    """Finish a migration or purge that stopped."""
    database = Database(spark, args.database)
    is_purge = Run.open(database, args.run_id).job == purge.JOB
    resume = purge.resume_purge if is_purge else migration.resume_migration
    _print_run_status(resume(database, args.run_id))


def _verify(spark: SparkSession, args: Arguments) -> None:
    """Check the live tables against an earlier migration's ledger and snapshot."""
    database = Database(spark, args.database)
    if args.of:
        kept = map(Run.open(database, args.of).table, (BACKUP_ADDRESSES, LEDGER, SCOPE))
        run = verification.verify_migration(database, args.run_id, *kept)
    else:
        run = external.check_external_run(
            database, args.run_id, _build_external_run(spark, args)
        )
    _print_run_status(run)
    raise_on_failed_checks(run)


def _undo(spark: SparkSession, args: Arguments) -> None:
    """Take a run's changes back. Undo later runs first."""
    database = Database(spark, args.database)
    if args.of:
        runs = [rollback.undo(database, args.run_id, args.of, enforce=args.enforce)]
    else:
        left = _build_external_run(spark, args)
        runs = external.undo_external_run(
            database, args.run_id, left, enforce=args.enforce
        )
    for run in runs:
        _print_run_status(run)


def _commit(spark: SparkSession, args: Arguments) -> None:
    """Apply a migration, purge or undo to the relational database in one transaction."""
    print(commit_to_database(_open_run(spark, args), _build_jdbc_database(spark, args)))


def _cleanup(spark: SparkSession, args: Arguments) -> None:
    """Drop a finished run's ledger and snapshots. It can then no longer be undone."""
    for table in drop_run_tables(_open_run(spark, args)):
        print(f"dropped {table}")


def _status(spark: SparkSession, args: Arguments) -> None:
    """Show a run's state, tables and checks, and the key ranges that it changed."""
    _print_run_status(run := _open_run(spark, args))
    if (ranges := ranging.range_report(run)) is not None:
        figures = F.count("*").alias("ranges"), F.sum("changed_rows").alias(
            "changed_rows"
        )
        ranges.groupBy("table_name", "reused").agg(*figures).show(truncate=False)


def _summarize(spark: SparkSession, args: Arguments) -> None:
    """At one site, answer what a reconciliation asks about the table there. No row leaves it."""
    prints = hash_rows(scan_table(spark, args.table), args.columns)
    exchange.Exchange(spark, args.exchange).answer(args.side, prints)


def _reconcile(spark: SparkSession, args: Arguments) -> None:
    """Find the differing keys from both sites' summaries, or ask the sites for more."""
    state = exchange.Exchange(spark, args.exchange)
    if not state.settle():
        raise RunConflict(
            "not settled yet; run summarize at both sites, then this again"
        )
    state.verdict().show()
    (
        write_table(state.differences(), args.out) if args.out else state.differences()
    ).show()


def _ship(spark: SparkSession, args: Arguments) -> None:
    """At the live site, hand over the rows that a settled reconciliation found new or changed."""
    shipped = exchange.Exchange(spark, args.exchange).ship(
        scan_table(spark, args.table)
    )
    print(f"{shipped.count()} rows shipped")


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """At the backup's site, build a backup that equals the live table from the shipped rows."""
    state = exchange.Exchange(spark, args.exchange)
    state.refresh(scan_table(spark, args.table), args.out, args.columns)


def _log(spark: SparkSession, args: Arguments) -> None:
    """Store a table's changes since its backup as patches."""
    log = change_log.record_changes(
        *exclude_shared_partitions(spark, args.table, args.backup), args.out
    )
    if args.prove:
        tables = (scan_table(spark, source) for source in (args.table, args.backup))
        change_log.verify_log(log, *tables, args.out)


def _squash(spark: SparkSession, args: Arguments) -> None:
    """Fold successive logs into one, without the changes that cancel."""
    change_log.squash_logs([scan_table(spark, log) for log in args.logs], args.out)


def _replay(spark: SparkSession, args: Arguments) -> None:
    """Apply stored patches to a table, forwards to recover it or backwards to undo them."""
    inputs = (scan_table(spark, source) for source in (args.table, args.log))
    change_log.replay_log(*inputs, args.out, backwards=args.backwards, force=args.force)


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a report, or a job in a sandbox, on a folder of Parquet tables."""
    result = all_queries()[args.name].run(spark, args.tables)
    (write_table(result, args.out) if args.out else result).show()


def _read_feed(spark: SparkSession, args: Arguments) -> DataFrame:
    return _get_delivery_rows(
        delimited.read_address_feed(spark, args.feed, args.feed_sep), args
    )


def _get_delivery_rows(delivery: delimited.Delivery, args: Arguments) -> DataFrame:
    try:
        transfer.require_readable(delivery.losses())
    except BadInput as losses:
        if args.on_reject == "fail":
            raise
        print(f"readdress: going on although {losses}", file=sys.stderr)
    return delivery.rows()


def _build_external_run(spark: SparkSession, args: Arguments) -> external.ExternalRun:
    """A bare table name means a table of the command's database."""
    names = (args.saved_customers, args.saved_addresses, args.ledger)
    tables = (
        name if "." in name or "/" in name else f"{args.database}.{name}"
        for name in names
    )
    return external.open_external_run(spark, *tables, args.id_list)


def _open_run(spark: SparkSession, args: Arguments) -> Run:
    return Run.open(Database(spark, args.database), args.run_id)


def _build_jdbc_database(spark: SparkSession, args: Arguments) -> JdbcDatabase:
    properties = (
        json.loads(args.jdbc_properties.read_text()) if args.jdbc_properties else {}
    )
    return JdbcDatabase(
        spark, args.jdbc_url, args.jdbc_database, properties, args.connections
    )


def _print_run_status(run: Run) -> None:
    print(f"{run.job} {run.run_id}: {'finished' if run.finished else 'unfinished'}")
    for table in sorted(run.tables().values()):
        print(f"  {table}")
    reports = (
        backup.SNAPSHOT_CHECKS,
        rollback.INITIAL_CHECKS,
        CHECKS,
        external.STATE_CHECKS,
    )
    for report in filter(run.has, reports):
        run.table(report).show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="readdress", description=__doc__)
    parser.add_argument(
        "--work-dir", help="a shared folder; default: spark.checkpoint.dir"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    database = argparse.ArgumentParser(add_help=False)
    database.add_argument(
        "--database", required=True, type=plain_name, help="the catalog database"
    )
    run = argparse.ArgumentParser(add_help=False, parents=[database])
    run.add_argument(
        "--run-id", required=True, type=plain_name, help="a new run needs a new one"
    )
    feed = argparse.ArgumentParser(add_help=False)
    feed.add_argument("--feed", required=True, help="a feed file, or a folder of them")
    feed.add_argument("--feed-sep", default=FEED_SEPARATOR)
    feed.add_argument(
        "--on-reject",
        choices=["fail", "skip"],
        default="fail",
        help="for input that is unusable",
    )
    earlier = argparse.ArgumentParser(add_help=False)
    which = earlier.add_mutually_exclusive_group(required=True)
    which.add_argument("--of", metavar="RUN_ID", help="a run of this database")
    which.add_argument(
        "--id-list", metavar="PATH", help="the saved ids of a run made elsewhere"
    )
    named = earlier.add_argument_group(
        "tables or Parquet paths of a run made elsewhere"
    )
    named.add_argument("--saved-customers", default=BACKUP_CUSTOMERS)
    named.add_argument("--saved-addresses", default=BACKUP_ADDRESSES)
    named.add_argument("--ledger", default=LEDGER)
    jdbc = argparse.ArgumentParser(add_help=False)
    jdbc.add_argument("--jdbc-url", required=True)
    jdbc.add_argument(
        "--jdbc-database", required=True, help="the shop's database or schema"
    )
    jdbc.add_argument(
        "--jdbc-properties", type=Path, help="a JSON file: user, password and so on"
    )
    jdbc.add_argument("--connections", type=int, default=JdbcDatabase.connections)

    def command(
        handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = handler.__name__.lstrip("_")
        purpose = handler.__doc__
        added = commands.add_parser(
            name, parents=parents, help=purpose, description=purpose
        )
        added.set_defaults(handler=handler)
        return added

    sub = command(_import, jdbc)
    sub.add_argument("--table", required=True)
    sub.add_argument("--out", required=True, help="a new folder")

    sub = command(_init, database)
    sub.add_argument(
        "--customers", required=True, help="a Parquet path or a catalog table"
    )
    sub.add_argument(
        "--addresses", required=True, help="a Parquet path or a catalog table"
    )
    sub.add_argument(
        "--location", help="where runs store their tables; default: the warehouse"
    )

    sub = command(_split, run)
    sub.add_argument(
        "--width", required=True, type=int, help="keys per range, such as 2000000"
    )

    command(_extract, database, feed).add_argument(
        "--out", required=True, help="a new folder"
    )
    command(_fetch, jdbc, feed).add_argument(
        "--out", required=True, help="a new folder"
    )
    command(_rehearse, database, feed)
    command(_backup, run).add_argument(
        "--scope", help="a table of entity_id; default: everyone"
    )

    sub = command(_migrate, run, feed)
    sub.add_argument(
        "--export", help="customer export files; default: the live customers"
    )
    sub.add_argument("--export-sep", default=EXPORT_SEPARATOR)
    sub.add_argument("--country", default=DEFAULT_COUNTRY)
    sub.add_argument(
        "--start", type=int, help="the first new key; default: after the highest"
    )
    sub.add_argument(
        "--replace", action="store_true", help="also delete the old addresses"
    )

    sub = command(_script, feed)
    sub.add_argument("--export", required=True, help="customer export files")
    sub.add_argument("--export-sep", default=EXPORT_SEPARATOR)
    sub.add_argument("--country", default=DEFAULT_COUNTRY)
    sub.add_argument(
        "--for-database", required=True, help="the database that the script changes"
    )
    sub.add_argument("--out", required=True, help="a new folder")

    sub = command(_purge, run)
    whose = sub.add_mutually_exclusive_group(required=True)
    whose.add_argument(
        "--after", metavar="RUN_ID", help="the migration whose customers to purge"
    )
    whose.add_argument("--scope", help="a table of entity_id")
    sub.add_argument(
        "--per-customer", action="store_true", help="judge by the owner's defaults"
    )
    sub.add_argument(
        "--keep-shipping", action="store_true", help="spare shipping defaults too"
    )
    sub.add_argument(
        "--allow-leftovers",
        action="store_true",
        help="publish even if not all keep exactly one",
    )

    command(_resume, run)
    command(_verify, run, earlier)

    sub = command(_undo, run, earlier)
    sub.add_argument(
        "--enforce", action="store_true", help="publish only if the checks pass"
    )

    command(_commit, run, jdbc)
    command(_cleanup, run)
    command(_status, run)

    sites = argparse.ArgumentParser(add_help=False)
    sites.add_argument(
        "--exchange", required=True, help="the folder that passes between the sites"
    )
    site = argparse.ArgumentParser(add_help=False, parents=[sites])
    site.add_argument(
        "--table", required=True, help="a Parquet path or a catalog table"
    )

    sub = command(_summarize, site)
    sub.add_argument("--side", required=True, choices=exchange.SIDES)
    sub.add_argument(
        "--columns", nargs="+", help="what to compare; default: all columns"
    )

    command(_reconcile, sites).add_argument(
        "--out", help="a new folder for the differing keys"
    )
    command(_ship, site)

    sub = command(_refresh, site)
    sub.add_argument(
        "--columns", nargs="+", help="what was compared; default: all columns"
    )
    sub.add_argument("--out", required=True, help="a new folder")

    sub = command(_log)
    sub.add_argument("--table", required=True, help="a Parquet path or a catalog table")
    sub.add_argument(
        "--backup", required=True, help="a Parquet path or a catalog table"
    )
    sub.add_argument(
        "--out", required=True, help="a new folder; the patches go to its log"
    )
    sub.add_argument(
        "--prove", action="store_true", help="rebuild both tables and compare them"
    )

    sub = command(_squash)
    sub.add_argument(
        "--logs", required=True, nargs="+", help="stored patches, the oldest first"
    )
    sub.add_argument(
        "--out", required=True, help="a new folder; the patches go to its log"
    )

    sub = command(_replay)
    sub.add_argument("--table", required=True, help="a Parquet path or a catalog table")
    sub.add_argument("--log", required=True, help="the stored patches")
    sub.add_argument("--out", required=True, help="a new folder")
    sub.add_argument("--backwards", action="store_true", help="undo the patches")
    sub.add_argument(
        "--force", action="store_true", help="overwrite cells that changed since"
    )

    sub = command(_query)
    queries = all_queries()
    sub.formatter_class = argparse.RawDescriptionHelpFormatter
    sub.epilog = "\n".join(
        f"{name}: {query.summary}" for name, query in sorted(queries.items())
    )
    sub.add_argument(
        "name", choices=queries, metavar="NAME", help="one of those listed below"
    )
    sub.add_argument("--tables", required=True, help="a folder of <table>.parquet")
    sub.add_argument("--out", help="a new folder for the whole result")
    return parser
