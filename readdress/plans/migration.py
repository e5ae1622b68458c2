"""Migration job: insert an address for each known buyer, log its key and set it as both defaults.

A run writes the following tables in order. Each is written only once, so a resumed run reuses all
completed work, most importantly the keys it already assigned.

1. Verified snapshots of both tables, and ``feed_outcomes``: every raw feed row with the reason it
   was accepted or skipped.
2. ``new_addresses``: the accepted rows with their assigned keys.
3. The updated address and customer tables, the ledger, ``found_customers`` and the scope of
   migrated customers.
4. ``checks``. Both tables are published together if all checks pass.
"""

from dataclasses import asdict, dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame

from readdress.concurrency import concurrently
from readdress.errors import BadInput, FeedRejectedError, RunConflict
from readdress.operators import changes, checks
from readdress.operators.feed import (
    classify_feed,
    exported_customers,
    found_customers,
    number_addresses,
    require_columns,
    split_rejects,
    filter_invalid_export_ids,
)
from readdress.operators.feed_reports import feed_summary
from readdress.operators.keys import next_id
from readdress.operators.stacking import union_with_label
from readdress.plans.backup import take_snapshots
from readdress.plans.publishing import publish_if_valid
from readdress.plans.transfer import require_readable, warn_of_skipped
from readdress.plans.verification import migration_checks, store_incorrect_defaults
from readdress.schema import (
    ADDRESSES,
    CUSTOMERS,
    DEFAULT_COUNTRY,
    EXPORT_SEPARATOR,
    FEED_COLUMNS,
    FEED_SEPARATOR,
    LEDGER,
    SCOPE,
)
from readdress.sources import delimited
from readdress.sources.catalog import Database, Run

JOB = "migration"

EXPORTED_CUSTOMERS = "exported_customers"
FEED_OUTCOMES = "feed_outcomes"
NEW_ADDRESSES = "new_addresses"
FOUND_CUSTOMERS = "found_customers"
SKIPPED_FILES = "skipped_files"
DAMAGED_RECORDS = "damaged_records"
SKIPPED_EXPORTS = "skipped_export_records"


@dataclass(frozen=True)
class MigrationOptions:
    """Migration settings. They are persisted with the run and reused when it is resumed."""

    country_id: str = DEFAULT_COUNTRY
    """The country assigned to every new address."""

    on_reject: str = "fail"
    """On an invalid id or incomplete customer: ``'fail'`` writes nothing, ``'skip'`` skips it."""

    replace: bool = False
    """Whether to also delete all other addresses of the migrated customers."""

    start: int | None = None
    """The first key to assign. By default keys continue from the highest live key, which may reuse
    the key of a purged address; ``next_unused_id`` returns a start that has never been used."""

    def __post_init__(self):
        if self.on_reject not in ("fail", "skip"):
            raise ValueError(
                f"on_reject must be 'fail' or 'skip', not {self.on_reject!r}"
            )


ALL_OR_NOTHING = MigrationOptions()
SKIP_REJECTS = MigrationOptions(on_reject="skip")


def migrate(
    database: Database,
    run_id: str,
    feed: DataFrame,
    options: MigrationOptions = ALL_OR_NOTHING,
    exported: DataFrame | None = None,
) -> Run:
    """Migrate ``feed`` into the database and publish the result.

    If given, ``exported`` (one row per ``entity_id``) is used instead of the live customer table to
    match buyers and look up their names and phone numbers.
    """
    return _complete(prepare_migration(database, run_id, feed, options, exported))


def migrate_files(
    database: Database,
    run_id: str,
    feed_path: str,
    export_path: str | None = None,
    options: MigrationOptions = ALL_OR_NOTHING,
    feed_sep: str = FEED_SEPARATOR,
    export_sep: str = EXPORT_SEPARATOR,
) -> Run:
    """Migrate from a folder of feed files and an optional folder of customer export files.

    The run also writes ``skipped_files``, ``damaged_records`` and ``skipped_export_records``. An
    all-or-nothing run fails before starting if any non-empty file or record is unreadable.
    """
    spark = database.spark
    readers = [partial(delimited.read_address_feed, spark, feed_path, feed_sep)]
    if export_path is not None:
        readers.append(
            partial(delimited.read_customer_export, spark, export_path, export_sep)
        )
    sources = dict(zip(("feed", "export"), concurrently(spark, *readers)))

    if options.on_reject == "fail":
        require_readable(
            reduce(DataFrame.union, (source.losses() for source in sources.values()))
        )
    reports = {
        SKIPPED_FILES: union_with_label(
            "delivery",
            {name: source.skipped_files() for name, source in sources.items()},
        ),
        DAMAGED_RECORDS: union_with_label(
            "delivery",
            {name: source.damaged_records() for name, source in sources.items()},
        ),
    }
    feed, exported = sources["feed"].rows(), None
    if export_path is not None:
        raw_export = sources["export"].rows()
        exported = exported_customers(raw_export)
        reports[SKIPPED_EXPORTS] = filter_invalid_export_ids(raw_export)

    run = _start(database, run_id, feed, options, exported)
    concurrently(
        spark, partial(_prepare, run, feed, exported), partial(run.store_all, reports)
    )
    for report, label in {
        SKIPPED_FILES: "files",
        DAMAGED_RECORDS: "damaged records",
    }.items():
        warn_of_skipped(run.table(report).count(), label, run.table_name(report))
    return _complete(run)


def validate_feed(feed: DataFrame, customers: DataFrame) -> None:
    """Raise ``FeedRejectedError`` if an id is invalid or a known buyer lacks a required value."""
    counts = feed_summary(feed, customers).first()
    if counts.bad_key_rows or counts.rejected:
        raise FeedRejectedError(counts.feed_rows, counts.bad_key_rows, counts.rejected)


def prepare_migration(
    database: Database,
    run_id: str,
    feed: DataFrame,
    options: MigrationOptions = ALL_OR_NOTHING,
    exported: DataFrame | None = None,
) -> Run:
    """Take snapshots and persist the new rows and keys. Call ``resume_migration`` to finish."""
    run = _start(database, run_id, feed, options, exported)
    _prepare(run, feed, exported)
    return run


def stage_addresses(run: Run) -> DataFrame:
    """Write the updated address table for a prepared run, without publishing it."""
    new_addresses = run.table(NEW_ADDRESSES)
    affected_keys = new_addresses.select("entity_id")
    if run.settings["replace"]:
        owner_ids = changes.get_owner_ids(new_addresses)
        candidate_addresses = run.input_near(ADDRESSES, "parent_id", owner_ids)
        affected_keys = affected_keys.union(
            changes.get_keys_in_scope(candidate_addresses, owner_ids)
        )
    return run.change(
        ADDRESSES,
        affected_keys,
        lambda df: changes.insert_addresses(
            _retained_addresses(run, df), new_addresses
        ),
    )


def resume_migration(
    database: Database,
    run_id: str,
    feed: DataFrame | None = None,
    exported: DataFrame | None = None,
) -> Run:
    """Resume a run from its persisted state and complete it.

    ``feed`` and ``exported`` are required only if the run stopped before persisting them.
    """
    run = Run.resume(database, run_id, JOB)
    if feed is None and not run.has(FEED_OUTCOMES):
        raise RunConflict(
            f"run {run_id} stopped before it stored its feed; pass the feed again"
        )
    if (
        exported is None
        and run.settings["from_export"]
        and not run.has(EXPORTED_CUSTOMERS)
    ):
        raise RunConflict(
            f"run {run_id} stopped before it stored its export; pass it again"
        )
    _prepare(run, feed, exported)
    return _complete(run)


def rejected_rows(run: Run) -> DataFrame:
    """Return the raw feed rows that a run skipped, with the reason in ``outcome``."""
    return split_rejects(run.table(FEED_OUTCOMES))[1]


def _start(
    database: Database,
    run_id: str,
    feed: DataFrame,
    options: MigrationOptions,
    exported: DataFrame | None,
) -> Run:
    require_columns(feed, ["src_order", *FEED_COLUMNS], "the feed")
    if options.on_reject == "fail":
        validate_feed(feed, database.read(CUSTOMERS) if exported is None else exported)
    if options.start is not None:
        if options.start < (
            first_free_id := next_id(database.read(ADDRESSES)).first().next_id
        ):
            raise BadInput(
                f"keys cannot start at {options.start}; the first free one is {first_free_id}"
            )
    return Run.start(
        database, run_id, JOB, asdict(options) | {"from_export": exported is not None}
    )


def _prepare(run: Run, feed: DataFrame | None, exported: DataFrame | None) -> None:
    customers, addresses = run.inputs(CUSTOMERS, ADDRESSES)

    def store_new_addresses() -> None:
        known_customers = (
            run.store(EXPORTED_CUSTOMERS, exported)
            if run.settings["from_export"]
            else customers
        )
        accepted, _ = split_rejects(
            run.store(FEED_OUTCOMES, partial(classify_feed, feed, known_customers))
        )
        assign_keys = partial(number_addresses, first_key=run.settings.get("start"))
        run.store(
            NEW_ADDRESSES,
            partial(assign_keys, accepted, addresses, run.settings["country_id"]),
        )

    snapshot_inputs = partial(take_snapshots, run, CUSTOMERS, ADDRESSES)
    concurrently(run.spark, snapshot_inputs, store_new_addresses)


def _complete(run: Run) -> Run:
    addresses, incorrect_defaults = concurrently(
        run.spark, partial(stage_addresses, run), partial(_stage_defaults, run)
    )
    retained_addresses = _retained_addresses(run, run.input(ADDRESSES))
    check_results = migration_checks(
        incorrect_defaults, addresses, retained_addresses, run.table(LEDGER)
    )
    if run.settings["replace"]:
        check_results["all_have_one_address"] = checks.all_have_one_address(
            addresses, run.table(SCOPE)
        )
    publish_if_valid(run, check_results)
    return run


def _stage_defaults(run: Run) -> DataFrame:
    """Write the updated customers, ledger and scopes; return customers with incorrect defaults."""
    new_addresses = run.table(NEW_ADDRESSES)
    if run.settings["from_export"]:
        found_ids = run.table(EXPORTED_CUSTOMERS).select("entity_id")
    else:
        found_ids = found_customers(run.table(FEED_OUTCOMES))
    owner_ids = changes.get_owner_ids(new_addresses)
    customers, (ledger, scope, _) = concurrently(
        run.spark,
        partial(
            run.change,
            CUSTOMERS,
            owner_ids,
            partial(changes.repoint_defaults, new=new_addresses),
        ),
        partial(
            run.store_all,
            {
                LEDGER: changes.build_ledger(new_addresses),
                SCOPE: owner_ids,
                FOUND_CUSTOMERS: found_ids,
            },
        ),
    )
    return store_incorrect_defaults(run, customers, ledger, scope)


def _retained_addresses(run: Run, addresses: DataFrame) -> DataFrame:
    if run.settings["replace"]:
        return changes.delete_superseded(addresses, run.table(NEW_ADDRESSES))
    return addresses
