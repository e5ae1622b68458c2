"""Jobs that migrate the feed into the live tables, covering each supported migration mode."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from readdress.concurrency import concurrently
from readdress.errors import FeedRejectedError, ReaddressError, RunConflict
from readdress.operators import changes
from readdress.operators.counts import row_count, with_address_count
from readdress.operators.feed import (
    BAD_KEY,
    MISSING_REQUIRED,
    accepted_rows,
    build_customer_lookup,
    number_addresses,
    drop_blocking_rows,
    reserve_keys,
)
from readdress.operators.keys import next_id, next_unused_id
from readdress.operators.stacking import union_with_label
from readdress.plans import backlog, maintenance, migration
from readdress.plans.migration import NEW_ADDRESSES, SKIP_REJECTS, MigrationOptions
from readdress.queries import sql
from readdress.queries.inputs import sandbox
from readdress.schema import (
    ADDRESSES,
    CUSTOMERS,
    DEFAULT_ADDRESS_COLUMNS,
    EXPORT,
    EXPORT_FILES,
    FEED,
    FEED_FILES,
    LEDGER,
    LOCATION_COLUMNS,
    REQUIRED_COLUMNS,
    BACKUP_ADDRESSES,
    BACKUP_CUSTOMERS,
    SUPPLIED_COLUMNS,
)
from readdress.sources.archive import unpack_archive
from readdress.sources.catalog import Database, Run
from readdress.sources.scratch import new_scratch_path
from readdress.sources.tables import read_table, read_tables, store_ledger, write_table


def migrate_addresses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full migration and return each published new address with its customer's defaults."""
    feed = read_table(spark, sf_dir, FEED)
    run = migration.migrate(sandbox(spark, sf_dir), "migration", feed, SKIP_REJECTS)
    return _with_defaults(_ledger_addresses(run), run.table(CUSTOMERS)).select(
        "entity_id",
        *SUPPLIED_COLUMNS,
        F.col("id").alias("ledger_id"),
        *DEFAULT_ADDRESS_COLUMNS,
    )


MIGRATE_ADDRESSES_SQL = f"""
WITH {sql.MIGRATION}
SELECT * EXCLUDE (src_order), entity_id AS default_billing, entity_id AS default_shipping FROM new
"""


def migrate_from_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Migrate using names and phone numbers from the customer export.

    ``repointed`` is true when the customer exists in the live table.
    """
    feed, export = read_tables(spark, sf_dir, FEED, EXPORT)
    database = sandbox(spark, sf_dir)
    run = migration.migrate(
        database, "migration", feed, SKIP_REJECTS, build_customer_lookup(export)
    )
    is_repointed = (
        F.col("default_billing").eqNullSafe(F.col("entity_id")).alias("repointed")
    )
    published = _with_defaults(run.table(NEW_ADDRESSES), run.table(CUSTOMERS))
    return published.select("entity_id", *SUPPLIED_COLUMNS, is_repointed)


MIGRATE_FROM_EXPORT_SQL = f"""
WITH {sql.FEED}, {sql.EXPORTED}, {sql.new_addresses("exported")}
SELECT * EXCLUDE (ledger_id, src_order),
       parent_id IN (SELECT entity_id FROM customer_entity) AS repointed
FROM new
"""


def migrate_from_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Migrate from directories of raw CSVs and return the new addresses with source file names."""
    archives = read_tables(spark, sf_dir, FEED_FILES, EXPORT_FILES)
    input_dirs = concurrently(
        spark, *(partial(unpack_archive, archive) for archive in archives)
    )
    run = migration.migrate_files(
        sandbox(spark, sf_dir), "migration", *input_dirs, SKIP_REJECTS
    )
    return run.table(NEW_ADDRESSES).select(
        "entity_id",
        "parent_id",
        *LOCATION_COLUMNS,
        "file_name",
        "country_id",
        *REQUIRED_COLUMNS,
    )


def migrate_or_abort(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attempt an all-or-nothing migration with and without the feed's blocking rows."""
    feed, customers = read_tables(spark, sf_dir, FEED, CUSTOMERS)

    def try_migration(candidate_feed: DataFrame) -> DataFrame:
        database = sandbox(spark, sf_dir)
        try:
            run = migration.migrate(database, "migration", candidate_feed)
        except FeedRejectedError as error:
            outcome = spark.range(1).selectExpr(
                f"{error.feed_rows}L AS feed_rows",
                f"{error.bad_key}L AS bad_key",
                f"{error.missing_required}L AS missing_required",
                "false AS applied",
            )
        else:
            outcome = run.table(migration.FEED_OUTCOMES).agg(
                F.count("*").alias("feed_rows"),
                *(
                    F.count_if(F.col("outcome") == o).alias(o)
                    for o in (BAD_KEY, MISSING_REQUIRED)
                ),
                F.lit(True).alias("applied"),
            )
        return outcome.withColumn(
            "addresses_after", row_count(database.read(ADDRESSES)).scalar()
        )

    feeds = {"whole": feed, "repaired": drop_blocking_rows(feed, customers)}
    outcomes = concurrently(
        spark, *(partial(try_migration, df) for df in feeds.values())
    )
    return union_with_label("attempt", dict(zip(feeds, outcomes)))


MIGRATE_OR_ABORT_SQL = f"""
WITH {sql.MIGRATION},
blocking AS (SELECT customer_id FROM found WHERE NOT ({sql.IS_COMPLETE})),
attempts AS (
    SELECT 'whole' AS attempt, count(*) AS feed_rows, {sql.count("customer_id IS NULL")} AS bad_key,
           (SELECT count(*) FROM blocking) AS missing_required
    FROM feed
    UNION ALL
    SELECT 'repaired', count(customer_id), 0, 0 FROM feed ANTI JOIN blocking USING (customer_id))
SELECT *, bad_key + missing_required = 0 AS applied,
       (SELECT count(*) FROM customer_address_entity)
           + (bad_key + missing_required = 0)::INT * (SELECT count(*) FROM new) AS addresses_after
FROM attempts
"""


def migrate_and_replace(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Migrate, delete the migrated customers' other addresses and return the address table."""
    options = MigrationOptions(on_reject="skip", replace=True)
    feed = read_table(spark, sf_dir, FEED)
    run = migration.migrate(sandbox(spark, sf_dir), "migration", feed, options)
    is_new = _is_new(run).alias("is_new")
    return run.table(ADDRESSES).select(
        "entity_id", "parent_id", "street", "telephone", is_new
    )


MIGRATE_AND_REPLACE_SQL = f"""
WITH {sql.MIGRATION}
SELECT entity_id, parent_id, street, telephone, true AS is_new FROM new
UNION ALL
SELECT entity_id, parent_id, street, telephone, false
FROM customer_address_entity ANTI JOIN new USING (parent_id)
"""


def resume_migration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Interrupt a migration after staging its addresses, resume it and return its ledger."""
    database = sandbox(spark, sf_dir)
    feed = read_table(spark, sf_dir, FEED)
    interrupted_run = migration.prepare_migration(
        database, "migration", feed, SKIP_REJECTS
    )
    migration.stage_addresses(interrupted_run)

    run = migration.resume_migration(Database(spark, database.name), "migration")
    ledger_entries = _with_defaults(
        _ledger_addresses(run), run.table(CUSTOMERS)
    ).select(
        "id",
        F.col("entity_id").alias("key"),
        F.col("parent_id").alias("entity_id"),
        *DEFAULT_ADDRESS_COLUMNS,
    )
    return with_address_count(
        ledger_entries, run.table(ADDRESSES), "address_count"
    ).selectExpr(
        "id",
        "key AS address_entity_id",
        "entity_id AS parent_id",
        *DEFAULT_ADDRESS_COLUMNS,
        "address_count",
    )


RESUME_MIGRATION_SQL = f"""
WITH {sql.MIGRATION}
SELECT ledger_id AS id, entity_id AS address_entity_id, parent_id, entity_id AS default_billing,
       entity_id AS default_shipping, {sql.owned("new.parent_id")} + 1 AS address_count
FROM new
"""


def rerun_migration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Migrate the same feed twice. Reusing the first run ID fails, so the rerun needs a new one."""
    database = sandbox(spark, sf_dir)
    feed = read_table(spark, sf_dir, FEED)
    first_run = migration.migrate(database, "run_1", feed, SKIP_REJECTS)
    try:
        migration.migrate(database, "run_1", feed, SKIP_REJECTS)
    except RunConflict:
        second_run = migration.migrate(database, "run_2", feed, SKIP_REJECTS)
    else:
        raise ReaddressError("a finished run's id was accepted again")

    def get_ledger_entries(run: Run) -> DataFrame:
        return _with_defaults(
            _ledger_addresses(run), run.table(BACKUP_CUSTOMERS)
        ).selectExpr(
            "parent_id",
            "entity_id",
            "id AS ledger_id",
            "default_billing AS saved_billing",
        )

    return union_with_label(
        "run", {1: get_ledger_entries(first_run), 2: get_ledger_entries(second_run)}
    )


RERUN_MIGRATION_SQL = f"""
WITH {sql.MIGRATION}
SELECT 1 AS run, parent_id, new.entity_id, ledger_id, default_billing AS saved_billing
FROM new JOIN customer_entity c ON c.entity_id = parent_id
UNION ALL
SELECT 2, parent_id, entity_id + count(*) OVER (), ledger_id, entity_id FROM new
"""


def migrate_daily_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Migrate in daily batches and return each new address with the default it replaced."""
    feed = read_table(spark, sf_dir, FEED)
    run = backlog.migrate_by_day(sandbox(spark, sf_dir), "backlog", feed)
    return run.table(NEW_ADDRESSES).select(
        "entity_id",
        "run_day",
        "parent_id",
        "src_order",
        "replaced_billing",
        "is_default",
    )


MIGRATE_DAILY_RUNS_SQL = f"""
WITH {sql.FEED}, {sql.CONTACTS},
daily AS (
    SELECT *, submitted_at::DATE AS run_day, coalesce(phone_number, buyer_phone) AS telephone
    FROM feed JOIN contacts USING (customer_id)
    QUALIFY row_number() OVER (PARTITION BY run_day, customer_id ORDER BY src_order) = 1),
new AS (
    SELECT {sql.MAX_ADDRESS_KEY} + row_number() OVER (ORDER BY run_day NULLS LAST, src_order)
               AS entity_id, run_day, customer_id AS parent_id, src_order
    FROM daily WHERE {sql.IS_COMPLETE})
SELECT new.*, lag(new.entity_id, 1, default_billing) OVER history AS replaced_billing,
       lead(new.entity_id) OVER history IS NULL AS is_default
FROM new JOIN customer_entity c ON c.entity_id = parent_id
WINDOW history AS (PARTITION BY parent_id ORDER BY new.entity_id)
"""


def upsert_addresses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the feed into the address table and return the address and action per customer."""
    feed = read_table(spark, sf_dir, FEED)
    run = maintenance.upsert_feed(sandbox(spark, sf_dir), "upsert", feed)
    return run.table(maintenance.CHANGES)


UPSERT_ADDRESSES_SQL = f"""
WITH {sql.MIGRATION},
reused AS (
    SELECT n.parent_id, a.entity_id,
           if(a.telephone = n.telephone, 'unchanged', 'updated') AS action, n.telephone
    FROM new n JOIN customer_address_entity a ON a.parent_id = n.parent_id
        AND {sql.value("a.street")} IS NOT DISTINCT FROM n.street
        AND {sql.value("a.city")} IS NOT DISTINCT FROM n.city
        AND {sql.value("a.postcode")} IS NOT DISTINCT FROM n.postcode
    QUALIFY row_number() OVER (PARTITION BY n.parent_id ORDER BY a.entity_id) = 1)
SELECT * FROM reused
UNION ALL
SELECT parent_id, {sql.MAX_ADDRESS_KEY} + row_number() OVER (ORDER BY src_order), 'inserted', telephone
FROM new ANTI JOIN reused USING (parent_id)
"""


def reserve_address_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reserve one address key per feed customer, above all live, backup and ledger keys."""
    feed, live, backup, ledger = read_tables(
        spark, sf_dir, FEED, ADDRESSES, BACKUP_ADDRESSES, LEDGER
    )
    used_ids = (
        live.select("entity_id"),
        backup.select("entity_id"),
        changes.get_ledger_keys(ledger),
    )
    return reserve_keys(feed, next_unused_id(*used_ids).scalar())


RESERVE_ADDRESS_KEYS_SQL = f"""
WITH {sql.FEED},
taken AS (
    SELECT entity_id FROM customer_address_entity
    UNION SELECT entity_id FROM backup_customer_address_entity
    UNION SELECT address_entity_id FROM new_address_ids)
SELECT customer_id, min(src_order) AS src_order, count(*) AS feed_rows,
       (SELECT coalesce(max(entity_id), 0) FROM taken)
           + row_number() OVER (ORDER BY min(src_order)) AS reserved_key
FROM feed WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def insert_addresses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the address table with one new row per accepted customer."""
    feed, customers, addresses = read_tables(spark, sf_dir, FEED, CUSTOMERS, ADDRESSES)
    new_addresses = number_addresses(accepted_rows(feed, customers), addresses)
    return write_table(
        changes.insert_addresses(addresses, new_addresses),
        new_scratch_path(spark, ADDRESSES),
    )


INSERT_ADDRESSES_SQL = f"""
WITH {sql.MIGRATION}
SELECT * FROM customer_address_entity
UNION ALL BY NAME
SELECT * EXCLUDE (ledger_id, src_order) FROM new
"""


def append_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the feed's newly assigned address keys to the ledger, then write and return it."""
    tables = read_tables(spark, sf_dir, FEED, CUSTOMERS, ADDRESSES, LEDGER)
    feed, customers, addresses, ledger = tables
    new_addresses = number_addresses(accepted_rows(feed, customers), addresses)
    target_table = f"{sandbox(spark, sf_dir).name}.{LEDGER}"
    updated_ledger = store_ledger(
        changes.append_ledger(ledger, new_addresses), target_table
    )
    return updated_ledger.withColumn(
        "is_new", F.col("id") >= next_id(ledger, "id").scalar()
    )


APPEND_LEDGER_SQL = f"""
WITH {sql.MIGRATION}
SELECT *, false AS is_new FROM new_address_ids
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM new_address_ids) + ledger_id, entity_id, true FROM new
"""


def repoint_defaults(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update default addresses from the ledger and return all customers with a ``changed`` flag."""
    ledger = read_table(spark, sf_dir, LEDGER)
    run = maintenance.apply_ledger(sandbox(spark, sf_dir), "repoint", ledger)
    return changes.flag_changed_defaults(run.table(CUSTOMERS), run.input(CUSTOMERS))


REPOINT_DEFAULTS_SQL = """
WITH latest AS (
    SELECT parent_id, arg_max(entity_id, id) AS key
    FROM new_address_ids JOIN customer_address_entity ON entity_id = address_entity_id
    GROUP BY parent_id)
SELECT c.* REPLACE (coalesce(key, c.default_billing) AS default_billing,
                    coalesce(key, c.default_shipping) AS default_shipping),
       key IS NOT NULL AND (key IS DISTINCT FROM c.default_billing
                            OR key IS DISTINCT FROM c.default_shipping) AS changed
FROM customer_entity c LEFT JOIN latest ON parent_id = entity_id
"""


def _is_new(run: Run) -> Column:
    """Return a predicate matching address keys above the maximum key in the run's input."""
    return F.col("entity_id") >= next_id(run.input(ADDRESSES)).scalar()


def _ledger_addresses(run: Run) -> DataFrame:
    """Return the new addresses recorded in the run's ledger, with the ledger entry's ``id``."""
    ledger = run.table(LEDGER).withColumnRenamed("address_entity_id", "entity_id")
    return run.table(ADDRESSES).filter(_is_new(run)).join(ledger, "entity_id")


def _with_defaults(addresses: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the customer's default address columns. Expects at most one address per customer."""
    defaults = customers.select(
        F.col("entity_id").alias("parent_id"), *DEFAULT_ADDRESS_COLUMNS
    )
    return addresses.join(defaults, "parent_id", "left")
