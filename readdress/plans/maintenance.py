"""Maintenance jobs that clean up data between runs.

Each job first writes its ``changes`` table, derives the new table versions from it, and publishes
them together if its checks pass. All of these jobs are idempotent.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readdress.operators import audits, changes, checks, diff, duplicates
from readdress.operators.counts import row_count
from readdress.operators.feed import accepted_rows, number_addresses
from readdress.operators.membership import add_membership_flags
from readdress.plans.migration import NEW_ADDRESSES
from readdress.plans.publishing import publish_if_valid
from readdress.schema import (
    ADDRESSES,
    CUSTOMERS,
    DEFAULT_COUNTRY,
    DEFAULT_ADDRESS_COLUMNS,
    LEDGER,
)
from readdress.sources.catalog import Database, Run

CHANGES = "changes"


def apply_ledger(database: Database, run_id: str, ledger: DataFrame) -> Run:
    """Set both of each customer's defaults to their latest address in the ledger."""
    run = Run.start(database, run_id, "ledger_application")
    customers, addresses = run.inputs(CUSTOMERS, ADDRESSES)
    latest_addresses = run.store(
        CHANGES, changes.get_latest_logged_addresses(addresses, ledger)
    )
    run.store(CUSTOMERS, changes.repoint_defaults(customers, latest_addresses))
    defaults_check = checks.defaults_applied(
        run.table(CUSTOMERS), changes.build_defaults(latest_addresses)
    )
    return _validate_and_publish(run, defaults_applied=defaults_check)


def upsert_feed(
    database: Database, run_id: str, feed: DataFrame, country_id: str = DEFAULT_COUNTRY
) -> Run:
    """Migrate a feed, reusing a customer's matching address instead of inserting a duplicate.

    The ledger records only inserted keys, so deleting by it never removes a pre-existing address.
    """
    run = Run.start(database, run_id, "upsert", {"country_id": country_id})
    customers, addresses = run.inputs(CUSTOMERS, ADDRESSES)
    accepted = run.store("accepted_rows", accepted_rows(feed, customers))
    reused = run.store(
        "reused_addresses", duplicates.find_reusable_addresses(accepted, addresses)
    )
    unmatched = accepted.join(
        reused, F.col("customer_id") == F.col("parent_id"), "left_anti"
    )
    new_addresses = run.store(
        NEW_ADDRESSES, number_addresses(unmatched, addresses, country_id)
    )
    upserts = reused.union(
        new_addresses.withColumn("action", F.lit("inserted")).select(reused.columns)
    )
    run.store_all(
        {
            ADDRESSES: changes.insert_addresses(
                duplicates.update_telephones(addresses, reused), new_addresses
            ),
            CUSTOMERS: partial(changes.repoint_defaults, customers, upserts),
            LEDGER: changes.build_ledger(new_addresses),
            CHANGES: upserts,
        }
    )
    stored_changes = run.table(CHANGES)
    return _validate_and_publish(
        run,
        growth=row_count(new_addresses).scalar(),
        defaults_applied=checks.defaults_applied(
            run.table(CUSTOMERS), changes.build_defaults(stored_changes)
        ),
        defaults_exist=checks.no_violations(
            changes.delete_rows(stored_changes, run.table(ADDRESSES))
        ),
    )


def merge_duplicates(database: Database, run_id: str) -> Run:
    """Deduplicate each customer's addresses and repoint defaults to the surviving records."""
    run = Run.start(database, run_id, "duplicate_merge")
    customers, addresses = run.inputs(CUSTOMERS, ADDRESSES)
    duplicate_addresses = run.store(
        CHANGES, duplicates.find_duplicate_addresses(addresses, customers)
    )
    run.store_all(
        {
            ADDRESSES: changes.delete_rows(addresses, duplicate_addresses),
            CUSTOMERS: partial(
                duplicates.move_defaults, customers, duplicate_addresses
            ),
        }
    )
    flags = {column: f"{column}_removed" for column in DEFAULT_ADDRESS_COLUMNS}
    flagged_customers = add_membership_flags(
        run.table(CUSTOMERS), flags, duplicate_addresses.select("entity_id")
    )
    survivor_ids = duplicate_addresses.select(
        F.col("survivor_id").alias("entity_id")
    ).distinct()
    return _validate_and_publish(
        run,
        growth=-row_count(duplicate_addresses).scalar(),
        defaults_moved=checks.no_violations(
            flagged_customers.filter(" OR ".join(flags.values()))
        ),
        survivors_exist=checks.no_violations(
            changes.delete_rows(survivor_ids, run.table(ADDRESSES))
        ),
    )


def reset_scope(
    database: Database, run_id: str, saved: DataFrame, scope: DataFrame
) -> Run:
    """Reset in-scope addresses to match ``saved``, applying inserts, updates and deletes at once."""
    run = Run.start(database, run_id, "scope_reset")
    addresses = run.input(ADDRESSES)
    plan = run.store(CHANGES, diff.plan_reset(addresses, saved, scope))
    reset_addresses = run.store(ADDRESSES, diff.apply_reset(addresses, plan))
    upserts = plan.filter(F.col("action") != "delete").select(addresses.columns)
    growth = plan.selectExpr(
        "count_if(action = 'insert') - count_if(action = 'delete')"
    ).scalar()
    return _validate_and_publish(
        run, growth, plan_applied=checks.rows_match(reset_addresses, upserts, only=plan)
    )


def repair_defaults(database: Database, run_id: str) -> Run:
    """Replace each dangling default address with the customer's other default, or with null."""
    run = Run.start(database, run_id, "default_repair")
    customers, addresses = run.inputs(CUSTOMERS, ADDRESSES)
    repairs = run.store(CHANGES, audits.plan_default_repairs(customers, addresses))
    repaired_customers = run.store(CUSTOMERS, changes.set_defaults(customers, repairs))
    return _validate_and_publish(
        run, defaults_applied=checks.defaults_applied(repaired_customers, repairs)
    )


def _validate_and_publish(
    run: Run, growth: int | Column = 0, **check_results: DataFrame
) -> Run:
    """Publish if checks pass and row counts changed by 0 for customers, ``growth`` for addresses."""
    for table, expected_delta in {CUSTOMERS: 0, ADDRESSES: growth}.items():
        if run.has(table):
            check_results[table] = checks.row_count_changed(
                run.table(table), run.input(table), expected_delta
            )
    publish_if_valid(run, check_results)
    return run
