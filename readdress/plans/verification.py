"""Validate a migration before or after it is published, including one that was run externally."""

from pyspark.sql import DataFrame

from readdress.operators import checks
from readdress.plans.publishing import record_checks
from readdress.schema import ADDRESSES, CUSTOMERS
from readdress.sources.catalog import Database, Run

INCORRECT_DEFAULTS = "incorrect_defaults"


def verify_migration(
    database: Database,
    run_id: str,
    backup_addresses: DataFrame,
    ledger: DataFrame,
    scope: DataFrame,
) -> Run:
    """Validate in-scope default addresses and the address row count against the ledger.

    Stores the check results and the customers with incorrect defaults. All checks run regardless
    of failures, and a failed check does not raise.
    """
    run = Run.start(database, run_id, "verification")
    customers, addresses = run.inputs(CUSTOMERS, ADDRESSES)
    incorrect_defaults = store_incorrect_defaults(run, customers, ledger, scope)
    record_checks(
        run, migration_checks(incorrect_defaults, addresses, backup_addresses, ledger)
    )
    run.finish()
    return run


def store_incorrect_defaults(
    run: Run, customers: DataFrame, ledger: DataFrame, scope: DataFrame
) -> DataFrame:
    """Store in-scope customers whose default addresses are not in the ledger, for manual review."""
    incorrect_defaults = checks.customers_with_incorrect_default_addresses(
        customers, ledger, scope
    )
    return run.store(INCORRECT_DEFAULTS, incorrect_defaults)


def migration_checks(
    incorrect_defaults: DataFrame,
    addresses: DataFrame,
    old_addresses: DataFrame,
    ledger: DataFrame,
) -> dict[str, DataFrame]:
    """Build checks that no defaults are incorrect and the row count grew by exactly the ledger size."""
    return {
        "default_addresses": checks.default_addresses(incorrect_defaults),
        "new_addresses_added": checks.new_addresses_added(
            addresses, old_addresses, ledger
        ),
    }
