"""Referential integrity audits and dry runs for customers, addresses and the ledger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readdress.functions import differs
from readdress.operators.changes import (
    delete_by_ids,
    get_ledger_keys,
    get_owner_ids,
    restore_defaults,
)
from readdress.operators.counts import count_by_key
from readdress.operators.dedupe import distinct_keys
from readdress.operators.membership import (
    filter_scope,
    add_membership_flags,
    add_membership_flag,
    not_in,
)
from readdress.operators.skew import lookup_join
from readdress.schema import DEFAULT_ADDRESS_COLUMNS

_ROLES = ("billing", "shipping")


def default_pointer_audit(customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Find defaults that are ``dangling``, ``foreign``, or ``unset`` despite an owned address."""
    flagged_customers = add_membership_flag(
        customers.select("entity_id", *DEFAULT_ADDRESS_COLUMNS),
        "entity_id",
        get_owner_ids(addresses),
        "owns_any",
    )
    address_lookup = addresses.select(
        F.col("entity_id").alias("address_id"),
        F.col("parent_id").alias("owner_id"),
        F.lit(True).alias("exists"),
    )
    problem = (
        F.when(F.isnull("address_id"), F.when(F.col("owns_any"), "unset"))
        .when(F.isnull("exists"), "dangling")
        .when(differs("owner_id", "entity_id"), "foreign")
    )
    defaults, all_defaults = (
        _unpivot_roles(df, address_id="default")
        for df in (flagged_customers, customers)
    )
    return (
        lookup_join(
            defaults, address_lookup, "address_id", "left", drawn_from=all_defaults
        )
        .select("entity_id", "role", "address_id", problem.alias("problem"), "owner_id")
        .filter(F.isnotnull("problem"))
    )


def flag_existing_defaults(
    customers: DataFrame, addresses: DataFrame, **skew_options
) -> DataFrame:
    """Add ``billing_exists`` and ``shipping_exists`` flags, each null if its default is null."""
    flags = {f"default_{role}": f"{role}_exists" for role in _ROLES}
    flagged = add_membership_flags(
        customers, flags, addresses.select("entity_id"), **skew_options
    )
    return flagged.withColumns(
        {
            flag: F.when(F.isnotnull(default), F.col(flag))
            for default, flag in flags.items()
        }
    )


def plan_default_repairs(customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return the old and repaired defaults of customers that reference a missing address.

    A dangling default falls back to the other default if that address exists, otherwise to null.
    """
    old = {role: F.col(f"default_{role}") for role in _ROLES}
    exists = {role: F.col(f"{role}_exists") for role in _ROLES}
    fallback = F.coalesce(*(F.when(exists[role], old[role]) for role in _ROLES))
    return (
        flag_existing_defaults(
            customers.select("entity_id", *DEFAULT_ADDRESS_COLUMNS), addresses
        )
        .filter(~exists["billing"] | ~exists["shipping"])
        .select(
            "entity_id",
            *(old[role].alias(f"old_{role}") for role in _ROLES),
            *(
                F.when(~exists[r], fallback).otherwise(old[r]).alias(f"default_{r}")
                for r in _ROLES
            ),
        )
    )


def orphan_addresses(
    addresses: DataFrame, customers: DataFrame, backup: DataFrame
) -> DataFrame:
    """Find orphaned addresses, with the reason and how many customers use each as a default."""
    owners = (
        customers.select(
            F.col("entity_id").alias("parent_id"), F.lit(True).alias("alive")
        )
        .union(backup.select("entity_id", F.lit(False)))
        .groupBy("parent_id")
        .agg(F.max("alive").alias("alive"))
    )
    reason = (
        F.when(F.isnull("parent_id"), "no_owner")
        .when(F.isnull("alive"), "owner_unknown")
        .when(~F.col("alive"), "owner_deleted")
    )
    references = customers.select(
        F.explode(F.array_distinct(F.array(*DEFAULT_ADDRESS_COLUMNS))).alias(
            "entity_id"
        )
    )
    return (
        lookup_join(
            addresses.select("entity_id", "parent_id"), owners, "parent_id", "left"
        )
        .select("entity_id", "parent_id", reason.alias("reason"))
        .filter(F.isnotnull("reason"))
        .join(count_by_key(references, "entity_id", "used_by"), "entity_id", "left")
        .fillna({"used_by": 0})
    )


def ledger_audit(
    ledger: DataFrame, addresses: DataFrame, backup: DataFrame, scope: DataFrame
) -> DataFrame:
    """Report, for each ledger key, whether a rollback would delete the correct address."""
    ledger_summary = ledger.groupBy(F.col("address_entity_id").alias("entity_id")).agg(
        F.count("*").alias("entries"), F.min("id").alias("first_id")
    )
    live_addresses = addresses.select(
        "entity_id", "parent_id", F.lit(True).alias("live")
    )
    backup_ids = backup.select("entity_id", F.lit(True).alias("saved"))
    joined = ledger_summary.join(live_addresses, "entity_id", "left").join(
        backup_ids, "entity_id", "left"
    )
    status = (
        F.when(F.col("saved"), "predates_run")
        .when(F.isnull("live"), "missing")
        .when(~F.col("in_scope"), "out_of_scope")
        .otherwise("ok")
    )
    return add_membership_flag(joined, "parent_id", scope, "in_scope").select(
        F.col("entity_id").alias("address_entity_id"),
        "entries",
        "first_id",
        "parent_id",
        status.alias("status"),
    )


def purge_preview(
    addresses: DataFrame, customers: DataFrame, scope: DataFrame
) -> DataFrame:
    """Report, for every in-scope address, whether each retention rule would delete it.

    The rules are ``NOT IN`` the shared keep list, where a single null prevents all deletes; the
    same list with nulls removed; and a comparison with the owner's own default billing address.
    """
    billing = customers.select("entity_id", "default_billing")
    keep_list = filter_scope(billing, "entity_id", scope).select("default_billing")
    owners = distinct_keys(scope, "entity_id").join(billing, "entity_id", "left")
    scoped_addresses = lookup_join(
        addresses.select("entity_id", "parent_id"),
        owners.withColumnRenamed("entity_id", "parent_id"),
        "parent_id",
    )
    is_superseded = F.isnotnull("default_billing") & differs(
        "default_billing", "entity_id"
    )
    return add_membership_flag(scoped_addresses, "entity_id", keep_list, "kept").select(
        "entity_id",
        "parent_id",
        not_in("entity_id", "kept", keep_list).alias("deleted_as_written"),
        (~F.col("kept")).alias("deleted_ignoring_nulls"),
        is_superseded.alias("deleted_per_customer"),
    )


def find_defaults_affected_by_purge(
    customers: DataFrame, addresses_to_delete: DataFrame
) -> DataFrame:
    """Find any customer's defaults that reference ``addresses_to_delete``, with the ``owner_id``."""
    defaults = _unpivot_roles(
        customers.select("entity_id", *DEFAULT_ADDRESS_COLUMNS), address_id="default"
    )
    address_lookup = addresses_to_delete.selectExpr(
        "entity_id AS address_id", "parent_id AS owner_id"
    )
    affected = lookup_join(defaults.dropna(), address_lookup, "address_id")
    return affected.select("entity_id", "role", "address_id", "owner_id")


def rollback_conflicts(
    customers: DataFrame,
    addresses: DataFrame,
    customer_backup: DataFrame,
    ledger: DataFrame,
    scope: DataFrame,
) -> DataFrame:
    """Find defaults where a rollback would overwrite a later change or leave a dangling reference."""
    current = customers.select(
        "entity_id",
        *DEFAULT_ADDRESS_COLUMNS,
        *(F.col(f"default_{role}").alias(f"now_{role}") for role in _ROLES),
    )
    defaults = _unpivot_roles(
        restore_defaults(current, customer_backup, scope),
        value_now="now",
        value_after="default",
    )
    remaining_ids = delete_by_ids(addresses.select("entity_id"), ledger)
    current_and_backup = customers.select(*DEFAULT_ADDRESS_COLUMNS).union(
        customer_backup.select(*DEFAULT_ADDRESS_COLUMNS)
    )
    all_defaults = _unpivot_roles(
        current_and_backup, value_now="default", value_after="default"
    )
    flagged = add_membership_flag(
        defaults,
        "value_now",
        get_ledger_keys(ledger),
        "logged",
        drawn_from=all_defaults,
    )
    flagged = add_membership_flag(
        flagged, "value_after", remaining_ids, "remains", drawn_from=all_defaults
    )
    is_set_outside_run = F.isnotnull("value_now") & ~F.col("logged")
    return flagged.select(
        *defaults.columns,
        (is_set_outside_run & differs("value_now", "value_after")).alias(
            "overwrites_choice"
        ),
        (F.isnotnull("value_after") & ~F.col("remains")).alias("left_dangling"),
    ).filter(F.col("overwrites_choice") | F.col("left_dangling"))


def _unpivot_roles(customers: DataFrame, **prefixes: str) -> DataFrame:
    """Unpivot to one row per customer and ``role``.

    Each ``name=prefix`` argument stacks the ``<prefix>_<role>`` columns into ``name``.
    """
    stack_args = ", ".join(
        ", ".join([f"'{role}'", *(f"{prefix}_{role}" for prefix in prefixes.values())])
        for role in _ROLES
    )
    source_columns = [
        f"{prefix}_{role}" for prefix in prefixes.values() for role in _ROLES
    ]
    stack_expr = F.expr(f"stack({len(_ROLES)}, {stack_args})").alias("role", *prefixes)
    return customers.select("*", stack_expr).drop(*source_columns)
