"""Insert, update and delete transformations, each returning the updated table.

Unaffected columns pass through unchanged. Rows to delete are identified using only key columns.
The wide address table is then filtered with a bitmap of those keys to avoid shuffling it. The
fallback is a single join on its evenly distributed key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readdress.functions import all_of, any_of, differs
from readdress.operators.bitmaps import KeyBitmap, supports_bitmap
from readdress.operators.dedupe import distinct_keys
from readdress.operators.keys import next_id
from readdress.operators.membership import filter_scope, not_in_subquery
from readdress.operators.skew import fits_broadcast, lookup_join
from readdress.schema import DEFAULT_ADDRESS_COLUMNS, SUPPLIED_COLUMNS


def get_owner_ids(addresses: DataFrame) -> DataFrame:
    """Return each row's ``parent_id`` as ``entity_id``, for use as a scope."""
    return addresses.select(F.col("parent_id").alias("entity_id"))


def get_ledger_keys(ledger: DataFrame) -> DataFrame:
    """Return the address key of each ledger entry as ``entity_id``."""
    return ledger.select(F.col("address_entity_id").alias("entity_id"))


def get_keys_in_scope(addresses: DataFrame, scope: DataFrame) -> DataFrame:
    """Return the ``entity_id`` of each address whose owner is in ``scope``."""
    address_keys = addresses.select("entity_id", "parent_id")
    return filter_scope(address_keys, "parent_id", scope).select("entity_id")


def insert_addresses(addresses: DataFrame, new: DataFrame) -> DataFrame:
    """Append the key and supplied columns of ``new``, filling the remaining columns with nulls."""
    return addresses.unionByName(
        new.select("entity_id", *SUPPLIED_COLUMNS), allowMissingColumns=True
    )


def build_ledger(new: DataFrame) -> DataFrame:
    """Build the ledger for a run that created the addresses in ``new``."""
    return new.select(
        F.col("ledger_id").alias("id"), F.col("entity_id").alias("address_entity_id")
    )


def append_ledger(ledger: DataFrame, new: DataFrame) -> DataFrame:
    """Append the keys of ``new`` to the ledger, continuing from its highest sequence number."""
    entries = build_ledger(new).withColumn(
        "id", F.col("id") - 1 + next_id(ledger, "id").scalar()
    )
    return ledger.unionByName(entries)


def set_defaults(customers: DataFrame, defaults: DataFrame) -> DataFrame:
    """Overwrite both default addresses for the customers in ``defaults``, even with nulls."""
    updates = defaults.select(
        "entity_id", F.struct(*DEFAULT_ADDRESS_COLUMNS).alias("_wanted")
    )
    resolved_defaults = F.coalesce("_wanted", F.struct(*DEFAULT_ADDRESS_COLUMNS))
    return (
        customers.join(updates, "entity_id", "left")
        .withColumns(
            {name: resolved_defaults[name] for name in DEFAULT_ADDRESS_COLUMNS}
        )
        .select(customers.columns)
    )


def build_defaults(new: DataFrame) -> DataFrame:
    """Return one row per address in ``new``: the owner's ID and the address as both defaults."""
    return new.select(
        F.col("parent_id").alias("entity_id"),
        *(F.col("entity_id").alias(c) for c in DEFAULT_ADDRESS_COLUMNS),
    )


def repoint_defaults(customers: DataFrame, new: DataFrame) -> DataFrame:
    """Set both defaults to the owner's address in ``new``, which must have at most one per owner."""
    return set_defaults(customers, build_defaults(new))


def get_latest_logged_addresses(addresses: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the live address with the latest ledger entry for each owner."""
    latest_entries = ledger.groupBy(F.col("address_entity_id").alias("entity_id")).agg(
        F.max("id").alias("id")
    )
    return (
        addresses.select("entity_id", "parent_id")
        .join(latest_entries, "entity_id")
        .groupBy("parent_id")
        .agg(F.max_by("entity_id", "id").alias("entity_id"))
    )


def flag_changed_defaults(after: DataFrame, before: DataFrame) -> DataFrame:
    """Add a ``changed`` flag that is true if either default address differs from ``before``."""
    old_defaults = before.select(
        "entity_id", F.struct(*DEFAULT_ADDRESS_COLUMNS).alias("_old")
    )
    changed = any_of(differs(name, f"_old.{name}") for name in DEFAULT_ADDRESS_COLUMNS)
    return after.join(old_defaults, "entity_id", "left").select(
        *after.columns, changed.alias("changed")
    )


def restore_defaults(
    customers: DataFrame, backup: DataFrame, scope: DataFrame
) -> DataFrame:
    """Restore in-scope customers' default addresses from the backup, including null values."""
    return set_defaults(customers, filter_scope(backup, "entity_id", scope))


def select_rows(addresses: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the full address rows whose ``entity_id`` is in ``keys``."""
    return _filter_by_keys(addresses, keys.select("entity_id"), "left_semi")


def delete_rows(addresses: DataFrame, keys: DataFrame) -> DataFrame:
    """Delete the addresses whose ``entity_id`` is in ``keys``, which must have no duplicates."""
    return _filter_by_keys(addresses, keys.select("entity_id"), "left_anti")


def delete_by_ids(addresses: DataFrame, ledger: DataFrame) -> DataFrame:
    """Delete every address recorded in the ledger, regardless of owner."""
    return delete_rows(addresses, distinct_keys(ledger, "address_entity_id"))


def delete_superseded(addresses: DataFrame, new: DataFrame) -> DataFrame:
    """Delete all other addresses of the owners in ``new``, even if other customers use them."""
    return delete_rows(
        addresses, delete_rows(get_keys_in_scope(addresses, get_owner_ids(new)), new)
    )


def find_migrated_customers(
    customers: DataFrame, scope: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return the IDs of in-scope customers whose default billing address is in the ledger."""
    scoped_customers = filter_scope(
        customers.select("entity_id", "default_billing"), "entity_id", scope
    )
    migrated = filter_scope(
        scoped_customers,
        "default_billing",
        get_ledger_keys(ledger),
        drawn_from=customers,
    )
    return migrated.select("entity_id")


def find_own_billing_addresses(addresses: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the addresses that are their owner's default billing address."""
    billing_keys = customers.select(
        F.col("default_billing").alias("entity_id"),
        F.col("entity_id").alias("parent_id"),
    )
    return addresses.join(billing_keys, ["entity_id", "parent_id"], "left_semi").select(
        addresses.columns
    )


def find_non_default_addresses(
    addresses: DataFrame,
    customers: DataFrame,
    scope: DataFrame,
    per_customer: bool = False,
    keep: Sequence[str] = ("default_billing",),
) -> DataFrame:
    """Return the key and owner of each address that a purge of ``scope`` would delete.

    By default, an address is retained if any in-scope customer references it in a ``keep``
    column. Following SQL ``NOT IN`` semantics, a single null billing default prevents all
    deletions. With ``per_customer``, each address is compared only with its owner's defaults,
    and only owners without a billing default are skipped.
    """
    address_keys = addresses.select("entity_id", "parent_id")
    scoped_customers = filter_scope(
        customers.select("entity_id", *DEFAULT_ADDRESS_COLUMNS), "entity_id", scope
    )
    if per_customer:
        owners = scoped_customers.filter(F.isnotnull("default_billing"))
        joined = lookup_join(
            address_keys,
            owners.withColumnRenamed("entity_id", "parent_id"),
            "parent_id",
        )
        return joined.filter(all_of(differs("entity_id", c) for c in keep)).select(
            address_keys.columns
        )
    retained_keys = (
        scoped_customers.select(
            F.explode(F.array(*keep)).alias("kept"), "default_billing"
        )
        .filter(F.isnotnull("kept") | F.isnull("default_billing"))
        .select("kept")
    )
    return not_in_subquery(
        filter_scope(address_keys, "parent_id", scope), "entity_id", retained_keys
    )


def purge_non_default(
    addresses: DataFrame,
    customers: DataFrame,
    scope: DataFrame,
    per_customer: bool = False,
    keep: Sequence[str] = ("default_billing",),
) -> DataFrame:
    """Delete the addresses returned by ``find_non_default_addresses``."""
    keys_to_delete = find_non_default_addresses(
        addresses, customers, scope, per_customer, keep
    )
    return delete_rows(addresses, keys_to_delete)


def find_purged_addresses(
    addresses: DataFrame, backup: DataFrame, scope: DataFrame
) -> DataFrame:
    """Return the in-scope backup addresses whose key is missing from the live table."""
    return select_rows(backup, delete_rows(get_keys_in_scope(backup, scope), addresses))


def restore_purged(
    addresses: DataFrame, backup: DataFrame, scope: DataFrame
) -> DataFrame:
    """Reinsert the rows returned by ``find_purged_addresses`` with their original keys."""
    return addresses.unionByName(find_purged_addresses(addresses, backup, scope))


def _filter_by_keys(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join, using a bitmap to avoid shuffling a large table with non-key columns."""
    can_use_bitmap = (
        len(df.columns) > 1 and supports_bitmap(df) and supports_bitmap(keys)
    )
    if can_use_bitmap and not (fits_broadcast(keys) or fits_broadcast(df)):
        if bitmap := KeyBitmap.of(keys):
            return bitmap.join(df, how)
    return df.join(keys, "entity_id", how).select(df.columns)
