"""Compare a table with its snapshot, row by row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readdress.functions import changed_columns, differs, row_hash, total, verdict
from readdress.operators.bitmaps import KeyBitmap
from readdress.operators.changes import (
    delete_rows,
    get_keys_in_scope,
    get_ledger_keys,
    select_rows,
)
from readdress.operators.membership import add_membership_flag
from readdress.operators.skew import fits_broadcast


def pair_rows(
    current: DataFrame, backup: DataFrame, key: str = "entity_id"
) -> DataFrame:
    """Full outer join on the unique ``key`` into ``live`` and ``saved`` structs, null if absent."""
    backup_rows = _pack_rows(backup.select(current.columns), key, "saved")
    return _pack_rows(current, key, "live").join(backup_rows, key, "full")


def differing_keys(
    current: DataFrame, backup: DataFrame, key: str = "entity_id"
) -> DataFrame:
    """Return the keys whose rows differ, based on two 64-bit hashes of all columns.

    Only keys and hashes are shuffled.
    """

    def hash_rows(df: DataFrame, side: str) -> DataFrame:
        hashes = df.select(
            key, row_hash(current.columns), row_hash(current.columns[::-1])
        )
        return hashes.toDF(key, f"{side}_forwards", f"{side}_backwards")

    is_different = differs("live_forwards", "saved_forwards")
    is_different |= differs("live_backwards", "saved_backwards")
    pairs = hash_rows(current, "live").join(hash_rows(backup, "saved"), key, "full")
    return pairs.filter(is_different).select(key)


def find_differing_pairs(
    current: DataFrame, backup: DataFrame, key: str = "entity_id"
) -> DataFrame:
    """Return the pairs from ``pair_rows`` that differ.

    Both inputs are scanned repeatedly and should be materialized. For large tables, only updated
    rows, found by ``differing_keys``, are shuffled in full. Added and removed rows skip the join.
    """
    backup = backup.select(current.columns)
    is_different = differs("live", "saved")
    is_large = not (fits_broadcast(current) and fits_broadcast(backup))
    if (
        is_large
        and (live_keys := KeyBitmap.of(current, key))
        and (backup_keys := KeyBitmap.of(backup, key))
    ):
        updated_keys = KeyBitmap.of(
            differing_keys(backup_keys.select(current), live_keys.select(backup), key),
            key,
        )
        return (
            pair_rows(updated_keys.select(current), updated_keys.select(backup), key)
            .filter(is_different)
            .unionByName(
                _pack_rows(backup_keys.delete(current), key, "live"),
                allowMissingColumns=True,
            )
            .unionByName(
                _pack_rows(live_keys.delete(backup), key, "saved"),
                allowMissingColumns=True,
            )
        )
    return pair_rows(current, backup, key).filter(is_different)


def diff_rows(
    current: DataFrame, backup: DataFrame, key: str = "entity_id"
) -> DataFrame:
    """Return differing pairs with their ``change`` type and, for updates, ``changed_columns``."""
    change_type = (
        F.when(F.isnull("saved"), "added")
        .when(F.isnull("live"), "removed")
        .otherwise("changed")
    )
    changed_names = changed_columns("live", "saved", current.columns)
    return (
        pair_rows(current, backup, key)
        .filter(differs("live", "saved"))
        .withColumn("change", change_type)
        .withColumn(
            "changed_columns", F.when(F.col("change") == "changed", changed_names)
        )
    )


def diff_customers(
    customers: DataFrame, backup: DataFrame, scope: DataFrame
) -> DataFrame:
    """Return the customers that differ from the backup, flagging those in the run's scope."""
    changes = diff_rows(customers, backup).select(
        "entity_id",
        "change",
        "changed_columns",
        *(
            F.col(f"{side}.default_{role}").alias(f"{side}_{role}")
            for side in ("saved", "live")
            for role in ("billing", "shipping")
        ),
    )
    return add_membership_flag(changes, "entity_id", scope, "in_scope")


def diff_addresses(
    addresses: DataFrame, backup: DataFrame, scope: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Diff addresses against the backup, flagging changes explained by the migration or purge."""
    inserted = get_ledger_keys(ledger).distinct().withColumn("change", F.lit("added"))
    purged = get_keys_in_scope(backup, scope).withColumn("change", F.lit("removed"))
    expected = inserted.union(purged).withColumn("explained", F.lit(True))
    owner_id = F.coalesce("live", "saved")["parent_id"].alias("parent_id")
    return (
        diff_rows(addresses, backup)
        .select("entity_id", "change", "changed_columns", owner_id)
        .join(expected, ["entity_id", "change"], "left")
        .fillna({"explained": False})
    )


def compare_segments(
    addresses: DataFrame, backup: DataFrame, scope: DataFrame
) -> DataFrame:
    """Compare counts and content for all addresses, those in scope, and those without an owner."""
    unpivoted = pair_rows(addresses, backup).select(
        differs("live", "saved").alias("unmatched"),
        F.expr(
            "stack(2, true, live.entity_id, live.parent_id,"
            " false, saved.entity_id, saved.parent_id)"
        ).alias("is_live", "key", "entity_id"),
    )
    is_live = F.col("is_live")
    is_unmatched = F.col("unmatched")
    metrics = {
        "live_rows": is_live,
        "backup_rows": ~is_live,
        "only_live": is_live & is_unmatched,
        "only_backup": ~is_live & is_unmatched,
    }
    owner_counts = (
        unpivoted.filter(F.isnotnull("key"))
        .groupBy("entity_id")
        .agg(
            *(F.count_if(condition).alias(name) for name, condition in metrics.items())
        )
    )
    segments = {
        "all": None,
        "in_scope": F.col("in_scope"),
        "no_owner": F.isnull("entity_id"),
    }
    segment_structs = [
        F.struct(
            F.lit(segment).alias("segment"),
            *(total(m, condition).alias(m) for m in metrics),
        )
        for segment, condition in segments.items()
    ]
    return (
        add_membership_flag(owner_counts, "entity_id", scope, "in_scope")
        .agg(F.array(*segment_structs).alias("segments"))
        .select(F.inline("segments"))
        .select(
            "segment",
            "live_rows",
            "backup_rows",
            verdict(F.col("live_rows") == F.col("backup_rows")).alias("counts_match"),
            "only_live",
            "only_backup",
            verdict(F.col("only_live") + F.col("only_backup") == 0).alias(
                "strict_match"
            ),
        )
    )


def plan_reset(addresses: DataFrame, backup: DataFrame, scope: DataFrame) -> DataFrame:
    """Return the changes needed to reset in-scope addresses to the backup.

    An address is included if its live or backup owner is in scope. Each change has an ``action``
    and the full backup row, or the live row for a delete.
    """
    scoped_keys = get_keys_in_scope(addresses, scope).union(
        get_keys_in_scope(backup, scope)
    )
    action = (
        F.when(F.isnull("live"), "insert")
        .when(F.isnull("saved"), "delete")
        .otherwise("update")
    )
    return (
        pair_rows(select_rows(addresses, scoped_keys), select_rows(backup, scoped_keys))
        .filter(differs("live", "saved"))
        .select(action.alias("action"), F.coalesce("saved", "live").alias("row"))
        .select("action", "row.*")
    )


def apply_reset(addresses: DataFrame, plan: DataFrame) -> DataFrame:
    """Apply the inserts, updates and deletes from ``plan_reset`` to the address table."""
    upserts = plan.filter(F.col("action") != "delete").drop("action")
    return delete_rows(addresses, plan).unionByName(upserts)


def _pack_rows(df: DataFrame, key: str, output_col: str) -> DataFrame:
    return df.select(key, F.struct("*").alias(output_col))
