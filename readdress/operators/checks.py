"""Reconciliation checks.

Each check returns a single-row DataFrame of metrics followed by ``plain_verdict`` and
``strict_verdict``, each ``'True'`` or ``'False'``. The plain verdict is the conventional quick
check. The strict verdict covers the cases it misses and determines whether to publish.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readdress.functions import any_of, differs, null_cells, row_hash, total, verdict
from readdress.operators.changes import get_ledger_keys, select_rows
from readdress.operators.checksums import compare_buckets
from readdress.operators.counts import (
    compute_left_join_counts,
    row_count,
    summarize_scope_addresses,
)
from readdress.operators.diff import pair_rows
from readdress.operators.membership import filter_scope, add_membership_flags, not_in
from readdress.operators.stacking import union_with_label
from readdress.schema import DEFAULT_ADDRESS_COLUMNS

VERDICT_COLUMNS = ("plain_verdict", "strict_verdict")


def content_totals(columns: Sequence[str]) -> list[Column]:
    """Return aggregates for the row count (``rows``) and the sum of row hashes (``hashes``)."""
    hash_sum = total(row_hash(columns).cast("decimal(20,0)"))
    return [F.count("*").alias("rows"), hash_sum.alias("hashes")]


def counts_match(current: DataFrame, backup: DataFrame) -> DataFrame:
    """Check that row counts match (plain) and that row hash sums also match (strict).

    Scans each table once without shuffling its rows. Use ``rows_match`` to compare by key.
    """
    live_totals = current.agg(*content_totals(current.columns))
    return totals_match_backup(live_totals, backup.select(current.columns))


def totals_match_backup(live_totals: DataFrame, backup: DataFrame) -> DataFrame:
    """Run the ``counts_match`` check using precomputed ``content_totals`` for the live table."""
    return compare_totals(live_totals, backup.agg(*content_totals(backup.columns)))


def compare_totals(live_totals: DataFrame, backup: DataFrame) -> DataFrame:
    """Run the ``counts_match`` check using one row of ``content_totals`` for each table."""
    combined = union_with_label("live", {True: live_totals, False: backup})
    metrics = combined.selectExpr(
        "sum(if(live, rows, 0)) AS live_rows",
        "sum(if(live, 0, rows)) AS backup_rows",
        "min(hashes) = max(hashes) AS same_hash",
    )
    same_count = F.col("live_rows") == F.col("backup_rows")
    return _with_verdicts(metrics, same_count, same_count & F.col("same_hash")).drop(
        "same_hash"
    )


def rows_match(
    current: DataFrame, backup: DataFrame, only: DataFrame | None = None
) -> DataFrame:
    """Check that row counts match (plain) and each row occurs equally often in both (strict).

    Rows are compared by a 64-bit hash of all columns, so only keys and hashes are shuffled.
    For a partial backup, ``only`` lists the keys of ``current`` that it should contain.
    """
    hash_col = row_hash(current.columns).alias("hash")
    live_hashes = current.select(
        "entity_id", hash_col, F.lit(True).alias("live"), F.lit(0).alias("nulls")
    )
    backup_hashes = backup.select(
        "entity_id", hash_col, F.lit(False), null_cells(backup.columns)
    )
    row_counts = (
        (live_hashes if only is None else select_rows(live_hashes, only))
        .union(backup_hashes)
        .groupBy("entity_id", "hash")
        .agg(
            F.count_if("live").alias("live"),
            F.count_if(~F.col("live")).alias("saved"),
            F.sum("nulls").alias("nulls"),
        )
    )
    metrics = row_counts.agg(
        total("live").alias("live_rows"),
        total("saved").alias("backup_rows"),
        F.max(F.when(F.col("saved") > 0, F.col("entity_id"))).alias("backup_max_key"),
        total("nulls").alias("backup_null_values"),
        total(F.abs(F.col("live") - F.col("saved"))).alias("differing_rows"),
    )
    same_count = F.col("live_rows") == F.col("backup_rows")
    return _with_verdicts(metrics, same_count, F.col("differing_rows") == 0)


def checksums_match(customers: DataFrame, backup: DataFrame) -> DataFrame:
    """Check that default address checksums exist and match (plain) and values match (strict).

    The checksum skips customers with a null default and cannot distinguish (1, 23) from (12, 3).
    """
    metrics = compare_buckets(
        customers, backup, "entity_id", DEFAULT_ADDRESS_COLUMNS
    ).agg(
        F.count("live_checksum").alias("digested_buckets"),
        F.count_if(differs("live_checksum", "backup_checksum")).alias(
            "differing_buckets"
        ),
        total("differing_rows").alias("differing_customers"),
    )
    plain = (F.col("digested_buckets") > 0) & (F.col("differing_buckets") == 0)
    return _with_verdicts(metrics, plain, F.col("differing_customers") == 0)


def customers_with_incorrect_default_addresses(
    customers: DataFrame, ledger: DataFrame, scope: DataFrame
) -> DataFrame:
    """Return in-scope customers with a default address that is null or not in the ledger.

    ``plain_flagged`` marks those also detected by ``NOT IN``, which misses null defaults.
    """
    keys = get_ledger_keys(ledger)
    flags = {default: f"{default}_logged" for default in DEFAULT_ADDRESS_COLUMNS}
    scoped_customers = filter_scope(
        customers.select("entity_id", *DEFAULT_ADDRESS_COLUMNS), "entity_id", scope
    )
    flagged = add_membership_flags(scoped_customers, flags, keys, drawn_from=customers)
    plain = any_of(not_in(default, flag, keys) for default, flag in flags.items())
    strict = any_of(~F.col(flag) for flag in flags.values())
    return flagged.filter(strict).select(
        "entity_id", *DEFAULT_ADDRESS_COLUMNS, plain.alias("plain_flagged")
    )


def default_addresses(violations: DataFrame) -> DataFrame:
    """Check that ``customers_with_incorrect_default_addresses`` found no violations, per mode."""
    metrics = violations.agg(
        F.count_if("plain_flagged").alias("plain_offenders"),
        F.count("*").alias("strict_offenders"),
    )
    return _with_verdicts(
        metrics, F.col("plain_offenders") == 0, F.col("strict_offenders") == 0
    )


def new_addresses_added(
    addresses: DataFrame, backup: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Check that the address table grew (plain) and its growth equals the ledger size (strict)."""
    metrics = row_count(addresses).select(
        (F.col("row_count") - row_count(backup).scalar()).alias("growth"),
        row_count(ledger).scalar().alias("ledger_rows"),
    )
    return _with_verdicts(
        metrics, F.col("growth") > 0, F.col("growth") == F.col("ledger_rows")
    )


def all_have_one_address(addresses: DataFrame, scope: DataFrame) -> DataFrame:
    """Check that each in-scope customer has at most one address (plain) or exactly one (strict)."""
    address_count = F.col("address_count")
    metrics = summarize_scope_addresses(addresses, scope).agg(
        F.count_if(address_count == 0).alias("with_none"),
        F.count_if(address_count == 1).alias("with_one"),
        F.count_if(address_count > 1).alias("with_many"),
    )
    plain = F.col("with_many") == 0
    return _with_verdicts(metrics, plain, plain & (F.col("with_none") == 0))


def restore_counts(
    addresses: DataFrame, backup: DataFrame, scope: DataFrame
) -> DataFrame:
    """Return the counts and mismatch flags used by ``addresses_restored``, per in-scope owner.

    Joining live to backup addresses inflates both counts equally, so the plain check only detects
    owners who have live addresses but none in the backup.
    """
    counts = compute_left_join_counts(addresses, backup, "parent_id")
    live_count = F.col("live_count")
    backup_count = F.col("saved_count")
    return filter_scope(counts, "parent_id", scope, spread_by="parent_id").withColumns(
        {
            "plain_mismatch": (live_count > 0) & (backup_count == 0),
            "strict_mismatch": live_count != backup_count,
        }
    )


def addresses_restored(
    addresses: DataFrame, backup: DataFrame, scope: DataFrame
) -> DataFrame:
    """Check that joined counts (plain) and actual counts (strict) match for each in-scope owner."""
    metrics = restore_counts(addresses, backup, scope).agg(
        F.count_if("plain_mismatch").alias("plain_violations"),
        F.count_if("strict_mismatch").alias("strict_violations"),
    )
    return _with_verdicts(
        metrics, F.col("plain_violations") == 0, F.col("strict_violations") == 0
    )


def evaluate_restore_scenarios(
    addresses: DataFrame, backup: DataFrame, scope: DataFrame
) -> DataFrame:
    """Evaluate ``addresses_restored`` for three scenarios, scanning each table once.

    ``state`` identifies the scenario: the current table (``before``), the table with missing
    in-scope addresses restored (``after``), or a full restore from the backup (``replaced``).
    """
    unpivoted = pair_rows(
        addresses.select("entity_id", "parent_id"), backup
    ).selectExpr(
        "stack(2, live.parent_id, 1, 0, 0, saved.parent_id, 0, 1, int(live IS NULL))"
        " AS (entity_id, live, saved, missing)"
    )
    owner_counts = unpivoted.groupBy("entity_id").agg(
        *(F.sum(c).alias(c) for c in unpivoted.columns[1:])
    )
    live_count = F.col("live")
    backup_count = F.col("saved")
    counts_by_state = {
        "before": live_count,
        "after": live_count + F.col("missing"),
        "replaced": backup_count,
    }
    state_structs = (
        F.struct(
            F.lit(state).alias("state"),
            F.count_if((address_count > 0) & (backup_count == 0)).alias(
                "plain_violations"
            ),
            F.count_if(address_count != backup_count).alias("strict_violations"),
        )
        for state, address_count in counts_by_state.items()
    )
    metrics = filter_scope(owner_counts, "entity_id", scope).agg(
        F.array(*state_structs).alias("states")
    )
    passed = (F.col(f"{mode}_violations") == 0 for mode in ("plain", "strict"))
    return _with_verdicts(metrics.select(F.inline("states")), *passed)


def no_violations(violations: DataFrame) -> DataFrame:
    """Check that ``violations`` is empty (both modes)."""
    passed = F.col("violations") == 0
    return _with_verdicts(row_count(violations).toDF("violations"), passed, passed)


def row_count_changed(
    after: DataFrame, before: DataFrame, expected_growth: int | Column = 0
) -> DataFrame:
    """Check that the row count changed by exactly ``expected_growth`` (both modes)."""
    growth = (F.col("row_count") - row_count(before).scalar()).alias("growth")
    metrics = row_count(after).select(
        growth, F.lit(expected_growth).alias("expected_growth")
    )
    passed = F.col("growth") == F.col("expected_growth")
    return _with_verdicts(metrics, passed, passed)


def defaults_applied(customers: DataFrame, defaults: DataFrame) -> DataFrame:
    """Check that the customers in ``defaults`` have the expected default addresses (both modes)."""
    expected = defaults.select(
        "entity_id", F.struct(*DEFAULT_ADDRESS_COLUMNS).alias("wanted")
    )
    joined = customers.select("entity_id", *DEFAULT_ADDRESS_COLUMNS).join(
        expected, "entity_id"
    )
    return no_violations(
        joined.filter(differs(F.struct(*DEFAULT_ADDRESS_COLUMNS), "wanted"))
    )


def build_check_report(checks: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per check with ``check_name``, both verdicts and a ``figures`` metrics map."""

    def summarize_check(check: DataFrame) -> DataFrame:
        map_entries = (
            f"'{name}', bigint({name})"
            for name in check.columns
            if name not in VERDICT_COLUMNS
        )
        return check.selectExpr(
            *VERDICT_COLUMNS, f"map({', '.join(map_entries)}) AS figures"
        )

    return union_with_label(
        "check_name", {name: summarize_check(check) for name, check in checks.items()}
    )


def _with_verdicts(metrics: DataFrame, plain: Column, strict: Column) -> DataFrame:
    return metrics.withColumns(
        {"plain_verdict": verdict(plain), "strict_verdict": verdict(strict)}
    )
