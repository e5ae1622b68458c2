"""Reconcile the live tables against the previous run's backups, scope and ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readdress.functions import verdict
from readdress.operators import audits, checks, diff
from readdress.operators.changes import find_own_billing_addresses
from readdress.operators.checksums import compare_buckets, compute_table_checksums
from readdress.operators.counts import summarize_scope_addresses
from readdress.operators.stacking import union_with_label
from readdress.operators.subtotals import counts_by_level, rollup_levels
from readdress.plans import verification
from readdress.plans.publishing import CHECKS
from readdress.queries import sql
from readdress.queries.inputs import sandbox
from readdress.schema import (
    ADDRESS_COLUMNS,
    ADDRESSES,
    CONTACT_COLUMNS,
    CUSTOMERS,
    DEFAULT_ADDRESS_COLUMNS,
    LEDGER,
    BACKUP_ADDRESSES,
    BACKUP_CUSTOMERS,
    SCOPE,
)
from readdress.sources.scratch import new_scratch_path
from readdress.sources.tables import read_tables, write_table

_INCORRECT_DEFAULTS_CTES = f"""
keys AS (SELECT address_entity_id FROM new_address_ids),
offenders AS (
    SELECT entity_id, default_billing, default_shipping,
           (default_billing NOT IN (FROM keys) OR default_shipping NOT IN (FROM keys)) IS TRUE
               AS plain_flagged
    FROM customer_entity
    WHERE {sql.in_scope("entity_id")}
        AND NOT ({sql.logged("default_billing")} AND {sql.logged("default_shipping")}))"""

_DEFAULTS_DIFF_CTE = f"""
compared AS (
    SELECT coalesce(c.entity_id, b.entity_id) AS id,
           {sql.changed("c", "b", ["entity_id", *DEFAULT_ADDRESS_COLUMNS])} <> '' AS differs
    FROM customer_entity c FULL JOIN backup_customer_entity b ON c.entity_id = b.entity_id)"""

_CHANGE_TYPE_EXPR = (
    "if(b.entity_id IS NULL, 'added', if(a.entity_id IS NULL, 'removed', 'changed'))"
)


def verify_migration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verify default addresses and address table growth against the previous run's ledger."""
    previous_run_tables = read_tables(spark, sf_dir, BACKUP_ADDRESSES, LEDGER, SCOPE)
    report = verification.verify_migration(
        sandbox(spark, sf_dir), "verify", *previous_run_tables
    ).table(CHECKS)
    return report.selectExpr(
        "check_name",
        """stack(2,
            'plain', coalesce(figures.plain_offenders, figures.growth), 0L, plain_verdict,
            'strict', coalesce(figures.strict_offenders, figures.growth),
                coalesce(figures.ledger_rows, 0L), strict_verdict
        ) AS (mode, observed, baseline, verdict)""",
    )


VERIFY_MIGRATION_SQL = f"""
WITH {_INCORRECT_DEFAULTS_CTES},
facts AS (
    SELECT {sql.count("plain_flagged")} AS plain, count(*) AS strict,
           (SELECT count(*) FROM customer_address_entity)
               - (SELECT count(*) FROM backup_customer_address_entity) AS growth,
           (SELECT count(*) FROM keys) AS entries
    FROM offenders),
results (check_name, mode, observed, baseline, passed) AS (
    SELECT 'default_addresses', 'plain', plain, 0, plain = 0 FROM facts
    UNION ALL SELECT 'default_addresses', 'strict', strict, 0, strict = 0 FROM facts
    UNION ALL SELECT 'new_addresses_added', 'plain', growth, 0, growth > 0 FROM facts
    UNION ALL SELECT 'new_addresses_added', 'strict', growth, entries, growth = entries FROM facts)
SELECT * EXCLUDE (passed), {sql.verdict("passed")} AS verdict FROM results
"""


def customers_with_incorrect_default_addresses(
    spark: SparkSession, sf_dir: str
) -> DataFrame:
    """Return in-scope customers with a default address that the previous run did not create."""
    tables = read_tables(spark, sf_dir, CUSTOMERS, LEDGER, SCOPE)
    return checks.customers_with_incorrect_default_addresses(*tables)


CUSTOMERS_WITH_INCORRECT_DEFAULT_ADDRESSES_SQL = (
    f"WITH {_INCORRECT_DEFAULTS_CTES} SELECT * FROM offenders"
)


def checksums_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare live default addresses with the backup and a fresh copy, by checksum and by row."""
    customers, backup = read_tables(spark, sf_dir, CUSTOMERS, BACKUP_CUSTOMERS)
    fresh_snapshot = write_table(customers, new_scratch_path(spark, BACKUP_CUSTOMERS))
    tables = {"live": customers, "backup": backup, "fresh": fresh_snapshot}
    snapshots = compute_table_checksums(
        tables, "entity_id", DEFAULT_ADDRESS_COLUMNS
    ).selectExpr(
        "live_checksum",
        """stack(2,
            'backup', backup_checksum, backup_differing, 'fresh', fresh_checksum, fresh_differing
        ) AS (snapshot, snapshot_checksum, differing_customers)""",
    )
    return snapshots.select(
        "snapshot",
        "live_checksum",
        "snapshot_checksum",
        verdict(F.col("live_checksum") == F.col("snapshot_checksum")).alias(
            "checksums_match"
        ),
        "differing_customers",
        verdict(F.col("differing_customers") == 0).alias("strict_match"),
    )


CHECKSUMS_MATCH_SQL = f"""
WITH {_DEFAULTS_DIFF_CTE},
snapshots (snapshot, live, saved, differing) AS (
    SELECT 'backup', ({sql.checksum(CUSTOMERS)}), ({sql.checksum(BACKUP_CUSTOMERS)}),
           (SELECT {sql.count("differs")} FROM compared)
    UNION ALL
    SELECT 'fresh', ({sql.checksum(CUSTOMERS)}), ({sql.checksum(CUSTOMERS)}), 0)
SELECT snapshot, live AS live_checksum, saved AS snapshot_checksum,
       {sql.verdict("live = saved")} AS checksums_match, differing AS differing_customers,
       {sql.verdict("differing = 0")} AS strict_match
FROM snapshots
"""


def bucket_checksums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare default addresses with the backup per bucket of 100 IDs, by checksum and by row."""
    customers, backup = read_tables(spark, sf_dir, CUSTOMERS, BACKUP_CUSTOMERS)
    verdicts = {
        "checksums_match": verdict(F.col("live_checksum") == F.col("backup_checksum")),
        "strict_match": verdict(F.col("differing_rows") == 0),
    }
    buckets = compare_buckets(
        customers, backup, "entity_id", DEFAULT_ADDRESS_COLUMNS, bucket_size=100
    )
    return buckets.withColumns(verdicts).drop("differing_rows")


BUCKET_CHECKSUMS_SQL = f"""
WITH {_DEFAULTS_DIFF_CTE},
buckets AS (
    SELECT {sql.bucket("id", 100)} AS bucket, bool_or(differs) AS differs FROM compared GROUP BY 1)
SELECT bucket, l.text AS live_text, md5(l.text) AS live_checksum, md5(s.text) AS backup_checksum,
       {sql.verdict("l.text = s.text")} AS checksums_match,
       {sql.verdict("NOT differs")} AS strict_match
FROM buckets
LEFT JOIN ({sql.bucket_texts(CUSTOMERS, 100)}) l USING (bucket)
LEFT JOIN ({sql.bucket_texts(BACKUP_CUSTOMERS, 100)}) s USING (bucket)
"""


def counts_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the address table with its backup, by row count and content, in three segments."""
    return diff.compare_segments(
        *read_tables(spark, sf_dir, ADDRESSES, BACKUP_ADDRESSES, SCOPE)
    )


def _segment_sql(segment: str, condition: str) -> str:
    live_query, backup_query = (
        f"FROM {table} WHERE {condition}" for table in (ADDRESSES, BACKUP_ADDRESSES)
    )
    return f"""
    SELECT '{segment}' AS segment,
           (SELECT count(*) {live_query}) AS live_rows, (SELECT count(*) {backup_query}) AS backup_rows,
           (SELECT count(*) FROM ({live_query} EXCEPT {backup_query})) AS only_live,
           (SELECT count(*) FROM ({backup_query} EXCEPT {live_query})) AS only_backup"""


COUNTS_MATCH_SQL = f"""
SELECT segment, live_rows, backup_rows, {sql.verdict("live_rows = backup_rows")} AS counts_match,
       only_live, only_backup, {sql.verdict("only_live + only_backup = 0")} AS strict_match
FROM ({_segment_sql("all", "true")}
      UNION ALL {_segment_sql("in_scope", sql.in_scope("parent_id"))}
      UNION ALL {_segment_sql("no_owner", "parent_id IS NULL")})
"""


def all_have_one_address(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that each in-scope customer has one address, before and after a simulated purge.

    The simulation keeps only each customer's own default billing address.
    """
    customers, addresses, scope = read_tables(
        spark, sf_dir, CUSTOMERS, ADDRESSES, SCOPE
    )
    states = {
        "before": addresses,
        "after": find_own_billing_addresses(addresses, customers),
    }
    results_by_state = {
        state: checks.all_have_one_address(df, scope) for state, df in states.items()
    }
    verdicts = union_with_label("state", results_by_state)
    return verdicts.withColumnRenamed("plain_verdict", "all_have_one_address")


def _address_counts_sql(state: str, table: str) -> str:
    return f"""
SELECT '{state}' AS state, {sql.count("n = 0")} AS with_none, {sql.count("n = 1")} AS with_one,
       {sql.count("n > 1")} AS with_many, {sql.verdict("with_many = 0")} AS all_have_one_address,
       {sql.verdict("with_many + with_none = 0")} AS strict_verdict
FROM (SELECT {sql.owned("scope.entity_id", table)} AS n FROM scope)"""


ALL_HAVE_ONE_ADDRESS_SQL = f"""
WITH {sql.SCOPE},
billed AS (
    SELECT a.* FROM customer_address_entity a
    JOIN customer_entity c ON c.entity_id = parent_id AND default_billing = a.entity_id)
{_address_counts_sql("before", ADDRESSES)} UNION ALL {_address_counts_sql("after", "billed")}
"""


def address_count_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return in-scope IDs with zero or multiple addresses, to diagnose an incomplete purge."""
    address_counts = summarize_scope_addresses(
        *read_tables(spark, sf_dir, ADDRESSES, SCOPE)
    )
    return address_counts.filter(F.col("address_count") != 1)


ADDRESS_COUNT_VIOLATIONS_SQL = f"""
WITH {sql.SCOPE}
SELECT s.entity_id AS parent_id, count(a.entity_id) AS address_count,
       min(a.entity_id) AS first_key, max(a.entity_id) AS last_key
FROM scope s LEFT JOIN customer_address_entity a ON a.parent_id = s.entity_id
GROUP BY s.entity_id HAVING address_count <> 1
"""


def addresses_restored(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the restore check for in-scope customers on the live, restored and backup addresses."""
    scenario_results = checks.evaluate_restore_scenarios(
        *read_tables(spark, sf_dir, ADDRESSES, BACKUP_ADDRESSES, SCOPE)
    )
    return scenario_results.withColumnRenamed("plain_verdict", "addresses_restored")


def _violations_sql(state: str, table: str) -> str:
    return f"""
SELECT '{state}' AS state, {sql.count("m > 0 AND n = 0")} AS plain_violations,
       {sql.count("m <> n")} AS strict_violations,
       {sql.verdict("plain_violations = 0")} AS addresses_restored,
       {sql.verdict("strict_violations = 0")} AS strict_verdict
FROM (SELECT {sql.owned("scope.entity_id", table)} AS m,
             {sql.owned("scope.entity_id", BACKUP_ADDRESSES)} AS n FROM scope)"""


ADDRESSES_RESTORED_SQL = f"""
WITH {sql.SCOPE}, {sql.RESTORED}
{_violations_sql("before", ADDRESSES)}
UNION ALL {_violations_sql("after", "restored")}
UNION ALL {_violations_sql("replaced", BACKUP_ADDRESSES)}
"""


def restore_counts_by_customer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the restore check's joined and actual address counts for each in-scope customer."""
    return checks.restore_counts(
        *read_tables(spark, sf_dir, ADDRESSES, BACKUP_ADDRESSES, SCOPE)
    )


RESTORE_COUNTS_BY_CUSTOMER_SQL = f"""
WITH {sql.SCOPE},
counts AS (
    SELECT entity_id AS parent_id, {sql.owned("scope.entity_id")} AS live_count,
           {sql.owned("scope.entity_id", BACKUP_ADDRESSES)} AS saved_count
    FROM scope)
SELECT *, live_count * greatest(saved_count, 1) AS paired_live,
       live_count * saved_count AS paired_saved, paired_live <> paired_saved AS plain_mismatch,
       live_count <> saved_count AS strict_mismatch
FROM counts WHERE live_count + saved_count > 0
"""


def customer_snapshot_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return customers that differ from the backup, flagging those in scope."""
    return diff.diff_customers(
        *read_tables(spark, sf_dir, CUSTOMERS, BACKUP_CUSTOMERS, SCOPE)
    )


CUSTOMER_SNAPSHOT_DIFF_SQL = f"""
SELECT coalesce(a.entity_id, b.entity_id) AS entity_id, {_CHANGE_TYPE_EXPR} AS change,
       if(change = 'changed', {sql.changed("a", "b", CONTACT_COLUMNS + DEFAULT_ADDRESS_COLUMNS)}, NULL) AS changed_columns,
       b.default_billing AS saved_billing, b.default_shipping AS saved_shipping,
       a.default_billing AS live_billing, a.default_shipping AS live_shipping,
       {sql.in_scope("coalesce(a.entity_id, b.entity_id)")} AS in_scope
FROM customer_entity a FULL JOIN backup_customer_entity b ON a.entity_id = b.entity_id
WHERE changed_columns IS DISTINCT FROM ''
"""


def address_snapshot_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return addresses that differ from the backup, flagging changes the previous run explains."""
    return diff.diff_addresses(
        *read_tables(spark, sf_dir, ADDRESSES, BACKUP_ADDRESSES, SCOPE, LEDGER)
    )


ADDRESS_SNAPSHOT_DIFF_SQL = f"""
SELECT coalesce(a.entity_id, b.entity_id) AS entity_id, {_CHANGE_TYPE_EXPR} AS change,
       if(change = 'changed', {sql.changed("a", "b", ADDRESS_COLUMNS)}, NULL) changed_columns,
       if(a.entity_id IS NULL, b.parent_id, a.parent_id) AS parent_id,
       (b.entity_id IS NULL AND {sql.logged("a.entity_id")})
           OR (a.entity_id IS NULL AND {sql.in_scope("b.parent_id")}) AS explained
FROM customer_address_entity a
FULL JOIN backup_customer_address_entity b ON a.entity_id = b.entity_id
WHERE changed_columns IS DISTINCT FROM ''
"""


def default_pointer_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return default address IDs that are null, dangling or owned by another customer."""
    return audits.default_pointer_audit(
        *read_tables(spark, sf_dir, CUSTOMERS, ADDRESSES)
    )


DEFAULT_POINTER_AUDIT_SQL = """
WITH pointers AS (
    SELECT entity_id, unnest(['billing', 'shipping']) AS role,
           unnest([default_billing, default_shipping]) AS address_id
    FROM customer_entity)
SELECT p.*, if(address_id IS NULL, 'unset', if(a.entity_id IS NULL, 'dangling', 'foreign')) problem,
       parent_id AS owner_id
FROM pointers p LEFT JOIN customer_address_entity a ON a.entity_id = address_id
WHERE parent_id IS DISTINCT FROM p.entity_id
    AND (address_id IS NOT NULL OR p.entity_id IN (SELECT parent_id FROM customer_address_entity))
"""


def orphan_addresses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return orphaned addresses with the number of customers that still reference each one."""
    tables = read_tables(spark, sf_dir, ADDRESSES, CUSTOMERS, BACKUP_CUSTOMERS)
    return audits.orphan_addresses(*tables)


ORPHAN_ADDRESSES_SQL = """
WITH uses AS (
    SELECT entity_id, default_billing AS key FROM customer_entity
    UNION SELECT entity_id, default_shipping FROM customer_entity)
SELECT a.entity_id, parent_id,
       CASE WHEN parent_id IS NULL THEN 'no_owner'
            WHEN parent_id IN (SELECT entity_id FROM backup_customer_entity) THEN 'owner_deleted'
            ELSE 'owner_unknown' END AS reason,
       (SELECT count(*) FROM uses WHERE key = a.entity_id) AS used_by
FROM customer_address_entity a ANTI JOIN customer_entity c ON c.entity_id = parent_id
"""


def ledger_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each ledger key before a rollback uses it to delete an address."""
    tables = read_tables(spark, sf_dir, LEDGER, ADDRESSES, BACKUP_ADDRESSES, SCOPE)
    return audits.ledger_audit(*tables)


LEDGER_AUDIT_SQL = f"""
WITH logged AS (
    SELECT address_entity_id, count(*) AS entries, min(id) AS first_id
    FROM new_address_ids GROUP BY address_entity_id)
SELECT logged.*, parent_id,
       CASE WHEN address_entity_id IN (SELECT entity_id FROM backup_customer_address_entity)
                THEN 'predates_run'
            WHEN entity_id IS NULL THEN 'missing'
            WHEN {sql.in_scope("parent_id")} THEN 'ok' ELSE 'out_of_scope' END AS status
FROM logged LEFT JOIN customer_address_entity ON entity_id = address_entity_id
"""


def address_counts_by_place(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up live and backup address counts by country, region and city, with a grand total."""
    addresses, backup = read_tables(spark, sf_dir, ADDRESSES, BACKUP_ADDRESSES)
    levels = rollup_levels(
        ["total", "country", "region", "city"], ["country_id", "region", "city"]
    )
    counts = counts_by_level({"live_rows": addresses, "backup_rows": backup}, levels)
    return counts.withColumn("growth", F.col("live_rows") - F.col("backup_rows"))


ADDRESS_COUNTS_BY_PLACE_SQL = f"""
SELECT CASE grouping(country_id, region, city)
           WHEN 0 THEN 'city' WHEN 1 THEN 'region' WHEN 3 THEN 'country' ELSE 'total' END AS level,
       country_id, region, city, {sql.count("live")} AS live_rows,
       {sql.count("NOT live")} AS backup_rows, live_rows - backup_rows AS growth
FROM (SELECT *, true AS live FROM customer_address_entity
      UNION ALL SELECT *, false FROM backup_customer_address_entity)
GROUP BY ROLLUP (country_id, region, city)
"""
