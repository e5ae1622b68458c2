"""Read source CSV files, and export tables, id lists and scripts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readdress.functions import parse_id
from readdress.operators.feed import build_customer_lookup
from readdress.plans import script, transfer, undo_scripts
from readdress.queries import sql
from readdress.schema import (
    ADDRESS_COLUMNS,
    ADDRESSES,
    BOM,
    CONTACT_COLUMNS,
    EXPORT,
    EXPORT_FILES,
    FEED,
    FEED_FILES,
    LEDGER,
    SCOPE,
    SUPPLIED_COLUMNS,
)
from readdress.sources import delimited, tables
from readdress.sources.archive import unpack_archive
from readdress.sources.csv_export import export_csv, read_exported_csv
from readdress.sources.scratch import new_scratch_path
from readdress.sources.tables import read_table, read_tables


def read_address_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the feed files, mapping columns by header name and numbering records per file."""
    input_dir = unpack_archive(read_table(spark, sf_dir, FEED_FILES))
    return transfer.load_feed(
        spark, input_dir, new_scratch_path(spark, "reports")
    ).drop("src_order")


def read_customer_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the customer export files and deduplicate them, keeping each customer's last record."""
    input_dir = unpack_archive(read_table(spark, sf_dir, EXPORT_FILES))
    lookup = transfer.load_customer_export(
        spark, input_dir, new_scratch_path(spark, "reports")
    )
    return lookup.select("entity_id", *CONTACT_COLUMNS, "file_name", "records")


def validate_feed_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the header status and record structure of each feed file."""
    archive = read_table(spark, sf_dir, FEED_FILES)
    report = delimited.read_address_feed(spark, unpack_archive(archive)).file_report()
    bom_flags = archive.select(
        "file_name", F.col("content").startswith(BOM).alias("has_bom")
    )
    return bom_flags.join(report, "file_name")


def export_addresses_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the address table as CSV and return the rows read back from the export."""
    addresses = read_table(spark, sf_dir, ADDRESSES)
    output_dir = new_scratch_path(spark, "export")
    export_csv(addresses, output_dir)
    return read_exported_csv(spark, output_dir, addresses.schema)


_NON_STRING_COLUMNS = """
    entity_id parent_id created_at updated_at is_active region_id vat_is_valid vat_request_success
""".split()

EXPORT_ADDRESSES_CSV_SQL = f"""
SELECT * REPLACE ({sql.values(*(name for name in ADDRESS_COLUMNS if name not in _NON_STRING_COLUMNS))})
FROM customer_address_entity
"""


def write_scope(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save the ids of all exported customers as a scope and return the stored scope."""
    customer_ids = read_table(spark, sf_dir, EXPORT).select(
        parse_id("entity_id").alias("entity_id")
    )
    return tables.write_scope(customer_ids, new_scratch_path(spark, SCOPE))


WRITE_SCOPE_SQL = f"WITH {sql.EXPORTED} SELECT customer_id AS entity_id FROM exported"


def export_id_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the ledger's keys and the scope's ids as delimited lists, one block of ids per row."""
    ledger, scope = read_tables(spark, sf_dir, LEDGER, SCOPE)
    return transfer.export_id_lists(ledger, scope, new_scratch_path(spark, "id_lists"))


EXPORT_ID_LISTS_SQL = f"""
WITH {sql.SCOPE}
SELECT 'ledger' AS kind, * FROM ({sql.id_list(LEDGER, "address_entity_id", ",")})
UNION ALL
SELECT 'scope', * FROM ({sql.id_list("scope", "entity_id", ", ")})
"""


def write_migration_script(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the migration as a transaction script and return each customer's INSERT and UPDATE."""
    feed, export = read_tables(spark, sf_dir, FEED, EXPORT)
    output_dir = new_scratch_path(spark, "script")
    return script.write_migration_script(
        feed, build_customer_lookup(export), "shop", output_dir
    )


_LITERALS = ", ".join(
    rf"""coalesce('"' || replace(replace({name}, '\', '\\'), '"', '""') || '"', 'NULL')"""
    for name in SUPPLIED_COLUMNS[1:]
)

WRITE_MIGRATION_SCRIPT_SQL = f"""
WITH {sql.FEED}, {sql.EXPORTED}, {sql.new_addresses("exported")}
SELECT parent_id, ledger_id AS position,
       'INSERT INTO shop.customer_address_entity (parent_id, street, city, postcode, country_id, '
           || 'firstname, lastname, telephone) VALUES ('
           || concat_ws(', ', parent_id, {_LITERALS}) || ');' AS insert_sql,
       'UPDATE shop.customer_entity SET default_billing = @new_address_id, '
           || 'default_shipping = @new_address_id WHERE entity_id = ' || parent_id || ';' update_sql
FROM new
"""


def write_undo_scripts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the backup, check, rollback and cleanup scripts and return all but the checks."""
    scope = read_table(spark, sf_dir, EXPORT).select(
        parse_id("entity_id").alias("entity_id")
    )
    statements = undo_scripts.write_undo_scripts(
        scope, "shop", new_scratch_path(spark, "undo_scripts")
    )
    return statements.filter(F.col("script").isin(*undo_scripts.MUTATING_SCRIPTS))


WRITE_UNDO_SCRIPTS_SQL = f"""
WITH {sql.EXPORTED},
lists AS (
    SELECT nth // 1000 + 1 AS position, string_agg(customer_id, ', ' ORDER BY customer_id) AS ids
    FROM (SELECT customer_id, row_number() OVER (ORDER BY customer_id) - 1 AS nth FROM exported)
    GROUP BY position),
live(position, name) AS (VALUES (1, 'customer_entity'), (2, 'customer_address_entity'))
SELECT 'backup' AS script, position,
       printf('CREATE TABLE shop.backup_%s AS SELECT * FROM shop.%s;', name, name) AS statement
FROM live
UNION ALL
SELECT 'rollback', position,
       'UPDATE shop.customer_entity c JOIN shop.backup_customer_entity b'
           || ' ON c.entity_id = b.entity_id SET c.default_billing = b.default_billing,'
           || ' c.default_shipping = b.default_shipping WHERE c.entity_id IN (' || ids || ');'
FROM lists
UNION ALL
SELECT 'rollback', count(*) + 1,
       'DELETE FROM shop.customer_address_entity'
           || ' WHERE entity_id IN (SELECT address_entity_id FROM shop.new_address_ids);'
FROM lists
UNION ALL SELECT 'cleanup', 1, 'DROP TABLE shop.new_address_ids;'
UNION ALL SELECT 'cleanup', position + 1, printf('DROP TABLE shop.backup_%s;', name) FROM live
"""
