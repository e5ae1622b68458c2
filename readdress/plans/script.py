"""Write a migration as a MySQL transaction script, for an administrator to review and run.

Use this when the job is not allowed to connect to the shop's database. Keys are auto-generated by
the database, so the script logs each one after its insert. The ledger table is created before the
transaction starts because ``CREATE TABLE`` causes an implicit commit.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readdress.errors import ChecksFailedError
from readdress.functions import total
from readdress.operators.feed import accepted_rows, with_country
from readdress.operators.keys import assign_ids
from readdress.schema import (
    ADDRESSES,
    CUSTOMERS,
    DEFAULT_COUNTRY,
    DEFAULT_ADDRESS_COLUMNS,
    LEDGER,
    SUPPLIED_COLUMNS,
)
from readdress.sources.tables import write_scope

_NEW_KEY = "@new_address_id"

_SCRIPT_HEADER = """\
SET NAMES utf8mb4;
CREATE TABLE {ledger} (id BIGINT AUTO_INCREMENT PRIMARY KEY, address_entity_id BIGINT NOT NULL);
SET SESSION TRANSACTION ISOLATION LEVEL REPEATABLE READ;
START TRANSACTION;
"""

_SCRIPT_FOOTER = """\
-- Nothing is final yet. Run the first of these lines to keep the changes, the second to drop them.
-- COMMIT;
-- ROLLBACK;"""


def migration_statements(
    feed: DataFrame,
    customer_lookup: DataFrame,
    database: str,
    country_id: str = DEFAULT_COUNTRY,
) -> DataFrame:
    """Return ``parent_id``, ``position`` (feed order), ``insert_sql`` and ``update_sql`` per customer."""
    accepted = with_country(accepted_rows(feed, customer_lookup), country_id)
    new_addresses = accepted.withColumnRenamed("customer_id", "parent_id").select(
        "src_order", *SUPPLIED_COLUMNS
    )
    customer_id = F.col("parent_id").cast("string")
    values = F.concat_ws(", ", customer_id, *map(_text, SUPPLIED_COLUMNS[1:]))
    insert_prefix = f"INSERT INTO {qualified(database, ADDRESSES)} ({', '.join(SUPPLIED_COLUMNS)}) VALUES ("
    assignments = ", ".join(f"{name} = {_NEW_KEY}" for name in DEFAULT_ADDRESS_COLUMNS)
    update_prefix = (
        f"UPDATE {qualified(database, CUSTOMERS)} SET {assignments} WHERE entity_id = "
    )
    return assign_ids(new_addresses, 1, "src_order", name="position").select(
        "parent_id",
        "position",
        F.concat(F.lit(insert_prefix), values, F.lit(");")).alias("insert_sql"),
        F.concat(F.lit(update_prefix), customer_id, F.lit(";")).alias("update_sql"),
    )


def write_migration_script(
    feed: DataFrame,
    customer_lookup: DataFrame,
    database: str,
    output_dir: str,
    country_id: str = DEFAULT_COUNTRY,
) -> DataFrame:
    """Write the migration script and its scope, and return the per-customer statements.

    The script goes to ``output_dir/script`` and the customer ids to ``output_dir/scope``.
    ``customer_lookup`` must have one row per customer. Run the part files in filename order on a
    single connection. Raises ``ChecksFailedError`` if their total size is not the expected size.
    """
    spark = feed.sparkSession
    ledger_table = qualified(database, LEDGER)
    statements = migration_statements(feed, customer_lookup, database, country_id)
    log_key_sql = F.lit(
        f"SET {_NEW_KEY} = LAST_INSERT_ID();\n"
        f"INSERT INTO {ledger_table} (address_entity_id) VALUES ({_NEW_KEY});"
    )
    customer_sql = F.concat_ws(
        "\n", "insert_sql", log_key_sql, "update_sql", F.lit("")
    ).alias("statement")
    header_and_footer = [
        (0, _SCRIPT_HEADER.format(ledger=ledger_table)),
        (2**63 - 1, _SCRIPT_FOOTER),
    ]
    script = statements.select("position", customer_sql)
    for position, text in header_and_footer:
        script = script.union(spark.range(1).select(F.lit(position), F.lit(text)))
    write_script(script, f"{output_dir}/script")
    write_scope(customer_lookup, f"{output_dir}/scope")
    return statements


def write_script(script: DataFrame, path: str) -> None:
    """Write newline-terminated statements in ``position`` order and verify the written byte count."""
    script.orderBy("position").select("statement").write.text(path)
    bytes_written = (
        script.sparkSession.read.format("binaryFile").load(path).agg(total("length"))
    )
    if (
        bytes_written.first()[0]
        != script.agg(total(F.octet_length("statement") + 1)).first()[0]
    ):
        raise ChecksFailedError(["script_complete"])


def qualified(database: str, table: str) -> str:
    """Return the fully qualified table name, quoting the database name if necessary."""
    is_plain_identifier = re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", database)
    return (
        f"{database}.{table}"
        if is_plain_identifier
        else f"`{database.replace('`', '``')}`.{table}"
    )


def _text(column: str) -> Column:
    """Format a column as an escaped MySQL string literal, or ``NULL``."""
    escaped = F.regexp_replace(column, r'(["\\])', "$1$1")
    return F.coalesce(F.concat(F.lit('"'), escaped, F.lit('"')), F.lit("NULL"))
