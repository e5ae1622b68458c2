"""DuckDB SQL fragments shared by the ``*_SQL`` statements."""

from collections.abc import Sequence


def number(expr: str) -> str:
    """Build an expression that parses a string as a 64-bit ID, yielding null if invalid."""
    return (
        f"CASE WHEN regexp_full_match({expr}, '[[:space:]]*[+-]?[0-9]+[[:space:]]*')"
        f" THEN TRY_CAST(regexp_extract({expr}, '[+-]?[0-9]+') AS BIGINT) END"
    )


def value(expr: str) -> str:
    """Build an expression that converts empty and 'NULL' strings to null."""
    return f"nullif(nullif({expr}, ''), 'NULL')"


def values(*columns: str) -> str:
    """Build a select list that applies ``value`` to each column, preserving its name."""
    return ", ".join(f"{value(column)} AS {column}" for column in columns)


def normalize_text(expr: str) -> str:
    """Build an expression that lowercases a string and trims spaces, yielding '' if missing."""
    return f"trim(lower(coalesce({value(expr)}, '')), ' ')"


def verdict(condition: str) -> str:
    """Build an expression that formats the condition as 'True' or 'False'."""
    return f"if({condition}, 'True', 'False')"


def count(condition: str) -> str:
    """Build an aggregate that counts the rows matching the condition."""
    return f"count(*) FILTER ({condition})"


def in_scope(key: str) -> str:
    """Build a predicate that checks whether the customer ID is in scope; never yields null."""
    return f"coalesce({key} IN (SELECT entity_id FROM customer_scope), false)"


def logged(key: str) -> str:
    """Build a predicate that checks whether the key is in the ledger; never yields null."""
    return f"coalesce({key} IN (SELECT address_entity_id FROM new_address_ids), false)"


def owned(customer_id: str, table: str = "customer_address_entity") -> str:
    """Build a scalar subquery that counts the customer's addresses in the table."""
    return f"(SELECT count(*) FROM {table} held WHERE held.parent_id = {customer_id})"


def bucket(key: str, bucket_size: int) -> str:
    """Build an expression for the bucket index, ``floor(key / bucket_size)``."""
    return f"({key} // {bucket_size} - ({key} % {bucket_size} < 0)::INT)"


def changed(left_alias: str, right_alias: str, columns: Sequence[str]) -> str:
    """Build an expression that lists the columns differing between two rows, or '' if none do."""
    diff_exprs = (
        f"if({left_alias}.{c} IS DISTINCT FROM {right_alias}.{c}, '{c}', NULL)"
        for c in columns
    )
    return f"concat_ws(',', {', '.join(diff_exprs)})"


def id_list(table: str, key: str, separator: str) -> str:
    """Build a query that returns one sorted, delimited ID list per bucket of 1,000 IDs."""
    return f"""
    SELECT {bucket(key, 1000)} AS block, count(*) AS id_count,
           string_agg({key}::VARCHAR, '{separator}' ORDER BY {key}) AS id_list
    FROM {table} GROUP BY block"""


def bucket_texts(customers: str, bucket_size: int) -> str:
    """Build a query that concatenates default address IDs per bucket of customer IDs."""
    return f"""
    SELECT {bucket("entity_id", bucket_size)} AS bucket,
           string_agg(default_billing::VARCHAR || default_shipping, ',' ORDER BY entity_id) AS text
    FROM {customers} GROUP BY bucket"""


def checksum(customers: str, levels: int = 0, fan_in: int = 1) -> str:
    """Build a query for the hash tree checksum of the customers' default address IDs.

    ``levels`` is the number of intermediate levels between the leaf buckets and the root.
    """
    digests_expr = "string_agg(md5(text), ',' ORDER BY bucket)"
    nodes_query = bucket_texts(customers, 1000)
    for _ in range(levels):
        parents_query = f"SELECT {bucket('bucket', fan_in)}, {digests_expr} FROM ({nodes_query}) GROUP BY 1"
        nodes_query = f"FROM ({parents_query}) AS level(bucket, text)"
    return f"SELECT md5({digests_expr}) AS checksum FROM ({nodes_query})"


MAX_ADDRESS_KEY = "(SELECT coalesce(max(entity_id), 0) FROM customer_address_entity)"

IS_COMPLETE = "firstname IS NOT NULL AND lastname IS NOT NULL AND telephone IS NOT NULL"

SCOPE = "scope AS (SELECT DISTINCT entity_id FROM customer_scope WHERE entity_id IS NOT NULL)"

FEED = f"""
feed AS (
    SELECT src_order, {number("buyer_id")} AS customer_id,
           {values("street", "city", "postcode", "buyer_phone")}, buyer_id, submitted_at
    FROM address_feed),
firsts AS (
    SELECT * FROM feed WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY src_order) = 1)"""

SESSIONS = """
timed AS (
    SELECT src_order, customer_id, submitted_at,
           submitted_at > INTERVAL 30 MINUTES + lag(submitted_at)
               OVER (PARTITION BY customer_id ORDER BY submitted_at) AS after_pause,
           submitted_at + INTERVAL 2 HOURS <= max(submitted_at) OVER (ORDER BY src_order) AS is_late
    FROM feed WHERE customer_id IS NOT NULL AND submitted_at IS NOT NULL),
in_sessions AS (
    SELECT *, count(*) FILTER (after_pause)
               OVER (PARTITION BY customer_id ORDER BY submitted_at) AS session
    FROM timed)"""

CONTACTS = f"""
contacts AS (
    SELECT entity_id AS customer_id, {values("firstname", "lastname", "phone_number")}
    FROM customer_entity)"""

EXPORTED = f"""
exported AS (
    SELECT {number("entity_id")} AS customer_id, src_order AS export_order,
           {values("firstname", "lastname", "phone_number")}
    FROM customer_export WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY src_order DESC) = 1)"""


def new_addresses(lookup_table: str) -> str:
    """Build the ``found`` and ``new`` CTEs.

    ``found`` joins each buyer's first feed row to ``lookup_table``, and ``new`` holds the
    addresses to insert for those buyers.
    """
    return f"""
found AS (
    SELECT *, coalesce(phone_number, buyer_phone) AS telephone
    FROM firsts JOIN {lookup_table} USING (customer_id)),
new AS (
    SELECT {MAX_ADDRESS_KEY} + row_number() OVER (ORDER BY src_order) AS entity_id,
           customer_id AS parent_id, street, city, postcode, 'AR' AS country_id,
           firstname, lastname, telephone,
           row_number() OVER (ORDER BY src_order) AS ledger_id, src_order
    FROM found WHERE {IS_COMPLETE})"""


MIGRATION = f"{FEED}, {CONTACTS}, {new_addresses('contacts')}"

RESTORED = f"""
restored AS (
    SELECT *, false AS was_missing FROM customer_address_entity
    UNION ALL
    SELECT *, true FROM backup_customer_address_entity ANTI JOIN customer_address_entity
        USING (entity_id) WHERE {in_scope("parent_id")})"""

ROLLED_BACK = f"""
rolled_back AS (
    SELECT c.* REPLACE (
               if(b.entity_id IS NULL, c.default_billing, b.default_billing) AS default_billing,
               if(b.entity_id IS NULL, c.default_shipping, b.default_shipping) AS default_shipping),
           b.entity_id IS NOT NULL AS was_saved
    FROM customer_entity c
    LEFT JOIN (SELECT * FROM backup_customer_entity WHERE {in_scope("entity_id")}) b
        ON b.entity_id = c.entity_id)"""
