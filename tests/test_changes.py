"""Tests for the individual insert, update and delete operators."""

import pytest
from pyspark.sql import functions as F

from readdress.operators import changes
from readdress.operators.feed import accepted_rows, number_addresses
from readdress.schema import DEFAULT_ADDRESS_COLUMNS
from tests.support import to_row_multiset, frame, ids, keys, rows

ADDRESS_OWNER_SCHEMA = "entity_id bigint, parent_id bigint"
CUSTOMER_DEFAULTS_SCHEMA = (
    "entity_id bigint, default_billing bigint, default_shipping bigint"
)


def test_changes_preserve_extra_columns(feed, customers, addresses):
    new_addresses = number_addresses(accepted_rows(feed, customers), addresses)
    inserted = changes.insert_addresses(
        addresses.withColumn("floor", F.lit(3)), new_addresses
    )
    updated = changes.repoint_defaults(
        customers.withColumn("tier", F.lit("gold")), new_addresses
    )
    assert inserted.columns == [*addresses.columns, "floor"]
    assert to_row_multiset(inserted, "floor", "is_active") == {
        (3, 1): 6,
        (None, None): 3,
    }
    assert to_row_multiset(updated, "tier") == {("gold",): 5}


@pytest.mark.parametrize(
    ("scope", "rule", "deleted"),
    [
        pytest.param([1], {}, [11, 12], id="a separate shipping default goes"),
        pytest.param(
            [1], {"keep": DEFAULT_ADDRESS_COLUMNS}, [12], id="unless it is kept too"
        ),
        pytest.param(
            [1, 2], {}, [11, 20], id="another listed customer's default stays"
        ),
        pytest.param(
            [1, 2],
            {"keep": DEFAULT_ADDRESS_COLUMNS},
            [20],
            id="a null shipping default is harmless",
        ),
        pytest.param([1, 3], {}, [], id="one null billing default blocks everything"),
        pytest.param([9], {}, [90], id="an empty keep list keeps nothing"),
        pytest.param(
            [1, 2, 3, 9], {"per_customer": True}, [11, 12, 20], id="owners on their own"
        ),
    ],
)
def test_purge_rules(spark, scope, rule, deleted):
    addresses = frame(
        spark,
        ADDRESS_OWNER_SCHEMA,
        [(10, 1), (11, 1), (12, 1), (20, 2), (30, 3), (90, 9), (0, None)],
    )
    customers = frame(
        spark, CUSTOMER_DEFAULTS_SCHEMA, [(1, 10, 11), (2, 12, None), (3, None, 30)]
    )
    remaining = changes.purge_non_default(
        addresses, customers, ids(spark, *scope, None), **rule
    )
    assert sorted(set(keys(addresses)) - set(keys(remaining))) == deleted


def test_restore_defaults_restores_nulls_only_for_backed_up_customers_in_scope(spark):
    live = frame(
        spark, CUSTOMER_DEFAULTS_SCHEMA, [(1, 16, 16), (2, 17, 17), (3, 18, 18)]
    )
    backup = frame(
        spark, CUSTOMER_DEFAULTS_SCHEMA, [(1, None, 11), (2, 12, 12), (4, 14, 14)]
    )
    restored = changes.restore_defaults(live, backup, ids(spark, 1, 1, 3, 4))
    assert rows(restored) == [(1, None, 11), (2, 17, 17), (3, 18, 18)]


def test_restore_purged_preserves_live_rows_and_is_idempotent(spark):
    live = frame(spark, ADDRESS_OWNER_SCHEMA, [(10, 7)])
    backup = frame(spark, ADDRESS_OWNER_SCHEMA, [(10, 1), (11, 1), (20, 2), (0, None)])
    restored = changes.restore_purged(live, backup, ids(spark, 1, None))
    assert rows(restored) == [(10, 7), (11, 1)]
    assert rows(changes.restore_purged(restored, backup, ids(spark, 1))) == rows(
        restored
    )
