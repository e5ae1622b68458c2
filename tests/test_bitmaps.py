"""Test that bitmap filters select and delete rows by key like a join, without shuffling them."""

import pytest

from readdress.operators import bitmaps
from readdress.operators.changes import delete_rows, select_rows
from tests.support import (
    to_row_multiset,
    frame,
    ids,
    keys,
    physical_plan,
    create_wide_table,
    measure_shuffle_bytes,
)


@pytest.mark.parametrize("fits", [True, False])
def test_bitmap_filter_and_join_fallback_return_same_rows(outgrown, monkeypatch, fits):
    if not fits:
        monkeypatch.setattr(bitmaps, "_MOST_WORDS", 3)
    table_keys = [
        None,
        5,
        6,
        *range(-130, 130),
        2**32,
        2**38,
        2**63 - 1,
        -(2**63),
        1 - 2**63,
    ]
    filter_keys = [5, 5, 0, 63, 64, -1, -64, -65, 999, 2**63 - 1, -(2**63)]
    df = frame(
        outgrown, "city string, entity_id long", [("Azul", key) for key in table_keys]
    )
    keys_df = ids(outgrown, None, *filter_keys)

    selected = select_rows(df, keys_df)
    remaining = delete_rows(df, keys_df)
    assert keys(selected) == sorted(key for key in table_keys if key in filter_keys)
    assert to_row_multiset(selected) + to_row_multiset(remaining) == to_row_multiset(df)
    assert ("Broadcast" in physical_plan(remaining)) == fits


def test_delete_and_select_do_not_shuffle_rows(outgrown, tmp_path):
    df = create_wide_table(outgrown, f"{tmp_path}/table", 1000)
    keys_df = ids(outgrown, *range(0, 1000, 2))
    restored, shuffle_bytes = measure_shuffle_bytes(
        outgrown,
        lambda: to_row_multiset(
            delete_rows(df, keys_df).union(select_rows(df, keys_df))
        ),
    )
    assert restored == to_row_multiset(df)
    assert shuffle_bytes < 50_000
