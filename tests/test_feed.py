"""Tests for cleaning and classifying feed rows."""

import pytest

from readdress.errors import BadInput
from readdress.operators import feed as operators
from readdress.operators.feed_reports import feed_summary
from readdress.schema import FEED_HEADERS
from tests.support import to_row_multiset, frame, keys, rows


def test_classify_feed_assigns_first_matching_outcome(feed, customers):
    classified = operators.classify_feed(feed, customers)
    assert rows(classified, "src_order", "outcome", "telephone") == [
        (1, "accepted", "15-2"),
        (2, "accepted", "011-1"),
        (3, "duplicate", None),
        (4, "missing_required", None),
        (5, "duplicate", None),
        (6, "unknown_customer", None),
        (7, "accepted", "011-5"),
        (8, "bad_key", None),
    ]


def test_feed_summary_accounts_for_every_row(feed, customers):
    assert feed_summary(feed, customers).first().asDict() == {
        "feed_rows": 8,
        "bad_key_rows": 1,
        "unknown_rows": 1,
        "duplicate_rows": 2,
        "distinct_buyers": 5,
        "found": 4,
        "migrated": 3,
        "rejected": 1,
        "used_feed_phone": 1,
    }


def test_drops_invalid_ids_and_all_rows_of_incomplete_customers(feed, customers):
    assert keys(operators.drop_blocking_rows(feed, customers), "src_order") == [
        1,
        2,
        3,
        6,
        7,
    ]


def test_error_lists_missing_columns(feed):
    with pytest.raises(BadInput, match="city.*buyer_phone"):
        operators.clean_feed(feed.drop("city", "buyer_phone"))


def test_project_feed_maps_source_headers_to_columns(feed):
    raw_feed = feed.withColumnsRenamed(
        {column: header for header, column in FEED_HEADERS.items()}
    )
    projected = operators.project_feed(raw_feed, FEED_HEADERS)
    assert projected.columns == feed.columns[:-1]
    assert to_row_multiset(projected) == to_row_multiset(feed.drop("submitted_at"))


def test_customer_lookup_keeps_last_export_row_even_with_missing_values(spark):
    export = frame(
        spark,
        "src_order int, entity_id string, firstname string, lastname string, phone_number string",
        [
            (2, "007", "Ana", "NULL", ""),
            (1, "7", "Anna", "Paz", "1"),
            (3, "x", "Eva", "Sosa", "2"),
        ],
    )
    assert rows(operators.build_customer_lookup(export)) == [(7, 2, "Ana", None, None)]
