"""Brute-force reference implementations of the change-tracking and temporal queries.

The ``read`` argument is a callable that returns a table's rows.
"""

from collections import Counter
from datetime import datetime, timedelta
from itertools import pairwise

from readdress.schema import (
    ADDRESS_COLUMNS,
    ADDRESSES,
    CUSTOMERS,
    DEFAULT_ADDRESS_COLUMNS,
    FEED,
    BACKUP_ADDRESSES,
    SCOPE,
    SNAPSHOT_TABLES,
)
from tests.brute_force import number, value


def index_by_key(rows):
    return {row["entity_id"]: row for row in rows}


def submissions(read):
    """Return (buyer id, timestamp, source order) for feed rows where all three are non-null."""
    rows = [
        (number(r["buyer_id"]), r["submitted_at"], r["src_order"]) for r in read(FEED)
    ]
    return [row for row in rows if None not in row]


def publish_changed_ranges(read):
    customers = index_by_key(read(CUSTOMERS))
    addresses = index_by_key(read(ADDRESSES))
    first_rows = {}
    for row in sorted(read(FEED), key=lambda row: row["src_order"]):
        first_rows.setdefault(number(row["buyer_id"]), row)

    def is_complete(customer, row):
        phone = value(customer["phone_number"]) or value(row["buyer_phone"])
        return phone and value(customer["firstname"]) and value(customer["lastname"])

    buyers = [
        c
        for c, row in first_rows.items()
        if c in customers and is_complete(customers[c], row)
    ]
    new_keys = {
        buyer: key for key, buyer in enumerate(buyers, max(addresses, default=0) + 1)
    }
    updated = customers | {
        c: customers[c] | dict.fromkeys(DEFAULT_ADDRESS_COLUMNS, key)
        for c, key in new_keys.items()
    }
    inserted = dict.fromkeys(new_keys.values(), "new")
    retained = {
        key: row for key, row in addresses.items() if row["parent_id"] not in new_keys
    }
    initial = (customers, addresses)
    migrated = (updated, addresses | inserted)
    transitions = pairwise(
        [initial, migrated, (updated, retained | inserted), migrated, initial]
    )

    for stage, transition in zip(
        ["migrate", "purge", "undo_purge", "undo_migration"], transitions
    ):
        for table, before, after in zip([CUSTOMERS, ADDRESSES], *transition):
            for range_id in {key // 10_000 for key in before | after}:
                keys = [key for key in before | after if key // 10_000 == range_id]
                num_changed = sum(before.get(key) != after.get(key) for key in keys)
                yield stage, table, range_id, sum(
                    key in after for key in keys
                ), num_changed, not num_changed


def reconcile_from_summaries(read):
    for table, columns in {
        CUSTOMERS: ["entity_id", *DEFAULT_ADDRESS_COLUMNS],
        ADDRESSES: ADDRESS_COLUMNS,
    }.items():
        live, snapshot = index_by_key(read(table)), index_by_key(
            read(SNAPSHOT_TABLES[table])
        )
        for key in live | snapshot:
            if any(
                live.get(key, {}).get(col) != snapshot.get(key, {}).get(col)
                for col in columns
            ):
                yield table, key, key in live, key in snapshot


def scope_ranges(read):
    scope = {row["entity_id"] for row in read(SCOPE)} - {None}
    scope_flags = [
        (row["entity_id"] // 10_000, row["parent_id"] in scope)
        for row in read(ADDRESSES)
    ]
    for range_id, size in Counter(range_id for range_id, _ in scope_flags).items():
        yield range_id, size, (range_id, True) in scope_flags, scope_flags.count(
            (range_id, True)
        )


def refresh_remote_backup(read):
    backup = index_by_key(read(BACKUP_ADDRESSES))
    return [
        (*row.values(), row != backup.get(row["entity_id"])) for row in read(ADDRESSES)
    ]


def replay_change_log(read):
    def to_string(cell):
        if isinstance(cell, datetime):
            return cell.isoformat(" ", "microseconds")
        return None if cell is None else str(cell)

    live = index_by_key(read(ADDRESSES))
    backup = index_by_key(read(BACKUP_ADDRESSES))
    for key in live | backup:
        action = (
            "insert" if key not in backup else "update" if key in live else "delete"
        )
        for col in ADDRESS_COLUMNS:
            old, new = (
                to_string(table.get(key, {}).get(col)) for table in (backup, live)
            )
            if old != new:
                yield key, col, action, old, new


def feed_address_as_of(read):
    events = submissions(read)
    addresses = [
        a for a in read(ADDRESSES) if a["created_at"] and a["parent_id"] is not None
    ]
    for row in read(FEED):
        buyer, ts = number(row["buyer_id"]), row["submitted_at"] or datetime.min
        candidates = [
            a for a in addresses if a["parent_id"] == buyer and a["created_at"] <= ts
        ]
        latest = max(
            candidates, key=lambda a: (a["created_at"], a["entity_id"]), default={}
        )
        *_, prev_src_order = max(
            (e for e in events if e[0] == buyer and e[1] < ts), default=[None]
        )
        address_fields = map(latest.get, ["entity_id", "created_at", "street"])
        yield row["src_order"], buyer, *address_fields, prev_src_order


def address_span_activity(read):
    addresses = read(ADDRESSES)
    sources = [(a["parent_id"], a["created_at"]) for a in addresses], submissions(read)
    for address in addresses:
        span = owner, start, end = [
            *map(address.get, ["parent_id", "created_at", "updated_at"])
        ]
        if None not in span and start < end:
            event_times = (
                [e[1] for e in events if e[0] == owner and e[1]] for events in sources
            )
            yield address["entity_id"], owner, *(
                sum(start < t <= end for t in times) for times in event_times
            )


def buyer_trailing_counts(read):
    events = submissions(read)
    for buyer, ts, src_order in events:
        window_start = ts - timedelta(hours=24)
        yield src_order, buyer, ts, sum(
            e[0] == buyer and window_start <= e[1] <= ts for e in events
        )


def stream_buyer_sessions(read):
    events = submissions(read)
    sessions = []
    gap = timedelta(minutes=30)
    for event in sorted(events):
        if (
            not sessions
            or (prev := sessions[-1][-1])[0] != event[0]
            or event[1] - prev[1] > gap
        ):
            sessions.append([])
        sessions[-1].append(event)

    def is_late(ts, src_order):
        return any(
            order < src_order and t - ts >= timedelta(hours=2) for _, t, order in events
        )

    for session in sessions:
        buyers, timestamps, src_orders = zip(*session)
        num_late = sum(map(is_late, timestamps, src_orders))
        yield buyers[0], timestamps[0], timestamps[-1], min(src_orders), len(
            session
        ), num_late


def address_counts_by_place(read):
    def compute_rollup(table):
        locations = [
            (row["country_id"], row["region"], row["city"]) for row in read(table)
        ]
        levels = list(enumerate(["total", "country", "region", "city"]))
        return Counter(
            (level, *loc[:n], *[None] * (3 - n))
            for loc in locations
            for n, level in levels
        )

    live = compute_rollup(ADDRESSES)
    backup = compute_rollup(BACKUP_ADDRESSES)
    for group in {*live, *backup, ("total", None, None, None)}:
        yield *group, live[group], backup[group], live[group] - backup[group]
