"""Brute-force reference implementations of logic SQL cannot express, for use on small tables."""

import csv
import io
import re
from collections import Counter, defaultdict

from readdress.schema import EXPORT_HEADERS, FEED_HEADERS
from tests.made_up import BOM


def number(text):
    if text is None or not re.fullmatch(r"\s*[+-]?[0-9]+\s*", text, re.ASCII):
        return None
    return int(text) if -(2**63) <= int(text) < 2**63 else None


def value(text):
    return None if text in ("", "NULL") else text


def digits(text):
    return re.sub("[^0-9]", "", text or "")


def parse_csv_records(content, sep):
    lines = io.StringIO(content.removeprefix(BOM), newline="")
    return [record for record in csv.reader(lines, delimiter=sep) if record]


def parse_csv_permissive(content, sep):
    """Return each record's fields, or None where an unclosed quote starts a malformed record."""
    lines = io.StringIO(content, newline="\n").readlines()
    records = []
    while lines:
        reader = csv.reader([lines[0], "and on"], delimiter=sep)
        fields, lines_consumed = next(reader), 1
        if reader.line_num > 1:
            reader = csv.reader(lines, delimiter=sep, strict=True)
            try:
                fields, lines_consumed = next(reader), reader.line_num
            except csv.Error:
                fields = None
        records.append(fields)
        del lines[:lines_consumed]
    return [fields for fields in records if fields != []]


def file_rows(files, headers, sep):
    """Return (file name, record number, *values) tuples in delivery order."""
    rows = []
    for file in sorted(files, key=lambda file: file["file_name"]):
        header, *records = parse_csv_records(file["content"], sep) or [[]]
        if set(headers) <= set(header):
            for record_number, record in enumerate(records, start=1):
                values = (
                    dict(zip(header, record)).get(name) or None for name in headers
                )
                rows.append((file["file_name"], record_number, *values))
    return rows


def file_report(files, headers, sep):
    report = []
    for file in files:
        header, *records = parse_csv_records(file["content"], sep) or [[]]
        num_missing = len(set(headers) - set(header))
        if num_missing:
            summary = ("bad_header" if header else "empty", None, None, None)
        else:
            num_short = sum(len(record) < len(header) for record in records)
            num_long = sum(len(record) > len(header) for record in records)
            summary = (
                "ok" if records else "no_rows",
                len(records),
                num_short,
                num_long,
            )
        report.append(
            (file["file_name"], file["content"].startswith(BOM), num_missing, *summary)
        )
    return report


def exported_customers(files):
    """Map each customer id to (firstname, lastname, phone, file name, record count)."""
    customers, record_counts = {}, Counter()
    for file_name, _, raw_id, *contact in file_rows(files, EXPORT_HEADERS, ","):
        if (customer_id := number(raw_id)) is not None:
            record_counts[customer_id] += 1
            customers[customer_id] = (
                *map(value, contact),
                file_name,
                record_counts[customer_id],
            )
    return customers


def addresses_from_files(feed_files, export_files, max_key):
    pending_customers = exported_customers(export_files)
    rows = []
    for file_name, _, raw_id, *location, phone in file_rows(
        feed_files, FEED_HEADERS, ";"
    ):
        if customer := pending_customers.pop(number(raw_id), None):
            required = (*customer[:2], customer[2] or value(phone))
            if all(required):
                key = max_key + len(rows) + 1
                rows.append(
                    (
                        key,
                        number(raw_id),
                        *map(value, location),
                        file_name,
                        "AR",
                        *required,
                    )
                )
    return rows


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def near_duplicates(addresses):
    blocks, duplicates = defaultdict(list), []
    for row in sorted(addresses, key=lambda row: row["entity_id"]):
        if None in (row["parent_id"], value(row["street"]), value(row["postcode"])):
            continue
        street = row["street"].lower().strip(" ")
        candidates = blocks[row["parent_id"], row["postcode"], digits(street)]
        distances = [
            (0 if other_street == street else edit_distance(street, other_street), key)
            for key, other_street in candidates
            if abs(len(other_street) - len(street)) <= 2
        ]
        distance, match_id = min(distances, default=(3, None))
        if distance <= 2:
            duplicates.append((row["entity_id"], row["parent_id"], match_id, distance))
        candidates.append((row["entity_id"], street))
    return duplicates


def nearest_seeds(edges, seeds):
    """Return (node, hops, root) tuples from a breadth-first search over the reversed edges."""
    predecessors = defaultdict(list)
    for node, target in edges:
        predecessors[target].append(node)
    visited = frontier = {seed: (0, seed) for seed in seeds}
    while frontier:
        candidates = defaultdict(list)
        for target, (hops, root) in frontier.items():
            for node in predecessors[target]:
                if node not in visited:
                    candidates[node].append((hops + 1, root))
        frontier = {node: min(routes) for node, routes in candidates.items()}
        visited = visited | frontier
    return [(node, *route) for node, route in visited.items()]


def components(edges):
    """Map each node to the set of nodes in its connected component."""
    groups = {}
    for edge in edges:
        smaller, larger = sorted(
            (groups.setdefault(node, {node}) for node in edge), key=len
        )
        if smaller is not larger:
            larger |= smaller
            groups.update(dict.fromkeys(smaller, larger))
    return groups


def scope_closure(customers, addresses, scope):
    owner_by_address = {row["entity_id"]: row["parent_id"] for row in addresses}
    edges = [
        (row["entity_id"], owner_by_address.get(row[column]))
        for row in customers
        for column in ("default_billing", "default_shipping")
    ]
    return nearest_seeds(edges, {row["entity_id"] for row in scope} - {None})


def linked_groups(customers, addresses):
    ids = {row["entity_id"] for row in customers}
    phones = [(row["entity_id"], digits(row["phone_number"])) for row in customers]
    phones += [(row["parent_id"], digits(row["telephone"])) for row in addresses]
    groups = components(
        (i, p) for i, p in phones if i in ids and len(p) >= 8 and p.strip("0")
    )
    members = {id_: groups.get(id_, {id_}) & ids for id_ in ids}
    return [(id_, min(group), len(group)) for id_, group in members.items()]
