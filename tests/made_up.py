"""Synthetic test tables. All names, phone numbers, addresses and data defects are fictitious."""

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from readdress import schema
from readdress.sources.tables import table_path

_CUSTOMER_COLUMNS = (
    "entity_id",
    *schema.CONTACT_COLUMNS,
    *schema.DEFAULT_ADDRESS_COLUMNS,
)
_COLUMNS = {
    schema.FEED: ("src_order", *schema.FEED_COLUMNS, "submitted_at"),
    schema.EXPORT: ("src_order", "entity_id", *schema.CONTACT_COLUMNS),
    schema.FEED_FILES: ("file_name", "content"),
    schema.EXPORT_FILES: ("file_name", "content"),
    schema.CUSTOMERS: _CUSTOMER_COLUMNS,
    schema.BACKUP_CUSTOMERS: _CUSTOMER_COLUMNS,
    schema.ADDRESSES: schema.ADDRESS_COLUMNS,
    schema.BACKUP_ADDRESSES: schema.ADDRESS_COLUMNS,
    schema.SCOPE: ("entity_id",),
    schema.LEDGER: ("id", "address_entity_id"),
    schema.REVIEWS: ("review_id", "src_order", "address_entity_id", "same_place"),
}
_TYPES = {
    pa.int64(): "src_order entity_id parent_id default_billing default_shipping id"
    " address_entity_id review_id",
    pa.int32(): "is_active region_id vat_is_valid vat_request_success same_place",
    pa.timestamp("us"): "submitted_at created_at updated_at",
}

HOT_CUSTOMER_ID = 42
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"

MISSING_VALUES = [None, "", "NULL"]
EDGE_CASE_STRINGS = [
    *(
        "null",
        " ",
        "NULL ",
        "\tx",
        "007",
        "#1",
        "D'Angelo",
        "a;b,c",
        "back\\",
        '\\"',
        '"',
        '""x',
    ),
    *(
        "two\nlines",
        "crlf\r\n\r\nhere",
        "end\n",
        "Ñandú 🏠",
        "e\N{COMBINING ACUTE ACCENT}",
    ),
    "long " * 900,
]
INVALID_IDS = [
    *(
        None,
        "",
        "NULL",
        "n/a",
        "7.0",
        "7e1",
        "+",
        "4 2",
        "--7",
        "0x7",
        "1_0",
        "7\x1f",
        "７",
    ),
    *("7\N{NO-BREAK SPACE}", "9223372036854775808", "entity_id"),
]


def write(folder: Path, tables: dict[str, list]) -> str:
    """Write every shop table as Parquet and return the folder path.

    Rows may be tuples or dicts. Tables missing from ``tables`` are written empty.
    """
    type_by_column = {
        name: dtype for dtype, names in _TYPES.items() for name in names.split()
    }
    for table, columns in _COLUMNS.items():
        types = {name: type_by_column.get(name, pa.string()) for name in columns}
        if table == schema.EXPORT:
            types["entity_id"] = pa.string()
        rows = [
            r if isinstance(r, dict) else dict(zip(columns, r))
            for r in tables.get(table, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(types)), table_path(folder, table)
        )
    return str(folder)


def small_shop() -> dict[str, list]:
    """Return five customers, their addresses and a feed that covers every row outcome."""
    owners = {10: 1, 11: 1, 12: 2, 13: 3, 14: 4, 15: 4}
    common_fields = {
        "firstname": "Old",
        "lastname": "Name",
        "telephone": "000",
        "is_active": 1,
    }
    common_fields["created_at"] = datetime(2020, 2, 29, 23, 59, 59, 120)
    return {
        schema.CUSTOMERS: [
            (1, "Ana", "D'Angelo", "011-1", 10, 11),
            (2, "Bruno", "Núñez", "NULL", 12, 12),
            (3, "Carla", "Ruiz", "", None, None),
            (4, "Dario", "Paz", "011-4", 14, 14),
            (5, "Eva", "Sosa", "011-5", None, None),
        ],
        schema.ADDRESSES: [
            {
                "entity_id": key,
                "parent_id": owner,
                "street": f"Vieja {key}",
                **common_fields,
            }
            for key, owner in owners.items()
        ],
        schema.FEED: [
            (1, "2", 'Calle "Sur"; 5', "Córdoba", "0500", "15-2", datetime(2025, 6, 3)),
            (2, "1", "Av. Norte 1", "Rosario", "NULL", "15-1", datetime(2025, 6, 2)),
            (3, "1", "Av. Norte 2", "Salta", "4400", "15-9", None),
            (4, "3", "Ruta 3", "Tandil", "7000", "", datetime(2025, 6, 2)),
            (5, "3", "Ruta 4", "Tandil", "7000", "15-3", datetime(2025, 6, 3)),
            (6, "99", "Calle 9", "Junín", "6000", "15-99", datetime(2025, 6, 3)),
            (7, "005", " Calle 5 ", "null", "", "15-5", datetime(2025, 6, 2)),
            (8, "x", "Calle 0", "Azul", "7300", "15-0", None),
        ],
    }


def make_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate random tables with boundary keys, skew, broken foreign keys and edge-case text."""
    return _EdgeCaseGenerator(seed).tables()


def render_random_csv(rng: random.Random, rows: list[list], sep: str) -> str:
    """Render rows as CSV text, randomizing the BOM, line endings, quoting and blank lines."""
    line_ending = rng.choice(["\n", "\r\n"])
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    buffer = io.StringIO(newline="")
    writer = csv.writer(
        buffer, delimiter=sep, lineterminator=line_ending, quoting=quoting
    )
    for row in rows:
        buffer.write(line_ending * (rng.random() < 0.1))
        writer.writerow(row)
    return rng.choice(["", BOM]) + buffer.getvalue().removesuffix(
        rng.choice(["", line_ending])
    )


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.rng = rng = random.Random(seed)
        boundary_ids = [0, -1, -100, -101, -1000, 999, 1000, 2**31, 2**63 - 1, -(2**63)]
        self.ids = [HOT_CUSTOMER_ID, *boundary_ids, *rng.sample(range(1001, 4000), 70)]
        self.keys = [0, -7, 2**62, 2**62 + 1, *rng.sample(range(1, 2000), 330)]
        self.orders = [-5, 0, 2**62, 2**62 + 1, *rng.sample(range(1, 10**6), 300)]
        self.owners = {key: self.some_id() for key in self.keys}

    def tables(self) -> dict[str, list]:
        rng = self.rng
        customers = [self.customer(customer_id) for customer_id in self.ids]
        addresses = [self.address(key) for key in self.keys]
        feed = [
            (order, *self.feed_values(addresses), self.time()) for order in self.orders
        ]
        billing_ids = [
            row["default_billing"]
            for row in customers
            if row["default_billing"] is not None
        ]
        ledger_keys = [
            *rng.sample(billing_ids, 30),
            *rng.sample(self.keys, 20),
            *[billing_ids[0]] * 25,
            2**62 + 9,
        ]
        return {
            schema.CUSTOMERS: customers[:-6],
            schema.BACKUP_CUSTOMERS: self.drifted(customers, self.customer),
            schema.ADDRESSES: addresses[:-40],
            schema.BACKUP_ADDRESSES: self.drifted(addresses, self.address),
            schema.FEED: feed,
            schema.EXPORT: [
                (order, *self.export_values()) for order in self.orders[:150]
            ],
            schema.SCOPE: [(self.some_id(),) for _ in range(90)],
            schema.LEDGER: list(
                zip(rng.sample(range(-5, 500), len(ledger_keys)), ledger_keys)
            ),
            schema.REVIEWS: [
                (
                    n,
                    rng.choice(self.orders),
                    rng.choice(self.keys),
                    rng.choice([0, 1, 2, None]),
                )
                for n in range(80)
            ],
            schema.FEED_FILES: self.files(
                schema.FEED_HEADERS, ";", lambda: self.feed_values(addresses)
            ),
            schema.EXPORT_FILES: self.files(
                schema.EXPORT_HEADERS, ",", self.export_values
            ),
        }

    def some_id(self):
        choices = [HOT_CUSTOMER_ID, self.rng.choice(self.ids), None, 777]
        return self.rng.choices(choices, [33, 61, 3, 3])[0]

    def spelled(self, customer_id):
        if customer_id is None or self.rng.random() < 0.08:
            return self.rng.choice(INVALID_IDS)
        formats = [
            "{}",
            "{}",
            "{}",
            "{:+d}",
            "{:030d}",
            " {}\t",
            "\x0b{}\r\n",
            "{}\x0c",
        ]
        return self.rng.choice(formats).format(customer_id)

    def text(self, *typical_values):
        return self.rng.choice(
            self.rng.choices(
                [typical_values, MISSING_VALUES, EDGE_CASE_STRINGS], [78, 10, 12]
            )[0]
        )

    def phone(self):
        digits = f"{self.rng.randrange(150):08d}"
        return self.text(
            digits, f"({digits[:3]}) {digits[3:]}", digits[1:], None, "NULL"
        )

    def place(self):
        return (
            self.text(
                "Calle Sol 1",
                " calle sol 1 ",
                "Calle Sal 1",
                "Cale Sól 1",
                "Calle Sol 2",
            ),
            self.text("Córdoba", "CÓRDOBA ", "Azul"),
            self.text("0500", "0500", "500"),
        )

    def time(self):
        typical = datetime(2025, 3, 8) + timedelta(
            microseconds=self.rng.randrange(2 * 10**11)
        )
        edge_cases = [
            None,
            datetime(1969, 12, 31, 23, 59, 59, 999999),
            datetime(2025, 3, 9, 2, 30),
        ]
        return self.rng.choice([typical] * 12 + edge_cases)

    def customer(self, customer_id):
        owned_keys = [
            key for key, owner in self.owners.items() if owner == customer_id
        ] or [None]
        key_pools = self.rng.choices(
            [owned_keys, self.keys, [None], [31337]], [60, 25, 10, 5], k=2
        )
        values = (customer_id, self.text("Ana"), self.text("Paz"), self.phone())
        return dict(zip(_CUSTOMER_COLUMNS, (*values, *map(self.rng.choice, key_pools))))

    def address(self, key):
        return {
            "entity_id": key,
            "parent_id": (
                self.owners[key] if self.rng.random() < 0.9 else self.some_id()
            ),
            **dict(zip(schema.LOCATION_COLUMNS, self.place())),
            "firstname": self.text("Ana") or "",
            "lastname": self.text("Paz") or "",
            "telephone": self.phone() or "",
            "created_at": self.time(),
            "updated_at": self.time(),
            "region_id": self.rng.choice([1, 2, None]),
            "delivery_instructions": self.text(None),
            "country_id": ["AR", "ar", None][key % 3],
            "region": ["Salta", None, "", "NULL", "Salta "][key % 5],
        }

    def drifted(self, rows, make_row):
        """Simulate drift by copying about 85% of ``rows`` and regenerating one field in half."""
        backup_rows = [dict(row) for row in rows if self.rng.random() < 0.85]
        for row in self.rng.sample(backup_rows, len(backup_rows) // 2):
            column = self.rng.choice(list(row))
            row[column] = make_row(row["entity_id"])[column]
        return backup_rows

    def feed_values(self, addresses):
        address = self.rng.choice(addresses)
        location = self.rng.choice(
            [self.place(), [address[column] for column in schema.LOCATION_COLUMNS]]
        )
        return [self.spelled(address["parent_id"]), *location, self.phone()]

    def export_values(self):
        return [
            self.spelled(self.some_id()),
            self.text("Ana"),
            self.text("Paz"),
            self.phone(),
        ]

    def files(self, headers, sep, make_values):
        rng, header_names = self.rng, list(headers)

        def make_csv(columns, num_rows, separator=sep):
            records = (dict(zip(header_names, make_values())) for _ in range(num_rows))
            rows = [[row.get(column, "x") for column in columns] for row in records]
            ragged_rows = [
                rng.choices([row, row[:2], [*row, "x", ""]], [8, 1, 1])[0]
                for row in rows
            ]
            return render_random_csv(
                rng, [columns, *ragged_rows, [""] * len(columns)], separator
            )

        file_names = [
            "a.csv",
            "B.csv",
            "_hidden",
            ".dot",
            "../up",
            "5%41 + ñ:*.csv",
            "x.gz",
            "10",
            "",
        ]
        all_columns = [*header_names, "Notes"]
        return [
            *(
                (name, make_csv(rng.sample(all_columns, len(all_columns)), 20))
                for name in file_names
            ),
            ("empty.csv", ""),
            ("blank.csv", f"{BOM}\r\n\n"),
            ("header_only.csv", sep.join(header_names)),
            ("lacking.csv", make_csv(header_names[1:], 3)),
            ("tabs.csv", make_csv(header_names, 3, "\t")),
        ]
