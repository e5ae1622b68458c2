"""Names, schemas and formats of the shop's tables and input files."""

from datetime import timedelta

CUSTOMERS = "customer_entity"
ADDRESSES = "customer_address_entity"
BACKUP_CUSTOMERS = "backup_customer_entity"
BACKUP_ADDRESSES = "backup_customer_address_entity"
LEDGER = "new_address_ids"
SCOPE = "customer_scope"
FEED = "address_feed"
EXPORT = "customer_export"
FEED_FILES = "feed_files"
EXPORT_FILES = "export_files"
REVIEWS = "address_reviews"

SNAPSHOT_TABLES = {CUSTOMERS: BACKUP_CUSTOMERS, ADDRESSES: BACKUP_ADDRESSES}

# The address table's columns, in schema order.
ADDRESS_COLUMNS = """
    entity_id increment_id parent_id created_at updated_at is_active city company country_id fax
    firstname lastname middlename postcode prefix region region_id street suffix telephone vat_id
    vat_is_valid vat_request_date vat_request_id vat_request_success delivery_instructions
""".split()

LOCATION_COLUMNS = ("street", "city", "postcode")
CONTACT_COLUMNS = ("firstname", "lastname", "phone_number")
DEFAULT_ADDRESS_COLUMNS = ("default_billing", "default_shipping")

# Address columns that the shop's database declares NOT NULL.
REQUIRED_COLUMNS = ("firstname", "lastname", "telephone")

# Address columns populated by a migration, excluding the primary key.
SUPPLIED_COLUMNS = ("parent_id", *LOCATION_COLUMNS, "country_id", *REQUIRED_COLUMNS)

LEDGER_SCHEMA = "id bigint, address_entity_id bigint"

# File formats: header-to-column mappings and field separators.
FEED_HEADERS = {
    "Buyer ID": "buyer_id",
    "Street Number": "street",
    "City": "city",
    "Postal Code": "postcode",
    "Buyer Phone Number": "buyer_phone",
}
FEED_SEPARATOR = ";"
EXPORT_HEADERS = {name: name for name in ("entity_id", *CONTACT_COLUMNS)}
EXPORT_SEPARATOR = ","

# An id list file starts with a byte order mark followed by this header.
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
ID_LIST_HEADER = "CUSTOMER ENTITY IDS:"

FEED_COLUMNS = tuple(FEED_HEADERS.values())

# Null marker in feeds and exports. Empty fields are also treated as null.
NULL_TOKEN = "NULL"

# Feeds have no country column; new addresses use this default unless a run overrides it.
DEFAULT_COUNTRY = "AR"

# A phone number with fewer digits is too short to identify a customer.
MIN_PHONE_DIGITS = 8

# Inactivity longer than SESSION_GAP ends a buyer's session. A row that lags the feed by
# WATERMARK_DELAY is late.
SESSION_GAP = timedelta(minutes=30)
WATERMARK_DELAY = timedelta(hours=2)
