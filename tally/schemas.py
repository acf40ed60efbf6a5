"""Declared schemas of the ledger tables; inputs are never schema-inferred."""

from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)
TOTAL = DecimalType(28, 2)


def _schema(*fields):
    return StructType([StructField(name, kind, True) for name, kind in fields])


ACCOUNTS = _schema(("id", LongType()), ("name", StringType()), ("created_at", TimestampNTZType()))

TRANSACTIONS = _schema(
    ("id", LongType()),
    ("account_id", LongType()),
    ("type", StringType()),
    ("amount", MONEY),
    ("description", StringType()),
    ("created_at", TimestampNTZType()),
)

AUDIT = _schema(
    ("id", LongType()),
    ("tx_id", LongType()),
    ("account_id", LongType()),
    ("type", StringType()),
    ("amount", MONEY),
    ("description", StringType()),
    ("action", StringType()),
    ("created_at", TimestampNTZType()),
)

POSTINGS = _schema(
    ("seq", LongType()),
    ("batch_id", LongType()),
    ("account_id", LongType()),
    ("type", StringType()),
    ("amount", MONEY),
    ("description", StringType()),
    ("created_at", TimestampNTZType()),
)

NAMED_POSTINGS = _schema(
    ("seq", LongType()),
    ("batch_id", LongType()),
    ("account_name", StringType()),
    ("type", StringType()),
    ("amount", MONEY),
    ("description", StringType()),
)

RAW_REQUESTS = _schema(
    ("seq", LongType()),
    ("ts", TimestampNTZType()),
    ("account", StringType()),
    ("op", StringType()),
    ("amount", StringType()),
)

BALANCE_MAPS = _schema(("shard_id", LongType()), ("saved_at", TimestampNTZType()), ("map_json", StringType()))

ACCOUNT_DOCUMENTS = _schema(("file_name", StringType()), ("content", StringType()))

LEDGER_CHANGES = _schema(
    ("change_id", LongType()),
    ("requested_at", TimestampNTZType()),
    ("target", StringType()),
    ("action", StringType()),
    ("target_id", LongType()),
    ("set_type", StringType()),
    ("set_amount", MONEY),
    ("set_description", StringType()),
)

TABLES = {
    "accounts": ACCOUNTS,
    "account_transactions": TRANSACTIONS,
    "tx_audit": AUDIT,
    "postings": POSTINGS,
    "named_postings": NAMED_POSTINGS,
    "raw_requests": RAW_REQUESTS,
    "balance_maps": BALANCE_MAPS,
    "account_documents": ACCOUNT_DOCUMENTS,
    "ledger_changes": LEDGER_CHANGES,
}

TX_COLUMNS = [f.name for f in TRANSACTIONS.fields]
