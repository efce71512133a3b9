"""Declared schemas of the ledger tables and the raw logs.

Each ledger table lists ``(column, type, default)``.  The default is a SQL
expression used only when an extract lacks the column altogether; values that
are present, NULLs included, are kept as they are.  ``now`` defaults are the
load's ``as_of`` time.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = T.LongType()
MONEY = T.DecimalType(20, 2)
TEXT = T.StringType()
TS = T.TimestampType()

NOW = "__now__"

LEDGER_COLUMNS: dict[str, list[tuple[str, T.DataType, object]]] = {
    "users": [
        ("id", KEY, None), ("phone", TEXT, None), ("name", TEXT, None), ("village", TEXT, None),
        ("profile_photo_url", TEXT, None), ("preferred_language", TEXT, "en"),
        ("status", TEXT, "active"), ("device_token", TEXT, None), ("device_info", TEXT, None),
        ("created_at", TS, NOW), ("last_login", TS, None),
    ],
    "wallets": [
        ("id", KEY, None), ("user_id", KEY, None), ("balance", MONEY, 0), ("hold_balance", MONEY, 0),
        ("last_updated", TS, NOW), ("version", T.IntegerType(), 1),
    ],
    "occasions": [
        ("id", KEY, None), ("creator_id", KEY, None), ("event_name", TEXT, None),
        ("guardian_name", TEXT, None), ("event_date", T.DateType(), None), ("village", TEXT, None),
        ("location", TEXT, None), ("share_code", TEXT, None), ("total_amount", MONEY, 0),
        ("online_amount", MONEY, 0), ("cash_amount", MONEY, 0), ("status", TEXT, "active"),
        ("created_at", TS, NOW), ("updated_at", TS, NOW), ("qr_code", TEXT, None),
        ("qr_code_updated_at", TS, None),
    ],
    "gifts": [
        ("id", KEY, None), ("event_id", KEY, None), ("sender_id", KEY, None), ("receiver_id", KEY, None),
        ("amount", MONEY, None), ("type", TEXT, None), ("status", TEXT, "pending"),
        ("sender_name", TEXT, None), ("address", TEXT, None), ("message", TEXT, None),
        ("location", TEXT, None), ("gift_details", TEXT, None), ("upi_ref", TEXT, None),
        ("created_at", TS, NOW), ("updated_at", TS, NOW),
    ],
    "payments": [
        ("id", KEY, None), ("transaction_id", KEY, None), ("amount", MONEY, None),
        ("payment_method", TEXT, None), ("status", TEXT, "initiated"),
        ("gateway_payment_id", TEXT, None), ("gateway_response", TEXT, None), ("metadata", TEXT, None),
        ("created_at", TS, NOW), ("updated_at", TS, NOW),
    ],
    "sender_profiles": [
        ("id", KEY, None), ("user_id", KEY, None), ("name", TEXT, None), ("address", TEXT, None),
        ("is_default", T.BooleanType(), False), ("created_at", TS, NOW), ("updated_at", TS, NOW),
    ],
}

LEDGER_TABLES = tuple(LEDGER_COLUMNS)

LOG_COLUMNS: dict[str, list[tuple[str, T.DataType]]] = {
    "webhook_deliveries": [
        ("seq", KEY), ("ts", TS), ("path", TEXT), ("signature", TEXT), ("body", TEXT),
    ],
    "request_log": [
        ("seq", KEY), ("ts", TS), ("ip", TEXT), ("path", TEXT), ("signature", TEXT),
        ("user_agent", TEXT), ("failed", T.BooleanType()),
    ],
    "otp_log": [
        ("id", KEY), ("ts", TS), ("kind", TEXT), ("phone", TEXT), ("otp", TEXT),
    ],
    "gateway_replies": [
        ("seq", KEY), ("ts", TS), ("kind", TEXT), ("transaction_id", KEY), ("payment_method", TEXT),
        ("order_id", TEXT), ("payment_id", TEXT), ("signature", TEXT),
        ("signature_valid", T.BooleanType()), ("response", TEXT),
    ],
    "gift_requests": [
        ("seq", KEY), ("ts", TS), ("type", TEXT), ("event_id", KEY), ("sender_id", KEY),
        ("amount", TEXT), ("payment_method", TEXT), ("sender_name", TEXT), ("address", TEXT),
        ("message", TEXT), ("location", TEXT), ("gift_details", TEXT),
    ],
    "profile_changes": [
        ("seq", KEY), ("ts", TS), ("action", TEXT), ("profile_id", KEY), ("user_id", KEY),
        ("name", TEXT), ("address", TEXT), ("is_default", T.BooleanType()),
    ],
    "credit_log": [
        ("source", TEXT), ("source_seq", KEY), ("event_id", KEY), ("kind", TEXT), ("amount", MONEY),
    ],
}


def struct_of(name: str) -> T.StructType:
    """The declared StructType of a ledger table or log."""
    if name in LEDGER_COLUMNS:
        cols = [(c, t) for c, t, _ in LEDGER_COLUMNS[name]]
    else:
        cols = LOG_COLUMNS[name]
    return T.StructType([T.StructField(c, t, True) for c, t in cols])


# Column rules of the store: NOT NULL columns and maximum lengths in code points.
NOT_NULL = {
    "users": ["id", "phone"],
    "wallets": ["id", "user_id", "balance", "hold_balance"],
    "occasions": ["id", "event_name", "event_date"],
    "gifts": ["id", "event_id", "sender_id", "receiver_id", "amount", "type", "status"],
    "payments": ["id", "transaction_id", "amount", "payment_method", "status"],
    "sender_profiles": ["id", "user_id", "name", "address", "is_default"],
}

MAX_LENGTH = {
    "users": {"phone": 15, "name": 100, "village": 100, "profile_photo_url": 255,
              "preferred_language": 10, "status": 10},
    "occasions": {"event_name": 200, "guardian_name": 100, "village": 100, "location": 200,
                  "share_code": 20, "status": 20},
    "gifts": {"sender_name": 100, "address": 200, "upi_ref": 100},
    "payments": {"payment_method": 20, "gateway_payment_id": 100},
    "sender_profiles": {"name": 100, "address": 200},
}

# Enumerated columns and their allowed values, exact spelling.
GIFT_TYPES = ("online", "cash")
GIFT_STATUSES = ("pending", "completed", "failed")
PAYMENT_STATUSES = ("initiated", "processing", "completed", "failed")
PAYMENT_METHODS = ("upi", "card", "net_banking")

ENUMS = {
    ("gifts", "type"): GIFT_TYPES,
    ("gifts", "status"): GIFT_STATUSES,
    ("payments", "status"): PAYMENT_STATUSES,
}

# Columns that are unique when set (NULLs exempt).
UNIQUE = {
    "users": ["phone"],
    "wallets": ["user_id"],
    "occasions": ["share_code"],
    "gifts": ["upi_ref"],
    "payments": ["gateway_payment_id"],
}

# Foreign keys: (table, column) -> (target table, target column).
FOREIGN_KEYS = {
    ("wallets", "user_id"): ("users", "id"),
    ("occasions", "creator_id"): ("users", "id"),
    ("gifts", "sender_id"): ("users", "id"),
    ("gifts", "receiver_id"): ("users", "id"),
    ("sender_profiles", "user_id"): ("users", "id"),
    ("gifts", "event_id"): ("occasions", "id"),
    ("payments", "transaction_id"): ("gifts", "id"),
}
