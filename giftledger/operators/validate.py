"""Request validation, store-constraint audits and request screening.

Validators return their input key plus ``errors array<string>`` (empty when
valid), so one bad row never fails a batch and bad rows can be quarantined
with their reasons.
"""

from __future__ import annotations

import ipaddress

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from giftledger.functions.codes import decrypt_text, encrypt_text, signature_valid
from giftledger.sources.schemas import (
    ENUMS, FOREIGN_KEYS, MAX_LENGTH, NOT_NULL, PAYMENT_METHODS, UNIQUE,
)

# Sign-up phone format: optional '+', optional '1', then 9 to 15 ASCII digits.
PHONE_PATTERN = r"^\+?1?[0-9]{9,15}\z"
PHONE_COLUMN_WIDTH = 15

# A decimal number as typed: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def errors_of(*checks: tuple[Column, str]) -> Column:
    """``array<string>`` of the names of the checks that fail, in the given order."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for cond, name in checks]))


def _len_outside(col: Column, lo: int | None, hi: int | None, null_fails: bool) -> Column:
    n = F.length(col)
    bad = F.lit(False)
    if lo is not None:
        bad = bad | (n < lo)
    if hi is not None:
        bad = bad | (n > hi)
    if null_fails:
        return col.isNull() | bad
    return F.coalesce(bad, F.lit(False))


def phone_errors(phone: Column) -> Column:
    fmt = ~F.coalesce(phone.rlike(PHONE_PATTERN), F.lit(False))
    too_long = F.coalesce(F.length(phone) > PHONE_COLUMN_WIDTH, F.lit(False))
    return errors_of((fmt, "phone_format"), (too_long, "phone_length"))


def validate_phones(users: DataFrame) -> DataFrame:
    """Users whose phone fails the sign-up format or the column width."""
    return users.select("id", "phone", phone_errors(F.col("phone")).alias("errors"))


def occasion_errors() -> Column:
    return errors_of(
        (_len_outside(F.col("event_name"), 3, 200, True), "event_name_length"),
        (F.col("event_date").isNull(), "event_date_required"),
        (_len_outside(F.col("guardian_name"), None, 100, False), "guardian_name_length"),
        (_len_outside(F.col("village"), None, 100, False), "village_length"),
        (_len_outside(F.col("location"), None, 200, False), "location_length"),
    )


def validate_occasions(occasions: DataFrame) -> DataFrame:
    """Every occasion checked against the creation rules."""
    return occasions.select("id", occasion_errors().alias("errors"))


def parsed_amount(amount: Column) -> Column:
    """The submitted amount rounded once, half away from zero, to two decimals; NULL when it is no plain finite number."""
    text = F.trim(amount)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("decimal(38,2)"))


def _is_object(js: Column) -> Column:
    return F.coalesce(F.schema_of_variant(F.try_parse_json(js)).startswith("OBJECT"), F.lit(False))


def gift_request_errors() -> Column:
    text = F.trim(F.col("amount"))
    is_number = F.coalesce(text.rlike(NUMBER_PATTERN), F.lit(False))
    as_double = F.when(is_number, text.try_cast("double"))
    online = F.col("type") == "online"
    cash = F.col("type") == "cash"
    keys = F.json_object_keys(F.col("location"))
    loc_bad = F.col("location").isNotNull() & (
        ~_is_object(F.col("location"))
        | (cash & (F.size(keys) > 0)
           & ~(F.array_contains(keys, "latitude") & F.array_contains(keys, "longitude"))))
    return errors_of(
        (~F.coalesce(online | cash, F.lit(False)), "type_unknown"),
        (~is_number, "amount_invalid"),
        (is_number & (as_double <= 0), "amount_not_positive"),
        (F.coalesce(online, F.lit(False)) & ~F.coalesce(F.col("payment_method").isin(*PAYMENT_METHODS), F.lit(False)),
         "payment_method_invalid"),
        (_len_outside(F.col("sender_name"), 2, 100, True), "sender_name_length"),
        (F.col("address").isNull(), "address_required"),
        (_len_outside(F.col("address"), None, 200, False), "address_length"),
        (_len_outside(F.col("message"), None, 500, False), "message_length"),
        (F.coalesce(loc_bad, F.lit(False)), "location_invalid"),
        (F.coalesce(cash, F.lit(False)) & F.col("gift_details").isNotNull() & ~_is_object(F.col("gift_details")),
         "gift_details_invalid"),
    )


def validate_gifts(requests: DataFrame) -> DataFrame:
    """Gift requests with their rule failures (request columns kept)."""
    return requests.withColumn("errors", gift_request_errors())


def profile_errors() -> Column:
    return errors_of(
        (_len_outside(F.col("name"), 2, 100, True), "name_length"),
        (_len_outside(F.col("address"), 5, 200, True), "address_length"),
    )


def validate_sender_profiles(changes: DataFrame) -> DataFrame:
    """Create and update requests with their errors and resolved default flag.

    On create a NULL flag means false; on update it means 'unchanged'.
    """
    c = changes.filter(F.col("action").isin("create", "update"))
    flag = F.when(F.col("action") == "create", F.coalesce(F.col("is_default"), F.lit(False))).otherwise(
        F.col("is_default"))
    return c.withColumn("errors", profile_errors()).withColumn("is_default", flag)


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table_name, rule, row_id) that breaks a rule of the store.

    Row-level rules (NOT NULL, lengths, enums, balance) are evaluated in one
    pass per table; keys, uniqueness and references use grouped aggregates
    and anti joins, never a self-join.
    """
    parts: list[DataFrame] = []
    for name, df in tables.items():
        checks = [(F.col(c).isNull(), f"not_null:{c}") for c in NOT_NULL.get(name, [])]
        checks += [(F.coalesce(F.length(F.col(c)) > n, F.lit(False)), f"length:{c}")
                   for c, n in MAX_LENGTH.get(name, {}).items()]
        checks += [(F.coalesce(~F.col(c).isin(*vals), F.lit(False)), f"enum:{c}")
                   for (t, c), vals in ENUMS.items() if t == name]
        if name == "wallets":
            checks.append((F.coalesce(F.col("balance") < 0, F.lit(False)), "check:balance"))
        rules = errors_of(*checks)
        parts.append(df.select(F.lit(name).alias("table_name"), F.explode(rules).alias("rule"),
                               F.col("id").alias("row_id")))

        dup_ids = df.groupBy("id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
        parts.append(dup_ids.select(F.lit(name).alias("table_name"), F.lit("pk").alias("rule"),
                                    F.col("id").alias("row_id")))

        for col in UNIQUE.get(name, []):
            clashing = (df.filter(F.col(col).isNotNull()).groupBy(col)
                        .agg(F.min("id").alias("lo"), F.max("id").alias("hi"))
                        .filter(F.col("lo") != F.col("hi")).select(col))
            parts.append(df.join(clashing, col, "left_semi").select(
                F.lit(name).alias("table_name"), F.lit(f"unique:{col}").alias("rule"), F.col("id").alias("row_id")))

    for (name, col), (target, tcol) in FOREIGN_KEYS.items():
        if name not in tables or target not in tables:
            continue
        keys = tables[target].select(F.col(tcol).alias(col))
        orphans = tables[name].filter(F.col(col).isNotNull()).join(keys, col, "left_anti")
        parts.append(orphans.select(F.lit(name).alias("table_name"), F.lit(f"fk:{col}").alias("rule"),
                                    F.col("id").alias("row_id")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


# Address ranges that are not globally reachable, as the request screen treats them.
PRIVATE_V4 = [
    "0.0.0.0/8", "10.0.0.0/8", "127.0.0.0/8", "169.254.0.0/16", "172.16.0.0/12", "192.0.0.0/24",
    "192.0.2.0/24", "192.168.0.0/16", "198.18.0.0/15", "198.51.100.0/24", "203.0.113.0/24", "240.0.0.0/4",
    "255.255.255.255/32",
]
PRIVATE_V6 = [
    "::/128", "::1/128", "::ffff:0:0/96", "100::/64", "2001::/23", "2001:db8::/32", "2002::/16", "fc00::/7",
    "fe80::/10",
]

_V4_PATTERN = r"^(0|[1-9][0-9]{0,2})\.(0|[1-9][0-9]{0,2})\.(0|[1-9][0-9]{0,2})\.(0|[1-9][0-9]{0,2})$"


def _ipv4_number(ip: Column) -> Column:
    parts = [F.regexp_extract(ip, _V4_PATTERN, i).cast("long") for i in range(1, 5)]
    ok = ip.rlike(_V4_PATTERN)
    for p in parts:
        ok = ok & (p <= 255)
    value = parts[0] * (1 << 24) + parts[1] * (1 << 16) + parts[2] * (1 << 8) + parts[3]
    return F.when(ok, value)


def _ipv4_private(num: Column) -> Column:
    cond = F.lit(False)
    for net in PRIVATE_V4:
        n = ipaddress.ip_network(net)
        lo, hi = int(n.network_address), int(n.broadcast_address)
        cond = cond | num.between(lo, hi)
    return cond


_V6_NETS = [ipaddress.ip_network(n) for n in PRIVATE_V6]


@F.pandas_udf(T.BooleanType())
def _ipv6_private(ips: pd.Series) -> pd.Series:
    def one(text):
        if text is None:
            return None
        try:
            addr = ipaddress.IPv6Address(text)
        except ValueError:
            return None
        return any(addr in n for n in _V6_NETS)
    return ips.map(one).astype("object")


def _private_v4_text(ip: Column) -> Column:
    """Whether an IPv4 address is private, NULL for other text; the number is bound once, as a lambda variable."""
    return F.transform(F.array(_ipv4_number(ip)), lambda n: F.when(n.isNotNull(), _ipv4_private(n)))[0]


def _maybe_v6(ip: Column) -> Column:
    return F.coalesce(ip.contains(":"), F.lit(False))


def private_ip(ip: Column) -> Column:
    """True for special-purpose ranges, NULL when the text is no IPv4 or IPv6 address.

    IPv4 is decided with column arithmetic; only addresses containing ':' go
    through the vectorised IPv6 check.
    """
    return F.coalesce(_private_v4_text(ip), F.when(_maybe_v6(ip), _ipv6_private(F.when(ip.contains(":"), ip))))


def curl_agent(user_agent: Column) -> Column:
    return F.coalesce(F.lower(user_agent).startswith("curl"), F.lit(False))


def screen_requests(log: DataFrame) -> DataFrame:
    """Flags requests from private addresses or curl user agents.

    Rows with IPv6 addresses are read apart, so that the others never pass through Python.
    """
    ip = F.col("ip")
    out = (log.filter(~_maybe_v6(ip)).withColumn("private_ip", _private_v4_text(ip))
           .unionByName(log.filter(_maybe_v6(ip)).withColumn("private_ip", _ipv6_private(ip))))
    out = out.withColumn("curl_agent", curl_agent(F.col("user_agent")))
    return out.withColumn("blocked", F.coalesce(F.col("private_ip"), F.lit(False)) | F.col("curl_agent"))


def webhook_signatures(deliveries: DataFrame, secret: str) -> DataFrame:
    """Whether each delivery's signature is the body's HMAC-SHA256 under ``secret``."""
    return deliveries.select("seq", signature_valid(F.col("body"), F.col("signature"), secret).alias("signature_valid"))


def encrypt_phones(users: DataFrame, key: str) -> DataFrame:
    """Authenticated encryption of every phone, with the decrypted value as proof."""
    tokens = users.select("id", encrypt_text(F.col("phone"), key).alias("token"))
    return tokens.select("id", "token", decrypt_text(F.col("token"), key).alias("decrypted"))
