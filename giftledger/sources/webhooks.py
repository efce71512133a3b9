"""Parsing of raw payment-gateway webhook bodies.

Bodies are parsed once into a VARIANT with ``try_parse_json``.  Unlike
``get_json_object``, a variant tells a JSON null from a missing key and
rejects single-quoted or truncated text, which the classification needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftledger.session import prepare

WEBHOOK_PATH = "/api/v1/webhooks/razorpay"
WEBHOOK_TEST_PATH = "/api/v1/webhooks/razorpay/test"

# Gateway event names and the (payment status, gift status) each one sets.
EVENT_STATUSES = {
    "payment.captured": ("completed", "completed"),
    "payment.failed": ("failed", "failed"),
    "payment.authorized": ("processing", "pending"),
    "order.paid": ("completed", "completed"),
}


def _get(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_object(v: Column, path: str) -> Column:
    """True when ``path`` leads to an object.

    Casting to an empty struct succeeds only for objects and touches no
    fields; taking the object out as a variant would copy all of it.
    """
    return F.try_variant_get(v, path, "struct<>").isNotNull()


def _not_object(v: Column, path: str) -> Column:
    """True when something is at ``path`` (possibly a JSON null) that is not an object."""
    return ~_is_object(v, path) & _get(v, path).isNotNull()


def _classify(x: Column) -> Column:
    """Struct(event, order_id, parse_status) from the pieces of one parsed body."""
    order, event = x["order"], x["event"]
    text = F.when(_kind(order) == "STRING", F.try_variant_get(order, "$", "string"))
    empty = (order.isNull() | F.when(text.isNotNull(), text == "").otherwise(
        F.to_json(order).isin("null", "false", "[]", "{}")
        | ((_kind(order) != "BOOLEAN") & (F.try_variant_get(order, "$", "double") == 0))))
    status = (F.when(x["broken"], "error").when(F.coalesce(empty, F.lit(False)), "invalid_payload")
              .when(text.isNotNull(), "ok").otherwise("error"))
    return F.struct(
        F.when(_kind(event) == "STRING", F.try_variant_get(event, "$", "string")).alias("event"),
        F.when(status == "ok", text).alias("order_id"), status.alias("parse_status"))


def _parse_alone(body: Column) -> Column:
    """An array whose only element is the body; NULL for anything but one valid JSON value.

    The parser ignores text after the first value.  Within brackets such text
    either breaks the syntax, adds an element, or begins with a bracket of its
    own; only the last needs a second look, within braces.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    closes_early = body.rlike(r"\}\s*\]") & F.try_parse_json(F.concat(F.lit('{"body":'), body, F.lit("}"))).isNull()
    return F.when(~closes_early, listed)


def parse_webhook_body(body: Column) -> Column:
    """Struct(event, order_id, parse_status) for one raw body.

    parse_status: 'error' for text that is not one JSON object, or whose
    payload / payment / entity is present but not an object; 'invalid_payload'
    when order_id is missing, null, false, zero or empty; 'ok' when it is any
    other string; else 'error', as no payment has such an id.  Of a repeated
    key the last value counts (see ``session.prepare``).

    The body is parsed once and its pieces are bound as lambda variables, so
    the optimizer cannot copy the parse into every place that reads a piece.
    """
    def pieces(v: Column) -> Column:
        broken = (~_is_object(v, "$[0]") | _get(v, "$[1]").isNotNull() | _not_object(v, "$[0].payload")
                  | _not_object(v, "$[0].payload.payment") | _not_object(v, "$[0].payload.payment.entity"))
        return F.struct(broken.alias("broken"), _get(v, "$[0].payload.payment.entity.order_id").alias("order"),
                        _get(v, "$[0].event").alias("event"))

    parsed = F.transform(F.array(_parse_alone(body)), lambda v: F.transform(F.array(pieces(v)), _classify)[0])
    return parsed[0]


def parse_webhooks(deliveries: DataFrame, path: str = WEBHOOK_PATH) -> DataFrame:
    """One row per delivery on the webhook path: seq, ts, event, order_id, parse_status.

    Other columns of ``deliveries`` (body, signature) are carried along.  The
    parsed columns come out of a generator, since filters on them would else be
    pushed below it and parse every body again.
    """
    prepare(deliveries.sparkSession)
    d = deliveries.filter(F.col("path") == path)
    return d.select(*deliveries.columns, F.inline(F.array(parse_webhook_body(F.col("body")))))
