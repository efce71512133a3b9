"""Jobs on what users owe each other and on the gateway's books."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from giftledger.operators import givebacks
from giftledger.plans.quality import PARSE_WEBHOOKS_SQL
from giftledger.plans.reports import PLAIN_TEXT_SQL
from giftledger.plans.tables import _t
from giftledger.session import run_folder


def gifts_to_return(spark: SparkSession, root: str) -> DataFrame:
    """Gifts balanced between every two users; gifts without one certain giver are written to the run's folder."""
    folder = run_folder(spark, "gifts_to_return")
    givebacks.identified_gifts(_t(spark, root, "gifts"), _t(spark, root, "sender_profiles")).write.parquet(f"{folder}/gifts")
    identified = spark.read.parquet(f"{folder}/gifts")
    identified.filter("givers != 1").select("id", "givers").write.parquet(f"{folder}/uncertain")
    return givebacks.gifts_to_return(identified)


GIFTS_TO_RETURN_SQL = f"""
WITH g AS (SELECT DISTINCT id, sender_id, receiver_id, sender_name, address, amount, type, created_at FROM gifts WHERE status = 'completed'),
p AS (SELECT {PLAIN_TEXT_SQL.format("name")} AS name, {PLAIN_TEXT_SQL.format("address")} AS address, min(user_id) AS user_id
      FROM sender_profiles GROUP BY 1, 2 HAVING count(DISTINCT user_id) = 1),
k AS (SELECT sender_id AS giver, receiver_id AS receiver, amount, created_at FROM g WHERE type = 'online'
      UNION ALL
      SELECT p.user_id, g.receiver_id, g.amount, g.created_at
      FROM g JOIN p ON p.name = {PLAIN_TEXT_SQL.format("g.sender_name")} AND p.address = {PLAIN_TEXT_SQL.format("g.address")}
      WHERE g.type IS DISTINCT FROM 'online'),
s AS (SELECT giver AS user_id, receiver AS other_id, amount AS given, 0 AS received, NULL AS last FROM k WHERE giver <> receiver
      UNION ALL SELECT receiver, giver, 0, amount, created_at FROM k WHERE giver <> receiver)
SELECT user_id, other_id, sum(given) AS given, sum(received) AS received, sum(received) - sum(given) AS to_return, max(last) AS last_received_at
FROM s GROUP BY 1, 2
"""


def reconcile_gateway(spark: SparkSession, root: str) -> DataFrame:
    """The gateway's money against the ledger's, per order; completed payments without an order go to the run's folder."""
    payments = _t(spark, root, "payments")
    (payments.filter("status = 'completed' AND gateway_payment_id IS NULL").select("id", "transaction_id", "amount")
     .write.parquet(f"{run_folder(spark, 'reconcile_gateway')}/without_order"))
    return givebacks.reconcile_gateway(_t(spark, root, "webhook_deliveries"), payments)


RECONCILE_GATEWAY_SQL = f"""
WITH r AS (SELECT h.order_id, arg_max(CAST(d.body AS JSON), h.seq) AS body FROM ({PARSE_WEBHOOKS_SQL}) h JOIN webhook_deliveries d USING (seq)
           WHERE h.parse_status = 'ok' AND h.event IN ('payment.captured', 'order.paid') GROUP BY 1),
c AS (SELECT order_id, CASE WHEN json_type(body, '$.payload.payment.entity.amount') IN ('BIGINT', 'UBIGINT')
                            THEN CAST(json_extract_string(body, '$.payload.payment.entity.amount') AS DECIMAL(30,2)) * 0.01 END AS captured FROM r),
p AS (SELECT gateway_payment_id AS order_id, sum(amount) FILTER (status = 'completed') AS booked FROM payments
      WHERE gateway_payment_id IS NOT NULL GROUP BY 1)
SELECT coalesce(c.order_id, p.order_id) AS order_id, captured, booked,
       CASE WHEN p.order_id IS NULL THEN 'not_in_ledger' WHEN booked IS NULL THEN 'not_booked' WHEN c.order_id IS NULL THEN 'not_captured'
            WHEN captured IS NULL THEN 'amount_unknown' WHEN captured <> booked THEN 'amount_differs' END AS issue
FROM c FULL JOIN p ON p.order_id = c.order_id WHERE c.order_id IS NOT NULL OR booked IS NOT NULL
"""
