"""The daily close of the ledger, run over all days that its inputs cover."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftledger.operators.closing import close_days, ledger_store
from giftledger.plans.posting import POST_CASH_GIFTS_SQL
from giftledger.plans.quality import PARSE_WEBHOOKS_SQL
from giftledger.plans.settlement import PAYMENTS_BY_ORDER_SQL
from giftledger.plans.tables import _t
from giftledger.session import run_folder

INPUTS = ["occasions", "users", "gifts", "payments", "gift_requests", "gateway_replies", "webhook_deliveries"]
DATED = INPUTS[-3:]


def close_ledger_days(spark: SparkSession, root: str, store: str | None = None, days_per_run: int = 62) -> DataFrame:
    """Closing balances per day and occasion with credits.

    ``store`` is the folder that keeps credits and balances from run to run,
    by default a new one.  Days are closed in date order, ``days_per_run`` at a
    time; closing days that are closed already replaces them.
    """
    tables = {name: _t(spark, root, name) for name in INPUTS}
    kept = ledger_store(spark, store or run_folder(spark, "ledger_days"))
    span = reduce(DataFrame.unionByName, [tables[name].select(F.to_date("ts").alias("day")) for name in DATED]).agg(
        F.min("day").alias("first"), F.max("day").alias("last")).first()
    first = span["first"]
    while first is not None and first <= span["last"]:
        last = min(first + dt.timedelta(days=days_per_run - 1), span["last"])
        close_days(kept, tables, first, last)
        first = last + dt.timedelta(days=1)
    return kept.read("balances").select("day", "event_id", "credits", "credited", "total_amount", "online_amount", "cash_amount")


CLOSE_LEDGER_DAYS_SQL = f"""
WITH m AS ({PAYMENTS_BY_ORDER_SQL}),
opened AS (SELECT r.order_id, r.seq, r.ts, g.event_id, g.amount
           FROM gateway_replies r JOIN (SELECT DISTINCT id, event_id, amount FROM gifts) g ON g.id = r.transaction_id
           WHERE r.kind = 'order_created'
             AND r.order_id NOT IN (SELECT gateway_payment_id FROM payments WHERE gateway_payment_id IS NOT NULL)),
reports AS (SELECT 'client_verify' AS source, seq, ts, order_id FROM gateway_replies WHERE kind = 'client_verify' AND signature_valid
            UNION ALL
            SELECT 'webhook', p.seq, d.ts, p.order_id FROM ({PARSE_WEBHOOKS_SQL}) p JOIN webhook_deliveries d USING (seq)
            WHERE p.parse_status = 'ok' AND p.event IN ('payment.captured', 'order.paid')),
late AS (SELECT r.source, r.seq, arg_min(o.event_id, o.seq) AS event_id, arg_min(o.amount, o.seq) AS amount
         FROM reports r JOIN opened o ON o.order_id = r.order_id AND o.ts < r.ts GROUP BY r.source, r.seq),
credit AS (SELECT r.ts, 'online' AS kind, coalesce(m.event_id, l.event_id) AS event_id, coalesce(m.gift_amount, l.amount) AS amount
           FROM reports r LEFT JOIN m USING (order_id) LEFT JOIN late l ON l.source = r.source AND l.seq = r.seq
           WHERE coalesce(m.event_id, l.event_id) IS NOT NULL
           UNION ALL
           SELECT r.ts, 'cash', p.event_id, p.amount FROM ({POST_CASH_GIFTS_SQL}) p JOIN gift_requests r USING (seq) WHERE p.accepted),
daily AS (SELECT CAST(timezone('UTC', ts) AS DATE) AS day, event_id, count(*) AS credits, sum(amount) AS credited,
                 coalesce(sum(amount) FILTER (kind = 'online'), 0) AS online, coalesce(sum(amount) FILTER (kind = 'cash'), 0) AS cash
          FROM credit GROUP BY 1, 2)
SELECT d.day, d.event_id, d.credits, d.credited, o.total_amount + sum(d.credited) OVER w AS total_amount,
       o.online_amount + sum(d.online) OVER w AS online_amount, o.cash_amount + sum(d.cash) OVER w AS cash_amount
FROM daily d JOIN occasions o ON o.id = d.event_id
WINDOW w AS (PARTITION BY d.event_id ORDER BY d.day)
"""
