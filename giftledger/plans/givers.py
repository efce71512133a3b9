"""Jobs that find givers: searches for names, and entries that may be one giver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftledger.operators import gift_search, reports
from giftledger.operators import similar_givers as similar
from giftledger.plans.tables import _t
from giftledger.session import run_folder


def search_submitted_givers(spark: SparkSession, root: str) -> DataFrame:
    """Each submitted gift's giver searched among the gifts its occasion already has; the index stays in the run's folder."""
    folder = run_folder(spark, "gift_search")
    gift_search.searchable_gifts(_t(spark, root, "gifts")).write.parquet(f"{folder}/gifts")
    gifts = spark.read.parquet(f"{folder}/gifts")
    gift_search.index_gifts(gifts).write.parquet(f"{folder}/pieces")
    searches = _t(spark, root, "gift_requests").select("seq", "event_id", F.col("sender_name").alias("query"))
    return gift_search.answer_searches(spark.read.parquet(f"{folder}/pieces"), gifts, searches).select("seq", "total_count", "gift_ids")


SEARCH_SUBMITTED_GIVERS_SQL = r"""
WITH g AS (SELECT DISTINCT id, event_id, lower(sender_name) AS name, lower(address) AS address, created_at FROM gifts WHERE status = 'completed'),
q AS (SELECT DISTINCT event_id, sender_name AS query, lower('%' || sender_name || '%') AS pattern FROM gift_requests WHERE length(sender_name) > 1),
m AS (SELECT q.event_id, q.query, g.id, row_number() OVER (PARTITION BY q.event_id, q.query ORDER BY g.created_at DESC NULLS FIRST, g.id) AS place
      FROM q JOIN g ON g.event_id = q.event_id AND (g.name LIKE q.pattern ESCAPE '\' OR g.address LIKE q.pattern ESCAPE '\')),
a AS (SELECT event_id, query, count(*) AS n, list(id ORDER BY place) FILTER (place <= 10) AS ids FROM m GROUP BY 1, 2)
SELECT r.seq, CASE WHEN length(r.sender_name) > 1 THEN coalesce(a.n, 0) END AS total_count,
       CASE WHEN length(r.sender_name) > 1 THEN coalesce(a.ids, []) END AS gift_ids
FROM gift_requests r LEFT JOIN a ON a.event_id = r.event_id AND a.query = r.sender_name
"""


def similar_givers(spark: SparkSession, root: str) -> DataFrame:
    """Pairs in each host's book of givers that are probably one giver typed in two ways."""
    folder = run_folder(spark, "similar_givers")
    reports.giver_book(_t(spark, root, "occasions"), _t(spark, root, "gifts")).write.parquet(f"{folder}/book")
    return similar.similar_givers(spark.read.parquet(f"{folder}/book"))
