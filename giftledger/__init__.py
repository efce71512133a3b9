"""giftledger: gift and payment ledger analytics on Spark.

Hosts create occasions, guests give money in cash or online, a payment
gateway reports back through webhooks, and an API logs every request.  This
package turns those tables and logs into reports, validation results, batch
merges, settlements and traffic decisions, computed for every key at once
with the DataFrame and Structured Streaming APIs.

Layout:

* ``sources``   -- declared schemas, typed readers, webhook parsing, snapshot writers
* ``functions`` -- column expressions (time labels, codes, money, signatures, crypto)
* ``operators`` -- DataFrame-in, DataFrame-out operators
* ``plans``     -- whole jobs over a folder of tables, ``job(spark, root)``
* ``streaming`` -- Structured Streaming forms of the stateful operators
"""

AS_OF = "2026-01-01 00:00:00"
