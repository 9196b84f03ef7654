"""quarry: a Bronze -> Silver -> Gold analytics engine on Spark.

Batch taxi-trip loads and streaming component-price events are landed raw,
validated (rejects are quarantined with a reason), de-duplicated on natural
keys, loaded idempotently into fact tables and recorded in a run ledger.
Reports read the fact tables on demand.

Everything is expressed with DataFrames, Spark SQL functions and Structured
Streaming; no Python code runs per row.
"""

__version__ = "0.1.0"
