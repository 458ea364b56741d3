"""adlake: advertising-metrics ingestion on Spark.

Reads recorded API pages and JSON Lines landing files, flattens and types them
against the declared insight schema, removes duplicates by business key and
loads them into a fact table by append, full reload or upsert, in batch or as
a Structured Streaming file stream. Time-zone and reporting-period helpers are
column expressions over whole tables.
"""

__all__ = ["schemas"]
