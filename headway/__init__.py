"""headway: GTFS-Realtime feed ingestion and snapshot history on Apache Spark.

Landed poll responses become an append-only ingest table of changed feed
messages; archived snapshot files become flat vehicle positions, alert and
trip-update tables, and type-2 history of how every record changed.
"""

__version__ = "0.1.0"
