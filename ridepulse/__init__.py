"""ridepulse: Spark jobs for a stream of taxi-ride records.

Rides arrive as queue deliveries, are landed as JSON files, enriched with zone names
and durations, upserted into a keyed ride table, checked against alert rules per
micro-batch and reported on through a tracker log and dashboard figures.  Every job is
a DataFrame or Structured Streaming plan; the same transformations serve batch and
streaming.
"""

__all__ = ["schemas"]
