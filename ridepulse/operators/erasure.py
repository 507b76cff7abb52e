"""Erase riders from landed rides, queue deliveries and the tracker log.

An item is erased when its ``user_id`` is a listed rider, whether the id is a number or text.  A delivery
record or tracker message that cannot be read may hide a rider, so it goes to quarantine.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.json_text import is_json_object
from ..sources.tracker import decode_envelopes

KEPT, ERASED, QUARANTINED = "kept", "erased", "quarantined"


def _listed(user_id: Column, riders: Iterable[int]) -> Column:
    return F.coalesce(user_id.try_cast("double").isin([float(r) for r in riders]), F.lit(False))


def _fate(readable: Column, user_id: Column, riders: Iterable[int]) -> Column:
    return F.when(~readable, QUARANTINED).when(_listed(user_id, riders), ERASED).otherwise(KEPT)


def judged_rides(rides: DataFrame, riders: Iterable[int]) -> DataFrame:
    """Landed rides with their ``fate``."""
    return rides.withColumn("fate", _fate(F.lit(True), F.col("user_id"), riders))


def judged_messages(messages: DataFrame, riders: Iterable[int]) -> DataFrame:
    """Tracker messages with their ``fate``."""
    user_id = F.get_json_object("document", "$.user_id")
    return decode_envelopes(messages).withColumn("fate", _fate(F.col("accepted"), user_id, riders)).select(*messages.columns, "fate")


def judged_deliveries(deliveries: DataFrame, riders: Iterable[int]) -> DataFrame:
    """Deliveries with ``fates``, one for each of their records."""
    fate = lambda record: _fate(F.coalesce(is_json_object(record["body"]), F.lit(False)), F.get_json_object(record["body"], "$.user_id"), riders)
    return deliveries.withColumn("fates", F.transform("Records", fate))


def records_of_fate(deliveries: DataFrame, fate: str) -> Column:
    """The records of a judged delivery that have this fate, in order."""
    return F.filter("Records", lambda record, at: F.get("fates", at) == fate)


def fates(judged: DataFrame) -> DataFrame:
    """Number of items, and of those erased, quarantined and kept, over a ``fate`` column."""
    return judged.agg(F.count(F.lit(1)).alias("items"), *[F.count_if(F.col("fate") == f).alias(f) for f in (ERASED, QUARANTINED, KEPT)])
