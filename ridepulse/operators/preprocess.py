"""Configured preprocessing: an ordered list of named steps over all ride rows.

A step is any function from DataFrame to DataFrame; it may add, change or drop columns and rows.  Batch jobs
and the ride stream take the same list.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from .enrich import enrich


@dataclass(frozen=True)
class Step:
    name: str
    apply: Callable[[DataFrame], DataFrame]


class StepFailed(RuntimeError):
    """A preprocessing step failed; ``step`` is its name."""

    def __init__(self, step: str, cause: Exception):
        super().__init__(f"preprocessing step {step!r} failed: {cause}")
        self.step = step


def clean_names(rides: DataFrame) -> DataFrame:
    """Zone names without blanks at either end."""
    return rides.withColumns({c: F.trim(c) for c in ("PULocationName", "DOLocationName")})


def with_route(rides: DataFrame) -> DataFrame:
    """Add ``route``, both zone names in travel order; null if either is."""
    return rides.withColumn("route", F.concat("PULocationName", F.lit(" > "), "DOLocationName"))


def default_steps(zones: DataFrame, keep: Iterable[str] = ()) -> list[Step]:
    """Enrich rides, clean zone names and add the route; ``keep`` names landing columns to carry along."""
    keep = list(keep)
    return [Step("enrich", lambda rides: enrich(rides, zones, keep)), Step("clean_names", clean_names), Step("route", with_route)]


def run_steps(rides: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """The rows that the last step returns; a step that Spark cannot plan raises StepFailed."""
    for step in steps:
        try:
            rides = step.apply(rides)
        except Exception as error:
            raise StepFailed(step.name, error) from error
    return rides


def failing_step(rides: DataFrame, steps: Sequence[Step]) -> str | None:
    """Name of the first step whose rows cannot be computed.

    Steps run fused into one job, so a failure while rows are computed names no step.  Only then are the
    steps run one by one, without keeping their rows.
    """
    for count, step in enumerate(steps, 1):
        try:
            run_steps(rides, steps[:count]).write.format("noop").mode("overwrite").save()
        except Exception:
            return step.name
    return None
