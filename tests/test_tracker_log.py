import datetime as dt
import json
import os

import pytest

from ridepulse.operators import preprocess
from ridepulse.plans import rides
from ridepulse.sources.tables import read_zones


def _same(a, b):
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_preprocessing_steps_run_in_order(spark, data_dir):
    tables = f"{data_dir}/odd"
    steps = preprocess.default_steps(read_zones(spark, tables))
    _same(rides.configured_preprocessing(spark, tables, steps[:1]), rides.enriched_rides(spark, tables))
    tidy = rides.configured_preprocessing(spark, tables)
    assert tidy.filter("route LIKE ' %' OR route LIKE '% ' OR (route IS NULL) != (PULocationName IS NULL OR DOLocationName IS NULL)").isEmpty()
    early = rides.configured_preprocessing(spark, tables, [steps[0], steps[2], steps[1]])
    assert not early.filter("route LIKE ' %' OR route LIKE '% '").isEmpty()
    assert early.filter("PULocationName LIKE ' %'").isEmpty()
