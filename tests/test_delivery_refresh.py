"""A delivery updates the stored models to what a full rebuild would give."""

import tempfile
from collections import Counter

import pytest

from revcycle import schemas
from revcycle.plans import delivery


def _rows(frame):
    return Counter(tuple(str(v) for v in r) for r in frame.drop(*schemas.LINEAGE).collect())


def test_row_changes_tell_missing_values_apart_and_shuffle_no_wide_rows(spark):
    kind = "a string, b string, _source_file string, _loaded_at string"
    before = spark.createDataFrame([("x", None, "f", "1"), ("x", None, "f", "1"), (None, None, "f", "1"), ("y", "z", "f", "1")], kind)
    after = spark.createDataFrame([(None, "x", "g", "2"), ("x", None, "g", "2"), (None, None, "g", "2"), ("y", "z", "g", "2")], kind)
    changes = delivery.row_changes(before, after)
    assert tuple(changes.first()) == (4, 4, 1, 1)
    plan = changes._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(_mark0" in plan
