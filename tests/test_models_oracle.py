"""Each query with reference SQL agrees with it, run by DuckDB over the same raw tables.

The odd tables hold nulls, repeated rows and repeated keys; sf0.01 is a
regular scale.
"""

import pytest

from revcycle import jobs
from revcycle.plans import oracle
from tests.conftest import data_dir
from tests.oracle_compare import compare

NAMES = [n for n in oracle.available() if hasattr(jobs, n) and not n.startswith("stg_")]
STAGING = [n for n in oracle.available() if n.startswith("stg_")]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", STAGING + NAMES)
def test_query_matches_reference_sql(spark, scale, name):
    root = data_dir(scale)
    df = getattr(jobs, name)(spark, root)
    assert compare(df, oracle.oracle_sql(name), root) == []
