"""Every job with a reference SQL file returns the same rows as that SQL in DuckDB.

Run on sf0.01 and on the small ``odd`` copy of the tables (nulls, repeated
rows and repeated keys), when it is present beside the scale folders.
"""

from __future__ import annotations

import os

import pytest

from oracle import assert_same, duck
from payspan.operators.reference_sql import available, reference_sql
from payspan.plans import jobs


@pytest.fixture(scope="module", params=("sf0.01", "odd"))
def scale(request, data_dir):
    root = os.path.join(data_dir, request.param)
    if not os.path.isdir(root):
        pytest.skip(f"no {request.param} tables")
    return root, duck(root)


@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, scale, name):
    root, con = scale
    assert_same(getattr(jobs, name)(spark, root), con, reference_sql(name))
