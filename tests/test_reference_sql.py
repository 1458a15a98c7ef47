"""Every job that ships a reference SQL file returns exactly the rows that SQL returns."""

from __future__ import annotations

import os

import pytest

from drytrace import jobs
from drytrace.plans import reference_sql

from tests.helpers import assert_same, duck, duck_rows, rows_of

PLANS_DIR = os.path.dirname(reference_sql.__code__.co_filename)
NAMES = sorted(f[:-4] for f in os.listdir(PLANS_DIR) if f.endswith(".sql"))


@pytest.fixture(scope="module")
def con(small_dir):
    return duck(small_dir)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, small_dir, con, name):
    df = getattr(jobs, name)(spark, small_dir)
    cols, expected = duck_rows(con, reference_sql(name), digits=5)
    assert df.columns == cols
    assert_same(rows_of(df, digits=5), expected, name)
