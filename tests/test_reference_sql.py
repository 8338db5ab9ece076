"""Every job with a reference query returns exactly its rows, on the given tables and the odd copy."""

from __future__ import annotations

import os

import pytest

from loopline.plans import analytics, loading, network
from loopline.plans.reference import reference_names, reference_sql
from tests.oracle import assert_same, duck

JOBS = {n: getattr(m, n) for m in (network, analytics, loading) for n in dir(m) if not n.startswith("_")}
NAMES = [n for n in reference_names() if n in JOBS]
SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def connections(tables_root):
    return {s: duck(os.path.join(tables_root, s)) for s in SCALES}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference(spark, tables_root, connections, name, scale):
    tables_dir = os.path.join(tables_root, scale)
    df = JOBS[name](spark, tables_dir)
    assert_same(df, connections[scale], reference_sql(name))


def test_every_reference_has_a_job():
    assert set(reference_names()) <= set(JOBS)
