"""The Spark fold equals a plain-Python walk of the same rules, row for row."""

from __future__ import annotations

import math

import pytest

import brute_force
from swipeguard.plans import screening_jobs


def _same(expected: dict, spark_df):
    got = {(r.kafka_partition, r.kafka_offset): r.asDict() for r in spark_df.toLocalIterator()}
    assert set(got) == set(expected)
    for key, exp in expected.items():
        row = got[key]
        for col, want in exp.items():
            have = row[col]
            if isinstance(want, float) and have is not None:
                assert math.isclose(have, want, rel_tol=1e-9, abs_tol=1e-9), (key, col, want, have)
            else:
                assert have == want, (key, col, want, have)


@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_fold_equals_python_walk(spark, request, which):
    data_dir = request.getfixturevalue(which)
    expected, _ = brute_force.screen_tables(data_dir)
    _same(expected, screening_jobs.last_genuine_state(spark, data_dir))
