"""Published versions: readers see the newest complete one, never a partial write."""

from __future__ import annotations

import os
import tempfile

from swipeguard.plans.publish import complete_versions, publish, read_current


def test_partial_version_is_never_read(spark):
    root = tempfile.mkdtemp(prefix="versions-")
    first = spark.createDataFrame([(1, 10.0)], "card_id BIGINT, ucl DOUBLE")
    publish(first, root)
    # An interrupted publish: a newer version folder holding data but no completion marker.
    partial = os.path.join(root, "v=99991231T000000000000-partial")
    spark.createDataFrame([(2, 20.0)], "card_id BIGINT, ucl DOUBLE").write.parquet(partial)
    os.remove(os.path.join(partial, "_SUCCESS"))
    assert [r.card_id for r in read_current(spark, root).collect()] == [1]
    second = spark.createDataFrame([(3, 30.0)], "card_id BIGINT, ucl DOUBLE")
    path = publish(second, root)
    assert complete_versions(spark, root)[-1] == path
    assert [r.card_id for r in read_current(spark, root).collect()] == [3]
    assert len(complete_versions(spark, root)) == 2
    assert [r.card_id for r in spark.read.parquet(complete_versions(spark, root)[0]).collect()] == [1]
