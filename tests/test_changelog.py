"""Keyed change logs against a plain dictionary model."""

import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st

from reelhouse.sources import changelog

keys = st.one_of(st.none(), st.integers(0, 4))
batch = st.lists(st.tuples(keys, st.integers(0, 99)), min_size=1, max_size=6, unique_by=lambda kv: kv[0])
plans = st.lists(st.tuples(batch, st.booleans()), min_size=1, max_size=4)


@settings(max_examples=5, deadline=None)
@given(plans)
def test_current_rows_follow_the_latest_batch(spark, plan):
    out = tempfile.mkdtemp(prefix="run-") + "/log"
    model: dict = {}
    for batch_id, (rows, snapshot_after) in enumerate(plan, start=1):
        changelog.publish(spark.createDataFrame(rows, "k int, v int"), out, batch_id)
        model.update(dict(rows))
        if snapshot_after:
            assert changelog.compact(spark, out, ["k"]) == batch_id
        got = {r.k: r.v for r in changelog.current(spark, out, ["k"]).collect()}
        assert got == model
    # Replaying the last batch changes nothing.
    changelog.publish(spark.createDataFrame(plan[-1][0], "k int, v int"), out, len(plan))
    assert {r.k: r.v for r in changelog.current(spark, out, ["k"]).collect()} == model
    # An earlier version stays readable.
    first = dict(plan[0][0])
    assert {r.k: r.v for r in changelog.current(spark, out, ["k"], upto=1).collect()} == first
