"""Consecutive ids over random batches: no gaps, continuing after the maximum, following the order."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staylake.operators.ids import consecutive_ids

keys = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 5)), st.integers(0, 3)), max_size=300)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=keys, parts=st.integers(1, 12), start=st.integers(1, 10 ** 12))
def test_ids_are_consecutive_and_ordered(spark, rows, parts, start):
    df = spark.createDataFrame(rows, "a int, b int").repartition(parts)
    out = consecutive_ids(df, [F.asc_nulls_last("a"), F.asc("b")], "id", F.lit(start).cast("bigint")).collect()
    ids = sorted(r.id for r in out)
    assert ids == list(range(start, start + len(rows)))
    by_id = [(r.a, r.b) for r in sorted(out, key=lambda r: r.id)]
    assert by_id == sorted(rows, key=lambda t: (t[0] is None, t[0] if t[0] is not None else 0, t[1]))
