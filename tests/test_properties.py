"""Laws checked on generated rows: idempotence, batch splitting and partition independence."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import spark_rows
from risklake.operators.dedup import dedup_by_key, keep_first

KEYS = st.sampled_from(["a", "b", "c", "", None])
ROWS = st.lists(st.tuples(KEYS, st.integers(0, 5), st.integers(0, 1000)), min_size=0, max_size=30)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(ROWS)
def test_dedup_is_idempotent_and_keeps_one_row_per_key(spark, rows):
    df = spark.createDataFrame(rows, "k string, v int, seq int")
    once = dedup_by_key(df, ["k"])
    assert spark_rows(dedup_by_key(once, ["k"])) == spark_rows(once)
    assert once.count() == len({r[0] for r in rows})


@SETTINGS
@given(ROWS, st.integers(1, 6))
def test_first_seen_does_not_depend_on_partitioning(spark, rows, parts):
    rows = [(k, v, i) for i, (k, v, _) in enumerate(rows)]
    df = spark.createDataFrame(rows, "k string, v int, seq int")
    a = keep_first(df.coalesce(1), ["k"], ["seq"])
    b = keep_first(df.repartition(parts), ["k"], ["seq"])
    assert spark_rows(a) == spark_rows(b)


OPS = st.sampled_from(["upsert", "delete", "DELETE", None, "update"])
CHANGES = st.lists(st.tuples(st.sampled_from(["a", "b", "c", "d"]), st.integers(0, 9), OPS), max_size=20)
