"""Streaming jobs: after consuming every micro-batch they equal the batch result,
and a restart or replay changes nothing."""

import pytest
from tierline.streaming.changes import applied_table, newest_changes, stream_apply_changes


def test_late_changes_lose_across_restarts(spark, tmp_path):
    schema = "id bigint, seq bigint, op string, v string"
    root, log, checkpoint = (str(tmp_path / name) for name in ("in", "log", "checkpoint"))
    for rows in ([(1, 5, "U", "new"), (2, 3, "D", None), (3, 1, "I", "first"), (1, 4, "U", "older")],
                 [(1, 2, "I", "late"), (2, 1, "I", "late"), (3, 2, "U", "second"), (None, 1, "I", "no id")]):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(root)
        stream_apply_changes(spark.readStream.schema(schema).parquet(root), "id", "seq", log, checkpoint)
    table = applied_table(spark, log, schema, "id", "seq", "op").collect()
    assert {(r.id, r.seq, r.v) for r in table} == {(1, 5, "new"), (3, 2, "second"), (None, 1, "no id")}


def test_changes_are_compared_without_a_call_per_key(spark):
    plan = newest_changes(spark.createDataFrame([(1, 1, "a")], "id int, seq int, v string"), "id", "seq")
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in text and "Pandas" not in text and "Python" not in text
