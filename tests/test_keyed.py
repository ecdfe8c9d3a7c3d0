"""Tables in hash buckets of their key, and replacing partitions."""

import os
from tierline.operators.dedup import latest_per_key
from tierline.sources.keyed import KeyedTable
from tierline.sources.tables import replace_partitions, write_table


def files_of(path):
    return {os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


def test_replaced_partitions_may_become_empty(spark, tmp_path):
    path = str(tmp_path / "t")
    write_table(spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, None)], "n int, p string"), path, partition_by=["p"])
    replace_partitions(spark.createDataFrame([(5, "a")], "n int, p string"), path, "p", ["a", "b", "x"])
    got = spark.read.schema("n int, p string").parquet(path).collect()
    assert sorted((r.n, r.p) for r in got) == [(3, "c"), (4, None), (5, "a")]


def test_update_from_the_table_itself_shuffles_once(spark, tmp_path):
    rows = spark.createDataFrame([(f"k{i % 40}", i) for i in range(100)], "k string, n int")
    table = KeyedTable(spark, str(tmp_path / "t"), rows.schema, "k", buckets=4)
    table.update(table.gathered(rows.filter("n < 40")))
    newest = latest_per_key(table.gathered(table.rows().unionByName(rows)), ["_bucket", "k"], order_by="n")
    assert newest._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    table.update(newest)
    assert sorted(tuple(r) for r in table.rows().collect()) == sorted((f"k{i % 40}", i) for i in range(60, 100))
