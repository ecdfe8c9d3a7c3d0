"""Applying a change feed as a stream with per-key state in the state store.

A streaming aggregation keeps, per key, the change with the greatest sequence number,
so a late, older change never replaces it and a delete stays deleted until a
later-sequenced change arrives. Each micro-batch only touches the keys it carries, and
their newest changes are logged, one folder per batch id, so a replayed batch rewrites
its own folder; the table is the newest logged change per key without deletes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.sources.tables import partition_folder


def newest_changes(changes: DataFrame, key: str, seq: str) -> DataFrame:
    """Each key's change with the greatest ``seq``; on a stream, over all that has arrived."""
    rest = [c for c in changes.columns if c != key]
    newest = changes.groupBy(key).agg(F.max_by(F.struct(*rest), seq).alias("_newest"))
    return newest.select(key, "_newest.*").select(*changes.columns)


def stream_apply_changes(stream: DataFrame, key: str, seq: str, log_path: str, checkpoint: str) -> None:
    """Run the change stream to the end of what is available, logging the newest change of
    every key that a micro-batch carries below ``log_path``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(partition_folder(log_path, batch=batch_id))

    query = (newest_changes(stream, key, seq).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
             .outputMode("update").trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def applied_table(spark: SparkSession, log_path: str, schema: str, key: str, seq: str, op: str) -> DataFrame:
    """The table after every logged change: each key's newest change, deletes dropped."""
    log = spark.read.schema(f"{schema}, batch bigint").parquet(log_path).drop("batch")
    w = Window.partitionBy(key).orderBy(F.col(seq).desc())
    newest = log.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
    return newest.filter(F.col(op) != "D")
