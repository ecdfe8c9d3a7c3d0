"""Mix sources to target weights by systematic sampling.

Every document of a source expects the same number of copies. Documents are ordered by
size within their source, the expected copies are summed up along that order from one
random offset, and a document is emitted once for each whole number that its step
crosses. Ordering by size spreads long and short documents evenly over the mix, so the
words taken stay near the target.

The running sum is not computed in one task per source: a source is cut into groups of
bounded size, whose counts give each group its start.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.llm.text import WORD, stored

WEIGHTS = (3.0, 1.0, 2.0)
GROUP_ROWS = 10_000
OFFSET_STEPS = 1 << 30


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = 1.5,
                   most_copies: float = 2.0) -> DataFrame:
    """Target size of each source; ``sources`` has one row per source with its size.

    Sources take the weights in turn, by code point with null last. Together they get
    ``budget`` times all sizes; none gets more than ``most_copies`` times its own, and
    what it cannot take goes to the others by weight. Sorted by how soon a source fills
    up, the share per weight follows from running sums in one pass.
    """
    everything = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    full = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    shares = (sources.withColumn("weight", weight)
              .withColumn("cap", most_copies * F.col("source_size"))
              .withColumn("total", F.sum("source_size").over(everything))
              .withColumn("full_before", F.sum("cap").over(full) - F.col("cap"))
              .withColumn("weight_left", F.sum("weight").over(everything) - F.sum("weight").over(full) + F.col("weight"))
              .withColumn("share", (budget * F.col("total") - F.col("full_before")) / F.col("weight_left")))
    open_share = F.min(F.when(F.col("share") * F.col("weight") < F.col("cap"),
                              F.struct(F.col("cap") / F.col("weight"), F.col("share").alias("share")))).over(everything)
    return shares.select("source", "source_size", F.coalesce(
        F.least("cap", open_share["share"] * F.col("weight")), F.col("cap")).alias("target"))


def plan_copies(docs: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = 1.5, most_copies: float = 2.0,
                seed: int = 17, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source") -> DataFrame:
    """Every row of ``docs`` with a struct column ``mix``: size (words), source_size, target
    (both of its source) and copies, from 0 to ``most_copies``.

    A null text has size 0; rows with a null source form a source of their own. Equal rows
    may get different numbers of copies. The same rows give the same plan on every run.
    A column ``mix`` that ``docs`` already has is replaced.
    """
    order_class = F.floor(F.log2(F.col("mix.size") + 1) * 16).cast("int")
    size = F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD)), F.lit(0)).cast("long")
    rows = (docs.select(F.struct("*").alias("row"), F.struct(
                size.alias("size"), F.col(source_column).alias("source"), F.col(id_column).alias("id")).alias("mix"))
            .withColumn("mix", F.struct("mix.*", order_class.alias("class"), F.xxhash64("mix.id").alias("hash"))))
    classes = stored(rows.groupBy("mix.source", "mix.class").agg(
        F.sum("mix.size").alias("size"), F.count(F.lit(1)).alias("docs")), "mix_classes")
    targets = source_targets(classes.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, budget, most_copies)
    # One row per class and source, each with the source's target and the class's start.
    along = Window.partitionBy("source").orderBy("class")
    classes = (classes.withColumn("slices", F.ceil(F.col("docs") / GROUP_ROWS))
               .withColumn("start", F.sum("docs").over(along) - F.col("docs"))
               .withColumnsRenamed({"source": "of", "class": "of_class", "size": "class_size"}))
    classes = stored(classes.join(targets, F.col("of").eqNullSafe(F.col("source"))).drop("source"), "mix_starts")
    sliced = (rows.join(classes, F.col("mix.source").eqNullSafe(F.col("of")) & (F.col("mix.class") == F.col("of_class")))
              .withColumn("slice", F.pmod(F.col("mix.hash"), F.col("slices"))))
    slices = (sliced.filter("slices > 1").groupBy("of", "of_class", "slice").agg(F.count(F.lit(1)).alias("slice_docs"))
              .withColumn("slice_start", F.sum("slice_docs").over(
                  Window.partitionBy("of", "of_class").orderBy("slice")) - F.col("slice_docs"))
              .select(F.col("of").alias("s_of"), F.col("of_class").alias("s_class"),
                      F.col("slice").alias("s_slice"), "slice_start"))
    slices = stored(slices, "mix_slices")
    placed = sliced.join(slices, F.col("of").eqNullSafe(F.col("s_of")) & (F.col("of_class") == F.col("s_class"))
                         & (F.col("slice") == F.col("s_slice")), "left")
    within = Window.partitionBy("of", "of_class", "slice").orderBy("mix.size", "mix.hash", "mix.id")
    rank = F.col("start") + F.coalesce("slice_start", F.lit(0)) + F.row_number().over(within)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("of")), F.lit(OFFSET_STEPS)) / OFFSET_STEPS
    crossed = F.floor(F.col("rank") * rate + offset) - F.floor((F.col("rank") - 1) * rate + offset)
    return placed.withColumn("rank", rank).withColumn("mix", F.struct(
        "mix.size", "source_size", "target", crossed.cast("int").alias("copies"))).select(
            *[F.col("row")[c].alias(c) for c in docs.columns if c != "mix"], "mix")


def mix_sources(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source", **options) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as ``plan_copies`` says."""
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"),
                       F.col(source_column).alias("source"))
    copies = F.explode(F.array_repeat(F.lit(True), F.col("mix.copies")))
    return plan_copies(rows, **options).select("row", copies.alias("copy")).select("row.*")
