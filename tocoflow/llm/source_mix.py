"""Mixing the documents of several sources to target weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tocoflow.llm.shared import materialize, small_side, with_row_key

MAX_REPEATS = 3

#: Documents of a source whose extra copies are drawn together, about.
DRAW_ROWS = 5_000


def cyclic_weights(sources: DataFrame) -> DataFrame:
    """Adds weight 1, 2, 3, 1, ... to one row per source, by code point with null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return sources.withColumn("weight", ((F.row_number().over(order) - 1) % 3 + 1).cast("double"))


def source_targets(weighted: DataFrame, repeats: int = MAX_REPEATS) -> DataFrame:
    """Adds target to one row per source (source, source_size, weight): its share of all sizes by weight.

    No target exceeds ``repeats`` times its source's size; what that leaves is shared
    among the others by weight again, until none exceeds it. That settles at
    least(cap, level * weight) with one common level: with the sources in order of
    cap per weight, it is the largest share per weight left after each of them.
    """
    cap, everything = F.col("source_size") * repeats, Window.partitionBy()
    earlier = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(earlier), F.lit(0))
    weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    return (weighted.withColumn("_level", left / weight)
            .withColumn("_level", F.max("_level").over(everything))
            .withColumn("target", F.least(cap.cast("double"), F.col("_level") * F.col("weight")))
            .drop("_level"))


def mix_sources(docs: DataFrame, repeats: int = MAX_REPEATS, *carried: str) -> DataFrame:
    """(doc_id, size, source_size, target, copies, taken) for every row of ``docs`` (doc_id, text, source).

    size is the number of words (null text: 0). A source's rate is its target over
    its size. Each of its documents is taken floor(rate) times, plus once more with
    the remaining fraction as probability. The draws are seeded by a hash of doc_id,
    or of the text if that is null, so a rerun agrees. The result keeps the ``carried`` columns too. They are spread evenly over documents in order of size:
    each keeps its probability, while the words taken stay close to the target.
    Sources of size 0 have target 0. The table of sources is handled in one task.
    """
    seed = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    sized = materialize(docs.select("doc_id", *carried, "source", seed.alias("_seed"), F.coalesce(F.regexp_count(
        "text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_docs"))
    targets = small_side(source_targets(cyclic_weights(sources), repeats).withColumnRenamed("source", "_source"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    drawn = (sized.join(targets, F.col("source").eqNullSafe(F.col("_source")))
             .withColumn("_rate", rate)
             .withColumn("_group", F.pmod("_seed", F.ceil(F.col("_docs") / DRAW_ROWS))))
    turn = F.row_number().over(Window.partitionBy("source", "_group").orderBy("size", "_seed", "doc_id"))
    start = F.pmod(F.xxhash64("source", "_group", F.lit("start")), F.lit(1 << 20)) / F.lit(1 << 20)
    fraction = F.col("_rate") - F.floor("_rate")
    extra = F.floor(F.col("_turn") * fraction + start) - F.floor((F.col("_turn") - 1) * fraction + start)
    return (drawn.withColumn("_turn", turn)
            .withColumn("copies", (F.floor("_rate") + extra).cast("int"))
            .select("doc_id", *carried, "size", "source_size", "target", "copies",
                    (F.col("size") * F.col("copies")).alias("taken")))


def repeat_documents(docs: DataFrame, repeats: int = MAX_REPEATS) -> DataFrame:
    """The rows of ``docs``, each as often as ``mix_sources`` takes it, with their own columns.

    A doc_id may be null or repeated; every row is drawn for itself.
    """
    keyed, key = with_row_key(docs, "documents")
    rows = keyed.select("doc_id", "text", "source", F.col(key).alias("_row_key"))
    copies = mix_sources(rows, repeats, "_row_key").where("copies > 0").select("_row_key", "copies")
    own = keyed.select(F.col(key).alias("_row_key"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))
    return (own.join(copies, "_row_key")
            .select("_row", F.explode(F.sequence(F.lit(1), "copies"))).select("_row.*"))
