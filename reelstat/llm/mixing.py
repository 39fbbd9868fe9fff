"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstat.llm.common import materialise, text_of
from reelstat.operators.ordering import with_position

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)


def source_targets(sized: DataFrame, share: float, most: float) -> DataFrame:
    """Per source: source_size, n_docs, target.

    Weights repeat over the sources in code-point order, NULL last. A target
    stops at ``most`` times its source's size; the excess is shared by weight
    among the others until no target is above.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    place = with_position(materialise(totals, "source-sizes"), [F.col("source").isNull(), F.col("source")], "place")
    weights = F.array(*[F.lit(w) for w in SOURCE_WEIGHTS])
    weighed = materialise(
        place.withColumn("weight", F.get(weights, (F.col("place") - 1) % len(SOURCE_WEIGHTS))), "source-weights"
    )
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    level, limit = 0.0, F.col("source_size") * F.lit(most)
    while True:  # the level only rises, and each rise stops at least one more source
        stopped = limit <= F.col("weight") * F.lit(level)
        fixed, free = weighed.agg(F.sum(F.when(stopped, limit)), F.sum(F.when(~stopped, F.col("weight")))).first()
        new = (share * total - (fixed or 0.0)) / free if free else level
        if new <= level * (1 + 1e-12):
            break
        level = new
    return weighed.withColumn("target", F.least(limit, F.col("weight") * F.lit(level)))


def mix_sources(docs: DataFrame, share: float = 1.5, most: float = 2.0, seed: int = 17) -> DataFrame:
    """How often each document enters the mix.

    Each source's documents are ordered by size (words), expected copies are
    summed along that order from one offset per source, and a document is
    taken once for every whole number its sum crosses. Neighbours have like
    sizes, so the words taken stay close to the target. Equal seeds give
    equal mixes. NULL texts have size 0. Returns doc_id, size, source_size,
    target, copies, taken and ``source``.
    """
    size = F.size(F.filter(F.split(text_of(), r"[ \t\n\x0B\f\r]+"), lambda w: w != "")).cast("bigint")
    sized = materialise(
        docs.select("doc_id", "source", size.alias("size"), F.xxhash64("doc_id", "text", F.lit(seed)).alias("tie")),
        "document-sizes",
    )
    targets = materialise(source_targets(sized, share, most), "source-targets")
    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    starts = targets.withColumn("start", F.coalesce(F.sum("n_docs").over(before), F.lit(0)))
    order = [F.col("source").isNull(), F.col("source"), F.col("size"), F.col("tie"), F.col("doc_id")]
    placed = with_position(sized, order, "position").join(
        starts.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))
    )
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    upto = F.floor((F.col("position") - F.col("start")) * rate + offset)
    copies = upto - F.floor((F.col("position") - F.col("start") - 1) * rate + offset)
    return placed.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.cast("bigint").alias("copies"),
        (copies * F.col("size")).cast("bigint").alias("taken"),
    )
