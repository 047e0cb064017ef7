"""Mixing sources to target weights with a curriculum that changes over time.

Each source has a target number of words and a weight that moves in a straight
line from the start of training to its end. The integral of the weight gives
the words demanded up to any moment; inverting it assigns every document, laid
end to end in a fixed random order, the moment at which training reaches it.
Sorting by that position gives the training order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A source's documents are laid out over this many stretches, summed in parallel.
STRETCH_BITS = 12


@dataclass(frozen=True)
class Weight:
    """A source's share of the mix (its mean weight) and how the weight moves.

    ``tilt`` is the relative surplus at the start of training and the deficit
    at its end: 0 keeps the weight constant, -1 starts from nothing.
    """

    mean: float
    tilt: float = 0.0


def word_count(text: Column) -> Column:
    """Runs without ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def target_sizes(sizes: list[int], weights: list[float], max_repeat: float = 3) -> list[float]:
    """Split the total size by weight, no source above ``max_repeat`` times its size.

    What a source cannot take is shared again by weight among the others.
    """
    targets = [0.0] * len(sizes)
    free, left = list(range(len(sizes))), float(sum(sizes))
    while free:
        total = sum(weights[i] for i in free)
        for i in free:
            targets[i] = left * weights[i] / total
        full = [i for i in free if targets[i] > max_repeat * sizes[i]]
        if not full:
            break
        for i in full:
            targets[i] = float(max_repeat * sizes[i])
            left -= targets[i]
        free = [i for i in free if i not in full]
    return targets


def moment(done: Column, tilt: Column) -> Column:
    """When a source has delivered the fraction ``done`` of its target, from 0 to 1.

    The weight 1 + tilt - 2 * tilt * t integrates to (1 + tilt) * t - tilt * t^2.
    """
    start = 1 + tilt
    root = F.sqrt(F.greatest(start * start - 4 * tilt * done, F.lit(0.0)))
    return F.when(done <= 0, 0.0).otherwise(F.least(2 * done / (start + root), F.lit(1.0)))


def plan_mix(documents: DataFrame, weights: list[Weight], keep: list[str], size: Column,
             **settings) -> DataFrame:
    """The rows of :func:`place_documents` in training order, documents that are never taken last."""
    return place_documents(documents, weights, keep, size, **settings).orderBy(F.col("position").asc_nulls_last())


def place_documents(documents: DataFrame, weights: list[Weight], keep: list[str], size: Column,
                    id_column: str = "doc_id", source_column: str = "source",
                    max_repeat: int = 3) -> DataFrame:
    """How often and when the mix takes each document.

    The weights go to the sources in code-point order, null last, and repeat
    when there are more sources. Returns one row per document: ``row`` (the
    columns named in ``keep``), ``size``, ``source_size``, ``target``,
    ``taken`` (its words in the mix, repeats counted) and ``position`` (when
    its first pass starts, null when nothing is taken). Whole passes over a
    source come first; the pass that ends within the source takes the documents
    up to the last word needed, so a source's words add up to its target.
    Sources are expected to be few enough to list. The order depends on ids and
    sizes alone, so reruns agree. Null ids are allowed.
    """
    rows = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.col(source_column).alias("source"),
        size.alias("size"), F.col(id_column).alias("id"), F.xxhash64(id_column).alias("place"),
        F.coalesce(F.concat(F.lit("="), F.col(source_column).cast("string")), F.lit("")).alias("key"),
    ).withColumn("stretch", F.shiftrightunsigned("place", 64 - STRETCH_BITS))
    sums = rows.groupBy("key", "source", "stretch").agg(F.sum("size").alias("words"))
    sources = sorted(sums.groupBy("key", "source").agg(F.sum("words")).collect(),
                     key=lambda r: (r[1] is None, str(r[1]).encode()))
    chosen = [weights[i % len(weights)] for i in range(len(sources))]
    targets = target_sizes([r[2] for r in sources], [w.mean for w in chosen], max_repeat)
    goals = documents.sparkSession.createDataFrame(
        [(r[0], r[2], t, float(w.tilt)) for r, t, w in zip(sources, targets, chosen)],
        "key string, source_size bigint, target double, tilt double")

    earlier = Window.partitionBy("key").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("key", "stretch",
                          F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    inside = (Window.partitionBy("key", "stretch").orderBy("place", "id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    before = F.col("offset") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    passes = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    rest = F.round(F.col("target") - passes * F.col("source_size")).cast("bigint")
    last = F.least(rest, F.col("before") + F.col("size")) - F.least(rest, F.col("before"))
    # One row for each listed source: sent to the documents, which a shuffle by source would pile up.
    return (rows.join(offsets, ["key", "stretch"]).join(F.broadcast(goals), "key")
            .withColumn("before", before)
            .withColumn("taken", passes * F.col("size") + last)
            .withColumn("position", F.when(F.col("taken") > 0, moment(
                F.col("before") / F.col("target"), F.col("tilt"))))
            .select("row", "size", "source_size", "target", "taken", "position", "before", "tilt"))


def mixed_documents(documents: DataFrame, weights: list[Weight], text_column: str = "text",
                    **settings) -> DataFrame:
    """The documents of the mix in training order, repeated as often as it takes them.

    A document of which the last pass takes less than half is left out of that
    pass. Texts without a word take no room and are left out. Columns are those
    of ``documents``.
    """
    plan = place_documents(documents, weights, documents.columns, word_count(F.col(text_column)), **settings)
    copies = F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    repeated = plan.where(copies > 0).withColumn("pass", F.explode(F.sequence(F.lit(1), copies)))
    reached = F.col("before") + (F.col("pass") - 1) * F.col("source_size")
    return (repeated.withColumn("position", moment(reached / F.col("target"), F.col("tilt")))
            .orderBy("position").select("row.*"))
