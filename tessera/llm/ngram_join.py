"""Groups of documents whose sets of word n-grams are alike, by a vertically partitioned join.

All n-grams of the corpus have one order, from rare to frequent. Two sets that
reach the threshold share one of their first n-grams in that order, so only
documents with a common rare n-gram are candidates. The order is cut into
fragments; how much two candidates share is counted in each fragment and summed.

Groups can be large: a text may have thousands of edited copies. Their members
are first compared with the one that has the fewest n-grams of its own, which is
mostly the text they derive from. Afterwards only those that are still apart from
most of their group are compared with its other members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.substring_dedup import block_texts, window_hashes
from tessera.llm.workers import slices, tidy
from tessera.operators.components import connected_components
from tessera.store import TableStore

#: Text of a block, and n-grams of the corpus for each range of hashes that one task counts.
BLOCK_BYTES = 3 << 20
GRAMS_PER_RANGE = 2_000_000
#: N-grams of the longest document in each fragment of the order, on average.
GRAMS_PER_FRAGMENT = 4096


class WordHashes(dict):
    """Hashes of words, each computed once."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = xxhash.xxh64_intdigest(word)
        return number


def gram_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the n-grams of each text; a shorter text is one n-gram."""
    known, sets = WordHashes(), []
    for text in texts:
        words = text.split()
        hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        grams = np.sort(window_hashes(hashes, np.arange(max(len(words) - width, 0) + 1), min(width, len(words)))
                        if words else hashes)
        sets.append(grams[np.diff(grams, prepend=~grams[:1]) != 0])
    return sets


def build_blocks(documents: DataFrame, width: int, id_column: str, text_column: str) -> DataFrame:
    """Documents in blocks: their sets' sizes and names, and one text for each distinct set."""
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = f"id:{rows.schema['id'].dataType.simpleString()},size:bigint,set:binary"

    @tidy
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, packer = TaskContext.get().partitionId() << 32, zstandard.ZstdCompressor(level=1)
        for number, batch in enumerate(slices(batches, "text", BLOCK_BYTES)):
            texts = [(t or "").encode().lower() for t in batch.column("text").to_pylist()]
            sets = gram_sets(texts, width)
            names = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
            distinct = {name: i for i, name in enumerate(names) if name}.values()
            rows = pa.StructArray.from_arrays(
                [batch.column("id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(names, pa.binary())],
                names=["id", "size", "set"])
            yield pa.RecordBatch.from_arrays(
                [pa.array([task | number]), pa.array([sum(len(sets[i]) for i in distinct)], pa.int64()),
                 pa.ListArray.from_arrays([0, len(batch)], rows),
                 pa.array([[len(texts[i]) for i in distinct]], pa.list_(pa.int32())),
                 pa.array([packer.compress(b"".join(texts[i] for i in distinct))], pa.binary())],
                names=["block", "grams", "documents", "sizes", "packed"])

    return rows.mapInArrow(
        build, f"block bigint, grams bigint, documents array<struct<{kind}>>, sizes array<int>, packed binary")


def gram_frequencies(blocks: DataFrame, width: int, parts: int) -> DataFrame:
    """For each block, how frequent its distinct n-grams are in the corpus.

    Blocks deal their distinct n-grams out in ranges of hashes, so a block sends
    a frequent n-gram once. Each range returns the power of two below the number
    of sets; 0 means that the n-gram occurs in one set only. N-grams that agree
    in 32 bits within a range are counted together, which affects only their order.
    """
    bounds = np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)

    @tidy
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, sizes, packed in zip(*(c.to_pylist() for c in batch.columns)):
                if not sizes:
                    continue
                grams, times = np.unique(np.concatenate(gram_sets(block_texts(sizes, packed), width)),
                                         return_counts=True)
                times = times.astype(np.uint32)
                cuts = np.r_[0, np.searchsorted(grams, bounds), len(grams)]
                used = np.flatnonzero(np.diff(cuts))
                place = (grams * np.uint64(parts) >> np.uint64(32)).astype(np.uint32)
                ranges = [(cuts[i], cuts[i + 1]) for i in used]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block] * len(used), pa.int64()), pa.array(used, pa.int32()),
                     pa.array([place[a:b].tobytes() for a, b in ranges], pa.binary()),
                     pa.array([times[a:b].tobytes() for a, b in ranges], pa.binary())],
                    names=["block", "part", "places", "times"])

    def count(group: pa.Table) -> pa.Table:
        own = [np.frombuffer(p, np.uint32) for p in group["places"].to_pylist()]
        times = np.concatenate([np.frombuffer(t, np.uint32) for t in group["times"].to_pylist()])
        _, place = np.unique(np.concatenate(own), return_inverse=True)
        powers = (np.frexp(np.bincount(place, times))[1] - 1).astype(np.uint8)[place]
        answers = np.split(powers, np.cumsum([len(o) for o in own])[:-1])
        return pa.table({"block": group["block"], "part": group["part"],
                         "powers": pa.array([a.tobytes() for a in answers], pa.binary())})

    dealt = blocks.select("block", "sizes", "packed").mapInArrow(
        deal, "block bigint, part int, places binary, times binary")
    return (dealt.groupBy("part").applyInArrow(count, "block bigint, part int, powers binary")
            .groupBy("block").agg(F.array_sort(F.collect_list(F.struct("part", "powers"))).alias("powers")))


def candidate_sets(blocks: DataFrame, frequencies: DataFrame, width: int, percent: int) -> DataFrame:
    """Sets that may be similar to another one, with the n-grams they share with any other.

    Returns ``set``, ``size``, ``own`` (n-grams of this set alone), ``first`` (how
    many of ``grams`` are among those a similar set must share one of) and
    ``grams``, sorted: each is a number that gives its place in the common order.
    """
    @tidy
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sizes, packed, powers in zip(*(batch.column(c).to_pylist() for c in ("sizes", "packed", "powers"))):
                sets = gram_sets(block_texts(sizes, packed), width)
                known = np.unique(np.concatenate(sets))
                power = np.frombuffer(b"".join(p["powers"] for p in powers), np.uint8)
                found = []
                for grams in sets:
                    rank = power[np.searchsorted(known, grams)].astype(np.uint64)
                    own = int((rank == 0).sum())
                    first = len(grams) + len(grams) * -percent // 100 + 1 - own
                    if first > 0 and own < len(grams):
                        shared = np.sort(rank << np.uint64(56) | grams >> np.uint64(8))[own:]
                        found.append((xxhash.xxh3_128_digest(grams.tobytes()), len(grams), own, first,
                                      shared.astype(np.int64)))
                columns = list(zip(*found)) or [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], pa.binary()), *(pa.array(c, pa.int64()) for c in columns[1:4]),
                     pa.array(columns[4], pa.list_(pa.int64()))], names=["set", "size", "own", "first", "grams"])

    placed = blocks.select("block", "sizes", "packed").join(frequencies, "block").mapInArrow(
        place, "set binary, size bigint, own bigint, first bigint, grams array<bigint>")
    return placed.dropDuplicates(["set"])


def cut_order(sets: DataFrame) -> DataFrame:
    """Sets cut into the fragments of the common order: ``set``, ``fragment`` and ``part``."""
    longest = sets.agg(F.max(F.size("grams"))).first()[0] or 0
    shares = [i / (longest // GRAMS_PER_FRAGMENT + 1) for i in range(1, longest // GRAMS_PER_FRAGMENT + 1)]
    pivots = np.array(sets.select(F.explode("grams").alias("gram")).agg(
        F.percentile_approx("gram", shares, 10_000)).first()[0] if shares else [], np.int64)

    @tidy
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for name, grams in zip(batch.column("set").to_pylist(), batch.column("grams")):
                grams = grams.values.to_numpy()
                parts = np.split(grams, np.searchsorted(grams, pivots))
                found += [(name, i, part) for i, part in enumerate(parts) if len(part)]
            columns = list(zip(*found)) or [()] * 3
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.binary()), pa.array(columns[1], pa.int32()),
                 pa.array(columns[2], pa.list_(pa.int64()))], names=["set", "fragment", "part"])

    return sets.select("set", "grams").mapInArrow(cut, "set binary, fragment int, part array<bigint>")


def alike(shared: Column, one: Column, other: Column, percent: int) -> Column:
    """Whether two sets reach the threshold, given their sizes and how many n-grams they share."""
    return 100 * shared >= percent * (one + other - shared)


def count_shared(pairs: DataFrame, fragments: DataFrame, percent: int) -> DataFrame:
    """How many n-grams the pairs ``a``, ``b`` have in common, and whether that makes them ``similar``."""
    one = fragments.select(F.col("set").alias("a"), "fragment", F.col("part").alias("part_a"))
    other = fragments.select(F.col("set").alias("b"), "fragment", F.col("part").alias("part_b"))
    partial = pairs.join(one, "a").join(other, ["b", "fragment"]).select(
        "a", "b", "sizes", F.size(F.array_intersect("part_a", "part_b")).alias("shared"))
    return partial.groupBy("a", "b", "sizes").agg(F.sum("shared").alias("shared")).select(
        "a", "b", "shared", alike(F.col("shared"), F.col("sizes.a"), F.col("sizes.b"), percent).alias("similar"))


def candidates(one: DataFrame, other: DataFrame, percent: int) -> DataFrame:
    """Pairs of members with a common n-gram that may be similar for all that is known.

    Each side has ``gram``, ``set``, ``size``, ``component``, and the most that the set can
    share with others ``inside`` and ``outside`` the centre of the n-gram's group, and from this
    n-gram ``onwards``. The last holds at the first n-gram that a pair has in common, so a
    similar pair is found there at the latest. Pairs of one component are left out.
    """
    x, y = one.alias("x"), other.alias("y")
    most = sum(F.least(F.col(f"x.{c}"), F.col(f"y.{c}")) for c in ("inside", "outside"))
    most = F.least(most, "x.onwards", "y.onwards")
    met = x.join(y, (F.col("x.gram") == F.col("y.gram")) & (F.col("x.component") != F.col("y.component"))
                 & alike(most, F.col("x.size"), F.col("y.size"), percent))
    ends = [F.struct(F.col(f"{side}.set").alias("set"), F.col(f"{side}.size").alias("size")) for side in "xy"]
    return met.select(F.least(*ends).alias("a"), F.greatest(*ends).alias("b")).distinct().select(
        F.col("a.set").alias("a"), F.col("b.set").alias("b"),
        F.struct(F.col("a.size").alias("a"), F.col("b.size").alias("b")).alias("sizes"))


def linked_sets(sets: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``component`` of all sets that are similar to another one."""
    store = TableStore.for_session(sets.sparkSession)
    fragments = store.materialize(cut_order(sets), "fragments")
    members = store.materialize(
        sets.select("set", "size", (F.col("size") - F.col("own")).alias("inside"), F.col("size").alias("outside"),
                    F.posexplode(F.slice("grams", F.lit(1), F.col("first"))).alias("place", "gram")),
        "members").withColumns({"component": F.col("set"), "onwards": F.col("size")})
    centres = members.groupBy("gram").agg(
        F.min(F.struct((F.col("size") - F.col("inside")).alias("own"), *members.drop("gram").columns)).alias("centre"),
        F.count("*").alias("n")).where("n > 1").select("gram", "centre.*")
    met = store.materialize(count_shared(candidates(centres, members, percent), fragments, percent), "met")
    links = met.where("similar").select("a", "b")
    reached = connected_components(links, TableStore.for_session(sets.sparkSession))

    # What a member shares with the centre also limits what it can share with the others.
    both = met.select("a", "b", "shared").union(met.select("b", "a", "shared")).toDF("set", "centre", "shared")
    grouped = (members.drop("component").join(centres.select("gram", F.col("set").alias("centre")), "gram")
               .join(both, ["set", "centre"], "left").join(reached.withColumnRenamed("node", "set"), "set", "left")
               .select("gram", "set", "size", F.coalesce("component", "set").alias("component"),
                       (F.col("inside") - F.col("place")).alias("onwards"),
                       F.coalesce("shared", "inside").alias("inside"),
                       F.when(F.col("set") == F.col("centre"), 0).when(F.col("shared").isNull(), F.col("inside"))
                       .otherwise(F.col("inside") - F.col("shared")).alias("outside")))
    main = (grouped.groupBy("gram", "component").agg(F.count("*").alias("n"))
            .groupBy("gram").agg(F.max_by("component", F.struct("n", "component")).alias("main"),
                                 F.count("*").alias("components")).where("components > 1"))
    apart = grouped.join(main, "gram").where(F.col("component") != F.col("main"))
    more = store.materialize(count_shared(candidates(apart, grouped, percent), fragments, percent)
                             .where("similar").select("a", "b"), "more-links")
    if more.isEmpty():
        return reached
    return connected_components(links.union(more), TableStore.for_session(sets.sparkSession))


def similar_documents(documents: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Group documents whose sets of n-grams have a Jaccard coefficient of ``percent`` or more.

    Words are runs without ASCII white space, in lower case (A to Z); an n-gram
    is ``width`` of them, and a text with fewer is one n-gram. Returns one row
    per input row: the id, ``n_shingles`` (size of the set) and
    ``component_id``, the smallest id that can be reached over such links, its own
    included. Null texts and texts without words have no n-gram and are linked
    with nothing. Null ids are never the smallest unless a group has no other.
    Rows that repeat an id are kept. N-grams are compared by 56 bits of their
    hashes, sets by 128.
    """
    store = TableStore.for_session(documents.sparkSession)
    blocks = store.materialize(build_blocks(documents, width, id_column, text_column), "blocks")
    parts = int((blocks.agg(F.sum("grams")).first()[0] or 0) // GRAMS_PER_RANGE) + 1
    sets = store.materialize(candidate_sets(blocks, gram_frequencies(blocks, width, parts), width, percent), "sets")
    reached = linked_sets(sets, percent)
    rows = blocks.select(F.inline("documents"))
    smallest = rows.where("set is not null").groupBy("set").agg(F.min("id").alias("component_id"))
    named = smallest.join(reached.withColumnRenamed("node", "set"), "set", "left").withColumn(
        "component", F.coalesce("component", "set"))
    least = named.groupBy("component").agg(F.min("component_id").alias("component_id"))
    smallest = named.drop("component_id").join(least, "component").select("set", "component_id")
    return rows.join(smallest, "set", "left").select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"),
        F.when(F.col("set").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))
