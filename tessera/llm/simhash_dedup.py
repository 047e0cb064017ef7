"""Near-duplicate groups of documents by SimHash fingerprints.

Distinct fingerprints are compared exactly, tile against tile, with numpy
exclusive-or and bit counts. Only tiles that can hold a link meet: fingerprints
within the radius agree on at least two of ``radius + 2`` blocks of bits, so a
tile holds fingerprints with two equal blocks, and large ones are cut by
population count, which cannot differ by more than the radius either. Equal
fingerprints are merged beforehand, so a text copied a million times costs no
more than one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.workers import slices, tidy
from tessera.operators.components import connected_components
from tessera.store import TableStore

#: Fingerprints of a tile; larger groups are cut into several tiles.
TILE = 2048


def simhash(text: str, shingle: int = 3) -> int:
    """Fingerprint of a text: each bit is set where most shingle hashes have it.

    Shingles are runs of ``shingle`` words in lower case (A to Z), repeats
    included; a shorter text is one shingle, a text without words gives 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    most = bits.sum(0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(most, bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, shingle: int = 3, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``id`` and ``fingerprint`` (64 bits as a signed number) of every whole text."""
    @tidy
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            marks = np.array([simhash(t or "", shingle) for t in batch.column("text").to_pylist()],
                             np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(marks.view(np.int64))],
                                             names=["id", "fingerprint"])

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(
        compute, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint bigint")


def spanning_links(left: np.ndarray, right: np.ndarray | None, radius: int) -> list[tuple[int, int]]:
    """Links that join all fingerprints of two tiles that are within the radius.

    Each fingerprint reached is compared with all that are still apart; a link
    is kept for each one found, so a tile gives fewer links than it has rows.
    """
    apart = left if right is None else np.concatenate([left, right])
    links = []
    while len(apart):
        reached, apart = [apart[0]], apart[1:]
        while reached and len(apart):
            one = reached.pop()
            near = np.bitwise_count(apart ^ one) <= radius
            if near.any():
                found = apart[near]
                links += [(int(one), int(other)) for other in found]
                reached += list(found)
                apart = apart[~near]
    return links


def near_fingerprints(marks: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints at ``radius`` or fewer differing bits.

    ``marks`` holds distinct fingerprints in the column ``fingerprint``.
    """
    blocks = radius + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << edges[i + 1]) - (1 << edges[i])) for i in range(blocks)]
    pairs = np.array([masks[i] | masks[j] for i, j in combinations(range(blocks), 2)],
                     np.uint64).view(np.int64).tolist()
    keyed = marks.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("blocks"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bits"))
        for i, mask in enumerate(pairs)])).alias("key")).select("key.*", "fingerprint")
    groups = keyed.groupBy("blocks", "bits").agg(F.count("*").alias("n")).where("n > 1")
    cuts = F.ceil(F.col("n") / TILE)
    tiles = (keyed.join(groups, ["blocks", "bits"])
             .withColumn("ones", F.when(cuts > 1, F.bit_count("fingerprint")).otherwise(0))
             .withColumn("part", F.pmod(F.xxhash64("fingerprint"), cuts))
             .groupBy("blocks", "bits", "ones", "part")
             .agg(F.collect_list("fingerprint").alias("tile"), F.first("n").alias("n")))
    alone = tiles.where(F.col("n") <= TILE).select("tile", F.lit(None).cast("array<bigint>").alias("other"))
    large = tiles.where(F.col("n") > TILE)
    a, b = large.alias("a"), large.alias("b")
    met = a.join(b, (F.col("a.blocks") == F.col("b.blocks")) & (F.col("a.bits") == F.col("b.bits"))
                 & F.col("b.ones").between(F.col("a.ones"), F.col("a.ones") + radius)
                 & ((F.col("a.ones") < F.col("b.ones")) | (F.col("a.part") <= F.col("b.part")))
                 ).select("a.tile", F.col("b.tile").alias("other"))

    @tidy
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links: list[tuple[int, int]] = []
            for tile, other in zip(batch.column("tile"), batch.column("other")):
                one = tile.values.to_numpy()
                two = other.values.to_numpy() if other.is_valid else None
                links += spanning_links(one, None if two is None or np.array_equal(one, two) else two, radius)
            ends = np.array(links, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])

    return alone.union(met).mapInArrow(compare, "a bigint, b bigint")


def near_duplicates(documents: DataFrame, shingle: int = 3, radius: int = 2,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The fingerprint of every document and the group of near duplicates it is in.

    Returns one row per input row: the id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id that can be reached over links between
    fingerprints at ``radius`` or fewer differing bits, its own included. Null
    and empty texts have the fingerprint zero, which links like any other. Null
    ids are never the smallest unless a group has no other. Rows that repeat an
    id are kept.
    """
    store = TableStore.for_session(documents.sparkSession)
    marks = store.materialize(fingerprints(documents, shingle, id_column, text_column), "fingerprints")
    distinct = marks.groupBy("fingerprint").agg(F.min("id").alias("least"))
    reached = connected_components(near_fingerprints(distinct.select("fingerprint"), radius), store)
    groups = distinct.join(reached, distinct["fingerprint"] == reached["node"], "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    smallest = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    found = groups.join(smallest, "component").select("fingerprint", "component_id")
    return (marks.join(found, "fingerprint")
            .select(F.col("id").alias(id_column),
                    F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))
