"""Ranked search over an inverted index in shards, by Block-Max MaxScore.

Every shard lists for each term the documents that hold it, in compressed
blocks, with the highest impact in each block and in the whole list. A search
keeps the best documents so far. Lists that together cannot lift a document
among them are not essential: documents found only there are never looked at.
For the others the highest impacts of the blocks they fall into decide, before
anything is decompressed, whether the rest of the lists could matter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.workers import slices, tidy
from tessera.store import TableStore

#: Characters of a term: ASCII letters and digits, and everything beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
FOLD = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
#: Text of a shard and documents of a compressed block.
SHARD_BYTES = 8 << 20
BLOCK = 128
#: Documents scored at a time; better ones found earlier spare work in the next.
STRETCH = 2048
#: Terms of the searches that are answered in one pass over the index.
TERMS_PER_PASS = 200_000


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers in as many 7-bit bytes as each needs, and where each of them ends."""
    size = 1 + sum((values >> shift > 0).astype(np.int64) for shift in range(7, 63, 7))
    ends = np.cumsum(size)
    place = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - size, size)
    more = place < np.repeat(size, size) - 1
    return (np.repeat(values, size) >> 7 * place & 127 | more * 128).astype(np.uint8), ends


def unpack(data: np.ndarray) -> np.ndarray:
    ends = np.flatnonzero(data < 128) + 1
    starts = np.r_[0, ends[:-1]]
    place = np.arange(len(data)) - np.repeat(starts, ends - starts)
    return np.add.reduceat((data & 127).astype(np.int64) << 7 * place, starts)


def impact(times: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """What a term adds to a document's score for each unit of its weight."""
    return 1_000_000_000 * times // (1000 * times + 8 * norms)


def index_shard(texts: list[bytes], documents: int, terms: int) -> tuple[np.ndarray, int, dict[str, pa.Array]]:
    """The documents' norms, how many of them have a term, and the columns of the shard's lists."""
    numbers: dict[bytes, int] = {}
    found, lengths = [], []
    for text in texts:
        words = text.translate(FOLD).split()
        lengths.append(len(words))
        found.append(np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64))
    filled = sum(n > 0 for n in lengths)
    norms = np.array([10 + 90 * n * documents // max(terms, 1) for n in lengths], np.int64)
    keys = np.concatenate(found or [np.zeros(0, np.int64)]) << 32 | np.repeat(np.arange(len(texts)), lengths)
    keys, times = np.unique(keys, return_counts=True)
    term, place = keys >> 32, keys & 0xFFFFFFFF
    if not len(keys):
        return norms, filled, {}
    starts = np.searchsorted(term, np.arange(len(numbers) + 1))
    inside = np.arange(len(keys)) - starts[term]
    before = np.where(inside > 0, np.r_[-1, place[:-1]], -1)
    data, ends = pack(np.stack([place - before, times], axis=1).ravel())
    blocks = np.flatnonzero(inside % BLOCK == 0)
    lists = np.searchsorted(blocks, starts).astype(np.int32)
    highest = np.maximum.reduceat(impact(times, norms[place]), blocks)
    last = place[np.r_[blocks[1:], len(keys)] - 1]
    opens = np.r_[0, ends[1::2]]
    bounds = opens[starts]
    listed = lambda values: pa.ListArray.from_arrays(pa.array(lists), pa.array(values, pa.int64()))
    return norms, filled, {
        "term": pa.array([w.decode() for w in numbers], pa.string()),
        "n": pa.array(np.diff(starts)), "highest": pa.array(np.maximum.reduceat(highest, lists[:-1])),
        "lasts": listed(last), "impacts": listed(highest), "places": listed(opens[blocks] - bounds[term[blocks]]),
        "packed": pa.Array.from_buffers(pa.binary(), len(numbers), [
            None, pa.py_buffer(bounds.astype(np.int32).tobytes()), pa.py_buffer(data.tobytes())])}


def build_index(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """An inverted index of whole texts; write it to search it more than once.

    A shard has one row for each of its terms and one without a term, which
    holds the ids (sorted, null last), the norms and in ``n`` the number of
    documents with a term.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    length = F.coalesce(F.regexp_count("text", F.lit(TERM)), F.lit(0)).cast("bigint")
    total = rows.select(length.alias("length")).agg(F.count_if(F.col("length") > 0), F.sum("length")).first()
    count, terms = total[0], total[1] or 0
    kind = rows.schema["id"].dataType.simpleString()

    @tidy
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(slices(batches, "text", SHARD_BYTES)):
            batch = batch.take(pa.compute.sort_indices(batch.column("id"), null_placement="at_end"))
            norms, filled, lists = index_shard([(t or "").encode() for t in batch.column("text").to_pylist()], count, terms)
            shard = task | number
            yield from pa.Table.from_pydict({
                "shard": pa.array([shard]), "ids": pa.ListArray.from_arrays([0, len(batch)], batch.column("id")),
                "norms": pa.array([norms]), "n": pa.array([filled]),
                "term": pa.nulls(1, pa.string()), "highest": pa.nulls(1, pa.int64()),
                **{c: pa.nulls(1, pa.list_(pa.int64())) for c in ("lasts", "impacts", "places")},
                "packed": pa.nulls(1, pa.binary())}).to_batches()
            if lists:
                size = len(lists["term"])
                yield from pa.Table.from_pydict({
                    "shard": pa.array(np.full(size, shard)), "ids": pa.nulls(size, pa.list_(batch.schema.field("id").type)),
                    "norms": pa.nulls(size, pa.list_(pa.int64())), "n": lists.pop("n"), **lists}).to_batches()

    return rows.mapInArrow(
        index, f"shard bigint, ids array<{kind}>, norms array<bigint>, n bigint, term string, highest bigint, "
        "lasts array<bigint>, impacts array<bigint>, places array<bigint>, packed binary")


@dataclass
class TermList:
    """One term's documents in a shard; blocks are decompressed when first needed."""

    highest: int
    lasts: np.ndarray
    impacts: np.ndarray
    places: np.ndarray
    packed: np.ndarray
    norms: np.ndarray
    read: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)

    def block(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents of a block and the term's impact in each."""
        if i not in self.read:
            end = self.places[i + 1] if i + 1 < len(self.places) else len(self.packed)
            gaps, times = unpack(self.packed[self.places[i]:end]).reshape(-1, 2).T
            place = np.cumsum(gaps) + (self.lasts[i - 1] if i else -1)
            self.read[i] = place, impact(times, self.norms[place])
        return self.read[i]


def best_documents(lists: list[tuple[int, TermList]], size: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the ``k`` best of a shard's documents, best first, ties by place.

    ``lists`` holds the weight and the list of each term of the search.
    """
    lists = sorted(lists, key=lambda l: l[0] * l[1].highest)
    reach = np.cumsum([weight * one.highest for weight, one in lists])
    top, scores, least = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
    for low in range(0, size, STRETCH):
        high = min(low + STRETCH, size)
        # A document found in the first lists alone cannot exceed the least of the best.
        optional = int(np.searchsorted(reach, least, side="right"))
        if optional == len(lists):
            break
        sums = np.zeros(high - low, np.int64)
        for weight, one in lists[optional:]:
            for i in range(*np.searchsorted(one.lasts, [low, high - 1]) + [0, 1]):
                if i < len(one.lasts):
                    place, gain = one.block(i)
                    a, b = np.searchsorted(place, [low, high])
                    sums[place[a:b] - low] += weight * gain[a:b]
        found = np.flatnonzero(sums)
        found, sums = found + low, sums[found]
        # What the other lists could add at most, judged by the blocks of each document.
        blocks = [np.searchsorted(one.lasts, found) for _, one in lists[:optional]]
        bounds = [weight * np.r_[one.impacts, 0][at] for (weight, one), at in zip(lists, blocks)]
        rest = sum(bounds) if bounds else np.zeros(len(found), np.int64)
        while blocks:
            alive = sums + rest > least
            found, sums, rest = found[alive], sums[alive], rest[alive]
            blocks, bounds = [b[alive] for b in blocks], [b[alive] for b in bounds]
            at, (weight, one) = blocks.pop(), lists[len(blocks)]
            rest = rest - bounds.pop()
            for i in np.unique(at[at < len(one.lasts)]):
                place, gain = one.block(i)
                here = np.flatnonzero(at == i)
                spot = np.searchsorted(place, found[here])
                hit = place[spot] == found[here]
                sums[here[hit]] += weight * gain[spot[hit]]
        better = sums > least
        top, scores = np.r_[top, found[better]], np.r_[scores, sums[better]]
        order = np.lexsort((top, -scores))[:k]
        top, scores = top[order], scores[order]
        least = int(scores[-1]) if len(scores) == k else 0
    return top, scores


def search_pass(index: DataFrame, items: list[list[str]], documents: int, k: int) -> DataFrame:
    """The best documents of every shard for each item: ``item``, ``id`` and ``score``."""
    spark = index.sparkSession
    wanted = spark.createDataFrame([(t,) for t in {t for terms in items for t in terms}], "term string")
    lists = index.join(F.broadcast(wanted), "term", "left_semi")
    weights = {r[0]: math.floor(1000 * math.log((2 * documents + 2) / (2 * r[1] + 1)))
               for r in lists.groupBy("term").agg(F.sum("n")).collect()}

    def search(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        head = next(r for r in rows if r["term"] is None)
        norms, ids = np.array(head["norms"]), group["ids"].filter(pa.compute.is_valid(group["ids"])).chunk(0).values
        known = {r["term"]: TermList(r["highest"], *(np.array(r[c]) for c in ("lasts", "impacts", "places")),
                                     np.frombuffer(r["packed"], np.uint8), norms)
                 for r in rows if r["term"] is not None}
        numbers, places, scores = [], [], []
        for number, terms in enumerate(items):
            top, score = best_documents([(weights[t], known[t]) for t in terms if t in known], len(norms), k)
            numbers += [number] * len(top)
            places.append(top)
            scores.append(score)
        return pa.table({"item": pa.array(numbers, pa.int32()),
                         "id": ids.take(pa.array(np.concatenate(places or [[]]).astype(np.int64))),
                         "score": pa.array(np.concatenate(scores or [[]]).astype(np.int64))})

    kind = index.schema["ids"].dataType.elementType.simpleString()
    return (index.where("term is null").unionByName(lists).groupBy("shard")
            .applyInArrow(search, f"item int, id {kind}, score bigint"))


def search(index: DataFrame, items: DataFrame, k: int = 10, item_column: str = "item_id",
           text_column: str = "text", id_column: str = "doc_id") -> DataFrame:
    """The ``k`` best documents of an index for each item, by the terms of its text.

    Returns the item's id, ``rank`` (from 1), the document's id and ``score``
    (above 0). Equal scores rank by id, null ids last. Rows that repeat an
    item's id are one item with the terms of all of them. A null text has no
    terms; items without a match have no row. Items are searched in passes of a
    bounded number of terms.
    """
    spark, store = items.sparkSession, TableStore.for_session(items.sparkSession)
    lower = F.translate(F.col(text_column), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = store.materialize(
        items.select(F.col(item_column).alias("key"), F.explode(F.regexp_extract_all(lower, F.lit(TERM), F.lit(0)))
                     .alias("term")).groupBy("key").agg(F.collect_set("term").alias("terms")), "items")
    documents = index.where("term is null").agg(F.sum("n")).first()[0] or 0
    passes = int((terms.agg(F.sum(F.size("terms"))).first()[0] or 0) // TERMS_PER_PASS) + 1
    best = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    results = []
    for number in range(passes):
        block = terms.where(F.pmod(F.xxhash64("key"), F.lit(passes)) == number).collect()
        keys = spark.createDataFrame([(i, r["key"]) for i, r in enumerate(block)],
                                     f"item int, key {terms.schema['key'].dataType.simpleString()}")
        found = search_pass(index, [r["terms"] for r in block], documents, k)
        results.append(found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
                       .join(F.broadcast(keys), "item")
                       .select(F.col("key").alias(item_column), "rank", F.col("id").alias(id_column), "score"))
    whole = results[0]
    for more in results[1:]:
        whole = whole.unionByName(more)
    return whole
