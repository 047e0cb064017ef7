"""Token counts without token ids.

The number of byte-pair tokens of a word is the number of its bytes minus the
number of merges, so merging only has to be counted: the lowest-ranked
adjacent pair is popped from a heap again and again, over a linked list of
symbols, and no ids are emitted.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.bpe_model import MergeTable
from tessera.llm.workers import slices, tidy, worker_cache

#: Runs of text kept by a worker; the store is emptied when it is full.
KEPT_RUNS = 1_000_000

PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: A word with the space before it, or a stretch of white space: no piece crosses these.
RUNS = regex.compile(
    r" ?\P{White_Space}+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")


def count_merges(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> int:
    """How many merges a word goes through before no adjacent pair can merge."""
    n = len(symbols)
    right = list(range(1, n + 1))
    left = list(range(-1, n - 1))
    heap = [merges[pair][0] * n + i for i, pair in enumerate(zip(symbols, symbols[1:]))
            if pair in merges]
    heapify(heap)
    merged = 0
    while heap:
        rank, i = divmod(heappop(heap), n)
        j = right[i]
        if j == n or symbols[i] < 0:
            continue
        found = merges.get((symbols[i], symbols[j]))
        if found is None or found[0] != rank:
            continue
        merged += 1
        symbols[i], symbols[j] = found[1], -1
        k = right[i] = right[j]
        if k < n:
            left[k] = i
            if (pair := merges.get((found[1], symbols[k]))) is not None:
                heappush(heap, pair[0] * n + i)
        h = left[i]
        if h >= 0 and (pair := merges.get((symbols[h], found[1]))) is not None:
            heappush(heap, pair[0] * n + h)
    return merged


class TokenCounter:
    """Counts the tokens of whole texts with a byte-level vocabulary."""

    def __init__(self, content: str) -> None:
        self.table = MergeTable.parse(content)
        self.runs: dict[str, int] = {}

    def count_run(self, run: str) -> int:
        total = 0
        for piece in PIECES.findall(run):
            raw = piece.encode()
            total += len(raw) - count_merges([self.table.first_ids[b] for b in raw],
                                             self.table.merges)
        if len(self.runs) >= KEPT_RUNS:
            self.runs.clear()
        self.runs[run] = total
        return total

    def count(self, text: str) -> int:
        total, runs = 0, self.runs
        for k, part in enumerate(self.table.special.split(text) if self.table.special else [text]):
            if k % 2:
                total += 1
            elif part:
                if "  " in part:
                    found = RUNS.findall(part)
                else:                       # the same runs, cut at single spaces
                    first, *rest = part.split(" ")
                    found = [" " + r for r in rest]
                    if first:
                        found.append(first)
                total += sum([runs.get(r) or self.count_run(r) for r in found])
        return total


def count_tokens(documents: DataFrame, vocabulary: str, limit: int = 1024,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokens of every whole text, and whether they exceed ``limit``.

    ``vocabulary`` is the path of a byte-level vocabulary file that the driver
    can read. Returns one row per input row: the id, ``n_bytes`` (UTF-8),
    ``n_tokens`` and ``over_limit``. A null text counts as empty: no bytes and
    no tokens. Special strings inside a text count as one token each. Other
    columns are ignored.
    """
    with open(vocabulary, encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())

    @tidy
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = worker_cache(("token counter", hash(shared.value)),
                               lambda: TokenCounter(shared.value))
        for batch in slices(batches, "text"):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"),
                 pa.compute.fill_null(pa.compute.binary_length(batch.column("text")), 0).cast(pa.int64()),
                 pa.array([counter.count(t) for t in texts], pa.int64())],
                names=["id", "n_bytes", "n_tokens"])

    rows = documents.select(documents[id_column].alias("id"), documents[text_column].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(count, f"id {kind}, n_bytes bigint, n_tokens bigint")
            .withColumn("over_limit", F.col("n_tokens") > limit)
            .withColumnRenamed("id", id_column))
