"""BPE encoding and decoding.

A word's bytes form a doubly linked list of symbols. A priority queue holds the
rank of every adjacent pair that can merge; the lowest rank is merged first,
leftmost on ties. Entries whose pair has changed since they were queued are
skipped. Decoding concatenates vocabulary strings.

The vocabulary handled here lower-cases the text, splits it into letters,
single digits and other marks, drops white space and marks word ends, so a run
of text between spaces is encoded the same wherever it stands. Workers
therefore keep the encoding of runs they have seen.
"""

from __future__ import annotations

import hashlib
import unicodedata
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tessera.llm.bpe_model import MergeTable
from tessera.llm.workers import slices, tidy, worker_cache

#: Runs kept in each of a worker's two stores, about 60 MB together.
KEPT_RUNS = 200_000

WORD_PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")


def merge_symbols(symbols: list[int], ranks: dict[tuple[int, int], int],
                  merged: dict[int, int]) -> list[int]:
    """The ids that are left when no adjacent pair can merge any more.

    ``ranks`` holds the rank of each pair, ``merged`` the id that a rank makes.
    """
    n = len(symbols)
    after = list(range(1, n + 1))
    before = list(range(-1, n - 1))
    waiting = [*map(ranks.get, zip(symbols, symbols[1:])), None]   # rank of the pair at each place
    queue = [rank * n + i for i, rank in enumerate(waiting) if rank is not None]
    heapify(queue)
    while queue:
        rank, i = divmod(heappop(queue), n)
        if waiting[i] != rank:
            continue                                    # the pair has changed: stale
        j = after[i]
        symbols[i], symbols[j] = merged[rank], -1
        waiting[i] = waiting[j] = None
        k = after[i] = after[j]
        if k < n:
            before[k] = i
            ahead = waiting[i] = ranks.get((symbols[i], symbols[k]))
            if ahead is not None:
                heappush(queue, ahead * n + i)
        h = before[i]
        if h >= 0:
            behind = waiting[h] = ranks.get((symbols[h], symbols[i]))
            if behind is not None:
                heappush(queue, behind * n + h)
    return [s for s in symbols if s >= 0]


class WordCodec:
    """Encodes texts with a word vocabulary and decodes ids."""

    def __init__(self, content: str) -> None:
        self.table = MergeTable.parse(content)
        self.ranks = {pair: rank for pair, (rank, _) in self.table.merges.items()}
        self.merged = dict(self.table.merges.values())
        self.token_of = {str(i): token for i, token in enumerate(self.table.tokens)}
        self.runs: dict[bytes, str] = {}
        self.older: dict[bytes, str] = {}

    def encode_run(self, run: bytes) -> list[int]:
        """Ids of a text without white space between its words."""
        # Letter by letter, so a capital sigma has one lower-case form anywhere.
        text = run.decode().lower() if run.isascii() else unicodedata.normalize(
            "NFC", run.decode()).replace("Σ", "σ").lower()
        ids: list[int] = []
        for piece in WORD_PIECES.findall(text):
            raw = piece.encode()
            symbols = [self.table.first_ids[b] for b in raw]
            symbols[-1] = self.table.last_ids[raw[-1]]
            ids += merge_symbols(symbols, self.ranks, self.merged)
        return ids

    def run_ids(self, run: bytes) -> str:
        """Ids of a run, joined by spaces.

        A full store becomes the older one, and runs that are met again move
        back, so frequent runs are never encoded anew.
        """
        ids = self.runs.get(run, self.older.get(run))
        if ids is None:
            ids = " ".join(map(str, self.encode_run(run)))
        if len(self.runs) >= KEPT_RUNS:
            self.older, self.runs = self.runs, {}
        self.runs[run] = ids
        return ids

    def encode(self, text: str) -> str:
        """Ids of a whole text, joined by spaces."""
        runs, parts = self.runs, []
        for k, piece in enumerate(self.table.special.split(text) if self.table.special else [text]):
            if k % 2:
                parts.append(str(self.table.special_ids[piece]))
            else:
                parts += [runs.get(r) or self.run_ids(r) for r in piece.encode().split()]
        return " ".join(filter(None, parts))

    def decode(self, ids: str) -> str:
        """The vocabulary strings of ids that are joined by spaces."""
        return " ".join(map(self.token_of.__getitem__, ids.split()))


def encode_documents(documents: DataFrame, vocabulary: str, id_column: str = "doc_id",
                     text_column: str = "text", with_text: bool = False) -> DataFrame:
    """Encode every whole text and decode it again.

    ``vocabulary`` is the path of a vocabulary file that the driver can read.
    Returns one row per input row: the id, ``n_tokens``, the SHA-256 of the ids
    (decimal, joined by a space) and of the decoded text; ``with_text`` adds
    both themselves as ``ids`` and ``decoded``. A null text counts as empty:
    no tokens, and the hashes of the empty string. Other columns are ignored.
    """
    with open(vocabulary, encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())

    @tidy
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = worker_cache(("word codec", hash(shared.value)), lambda: WordCodec(shared.value))
        for batch in slices(batches, "text"):
            rows = []
            for text in batch.column("text").to_pylist():
                ids = codec.encode(text or "")
                decoded = codec.decode(ids)
                rows.append((ids.count(" ") + bool(ids), hashlib.sha256(ids.encode()).hexdigest(),
                             hashlib.sha256(decoded.encode()).hexdigest(),
                             *((ids, decoded) if with_text else ())))
            columns = list(zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(columns[0], pa.int64()),
                 *(pa.array(c, pa.string()) for c in columns[1:])],
                names=["id", *names])

    names = ["n_tokens", "ids_sha256", "decoded_sha256", *(("ids", "decoded") if with_text else ())]
    rows = documents.select(documents[id_column].alias("id"), documents[text_column].alias("text"))
    kinds = ", ".join(f"{n} {'bigint' if n == 'n_tokens' else 'string'}" for n in names)
    return rows.mapInArrow(
        convert, f"id {rows.schema['id'].dataType.simpleString()}, {kinds}"
    ).withColumnRenamed("id", id_column)
