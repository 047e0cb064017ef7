"""Removal of long passages that repeat anywhere in a corpus, by recompression.

Texts are compressed in rounds. Each round replaces runs of one symbol, and
pairs of runs whose symbols fall on different sides of a split of the alphabet,
by a new symbol. Its name is a hash of what it stands for, so equal passages get
equal symbols everywhere, except near their ends, where the surroundings have a
say. How far they reach is recorded for every symbol.

A window of words is represented by the longest symbol that is decided by the
window's own words. Windows whose symbol occurs nowhere else are unique, which
settles most of a corpus with few symbols. The windows that are left, and those
too uniform to hold a decided symbol, are verified by a hash of their words.

Names and hashes are compared across the corpus by dealing them out in ranges.
A block of documents sends each of them once and gets a mark for each back, so
a passage that a third of all documents share weighs no more than a rare one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.workers import slices, tidy
from tessera.store import TableStore

ROUNDS = 4
#: Words of the corpus for each range of names, which one task compares.
WORDS_PER_RANGE = 8_000_000
MIX = [np.uint64(c) for c in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]
STEP = np.uint64(0xD6E8FEB86659FD93)


def scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * STEP
    return (x ^ (x >> np.uint64(29))) * MIX[1]


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of the texts, end to end, and the words of each text."""
    known: dict[bytes, int] = {}
    numbers, lengths = [], []
    for text in texts:
        words = text.split()
        lengths.append(len(words))
        numbers += [known.setdefault(w, len(known)) for w in words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, known), np.uint64, len(known))
    return hashes[np.array(numbers, np.int64)], np.array(lengths, np.int64)


def recompress(words: np.ndarray, lengths: np.ndarray,
               rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Symbols after some rounds, their lengths in words, and the words that decide them.

    The last two arrays give the range of words on which a symbol depends. A
    range that depends on where the text starts or ends reaches beyond the text.
    """
    ends = np.cumsum(lengths)
    text = np.repeat(np.arange(len(lengths)), lengths)
    symbol, size = words, np.ones(len(words), np.int64)
    low = np.arange(len(words))
    high = low + 1
    for turn in range(rounds):
        if not len(symbol):
            break
        side = scramble(symbol + np.uint64(turn)) >> np.uint64(63) == 1
        inside = text[1:] == text[:-1]
        joined = inside & ((symbol[1:] == symbol[:-1]) | (side[:-1] & ~side[1:]))
        starts = np.flatnonzero(np.r_[True, ~joined])
        members = np.diff(np.r_[starts, len(symbol)])
        lasts = starts + members - 1
        first = symbol[starts]
        alike = np.add.reduceat((symbol == np.repeat(first, members)).astype(np.uint64), starts)
        named = scramble(scramble(first * MIX[0] + alike) + symbol[lasts] * MIX[2]
                         + members.astype(np.uint64))
        text = text[starts]
        opens = np.r_[True, text[1:] != text[:-1]]
        closes = np.r_[opens[1:], True]
        low = np.where(opens, ends[text] - lengths[text] - 1, low[starts - 1])
        high = np.where(closes, ends[text] + 1, high[np.minimum(lasts + 1, len(symbol) - 1)])
        symbol = np.where(members > 1, named, first)
        size = np.add.reduceat(size, starts)
    return symbol, size, low, high


def window_symbols(words: np.ndarray, lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each word, the index of the symbol that represents the window it starts, and all symbols.

    The index is -1 where the window holds no symbol that it decides by itself.
    """
    symbol, size, low, high = recompress(words, lengths)
    start = np.arange(len(words))
    first = np.searchsorted(low, start)
    count = np.searchsorted(high, start + window, side="right") - first
    chosen = np.full(len(words), -1, np.int64)
    # Longest symbol of every range of symbols, for ranges of 1, 2, 4, ... symbols.
    worth = np.minimum(size, 255).astype(np.uint64) << np.uint64(56) | symbol >> np.uint64(8)
    best, reach = np.arange(len(symbol)), 1
    while len(best) and (count >= reach).any():
        at = np.flatnonzero((count >= reach) & (count < 2 * reach))
        a, b = best[first[at]], best[first[at] + count[at] - reach]
        chosen[at] = np.where(worth[b] > worth[a], b, a)
        a, b = best[:-reach], best[reach:]
        best, reach = np.where(worth[b] > worth[a], b, a), reach * 2
    return chosen, symbol


def window_hashes(words: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """Hashes of the windows that start at the given words."""
    total = np.zeros(len(starts), np.uint64)
    for i in range(window):
        total = total * MIX[0] + words[starts + i]
    return scramble(total)


def window_starts(lengths: np.ndarray, window: int) -> np.ndarray:
    """A mask of the words at which a whole window of one text starts."""
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return place + window <= np.repeat(lengths, lengths)


def distinct_marks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct values, the place of each value among them, and whether it occurs twice."""
    marks, place, times = np.unique(values, return_inverse=True, return_counts=True)
    return marks, place, times > 1


def build_blocks(documents: DataFrame, text_column: str, window: int) -> DataFrame:
    """Documents in compressed blocks with the symbols that represent their windows."""
    @tidy
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, packer = TaskContext.get().partitionId() << 32, zstandard.ZstdCompressor(level=1)
        for number, batch in enumerate(slices(batches, "text", 6 << 20)):
            texts = [(t or "").encode() for t in batch.column("text").to_pylist()]
            words, lengths = word_hashes(texts)
            chosen, symbol = window_symbols(words, lengths, window)
            chosen[~window_starts(lengths, window)] = -2
            # Neighbouring windows mostly share their symbol: keep where it changes.
            turns = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]][:len(chosen)])
            picked = chosen[turns]
            marks, place, twice = distinct_marks(symbol[np.unique(picked[picked >= 0])])
            picked = np.where(picked >= 0, np.searchsorted(marks, symbol[picked]), picked)
            row = {"turns": turns.astype(np.int32), "picked": picked.astype(np.int32),
                   "marks": marks, "twice": twice}
            yield pa.RecordBatch.from_arrays(
                [pa.array([task | number]), pa.array([len(words)]),
                 pa.ListArray.from_arrays([0, len(batch)], batch.column("row")),
                 pa.array([[t is None for t in batch.column("text").to_pylist()]]),
                 pa.array([[len(t) for t in texts]], pa.list_(pa.int32())),
                 pa.array([packer.compress(b"".join(texts))], pa.binary()),
                 *(pa.array([v.tobytes()], pa.binary()) for v in row.values())],
                names=["block", "words", "rows", "missing", "sizes", "packed", *row])

    others = [F.col(f"`{c}`") for c in documents.columns if c != text_column]
    rows = documents.select(F.struct(*(others or [F.lit(0).alias("none")])).alias("row"),
                            F.col(f"`{text_column}`").alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(
        build, f"block bigint, words bigint, rows array<{kind}>, missing array<boolean>, sizes array<int>, "
        "packed binary, turns binary, picked binary, marks binary, twice binary")


def block_texts(sizes: list[int], packed: bytes) -> list[bytes]:
    whole = zstandard.ZstdDecompressor().decompress(packed) if sum(sizes) else b""
    ends = np.cumsum(sizes).tolist()
    return [whole[end - size:end] for size, end in zip(sizes, ends)]


def answers(found: list[dict] | None) -> np.ndarray:
    """Which marks of a block repeat, in their order; a block without marks got no answer."""
    return np.frombuffer(b"".join(p["repeated"] for p in found or []), bool)


def open_windows(turns: bytes, picked: bytes, found: list[dict] | None, n_words: int) -> np.ndarray:
    """Starts of the windows that may repeat: their symbol does, or they have none."""
    repeated = answers(found)
    turns, picked = np.frombuffer(turns, np.int32), np.frombuffer(picked, np.int32)
    undecided = picked == -1
    undecided[picked >= 0] = repeated[picked[picked >= 0]]
    return np.flatnonzero(np.repeat(undecided, np.diff(np.r_[turns, n_words])))


def repeated_marks(marks: DataFrame, parts: int) -> DataFrame:
    """Which marks of each block occur more than once in the corpus.

    ``marks`` has the columns ``block``, ``part``, ``marks`` (distinct hashes in
    the part's range, sorted) and ``twice``. Returns the block's answers by part.
    """
    def compare(group: pa.Table) -> pa.Table:
        own = [np.frombuffer(m, np.uint64) for m in group["marks"].to_pylist()]
        twice = np.concatenate([np.frombuffer(t, bool) for t in group["twice"].to_pylist()])
        distinct, place, times = np.unique(np.concatenate(own), return_inverse=True, return_counts=True)
        repeated = times > 1
        repeated[place[twice]] = True
        split = np.split(repeated[place], np.cumsum([len(o) for o in own])[:-1])
        return pa.table({"block": group["block"], "part": group["part"],
                         "repeated": pa.array([a.tobytes() for a in split], pa.binary())})

    return marks.groupBy("part").applyInArrow(compare, "block bigint, part int, repeated binary")


def deal(block: int, marks: np.ndarray, twice: np.ndarray, parts: int) -> pa.RecordBatch:
    """The marks of a block cut into ranges of equal width, without the ranges that get none.

    A block so never sends more rows than it has marks, however many ranges there are.
    """
    bounds = np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)
    part = np.searchsorted(bounds, marks, side="right")
    cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]][:len(part)])
    ranges = list(zip(cuts.tolist(), [*cuts[1:].tolist(), len(marks)]))
    return pa.RecordBatch.from_arrays(
        [pa.array([block] * len(ranges), pa.int64()), pa.array(part[cuts], pa.int32()),
         pa.array([marks[a:b].tobytes() for a, b in ranges], pa.binary()),
         pa.array([twice[a:b].tobytes() for a, b in ranges], pa.binary())],
        names=["block", "part", "marks", "twice"])


def remove_repeats(documents: DataFrame, window: int = 35, text_column: str = "text") -> DataFrame:
    """Remove every word inside a window of words that also starts anywhere else.

    Windows are judged on the input, within and across documents, so all
    occurrences of a repeated passage go. Returns one row per input row:
    ``row`` (a struct of all other columns), ``n_words``, ``n_removed``,
    ``text`` (unchanged where nothing was removed, else the kept words joined by
    one space) and ``kept_sha256`` (of the kept words joined by one space).
    Words are runs without ASCII white space. A null text has no words and
    stays null; texts shorter than a window stay as they are.
    """
    store = TableStore.for_session(documents.sparkSession)
    blocks = store.materialize(build_blocks(documents, text_column, window), "blocks")
    parts = int((blocks.agg(F.sum("words")).first()[0] or 0) // WORDS_PER_RANGE) + 1
    dealt = "block bigint, part int, marks binary, twice binary"
    collected = lambda found, name: found.groupBy("block").agg(
        F.array_sort(F.collect_list(F.struct("part", "repeated"))).alias(name))

    @tidy
    def deal_symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, marks, twice in zip(*(c.to_pylist() for c in batch.columns)):
                yield deal(block, np.frombuffer(marks, np.uint64), np.frombuffer(twice, bool), parts)

    symbols = blocks.select("block", "marks", "twice").mapInArrow(deal_symbols, dealt)
    shared = collected(store.materialize(repeated_marks(symbols, parts), "symbols"), "symbols")
    left = blocks.drop("marks", "twice").join(shared, "block", "left")

    @tidy
    def deal_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {n: batch.column(n)[i].as_py() for n in batch.schema.names}
                starts = open_windows(row["turns"], row["picked"], row["symbols"], row["words"])
                words = word_hashes(block_texts(row["sizes"], row["packed"]))[0] if len(starts) else None
                hashes = window_hashes(words, starts, window) if len(starts) else np.zeros(0, np.uint64)
                marks, _, twice = distinct_marks(hashes)
                yield deal(row["block"], marks, twice, parts)

    windows = left.drop("rows", "missing").mapInArrow(deal_windows, dealt)
    verified = collected(store.materialize(repeated_marks(windows, parts), "windows"), "windows")

    @tidy
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {n: batch.column(n)[i].as_py() for n in batch.schema.names if n != "rows"}
                texts = block_texts(row["sizes"], row["packed"])
                starts = open_windows(row["turns"], row["picked"], row["symbols"], row["words"])
                covered = np.zeros(row["words"] + 1, np.int64)
                if len(starts):
                    place = distinct_marks(window_hashes(word_hashes(texts)[0], starts, window))[1]
                    starts = starts[answers(row["windows"])[place]]
                    covered[starts] += 1
                    covered[starts + window] -= 1
                kept = np.cumsum(covered[:-1]) == 0
                result, at = [], 0
                for text, missing in zip(texts, row["missing"]):
                    words = text.split()
                    own = kept[at:at + len(words)]
                    at += len(words)
                    removed = len(words) - int(own.sum())
                    joined = b" ".join([words[k] for k in np.flatnonzero(own)] if removed else words)
                    result.append((len(words), removed,
                                   None if missing else (joined if removed else text).decode(),
                                   hashlib.sha256(joined).hexdigest()))
                columns = list(zip(*result))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("rows")[i].values, pa.array(columns[0], pa.int64()),
                     pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string()),
                     pa.array(columns[3], pa.string())],
                    names=["row", "n_words", "n_removed", "text", "kept_sha256"])

    kind = blocks.schema["rows"].dataType.elementType.simpleString()
    return left.join(verified, "block", "left").mapInArrow(
        remove, f"row {kind}, n_words bigint, n_removed bigint, text string, kept_sha256 string")
