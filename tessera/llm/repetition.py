"""Quality rule on repetition inside a document, found with suffix arrays.

The words of a text are numbered and their suffixes sorted by prefix doubling.
Neighbouring suffixes that share a prefix form a longest-common-prefix
interval; its prefix is a repeated substring, and it is maximal where the
occurrence cannot be extended to the left. The union of all occurrences gives
the share of the text that repeats itself, and the deepest interval its
longest repeat. A document fails when either is above its limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.workers import slices, tidy

SYMBOLS = b"#*$%&|<>"
NOT_IN_WORDS = b" \t\n\x0b\x0c\r" + bytes(range(0x80, 0xC0))   # and continuation bytes


def longest_repeats(words: np.ndarray, document: np.ndarray, least: int) -> np.ndarray:
    """For each word, how many words from it on also occur elsewhere in its document.

    ``words`` numbers the words of several documents laid end to end,
    ``document`` tells each word's document. Lengths below ``least`` are 0.
    """
    n = len(words)
    length = np.zeros(n, np.int64)
    if n < 2:
        return length
    # The rank of a suffix is the place of the first suffix that shares its first
    # `reach` words. Words of different documents are different symbols.
    symbol = document.astype(np.int64) * (int(words.max()) + 1) + words
    tied, rank = np.arange(n), np.zeros(n + 1, np.int64)
    rank[n] = -1
    key, reach, levels = symbol, 0, []
    while len(tied):
        order = np.argsort(key, kind="stable")
        tied, key = tied[order], key[order]
        place = np.arange(len(tied))
        old = rank[tied]
        starts_old = np.maximum.accumulate(np.where(np.r_[True, old[1:] != old[:-1]], place, 0))
        new = np.r_[True, key[1:] != key[:-1]]
        starts_new = np.maximum.accumulate(np.where(new, place, 0))
        rank[tied] = old + starts_new - starts_old
        levels.append(rank.copy())
        reach = reach * 2 or 1
        alone = new & np.r_[new[1:], True]
        tied = tied[~alone]
        key = rank[tied] * (n + 1) + rank[np.minimum(tied + reach, n)] + 1
    suffixes = np.empty(n, np.int64)
    suffixes[rank[:n]] = np.arange(n)
    # Common prefix of each suffix with the next one in order, from long to short steps.
    near = max(i for i in range(len(levels)) if i == 0 or 2 ** i <= least)
    ranks = levels[near]
    place = np.flatnonzero(ranks[suffixes[1:]] == ranks[suffixes[:-1]])
    a, b = suffixes[place], suffixes[place + 1]
    common = np.zeros(len(place), np.int64)
    for step in range(len(levels) - 1, -1, -1):
        x, y = np.minimum(a + common, n), np.minimum(b + common, n)
        common += (levels[step][x] == levels[step][y]).astype(np.int64) << step
    common[common < least] = 0
    length[a] = common
    length[b] = np.maximum(length[b], common)       # each suffix is in `b` once at most
    return length


def repeated_spans(length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the maximal repeats and a mask of the words that repeats cover."""
    before = np.r_[0, length[:-1]]
    starts = np.flatnonzero((length > 0) & (before != length + 1))
    change = np.zeros(len(length) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.subtract.at(change, starts + length[starts], 1)
    return starts, np.cumsum(change[:-1]) > 0


def repetition_rules(documents: DataFrame, window: int = 5, max_covered: float = 0.2,
                     max_repeat: int = 50, min_words: int = 10, id_column: str = "doc_id",
                     text_column: str = "text", with_spans: bool = False) -> DataFrame:
    """Measure every whole text and judge whether it repeats itself too much.

    Words are runs without ASCII white space; a null text has none. Returns one
    row per input row: the id, ``n_words``, ``word_chars`` (code points in
    words), ``n_symbols`` (characters of ``#*$%&|<>``), ``n_dup_lines`` (lines
    with a word that equal an earlier line), ``n_repeat_words`` (words covered
    by repeats of ``window`` words or more), ``base_failed`` (fewer than
    ``min_words`` words, or a covered share above ``max_covered``), ``kept``
    (not failed, and no repeat longer than ``max_repeat`` words) and
    ``longest_repeat``. ``with_spans`` adds ``repeats``, the maximal repeats as
    (first word, words). Other columns are ignored.
    """
    @tidy
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 4 << 20):
            texts = [(t or "").encode() for t in batch.column("text").to_pylist()]
            known: dict[bytes, int] = {}
            counts, numbers = [], []
            for text in texts:
                found = text.split()
                counts.append(len(found))
                numbers += [known.setdefault(w, len(known)) for w in found]
            n_words = np.array(counts, np.int64)
            ends = np.cumsum(n_words)
            length = longest_repeats(np.array(numbers, np.int64),
                                     np.repeat(np.arange(len(texts)), n_words), window)
            starts, covered = repeated_spans(length)
            total = np.r_[0, np.cumsum(covered)]
            longest = np.zeros(len(texts), np.int64)
            if filled := np.flatnonzero(n_words).tolist():
                longest[filled] = np.maximum.reduceat(length, (ends - n_words)[filled])
            duplicates = []
            for text in texts:
                lines = [x for x in text.split(b"\n") if x and not x.isspace()]
                duplicates.append(len(lines) - len(set(lines)))
            columns = [
                batch.column("id"), pa.array(n_words),
                pa.array([len(t.translate(None, NOT_IN_WORDS)) for t in texts], pa.int64()),
                pa.array([len(t) - len(t.translate(None, SYMBOLS)) for t in texts], pa.int64()),
                pa.array(duplicates, pa.int64()),
                pa.array(total[ends] - total[ends - n_words]), pa.array(longest)]
            if with_spans:
                first = np.searchsorted(starts, np.r_[0, ends])
                begins = starts - np.repeat(ends - n_words, np.diff(first))
                spans = pa.StructArray.from_arrays(
                    [pa.array(begins), pa.array(length[starts])], names=["start", "words"])
                columns.append(pa.ListArray.from_arrays(pa.array(first, pa.int32()), spans))
            yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
             "longest_repeat", *(["repeats"] if with_spans else [])]
    rows = documents.select(documents[id_column].alias("id"), documents[text_column].alias("text"))
    schema = (f"id {rows.schema['id'].dataType.simpleString()}, "
              + ", ".join(f"{n} bigint" for n in names[1:7])
              + (", repeats array<struct<start: bigint, words: bigint>>" if with_spans else ""))
    failed = ((F.col("n_words") < min_words)
              | (F.col("n_repeat_words") * 100 > F.lit(round(max_covered * 100)) * F.col("n_words")))
    return (rows.mapInArrow(measure, schema)
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("longest_repeat") <= max_repeat))
            .select(F.col("id").alias(id_column), *names[1:6], "base_failed", "kept", *names[6:]))
