"""Language-model scores from a hashed maximum-entropy model.

The next token is predicted in two steps: its class by a softmax over features
of the tokens before it (n-grams and skips, hashed into a fixed table of
weights), then the token within its class by smoothed counts. A word's class
comes from its ending, so words never seen in training have one too.

The corpus is numbered once in blocks of about a million words and written to
the store. A block lists its distinct words, so counts over the whole corpus
travel once per word and block, not once per occurrence. Training sends the
weights out, lets every task follow the gradient over its own blocks and
averages the results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.workers import slices, tidy
from tessera.store import TableStore

CLASS_BITS = 5
CLASSES = 1 << CLASS_BITS
END = np.uint64(0)                 # the end of a text: the only member of class 0
ROWS = 1 << 13                     # rows of the table of weights
ENTRIES = 2_000_000                # distinct words of blocks that one counting task takes, about


def word_code(word: bytes) -> int:
    """A 64-bit hash whose lowest bits are the word's class, given by its last two bytes."""
    kind = xxhash.xxh32_intdigest(word[-2:]) % (CLASSES - 1) + 1
    return xxhash.xxh64_intdigest(word) >> CLASS_BITS << CLASS_BITS | kind


def encode_blocks(documents: DataFrame, learn: Column, id_column: str, text_column: str) -> DataFrame:
    """Texts as numbers: one row per block of documents with its distinct words."""
    @tidy
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(slices(batches, "text", 6 << 20)):
            known: dict[bytes, int] = {}
            tokens, lengths = [], []
            for text in batch.column("text").to_pylist():
                words = (text or "").encode().lower().split()
                tokens += [known.setdefault(w, len(known)) for w in words]
                tokens.append(-1)
                lengths.append(len(words) + 1)
            codes = np.array([*map(word_code, known), int(END)], np.uint64)
            order = np.argsort(codes)
            place = np.empty(len(codes), np.int32)
            place[order] = np.arange(len(codes))
            tokens = place[np.array(tokens, np.int64)]          # -1 is the end of a text
            learned = np.repeat(batch.column("learn").to_numpy(zero_copy_only=False), lengths)
            seen = np.bincount(tokens[learned], minlength=len(codes)).astype(np.int32)
            row = {"block": task | number, "ids": batch.column("id"), "learn": batch.column("learn"),
                   "lengths": lengths, "tokens": tokens.tobytes(), "words": codes[order].tobytes(),
                   "features": codes[order].astype(np.uint32).tobytes(), "seen": seen.tobytes()}
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["block"]]), pa.ListArray.from_arrays([0, len(batch)], row["ids"]),
                 pa.ListArray.from_arrays([0, len(batch)], row["learn"]),
                 pa.array([lengths], pa.list_(pa.int32())),
                 *(pa.array([row[k]], pa.binary()) for k in ("tokens", "words", "features", "seen"))],
                names=list(row))

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                            F.coalesce(learn, F.lit(False)).alias("learn"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"block bigint, ids array<{kind}>, learn array<boolean>, "
                           "lengths array<int>, tokens binary, words binary, features binary, seen binary")


def count_words(blocks: DataFrame, store: TableStore) -> DataFrame:
    """How often the words of each block occur in the training texts of the corpus.

    Words are dealt out by hash; each part counts its words over all blocks and
    returns them to the blocks, with the tokens and distinct words per class. A
    block sends nothing to parts that get none of its words, so it never sends
    more rows than it has words.
    """
    entries = blocks.agg(F.sum(F.octet_length("words") / 8)).first()[0] or 0
    parts = int(entries // ENTRIES) + 1
    bounds = np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)

    @tidy
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, words, seen in zip(*(c.to_pylist() for c in batch.columns)):
                words, seen = np.frombuffer(words, np.uint64), np.frombuffer(seen, np.int32)
                part = np.searchsorted(bounds, words, side="right")
                cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]][:len(part)])
                pieces = [(words[a:b].tobytes(), seen[a:b].tobytes()) for a, b in zip(cuts, [*cuts[1:], len(words)])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block] * len(pieces), pa.int64()), pa.array(part[cuts], pa.int32()),
                     pa.array([p[0] for p in pieces], pa.binary()),
                     pa.array([p[1] for p in pieces], pa.binary())],
                    names=["block", "part", "words", "seen"])

    def count(group: pa.Table) -> pa.Table:
        words = [np.frombuffer(w, np.uint64) for w in group["words"].to_pylist()]
        seen = np.concatenate([np.frombuffer(s, np.int32) for s in group["seen"].to_pylist()])
        distinct, place = np.unique(np.concatenate(words), return_inverse=True)
        total = np.bincount(place, weights=seen, minlength=len(distinct)).astype(np.int64)
        kind = (distinct & np.uint64(CLASSES - 1)).astype(np.int64)
        own = np.split(total[place], np.cumsum([len(w) for w in words])[:-1])
        tokens = np.bincount(kind, weights=total, minlength=CLASSES).astype(np.int64).tolist()
        types = np.bincount(kind, weights=total > 0, minlength=CLASSES).astype(np.int64).tolist()
        rest = [None] * (len(words) - 1)
        return pa.table({"block": group["block"], "part": group["part"],
                         "counts": pa.array([o.tobytes() for o in own], pa.binary()),
                         "tokens": pa.array([tokens, *rest], pa.list_(pa.int64())),
                         "types": pa.array([types, *rest], pa.list_(pa.int64()))})

    dealt = blocks.select("block", "words", "seen").mapInArrow(
        deal, "block bigint, part int, words binary, seen binary")
    return store.materialize(dealt.groupBy("part").applyInArrow(
        count, "block bigint, part int, counts binary, tokens array<bigint>, types array<bigint>"),
        "word-counts")


def context_rows(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each token the rows of its features: bias and classes before, words before, skips."""
    n = len(codes)
    before = np.zeros((4, n), np.uint32)
    place = np.arange(n) - np.repeat(starts, np.diff(np.r_[starts, n]))
    for back in range(1, 4):
        before[back, back:] = codes[:-back]
        before[back, place < back] = 0
    kind = before & np.uint32(CLASSES - 1)
    pair = kind[1] * np.uint32(CLASSES) + kind[2]                        # 1,024 rows
    mix = lambda code, turn: ((code * np.uint32(0x9E3779B1) + np.uint32(turn)) * np.uint32(0x85EBCA6B)
                              >> np.uint32(21))                          # 2,048 rows each
    return np.stack([pair, 2048 + mix(before[1], 1), 4096 + mix(before[2], 2),
                     6144 + mix(kind[1] + kind[3] * np.uint32(CLASSES), 3)]).astype(np.int32)


def class_probabilities(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Softmax over the classes for each token."""
    scores = weights[rows[0]]
    for row in rows[1:]:
        scores += weights[row]
    scores -= scores.max(1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(1, keepdims=True)
    return scores


def follow_gradient(weights: np.ndarray, codes: np.ndarray, starts: np.ndarray, rate: float,
                    step: int = 8192) -> None:
    """One pass over a block's tokens, updating the weights after every ``step`` tokens."""
    rows = context_rows(codes, starts)
    kinds = (codes & np.uint32(CLASSES - 1)).astype(np.int64)
    for at in range(0, len(codes), step):
        part = rows[:, at:at + step]
        error = class_probabilities(weights, part)
        error[np.arange(part.shape[1]), kinds[at:at + step]] -= 1
        for row in part:
            order = np.argsort(row.astype(np.uint16), kind="stable")
            ordered = row[order]
            first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
            slope = np.add.reduceat(error[order], first)
            # A feature seen often in a step moves by its mean error, a rare one by less.
            weights[ordered[first]] -= rate * slope / (np.diff(np.r_[first, len(row)])[:, None] + 4)


def train(blocks: DataFrame, in_class: np.ndarray, rounds: int, rate: float) -> np.ndarray:
    """Start from the classes' shares and average, over all tasks, the weights after each task's pass over its blocks.

    Every round goes through all training texts. Only sums of the size of the
    table reach the driver.
    """
    context = blocks.sparkSession.sparkContext
    share = np.log((in_class + 1) / (in_class.sum() + CLASSES))
    weights = np.tile((share / 4).astype(np.float32), (ROWS, 1))        # four features for each token
    for turn in range(rounds):
        shared = context.broadcast(weights)

        def descend(batches: Iterator[pa.RecordBatch], shared=shared, turn=turn) -> Iterator[pa.RecordBatch]:
            own, used = shared.value.copy(), 0
            for batch in batches:
                for learn, lengths, tokens, features in zip(*(c.to_pylist() for c in batch.columns)):
                    lengths, learn = np.array(lengths), np.array(learn, bool)
                    codes = np.frombuffer(features, np.uint32)[np.frombuffer(tokens, np.int32)]
                    codes = codes[np.repeat(learn, lengths)]
                    if len(codes):
                        follow_gradient(own, codes, np.r_[0, np.cumsum(lengths[learn])[:-1]],
                                        rate / (turn + 1))
                        used += len(codes)
            if used:
                moved = (own - shared.value) * used
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(ROWS), pa.int32()), pa.array([used] * ROWS, pa.float64()),
                     pa.array(moved.astype(np.float32).tolist(), pa.list_(pa.float32()))],
                    names=["row", "used", "moved"])

        moves = blocks.select("learn", "lengths", "tokens", "features").mapInArrow(
            descend, "row int, used double, moved array<float>")
        sums = moves.groupBy("row").agg(
            F.sum("used").alias("used"), *[F.sum(F.col("moved")[i]).alias(f"m{i}") for i in range(CLASSES)])
        total = sums.toArrow()
        if total.num_rows:
            moved = np.stack([total[f"m{i}"].to_numpy() for i in range(CLASSES)], 1)
            weights = weights.copy()
            weights[total["row"].to_numpy()] += (moved / total["used"].to_numpy()[:, None]).astype(np.float32)
    return weights


def score_documents(documents: DataFrame, learn: Column, rounds: int = 2, rate: float = 2.0,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probability of every whole text under a model of the texts where ``learn`` holds.

    Tokens are words in lower case (A to Z) without ASCII white space, then an
    end of text. Returns one row per input row: the id, ``n_tokens``,
    ``n_known`` (tokens that occur in training), ``train_tokens``,
    ``base_score`` (each token by its count plus one alone) and ``score``. A
    null text counts as empty and consists of its end. With no training text at
    all, every class starts equally likely.
    """
    store = TableStore.for_session(documents.sparkSession)
    blocks = store.materialize(encode_blocks(documents, learn, id_column, text_column), "blocks")
    counts = count_words(blocks, store)
    sums = {r[0]: (r[1], r[2]) for r in counts.where("tokens is not null").select(
        F.posexplode(F.arrays_zip("tokens", "types"))).groupBy("pos").agg(
        F.sum("col.tokens"), F.sum("col.types")).collect()}
    in_class = np.array([sums.get(i, (0, 0)) for i in range(CLASSES)], np.float64)
    total, distinct = in_class.sum(0)
    weights = train(blocks, in_class[:, 0], rounds, rate)
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    @tidy
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One share of every class is left for words that training has not seen.
        share = np.log10(in_class.sum(1) + 1)
        for batch in batches:
            for i in range(len(batch)):
                block = {n: batch.column(n)[i] for n in ("ids", "lengths", "tokens", "features", "found")}
                lengths = block["lengths"].values.to_numpy()
                starts = np.r_[0, np.cumsum(lengths)[:-1]]
                tokens = np.frombuffer(block["tokens"].as_py(), np.int32)
                codes = np.frombuffer(block["features"].as_py(), np.uint32)[tokens]
                count = np.frombuffer(b"".join(p["counts"] for p in block["found"].as_py()), np.int64)
                own = np.log10(count + 1.0)[tokens]
                kinds = (codes & np.uint32(CLASSES - 1)).astype(np.int64)
                rows, chance = context_rows(codes, starts), np.empty(len(codes))
                for at in range(0, len(codes), 16384):
                    part = rows[:, at:at + 16384]
                    found = class_probabilities(shared.value, part)
                    chance[at:at + 16384] = found[np.arange(part.shape[1]), kinds[at:at + 16384]]
                model = own + np.log10(np.maximum(chance, 1e-30)) - share[kinds]
                yield pa.RecordBatch.from_arrays(
                    [block["ids"].values, pa.array(lengths.astype(np.int64)),
                     pa.array(np.add.reduceat((count > 0)[tokens].astype(np.int64), starts)),
                     pa.array(np.full(len(lengths), int(total))),
                     pa.array(np.add.reduceat(own, starts) - lengths * np.log10(total + distinct + 1)),
                     pa.array(np.add.reduceat(model, starts))],
                    names=["id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    found = counts.groupBy("block").agg(
        F.array_sort(F.collect_list(F.struct("part", "counts"))).alias("found"))
    kind = blocks.schema["ids"].dataType.elementType.simpleString()
    return (blocks.select("block", "ids", "lengths", "tokens", "features").join(found, "block")
            .mapInArrow(score, f"id {kind}, n_tokens bigint, n_known bigint, train_tokens bigint, "
                        "base_score double, score double").withColumnRenamed("id", id_column))
