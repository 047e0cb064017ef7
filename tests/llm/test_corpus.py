"""Corpus operators against brute force, round trips and held-out accuracy.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import language_model, mixing, substring_dedup
from tessera.llm.bpe_codec import encode_documents
from tessera.llm.language_model import score_documents
from tessera.llm.mixing import Weight, mixed_documents, plan_mix, target_sizes, word_count
from tessera.llm.repetition import repetition_rules
from tessera.llm.simhash_dedup import near_duplicates
from tessera.llm.spot_signatures import COMMON_WORDS, fingerprint, likeness, with_signatures
from tessera.llm.substring_dedup import deal, remove_repeats
from tessera.llm.token_counts import count_tokens
from tessera.llm.toxicity import score_toxicity, train_toxicity
from tessera.llm.warc_archive import read_archives, write_archives

#: Columns whose names the operators use themselves.
SCHEMA = ("doc_id bigint, text string, source string, id int, size int, score double, "
          "fingerprint string, block int, row int, n_tokens int")


def made_up_texts() -> list[str | None]:
    rnd = random.Random(3)
    words = ["the", "of", "Und", "señal", "x1", "it's", "|", "ΑΣ", "中文", "a,b", "<|endoftext|>"]
    texts = [" ".join(rnd.choice(words) for _ in range(rnd.randint(1, 60))) for _ in range(60)]
    texts += [texts[0], texts[0] + " more", texts[1], None, "", " \n\t ", "a" * 5000, "w " * 3000,
              "two  spaces\n\n here", " edge case"]
    return texts


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ["a", "b", None][i % 3], 7, 7, 0.5, "f", 1, 2, 3) for i, t in enumerate(texts)]
    rows += [(None, "no id", None, None, None, None, None, None, None, None), rows[2]]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_codec_equals_the_public_library(docs, empty, texts):
    path = vocabulary("word_bpe_49k.json")
    known = Tokenizer.from_file(path)
    got = {r.doc_id: r for r in encode_documents(docs, path).collect()}
    for i, text in enumerate(texts):
        ids = known.encode(text or "", add_special_tokens=False).ids
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == sha(" ".join(map(str, ids)))
        assert got[i].decoded_sha256 == sha(known.decode(ids, skip_special_tokens=False))
    assert encode_documents(empty, path).count() == 0


def test_token_counts_equal_the_public_library(docs, empty, texts):
    known = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    got = {r.doc_id: r for r in count_tokens(docs, vocabulary("byte_bpe_50k.json"), limit=50).collect()}
    for i, text in enumerate(texts):
        n = len(known.encode(text or "", add_special_tokens=False).ids)
        assert (got[i].n_tokens, got[i].over_limit, got[i].n_bytes) == (n, n > 50, len((text or "").encode()))
    assert count_tokens(empty, vocabulary("byte_bpe_50k.json")).count() == 0


def repeated_words(words: list, window: int, counts: Counter) -> list[bool]:
    covered = [False] * len(words)
    for i in range(len(words) - window + 1):
        if counts[tuple(words[i:i + window])] > 1:
            covered[i:i + window] = [True] * window
    return covered


def windows(words: list, window: int) -> Counter:
    return Counter(tuple(words[i:i + window]) for i in range(len(words) - window + 1))


def test_repetition_equals_brute_force(docs, empty, texts):
    got = {r.doc_id: r for r in repetition_rules(docs, with_spans=True).collect()}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        covered = repeated_words(words, 5, windows(words, 5))
        assert (got[i].n_words, got[i].n_repeat_words) == (len(words), sum(covered))
        assert got[i].base_failed == (len(words) < 10 or 100 * sum(covered) > 20 * len(words))
        spans = {k for s in got[i].repeats for k in range(s.start, s.start + s.words)}
        assert spans == {k for k, c in enumerate(covered) if c}
    assert repetition_rules(empty).count() == 0


def test_long_repeat_fails_a_document(spark):
    fresh = lambda a, b: " ".join(f"w{i}" for i in range(a, b))
    rows = [(1, fresh(0, 2000)), (2, f"{fresh(0, 60)} {fresh(100, 2000)} {fresh(0, 60)}")]
    got = {r.doc_id: (r.base_failed, r.kept) for r in
           repetition_rules(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert got == {1: (False, True), 2: (False, False)}


def test_blocks_send_marks_only_where_they_have_some():
    marks = np.sort(np.random.default_rng(1).integers(0, 1 << 64, 40, np.uint64, endpoint=False))
    few, many = (deal(7, marks, marks % 2 == 0, parts).to_pydict() for parts in (1, 100_000))
    assert len(few["part"]) == 1 and len(many["part"]) <= len(marks) and many["part"] == sorted(many["part"])
    assert b"".join(many["marks"]) == marks.tobytes() == few["marks"][0]
    assert all(int(np.frombuffer(m, np.uint64)[0]) * 100_000 >> 64 == p for m, p in zip(many["marks"], many["part"]))
    assert deal(7, marks[:0], marks[:0] == 0, 9).num_rows == 0


@pytest.mark.parametrize("words_per_range", [substring_dedup.WORDS_PER_RANGE, 20])
def test_removed_passages_equal_brute_force(spark, empty, monkeypatch, words_per_range):
    monkeypatch.setattr(substring_dedup, "WORDS_PER_RANGE", words_per_range)
    rnd = random.Random(4)
    rows = []
    for i in range(150):
        few = rnd.choice([1, 2, 3, 50])
        words = [str(rnd.randint(1, few)) for _ in range(rnd.randint(0, 90))]
        if rows and rnd.random() < 0.5:
            other = (rnd.choice(rows)[1] or "").split()
            words[5:6] = other[:rnd.randint(20, 60)]
        rows.append((i, " ".join(words) if i % 20 else None, i))
    counts = sum((windows((t or "").split(), 35) for _, t, _ in rows), Counter())
    frame = spark.createDataFrame(rows, "doc_id int, text string, block int").repartition(3)
    for r in remove_repeats(frame).collect():
        text = rows[r.row.doc_id][1]
        words = (text or "").split()
        covered = repeated_words(words, 35, counts)
        kept = " ".join(w for w, c in zip(words, covered) if not c)
        assert (r.n_words, r.n_removed, r.kept_sha256) == (len(words), sum(covered), sha(kept))
        assert r.text == (text if not any(covered) else kept)
    assert remove_repeats(empty).count() == 0


def test_near_duplicates_equal_brute_force(docs, empty):
    got = near_duplicates(docs).toPandas().sort_values("doc_id")
    marks = np.array([int(f, 16) for f in got.fingerprint], np.uint64)
    group = got.doc_id.to_numpy().copy()
    for _ in range(len(marks)):
        before = group.copy()
        for i in range(len(marks)):
            near = np.bitwise_count(marks ^ marks[i]) <= 2
            group[near] = np.nanmin(group[near])
        if np.array_equal(before, group, equal_nan=True):
            break
    assert np.array_equal(group, got.component_id.astype(float), equal_nan=True)
    assert near_duplicates(empty).count() == 0


def test_large_groups_are_compared_in_tiles(spark, monkeypatch):
    from tessera.llm import simhash_dedup
    monkeypatch.setattr(simhash_dedup, "TILE", 8)
    rnd = random.Random(5)
    marks = sorted({(5 << 40) ^ sum(1 << rnd.randrange(12) for _ in range(rnd.randint(0, 4)))
                    for _ in range(300)} | {rnd.getrandbits(62) for _ in range(50)})
    links = simhash_dedup.near_fingerprints(spark.createDataFrame([(m,) for m in marks], "fingerprint bigint"), 2)
    pairs = [(r.a, r.b) for r in links.collect()]
    assert all((a ^ b).bit_count() <= 2 for a, b in pairs)

    def groups(linked) -> set[frozenset]:
        home = {m: {m} for m in marks}
        for a, b in linked:
            if home[a] is not home[b]:
                home[a] |= home[b]
                for m in home[b]:
                    home[m] = home[a]
        return {frozenset(g) for g in home.values()}

    assert groups(pairs) == groups((a, b) for a in marks for b in marks if (a ^ b).bit_count() <= 2)


def test_targets_stop_at_the_limit():
    assert target_sizes([10, 100, 0], [5, 1, 1]) == [30, 80, 0]
    assert target_sizes([], []) == []


def test_mix_meets_its_targets(docs, empty):
    weights = [Weight(5, 0.2), Weight(1, -0.5)]
    plan = lambda d: plan_mix(d, weights, ["source", "doc_id"], word_count(F.col("text"))).toPandas()
    got = plan(docs)
    assert len(got) == docs.count()
    assert (got.taken <= 3 * got["size"]).all()
    assert got.position.dropna().between(0, 1).all()
    by = got.assign(source=[r["source"] for r in got.row]).groupby("source", dropna=False)
    for _, rows in by:
        assert abs(rows.taken.sum() - rows.target.iloc[0]) <= 1
    order = lambda d: d.assign(row=d.row.astype(str)).sort_values(["row", "taken"]).taken.tolist()
    assert order(got) == order(plan(docs.repartition(5)))
    assert mixed_documents(docs, weights).columns == docs.columns
    assert len(plan(empty)) == 0


def test_signatures_tell_edits_from_other_texts(spark, docs, empty):
    words = [f"{a}{b}" for a in "bcdfg" for b in ("alo", "eri", "omu", "ust")]
    rnd = random.Random(6)
    prose = lambda n: " ".join(rnd.choice(["the", "of", "and"]) + " " + rnd.choice(words) for _ in range(n))
    one, two = prose(80), prose(80)
    rows = [(1, one, one), (2, one, one[:400] + two[:200]), (3, one, two), (4, "", None), (5, "a", "b")]
    marked = with_signatures(spark.createDataFrame(rows, "doc_id int, x string, y string"), {"x": "p", "y": "q"})
    got = {r[0]: r[1] for r in marked.select("doc_id", likeness(F.col("p"), F.col("q"))).collect()}
    assert got[1] == got[4] == 1 and got[5] == 0
    assert got[1] > got[2] > 0.3 > got[3]
    marks = with_signatures(docs, {"text": "spots"}).select("text", fingerprint(F.col("spots")).alias("f"))
    assert marks.groupBy("text").agg(F.count_distinct("f").alias("n")).where("n > 1").count() == 0
    assert with_signatures(empty, {"text": "spots"}).count() == 0


def spot_chains(text: str | None) -> set[tuple[str, str, str]]:
    """Chains of two content words, found word by word."""
    text = (text or "").lower().rstrip(" .!?;:\n")
    chains, anchor, open_chains = set(), ".", []
    for token in regex.findall(r"[\p{L}\p{N}]+|[.!?;:\n]", text):
        if token in COMMON_WORDS or token in ".!?;:\n":
            anchor = token if token in COMMON_WORDS else "."
            continue
        chains |= {(*chain, token) for chain in open_chains}
        open_chains = [(anchor, token)] if anchor else []
        anchor = None
    chains |= {(*chain, "") for chain in open_chains}
    return chains | ({(anchor, "", "")} if anchor and anchor != "." else set())


def test_signatures_and_likeness_equal_brute_force(spark, docs):
    prose = "the cat sat on a very old mat. It saw (the) dog;\nthen "
    texts = [None, "", "#$ %", "the", "The of.", "word", "of word", "one two three four five six seven",
             "one, two, three of four. five", "the of and to be in it is on at by for as from word and end",
             "the " * 70_000 + "end", "x" * 200_000, ". \n" * 50_000 + "last", prose, prose * 2, prose + "more of it all",
             " ".join(f"of w{i} v{i}" for i in range(400)), " ".join(f"of w{i} v{i}" for i in range(3))]
    texts += [r.text for r in docs.select("text").collect()]
    rows = [(i, a, b) for i, (a, b) in enumerate(zip(texts, texts[1:] + texts[:1]))]
    rows.append((len(rows), texts[16], texts[17]))
    marked = with_signatures(spark.createDataFrame(rows, "n int, a string, b string"), {"a": "p", "b": "q"})
    got = marked.select("n", F.size("p").alias("size"), likeness(F.col("p"), F.col("q")).alias("near")).collect()
    for n, size, near in got:
        one, other = spot_chains(rows[n][1]), spot_chains(rows[n][2])
        assert size == len(one), rows[n][1][:80]
        assert near == pytest.approx(len(one & other) / len(one | other) if one | other else 1)
    assert 0 < next(r.near for r in got if r.n == len(rows) - 1) < 0.01


def test_toxic_texts_are_found_in_unseen_documents(spark, docs, empty):
    rnd = random.Random(7)
    plain = [f"{a}{b}{c}" for a in "bdklm" for b in "aeiou" for c in ("ner", "tal", "rim")]
    rows = []
    for i in range(400):
        words = [rnd.choice(plain) for _ in range(40)]
        if i % 4 == 0:
            words[rnd.randrange(40)] = rnd.choice(["zorgulous", "Zorgul", "vexifying"])
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    frame = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    model = train_toxicity(frame.select("doc_id", "text"), frame.select("doc_id", "toxic").where("doc_id < 300"))
    got = score_toxicity(frame, model).where("doc_id >= 300").collect()
    assert np.mean([(r.score >= 0.7) == r.toxic for r in got]) > 0.95
    scored = score_toxicity(docs, model)
    assert sorted(scored.columns) == sorted(docs.columns) and scored.where("score between 0 and 1").count() == docs.count()
    untrained = train_toxicity(empty, frame.select("doc_id", "toxic"))
    assert score_toxicity(empty, untrained).count() == 0


def test_language_model_beats_counts_alone(spark, docs, empty):
    rnd = random.Random(8)
    follows = {f"{a}{b}": [f"{b}{c}" for c in "abcde"] for a in "abcde" for b in "abcde"}
    rows = []
    for i in range(300):
        words = ["aa"]
        for _ in range(60):
            words.append(rnd.choice(follows[words[-1]]))
        rows.append((i, " ".join(words)))
    frame = spark.createDataFrame(rows, "doc_id int, text string")
    got = score_documents(frame, F.col("doc_id") % 5 > 0).where("doc_id % 5 = 0").toPandas()
    assert got.score.sum() > 0.9 * got.base_score.sum()
    odd = score_documents(docs, F.col("doc_id") % 2 == 0).toPandas()
    assert len(odd) == docs.count() and np.isfinite(odd.score).all() and (odd.n_tokens >= 1).all()
    assert score_documents(empty, F.lit(True)).count() == 0


def test_archives_give_back_every_page(spark, tmp_path, texts):
    rows = [(i, f"https://example.org/{i}\r\nx", t) for i, t in enumerate(texts)] + [(None, None, "no id")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(2)
    write_archives(pages, str(tmp_path / "archives"))
    got = {r.record_id: r for r in read_archives(spark, str(tmp_path / "archives")).collect()}
    assert len(got) == len(rows)
    first: dict[str, int] = {}
    for i, text in enumerate(texts):
        record, leader = got[str(i)], first.setdefault(text or "", i)
        assert record.payload_bytes == len((text or "").encode())
        assert record.record_type == ("response" if leader == i else "revisit")
        assert record.refers_to == (None if leader == i else str(leader))
        assert leader != i or bytes(record.payload).decode() == (text or "")
    write_archives(pages.limit(0), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).count() == 0


def test_broken_archives_are_refused():
    import zstandard

    from tessera.llm.warc_archive import format_record, read_records
    record = format_record("1", None, None, b"payload", "2020-01-01T00:00:00Z")
    pack = zstandard.ZstdCompressor().compress
    assert [r["payload"] for r in read_records(pack(record) * 2)] == [b"payload"] * 2
    for broken in (pack(record)[:-3], pack(record[:-5]), pack(record.replace(b"payload", b"changed")),
                   pack(b"x" + record)):
        with pytest.raises((ValueError, zstandard.ZstdError)):
            list(read_records(broken))


@pytest.mark.parametrize("entries", [language_model.ENTRIES, 10])
def test_counts_behind_the_model_equal_brute_force(spark, docs, monkeypatch, entries):
    monkeypatch.setattr(language_model, "ENTRIES", entries)
    rows = docs.select("doc_id", "text").where("doc_id is not null").dropDuplicates(["doc_id"])
    tokens = {r.doc_id: [re.sub(b"[A-Z]+", lambda m: m[0].lower(), w) for w in
                         re.findall(rb"[^\x20\x09-\x0D]+", (r.text or "").encode())] + [None] for r in rows.collect()}
    counts = Counter(t for i, own in tokens.items() if i % 3 for t in own)
    total, distinct = sum(counts.values()), len(counts)
    for r in score_documents(rows, F.col("doc_id") % 3 > 0).collect():
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in own))


def test_plan_of_the_mix_is_in_training_order(spark):
    rows = spark.range(0, 600, 1, 5).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.col("id") % 3).alias("source"), F.lit(7).alias("n"))
    plan = mixing.plan_mix(rows, [mixing.Weight(5, 0.2), mixing.Weight(2), mixing.Weight(1, -0.5)], ["doc_id"],
                           F.col("n").cast("bigint")).collect()
    moments = [r.position for r in plan]
    taken = [m for m in moments if m is not None]
    assert len(plan) == 600 and taken == sorted(taken)
    assert moments[:len(taken)] == taken and len(taken) < 600


def test_every_round_learns_from_every_text(spark):
    texts = [" ".join([("left", "right")[i % 2], "turn"] * 40) for i in range(200)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    once, often = (score_documents(rows, F.lit(True), rounds=n).agg(F.sum("score")).first()[0] for n in (1, 6))
    assert often > once                     # one block of texts, which every round takes again
