"""Ranked search, the join on n-gram sets and the filter audit against brute force.

All texts here are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pytest

from tessera.llm import filter_audit, ngram_join, ranked_search

#: Columns whose names the operators use themselves.
SCHEMA = "doc_id bigint, text string, source string, id int, set int, term string, block int, part int, hash int"


def table(spark, texts: list[tuple[int | None, str | None]]):
    rows = [(i, t, [None, "", "a", "b"][n % 4], 1, 2, "t", 3, 4, 5) for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


# ---- ranked search ----------------------------------------------------------

def ranking(documents: list, terms: set[str], k: int) -> list[tuple]:
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    counts = [(i, Counter(term.findall(ascii_lower(t)))) for i, t in documents]
    filled, total = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    found = []
    for i, c in counts:
        norm = 10 + 90 * c.total() * filled // max(total, 1)
        score = sum(math.floor(1000 * math.log((2 * filled + 2) / (2 * held[t] + 1)))
                    * (10 ** 9 * c[t] // (1000 * c[t] + 8 * norm)) for t in terms if t in c)
        if score > 0:
            found.append((-score, i is None, i))
    return [(n + 1, i, -s) for n, (s, _, i) in enumerate(sorted(found)[:k])]


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK", 4)
    monkeypatch.setattr(ranked_search, "STRETCH", 16)
    rnd = random.Random(1)
    words = ["the", "Und", "señal", "x1", "中文", "ab-cd", "Ångström"] + [f"w{i}" for i in range(40)]
    weights = [1 / (i + 1) for i in range(len(words))]
    documents = [(i, " ".join(rnd.choices(words, weights, k=rnd.randint(0, 60)))) for i in range(600)]
    documents += [(900, None), (901, ""), (902, ".,"), (903, "w3 " * 200_000), (None, "w39 w38"), (5000, "w39 w38"),
                  (5001, "w39 w38")]
    items = [(i, " ".join(rnd.choices(words, k=rnd.randint(1, 12)))) for i in range(40)]
    items += [(50, "W39"), (50, "w38, unheard"), (51, None), (52, "?"), (53, "unheard"), (None, "the the x1")]
    index = ranked_search.build_index(table(spark, documents)).cache()
    found = ranked_search.search(index, spark.createDataFrame(items, "item_id int, text string"), k=7).collect()
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    expected = set()
    for item in {i for i, _ in items}:
        terms = {t for i, text in items if i == item for t in term.findall(ascii_lower(text))}
        expected |= {(item, *row) for row in ranking(documents, terms, 7)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_search_of_nothing(spark):
    items = spark.createDataFrame([(1, "a b")], "item_id int, text string")
    assert ranked_search.search(ranked_search.build_index(table(spark, [])), items).count() == 0
    index = ranked_search.build_index(table(spark, [(1, "a b")]))
    assert ranked_search.search(index, items.limit(0)).count() == 0


def test_packed_numbers_come_back():
    values = np.array([0, 1, 127, 128, 16383, 16384, 2 ** 31, 2 ** 55], np.int64)
    assert (ranked_search.unpack(ranked_search.pack(values)[0]) == values).all()


# ---- join on n-gram sets ------------------------------------------------------

def grams(text: str | None, width: int = 5) -> frozenset:
    words = ascii_lower(text).encode().split()
    return frozenset(tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))) if words else frozenset()


def edited(rnd: random.Random, words: list[str], edits: int) -> list[str]:
    words = list(words)
    for _ in range(edits):
        words[rnd.randrange(len(words))] = f"new{rnd.random()}"
    return words


@pytest.fixture(scope="module")
def copies() -> list[tuple[int | None, str | None]]:
    """Groups of edited copies, chains of ever more edits, shared passages and odd texts."""
    rnd = random.Random(2)
    fresh = lambda n: [f"w{rnd.randrange(3000)}" for _ in range(n)]
    base, passage, texts = fresh(120), fresh(40), []
    texts += [" ".join(edited(rnd, base, rnd.randint(0, 5))) for _ in range(60)]
    chain = fresh(100)
    for _ in range(25):
        chain = edited(rnd, chain, 1)
        texts.append(" ".join(chain).title())
    texts += [" ".join(passage + fresh(rnd.randint(0, 60))) for _ in range(60)]
    texts += [" ".join(base)] * 5 + ["one two", "ONE\ttwo", "one two three four five", "two one", "a " * 30_000]
    rnd.shuffle(texts)
    return list(enumerate(texts)) + [(900, None), (901, ""), (902, " \n"), (None, "one two"), (3, "two one")]


def test_similar_documents_equal_brute_force(spark, copies, monkeypatch):
    monkeypatch.setattr(ngram_join, "GRAMS_PER_FRAGMENT", 50)
    monkeypatch.setattr(ngram_join, "GRAMS_PER_RANGE", 2000)
    sets = [grams(t) for _, t in copies]
    home = list(range(len(sets)))
    for a, one in enumerate(sets):
        for b in range(a):
            if one and 100 * len(one & sets[b]) >= 80 * len(one | sets[b]) and home[a] != home[b]:
                old, new = home[a], home[b]
                home = [new if h == old else h for h in home]
    least = {h: min((i for (i, _), g in zip(copies, home) if g == h and i is not None), default=None) for h in home}
    expected = Counter((i, len(s), least[h]) for (i, _), s, h in zip(copies, sets, home))
    found = ngram_join.similar_documents(table(spark, copies)).collect()
    assert Counter(tuple(r) for r in found) == expected
    assert any(c > 1 for c in Counter(home).values())


def test_no_documents_to_join(spark):
    assert ngram_join.similar_documents(table(spark, [])).count() == 0
    assert [tuple(r) for r in ngram_join.similar_documents(table(spark, [(1, None)])).collect()] == [(1, 0, 1)]


# ---- filter audit -------------------------------------------------------------

def audit(spark, documents, labels) -> tuple[Counter, Counter]:
    marked = spark.createDataFrame(labels, "doc_id int, good int, toxic int")
    found = filter_audit.audit_filters(documents, marked)
    con = duckdb.connect()
    con.register("documents", documents.select("doc_id", "text", "source").toPandas().astype({"doc_id": "Int64"}))
    con.register("labels", marked.withColumnRenamed("good", "quality").toPandas())
    statement = Path(filter_audit.__file__).with_suffix(".sql").read_text()
    expected = [(r[0], r[1], *map(int, r[2:])) for r in con.sql(statement).fetchall()]
    return Counter(tuple(r) for r in found.collect()), Counter(expected)


def test_filter_audit_equals_sql(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "GROUP", 4)
    rnd = random.Random(3)
    words = ["the", "Und", "señal", "X", "#", "a|b", "中文", "\x1f", " "] + [f"w{i}" for i in range(60)]
    texts = [" ".join(rnd.choices(words, k=rnd.choice([3, 49, 50, 70]))) for _ in range(80)]
    texts += [texts[0]] * 30 + [texts[1] + " "] + [None, "", None, " " * 9, "w " * 50_000]
    documents = list(enumerate(texts)) + [(None, texts[0]), (4, texts[4]), (4, texts[0])]
    labels = [(i, rnd.randint(0, 1), rnd.randint(0, 1)) for i in range(0, len(texts), 2)]
    found, expected = audit(spark, table(spark, documents), labels)
    assert found == expected and len(found) == 3 * 120 * 5


def test_filter_audit_of_nothing(spark):
    labels = spark.createDataFrame([], "doc_id int, good int, toxic int")
    assert filter_audit.audit_filters(table(spark, []), labels).count() == 0
