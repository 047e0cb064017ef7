"""How filters of documents interact: what each removes in every order of applying them.

A document fails a set of filters, whatever the order, so counting documents by
that set is enough to answer every order. Filters that look at a document alone
are expressions. Repeated texts are found by a self-join: a document fails when
some row with the same text has a smaller id.
"""

from __future__ import annotations

import json
import math
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.joins import broadcast_if_small
from tessera.store import TableStore

#: Rows with equal texts are joined to their first one in groups of about this size.
GROUP = 4096
SPACE = r"[\x20\x09-\x0D]+"


def text_rules(text: Column, min_words: int = 50, min_distinct: int = 65, max_capitals: int = 5,
               marks: str = "#$%&*|") -> dict[str, Column]:
    """Failures of a whole text: too short, too repetitive, too many capitals, odd marks.

    ``min_distinct`` and ``max_capitals`` are percentages of the words and of the
    characters. Words are runs without ASCII white space, compared as they are.
    """
    words = F.regexp_count(text, F.lit(SPACE.replace("[", "[^")))
    distinct = F.size(F.array_except(F.split(text, SPACE), F.array(F.lit(""))))
    return {"A": words < min_words,
            "B": 100 * distinct.cast("bigint") < min_distinct * words.cast("bigint"),
            "C": 100 * F.regexp_count(text, F.lit("[A-Z]")).cast("bigint")
            > max_capitals * F.char_length(text).cast("bigint"),
            "D": F.length(F.translate(text, marks, "")) < F.length(text)}


def later_copies(rows: DataFrame, store: TableStore) -> DataFrame:
    """The rows whose ``text`` is that of a row with a smaller ``id``, without the text.

    ``rows`` also has ``hash``, a hash of the text. Only texts with a repeated
    hash are compared, each with the smallest id of its text, in groups of
    bounded size however often the text occurs.
    """
    repeated = store.materialize(
        rows.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1")
        .select("hash", F.ceil(F.col("n") / GROUP).cast("int").alias("groups")), "repeated")
    shared = rows.join(broadcast_if_small(repeated, 12 * repeated.count()), "hash")
    first = shared.groupBy("hash", "text").agg(F.min("id").alias("first"), F.first("groups").alias("groups"))
    first = first.withColumn("group", F.explode(F.sequence(F.lit(0), F.col("groups") - 1))).drop("groups")
    dealt = shared.withColumn("group", F.pmod(F.xxhash64("id"), "groups").cast("int"))
    a, b = dealt.alias("a"), first.alias("b")
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("hash", "text", "group")]
    return a.join(b, [*same, F.col("b.first") < F.col("a.id")], "left_semi").drop("text", "groups", "group")


def total(combinations: Column, field: str, wanted) -> Column:
    """Sum of a field over the combinations of failures that are ``wanted``."""
    return F.aggregate(F.filter(combinations, lambda c: wanted(c["failed"])), F.lit(0).cast("bigint"),
                       lambda sum_, c: sum_ + c[field])


def audit_filters(documents: DataFrame, labels: DataFrame, copies: str = "E", id_column: str = "doc_id",
                  text_column: str = "text", part_column: str = "source", **limits) -> DataFrame:
    """Count what each filter removes in every order, for each part of the documents.

    The filters are those of :func:`text_rules`, whose limits can be given, and
    ``copies``, which removes every text that a smaller id has too. ``labels``
    has the id and columns of 0 and 1. Returns one row per part, order and step:
    ``part`` (null as empty text), ``filter_order``, ``step`` (from 1), ``kept``
    (after the step), ``removed``, ``redundant`` (fail the filter but were
    removed earlier), ``unique_fails`` (fail this filter only), ``<label>_lost``
    for each label, and ``shapley`` (removed by the filter, summed over all
    orders). A null text counts as empty. Rows that repeat an id are documents
    of their own; a null id is never smaller than another, nor does another come
    before it. Several labels of one id count as 1 if any is. Without documents
    there are no parts and no rows.
    """
    store = TableStore.for_session(documents.sparkSession)
    flags = [c for c in labels.columns if c != id_column]
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = documents.select(
        F.col(id_column).alias("id"), text.alias("text"), F.xxhash64(text).alias("hash"),
        F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"))
    rules = text_rules(F.col("text"), **limits)
    names = [*rules, copies]
    alone = sum(F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(rules.values()))
    checked = store.materialize(rows.select("id", "hash", "part", alone.alias("failed")), "checked")

    # A row fails by itself, as a copy, or both: equal rows are counted once of the two.
    own = checked.where("failed > 0").withColumn("copy", F.lit(0))
    copied = later_copies(rows, store).select(
        "id", "hash", "part", F.lit(1 << len(rules)).alias("failed"), F.lit(1).alias("copy"))
    failures = own.unionByName(copied).groupBy("id", "hash", "part").agg(
        F.bit_or("failed").alias("failed"), F.greatest(F.sum("copy"), F.sum(1 - F.col("copy"))).alias("rows"))
    marked = labels.groupBy(F.col(id_column).alias("id")).agg(
        *[F.max(F.coalesce((F.col(c) == 1).cast("int"), F.lit(0))).alias(f"_{i}") for i, c in enumerate(flags)])
    lost = {f"{c}_lost": F.sum(F.coalesce(F.col("rows") * F.col(f"_{i}"), F.lit(0))) for i, c in enumerate(flags)}
    combinations = failures.join(marked, "id", "left").groupBy("part", "failed").agg(
        F.sum("rows").alias("rows"), *[value.alias(name) for name, value in lost.items()])
    by_part = combinations.groupBy("part").agg(
        F.collect_list(F.struct("failed", "rows", *lost)).alias("combinations"))
    parts = checked.groupBy("part").agg(F.count("*").alias("size")).join(by_part, "part", "left")

    steps = [{"filter_order": "".join(order), "step": i + 1, "own": 1 << names.index(order[i]),
              "before": sum(1 << names.index(n) for n in order[:i])}
             for order in permutations(names) for i in range(len(names))]
    steps = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order string, step int, own int, before int>>")
    before, own_bit, found = F.col("before"), F.col("own"), F.col("combinations")
    here = lambda f: ((f.bitwiseAND(own_bit) > 0) & (f.bitwiseAND(before) == 0))
    counts = {
        "kept": F.col("size") - total(found, "rows", lambda f: f.bitwiseAND(before.bitwiseOR(own_bit)) > 0),
        "removed": total(found, "rows", here),
        "redundant": total(found, "rows", lambda f: (f.bitwiseAND(own_bit) > 0) & (f.bitwiseAND(before) > 0)),
        "unique_fails": total(found, "rows", lambda f: f == own_bit),
        **{name: total(found, name, here) for name in lost},
        # Of the filters that a document fails, each comes first in an equal share of the orders.
        "shapley": sum(total(found, "rows", lambda f: (f.bitwiseAND(own_bit) > 0) & (F.bit_count(f) == k))
                       * (math.factorial(len(names)) // k) for k in range(1, len(names) + 1))}
    return (parts.withColumn("combinations", F.coalesce("combinations", F.array()))
            .select("part", "size", "combinations", F.inline(steps))
            .select("part", "filter_order", "step", *[v.alias(k) for k, v in counts.items()]))
