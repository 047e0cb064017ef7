"""Keep the best row of each duplicate group.

The best row of a group is found with a grouped ``min`` over a struct that
starts with the ranking columns and the row id and carries the rest of the row.
That aggregate combines partially inside each task before the shuffle, so a
group of copies holding a large share of all rows still moves one row per task,
and no task ever has to sort a whole group. Rejected rows are an anti-join on
the unique row id, whose values are spread evenly, so no join key is hot either.

Nulls in key columns compare equal (grouping treats them so).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.joins import many_rows


def first_rows(df: DataFrame, key: Sequence[str], rank: Sequence[Column],
               row_id: Sequence[str]) -> DataFrame:
    """The first row of each key by ``rank`` (ascending).

    ``rank`` expressions must be non-null; ``row_id`` columns break remaining
    ties and identify the row.
    """
    others = [c for c in df.columns if c not in key and c not in row_id]
    fields = [r.alias(f"_r{i}") for i, r in enumerate(rank)] + [F.col(c) for c in (*row_id, *others)]
    # The hash comes first because sorting by one number is cheaper than by the whole key.
    best = df.groupBy(key_hash(key).alias("_hash"), *key).agg(F.min(F.struct(*fields)).alias("_best"))
    return best.select(*[F.col(c) if c in key else F.col("_best")[c].alias(c) for c in df.columns])


def key_hash(key: Sequence[str]) -> Column:
    return F.xxhash64(*key)


def repeated_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Hashes of the keys that several rows share (and, rarely, of keys with equal hashes)."""
    return df.groupBy(key_hash(key).alias("_repeated")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1") \
        .select("_repeated")


def rows_of(df: DataFrame, repeated: DataFrame, key: Sequence[str]) -> DataFrame:
    """The rows whose key is among ``repeated``, a table of :func:`repeated_keys`."""
    return df.join(repeated, key_hash(key) == F.col("_repeated"), "left_semi")


def _short_hash(h: Column) -> tuple[Column, Column]:
    """The list that a hash belongs to, and what is kept of the hash there."""
    return h.bitwiseAND(0xFFFF), F.shiftright(h, 48).cast("smallint")


def _with_list(df: DataFrame, repeated: DataFrame, key: Sequence[str]) -> tuple[DataFrame, Column]:
    """Every row with the list its key may be in, and whether it is there.

    Hashes travel to the rows in lists, cut to two bytes each. Of the keys that
    don't repeat, one in thousands passes for one that does.
    """
    group, short = _short_hash(F.col("_repeated"))
    lists = repeated.groupBy(group.alias("_group")).agg(F.collect_list(short).alias("_short"))
    group, short = _short_hash(key_hash(key))
    return (df.join(F.broadcast(lists), group == F.col("_group"), "left"),
            F.coalesce(F.array_contains("_short", short), F.lit(False)))


def rows_of_many(df: DataFrame, repeated: DataFrame, key: Sequence[str]) -> DataFrame:
    """The same as :func:`rows_of` for millions of keys.

    Only rows whose key is in a list move to be compared in full.
    """
    rows, likely = _with_list(df, repeated, key)
    # Not a semi-join, which the planner would place below the lists. Hashes are distinct.
    return rows.where(likely).join(many_rows(repeated), key_hash(key) == F.col("_repeated")).select(*df.columns)


def first_rows_among(df: DataFrame, repeated: DataFrame, key: Sequence[str], rank: Sequence[Column],
                     row_id: Sequence[str]) -> DataFrame:
    """The same as :func:`first_rows`, given the :func:`repeated_keys`: rows alone with their key don't move."""
    rows, likely = _with_list(df, repeated, key)
    alone, others = (rows.where(part).select(*df.columns) for part in (~likely, likely))
    return alone.unionByName(first_rows(others, key, rank, row_id))


def other_rows(df: DataFrame, kept: DataFrame, row_id: Sequence[str]) -> DataFrame:
    """The rows of ``df`` that are not among ``kept``."""
    return df.join(many_rows(kept.select(*row_id)), list(row_id), "left_anti").select(*df.columns)


def kept_ids(kept: DataFrame, key: Sequence[str], row_id: Sequence[str]) -> DataFrame:
    """One row per key with the id of its kept row."""
    return kept.select(*key, *[F.col(c).alias(f"kept_{c}") for c in row_id])


def keep_first(df: DataFrame, key: Sequence[str], rank: Sequence[Column],
               row_id: Sequence[str]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(kept, rejected, winners)`` for duplicate groups of ``key``."""
    kept = first_rows(df, key, rank, row_id)
    return kept, other_rows(df, kept, row_id), kept_ids(kept, key, row_id)
