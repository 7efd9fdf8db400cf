"""Keyed upsert (merge) of updates into a stored table, as one plan.

Keys match null-safely, so a NULL name is a key like any other.  Updates
must be unique on the key.  Two shapes:

* the updates supply every column: the target rows whose key appears in the
  updates are removed (an anti join, which also removes repeated stored rows
  of that key) and the updates are appended;
* the updates supply only some columns: one full outer join; matched rows
  take the supplied columns from the update, even when NULL (a matched flag
  decides, not ``coalesce``) and keep the others; unmatched updates are
  inserted with the other columns NULL; unmatched target rows stay.

Applying the same updates again yields the same table, because updates carry
whole values rather than increments.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """Raised when the updates hold a key more than once."""


def check_unique_keys(updates: DataFrame, keys: Sequence[str]) -> None:
    """Fail when any key occurs more than once in ``updates``."""
    dupes = updates.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dupes:
        raise DuplicateKeyError(f"updates repeat the key {dupes[0].asDict()}")


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str],
           check_keys: bool = True) -> DataFrame:
    """Merge ``updates`` into ``target`` by ``keys``; returns the merged rows
    with the target's columns in the target's order."""
    keys = list(keys)
    missing = [c for c in updates.columns if c not in target.columns]
    if missing:
        raise ValueError(f"update columns not in the target: {missing}")
    if check_keys:
        check_unique_keys(updates, keys)
    supplied = [c for c in updates.columns if c not in keys]
    kept = [c for c in target.columns if c not in keys and c not in supplied]
    t, u = target.alias("t"), updates.alias("u")
    same_key = reduce(lambda a, b: a & b,
                      [F.col(f"t.{k}").eqNullSafe(F.col(f"u.{k}")) for k in keys])
    if not kept:
        remaining = t.join(u.select(*keys).alias("u"), same_key, "left_anti")
        casts = {f.name: f.dataType for f in target.schema.fields}
        fresh = updates.select(*[F.col(c).cast(casts[c]).alias(c) for c in target.columns])
        return remaining.select(*target.columns).unionByName(fresh)
    flagged = u.withColumn("_matched", F.lit(True)).alias("u")
    merged = t.join(flagged, same_key, "full")
    hit = F.coalesce(F.col("u._matched"), F.lit(False))
    out = []
    for f in target.schema.fields:
        c = f.name
        if c in keys:
            col = F.when(hit, F.col(f"u.{c}")).otherwise(F.col(f"t.{c}"))
        elif c in supplied:
            col = F.when(hit, F.col(f"u.{c}")).otherwise(F.col(f"t.{c}"))
        else:
            col = F.col(f"t.{c}")
        out.append(col.cast(f.dataType).alias(c))
    return merged.select(*out)
