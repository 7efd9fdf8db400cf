"""All comparisons within groups, as tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 1024
TASK_ROWS = 4096
SALTS = 64


def in_blocks(members: DataFrame, group: list[str]) -> DataFrame:
    """``members`` (with a column ``id``) with the number of blocks of their
    group (``n_blocks``) and their own ``block``: about ``BLOCK_ROWS`` rows,
    chosen by the hash of the id."""
    large = members.groupBy(*group).agg(
        F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("n_blocks")).where("n_blocks > 1")
    return (with_group_value(members, large, group, "left")
            .withColumn("n_blocks", F.coalesce("n_blocks", F.lit(1)))
            .withColumn("block", F.pmod(F.xxhash64("id"), "n_blocks").cast("int")))


def with_group_value(members: DataFrame, values: DataFrame, group: list[str], how: str) -> DataFrame:
    """``members`` joined with one row of ``values`` for each group.  The members
    of a group are dealt to ``SALTS`` tasks for it by the hash of their id."""
    salt = F.sequence(F.lit(0), F.lit(SALTS - 1)).cast("array<long>")
    return (members.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALTS)))
            .join(values.withColumn("salt", F.explode(salt)), [*group, "salt"], how).drop("salt"))


def in_tasks(pairs: DataFrame, group: list[str], rows: int) -> DataFrame:
    """``pairs`` with the ``task`` that compares them: small groups share tasks
    of about ``TASK_ROWS`` of all ``rows``."""
    tasks = max(1, -(-rows // TASK_ROWS))
    return pairs.withColumn("task", F.pmod(F.xxhash64(*group, "left", "right"), F.lit(tasks)))


def block_pairs(members: DataFrame, group: list[str]) -> DataFrame:
    """``members`` (with a column ``id``) once for every comparison task.

    A group of many rows is cut in blocks, and each pair of blocks is compared
    by itself, so no task holds a whole group.  Adds ``block`` (the row's own),
    ``left`` and ``right`` (the blocks to compare, left <= right) and ``task``.
    """
    sizes = members.groupBy(*group).agg(F.count("*").alias("n"))
    rows = sizes.agg(F.sum(F.col("n") * F.ceil(F.col("n") / BLOCK_ROWS))).first()[0] or 0
    pairs = (in_blocks(members, group)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
             .withColumn("left", F.least("block", "other"))
             .withColumn("right", F.greatest("block", "other")))
    return in_tasks(pairs, group, int(rows)).drop("n_blocks", "other")
