"""Related groups: those whose members overlap most."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window, functions as F

# Groups of one member that are paired with one another in the same join key.
BLOCK = 512
# Meetings of two groups that a task counts; it keeps the pairs of groups it has met in memory.
MEETINGS = 1 << 24


def memberships(records: DataFrame) -> DataFrame:
    """``(member_id, group_id)``, once for each group a member ever answered."""
    pairs = records.select("member.member_id", F.col("group.group_id").alias("group_id"))
    return pairs.where("member_id is not null and group_id is not null").distinct()


def _tasks(members: DataFrame, meetings: int) -> int:
    """Parts to deal the members into, so that none has many more than ``meetings``."""
    groups = members.groupBy("member_id").agg(F.count(F.lit(1)).cast("double").alias("n"))
    total = groups.agg(F.sum(F.col("n") * F.col("n"))).first()[0] or 0
    return max(members.sparkSession.sparkContext.defaultParallelism, math.ceil(total / meetings))


def shared_members(members: DataFrame, block: int = BLOCK, meetings: int = MEETINGS) -> DataFrame:
    """``(low, high, low_size, high_size, shared_members)`` of groups that share a member.

    Two groups meet at each member they share, so the work grows with the square of
    the number of groups of a member. The groups of a very active member are dealt
    into blocks, and each pair of blocks is a join key of its own: no key has more
    than about ``2 * block`` rows. Meetings are counted where they arise, before
    the pairs of groups are shuffled. The number of tasks follows the meetings, as the
    size of the rows that meet says little about them.
    """
    sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("size"))
    active = members.groupBy("member_id").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("group_id"), F.col("blocks")).cast("int")
    dealt = members.join(sizes, "group_id").join(active, "member_id").withColumn("own", own)
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: F.struct(F.least(i, "own").alias("x"), F.greatest(i, "own").alias("y")))
    dealt = dealt.select("member_id", "group_id", "size", "own", F.explode(meets).alias("at")).select("member_id", "at.x", "at.y", "own", "group_id", "size")
    dealt = dealt.repartition(_tasks(members, meetings), "member_id", "x", "y")
    other = dealt.select("member_id", "x", "y", F.col("own").alias("other"), F.col("group_id").alias("high"), F.col("size").alias("high_size"))
    # groups of the same block meet once, where the block is paired with itself
    met = dealt.join(other, ["member_id", "x", "y"]).where("group_id < high and (own != other or x = y)")
    pair = [F.col("group_id").alias("low"), "high", F.col("size").alias("low_size"), "high_size"]
    return met.groupBy(*pair).agg(F.count(F.lit(1)).alias("shared_members"))


def related_groups(records: DataFrame, top: int = 10, block: int = BLOCK) -> DataFrame:
    """The ``top`` other groups with the most similar members, for each group.

    Similarity is the number of shared members divided by the number of members of
    either group; ties go to the smaller id.
    """
    pairs = shared_members(memberships(records), block)
    similarity = F.col("shared_members") / (F.col("low_size") + F.col("high_size") - F.col("shared_members"))
    pairs = pairs.withColumn("similarity", similarity)
    ends = F.explode(F.array(F.struct(F.col("low").alias("group_id"), F.col("high").alias("related_group_id")),
                             F.struct(F.col("high").alias("group_id"), F.col("low").alias("related_group_id"))))
    both = pairs.select(ends.alias("ends"), "shared_members", "similarity").select("ends.*", "shared_members", "similarity")
    order = Window.partitionBy("group_id").orderBy(F.desc("similarity"), "related_group_id")
    ranked = both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("group_id", "rank", "related_group_id", "shared_members", "similarity")
