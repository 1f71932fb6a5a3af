"""Related groups when the groups of active members are split over join keys."""

from collections import defaultdict

from meetflow.operators.related import shared_members


def test_split_members_count_each_pair_of_groups_once(spark):
    # made-up members: member 0 is in all of 40 groups, member m in every m-th one
    rows = [(m, g) for m in range(6) for g in range(40) if m == 0 or g % m == 0]
    members = spark.createDataFrame(rows, "member_id long, group_id long")
    expected, groups = defaultdict(int), defaultdict(set)
    for m, g in rows:
        groups[g].add(m)
    for a in groups:
        for b in groups:
            if a < b:
                expected[a, b, len(groups[a]), len(groups[b])] = len(groups[a] & groups[b])
    for block in (3, 7, 512):
        got = shared_members(members, block).collect()
        assert {(r["low"], r["high"], r["low_size"], r["high_size"]): r["shared_members"] for r in got} == expected
        assert len(got) == len(expected)


def test_tasks_follow_the_meetings_of_groups(spark):
    # made-up members, each in all of 30 groups: 900 meetings a member
    members = spark.range(200).selectExpr("id % 20 as member_id", "explode(sequence(1L, 30L)) as group_id").distinct()
    plan = shared_members(members, meetings=450)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(member_id" in plan and ", 40), REPARTITION_BY_NUM" in plan
    assert shared_members(members, meetings=450).where("shared_members = 20").count() == 30 * 29 // 2
