"""Operators: distributed ranking, connected components, slot parsing, ordered lists."""

import random
from collections import Counter

from pyspark.sql import functions as F

from orbitline.operators.aggregate import concat_in_order, first_seen_values, join_first_seen, ordered_concat
from orbitline.operators.graph import connected_components
from orbitline.operators.ranking import rank_rows
from orbitline.operators.reshape import slot_value, split_list, split_slots
from orbitline.operators.skew import join_in_slices
from orbitline.plans.catalog import wide_table
from orbitline.sources.catalog import Catalog


def test_rank_rows_matches_sorting_per_group(spark):
    rnd = random.Random(3)
    # One hot group holds most rows, as a skewed sensor class would.
    rows = [("hot" if rnd.random() < 0.7 else f"g{rnd.randrange(5)}", rnd.randrange(50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, k int, u int")
    got = {(r.g, r.u): r.row_rank for r in rank_rows(df, [F.col("k"), F.col("u")], ["g"], partitions=7).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        for n, r in enumerate(sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2])), 1):
            want[(g, r[2])] = n
    assert got == want


def test_rank_rows_without_groups_and_null_keys(spark):
    df = spark.createDataFrame([(None, 1), (2, 2), (1, 3), (None, 4)], "k int, u int")
    got = [(r.u, r.row_rank) for r in rank_rows(df, [F.col("k"), F.col("u")]).orderBy("row_rank").collect()]
    assert got == [(3, 1), (2, 2), (1, 3), (4, 4)]


def test_ranks_without_groups_leave_rows_in_place(spark):
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with a table too large to be sent to every task
    try:
        ranked = rank_rows(spark.createDataFrame([(3,), (None,), (1,), (3,)], "u int"), [F.col("u")])
        assert [tuple(r) for r in ranked.orderBy("row_rank").collect()] == [(1, 1), (3, 2), (3, 3), (None, 4)]
        assert "SortMergeJoin" not in ranked._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)


def test_connected_components_against_union_find(spark):
    rnd = random.Random(5)
    edges = [(rnd.randrange(200), rnd.randrange(150)) for _ in range(260)]
    edges += [(500, 999), (500, 999), (501, None)]
    df = spark.createDataFrame(edges, "n long, v long")
    got = {r.n: r.cluster_id for r in connected_components(df, "n", "v").collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_via = {}
    for n, v in edges:
        find(("n", n))
        if v is not None:
            by_via.setdefault(v, []).append(n)
    for members in by_via.values():
        for m in members[1:]:
            a, b = find(("n", members[0])), find(("n", m))
            parent[a] = b
    groups = {}
    for n, _ in edges:
        groups.setdefault(find(("n", n)), set()).add(n)
    want = {n: min(g) for g in groups.values() for n in g}
    assert got == want


def test_slots_lists_and_ordered_text(spark):
    df = spark.createDataFrame([("a: 1|Sensors: A; B;C|Note: at 10:30|x|e|f",)], "t string")
    s = split_slots(F.col("t"), 5, ":", key=F.trim)
    r = df.select(slot_value(s, "Sensors").alias("v"), slot_value(s, "Note").alias("n"),
                  split_list(F.trim(slot_value(s, "Sensors"))).alias("l"),
                  F.size(s).alias("k")).first()
    assert (r.v, r.n, r.l, r.k) == (" A; B;C", " at 10", ["A", "B;C"], 5)
    vals = spark.createDataFrame([(1, 3, "b"), (1, 1, "b"), (1, 2, None), (1, 4, "a"), (1, 5, None),
                                  (2, 1, None)], "g int, o int, v string")
    r = vals.groupBy("g").agg(ordered_concat("o", "v").alias("all")).orderBy("g").collect()
    assert [x["all"] for x in r] == ["b, NA, b, a, NA", "NA"]
    firsts = first_seen_values(vals, ["g"], "o", "v").select(
        "g", join_first_seen("values").alias("d"), join_first_seen("values", skip_nulls=True).alias("k"))
    assert sorted(map(tuple, firsts.collect())) == [(1, "b, NA, a", "b, a"), (2, "NA", "")]


def test_connected_components_on_a_long_chain(spark):
    # Node i shares a via value with node i + 1, numbered so that the
    # smallest id sits at the far end: plain propagation would need one round
    # per link.
    n = 300
    order = list(range(n, 0, -1))
    edges = [(order[i], i) for i in range(n - 1)] + [(order[i + 1], i) for i in range(n - 1)]
    df = spark.createDataFrame(edges, "n long, v long")
    got = {r.n: r.cluster_id for r in connected_components(df, "n", "v").collect()}
    assert got == {i: 1 for i in range(1, n + 1)}


def test_concat_in_order_equals_one_stage_join(spark):
    rng = random.Random(7)
    # One hot group with most rows, small groups, null orders and values, tied orders.
    rows = [("hot", rng.randrange(500), rng.choice(["a", "b", None, "c"])) for _ in range(2000)]
    rows += [("small", 3, "x"), ("small", 3, "w"), ("small", None, "y"), (None, 1, "z"), ("one", None, None)]
    df = spark.createDataFrame(rows, "g string, o int, v string")
    want = {r.g: r.t for r in df.groupBy("g").agg(ordered_concat("o", "v", "; ").alias("t")).collect()}
    for chunk in (None, F.floor(F.col("o") / 7)):
        got = concat_in_order(df, ["g"], "o", "v", "t", sep="; ", chunk=chunk, count_as="n").collect()
        assert {r.g: r.t for r in got} == want
        assert {r.g: r.n for r in got} == {"hot": 2000, "small": 3, None: 1, "one": 1}
    assert want["small"] == "y; w; x" and want["one"] == "NA"


def test_join_in_slices_equals_a_plain_join(spark):
    # Made-up rows: one key holds most of them, some of them repeated.
    many = spark.createDataFrame([(i if i % 4 == 0 else 7, i % 50) for i in range(400)] + [(None, 1)], "k long, v long")
    few = spark.createDataFrame([(7, "a"), (7, "b"), (8, "c"), (401, "d"), (None, "e")], "k long, w string")
    for slice_rows in (10, 1000):
        got = join_in_slices(few, many, "k", slice_rows)
        assert got.columns == ["k", "w", "v"]
        assert Counter(map(tuple, got.collect())) == Counter(map(tuple, few.join(many, "k").collect()))


def test_wide_table_is_the_same_in_slices(spark, sf0001):
    cat = Catalog(spark, sf0001)
    assert Counter(wide_table(cat, slice_rows=5).collect()) == Counter(wide_table(cat).collect())
