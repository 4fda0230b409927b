"""Where rows sit: text ids over partitions, and hubs that are split."""

from __future__ import annotations

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from linkrank.functions.text import string_hash32
from linkrank.operators import layout
from linkrank.operators.graph import transitions
from linkrank.plans.pagerank import pagerank


def plain_hash(text):
    h, units = 0, text.encode("utf-16-be")
    for i in range(0, len(units), 2):
        h = (31 * h + int.from_bytes(units[i : i + 2])) & 0xFFFFFFFF
    return h - (1 << 32) if h >> 31 else h


def test_string_hash(spark):
    texts = ["", "A", "Aa", "BB", "hello world", "é日本", "𝄞 clef", "x" * 300, None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", string_hash32("t")).collect()
    assert dict(map(tuple, got)) == {t: None if t is None else plain_hash(t) for t in texts}
    assert plain_hash("hello world") == 1794106052


def test_step_placement(spark):
    rng = random.Random(3)
    codes = ["A", "BB", "Aa", "XYZ", "Ünü", "𝄞"]
    edges = [(rng.choice(codes), rng.choice(codes)) for _ in range(60)]
    home = lambda code: plain_hash(code) % 24
    want = Counter(("links", a, home(a)) for a, _ in edges)
    want += Counter(("contributions", b, home(a)) for a, b in edges)
    want += Counter({("ranks", b, home(b)) for _, b in edges})
    got = layout.step_placement(spark.createDataFrame(edges, "src string, dst string"), 24).collect()
    assert {(r["dataset"], r["id"], r["partition_id"]): r["items"] for r in got} == want
    assert all(r["label"] == f"{r['id']}#{r['partition_id']}" for r in got)
    assert home("A") == 17


def hub_graph(spark):
    rng = random.Random(4)
    edges = [(0, i) for i in range(1, 300)] + [(rng.randrange(300), rng.randrange(300)) for _ in range(500)]
    return spark.createDataFrame([(g, a, b) for g in ("x", "y") for a, b in edges], "g string, src long, dst long")


def test_hub_is_split_and_ranks_stay(spark):
    edges = hub_graph(spark)
    hubs = layout.split_hubs(transitions(edges, ["g"]), 8, ["g"])
    assert sorted((r["g"], r["src"]) for r in hubs.collect()) == [("x", 0), ("y", 0)]
    assert layout.split_hubs(transitions(edges.where("src > 0")), 8) is None
    for keys in ([], ["g"]):
        options = {"keys": keys, "max_iter": 6, "tol": None, "trace": False}
        plain = pagerank(edges, strategy="shuffle", **options).ranks.withColumnRenamed("rank", "other")
        for placement in ("hash", "grid"):
            split = pagerank(edges, placement=placement, num_partitions=9, **options).ranks
            both = split.join(plain, [*keys, "id"], "full").collect()
            assert len(both) == plain.count()
            assert all(math.isclose(r["rank"], r["other"], rel_tol=1e-9) for r in both)


def test_links_of_a_hub_fill_several_partitions(spark):
    links = transitions(hub_graph(spark).where("g = 'x'")).select("src", "dst", "p")
    laid = layout.place_by_source(links, 8, layout.split_hubs(links, 8))
    of_hub = laid.where("src = 0").groupBy(F.spark_partition_id()).count().collect()
    assert len(of_hub) > 1


def test_each_part_of_the_grid_needs_one_slice_of_the_ranks(spark):
    links = transitions(hub_graph(spark).where("g = 'x'")).select("src", "dst", "p")
    at = F.spark_partition_id().alias("at")
    of_links = {r["at"]: set(r["ids"]) for r in layout.links_in_grid(links, 3).groupBy(at).agg(F.collect_set("src").alias("ids")).collect()}
    ranks = links.select("src").distinct()
    of_ranks = {r["at"]: set(r["ids"]) for r in layout.ranks_in_grid(ranks, 3).groupBy(at).agg(F.collect_set("src").alias("ids")).collect()}
    assert sum(0 in ids for ids in of_links.values()) == 3
    assert all(ids <= of_ranks[part] for part, ids in of_links.items())
    assert all(len(ids) < ranks.count() / 2 for ids in of_ranks.values())


def test_links_kept_in_place_are_not_sorted_again_to_meet_the_ranks(spark):
    links = spark.range(100).selectExpr("id % 7 AS src", "id AS dst", "1.0D AS p")
    hubs = spark.createDataFrame([(3, 2)], "src bigint, pieces int")
    ranks = spark.range(7).selectExpr("id AS src", "cast(id % 2 AS int) AS piece", "1.0D AS rank")
    for laid, on in ((layout.place_by_source(links, 8, None), ["src"]), (layout.place_by_source(links, 8, hubs), ["piece", "src"])):
        laid = laid.persist()
        laid.count()
        plan = laid.join(ranks.hint("merge"), on)._jdf.queryExecution().executedPlan().toString()
        laid.unpersist()
        above_links = plan.split("SortMergeJoin", 1)[1].split("InMemoryTableScan", 1)[0]
        assert "Sort [" not in above_links and "Exchange" not in above_links
