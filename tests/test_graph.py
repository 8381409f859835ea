"""Connected components against a plain union-find."""

import random

from cuadra.operators.graph import connected_components


def plain_components(links):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {x: find(x) for x in parent}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    chain = [(i, i + 1) for i in range(1000, 1040)]
    star = [(5000, x) for x in range(5001, 5200)]
    links = chain + star + [(rng.randrange(300), rng.randrange(300)) for _ in range(180)]
    links = [(a, b) for a, b in links if a != b]
    df = spark.createDataFrame(links + [(None, 1), (7777, 7777)], "a long, b long")
    got = {r.node: r.component for r in connected_components(df, "a", "b").collect()}
    assert got == plain_components(links)


def test_few_links_take_few_tasks(spark):
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        links = spark.range(500).selectExpr("id AS a", "id + 1 AS b")
        found = connected_components(links, "a", "b").where("node != component")
        assert found.count() == 500 and found.rdd.getNumPartitions() <= 10  # one for the links, the rest for their roots
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)


def test_no_links_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0
