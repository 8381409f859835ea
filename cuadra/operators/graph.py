"""Connected components and walk shares of a link table, without gathering links on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra.session import ensure_checkpoint_dir


LINKS_PER_TASK = 100_000


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the node's smallest neighbour."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(links: DataFrame, a: str, b: str, node: str = "node", component: str = "component") -> DataFrame:
    """``(node, component)`` for every node named by a link; the component is its smallest node.

    Alternates two local rewrites of the link table (hang larger neighbours, then smaller
    ones, on the smallest) until it stops changing. The table never grows, the number of
    passes grows with the logarithm of the longest chain, and each pass is checkpointed to
    the shared folder, so a lost executor costs one pass at most. A node with very many
    links only makes the join of one pass uneven, which adaptive execution splits.
    A pass over few links runs in few tasks, or each of its shuffles would leave a file for every one
    of the session's shuffle partitions.
    Links with a null end and links of a node to itself are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
    ).distinct().checkpoint()
    before, now = None, _fingerprint(edges)
    while now != before:
        tasks = now[0] // LINKS_PER_TASK + 1
        edges = _small_star(_large_star(edges.coalesce(tasks)).coalesce(tasks)).coalesce(tasks).checkpoint()
        before, now = now, _fingerprint(edges)
    roots = edges.select(F.col("v").alias(node), F.col("v").alias(component)).distinct()
    return edges.select(F.col("u").alias(node), F.col("v").alias(component)).union(roots)


def walk_shares(nodes: DataFrame, links: DataFrame, a: str, b: str, weight: str, follow: float = 0.85, error: float = 1e-9, name: str = "score") -> DataFrame:
    """``nodes`` with each node's share of the steps of an endless random walk over them.

    ``nodes`` has the one column ``a``, without nulls or repeats; ``links`` has one row per pair of
    nodes. With probability ``follow`` a step takes one of the node's links from ``a`` to ``b``,
    chosen by ``weight``. Otherwise, and always from a node without links, it goes to any node.

    Each pass sends every node's share along its links. A pass shrinks what is still wrong
    by ``follow`` at least, so passes stop once all shares together are off by at most
    ``error``, after a number of passes that the size of the graph doesn't raise. Only two sums reach the driver.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    sums = links.groupBy(a).agg(F.sum(weight).alias("_sum"))
    links = links.join(sums, a).select(a, b, (F.col(weight) / F.col("_sum")).alias("_part")).checkpoint()
    many = nodes.count()
    shares = nodes.join(sums, a, "left").select(a, F.col("_sum").isNull().alias("_ends"), F.lit(1.0 / max(many, 1)).alias(name)).checkpoint()
    change = float(many > 0)
    while change * follow > error * (1 - follow):
        stuck = shares.where("_ends").agg(F.coalesce(F.sum(name), F.lit(0.0))).first()[0]
        sent = links.join(shares, a).groupBy(F.col(b).alias(a)).agg(F.sum(F.col("_part") * F.col(name)).alias("_sent"))
        anywhere = (1 - follow + follow * stuck) / many
        moved = shares.join(sent, a, "left").withColumn("_new", anywhere + follow * F.coalesce("_sent", F.lit(0.0))).checkpoint()
        change = moved.agg(F.sum(F.abs(F.col("_new") - F.col(name)))).first()[0]
        shares = moved.select(a, "_ends", F.col("_new").alias(name))
    return shares.select(a, name)
