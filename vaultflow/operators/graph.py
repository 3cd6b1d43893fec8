"""Connected components and reachable nodes of an edge list, as iterated joins.

For components, edges are rewired in alternating star steps: first every node hands its
larger neighbours to its smallest one, then every node hands its smaller
neighbours (and itself) to the smallest of them. Components stay connected,
each step shortens paths, and the edges end as one star per component whose
centre is the component's smallest node; the number of rounds grows with the
logarithm of the longest path. A node's smallest neighbour comes from a
grouped minimum, combined in each task before the shuffle, and returns to
the edges by a join that adaptive execution can split, so a hub with a third
of all edges does not land in one task. Each round is written and read back:
lineage stays short, sizes are known, and a lost executor replays one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultflow.session import WorkFolder


def connected_components(edges: DataFrame, group: list[str], src: str = "src",
                         dst: str = "dst") -> DataFrame:
    """(group..., node, label) where label is the component's smallest node.

    ``edges`` holds (group..., src, dst); direction is ignored and groups
    (for example chains) never connect. An edge from a node to itself gives
    that node a component of its own; edges with a null end are ignored.
    """
    work = WorkFolder(edges.sparkSession, "components")
    a, b = F.col(src), F.col(dst)
    start = work.keep(edges.filter(a.isNotNull() & b.isNotNull())
                      .select(*group, F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(),
                      "edges")
    links, state, rounds = start.filter("u != v"), None, 0
    while (new_state := _fingerprint(links, group)) != state:
        state, rounds = new_state, rounds + 1
        links = work.keep(_small_star(_large_star(links, group), group), f"round{rounds}")
        if rounds > 1:
            work.drop(f"round{rounds - 1}")
    ends = (links.select(*group, F.col("u").alias("node"), F.col("v").alias("label"))
            .unionByName(start.select(*group, F.col("u").alias("node"), F.col("u").alias("label")))
            .unionByName(start.select(*group, F.col("v").alias("node"), F.col("v").alias("label"))))
    return ends.groupBy(*group, "node").agg(F.min("label").alias("label"))


def _fingerprint(links: DataFrame, group: list[str]) -> tuple:
    """Number of edges and an order-free hash of them: equal when nothing moved."""
    row = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*group, "u", "v")),
                    F.sum(F.xxhash64("u", "v", *group).bitwiseAND(F.lit((1 << 31) - 1)))).first()
    return tuple(row)


def _large_star(links: DataFrame, group: list[str]) -> DataFrame:
    """Every node links its larger neighbours to the smallest node it knows."""
    both = links.unionByName(links.select(*group, F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy(*group, "u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (both.join(least, [*group, "u"]).filter("v > u")
            .select(*group, F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(links: DataFrame, group: list[str]) -> DataFrame:
    """Every node links itself and its smaller neighbours to the smallest of them."""
    least = links.groupBy(*group, "u").agg(F.min("v").alias("m"))
    moved = (links.join(least, [*group, "u"]).filter("v != m")
             .select(*group, F.col("v").alias("u"), F.col("m").alias("v")))
    return moved.unionByName(least.select(*group, "u", F.col("m").alias("v"))).distinct()


def reachable(edges: DataFrame, group: list[str], src: str = "src", dst: str = "dst") -> DataFrame:
    """(group..., src, dst) for every node and each node that its directed edges lead to, in any number of steps.

    Each round joins the known ways with themselves, so their length doubles and the
    number of rounds grows with the logarithm of the longest way. A node in a circle
    reaches itself. Edges with a null end are ignored.
    """
    work = WorkFolder(edges.sparkSession, "reachable")
    ways = work.keep(edges.select(*group, F.col(src).alias("src"), F.col(dst).alias("dst")).dropna(subset=["src", "dst"]).distinct(), "round0")
    known, found, rounds = -1, ways.count(), 0
    while found != known:
        rounds += 1
        onward = ways.select(*group, F.col("src").alias("dst"), F.col("dst").alias("end"))
        longer = ways.join(onward, [*group, "dst"]).select(*group, "src", F.col("end").alias("dst"))
        ways = work.keep(ways.unionByName(longer).distinct(), f"round{rounds}")
        work.drop(f"round{rounds - 1}")
        known, found = found, ways.count()
    return ways
