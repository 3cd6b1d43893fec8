"""Funds of vaults: ways over several steps, circles, and links that count for nothing."""

import random

from vaultflow.operators.graph import reachable


def test_reachable_equals_walking_from_every_node(spark):
    rng = random.Random(8)
    edges = [(f"n{rng.randrange(30)}", f"n{rng.randrange(30)}") for _ in range(35)] + [(f"l{i}", f"l{i + 1}") for i in range(20)] + [(None, "n1")]
    want = set()
    for start in {a for a, _ in edges if a}:
        seen, todo = set(), [start]
        while todo:
            node = todo.pop()
            new = {b for a, b in edges if a == node} - seen
            seen |= new
            todo += new
        want |= {(1, start, end) for end in seen}
    got = [tuple(r) for r in reachable(spark.createDataFrame([(1, *e) for e in edges], "g int, src string, dst string"), ["g"]).collect()]
    assert len(got) == len(want) and set(got) == want
