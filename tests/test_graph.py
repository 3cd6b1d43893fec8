"""Connected components on long lines, stars, joined regions and odd edges."""

import random

import pytest

from vaultflow.operators.graph import connected_components


def components(spark, edges):
    df = spark.createDataFrame([(1, a, b) for a, b in edges], "g int, src string, dst string")
    return {r["node"]: r["label"] for r in connected_components(df, ["g"]).collect()}


@pytest.mark.parametrize("length", [200, 1000])
def test_line_in_random_order_is_one_cluster(spark, length):
    names = [f"w{i:05d}" for i in range(length)]
    random.Random(length).shuffle(names)
    found = components(spark, list(zip(names, names[1:])))
    assert len(found) == length and set(found.values()) == {"w00000"}


def test_star_joined_regions_and_odd_edges(spark):
    star = [("hub", f"s{i}") for i in range(300)]
    regions = [(f"a{i}", f"a{i + 1}") for i in range(40)] + [(f"b{i}", f"b{i + 1}") for i in range(40)]
    odd = [("self", "self"), ("x", None), ("p", "q"), ("q", "p"), ("p", "q")]
    found = components(spark, star + regions + [("a40", "b0")] + odd)
    assert {found[f"s{i}"] for i in range(300)} == {"hub"}
    assert {v for k, v in found.items() if k[0] in "ab"} == {"a0"}
    assert found["self"] == "self" and found["q"] == found["p"] == "p" and "x" not in found


def test_no_edges(spark):
    assert components(spark, []) == {}


def test_groups_do_not_connect(spark):
    df = spark.createDataFrame([(1, 5, 6), (2, 6, 7)], "g int, src long, dst long")
    got = {(r["g"], r["node"]): r["label"] for r in connected_components(df, ["g"]).collect()}
    assert got == {(1, 5): 5, (1, 6): 5, (2, 6): 6, (2, 7): 6}
