"""Connected components against a plain search, with nodes of many links."""

import random

import pytest

from tiffin.llm import components


def smallest_reachable(links):
    least = {x: x for link in links for x in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


@pytest.mark.parametrize("frequent", [1, 1000])
def test_components_match_plain_search(spark, monkeypatch, frequent):
    monkeypatch.setattr(components, "FREQUENT_KEYS", frequent)
    draw = random.Random(4)
    links = [(draw.randrange(100, 300), draw.randrange(100, 300)) for _ in range(90)]
    links += [(k, 1000) for k in range(900, 1000)] + [(2000, k) for k in range(2001, 2100)]
    links += [(k, k + 1) for k in range(3000, 3030)]
    linked = [x for x in links if x[0] != x[1]]
    table = spark.createDataFrame([*links, links[0], (None, 5), (7, 7)], "a long, b long")
    found = components.connected_components(table).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == smallest_reachable(linked)


def test_no_links_no_components(spark):
    assert components.connected_components(
        spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("frequent", [1, 1000])
def test_spread_join_equals_a_join(spark, monkeypatch, frequent):
    monkeypatch.setattr(components, "FREQUENT_KEYS", frequent)
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("a", 3), ("b", 4), ("c", 5), (None, 6)],
                                 "key string, value int")
    table = spark.createDataFrame([("a", 3, "x"), ("b", 1, "y"), ("d", 0, "z")],
                                  "key string, n long, name string")
    found = components.spread_join(rows, table, "key").collect()
    assert sorted(tuple(r) for r in found) == [("a", 1, "x"), ("a", 2, "x"), ("a", 3, "x"),
                                               ("b", 4, "y")]
