"""Connected components by star contraction against a plain search."""

import random

from aerograph.operators import contraction


def test_a_long_chain_needs_few_rounds(spark, monkeypatch):
    rounds = []
    store = contraction.cut
    monkeypatch.setattr(contraction, "cut", lambda df: rounds.append(1) or store(df))
    ids = list(range(1000))
    random.Random(1).shuffle(ids)
    links = spark.createDataFrame([*zip(ids, ids[1:]), (5, 5), (None, 7), (2000, 2001)], "a bigint, b bigint")
    roots = {r["node"]: r["root"] for r in contraction.connected(links).collect()}
    assert roots == {**{i: 0 for i in range(1, 1000)}, 2001: 2000}
    assert len(rounds) <= 12


def test_random_links(spark):
    draw = random.Random(3)
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(170)] + [(7, i) for i in range(300, 400)]
    group = {node: node for link in links for node in link}
    for a, b in links:
        old, new = max(group[a], group[b]), min(group[a], group[b])
        group = {node: new if g == old else g for node, g in group.items()}
    expected = {node: g for node, g in group.items() if node != g}
    names = spark.createDataFrame([(f"{a:03}", f"{b:03}") for a, b in links], "a string, b string")
    assert {int(r["node"]): int(r["root"]) for r in contraction.connected(names).collect()} == expected
