"""Hop distances and core numbers against plain versions."""

from __future__ import annotations

import random

import numpy as np

from weft.operators import graph as G
from weft.operators.graph_iterative import core_numbers, hop_distances, personalized_pagerank, truss_decomposition
from weft.plans import graph
from weft.session import Scratch

SCHEMA = "edge_id long, src string, dst string"


def _neighbors(pairs):
    found = {v: set() for pair in pairs for v in pair}
    for a, b in pairs:
        if a != b:
            found[a].add(b)
            found[b].add(a)
    return found


def _hops(neighbors, source):
    hops, layer = dict.fromkeys(neighbors), {source}
    n = 0
    while layer:
        hops.update(dict.fromkeys(layer, n))
        layer, n = {b for a in layer for b in neighbors[a] if hops[b] is None}, n + 1
    return hops


def _cores(neighbors):
    left, cores, k = {v: set(n) for v, n in neighbors.items()}, {}, 0
    while left:
        v = min(left, key=lambda v: len(left[v]))
        k = max(k, len(left[v]))
        cores[v] = k
        for other in left.pop(v):
            left[other].discard(v)
    return cores


def test_distances_and_cores_equal_plain_versions(spark):
    rng = random.Random(5)
    pairs = [(f"u{rng.randrange(40)}", f"u{rng.randrange(40)}") for _ in range(150)]
    pairs += [("u0", f"u{i}") for i in range(1, 30)] + [("p0", "u0")] + [(f"p{i}", f"p{i + 1}") for i in range(4)]
    pairs += [("far", "away"), ("alone", "alone")]
    neighbors = _neighbors(pairs)
    edges = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], SCHEMA)
    assert {r.vertex: r.hops for r in hop_distances(edges).collect()} == _hops(neighbors, "u0")
    assert {r.vertex: r.core for r in core_numbers(edges).collect()} == _cores(neighbors)


def _stored_rows(monkeypatch):
    """Collects the number of rows of every intermediate table."""
    rows, store = [], Scratch.store

    def counted(self, df):
        table = store(self, df)
        rows.append(table.count())
        return table

    monkeypatch.setattr(Scratch, "store", counted)
    return rows


def test_long_cascades_do_not_rewrite_the_whole_graph(spark, monkeypatch):
    # Values fall step by step from both ends of a chain, while nothing changes in the many triangles.
    triangles = [(f"t{i}{x}", f"t{i}{y}") for i in range(400) for x, y in ("ab", "bc", "ac")]
    path = [(f"p{i:02}", f"p{i + 1:02}") for i in range(14)]
    strip = path + [(f"p{i:02}", f"p{i + 2:02}") for i in range(13)]
    rows = _stored_rows(monkeypatch)
    cores = core_numbers(spark.createDataFrame([(i, *e) for i, e in enumerate(triangles + path)], SCHEMA))
    assert {r.core for r in cores.filter("vertex like 'p%'").collect()} == {1}
    assert sum(rows) < 8 * len(triangles)
    rows.clear()
    truss = truss_decomposition(spark.createDataFrame([(i, *e) for i, e in enumerate(triangles + strip)], SCHEMA))
    assert {r.trussness for r in truss.collect()} == {3}
    assert sum(rows) < 8 * len(triangles)


def test_graphs_without_links(spark):
    loop = spark.createDataFrame([(1, "b", "b"), (2, "a", "a")], SCHEMA)
    assert {tuple(r) for r in hop_distances(loop).collect()} == {("a", 0), ("b", None)}
    assert {tuple(r) for r in core_numbers(loop).collect()} == {("a", 0), ("b", 0)}
    assert hop_distances(loop.limit(0)).collect() == core_numbers(loop.limit(0)).collect() == []


def exact_closeness(pairs, source):
    """Solves the equation for all vertices at once."""
    names = sorted({v for pair in pairs for v in pair})
    at = {v: i for i, v in enumerate(names)}
    a = np.zeros((len(names), len(names)))
    for x, y in pairs:
        if x != y:
            a[at[x], at[y]] = a[at[y], at[x]] = 1
    restart = np.zeros(len(names))
    restart[at[source]] = 0.15
    solved = np.linalg.solve(np.eye(len(names)) - 0.85 * a / np.maximum(a.sum(axis=0), 1), restart)
    return dict(zip(names, solved))


def test_closeness_solves_its_equation(spark, sf001):
    rng = random.Random(7)
    path = [(f"p{i}", f"p{i + 1}") for i in range(25)]       # scores fall by half from step to step
    pairs = path + [("p0", f"q{rng.randint(0, 30)}") for _ in range(20)] + [("x", "y"), ("z", "z"), ("p1", "p0")]
    table = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "edge_id long, src string, dst string")
    found = {r.vertex: r.score for r in personalized_pagerank(table).collect()}
    want = exact_closeness(pairs, "p0")
    assert set(found) == set(want) and found["x"] == found["z"] == 0
    assert all(abs(found[v] - want[v]) <= 1e-6 * want[v] for v in want if v[0] in "pq")
    assert abs(sum(found.values()) - 1) < 1e-6
    assert {r.vertex: r.score for r in personalized_pagerank(table, "z").collect()}["z"] == 1
    assert personalized_pagerank(table.limit(0)).count() == 0


def test_closeness_in_the_follower_graph(spark, sf001):
    edges = [(r.src, r.dst) for r in G.valid_edges(spark.read.parquet(f"{sf001}/edge_lines.parquet")).collect()]
    found = {r.vertex: r.score for r in graph.personalized_pagerank(spark, sf001).collect()}
    near = {}
    for a, b in edges:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    want = exact_closeness(edges, min(near, key=lambda v: (-len(near[v]), v)))
    assert set(found) == set(want) and all(abs(found[v] - want[v]) <= 1e-6 * want[v] + 1e-15 for v in want)


def test_closeness_moves_ids_as_numbers(spark, monkeypatch):
    with_ids, store = [], Scratch.store

    def noted(self, df):
        with_ids.extend([df.columns] if "string" in str(df.dtypes) else [])
        return store(self, df)

    monkeypatch.setattr(Scratch, "store", noted)
    edges = spark.createDataFrame([(1, "a", "b"), (2, "b", "c")], SCHEMA)
    assert {r.vertex for r in personalized_pagerank(edges).collect()} == {"a", "b", "c"}
    assert len(with_ids) <= 3       # the first edges, the names and the scores, but no round
