"""Graph operators on small edge lists, including hub and degenerate graphs."""

from __future__ import annotations

import itertools

import pytest

from weft.operators import graph as G
from weft.operators import graph_iterative as GI


def edge_table(spark, lines):
    return spark.createDataFrame([(i + 1, line, "f") for i, line in enumerate(lines)],
                                 "edge_id bigint, line string, source_file string")


def edges_of(spark, lines):
    return G.valid_edges(edge_table(spark, lines))


FIXTURE = ["a b", "b a", "a b", "b c", "c a", "c d", "b d", "d d", "d e"]


def brute_triangles(pairs):
    adj = {}
    for u, v in pairs:
        if u != v:
            adj.setdefault(u, set()).add(v)
            adj.setdefault(v, set()).add(u)
    return {tuple(sorted(t)) for t in itertools.combinations(sorted(adj), 3)
            if t[1] in adj[t[0]] and t[2] in adj[t[0]] and t[2] in adj[t[1]]}


def test_fixture_shapes(spark):
    e = edges_of(spark, FIXTURE)
    assert G.symmetrize_edges(e).count() == 18
    adj = {r["vertex"]: list(r["neighbors"]) for r in G.adjacency_lists(e).collect()}
    assert adj == {"a": ["b", "c"], "b": ["a", "c", "d"], "c": ["a", "b", "d"], "d": ["b", "c", "d", "e"], "e": ["d"]}
    canon = sorted(tuple(r) for r in G.canonical_edges(e).collect())
    assert canon == [("b", "a"), ("c", "a"), ("c", "b"), ("d", "b"), ("d", "c"), ("d", "d"), ("e", "d")]
    rows = sorted(tuple(r) for r in G.edge_triangles(G.simple_edges(e)).collect())
    assert rows == [("b", "a", "c"), ("c", "a", "b"), ("c", "b", "a"), ("c", "b", "d"), ("d", "b", "c"), ("d", "c", "b")]
    assert G.triangle_count(G.simple_edges(e)).first()[0] == 2
    assert G.count_edge_triangles(G.edge_triangles(G.simple_edges(e))).first()[0] == 2


def test_line_validation(spark):
    lines = ["a b ", "", "a", " a", "a  b", "a\tb", "a b c", "x y"]
    t = edge_table(spark, lines)
    assert sorted((r["src"], r["dst"]) for r in G.valid_edges(t).collect()) == [("a", "b"), ("x", "y")]
    assert sorted(r["line"] for r in G.malformed_edges(t).collect()) == sorted(["", "a", " a", "a  b", "a\tb", "a b c"])
    with pytest.raises(Exception, match="malformed edge line"):
        G.valid_edges(t, on_bad="fail").count()


@pytest.mark.parametrize("name,lines,expected", [
    ("k5", [f"{u} {v}" for u, v in itertools.combinations("abcde", 2)], 10),
    ("star", [f"h {x}" for x in "abcdefg"], 0),
    ("wheel", [f"h r{i}" for i in range(8)] + [f"r{i} r{(i + 1) % 8}" for i in range(8)], 8),
    ("empty", [], 0),
    ("loops only", ["a a", "b b"], 0),
])
def test_counts(spark, name, lines, expected):
    e = edges_of(spark, lines)
    assert G.triangle_count(G.simple_edges(e)).first()[0] == expected
    assert G.edge_triangles(G.simple_edges(e)).count() == 3 * expected


def test_hub_graph_matches_brute_force(spark):
    """A hub joined to everything plus a sparse ring: listing stays exact."""
    lines = [f"hub v{i}" for i in range(300)] + [f"v{i} v{(i * 7 + 3) % 300}" for i in range(300)]
    lines += [f"v{i} hub" for i in range(0, 300, 5)]  # reversed repeats
    pairs = [tuple(x.split(" ")) for x in lines]
    e = edges_of(spark, lines)
    got = {tuple(sorted(r)) for r in G.triangles(G.simple_edges(e)).collect()}
    assert got == brute_triangles(pairs)
    per_vertex = {r["vertex"]: r["triangles"] for r in G.vertex_triangle_counts(e).collect()}
    assert sum(per_vertex.values()) == 3 * len(got)


def test_invariance_to_repeats_and_reversal(spark):
    lines = [f"{u} {v}" for u, v in itertools.combinations("abcdef", 2) if (ord(u) + ord(v)) % 3]
    noisy = lines + [" ".join(reversed(x.split())) for x in lines] + lines + ["a a", "b b"]
    a = G.triangle_count(G.simple_edges(edges_of(spark, lines))).first()[0]
    b = G.triangle_count(G.simple_edges(edges_of(spark, noisy))).first()[0]
    assert a == b == len(brute_triangles([tuple(x.split()) for x in lines]))


def test_degrees_clustering_transitivity(spark):
    e = edges_of(spark, FIXTURE + ["z z"])
    deg = {r["vertex"]: (r["degree"], r["raw_lines"], r["has_loop"]) for r in G.vertex_degrees(e).collect()}
    assert deg["d"] == (3, 4, True) and deg["z"] == (0, 1, True) and deg["a"] == (2, 4, False)
    hist = {r["degree"]: r["vertices"] for r in G.degree_histogram(e).collect()}
    assert hist == {0: 1, 1: 1, 2: 1, 3: 3}
    lc = {r["vertex"]: r["clustering"] for r in G.local_clustering(e).collect()}
    assert lc["a"] == 1.0 and abs(lc["b"] - 2 / 3) < 1e-12 and lc["e"] is None and lc["z"] is None
    g = G.global_transitivity(G.simple_edges(e)).first()
    assert (g["vertices"], g["edges"], g["triangles"], g["wedges"]) == (5, 6, 2, 10)
    assert abs(g["transitivity"] - 0.6) < 1e-12


def test_edge_line_quality(spark):
    t = edge_table(spark, ["a b", "b a", "a b", "c c", "x", "b c"])
    r = G.edge_line_quality(t).first()
    assert (r["lines"], r["malformed"], r["loops"], r["repeats"], r["reversed"]) == (6, 1, 1, 2, 1)


def brute_components(pairs, vertices):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for u, v in pairs:
        ru, rv = find(u), find(v)
        if ru != rv:
            parent[max(ru, rv)] = min(ru, rv)
    groups = {}
    for v in vertices:
        groups.setdefault(find(v), []).append(v)
    return {v: (min(g), len(g)) for g in groups.values() for v in g}


def test_connected_components(spark):
    lines = [f"p{i} p{i + 1}" for i in range(40)] + ["q1 q2", "q3 q2", "r r", "s9 s1"]
    e = edges_of(spark, lines)
    got = {r["vertex"]: (r["component"], r["size"]) for r in GI.connected_components(e).collect()}
    pairs = [tuple(x.split()) for x in lines]
    vertices = {v for p in pairs for v in p}
    assert got == brute_components(pairs, vertices)


def brute_truss(pairs):
    """Peeling: repeatedly drop edges in fewer than k - 2 triangles."""
    edges = {tuple(sorted(p)) for p in pairs if p[0] != p[1]}
    truss, k, alive = {}, 2, set(edges)
    while alive:
        changed = True
        while changed:
            changed = False
            adj = {}
            for u, v in alive:
                adj.setdefault(u, set()).add(v)
                adj.setdefault(v, set()).add(u)
            for u, v in list(alive):
                if len(adj[u] & adj[v]) < k - 1:
                    alive.discard((u, v))
                    truss[(u, v)] = k
                    changed = True
        k += 1
    return truss


def test_truss_matches_peeling(spark):
    lines = [f"{u} {v}" for u, v in itertools.combinations("abcde", 2)]          # K5: 5
    lines += [f"{u} {v}" for u, v in itertools.combinations("fghi", 2)]          # K4: 4
    lines += ["e f", "f j", "j e", "j k", "k l"]                                 # triangle, tail
    pairs = [tuple(x.split()) for x in lines]
    got = {(r["lo"], r["hi"]): r["trussness"] for r in GI.truss_decomposition(edges_of(spark, lines)).collect()}
    assert got == brute_truss(pairs)


def test_approx_triangles_full_sample_is_exact(spark):
    lines = [f"{u} {v}" for u, v in itertools.combinations("abcdefgh", 2) if (ord(u) * ord(v)) % 5]
    e = edges_of(spark, lines)
    exact = G.triangle_count(G.simple_edges(e)).first()[0]
    r = GI.approx_triangle_count(e, p=1.0).first()
    assert r["triangles_est"] == exact and r["sampled_edges"] == r["edges"]


def test_new_triangles_add_up(spark):
    """Adding edges in three batches: the per-batch new-triangle counts sum to the total."""
    lines = [f"v{i} v{j}" for i in range(25) for j in range(i + 1, 25) if (i * 7 + j * 3) % 4 == 0]
    lines += [f"hub v{i}" for i in range(25)]
    pairs = [tuple(x.split()) for x in lines]
    total = len(brute_triangles(pairs))
    stored, seen = [], 0
    for part in (lines[0::3], lines[1::3], lines[2::3]):
        stored += part
        simple = G.simple_edges(edges_of(spark, stored))
        before = G.simple_edges(edges_of(spark, [x for x in stored if x not in part]))
        fresh = simple.join(before, ["lo", "hi"], "left_anti")
        seen += G.new_triangle_count(simple, fresh)
    assert seen == total > 0
