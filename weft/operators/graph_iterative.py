"""Iterative graph operators: components, distances, core and truss numbers, sampled counts.

Every iteration is a few joins and aggregates over edge tables, written as a
parquet table under the session's checkpoint folder and read back, so
lineage and the planner's size estimates stay one round deep.  The driver
loop only reads one number per round (whether any row changed).
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weft.operators import graph as G
from weft.session import Scratch, run_folder


# ---------------------------------------------------------------- components

def _fingerprint(e: DataFrame):
    """Order-free digest of a pair table: equal for equal sets of pairs."""
    h = F.xxhash64("a", "b")
    return e.agg(F.count(F.lit(1)), F.bit_xor(h), F.sum(h % F.lit(2 ** 31))).first()


def _large_star(e: DataFrame, scratch: Scratch) -> DataFrame:
    """Connect every larger neighbour of u to the smallest of u and its neighbours."""
    sym = e.select("a", "b").unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # Stored, so that both join sides are plain shuffles and a hub's rows can be split.
    m = scratch.store(sym.groupBy("a").agg(F.min("b").alias("m"))
                      .select("a", F.least("a", "m").alias("m")))
    return (sym.join(m, "a").filter(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(e: DataFrame, scratch: Scratch) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    down = e.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    m = scratch.store(down.groupBy("a").agg(F.min("b").alias("m")))
    pairs = down.join(m, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
        m.select("a", F.col("m").alias("b")))
    return pairs.filter(F.col("a") != F.col("b")).distinct()


def star_components(pairs: DataFrame) -> DataFrame:
    """Components of the graph whose links are the rows (a, b): node, component.

    ``component`` is the smallest node reachable.  Nodes without a link to
    another node are absent, as are rows with a null end.  Alternates
    large-star and small-star (Kiveris et al., SoCC 2014) until the pair set
    stops changing; it ends as one star per component.
    """
    scratch = Scratch(pairs.sparkSession, "components")
    links = pairs.filter(F.col("a") != F.col("b"))
    current = scratch.store(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = _fingerprint(current)
    while seen[0]:
        large = scratch.store(_large_star(current, scratch))
        current = scratch.store(_small_star(large, scratch))
        scratch.drop_all_but(current)
        before, seen = seen, _fingerprint(current)
        if seen == before:
            break
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """Per vertex of a valid line: the smallest id of its component and its size."""
    roots = star_components(G.simple_edges(edges).select(F.col("hi").alias("a"), F.col("lo").alias("b")))
    labelled = (G.graph_vertices(edges).join(roots.withColumnRenamed("node", "vertex"), "vertex", "left")
                .select("vertex", F.coalesce("component", "vertex").alias("component")))
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "component").select("vertex", "component", "size")


# ---------------------------------------------------------------- distances and cores

def both_ways(simple: DataFrame) -> DataFrame:
    """Each simple edge as (vertex, neighbor) from either end."""
    return simple.select(F.inline(F.array(
        F.struct(F.col("lo").alias("vertex"), F.col("hi").alias("neighbor")),
        F.struct(F.col("hi").alias("vertex"), F.col("lo").alias("neighbor")))))


def hop_distances(edges: DataFrame, source: str | None = None) -> DataFrame:
    """Per vertex: the fewest edges on a path from ``source``, null where there is no path.

    By default the search starts at the vertex with the most neighbours, the
    smallest id among equals.  Each round adds the vertices one step further
    out; a neighbour of the outermost layer that is new can only be missing
    from that layer and the one before it, so older layers aren't read again.
    """
    spark = edges.sparkSession
    scratch, layers = Scratch(spark, "hop-edges"), run_folder(spark, "hops")
    links = both_ways(scratch.store(G.simple_edges(edges)))
    vertices = G.graph_vertices(edges)
    if source is None:
        degrees = links.groupBy("vertex").agg(F.count(F.lit(1)).alias("degree"))
        first = degrees.orderBy(F.desc("degree"), "vertex").first() or vertices.orderBy("vertex").first()
        source = first and first.vertex
    layer, before, hops = vertices.filter(F.col("vertex") == F.lit(source)), None, 0
    while True:
        path = f"{layers}/hops={hops}"
        layer.write.parquet(path)
        reached = spark.read.schema("vertex string").parquet(path)
        if reached.isEmpty():
            break
        seen = reached if before is None else reached.unionByName(before)
        layer = (links.join(reached, "vertex").select(F.col("neighbor").alias("vertex")).distinct()
                 .join(seen, "vertex", "left_anti"))
        before, hops = reached, hops + 1
    scratch.drop_all_but()
    found = spark.read.schema("vertex string, hops int").parquet(layers)
    return vertices.join(found, "vertex", "left").select("vertex", "hops")


def settle(values: DataFrame, meetings: DataFrame, others: tuple[str, ...]) -> DataFrame:
    """Lower each value to the h-index of what its item meets, until none changes.

    ``values`` is (id, value); each row of ``meetings`` names an item (``id``)
    and the ``others`` it meets there, and counts with the least value among
    them.  A meeting has one row for each of its items.

    Few values still change after the first rounds.  From then on a round only
    looks at items that met a change to less than their own value, and changes
    are kept beside the values instead of writing all values again.  Tables
    that steer a join are stored first, so that small ones are broadcast and
    large ones stay where they are.
    """
    scratch = Scratch(values.sparkSession, "settle")
    total = values.count()
    base, newer, changed, many, beside = values, None, None, True, 0
    while True:
        current = base if newer is None else base.join(newer.withColumnRenamed("value", "new"), "id", "left").select(
            "id", F.coalesce("new", "value").alias("value"))
        near, known = meetings, current
        if not many:
            met = scratch.store(meetings.join(changed, "id").select(F.explode(F.array(*others)).alias("id"), "value")
                                .groupBy("id").agg(F.min("value").alias("to")))
            lower = scratch.store(met.join(current, "id").filter("value > to").select("id"))
            near = scratch.store(meetings.join(lower, "id", "left_semi"))
            known = scratch.store(current.join(near.select(F.explode(F.array("id", *others)).alias("id")).distinct(), "id", "left_semi"))
        counted = near
        for other in others:
            counted = counted.join(known.select(F.col("id").alias(other), F.col("value").alias(f"{other}_value")), other)
        least = F.least(*[f"{other}_value" for other in others]) if len(others) > 1 else F.col(f"{others[0]}_value")
        # Counted by value before they are ranked: a hub brings as many rows as there are different values.
        at_least = F.sum("n").over(Window.partitionBy("id").orderBy(F.desc("met")))
        h = (counted.groupBy("id", least.alias("met")).agg(F.count(F.lit(1)).alias("n"))
             .select("id", F.least("met", at_least).alias("h")).groupBy("id").agg(F.max("h").alias("h")))
        changed = scratch.store(h.join(known, "id").filter("h < value").select("id", F.col("h").alias("value")))
        changes = changed.count()
        if not changes:
            result = scratch.store(current)
            scratch.drop_all_but(result)
            return result
        many, beside = 4 * changes > total, beside + changes
        newer = changed if newer is None else scratch.store(
            newer.unionByName(changed).groupBy("id").agg(F.min("value").alias("value")))
        if many or 10 * beside > total:
            base, newer = scratch.store(base.join(newer.withColumnRenamed("value", "new"), "id", "left").select(
                "id", F.coalesce("new", "value").alias("value"))), None
            beside = 0
        scratch.drop_all_but(base, newer, changed)


def core_numbers(edges: DataFrame) -> DataFrame:
    """Per vertex: the largest k whose k-core holds it; 0 for vertices without a neighbour.

    Starts from the degrees and repeatedly replaces each vertex's value by the
    h-index of its neighbours' values until none changes (Lu et al., 2016).
    """
    scratch = Scratch(edges.sparkSession, "cores")
    simple, names = G.numbered(scratch.store(G.simple_edges(edges)))
    links = scratch.store(both_ways(simple).toDF("id", "neighbor"))
    degrees = scratch.store(links.groupBy("id").agg(F.count(F.lit(1)).alias("value")))
    core = scratch.store(settle(degrees, links, ("neighbor",)).join(names, "id").select("vertex", F.col("value").alias("core")))
    scratch.drop_all_but(core)
    return (G.graph_vertices(edges).join(core, "vertex", "left")
            .select("vertex", F.coalesce("core", F.lit(0)).cast("int").alias("core")))


# ---------------------------------------------------------------- closeness

def personalized_pagerank(edges: DataFrame, source: str | None = None, follow: float = 0.85, error: float = 1e-6) -> DataFrame:
    """``(vertex, score)``: where a walk that restarts at ``source`` with chance ``1 - follow`` is found.

    By default the source is the vertex with the most neighbours, the smallest
    id among equals.  Every score is within ``error`` of its exact value, as a
    share of that value; vertices that no path joins to the source score 0.

    The score per neighbour, y, of a vertex is ``follow`` times the mean y of
    its neighbours, plus what restarts bring.  Chebyshev steps come close to
    the solution fast.  From their largest residual follow a lower and an upper
    bound for every vertex; taking means keeps them bounds and narrows them,
    until they agree well enough everywhere.
    """
    if not 0 < follow < 1 or not error > 0:
        raise ValueError("follow must lie between 0 and 1, and error above 0")
    spark = edges.sparkSession
    scratch = Scratch(spark, "pagerank")
    vertices = G.graph_vertices(edges)
    # Numbers instead of ids: what is sent along the links by far outweighs the links themselves.
    simple, names = G.numbered(scratch.store(G.simple_edges(edges)))
    names = scratch.store(names.select(F.col("id").cast("int").alias("id"), "vertex"))
    links = scratch.store(both_ways(simple.select(F.col("lo").cast("int").alias("lo"), F.col("hi").cast("int").alias("hi"))))
    degrees = scratch.store(links.groupBy(F.col("vertex").alias("id")).agg(F.count(F.lit(1)).cast("int").alias("degree")))
    if source is None:
        first = degrees.orderBy(F.desc("degree"), "id").limit(1).join(names, "id").first() or vertices.orderBy("vertex").first()
        source = first and first.vertex
    start = names.filter(F.col("vertex") == F.lit(source)).first()
    restart = F.when(F.col("id") == F.lit(start and start.id), (1 - follow) / F.col("degree")).otherwise(0.0)
    # Dealt out and sorted once; every round brings the values to the links and moves only their sums.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spokes = links.repartition(parts, "neighbor").sortWithinPartitions("neighbor").persist()

    def means(state: DataFrame, *columns: str) -> DataFrame:
        """The state with the next value that the equation gives for each column, as ``next_<column>``."""
        met = spokes.join(state.select(F.col("id").alias("neighbor"), *columns), "neighbor")
        sums = met.groupBy(F.col("vertex").alias("id")).agg(*[F.sum(c).alias(f"sum_{c}") for c in columns])
        return state.join(sums, "id").select(
            state["*"], *[(follow * F.col(f"sum_{c}") / F.col("degree") + restart).alias(f"next_{c}") for c in columns])

    state, weight = scratch.store(degrees.select("*", F.lit(0.0).alias("y"), F.lit(0.0).alias("before"))), 1.0
    while True:
        state = scratch.store(means(state, "y"))
        scratch.drop_all_but(names, links, degrees, state)
        off, least, most, new = state.select(
            F.max(F.abs(F.col("next_y") - F.col("y"))), F.min(F.when(F.col("next_y") > 0, F.col("next_y"))), F.max("next_y"),
            F.count_if((F.col("y") == 0) & (F.col("next_y") != 0))).first()
        # No solution is further away than this; what the steps cannot resolve in double precision is left to the bounds.
        off = (off or 0.0) / (1 - follow)
        if not new and (off <= error * (least or 0.0) / 4 or off < 1e-13 * (most or 1.0)):
            break
        state = state.select("id", "degree", (weight * (F.col("next_y") - F.col("before")) + F.col("before")).alias("y"),
                             F.col("y").alias("before"))
        weight = 1 / (1 - follow ** 2 * weight / (2 if weight == 1 else 4))
    # Where nothing has arrived by now, no path leads.
    bounds = scratch.store(state.filter("y != 0 or next_y != 0").select(
        "id", "degree", F.greatest(F.col("y") - off, F.lit(0.0)).alias("low"), (F.col("y") + off).alias("high")))
    while not bounds.filter(F.col("high") - F.col("low") > error * F.col("low")).isEmpty():
        bounds = scratch.store(means(bounds, "low", "high").select("id", "degree", F.col("next_low").alias("low"), F.col("next_high").alias("high")))
        scratch.drop_all_but(names, links, bounds)
    spokes.unpersist()
    scores = scratch.store(bounds.join(names, "id").select("vertex", ((F.col("low") + F.col("high")) / 2 * F.col("degree")).alias("score")))
    scratch.drop_all_but(scores)
    alone = F.when(F.col("vertex") == F.lit(source), 1.0).otherwise(0.0)       # a source without neighbours
    return vertices.join(scores, "vertex", "left").select("vertex", F.coalesce("score", alone).alias("score"))


# ---------------------------------------------------------------- truss

def edge_number(x: str, y: str) -> Column:
    """An edge between two numbered vertices as one number, ordered by the smaller end, then the larger."""
    return F.shiftleft(F.least(x, y), 32).bitwiseOR(F.greatest(x, y))     # room for 2^31 vertices


def edge_ends(edge: str) -> list[Column]:
    """``lo`` and ``hi`` of an edge number."""
    return [F.shiftright(edge, 32).alias("lo"), F.col(edge).bitwiseAND(F.lit(2 ** 32 - 1)).alias("hi")]


def truss_decomposition(edges: DataFrame) -> DataFrame:
    """Trussness of every simple edge (2 for edges in no triangle).

    Starts from each edge's triangle support and repeatedly replaces it by the
    h-index of ``min(tau(f), tau(g))`` over the edge's triangles (e, f, g);
    the fixed point is trussness - 2 (Sariyuce, Seshadhri and Pinar, 2018).
    """
    scratch = Scratch(edges.sparkSession, "truss")
    simple, names = G.numbered(scratch.store(G.simple_edges(edges)))
    simple = scratch.store(simple)
    sides = G.triangles(simple).select(edge_number("a", "b").alias("e"), edge_number("a", "c").alias("f"), edge_number("b", "c").alias("g"))
    meetings = scratch.store(sides.select(F.inline(F.array(
        *[F.struct(F.col(x).alias("id"), F.col(y).alias("f"), F.col(z).alias("g")) for x, y, z in ("efg", "feg", "gef")]))))
    support = scratch.store(meetings.groupBy("id").agg(F.count(F.lit(1)).alias("value")))
    tau = settle(support, meetings, ("f", "g")).select(*edge_ends("id"), "value")
    ends = [names.select(F.col("id").alias(end), F.col("vertex").alias(f"{end}_name")) for end in ("lo", "hi")]
    result = scratch.store(simple.join(tau, ["lo", "hi"], "left").join(ends[0], "lo").join(ends[1], "hi").select(
        F.col("hi_name").alias("hi"), F.col("lo_name").alias("lo"), (F.coalesce("value", F.lit(0)) + 2).cast("int").alias("trussness")))
    scratch.drop_all_but(result)
    return result


# ---------------------------------------------------------------- sampling

def approx_triangle_count(edges: DataFrame, p: float = 0.1, seed: int = 42) -> DataFrame:
    """Triangle estimate from a ``p`` sample of the degree-oriented edges.

    Each triangle is charged to exactly one oriented edge (its lowest one), so
    summing the exact charges of sampled edges and dividing by ``p`` is an
    unbiased estimate; only the sampled edges' out-list intersections are
    computed.  Sampling hashes the edge with ``seed`` (repeatable).
    """
    frac = Fraction(str(p))
    if not (0 < frac <= 1):
        raise ValueError("p must lie in (0, 1]")
    simple = G.stored_simple_edges(edges)
    oriented = G.oriented_edges(simple).checkpoint(eager=True)
    lists = G.out_lists(oriented)
    bucket = F.pmod(F.xxhash64(F.col("src"), F.col("dst"), F.lit(seed)), F.lit(frac.denominator))
    sampled = oriented.filter(bucket < frac.numerator)
    src = lists.select(F.col("src"), F.col("out").alias("out_src"))
    dst = lists.select(F.col("src").alias("dst"), F.col("out").alias("out_dst"))
    charged = (sampled.join(src, "src", "left").join(dst, "dst", "left")
               .select(F.coalesce(F.size(F.array_intersect("out_src", "out_dst")), F.lit(0)).alias("t")))
    est = charged.agg(F.count(F.lit(1)).alias("sampled_edges"), F.coalesce(F.sum("t"), F.lit(0)).alias("t"))
    return est.select(
        F.round(F.col("t") * F.lit(frac.denominator) / F.lit(frac.numerator)).cast("bigint").alias("triangles_est"),
        F.col("sampled_edges").cast("bigint"),
        simple.select(F.count(F.lit(1))).scalar().alias("edges"))
