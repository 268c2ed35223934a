"""Graph operators over ``u v`` edge lines read as an undirected graph.

Vertex ids are strings compared in binary order.  Most operators start from
``simple_edges``: one ``(lo, hi)`` row per distinct undirected non-loop edge.

Triangles are listed with degree ordering (node-iterator++ of Suri and
Vassilvitskii, WWW 2011, in its edge-iterator form): every edge points from
its lower ``(degree, id)`` endpoint to the higher one, each vertex keeps only
its out-neighbours, and a triangle is found once, on its lowest edge, as the
intersection of the two endpoints' out-lists.  An out-list never exceeds
sqrt(2m) ids, so a hub vertex (one with a large share of all edges) ranks last
and carries a short list instead of its whole neighbourhood.  The remaining
skew - many edges pointing *into* the hub - is on the join key of the
intersection join, which adaptive execution splits (skew join) because the
other side holds a single short row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weft.functions.baskets import utc_date
from weft.functions.edges import edge_parts, is_valid_edge_line
from weft.operators.ordering import with_global_position
from weft.session import Scratch, checkpoint_root


# ---------------------------------------------------------------- parsing

def parse_edge_lines(edge_lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds ``valid`` (never null), ``src`` and ``dst`` to a table of edge lines."""
    src, dst = edge_parts(line_col)
    valid = is_valid_edge_line(line_col)
    return edge_lines.select("*", valid.alias("valid"),
                             F.when(valid, src).alias("src"), F.when(valid, dst).alias("dst"))


def valid_edges(edge_lines: DataFrame, on_bad: str = "skip") -> DataFrame:
    """``(edge_id, src, dst)`` for every valid line; repeats and loops stay.

    ``on_bad='fail'`` raises an error quoting the first malformed line met.
    The check sits in a filter, so it runs even when only counting rows.
    """
    parsed = parse_edge_lines(edge_lines)
    if on_bad == "fail":
        parsed = parsed.filter(
            F.when(F.col("valid"), F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("malformed edge line: "),
                                       F.to_json(F.struct(F.col("line")))))))
    elif on_bad == "skip":
        parsed = parsed.filter("valid")
    else:
        raise ValueError(f"on_bad must be 'fail' or 'skip', got {on_bad!r}")
    return parsed.select("edge_id", "src", "dst")


def malformed_edges(edge_lines: DataFrame) -> DataFrame:
    """``(edge_id, line)`` of every malformed line, exactly as stored."""
    return parse_edge_lines(edge_lines).filter(~F.col("valid")).select("edge_id", "line")


# ---------------------------------------------------------------- shapes

def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Each edge in both directions, in one scan; repeats and self-loops kept."""
    return edges.select(
        "edge_id",
        F.inline(F.array(F.struct(F.col("src").alias("src"), F.col("dst").alias("dst")),
                         F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))))


def canonical_edges(edges: DataFrame) -> DataFrame:
    """One ``(hi, lo)`` row per undirected edge, larger id first; loops kept."""
    return edges.select(F.greatest("src", "dst").alias("hi"),
                        F.least("src", "dst").alias("lo")).distinct()


def simple_edges(edges: DataFrame) -> DataFrame:
    """One ``(lo, hi)`` row per undirected non-loop edge, ``lo < hi``."""
    return (edges.filter(F.col("src") != F.col("dst"))
            .select(F.least("src", "dst").alias("lo"), F.greatest("src", "dst").alias("hi"))
            .distinct())


def stored_simple_edges(edges: DataFrame) -> DataFrame:
    """``simple_edges`` checkpointed: one de-duplicating shuffle for every later use."""
    checkpoint_root(edges.sparkSession)
    return simple_edges(edges).checkpoint(eager=True)


def numbered(simple: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Simple edges with numbers for ids, and ``(id, vertex)`` to turn them back.

    Numbers run from 1 in the binary order of the ids, so ``lo < hi`` still
    holds.  Work that moves edges many times moves far less this way.
    """
    names = with_global_position(simple.select(F.explode(F.array("lo", "hi")).alias("vertex")).distinct(),
                                 [F.col("vertex").asc()], "id").select("id", "vertex")
    ends = [names.select(F.col("vertex").alias(end), F.col("id").alias(f"{end}_id")) for end in ("lo", "hi")]
    return (simple.join(ends[0], "lo").join(ends[1], "hi")
            .select(F.col("lo_id").alias("lo"), F.col("hi_id").alias("hi"))), names


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """Every vertex with its distinct undirected neighbours, sorted.

    Pairs are de-duplicated before the symmetric expansion, so repeated lines
    never reach the grouping.  A self-loop makes a vertex its own neighbour.
    """
    pairs = canonical_edges(edges)
    down = F.struct(F.col("hi").alias("vertex"), F.col("lo").alias("nb"))
    up = F.struct(F.col("lo").alias("vertex"), F.col("hi").alias("nb"))
    both = pairs.select(F.inline(F.when(F.col("hi") == F.col("lo"), F.array(down)).otherwise(F.array(down, up))))
    return both.groupBy("vertex").agg(F.array_sort(F.collect_list("nb")).alias("neighbors"))


def graph_vertices(edges: DataFrame) -> DataFrame:
    """Distinct ids of valid lines (self-loop-only vertices included)."""
    return edges.select(F.explode(F.array("src", "dst")).alias("vertex")).distinct()


def vertex_degree(simple: DataFrame) -> DataFrame:
    """``(vertex, degree)``: distinct other neighbours, for vertices with any."""
    return (simple.select(F.explode(F.array("lo", "hi")).alias("vertex"))
            .groupBy("vertex").agg(F.count(F.lit(1)).alias("degree")))


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """Per vertex: degree, raw valid lines naming it (loop once) and has_loop."""
    raw = (edges.select(F.explode(F.array_distinct(F.array("src", "dst"))).alias("vertex"),
                        (F.col("src") == F.col("dst")).alias("loop"))
           .groupBy("vertex")
           .agg(F.count(F.lit(1)).alias("raw_lines"), F.max("loop").alias("has_loop")))
    deg = vertex_degree(simple_edges(edges))
    return (raw.join(deg, "vertex", "left")
            .select("vertex", F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree"),
                    "raw_lines", "has_loop"))


def degree_histogram(edges: DataFrame) -> DataFrame:
    """How many vertices (of valid lines) have each degree; loop-only ones have 0."""
    deg = graph_vertices(edges).join(vertex_degree(simple_edges(edges)), "vertex", "left")
    return (deg.select(F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree"))
            .groupBy("degree").agg(F.count(F.lit(1)).alias("vertices")))


# ---------------------------------------------------------------- triangles

def oriented_edges(simple: DataFrame) -> DataFrame:
    """``(src, dst)``: each simple edge pointing to its higher (degree, id) end."""
    deg = vertex_degree(simple)
    d_lo = deg.select(F.col("vertex").alias("lo"), F.col("degree").alias("d_lo"))
    d_hi = deg.select(F.col("vertex").alias("hi"), F.col("degree").alias("d_hi"))
    e = simple.join(d_lo, "lo").join(d_hi, "hi")
    lo_first = F.col("d_lo") <= F.col("d_hi")  # lo < hi already breaks ties by id
    return e.select(F.when(lo_first, F.col("lo")).otherwise(F.col("hi")).alias("src"),
                    F.when(lo_first, F.col("hi")).otherwise(F.col("lo")).alias("dst"))


def out_lists(oriented: DataFrame) -> DataFrame:
    """``(src, out)``: each vertex's out-neighbours (at most sqrt(2m) of them)."""
    return oriented.groupBy("src").agg(F.collect_list("dst").alias("out"))


def _wedge_rows(simple: DataFrame) -> DataFrame:
    """``(src, dst, common)``: per oriented edge, the shared out-neighbours.

    The out-lists feed both sides of the intersection join, so they are
    checkpointed once instead of being rebuilt (dedup, degrees, orientation)
    for each side.
    """
    checkpoint_root(simple.sparkSession)
    lists = out_lists(oriented_edges(simple)).checkpoint(eager=True)
    rows = lists.select("src", F.explode("out").alias("dst"), F.col("out").alias("out_src"))
    other = lists.select(F.col("src").alias("dst"), F.col("out").alias("out_dst"))
    return rows.join(other, "dst").select(
        "src", "dst", F.array_intersect("out_src", "out_dst").alias("common"))


def triangles(simple: DataFrame) -> DataFrame:
    """Every triangle exactly once as ``(a, b, c)`` (an arbitrary vertex order)."""
    return _wedge_rows(simple).select(
        F.col("src").alias("a"), F.col("dst").alias("b"), F.explode("common").alias("c"))


def triangle_count(simple: DataFrame) -> DataFrame:
    """One row ``triangles bigint``; 0 for a graph without triangles."""
    return _wedge_rows(simple).agg(
        F.coalesce(F.sum(F.size("common")), F.lit(0)).cast("bigint").alias("triangles"))


def edge_triangles(simple: DataFrame) -> DataFrame:
    """``(hi, lo, apex)``: three rows per triangle, one per edge, hi > lo."""
    t = triangles(simple)

    def row(x, y, z):
        return F.struct(F.greatest(x, y).alias("hi"), F.least(x, y).alias("lo"), z.alias("apex"))

    a, b, c = F.col("a"), F.col("b"), F.col("c")
    return t.select(F.inline(F.array(row(a, b, c), row(a, c, b), row(b, c, a))))


def simple_edges_from_adjacency(adjacency: DataFrame) -> DataFrame:
    """``(lo, hi)`` simple edges recovered from ``(vertex, neighbors)`` lists."""
    pairs = adjacency.select("vertex", F.explode("neighbors").alias("nb")).filter(F.col("vertex") != F.col("nb"))
    return pairs.select(F.least("vertex", "nb").alias("lo"), F.greatest("vertex", "nb").alias("hi")).distinct()


def edge_triangles_from_adjacency(adjacency: DataFrame) -> DataFrame:
    """Per-edge triangle rows from stored neighbour lists.

    The lists are turned back into simple edges and listed with degree
    ordering, so a hub's long list is never intersected edge by edge.
    """
    return edge_triangles(simple_edges_from_adjacency(adjacency))


def new_triangle_count(simple: DataFrame, fresh: DataFrame) -> int:
    """Triangles of ``simple`` that contain at least one edge of ``fresh``.

    ``fresh`` is a subset of ``simple`` (both ``(lo, hi)``).  All edges of such
    a triangle touch an end of a fresh edge, so only edges that do are oriented
    and listed.  The rest of the graph is read once and not moved while the
    fresh edges are few.
    """
    scratch = Scratch(simple.sparkSession, "near-edges")
    touched = scratch.store(fresh.select(F.explode(F.array("lo", "hi")).alias("v")).distinct())
    near = scratch.store(simple.join(touched.withColumnRenamed("v", "lo"), "lo", "left_semi").select("lo", "hi")
                         .unionByName(simple.join(touched.withColumnRenamed("v", "hi"), "hi", "left_semi").select("lo", "hi")).distinct())

    def edge(x, y):
        return F.struct(F.least(x, y).alias("lo"), F.greatest(x, y).alias("hi"))

    a, b, c = F.col("a"), F.col("b"), F.col("c")
    sides = triangles(near).select("a", "b", "c", F.inline(F.array(edge(a, b), edge(a, c), edge(b, c))))
    found = sides.join(fresh.select("lo", "hi"), ["lo", "hi"], "left_semi").select("a", "b", "c").distinct().count()
    scratch.drop_all_but()
    return found


def count_edge_triangles(rows: DataFrame) -> DataFrame:
    """Row count of per-edge triangle rows divided by three, rounded down."""
    return rows.agg(F.expr("cast(count(1) div 3 as bigint)").alias("triangles"))


def vertex_triangle_counts(edges: DataFrame, simple: DataFrame | None = None) -> DataFrame:
    """Triangles per vertex of any valid line (0 for vertices in none)."""
    t = triangles(simple if simple is not None else stored_simple_edges(edges))
    per = (t.select(F.explode(F.array("a", "b", "c")).alias("vertex"))
           .groupBy("vertex").agg(F.count(F.lit(1)).alias("triangles")))
    return (graph_vertices(edges).join(per, "vertex", "left")
            .select("vertex", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")))


def edge_triangle_support(simple: DataFrame) -> DataFrame:
    """Per simple edge ``(hi, lo)``: number of triangles containing it."""
    per = (edge_triangles(simple).groupBy("hi", "lo")
           .agg(F.count(F.lit(1)).alias("support")))
    return (simple.select(F.col("hi"), F.col("lo")).join(per, ["hi", "lo"], "left")
            .select("hi", "lo", F.coalesce("support", F.lit(0)).cast("bigint").alias("support")))


def local_clustering(edges: DataFrame) -> DataFrame:
    """Per vertex: degree, triangles and 2t / (d(d-1)) (null when d < 2)."""
    simple = stored_simple_edges(edges)
    t = triangles(simple)
    per = (t.select(F.explode(F.array("a", "b", "c")).alias("vertex"))
           .groupBy("vertex").agg(F.count(F.lit(1)).alias("triangles")))
    deg = vertex_degree(simple)
    d = F.col("degree")
    return (graph_vertices(edges).join(deg, "vertex", "left").join(per, "vertex", "left")
            .select("vertex",
                    F.coalesce(d, F.lit(0)).cast("bigint").alias("degree"),
                    F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles"))
            .withColumn("clustering",
                        F.when(F.col("degree") >= 2,
                               2.0 * F.col("triangles") / (F.col("degree") * (F.col("degree") - 1)))))


def global_transitivity(simple: DataFrame) -> DataFrame:
    """One row: vertices, edges, triangles, wedges and 3 * triangles / wedges."""
    deg = vertex_degree(simple).agg(
        F.count(F.lit(1)).alias("vertices"),
        F.coalesce(F.sum(F.expr("degree * (degree - 1) div 2")), F.lit(0)).cast("bigint").alias("wedges"))
    edges = simple.agg(F.count(F.lit(1)).alias("edges"))
    tri = triangle_count(simple)
    # Three one-row aggregates side by side: scalar subqueries, not a join.
    return deg.select(
        "vertices",
        edges.scalar().alias("edges"),
        tri.scalar().alias("triangles"),
        "wedges",
    ).withColumn("transitivity",
                 F.when(F.col("wedges") > 0, 3.0 * F.col("triangles") / F.col("wedges")))


def top_triangle_vertices(edges: DataFrame, k: int = 20) -> DataFrame:
    """The k vertices in the most triangles, ties by degree desc then id."""
    simple = stored_simple_edges(edges)
    per = vertex_triangle_counts(edges, simple)
    deg = vertex_degree(simple)
    order = [F.desc("triangles"), F.desc("degree"), F.asc("vertex")]
    top = (per.join(deg, "vertex", "left")
           .select("vertex", "triangles", F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree"))
           .orderBy(*order).limit(k))
    # The window only ranks the k rows kept by the distributed top-k.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "vertex", "triangles", "degree")


def edge_line_quality(edge_lines: DataFrame) -> DataFrame:
    """Per crawl file: lines, malformed, loops, repeats and reversed repeats.

    A repeat is a valid non-loop line whose unordered pair already occurs on a
    valid line with a smaller edge_id anywhere; it is reversed when that
    earliest line has the ids the other way round.  The earliest line per pair
    is found with an aggregate (``min`` of a struct), not a window, so a pair
    repeated very often is still combined map-side.
    """
    p = parse_edge_lines(edge_lines)
    v = (p.filter("valid AND src != dst")
         .select("edge_id", "source_file", "src",
                 F.least("src", "dst").alias("lo"), F.greatest("src", "dst").alias("hi")))
    first = v.groupBy("lo", "hi").agg(F.min(F.struct("edge_id", "src")).alias("first"))
    rep = (v.join(first, ["lo", "hi"])
           .filter(F.col("edge_id") > F.col("first.edge_id"))
           .groupBy("source_file")
           .agg(F.count(F.lit(1)).alias("repeats"),
                F.sum(F.when(F.col("src") != F.col("first.src"), 1).otherwise(0)).alias("reversed")))
    base = p.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(~F.col("valid"), 1).otherwise(0)).alias("malformed"),
        F.sum(F.when(F.col("valid") & (F.col("src") == F.col("dst")), 1).otherwise(0)).alias("loops"))
    return (base.join(rep, "source_file", "left")
            .select("source_file", "lines",
                    F.col("malformed").cast("bigint").alias("malformed"),
                    F.col("loops").cast("bigint").alias("loops"),
                    F.coalesce("repeats", F.lit(0)).cast("bigint").alias("repeats"),
                    F.coalesce("reversed", F.lit(0)).cast("bigint").alias("reversed")))


def edge_line_quality_by_day(edge_lines: DataFrame) -> DataFrame:
    """Per UTC day of arrival: lines, valid, malformed, loops, repeats and reversed repeats.

    A repeat is a valid non-loop line whose unordered pair arrived before, on
    any day; it is reversed when the pair first arrived the other way round.
    Later lines never change an earlier day.  Lines without a time are left out.
    Lines are counted per pair, direction and day before pairs are compared, so
    a window holds two rows a day at most, however often a pair repeats.
    """
    p = parse_edge_lines(edge_lines.filter("ingest_ts IS NOT NULL")).withColumn("day", utc_date("ingest_ts"))
    by_day = p.groupBy("day").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("valid").alias("valid"), F.count_if(~F.col("valid")).alias("malformed"),
        F.count_if(F.col("valid") & (F.col("src") == F.col("dst"))).alias("loops"))
    seen = (p.filter("valid AND src != dst").groupBy("src", "dst", "day")
            .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("ingest_ts", "edge_id", "src")).alias("earliest")))
    first = F.min("earliest").over(Window.partitionBy(F.least("src", "dst"), F.greatest("src", "dst")))
    repeats = seen.withColumn("first", first).groupBy("day").agg(
        F.sum(F.col("n") - F.when(F.col("earliest") == F.col("first"), 1).otherwise(0)).alias("repeats"),
        F.sum(F.when(F.col("src") != F.col("first.src"), F.col("n")).otherwise(0)).alias("reversed"))
    return by_day.join(repeats, "day", "left").select(
        "day", "lines", "valid", "malformed", "loops",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("repeats", "reversed")])
