"""Named graph queries over a folder holding ``edge_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weft.operators import communities
from weft.operators import graph as G
from weft.sources.tables import load_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "edge_lines")


def _edges(spark: SparkSession, folder: str) -> DataFrame:
    return G.valid_edges(_lines(spark, folder), on_bad="skip")


def read_edges(spark: SparkSession, folder: str, on_bad: str = "skip") -> DataFrame:
    """Valid edge lines as ``(edge_id, src, dst)``; ``on_bad`` says what malformed lines do."""
    return G.valid_edges(_lines(spark, folder), on_bad=on_bad)


def quarantine_edge_lines(spark: SparkSession, folder: str) -> DataFrame:
    return G.malformed_edges(_lines(spark, folder))


def symmetrize_edges(spark: SparkSession, folder: str) -> DataFrame:
    return G.symmetrize_edges(_edges(spark, folder))


def adjacency_lists(spark: SparkSession, folder: str) -> DataFrame:
    return G.adjacency_lists(_edges(spark, folder))


def canonical_edges(spark: SparkSession, folder: str) -> DataFrame:
    return G.canonical_edges(_edges(spark, folder))


def edge_triangles(spark: SparkSession, folder: str) -> DataFrame:
    return G.edge_triangles(G.stored_simple_edges(_edges(spark, folder)))


def triangle_count(spark: SparkSession, folder: str) -> DataFrame:
    return G.triangle_count(G.stored_simple_edges(_edges(spark, folder)))


def vertex_degrees(spark: SparkSession, folder: str) -> DataFrame:
    return G.vertex_degrees(_edges(spark, folder))


def degree_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return G.degree_histogram(_edges(spark, folder))


def vertex_triangle_counts(spark: SparkSession, folder: str) -> DataFrame:
    return G.vertex_triangle_counts(_edges(spark, folder))


def edge_triangle_support(spark: SparkSession, folder: str) -> DataFrame:
    return G.edge_triangle_support(G.stored_simple_edges(_edges(spark, folder)))


def local_clustering(spark: SparkSession, folder: str) -> DataFrame:
    return G.local_clustering(_edges(spark, folder))


def global_transitivity(spark: SparkSession, folder: str) -> DataFrame:
    return G.global_transitivity(G.stored_simple_edges(_edges(spark, folder)))


def top_triangle_vertices(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return G.top_triangle_vertices(_edges(spark, folder), k)


def edge_line_quality(spark: SparkSession, folder: str) -> DataFrame:
    return G.edge_line_quality(_lines(spark, folder))


def edge_line_quality_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return G.edge_line_quality_by_day(_lines(spark, folder))


def connected_components(spark: SparkSession, folder: str) -> DataFrame:
    from weft.operators.graph_iterative import connected_components as components
    return components(_edges(spark, folder))


def hop_distances(spark: SparkSession, folder: str, source: str | None = None) -> DataFrame:
    """Degrees of separation of every vertex from ``source`` (default: the best connected one)."""
    from weft.operators.graph_iterative import hop_distances as distances
    return distances(_edges(spark, folder), source)


def personalized_pagerank(spark: SparkSession, folder: str, source: str | None = None) -> DataFrame:
    """How close every vertex is to ``source`` (default: the best connected one), over all paths."""
    from weft.operators.graph_iterative import personalized_pagerank as closeness
    return closeness(_edges(spark, folder), source)


def core_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """How deep in the densely connected part of the graph each vertex sits."""
    from weft.operators.graph_iterative import core_numbers as cores
    return cores(_edges(spark, folder))


def common_neighbor_suggestions(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """People you may know: per vertex, the non-neighbours with most common neighbours."""
    return communities.common_neighbor_suggestions(_edges(spark, folder), k)


def triangle_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Overlapping groups of vertices held together by triangles that share edges."""
    return communities.triangle_communities(_edges(spark, folder))


def densest_subgraph(spark: SparkSession, folder: str, share: float = 0.9) -> DataFrame:
    """The most tightly knit group: edges per vertex within ``share`` of the highest that any group has."""
    return communities.densest_subgraph(_edges(spark, folder), share)


def truss_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    from weft.operators.graph_iterative import truss_decomposition as truss
    return truss(_edges(spark, folder))


def approx_triangle_count(spark: SparkSession, folder: str, p: float = 0.1) -> DataFrame:
    from weft.operators.graph_iterative import approx_triangle_count as estimate
    return estimate(_edges(spark, folder), p)
