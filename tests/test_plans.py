"""Physical-plan checks: no Python UDFs, no single-partition exchanges, pruned scans."""

from __future__ import annotations

import re

import pytest

from weft.plans import baskets, corpus, graph

PLANNED = {
    "inverted_index": corpus.inverted_index,
    "term_stats": corpus.term_stats,
    "tf_idf": corpus.tf_idf,
    "doc_lengths": corpus.doc_lengths,
    "adjacency_lists": graph.adjacency_lists,
    "edge_triangles": graph.edge_triangles,
    "triangle_count": graph.triangle_count,
    "vertex_degrees": graph.vertex_degrees,
    "edge_line_quality": graph.edge_line_quality,
    "item_pair_support": baskets.item_pair_support,
    "unknown_item_codes": baskets.unknown_item_codes,
    "basket_size_histogram": baskets.basket_size_histogram,
}


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def single_partition_inputs(plan: str) -> list[str]:
    """The operator under every single-partition exchange."""
    lines = plan.splitlines()
    return [lines[i + 1] for i, line in enumerate(lines) if "Exchange SinglePartition" in line and i + 1 < len(lines)]


@pytest.mark.parametrize("name", sorted(PLANNED))
def test_no_python_and_no_one_task_data(spark, sf001, name):
    """Only partial aggregates (one row per partition) may meet in one task."""
    plan = physical(PLANNED[name](spark, sf001))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|MapInPandas", plan)
    for child in single_partition_inputs(plan):
        assert "HashAggregate" in child and "partial_" in child, child


def test_index_scan_reads_only_needed_columns(spark, sf001):
    plan = physical(corpus.inverted_index(spark, sf001))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", corpus.inverted_index(spark, sf001)._jdf
                         .queryExecution().explainString(
                             spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")))
    assert "struct<line_id:bigint,file_id:bigint,text:string>" in schemas
    assert all("ingest_ts" not in s and "line_no" not in s for s in schemas)
    assert "BroadcastHashJoin" in plan or "SortMergeJoin" in plan


def test_triangle_listing_never_collects_full_neighbourhoods(spark, sf001):
    plan = physical(graph.triangle_count(spark, sf001))
    assert "array_intersect" in plan
    assert "collect_set" not in plan
