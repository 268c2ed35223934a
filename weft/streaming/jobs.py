"""Structured Streaming jobs that keep results current as input arrives.

Common pattern: re-delivered rows are dropped by a streaming
``dropDuplicates`` on their key (seen keys live in the state store, which a
checkpoint makes durable; the RocksDB provider keeps large key sets off the
heap), running aggregates are Spark's own streaming state in ``update`` mode,
and every micro-batch is appended to a durable table under its batch id so a
replayed batch changes nothing.

Each ``start_*`` function takes a streaming DataFrame (file, Kafka or any
other source with the table's columns), output locations and a trigger, and
returns the started ``StreamingQuery``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weft.functions.baskets import basket_items, exact_min_count, utc_date
from weft.functions.text import doc_name, term_array
from weft.operators import graph as G
from weft.operators import itemsets as I
from weft.operators import text as T
from weft.session import materialize
from weft.streaming.tables import BatchLog, KeyedTable

INDEX_SCHEMA = ("term string, total_tf bigint, doc_freq bigint, avg_tf double, "
                "postings array<struct<doc:string,tf:bigint>>")
POSTING_SCHEMA = "term string, doc string, tf bigint"
TERM_TOTAL_SCHEMA = "term string, total_tf bigint"
TERM_DOCUMENT_SCHEMA = "term string, doc_freq bigint"
NEIGHBOR_SCHEMA = "vertex string, neighbor string, last_ts timestamp"
ITEM_COUNT_SCHEMA = "item string, baskets bigint, first_ts timestamp, last_ts timestamp"
DAILY_SCHEMA = "store_id int, day date, baskets bigint, empty_baskets bigint, items bigint"
TRIANGLE_STATE_SCHEMA = "triangles bigint, edges bigint, lines bigint"
EDGE_SCHEMA = "lo string, hi string"
BASKET_SCHEMA = "txn_id bigint, txn_ts timestamp, items array<string>"
QUARANTINE_SCHEMA = "edge_id bigint, line string, source_file string, ingest_ts timestamp"


def _start(df: DataFrame, handler, checkpoint: str, trigger: dict | None, mode: str = "append") -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


# ---------------------------------------------------------------- corpus

def postings_table(spark: SparkSession, root: str) -> KeyedTable:
    """Counts per term and document; a batch adds to them."""
    return KeyedTable(spark, root, POSTING_SCHEMA, ["term", "doc"], {"tf": F.sum})


def start_inverted_index(lines: DataFrame, doc_files: DataFrame, table_root: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Keep the postings of an index current over a stream of corpus lines.

    A line id seen in an earlier batch adds nothing.  Each batch appends its
    own term counts; ``read_streamed_index`` adds them up.
    """
    table = postings_table(lines.sparkSession, table_root)
    files = doc_files.select("file_id", doc_name("file_name").alias("doc"))
    fresh = lines.dropDuplicates(["line_id"]).join(files, "file_id")
    return _start(fresh, lambda batch, batch_id: table.append(T.term_frequencies(batch), batch_id), checkpoint, trigger)


def read_streamed_index(spark: SparkSession, table_root: str) -> DataFrame:
    """The inverted index of all lines that ``start_inverted_index`` has taken in."""
    return T.inverted_index(postings_table(spark, table_root).read())


def start_term_stats(lines: DataFrame, doc_files: DataFrame, table_root: str, checkpoint: str,
                     trigger: dict | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Keep per-term totals and document counts current without posting lists.

    Two queries with their own checkpoints.  One counts the terms of lines not
    seen before, the other the (term, document) pairs not seen before; each
    appends the terms it changed.  ``read_term_stats`` joins both tables.
    """
    spark = lines.sparkSession
    files = doc_files.select("file_id", doc_name("file_name").alias("doc"))
    totals = KeyedTable(spark, f"{table_root}/totals", TERM_TOTAL_SCHEMA, ["term"])
    documents = KeyedTable(spark, f"{table_root}/documents", TERM_DOCUMENT_SCHEMA, ["term"])
    occurrences = (lines.dropDuplicates(["line_id"]).join(files, "file_id")
                   .select(F.explode(term_array("text")).alias("term"))
                   .groupBy("term").agg(F.count(F.lit(1)).alias("total_tf")))
    pairs = (lines.join(files, "file_id").select("doc", F.explode(F.array_distinct(term_array("text"))).alias("term"))
             .dropDuplicates(["term", "doc"]).groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq")))
    return (_start(occurrences, totals.append, f"{checkpoint}/totals", trigger, "update"),
            _start(pairs, documents.append, f"{checkpoint}/documents", trigger, "update"))


def read_term_stats(spark: SparkSession, table_root: str) -> DataFrame:
    """Per term: total_tf, doc_freq and avg_tf of the lines that both queries of ``start_term_stats`` have taken in."""
    totals = KeyedTable(spark, f"{table_root}/totals", TERM_TOTAL_SCHEMA, ["term"]).read()
    documents = KeyedTable(spark, f"{table_root}/documents", TERM_DOCUMENT_SCHEMA, ["term"]).read()
    return totals.join(documents, "term").select("term", "total_tf", "doc_freq",
                                                 (F.col("total_tf") / F.col("doc_freq")).alias("avg_tf"))


def start_term_trends(lines: DataFrame, doc_files: DataFrame, out: str, checkpoint: str,
                      window: str = "1 hour", delay: str = "1 day", trigger: dict | None = None) -> StreamingQuery:
    """Hourly term counts closed by a watermark on ``ingest_ts``.

    Lines older than the watermark when they arrive are dropped; copies of a
    line inside the watermark count once.  Closed windows are appended to a
    parquet folder by the exactly-once file sink.
    """
    files = doc_files.select("file_id", doc_name("file_name").alias("doc"))
    timed = (lines.withWatermark("ingest_ts", delay)
             .dropDuplicatesWithinWatermark(["line_id"])
             .join(files, "file_id"))
    counts = (timed.select("ingest_ts", F.explode(term_array("text")).alias("term"))
              .groupBy(F.window("ingest_ts", window).alias("w"), "term")
              .agg(F.count(F.lit(1)).alias("occurrences"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "term", "occurrences"))
    return (counts.writeStream.outputMode("append").format("parquet")
            .option("checkpointLocation", checkpoint).option("path", out)
            .trigger(**(trigger or {"availableNow": True})).start())


# ---------------------------------------------------------------- graph

def neighbor_table(spark: SparkSession, root: str) -> KeyedTable:
    """Each vertex with each of its neighbours and the last line that joined them."""
    return KeyedTable(spark, root, NEIGHBOR_SCHEMA, ["vertex", "neighbor"], {"last_ts": F.max})


def start_adjacency_upsert(edge_lines: DataFrame, table_root: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Append each batch's valid lines to a table of neighbours, which ``read_streamed_adjacency`` turns into lists."""
    table = neighbor_table(edge_lines.sparkSession, table_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        ends = [F.struct(F.col(x).alias("vertex"), F.col(y).alias("neighbor")) for x, y in (("src", "dst"), ("dst", "src"))]
        table.append(G.parse_edge_lines(batch).filter("valid").select(
            F.col("ingest_ts").alias("last_ts"), F.inline(F.array_distinct(F.array(*ends)))), batch_id)

    return _start(edge_lines, handle, checkpoint, trigger)


def read_streamed_adjacency(spark: SparkSession, table_root: str) -> DataFrame:
    """``(vertex, neighbors, degree, last_ts)`` of all lines that ``start_adjacency_upsert`` has taken in."""
    return (neighbor_table(spark, table_root).read().groupBy("vertex")
            .agg(F.array_sort(F.collect_list("neighbor")).alias("neighbors"), F.count(F.lit(1)).alias("degree"),
                 F.max("last_ts").alias("last_ts")))


def start_triangle_count(edge_lines: DataFrame, root: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Keep the graph's triangle count current as edge lines stream in.

    Malformed lines go to a quarantine log; new distinct edges (not already
    stored) go to an edge log; the count grows by the triangles that contain
    a new edge (``weft.operators.graph.new_triangle_count``), which are looked
    for among the edges next to new ones.  Batch ids make every log exactly-once.
    """
    spark = edge_lines.sparkSession
    edges = BatchLog(spark, f"{root}/edges", EDGE_SCHEMA)
    quarantine = BatchLog(spark, f"{root}/quarantine", "edge_id bigint, line string")
    state = KeyedTable(spark, f"{root}/count", TRIANGLE_STATE_SCHEMA, [])

    def handle(batch: DataFrame, batch_id: int) -> None:
        if state.is_committed(batch_id):
            return
        batch = batch.persist()
        quarantine.append(G.malformed_edges(batch), batch_id)
        simple = G.simple_edges(G.valid_edges(batch))
        edges.append(simple.join(edges.read(), ["lo", "hi"], "left_anti"), batch_id)
        fresh = edges.read_batch(batch_id)
        before = state.read().first()
        tri0, lines0 = (before["triangles"], before["lines"]) if before else (0, 0)
        all_edges = edges.read()
        added = G.new_triangle_count(all_edges, fresh) if fresh.take(1) else 0
        row = [(int(tri0 + added), int(all_edges.count()), int(lines0 + batch.count()))]
        state.append(spark.createDataFrame(row, TRIANGLE_STATE_SCHEMA), batch_id)
        batch.unpersist()

    return _start(edge_lines, handle, checkpoint, trigger)


def start_edge_quarantine(edge_lines: DataFrame, clean_out: str, quarantine_out: str, checkpoint: str,
                          trigger: dict | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Route valid edges to a clean table and malformed lines to quarantine.

    Two file-sink queries with their own checkpoints: the file sink's commit
    log makes each row land exactly once, also across restarts.
    """
    parsed = G.parse_edge_lines(edge_lines)
    t = trigger or {"availableNow": True}
    clean = (parsed.filter("valid").select("edge_id", "src", "dst", "source_file", "ingest_ts")
             .writeStream.format("parquet").option("path", clean_out)
             .option("checkpointLocation", f"{checkpoint}/clean").trigger(**t).start())
    bad = (parsed.filter("NOT valid").select("edge_id", "line", "source_file", "ingest_ts")
           .writeStream.format("parquet").option("path", quarantine_out)
           .option("checkpointLocation", f"{checkpoint}/quarantine").trigger(**t).start())
    return clean, bad


# ---------------------------------------------------------------- baskets

def _baskets(txn_lines: DataFrame) -> DataFrame:
    return txn_lines.dropDuplicates(["txn_id"]).select(
        "txn_id", "store_id", "txn_ts", basket_items("line").alias("items"))


def start_item_counts(txn_lines: DataFrame, table_root: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Running per-item basket counts and first / last till times.

    The aggregate is Spark's streaming state (``update`` mode); each batch
    appends the items it changed.
    """
    table = KeyedTable(txn_lines.sparkSession, table_root, ITEM_COUNT_SCHEMA, ["item"])
    counts = (_baskets(txn_lines).select(F.explode("items").alias("item"), "txn_ts")
              .groupBy("item").agg(F.count(F.lit(1)).alias("baskets"),
                                   F.min("txn_ts").alias("first_ts"), F.max("txn_ts").alias("last_ts")))
    return _start(counts, table.append, checkpoint, trigger, mode="update")


def start_daily_basket_stats(txn_lines: DataFrame, table_root: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Per shop and UTC day of till time: baskets, empty baskets and items.

    No watermark: a late basket updates its own day however late it comes.
    The state is one row per (shop, day), bounded by shops x days.
    """
    table = KeyedTable(txn_lines.sparkSession, table_root, DAILY_SCHEMA, ["store_id", "day"])
    per = _baskets(txn_lines).select(
        "store_id", utc_date("txn_ts").alias("day"), F.size("items").alias("n"))
    stats = per.groupBy("store_id", "day").agg(
        F.count(F.lit(1)).alias("baskets"),
        F.sum(F.when(F.col("n") == 0, 1).otherwise(0)).cast("bigint").alias("empty_baskets"),
        F.sum("n").cast("bigint").alias("items"))
    return _start(stats, table.append, checkpoint, trigger, mode="update")


def _of_last_days(days: int, baskets: DataFrame) -> DataFrame:
    """The baskets of the last ``days`` times 24 hours before the newest one."""
    newest = baskets.select(F.max("txn_ts")).scalar()
    return baskets.filter(F.col("txn_ts") > newest - F.make_dt_interval(hours=F.lit(24 * days)))


def recent_baskets(spark: SparkSession, root: str, days: int) -> KeyedTable:
    """Baskets that forget those too old for the window; a copy replaces its equal."""
    return KeyedTable(spark, root, BASKET_SCHEMA, ["txn_id"], keep=lambda rows: _of_last_days(days, rows))


def start_recent_baskets(txn_lines: DataFrame, table_root: str, checkpoint: str, days: int = 30,
                         trigger: dict | None = None) -> StreamingQuery:
    """Keep the baskets of the last ``days`` days at hand; ``read_recent_pairs`` counts their item pairs.

    A basket belongs to the window by its till time, however late it arrives.
    """
    table = recent_baskets(txn_lines.sparkSession, table_root, days)
    rows = txn_lines.select("txn_id", "txn_ts", basket_items("line").alias("items"))
    return _start(rows, lambda batch, batch_id: table.append(batch.distinct(), batch_id), checkpoint, trigger)


def read_recent_pairs(spark: SparkSession, table_root: str, days: int = 30, min_support: float = 0.01) -> DataFrame:
    """``(item_a, item_b, freq, support)``: pairs that enough baskets of the last ``days`` days hold."""
    exact_min_count(min_support, 0)
    baskets = _of_last_days(days, materialize(recent_baskets(spark, table_root, days).read(), "recent-baskets"))
    return I.item_pair_support(baskets).filter(F.col("freq") >= max(1, exact_min_count(min_support, baskets.count())))
