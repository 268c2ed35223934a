"""Readers for the plain-text formats the jobs exchange.

All readers use ``spark.read.text`` (splittable, line terminators LF, CR and
CRLF) and parse with built-in string functions; nothing leaves the JVM.

File names with ``:`` cannot be opened through Hadoop's checksumming local
file system; local runs over such corpora need
``spark.hadoop.fs.file.impl=org.apache.hadoop.fs.RawLocalFileSystem``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.functions.baskets import basket_items
from weft.functions.edges import edge_parts, is_valid_edge_line
from weft.functions.text import CORPUS_SUFFIX, doc_name
from weft.session import dealt

TAB = "\t"


def _text(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    reader = spark.read
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.text(path)


def decoded_file_name() -> Column:
    """The scanned file's base name, decoded exactly.

    ``_metadata.file_name`` is percent-encoded but leaves ``+`` alone, so a
    literal ``+`` is protected before decoding.
    """
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


def read_corpus(spark: SparkSession, path: str, suffix: str = CORPUS_SUFFIX) -> DataFrame:
    """``(doc, text)`` for every line of every file below ``path``.

    ``doc`` is the file name minus a final ``suffix`` (ignoring case, only
    when present); other names are kept whole.  Lines keep their blanks.
    """
    raw = _text(spark, path, recursive=True)
    return raw.select(doc_name(decoded_file_name(), suffix).alias("doc"), F.col("value").alias("text"))


def _fail_unless(ok: Column, message: Column) -> Column:
    return F.when(ok, F.lit(True)).otherwise(F.raise_error(message))


def parse_adjacency(lines: DataFrame, on_bad: str = "fail") -> DataFrame:
    """``u<TAB>v1,v2`` lines to ``(vertex, neighbors)``; neighbours sorted.

    A line without a tab fails the read (``on_bad='fail'``) or is dropped.
    """
    has_tab = F.instr("value", TAB) > 0
    checked = (lines.filter(_fail_unless(has_tab, F.concat(F.lit("adjacency line without a tab: "), F.col("value"))))
               if on_bad == "fail" else lines.filter(has_tab))
    rest = F.expr("substring(value, instr(value, '\\t') + 1)")
    return checked.select(F.substring_index("value", TAB, 1).alias("vertex"),
                          F.array_sort(F.split(rest, ",", -1)).alias("neighbors"))


def read_adjacency(spark: SparkSession, path: str, on_bad: str = "fail") -> DataFrame:
    return parse_adjacency(_text(spark, path), on_bad)


def parse_edge_triangles(lines: DataFrame) -> DataFrame:
    """``hi,lo,apex<TAB>1`` lines to ``(hi, lo, apex)``."""
    key = F.substring_index("value", TAB, 1)
    parts = F.split(key, ",", 3)
    return lines.select(F.get(parts, 0).alias("hi"), F.get(parts, 1).alias("lo"), F.get(parts, 2).alias("apex"))


def read_edge_triangles(spark: SparkSession, path: str) -> DataFrame:
    return parse_edge_triangles(_text(spark, path))


def read_edges(spark: SparkSession, path: str, on_bad: str = "fail") -> DataFrame:
    """``u v`` text lines to ``(src, dst)``; see ``weft.functions.edges``."""
    lines = _text(spark, path)
    valid = is_valid_edge_line("value")
    if on_bad == "fail":
        lines = lines.filter(_fail_unless(valid, F.concat(F.lit("malformed edge line: "),
                                                          F.to_json(F.struct("value")))))
    else:
        lines = lines.filter(valid)
    src, dst = edge_parts("value")
    return lines.select(src.alias("src"), dst.alias("dst"))


def read_baskets(spark: SparkSession, path: str) -> DataFrame:
    """One basket per line: ``items`` sorted and distinct (blank lines are empty baskets)."""
    return _text(spark, path).select(basket_items("value").alias("items"))


# ---------------------------------------------------------------- index text

def parse_index_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Split stored index lines into parts and flag the bad ones.

    Format: ``term<TAB>[<TAB>]mean,doc:n;doc:n``.  The term is the text before
    the first tab; one more tab is skipped; the rest splits at its first comma
    into the mean and the postings; each posting splits at its last ``:``.
    Bad: no tab, no comma, no postings, an empty doc, or an ``n`` that is not
    a positive integer.  Keeps the input columns and adds ``good``, ``term``,
    ``stored_mean`` and ``pieces array<struct<doc:string,n:bigint>>``.
    """
    c = f"`{line_col}`"
    staged = (lines
              .selectExpr("*", f"coalesce(instr({c}, '\t') > 0, false) AS _has_tab",
                          f"substring({c}, instr({c}, '\t') + 1) AS _after")
              .selectExpr("*", r"CASE WHEN startswith(_after, '\t') THEN substring(_after, 2) ELSE _after END AS _rest")
              .selectExpr("*",
                          f"substring_index({c}, '\t', 1) AS term",
                          "coalesce(instr(_rest, ',') > 0, false) AS _has_comma",
                          "try_cast(substring_index(_rest, ',', 1) AS DOUBLE) AS stored_mean",
                          "substring(_rest, instr(_rest, ',') + 1) AS _ptext")
              .selectExpr("*", """transform(split(_ptext, ';', -1), p -> named_struct(
                    'doc', CASE WHEN instr(p, ':') > 0
                                THEN substring(p, 1, length(p) - length(substring_index(p, ':', -1)) - 1) END,
                    'n_text', substring_index(p, ':', -1))) AS _parts"""))
    good = r"""coalesce(_has_tab AND _has_comma AND _ptext != '' AND forall(_parts, x ->
                  x.doc IS NOT NULL AND x.doc != '' AND x.n_text RLIKE '^[0-9]+\\z'
                  AND try_cast(x.n_text AS BIGINT) > 0), false) AS good"""
    return staged.selectExpr(
        *[f"`{col}`" for col in lines.columns], good, "term", "stored_mean",
        "transform(_parts, x -> named_struct('doc', x.doc, 'n', try_cast(x.n_text AS BIGINT))) AS pieces")


def index_entries(parsed: DataFrame, id_col: str = "entry_id") -> DataFrame:
    """Good parsed lines to typed entries, a document repeated in a line merged.

    One row per line: id, term, stored_mean, total_tf, doc_freq, avg_tf and
    postings sorted by doc.  The explode / regroup runs after a single shuffle
    on the line id, which satisfies both aggregates, in as many tasks as the
    volume of the lines asks for.
    """
    pieces = (parsed.filter("good")
              .select(id_col, "term", "stored_mean", F.explode("pieces").alias("p"))
              .select(id_col, "term", "stored_mean", F.col("p.doc").alias("doc"), F.col("p.n").alias("n")))
    per_doc = dealt(pieces, parsed, id_col).groupBy(id_col, "term", "stored_mean", "doc").agg(F.sum("n").alias("tf"))
    entries = per_doc.groupBy(id_col, "term", "stored_mean").agg(
        F.sum("tf").alias("total_tf"), F.count(F.lit(1)).alias("doc_freq"),
        F.sort_array(F.collect_list(F.struct("doc", "tf"))).alias("postings"))
    return entries.select(id_col, "term", "stored_mean", "total_tf", "doc_freq",
                          (F.col("total_tf") / F.col("doc_freq")).alias("avg_tf"), "postings")


def bad_index_lines(parsed: DataFrame, id_col: str = "entry_id", line_col: str = "line") -> DataFrame:
    return parsed.filter(~F.col("good")).select(id_col, line_col)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Stored index text files to typed entries; ``entry_id`` numbers lines by file position."""
    lines = (_text(spark, path)
             .select(F.col("value").alias("line"),
                     F.monotonically_increasing_id().alias("entry_id")))
    return index_entries(parse_index_lines(lines))
