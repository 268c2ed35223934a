"""Training-data queries over a folder of tables, each for the whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm import decontamination, embeddings, languages, licenses, line_dedup, quality, sentencepiece, shingle_join
from weft.llm import toxicity, url_rules, warc
from weft.session import materialize, run_folder
from weft.sources.tables import load_table


def fold(id_col: str = "doc_id") -> Column:
    """One of five parts of the documents; part 0 is held out from learning."""
    return F.crc32(F.col(id_col).cast("string")) % 5


def model_file() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many were dropped as repeats, and a digest of the text that stays."""
    kept = line_dedup.dedup_lines(load_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: expected quality grade, chance of the top grade, and whether to select it."""
    docs, labels = load_table(spark, folder, "documents"), load_table(spark, folder, "labels")
    model = quality.learn_grades(docs, labels.filter(fold() != 0))
    return quality.grade_documents(docs, model).withColumn("held_out", fold() == 0)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its SentencePiece ids and whether they decode to the same text."""
    return sentencepiece.encode_pieces(load_table(spark, folder, "documents"), model_file())


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how much of it stems from benchmark items, and from which."""
    found = decontamination.find_contamination(load_table(spark, folder, "documents"),
                                               load_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.encode(F.array_join("items", ","), "UTF-8"), 256).alias("items_sha256"),
                        decontamination.is_contaminated().alias("contaminated"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the licenses that its wording shows."""
    return licenses.scan_licenses(load_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the size of its shingle set and the group of near copies it belongs to."""
    return shingle_join.join_documents(load_table(spark, folder, "documents"), length=4, similarity=0.85)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and report each page's payload as it reads back; a revisit has that of the record it refers to."""
    archive = run_folder(spark, "pages")
    warc.archive_pages(load_table(spark, folder, "pages"), archive)
    # Length and digest come from the decoded bytes; the digest in the header only tells apart records of one id.
    records = materialize(warc.read_archive(spark, archive).select(
        "record_id", "record_type", "refers_to", F.col("payload_digest").alias("declared"),
        F.when(F.col("payload").isNotNull(), F.struct(F.octet_length("payload").cast("long").alias("bytes"),
                                                      F.sha2("payload", 256).alias("digest"))).alias("payload")), "page-records")
    originals = (records.filter("record_type = 'response'").groupBy(F.col("record_id").alias("refers_to"), "declared")
                 .agg(F.min("payload").alias("original")))

    def page(urn: str) -> Column:
        return F.regexp_extract(urn, "<urn:page:(-?[0-9]+)>", 1).cast("long")

    payload = F.coalesce("payload", "original")
    return records.join(originals, ["refers_to", "declared"], "left").select(
        page("record_id").alias("page_id"), payload["bytes"].alias("payload_bytes"),
        payload["digest"].alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector: its links and group of near copies, and whether it stands for the group."""
    linked = embeddings.link_embeddings(load_table(spark, folder, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: the parts of its address, and whether curated or mined rules allow it."""
    return url_rules.judge_urls(load_table(spark, folder, "pages"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the chance that it is toxic, learned from the documents that aren't held out."""
    docs, labels = load_table(spark, folder, "documents"), load_table(spark, folder, "labels")
    model = toxicity.learn_toxicity(docs, labels.filter(fold() != 0))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its language, learned from the documents that aren't held out."""
    docs = load_table(spark, folder, "documents")
    profiles = languages.learn_languages(docs.filter(fold() != 0))
    return languages.identify_languages(docs, profiles).withColumn("held_out", fold() == 0)
