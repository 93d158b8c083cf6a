"""The corpus operators applied to the tables of a data folder.

Every query takes ``(spark, data_dir)``, reads whole tables and returns one
row per input row (or as its docstring says).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.chats import format_chats
from marketlens.llm.decontamination import mark_contamination
from marketlens.llm.fill_in_middle import fill_in_middle
from marketlens.llm.host_rules import RULES, measure_texts, reject_hosts
from marketlens.llm.languages import identify_languages, learn_languages
from marketlens.llm.near_duplicates import group_similar
from marketlens.llm.neighbours import nearest_neighbours
from marketlens.llm.periodic_runs import collapse_runs
from marketlens.llm.pieces import PieceTable, decode_pieces, sample_pieces
from marketlens.llm.quality import learn_quality, score_quality
from marketlens.llm.secrets import PATTERNS, find_secrets
from marketlens.workspace import materialize


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _sha256_of_list(items) -> Column:
    return F.sha2(F.array_join(items, ","), 256)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages of ten words or more in every document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    marked = mark_contamination(docs, _table(spark, data_dir, "benchmark"))
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        _sha256_of_list(F.col("items")).alias("items_sha256"),
        "contaminated",
    )


def _fold(key: str, folds: int) -> Column:
    """A fixed fold of each row, from its key alone."""
    return F.crc32(F.col(key).cast("string")) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from three of four folds of the labelled ones."""
    docs = _table(spark, data_dir, "documents").withColumn("held_out", _fold("doc_id", 4) == 2)
    model = learn_languages(docs.where(~F.col("held_out")))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")


#: Documents with a lower quality score are rejected.
LEAST_QUALITY = 0.3


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from four of five folds of the labelled ones."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels")
    model = learn_quality(docs, labels.where(_fold("doc_id", 5) != 0))
    scored = score_quality(docs.withColumn("held_out", _fold("doc_id", 5) == 0), model).drop("text")
    return scored.withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sampled segmentation of every document, and whether it decodes to the very same text."""
    table = PieceTable.load()
    cut = sample_pieces(_table(spark, data_dir, "documents").select("doc_id", "text"), table)
    same = decode_pieces(F.col("pieces"), table, spark).eqNullSafe(F.col("text"))
    return cut.select("doc_id", F.size("pieces").cast("bigint").alias("n_pieces"), "pieces", same.alias("lossless"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by known form, and all spans as ``kind:start:end``."""
    found = find_secrets(_table(spark, data_dir, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", *[count(kind) for kind in PATTERNS], F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by 85% or more common 4-word n-grams."""
    grouped = group_similar(_table(spark, data_dir, "documents"), size=4, percent=85)
    return grouped.select("doc_id", F.col("n_ngrams").alias("n_shingles"), F.col("component").alias("component_id"))


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation with its roles repaired, rendered turn by turn."""
    return format_chats(_table(spark, data_dir, "conversations"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one."""
    found = nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("key").alias("vec_id"), "score")


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in every document: their number, the longest, and digests of all and of the text without repeats."""
    found = collapse_runs(docs.select("doc_id", "text"), keep=lambda collapsed: F.sha2(collapsed, 256))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    ranked = F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"], r["period"]))
    longest = found.withColumn("longest", F.array_min(ranked)).withColumn("length", -F.col("longest.shorter"))
    return longest.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "longest.start",
        "length",
        "longest.period",
        F.floor(1000 * F.col("length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.col("collapsed").alias("collapsed_sha256"),
    )


def documents_by_host_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document, and whether it is kept: by its own words, then by its host's failures."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", "text")
    measured = materialize(measure_texts(docs).drop("text"))
    failed = F.expr(RULES["few_words"]) | F.expr(RULES["repeated_words"])
    judged = reject_hosts(measured).withColumn("base_failed", failed)
    kept = ~F.col("base_failed") & ~F.col("host_rejected")
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *measures, "base_failed", kept.alias("kept"), "host_rejected")


def documents_with_middle_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document rearranged to fill in its middle, and of the text rebuilt from that."""
    return fill_in_middle(_table(spark, data_dir, "documents").select("doc_id", "text"), with_text=False)
