"""Preparing a corpus for training, from raw documents to piece ids.

Documents of low quality go first, then all but one of each group of similar
documents, then those that repeat benchmark passages. Secrets in what is left
are masked, and the texts are cut into vocabulary pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.decontamination import mark_contamination
from marketlens.llm.near_duplicates import group_similar
from marketlens.llm.pieces import PieceTable, sample_pieces
from marketlens.llm.quality import learn_quality, score_quality
from marketlens.llm.queries import LEAST_QUALITY
from marketlens.llm.secrets import find_secrets, mask_secrets
from marketlens.workspace import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, learnt from the labelled ones, doesn't reject."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored = score_quality(docs, learn_quality(docs, labels), output="_quality")
    return scored.where(F.col("_quality") >= LEAST_QUALITY).drop("_quality")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of similar ones, that with the least id; those without an id come last.

    Rows that repeat an id count as similar, whatever their texts.
    """
    keyed = docs.where("doc_id is not null").withColumn("_key", F.col("doc_id"))
    unnamed = materialize(docs.where("doc_id is null").withColumn("_key", F.monotonically_increasing_id()))
    if not unnamed.isEmpty():
        # Their keys come after every id, which takes a wider type.
        wide = F.col("_key").cast("decimal(20,0)")
        keyed = keyed.withColumn("_key", wide).unionByName(unnamed.withColumn("_key", (wide + F.lit(2**63 - 1) + 1).cast("decimal(20,0)")))
    # Both lists are written first: if they are short, the texts aren't shuffled to meet them.
    others = materialize(group_similar(keyed, key="_key").where("_key <> component").select("_key").distinct())
    repeated = materialize(keyed.groupBy("_key").count().where("count > 1").select("_key"))
    left = keyed.join(others, "_key", "left_anti")
    if repeated.isEmpty():
        return left.select(*docs.columns)
    copies = left.join(repeated, "_key", "left_semi").groupBy("_key")
    one = copies.agg(F.min_by(F.struct(*docs.columns), F.xxhash64(*docs.columns)).alias("row")).select("row.*")
    return left.join(repeated, "_key", "left_anti").select(*docs.columns).unionByName(one)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    found = mark_contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.where(~F.col("contaminated")).select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked."""
    masked = find_secrets(docs).withColumn("text", mask_secrets(F.col("text"), F.col("secrets")))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def cut_into_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with the piece ids of a sampled segmentation."""
    return sample_pieces(docs, PieceTable.load())


STAGES = [
    ("quality", keep_good_documents),
    ("similar documents", keep_one_of_similar),
    ("benchmark passages", drop_contaminated),
    ("secrets", hide_secrets),
    ("pieces", cut_into_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
