"""From raw documents to packed training sequences, in stages that each work on what the last one kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.llm.line_duplicates import remove_repeated_lines
from tremorlake.llm.mixing import mix_sources
from tremorlake.llm.near_duplicates import near_duplicates
from tremorlake.llm.packing import pack_documents
from tremorlake.llm.toxicity import drop_toxic
from tremorlake.session import fresh_dir
from tremorlake.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learnt from the labels table, does not reject."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without repeated lines. One that consists of repeated lines only is left out."""
    left = remove_repeated_lines(docs).where("n_removed < n_lines or n_lines = 0").select("doc_id", F.col("text").alias("_text"))
    text = {"text": F.col("_text"), "n_chars": F.coalesce(F.length("_text"), F.lit(0)).cast(dict(docs.dtypes)["n_chars"])}
    return docs.drop("text").join(left, "doc_id").withColumns(text).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id."""
    return docs.join(near_duplicates(docs, percent=80).where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: a document taken twice is in two rows."""
    times = mix_sources(docs).where("taken > 0").select("doc_id", F.expr("taken div size").alias("_times"))
    return docs.join(times, "doc_id").withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_times"))).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents placed in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("line_duplicates", without_repeated_lines),
    ("near_duplicates", without_near_duplicates),
    ("mixing", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table. Each stage's result is kept as Parquet in the shared checkpoint folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        folder = fresh_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return STAGES[-1][1](spark, docs, sf_dir)
