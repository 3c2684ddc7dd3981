"""From raw documents to token files: the stages that prepare a training corpus, in order.

Each stage takes a session, the documents that its predecessor kept and the folder with the source tables. It returns
documents with their columns unchanged, except for the last, which reports the token files' content per document. An empty table
passes through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm import decontamination, mixing, near_duplicates, token_files, toxicity
from dugout.sources.sinks import cut_lineage, fresh_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that are more likely toxic than not. NULL and empty texts stay, and repeated rows are judged alike."""
    model = toxicity.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    rows = docs.select("text", F.struct("*").alias("document"))
    return toxicity.with_toxicity(rows, model, into="toxicity").where("toxicity < 0.5").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs, shingle_words=4, radius=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that contain an item of the benchmark."""
    return decontamination.drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks for."""
    sizes = cut_lineage(docs.select("doc_id", "source", mixing.text_words().alias("size")), "document-sizes")
    return mixing.take_copies(docs, mixing.mix_sources(sizes, weights=[3, 1, 2], budget=1.5, most=2))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the corpus as token-id files and list each document's place in them."""
    return token_files.read_documents(token_files.write_token_files(docs, fresh_folder(spark, "token-files")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder. Each stage's result is written before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
