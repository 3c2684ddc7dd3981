"""Each operator applied to the tables of a folder, with its production settings: functions of a session and a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm import decontamination, licenses, mixing, near_duplicates, packing, personal_data, quality_classifier, quality_rules, ranked_search, token_files, toxicity, warc
from dugout.llm.training import is_held_out
from dugout.sources.sinks import cut_lineage, fresh_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and list every record as read back, with the page each revisit refers to."""
    pages = read_table(spark, folder, "pages")
    manifest = warc.write_archives(pages, fresh_folder(spark, "archives"))

    def page(column: str) -> Column:
        return F.expr(f"try_cast(substring_index({column}, ':', -1) as bigint)")

    return warc.read_archives(manifest, with_payload=False).select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
        "uri",
    )


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token-id files and list every document's place and checksum as read back."""
    manifest = token_files.write_token_files(read_table(spark, folder, "documents"), fresh_folder(spark, "token-files"))
    return token_files.read_documents(manifest)


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count and locate personal data in every document: the four kinds settled by checksum, and all spans found."""
    found = personal_data.with_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"), into="spans")
    counts = [personal_data.span_count("spans", kind).alias(f"n_{kind}") for kind in personal_data.BASE_KINDS]
    base = personal_data.span_list("spans", personal_data.BASE_KINDS)
    return found.select(
        "doc_id",
        *counts,
        F.sha2(base, 256).alias("base_sha256"),
        personal_data.span_list("spans").alias("spans"),
        F.transform("spans", lambda s: s["score"]).alias("scores"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, with a model that learns from the labels outside the held-out fold."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit(documents, read_table(spark, folder, "labels"))
    return toxicity.with_toxicity(documents, model, into="score").select(
        "doc_id", is_held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def quality_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Rate every document's quality and select those that are more likely sound than not.

    The labels give three grades: 0 for poor text, 1 for sound text that is toxic, 2 for sound text that is not. A document
    is kept when its chance of grade 1 or better is at least one half, since toxicity has a filter of its own.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    grade = F.col("quality") * (2 - F.col("toxic"))
    model = quality_classifier.fit(documents, read_table(spark, folder, "labels"), grade, levels=3)
    return quality_classifier.with_quality(documents, model).select(
        "doc_id",
        is_held_out("doc_id").alias("held_out"),
        "rating.expected_grade",
        F.col("rating.tail")[0].alias("p_sound"),
        F.col("rating.tail")[1].alias("p_good"),
        (F.col("rating.tail")[0] >= 0.5).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents: four-word shingles, fingerprints within four bits."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=4, radius=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents to 150 % of their words, with sources weighted 3, 1 and 2 in turn and none taken over twice."""
    documents = read_table(spark, folder, "documents")
    sizes = cut_lineage(documents.select("doc_id", "source", mixing.text_words().alias("size")), "document-sizes")
    mix = mixing.mix_sources(sizes, weights=[3, 1, 2], budget=1.5, most=2).drop("size", "repeats").alias("m")
    rows = sizes.alias("s").join(mix, F.expr("s.doc_id <=> m.doc_id and s.source <=> m.source"))
    size = F.col("size").cast("long")
    return rows.select("s.doc_id", size.alias("size"), "source_size", "target", (size * F.col("copies")).alias("taken"), "s.source")


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by its text statistics against the core of its language and source."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    return quality_rules.judge(documents).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """List every benchmark item that a document contains, with the place and similarity of the best match."""
    return decontamination.find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """List the licence notices in all documents with their family, and whether a known notice confirms it."""
    return licenses.find_notices(read_table(spark, folder, "documents").select("doc_id", "text"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens and list every piece with its place and checksum."""
    pieces = packing.token_pieces(read_table(spark, folder, "documents"), capacity=2048, end_id=0)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=2048).drop("number")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all documents for each benchmark item and list the fifty best."""
    index = ranked_search.build_index(read_table(spark, folder, "documents"))
    return ranked_search.search(index, read_table(spark, folder, "benchmark"), k=50)
