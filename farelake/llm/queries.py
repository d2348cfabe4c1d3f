"""Queries that run each operator on a corpus directory, replacing large outputs with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.contamination import measure_contamination
from farelake.llm.cotraining import score_quality
from farelake.llm.host_rules import evaluate_documents
from farelake.llm.language import identify_languages, train_language_model
from farelake.llm.lines import remove_common_lines
from farelake.llm.near_duplicates import SimilarityConfig, cluster_near_duplicates
from farelake.llm.packing import tokenize_and_chunk, pack_chunks
from farelake.llm.passages import remove_repeated_passages
from farelake.llm.tables import read_corpus_table, get_tokenizer_path
from farelake.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_url_rules,
    classify_urls,
    train_url_classifier,
)
from farelake.llm.warc import read_pages, write_archive
from farelake.sources.scratch import create_scratch_dir

# The crawl's allow and block rules, by host and path prefix.
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def warc_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read them back and return each record's metadata."""
    archive_dir = create_scratch_dir(spark, "archive")
    write_archive(read_corpus_table(spark, corpus_dir, "pages"), archive_dir)
    return read_pages(spark, archive_dir).select(
        "page_id",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster using two-word shingles."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    return cluster_near_duplicates(docs, SimilarityConfig(shingle_words=2))


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count the words each document repeats from earlier ones, and hash the remaining text."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    cleaned = remove_repeated_passages(docs, keep_spacing=False)
    return cleaned.select("doc_id", "n_words", "n_removed", _text_sha256())


def language_id(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize the matching items."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    return measure_contamination(
        docs, read_corpus_table(spark, corpus_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Allow or block each page, training the fallback classifier on the pages that match a rule."""
    pages = read_corpus_table(spark, corpus_dir, "pages").select("page_id", "url")
    classifier = train_url_classifier(apply_url_rules(pages, URL_RULES))
    return classify_urls(pages, URL_RULES, classifier).drop("url")


def packed_sequences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packing_plan(read_corpus_table(spark, corpus_dir, "documents"))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Pack document chunks, replacing their token ids with a checksum to avoid shuffling tokens."""
    chunks = tokenize_and_chunk(docs, get_tokenizer_path())
    return pack_chunks(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def host_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using `source` as the host."""
    evaluated = evaluate_documents(
        read_corpus_table(spark, corpus_dir, "documents"), "source"
    )
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    host_cols = "host", "host_failure_rate", "host_blocked"
    return evaluated.select("doc_id", *metric_cols, "base_failed", "kept", *host_cols)


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Estimate the probability that each document is high quality."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    return score_quality(docs, read_corpus_table(spark, corpus_dir, "labels"))


def common_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count the common lines removed from each document, and hash the remaining text."""
    cleaned = remove_common_lines(read_corpus_table(spark, corpus_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", _text_sha256())


def _text_sha256() -> Column:
    return F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
