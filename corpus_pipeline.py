"""Corpus pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the input schema.
Empty input produces empty output. Null and duplicate handling is documented on the operator that
each stage calls.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.contamination import remove_contaminated
from farelake.llm.frames import store
from farelake.llm.language import filter_by_language_score, train_language_model
from farelake.llm.lines import remove_common_lines
from farelake.llm.near_duplicates import remove_near_duplicates
from farelake.llm.queries import packing_plan
from farelake.llm.tables import read_corpus_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has no confident language match.

    The model is trained on documents with a `lang` label and applied to all documents.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many documents from all but one of them, and recompute `n_chars`.

    All rows are kept, even if their text becomes empty.
    """
    cleaned = remove_common_lines(
        docs.select("doc_id", "text", F.struct("*").alias("document"))
    )
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        new_length = F.when(F.col("n_dropped") > 0, F.length("text"))
        document = document.withField(
            "n_chars", F.coalesce(new_length, "document.n_chars")
        )
    return cleaned.select(document.alias("document")).select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates using five-word shingles and a similarity threshold of 0.8.

    Each cluster keeps one row with its smallest id. Texts with no words are unclustered and kept.
    """
    return remove_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows in which at least 5% of the words overlap with the benchmark."""
    return remove_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences of at most 2048 tokens. Null text is treated as empty."""
    return packing_plan(docs)


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", drop_common_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
