"""Input tables and tokenizer paths for corpus jobs.

A corpus is a folder with `documents.parquet` (doc_id, text, lang, source, n_chars), `pages.parquet`
(page_id, url, html), `benchmark.parquet` (item_id, text) and `labels.parquet` (doc_id, quality).
"""

import os

from pyspark.sql import DataFrame, SparkSession

TOKENIZER_SETTING = "TOKENIZER_DIR"


def read_corpus_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a corpus table using the schema stored in its Parquet files."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def get_tokenizer_path(
    name: str = "word_bpe_49k.json", folder: str | None = None
) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    folder = folder or os.environ.get(TOKENIZER_SETTING)
    if not folder:
        raise RuntimeError(f"Set {TOKENIZER_SETTING} to the folder that holds {name}")
    return os.path.join(folder, name)
