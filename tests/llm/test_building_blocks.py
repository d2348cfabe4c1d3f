"""Test the array, tokenization, record packing and task helpers against plain Python."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farelake.llm import tasks
from farelake.llm.arrays import find_duplicate_indices, run_offsets, stable_argsort
from farelake.llm.parcels import unpack_records, pack_records
from farelake.llm.words import TokenizedTexts
from farelake.session import changed_settings
from tests.support import values

HYPOTHESIS_SETTINGS = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)
LONGS = st.integers(-(2**63), 2**63 - 1)
TEXTS = st.lists(
    st.text("aaaaab\x00é \n", max_size=60).map(str.encode), min_size=1, max_size=5
)


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(0, 5) | st.integers(0, 2**64 - 1)))
def test_argsort_is_stable(keys):
    assert stable_argsort(np.array(keys, np.uint64)).tolist() == sorted(
        range(len(keys)), key=keys.__getitem__
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(st.sampled_from([0, 1, 2, 2**63, 2**63 + 1, 2**62, 2**64 - 1])))
def test_find_duplicate_indices_distinguishes_hashes_by_high_bits(keys):
    hashes = np.array(keys, np.uint64)
    counts = Counter(keys)
    indices = find_duplicate_indices(hashes)
    assert sorted(indices) == [i for i, key in enumerate(keys) if counts[key] > 1]
    assert len(run_offsets(hashes[indices])) - 1 == len(set(hashes[indices]))


@HYPOTHESIS_SETTINGS
@given(TEXTS, st.integers(1, 3))
def test_ngram_hashes_match_iff_tokens_match(texts, n):
    token_lists = [text.split() for text in texts]
    tokenized = TokenizedTexts.of(texts)
    assert tokenized.spellings().to_pylist() == [
        token for tokens in token_lists for token in tokens
    ]
    ngrams = [
        tuple(tokens[i : i + n])
        for tokens in token_lists
        for i in range(len(tokens) - n + 1)
    ]
    hashes = tokenized.windows(n)[0]
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(st.tuples(st.integers(0, 3), LONGS, st.integers(0, 300))), min_size=1
    )
)
def test_pack_unpack_round_trip_preserves_records_and_buckets(blocks):
    names = ["bucket", "kind", "bases", "widths", "records"]
    block_columns = (np.array(block, np.int64).reshape(-1, 3).T for block in blocks)
    packed = pa.concat_batches(
        [
            pa.record_batch(list(pack_records("k", *columns)), names)
            for columns in block_columns
        ]
    )
    unpacked = [
        (bucket, *record)
        for bucket in range(4)
        for record in zip(
            *unpack_records(
                packed.filter(packed["bucket"].to_numpy() == bucket), "k", 2
            )
        )
    ]
    assert sorted(unpacked) == sorted(record for block in blocks for record in block)


def test_map_buckets_passes_one_complete_bucket_per_call(spark, monkeypatch):
    monkeypatch.setattr(tasks, "MAX_TASKS", 2)

    def summarize_bucket(bucket):
        yield [min(bucket["id"].to_pylist())], [len(bucket)], [bucket.num_columns]

    with changed_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        schema = "least long, size long, width long"
        summary_df = tasks.map_buckets(
            spark.range(70), F.col("id"), 7, summarize_bucket, schema
        )
        assert values(summary_df) == [(min_id, 10, 1) for min_id in range(7)]


def test_batch_bytes_use_default_limit_unless_session_overrides_it(spark):
    row_bytes = 2**16
    texts_df = spark.range(400, numPartitions=1).select(
        F.repeat(F.lit("x"), row_bytes).alias("text")
    )

    def get_max_batch_bytes():
        counts_df = tasks.map_batches(
            texts_df, lambda batches: [[list(map(len, batches))]], "rows long"
        )
        row_counts = values(counts_df, "rows")
        assert sum(row_counts) == 400
        return max(row_counts) * row_bytes

    spark.conf.unset(tasks.BATCH_SETTING)
    assert (
        tasks.BATCH_BYTES // 2 < get_max_batch_bytes() <= tasks.BATCH_BYTES + row_bytes
    )
    with changed_settings(spark, {tasks.BATCH_SETTING: 2**20}):
        assert get_max_batch_bytes() <= 2**20 + row_bytes
