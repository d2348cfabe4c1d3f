"""Tests that token IDs match the reference tokenizer and packing respects sequence limits."""

import json
import math
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from farelake.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    best_fit,
    tokenize_and_chunk,
    pack_chunks,
)
from farelake.llm.tables import get_tokenizer_path
from farelake.llm.tokens import TOKEN_DTYPE, TextEncoder, _encodes_words_independently
from farelake.session import changed_settings
from tests.llm.support import (
    assert_preserves_conflicting_columns,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import values

LENGTHS = np.random.default_rng(0).lognormal(6, 1, 3000).clip(1, 2048).astype(int)


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_token_ids_match_reference_tokenizer(name, by_word):
    tokenizer_json = Path(get_tokenizer_path(f"{name}.json")).read_text("utf-8")
    assert _encodes_words_independently(json.loads(tokenizer_json)) == by_word
    fragments = [
        *map(chr, range(256)),
        *"ΣİǅŒ語😀\u0301\u2028\u3000",
        "'s",
        "'LL",
        "<|endoftext|>",
    ]
    fragments += [" ", " ", "The", "été", "!!", "."] * 40
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    encoder = TextEncoder(tokenizer_json)
    for _ in range(2):
        actual = encoder.encode([text.encode() for text in texts])
        for ids, encoding in zip(actual, expected, strict=True):
            assert np.frombuffer(ids, TOKEN_DTYPE).tolist() == encoding.ids


@pytest.mark.parametrize("choice", ["residual_norm", "dot_product"])
def test_best_fit_picks_lowest_cost_sequence_within_all_capacities(choice):
    limits = SequenceLimits(100, 5, 3000, choice, weights=(1.0, 0.3, 0.5))
    lengths = np.random.default_rng(0).integers(1, limits.longest_piece + 1, 300)
    scale = np.sqrt(limits.weights) / limits.capacities
    residuals, violations = [], set()
    for length, sequence_id, offset in zip(
        lengths, *best_fit(lengths, limits), strict=True
    ):
        demand = np.array([length, 1, length**2])
        cost_functions = {
            "residual_norm": lambda residual: math.dist(
                residual * scale, demand * scale
            ),
            "dot_product": lambda residual: -(residual * demand)
            @ scale**2
            / math.hypot(*residual * scale),
        }
        feasible_costs = {
            i: cost_functions[choice](residual)
            for i, residual in enumerate(residuals)
            if all(residual >= demand)
        }
        violations.update(tuple(residual < demand) for residual in residuals)
        if feasible_costs:
            assert feasible_costs[sequence_id] == pytest.approx(
                min(feasible_costs.values())
            )
        else:
            assert sequence_id == len(residuals)
            residuals.append(np.array(limits.capacities))
        assert offset == limits.tokens - residuals[sequence_id][0]
        residuals[sequence_id] -= demand
    assert {
        (True, False, False),
        (False, True, False),
        (False, False, True),
    } <= violations


def test_packing_is_near_optimal_and_independent_of_partitioning(spark):
    chunks = spark.createDataFrame(
        list(enumerate(LENGTHS.tolist())), "doc_id long, length long"
    )
    packed, repacked = (
        values(pack_chunks(chunks.repartition(num_partitions), group_pieces=1000))
        for num_partitions in (1, 5)
    )
    assert packed == repacked and [row[:2] for row in packed] == list(
        enumerate(LENGTHS)
    )
    assert (
        len({sequence_id for _, _, sequence_id, _ in packed})
        <= LENGTHS.sum() / 2048 * 1.01
    )


def test_sequences_preserve_tokens_of_edge_case_documents(spark):
    long_text = generate_text(0, 60_000)
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, long_text),
    ]
    rows += [(5, "a " * 63), (6, "a " * 64)]
    docs = with_conflicting_columns(documents(spark, rows), "length")
    chunks = with_conflicting_columns(
        tokenize_and_chunk(docs, get_tokenizer_path(), 64), "offset"
    )
    packed = pack_chunks(chunks, SequenceLimits(tokens=64), group_pieces=1000)
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    packed_rows = packed.orderBy("doc_id", "piece").collect()
    assert_preserves_conflicting_columns(packed_rows)

    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    actual_ids = []
    for row in packed_rows:
        assert (
            row.start == 64 * row.piece
            and row.offset in sequences[row.sequence_id].offsets
        )
        ids = np.frombuffer(sequences[row.sequence_id].ids, TOKEN_DTYPE)
        actual_ids += ids[row.offset : row.offset + row.length].tolist()
    texts = [text or "" for _, text in sorted(rows, key=lambda row: row[0] or 0)]
    assert actual_ids == [
        token_id for text in texts for token_id in [*tokenizer.encode(text).ids, 0]
    ]
    assert [row.length for row in packed_rows[-3:]] == [64, 64, 1]
    sizes = [len(row.ids) // TOKEN_DTYPE.itemsize for row in sequences.values()]
    assert max(sizes) == 64 and sum(sizes) == len(actual_ids)


def test_identical_rows_are_distributed_evenly_across_groups(spark):
    chunks = spark.range(4000, numPartitions=4).selectExpr("1024 AS length")
    packed = pack_chunks(chunks, group_pieces=1000)
    assert values(packed.groupBy(packed.sequence_id % 4).count(), "count") == [1000] * 4


def test_identical_rows_stay_balanced_when_group_count_exceeds_batch_size(spark):
    chunks = spark.range(800, numPartitions=2).selectExpr("1024 AS length")
    with changed_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        packed = pack_chunks(chunks, group_pieces=100)
        assert (
            values(packed.groupBy(packed.sequence_id % 8).count(), "count") == [100] * 8
        )


@pytest.mark.parametrize("length", [None, 0, 2049])
def test_invalid_chunk_length_raises(spark, length):
    with pytest.raises(PythonException, match="1 to 2048 tokens"):
        pack_chunks(spark.createDataFrame([(length,)], "length long")).collect()
