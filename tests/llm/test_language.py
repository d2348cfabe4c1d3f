"""Tests for language identification: reference code lengths and accuracy on unseen texts."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelake.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tests.llm.support import (
    SYLLABLES,
    assert_preserves_conflicting_columns,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import values

LABELLED_SCHEMA = "doc_id long, text string, lang string"
TRAINING_ROWS = [
    (i, generate_text(i, 40, lang), lang) for i, lang in enumerate(list(SYLLABLES) * 10)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, None, "dd"), (None, "no label", None), (99, "", "ee")]
    return train_language_model(
        spark.createDataFrame(TRAINING_ROWS + invalid_rows, LABELLED_SCHEMA)
    )


def reference_code_length(text, training_texts, order):
    """Compute the code length in bits, byte by byte, using PPM method C with exclusions."""

    def extract_ngrams(sample):
        padded = [None] * order + list(sample.encode())
        return [
            (tuple(padded[i - order : i]), padded[i]) for i in range(order, len(padded))
        ]

    ngrams = [ngram for sample in training_texts for ngram in extract_ngrams(sample)]
    bits = 0.0
    for context, byte in extract_ngrams(text):
        excluded = set()
        for backoff in range(order + 1):
            suffix = context[backoff:]
            counts = Counter(
                symbol for history, symbol in ngrams if history[backoff:] == suffix
            )
            total = sum(counts[symbol] for symbol in counts.keys() - excluded) + len(
                counts
            )
            if counts:
                bits += math.log2(total / (counts[byte] or len(counts)))
            if counts[byte]:
                break
            excluded.update(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference(model):
    texts = [
        "",
        "t",
        generate_text("new", 6),
        generate_text("new", 4, "cc"),
        "than 😀 quelle\x00",
    ]
    lengths = model.code_lengths([text.encode() for text in texts])
    assert list(model.trees) == list(SYLLABLES)
    for language, actual in zip(model.trees, lengths, strict=True):
        training_texts = [text for _, text, lang in TRAINING_ROWS if lang == language]
        assert actual == pytest.approx(
            [reference_code_length(text, training_texts, model.order) for text in texts]
        )


@pytest.mark.parametrize("context", [b"ing", b"?th", b"??n", b"???"])
def test_next_byte_probabilities_sum_to_one(model, context):
    ngrams = int.from_bytes(context, "little") + (np.arange(256) << 24)
    assert np.exp2(-model.trees["aa"].bits(ngrams)).sum() == pytest.approx(1)


def test_size_limited_model_classifies_short_unseen_texts(spark):
    training_df = spark.createDataFrame(TRAINING_ROWS, LABELLED_SCHEMA)
    small_model = train_language_model(training_df, sample_bytes=1000, max_grams=300)
    assert sum(len(tree.symbols[-1].keys) for tree in small_model.trees.values()) == 300
    unseen_rows = [
        (i, generate_text(-i, 5, lang), lang)
        for i in range(100, 150)
        for lang in SYLLABLES
    ]
    predictions = identify_languages(
        spark.createDataFrame(unseen_rows, LABELLED_SCHEMA), small_model
    )
    assert (
        predictions.filter("lang != lang_pred OR score NOT BETWEEN 0.5 AND 1").count()
        == 0
    )


def test_language_identification_handles_edge_cases(spark, model):
    mixed_language_text = generate_text(0, 100_000) + generate_text(0, 300_000, "cc")
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 😀"),
        (None, "кона"),
        (4, mixed_language_text),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (5, "thing"), (5, "thing")]), "score"
    )
    predictions = (
        identify_languages(docs, model)
        .withColumn("score", F.round("score", 2))
        .drop("text")
    )
    assert values(predictions, "doc_id", "lang_pred", "score") == [
        (None, "cc", 1.0),
        *((doc_id, "und", 0.0) for doc_id in (1, 2, 3)),
        (4, "cc", 1.0),
        *[(5, "aa", 1.0)] * 2,
    ]
    assert_preserves_conflicting_columns(predictions.collect())
    assert values(filter_by_language_score(docs, model), "doc_id") == [None, 4, 5, 5]


def test_ties_pick_first_language_and_untrained_model_predicts_und(spark):
    training_df = spark.createDataFrame(
        [(0, "same", lang) for lang in "cab"], LABELLED_SCHEMA
    )
    docs = documents(spark, ["same", "1"])
    tied_model = train_language_model(training_df)
    predictions = identify_languages(docs, tied_model)
    assert values(predictions, "lang_pred", "score") == [("a", 1 / 3), ("und", 0)]
    assert filter_by_language_score(docs, tied_model).count() == 0

    untrained_model = train_language_model(training_df.limit(0))
    assert values(identify_languages(docs, untrained_model), "lang_pred") == [
        "und",
        "und",
    ]
    assert values(filter_by_language_score(docs, untrained_model), "text") == ["same"]


def test_max_bits_per_byte_filters_out_unknown_languages(spark, model):
    texts = [generate_text("new", 50), "これは日本語の文章です。" * 20, None]
    docs = documents(spark, texts)
    known_row, unknown_row, null_row = (
        identify_languages(docs, model).orderBy("doc_id").collect()
    )
    training_texts = [text for _, text, lang in TRAINING_ROWS if lang == "aa"]
    expected = reference_code_length(texts[0], training_texts, model.order) / len(
        texts[0]
    )
    assert known_row.bits_per_byte == pytest.approx(expected)
    assert unknown_row.bits_per_byte > 8 and null_row.bits_per_byte is None

    filtered_df = filter_by_language_score(docs, model, max_bits_per_byte=8)
    assert values(filter_by_language_score(docs, model), "doc_id") == [0, 1]
    assert values(filtered_df, "doc_id") == [0]
    assert (
        filtered_df._jdf.queryExecution().optimizedPlan().toString().count("apply(")
        == 1
    )
