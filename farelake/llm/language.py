"""Language identification using prediction by partial matching (PPM).

Each language has a tree of the byte contexts in its training texts. A text is assigned the language
whose tree would encode it in the fewest bits. The trees are static: scoring never updates them, so
a text's code length depends neither on other texts nor on how the corpus is partitioned.

An n-gram is a context and the byte after it, packed into a little-endian integer. Shifting it right
by eight bits drops the oldest byte of the context.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.arrays import lengths_to_offsets
from farelake.llm.frames import with_struct_fields
from farelake.llm.tasks import Columns, map_texts, make_text_udf
from farelake.llm.words import sliding_uint64_view
from farelake.operators.joins import Lookup

UNDETERMINED = "und"

# This byte never occurs in UTF-8, so it pads the context before the start of a text.
_BOUNDARY_BYTE = 0xFF
_BLOCK_BYTES = 2**20
_PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"


class _CostTable(NamedTuple):
    """Lookup table from key to cost in bits, with the keys sorted in ascending order."""

    keys: np.ndarray
    bits: np.ndarray

    def find(self, query_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        indices = self.keys.searchsorted(query_keys).clip(max=len(self.keys) - 1)
        is_known = self.keys[indices] == query_keys
        return is_known, np.where(is_known, self.bits[indices], 0)


@dataclass(frozen=True)
class ContextTree:
    """Symbol and escape costs for one language, indexed by context length starting at 0.

    Escapes follow PPM method C: the escape count is the number of distinct bytes seen in a context.
    After an escape, the bytes that the longer context would have predicted are excluded. The bits
    this saves in the shorter context are already subtracted from the escape cost.
    """

    symbols: list[_CostTable]
    escapes: list[_CostTable]

    @classmethod
    def from_counts(cls, ngrams: np.ndarray, counts: np.ndarray, order: int) -> Self:
        """Build a tree from the counts of n-grams with contexts of `order` bytes."""
        symbols, escapes = [], []
        for depth in range(order + 1):
            keys, key_indices = np.unique(
                ngrams >> 8 * (order - depth), return_inverse=True
            )
            key_counts = np.bincount(key_indices, counts)
            contexts, context_indices = np.unique(
                keys & 256**depth - 1, return_inverse=True
            )
            distinct_counts = np.bincount(context_indices)
            totals = np.bincount(context_indices, key_counts) + distinct_counts
            backoff_bits = (
                symbols[-1].find(keys >> 8)[1] if depth else np.full(len(keys), 8.0)
            )
            remaining_mass = 1 - np.bincount(context_indices, np.exp2(-backoff_bits))
            symbols.append(
                _CostTable(keys, np.log2(totals[context_indices] / key_counts))
            )
            escapes.append(
                _CostTable(contexts, np.log2(totals / distinct_counts * remaining_mass))
            )
        return cls(symbols, escapes)

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the cost of each n-gram's last byte, using a uniform model below order 0."""
        bits = np.zeros(len(ngrams))
        pending_indices = np.arange(len(ngrams))
        for depth in reversed(range(len(self.symbols))):
            is_encoded, cost = self.symbols[depth].find(ngrams)
            bits[pending_indices] += cost
            pending_indices = pending_indices[~is_encoded]
            ngrams = ngrams[~is_encoded]
            bits[pending_indices] += self.escapes[depth].find(
                ngrams & 256**depth - 1
            )[1]
            ngrams = ngrams >> 8
        bits[pending_indices] += 8
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, ordered alphabetically by language name."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Return the code length of each full text in bits, with one row per language."""
        encoded = pa.array(_extract_ngrams(texts, self.order)).dictionary_encode()
        ngrams = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy().astype(np.intp)
        in_text = ngrams >> 8 * self.order != _BOUNDARY_BYTE
        starts = lengths_to_offsets([len(text) + self.order for text in texts])[:-1]
        costs = (tree.bits(ngrams) * in_text for tree in self.trees.values())
        return np.array([np.add.reduceat(cost[indices], starts) for cost in costs])

    def predict(self, texts: list[bytes]) -> Columns:
        """Return each text's most likely language, its probability, and its bits per byte."""
        if not self.trees:
            return (
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                [None] * len(texts),
            )
        bits = self.code_lengths(texts)
        languages = pa.array(list(self.trees)).take(bits.argmin(axis=0))
        min_bits = bits.min(axis=0)
        sizes = np.array([max(len(text), 1) for text in texts])
        return languages, 1 / np.exp2(min_bits - bits).sum(axis=0), min_bits / sizes


def train_language_model(
    docs: DataFrame,
    order: int = 3,
    sample_bytes: int = 2**24,
    max_grams: int = 1_000_000,
) -> LanguageModel:
    """Train a model on the documents with non-null `text` and `lang`.

    A language with more than `sample_bytes` of text is downsampled to about that size by sampling
    whole documents by hash. Only the `max_grams` most frequent n-grams are kept, which bounds the
    size of the model sent to the executors.
    """
    if not 1 <= order <= 6:
        raise ValueError("Contexts have 1 to 6 bytes")
    sample_key = F.pmod(F.xxhash64("doc_id", "text"), F.lit(2**53)) / 2**53
    labelled = docs.select(
        F.col("lang").cast("string"), "text", sample_key.alias("lot")
    ).dropna()
    sample_rate = F.try_divide(F.lit(sample_bytes), F.sum(F.octet_length("text")))
    sample_rates = Lookup(
        labelled.groupBy("lang").agg(
            F.greatest(sample_rate, F.min("lot")).alias("share")
        )
    )
    sample = (
        sample_rates.attach(labelled, ["lang"])
        .filter("lot <= share")
        .select("lang", "text")
    )

    count_ngrams = partial(_count_ngrams, order=order)
    counts = (
        map_texts(
            sample, count_ngrams, "lang string, gram long, seen long", _BLOCK_BYTES
        )
        .groupBy("lang", "gram")
        .agg(F.sum("seen").alias("seen"))
        .orderBy(F.desc("seen"), "lang", "gram")
        .limit(max_grams)
    )
    trees = {
        language: ContextTree.from_counts(
            group["gram"].to_numpy(), group["seen"].to_numpy(), order
        )
        for language, group in counts.toArrow().to_pandas().groupby("lang")
    }
    return LanguageModel(order, trees)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its probability `score`, based only on each row's full text.

    The score is relative to the trained languages. `bits_per_byte` shows how well the best one fits.

    A text that is null or has no letters gets `und`, a score of 0 and null bits, as does every text
    if the model has no languages. Ties are broken alphabetically by language.
    """
    return with_struct_fields(docs, _predict_language(model))


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    max_bits_per_byte: float = math.inf,
) -> DataFrame:
    """Drop texts that have no letters or whose predicted language scores below `min_score`.

    `max_bits_per_byte` also drops texts that fit no trained language: a value of 8 drops those that
    no language compresses at all, such as texts in another script. If the model has no languages,
    every text that contains a letter is kept.
    """
    docs_with_letters = docs.filter(_has_letter())
    if not model.trees:
        return docs_with_letters
    pred = _predict_language(model)
    return docs_with_letters.filter(
        (pred.score >= min_score) & (pred.bits_per_byte <= max_bits_per_byte)
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _predict_language(model: LanguageModel) -> Column:
    predict_udf = make_text_udf(model.predict, _PREDICTION_SCHEMA, _BLOCK_BYTES)
    defaults = F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.lit(None))
    undetermined = defaults.cast(f"struct<{_PREDICTION_SCHEMA}>")
    return F.when(_has_letter(), predict_udf("text")).otherwise(undetermined)


def _extract_ngrams(texts: list[bytes], order: int) -> np.ndarray:
    """Return the n-grams ending at each byte of each text and its `order` trailing padding bytes."""
    data = bytes([_BOUNDARY_BYTE] * order).join([b"", *texts, bytes(7 - order)])
    return (sliding_uint64_view(data) & 256 ** (order + 1) - 1).view(np.int64)


def _count_ngrams(
    rows: pa.RecordBatch, texts: list[bytes], order: int
) -> Iterator[Columns]:
    languages = rows["lang"].to_numpy(zero_copy_only=False)
    for language in set(languages):
        ngrams = _extract_ngrams(list(compress(texts, languages == language)), order)
        ngrams, counts = np.unique(
            ngrams[ngrams >> 8 * order != _BOUNDARY_BYTE], return_counts=True
        )
        yield pa.repeat(language, len(ngrams)), ngrams, counts
