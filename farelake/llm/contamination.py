"""Detect benchmark contamination in a training corpus using per-shard suffix arrays.

Each task builds a suffix array over its documents, one shard at a time, and binary-searches it for
every suffix of every benchmark item. The corpus is never shuffled. Words are runs of ASCII
alphanumeric and non-ASCII characters, and are compared exactly after lowercasing A-Z.

A benchmark has `item_id` and `text` columns. It is sent to the tasks in blocks of bounded size, and
each block requires one pass over the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.arrays import coverage_mask, concat_ranges
from farelake.llm.frames import (
    temp_column_name,
    select_id_and_text,
    store,
    materialize_with_metrics,
    version_key,
    with_struct_fields,
    join_results,
)
from farelake.llm.suffix_array import Queries, SuffixArray
from farelake.llm.tasks import (
    Columns,
    as_bytes,
    map_texts,
    num_partitions_for,
    make_text_udf,
)
from farelake.llm.words import TokenizedTexts

_SEPARATORS = bytes(byte for byte in range(128) if not bytes([byte]).isalnum())
_HITS_SCHEMA = "n_words long, hit_words array<int>, item_ids array<string>"
_MATCHES_SCHEMA = "item_id string, item_start int, length int, doc_id long, start int"


@dataclass(frozen=True)
class OverlapRule:
    """A document is contaminated if benchmark windows cover at least `min_share` of its words.

    A window is `window` consecutive words of an item, or the whole item if it is shorter. The
    corpus shard size and benchmark block size only affect how the work is partitioned.
    """

    window: int = 13
    min_share: float = 0.05
    shard_bytes: int = 2**20
    block_bytes: int = 2**23


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return `doc_id`, `n_words`, `hit_words`, `item_ids` and `contaminated` for each row.

    `hit_words` holds the indices of words covered by a matching window, and `item_ids` the distinct
    ids of the matched items, as sorted strings. Each row is evaluated on its own full text, even if
    its id is null or duplicated. Null text has no words, and text without hits is never flagged.
    Items with no words match nothing. Items with a null id produce hits but are not listed.
    """
    return _build_report(docs, benchmark, rule).drop(*version_key())


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return the rows that `measure_contamination` does not flag, unchanged."""
    join_keys = version_key()
    flag_col = temp_column_name()
    contaminated = (
        _build_report(docs, benchmark, rule)
        .filter("contaminated")
        .select(*join_keys, "contaminated")
    )
    joined = join_results(
        docs,
        contaminated.distinct(),
        join_keys,
        lambda result: F.struct(result.alias(flag_col)),
    )
    return joined.filter(F.isnull(flag_col)).drop(flag_col)


def longest_matches(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return the longest exact match for each item suffix whose first window is in the corpus.

    A match spans `length` words, starting at word `item_start` in the item and word `start` in
    `doc_id`. Ties are broken by the smallest document id, then the earliest position.
    """
    texts = select_id_and_text(docs)
    matches = [
        store(map_texts(texts, block.longest_in, _MATCHES_SCHEMA, rule.shard_bytes))
        for block in _iter_benchmark_blocks(benchmark, rule)
    ]
    match_struct = F.struct("length", "doc_id", "start")
    best_match = F.min_by(
        match_struct, F.struct(-F.col("length"), F.isnull("doc_id"), "doc_id", "start")
    )
    by_suffix = reduce(DataFrame.union, matches).groupBy("item_id", "item_start")
    return by_suffix.agg(best_match.alias("best")).select(
        "item_id", "item_start", "best.*"
    )


def _build_report(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    join_keys = version_key()
    texts = select_id_and_text(docs).withColumns(join_keys)

    def search_block(block: _BenchmarkBlock) -> DataFrame:
        hits_udf = make_text_udf(block.hits_in, _HITS_SCHEMA, rule.shard_bytes)
        return store(with_struct_fields(texts, hits_udf("text")).drop("text"))

    def union_hits(result: Column) -> Column:
        array_cols = ("hit_words", "item_ids")
        merged = {
            name: F.sort_array(F.array_union(name, result[name])) for name in array_cols
        }
        return F.struct(
            *(F.coalesce(merged[name], name).alias(name) for name in array_cols)
        )

    def merge_reports(report: DataFrame, block_report: DataFrame) -> DataFrame:
        hit_rows = block_report.filter(F.size("hit_words") > 0).distinct()
        return store(
            join_results(
                report, hit_rows, {name: F.col(name) for name in join_keys}, union_hits
            )
        )

    report = reduce(
        merge_reports, map(search_block, _iter_benchmark_blocks(benchmark, rule))
    )
    threshold = Fraction(rule.min_share).limit_denominator()
    num_hits = F.size("hit_words").cast("long")
    meets_threshold = (
        num_hits * threshold.denominator >= F.col("n_words") * threshold.numerator
    )
    return report.withColumn("contaminated", (num_hits > 0) & meets_threshold)


def _tokenize_words(texts: list[bytes]) -> TokenizedTexts:
    return TokenizedTexts.of([text.lower() for text in texts], _SEPARATORS)


class _BenchmarkBlock:
    """A block of benchmark items, with methods to search for them in a corpus shard."""

    def __init__(self, item_ids: list[str | None], texts: list[bytes], window: int):
        words = _tokenize_words(texts)
        # Items are indexed in id order, with null last.
        self._ids = pa.array([*sorted(set(item_ids) - {None}), None], pa.string())
        id_to_index = {
            item_id: index for index, item_id in enumerate(self._ids.to_pylist())
        }
        self._items = np.repeat(
            np.array([id_to_index[item_id] for item_id in item_ids], int), words.counts
        )
        self._starts = concat_ranges(0, words.counts)
        self._windows = np.repeat(np.minimum(words.counts, window), words.counts)
        self._queries = Queries.of(words)

    def hits_in(self, texts: list[bytes]) -> Columns:
        words = _tokenize_words(texts)
        shard = SuffixArray(words)
        max_lengths = np.minimum(self._windows, self._queries.remaining)
        lengths, lows, highs = shard.longest_matches(
            shard.rank(self._queries), max_lengths
        )

        matches = np.stack([self._items, lengths, lows, highs - lows])[
            :, lengths == self._windows
        ]
        item_indices, lengths, lows, counts = np.unique(matches, axis=1)
        positions = shard.places[concat_ranges(lows, counts)]
        is_hit = coverage_mask(
            positions, positions + np.repeat(lengths, counts), len(shard.places)
        )
        hit_texts, hit_words = shard.locate(np.flatnonzero(is_hit))

        pairs = np.unique(
            shard.locate(positions)[0] * len(self._ids)
            + np.repeat(item_indices, counts)
        )
        text_indices, item_indices = np.divmod(pairs, len(self._ids))
        has_id = item_indices < len(self._ids) - 1

        def group_by_text(
            parent_indices: np.ndarray, values: np.ndarray | pa.Array
        ) -> pa.Array:
            return pa.ListArray.from_arrays(
                parent_indices.searchsorted(np.arange(len(texts) + 1)), values
            )

        item_ids = group_by_text(
            text_indices[has_id], self._ids.take(item_indices[has_id])
        )
        return words.counts, group_by_text(hit_texts, hit_words), item_ids

    def longest_in(
        self, batch: pa.RecordBatch, texts: list[bytes]
    ) -> Iterator[Columns]:
        id_order = pc.sort_indices(batch["doc_id"])
        shard = SuffixArray(
            _tokenize_words([texts[index] for index in id_order.to_pylist()])
        )
        matches = shard.longest_matches(
            shard.rank(self._queries), self._queries.remaining
        )
        matched = np.flatnonzero(matches.lengths >= self._windows)
        ranges = zip(matches.lows[matched], matches.highs[matched], strict=True)
        first_positions = np.array(
            [shard.places[low:high].min() for low, high in ranges], int
        )
        text_indices, starts = shard.locate(first_positions)
        item_ids = self._ids.take(self._items[matched])
        doc_ids = batch["doc_id"].take(id_order)
        yield item_ids, self._starts[matched], matches.lengths[matched], doc_ids.take(
            text_indices
        ), starts


def _iter_benchmark_blocks(
    benchmark: DataFrame, rule: OverlapRule
) -> Iterator[_BenchmarkBlock]:
    """Yield one or more benchmark blocks of about `block_bytes`, collecting one at a time."""
    projected = benchmark.select(
        F.col("item_id").cast("string"), as_bytes("text").alias("text")
    )
    items, metrics = materialize_with_metrics(
        projected.dropna(subset="text").distinct(),
        bytes=F.sum(F.octet_length("text") + 1),
    )
    num_blocks = num_partitions_for(metrics.bytes, rule.block_bytes)
    for block_index in range(num_blocks):
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_index
        )
        yield _BenchmarkBlock(*block.toArrow().to_pydict().values(), rule.window)
