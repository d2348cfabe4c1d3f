"""Incremental, reversible deduplication of lines shared by many documents.

A `LineIndex` tracks exactly which documents contain which lines, and each line's document count.
Sharded cuckoo filters store only the common lines, in a few bytes each, so nearly all other lines
are ruled out without a lookup in the exact table. A line is added to its filter when its count
reaches the threshold, and removed when deletions bring the count below it.

The index never stores or modifies text. Cleaning the original texts after a deletion therefore
restores the lines that were only common because of the deleted documents.

A line is identified by a 128-bit hash of its text after stripping leading and trailing ASCII
whitespace and lowercasing A to Z.
"""

from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import chain, pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.arrays import segment_ids, run_offsets, stable_argsort
from farelake.llm.cuckoo import CuckooFilter, FilterFullError
from farelake.llm.frames import (
    select_id_and_text,
    store,
    materialize_with_metrics,
    join_results,
)
from farelake.llm.tasks import (
    Columns,
    map_batches,
    map_texts,
    num_partitions_for,
    iter_rows,
    make_text_udf,
)
from farelake.operators.joins import Lookup, get_broadcast_limit
from farelake.sources.storage import Storage, escape_glob_path

_TABLE_SCHEMAS = {
    "references": "doc_id long, line binary",
    "counts": "line binary, n_docs long, keeper long",
    "filters": "shard long, slots binary",
}
_LINES_PER_SHARD = 250_000
_MIN_SHARDS = 16


@dataclass(frozen=True)
class CommonLineRule:
    """A common line has at least `min_chars` code points and is in at least `min_docs` documents."""

    min_chars: int = 40
    min_docs: int = 5


@dataclass(frozen=True)
class LineIndex:
    """Index of the lines in a set of documents. Updates return a new index; this one stays usable.

    `references` maps documents to their long lines; `counts` has each line's document count and
    its `keeper`, the largest id among those documents. Rows that share an id count as one document,
    and rows with a null id are not indexed.
    """

    rule: CommonLineRule
    shards: int
    references: DataFrame
    counts: DataFrame
    filters: DataFrame

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        rule: CommonLineRule = CommonLineRule(),
        shards: int | None = None,
    ) -> Self:
        """Build an index from documents. Set `shards` if the index is expected to grow much larger."""
        references, metrics = materialize_with_metrics(
            _extract_long_lines(docs, rule).distinct(), pairs=F.count("*")
        )
        required_shards = num_partitions_for(
            metrics.pairs // rule.min_docs, _LINES_PER_SHARD
        )
        shards = shards or max(required_shards, _MIN_SHARDS)
        counts = store(_count_docs_per_line(references))
        common_lines = counts.filter(F.col("n_docs") >= rule.min_docs)
        return cls(
            rule,
            shards,
            references,
            counts,
            store(_build_filters(_assign_shards(common_lines, shards))),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an index written by `save`."""
        settings = Storage(spark).read_json(f"{path}/settings.json")
        if settings is None:
            raise FileNotFoundError(f"{path} holds no finished line index")
        tables = {
            name: spark.read.schema(schema).parquet(escape_glob_path(f"{path}/{name}"))
            for name, schema in _TABLE_SCHEMAS.items()
        }
        return cls(CommonLineRule(**settings["rule"]), settings["shards"], **tables)

    def save(self, path: str) -> None:
        """Write the index to a new directory. Reloading it also truncates its lineage."""
        for name in _TABLE_SCHEMAS:
            getattr(self, name).write.parquet(f"{path}/{name}")
        settings = {"rule": asdict(self.rule), "shards": self.shards}
        Storage(self.counts.sparkSession).write_json(f"{path}/settings.json", settings)

    def insert(self, docs: DataFrame) -> Self:
        """Add documents. Inserts are idempotent; to replace a document, delete it first."""
        incoming_refs = _extract_long_lines(docs, self.rule).distinct()
        new_refs = store(
            incoming_refs.join(self.references, ["doc_id", "line"], "left_anti")
        )
        count_deltas = _count_docs_per_line(new_refs).toDF("line", "gained", "newcomer")
        changes = count_deltas.join(self.counts, "line", "left").selectExpr(
            "line",
            "coalesce(n_docs, 0) AS before",
            "coalesce(n_docs, 0) + gained AS n_docs",
            "greatest(keeper, newcomer) AS keeper",
        )
        return self._changed(self.references.unionByName(new_refs), store(changes))

    def delete(self, doc_ids: DataFrame) -> Self:
        """Remove the documents with the given `doc_id`s. Unknown ids are ignored."""
        deleted_ids = store(doc_ids.select(F.col("doc_id").cast("long")).distinct())
        remaining_refs = self.references.join(deleted_ids, "doc_id", "left_anti")
        affected_lines = store(
            self.references.join(deleted_ids, "doc_id").select("line").distinct()
        )
        old_counts = self.counts.join(affected_lines, "line").select(
            "line", F.col("n_docs").alias("before")
        )
        changes = old_counts.join(
            _count_docs_per_line(remaining_refs.join(affected_lines, "line")),
            "line",
            "left",
        )
        return self._changed(remaining_refs, store(changes.fillna(0, "n_docs")))

    def clean(self, docs: DataFrame) -> DataFrame:
        """Drop each common line from the `text` of every document except its `keeper`.

        Texts are split on newlines, and other lines are left unchanged. Adds `n_lines` (the count
        before dropping) and `n_dropped`. A null text stays null and, like an empty one, counts as
        one line. Texts are never truncated. Every row is returned; null-id rows keep all lines.
        """
        common_lines = Lookup(
            self.counts.filter(self._is_common("n_docs")).drop("n_docs")
        )
        lines_to_drop = (
            common_lines.attach(self._suspects(docs), ["line"])
            .filter("doc_id != keeper")
            .groupBy("doc_id")
            .agg(F.collect_set("line").alias("lines"))
        )
        drop_lines_udf = make_text_udf(_drop_lines, "text binary, n_dropped long")

        def build_result(matched: Column) -> Column:
            cleaned = drop_lines_udf(
                F.when(matched.isNotNull(), F.col("text")), matched.lines
            )
            text = F.when(cleaned.n_dropped > 0, cleaned.text.cast("string")).otherwise(
                F.col("text")
            )
            n_lines = F.size(F.split(F.coalesce("text", F.lit("")), "\n")).cast("long")
            counts = n_lines.alias("n_lines"), cleaned.n_dropped.alias("n_dropped")
            return F.struct(text.alias("text"), *counts)

        return join_results(
            docs, lines_to_drop, {"doc_id": F.col("doc_id")}, build_result
        )

    def _is_common(self, count_col: str) -> Column:
        return F.col(count_col) >= self.rule.min_docs

    def _changed(self, references: DataFrame, changes: DataFrame) -> Self:
        """Merge in changed counts. Filters are updated, and rebuilt only if full or missing."""
        unchanged_counts = self.counts.join(changes, "line", "left_anti")
        counts = unchanged_counts.unionByName(
            changes.filter("n_docs > 0").drop("before")
        )
        crossed_threshold = changes.filter(
            self._is_common("before") != self._is_common("n_docs")
        )
        edits = _assign_shards(crossed_threshold, self.shards).withColumn(
            "enters", self._is_common("n_docs")
        )
        by_shard = self.filters.groupBy("shard").cogroup(edits.groupBy("shard"))
        updated_filters = store(
            by_shard.applyInArrow(_update_filter, _TABLE_SCHEMAS["filters"])
        )

        common_lines = _assign_shards(
            counts.filter(self._is_common("n_docs")), self.shards
        )
        rebuilt_filters = _build_filters(
            common_lines.join(
                updated_filters.filter("slots IS NULL"), "shard", "left_semi"
            )
        )
        filters = updated_filters.dropna().unionByName(store(rebuilt_filters))
        return replace(self, references=references, counts=counts, filters=filters)

    def _suspects(self, docs: DataFrame) -> DataFrame:
        """Return the candidate common lines: the documents' lines that match the cuckoo filters.

        The filters are sent to every task if they fit within the broadcast limit. Otherwise, each
        distinct line is shuffled to the partition that holds its filter.
        """
        filter_bytes = self.filters.agg(F.sum(F.octet_length("slots"))).first()[0] or 0
        if filter_bytes <= get_broadcast_limit(docs.sparkSession):
            filters = {
                shard: CuckooFilter(slots) for shard, slots in self.filters.collect()
            }
            return store(
                _extract_long_lines(
                    docs, self.rule, partial(_probe_filters, filters, self.shards)
                )
            )

        lines = store(_extract_long_lines(docs, self.rule))
        distinct_lines = _assign_shards(lines.select("line").distinct(), self.shards)
        filters_and_lines = self.filters.unionByName(
            distinct_lines, allowMissingColumns=True
        )
        sorted_rows = filters_and_lines.repartition("shard").sortWithinPartitions(
            "shard", F.isnull("slots")
        )
        probe = partial(_probe_partition, shards=self.shards)
        return store(
            lines.join(store(map_batches(sorted_rows, probe, "line binary")), "line")
        )


def remove_common_lines(
    docs: DataFrame, rule: CommonLineRule = CommonLineRule()
) -> DataFrame:
    """Index the documents and drop their common lines. See `LineIndex.clean`."""
    return LineIndex.of(docs, rule).clean(docs)


def _extract_long_lines(
    docs: DataFrame,
    rule: CommonLineRule,
    predicate: Callable[[list[bytes]], np.ndarray] | None = None,
) -> DataFrame:
    """Return `doc_id` and the `line` hash of each row's distinct long lines, optionally filtered."""

    def is_long(line: bytes) -> bool:
        is_long_in_any_script = len(line) >= 4 * rule.min_chars
        return (
            is_long_in_any_script
            or len(line.decode(errors="replace")) >= rule.min_chars
        )

    def hash_lines(rows: pa.RecordBatch, texts: list[bytes]) -> Iterator[Columns]:
        normalized = (
            dict.fromkeys(map(bytes.strip, text.lower().split(b"\n"))) for text in texts
        )
        hashes_by_text = [
            list(map(xxhash.xxh3_128_digest, filter(is_long, lines)))
            for lines in normalized
        ]
        hashes = list(chain.from_iterable(hashes_by_text))
        doc_ids = rows["doc_id"].take(
            segment_ids(np.array(list(map(len, hashes_by_text))))
        )
        batch = pa.record_batch(
            {"doc_id": doc_ids, "line": pa.array(hashes, pa.binary())}
        )
        yield (batch.filter(predicate(hashes)) if predicate else batch).columns

    return map_texts(
        select_id_and_text(docs).dropna(), hash_lines, _TABLE_SCHEMAS["references"]
    )


def _drop_lines(texts: list[bytes], losses: pa.Array) -> Columns:
    cleaned_texts, dropped_counts = [], []
    for text, drop_hashes in zip(texts, losses.to_pylist(), strict=True):
        lines, drop_hashes = text.split(b"\n"), set(drop_hashes or ())
        retained_lines = [
            line
            for line in lines
            if xxhash.xxh3_128_digest(line.strip().lower()) not in drop_hashes
        ]
        cleaned_texts.append(b"\n".join(retained_lines))
        dropped_counts.append(len(lines) - len(retained_lines))
    return cleaned_texts, dropped_counts


def _count_docs_per_line(references: DataFrame) -> DataFrame:
    aggregations = F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper")
    return references.groupBy("line").agg(*aggregations)


def _assign_shards(lines: DataFrame, shards: int) -> DataFrame:
    """Add a `shard` column derived from the first four bytes of each line's hash."""
    hash_prefix = F.conv(F.hex(F.substring("line", 1, 4)), 16, 10).cast("long")
    return lines.withColumn("shard", hash_prefix % shards)


def _split_line_hashes(lines: list[bytes]) -> np.ndarray:
    """Split each hash into its shard prefix (first four bytes) and filter key (last eight)."""
    return np.frombuffer(
        b"".join(lines), [("leading", ">u4"), ("", "V4"), ("key", "<u8")]
    )


def _build_filters(lines: DataFrame) -> DataFrame:
    def build_shard_filter(shard: pa.Table) -> pa.Table:
        shard_filter = CuckooFilter.of(
            np.sort(_split_line_hashes(shard["line"].to_pylist())["key"])
        )
        return pa.table(
            {"shard": shard["shard"][:1], "slots": [shard_filter.to_bytes()]}
        )

    return (
        lines.select("shard", "line")
        .groupBy("shard")
        .applyInArrow(build_shard_filter, _TABLE_SCHEMAS["filters"])
    )


def _update_filter(stored: pa.Table, edits: pa.Table) -> pa.Table:
    """Apply edits to a shard's filter. Null `slots` mean it must be rebuilt from the counts."""
    if not edits.num_rows:
        return stored
    keys = _split_line_hashes(edits["line"].to_pylist())["key"]
    is_insert = edits["enters"].to_numpy()
    slots = None
    if stored.num_rows:
        shard_filter = CuckooFilter(stored["slots"][0].as_py())
        shard_filter.remove(keys[~is_insert])
        with suppress(FilterFullError):
            shard_filter.add(keys[is_insert])
            slots = shard_filter.to_bytes()
    return pa.table(
        {"shard": edits["shard"][:1], "slots": pa.array([slots], pa.binary())}
    )


def _probe_filters(
    filters: dict[int, CuckooFilter], shards: int, lines: list[bytes]
) -> np.ndarray:
    hash_parts = _split_line_hashes(lines)
    shard_ids = hash_parts["leading"] % shards
    order = stable_argsort(shard_ids)
    is_candidate = np.zeros(len(lines), bool)
    for start, end in pairwise(run_offsets(shard_ids[order])):
        indices = order[start:end]
        if shard_filter := filters.get(shard_ids[indices[0]]):
            is_candidate[indices] = shard_filter.contains(hash_parts["key"][indices])
    return is_candidate


def _probe_partition(
    batches: Iterator[pa.RecordBatch], shards: int
) -> Iterator[Columns]:
    """Yield the lines that match their filter. Input must be sorted by shard, filter row first."""
    filters = {}
    for batch in batches:
        filter_rows = iter_rows([batch.select(["shard", "slots"]).drop_null()])
        filters = dict(list(filters.items())[-1:])
        filters |= {shard: CuckooFilter(slots) for shard, slots in filter_rows}
        lines = batch["line"].drop_null()
        yield [lines.filter(_probe_filters(filters, shards, lines.to_pylist()))]
