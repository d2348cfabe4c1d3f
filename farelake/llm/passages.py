"""Remove passages duplicated from earlier documents, using Aho-Corasick automata.

1. Fingerprint every word window and group by fingerprint to find those that recur in a later
   document. The first document containing such a window is its owner.
2. Merge an owner's adjacent windows that always recur together into a passage. Partition the
   passages into shards and compile each shard into an automaton.
3. Stream documents through the automata in overlapping sections. Matching every section against
   every shard would be quadratic in corpus size, so step 1 also records each section's candidate
   shards; no other shard can match it.

The automata match the actual words, so a fingerprint collision never causes text to be removed.

Each block of documents is deduplicated locally before the shuffle, and emits each window only for
the first document that contains it. A passage shared by a third of the corpus therefore has an
owner in every block, and skews neither a bucket nor a shard.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.arrays import (
    hash_rows,
    hash_integers,
    segment_ids,
    concat_ranges,
    find_duplicate_indices,
    run_offsets,
)
from farelake.llm.frames import select_id_and_text, store, version_key, join_results
from farelake.llm.parcels import PACKED_RECORDS_SCHEMA, unpack_records, pack_records
from farelake.llm.tasks import (
    Columns,
    map_batches,
    map_buckets,
    map_texts,
    iter_rows,
    hash_repartition,
    num_tasks_for,
    make_text_udf,
)
from farelake.llm.words import TokenizedTexts

# Corpus bytes per locally deduplicated block and per bucket.
_BLOCK_BYTES = 2**21
_BUCKET_BYTES = 2**23

_SHARDS_PER_BUCKET = 32
_SECTION_WINDOWS = 64
_OWNED_WINDOWS_PER_SHARD = 4096
_ROWS_PER_BATCH = 10_000

# Combined with the bucket id, a fingerprint has up to 64 bits. The context hash only needs to
# distinguish adjacent windows.
_FINGERPRINT_MASK = 2**56 - 1
_CONTEXT_MASK = 2**40 - 1

# Matches a word with its leading whitespace, or the trailing whitespace of a text.
_SPACED_WORD_PATTERN = re.compile(rb"\s*\S+|\s+")

_REQUESTS_SCHEMA = "doc_id long, shard long, is_section boolean, start int, end int"
_EXCERPTS_SCHEMA = (
    "shard long, is_section boolean, doc_id long, version long, start int, words binary"
)
_OCCURRENCES_SCHEMA = "doc_id long, version long, start int, end int, source_id long"
_REMOVAL_SCHEMA = "text binary, n_words long, n_removed long, removed array<struct<start: int, end: int>>"


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, keep_spacing: bool = True
) -> DataFrame:
    """Remove every run of `window` consecutive words that also occurs under a smaller `doc_id`.

    Words are split on ASCII whitespace and compared exactly, always against the original input.
    `text` is replaced by the remaining words, with their original spacing if `keep_spacing` is set
    and single spaces otherwise. Adds `n_words` (before removal), `n_removed` and `removed`, the
    half-open ranges of removed words.

    Null text stays null and has no words. Texts shorter than a window lose no words, and texts of
    any length are searched in full. Rows with the same id are all returned and are not deduplicated
    against each other. Rows with a null id are neither deduplicated nor used as a source.
    """
    join_keys = {"doc_id": F.col("doc_id"), "version": version_key()["version"]}
    spans = F.sort_array(F.collect_set(F.array("start", "end"))).alias("spans")
    spans_by_doc = find_repeated_passages(docs, window).groupBy(*join_keys).agg(spans)
    remove_spans_udf = make_text_udf(
        partial(_remove_spans, keep_spacing=keep_spacing), _REMOVAL_SCHEMA
    )

    def build_result(matches: Column) -> Column:
        cleaned = remove_spans_udf("text", matches.spans)
        return cleaned.withField(
            "text", F.when(F.isnotnull("text"), cleaned.text.cast("string"))
        )

    return join_results(docs, spans_by_doc, join_keys, build_result)


def find_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Return the word ranges [`start`, `end`) made of windows that also occur in `source_id`.

    The source has a smaller id. Ranges may overlap, and together cover every window that occurs in
    an earlier document. `version` is a hash of the text they were found in.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    texts = select_id_and_text(docs).dropna()
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0]
    num_buckets = num_tasks_for(docs.sparkSession, total_bytes, _BUCKET_BYTES)
    search = _PassageSearch(window, num_buckets, num_buckets * _SHARDS_PER_BUCKET)

    fingerprints = map_texts(
        texts, search.fingerprint_block, PACKED_RECORDS_SCHEMA, _BLOCK_BYTES
    )
    candidates = map_buckets(
        fingerprints,
        F.col("bucket"),
        num_buckets,
        search.confirm_bucket,
        PACKED_RECORDS_SCHEMA,
    )
    requests = store(
        map_buckets(
            candidates,
            F.col("bucket"),
            num_buckets,
            search.list_requests,
            _REQUESTS_SCHEMA,
        )
    )

    request_list = F.collect_list(
        F.struct("shard", "is_section", "start", "end")
    ).alias("requests")
    candidate_docs = texts.join(
        requests.groupBy("doc_id").agg(request_list).hint("shuffle_hash"), "doc_id"
    )
    excerpts = map_texts(
        candidate_docs.withColumns(version_key()), search.cut_excerpts, _EXCERPTS_SCHEMA
    )
    by_shard = hash_repartition(excerpts, num_buckets, "shard").sortWithinPartitions(
        "shard", "is_section"
    )
    return store(map_batches(by_shard, _run_automata, _OCCURRENCES_SCHEMA))


@dataclass(frozen=True)
class _PassageSearch:
    """Pipeline stages that turn texts into each shard's passages and candidate sections."""

    window: int
    buckets: int
    shards: int

    def fingerprint_block(
        self, batch: pa.RecordBatch, texts: list[bytes]
    ) -> Iterator[Columns]:
        hashes, _, counts = TokenizedTexts.of(texts).windows(self.window)
        doc_ids, positions = np.repeat(
            batch["doc_id"].to_numpy(), counts
        ), concat_ranges(0, counts)
        candidates, duplicate_indices = self._recurrences(hashes, doc_ids, positions)
        yield from candidates
        hashes, doc_ids, positions = (
            np.delete(column, duplicate_indices)
            for column in (hashes, doc_ids, positions)
        )
        quotients = hashes // self.buckets
        yield pack_records(
            "windows",
            hashes - quotients * self.buckets,
            quotients & _FINGERPRINT_MASK,
            doc_ids,
            positions,
        )

    def confirm_bucket(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        yield batch.filter(pc.not_equal(batch["kind"], "windows")).columns
        candidates, _ = self._recurrences(*unpack_records(batch, "windows", 3))
        yield from candidates

    def _recurrences(
        self, hashes: np.ndarray, doc_ids: np.ndarray, positions: np.ndarray
    ) -> tuple[list[Columns], np.ndarray]:
        """Find windows that recur in later documents.

        Returns packed records for the owners and the later documents, along with the input indices
        of the later occurrences.

        A window's context hash covers its later occurrences, relative to its position in the owner.
        Adjacent windows with the same context hash recur together, within the same sections.
        """
        indices = find_duplicate_indices(hashes.view(np.uint64))
        doc_ids = doc_ids[indices]
        positions = positions[indices]
        bounds = run_offsets(hashes[indices])
        group_starts = bounds[:-1]
        group_ids = segment_ids(np.diff(bounds))

        owners = np.minimum.reduceat(doc_ids, group_starts)
        is_later = doc_ids > owners[group_ids]
        owner_positions = np.minimum.reduceat(
            np.where(is_later, 2**62, positions), group_starts
        )
        sections = positions // _SECTION_WINDOWS
        shards = self._shard_of(owners, owner_positions)[group_ids]
        alignments = (
            hash_rows(doc_ids, sections, shards, positions - owner_positions[group_ids])
            * is_later
        )
        context_hashes = np.add.reduceat(alignments, group_starts) & _CONTEXT_MASK
        is_repeated = np.logical_or.reduceat(is_later, group_starts)

        owner_records = self._to_documents(
            "owned",
            owners[is_repeated],
            context_hashes[is_repeated],
            owner_positions[is_repeated],
        )
        section_records = self._to_documents(
            "visits", doc_ids[is_later], sections[is_later], shards[is_later]
        )
        return [owner_records, section_records], indices[is_later]

    def list_requests(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        doc_ids, context_hashes, positions = _distinct_rows(
            *unpack_records(batch, "owned", 3)
        )
        bounds = run_offsets(
            doc_ids, context_hashes, positions - np.arange(len(positions))
        )
        owners = doc_ids[bounds[:-1]]
        starts = positions[bounds[:-1]]
        ends = starts + np.diff(bounds) + self.window - 1
        yield owners, self._shard_of(owners, starts), np.zeros(
            len(owners), bool
        ), starts, ends

        doc_ids, sections, shards = _distinct_rows(*unpack_records(batch, "visits", 3))
        starts = sections * _SECTION_WINDOWS
        ends = starts + _SECTION_WINDOWS + self.window - 1
        yield doc_ids, shards, np.ones(len(doc_ids), bool), starts, ends

    def cut_excerpts(
        self, batch: pa.RecordBatch, texts: list[bytes]
    ) -> Iterator[Columns]:
        """Extract the requested word ranges, padded with spaces so that only whole words match.

        A request joins to every row with its id, including rows whose text is too short for it.
        """
        words = [text.split() for text in texts]
        row_indices = pc.list_parent_indices(batch["requests"]).to_numpy()
        requests = batch["requests"].flatten()
        last_starts = np.array([len(doc_words) - self.window for doc_words in words])
        in_bounds = requests.field("start").to_numpy() <= last_starts[row_indices]
        row_indices, (shards, is_section, starts, ends) = (
            row_indices[in_bounds],
            requests.filter(in_bounds).flatten(),
        )
        ranges = zip(
            row_indices.tolist(), starts.to_pylist(), ends.to_pylist(), strict=True
        )
        excerpts = [
            b" %b " % b" ".join(words[row_index][start:end])
            for row_index, start, end in ranges
        ]
        doc_ids = batch["doc_id"].take(row_indices)
        versions = batch["version"].take(row_indices)
        yield shards, is_section, doc_ids, versions, starts, excerpts

    def _shard_of(self, owners: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return hash_rows(owners, positions // _OWNED_WINDOWS_PER_SHARD) % self.shards

    def _to_documents(
        self, kind: str, doc_ids: np.ndarray, *fields: np.ndarray
    ) -> Columns:
        return pack_records(
            kind, hash_integers(doc_ids) % self.buckets, doc_ids, *fields
        )


def _distinct_rows(*columns: np.ndarray) -> list[np.ndarray]:
    order = np.lexsort(columns[::-1])
    unique_indices = order[run_offsets(*(column[order] for column in columns))[:-1]]
    return [column[unique_indices] for column in columns]


def _run_automata(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    shards = groupby(iter_rows(batches), itemgetter(0))
    occurrences = (
        row for _, shard_rows in shards for row in _find_occurrences(shard_rows)
    )
    while rows := list(islice(occurrences, _ROWS_PER_BATCH)):
        yield list(zip(*rows, strict=True))


def _find_occurrences(shard_rows: Iterable[tuple]) -> Iterator[tuple[int, ...]]:
    """Match a shard's sections against an automaton of its passages. Passages must come first."""
    automaton = ahocorasick.Automaton()
    for _, is_section, doc_id, version, start, excerpt in shard_rows:
        words = excerpt.decode("latin-1")
        if not is_section:
            passage = doc_id, words.count(" ") - 1
            automaton.add_word(words, min(passage, automaton.get(words, passage)))
            continue
        if automaton.kind == ahocorasick.TRIE:
            automaton.make_automaton()
        spans_by_source = defaultdict(list)
        for last_byte, (source_id, length) in automaton.iter(words):
            if source_id < doc_id:
                end = start + words.count(" ", 0, last_byte)
                spans_by_source[source_id].append((end - length, end))
        for source_id, spans in spans_by_source.items():
            yield from (
                (doc_id, version, *span, source_id)
                for span in _merge_spans(sorted(spans))
            )


def _remove_spans(texts: list[bytes], spans: pa.Array, keep_spacing: bool) -> Columns:
    def clean_text(text: bytes, text_spans: list[list[int]] | None) -> tuple:
        words = text.split()
        removed = _merge_spans(text_spans or [])
        if keep_spacing:
            parts, separator = (
                _SPACED_WORD_PATTERN.findall(text) if removed else [text]
            ), b""
        else:
            parts, separator = words, b" "
        bounds = [0, *chain.from_iterable(removed), len(parts)]
        retained_parts = (
            parts[start:end]
            for start, end in zip(bounds[::2], bounds[1::2], strict=True)
        )
        cleaned = separator.join(chain.from_iterable(retained_parts))
        return cleaned, len(words), sum(end - start for start, end in removed), removed

    return list(zip(*map(clean_text, texts, spans.to_pylist()), strict=True))


def _merge_spans(sorted_spans: Iterable[Sequence[int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted_spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged
