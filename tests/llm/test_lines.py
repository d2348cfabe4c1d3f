"""Tests for cuckoo filters and for incremental line deduplication against brute force."""

import random
from collections import defaultdict

import numpy as np
import pytest

from farelake.llm.cuckoo import CuckooFilter, FilterFullError
from farelake.llm.lines import LineIndex, CommonLineRule, remove_common_lines
from tests.llm.support import (
    assert_preserves_conflicting_columns,
    documents,
    with_conflicting_columns,
    disable_broadcast_joins,
)
from tests.support import values

RULE = CommonLineRule(min_chars=6, min_docs=3)


def test_cuckoo_filter_has_no_false_negatives_and_few_false_positives():
    keys = np.arange(220_000, dtype=np.uint64)
    cuckoo_filter = CuckooFilter.of(keys[:12_000])
    cuckoo_filter.add(keys[12_000:15_000])
    cuckoo_filter.remove(keys[:5000])
    matches = CuckooFilter(cuckoo_filter.to_bytes()).contains(keys)
    assert matches[5000:15_000].all() and matches.sum() - 10_000 < 210_000 / 8000
    with pytest.raises(FilterFullError):
        cuckoo_filter.add(keys[15_000:])


def clean_texts(texts):
    """Deduplicate common lines by brute force and return sorted (doc_id, text) pairs."""
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in texts.items():
        for line in text.split("\n"):
            doc_ids_by_line[line.strip().lower()].add(doc_id)

    def should_keep(line, doc_id):
        key = line.strip().lower()
        is_common = (
            len(key) >= RULE.min_chars and len(doc_ids_by_line[key]) >= RULE.min_docs
        )
        return not is_common or doc_id == max(doc_ids_by_line[key])

    return [
        (
            doc_id,
            "\n".join(line for line in text.split("\n") if should_keep(line, doc_id)),
        )
        for doc_id, text in sorted(texts.items())
    ]


def assert_index_matches_texts(spark, index, texts):
    """Assert that cleaning matches brute force and the filters have one entry per common line."""
    assert values(
        index.clean(documents(spark, texts.items())), "doc_id", "text"
    ) == clean_texts(texts)
    slots = np.frombuffer(b"".join(values(index.filters, "slots")), "<u2")
    assert (
        np.count_nonzero(slots)
        == index.counts.filter(f"n_docs >= {RULE.min_docs}").count()
    )


def test_incremental_inserts_and_deletes_match_full_rebuild(spark, tmp_path):
    rng = random.Random(0)
    line_pool = [
        template.format(i)
        for i in range(300)
        for template in ("line {}", " LINE {}\r", "s{}")
    ]
    texts = {doc_id: "\n".join(rng.choices(line_pool, k=20)) for doc_id in range(90)}

    def select_texts(doc_ids):
        return {doc_id: texts[doc_id] for doc_id in doc_ids}

    initial_index = LineIndex.of(
        documents(spark, select_texts(range(30, 50)).items()), RULE, shards=3
    )
    after_insert = initial_index.insert(documents(spark, texts.items()))
    assert_index_matches_texts(spark, after_insert, texts)

    after_insert.save(str(tmp_path))
    loaded_index = LineIndex.load(spark, str(tmp_path))
    after_delete = loaded_index.delete(spark.range(80, 200).toDF("doc_id"))
    with disable_broadcast_joins(spark):
        assert_index_matches_texts(spark, after_delete, select_texts(range(80)))
    after_reinsert = after_delete.insert(documents(spark, select_texts([85]).items()))
    assert_index_matches_texts(spark, after_reinsert, select_texts([*range(80), 85]))

    reverted_index = loaded_index.delete(
        spark.range(90).toDF("doc_id").filter("doc_id NOT BETWEEN 30 AND 49")
    )
    assert values(reverted_index.counts) == values(initial_index.counts)
    assert values(reverted_index.references) == values(initial_index.references)
    assert_index_matches_texts(spark, reverted_index, select_texts(range(30, 50)))


def test_index_supports_empty_build_and_deleting_all_documents(spark):
    texts = dict.fromkeys(range(3), "a common line")
    docs = documents(spark, texts.items())
    index = LineIndex.of(docs.limit(0), RULE).insert(docs)
    assert_index_matches_texts(spark, index, texts)
    assert values(index.delete(docs).clean(docs), "n_dropped") == [0, 0, 0]


def test_remove_common_lines_handles_edge_cases_and_threshold_boundaries(spark):
    common = "é" * 40
    short = "é" * 39
    rare = "r" * 40
    rows = [(1, f"{common}\n{short}\n{rare}\n")] * 2 + [(None, f"{common}\n{rare}")]
    rows += [(doc_id, f"{short}\n\t{common} \n{rare}") for doc_id in (2, 3, 4)] + [
        (2, "other")
    ]
    rows += [
        (5, None),
        (6, ""),
        (7, f"{common}\n" * 100_000 + short),
        (8, f"{common}\n{common}"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "n_lines")
    cleaned_df = remove_common_lines(docs)
    assert values(cleaned_df, "doc_id", "text", "n_lines", "n_dropped") == [
        (None, f"{common}\n{rare}", 2, 0),
        *[(1, f"{short}\n{rare}\n", 4, 1)] * 2,
        (2, "other", 1, 0),
        *((doc_id, f"{short}\n{rare}", 3, 1) for doc_id in (2, 3, 4)),
        (5, None, 1, 0),
        (6, "", 1, 0),
        (7, short, 100_001, 100_000),
        (8, f"{common}\n{common}", 2, 0),
    ]
    assert_preserves_conflicting_columns(cleaned_df.collect())
