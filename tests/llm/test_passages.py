"""Tests comparing repeated passage removal with a brute-force reference."""

import random

import pyarrow as pa
import pytest

from farelake.llm import passages
from farelake.llm.passages import find_repeated_passages, remove_repeated_passages
from tests.llm.support import (
    assert_preserves_conflicting_columns,
    documents,
    with_conflicting_columns,
    disable_broadcast_joins,
    generate_words,
)
from tests.support import values


def get_remaining_words(texts, window):
    """Yield each word list without n-grams seen in earlier ones. `texts` must be in ID order."""
    seen = set()
    for words in texts:
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        starts = [i for i, ngram in enumerate(ngrams) if ngram in seen]
        removed = {start + offset for start in starts for offset in range(window)}
        seen.update(ngrams)
        yield [word for i, word in enumerate(words) if i not in removed]


def generate_overlapping_texts(seed, vocab_size):
    """Generate word lists that mix random words with overlapping passages from one another."""
    rng = random.Random(seed)
    texts = [generate_words(seed, 400, vocab_size)]
    for text_index in range(120):
        words = []
        for segment_index in range(rng.randrange(5)):
            source = rng.choice(texts)
            start = rng.randint(0, len(source))
            words += source[start : start + rng.choice([12, 13, 14, 70, 200])]
            words += generate_words(
                f"{text_index} {segment_index}", rng.randrange(20), vocab_size
            )
        texts.append(words)
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("window", "vocabulary"), [(13, 10_000), (13, 2), (3, 20), (1, 3000)]
)
def test_passage_removal_matches_brute_force(spark, window, vocabulary):
    texts = generate_overlapping_texts(window, vocabulary)
    docs = documents(
        spark, [((i - 60) * 2**56, words) for i, words in enumerate(texts)]
    )
    cleaned_rows = remove_repeated_passages(docs, window).orderBy("doc_id").collect()
    for row, words, expected in zip(
        cleaned_rows, texts, get_remaining_words(texts, window), strict=True
    ):
        assert row.text.split() == expected
        assert (row.n_words, row.n_removed) == (len(words), len(words) - len(expected))


def test_each_repeated_passage_references_an_earlier_document_containing_it(spark):
    texts = generate_overlapping_texts(0, 10_000)
    occurrences = find_repeated_passages(documents(spark, texts)).collect()
    assert max(row.end - row.start for row in occurrences) > 50
    for row in occurrences:
        passage = texts[row.doc_id][row.start : row.end]
        _, unmatched_words = get_remaining_words([texts[row.source_id], passage], 13)
        assert row.source_id < row.doc_id and unmatched_words == []


def test_fingerprints_are_deduplicated_within_a_block():
    search = passages._PassageSearch(13, buckets=4, shards=8)
    text = " ".join(generate_words(0, 112)).encode()
    batch = pa.record_batch({"doc_id": range(500)})
    *_, (_, _, _, widths, records) = search.fingerprint_block(batch, [text] * 500)
    assert sum(map(len, records.to_pylist())) == 100 * sum(widths[0].as_py())


def test_passage_removal_handles_edge_cases(spark):
    long_doc = generate_words(0, 200_000)
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "x\ta\nb  c\n\ny "),
        (2, "a b"),
        (None, "a b c"),
    ]
    rows += [
        (3, None),
        (4, ""),
        (5, "A b c"),
        (6, "a b c"),
        (7, long_doc),
        (8, ["new", *long_doc, "end"]),
    ]
    with disable_broadcast_joins(spark):
        docs = with_conflicting_columns(documents(spark, rows), "n_words", "removed")
        cleaned_df = remove_repeated_passages(docs, window=3).filter("NOT doc_id <=> 7")
        assert values(cleaned_df, "doc_id", "text", "n_words", "removed") == [
            (None, "a b c", 3, []),
            (1, "a b c", 3, []),
            (1, "a b c", 3, []),
            (2, "a b", 2, []),
            (2, "x\n\ny ", 5, [(1, 4)]),
            (3, None, 0, []),
            (4, "", 0, []),
            (5, "A b c", 3, []),
            (6, "", 3, [(0, 3)]),
            (8, "new end", 200_002, [(1, 200_001)]),
        ]
        assert_preserves_conflicting_columns(cleaned_df.collect())
