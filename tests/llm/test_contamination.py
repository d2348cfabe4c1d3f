"""Test suffix arrays and benchmark matching against brute-force implementations."""

import random
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelake.llm.contamination import (
    OverlapRule,
    longest_matches,
    measure_contamination,
    remove_contaminated,
)
from farelake.llm.suffix_array import Queries, SuffixArray
from farelake.llm.words import TokenizedTexts
from tests.llm.support import (
    assert_preserves_conflicting_columns,
    documents,
    with_conflicting_columns,
    generate_words,
)
from tests.support import values

# Sized to produce multiple shards and multiple blocks of benchmark items.
SMALL_SHARD_RULE = OverlapRule(window=4, shard_bytes=600, block_bytes=250)


def as_words(texts):
    return TokenizedTexts.of([" ".join(text).encode() for text in texts])


def get_suffixes(texts):
    return {
        (i, start): tokens[start:]
        for i, tokens in enumerate(texts)
        for start in range(len(tokens))
    }


def benchmark(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("ab", max_size=40), min_size=1),
    st.lists(st.text("aabbc", max_size=20)),
)
def test_suffix_array_finds_all_longest_match_positions(texts, queries):
    shard = SuffixArray(as_words(texts))
    query_batch = Queries.of(as_words(queries + texts[:1]))
    matches = shard.longest_matches(shard.rank(query_batch), query_batch.remaining)
    for query, length, low, high in zip(
        get_suffixes(queries + texts[:1]).values(), *matches
    ):
        prefix_lengths = {
            pos: len(commonprefix([query, suffix]))
            for pos, suffix in get_suffixes(texts).items()
        }
        assert length == max(prefix_lengths.values(), default=0)
        positions = set(zip(*shard.locate(shard.places[low:high]), strict=True))
        assert not length or positions == {
            pos for pos, size in prefix_lengths.items() if size == length
        }


@pytest.fixture
def texts_and_items():
    rng = random.Random(0)
    items = [generate_words(f"item {i}", rng.randrange(2, 20), 7) for i in range(14)]
    texts = [generate_words(i, rng.randrange(90), 9) for i in range(60)]
    return texts + [tokens + item[1:] for tokens, item in zip(texts, items)], items


def test_contamination_report_matches_brute_force(spark, texts_and_items):
    texts, items = texts_and_items
    expected = []
    for doc_id, tokens in enumerate(texts):
        hits = [
            (str(item_id), start + offset)
            for (item_id, _), item_suffix in get_suffixes(items).items()
            for size in [min(4, len(items[item_id]))]
            for start in range(len(tokens))
            if len(item_suffix) >= size
            and tokens[start : start + size] == item_suffix[:size]
            for offset in range(size)
        ]
        positions = sorted({pos for _, pos in hits})
        item_ids = sorted({item for item, _ in hits})
        expected.append(
            (
                doc_id,
                len(tokens),
                positions,
                item_ids,
                20 * len(positions) >= max(len(tokens), 1),
            )
        )
    report_df = measure_contamination(
        documents(spark, texts), benchmark(spark, items), SMALL_SHARD_RULE
    )
    assert values(report_df) == expected


def test_longest_matches_across_shards_equal_brute_force(spark, texts_and_items):
    texts, items = texts_and_items
    expected = []
    corpus_suffixes = get_suffixes(texts).items()
    for (item_id, item_start), item_suffix in get_suffixes(items).items():
        neg_length, pos = min(
            (-len(commonprefix([item_suffix, suffix])), pos)
            for pos, suffix in corpus_suffixes
        )
        if -neg_length >= min(4, len(items[item_id])):
            expected.append((str(item_id), item_start, -neg_length, *pos))
    matches_df = longest_matches(
        documents(spark, texts), benchmark(spark, items), SMALL_SHARD_RULE
    )
    assert values(matches_df) == sorted(expected)


def test_decontamination_handles_edge_case_rows(spark):
    long_text = generate_words(0, 200_000)
    items = [
        (1, "Café, 2+2?"),
        (1, "Café, 2+2?"),
        (None, "nameless"),
        (2, None),
        (3, "?!"),
    ]
    items = benchmark(spark, [*items, (4, long_text[-20_000:])])
    rows = [
        (1, None),
        (2, ""),
        (3, "CAFé 2 2"),
        (3, "CAFÉ 2 2"),
        (None, "nameless"),
        (None, "ok"),
    ]
    rows += [
        (4, ["nameless", *generate_words(1, 19)]),
        (5, ["nameless", *generate_words(1, 20)]),
    ] * 2 + [(6, long_text)]
    docs_df = with_conflicting_columns(documents(spark, rows), "contaminated")
    report_df = measure_contamination(
        docs_df, with_conflicting_columns(items, "doc_id")
    )
    assert values(
        report_df.selectExpr("doc_id", "size(hit_words)", "item_ids", "contaminated")
    ) == [
        (None, 0, [], False),
        (None, 1, [], True),
        (1, 0, [], False),
        (2, 0, [], False),
        (3, 0, [], False),
        (3, 3, ["1"], True),
        *[(4, 1, [], True)] * 2,
        *[(5, 1, [], False)] * 2,
        (6, 20_000, ["4"], True),
    ]
    clean_df = remove_contaminated(docs_df, items)
    assert clean_df.columns == docs_df.columns and values(clean_df, "doc_id") == [
        None,
        1,
        2,
        3,
        5,
        5,
    ]
    assert_preserves_conflicting_columns(clean_df.collect())
    assert remove_contaminated(docs_df, items.limit(0)).count() == len(rows)
