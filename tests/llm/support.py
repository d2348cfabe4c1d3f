"""Small test corpora. All texts, URLs and labels are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from farelake.operators.joins import BROADCAST_SETTING
from farelake.session import changed_settings

# Column names that operators use internally, and one that needs quoting.
CONFLICTING_COLUMNS = [
    "found",
    "label",
    "version",
    "row",
    "lot",
    "line",
    "features",
    "_salt",
    "a.b",
]

SYLLABLES = {
    "aa": ["th", "an", "er", "ing", "ou", "st", "ly", "wh"],
    "bb": ["é", "eau", "que", "oi", "ç", "elle", "an", "ment"],
    "cc": ["ко", "на", "сть", "пр", "ый", "ли", "до", "ви"],
}


def generate_words(seed, num_words, vocab_size=100_000):
    """Generate seeded random words. Duplicates are rare if the vocabulary is large."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def generate_text(seed, num_words, language="aa"):
    """Generate text in one of three synthetic languages."""
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def documents(spark, rows):
    """Create a DataFrame from (id, text) pairs or auto-numbered texts. Texts may be word lists."""
    indexed_rows = [
        row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
    ]
    texts = [
        " ".join(text) if isinstance(text, list) else text for _, text in indexed_rows
    ]
    ids = pa.array([doc_id for doc_id, _ in indexed_rows], pa.int64())
    table = pa.table({"doc_id": ids, "text": pa.array(texts, pa.string())})
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(df, *output_columns):
    """Add columns whose names conflict with internal columns and the given output columns."""
    return df.withColumns(
        {name: F.lit("own") for name in [*CONFLICTING_COLUMNS, *output_columns]}
    )


def assert_preserves_conflicting_columns(rows):
    """Assert that collected rows still have the values set by `with_conflicting_columns`."""
    assert rows and {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {
        "own"
    }


def disable_broadcast_joins(spark):
    """Return a context manager that treats every table as too large to broadcast."""
    settings = {BROADCAST_SETTING: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
    return changed_settings(spark, settings)


def write_corpus(corpus_dir, texts=(), htmls=(), items=()):
    """Write the four corpus tables and return their directory path."""

    def write_table(name, id_column, num_rows, **columns):
        table = pa.table({id_column: pa.array(range(num_rows), pa.int64()), **columns})
        pq.write_table(table, Path(corpus_dir, f"{name}.parquet"))

    def to_string_array(values):
        return pa.array(list(values), pa.string())

    write_table(
        "documents",
        "doc_id",
        len(texts),
        text=to_string_array(texts),
        lang=to_string_array("aa" if i % 4 else None for i in range(len(texts))),
        source=to_string_array(
            f"s{i % 3}" if i % 5 else None for i in range(len(texts))
        ),
        n_chars=pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    )
    urls = (
        f"https://a.example.org/{'es' if i % 2 else 'fr'}/{i}"
        for i in range(len(htmls))
    )
    write_table(
        "pages",
        "page_id",
        len(htmls),
        url=to_string_array(urls),
        html=to_string_array(htmls),
    )
    write_table("benchmark", "item_id", len(items), text=to_string_array(items))
    quality = [(0, 1, None)[i % 3] for i in range(len(texts) // 2)]
    write_table("labels", "doc_id", len(quality), quality=pa.array(quality, pa.int32()))
    return str(corpus_dir)


def build_edge_case_corpus():
    """Build a corpus with nulls, blanks, duplicates, unusual whitespace and non-ASCII casing."""
    passage = generate_words("passage", 40)
    boilerplate = "Ünïcode notice that goes on for over forty characters"
    texts = [None, "", " \t\r\n\x0b\x0c", "one", "ONE", "É", "é"]
    texts += ["a\xa0b c\x85d \x1c \x00", "1 2 3"]
    texts += [" ".join(passage), "\n".join(passage) + "\n", " ".join(passage).upper()]
    texts += [
        " ".join(passage[:13]),
        " ".join(passage[5:17]),
        " ".join(passage[:-2] + ["x", "y"]),
    ]
    texts += [
        " ".join(generate_words(i, 60) + passage[i:20] + generate_words(-i, 5))
        for i in range(1, 10)
    ]
    texts += [
        f"{generate_text(i, 70)}\r\n {boilerplate}\t\n\n{boilerplate}\n# $ | <>"
        for i in range(6)
    ]
    texts += ["spam " * 200, "spam " * 90 + "eggs", "short item, hit!", "😀" * 50]
    large_html = "<p>é</p>" * 200
    htmls = [
        None,
        "",
        large_html,
        "small",
        large_html,
        "small",
        "x" * 999,
        "x" * 999,
        large_html,
        "\r\n\r\n",
    ]
    htmls += ["é" * 500, "é" * 500]
    items = [
        None,
        "",
        "...",
        "Short-item",
        " ".join(passage[3:22]),
        "eggs",
        *["ONE"] * 6,
    ]
    return {"texts": texts, "htmls": htmls, "items": items}
