"""Document-level quality rules, and blocking of hosts whose documents often fail them.

Each host's failure rate is shrunk toward the mean across hosts using an empirical Bayes beta prior.
A few bad documents won't block a small host, but a high failure rate over many documents will.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.columns import any_of, as_column
from farelake.llm.arrays import (
    coverage_mask,
    hash_integers,
    segment_sums,
    find_duplicate_indices,
)
from farelake.llm.frames import store, with_struct_fields
from farelake.llm.tasks import Columns, make_text_udf
from farelake.llm.words import WHITESPACE, TokenizedTexts
from farelake.operators.joins import Lookup

_SYMBOLS = b"#*$%&|<>"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_PHRASE_WORDS = 3
_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

# Lower and upper bounds on the prior's effective sample size, in documents.
_PRIOR_WEIGHTS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityThresholds:
    """The first two thresholds are the base rules, which drop a document regardless of its host.

    The next two only count against the host, which is blocked above `max_host_failure_rate`.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    max_symbols_per_100_words: int = 10
    max_repeated_lines_percent: int = 30
    max_host_failure_rate: float = 0.5

    def failures(self) -> dict[str, Column]:
        """Return each rule's failure condition as an expression over the text metrics."""
        n_words = F.col("n_words")
        n_lines = F.col("n_lines")
        return {
            "too_short": n_words < self.min_words,
            "repetitive": F.col("n_repeat_words") * 100
            > n_words * self.max_repeated_percent,
            "symbols": F.col("n_symbols") * 100
            > n_words * self.max_symbols_per_100_words,
            "repeated_lines": F.col("n_dup_lines") * 100
            > n_lines * self.max_repeated_lines_percent,
        }


class BetaPrior(NamedTuple):
    """The prior mean of a host's failure rate, and its effective sample size in documents."""

    mean: float
    weight: float


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Add the metrics used by the rules, computed on the full text. All are 0 for null text.

    Words are split on ASCII whitespace, and `word_chars` counts their code points. `n_lines` counts
    non-blank lines, and `n_dup_lines` those that duplicate an earlier line. `n_repeat_words` counts
    words covered by a word trigram that occurs more than once in the text.
    """
    return with_struct_fields(
        docs,
        make_text_udf(_compute_batch_metrics, f"{_METRICS_SCHEMA}, n_lines long")(
            "text"
        ),
    )


def evaluate_hosts(
    metrics_df: DataFrame, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return each host's document count, failures by rule, smoothed rate and blocked flag."""
    failures = limits.failures()
    host_stats = store(
        metrics_df.dropna(subset="host")
        .groupBy("host")
        .agg(
            F.count("*").alias("n_docs"),
            F.count_if(any_of(failures.values())).alias("n_failed"),
            *(
                F.count_if(condition).alias(f"failed_{rule}")
                for rule, condition in failures.items()
            ),
        )
    )
    prior = fit_prior(host_stats)
    rate = (F.col("n_failed") + prior.mean * prior.weight) / (
        F.col("n_docs") + prior.weight
    )
    return host_stats.withColumns(
        {"host_failure_rate": rate, "host_blocked": rate > limits.max_host_failure_rate}
    )


def fit_prior(host_stats: DataFrame) -> BetaPrior:
    """Estimate the prior from each host's `n_docs` and `n_failed` by the method of moments.

    Hosts are weighted equally so that a large host cannot dominate the prior. Sampling variance is
    subtracted from the variance between host rates; the less that remains, the stronger the prior.
    """
    rate = F.col("n_failed") / F.col("n_docs")
    moments = host_stats.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("n_docs"))
    ).first()
    mean, variance, mean_inverse_size = (moment or 0.0 for moment in moments)
    min_weight, max_weight = _PRIOR_WEIGHTS
    excess_variance = variance - mean * (1 - mean) * mean_inverse_size
    if excess_variance <= 0 or mean_inverse_size == 1:
        return BetaPrior(mean, max_weight)
    weight = mean * (1 - mean) * (1 - mean_inverse_size) / excess_variance - 1
    return BetaPrior(mean, min(max(weight, min_weight), max_weight))


def evaluate_documents(
    docs: DataFrame, host: Column | str, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return each row's `doc_id`, text metrics, `base_failed`, host evaluation and `kept`.

    A row is kept if it passes the base rules and its host isn't blocked. Null and empty texts fail
    as too short. Only the base rules apply to rows with a null host. Every row is counted, even if
    its id is null or duplicated. Values equal to a threshold pass. Texts are scanned once and never
    shuffled.
    """
    df = docs.select("doc_id", as_column(host).alias("host"), "text")
    metrics_df = store(compute_text_metrics(df).drop("text"))
    host_results = evaluate_hosts(metrics_df, limits).select(
        "host", "host_failure_rate", "host_blocked"
    )
    failures = limits.failures()
    base_failed = failures["too_short"] | failures["repetitive"]
    joined = (
        Lookup(host_results).attach(metrics_df, ["host"]).fillna(False, "host_blocked")
    )
    return joined.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & ~F.col("host_blocked")}
    )


def _compute_batch_metrics(texts: list[bytes]) -> Columns:
    words = TokenizedTexts.of(texts)
    ngram_hashes, ngram_starts, ngram_counts = words.windows(_PHRASE_WORDS)
    repeat_starts = ngram_starts[
        find_duplicate_indices(
            ngram_hashes + np.repeat(hash_integers(np.arange(len(texts))), ngram_counts)
        )
    ]
    is_repeated = coverage_mask(
        repeat_starts, repeat_starts + _PHRASE_WORDS, len(words.starts)
    )
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    return (
        words.counts,
        [len(text.translate(None, WHITESPACE + _CONTINUATION_BYTES)) for text in texts],
        [len(text) - len(text.translate(None, _SYMBOLS)) for text in texts],
        [len(lines) - len(set(lines)) for lines in lines_per_text],
        segment_sums(is_repeated, words.bounds),
        list(map(len, lines_per_text)),
    )
