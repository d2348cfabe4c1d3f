"""Test text metrics, prior fitting and host filtering. All hosts and texts are synthetic."""

import numpy as np
import pytest

from farelake.llm.host_rules import fit_prior, evaluate_documents, compute_text_metrics
from tests.llm.support import (
    documents,
    with_conflicting_columns,
    disable_broadcast_joins,
    generate_words,
)
from tests.support import values

HOST_DOCUMENTS_SCHEMA = "doc_id long, source string, text string"
CLEAN_TEXT = " ".join(generate_words(0, 60))
NOISY_TEXT = " ### ".join(generate_words(0, 60))


def test_text_metrics_match_manual_counts(spark):
    metrics_df = compute_text_metrics(
        documents(spark, ["é b c\n \né b c\n \né b c \n$x|\n"])
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_lines",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert values(metrics_df, *metric_columns) == [(10, 12, 2, 4, 1, 9)]


def test_fit_prior_is_robust_to_a_dominant_host(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 60, 4000)
    failure_counts = rng.binomial(doc_counts, rng.beta(2, 8, 4000))
    hosts = [
        *zip(doc_counts.tolist(), failure_counts.tolist(), strict=True),
        (10**9, 10**9),
    ]
    prior = fit_prior(spark.createDataFrame(hosts, "n_docs long, n_failed long"))
    assert prior.mean == pytest.approx(0.2, abs=0.01) and prior.weight == pytest.approx(
        10, rel=0.2
    )


def test_blocks_failing_host_only_with_sufficient_sample_size(spark):
    counts_by_host = {"spam": (10, 90), "tiny": (0, 1), "even": (50, 50)}
    counts_by_host |= {f"fine{i}": (45 + i % 3, 5 - i % 3) for i in range(30)}
    rows = [
        (0, host, text)
        for host, (num_clean, num_noisy) in counts_by_host.items()
        for text in [CLEAN_TEXT] * num_clean + [NOISY_TEXT] * num_noisy
    ]
    with disable_broadcast_joins(spark):
        results = evaluate_documents(
            spark.createDataFrame(rows, HOST_DOCUMENTS_SCHEMA), "source"
        ).collect()
    assert [row.host for row in results if not row.kept] == ["spam"] * 100
    failure_rates = {row.host: row.host_failure_rate for row in results}
    assert (
        0.1
        < failure_rates["tiny"]
        < failure_rates["even"]
        < 0.5
        < failure_rates["spam"]
        < 0.9
    )


def test_evaluation_handles_edge_case_rows_and_boundary_values(spark):
    half_repeated = " ".join(["x"] * 30 + generate_words(0, 30))
    texts = [
        None,
        "",
        " ".join(generate_words(0, 49)),
        " ".join(generate_words(0, 50)),
        half_repeated,
    ]
    texts += [f"x {half_repeated}", " ".join(generate_words(0, 200_000))]
    rows = [(i, None, text) for i, text in enumerate(texts)] + [
        (None, "only", CLEAN_TEXT)
    ] * 2
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, HOST_DOCUMENTS_SCHEMA), "host", "kept", "n_words"
    )
    assert values(
        evaluate_documents(docs_df, "source"), "doc_id", "n_words", "kept"
    ) == [
        *[(None, 60, True)] * 2,
        (0, 0, False),
        (1, 0, False),
        (2, 49, False),
        (3, 50, True),
        (4, 60, True),
        (5, 61, False),
        (6, 200_000, True),
    ]
