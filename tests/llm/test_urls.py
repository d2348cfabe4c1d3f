"""Tests for URL rules and the URL classifier. All URLs and verdicts are synthetic."""

import random

import pytest

from farelake.llm.queries import URL_RULES
from farelake.llm.urls import (
    UrlRule,
    apply_url_rules,
    classify_urls,
    train_url_classifier,
)
from tests.llm.support import (
    assert_preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import values

LABELLED_SCHEMA = "url string, verdict string"


def examples(seed, num_pairs):
    """Yield labelled URLs: blocked if a keyword is in the host, allowed if it is in the path."""
    rng = random.Random(seed)
    for _ in range(num_pairs):
        name = generate_text(rng.random(), 1)
        keyword = rng.choice(["casino", "pills"])
        yield f"https://{name}{keyword}.example/{rng.randrange(999)}", "block"
        yield f"https://{name}.example/{keyword}/{rng.randrange(999)}", "allow"


@pytest.fixture(scope="module")
def classifier(spark):
    invalid_rows = [
        (None, "block"),
        ("https://a.example/", None),
        ("https://a.example/", "maybe"),
    ]
    training_df = spark.createDataFrame(
        [*examples(0, 200), *invalid_rows], LABELLED_SCHEMA
    )
    return train_url_classifier(training_df, max_examples=150)


def test_applies_longest_rule_matching_host_or_parent_domain(spark):
    cases = [
        (
            "http://A.Example.ORG/es/1?x=/de/",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12#top",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://org/", "org", "/", "org/", "allow"),
        ("http://a.org?x=/", "a.org", "", None, None),
        ("http://a.org:80/", "a.org:80", "/", None, None),
        ("x://É.com/de/\n://b.org/", "É.com", "/de/\n://b.org/", "com/de/", "block"),
        ("http://a.com/fr", "a.com", "/fr", None, None),
        ("a.org/", "", "", None, None),
        (None, "", "", None, None),
    ]
    urls = spark.createDataFrame([case[:1] for case in cases], "url string")
    assert list(map(tuple, apply_url_rules(urls, URL_RULES).collect())) == cases


def test_first_rule_takes_precedence_on_equal_length(spark):
    rules = [UrlRule("block", "org", "/ab"), UrlRule("allow", "x.org", "/")]
    urls = spark.createDataFrame([("http://x.org/ab",)], "url string")
    assert values(apply_url_rules(urls, rules), "verdict") == ["block"]
    assert values(apply_url_rules(urls, rules[::-1]), "verdict") == ["allow"]


def test_classifies_unseen_urls_by_keyword_position(spark, classifier):
    unseen_df = spark.createDataFrame(
        list(examples(1, 100)), "url string, truth string"
    )
    assert (
        classify_urls(unseen_df, [], classifier).filter("verdict != truth").count() <= 2
    )


def test_rules_override_classifier_and_edge_cases_get_a_verdict(spark, classifier):
    urls = [
        None,
        "",
        "no scheme",
        *["https://casino.example/1"] * 2,
        "https://casino.example/2",
    ]
    urls.append("https://a.example/" + "long/" * 20_000)
    df = spark.createDataFrame([(url,) for url in urls], "url string")
    df = with_conflicting_columns(
        df, "host", "verdict", "grams", "probability", "prediction"
    )
    predictions = classify_urls(
        df, [UrlRule("allow", "example", "/2")], classifier
    ).collect()
    assert [row.verdict for row in predictions[3:6]] == ["block", "block", "allow"]
    assert len({(row.verdict, row.block_score) for row in predictions[:3]}) == 1
    assert {row.verdict for row in predictions} == {"allow", "block"}
    assert_preserves_conflicting_columns(predictions)


@pytest.mark.parametrize(
    ("labels", "verdict"), [([], "allow"), ([("x://a/", "block")], "block")]
)
def test_verdict_is_constant_with_fewer_than_two_training_classes(
    spark, labels, verdict
):
    constant_classifier = train_url_classifier(
        spark.createDataFrame(labels, LABELLED_SCHEMA)
    )
    urls = spark.createDataFrame([("x://b/",)], "url string")
    assert values(classify_urls(urls, [], constant_classifier), "verdict") == [verdict]
