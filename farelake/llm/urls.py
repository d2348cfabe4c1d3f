"""Allow or block URLs by rule, falling back to a host and path classifier if no rule matches."""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.frames import (
    temp_column_name,
    materialize_with_metrics,
    with_struct_fields,
)
from farelake.sources.scratch import create_scratch_dir

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlClassifier:
    """Logistic regression on hashed character n-grams, with host and path hashed separately.

    Unless the training data has both classes, `model` is None and every URL scores `base_rate`.
    """

    gram_sizes: Sequence[int]
    base_rate: float
    model: PipelineModel | None

    def score(self, urls: DataFrame) -> DataFrame:
        """Add `block_score`, the predicted block probability, to rows with `host` and `path`."""
        if self.model is None:
            return urls.withColumn("block_score", F.lit(self.base_rate))
        model_input = urls.select(
            F.struct("*").alias("row"), _url_ngrams(self.gram_sizes).alias("grams")
        )
        temp_col = temp_column_name()
        probabilities = vector_to_array("probability").alias(temp_col)
        scored = self.model.transform(model_input).select("row.*", probabilities)
        return scored.withColumn("block_score", F.col(temp_col)[1]).drop(temp_col)


def split_urls(df: DataFrame) -> DataFrame:
    """Add `host` and `path` parsed from `url`; both are empty if it is null or lacks `://`.

    The host runs from the first `://` to the next `/`, `?` or `#`, with ASCII letters lowercased.
    The path runs from there to the next `?` or `#`.
    """
    url = F.coalesce("url", F.lit(""))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    host = F.translate(host, ascii_uppercase, ascii_lowercase)
    return df.withColumns({"host": host, "path": path})


def apply_url_rules(df: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add `host`, `path`, and the longest matching `rule` and its `verdict` (null if none match).

    Ties go to the rule listed first. The rules compile to a single expression, so this is intended
    for a small, manually maintained list.
    """
    cases = []
    for verdict, host, path in sorted(
        rules, key=lambda rule: -len(rule.host + rule.path)
    ):
        host_matches = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        result = F.struct(
            F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")
        )
        cases.append(F.when(host_matches & F.col("path").startswith(path), result))
    no_match = F.lit(None).cast("struct<rule: string, verdict: string>")
    return with_struct_fields(split_urls(df), F.coalesce(*cases, no_match))


def train_url_classifier(
    labelled: DataFrame,
    max_examples: int = 20_000,
    gram_sizes: Sequence[int] = (3, 4, 5),
    num_features: int = 2**16,
    reg_param: float = 1e-3,
) -> UrlClassifier:
    """Train a classifier on `url` and `verdict`, skipping nulls and unrecognized verdicts.

    Uses at most `max_examples` distinct rows, sampled deterministically by hash.
    """
    valid = (
        labelled.select("url", "verdict")
        .dropna()
        .filter(F.col("verdict").isin(ALLOW, BLOCK))
    )
    sampled = (
        valid.distinct()
        .orderBy(F.xxhash64("url"), "url", "verdict")
        .limit(max_examples)
    )
    label = (F.col("verdict") == BLOCK).cast("double").alias("label")
    examples, metrics = materialize_with_metrics(
        sampled.select("url", label), base_rate=F.avg("label")
    )
    if metrics.base_rate in (None, 0, 1):
        return UrlClassifier(gram_sizes, metrics.base_rate or 0.0, None)

    hashing_tf = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=num_features, binary=True
    )
    features = hashing_tf.transform(
        split_urls(examples).withColumn("grams", _url_ngrams(gram_sizes))
    )
    regression = LogisticRegression(
        regParam=reg_param, standardization=False, maxIter=30
    )
    # Save and reload the model so its training summary and session aren't serialized to every task.
    model_path = f"{create_scratch_dir(labelled.sparkSession, 'model')}/urls"
    regression.fit(features).save(model_path)
    model = PipelineModel([hashing_tf, LogisticRegressionModel.load(model_path)])
    return UrlClassifier(gram_sizes, metrics.base_rate, model)


def classify_urls(
    df: DataFrame,
    rules: Sequence[UrlRule],
    classifier: UrlClassifier,
    threshold: float = 0.5,
) -> DataFrame:
    """Add the `apply_url_rules` columns and `block_score`, and assign a verdict to every row.

    If no rule matches, a URL is blocked when its score exceeds `threshold`. Each row is classified
    by its own full `url`; a null or malformed URL is treated as an empty host and path.
    """
    predicted_verdict = F.when(F.col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    scored = classifier.score(apply_url_rules(df, rules))
    return scored.withColumn("verdict", F.coalesce("verdict", predicted_verdict))


def _url_ngrams(sizes: Sequence[int]) -> Column:
    """Build host and path character n-grams with boundary markers, prefixed by column name."""

    def extract_ngrams(col_name: str, size: int) -> Column:
        padded = F.concat(F.lit("^"), col_name, F.lit("$"))
        ngrams = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{size}}}))."), 1)
        return F.transform(ngrams, lambda ngram: F.concat(F.lit(col_name), ngram))

    return F.concat(
        *(
            extract_ngrams(col_name, size)
            for col_name in ("host", "path")
            for size in sizes
        )
    )
