"""A semi-supervised quality classifier, co-trained on a few labels and many unlabeled documents.

The content classifier uses the relative frequencies of hashed byte trigrams. The metadata
classifier uses only page-level features: metadata columns, size, layout and compression ratio.
In each round, both score every unlabeled document, and each one's most confident predictions become
pseudo-labels for the other. Held-out true labels are used to calibrate and combine the two.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from string import ascii_uppercase, digits, punctuation
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.columns import quoted
from farelake.llm.arrays import GOLDEN_RATIO
from farelake.llm.frames import store, with_struct_fields
from farelake.llm.logistic import LogisticModel, sigmoid
from farelake.llm.tasks import Columns, map_batches, make_text_udf
from farelake.llm.words import sliding_uint64_view
from farelake.operators.joins import Lookup

VIEWS = ("content", "metadata")

_VIEW_DTYPES = {"content": np.dtype("u1"), "metadata": np.dtype("<f2")}
_BYTE_CLASSES = [
    list(chars.encode()) for chars in (" ", ascii_uppercase, digits, punctuation)
]
_NUM_LAYOUT_FEATURES = 4 + len(_BYTE_CLASSES)
_SCORES_SCHEMA = "content_score double, metadata_score double, score double"

# Every Nth labeled document is held out for calibration.
_CALIBRATION_STEP = 4


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training settings. Training uses at most `max_labels` true labels, sampled by hash.

    In each round, a view pseudo-labels up to `picks_per_round` documents, in proportion to the
    class priors. Each must have a calibrated probability of at least `confidence`.
    """

    metadata_columns: Sequence[str] = ("source", "lang")
    content_buckets: int = 512
    metadata_buckets: int = 64
    max_labels: int = 10_000
    rounds: int = 3
    picks_per_round: int = 500
    confidence: float = 0.9
    penalty: float = 10.0

    def width(self, view: str) -> int:
        """Return the number of features in a view."""
        num_metadata_features = _NUM_LAYOUT_FEATURES + self.metadata_buckets
        return self.content_buckets if view == "content" else num_metadata_features


class QualityModel(NamedTuple):
    """A calibrated classifier per view, plus a stacked classifier that combines their log odds."""

    views: dict[str, LogisticModel]
    combination: LogisticModel

    @classmethod
    def fit(
        cls,
        train_sets: dict[str, pa.Table],
        holdout: pa.Table,
        options: CoTrainingConfig,
    ) -> Self:
        """Fit each view on its own training set and calibrate it with Platt scaling."""
        view_models = {}
        holdout_labels = holdout["label"].to_numpy()
        holdout_features = {
            view: _to_feature_matrix(holdout, view, options.width(view))
            for view in VIEWS
        }
        for view, train_set in train_sets.items():
            features = _to_feature_matrix(train_set, view, options.width(view))
            base_model = LogisticModel.fit(
                features, train_set["label"].to_numpy(), options.penalty
            )
            (slope,), intercept = LogisticModel.fit(
                base_model.log_odds(holdout_features[view])[:, None], holdout_labels
            )
            view_models[view] = LogisticModel(
                base_model.weights * slope, base_model.intercept * slope + intercept
            )
        logits = np.column_stack(
            [view_models[view].log_odds(holdout_features[view]) for view in VIEWS]
        )
        return cls(view_models, LogisticModel.fit(logits, holdout_labels))

    def score(self, features_df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return `passthrough_cols` and the per-view and combined probabilities of good quality."""

        def score_batch(batch: pa.RecordBatch) -> Columns:
            logits = [
                model.log_odds(_to_feature_matrix(batch, view, len(model.weights)))
                for view, model in self.views.items()
            ]
            combined = self.combination.log_odds(np.column_stack(logits))
            return *batch.select(passthrough_cols).columns, *map(
                sigmoid, [*logits, combined]
            )

        schema = (
            f"{features_df.select(*passthrough_cols).schema.toDDL()}, {_SCORES_SCHEMA}"
        )
        return map_batches(
            features_df.select(*passthrough_cols, *VIEWS),
            partial(map, score_batch),
            schema,
        )


def score_quality(
    docs: DataFrame, labels: DataFrame, options: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Return `doc_id`, `content_score`, `metadata_score`, `score` and `kept` for each row.

    `labels` has `doc_id` and `quality` (1 for good, 0 for bad). Ids with only null labels or with
    conflicting labels are treated as unlabeled. Every row is scored on its full text, even if its
    id is null or duplicated, and is kept if it scores at least 0.5. Null text is treated as empty,
    and null metadata as a separate category. With no labels, all scores are 0.5.
    """
    features_df = featurize_documents(docs, labels, options)
    model, _ = co_train(features_df, options)
    return model.score(features_df, "doc_id").withColumn("kept", F.col("score") >= 0.5)


def featurize_documents(
    docs: DataFrame, labels: DataFrame, options: CoTrainingConfig
) -> DataFrame:
    """Materialize both feature views of each row, with its `label`, unique `row` and text hash."""
    tags = [F.xxhash64(F.lit(name), quoted(name)) for name in options.metadata_columns]
    tags = F.array(*(F.pmod(tag, F.lit(options.metadata_buckets)) for tag in tags))
    features_udf = make_text_udf(
        partial(_extract_features, options=options), "content binary, metadata binary"
    )
    df = docs.select(
        F.col("doc_id").cast("long"), "text", tags.cast("array<int>").alias("tags")
    )
    df = df.withColumn("text_hash", F.xxhash64("text"))
    features_df = with_struct_fields(df, features_udf("text", "tags"))

    label = (F.col("quality").cast("double") > 0).cast("int")
    consensus_label = F.when(F.min(label) == F.max(label), F.min(label)).alias("label")
    label_lookup = Lookup(
        labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
            consensus_label
        )
    )
    labeled = label_lookup.attach(features_df.drop("text", "tags"), ["doc_id"])
    return store(labeled.withColumn("row", F.monotonically_increasing_id()))


def co_train(
    features_df: DataFrame, options: CoTrainingConfig
) -> tuple[QualityModel, dict[str, pa.Table]]:
    """Return the co-trained model and each view's training set, including pseudo-labeled rows."""
    hash_ordered = features_df.dropna(subset="label").orderBy(
        F.xxhash64("doc_id", "text_hash")
    )
    labeled = _collect_labeled_rows(
        features_df, hash_ordered.select("row", "label").limit(options.max_labels)
    )
    is_holdout = np.arange(len(labeled)) % _CALIBRATION_STEP == 0
    holdout = labeled.filter(is_holdout)
    train_sets = dict.fromkeys(VIEWS, labeled.filter(~is_holdout))
    positive_rate = (labeled["label"].to_numpy().sum() + 1) / (len(labeled) + 2)

    model = QualityModel.fit(train_sets, holdout, options)
    unlabeled = features_df.filter("label IS NULL")
    for _ in range(options.rounds):
        scores = store(model.score(unlabeled, "row", "doc_id", "text_hash"))
        for source_view, target_view in zip(VIEWS, reversed(VIEWS), strict=True):
            pseudo_labeled = _collect_labeled_rows(
                features_df,
                _select_most_confident(scores, source_view, positive_rate, options),
            )
            train_sets[target_view] = pa.concat_tables(
                [train_sets[target_view], pseudo_labeled], promote_options="default"
            )
            unlabeled = unlabeled.join(
                _broadcast_column(features_df, pseudo_labeled, "text_hash"),
                "text_hash",
                "left_anti",
            )
        model = QualityModel.fit(train_sets, holdout, options)
    return model, train_sets


def _select_most_confident(
    scores: DataFrame, view: str, positive_rate: float, options: CoTrainingConfig
) -> DataFrame:
    score = F.col(f"{view}_score")
    top_per_class = [
        scores.filter(confidence >= options.confidence)
        .orderBy(confidence.desc(), "doc_id", "text_hash")
        .limit(round(class_prior * options.picks_per_round))
        .select("row", F.lit(label).alias("label"))
        for label, confidence, class_prior in (
            (1, score, positive_rate),
            (0, 1 - score, 1 - positive_rate),
        )
    ]
    return reduce(DataFrame.union, top_per_class)


def _collect_labeled_rows(features_df: DataFrame, row_labels: DataFrame) -> pa.Table:
    """Collect the features of a bounded set of rows with the given labels, sorted by label."""
    table = (
        features_df.drop("label").join(F.broadcast(store(row_labels)), "row").toArrow()
    )
    return table.sort_by(
        [(name, "ascending") for name in ("label", "doc_id", "text_hash")]
    )


def _broadcast_column(df: DataFrame, table: pa.Table, column: str) -> DataFrame:
    return F.broadcast(df.sparkSession.createDataFrame(table.select([column])))


def _to_feature_matrix(
    table: pa.Table | pa.RecordBatch, view: str, num_features: int
) -> np.ndarray:
    values = np.frombuffer(b"".join(table[view].to_pylist()), _VIEW_DTYPES[view])
    return values.reshape(-1, num_features).astype(np.float32)


def _extract_features(
    texts: list[bytes], tags: pa.Array, options: CoTrainingConfig
) -> Columns:
    """Return content features (square roots of trigram frequencies) and page metadata features.

    Taking square roots gives every content vector unit L2 norm before quantization.
    """
    trigram_counts = np.array(
        [_count_trigrams(text, options.content_buckets) for text in texts]
    )
    content = np.rint(
        255 * np.sqrt(trigram_counts / trigram_counts.sum(axis=1, keepdims=True))
    )

    histograms = np.array(
        [np.bincount(np.frombuffer(text, "u1"), minlength=256) for text in texts]
    )
    sizes = histograms.sum(axis=1) + 1
    line_counts = histograms[:, ord("\n")] + 1
    compress = zstandard.ZstdCompressor(level=1).compress
    compressed_sizes = np.array([len(compress(text)) for text in texts])
    layout = [
        np.log(sizes),
        np.log(line_counts),
        np.log(compressed_sizes / sizes),
        1 / np.sqrt(sizes),
    ]
    layout += [
        np.sqrt(histograms[:, byte_class].sum(axis=1) / sizes)
        for byte_class in _BYTE_CLASSES
    ]
    multi_hot = np.zeros((len(texts), options.metadata_buckets))
    multi_hot[tags.value_parent_indices().to_numpy(), tags.flatten().to_numpy()] = 1

    views = zip(VIEWS, (content, np.column_stack([*layout, multi_hot])), strict=True)
    return [
        [row.tobytes() for row in matrix.astype(_VIEW_DTYPES[view])]
        for view, matrix in views
    ]


def _count_trigrams(text: bytes, num_buckets: int) -> np.ndarray:
    trigrams = sliding_uint64_view(b"  %b " % text + bytes(5)) & 0xFFFFFF
    hashes = trigrams * GOLDEN_RATIO >> 32
    return np.bincount(
        (hashes * num_buckets >> 32).view(np.int64), minlength=num_buckets
    )
