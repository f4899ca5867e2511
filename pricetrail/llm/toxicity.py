"""Grade document toxicity with cumulative-link ordinal regression.

Each text is scored by a single weight vector over sparse word features. Ordered thresholds map the
score to grades: the probability of exceeding threshold ``t`` is ``sigmoid(score - t)``. With two
grades this reduces to logistic regression. Weights are non-negative, so benign words cannot offset
toxic ones. An L2 penalty spreads the weight across toxic words that co-occur, so that each one
still contributes when it appears alone.

The model is fitted on a bounded sample of labelled rows and applied in one scan with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    broadcast,
    col,
    desc,
    expr,
    lit,
    sqrt,
    xxhash64,
)

from pricetrail.llm.frames import limit_arrow_batch_size, select_id_and_text
from pricetrail.llm.ordinal import fit_ordinal, sigmoid
from pricetrail.llm.ragged import RaggedArray, find
from pricetrail.llm.words import Words, text_chunk_slices, split_batches
from pricetrail.plans.scratch import materialize
from pricetrail.plans.skew import repartition_if_small

# Prefixes of these lengths are features alongside the whole word, so inflections share a weight.
# Only proper prefixes are used, since a benign word may itself be the prefix of a toxic one.
STEM_BYTES = (4, 5, 6, 7)
# Length normalization: words get about full weight in short texts, scaling as 1/sqrt(length) in
# longer ones.
_SHORT_TEXT_WORDS = 100

_GRADE_SCHEMA = "struct<severity: double, grade: int, toxic_probability: double>"


@dataclass(frozen=True)
class TrainingConfig:
    """Training parameters for the severity model.

    Up to ``max_rows`` labelled rows are sampled by a hash of their id. Spark counts their features
    and selects the ``max_features`` with the highest z-score for association with higher grades.
    Only the sparse matrix of those rows and features is collected. Each weight's L2 penalty is
    ``penalty / z_score ** 4``, so spuriously correlated words contribute very little.
    """

    max_rows: int = 20_000
    max_features: int = 1_024
    penalty: float = 25.0
    seed: int = 0


def _extract_features(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's feature hashes, including duplicates, and its length normalization."""
    words = Words.normalised(texts)
    word_hashes = words.hashes()
    stem_hashes = [
        words.hashes(stem_bytes).values + stem_bytes for stem_bytes in STEM_BYTES
    ]
    hashes = np.column_stack([word_hashes.values, *stem_hashes])
    is_valid = words.n_bytes[:, None] > (0, *STEM_BYTES)
    scale = np.sqrt(_SHORT_TEXT_WORDS / (_SHORT_TEXT_WORDS + word_hashes.lengths))
    return (
        RaggedArray(hashes.ravel(), word_hashes.offsets * hashes.shape[1]).where(
            is_valid.ravel()
        ),
        scale,
    )


def _hits(features: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like ``find``, but prefilter on the low 16 bits, since most hashes match no feature."""
    bitmap = np.zeros(1 << 16, bool)
    bitmap[features.astype(np.uint16)] = True
    candidates = np.flatnonzero(bitmap[hashes.astype(np.uint16)])
    matches, feature_indices = find(features, hashes[candidates])
    return candidates[matches], feature_indices


@dataclass(frozen=True)
class SeverityModel:
    """Sorted ``features``, their ``weights``, and ``thresholds`` between adjacent ``grades``."""

    features: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the expected grade, median grade, and probability of a grade above zero."""
        hashes, scale = _extract_features(texts)
        hits, feature_indices = _hits(self.features, hashes.values)
        scores = scale * np.bincount(
            hashes.row_at(hits), self.weights[feature_indices], len(hashes)
        )
        tail_probs = sigmoid(scores[:, None] - [-np.inf, *self.thresholds, np.inf])
        grade_probs = -np.diff(tail_probs, axis=1)
        median = self.grades[(tail_probs > 0.5).sum(axis=1) - 1].astype(np.int32)
        columns = [grade_probs @ self.grades, median, grade_probs @ (self.grades > 0)]
        return pa.StructArray.from_arrays(
            columns, ["severity", "grade", "toxic_probability"]
        )


def _select_features(
    sample: DataFrame, grade_counts: dict[int, int], limit: int
) -> pa.Table:
    """Select the features most significantly overrepresented in rows above some grade threshold.

    The ``rise`` column holds each feature's maximum z-score across thresholds.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["feature", "n", "grade"]
        for batch in split_batches(batches):
            doc_features = _extract_features(batch["text"])[0].distinct()
            grades = batch["grade"].to_numpy()
            for grade in np.unique(grades):
                grade_features = doc_features.take(np.flatnonzero(grades == grade))
                features, counts = np.unique(grade_features.values, return_counts=True)
                yield pa.record_batch(
                    [features, counts, np.full_like(counts, grade)], names
                )

    doc_freq = F.sum("n")
    n_rows = sum(grade_counts.values())

    def z_score_above(threshold: int) -> Column:
        base_rate = (
            sum(count for grade, count in grade_counts.items() if grade > threshold)
            / n_rows
        )
        variance = (
            doc_freq * (n_rows + 1 - doc_freq) * (base_rate * (1 - base_rate) / n_rows)
        )
        return (
            expr(f"sum(if(grade > {threshold}, n, 0))") - doc_freq * base_rate
        ) / sqrt(variance)

    max_z_score = array_max(array(*map(z_score_above, sorted(grade_counts)[:-1])))
    ranked_df = (
        sample.mapInArrow(count_features, "feature bigint, n bigint, grade bigint")
        .groupBy("feature")
        .agg(max_z_score.alias("rise"), doc_freq.alias("n_rows"))
        .where("n_rows > 1 AND rise > 0")
        .orderBy(desc("rise"), "feature")
    )
    return ranked_df.limit(limit).toArrow().sort_by("feature")


def _build_design_matrix(sample: DataFrame, features: np.ndarray) -> pa.Table:
    """Collect each row's grade and sparse feature vector, ordered independently of partitioning."""

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            hashes, scale = _extract_features(batch["text"])
            hits, col_indices = _hits(features, hashes.values)
            cell_keys, counts = np.unique(
                hashes.row_at(hits) << 32 | col_indices, return_counts=True
            )
            row_indices, col_indices = np.divmod(cell_keys, 1 << 32)
            lengths = np.bincount(row_indices, minlength=len(hashes))
            result = batch.drop_columns(["text"])
            for name, values in (
                ("slots", col_indices),
                ("values", counts * scale[row_indices]),
            ):
                result = result.append_column(
                    name, RaggedArray.of(values, lengths).to_arrow()
                )
            yield result

    keyed_df = sample.select(xxhash64("text", "grade").alias("place"), "grade", "text")
    schema = "place bigint, grade int, slots array<bigint>, values array<double>"
    return keyed_df.mapInArrow(vectorize, schema).toArrow().sort_by("place")


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    grade_col: str = "grade",
    training: TrainingConfig = TrainingConfig(),
) -> SeverityModel:
    """Fit a model on ``labels``, which map ``doc_id`` to an integer grade (0 is non-toxic).

    Labels with a null id, a null grade or no matching document are ignored. Duplicate labels for an
    id resolve to the highest grade. If only one grade occurs, the model always predicts it; with no
    usable labels, it always predicts 0.
    """
    sampled_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(col(grade_col).cast("int")).alias("grade"))
        .dropna()
        .orderBy(xxhash64(lit(training.seed), "doc_id"), "doc_id")
        .limit(training.max_rows)
    )
    labelled_df = select_id_and_text(docs).join(
        broadcast(materialize(sampled_labels)), "doc_id"
    )
    sample = materialize(
        labelled_df.groupBy("doc_id", "grade").agg(F.max("text").alias("text"))
    )
    grade_counts = dict(sample.groupBy("grade").count().collect())
    grades = np.array(sorted(grade_counts) or [0])
    if len(grades) == 1:
        return SeverityModel(np.zeros(0, np.int64), np.zeros(0), grades, np.zeros(0))

    feature_stats = _select_features(sample, grade_counts, training.max_features)
    features = feature_stats["feature"].to_numpy()
    design_matrix = _build_design_matrix(sample, features)
    weights, thresholds = fit_ordinal(
        RaggedArray.from_arrow(design_matrix["slots"]),
        RaggedArray.from_arrow(design_matrix["values"]).values,
        np.searchsorted(grades, design_matrix["grade"].to_numpy()),
        training.penalty / feature_stats["rise"].to_numpy() ** 4,
    )
    return SeverityModel(
        features[weights > 0], weights[weights > 0], grades, thresholds
    )


def _predict_severity(model: SeverityModel) -> Column:
    @arrow_udf(_GRADE_SCHEMA)
    def predict_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                model.predict(texts[row_slice])
                for row_slice in text_chunk_slices(texts)
            )

    return predict_udf(col("text").cast("string"))


def grade_severity(
    docs: DataFrame, model: SeverityModel, threshold: float = 0.5
) -> DataFrame:
    """Return expected ``severity``, median ``grade``, ``toxic_probability`` and ``toxic`` per row.

    A row is toxic if its severity is at least ``threshold``. Predictions depend only on the row's
    full text, not on its id. A null text is treated as empty and gets the lowest score.
    """
    graded_df = repartition_if_small(select_id_and_text(docs)).select(
        "doc_id", _predict_severity(model).alias("graded")
    )
    return graded_df.select("doc_id", "graded.*").withColumn(
        "toxic", col("severity") >= threshold
    )


def drop_toxic(
    docs: DataFrame, model: SeverityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter out the rows that ``grade_severity`` flags as toxic, leaving the rest unchanged."""
    return limit_arrow_batch_size(docs).where(
        _predict_severity(model)["severity"] < threshold
    )
