"""Score document quality with a Bradley-Terry model.

A document's strength is a weighted sum of its text features. The probability that one document is
preferred to another is the logistic function of their difference in strength, and the weights
minimise the logistic loss over preference pairs. Pairs do not determine an intercept, so the
acceptance threshold is a quantile of the strengths of all documents.
"""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    exp,
    floor,
    lit,
    struct,
    xxhash64,
)

from airside.llm.arrays import (
    get_bytes_and_offsets,
    count_within_rows,
    list_array,
    reduce_rows,
)
from airside.llm.tasks import block_udf
from airside.llm.words import index_words, split_words, sanitized_text
from airside.sources.datasets import create_dataframe_from_arrays
from airside.sources.scratch import materialize

_PROSE_MARKS = ".,;:?'\"()-"
_SYMBOLS = "".join(char for char in string.punctuation if char not in _PROSE_MARKS)
_BYTE_CLASSES = [string.ascii_uppercase, string.digits, _PROSE_MARKS, _SYMBOLS, "\n"]

# Bin width of the strength histogram. Features lie in [0, 1] and the ridge penalty bounds the
# weights, so the number of bins does not grow with the corpus.
_STEP = 1 / 256
_CANDIDATE_QUANTILES = np.linspace(0, 1, 10_001)


def preference_pairs(
    labels: DataFrame, max_documents: int = 20_000, rivals: int = 4
) -> DataFrame:
    """Build (``better``, ``worse``) id pairs from ``doc_id`` and a ``quality`` label of 1 or 0.

    Up to ``max_documents`` per class are sampled by id hash, and each is paired at least ``rivals``
    times with documents of the other class. Rows with a null or any other label are ignored. The
    result is empty if either class is missing.
    """

    def sample_ids(label: int) -> np.ndarray:
        ids = (
            labels.filter(col("quality") == label).select("doc_id").dropna().distinct()
        )
        ids = ids.orderBy(xxhash64("doc_id"), "doc_id").limit(max_documents)
        return ids.toArrow()["doc_id"].to_numpy()

    positives = sample_ids(1)
    negatives = sample_ids(0)
    num_pairs = (
        rivals * max(len(positives), len(negatives))
        if len(positives) and len(negatives)
        else 0
    )
    worse = np.random.default_rng(0).permutation(np.resize(negatives, num_pairs))
    return create_dataframe_from_arrays(
        labels.sparkSession, better=np.resize(positives, num_pairs), worse=worse
    )


def classify_quality(
    docs: DataFrame,
    preferences: DataFrame,
    reject_share: float | None = None,
    pass_mark: float = 0.3,
    carry: Sequence[str] = ("doc_id",),
    max_pairs: int = 100_000,
    ridge: float = 1e-4,
) -> DataFrame:
    """Return the ``carry`` columns, a ``score`` in [0, 1] and ``accepted`` for each document row.

    ``preferences`` holds ``better`` and ``worse`` ids. The weights are fitted on up to
    ``max_pairs`` pairs, sampled by hash; pairs with an unknown id are ignored. The lowest-scoring
    ``reject_share`` of all documents is rejected. If omitted, it defaults to the quantile that
    separates the most pairs. Scores are shifted so that this quantile maps to ``pass_mark``.

    Scores depend only on the full ``text``, so identical texts and duplicate rows get the same
    result. Ties at the quantile are accepted. A text that is null or has no words scores 0. With no
    training pairs, all other texts tie. ``carry`` columns named ``score`` or ``accepted`` are
    overwritten.
    """
    examples, pairs = _collect_pair_features(docs, preferences, max_pairs)
    weights = fit_bradley_terry(examples[pairs[0]] - examples[pairs[1]], ridge)

    def compute_strengths(texts: pa.Array) -> pa.Array:
        features = text_features(texts)
        return pa.array((features * weights).sum(axis=1), mask=features[:, 0] == 0)

    strength = block_udf(compute_strengths, "double")(sanitized_text()).alias(
        "strength"
    )
    scored_docs = materialize(
        docs.select(struct(*carry).alias("row"), strength), "strengths"
    )
    threshold = _quantile_threshold(
        scored_docs, reject_share, *(examples @ weights)[pairs]
    )
    odds_against = exp(threshold - col("strength")) * (1 - pass_mark) / pass_mark
    score = coalesce(1 / (1 + odds_against), lit(0.0))
    passthrough_columns = [
        n
        for n in scored_docs.schema["row"].dataType.names
        if n not in ("score", "accepted")
    ]
    return scored_docs.select(
        *(col("row")[name].alias(name) for name in passthrough_columns),
        score.alias("score"),
        (score >= pass_mark).alias("accepted"),
    )


def fit_bradley_terry(differences: np.ndarray, ridge: float) -> np.ndarray:
    """Minimise the regularised mean logistic loss by running Newton's method to convergence."""
    num_pairs = max(len(differences), 1)
    num_features = differences.shape[1]

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, differences @ -weights).sum() / num_pairs
            + ridge * weights @ weights / 2
        )

    weights = np.zeros(num_features)
    while True:
        error_prob = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = ridge * weights - error_prob @ differences / num_pairs
        hessian = (
            (differences.T * (error_prob * (1 - error_prob))) @ differences / num_pairs
        )
        step = np.linalg.solve(hessian + ridge * np.eye(num_features), gradient)
        if gradient @ step < 1e-12:
            return weights
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step


def text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of features in [0, 1] per text. The first is 0 only if there are no words.

    The features are language-agnostic and cover length, character classes, word shapes and
    repetition. Square roots are appended so that a small fraction of noise can have a large effect.
    """
    data, offsets = get_bytes_and_offsets(texts)
    num_bytes = np.maximum(np.diff(offsets), 1)
    byte_counts = np.stack(
        [np.bincount(b, minlength=256) for b in np.split(data, offsets[1:-1])]
    )

    words = index_words(split_words(texts))
    word_count = np.diff(words.offsets)

    def compute_word_fraction(mask) -> np.ndarray:
        return reduce_rows(mask, words.offsets, dtype=np.int64) / np.maximum(
            word_count, 1
        )

    shape_masks = [
        pc.utf8_is_upper(words.distinct),
        pc.utf8_is_title(words.distinct),
        pc.less_equal(pc.utf8_length(words.distinct), 3),
        pc.equal(pc.ascii_trim(words.distinct, string.punctuation), ""),
        pc.not_equal(pc.ascii_trim(words.distinct, _SYMBOLS), words.distinct),
    ]
    repeats_previous = np.diff(words.codes, prepend=-1) == 0
    repeats_previous[words.offsets[:-1][word_count > 0]] = False
    _, word_freqs, distinct_offsets = count_within_rows(words.codes, words.offsets)
    lines = index_words(pc.split_pattern(texts, "\n"))
    *_, distinct_line_offsets = count_within_rows(lines.codes, lines.offsets)

    features = np.column_stack(
        [
            word_count / (word_count + 100),
            word_count / num_bytes,
            *(
                byte_counts[:, list(byte_class.encode())].sum(axis=1) / num_bytes
                for byte_class in _BYTE_CLASSES
            ),
            *(
                compute_word_fraction(np.asarray(mask)[words.codes])
                for mask in shape_masks
            ),
            compute_word_fraction(repeats_previous),
            (word_count - np.diff(distinct_offsets)) / np.maximum(word_count, 1),
            reduce_rows(word_freqs - 1, distinct_offsets, np.maximum)
            / np.maximum(word_count, 1),
            1 - np.diff(distinct_line_offsets) / np.diff(lines.offsets),
        ]
    )
    return np.hstack([features, np.sqrt(features)])


def _collect_pair_features(
    docs: DataFrame, preferences: DataFrame, max_pairs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the paired documents' feature matrix and each pair's better and worse row indices.

    Duplicate ids resolve to the lexicographically smallest feature vector.
    """
    pairs = preferences.select("better", "worse").dropna()
    pairs = pairs.orderBy(xxhash64("better", "worse")).limit(max_pairs).toArrow()
    pairs = np.stack([pairs["better"].to_numpy(), pairs["worse"].to_numpy()])

    def extract_features(texts: pa.Array) -> pa.Array:
        features = text_features(texts)
        return list_array(
            features.ravel(), np.arange(len(texts) + 1) * features.shape[1]
        )

    paired_ids = broadcast(
        create_dataframe_from_arrays(docs.sparkSession, doc_id=np.unique(pairs))
    )
    features = block_udf(extract_features, "array<double>")(sanitized_text()).alias(
        "features"
    )
    doc_features = (
        docs.join(paired_ids, "doc_id", "left_semi")
        .select("doc_id", features)
        .groupBy("doc_id")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    ids = doc_features["doc_id"].to_numpy()
    num_features = text_features(pa.array([""])).shape[1]
    feature_matrix = (
        pc.list_flatten(doc_features["features"]).to_numpy().reshape(-1, num_features)
    )
    return feature_matrix, np.searchsorted(
        ids, pairs[:, np.isin(pairs, ids).all(axis=0)]
    )


def _quantile_threshold(
    scored_docs: DataFrame,
    reject_share: float | None,
    better: np.ndarray,
    worse: np.ndarray,
) -> float:
    """Return the midpoint between the highest rejected and lowest accepted document strengths."""
    bin_index = floor(col("strength") / _STEP).alias("step")
    histogram = (
        scored_docs.groupBy(bin_index).count().dropna().toArrow().sort_by("step")
    )
    if not len(histogram):
        return 0.0
    centres = (histogram["step"].to_numpy() + 0.5) * _STEP
    centres = np.concatenate([centres[:1] - 1, centres, centres[-1:] + 1])
    cumulative_counts = np.cumsum(histogram["count"])
    quantiles = _CANDIDATE_QUANTILES if reject_share is None else [reject_share]
    cutoffs = np.unique(
        np.searchsorted(
            cumulative_counts / cumulative_counts[-1], quantiles, side="right"
        )
    )
    thresholds = (centres[cutoffs] + centres[cutoffs + 1]) / 2
    gaps = centres[cutoffs + 1] - centres[cutoffs]

    is_concordant = better > worse
    num_below = [
        np.searchsorted(np.sort(strengths[is_concordant]), thresholds)
        for strengths in (worse, better)
    ]
    num_separated = num_below[0] - num_below[1]
    return float(thresholds[np.lexsort((-gaps, -num_separated))[0]])
