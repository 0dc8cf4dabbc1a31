"""Word-based language identification with character n-gram backoff (Jauhiainen et al., 2016).

A word found in any language profile is scored by its log frequency in each language. An
out-of-vocabulary word gets the mean score of its character n-grams at the longest matching length.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    collect_list,
    desc,
    get,
    length,
    lit,
    log,
    pmod,
    struct,
    xxhash64,
)

from airside.llm.arrays import (
    binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    reduce_rows,
    struct_array,
)
from airside.llm.tasks import BLOCK_BYTES, block_udf, iter_blocks, broadcast_model
from airside.llm.words import index_words, split_words, sanitized_text
from airside.sources.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000

# The ``level`` for whole words. Any other level is a character n-gram length.
_WORDS = 0
# Longer words are represented only by their n-grams, which bounds a profile's size in bytes.
_LONGEST_WORD = 64
# A feature unseen in a language is assigned a frequency of ``min_frequency`` divided by this.
_UNSEEN_FACTOR = 10
# Coverage uses the longest n-grams whose expected coverage on new text reaches this threshold.
_USUAL_COVERAGE = 0.8
_COUNTS_SCHEMA = "language int, level int, feature string, count long"
_PREDICTION_SCHEMA = "lang_pred string, score double"


@dataclass(frozen=True)
class LanguageProfiles:
    """Trained profiles. ``levels`` maps each level, in backoff order, to features and ``evidence``.

    ``evidence`` lists each language that contains the feature, with its ``gain``: the feature's log
    frequency in that language minus the log frequency assigned to unseen features.
    """

    languages: list[str]
    levels: dict[int, pa.RecordBatch]
    min_frequency: float

    def predict(
        self, texts: pa.Array, ngram_lengths: np.ndarray | None = None
    ) -> pa.Array:
        """Return ``lang_pred`` and ``score``, plus ``coverage`` given per-language n-gram lengths."""
        zeros = np.zeros(len(texts))
        extras = {} if ngram_lengths is None else {"coverage": zeros}
        if not self.languages:
            return struct_array(
                lang_pred=[UNDETERMINED] * len(texts), score=zeros, **extras
            )
        tokens = index_words(split_words(texts))
        token_idx, words = _letter_runs(tokens.distinct)

        def sum_per_text(word_values: np.ndarray) -> np.ndarray:
            token_sums = np.bincount(token_idx, word_values, len(tokens.distinct))
            return reduce_rows(token_sums[tokens.codes], tokens.offsets, dtype=float)

        gains = self._gains(words)
        word_count = np.maximum(sum_per_text(np.ones(len(words))), 1)
        # Words in a text are highly correlated, so evidence grows only with sqrt(word count).
        logits = np.stack([sum_per_text(gain) for gain in gains.T]) / np.sqrt(
            word_count
        )
        confidence = 1 / np.exp(logits - logits.max(axis=0)).sum(axis=0)
        score = confidence * sum_per_text(gains.any(axis=1)) / word_count
        best_language = pa.array(self.languages).take(logits.argmax(axis=0))
        has_letter = pc.match_substring_regex(texts, r"\pL")
        if extras:
            extras["coverage"] = self._coverage(
                words, ngram_lengths[logits.argmax(axis=0)], sum_per_text
            )
        return struct_array(
            lang_pred=pc.if_else(has_letter, best_language, UNDETERMINED),
            score=pc.if_else(has_letter, score, 0.0),
            **extras,
        )

    def gram_lengths(self) -> np.ndarray:
        """Return each language's longest n-gram length with enough expected coverage, at least 1.

        Lengths are short for scripts with many characters or with little training data. A profile's
        rarest features are excluded, since they would have been pruned without their source text.
        """
        num_languages = len(self.languages)
        lengths = np.ones(num_languages, int)
        for level in sorted(self.levels.keys() - {_WORDS}):
            language, gain = map(
                np.asarray, self.levels[level]["evidence"].flatten().flatten()
            )
            min_gain = np.full(num_languages, np.inf)
            np.minimum.at(min_gain, language, gain)
            frequency = np.exp(gain) * self.min_frequency / _UNSEEN_FACTOR
            coverage = np.bincount(
                language, frequency * (gain > min_gain[language]), num_languages
            )
            lengths[coverage >= _USUAL_COVERAGE] = level
        return lengths

    def _coverage(
        self, words: pa.Array, lengths: np.ndarray, sum_per_text: Callable
    ) -> np.ndarray:
        """Return each text's fraction of in-vocabulary n-grams, at the length given for that text."""
        coverage = np.zeros(len(lengths))
        _, word_matches = self._known(words, _WORDS)
        for level in np.unique(lengths).tolist():
            ngram_counts, ngram_matches = self._known(words, level)
            # A word too short to produce an n-gram counts as a single n-gram.
            matched = sum_per_text(
                np.where(ngram_counts > 0, ngram_matches, word_matches)
            )
            total = np.maximum(sum_per_text(np.maximum(ngram_counts, 1)), 1)
            coverage = np.where(lengths == level, matched / total, coverage)
        return coverage

    def _known(self, words: pa.Array, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's feature count at ``level`` and its best single-language match count."""
        word_idx, features = _features(words, level)
        match_counts = np.zeros((len(words), len(self.languages)), int)
        if level in self.levels:
            feature_idx = pc.index_in(features, self.levels[level]["feature"])
            evidence = self.levels[level]["evidence"].take(feature_idx)
            language = np.asarray(evidence.flatten().field("language"))
            flat_idx = (
                word_idx[np.asarray(pc.list_parent_indices(evidence))]
                * match_counts.shape[1]
                + language
            )
            np.add.at(match_counts.ravel(), flat_idx, 1)
        return np.bincount(word_idx, minlength=len(words)), match_counts.max(axis=1)

    def _gains(self, words: pa.Array) -> np.ndarray:
        """Return the gain matrix, with one row per word and one column per language."""
        num_languages = len(self.languages)
        gains = np.zeros((len(words), num_languages))
        unmatched = np.arange(len(words))
        for level, profile in self.levels.items():
            word_idx, features = _features(words.take(unmatched), level)
            feature_idx = pc.index_in(features, profile["feature"])
            word_idx = word_idx[np.asarray(feature_idx.is_valid())]
            evidence = profile["evidence"].take(feature_idx.drop_null())
            language, gain = map(np.asarray, evidence.flatten().flatten())
            flat_idx = (
                word_idx[np.asarray(pc.list_parent_indices(evidence))] * num_languages
                + language
            )
            sums = np.bincount(flat_idx, gain, len(unmatched) * num_languages).reshape(
                -1, num_languages
            )
            match_counts = np.bincount(word_idx, minlength=len(unmatched))
            gains[unmatched] = sums / np.maximum(match_counts, 1)[:, None]
            unmatched = unmatched[match_counts == 0]
        return gains


def learn_languages(
    docs: DataFrame,
    documents_per_language: int = 10_000,
    max_ngram_length: int = 5,
    min_frequency: float = 1e-5,
) -> LanguageProfiles:
    """Train word and character n-gram profiles on the ``text`` of rows with a non-null ``lang``.

    Languages with more than ``documents_per_language`` documents are downsampled to about that many
    by hashing ``doc_id``. Features with a relative frequency below ``min_frequency`` are pruned,
    leaving at most ``1 / min_frequency`` per language and level. Duplicate rows are counted each
    time. If there are no labelled rows, the profiles are empty.
    """
    label_counts = docs.filter(col("lang").isNotNull()).groupBy("lang").count()
    label_counts = (
        label_counts.orderBy(desc("count"), "lang").limit(MAX_LANGUAGES + 1).collect()
    )
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    if not label_counts:
        return LanguageProfiles([], {}, min_frequency)
    languages, doc_counts = map(list, zip(*label_counts))

    language = (array_position(lit(languages), col("lang")) - 1).cast("int")
    in_sample = (
        pmod(xxhash64("doc_id"), get(lit(doc_counts), language))
        < documents_per_language
    )
    sample = docs.filter(in_sample).select(
        language.alias("language"), sanitized_text().alias("text")
    )
    levels = [_WORDS, *range(max_ngram_length, 0, -1)]
    words = _sum_counts(sample.mapInArrow(_count_words, _COUNTS_SCHEMA))
    features = words.mapInArrow(
        lambda batches: _count_features(batches, levels), _COUNTS_SCHEMA
    )
    counts = materialize(_sum_counts(features), "language-counts")

    totals = counts.groupBy("language", "level").agg(F.sum("count").alias("total"))
    frequency = col("count") / col("total")
    gain = log(frequency * _UNSEEN_FACTOR / min_frequency).alias("gain")
    vocab = (
        counts.join(broadcast(totals), ["language", "level"])
        .filter((frequency >= min_frequency) & (length("feature") <= _LONGEST_WORD))
        .groupBy("level", "feature")
        .agg(collect_list(struct("language", gain)).alias("evidence"))
        .toArrow()
    )
    tables = {
        level: vocab.filter(pc.field("level") == level).combine_chunks()
        for level in levels
    }
    level_batches = {
        level: table.to_batches()[0] for level, table in tables.items() if len(table)
    }
    return LanguageProfiles(languages, level_batches, min_frequency)


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, coverage: bool = False
) -> DataFrame:
    """Add or replace ``lang_pred`` and ``score``, using the full ``text`` as the only input.

    The score ranges from 0 to 1: the prediction confidence times the fraction of words with at
    least one matching feature. Ties are broken by most training documents, then by language name.
    Null texts and texts without letters get ``und`` and 0, as do all texts if the profiles are
    empty. All rows are preserved, including duplicates, and no shuffle is needed.

    The score only compares the trained languages, so it can be high for text in another language.
    To detect this, ``coverage`` adds a column with the fraction of long n-grams that are in the
    vocabulary. Each word uses its best-matching language, so a text may mix trained languages.
    """
    profiles_bc = broadcast_model(docs.sparkSession, profiles)
    # Each word in a block gets a score per language, so use smaller blocks for more languages.
    block_bytes = BLOCK_BYTES // (len(profiles.languages) // 32 + 1)
    lengths = profiles.gram_lengths() if coverage else None
    schema = (
        f"{_PREDICTION_SCHEMA}, coverage double" if coverage else _PREDICTION_SCHEMA
    )
    predict_udf = block_udf(
        lambda texts: profiles_bc.value.predict(texts, lengths), schema, block_bytes
    )
    prediction = predict_udf(sanitized_text())
    return docs.withColumns(
        {name: prediction[name] for name in predict_udf.returnType.names}
    )


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("language", "level", "feature").agg(
        F.sum("count").alias("count")
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for block in iter_blocks(texts):
                token_counts = pc.value_counts(split_words(texts[block]).flatten())
                token_idx, words = _letter_runs(token_counts.field("values"))
                counts = token_counts.field("counts").take(token_idx)
                yield from _combine_counts(
                    pa.repeat(language, len(words)), _WORDS, words, counts
                )


def _count_features(
    batches: Iterator[pa.RecordBatch], levels: list[int]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in iter_blocks(batch["feature"]):
            words = batch[block]
            for level in levels:
                word_idx, features = _features(words["feature"], level)
                languages = words["language"].take(word_idx)
                counts = words["count"].take(word_idx)
                yield from _combine_counts(languages, level, features, counts)


def _combine_counts(languages, level: int, features, counts) -> list[pa.RecordBatch]:
    keys = ["language", "level", "feature"]
    levels = np.full(len(features), level, np.int32)
    table = pa.table([languages, levels, features, counts], names=[*keys, "count"])
    sums = table.group_by(keys, use_threads=False).aggregate([("count", "sum")])
    return sums.rename_columns({"count_sum": "count"}).to_batches()


def _letter_runs(tokens: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split tokens into lowercase letter runs. Return the source token indices and the runs."""
    runs = pc.split_pattern_regex(pc.utf8_lower(tokens), r"[^\pL\pM]+")
    non_empty = pc.not_equal(runs.flatten(), "")
    return np.asarray(
        pc.list_parent_indices(runs).filter(non_empty)
    ), runs.flatten().filter(non_empty)


def _features(words: pa.Array, level: int) -> tuple[np.ndarray, pa.Array]:
    """Extract features at ``level``. Return the source word indices and the features.

    For n-grams of two or more characters, each word is padded with a space on both sides.
    """
    if level == _WORDS or len(words) == 0:
        return np.arange(len(words)), words
    padded = pc.binary_join_element_wise(" ", words, " ", "") if level > 1 else words
    data, _ = get_bytes_and_offsets(padded)
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    lengths = np.asarray(pc.utf8_length(padded))
    ngram_counts = np.maximum(lengths - level + 1, 0)
    starts = concat_ranges(lengths_to_offsets(lengths)[:-1], ngram_counts)
    sizes = char_offsets[starts + level] - char_offsets[starts]
    ngrams = binary_array(
        data[concat_ranges(char_offsets[starts], sizes)], lengths_to_offsets(sizes)
    )
    return offsets_to_row_indices(lengths_to_offsets(ngram_counts)), ngrams.view(
        pa.string()
    )
