"""Text scoring with a byte-level context-tree weighting model and a word unigram baseline.

Both models are trained on all training texts and stored as DataFrames, regardless of size. Only a
bounded set of common entries is broadcast and summed map-side. The remaining entries are rare in
the training data, so they can be looked up with a join that has no hot keys. The threshold between
common and rare entries does not affect the result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    when,
)

from airside.llm.arrays import (
    get_bytes_and_offsets,
    filtered_offsets,
    list_array,
    reduce_rows,
    struct_array,
)
from airside.llm.context_tree import MAX_DEPTH, code_lengths
from airside.llm.tasks import block_udf, iter_blocks, broadcast_model
from airside.llm.words import index_words, join_words, split_words, sanitized_text
from airside.sources.scratch import materialize

SMOOTHING = 0.1

# Terminates a text and pads the context before its start. Cannot occur inside a word.
_END_TOKEN = "\n"
_LONGEST_COMMON_WORD = 64
# Approximate n-grams per word. The threshold for common n-grams is lower by this factor.
_GRAMS_PER_WORD = 5
# Each byte expands to several 64-bit values, so blocks are smaller than the default.
_BLOCK_BYTES = 3 * 2**19
# Bytes of text whose counts are pre-aggregated before being returned to Spark.
_COMBINED_BYTES = 8 * _BLOCK_BYTES
_PARTIAL_SCORES_SCHEMA = (
    "n_words long, n_known long, log_counts double, rare_words array<string>,"
    " n_bytes long, bits double, rare_grams array<long>"
)


def score_texts(
    docs: DataFrame, train: Column, depth: int = 5, min_broadcast_freq: float = 5e-7
) -> DataFrame:
    """Train on the rows where ``train`` is true, then score the full ``text`` of every row.

    Each text is split into words, with A-Z lowercased and an end token appended. Output columns:

    - ``doc_id`` and ``trained``;
    - ``n_tokens``, ``n_known`` (in-vocabulary tokens) and ``train_tokens`` (total training tokens);
    - ``base_score``, the unigram log10 probability with additive smoothing of 0.1;
    - ``score``, the log10 probability of the bytes of the space-joined words and end token under
      context-tree weighting with ``depth`` bytes of context, also reported as ``bits_per_byte``.

    Words with a relative training frequency of at least ``min_broadcast_freq`` are broadcast: at
    most ``1 / min_broadcast_freq`` words, and at most five times as many n-grams. Null text is
    treated as empty, and empty text consists of just the end token. A null ``train`` is treated as
    false. With no training rows, every byte costs 8 bits. Rows with null ids and duplicate rows are
    preserved and counted each time. Other columns are ignored.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from 0 to {MAX_DEPTH}")
    is_train = coalesce(train, lit(False)).alias("trained")
    texts = docs.select("doc_id", is_train, sanitized_text().alias("text"))

    counts = materialize(_count_words_and_ngrams(texts, depth), "token-counts")
    words = counts.select("word", "count").dropna()
    ngrams = counts.select("gram", "count").dropna()
    ngram_bits = materialize(code_lengths(ngrams, depth), "code-lengths")
    count, word = col("count"), col("word")
    totals = counts.agg(
        F.count(word),
        F.sum(when(word.isNotNull(), count)),
        F.sum(when(word == _END_TOKEN, count)),
        F.sum(when(word.isNull(), count)),
    ).first()
    vocab_size, train_tokens, train_texts, train_bytes = (
        total or 0 for total in totals
    )

    is_short = octet_length(word) <= _LONGEST_COMMON_WORD
    common_words = words.where((count >= min_broadcast_freq * train_tokens) & is_short)
    is_common = count * _GRAMS_PER_WORD > min_broadcast_freq * train_bytes
    common_ngrams = ngram_bits.join(ngrams.where(is_common), "gram", "left_semi")
    common_entries = _CommonEntries.of(
        common_words.toArrow(), common_ngrams.toArrow(), depth
    )
    doc_totals = _with_rare_entries(
        _partial_scores(texts, common_entries), words, ngram_bits
    )

    n_tokens = col("n_words") + 1
    log_counts = col("log_counts") + math.log10(train_texts + SMOOTHING)
    log_total = math.log10(train_tokens + SMOOTHING * (vocab_size + 1))
    return doc_totals.select(
        "doc_id",
        "trained",
        n_tokens.alias("n_tokens"),
        (col("n_known") + int(train_texts > 0)).alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (log_counts - n_tokens * log_total).alias("base_score"),
        (col("bits") * -math.log10(2)).alias("score"),
        (col("bits") / col("n_bytes")).alias("bits_per_byte"),
    )


@dataclass(frozen=True)
class _CommonEntries:
    """Counts of common words and code lengths of common n-grams. Misses map to a trailing 0."""

    words: pa.Array
    word_counts: np.ndarray
    grams: pd.Index
    gram_bits: np.ndarray
    depth: int

    @classmethod
    def of(cls, words: pa.Table, ngrams: pa.Table, depth: int):
        return cls(
            words["word"].combine_chunks(),
            np.append(words["count"].to_numpy(), 0),
            pd.Index(ngrams["gram"].to_numpy()),
            np.append(ngrams["bits"].to_numpy(), 0.0),
            depth,
        )

    def partial_scores(self, texts: pa.Array) -> pa.Array:
        word_lists = split_words(pc.ascii_lower(texts))
        words = index_words(word_lists)
        counts = self.word_counts[
            pc.index_in(words.distinct, self.words).fill_null(-1).to_numpy()
        ]
        log_counts = np.where(counts > 0, np.log10(counts + SMOOTHING), 0.0)
        is_rare = (counts == 0)[words.codes]
        rare_offsets = filtered_offsets(is_rare, words.offsets)
        n_words = np.diff(words.offsets).astype(np.int64)

        ngrams, offsets = _extract_ngrams(word_lists, self.depth)
        ngram_idx = self.grams.get_indexer(ngrams)
        return struct_array(
            n_words=n_words,
            n_known=n_words - np.diff(rare_offsets),
            log_counts=reduce_rows(log_counts[words.codes], words.offsets),
            rare_words=list_array(
                words.distinct.take(words.codes[is_rare]), rare_offsets
            ),
            n_bytes=np.diff(offsets),
            bits=reduce_rows(self.gram_bits[ngram_idx], offsets),
            rare_grams=list_array(
                ngrams[ngram_idx < 0], filtered_offsets(ngram_idx < 0, offsets)
            ),
        )


def _extract_ngrams(word_lists: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return int64-packed n-grams (each byte and the ``depth`` before it) and per-text offsets."""
    padded = pc.binary_join_element_wise(
        _END_TOKEN * depth, join_words(word_lists), _END_TOKEN, ""
    )
    data, offsets = get_bytes_and_offsets(padded)
    windows = np.ndarray(len(data), "<i8", np.pad(data, (0, 8)), strides=(1,))
    within_text = np.ones(len(data), bool)
    within_text[offsets[1:, None] - np.arange(1, depth + 1)] = False
    ngrams = windows[within_text]
    ngrams &= 256 ** (depth + 1) - 1
    return ngrams, offsets - depth * np.arange(len(offsets))


def _count_words_and_ngrams(texts: DataFrame, depth: int) -> DataFrame:
    """Return the training ``count`` per ``word`` or ``gram``, with 0 for held-out-only n-grams."""
    schema = pa.schema({"word": pa.string(), "gram": pa.int64(), "count": pa.int64()})

    def merge_counts(key: str, tables: list[pa.Table]) -> list[pa.RecordBatch]:
        sums = (
            pa.concat_tables(tables)
            .group_by(key, use_threads=False)
            .aggregate([("n", "sum")])
        )
        columns = {field.name: pa.nulls(len(sums), field.type) for field in schema}
        return pa.table(columns | {key: sums[key], "count": sums["n_sum"]}).to_batches(
            65_536
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            rows[span]
            for rows in batches
            for span in iter_blocks(rows["text"], _COMBINED_BYTES)
        )
        for batch in chunks:
            words = [
                pa.table({"word": [_END_TOKEN], "n": [batch["trained"].true_count]})
            ]
            ngrams = []
            for is_train in (True, False):
                subset = batch["text"].filter(pc.equal(batch["trained"], is_train))
                for block in iter_blocks(subset, _BLOCK_BYTES):
                    word_lists = split_words(pc.ascii_lower(subset[block]))
                    distinct, counts = np.unique(
                        _extract_ngrams(word_lists, depth)[0], return_counts=True
                    )
                    ngrams.append(pa.table({"gram": distinct, "n": counts * is_train}))
                    if is_train:
                        word_counts = pc.value_counts(word_lists.flatten()).flatten()
                        words.append(pa.table(word_counts, names=["word", "n"]))
            yield from merge_counts("word", words)
            yield from merge_counts("gram", ngrams)

    return (
        texts.select("trained", "text")
        .mapInArrow(count_partition, "word string, gram long, count long")
        .groupBy("word", "gram")
        .agg(F.sum("count").alias("count"))
        .where(col("word").isNull() | (col("count") > 0))
    )


def _partial_scores(texts: DataFrame, common_entries: _CommonEntries) -> DataFrame:
    """Sum the scores of each text's common entries and list its rare entries.

    The result is materialized so that ``row`` is a stable unique key, even for duplicate rows.
    """
    entries_bc = broadcast_model(texts.sparkSession, common_entries)
    score_udf = block_udf(
        lambda block: entries_bc.value.partial_scores(block),
        _PARTIAL_SCORES_SCHEMA,
        _BLOCK_BYTES,
    )
    scored = texts.withColumn("partial", score_udf("text")).select(
        "doc_id", "trained", "partial.*"
    )
    return materialize(
        scored.withColumn("row", monotonically_increasing_id()), "partial-scores"
    )


def _with_rare_entries(
    partial_scores: DataFrame, words: DataFrame, ngram_bits: DataFrame
) -> DataFrame:
    """Add rare word and n-gram contributions to ``n_known``, ``log_counts`` and ``bits``."""
    count = coalesce("count", lit(0))
    rare_words = partial_scores.select("row", explode("rare_words").alias("word"))
    word_scores = rare_words.join(words, "word", "left").select(
        "row",
        (count > 0).cast("long").alias("n_known"),
        log10(count + SMOOTHING).alias("log_counts"),
    )
    rare_ngrams = partial_scores.select("row", explode("rare_grams").alias("gram"))
    ngram_scores = rare_ngrams.join(ngram_bits, "gram").select("row", "bits")

    sum_cols = ["n_known", "log_counts", "bits"]
    rare_scores = word_scores.unionByName(ngram_scores, allowMissingColumns=True)
    rare_scores = rare_scores.groupBy("row").agg(
        *(F.sum(name).alias(f"more_{name}") for name in sum_cols)
    )
    return partial_scores.join(rare_scores, "row", "left").withColumns(
        {name: col(name) + coalesce(f"more_{name}", lit(0)) for name in sum_cols}
    )
