import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from airside.llm import context_tree, jobs
from airside.llm.context_tree import log_gamma
from airside.llm.lm_scoring import score_texts
from tests.llm.samples import EDGE_CASE_ROWS, documents, read_table_rows, split_words


def count_bit_contexts(text: str | None, depth: int) -> Counter:
    """Count the (preceding bits in the byte, preceding bytes, bit) events in a text."""
    data = b"\n" * depth + b" ".join(split_words(text)) + b"\n"
    event_counts = Counter()
    for ngram, count in Counter(
        data[i : i + depth + 1] for i in range(len(data) - depth)
    ).items():
        bits = f"{ngram[-1]:08b}"
        for position in range(8):
            event_counts[bits[:position], ngram[:-1], int(bits[position])] += count
    return event_counts


def build_reference_scorer(training_counts: Counter, depth: int):
    """Build a log-probability scorer: the tree's log weight with an event minus that without it."""
    counts, children = Counter(), defaultdict(set)
    for (bit_prefix, context, bit), count in training_counts.items():
        for start in range(depth + 1):
            counts[bit_prefix, context[start:], bit] += count
            if start:
                children[bit_prefix, context[start:]].add(context[start - 1 :])

    @cache
    def log_weight(
        bit_prefix: str,
        node: bytes,
        context: bytes | None = None,
        bit: int | None = None,
    ):
        zeros, ones = (
            counts[bit_prefix, node, value] + (bit == value) for value in (0, 1)
        )
        kt_log_prob = math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5)
        kt_log_prob -= math.lgamma(zeros + ones + 1) + math.log(math.pi)
        if len(node) == depth:
            return kt_log_prob
        path_child = None if context is None else context[-len(node) - 1 :]
        split_log_prob = sum(
            log_weight(bit_prefix, child)
            for child in children[bit_prefix, node] - {path_child}
        )
        split_log_prob += (
            log_weight(bit_prefix, path_child, context, bit) if path_child else 0
        )
        return np.logaddexp(kt_log_prob, split_log_prob) - math.log(2)

    return lambda bit_prefix, context, bit: log_weight(
        bit_prefix, b"", context, bit
    ) - log_weight(bit_prefix, b"")


def build_reference_baseline(training_texts: list[str | None]):
    counts = Counter(
        token for text in training_texts for token in [*split_words(text), None]
    )
    total = counts.total()

    def score_baseline(text: str | None) -> tuple:
        token_counts = [counts[token] for token in [*split_words(text), None]]
        base_score = sum(
            math.log10((c + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for c in token_counts
        )
        return (
            len(token_counts),
            sum(c > 0 for c in token_counts),
            total,
            pytest.approx(base_score, rel=1e-10),
        )

    return score_baseline


@pytest.mark.parametrize(("depth", "common_share"), [(0, 9.0), (3, 0.005)])
def test_scores_match_reference_on_edge_cases(spark, depth, common_share):
    actual = score_texts(
        documents(spark, EDGE_CASE_ROWS),
        ~col("doc_id").isin(8, 11),
        depth,
        common_share,
    ).collect()
    training_texts = [
        text for doc_id, text in EDGE_CASE_ROWS if doc_id not in (8, 11, None)
    ]
    score_event = build_reference_scorer(
        sum((count_bit_contexts(text, depth) for text in training_texts), Counter()),
        depth,
    )
    score_baseline = build_reference_baseline(training_texts)
    texts = dict(EDGE_CASE_ROWS)
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    for row in actual:
        event_counts = count_bit_contexts(texts[row.doc_id], depth)
        log_prob = sum(
            count * score_event(*event) for event, count in event_counts.items()
        )
        assert row.trained == (row.doc_id not in (8, 11, None))
        assert row[2:6] == score_baseline(texts[row.doc_id])
        assert row.score == pytest.approx(log_prob / math.log(10), rel=1e-6, abs=1e-4)
        assert row.bits_per_byte == pytest.approx(
            -log_prob / math.log(2) / event_counts.total() * 8, abs=1e-6
        )


def count_shuffled_rows(spark, job_group: str) -> int:
    """Return the total number of shuffle records written by a job group."""
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    jvm_context.listenerBus().waitUntilEmpty()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in job_infos for stage_id in job.stageIds}
    return sum(
        jvm_context.statusStore().lastStageAttempt(n).shuffleWriteRecords()
        for n in stage_ids
    )


@pytest.mark.parametrize("depth", [2, 5])
def test_computes_ngram_code_lengths_without_per_bit_shuffle(spark, monkeypatch, depth):
    monkeypatch.setattr(context_tree, "_BUNDLE_GRAMS", 100, raising=False)
    rng = np.random.default_rng(7)
    alphabets = [b"abcdefghijklmnop"] * 2 + [b"xy"] * (depth - 2) + [b"a\xff"]
    ngrams = sorted(
        {
            bytes(rng.choice(list(alphabet)) for alphabet in alphabets)
            for _ in range(1_000)
        }
    )
    counts = {ngram: int(rng.integers(4)) for ngram in ngrams}
    rows = [(int.from_bytes(ngram, "little"), count) for ngram, count in counts.items()]
    counts_df = spark.createDataFrame(rows, "gram long, count long")

    spark.sparkContext.setLocalProperty(
        "spark.jobGroup.id", job_group := f"pricing-{depth}"
    )
    try:
        actual = dict(context_tree.code_lengths(counts_df, depth).collect())
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)

    def get_bit_events(ngram: bytes) -> list[tuple]:
        bits = f"{ngram[-1]:08b}"
        return [
            (bits[:position], ngram[:-1], int(bits[position])) for position in range(8)
        ]

    training_counts = Counter(
        event for ngram in ngrams for event in get_bit_events(ngram) * counts[ngram]
    )
    score_event = build_reference_scorer(training_counts, depth)
    expected = [
        sum(score_event(*event) for event in get_bit_events(ngram)) / -math.log(2)
        for ngram in ngrams
    ]
    assert actual == pytest.approx(dict(zip(dict(rows), expected)), abs=1e-7)
    assert count_shuffled_rows(spark, job_group) < 4 * len(ngrams)


def test_untrained_model_scores_eight_bits_per_byte(spark):
    actual = score_texts(
        documents(spark, EDGE_CASE_ROWS[:5]), lit(False), depth=1
    ).collect()
    assert {(row.n_known, row.train_tokens) for row in actual} == {(0, 0)}
    assert [row.bits_per_byte for row in actual] == pytest.approx([8] * 5)


def test_empty_input_returns_no_rows(spark):
    assert score_texts(documents(spark, []), lit(True), depth=1).collect() == []


def test_log_gamma(spark):
    values = [0.5, 1.0, 1.5, 7.0, 1234.5, 1e14]
    actual = spark.range(1).select([log_gamma(lit(value)) for value in values]).first()
    assert list(actual) == pytest.approx(
        list(map(math.lgamma, values)), rel=1e-13, abs=1e-10
    )


def test_sample_data_has_exact_baselines_and_low_bits_per_byte(spark, sample_dir):
    texts = dict(read_table_rows(sample_dir, "documents", "doc_id", "text"))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    score_baseline = build_reference_baseline(
        [texts[doc_id] for doc_id in texts.keys() - held_out_ids]
    )
    actual = jobs.document_likelihoods(spark, sample_dir).collect()
    assert len(actual) == len(texts)
    assert {row.doc_id for row in actual if row.held_out} == held_out_ids
    assert all(row[2:6] == score_baseline(texts[row.doc_id]) for row in actual)
    assert np.median([row.bits_per_byte for row in actual if row.held_out]) < 2.6
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0
