import math
import random
import weakref
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from airside.llm import jobs, packing, posting_search
from airside.llm.byte_codec import ID, ByteCodec
from airside.llm.packing import pack, assemble_sequences
from tests.llm.samples import EDGE_CASE_ROWS, documents, read_table_rows


def group_by_sequence(segments, window: int) -> dict[int, list]:
    """Group segments by sequence in offset order, asserting they are contiguous and fit the window."""
    sequences = defaultdict(list)
    for segment in sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    ):
        assert segment.offset == sum(
            previous.length for previous in sequences[segment.sequence_id]
        )
        assert 0 < segment.length <= window - segment.offset
        sequences[segment.sequence_id].append(segment)
    return sequences


def make_topical_texts(count: int) -> list[str]:
    """Generate texts where text n samples its words from topic n modulo 8."""
    rng = random.Random(3)
    return [
        " ".join(f"t{n % 8}w{rng.randrange(25)}" for _ in range(rng.randint(4, 14)))
        for n in range(count)
    ]


def assert_best_neighbours(texts: list[str], segments, window: int) -> None:
    """Check each sequence against a reference BM25 ranking of unused texts, quantised to 1/64."""
    term_freqs = [Counter(text.split()) for text in texts]
    doc_freqs = Counter(term for tf in term_freqs for term in tf)
    mean_length = sum(tf.total() for tf in term_freqs) / len(term_freqs)

    def bm25_weight(term: str, tf: Counter) -> int:
        idf = math.log1p(
            (len(term_freqs) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
        )
        length_norm = 1.2 * (0.25 + 0.75 * tf.total() / mean_length)
        return math.ceil(idf * tf[term] * 2.2 / (tf[term] + length_norm) * 64)

    def rank_unused(seed: int) -> list[int]:
        return sorted(
            unused_ids,
            key=lambda n: (
                -sum(bm25_weight(t, term_freqs[n]) for t in term_freqs[seed]),
                n,
            ),
        )

    # A text that ends exactly on a window boundary seeds a window containing none of its tokens.
    unused_ids, boundary_ids = set(range(len(texts))), []
    for sequence in group_by_sequence(segments, window).values():
        first_id, new_ids = sequence[0].doc_id, [
            segment.doc_id for segment in sequence if segment.doc_id in unused_ids
        ]
        if first_id not in unused_ids or not any(
            new_ids == rank_unused(seed)[: len(new_ids)] for seed in boundary_ids
        ):
            unused_ids.discard(first_id)
            neighbour_ids = [n for n in new_ids if n != first_id]
            assert neighbour_ids == rank_unused(first_id)[: len(neighbour_ids)]
        unused_ids -= set(new_ids)
        if sequence[-1].start + sequence[-1].length == sequence[-1].doc_tokens:
            boundary_ids.append(sequence[-1].doc_id)
    assert not unused_ids


def test_packs_every_token_of_edge_case_rows_exactly_once(
    spark, tokenizer_path, ids_of
):
    packed_df = pack(
        documents(spark, EDGE_CASE_ROWS), tokenizer_path, window=100, end_id=70_000
    )
    segments = packed_df.collect()
    packed_tokens = Counter(
        (segment.doc_id, segment.doc_tokens, position, token_id)
        for segment in segments
        for position, token_id in enumerate(
            np.frombuffer(segment.ids, ID).tolist(), segment.start
        )
    )
    docs_with_eos = [
        (doc_id, [*ids_of(text), 70_000]) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert packed_tokens == Counter(
        (n, len(ids), *entry) for n, ids in docs_with_eos for entry in enumerate(ids)
    )

    segments_by_sequence = group_by_sequence(segments, 100)
    assert len(segments_by_sequence) == math.ceil(packed_tokens.total() / 100)
    for sequence in assemble_sequences(packed_df, window=100, pad_id=7).collect():
        sequence_segments = segments_by_sequence[sequence.sequence_id]
        padding = 0 if sequence.tokens.bit_count() == 1 else 100 - sequence.tokens
        assert sequence.doc_ids == [segment.doc_id for segment in sequence_segments]
        assert (
            sequence.ids
            == b"".join(segment.ids for segment in sequence_segments)
            + b"\x07\0\0\0" * padding
        )


def test_fills_each_window_with_best_unused_neighbours_of_seed(spark, tokenizer_path):
    term_freqs = [Counter(text.split()) for text in make_topical_texts(80)]
    doc_freqs = Counter(term for tf in term_freqs for term in tf)
    mean_length = sum(tf.total() for tf in term_freqs) / len(term_freqs)

    def bm25(seed: int, candidate: int) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * term_freqs[candidate].total() / mean_length)
        return sum(
            math.log1p((80 - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5))
            * n
            * 2.2
            / (n + length_norm)
            for term, n in term_freqs[candidate].items()
            if term in term_freqs[seed]
        )

    docs_df = documents(spark, list(enumerate(make_topical_texts(80))))
    unused_ids, last_id = set(range(1, 80)), 0
    for segments in group_by_sequence(
        pack(docs_df, tokenizer_path, window=128).collect(), 128
    ).values():
        seed = last_id
        for segment in segments:
            if segment.doc_id in unused_ids:
                # Allow for rounding error: weights are quantised to 1/64.
                assert (
                    bm25(seed, segment.doc_id)
                    > max(bm25(seed, n) for n in unused_ids) - 14 / 64
                )
                unused_ids.remove(last_id := segment.doc_id)
    assert not unused_ids


def test_finds_best_unused_neighbours_across_shards(spark, tokenizer_path):
    texts = make_topical_texts(120) + make_topical_texts(20)
    docs_df = documents(spark, list(enumerate(texts)))
    segments = pack(docs_df, tokenizer_path, window=256, shard_documents=16).collect()
    assert_best_neighbours(texts, segments, 256)


def test_repeats_search_when_seed_candidates_are_already_used(
    spark, tokenizer_path, ids_of, monkeypatch
):
    monkeypatch.setattr(packing, "_LEAST_DEPTH", 8)
    monkeypatch.setattr(packing, "_CHAIN_DOCUMENTS", 8)
    monkeypatch.setattr(posting_search, "_FAN_IN", 4)
    texts = [
        " ".join(make_topical_texts(20)),
        *["one and the same text"] * 30,
        *make_topical_texts(30),
        "",
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    segments = pack(docs_df, tokenizer_path, window=128, shard_documents=16).collect()
    assert_best_neighbours(texts, segments, 128)
    tokens_by_doc = defaultdict(list)
    for segment in sorted(segments):
        tokens_by_doc[segment.doc_id] += np.frombuffer(segment.ids, ID).tolist()
    assert tokens_by_doc == {n: [*ids_of(text), 0] for n, text in enumerate(texts)}
    assert len(group_by_sequence(segments, 128)) == math.ceil(
        sum(map(len, tokens_by_doc.values())) / 128
    )


@pytest.mark.parametrize("shard_documents", [2_048, 50])
def test_terms_of_heavily_duplicated_text_affect_ranking(
    spark, tokenizer_path, shard_documents
):
    texts = ["an albatross", *make_topical_texts(20), *["the albatross glides"] * 110]
    docs_df = documents(spark, list(enumerate(texts)))
    segments = pack(
        docs_df, tokenizer_path, window=128, shard_documents=shard_documents
    ).collect()
    assert [segment.doc_id for segment in group_by_sequence(segments, 128)[0][:3]] == [
        0,
        21,
        22,
    ]
    assert_best_neighbours(texts, segments, 128)


def test_spreads_hot_group_across_shards_and_keeps_topics_together(
    spark, tokenizer_path
):
    texts = make_topical_texts(400) + ["one and the same text"] * 200
    docs_df = documents(spark, list(enumerate(texts)))
    segments = pack(docs_df, tokenizer_path, window=128, shard_documents=100).collect()
    shard_sizes = Counter(
        segment.sequence_id % 6 for segment in segments if segment.start == 0
    )
    assert shard_sizes.total() == 600 and max(shard_sizes.values()) < 160
    sequences = group_by_sequence(segments, 128).values()
    assert (
        sum(sequence[-1].offset + sequence[-1].length < 128 for sequence in sequences)
        <= 6
    )
    topic_sets = [
        {segment.doc_id % 8 for segment in sequence if segment.doc_id < 400}
        for sequence in sequences
    ]
    assert np.mean([len(topics) for topics in topic_sets if topics]) < 1.8
    repacked_df = pack(
        docs_df.coalesce(1), tokenizer_path, window=128, shard_documents=100
    )
    assert sorted(repacked_df.collect()) == sorted(segments)


def test_spreads_duplicates_with_same_id_across_shards(spark, tokenizer_path):
    rows = [*enumerate(make_topical_texts(200)), *[(7, "one and the same text")] * 400]
    segments = pack(
        documents(spark, rows), tokenizer_path, window=128, shard_documents=100
    ).collect()
    first_segments = [segment for segment in segments if segment.start == 0]
    assert Counter(segment.doc_id for segment in first_segments) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert (
        max(Counter(segment.sequence_id % 6 for segment in first_segments).values())
        < 160
    )


def test_releases_tokenizer_before_search(spark, tokenizer_path, monkeypatch):
    live_codecs = weakref.WeakSet()
    live_codec_counts = []

    def codec_spy(path):
        live_codecs.add(codec := ByteCodec(path))
        return codec

    def index_spy(*args):
        live_codec_counts.append(len(live_codecs))
        return posting_search.CorpusIndex(*args)

    monkeypatch.setattr(packing, "ByteCodec", codec_spy)
    monkeypatch.setattr(packing, "CorpusIndex", index_spy)
    pack(
        documents(spark, list(enumerate(make_topical_texts(4)))),
        tokenizer_path,
        shard_documents=2,
    )
    assert live_codec_counts == [0]


def test_flushes_spans_in_batches_without_changing_output(
    spark, tokenizer_path, monkeypatch
):
    docs_df = documents(
        spark, [*enumerate(make_topical_texts(70)), (None, "t1w1"), (3, None)]
    )
    expected = Counter(
        pack(docs_df, tokenizer_path, window=256, shard_documents=16).collect()
    )
    batch_sizes = []
    create_dataframe = spark.createDataFrame

    def create_dataframe_spy(spans, schema):
        batch_sizes.append(len(spans))
        return create_dataframe(spans, schema)

    monkeypatch.setattr(packing, "_HELD_SPANS", 10, raising=False)
    monkeypatch.setattr(spark, "createDataFrame", create_dataframe_spy)
    assert (
        Counter(pack(docs_df, tokenizer_path, window=256, shard_documents=16).collect())
        == expected
    )
    assert max(batch_sizes) < sum(batch_sizes) / 2


def test_breaks_ties_by_lowest_id_and_handles_empty_input(spark, tokenizer_path):
    segments = pack(
        documents(spark, [(9, None), (3, ""), (5, "")]), tokenizer_path
    ).collect()
    assert sorted((segment.offset, segment.doc_id) for segment in segments) == [
        (0, 3),
        (1, 5),
        (2, 9),
    ]
    assert pack(documents(spark, []), tokenizer_path).collect() == []


def test_checksums_on_sample_data(spark, sample_dir, ids_of):
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    tokens_by_doc = {doc_id: np.array([*ids_of(text), 0], ID) for doc_id, text in rows}
    segments = jobs.packed_documents(spark, sample_dir).collect()
    packed_counts = Counter()
    for segment in sorted(segments):
        assert segment.start == packed_counts[
            segment.doc_id
        ] and segment.doc_tokens == len(tokens_by_doc[segment.doc_id])
        assert segment.ids_crc32 == zlib.crc32(
            tokens_by_doc[segment.doc_id][segment.start :][: segment.length]
        )
        packed_counts[segment.doc_id] += segment.length
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert packed_counts.total() > 0.99 * 1024 * len(group_by_sequence(segments, 1024))
