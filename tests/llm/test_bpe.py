import hashlib
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airside.llm import bpe, jobs
from airside.llm.byte_codec import ID, ByteCodec
from tests.llm.samples import EDGE_CASE_ROWS, documents, read_table_rows

FRAGMENTS = [
    *"a e th ing A 1 23 . ! ' 's 'll 're é 漢 😀 <| <|endoftext|> |>".split(),
    *[
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        " ",
        " ",
        "a" * 150,
        " " * 70,
        "=" * 300,
        "0" * 90,
    ],
]
tricky_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join)


@pytest.fixture(scope="module")
def codec(tokenizer_path):
    return ByteCodec(tokenizer_path)


@settings(deadline=None, max_examples=150, derandomize=True)
@given(texts=st.lists(tricky_texts | st.text(), max_size=4))
def test_chunked_encoding_matches_reference_tokenizer(codec, ids_of, texts):
    ids, offsets = codec.encode(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == list(
        map(ids_of, texts)
    )


@settings(deadline=None, max_examples=300, derandomize=True)
@given(text=tricky_texts, repeats=st.integers(1, 12), split_fraction=st.floats(0, 1))
def test_concatenation_is_exact_at_any_split_point(
    codec, ids_of, text, repeats, split_fraction
):
    text *= repeats
    split_at = int(split_fraction * len(text))
    left, right = (
        np.array(ids_of(part), ID) for part in (text[:split_at], text[split_at:])
    )
    assert codec.concatenate(left, right).tolist() == ids_of(text)


@pytest.mark.parametrize("leaf_bytes", [7, 1_000])
def test_encoding_matches_reference_and_round_trips_at_any_tree_depth(
    spark, tokenizer_path, ids_of, leaf_bytes
):
    long_texts = [
        "a" * 5_001,
        "😀漢" * 700,
        " " * 3_000 + "x",
        "<|endoftext|>" * 200,
        "it'll " * 500,
    ]
    rows = [
        (doc_id, text and text[: 600 * leaf_bytes]) for doc_id, text in EDGE_CASE_ROWS
    ]
    rows += [
        *enumerate(long_texts, 100),
        (100, long_texts[0]),
        (100, long_texts[1]),
        (None, long_texts[2]),
    ]
    encoded_df = bpe.encode(documents(spark, rows), tokenizer_path, leaf_bytes)
    actual = bpe.decode(encoded_df, tokenizer_path).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(
        (doc_id, text or "") for doc_id, text in rows
    )
    assert all(
        np.frombuffer(row.ids, ID).tolist() == ids_of(row.text) for row in actual
    )


def test_encodes_every_duplicate_of_long_row(spark, tokenizer_path, ids_of):
    rows = [(None, "unsplittable" * 30)] * 150 + [(None, "short"), (1, "another" * 40)]
    actual = bpe.encode(
        documents(spark, rows), tokenizer_path, leaf_bytes=100
    ).collect()
    assert Counter(
        (row.doc_id, *np.frombuffer(row.ids, ID).tolist()) for row in actual
    ) == Counter((doc_id, *ids_of(text)) for doc_id, text in rows)


def test_decoding_malformed_and_unknown_ids_matches_reference(
    spark, tokenizer_path, tokenizer
):
    id_lists = [tokenizer.encode("😀 漢").ids[1:], [50256, 70_000, 64], []]
    rows = [(np.array(ids, ID).tobytes(),) for ids in id_lists] + [(None,)]
    decoded_df = bpe.decode(spark.createDataFrame(rows, "ids binary"), tokenizer_path)
    actual = decoded_df.select(
        bpe.id_list("ids"), bpe.id_count("ids"), "text"
    ).collect()
    expected = [
        (ids, len(ids), tokenizer.decode(ids, skip_special_tokens=False))
        for ids in id_lists
    ]
    assert actual == [*expected, (None, None, "")]


def test_empty_input_returns_no_rows(spark, tokenizer_path):
    encoded_df = bpe.encode(documents(spark, []), tokenizer_path)
    assert bpe.decode(encoded_df, tokenizer_path).collect() == []


def test_rejects_non_byte_level_tokenizer(tokenizer_path):
    with pytest.raises(ValueError, match="byte-level"):
        ByteCodec(os.path.join(os.path.dirname(tokenizer_path), "word_bpe_49k.json"))


def test_token_digests_on_sample_data(spark, sample_dir, ids_of):
    def compute_digests(doc_id: int, text: str) -> tuple:
        ids = np.array(ids_of(text), ID)
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(x).hexdigest() for x in (ids, text.encode())),
        )

    expected = [
        compute_digests(*row)
        for row in read_table_rows(sample_dir, "documents", "doc_id", "text")
    ]
    assert sorted(jobs.token_digests(spark, sample_dir).collect()) == sorted(expected)
