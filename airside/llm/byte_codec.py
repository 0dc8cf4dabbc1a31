"""Executor-side byte-level BPE encoder and decoder."""

import json

import numpy as np
import pyarrow as pa
from tiktoken import Encoding
from tokenizers import Tokenizer

from airside.llm.arrays import binary_array, get_bytes_and_offsets, lengths_to_offsets

# Token ids are packed contiguously in a binary column, the format that training jobs read.
ID = np.dtype("<u4")

_MAX_CACHE_ENTRIES = 400_000
_SHORT_CHUNK = 48

# Pre-tokenization regex that a byte-level tokenizer applies before BPE merges.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


class ByteCodec:
    """BPE codec that matches ``tokenizers`` exactly for the same file, adding no special tokens."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(self._tokenizer.to_str())
        if not _is_plain_byte_level(config):
            raise ValueError(
                f"{path} is not a byte-level BPE that leaves its text unchanged"
            )
        tokens = _token_bytes(config)
        self.size = len(tokens)
        self._tokens = pa.array(tokens, pa.binary())
        self._token_sizes = np.array([len(token) for token in tokens])
        self._starts_inside = np.array([b"\x80" <= token < b"\xc0" for token in tokens])
        # A pre-tokenization boundary depends only on bytes within this distance: the longest
        # added token plus five characters.
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._sight = (
            max((len(token.encode()) for token in added_tokens), default=0) + 20
        )
        ranks = {
            token: token_id
            for token_id, token in enumerate(tokens)
            if token_id not in added_tokens.values()
        }
        self._by_rank = Encoding(
            path,
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=added_tokens,
        )
        self._short_chunk = (
            _SHORT_CHUNK if _ids_are_ranks(self._tokenizer, config) else 0
        )
        self._remembered: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch of texts, returning the flattened token ids and their row offsets.

        No token spans from a visible ASCII character into whitespace, so texts are split at
        those boundaries and each distinct chunk is encoded once.
        """
        data, offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = _is_visible(data[:-1]) & _is_space_or_newline(data[1:])
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = binary_array(data, boundaries).view(pa.string()).dictionary_encode()
        ids, chunk_offsets = get_bytes_and_offsets(
            self._ids_of_chunks(chunks.dictionary).take(chunks.indices)
        )
        return (
            ids.view(ID),
            chunk_offsets[np.searchsorted(boundaries, offsets)] // ID.itemsize,
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids, skipping out-of-vocabulary ids. Invalid UTF-8 becomes U+FFFD."""
        data, _ = get_bytes_and_offsets(self._tokens.take(ids[ids < self.size]))
        return str(data, "utf-8", "replace")

    def concatenate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge the token ids of two texts into the encoding of their concatenation.

        A window around the boundary is re-encoded and doubled until its prefix matches ``left``
        and its suffix matches ``right``. A sequence is a valid BPE encoding if every adjacent
        token pair is, so a match beyond the pre-tokenizer's context guarantees the rest is correct.
        """
        context_size = self._sight
        window_radius = 2 * self._sight
        while True:
            start = max(len(left) - window_radius, 0)
            end = min(window_radius, len(right))
            while start > 0 and self._starts_inside[left[start]]:
                start -= 1
            while end < len(right) and self._starts_inside[right[end]]:
                end += 1
            original = np.concatenate([left[start:], right[:end]])
            reencoded = self._encode_plainly(self.decode(original))
            prefix_matches = start == 0 or np.array_equal(
                reencoded[:context_size], original[:context_size]
            )
            suffix_matches = end == len(right) or np.array_equal(
                reencoded[-context_size:], original[-context_size:]
            )
            if prefix_matches and suffix_matches:
                return np.concatenate([left[:start], reencoded, right[end:]])
            window_radius *= 2

    def _ids_of_chunks(self, chunks: pa.Array) -> pa.Array:
        """Encode chunks, batching short uncached words for ``tiktoken`` (several times faster)."""
        if len(self._remembered) > _MAX_CACHE_ENTRIES:
            self._remembered.clear()
        texts = chunks.to_numpy(zero_copy_only=False)
        encoded = np.fromiter(map(self._remembered.get, texts), object, len(texts))
        is_cache_miss = np.equal(encoded, None)
        data, offsets = get_bytes_and_offsets(chunks)
        sizes = np.diff(offsets)
        has_safe_boundaries = _is_space_or_newline(data[offsets[:-1]]) & _is_visible(
            data[offsets[1:] - 1]
        )
        batch_mask = is_cache_miss & has_safe_boundaries & (sizes <= self._short_chunk)

        ids = self._by_rank.encode_to_numpy(
            "".join(texts[batch_mask]), allowed_special="all"
        )
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_sizes[ids]),
            lengths_to_offsets(sizes[batch_mask]),
        )
        encoded[batch_mask] = binary_array(ids.astype(ID), token_offsets).to_numpy(
            zero_copy_only=False
        )
        self._remembered.update(zip(texts[batch_mask], encoded[batch_mask]))
        for position in np.flatnonzero(is_cache_miss & ~batch_mask):
            encoded[position] = self._encode_plainly(texts[position]).tobytes()
        return pa.array(encoded, pa.binary())

    def _encode_plainly(self, text: str) -> np.ndarray:
        """Encode one text. Long texts use ``tokenizers``, which handles runs of any length."""
        if len(text) <= self._short_chunk:
            return np.array(self._by_rank.encode(text, allowed_special="all"), ID)
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, ID)


def _is_visible(data: np.ndarray) -> np.ndarray:
    return (data > 32) & (data < 127)


def _is_space_or_newline(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | (data == ord("\n"))


def _ids_are_ranks(tokenizer: Tokenizer, config: dict) -> bool:
    """Check whether merging by lowest token id is equivalent to applying the merge list.

    This holds if ids increase in merge order and each token's text encodes to that token alone.
    """
    model = config["model"]
    added_ids = {token["id"] for token in config["added_tokens"]}
    merged_ids = [model["vocab"]["".join(pair)] for pair in model["merges"]]
    regular_tokens = (
        token for token, token_id in model["vocab"].items() if token_id not in added_ids
    )
    return merged_ids == sorted(set(merged_ids)) and all(
        len(tokenizer.model.tokenize(t)) == 1 for t in regular_tokens
    )


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens_match_whitespace = any(
        token["lstrip"] or token["rstrip"] or set(token["content"]) & set(" \n")
        for token in config["added_tokens"]
    )
    return (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer["use_regex"]
        and not (
            pre_tokenizer["add_prefix_space"]
            or model["dropout"]
            or model["ignore_merges"]
        )
        and not (config["normalizer"] or added_tokens_match_whitespace)
    )


def _token_bytes(config: dict) -> list[bytes]:
    """Return token bytes by id. The file stores visible bytes as Latin-1, the rest from U+0100."""
    non_printable = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    unicode_to_byte = {256 + rank: byte for rank, byte in enumerate(non_printable)}
    vocabulary = config["model"]["vocab"]
    tokens = {
        token_id: token.translate(unicode_to_byte).encode("latin-1")
        for token, token_id in vocabulary.items()
    }
    tokens |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    return [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)]
