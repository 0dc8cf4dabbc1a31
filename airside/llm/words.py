"""Whitespace tokenization. Words are delimited by space, tab, LF, VT, FF and CR."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, make_valid_utf8


def sanitized_text() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return coalesce(make_valid_utf8("text"), lit(""))


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into words, returning null for texts with no words."""
    trimmed = pc.ascii_trim_whitespace(texts.cast(pa.string()))
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))


class WordIndex(NamedTuple):
    """Dictionary-encoded words for a block of texts, so each distinct word is processed once."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def index_words(word_lists: pa.ListArray) -> WordIndex:
    encoded = word_lists.flatten().dictionary_encode()
    return WordIndex(
        encoded.dictionary, encoded.indices.to_numpy(), word_lists.offsets.to_numpy()
    )


def join_words(word_lists: pa.ListArray) -> pa.Array:
    """Join each list of words with single spaces."""
    return pc.binary_join(word_lists, " ").fill_null("")
