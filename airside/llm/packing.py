"""Pack documents into training sequences alongside their nearest BM25 neighbours.

Document frequencies are computed over the whole corpus. The first document in a window is its
seed. The seed's unused BM25 neighbours from the whole corpus are appended in descending score order
until the window is full. The last one overflows into another window and seeds it, forming a chain.

Many chains are built concurrently. Each pass scores every shard against an index of the seeds'
terms, merges the top matches, and fills the windows in order. Once all documents are used, the
remaining tails of the chains are concatenated, so only the final window needs padding.
"""

import math
import string
import zlib
from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    bit_count,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from airside.llm.arrays import (
    binary_array,
    get_bytes_and_offsets,
    count_within_rows,
    lengths_to_offsets,
    offsets_to_row_indices,
    reduce_rows,
    struct_array,
)
from airside.llm.byte_codec import ID, ByteCodec
from airside.llm.posting_search import (
    ROW_GROUP_BYTES,
    TERMS,
    WEIGHT_BITS,
    CorpusIndex,
    InvertedIndex,
    top_match_indices,
)
from airside.llm.tasks import block_udf, iter_blocks, broadcast_model
from airside.llm.words import index_words, split_words, sanitized_text
from airside.sources.scratch import new_scratch_path

# Standard BM25 parameters for term frequency saturation and document length normalisation.
K1, B = 1.2, 0.75

# Postings store BM25 weights quantised to multiples of 1/64.
_WEIGHT_SCALE = 64

# Target number of documents per chain. More chains mean fewer but larger passes.
_CHAIN_DOCUMENTS = 32
_MAX_CHAINS = 1_024
_LEAST_DEPTH = 128
# Buffered spans are flushed at the end of a pass once there are at least this many.
_HELD_SPANS = 32_768

# Sort key that assigns document indices and therefore breaks score ties. Nulls sort last.
_ORDER = ["doc_id", "digest"]

_ENTRY_SCHEMA = "ids binary, postings binary, tokens long"
_SPAN_SCHEMA = "row long, start long, length long, position long"
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long"


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = 1024,
    end_id: int = 0,
    shard_documents: int = 2_048,
    shard_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and pack into sequences of ``window`` tokens.

    Returns one row per document piece, with ``doc_id``, ``start`` (token offset in the document),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in that sequence, and token ``ids`` as
    little-endian 32-bit integers. Shards hold at most ``shard_documents`` or about ``shard_bytes``.
    This bounds task memory but not search cost: every seed is scored against every unused document,
    so the work is quadratic in corpus size. Sequences are numbered in fill order. All terms are
    scored, regardless of their frequency.

    Every row is packed: a null or empty text yields only ``end_id``, a long text spans sequences,
    duplicate rows are packed separately and null ids are preserved. Heavily duplicated texts are
    spread across tasks, even if they share an id. Ties go to the smaller id. Other columns are
    ignored, empty input yields no pieces, and the result is independent of input partitioning.
    """
    entries, statistics, id_dtype = _materialize_entries(docs, tokenizer_path, end_id)
    if statistics.documents <= shard_documents and statistics.bytes <= shard_bytes:
        shard = entries.drop("ids").groupBy()
        spans = shard.applyInArrow(
            lambda rows: _lay_out_one_shard(rows, window), _SPAN_SCHEMA
        )
    else:
        spans = _lay_out_all_shards(entries, window, shard_documents, shard_bytes)
    return _split_spans(
        entries.join(spans.hint("shuffle_hash"), "row"), id_dtype, window
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into rows of ``sequence_id``, ``tokens``, ordered ``doc_ids`` and ``ids``.

    A short sequence is padded to ``window`` unless its length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    token_ids = aggregate(
        col("pieces.ids"), lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_length = (
        when(bit_count("tokens") == 1, col("tokens")).otherwise(window).cast("int")
    )
    padding = lit(np.array(pad_id, ID).tobytes())
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("tokens"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "tokens",
            col("pieces.doc_id").alias("doc_ids"),
            rpad(token_ids, padded_length * ID.itemsize, padding).alias("ids"),
        )
    )


@dataclass(frozen=True)
class CorpusStatistics:
    """Corpus-level statistics for BM25 scoring."""

    documents: int
    words: int
    bytes: int
    documents_with: np.ndarray

    def postings(self, texts: pa.Array) -> pa.Array:
        """Encode each text's distinct terms and their BM25 weights as postings."""
        terms, counts, offsets = _count_terms(texts)
        relative_length = reduce_rows(counts, offsets) * (
            self.documents / max(self.words, 1)
        )
        doc_freq = self.documents_with[terms]
        idf = np.log1p((self.documents - doc_freq + 0.5) / (doc_freq + 0.5))
        length_norm = (
            K1 * (1 - B + B * relative_length)[offsets_to_row_indices(offsets)]
        )
        weights = np.ceil(
            idf * counts * (K1 + 1) / (counts + length_norm) * _WEIGHT_SCALE
        )
        postings = (terms << WEIGHT_BITS | weights.astype(np.int64)).astype(np.uint32)
        return binary_array(postings, offsets)


class _Layout:
    """Track document positions in the token stream formed by concatenating all sequences.

    The last document in a window is split at the last window boundary it reaches. Its tail is
    deferred until the window it seeds is filled. ``spans`` buffers the (document, start, length,
    position) tuples added since the last call to ``take_spans``.
    """

    def __init__(self, lengths: np.ndarray, window: int):
        self.lengths, self.window = lengths, window
        self.unused = np.ones(len(lengths), bool)
        self.left = len(lengths)
        self.laid = 0
        self.tails: dict[int, int] = {}
        self.spans: list[tuple[int, ...]] = []

    def fill(self, seed: int, neighbours: np.ndarray) -> int:
        """Fill the seed's window and return the next seed, or -1 if the corpus is exhausted first.

        If other windows have used too many ``neighbours``, return ``seed`` without changing state.
        """
        is_new_seed = int(self.unused[seed])
        tail_length = (
            self.lengths[seed] % self.window if is_new_seed else self.tails[seed]
        )
        candidates = neighbours[self.unused[neighbours] & (neighbours != seed)]
        num_needed = (
            np.searchsorted(
                np.cumsum(self.lengths[candidates]), self.window - tail_length
            )
            + 1
        )
        can_fill = num_needed <= len(candidates)
        if not can_fill and len(candidates) + is_new_seed < self.left:
            return seed
        if is_new_seed:
            self._place(np.array([seed]))
            self._hold_tail()
        self.place_tail(seed)
        self._place(candidates[:num_needed])
        if not can_fill:
            return -1
        return self._hold_tail()

    def place_tail(self, document: int) -> None:
        tail_length = self.tails.pop(document)
        self._add_span(document, self.lengths[document] - tail_length, tail_length)

    def take_spans(self, rows: np.ndarray) -> pa.Table:
        documents, start, length, position = (
            np.array(self.spans, np.int64).reshape(-1, 4).T
        )
        self.spans = []
        spans = {
            "row": rows[documents],
            "start": start,
            "length": length,
            "position": position,
        }
        return pa.table(spans).filter(length > 0)

    def _add_span(self, document: int, start: int, length: int) -> None:
        self.spans.append((document, start, length, self.laid))
        self.laid += length

    def _place(self, documents: np.ndarray) -> None:
        for document, length in zip(
            documents.tolist(), self.lengths[documents].tolist()
        ):
            self._add_span(document, 0, length)
        self.unused[documents] = False
        self.left -= len(documents)

    def _hold_tail(self) -> int:
        """Defer the last document's overflow past the window boundary and return its index."""
        document, start, length, position = self.spans.pop()
        self.tails[document], self.laid = self.laid % self.window, position
        self._add_span(document, start, length - self.tails[document])
        return document


def _materialize_entries(
    docs: DataFrame, tokenizer_path: str, end_id: int
) -> tuple[DataFrame, CorpusStatistics, np.dtype]:
    """Write each document's token ids and postings, then release the broadcast tokenizer."""
    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("long"), sanitized_text().alias("text"))
    statistics = _corpus_statistics(texts)
    codec = ByteCodec(tokenizer_path)
    # Store and shuffle token ids in the smallest dtype that fits them.
    id_dtype = np.min_scalar_type(max(codec.size - 1, end_id))
    models_bc = broadcast_model(spark, (statistics, codec))

    def encode_entries(block: pa.Array) -> pa.Array:
        statistics, codec = models_bc.value
        ids, offsets = codec.encode(block)
        terminated_ids = np.insert(ids.astype(id_dtype), offsets[1:], end_id)
        return struct_array(
            ids=binary_array(terminated_ids, offsets + np.arange(len(offsets))),
            postings=statistics.postings(block),
            tokens=np.diff(offsets).astype(np.int64) + 1,
        )

    encoded = texts.select(
        "doc_id",
        xxhash64("text").alias("digest"),
        block_udf(encode_entries, _ENTRY_SCHEMA)("text").alias("entry"),
    )
    row_id = monotonically_increasing_id().alias("row")
    entries = encoded.select(row_id, "doc_id", "digest", "entry.*")
    path = new_scratch_path(spark, "packing-entries")
    entries.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    models_bc.destroy()
    return spark.read.schema(entries.schema).parquet(path), statistics, id_dtype


def _lay_out(
    rows: np.ndarray,
    lengths: np.ndarray,
    find_neighbours: Callable,
    window: int,
    chains: int,
) -> Iterator[pa.Table]:
    """Fill windows until every document is used, yielding document spans in batches.

    ``find_neighbours(seeds, unused, depth)`` returns each seed's top unused documents. A seed that
    runs out of candidates is retried in the next pass, so the depth limit never makes it miss a
    neighbour. A candidate list longer than the window is always enough for the first seed.
    """
    layout = _Layout(lengths, window)
    seeds, depth = [], _LEAST_DEPTH
    while layout.left:
        new_seeds = np.flatnonzero(layout.unused)[: chains - len(seeds)].tolist()
        query_seeds = seeds + new_seeds
        num_active = len(seeds)
        seeds, num_deferred = [], 0
        for i, (seed, candidates) in enumerate(
            zip(query_seeds, find_neighbours(query_seeds, layout.unused, depth))
        ):
            if i >= num_active and not layout.unused[seed]:
                continue
            next_seed = layout.fill(seed, candidates)
            num_deferred += next_seed == seed
            if next_seed >= 0 and not layout.unused[next_seed]:
                seeds.append(next_seed)
        target_depth = (
            2 * depth if num_deferred > len(query_seeds) / 16 else depth * 7 // 8
        )
        depth = max(min(target_depth, max(window, chains) + 1), _LEAST_DEPTH)
        if len(layout.spans) >= _HELD_SPANS:
            yield layout.take_spans(rows)
    for seed in seeds:
        layout.place_tail(seed)
    yield layout.take_spans(rows)


def _lay_out_all_shards(
    entries: DataFrame, window: int, shard_documents: int, shard_bytes: int
) -> DataFrame:
    """Build multiple chains with a distributed shard search, writing spans incrementally."""
    spark = entries.sparkSession
    sorted_entries = entries.orderBy(*map(asc_nulls_last, _ORDER)).select(
        "row", "tokens"
    )
    rows, lengths = (column.to_numpy() for column in sorted_entries.toArrow().columns)
    chains = min(math.ceil(len(rows) / _CHAIN_DOCUMENTS), _MAX_CHAINS)
    path = new_scratch_path(spark, "packing-spans")
    with closing(
        CorpusIndex(entries, rows, shard_documents, shard_bytes, lengths)
    ) as index:
        for spans in filter(
            len, _lay_out(rows, lengths, index.neighbours, window, chains)
        ):
            spark.createDataFrame(spans, _SPAN_SCHEMA).coalesce(1).write.mode(
                "append"
            ).parquet(path)
    return spark.read.schema(_SPAN_SCHEMA).parquet(path)


def _lay_out_one_shard(entries: pa.Table, window: int) -> pa.Table:
    """Compute spans in one task. An in-memory index makes passes cheap, so one chain is enough."""
    entries = entries.sort_by([(name, "ascending") for name in _ORDER])
    postings = entries["postings"].combine_chunks()
    index = InvertedIndex(postings, np.arange(len(postings)))

    def find_neighbours(seeds: list[int], unused: np.ndarray, depth: int) -> np.ndarray:
        return top_match_indices(
            [index.search(postings.take(seeds))[:, unused]], len(seeds), depth
        )

    rows = entries["row"].to_numpy()
    lengths = entries["tokens"].to_numpy()
    return pa.concat_tables(_lay_out(rows, lengths, find_neighbours, window, chains=1))


def _count_terms(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return each text's distinct terms, counts and offsets, ignoring case and outer punctuation."""
    words = index_words(split_words(texts))
    normalized = pc.ascii_trim(pc.utf8_lower(words.distinct), string.punctuation).view(
        pa.binary()
    )
    hashes = np.fromiter(
        map(zlib.crc32, normalized.to_numpy(zero_copy_only=False)),
        np.uint32,
        len(normalized),
    )
    return count_within_rows((hashes % TERMS)[words.codes], words.offsets)


def _corpus_statistics(texts: DataFrame) -> CorpusStatistics:
    """Compute document frequencies and total document, word and byte counts in a single pass."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(TERMS + 3, np.int64)
        for batch in batches:
            for block_slice in iter_blocks(batch["text"]):
                block = batch["text"][block_slice]
                terms, counts, _ = _count_terms(block)
                counters[:TERMS] += np.bincount(terms, minlength=TERMS)
                counters[TERMS:] += [
                    len(block),
                    counts.sum(),
                    len(get_bytes_and_offsets(block)[0]),
                ]
        nonzero = np.flatnonzero(counters)
        yield pa.record_batch({"counter": nonzero, "count": counters[nonzero]})

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "counter long, count long"
    )
    totals = (
        partial_counts.groupBy("counter").agg(F.sum("count").alias("count")).toArrow()
    )
    counters = np.zeros(TERMS + 3, np.int64)
    counters[totals["counter"].to_numpy()] = totals["count"].to_numpy()
    num_docs, num_words, num_bytes = counters[TERMS:].tolist()
    return CorpusStatistics(num_docs, num_words, num_bytes, counters[:TERMS])


def _split_spans(spans: DataFrame, id_dtype, window: int) -> DataFrame:
    """Split document spans at window boundaries."""

    def upcast_ids(compact_ids: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(compact_ids)
        return binary_array(
            data.view(id_dtype).astype(ID), offsets // id_dtype.itemsize
        )

    sequence_ids = expr(
        f"sequence(position div {window}, (position + length - 1) div {window})"
    )
    window_start = col("sequence_id") * window
    piece_position = greatest("position", window_start)
    start = col("start") + piece_position - col("position")
    length = (
        least(col("position") + col("length"), window_start + window) - piece_position
    )
    ids = col("ids").substr(start * id_dtype.itemsize + 1, length * id_dtype.itemsize)
    pieces = spans.withColumn("sequence_id", explode(sequence_ids)).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        col("tokens").alias("doc_tokens"),
        "sequence_id",
        (piece_position - window_start).alias("offset"),
        ids.alias("ids"),
    )

    def upcast_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_slice in iter_blocks(batch["ids"]):
                block = batch[block_slice]
                yield block.drop_columns("ids").append_column(
                    "ids", upcast_ids(block["ids"])
                )

    return pieces.mapInArrow(upcast_batches, f"{_PIECE_SCHEMA}, ids binary")
