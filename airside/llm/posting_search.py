"""Top-k document search for a batch of seeds across all shards of a corpus.

Documents are identified by index. Each match is a 64-bit sort key with the negated score in the
high bits and the document index in the low bits, so ascending keys order matches by descending
score, with ties broken by index.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from airside.llm.arrays import (
    binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    reduce_rows,
)
from airside.llm.tasks import iter_blocks, slice_by_size, broadcast_model
from airside.sources.filesystem import Folder
from airside.sources.scratch import new_scratch_path

# Terms are hashed into a fixed range to bound the size of the frequency table. A posting stores
# the term in its high bits and an integer weight in the remaining bits.
_TERM_BITS = 20
WEIGHT_BITS = 32 - _TERM_BITS
TERMS = 2**_TERM_BITS

# Tasks read whole row groups, so small row groups balance the search across tasks.
ROW_GROUP_BYTES = 4 * 2**20

# A shard's longest posting lists are faster to sum as rows of a dense matrix. The row limit keeps
# the sums exact in float32, so scores do not depend on which lists are selected.
_MATRIX_SHARE = 1 / 32
_MATRIX_ROWS = 1_024
# Approximate bytes of seed postings per block when expanding posting lists.
_SEED_BYTES = 2**16
# Equivalent limits for the seed index, whose posting lists are expanded in chunks of a few MB.
_SEED_MATRIX_SHARE = 1 / 12
_SEED_MATRIX_ROWS = 384
_RUN_HITS = 2**19
# Cost of accumulating one posting list entry, measured in matrix cell multiplications.
_CELLS_PER_HIT = 144
# Compact the table once live documents make up less than this fraction of it.
_LIVE_SHARE = 2 / 3
# Approximate maximum size of a compacted file relative to an input split, so it is read as one.
_SPLIT_SHARE = 0.9
# Storage overhead per document: the row id and the length prefix of its postings.
_ROW_BYTES = 12
# Maximum number of task results merged at each node of the tree reduction.
_FAN_IN = 8
# Number of searches between JVM garbage collections that release finished jobs' resources.
_RELEASE_EVERY = 8
# ``monotonically_increasing_id`` stores the row number within a partition in its low bits.
_PARTITION_STEP = 2**33


class InvertedIndex:
    """In-memory index of one shard's postings, sorted by term."""

    def __init__(self, doc_postings: pa.Array, doc_indices: np.ndarray):
        self._numbers = doc_indices
        documents, terms, weights = _unpack_postings(doc_postings)
        list_sizes = np.bincount(terms, minlength=TERMS)
        frequent_terms = np.flatnonzero(list_sizes > _MATRIX_SHARE * len(doc_indices))
        frequent_terms = frequent_terms[
            np.argsort(list_sizes[frequent_terms])[-_MATRIX_ROWS:]
        ]

        # Row 0 is an all-zero placeholder for terms stored as sparse posting lists.
        self._matrix_row = np.zeros(TERMS, np.int16)
        self._matrix_row[frequent_terms] = np.arange(1, len(frequent_terms) + 1)
        self._matrix = np.zeros(
            (len(frequent_terms) + 1, len(doc_indices)), np.float32, order="F"
        )
        rows = self._matrix_row[terms]
        self._matrix[rows, documents] = weights
        self._matrix[0] = list_sizes[frequent_terms] = 0

        sparse_postings = np.sort(
            ((terms << 31 | documents) << WEIGHT_BITS | weights)[rows == 0]
        )
        self._documents = (sparse_postings >> WEIGHT_BITS & 2**31 - 1).astype(np.int32)
        self._weights = (sparse_postings & 2**WEIGHT_BITS - 1).astype(np.int16)
        self._list_offsets = lengths_to_offsets(list_sizes)

    def search(self, seeds: pa.Array) -> np.ndarray:
        """Score every document against the terms in each seed's postings and return sort keys."""
        num_docs = len(self._numbers)
        query_matrix = np.zeros((len(seeds), len(self._matrix)), np.float32)
        scores = np.empty((len(seeds), num_docs), np.int64)
        for block in iter_blocks(seeds, _SEED_BYTES):
            seed_indices, terms, _ = _unpack_postings(seeds[block])
            query_matrix[block][seed_indices, self._matrix_row[terms]] = 1
            starts = self._list_offsets[terms]
            list_sizes = self._list_offsets[terms + 1] - starts
            hits = concat_ranges(starts, list_sizes)
            flat_indices = (
                np.repeat(seed_indices * num_docs, list_sizes) + self._documents[hits]
            )
            sums = np.bincount(flat_indices, self._weights[hits], scores[block].size)
            scores[block] = sums.reshape(-1, num_docs)
        scores += (query_matrix @ self._matrix).astype(np.int32)
        scores <<= 32
        return np.subtract(self._numbers, scores, out=scores)


class SeedIndex:
    """Inverted index from terms to seeds, built once and reused across unsorted shards.

    Terms are ranked by the number of seeds containing them. Terms in no seed have rank -1.
    """

    def __init__(self, seeds: pa.Array):
        seed_indices, terms, _ = _unpack_postings(seeds)
        term_seed_keys = np.sort(terms << 32 | seed_indices)
        self._seed_type = np.min_scalar_type(len(seeds))
        offsets = np.append(
            np.flatnonzero(np.diff(term_seed_keys >> 32, prepend=-1)),
            len(term_seed_keys),
        )
        list_sizes = np.diff(offsets)
        order = np.argsort(~list_sizes.astype(self._seed_type), kind="stable")
        self._rank = np.full(TERMS, -1, np.int32)
        self._rank[term_seed_keys[offsets[order]] >> 32] = np.arange(len(order))
        posting_lists = binary_array(
            term_seed_keys.astype(self._seed_type), offsets
        ).cast(pa.large_binary())
        self._sizes = list_sizes[order]
        self._lists = posting_lists.take(order)

        num_rows = min(
            np.count_nonzero(list_sizes > _SEED_MATRIX_SHARE * len(seeds)),
            _SEED_MATRIX_ROWS,
        )
        self._matrix = np.zeros((num_rows, len(seeds)), np.float32)
        ranks = np.arange(num_rows)
        self._matrix[
            np.repeat(ranks, self._sizes[:num_rows]), self._seeds_with(ranks)
        ] = 1

    def best(
        self, shards: Iterable[tuple[pa.Array, np.ndarray]], depth: int
    ) -> np.ndarray:
        """Return each seed's ``depth`` smallest keys across (postings, document indices) shards."""
        num_seeds = self._matrix.shape[1]
        top_keys = np.empty((num_seeds, 0), np.int64)
        for postings, doc_indices in shards:
            scores = self._scores(postings)
            if top_keys.shape[1] == depth:
                keys = _keys_below(top_keys.max(axis=1), scores, doc_indices)
            elif len(doc_indices) >= 4 * depth:
                keys = _keys_below(
                    _initial_thresholds(scores, depth), scores, doc_indices
                )
            else:
                keys = _encode_sort_keys(scores.T, doc_indices)
            top_keys = _merge_smallest_keys([top_keys, keys], num_seeds, depth)
        return top_keys

    def _seeds_with(self, ranks: np.ndarray) -> np.ndarray:
        """Return the concatenated posting lists of the terms with the given ranks."""
        return get_bytes_and_offsets(self._lists.take(ranks))[0].view(self._seed_type)

    def _scores(self, postings: pa.Array) -> np.ndarray:
        """Score each document's postings against every seed.

        Only documents with enough frequent terms use the dense matrix. The dense and sparse paths
        produce identical scores.
        """
        documents, terms, weights = _unpack_postings(postings)
        (num_rows, num_seeds), ranks = self._matrix.shape, self._rank.take(terms)
        frequent_indices = np.flatnonzero((ranks >= 0) & (ranks < num_rows))
        frequent_docs = documents.take(frequent_indices)
        frequent_ranks = ranks.take(frequent_indices)
        saved_hits = np.bincount(
            frequent_docs, self._sizes.take(frequent_ranks), len(postings)
        )
        use_dense = saved_hits * _CELLS_PER_HIT > self._matrix.size
        doc_matrix = np.zeros((len(postings), num_rows), np.float32)
        doc_matrix.ravel()[frequent_docs * num_rows + frequent_ranks] = weights.take(
            frequent_indices
        )
        scores = np.zeros((len(postings), num_seeds), np.int32)
        scores[use_dense] = doc_matrix[use_dense] @ self._matrix
        ranks[frequent_indices[use_dense.take(frequent_docs)]] = -1

        sparse_indices = np.flatnonzero(ranks >= 0)
        offsets = np.searchsorted(
            sparse_indices, np.searchsorted(documents, np.arange(len(postings) + 1))
        )
        ranks = ranks.take(sparse_indices)
        weights = weights.take(sparse_indices).view(np.int32)
        list_sizes = self._sizes.take(ranks)
        hit_counts = reduce_rows(list_sizes, offsets)
        for chunk in slice_by_size(hit_counts, _RUN_HITS):
            posting_slice = slice(offsets[chunk.start], offsets[chunk.stop])
            flat_indices = np.repeat(
                np.arange(chunk.start, chunk.stop) * num_seeds, hit_counts[chunk]
            )
            flat_indices += self._seeds_with(ranks[posting_slice])
            np.add.at(
                scores.ravel(),
                flat_indices,
                np.repeat(weights[posting_slice], list_sizes[posting_slice]),
            )
        return scores


class CorpusIndex:
    """Search a stored table of ``row`` and ``postings`` shard by shard within each partition.

    ``row`` comes from ``monotonically_increasing_id``, and ``rows`` maps document indices to it.

    A document is live if it is unused or a seed. Once it is not live in a search, it must not be
    live in any later one. As such documents accumulate, weighted by ``sizes``, the table is
    compacted into progressively smaller copies that are balanced across tasks. ``close`` deletes
    the last copy; the source table is never modified.
    """

    def __init__(
        self,
        table: DataFrame,
        rows: np.ndarray,
        shard_documents: int,
        shard_bytes: int,
        sizes: np.ndarray | None = None,
    ):
        self._spark, self._rows = table.sparkSession, rows
        self._shard_limits = shard_documents, shard_bytes
        self._tasks = self._spark.sparkContext.defaultParallelism
        self._table = table.select("row", "postings").coalesce(self._tasks)
        partition_offsets = lengths_to_offsets(np.bincount(rows // _PARTITION_STEP))
        self._numbering = broadcast_model(
            self._spark, (partition_offsets, np.argsort(rows).astype(np.uint32))
        )
        self._searches = 0
        self._sizes = np.ones(len(rows), np.uint8) if sizes is None else sizes
        self._stored_documents, self._stored_size = len(rows), self._sizes.sum()
        self._copy: Folder | None = None

    def neighbours(
        self, seeds: list[int], unused: np.ndarray, depth: int
    ) -> np.ndarray:
        """Return each seed's top ``depth`` documents among ``unused``, by descending score."""
        self._release_leftovers()
        self._drop_used(seeds, unused)
        query_bc = broadcast_model(
            self._spark, (self._postings_of(seeds), np.packbits(unused))
        )
        row_mapping_bc = self._numbering
        shard_limits = self._shard_limits
        num_seeds = len(seeds)

        def iter_unused_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for batch in batches:
                unused_docs, doc_indices = _filter_by_bitmap(
                    batch, row_mapping_bc.value, query_bc.value[1]
                )
                for shard in _iter_shards(unused_docs["postings"], *shard_limits):
                    yield unused_docs["postings"][shard], doc_indices[shard]

        def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            yield SeedIndex(query_bc.value[0]).best(iter_unused_shards(batches), depth)

        def deserialize_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
            for batch in batches:
                for keys in batch["keys"]:
                    yield np.frombuffer(keys.as_buffer(), np.int64).reshape(
                        num_seeds, -1
                    )

        def reduce_partitions(table: DataFrame, extract_keys) -> DataFrame:
            def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                yield pa.record_batch(
                    {
                        "keys": [
                            _merge_smallest_keys(
                                extract_keys(batches), num_seeds, depth
                            ).tobytes()
                        ]
                    }
                )

            return table.mapInArrow(merge, "keys binary")

        partial_results = reduce_partitions(self._table, search_shards)
        num_tasks = self._tasks
        while num_tasks > _FAN_IN:
            num_tasks = math.ceil(num_tasks / _FAN_IN)
            partial_results = reduce_partitions(
                partial_results.repartition(num_tasks), deserialize_keys
            )
        top_matches = top_match_indices(
            deserialize_keys(partial_results.toArrow().to_batches()), num_seeds, depth
        )
        query_bc.destroy()
        # Arrow's memory pool would otherwise retain the driver memory freed by each pass.
        pa.default_memory_pool().release_unused()
        return top_matches

    def close(self) -> None:
        if self._copy:
            self._copy.delete()
        self._numbering.destroy()

    def _drop_used(self, seeds: list[int], unused: np.ndarray) -> None:
        """Compact the table if needed. Copies shrink geometrically, so total writes are linear."""
        is_live = unused.copy()
        is_live[seeds] = True
        live_size, (shard_documents, _) = (
            self._sizes.sum(where=is_live),
            self._shard_limits,
        )
        if (
            self._stored_documents <= shard_documents
            or live_size >= _LIVE_SHARE * self._stored_size
        ):
            return
        row_mapping_bc = self._numbering
        live_bitmap_bc = broadcast_model(self._spark, np.packbits(is_live))

        def filter_live(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield _filter_by_bitmap(
                    batch, row_mapping_bc.value, live_bitmap_bc.value
                )[0]

        schema = self._table.schema
        path = new_scratch_path(self._spark, "packing-postings")
        # Postings are hashes, so they gain nothing from compression or dictionary encoding.
        write_options = {
            "parquet.block.size": ROW_GROUP_BYTES,
            "parquet.enable.dictionary": False,
        }
        live_docs = _balance_by_bytes(
            self._table.mapInArrow(filter_live, schema), self._tasks
        )
        live_docs.write.options(**write_options).parquet(path, compression="none")
        live_bitmap_bc.destroy()
        if self._copy:
            self._copy.delete()
        self._copy = Folder(self._spark, path)
        self._table = (
            self._spark.read.schema(schema).parquet(path).coalesce(self._tasks)
        )
        self._stored_documents, self._stored_size = np.count_nonzero(is_live), live_size

    def _release_leftovers(self) -> None:
        """Run JVM GC periodically so Spark releases finished jobs' broadcasts and shuffle files."""
        if self._searches % _RELEASE_EVERY == 0:
            self._spark._jvm.System.gc()
        self._searches += 1

    def _postings_of(self, seeds: list[int]) -> pa.Array:
        rows = self._rows[seeds]
        # Use a SQL predicate because ``isin`` would make one JVM call per value.
        predicate = f"`row` IN ({', '.join(map(str, rows))})"
        seed_table = self._table.filter(predicate).toArrow().sort_by("row")
        positions = np.searchsorted(seed_table["row"].to_numpy(), rows)
        return seed_table["postings"].take(positions).combine_chunks()


def top_match_indices(
    shard_keys: Iterable[np.ndarray], num_seeds: int, depth: int
) -> np.ndarray:
    """Return the document indices of each seed's top ``depth`` matches, by descending score."""
    return np.sort(_merge_smallest_keys(shard_keys, num_seeds, depth)) & 0xFFFFFFFF


def _balance_by_bytes(table: DataFrame, num_tasks: int) -> DataFrame:
    """Repartition so that each of ``num_tasks`` tasks reads an equal share of the written bytes.

    ``coalesce`` assigns input splits by count rather than size, and a search waits for its slowest
    task. Files are therefore equally sized, fit in one split each, and divide evenly among tasks.
    """
    split_bytes = (
        table.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    total_bytes = table.agg(F.sum(octet_length("postings") + _ROW_BYTES)).first()[0]
    return table.repartition(
        num_tasks * math.ceil(total_bytes / (num_tasks * _SPLIT_SHARE * split_bytes))
    )


def _filter_by_bitmap(
    batch: pa.RecordBatch, row_mapping: tuple, bits: np.ndarray
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the rows and indices of the documents whose bit is set."""
    partition_offsets, doc_index_by_row = row_mapping
    partition_ids, row_offsets = np.divmod(batch["row"].to_numpy(), _PARTITION_STEP)
    doc_indices = doc_index_by_row[partition_offsets[partition_ids] + row_offsets]
    is_set = bits[doc_indices // 8] & 128 >> doc_indices % 8 != 0
    return batch.filter(is_set), doc_indices[is_set]


def _initial_thresholds(scores: np.ndarray, depth: int) -> np.ndarray:
    """Return a threshold per seed with at least ``depth`` of its keys below it.

    Documents are assigned round-robin to ``2 * depth`` groups. At least half of the groups contain
    a score at or above the median of the group maxima.
    """
    num_groups = 2 * depth
    grouped_scores = scores[: len(scores) // num_groups * num_groups].reshape(
        -1, num_groups, scores.shape[1]
    )
    median_max = np.partition(grouped_scores.max(axis=0), depth, axis=0)[depth]
    return (1 - median_max.astype(np.int64)) << 32


def _encode_sort_keys(scores: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    return doc_indices - (scores.astype(np.int64, order="C") << 32)


def _keys_below(
    thresholds: np.ndarray, scores: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    """Return each seed's keys below its threshold, padded with the maximum int64 value."""
    flat_indices = np.flatnonzero(scores >= -(thresholds >> 32).astype(scores.dtype))
    documents, seeds = np.divmod(flat_indices, len(thresholds))
    keys = _encode_sort_keys(scores.take(flat_indices), doc_indices[documents])
    selected = np.flatnonzero(keys < thresholds[seeds])
    counts = np.bincount(seeds[selected], minlength=len(thresholds))
    padded = np.full((len(thresholds), counts.max()), np.iinfo(np.int64).max)
    seed_order = np.argsort(
        seeds[selected].astype(np.min_scalar_type(len(thresholds))), kind="stable"
    )
    padded[np.arange(counts.max()) < counts[:, None]] = keys[selected[seed_order]]
    return padded


def _merge_smallest_keys(
    key_batches: Iterable[np.ndarray], num_seeds: int, depth: int
) -> np.ndarray:
    def merge(top_keys: np.ndarray, new_keys: np.ndarray) -> np.ndarray:
        keys = np.hstack([top_keys, new_keys])
        if keys.shape[1] > depth:
            keys.partition(depth)
        return keys[:, :depth].copy()

    return reduce(merge, key_batches, np.empty((num_seeds, 0), np.int64))


def _iter_shards(postings: pa.Array, max_documents: int, size: int) -> Iterator[slice]:
    for block in iter_blocks(postings, size):
        for start in range(block.start, block.stop, max_documents):
            yield slice(start, min(start + max_documents, block.stop))


def _unpack_postings(doc_postings: pa.Array) -> tuple[np.ndarray, ...]:
    """Return the document position, term and weight of each posting."""
    data, offsets = get_bytes_and_offsets(doc_postings)
    postings = data.view(np.uint32)
    terms = (postings >> WEIGHT_BITS).astype(np.int64)
    return (
        offsets_to_row_indices(offsets // postings.itemsize),
        terms,
        postings & 2**WEIGHT_BITS - 1,
    )
