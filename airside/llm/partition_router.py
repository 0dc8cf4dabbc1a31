"""Learned space partitions (Dong, Indyk, Razenshteyn and Wagner, 2020), fitted on a sample.

The sample's nearest-neighbour graph is split into balanced partitions with a small edge cut. A
softmax classifier is then trained to predict which partitions contain a vector's neighbours, which
extends the partitioning to the whole space.
"""

from dataclasses import dataclass

import numpy as np

# Maximum ratio of a partition's size to the mean partition size.
IMBALANCE = 1.1

_SMOOTHING_STEPS = 24
_BATCH = 512
_LEARNING_RATE = 0.5
_MOMENTUM = 0.9
_TOLERANCE = 2e-3


@dataclass(frozen=True)
class Router:
    centre: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @property
    def partitions(self) -> int:
        return len(self.bias)

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.centre) @ self.weights + self.bias

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions for each vector by descending probability."""
        return np.argsort(-self.logits(vectors), axis=1, kind="stable")


def balanced_partition(
    vectors: np.ndarray, edges: np.ndarray, halvings: int
) -> np.ndarray:
    """Assign each node to one of ``2 ** halvings`` partitions. ``edges`` has shape (2, n)."""
    rng = np.random.default_rng(0)
    src, dst = np.hstack([edges, edges[::-1]])
    partition_ids = np.zeros(len(vectors), np.int64)
    for _ in range(halvings):
        is_internal = partition_ids[src] == partition_ids[dst]
        signal = vectors @ rng.standard_normal(vectors.shape[1])
        partition_ids = 2 * partition_ids + _upper_half(
            partition_ids, _smooth_signal(signal, src[is_internal], dst[is_internal])
        )
    return _refine_partitions(partition_ids, src, dst, 2**halvings, rng)


def fit_router(
    vectors: np.ndarray,
    edges: np.ndarray,
    partition_ids: np.ndarray,
    num_partitions: int,
) -> Router:
    """Fit the partition distribution of each node and its neighbours until the loss plateaus."""
    targets = np.zeros((len(vectors), num_partitions), np.float32)
    targets[np.arange(len(vectors)), partition_ids] = 1
    np.add.at(targets, (edges[0], partition_ids[edges[1]]), 1)
    targets /= targets.sum(axis=1, keepdims=True)
    centre = vectors.mean(axis=0)
    scale = (vectors - centre).std() or 1.0
    inputs = np.column_stack(
        [(vectors - centre) / scale, np.ones(len(vectors))]
    ).astype("f4")

    rng = np.random.default_rng(0)
    weights = np.zeros((inputs.shape[1], num_partitions), np.float32)
    velocity = np.zeros_like(weights)
    previous_loss = np.inf
    num_batches = min(len(inputs), max(len(inputs) // _BATCH, 8))
    while True:
        loss = 0.0
        for batch in np.array_split(rng.permutation(len(inputs)), num_batches):
            logits = inputs[batch] @ weights
            logits -= logits.max(axis=1, keepdims=True)
            logits -= np.log(np.exp(logits).sum(axis=1, keepdims=True))
            loss -= float((targets[batch] * logits).sum()) / len(inputs)
            gradient = inputs[batch].T @ (np.exp(logits) - targets[batch]) / len(batch)
            velocity = _MOMENTUM * velocity + gradient
            weights -= _LEARNING_RATE * velocity
        if not previous_loss - loss > _TOLERANCE:
            return Router(centre, weights[:-1] / scale, weights[-1])
        previous_loss = loss


def _smooth_signal(signal: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Repeatedly average over neighbours so that only differences across sparse cuts remain."""
    neighbourhood_sizes = np.bincount(src, minlength=len(signal)) + 1
    for _ in range(_SMOOTHING_STEPS):
        signal = (
            signal + np.bincount(src, signal[dst], len(signal))
        ) / neighbourhood_sizes
    return signal


def _rank_within(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    order = np.lexsort((values, groups))
    ranks = np.empty(len(groups), np.int64)
    ranks[order] = np.arange(len(groups)) - np.searchsorted(
        groups[order], groups[order]
    )
    return ranks


def _upper_half(partition_ids: np.ndarray, signal: np.ndarray) -> np.ndarray:
    return (
        2 * _rank_within(partition_ids, signal)
        >= np.bincount(partition_ids)[partition_ids]
    )


def _refine_partitions(
    partition_ids: np.ndarray,
    src: np.ndarray,
    dst: np.ndarray,
    num_partitions: int,
    rng,
) -> np.ndarray:
    """Move nodes to their neighbours' most common partition, subject to capacity.

    Stops when the edge cut no longer decreases.
    """
    capacity = np.ceil(IMBALANCE * len(partition_ids) / num_partitions)
    nodes = np.arange(len(partition_ids))
    while True:
        votes = np.zeros((len(partition_ids), num_partitions), np.int32)
        np.add.at(votes, (src, partition_ids[dst]), 1)
        targets = votes.argmax(axis=1)
        gain = votes[nodes, targets] - votes[nodes, partition_ids]
        # Move only a random subset per iteration so that neighbours do not oscillate.
        candidates = np.flatnonzero((gain > 0) & (rng.random(len(partition_ids)) < 0.5))
        spare_capacity = capacity - np.bincount(partition_ids, minlength=num_partitions)
        candidates = candidates[
            _rank_within(targets[candidates], -gain[candidates])
            < spare_capacity[targets[candidates]]
        ]
        updated_ids = partition_ids.copy()
        updated_ids[candidates] = targets[candidates]
        if (updated_ids[src] != updated_ids[dst]).sum() >= (
            partition_ids[src] != partition_ids[dst]
        ).sum():
            return partition_ids
        partition_ids = updated_ids
