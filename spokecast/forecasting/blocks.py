"""What a task does with a block of one model's rows: packing it, summing it by node and bin, and dividing it.

A packed block has a byte per row and input, the number of the row's bin. ``edges`` lists each input's bins: the
categories of the district, and the rising highest values of the others. Training rows come first.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spokecast.forecasting.boosting import BoostingParams
from spokecast.forecasting.trees import quantize_array

# Every numeric input is cut into at most this many bins of about equally many rows.
MAX_BINS = 32
# Multiplying by this rounds to eight significant bits by Veltkamp's splitting, which leaves few distinct values.
VELTKAMP_FACTOR = 2 ** (53 - 8) + 1

EDGES_FIELD = "edges array<array<float>>"
BLOCKS_SCHEMA = f"model bigint, block bigint, whole boolean, n_train bigint, {EDGES_FIELD}, keys binary, bins binary, left binary"

# Small blocks sum several inputs in one go, up to this many entries.
_ENTRIES_PER_BATCH = 2**15
# On a tree's first levels, trying every node's split on all bytes is quicker than looking up each row's own.
_NARROW_LEVELS = 5


def compute_local_bin_edges(train: np.ndarray) -> list[np.ndarray]:
    """The ``edges`` that ``binning.bin_edges`` would give, from all of a model's training inputs."""
    edges = [np.union1d(train[0], np.float32(0))]
    for ordered in np.sort(train[1:]):
        values = ordered.astype(np.float64)
        with np.errstate(invalid="ignore"):
            rounded = np.where(
                np.isfinite(values),
                values * VELTKAMP_FACTOR - (values * VELTKAMP_FACTOR - values),
                values,
            )
        so_far = np.unique(rounded, return_counts=True)[1].cumsum()
        if len(so_far) > MAX_BINS:
            so_far = so_far[np.diff(so_far * MAX_BINS // len(values), prepend=0) > 0]
        edges.append(ordered[so_far - 1])
    return edges


def pack_block(
    rows: pa.Table, edges: Sequence[Sequence[float]] | None = None
) -> pa.Table:
    """Rows as one row of ``BLOCKS``. Without ``edges`` they are the ``whole`` of their model, and decide its bins."""
    rows = rows.sort_by([("is_train", "descending")])
    whole = edges is None
    inputs = pc.list_flatten(rows["inputs"]).to_numpy().reshape(rows.num_rows, -1).T
    n_train = pc.sum(rows["is_train"]).as_py()
    edges = (
        compute_local_bin_edges(inputs[:, :n_train])
        if whole
        else [np.array(own, np.float32) for own in edges]
    )
    bins = np.array(
        [np.searchsorted(own, values) for own, values in zip(edges, inputs)],
        _bin_dtype(edges),
    )
    arrays = {
        "keys": rows["key"].to_numpy(),
        "bins": bins,
        "left": rows["label"].to_numpy(),
    }
    header = {
        "model": rows["model"][:1],
        "block": rows["block"][:1],
        "whole": [whole],
        "n_train": [n_train],
    }
    listed = {"edges": pa.array([edges], pa.list_(pa.list_(pa.float32())))}
    return pa.table(
        header | listed | {name: [array.tobytes()] for name, array in arrays.items()}
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of some batches, one at a time."""
    return (
        batch.slice(at, 1).to_pylist()[0]
        for batch in batches
        for at in range(batch.num_rows)
    )


class Block:
    """The rows of a packed block on their way down the unfinished trees.

    Attributes:
        left: What the finished trees leave over of each row's label.
    """

    def __init__(self, row: dict):
        self.n_train = row["n_train"]
        self.edges = [np.array(own, np.float32) for own in row["edges"]]
        self.keys = np.frombuffer(row["keys"], np.int64)
        self.left = np.frombuffer(row["left"])
        self._bins = np.frombuffer(row["bins"], _bin_dtype(self.edges)).reshape(
            len(self.edges), -1
        )
        self._widths = np.array([len(own) for own in self.edges])
        # A hold-out row may lie beyond an input's last edge.
        self._padded = np.full(
            (len(self.edges), self._widths.max() + 1), np.inf, np.float32
        )
        self._padded[np.arange(self._padded.shape[1]) < self._widths[:, None]] = (
            np.concatenate(self.edges)
        )
        self._roots, self._rows = np.zeros(len(self.keys), np.int64), np.arange(
            len(self.keys)
        )
        # Per unfinished tree: each row's place among the nodes of its level, their values, and the rows drawn.
        self._places = {}
        self._values = {}
        self._drawn = {}

    def inputs(self) -> np.ndarray:
        """Each row's inputs, replaced by their bins' edges. A value exceeds an edge exactly if its bin's edge does."""
        return np.take_along_axis(self._padded, self._bins, axis=1).T

    def histogram(self, boosting: BoostingParams, tree: int, level: int) -> np.ndarray:
        """The number and the residual sum of a tree's drawn rows, by node and by bin of its drawn inputs."""
        train = slice(self.n_train)
        inputs = boosting.inputs_of(tree)
        slots = 2**level + 1
        earlier = (
            values.take(self._places[other][train])
            for other, values in self._values.items()
            if other < tree
        )
        residuals = self.left[train] - sum(earlier)
        if tree not in self._drawn:
            lots = (
                _murmur3_hash(self.keys[train], boosting.seed, boosting.bag_of(tree))
                % 2**20
            )
            self._drawn[tree] = lots < round(boosting.bagging_fraction * 2**20)
        # The last slot takes the rows that were not drawn.
        places = np.where(
            self._drawn[tree], self._places.get(tree, self._roots)[train], slots - 1
        )
        ends = self._widths[inputs].cumsum()
        step = min(max(_ENTRIES_PER_BATCH // max(self.n_train, 1), 1), len(inputs))
        firsts = (ends - self._widths[inputs]).astype(np.min_scalar_type(ends[-1]))
        starts = places * ends[-1]
        # As parts of one complex number, a row's count and residual are added in a single step.
        sums = np.zeros(slots * ends[-1], complex)
        weights = np.tile(1 + 1j * residuals, step)
        bins = self._bins[inputs, train] + firsts[:, None]
        for first in range(0, len(inputs), step):
            cells = bins[first : first + step] + starts
            np.add.at(sums, cells.ravel(), weights[: cells.size])
        sums = sums.reshape(slots, -1)[:-1]
        return np.array([sums.real, sums.imag])

    def descend(self, tree: int, splits: np.ndarray) -> None:
        """Move the rows through the splits of all nodes on a tree's next level."""
        inputs = np.maximum(splits["input"], 0).astype(np.int64)
        places = self._places.get(tree, self._roots)
        second = self._padded[inputs] > splits["threshold"][:, None]
        second[:, : self._widths[0]] |= splits["listed"]
        bins = self._bins.ravel().take((inputs * len(places)).take(places) + self._rows)
        self._places[tree] = 2 * places + second.ravel().take(
            places * second.shape[1] + bins
        )
        self._values[tree] = splits["values"].ravel()

    def enter(self, tree: int, splits: np.ndarray) -> None:
        """Move the rows from a tree's root through the splits of some whole levels, in the order of their nodes."""
        levels = [
            splits[2**level - 1 :][: 2**level]
            for level in range(len(splits).bit_length())
        ]
        places = np.zeros(len(self.keys), np.uint8)
        for nodes in levels[:_NARROW_LEVELS]:
            cuts = np.sum(
                self._padded[nodes["input"]] <= nodes["threshold"][:, None], axis=1
            )
            second = np.zeros(len(places), bool)
            for place, (each, cut) in enumerate(
                zip(nodes["input"].tolist(), cuts.tolist())
            ):
                if each >= 0:
                    passed = (
                        self._bins[each] >= cut
                        if each
                        else nodes["listed"][place].take(self._bins[0])
                    )
                    second |= passed & (places == place)
            places = places + places + second.view(np.uint8)
        self._places[tree], self._values[tree] = (
            places.astype(np.int64),
            nodes["values"].ravel(),
        )
        for nodes in levels[_NARROW_LEVELS:]:
            self.descend(tree, nodes)

    def finish(self, tree: int) -> None:
        """Subtract the leaves that the rows have reached in a tree."""
        self.left = self.left - self._values.pop(tree)[self._places.pop(tree)]
        self._drawn.pop(tree, None)

    def error_sums(self) -> list[dict]:
        """By ``is_train``, the rows' number ``n`` and the sums of their ``absolute`` and ``squared`` residuals."""
        parts = zip((True, False), np.split(self.left, [self.n_train]))
        return [
            {
                "is_train": is_train,
                "n": len(left),
                "absolute": np.abs(left).sum(),
                "squared": quantize_array(left**2).sum(),
            }
            for is_train, left in parts
            if len(left)
        ]


def _bin_dtype(edges: Sequence[np.ndarray]) -> np.dtype:
    return np.min_scalar_type(max(len(edges[0]), MAX_BINS))


def _murmur3_hash(keys: np.ndarray, seed: int, bag: int) -> np.ndarray:
    """MurmurHash3 of each key, the seed and the bag. It equals SQL's ``hash``, so a draw can be repeated there."""
    state = np.full(len(keys), 42, np.uint32)
    for value in (keys, np.array([seed], np.int64), np.array([bag], np.int32)):
        for word in value.view(np.uint32).reshape(-1, value.itemsize // 4).T:
            word = word * np.uint32(0xCC9E2D51)
            state ^= (word << 15 | word >> 17) * np.uint32(0x1B873593)
            state = (state << 13 | state >> 19) * np.uint32(5) + np.uint32(0xE6546B64)
        state ^= np.uint32(value.itemsize)
        for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
            state = (state ^ state >> shift) * np.uint32(factor)
    return state
