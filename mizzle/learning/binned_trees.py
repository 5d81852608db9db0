"""Task-side decision tree training on binned features: row routing, histograms and splits."""

import math
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace
from itertools import batched
from typing import NamedTuple, Self

import numpy as np
from pyspark import cloudpickle

BINS = 32

# Sentinel split threshold: no bin exceeds it, so a row that has reached a leaf stays there.
_LEAF = BINS
_MIN_GAIN = 1e-9
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)])
# An example's bootstrap count is the number of thresholds at or below its random 16-bit value.
_POISSON_THRESHOLDS = [
    step for prob in _POISSON_CDF if (step := round(prob * 2**16)) < 2**16
]
# Up to this many nodes, comparing whole columns at every split beats a lookup per row and level.
_MAX_MASKED_NODES = 63
_MAX_MASKED_LEVELS = 4
# Small enough for a chunk's temporary arrays to stay in the CPU cache.
_CHUNK_ROWS = 2**14

# Pickle by value so tasks can run this module on executors without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def bin_features(
    columns: list[np.ndarray], thresholds: list[list[float]]
) -> np.ndarray:
    """Return a row of bins per example. A value's bin is the number of thresholds below it."""
    bins = [np.searchsorted(*pair).astype(np.int8) for pair in zip(thresholds, columns)]
    return np.column_stack(bins)


def bootstrap_counts(n_examples: int, seed: list[int]) -> np.ndarray:
    """Return a Poisson(1) count for each example to approximate sampling with replacement."""
    raw_bits = np.random.default_rng(seed).bit_generator.random_raw(
        math.ceil(n_examples / 4)
    )
    random_values = raw_bits.view(np.uint16)[:n_examples]
    counts = np.zeros(n_examples, np.int8)
    for threshold in _POISSON_THRESHOLDS:
        counts += (random_values >= threshold).view(np.int8)
    return counts


class Binned(NamedTuple):
    """Binned data stored as both ``rows`` and ``columns``, with flat row offsets in ``starts``."""

    rows: np.ndarray
    starts: np.ndarray
    columns: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray) -> "Binned":
        """Build both layouts from the output of ``bin_features``."""
        starts = np.arange(0, rows.size, rows.shape[1])
        return cls(rows, starts, np.ascontiguousarray(rows.T).view(np.uint8))


class Bag(NamedTuple):
    """A tree's bootstrap sample: row offsets into ``bins``, class labels and bootstrap counts."""

    bins: np.ndarray
    starts: np.ndarray
    labels: np.ndarray
    draws: np.ndarray

    @classmethod
    def of(cls, examples: np.ndarray, draws: np.ndarray) -> "Bag":
        """Build a sample from binned rows whose last column is the class label."""
        flat = examples.ravel()
        width = examples.shape[1]
        in_bag = np.flatnonzero(draws > 0)
        starts = in_bag * width
        return cls(
            flat,
            starts,
            _take_wrapped(flat[width - 1 :], starts),
            _take_wrapped(draws, in_bag),
        )

    @classmethod
    def bootstrap(cls, examples: np.ndarray, seed: list[int]) -> "Bag":
        """Sample with replacement, drawing each example once on average."""
        return cls.of(examples, bootstrap_counts(len(examples), seed))

    def take(self, indices: np.ndarray) -> "Bag":
        """Return the examples at the given indices."""
        return Bag(self.bins, *[_take_wrapped(column, indices) for column in self[1:]])


class Tree(NamedTuple):
    """A decision tree. Rows go to ``left``, or to ``left + 1`` if ``input``'s bin exceeds ``cut``."""

    input: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    rain: np.ndarray
    """The class-weighted fraction of rain examples at each node."""
    gain: np.ndarray
    """The impurity decrease from each node's split."""

    def step(
        self, bins: np.ndarray, starts: np.ndarray, node_ids: np.ndarray
    ) -> np.ndarray:
        """Route each row one level down from ``node_ids`` and return its new node."""
        is_above = _take_wrapped(
            bins, starts + _take_wrapped(self.input, node_ids)
        ) > _take_wrapped(self.cut, node_ids)
        return (_take_wrapped(self.left, node_ids) + is_above).astype(np.intp)

    def sift(
        self,
        columns: np.ndarray,
        get_values: Callable[[int], list],
        levels: int,
        node: int = 0,
    ) -> list:
        """Return the values of the node each row reaches after at most ``levels`` splits.

        Each value is a byte, a column of bytes, or None if the value does not matter.
        """
        threshold = int(self.cut[node])
        left = int(self.left[node])
        if threshold == _LEAF or not levels:
            return get_values(node)
        branches = [
            self.sift(columns, get_values, levels - 1, child)
            for child in (left, left + 1)
        ]
        is_above = (columns[self.input[node]] > threshold).view(np.uint8)
        return [
            _select_branch(below, above, is_above) for below, above in zip(*branches)
        ]

    def leaves(self, binned: Binned) -> np.ndarray:
        """Return the leaf node ID for each row."""
        is_small = len(self.cut) <= _MAX_MASKED_NODES
        visited = []

        def assign_index(node: int) -> list:
            visited.append(node)
            return [np.uint8(len(visited) - 1)]

        levels = _MAX_MASKED_NODES if is_small else _MAX_MASKED_LEVELS
        (indices,) = self.sift(binned.columns, assign_index, levels)
        node_ids = _take_wrapped(
            np.array(visited), np.broadcast_to(indices, len(binned.rows))
        )
        if not is_small:
            for rows in _chunks(len(node_ids)):
                node_ids[rows] = self._descend(
                    binned.rows.ravel(), binned.starts[rows], node_ids[rows]
                )
        return node_ids

    def places_among(self, nodes: np.ndarray) -> np.ndarray:
        """Map each tree node to its index in ``nodes``, or to ``len(nodes)`` if absent."""
        indices = np.full(len(self.cut), len(nodes))
        indices[nodes] = np.arange(len(nodes))
        return indices

    def with_leaves(self, rain: np.ndarray) -> "Tree":
        """Return a copy with one leaf appended for each fraction in ``rain``."""
        leaf_ids = len(self.cut) + np.arange(len(rain))
        leaves = np.broadcast_arrays(0, _LEAF, leaf_ids, rain, 0)
        return Tree(
            *[np.append(old, new.astype(old.dtype)) for old, new in zip(self, leaves)]
        )

    def grafted(self, subtrees: dict[int, "Tree"]) -> "Tree":
        """Return a copy with the given leaves replaced by their subtrees."""
        parts, size, roots = [self], len(self.cut), []
        for leaf in (leaves := sorted(subtrees)):
            parts.append(subtrees[leaf]._replace(left=subtrees[leaf].left + size))
            roots = [*roots, size]
            size = size + len(subtrees[leaf].cut)
        nodes = [np.concatenate(column) for column in zip(*parts)]
        for column in nodes:
            column[leaves] = column[roots]
        return Tree(*nodes)

    def pruned(self) -> "Tree":
        """Return a copy that collapses subtrees whose leaves all predict the same class."""
        levels = [np.zeros(1, int)]
        while len(parents := levels[-1][self.cut[levels[-1]] < _LEAF]):
            levels[-1:] = [parents, np.r_[self.left[parents], self.left[parents] + 1]]
        is_rain = self.rain > 0.5
        is_mixed = np.zeros(len(self.cut), bool)
        for parents in reversed(levels[:-1]):
            left = self.left[parents]
            is_mixed[parents] = (
                is_mixed[left]
                | is_mixed[left + 1]
                | (is_rain[left] != is_rain[left + 1])
            )
        retained = np.sort(np.r_[0, self.left[is_mixed], self.left[is_mixed] + 1])
        tree = Tree(*[column[retained] for column in self])
        is_leaf = ~is_mixed[retained]
        tree.left[:] = retained.searchsorted(np.where(is_leaf, retained, tree.left))
        tree.cut[is_leaf], tree.gain[is_leaf] = _LEAF, 0
        return tree

    def _descend(
        self, bins: np.ndarray, starts: np.ndarray, node_ids: np.ndarray
    ) -> np.ndarray:
        while 2 * np.count_nonzero(
            is_active := _take_wrapped(self.cut, node_ids) < _LEAF
        ) > len(node_ids):
            node_ids = self.step(bins, starts, node_ids)
        if len(active := np.flatnonzero(is_active)):
            node_ids[active] = self._descend(
                bins, _take_wrapped(starts, active), _take_wrapped(node_ids, active)
            )
        return node_ids


class TreeParams(NamedTuple):
    """Hyperparameters that control node splitting."""

    n_inputs: int
    inputs_per_node: int
    max_depth: int
    min_samples_leaf: int
    class_weights: tuple[float, float]

    def impurity(self, counts: np.ndarray) -> np.ndarray:
        """Return Gini impurity times total weight. The first axis of ``counts`` is the class."""
        return 2 * self.class_weights[0] * counts[0] * self.rain_share(counts)

    def rain_share(self, counts: np.ndarray) -> np.ndarray:
        """Return the weighted rain fraction from per-class counts, or 0 without examples."""
        dry, rain = (
            weight * count for weight, count in zip(self.class_weights, counts)
        )
        return rain / np.maximum(dry + rain, sys.float_info.min)


@dataclass(frozen=True)
class PartialTree:
    """A partially trained tree. ``buds`` is its frontier: the leaves at ``depth`` to split next."""

    rule: TreeParams
    seed: list[int]
    tree: Tree
    depth: int
    buds: np.ndarray
    deferred: dict[int, int] = field(default_factory=dict)
    """The depth of each leaf whose subtree is deferred to a separate task."""

    @classmethod
    def start(cls, rule: TreeParams, seed: list[int], depth: int = 0) -> Self:
        """Create a tree consisting of a single frontier node."""
        dtypes = (np.int16, np.int8, np.int32, np.float32, np.float32)
        root = Tree(*[np.empty(0, dtype) for dtype in dtypes]).with_leaves(np.zeros(1))
        return cls(rule, seed, root, depth, np.zeros(1, int))

    def count(self, bag: Bag, node_ids: np.ndarray) -> np.ndarray:
        """Count draws by class, frontier node, candidate feature and bin. Additive across bags."""
        # Rows outside the frontier are counted under an extra node, which is then dropped.
        indices = self.tree.places_among(self.buds)
        size = (len(self.buds) + 1) * 2 * BINS
        offsets = indices * 2 * BINS
        candidates = self._tried().T.take(indices, axis=1, mode="clip")
        counts = np.zeros((len(candidates), size))
        for rows in _chunks(len(node_ids)):
            cells = _take_wrapped(offsets, node_ids[rows]) + bag.labels[rows] * BINS
            draws = bag.draws[rows].astype(float)
            for histogram, features in zip(counts, candidates):
                bins = _take_wrapped(
                    bag.bins, bag.starts[rows] + _take_wrapped(features, node_ids[rows])
                )
                np.add.at(histogram, cells + bins, draws)
        return counts.reshape(len(candidates), -1, 2, BINS)[:, :-1].swapaxes(0, 2)

    def count_block(self, examples: Binned, draws: np.ndarray) -> np.ndarray:
        """Like ``count``, but route from the root. The last column must be the class label."""
        if len(self.tree.cut) > _MAX_MASKED_NODES:
            node_ids = _take_wrapped(
                self.tree.leaves(examples), np.flatnonzero(draws > 0)
            )
            return self.count(Bag.of(examples.rows, draws), node_ids)

        columns = list(examples.columns)
        frontier_size = len(self.buds)
        default_values = [np.uint8(frontier_size), *[None] * self.rule.inputs_per_node]
        frontier_values = {
            node_id: [np.uint8(index), *[columns[feature] for feature in features]]
            for index, (node_id, features) in enumerate(
                zip(self.buds.tolist(), self._tried())
            )
        }
        indices, *candidate_bins = self.tree.sift(
            examples.columns,
            lambda node: frontier_values.get(node, default_values),
            self.depth,
        )
        group_ids = 2 * indices + columns[-1]
        draws = draws.astype(np.int32)
        counts = []
        # One joint histogram over two features gives the marginal counts of both.
        for pair in batched(candidate_bins, 2):
            histogram = np.zeros(
                (frontier_size + 1, 2, BINS, BINS ** (len(pair) - 1)), np.int32
            )
            cells = group_ids.astype(np.min_scalar_type(histogram.size))
            for bins in pair:
                cells *= BINS
                cells += bins
            np.add.at(histogram.ravel(), cells, draws)
            counts += [
                histogram[:-1].sum(axis=other_axis)
                for other_axis in (3, 2)[: len(pair)]
            ]
        return np.stack(counts, axis=2, dtype=float).swapaxes(0, 1)

    def split(self, counts: np.ndarray, defer_rows: int = 0) -> Self:
        """Split frontier nodes by highest gain, deferring children of up to ``defer_rows`` rows."""
        params = self.rule
        below = counts.cumsum(axis=3).reshape(2, len(self.buds), -1)
        totals = below[..., -1:]
        above = totals - below
        gains = (
            params.impurity(totals) - params.impurity(below) - params.impurity(above)
        )
        gains[
            np.minimum(below.sum(axis=0), above.sum(axis=0)) < params.min_samples_leaf
        ] = 0
        to_split = np.flatnonzero(gains.max(axis=1) > _MIN_GAIN)
        best = gains[to_split].argmax(axis=1)
        parents = self.buds[to_split]
        child_counts = np.stack(
            [below[:, to_split, best], above[:, to_split, best]], axis=2
        ).reshape(2, -1)

        tree = self.tree.with_leaves(params.rain_share(child_counts))
        depth = self.depth + 1
        children = np.arange(len(self.tree.cut), len(tree.cut))
        tree.rain[self.buds] = params.rain_share(totals[..., 0])
        tree.input[parents] = self._tried()[to_split, best // BINS]
        tree.cut[parents], tree.left[parents] = best % BINS, children[::2]
        tree.gain[parents] = gains[to_split, best]

        sizes = child_counts.sum(axis=0)
        can_split = child_counts.all(axis=0) & (sizes >= 2 * params.min_samples_leaf)
        can_split &= depth < params.max_depth
        deferred = dict.fromkeys(
            children[can_split & (sizes <= defer_rows)].tolist(), depth
        )
        frontier = children[can_split & (sizes > defer_rows)]
        return replace(
            self,
            tree=tree,
            depth=depth,
            buds=frontier,
            deferred=self.deferred | deferred,
        )

    def finish(self, bag: Bag) -> Tree:
        """Train the full subtree of a single frontier node, given all its examples."""
        partial_tree = self
        node_ids = np.zeros(len(bag.starts), np.intp)
        while len(partial_tree.buds):
            partial_tree = partial_tree.split(partial_tree.count(bag, node_ids))
            if not len(partial_tree.buds):
                break
            for rows in _chunks(len(node_ids)):
                node_ids[rows] = partial_tree.tree.step(
                    bag.bins, bag.starts[rows], node_ids[rows]
                )
            is_active = _take_wrapped(
                partial_tree.tree.places_among(partial_tree.buds)
                < len(partial_tree.buds),
                node_ids,
            )
            if 4 * np.count_nonzero(is_active) < 3 * len(node_ids):
                active = np.flatnonzero(is_active)
                bag = bag.take(active)
                node_ids = node_ids.take(active)
        return partial_tree.tree

    def _tried(self) -> np.ndarray:
        rng = np.random.default_rng([*self.seed, self.depth])
        random_values = rng.random((len(self.buds), self.rule.n_inputs))
        return random_values.argsort(axis=1)[:, : self.rule.inputs_per_node]


def _take_wrapped(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    # Indices are always in bounds, and "wrap" is twice as fast as the bounds-checking mode.
    return values.take(indices, mode="wrap")


def _select_branch(
    below: np.ndarray | None, above: np.ndarray | None, is_above: np.ndarray
) -> np.ndarray | None:
    if below is None or above is None or below is above:
        return above if below is None else below
    return below ^ (below ^ above) * is_above


def _chunks(n_rows: int) -> Iterator[slice]:
    return (
        slice(start, start + _CHUNK_ROWS) for start in range(0, n_rows, _CHUNK_ROWS)
    )
