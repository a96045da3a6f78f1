"""Regression trees for boosting and forests, grown by one barrier stage.

Every task keeps its share of the rows for the whole fit, as one-byte codes of their bins. Level by level, the tasks add
up their histograms (rows and label sums per feature and bin) and all find the same best splits. That replaces several
Spark jobs per tree by one stage per model. A barrier's own ``allGather`` answers only once a second, so histograms are
exchanged as small files in the shared folder; rows that fit into one task need no exchange. Once a deep tree has many
small nodes, the rows of each are brought together in one task, which grows everything below it alone.

The result is written in MLlib's format and loaded as an ordinary MLlib model.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import BarrierTaskContext
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripframe.session import work_path

NODES = (
    "tree int, id int, prediction double, n double, total double, squares double, gain double, "
    "left int, right int, feature int, threshold double"
)
#: Nodes whose histograms are held at once; bounds the memory of a level of a deep tree.
NODES_AT_ONCE = 512
#: Rows that are looked up at once; bounds the memory of a level and keeps its arrays in the processor's cache.
ROWS_AT_ONCE = 2**18
#: Columns of a tree while it grows. BOUND is the least gain on the way from the root; a right half follows its left one.
N, TOTAL, DEPTH, GAIN, FEATURE, EDGE, LEFT, PARENT, BOUND = range(9)


class Exchange:
    """Sums and parcels of arrays between all tasks of a barrier stage; every task must make the same calls in turn."""

    def __init__(self, folder: str, task: int, tasks: int) -> None:
        self.task, self.tasks, self._step = task, tasks, 0
        if tasks > 1:
            self._store, self._path = fs.FileSystem.from_uri(folder)
            self._store.create_dir(self._path)

    def _name(self, step: int, task: int) -> str:
        return f"{self._path}/{step}-{task}"

    def _write(self, *parts: bytes | memoryview) -> None:
        self._step += 1
        mine = self._name(self._step, self.task)
        with self._store.open_output_stream(f"{mine}-unfinished") as stream:
            for part in parts:
                stream.write(part)
        self._store.move(f"{mine}-unfinished", mine)

    def _wait(self, task: int) -> str:
        name, pause = self._name(self._step, task), 0.0005
        while self._store.get_file_info(name).type == fs.FileType.NotFound:
            time.sleep(pause)
            pause = min(0.05, pause * 1.5)
        return name

    def _forget(self) -> None:
        if self._step > 1:  # all have written this step, so all have read the last one
            self._store.delete_file(self._name(self._step - 1, self.task))

    def add(self, part: np.ndarray) -> np.ndarray:
        """The sum of ``part`` over the tasks, added in their order; its shape is the same in each."""
        if self.tasks == 1:
            return part
        self._write(np.ascontiguousarray(part, np.float64).tobytes())
        total = np.zeros(part.shape)
        for task in range(self.tasks):
            with self._store.open_input_stream(self._wait(task)) as stream:
                total += np.frombuffer(stream.read()).reshape(part.shape)
        self._forget()
        return total

    def deal(self, parcels: Sequence[np.ndarray]) -> list[np.ndarray]:
        """What each task has put into its parcel for this one; ``parcels`` holds one per task, all of one type."""
        ends = np.cumsum([0, *(p.nbytes for p in parcels)])
        self._write(ends.tobytes(), *(p.tobytes() for p in parcels))
        got = []
        for task in range(self.tasks):
            with self._store.open_input_file(self._wait(task)) as file:
                start, end = np.frombuffer(file.read_at(ends.nbytes, 0), ends.dtype)[self.task : self.task + 2]
                got.append(np.frombuffer(file.read_at(end - start, ends.nbytes + start), parcels[0].dtype))
        self._forget()
        return got


def bin_edges(values: np.ndarray, bins: int) -> list[np.ndarray]:
    """Up to ``bins`` - 1 thresholds per column: halfway between its distinct values, or at quantiles if those are more."""
    edges = []
    for column in values.T:
        distinct = np.unique(column)
        if len(distinct) > bins:
            distinct = np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:], method="nearest"))
        edges.append((distinct[:-1] + distinct[1:]) / 2)
    return edges


class Bins:
    """The bins of all features, and rows as codes: features of few bins share a code, so that rows are counted less often.

    Slots that share a name in ``groups`` and have two bins each are the one-hot columns of one input.
    """

    def __init__(self, edges: Sequence[np.ndarray], groups: Sequence[str] | None = None) -> None:
        self.edges = edges
        self.counts = np.array([len(e) + 1 for e in edges])
        self.starts = np.cumsum(self.counts) - self.counts
        self.width = int(self.counts.max())  # codes are below this
        self.type = np.min_scalar_type(self.width - 1)
        columns: dict[tuple, list[int]] = {}
        for i, name in enumerate(groups or range(len(edges))):
            columns.setdefault((name, None if self.counts[i] == 2 else i), []).append(i)
        # Features that are encoded as one digit: a bin, or which of several columns is set.
        digits = [list(part) for of in columns.values() for part in batched(of, max(1, self.width - 1))]
        self.codes: list[list[tuple[list[int], int]]] = []
        sizes: list[int] = []
        self.code_of = np.zeros(len(edges), np.int64)
        self.bin_of = np.zeros((len(edges), self.width), np.int64)  # a feature's bin in each value of its code
        for of in sorted(digits, key=lambda of: -max(len(of) + 1, self.counts[of[0]])):
            count = int(self.counts[of[0]]) if len(of) == 1 else len(of) + 1
            code = next((i for i, size in enumerate(sizes) if size * count <= self.width), len(sizes))
            if code == len(sizes):
                self.codes.append([])
                sizes.append(1)
            digit = np.arange(self.width) // sizes[code] % count
            for i, feature in enumerate(of, 1):
                self.code_of[feature] = code
                self.bin_of[feature] = digit if len(of) == 1 else digit == i
            self.codes[code].append((of, sizes[code]))
            sizes[code] *= count
        # Which values of a code belong to which bins of its features.
        self.members = [[f for of, _ in code for f in of] for code in self.codes]
        self.cells = [np.concatenate([self.starts[f] + np.arange(self.counts[f]) for f in of]) for of in self.members]
        self.sums = [
            np.concatenate([self.bin_of[f][:, None] == np.arange(self.counts[f]) for f in of], axis=1) * (np.arange(self.width) < size)[:, None] * 1.0
            for of, size in zip(self.members, sizes)
        ]

    def encode(self, values: np.ndarray) -> np.ndarray:
        """(row, code) of rows of feature values."""
        out = np.zeros((len(values), len(self.codes)), np.int64)
        for i, code in enumerate(self.codes):
            for of, size in code:
                if len(of) == 1:
                    digit = np.searchsorted(self.edges[of[0]], values[:, of[0]])
                else:
                    is_set = values[:, of] > np.concatenate([self.edges[f] for f in of])
                    if (is_set.sum(axis=1) > 1).any():
                        raise ValueError("several one-hot columns of one input are set in a row")
                    digit = is_set @ np.arange(1, len(of) + 1)
                out[:, i] += digit * size
        return out.astype(self.type)


class Grower:
    """Grows trees on coded rows; a row of weight 0 follows the splits without a say in them."""

    def __init__(self, codes: np.ndarray, bins: Bins, exchange: Exchange) -> None:
        self._bins, self._exchange = bins, exchange
        self.features = len(bins.edges)
        # All codes of a row lie together, filled up to whole words, so that one step fetches them.
        words = -(-codes.shape[1] * codes.itemsize // 8)
        self._codes = np.zeros((len(codes), words * 8 // codes.itemsize), codes.dtype)
        self._codes[:, : codes.shape[1]] = codes
        self._packed = self._codes.view(f"V{words * 8}").ravel()

    def _histograms(self, rows: np.ndarray, node: np.ndarray, nodes: int, weight: np.ndarray, weighted: np.ndarray) -> np.ndarray:
        """(node, [rows, label sum], bin of any feature) over all tasks."""
        out = self._counts(rows[:ROWS_AT_ONCE], node[:ROWS_AT_ONCE], nodes, weight, weighted)
        for start in range(ROWS_AT_ONCE, len(rows), ROWS_AT_ONCE):
            part = slice(start, start + ROWS_AT_ONCE)
            out += self._counts(rows[part], node[part], nodes, weight, weighted)
        return self._exchange.add(out)

    def _counts(self, rows: np.ndarray, node: np.ndarray, nodes: int, weight: np.ndarray, weighted: np.ndarray) -> np.ndarray:
        bins, out = self._bins, np.empty((nodes, 2, self._bins.counts.sum()))
        first, sums = node * bins.width, (weight.take(rows), weighted.take(rows))
        if not sums[0].all():
            counted = np.flatnonzero(sums[0])
            rows, first, sums = rows.take(counted), first.take(counted), [w.take(counted) for w in sums]
        if (sums[0] == 1).all():
            sums = None, sums[1]
        codes = self._packed.take(rows).view(self._codes.dtype).reshape(len(rows), self._codes.shape[1])
        for code, sharing, cells, member in zip(codes.T, bins.members, bins.cells, bins.sums):
            at = first + code
            for i, w in enumerate(sums):
                histogram = np.bincount(at, w, nodes * bins.width).reshape(nodes, bins.width)
                if len(sharing) == 1:
                    out[:, i, cells[0] : cells[-1] + 1] = histogram[:, : len(cells)]
                else:
                    out[:, i, cells] = histogram @ member
        return out

    def _best(self, histograms: np.ndarray, min_leaf: int, allowed: np.ndarray | None) -> tuple[np.ndarray, ...]:
        """Gain, feature, bin and the left half's sums of the best split of each node; no positive gain where none is possible."""
        bins = self._bins
        left = np.cumsum(histograms, axis=2)
        whole = left[:, :, bins.counts[0] - 1].copy()
        left[:, :, bins.counts[0] :] -= np.repeat(left[:, :, bins.starts[1:] - 1], bins.counts[1:], axis=2)
        n, total = left[:, 0], left[:, 1]
        others, rest = whole[:, :1] - n, whole[:, 1:] - total
        possible = (n >= min_leaf) & (others >= min_leaf)
        if allowed is not None:
            possible &= np.repeat(allowed, bins.counts, axis=1)
        with np.errstate(divide="ignore", invalid="ignore"):
            score = np.where(possible, total**2 / n + rest**2 / others, -1)
            best, every = score.argmax(axis=1), np.arange(len(n))
            gain = score[every, best] - whole[:, 1] ** 2 / whole[:, 0]
        gain[~(gain > 1e-12 * np.maximum(1, score[every, best]))] = -1
        feature = np.searchsorted(bins.starts, best, side="right") - 1
        return gain, feature, best - bins.starts[feature], left[every, :, best]

    def _descend(
        self, node: np.ndarray, roots: np.ndarray, weight: np.ndarray, weighted: np.ndarray, max_depth: int, min_leaf: int, min_split: int,
        max_leaves: int | None, features: Callable[[int], np.ndarray] | None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """All nodes from ``roots`` down, and which of them were left for one task each to finish.

        ``node`` names the root of each row, and afterwards the last node that the row has reached.
        """
        tasks, least = self._exchange.tasks, max(min_split, 2 * min_leaf)
        levels, first, apart = [roots], 0, [np.empty(0, np.int64)]
        best = np.empty((0, 2))  # bound and node of the best splits so far
        rows, slot, kept = np.arange(len(node)), node.copy(), None
        while True:
            level = levels[-1]
            going = (level[:, DEPTH] < max_depth) & (level[:, N] >= least)
            if tasks > 1 and not max_leaves and going.sum() > NODES_AT_ONCE:
                small = going & (level[:, N] * 8 * tasks <= roots[:, N].sum())
                apart.append(first + np.flatnonzero(small))
                going &= ~small
            who = np.flatnonzero(going)
            if not len(who):
                break
            allowed = features(len(who)) if features else None
            histograms = None
            if kept is not None and len(who) <= NODES_AT_ONCE:
                # The smaller half of each node is counted; the other is the rest of its parent's histogram.
                pairs = going.reshape(-1, 2)
                parents = np.flatnonzero(pairs.any(axis=1))
                n = level[:, N].reshape(-1, 2)[parents]
                side = (n[:, 0] > n[:, 1]).astype(np.int64)
                place = np.full(len(level), -1)
                place[2 * parents + side] = np.arange(len(parents))
                to = place.take(slot)
                counted = np.flatnonzero(to >= 0)
                part = self._histograms(rows.take(counted), to.take(counted), len(parents), weight, weighted)
                halves = np.stack([part, kept[parents] - part], axis=1)
                halves[side == 1] = halves[side == 1, ::-1]
                histograms = halves[pairs[parents]]
            # The rows of nodes that go on; node by node if not all are counted at once.
            place = np.full(len(level), -1)
            place[who] = np.arange(len(who))
            at = place.take(slot)
            if len(who) < len(level):
                stay = np.flatnonzero(at >= 0)
                rows, at = rows.take(stay), at.take(stay)
            if len(who) > NODES_AT_ONCE:
                order = np.argsort(at.astype(np.uint16) if len(who) < 2**16 else at, kind="stable")
                rows, at = rows.take(order), at.take(order)
            found = []
            for low in range(0, len(who), NODES_AT_ONCE):
                high = min(len(who), low + NODES_AT_ONCE)
                if histograms is None or low:
                    start, end = np.searchsorted(at, [low, high]) if len(who) > NODES_AT_ONCE else (0, len(at))
                    histograms = self._histograms(rows[start:end], at[start:end] - low, high - low, weight, weighted)
                found.append(self._best(histograms, min_leaf, None if allowed is None else allowed[low:high]))
            gain, feature, edge, left = (np.concatenate(column) for column in zip(*found))
            split, bound = gain > 0, np.minimum(gain, level[who, BOUND])
            if max_leaves:
                # Always splitting the leaf of the highest gain takes the nodes of the highest bounds.
                best = np.concatenate([best, np.column_stack([bound, first + who])[split]])
                best = best[np.argsort(-best[:, 0], kind="stable")[: max_leaves - 1]]
                split &= np.isin(first + who, best[:, 1])
            if not split.any():
                break
            kept = histograms[split] if len(who) <= NODES_AT_ONCE else None
            parent, feature, edge, left = who[split], feature[split], edge[split], left[split]
            after = first + len(level)
            level[parent, GAIN], level[parent, FEATURE], level[parent, EDGE] = gain[split], feature, edge
            level[parent, LEFT] = after + 2 * np.arange(len(parent))
            children = np.full((len(parent), 2, level.shape[1]), -1.0)
            children[:, 0, :DEPTH], children[:, 1, :DEPTH] = left, level[parent, :DEPTH] - left
            children[:, :, DEPTH], children[:, :, BOUND] = level[parent, DEPTH, None] + 1, bound[split, None]
            children[:, :, PARENT] = first + parent[:, None]
            levels.append(children.reshape(-1, level.shape[1]))
            if not split.all():
                at = np.where(split, np.cumsum(split) - 1, -1).take(at)
                stay = np.flatnonzero(at >= 0)
                rows, at = rows.take(stay), at.take(stay)
            codes, code_of = self._codes.ravel(), self._bins.code_of[feature]
            right = (self._bins.bin_of[feature] > edge[:, None]).ravel()
            slot = at
            for start in range(0, len(rows), ROWS_AT_ONCE):
                of, to = rows[start : start + ROWS_AT_ONCE], slot[start : start + ROWS_AT_ONCE]
                code = codes.take(code_of.take(to) + of * self._codes.shape[1])
                to[:] = 2 * to + right.take(to * self._bins.width + code)
                node[of] = after + to
            first = after
        tree = np.concatenate(levels)
        if max_leaves:
            last = last_nodes(tree, np.isin(np.arange(len(tree)), best[:, 1]))
            stays = last == np.arange(len(tree))
            number = np.cumsum(stays) - 1
            node[:] = number[last[node]]
            tree[~np.isin(np.arange(len(tree)), best[:, 1]), GAIN:PARENT] = -1
            tree = tree[stays]
            for link in (LEFT, PARENT):
                tree[:, link] = np.where(tree[:, link] < 0, -1, number[tree[:, link].astype(np.int64)])
        return tree, np.concatenate(apart)

    def _rows_of(self, tree: np.ndarray, ids: np.ndarray, squares: np.ndarray) -> list[list]:
        """A tree as rows of ``NODES`` without its number; ``squares`` are those of the rows that end in each node."""
        for depth in range(int(tree[:, DEPTH].max()), 0, -1):
            of = np.flatnonzero((tree[:, DEPTH] == depth) & (tree[:, PARENT] >= 0))
            squares = squares + np.bincount(tree[of, PARENT].astype(np.int64), squares[of], len(tree))
        n, splits, link = tree[:, N], tree[:, LEFT] >= 0, tree[:, LEFT].astype(np.int64)
        threshold = np.zeros(len(tree))
        for i in np.unique(tree[splits, FEATURE]).astype(int):
            of = tree[:, FEATURE] == i
            threshold[of] = self._bins.edges[i][tree[of, EDGE].astype(np.int64)]
        columns = (
            ids, predictions(tree), n, tree[:, TOTAL], squares, np.where(splits, tree[:, GAIN] / np.maximum(n, 1e-300), -1.0),
            np.where(splits, ids[link], -1), np.where(splits, ids[link] + 1, -1), tree[:, FEATURE].astype(np.int64), threshold,
        )
        return [list(row) for row in zip(*(column.tolist() for column in columns))]

    def grow(
        self,
        label: np.ndarray,
        weight: np.ndarray,
        max_depth: int,
        min_leaf: int = 1,
        min_split: int = 2,
        max_leaves: int | None = None,
        features: Callable[[int], np.ndarray] | None = None,
        cuts: Sequence[tuple[int, int]] = (),
    ) -> tuple[list[list], np.ndarray]:
        """Rows of ``NODES`` without the tree's number, and the tree's value for each row.

        With several tasks, each returns a part of the nodes. With ``max_leaves`` the leaf with the highest gain is split
        first. ``features(n)`` draws which features each of n nodes may use. With ``cuts``, pairs (depth, least rows to
        split), the values are those of the same tree cut back to each pair: one array per pair.
        """
        exchange, weighted, node = self._exchange, weight * label, np.zeros(len(label), np.int64)
        limits = max_depth, min_leaf, min_split, max_leaves, features
        n, total = exchange.add(np.array([weight.sum(), weighted.sum()]))
        tree, apart = self._descend(node, np.array([[n, total, 0, -1, -1, -1, -1, -1, np.inf]]), weight, weighted, *limits)
        values, open_cuts = cut_values(tree, node, cuts)
        nodes = self._rows_of(tree, np.arange(len(tree)), exchange.add(np.bincount(node, weighted * label, len(tree))))
        if exchange.task:
            nodes = []
        if len(apart):
            # Each node that is left, with its rows, goes to one task; the values come back.
            owner = np.empty(len(apart), np.int64)
            owner[np.argsort(-tree[apart, N], kind="stable")] = np.arange(len(apart)) % exchange.tasks
            mine = apart[owner == exchange.task]
            home, place = np.full(len(tree), -1), np.zeros(len(tree), np.int64)
            home[apart] = owner
            for task in range(exchange.tasks):
                place[apart[owner == task]] = np.arange((owner == task).sum())
            sent = [np.flatnonzero(home[node] == task) for task in range(exchange.tasks)]
            parcel = np.dtype([("node", np.int64), ("label", float), ("weight", float), ("codes", self._codes.dtype, self._codes.shape[1:])])
            parcels = [np.empty(len(rows), parcel) for rows in sent]
            for part, rows in zip(parcels, sent):
                part["node"], part["label"], part["weight"], part["codes"] = place[node[rows]], label[rows], weight[rows], self._codes[rows]
            parts = exchange.deal(parcels)
            got = np.concatenate(parts)
            alone = Grower(got["codes"], self._bins, Exchange("", 0, 1))
            at, weighted = got["node"].copy(), got["weight"] * got["label"]
            roots = tree[mine]
            roots[:, PARENT] = -1
            below, _ = alone._descend(at, roots, got["weight"], weighted, *limits) if len(mine) else (roots, None)
            more = exchange.add(np.eye(1, exchange.tasks, exchange.task)[0] * (len(below) - len(mine))).astype(np.int64)
            ids = np.concatenate([mine, len(tree) + more[: exchange.task].sum() + np.arange(len(below) - len(mine))])
            left = set(apart.tolist())
            nodes = [row for row in nodes if row[0] not in left]
            if len(mine):
                nodes += alone._rows_of(below, ids, np.bincount(at, weighted * got["label"], len(below)))
            found, _ = cut_values(below, at, cuts)
            ends = np.cumsum([len(part) for part in parts])[:-1]
            back = exchange.deal([np.ascontiguousarray(part).ravel() for part in np.split(found, ends, axis=1)])
            for rows, part in zip(sent, back):
                values[:, rows] = np.where(open_cuts[:, node[rows]], part.reshape(len(values), len(rows)), values[:, rows])
        return nodes, values if cuts else values[0]


def predictions(tree: np.ndarray) -> np.ndarray:
    return np.divide(tree[:, TOTAL], tree[:, N], out=np.zeros(len(tree)), where=tree[:, N] > 0)


def last_nodes(tree: np.ndarray, splits: np.ndarray) -> np.ndarray:
    """For each node the last one on the way to it if only the nodes in ``splits`` are split."""
    last = np.arange(len(tree))
    for depth in np.unique(tree[:, DEPTH]):
        of = np.flatnonzero((tree[:, DEPTH] == depth) & (tree[:, PARENT] >= 0))
        parent = tree[of, PARENT].astype(np.int64)
        last[of] = np.where((last[parent] == parent) & splits[parent], of, last[parent])
    return last


def cut_values(tree: np.ndarray, node: np.ndarray, cuts: Sequence[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """The value of each row, which has reached ``node``, for each cut, and which nodes remain in the tree cut back so."""
    value = predictions(tree)
    if not cuts:
        return value[node][None], np.ones((1, len(tree)), bool)
    last = np.stack([last_nodes(tree, (tree[:, DEPTH] < depth) & (tree[:, N] >= split)) for depth, split in cuts])
    return value[last[:, node]], last == np.arange(len(tree))


def row_draws(keys: np.ndarray, seed: int) -> np.ndarray:
    """A number from 0 to 1 for each key, the same wherever its row lies."""
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return (x ^ (x >> np.uint64(31))) / 2.0**64


def boost(
    grower: Grower,
    exchange: Exchange,
    keys: np.ndarray,
    label: np.ndarray,
    held: np.ndarray,
    groups: Sequence[str],
    rounds: int,
    rate: float,
    max_depth: int,
    min_leaf: int = 1,
    max_leaves: int | None = None,
    row_share: float = 1.0,
    feature_share: float = 1.0,
    patience: int | None = None,
    seed: int = 42,
) -> Iterator[tuple[list[list], np.ndarray]]:
    """Nodes of each tree of squared-loss boosting, and what is then left of each label.

    Tree 0 is the mean label, the others count ``rate`` times.

    Each tree sees ``row_share`` of the rows and ``feature_share`` of the distinct names in ``groups`` (the input behind each
    feature). Rows in ``held`` are never fitted; growth ends when their error has had no new low for ``patience`` rounds.
    """
    names, known = np.unique(groups, return_inverse=True)
    use = max(1, round(feature_share * len(names)))
    random = np.random.default_rng(seed)
    fitted = (~held).astype(float)
    n, total, squares = exchange.add(np.array([fitted.sum(), fitted @ label, fitted @ label**2]))
    mean = total / n if n else 0.0
    left = label - mean
    yield [] if exchange.task else [[0, float(mean), float(n), float(total), float(squares), -1.0, -1, -1, -1, 0.0]], left
    lowest, lowest_round = np.inf, 0
    for number in range(1, rounds + 1):
        weight = fitted * (row_draws(keys, seed + number) < row_share) if row_share < 1 else fitted
        mask = np.isin(known, random.choice(len(names), use, replace=False))
        nodes, values = grower.grow(left, weight, max_depth, min_leaf, max_leaves=max_leaves, features=lambda n: np.broadcast_to(mask, (n, len(mask))))
        left = left - rate * values
        yield nodes, left
        if patience:
            error = exchange.add(np.array([left[held] @ left[held]]))[0]
            if error < lowest:
                lowest, lowest_round = error, number
            elif number - lowest_round >= patience:
                return


def forest(
    grower: Grower, keys: np.ndarray, label: np.ndarray, held: np.ndarray, trees: int, max_depth: int, feature_share: float = 1.0, seed: int = 42, **limits
) -> Iterator[tuple[list[list], np.ndarray]]:
    """Nodes and row values of each tree; a tree counts every fitted row as often as a bootstrap draws it (Poisson, mean 1)."""
    features = grower.features
    use = max(1, round(feature_share * features))
    # Shares of 0, 1, 2, ... draws of a row.
    draws = np.cumsum(np.exp(-1.0) / np.cumprod([1, *range(1, 12)]))
    for number in range(trees):
        random = np.random.default_rng([seed, number])
        weight = np.searchsorted(draws, row_draws(keys, seed * 100_003 + number)) * (~held).astype(float)

        def some(n: int) -> np.ndarray:
            return random.random((n, features)).argsort(axis=1).argsort(axis=1) < use

        yield grower.grow(label, weight, max_depth, features=some if use < features else None, **limits)


def _columns(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Each batch with its column of equally long ``features`` as a matrix."""
    for batch in batches:
        if batch.num_rows:
            yield batch, batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


class BinnedRows:
    """Rows (vector ``features``, ``label``) as bin codes, made once for any number of fits.

    Up to ``rows_each`` rows are fitted in one task; more are dealt by ``key`` to one task per quarter of that, at most as many
    as run at once. ``groups`` names the input behind each feature, see ``Bins``. Bins lie between quantiles.
    These are exact up to ``rows_each`` rows; of more, each 100,000 or fewer neighbours give evenly spaced ranks, about
    ``rows_each`` in all. If many fits run side by side, they need not share tasks: with ``alone``, up to that many rows are
    fitted in one task.
    """

    def __init__(
        self, data: DataFrame, max_bins: int, held: str | None = None, groups: Sequence[str] | None = None, key: str = "row_id", rows_each: int = 200_000,
        alone: int | None = None,
    ) -> None:
        named = data.select(
            F.col(key).cast("long").alias("key"), F.col("label").cast("double").alias("label"), (F.col(held) if held else F.lit(False)).alias("held"),
            vector_to_array("features").alias("features"),
        )
        count = data.count()
        every = count // rows_each + 1
        self.tasks = 1 if count < (alone or rows_each) else min(data.sparkSession.sparkContext.defaultParallelism, 4 * count // rows_each)

        def ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            def some(parts: list[np.ndarray]) -> pa.RecordBatch:
                values = np.sort(np.concatenate(parts), axis=0)
                at = np.linspace(0, len(values) - 1, -(-len(values) // every)).astype(int)
                return pa.RecordBatch.from_pylist([{"features": row} for row in values[at].tolist()])

            parts: list[np.ndarray] = []
            for _, values in _columns(batches):
                parts.append(values)
                if sum(map(len, parts)) >= 100_000:
                    yield some(parts)
                    parts = []
            if parts:
                yield some(parts)

        def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts = [values for _, values in _columns(batches)]
            if parts:
                found = bin_edges(np.concatenate(parts), max_bins)
                yield pa.RecordBatch.from_pylist([{"edges": [e.tolist() for e in found]}], pa.schema([("edges", pa.list_(pa.list_(pa.float64())))]))

        values = named.select("features")
        if every > 1:
            values = values.mapInArrow(ranks, "features array<double>")
        found = values.repartition(1).mapInArrow(edges, "edges array<array<double>>").first()
        self.bins = bins = Bins([np.array(e) for e in (found[0] if found else [[]])], groups)

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, values in _columns(batches):
                codes = pa.array([row.tobytes() for row in bins.encode(values)], pa.binary())
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], codes], ["key", "label", "held", "codes"])

        self.coded = named.mapInArrow(encode, "key long, label double, held boolean, codes binary").persist()

    def run(self, work: Callable[..., Iterable[list]], schema: str) -> DataFrame:
        """What the tasks of one barrier stage yield from ``work(grower, exchange, keys, label, held)`` on their rows."""
        bins, tasks, folder = self.bins, self.tasks, work_path(self.coded.sparkSession, "trees")
        types = {"int": pa.int32(), "double": pa.float64()}
        arrow = pa.schema([(name, types[kind]) for name, kind in (column.split() for column in schema.split(", "))])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            context = BarrierTaskContext.get()
            attempt = context.allGather(uuid4().hex)[0] if tasks > 1 else ""  # a repeated stage gets a folder of its own
            exchange = Exchange(f"{folder}/{attempt}", context.partitionId(), tasks)
            columns = [np.empty(0, np.int64)], [np.empty(0)], [np.empty(0, bool)], [np.empty((0, len(bins.codes)), bins.type)]
            for batch in batches:
                for to, column in zip(columns, batch.columns[:3]):
                    to.append(np.array(column.to_numpy(zero_copy_only=False)))  # a view would keep the whole batch
                columns[3].append(np.frombuffer(b"".join(batch.column(3).to_pylist()), bins.type).reshape(-1, len(bins.codes)))
            # Only the joined columns stay in memory.
            keys, label, out, codes = (np.concatenate(parts) for parts in columns)
            del columns
            grower = Grower(codes, bins, exchange)
            del codes
            rows = work(grower, exchange, keys, label, out)
            for part in batched(rows, 100_000):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), arrow.types)], schema=arrow)

        dealt = self.coded.repartition(tasks, "key").sortWithinPartitions("key", "label")
        # Spark repeats a barrier stage that lost a task only if a shuffle follows.
        return dealt.mapInArrow(run, schema, barrier=True).repartition(tasks)

    def release(self) -> None:
        self.coded.unpersist()


def load_ensemble(nodes: DataFrame, features: int, rate: float | None) -> GBTRegressionModel | RandomForestRegressionModel:
    """An MLlib model of trees given as ``NODES``: boosted ones whose first is the mean, or with no ``rate`` a forest."""
    spark, kind = nodes.sparkSession, "RandomForest" if rate is None else "GBT"
    folder = work_path(spark, "ensemble")
    split = F.struct(F.col("feature").alias("featureIndex"), F.when(F.col("left") < 0, F.array().cast("array<double>")).otherwise(F.array("threshold")).alias("leftCategoriesOrThreshold"), F.lit(-1).alias("numCategories"))
    variance = F.when(F.col("n") > 0, F.greatest(F.lit(0.0), F.col("squares") / F.col("n") - (F.col("total") / F.col("n")) ** 2)).otherwise(0.0)
    node = F.struct(
        "id", "prediction", variance.alias("impurity"), F.array("n", "total", "squares").alias("impurityStats"), F.col("n").cast("long").alias("rawCount"),
        "gain", F.col("left").alias("leftChild"), F.col("right").alias("rightChild"), split.alias("split"),
    )
    nodes.select(F.col("tree").alias("treeID"), node.alias("nodeData")).write.parquet(f"{folder}/data")
    trees = spark.read.parquet(f"{folder}/data").agg(F.max("treeID")).first()[0] + 1

    def metadata(of: str, uid: str, params: dict, **more) -> str:
        about = {"class": f"org.apache.spark.ml.regression.{of}RegressionModel", "timestamp": int(time.time() * 1000), "sparkVersion": spark.version}
        return json.dumps({**about, "uid": uid, "paramMap": {"impurity": "variance", **params}, "defaultParamMap": {}, **more})

    uid = f"{kind}_{folder[-12:]}"
    members = [(i, metadata("DecisionTree", f"{uid}_{i}", {}, numFeatures=features), rate if rate and i else 1.0) for i in range(trees)]
    spark.createDataFrame(members, "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{folder}/treesMetadata")
    size = {"numTrees": trees} if rate is None else {"maxIter": trees}
    spark.createDataFrame([(metadata(kind, uid, size, numFeatures=features, numTrees=trees),)], "value string").coalesce(1).write.text(f"{folder}/metadata")
    return (GBTRegressionModel if rate is not None else RandomForestRegressionModel).load(folder)


def _numbered(trees: Iterable[tuple[list[list], np.ndarray]]) -> Iterator[list]:
    return ([number, *node] for number, (nodes, _) in enumerate(trees) for node in nodes)


def fit_boosted_trees(data: DataFrame, groups: Sequence[str], rate: float, max_bins: int = 64, held: str | None = None, rows_each: int = 200_000, **settings) -> GBTRegressionModel:
    """Squared-loss boosting of ``label`` on the vector ``features``; ``settings`` are those of ``boost``."""

    def work(grower: Grower, exchange: Exchange, keys: np.ndarray, label: np.ndarray, out: np.ndarray) -> Iterator[list]:
        return _numbered(boost(grower, exchange, keys, label, out, groups, rate=rate, **settings))

    rows = BinnedRows(data, max_bins, held, groups, rows_each=rows_each)
    try:
        return load_ensemble(rows.run(work, NODES), len(groups), rate)
    finally:
        rows.release()


def fit_forest(
    data: DataFrame, features: int, max_bins: int = 32, groups: Sequence[str] | None = None, rows_each: int = 200_000, **settings
) -> RandomForestRegressionModel:
    """A forest on ``label`` and the vector ``features``; ``settings`` are those of ``forest`` and ``Grower.grow``."""

    def work(grower: Grower, exchange: Exchange, keys: np.ndarray, label: np.ndarray, out: np.ndarray) -> Iterator[list]:
        return _numbered(forest(grower, keys, label, out, **settings))

    rows = BinnedRows(data, max_bins, groups=groups, rows_each=rows_each)
    try:
        return load_ensemble(rows.run(work, NODES), features, None)
    finally:
        rows.release()


def boosting_error(rows: BinnedRows, groups: Sequence[str], **settings) -> float:
    """Mean absolute error in dollars of boosting on log(1 + fare), over the held-out rows."""

    def work(grower: Grower, exchange: Exchange, keys: np.ndarray, label: np.ndarray, out: np.ndarray) -> Iterator[list]:
        for _, left in boost(grower, exchange, keys, label, out, groups, **settings):
            pass
        miss = np.abs(np.expm1(label[out]) - np.expm1(label[out] - left[out]))
        yield [miss.sum(), out.sum()]

    miss, held = rows.run(work, "miss double, n double").agg(F.sum("miss"), F.sum("n")).first()
    return miss / held


def forest_error(data: DataFrame | BinnedRows, held: str, max_bins: int = 32, **settings) -> float:
    """Mean absolute error of a forest on the label, over the rows in ``held``; ``settings`` are those of ``forest``."""

    def work(grower: Grower, exchange: Exchange, keys: np.ndarray, label: np.ndarray, out: np.ndarray) -> Iterator[list]:
        total = np.zeros(len(label))
        for _, values in forest(grower, keys, label, out, **settings):
            total += values
        miss = np.abs(label - total / settings["trees"])[out]
        yield [miss.sum(), out.sum()]

    rows = data if isinstance(data, BinnedRows) else BinnedRows(data, max_bins, held)
    miss, n = rows.run(work, "miss double, n double").agg(F.sum("miss"), F.sum("n")).first()
    return miss / n


def forest_fits(rows: BinnedRows, sizes: Sequence[int], cuts: Sequence[tuple[int, int]], **settings) -> dict[tuple, float]:
    """R squared over the held-out rows for each number of trees and each (depth, least rows to split).

    One forest is grown to the greatest size and depth; smaller settings are that forest cut back, which gives the same trees.
    """

    def work(grower: Grower, exchange: Exchange, keys: np.ndarray, label: np.ndarray, out: np.ndarray) -> Iterator[list]:
        total = np.zeros((len(cuts), len(label)))
        n, mean, squares = exchange.add(np.array([out.sum(), label[out].sum(), label[out] @ label[out]]))
        spread = squares - mean**2 / n
        depth, split = max(d for d, _ in cuts), min(s for _, s in cuts)
        for number, (_, values) in enumerate(forest(grower, keys, label, out, max(sizes), depth, min_split=split, cuts=cuts, **settings), 1):
            total += values
            if number in sizes:
                missed = exchange.add(((label - total / number)[:, out] ** 2).sum(axis=1))
                if not exchange.task:
                    yield from ([number, *cut, float(1 - m / spread)] for cut, m in zip(cuts, missed))

    return {(r["trees"], r["depth"], r["split"]): r["fit"] for r in rows.run(work, "trees int, depth int, split int, fit double").collect()}
