"""Boosted tree models and their portable scoring form.

* Squared loss (mean and baseline models): boosting from the mean label with
  every tree shrunk by the learning rate, trees fitted to the residuals.
* Pinball loss (quantile models): gradient boosting (Friedman, 2001) with the
  pinball loss (Koenker and Bassett, 1978). Each round fits a tree to the
  negative gradient (``q`` where the residual is positive, ``q - 1`` elsewhere),
  then renews every leaf with the ``q``-quantile of the residuals in it (a grouped
  ``percentile_approx``) and adds it times the learning rate.

One model is trained on the rows of all series together. Features are binned once. Those
whose bins go together, such as all that follow from the date, share one code, so a row has a
few codes instead of a bin for each feature. Trees grow level by level: tasks count their rows
by node and code, from which the counts by feature and bin follow, Spark adds these up, and
the best splits follow from the sums. Models that are trained together share these passes, so
time and disk grow with the rows, not with rows times models.

Trained models are saved as JSON with their feature order. :class:`TreeEnsemble`, plain
NumPy arrays, scores pandas batches inside ``mapInPandas``. Only sums, tree structures and
the rows that bin thresholds are taken from reach the driver.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.session import run_folder

MISSING = -1e12  # stands for a null feature
THRESHOLD_ROWS = 100_000
SHARED_CODES = 2048  # features share a code while it takes about this many values
MOST_CODES = 1 << 14
BLOCK_ROWS = 100_000
SCORED_ROWS = 2048
QUANTILE_POINTS = 5000
# Many training rows in one: their codes by group of features, labels, and predictions by model.
# From the last two follow the sides of the residuals by quantile model and the residuals by other
# model. Trees grow by these alone, so most passes read far fewer bytes.
BLOCKS = "codes binary, y binary, f binary, sides binary, resid binary"


@dataclass
class BoostParams:
    """Settings of one boosted model."""

    rounds: int = 12
    learning_rate: float = 0.3
    max_depth: int = 5
    min_instances: int = 15
    max_bins: int = 32
    seed: int = 42
    checkpoint_every: int = 3
    l2: float = 200.0  # squared loss: added to the row count of a leaf, which shrinks small leaves


# Settings for routine runs. They stop where more rounds no longer lower the loss on later
# days than those trained on.
QUICK_QUANTILE = BoostParams(rounds=15, learning_rate=0.3, max_depth=5, min_instances=15)
QUICK_MEAN = BoostParams(rounds=12, learning_rate=0.2, max_depth=4, min_instances=30)
QUICK_BASELINE = BoostParams(rounds=80, learning_rate=0.3, max_depth=5, min_instances=20)
# Without the current value in its features a baseline has little to go by beyond the
# level of the series, and rare huge amounts mislead small leaves.
HONEST_BASELINE = BoostParams(rounds=12, learning_rate=0.3, max_depth=3, min_instances=1000, l2=20_000)
# The original script's round counts and rates. MLlib trees have no leaf cap, so
# depth stands in for the leaf limits (160 and 200 leaves, depth 12; 31 leaves).
FULL_QUANTILE = BoostParams(rounds=1000, learning_rate=0.035, max_depth=8, min_instances=15)
FULL_MEAN = BoostParams(rounds=1000, learning_rate=0.035, max_depth=8, min_instances=15)
FULL_BASELINE = BoostParams(rounds=1000, learning_rate=0.05, max_depth=5, min_instances=20)


@dataclass
class TreeEnsemble:
    """Sum of regression trees as arrays: ``base + sum(weight_i * tree_i(x))``.

    A row goes left at a node when ``x[feature] <= threshold``, as in MLlib.
    """

    feature_cols: list[str]
    base: float
    weights: list[float] = field(default_factory=list)
    trees: list[dict[str, np.ndarray]] = field(default_factory=list)
    kind: str = "mean"
    quantile: float | None = None

    def predict_matrix(self, x: np.ndarray) -> np.ndarray:
        """Lead each row down all trees at once, some thousand rows at a time."""
        out = np.full(x.shape[0], self.base, dtype="float64")
        if not self.trees:
            return out
        sizes = [len(t["feature"]) for t in self.trees]
        roots = np.cumsum([0, *sizes[:-1]])
        feature, threshold, left, right, value = (np.concatenate([t[c] for t in self.trees]) for c in ("feature", "threshold", "left", "right", "value"))
        first, leaf = np.repeat(roots, sizes), left < 0
        # Where a row goes from each node, by whether it passes the threshold; from a leaf to itself.
        following = np.where(leaf, np.arange(len(leaf)), first + np.stack([right, left])).T.ravel()
        feature = np.maximum(feature, 0)
        for start in range(0, len(x), SCORED_ROWS):
            some = np.ascontiguousarray(x[start:start + SCORED_ROWS])
            flat, rows = some.ravel(), np.arange(len(some)) * x.shape[1]
            node = np.repeat(roots[:, None], len(some), axis=1)
            for _ in range(max(int(t["depth"]) for t in self.trees)):
                node = following[2 * node + (flat[rows + feature[node]] <= threshold[node])]
            for w, found in zip(self.weights, node):
                out[start:start + SCORED_ROWS] += w * value[found]
        return out

    def predict(self, frame: pd.DataFrame) -> np.ndarray:
        own = frame if frame.columns.tolist() == self.feature_cols else frame[self.feature_cols]
        x = own.to_numpy(dtype="float64")
        return self.predict_matrix(np.where(np.isnan(x), MISSING, x))

    def to_json(self) -> str:
        return json.dumps(
            {
                "feature_cols": self.feature_cols,
                "base": self.base,
                "weights": self.weights,
                "kind": self.kind,
                "quantile": self.quantile,
                "trees": [{k: np.asarray(v).tolist() for k, v in t.items()} for t in self.trees],
            }
        )

    @staticmethod
    def from_json(text: str) -> "TreeEnsemble":
        d = json.loads(text)
        trees = [
            {
                "feature": np.asarray(t["feature"], dtype="int64"),
                "threshold": np.asarray(t["threshold"], dtype="float64"),
                "left": np.asarray(t["left"], dtype="int64"),
                "right": np.asarray(t["right"], dtype="int64"),
                "value": np.asarray(t["value"], dtype="float64"),
                "depth": int(t["depth"]),
            }
            for t in d["trees"]
        ]
        return TreeEnsemble(d["feature_cols"], d["base"], d["weights"], trees, d.get("kind", "mean"), d.get("quantile"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the description (feature order included) as a one-line text table."""
        spark.createDataFrame([(self.to_json(),)], "value STRING").coalesce(1).write.mode("overwrite").text(
            f"{path}/ensemble"
        )

    @staticmethod
    def load(spark: SparkSession, path: str) -> "TreeEnsemble":
        rows = spark.read.text(f"{path}/ensemble").collect()
        return TreeEnsemble.from_json("".join(r.value for r in rows))


@dataclass
class ColumnModel:
    """A fixed formula: one feature column plus an offset. Checks the forecast loop exactly."""

    column: str
    offset: float = 0.0

    @property
    def feature_cols(self) -> list[str]:
        return [self.column]

    def predict(self, frame: pd.DataFrame) -> np.ndarray:
        return frame[self.column].to_numpy(dtype="float64") + self.offset


@dataclass
class ConstantModel:
    """Predicts one value for every row."""

    value: float
    feature_cols: list[str] = field(default_factory=list)

    def predict(self, frame: pd.DataFrame) -> np.ndarray:
        return np.full(len(frame), self.value, dtype="float64")


def _tree_arrays(root, leaf_values: np.ndarray) -> dict[str, np.ndarray]:
    """Arrays of an MLlib tree, from its root node; ``leaf_values`` are in preorder of the leaves."""
    rows: list[list[float]] = []
    values = iter(leaf_values)

    def add(node) -> int:
        at = len(rows)
        rows.append([-1, 0.0, -1, -1, 0.0])
        if node.subtreeDepth() == 0:
            rows[at][4] = next(values)
        else:
            split = node.split()
            rows[at][:2] = [split.featureIndex(), split.threshold()]
            rows[at][2] = add(node.leftChild())
            rows[at][3] = add(node.rightChild())
        return at

    add(root)
    feature, threshold, left, right, value = np.array(rows).T
    left, right = left.astype("int64"), right.astype("int64")
    return {"feature": feature.astype("int64"), "threshold": threshold, "left": left, "right": right, "value": value, "depth": _depth(left, right)}


def _depth(left: np.ndarray, right: np.ndarray) -> int:
    depth, frontier = 0, [0]
    while frontier:
        nxt = [c for i in frontier for c in (left[i], right[i]) if c >= 0]
        if not nxt:
            break
        depth += 1
        frontier = nxt
    return depth


def assemble(df: DataFrame, feature_cols: list[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=feature_cols, outputCol=out, handleInvalid="error").transform(df)


def fit_squared(
    spark: SparkSession,
    train: DataFrame,
    feature_cols: list[str],
    label: str,
    params: BoostParams,
    path: str,
    kind: str = "mean",
) -> TreeEnsemble:
    """Squared-loss boosting; saved under ``path``.

    Starts from the mean label and adds shrunken trees fitted to the
    residuals. Unlike MLlib's ``GBTRegressor``, whose first tree enters with
    weight 1, every tree is shrunk by the learning rate, which keeps rare huge
    amounts from dominating whole leaves.
    """
    return fit_boosted(spark, train, feature_cols, label, [Fit(None, params, path, kind)])[0]


def fit_pinball(
    spark: SparkSession,
    train: DataFrame,
    feature_cols: list[str],
    label: str,
    q: float,
    params: BoostParams,
    path: str,
) -> TreeEnsemble:
    """Pinball-loss boosting at quantile ``q``; saved under ``path``."""
    return fit_boosted(spark, train, feature_cols, label, [Fit(q, params, path)])[0]


def _filled(x: np.ndarray) -> np.ndarray:
    return np.where(np.isnan(x), MISSING, x)


def _large_batches(batches) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of ``BLOCK_ROWS`` or more, except for the last."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= BLOCK_ROWS:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, n = [], 0
    if n:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


@dataclass
class FeatureCodes:
    """Bins of features, of which each group of features shares one code.

    ``keys`` lists per group the combinations of bins that occur, in order. A code is a place in
    this list. A combination is written as one number, whose digits are the bins.
    """

    edges: list[np.ndarray]
    groups: list[list[int]]
    keys: list[np.ndarray] = field(default_factory=list)

    def combinations(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Per group the combination of each row."""
        for group in self.groups:
            key = np.zeros(batch.num_rows, "int64")
            for j in group:
                key *= len(self.edges[j]) + 1
                key += np.searchsorted(self.edges[j], _filled(batch.column(j).to_numpy(zero_copy_only=False)))
            yield key

    def codes(self, batch: pa.RecordBatch) -> np.ndarray:
        return np.stack([np.searchsorted(keys, key) for keys, key in zip(self.keys, self.combinations(batch))]).astype("uint16")

    def bins(self) -> list[tuple[int, np.ndarray]]:
        """Per feature its group, and its bin for each code of that group."""
        found = {}
        for at, (group, keys) in enumerate(zip(self.groups, self.keys)):
            for j in reversed(group):
                keys, own = np.divmod(keys, len(self.edges[j]) + 1)
                found[j] = at, own
        return [found[j] for j in range(len(self.edges))]


def _feature_groups(values: np.ndarray, edges: list[np.ndarray]) -> list[list[int]]:
    """Groups of features that have few combinations of bins in some rows."""
    bins = [np.searchsorted(e, column) for e, column in zip(edges, values.T)]
    left, groups = list(range(len(edges))), []
    while left:
        group = [left.pop(0)]
        key, most = bins[group[0]], len(edges[group[0]]) + 1
        for j in list(left):
            size = len(edges[j]) + 1
            joint = key * size + bins[j]
            if most * size < 1 << 62 and len(np.unique(joint)) <= SHARED_CODES:
                group.append(j)
                left.remove(j)
                key, most = joint, most * size
        groups.append(group)
    return groups


def _feature_codes(rows: DataFrame, some: np.ndarray, edges: list[np.ndarray]) -> FeatureCodes:
    """Codes for all rows; ``some`` of them tell which features share one."""
    coding = FeatureCodes(edges, _feature_groups(some[:20_000], edges))

    def combinations(batches):
        seen = [np.empty(0, "int64") for _ in coding.groups]
        for batch in _large_batches(batches):
            for i, key in enumerate(coding.combinations(batch)):
                if len(seen[i]) <= MOST_CODES:
                    seen[i] = np.union1d(seen[i], key)
        for i, keys in enumerate(seen):
            keys = keys[: MOST_CODES + 1]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), i)), pa.array(keys)], ["at", "key"])

    found = rows.mapInArrow(combinations, "at long, key long").distinct().toArrow()
    at, key = found["at"].to_numpy(), found["key"].to_numpy()
    groups, keys = [], []
    for i, group in enumerate(coding.groups):
        own = np.sort(key[at == i])
        if len(own) <= MOST_CODES:
            groups.append(group)
            keys.append(own)
        else:  # more than some rows showed: each feature has its own code
            groups += [[j] for j in group]
            keys += [np.arange(len(edges[j]) + 1) for j in group]
    return FeatureCodes(edges, groups, keys)


def _tree(tree: dict, values: np.ndarray) -> dict[str, np.ndarray]:
    """The arrays of a :class:`TreeEnsemble` tree."""
    left, right = np.array(tree["left"]), np.array(tree["right"])
    return {"feature": np.array(tree["feature"]), "threshold": np.array(tree["threshold"]), "left": left, "right": right, "value": values, "depth": _depth(left, right)}


def feature_edges(values: np.ndarray, max_bins: int) -> list[np.ndarray]:
    """Per column, up to ``max_bins - 1`` thresholds that deal the rows out evenly.

    Each lies midway between neighbouring values. With few different values there is one
    between any two, else one wherever the rows so far come nearest to an even share.
    """
    edges = []
    for column in values.T:
        found, counts = np.unique(column, return_counts=True)
        middle, upto = (found[:-1] + found[1:]) / 2, np.cumsum(counts)
        most = min(max_bins, len(column)) - 1
        if len(middle) > most:
            stride, target, kept = len(column) / (most + 1), len(column) / (most + 1), []
            for i in range(len(middle)):
                if abs(upto[i] - target) < abs(upto[i + 1] - target):
                    kept.append(i)
                    target += stride
            middle = middle[kept]
        edges.append(middle)
    return edges


@dataclass
class Fit:
    """One model to train, by squared loss or at a quantile ``q``, and the trees it has so far; saved under ``path``."""

    q: float | None  # None: squared loss
    params: BoostParams
    path: str
    kind: str = "quantile"
    base: float = 0.0
    trees: list[dict[str, np.ndarray]] = field(default_factory=list)

    def gradient(self, resid: np.ndarray) -> np.ndarray:
        """What a tree is fitted to; for a quantile the side of the residual, which differs from the gradient by a constant."""
        return resid if self.q is None else (resid > 0).astype("float64")


def _new_tree() -> dict:
    """A tree that is only a root. ``bin`` is the last bin that goes left, ``n`` and ``s`` count a node's rows and add up their gradient."""
    return {"feature": [-1], "bin": [0], "threshold": [0.0], "left": [-1], "right": [-1], "n": [0.0], "s": [0.0]}


class _Paths:
    """Leads rows down a tree: ``next`` holds for each node and code the node that follows."""

    def __init__(self, tree: dict, bins: list[tuple[int, np.ndarray]]):
        feature, self.depth = tree["feature"], _depth(tree["left"], tree["right"])
        self.group = np.array([bins[j][0] if j >= 0 else 0 for j in feature])
        self.span = max((len(own) for _, own in bins), default=1)
        self.next = np.repeat(np.arange(len(feature), dtype="uint16")[:, None], self.span, axis=1)
        for node, j in enumerate(feature):
            if j >= 0:
                own = bins[j][1]
                self.next[node, : len(own)] = np.where(own <= tree["bin"][node], tree["left"][node], tree["right"][node])

    def nodes(self, codes: np.ndarray) -> np.ndarray:
        """The node that each row has come to."""
        n = codes.shape[1]
        node, rows, flat, following = np.zeros(n, "int64"), np.arange(n), codes.ravel(), self.next.ravel()
        start, first = self.group * n, np.arange(len(self.next)) * self.span
        for _ in range(self.depth):
            node = following[first[node] + flat[start[node] + rows]].astype("int64")
        return node


def _gradients(fits: list[Fit], y: np.ndarray, f: np.ndarray) -> list[np.ndarray]:
    """The last two columns of a block."""
    found = [(fit.q is None, fit.gradient(y - own)) for fit, own in zip(fits, f)]
    return [np.array([g for squared, g in found if squared == wanted], dtype) for wanted, dtype in ((False, "uint8"), (True, "float64"))]


def _gradient_blocks(batch: pa.RecordBatch, groups: int, fits: list[Fit]):
    """Codes and each model's gradient of a batch; each of its rows holds many training rows."""
    for codes, sides, resid in zip(*(batch.column(c) for c in ("codes", "sides", "resid"))):
        codes = np.frombuffer(codes.as_buffer(), "uint16").reshape(groups, -1)
        sides, resid = (iter(np.frombuffer(v.as_buffer(), dtype).reshape(-1, codes.shape[1])) for v, dtype in ((sides, "uint8"), (resid, "float64")))
        yield codes, [next(resid if fit.q is None else sides) for fit in fits]


def _blocks(batch: pa.RecordBatch, groups: int, fits: int):
    """Codes, labels and predictions of a batch; each of its rows holds many training rows."""
    for codes, y, f in zip(*(batch.column(c) for c in ("codes", "y", "f"))):
        y = np.frombuffer(y.as_buffer(), "float64")
        yield np.frombuffer(codes.as_buffer(), "uint16").reshape(groups, len(y)), y, np.frombuffer(f.as_buffer(), "float64").reshape(fits, len(y))


def _best_splits(tree: dict, open_nodes: list[int], n: np.ndarray, s: np.ndarray, edges: list[np.ndarray], min_instances: int) -> list[int]:
    """Split each open node where the squared error falls most; returns the new nodes.

    ``n`` and ``s`` hold row counts and sums of the gradient by node, feature and bin.
    """
    new = []
    for at, node in enumerate(open_nodes):
        left_n, left_s = np.cumsum(n[at], axis=1)[:, :-1], np.cumsum(s[at], axis=1)[:, :-1]
        tree["n"][node], tree["s"][node] = total_n, total_s = n[at, 0].sum(), s[at, 0].sum()
        right_n, right_s = total_n - left_n, total_s - left_s
        allowed = (left_n >= max(min_instances, 1)) & (right_n >= max(min_instances, 1))
        allowed &= np.arange(allowed.shape[1]) < np.array([len(e) for e in edges])[:, None]
        # The distance between the sides' means: free of the rounding that large sums of squares bring.
        apart = left_s / np.maximum(left_n, 1) - right_s / np.maximum(right_n, 1)
        gain = np.where(allowed, left_n * right_n / max(total_n, 1) * apart**2, 0.0)
        feature, last = np.unravel_index(int(np.argmax(gain)), gain.shape)
        if gain[feature, last] <= 0:
            continue
        tree["feature"][node], tree["bin"][node], tree["threshold"][node] = int(feature), int(last), float(edges[feature][last])
        for side, rows, total in (("left", left_n, left_s), ("right", right_n, right_s)):
            tree[side][node] = len(tree["feature"])
            new.append(tree[side][node])
            for name, value in (_new_tree() | {"n": [rows[feature, last]], "s": [total[feature, last]]}).items():
                tree[name] += value
    return new


def _grow_trees(cur: DataFrame, fits: list[Fit], coding: FeatureCodes, going: list[bool]) -> list[dict]:
    """One more tree for each model that is still going. A level of all trees reads the rows once."""
    edges, codes_of = coding.edges, [len(keys) for keys in coding.keys]
    width, bins = len(edges), max((len(e) for e in edges), default=0) + 1
    trees, nodes = [_new_tree() for _ in fits], [[0] if goes else [] for goes in going]
    for depth in range(max(f.params.max_depth for f in fits)):
        nodes = [found if depth < f.params.max_depth else [] for f, found in zip(fits, nodes)]
        if not any(nodes):
            break

        def count(batches, nodes=nodes):
            own_bins = coding.bins()
            paths = [_Paths(tree, own_bins) for tree in trees]
            # The last place is for rows at leaves, which are done.
            n, s = [[[np.zeros((len(found) + 1) * size) for size in codes_of] for found in nodes] for _ in range(2)]
            places = []
            for tree, found in zip(trees, nodes):
                place = np.full(len(tree["feature"]), len(found))
                place[found] = np.arange(len(found))
                places.append(place)
            for batch in batches:
                for codes, gradients in _gradient_blocks(batch, len(codes_of), fits):
                    for i, fit in enumerate(fits):
                        if not nodes[i]:
                            continue
                        place, g = places[i][paths[i].nodes(codes)], gradients[i]
                        if fit.q is not None:  # two values: one count gives both sums
                            place += (len(nodes[i]) + 1) * g.astype("int64")
                        for at, size in enumerate(codes_of):
                            cell, cells = place * size + codes[at], (len(nodes[i]) + 1) * size
                            if fit.q is None:
                                n[i][at] += np.bincount(cell, minlength=cells)
                                s[i][at] += np.bincount(cell, g, cells)
                            else:
                                below, above = np.bincount(cell, minlength=2 * cells).reshape(2, -1)
                                n[i][at] += below + above
                                s[i][at] += above
            start = 0
            for i, found in enumerate(nodes):
                if not found:
                    continue
                sums = np.zeros((len(found), 2, width, bins))
                for j, (at, own) in enumerate(own_bins):
                    cell = (np.arange(len(found))[:, None] * bins + own).ravel()
                    for k, counted in enumerate((n[i][at], s[i][at])):
                        sums[:, k, j] = np.bincount(cell, counted[: len(cell)], len(found) * bins).reshape(-1, bins)
                at = np.arange(start, start + len(found))
                start += len(found)
                yield pa.RecordBatch.from_arrays([pa.array(at), pa.array([v.tobytes() for v in sums], pa.binary())], ["node", "sums"])

        def add(parts):
            total = sum(np.frombuffer(v.as_buffer(), "float64") for v in parts["sums"])
            return pa.table({"node": parts["node"].slice(0, 1), "sums": pa.array([total.tobytes()], pa.binary())})

        sums = np.zeros((sum(map(len, nodes)), 2, width, bins))
        for r in cur.select("codes", "sides", "resid").mapInArrow(count, "node long, sums binary").groupBy("node").applyInArrow(add, "node long, sums binary").collect():
            sums[r["node"]] = np.frombuffer(r["sums"], "float64").reshape(sums.shape[1:])
        start = 0
        for i, fit in enumerate(fits):
            own = sums[start:start + len(nodes[i])]
            start += len(nodes[i])
            nodes[i] = _best_splits(trees[i], nodes[i], own[:, 0], own[:, 1], edges, fit.params.min_instances)
    return trees


def _leaf_steps(cur: DataFrame, fits: list[Fit], trees: list[dict], coding: FeatureCodes, going: list[bool]) -> list[np.ndarray]:
    """The value of every node as a leaf: a quantile of its residuals, or their shrunken mean.

    A task sends the sorted residuals of each leaf, or ``QUANTILE_POINTS`` of them at even
    distances. So the quantile is exact for small leaves, and its rank is off by at most one
    in 10,000 for large ones.
    """
    wanted = [i for i, fit in enumerate(fits) if fit.q is not None and going[i]]

    def residuals(batches):
        own_bins = coding.bins()
        paths, held = {i: _Paths(trees[i], own_bins) for i in wanted}, {i: [] for i in wanted}
        for batch in batches:
            for codes, y, f in _blocks(batch, len(coding.groups), len(fits)):
                for i in wanted:
                    held[i].append((paths[i].nodes(codes).astype("uint16"), y - f[i]))
        for i in wanted:
            if not held[i]:
                continue
            node, resid = (np.concatenate(v) for v in zip(*held.pop(i)))
            resid, ends = resid[np.argsort(node, kind="stable")], np.cumsum(np.bincount(node))
            for leaf, (start, end) in enumerate(zip([0, *ends], ends)):
                if start < end:
                    each = -(-(end - start) // QUANTILE_POINTS)
                    at = np.arange(0, end - start, each)
                    points = np.sort(resid[start:end])[np.minimum(at + each // 2, end - start - 1)]
                    yield pa.RecordBatch.from_pylist([{"fit": i, "node": leaf, "n": int(end - start), "each": int(each), "points": points.tobytes()}], sent)

    def quantile(key, parts):
        points = [np.frombuffer(v.as_buffer(), "float64") for v in parts["points"]]
        counts = [np.full(len(v), each) for v, each in zip(points, parts["each"].to_pylist())]
        for count, n in zip(counts, parts["n"].to_pylist()):
            count[-1] -= count.sum() - n
        points, counts = np.concatenate(points), np.concatenate(counts)
        order = np.argsort(points)
        upto = np.cumsum(counts[order])
        rank = max(int(np.ceil(fits[key[0].as_py()].q * upto[-1])), 1)
        return pa.table({"fit": [key[0].as_py()], "node": [key[1].as_py()], "step": [points[order][np.searchsorted(upto, rank)]]})

    sent = pa.schema([("fit", pa.int64()), ("node", pa.int64()), ("n", pa.int64()), ("each", pa.int64()), ("points", pa.binary())])
    steps = [np.array(t["s"]) / (np.array(t["n"]) + fit.params.l2) if fit.q is None else np.zeros(len(t["n"])) for fit, t in zip(fits, trees)]
    if wanted:
        found = cur.select("codes", "y", "f").mapInArrow(residuals, "fit long, node long, n long, each long, points binary").groupBy("fit", "node")
        for r in found.applyInArrow(quantile, "fit long, node long, step double").collect():
            steps[r["fit"]][r["node"]] = r["step"]
    return steps


def fit_boosted(spark: SparkSession, train: DataFrame, feature_cols: list[str], label: str, fits: list[Fit]) -> list[TreeEnsemble]:
    """Gradient boosting of several models at once; each is saved under its own path.

    Squared loss: trees fit the residual, and a leaf's step is the sum of its residuals over
    their number plus ``params.l2``. So a single huge amount moves a leaf little, and no label
    is changed. Pinball loss: trees fit the sign of the residual and every leaf gets the
    ``q``-quantile of its residuals. Null features count as ``MISSING``, below every other value.

    Features are binned once, with thresholds taken from up to ``THRESHOLD_ROWS`` rows; all
    rows train. Each round writes the rows with the new predictions
    next to the first model and deletes the copy before.
    """
    y = F.col(label).cast("double")
    rows = train.select(*[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(feature_cols)], y.alias("y"))
    levels = sorted({fit.q for fit in fits if fit.q is not None})
    # One summary of the labels gives all quantiles.
    n, mean, *found = rows.agg(F.count("*"), F.avg("y"), *([F.percentile_approx("y", levels, 10000)] if levels else [])).first()
    for fit in fits:
        fit.base = float(mean if fit.q is None else found[0][levels.index(fit.q)])
    some = rows.drop("y") if n <= THRESHOLD_ROWS else rows.drop("y").sample(THRESHOLD_ROWS / n, fits[0].params.seed)
    some = _filled(np.column_stack([c.to_numpy() for c in some.toArrow().columns]).astype("float64"))
    coding = _feature_codes(rows.drop("y"), some, feature_edges(some, max(fit.params.max_bins for fit in fits)))

    names = ["codes", "y", "f", "sides", "resid"]

    def binned(batches):
        for batch in _large_batches(batches):
            y, f = batch.column("y").to_numpy(), np.repeat([[fit.base] for fit in fits], batch.num_rows, axis=1)
            held = coding.codes(batch), y, f, *_gradients(fits, y, f)
            yield pa.RecordBatch.from_arrays([pa.array([v.tobytes()], pa.binary()) for v in held], names)

    steps = run_folder(spark, fits[0].path)
    cur = steps.write(rows.mapInArrow(binned, BLOCKS))
    for m in range(max(fit.params.rounds for fit in fits)):
        going = [m < fit.params.rounds for fit in fits]
        trees = _grow_trees(cur, fits, coding, going)
        leaves = _leaf_steps(cur, fits, trees, coding, going)
        for fit, tree, values, goes in zip(fits, trees, leaves, going):
            if goes:
                fit.trees.append(_tree(tree, values))

        def moved(batches, trees=trees, leaves=leaves, going=going):
            own_bins = coding.bins()
            paths = [_Paths(tree, own_bins) for tree in trees]
            for batch in batches:
                for at, (codes, y, f) in enumerate(_blocks(batch, len(coding.groups), len(fits))):
                    now = [f[i] + fit.params.learning_rate * leaves[i][paths[i].nodes(codes)] if going[i] else f[i] for i, fit in enumerate(fits)]
                    same = [batch.column(c).slice(at, 1) for c in ("codes", "y")]
                    new = [np.concatenate(now), *_gradients(fits, y, now)]
                    yield pa.RecordBatch.from_arrays([*same, *[pa.array([v.tobytes()], pa.binary()) for v in new]], names)

        if m + 1 < max(fit.params.rounds for fit in fits):
            cur = steps.write(cur.select("codes", "y", "f").mapInArrow(moved, BLOCKS))
    steps.delete()
    models = [TreeEnsemble(list(feature_cols), fit.base, [fit.params.learning_rate] * len(fit.trees), fit.trees, fit.kind, fit.q) for fit in fits]
    for fit, model in zip(fits, models):
        model.save(spark, fit.path)
    return models


def score(df: DataFrame, models: dict[str, object], keep: list[str] | None = None) -> DataFrame:
    """Append one prediction column per model (``name -> model``) with ``mapInPandas``.

    Models are broadcast once; each Arrow batch is scored with NumPy.
    """
    keep = list(df.columns) if keep is None else keep
    feature_cols = sorted({c for m in models.values() for c in getattr(m, "feature_cols", [])})
    feature_cols = [c for c in df.columns if c in feature_cols] or [c for c in df.columns if c not in keep]
    cols = list(dict.fromkeys(keep + feature_cols))
    src = df.select(*cols)
    bc = df.sparkSession.sparkContext.broadcast(models)
    out_schema = src.select(*keep).schema
    for name in models:
        out_schema = out_schema.add(name, "double")

    def run(batches):
        ms = bc.value
        for pdf in batches:
            res = pdf[keep].copy()
            for name, m in ms.items():
                res[name] = m.predict(pdf)
            yield res

    return src.mapInPandas(run, out_schema)
