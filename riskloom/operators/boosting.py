"""Gradient-boosted trees for many settings at once, from sums per node, feature and bin.

Features are cut into bins once.  A tree grows level by level: rows report the
sums of their gradients and curvatures in each bin, and the best split of
every node follows from these sums alone.  :func:`boost` is that algorithm.  It
asks for sums and does not care where the rows are:

* tables up to ``TASK_ROWS`` rows go to one task per fit, which runs it from start to end;
* for larger ones all fits advance together, and each level costs one Spark
  job that adds up the sums of all fits over all partitions.  Rows stay on the
  executors in between, as files that the tasks map into memory (:class:`Shelf`).

Both give the same trees.
"""

from __future__ import annotations

import os
import pickle
import shutil
import sys
import tempfile
from collections.abc import Generator, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.sources.tables import checkpoint_root, cut_lineage

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have this package

BINS = 32
CELLS = BINS * BINS  # features with few bins are counted together, up to this many combinations of bins
SHRINKAGE = 1.0  # added to a leaf's curvature, so that small leaves stay near 0
LEAST_CURVATURE = 1.0  # of either side of a split
TASK_ROWS = 1_000_000  # one task holds about 200 bytes for each; below this even a single fit beats a job per level
PART_ROWS = 1_000_000  # the most rows in one partition of a larger table
CHUNK = 1 << 16  # rows whose sums are worked out at a time, so that they stay in the processor's cache
CHECKPOINT_EVERY = 300  # levels
FEW_FITS = 5  # up to so many, gradients are stored between levels too; for more they would take much room


class Fit(NamedTuple):
    """One model: its settings, and the fold it does not see.

    ``rows`` and ``features`` are the shares that each tree draws at random.
    """

    max_depth: int
    learning_rate: float
    fold: int = -1
    positive_weight: float = 1.0
    rows: float = 1.0
    features: float = 1.0
    seed: int = 42


class Step(NamedTuple):
    """What rows do before they report: move down one split, add leaf values, note their margins.

    They report for ``nodes`` nodes; with ``side``, for that child (0 or 1) of each.
    """

    feature: np.ndarray | None = None
    bin: np.ndarray | None = None
    leaves: np.ndarray | None = None
    note: bool = False
    nodes: int = 1
    side: np.ndarray | None = None
    tree: int = 1


class Tree(NamedTuple):
    """Splits by level, with gradient and curvature of their sides; ``leaves`` are the values below the last level."""

    feature: list[np.ndarray]
    bin: list[np.ndarray]
    sides: list[np.ndarray]
    leaves: np.ndarray


def sides(sums: np.ndarray, feature: np.ndarray, cut: np.ndarray) -> np.ndarray:
    """Gradient and curvature of both sides of each node's split, left sides at even places."""
    own = sums[np.arange(len(sums)), feature]
    left = own.cumsum(axis=1)[np.arange(len(sums)), cut]
    return np.stack([left, own.sum(axis=1) - left], axis=1).reshape(-1, 2)


def leaf_values(sums: np.ndarray) -> np.ndarray:
    return -sums[:, 0] / (sums[:, 1] + SHRINKAGE)


def best_splits(sums: np.ndarray, allowed: np.ndarray | slice = slice(None)) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature and highest left bin of each node's best split, and the values of its two sides.

    ``sums`` holds gradient and curvature by node, feature and bin.  Only ``allowed``
    features split.  A node without a worthwhile split sends all rows left.
    """
    left = sums.cumsum(axis=2)
    whole = left[:, :1, -1:]
    right = whole - left

    def worth(side: np.ndarray) -> np.ndarray:
        return side[..., 0] ** 2 / (side[..., 1] + SHRINKAGE)

    with np.errstate(divide="ignore", invalid="ignore"):
        gain = worth(left) + worth(right) - worth(whole)
    fits = np.zeros(gain.shape, bool)
    fits[:, allowed] = True
    gain[~fits | (left[..., 1] < LEAST_CURVATURE) | (right[..., 1] < LEAST_CURVATURE)] = 0
    flat = gain.reshape(len(sums), -1)
    most = flat.max(axis=1)
    # the first of equally good splits, whatever the order in which their sums were added up
    first = (flat >= (most - 1e-9 * np.maximum(most, 1))[:, None]).argmax(axis=1)
    feature, cut = np.divmod(first, sums.shape[2])
    stay = most <= 1e-9
    feature, cut = np.where(stay, 0, feature), np.where(stay, sums.shape[2] - 1, cut)
    return feature, cut, leaf_values(sides(sums, feature, cut))


def boost(fit: Fit, trees: Sequence[int], features: int) -> Generator[Step, np.ndarray, list[Tree]]:
    """Grow ``max(trees)`` trees; yields what rows do next and takes their sums by node, feature and bin.

    Below the root only the lighter child of each node reports, as the other one
    is what remains of the node.
    """
    step, grown = Step(), []
    for tree in range(1, max(trees) + 1):
        draw = np.random.default_rng([fit.seed, tree]).permutation(features)[:max(1, round(fit.features * features))]
        sums, found = None, Tree([], [], [], np.zeros(1))
        for level in range(1, fit.max_depth + 1):
            got = yield step
            if sums is None:
                sums = got
            else:
                both = np.empty((2 * len(sums), *sums.shape[1:]))
                place = 2 * np.arange(len(sums))
                both[place + step.side], both[place + 1 - step.side] = got, sums - got
                sums = both
            feature, cut, values = best_splits(sums, draw)
            halves = sides(sums, feature, cut)
            for part, new in zip(found, (feature, cut, halves)):
                part.append(new)
            step = Step(feature, cut, nodes=2 ** (level - 1), side=(halves[1::2, 1] < halves[::2, 1]).astype(np.int64), tree=tree)
        grown.append(found._replace(leaves=values))
        step = Step(feature, cut, fit.learning_rate * values, tree in trees, tree=tree + 1)
    yield step
    return grown


def draws(key: np.ndarray, seed: int, tree: int) -> np.ndarray:
    """A random number below 2^32 for each row and tree, the same wherever the row is."""
    x = key ^ np.uint32((seed * 0x9E3779B1 + tree * 0x85EBCA77) & 0xFFFFFFFF)
    for shift, factor in ((16, 0x7FEB352D), (15, 0x846CA68B)):
        x = (x ^ (x >> np.uint32(shift))) * np.uint32(factor)
    return x ^ (x >> np.uint32(16))


def joint(sizes: Sequence[int]) -> list[list[int]]:
    """Features in groups with at most ``CELLS`` combinations of their bins."""
    groups: list[list[int]] = []
    for f in sorted(range(len(sizes)), key=lambda f: -sizes[f]):
        room = (g for g in groups if np.prod([sizes[i] for i in g]) * sizes[f] <= CELLS)
        group = next(room, None)
        if group is None:
            groups.append(group := [])
        group.append(f)
    return groups


class Bins:
    """The bins of a block of rows, as one code for each group of features."""

    def __init__(self, bins: np.ndarray, sizes: Sequence[int]):
        self.sizes, self.groups = list(sizes), joint(sizes)
        self.codes = np.zeros((len(self.groups), len(bins)), np.uint16)
        self.group, self.stride = np.zeros(len(sizes), np.int64), np.ones(len(sizes), np.int64)
        for g, group in enumerate(self.groups):
            for i, f in enumerate(group):
                self.group[f], self.stride[f] = g, np.prod([sizes[j] for j in group[i + 1:]], dtype=np.int64)
                self.codes[g] += bins[:, f] * np.uint16(self.stride[f])

    def right(self, feature: np.ndarray, cut: np.ndarray) -> np.ndarray:
        """For each node and code whether its split sends such rows right."""
        size = np.array(self.sizes)[feature]
        return np.arange(CELLS) // self.stride[feature][:, None] % size[:, None] > cut[:, None]

    def spread(self, group: int, counts: np.ndarray, out: np.ndarray) -> None:
        """Add up the counts by node and code of a group for each of its features."""
        features = self.groups[group]
        cells = counts.reshape(len(counts), *(self.sizes[f] for f in features))
        for i, f in enumerate(features):
            out[:, f, :self.sizes[f]] = cells.sum(axis=tuple(j + 1 for j in range(len(features)) if j != i))


class Rows:
    """A block of rows as one fit sees it."""

    def __init__(self, bins: Bins, label: np.ndarray, fold: np.ndarray, key: np.ndarray, weight: np.ndarray, fit: Fit):
        self.bins, self.label, self.key, self.weight, self.fit, self.train = bins, label, key, weight, fit, fold != fit.fold
        self.node, self.margin, self.noted = np.zeros(len(label), np.uint16), np.zeros(len(label)), []
        self.tree, self.drawn, self.pull = 0, None, None

    def forget(self) -> Rows:
        """Drop what is quickly worked out again, but large."""
        self.tree, self.drawn, self.pull = 0, None, None
        return self

    def take(self, step: Step) -> Rows:
        """Move as the step says; arrays are replaced and not changed."""
        if step.feature is not None:
            before, self.node = self.node, np.zeros_like(self.node)
            if step.leaves is not None:
                self.margin = self.margin.copy()
            right, codes, n = self.bins.right(step.feature, step.bin).ravel(), self.bins.codes.ravel(), len(self.node)
            first = self.bins.group[step.feature] * n
            for at in range(0, n, CHUNK):
                node = before[at:at + CHUNK].astype(np.int64)
                place = np.arange(at, at + len(node))
                place += first.take(node)
                code = codes.take(place)
                node = 2 * node + right.take(node * CELLS + code)
                if step.leaves is not None:
                    self.margin[at:at + CHUNK] += step.leaves.take(node)
                else:
                    self.node[at:at + CHUNK] = node
        if step.note:
            self.noted = [*self.noted, self.margin]
        return self

    def begin(self, tree: int) -> None:
        """Draw rows for a tree, and work out gradient and curvature of the logistic loss, which stay as they are while it grows."""
        n = len(self.label)
        self.tree, self.drawn, self.pull = tree, self.train, np.empty(n, complex)
        if self.fit.rows < 1:
            self.drawn = self.train & (draws(self.key, self.fit.seed, tree) < self.fit.rows * 2.0**32)
        for at in range(0, n, CHUNK):
            part = slice(at, at + CHUNK)
            label, chance = self.label[part], 1 / (1 + np.exp(-self.margin[part]))
            weight = self.weight[part] * np.where(label == 1, self.fit.positive_weight, 1.0)
            self.pull.real[part], self.pull.imag[part] = weight * (chance - label), weight * chance * (1 - chance)

    def sums(self, step: Step) -> np.ndarray:
        """Gradient and curvature over the training rows, by node, feature and bin."""
        if self.tree != step.tree:
            self.begin(step.tree)
        # both are added up at once, as parts of one complex number
        counts = np.zeros((len(self.bins.groups), step.nodes * CELLS), complex)
        if step.side is not None:
            reports = np.arange(2 * step.nodes) % 2 == np.repeat(step.side, 2)
        for at in range(0, len(self.node), CHUNK):
            part = slice(at, at + CHUNK)
            use, node = self.drawn[part], self.node[part]
            if step.side is not None:
                use = use & reports.take(node)
            use = np.flatnonzero(use)
            pull, first = self.pull[part].take(use), (node.take(use) >> (step.side is not None)) * np.int64(CELLS)
            for codes, count in zip(self.bins.codes, counts):
                np.add.at(count, first + codes[part].take(use), pull)
        out = np.zeros((step.nodes, len(self.bins.sizes), BINS, 2))
        for g, count in enumerate(counts):
            used = count.reshape(step.nodes, CELLS)[:, :np.prod([self.bins.sizes[f] for f in self.bins.groups[g]])]
            self.bins.spread(g, used.real.copy(), out[..., 0])
            self.bins.spread(g, used.imag.copy(), out[..., 1])
        return out


class Shelf:
    """Where an executor keeps a block of rows between jobs, so that only steps and sums travel.

    Each array is a file on the executor's own disk, in a folder that Spark deletes
    at the latest when the executor ends.  Arrays that a job leaves as they are keep
    their file.  The state before the last one stays too, for a task that is run again.
    """

    def __init__(self, folder: str | None = None):
        local = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
        self.folder = folder or tempfile.mkdtemp(prefix="boosting-", dir=local)
        self.files: dict[int, str] = {}  # of the arrays read, by their identity
        self.stale: set[str] = set()  # files that only the state before the one read needs

    def read(self, level: int) -> dict[int, Rows] | None:
        """The rows as of a level, or None where this executor does not have them."""
        shelf = self

        class Reader(pickle.Unpickler):
            def persistent_load(self, name: str) -> np.ndarray:
                array = np.asarray(np.load(f"{shelf.folder}/{name}", mmap_mode="r"))
                shelf.files[id(array)] = name
                return array

        try:
            with open(f"{self.folder}/{level}", "rb") as file:
                found, self.stale = Reader(file).load(), pickle.load(file)
        except FileNotFoundError:
            return None
        bins, rows = {}, {}
        for i, state in found.items():
            rows[i] = Rows.__new__(Rows)
            shared = bins.setdefault(id(state["bins"]), Bins.__new__(Bins))
            vars(shared).update(state["bins"])
            vars(rows[i]).update({**state, "bins": shared, "fit": Fit(*state["fit"])})
        return rows

    def write(self, rows: dict[int, Rows], level: int) -> None:
        shelf, used = self, {}

        class Writer(pickle.Pickler):
            def persistent_id(self, value: object) -> str | None:
                if not isinstance(value, np.ndarray) or value.nbytes < 1024:
                    return None
                name = used.get(id(value)) or shelf.files.get(id(value))
                if name is None:
                    name = f"{level}-{len(used)}.npy"
                    with open(f"{shelf.folder}/{name}.{os.getpid()}", "wb") as file:
                        np.save(file, value)
                    os.replace(file.name, f"{shelf.folder}/{name}")
                used[id(value)] = name
                return name

        with open(f"{self.folder}/{level}.{os.getpid()}", "wb") as file:
            # as plain values, since executors need not have the classes
            Writer(file, protocol=5).dump({i: {**vars(r), "bins": vars(r.bins), "fit": tuple(r.fit)} for i, r in rows.items()})
            pickle.dump({*self.files.values(), str(level - 1)} - {*used.values()}, file)
        os.replace(file.name, f"{self.folder}/{level}")
        for name in self.stale:
            if os.path.exists(f"{self.folder}/{name}"):
                os.remove(f"{self.folder}/{name}")


PACKED = ["label", "fold", "key", "weight", "bins"]


def binned(
    data: DataFrame, features: Sequence[str], label: str, fold: str | None = None, weight: str | None = None
) -> tuple[DataFrame, list[np.ndarray]]:
    """Rows packed by batch, and the upper edges of each feature's bins but the last.

    A batch has ``label``, ``fold``, ``key`` (for random draws), ``weight`` and ``bins`` (a
    byte per feature) of all its rows as binary, and their number ``n``.  Bins hold about
    equally many rows; a null or NaN sorts last.
    """
    ranks = [i / BINS for i in range(1, BINS)]
    limits = data.agg(*[F.percentile_approx(F.col(c).cast("double"), ranks, 2_000).alias(c) for c in features]).first()
    edges = [np.unique(np.array(limits[c] or [], float)) for c in features]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            bins = np.stack([np.searchsorted(e, c.astype(float)) for e, c in zip(edges, columns[4:])], axis=1).astype(np.uint8)
            packed = [*(c.astype(t) for c, t in zip(columns, (np.int8, np.int32, np.int32, float))), bins]
            yield pa.RecordBatch.from_arrays([*(pa.array([v.tobytes()], pa.binary()) for v in packed), pa.array([len(bins)])],
                                             names=[*PACKED, "n"])

    columns = [F.col(c).cast("double").alias(c) for c in features]
    head = [F.col(label).cast("int"), F.col(fold).cast("int") if fold else F.lit(0), F.hash(*data.columns),
            F.col(weight).cast("double") if weight else F.lit(1.0)]
    return data.select(*(c.alias(f"_{i}") for i, c in enumerate(head)), *columns).mapInArrow(
        pack, ", ".join(f"{c} binary" for c in PACKED) + ", n long"), edges


def unpacked(blocks: Sequence[Sequence[bytes]]) -> tuple[np.ndarray, ...]:
    """Label, fold, key, weight and bins of the rows of some batches."""
    types = (np.int8, np.int32, np.uint32, float, np.uint8)
    label, fold, key, weight, bins = (np.frombuffer(b"".join(c), t) for c, t in zip(zip(*blocks), types))
    return label, fold, key, weight, bins.reshape(len(label), -1)


def start(blocks: Sequence[Sequence[bytes]], fits: dict[int, Fit], sizes: Sequence[int]) -> dict[int, Rows]:
    label, fold, key, weight, bins = unpacked(blocks)
    shared = Bins(bins, sizes)
    return {i: Rows(shared, label, fold, key, weight, fit) for i, fit in fits.items()}


def held_out(number: int, rows: Rows, trees: Sequence[int]) -> pa.Table:
    """Number of the fit, trees, label and score of the rows that it did not see."""
    unseen, sizes = ~rows.train, sorted(set(trees))
    n = int(unseen.sum())
    return pa.table({
        "fit": pa.array([number] * (n * len(sizes)), pa.int32()), "trees": pa.array(np.repeat(sizes, n), pa.int32()),
        "actual": pa.array(np.tile(rows.label[unseen].astype(np.int32), len(sizes))),
        "probability": np.concatenate([1 / (1 + np.exp(-m[unseen])) for m in rows.noted])})


SCORES = "fit int, trees int, actual int, probability double"


def fit_in_tasks(blocks: DataFrame, fits: Sequence[Fit], trees: Sequence[int], sizes: Sequence[int], models: bool = False) -> DataFrame:
    """Each fit in a task of its own; returns held-out scores, or with ``models`` the trees."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = [row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ["fit", *PACKED]))]
        if not part:
            return
        number = part[0][0]
        # blocks in a fixed order, since sums of floating-point numbers depend on it
        rows = start(sorted(row[1:] for row in part), {number: fits[number]}, sizes)[number]
        del part
        model = boost(fits[number], trees, len(sizes))
        step = next(model)
        try:
            while True:
                rows.take(step)
                step = model.send(None if step.tree > max(trees) else rows.sums(step))
        except StopIteration as end:
            if models:
                yield pa.RecordBatch.from_pydict({"fit": pa.array([number], pa.int32()), "model": [cloudpickle.dumps(end.value)]})
            else:
                yield from held_out(number, rows, trees).to_batches(CHUNK)

    each = F.explode(F.sequence(F.lit(0), F.lit(len(fits) - 1)))
    # by number and not by hash, which would give some tasks several fits and others none
    return blocks.select(each.alias("fit"), *PACKED).repartitionById(len(fits), F.col("fit")).mapInArrow(
        run, "fit int, model binary" if models else SCORES)


def fit_together(blocks: DataFrame, n: int, fits: Sequence[Fit], trees: Sequence[int], sizes: Sequence[int], scores: bool = False):
    """All fits in step over distributed rows, with one job per level; returns the trees of each, and with ``scores`` the rows' state.

    The rows' state stays with the executors and is written to the checkpoint folder now
    and then.  If an executor is lost, rows go on from there by the steps since.
    """
    spark = blocks.sparkSession
    spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    cores = spark.sparkContext.defaultParallelism
    parts = cores * -(-n // (cores * PART_ROWS))

    def moved(rows: dict[int, Rows], steps: Sequence[bytes]) -> dict[int, Rows]:
        for step in steps:
            for i, s in pickle.loads(step).items():
                rows[i].take(Step(*s))
        return rows

    def begin(part: Iterator) -> Iterator[dict[int, Rows]]:
        part = [tuple(bytes(row[c]) for c in PACKED) for row in part]
        return iter([start(part, dict(enumerate(fits)), sizes)] if part else [])

    def place(state: RDD, steps: Sequence[bytes], level: int) -> RDD:
        """Have executors keep the rows as of a level; returns the folders, which Spark remembers with their executors."""
        def put(rows: dict[int, Rows]) -> str:
            (shelf := Shelf()).write(moved(rows, steps), level)
            return shelf.folder

        return state.map(put).persist(StorageLevel.MEMORY_ONLY)

    def report(folder: str, level: int, step: bytes, asked: dict[int, Step]) -> dict[int, np.ndarray] | None:
        rows = (shelf := Shelf(folder)).read(level)
        if rows is None:
            return None
        moved(rows, [step])
        sums = {i: rows[i].sums(s) for i, s in asked.items()}
        if len(fits) > FEW_FITS:
            rows = {i: r.forget() for i, r in rows.items()}
        shelf.write(rows, level + 1)
        return sums

    def summed(one: dict[int, np.ndarray] | None, other: dict[int, np.ndarray] | None) -> dict[int, np.ndarray] | None:
        return None if one is None or other is None else {i: one[i] + other[i] for i in one}

    def copied(folders: RDD, level: int) -> RDD | None:
        """The rows' state in the checkpoint folder, or None if some executor does not have its rows any more."""
        def get(folder: str) -> dict[int, Rows] | None:
            rows = Shelf(folder).read(level)
            return rows and {i: r.forget() for i, r in rows.items()}

        state = folders.map(get).persist(StorageLevel.DISK_ONLY)
        state.checkpoint()
        whole = state.filter(lambda rows: rows is None).isEmpty()
        state.count()
        state.unpersist()
        return state if whole else None

    def clear(folders: RDD) -> None:
        folders.foreach(lambda folder: shutil.rmtree(folder, ignore_errors=True))
        folders.unpersist()

    state = cut_lineage(blocks.select(PACKED).repartition(parts)).rdd.mapPartitions(begin)
    models, grown, since, level = [boost(fit, trees, len(sizes)) for fit in fits], {}, [], 0
    steps, folders = {i: next(model) for i, model in enumerate(models)}, place(state, [], 0)
    while steps:
        step, asked = pickle.dumps({i: tuple(s) for i, s in steps.items()}), {i: s for i, s in steps.items() if s.tree <= max(trees)}
        sums: dict[int, np.ndarray] | None = {}
        if asked or scores:
            while True:
                reports = folders.map(lambda folder, level=level, step=step, asked=asked: report(folder, level, step, asked))
                sums = reports.treeReduce(summed) if len(asked) > 5 else reports.reduce(summed)
                if sums is not None:
                    break
                clear(folders)
                folders = place(state, since, level)
        since, level = [*since, step], level + 1
        if asked and level % CHECKPOINT_EVERY == 0 and (copy := copied(folders, level)):
            state, since = copy, []
        running, steps = steps, {}
        for i in running:
            try:
                steps[i] = models[i].send(sums.get(i))
            except StopIteration as end:
                grown[i] = end.value
    if scores and (copy := copied(folders, level)):
        state, since = copy, []
    clear(folders)
    return [grown[i] for i in range(len(fits))], state.map(lambda rows: moved(rows, since))


def held_out_scores(
    data: DataFrame, features: Sequence[str], label: str, fold: str, fits: Sequence[Fit], trees: Sequence[int], task_rows: int = TASK_ROWS
) -> DataFrame:
    """Probabilities that each fit, after each number of ``trees``, gives to the rows of its own fold.

    ``data`` has a 0/1 ``label`` and a ``fold``.  Returns the place in ``fits`` (``fit``),
    ``trees``, ``actual`` and ``probability``.
    """
    packed, edges = binned(data, features, label, fold)
    blocks, sizes = cut_lineage(packed), [len(e) + 1 for e in edges]
    n = blocks.agg(F.sum("n")).first()[0] or 0
    if not n:
        return data.sparkSession.createDataFrame([], SCORES)
    if n <= task_rows:
        return fit_in_tasks(blocks, fits, trees, sizes)
    _, state = fit_together(blocks, n, fits, trees, sizes, scores=True)
    scored = state.flatMap(lambda rows: (r for i in rows for r in zip(*(c.to_pylist() for c in held_out(i, rows[i], trees).columns))))
    return cut_lineage(data.sparkSession.createDataFrame(scored, SCORES))


def fit_trees(
    data: DataFrame, features: Sequence[str], label: str, fit: Fit, trees: int, weight: str | None = None, task_rows: int = TASK_ROWS
) -> tuple[list[Tree], list[np.ndarray]]:
    """The trees of one fit over all rows, and the edges of each feature's bins: bin ``b`` ends at edge ``b``, included."""
    packed, edges = binned(data, features, label, weight=weight)
    blocks, sizes = cut_lineage(packed), [len(e) + 1 for e in edges]
    n = blocks.agg(F.sum("n")).first()[0] or 0
    if not n:
        raise ValueError("no rows to learn from")
    if n <= task_rows:
        return cloudpickle.loads(fit_in_tasks(blocks, [fit], [trees], sizes, models=True).first()["model"]), edges
    return fit_together(blocks, n, [fit], [trees], sizes)[0][0], edges
