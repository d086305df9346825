"""Mine hard negatives: vectors of another label that score almost as high as an anchor's positives.

Candidates are put in order of label and of a Hilbert curve through their vectors, which keeps neighbours together,
and written to Parquet files with a row group for each block. A zone map holds the range of every dimension in
a block. From it, interval arithmetic bounds the inner products of an anchor with all vectors in the block. Each
group of anchors reads the blocks that may hold one of its positives, best bound first. The positives' scores are
the upper ends of the windows in which negatives are sought, and only blocks whose bounds meet a window are read.
"""

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.storage import materialize, scratch_path

#: Vectors in a block, zone maps looked at together, and anchors that search together.
BLOCK, ZONES, ANCHORS = 1024, 256, 256
#: The curve runs through so many dimensions, those that vary most, in 2**BITS steps each. They are chosen from a sample.
AXES, BITS, SAMPLE = 15, 4, 2_000
_NONE = -1 << 62  # below any score


def hilbert_positions(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on a Hilbert curve of grid points (rows of ``cells``, with ``bits`` bits a coordinate; 63 bits in all)."""
    x = cells.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):  # undo the turns of the curve from the largest cube inwards
        low = (1 << bit) - 1
        for axis in x:
            turned = axis >> bit & 1 == 1
            swapped = np.where(turned, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(turned, low, swapped)
            axis ^= swapped
    x = np.bitwise_xor.accumulate(x, axis=0)
    flips = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    x ^= flips
    place = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            place = place << 1 | axis >> bit & 1
    return place


def _usable(vectors: DataFrame, key: str, vector: str, label: str, scale: int) -> DataFrame:
    """``id``, ``label`` and whole-number components ``x`` of the vectors that take part, once for each id."""
    def finite(c):
        return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))

    whole = F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("long"))
    held = vectors.filter(F.col(key).isNotNull() & F.col(label).isNotNull() & (F.size(vector) > 0)
                          & F.forall(vector, lambda c: finite(c.cast("double"))))
    rows = held.select(F.col(key).cast("long").alias("id"), F.struct(F.col(label).cast("long").alias("label"),
                                                                     whole.alias("x")).alias("row"))
    return rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.label", "row.x")


def _on_curve(vectors: DataFrame) -> DataFrame:
    """``vectors`` with their ``place`` on a Hilbert curve, whose grid is fitted to a sample of at most ``SAMPLE``."""
    sample = np.array([r["x"] for r in vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("x").collect()])
    axes = np.argsort(-sample.var(0), kind="stable")[:AXES]
    steps = np.quantile(sample[:, axes], np.arange(1, 1 << BITS) / (1 << BITS), axis=0)

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = np.stack(batch["x"])[:, axes]
                cells = np.stack([np.searchsorted(steps[:, i], x[:, i]) for i in range(len(axes))], axis=1)
                yield batch.assign(place=hilbert_positions(cells, BITS))

    return vectors.mapInPandas(placed, "id long, label long, x array<long>, place long")


def _write_blocks(vectors: DataFrame, folder: str) -> DataFrame:
    """Write blocks to Parquet files in ``folder`` and return their zone maps, a row for each block."""
    schema = pa.schema([("id", pa.int64()), ("label", pa.int64()), ("x", pa.binary())])

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, writer, group = None, None, 0
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.iloc[at:at + BLOCK]
                if writer is None:
                    store, path = fs.FileSystem.from_uri(folder)
                    store.create_dir(path)
                    name = f"{uuid.uuid4().hex}.parquet"
                    writer = pq.ParquetWriter(f"{path}/{name}", schema, filesystem=store)
                x = np.stack(part["x"])
                writer.write_table(pa.table([part["id"], part["label"], [row.tobytes() for row in x]], schema=schema))
                yield pd.DataFrame({"file": [name], "block": [group], "least_label": [part["label"].min()],
                                    "most_label": [part["label"].max()], "low": [x.min(0)], "high": [x.max(0)]})
                group += 1
        if writer is not None:
            writer.close()

    ordered = vectors.repartitionByRange("label", "place", "id").sortWithinPartitions("label", "place", "id")
    return ordered.select("id", "label", "x").mapInPandas(
        write, "file string, block int, least_label long, most_label long, low array<long>, high array<long>")


class _Blocks:
    """The candidate blocks in a folder, read one at a time, and their zone maps, read a few at a time."""

    def __init__(self, folder: str, zones: str):
        self._store, self._path = fs.FileSystem.from_uri(folder)
        store, path = fs.FileSystem.from_uri(zones)
        self._zones = ds.dataset(path, filesystem=store, format="parquet")
        self._open: tuple[str, pq.ParquetFile] | None = None
        self.read = 0

    def zones(self) -> Iterator[pd.DataFrame]:
        for batch in self._zones.to_batches(batch_size=ZONES):
            if batch.num_rows:
                yield batch.to_pandas()

    def vectors(self, file: str, block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, labels and vectors of a block."""
        if self._open is None or self._open[0] != file:
            self._open = (file, pq.ParquetFile(self._store.open_input_file(f"{self._path}/{file}")))
        table = self._open[1].read_row_group(block)
        self.read += 1
        packed = b"".join(table["x"].to_pylist())
        return (table["id"].to_numpy(), table["label"].to_numpy(),
                np.frombuffer(packed, np.int64).reshape(table.num_rows, -1))


def _bounds(anchors: np.ndarray, zones: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest inner product that each anchor can have with a vector of each block."""
    low, high = np.stack(zones["low"]), np.stack(zones["high"])
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return _scores(up, low) + _scores(down, high), _scores(up, high) + _scores(down, low)


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products; by floating-point numbers where these are exact too, as that is much faster."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if most < 2 ** 53 else a @ b.T


class _Best:
    """The ``k`` best (score, id) of several lists; ties go to the smaller id."""

    def __init__(self, lists: int, k: int):
        self.k, self.floor = k, np.full(lists, _NONE)
        self.rows = (np.empty(0, np.int64),) * 3  # list, score, id

    def add(self, which: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        which, scores, ids = (np.concatenate(pair) for pair in zip(self.rows, (which, scores, ids)))
        order = np.lexsort((ids, -scores, which))
        which, scores, ids = which[order], scores[order], ids[order]
        rank = np.arange(len(which)) - np.searchsorted(which, which)
        self.rows = tuple(column[rank < self.k] for column in (which, scores, ids))
        full = rank == self.k - 1
        self.floor[which[full]] = scores[full]


def _find_positives(blocks: _Blocks, ids: np.ndarray, labels: np.ndarray, x: np.ndarray, k: int) -> _Best:
    best = _Best(len(ids), k)
    for zones in blocks.zones():
        same = (zones["least_label"].to_numpy() <= labels[:, None]) & (labels[:, None] <= zones["most_label"].to_numpy())
        most = np.where(same, _bounds(x, zones)[1], _NONE)
        for n in np.argsort(-most.max(0), kind="stable"):
            asks = np.flatnonzero(same[:, n] & (most[:, n] >= best.floor))
            if len(asks):
                own, own_labels, vectors = blocks.vectors(zones["file"][n], int(zones["block"][n]))
                scores = _scores(x[asks], vectors)
                fits = (labels[asks, None] == own_labels) & (ids[asks, None] != own) & (scores >= best.floor[asks, None])
                row, column = np.nonzero(fits)
                best.add(asks[row], scores[row, column], own[column])
    return best


def _find_negatives(blocks: _Blocks, labels: np.ndarray, x: np.ndarray, positives: _Best, least_percent: int,
                    k: int) -> _Best:
    """For each of the ``positives`` the best vectors of another label in its window."""
    anchor, top, _ = positives.rows
    best = _Best(len(anchor), k)
    best.floor = -(-least_percent * top // 100)  # the window's lower end, until k are found
    for zones in blocks.zones():
        least, most = _bounds(x, zones)
        mixed = zones["least_label"].to_numpy() != zones["most_label"].to_numpy()
        other = mixed | (labels[:, None] != zones["least_label"].to_numpy())
        for n in np.argsort(-most.max(0), kind="stable"):
            asks = np.flatnonzero(other[anchor, n] & (most[anchor, n] >= best.floor) & (least[anchor, n] <= top)
                                  & (best.floor <= top))
            if len(asks):
                own, own_labels, vectors = blocks.vectors(zones["file"][n], int(zones["block"][n]))
                needed, place = np.unique(anchor[asks], return_inverse=True)
                scores = _scores(x[needed], vectors)
                scores[labels[needed, None] == own_labels] = _NONE
                scores = scores[place]
                row, column = np.nonzero((scores >= best.floor[asks, None]) & (scores <= top[asks, None]))
                best.add(asks[row], scores[row, column], own[column])
    return best


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                        least_percent: int = 80, scale: int = 256, key: str = "vec_id", vector: str = "embedding",
                        label: str = "label") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` of the hardest negatives.

    Scores are inner products of ``floor(scale * x)``, exact whole numbers; ties go to the smaller id. An anchor's
    positives are its best others of the same label. For each, the best vectors of another label that score at
    least ``least_percent`` of its score and no more than it are its negatives; a positive without any has no row.
    Vectors without id or label, null or empty ones and those with a null or a component that isn't finite
    take no part. Rows that repeat an id count once (the smallest label and vector). All vectors must have the same
    length.
    """
    spark = vectors.sparkSession
    columns = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    held = materialize(_usable(vectors, key, vector, label, scale), "candidates")
    asking = materialize(_usable(anchors, key, vector, label, scale), "anchors")
    lengths = [r[0] for r in held.select(F.size("x")).union(asking.select(F.size("x"))).distinct().limit(5).collect()]
    if len(lengths) > 1:
        raise ValueError(f"vectors have different lengths: {sorted(lengths)}")
    if held.isEmpty() or asking.isEmpty():
        return spark.createDataFrame([], columns)
    folder, zones = scratch_path(spark, "candidate_blocks"), scratch_path(spark, "zone_maps")
    _write_blocks(_on_curve(held), folder).write.parquet(zones)

    def mine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        blocks = None
        for batch in batches:
            for at in range(0, len(batch), ANCHORS):
                blocks = blocks or _Blocks(folder, zones)
                part = batch.iloc[at:at + ANCHORS]
                ids, labels, x = part["id"].to_numpy(), part["label"].to_numpy(), np.stack(part["x"])
                near = _find_positives(blocks, ids, labels, x, positives)
                anchor, positive_score, positive = near.rows
                which, score, negative = _find_negatives(blocks, labels, x, near, least_percent, negatives).rows
                yield pd.DataFrame({
                    "anchor_id": ids[anchor[which]], "positive_id": positive[which],
                    "rank": np.arange(len(which)) - np.searchsorted(which, which) + 1, "negative_id": negative,
                    "positive_score": positive_score[which], "negative_score": score})

    # Anchors of one label and place on the curve search together, as they need the same blocks.
    tasks = max(spark.sparkContext.defaultParallelism, -(-asking.count() // (16 * ANCHORS)))
    return _on_curve(asking).repartitionByRange(tasks, "label", "place", "id").sortWithinPartitions("label", "place", "id") \
        .select("id", "label", "x").mapInPandas(mine, columns)
