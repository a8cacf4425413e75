"""Hard negatives for training embedding models, found through an inverted multi-index.

Vectors are cut into two halves, each with its own codebook; the pair of nearest codewords is the
vector's cell. The inner product of a query with any vector of a cell is at most the sum of two
half bounds, query half times codeword plus its length times the codeword's radius. Cells are
visited in falling order of that sum, and a search ends once no cell left can change its result, so
results are exact. On vectors without any clusters the bounds end few searches early; the index
then costs little more than comparing a query with every vector.

Defined cases: rows with a null label or vector, or with a null or non-finite component, take no part,
nor do rows with a component beyond 8 million, which the scores cannot hold. Rows that share an id count once
(the least label and vector stay). A shorter vector counts as if followed by zeros. An empty table
gives an empty result, and columns other than the named ones are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.llm.text import stored
from adpulse.session import new_run_folder

#: Codewords per half, and the vectors they are fitted on (chosen by a hash of the id).
CODEWORDS = 32
SAMPLE = 20_000
#: Vectors per index partition, anchors searched in one pass over the index, and vectors scored at once.
PARTITION_ROWS = 8_192
ANCHORS_AT_ONCE = 32_768
SCORED_AT_ONCE = 1_024

POSITIVES = 5
NEGATIVES = 3
#: A hard negative scores between these hundredths of the positive's score.
LEAST_PERCENT, MOST_PERCENT = 50, 95


def quantised(column: str) -> Column:
    """floor(256 x) of every component; null if the vector is null or a component cannot be held."""
    whole = F.transform(column, lambda x: F.floor(x.cast("double") * 256).try_cast("int"))
    usable = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < 8e6))
    return F.when(usable, whole)


def usable_vectors(rows: DataFrame) -> DataFrame:
    """(vec_id, label, vector) of the rows that take part, one per id."""
    whole = rows.select("vec_id", "label", quantised("embedding").alias("vector"))
    whole = whole.where("vec_id is not null and label is not null and vector is not null")
    least = whole.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("least"))
    return least.select("vec_id", F.col("least.label").cast("int").alias("label"), "least.vector")


def _matrix(vectors: pa.ListArray | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as the rows of a matrix, shorter ones followed by zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    table = np.zeros((len(lengths), width))
    table[np.arange(width) < lengths[:, None]] = values
    return table


def fit_codebook(points: np.ndarray, size: int = CODEWORDS, rounds: int = 10) -> np.ndarray:
    """k-means codewords, the same for the same points."""
    centres = points[np.linspace(0, len(points) - 1, min(size, len(points))).astype(int)].copy()
    for _ in range(rounds):
        nearest = nearest_codeword(points, centres)
        for k in np.unique(nearest):
            centres[k] = points[nearest == k].mean(axis=0)
    return centres


def nearest_codeword(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1)


def cells_by_bound(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """(bound, first code, second code) in falling order of the summed bounds: the multi-sequence algorithm."""
    rows, columns = np.argsort(-first), np.argsort(-second)
    a, b = first[rows].tolist(), second[columns].tolist()
    heap = [(-(a[0] + b[0]), 0, 0)]
    while heap:
        bound, i, j = heappop(heap)
        yield -bound, rows[i], columns[j]
        if j + 1 < len(b):
            heappush(heap, (-(a[i] + b[j + 1]), i, j + 1))
        if j == 0 and i + 1 < len(a):
            heappush(heap, (-(a[i + 1] + b[0]), i + 1, 0))


class CellIndex:
    """The vectors of one partition, grouped by cell."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, codebooks: list[np.ndarray]):
        self.half = vectors.shape[1] // 2
        halves = vectors[:, : self.half], vectors[:, self.half :]
        codes = [nearest_codeword(h, c) for h, c in zip(halves, codebooks)]
        order = np.lexsort((codes[1], codes[0]))
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.sides = []
        for half, code, centres in zip(halves, codes, codebooks):
            present = np.unique(code)
            far = np.sqrt(((half - centres[code]) ** 2).sum(axis=1))
            self.sides.append((present, centres[present], np.array([far[code == k].max() for k in present])))
        cell = np.searchsorted(self.sides[0][0], codes[0]) * len(self.sides[1][0]) + np.searchsorted(self.sides[1][0], codes[1])
        edges = np.searchsorted(cell[order], np.arange(len(self.sides[0][0]) * len(self.sides[1][0]) + 1))
        self.edges = edges.tolist()

    def visit(self, query: np.ndarray) -> Iterator[tuple[float, np.ndarray, np.ndarray]]:
        """(bound on all later scores, positions, scores), best cells first."""
        bounds = []
        for part, (_, centres, radii) in zip((query[: self.half], query[self.half :]), self.sides):
            # The margin covers the rounding of the bounds; the scores themselves are whole numbers.
            bounds.append(centres @ part + np.sqrt(part @ part) * radii * (1 + 1e-9) + 1e-3)
        width, waiting, rows = len(bounds[1]), [], 0
        for bound, i, j in cells_by_bound(*bounds):
            if rows >= SCORED_AT_ONCE:
                found = np.concatenate(waiting)
                yield bound, found, self.vectors[found] @ query
                waiting, rows = [], 0
            begin, end = self.edges[i * width + j], self.edges[i * width + j + 1]
            if end > begin:
                waiting.append(np.arange(begin, end))
                rows += end - begin
        if waiting:
            found = np.concatenate(waiting)
            yield -np.inf, found, self.vectors[found] @ query


def _best(ids: np.ndarray, scores: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:size]
    return ids[order], scores[order]


def best_positives(index: CellIndex, anchor: int, label: int, query: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``size`` best other vectors of the anchor's label in this partition."""
    ids, scores = np.zeros(0, np.int64), np.zeros(0)
    for bound, found, score in index.visit(query):
        fits = (index.labels[found] == label) & (index.ids[found] != anchor)
        ids, scores = _best(np.concatenate([ids, index.ids[found[fits]]]), np.concatenate([scores, score[fits]]), size)
        if len(ids) == size and bound < scores[-1]:
            break
    return ids, scores


def best_in_windows(
    index: CellIndex, label: int, query: np.ndarray, windows: list[tuple[float, float]], size: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For every window of scores, the ``size`` best vectors of other labels in it."""
    best = [(np.zeros(0, np.int64), np.zeros(0)) for _ in windows]
    open_from = [low if low <= high else np.inf for low, high in windows]
    for bound, found, score in index.visit(query):
        other = index.labels[found] != label
        found, score = found[other], score[other]
        for k, (_, high) in enumerate(windows):
            fits = (score >= open_from[k]) & (score <= high)
            if fits.any():
                ids, scores = best[k]
                best[k] = _best(
                    np.concatenate([ids, index.ids[found[fits]]]), np.concatenate([scores, score[fits]]), size
                )
                if len(best[k][0]) == size:
                    open_from[k] = best[k][1][-1]
        if bound < min(open_from):
            break
    return best


@dataclass(frozen=True)
class MultiIndex:
    """Vectors in range partitions of their cells, stored, with the codebooks that name the cells."""

    rows: DataFrame  # vec_id, label, vector
    codebooks: list[np.ndarray]
    width: int

    def search(self, look_up, schema: str) -> DataFrame:
        """Run ``look_up(index)``, which yields Arrow batches, over the index partition by partition."""
        codebooks, width = self.codebooks, self.width

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            waiting, rows = [], 0
            for batch in batches:
                waiting.append(batch)
                rows += len(batch)
                if rows >= 4 * PARTITION_ROWS:
                    yield from look_up(_cell_index(waiting, codebooks, width))
                    waiting, rows = [], 0
            if rows:
                yield from look_up(_cell_index(waiting, codebooks, width))

        return self.rows.mapInArrow(run, schema)


def _cell_index(batches: list[pa.RecordBatch], codebooks: list[np.ndarray], width: int) -> CellIndex:
    table = pa.Table.from_batches(batches)
    return CellIndex(
        table["vec_id"].to_numpy(), table["label"].to_numpy(), _matrix(table["vector"], width), codebooks
    )


def build_index(vectors: DataFrame) -> MultiIndex | None:
    """Index all ``vectors`` (vec_id, label, vector); None if there are none."""
    vectors = stored(vectors)
    count, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not count:
        return None
    width = max(width + width % 2, 2)
    share = F.lit(min(1.0, SAMPLE / count))
    picked = vectors.where(F.xxhash64(F.lit("codebook"), "vec_id") / F.lit(2.0**64) + 0.5 <= share)
    picked = picked.select("vec_id", "vector").toArrow().sort_by("vec_id")
    sample = _matrix(picked["vector"], width) if len(picked) else np.zeros((1, width))
    codebooks = [fit_codebook(sample[:, : width // 2]), fit_codebook(sample[:, width // 2 :])]

    def name_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch.column("vector"), width)
            first = nearest_codeword(points[:, : width // 2], codebooks[0])
            second = nearest_codeword(points[:, width // 2 :], codebooks[1])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(first * CODEWORDS + second, pa.int32())], [*batch.schema.names, "cell"]
            )

    named = vectors.mapInArrow(name_cells, "vec_id long, label int, vector array<int>, cell int")
    # The id splits cells that hold very many vectors.
    parts = named.repartitionByRange(ceil(count / PARTITION_ROWS), "cell", "vec_id").drop("cell")
    return MultiIndex(stored(parts), codebooks, width)


def mine_hard_negatives(
    spark: SparkSession, vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES
) -> DataFrame:
    """Hard negatives of the anchors among ``vectors`` (vec_id, label, vector).

    An anchor's positives are its best other vectors of the same label; the negatives of a positive
    are the best vectors of other labels that score within a window below it. Anchors pass over the index
    in blocks of bounded size.
    """
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    index = build_index(vectors)
    folder = new_run_folder(spark, "hard-negatives")
    anchors = index.rows.where(is_anchor) if index else None
    blocks = ceil(anchors.count() / (0.8 * ANCHORS_AT_ONCE)) if index else 0
    for block in range(blocks):
        part = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().sort_by("vec_id")
        _mine_block(spark, index, part, positives, negatives).write.mode("append").parquet(folder)
    return spark.read.schema(schema).parquet(folder) if blocks else spark.createDataFrame([], schema)


def _mine_block(spark: SparkSession, index: MultiIndex, anchors: pa.Table, positives: int, negatives: int) -> DataFrame:
    ids, labels = anchors["vec_id"].to_pylist(), anchors["label"].to_pylist()
    queries = spark.sparkContext.broadcast(_matrix(anchors["vector"], index.width).astype(np.int32))

    def find_positives(cells: CellIndex) -> Iterator[pa.RecordBatch]:
        for anchor, label, query in zip(ids, labels, queries.value):
            found, scores = best_positives(cells, anchor, label, query.astype(float), positives)
            yield pa.RecordBatch.from_pydict({
                "anchor_id": np.full(len(found), anchor), "positive_id": found, "positive_score": scores.astype(np.int64)
            })

    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    found = index.search(find_positives, "anchor_id long, positive_id long, positive_score long")
    best = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives).drop("place")
    pairs: dict[int, list[tuple[int, int]]] = {}
    for anchor, positive, score in best.collect():  # a few rows per anchor of this block
        pairs.setdefault(anchor, []).append((positive, score))

    def find_negatives(cells: CellIndex) -> Iterator[pa.RecordBatch]:
        for anchor, label, query in zip(ids, labels, queries.value):
            mine = pairs.get(anchor, [])
            if not mine:
                continue
            windows = [(-(-LEAST_PERCENT * p // 100), MOST_PERCENT * p // 100) for _, p in mine]
            for (positive, score), (near, scores) in zip(
                mine, best_in_windows(cells, label, query.astype(float), windows, negatives)
            ):
                yield pa.RecordBatch.from_pydict({
                    "anchor_id": np.full(len(near), anchor), "positive_id": np.full(len(near), positive),
                    "negative_id": near, "positive_score": np.full(len(near), score),
                    "negative_score": scores.astype(np.int64),
                })

    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    near = index.search(
        find_negatives, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    )
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
