"""Whitening embeddings with distributed block matrices.

Centred rows, numbered without gaps, form a matrix of blocks.  Its transpose
times itself is the scatter of all dimensions, small enough to be decomposed on
the driver; a second multiplication projects every row on the components with
the largest variance and scales each of them to variance one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.stores import stored

COLUMNS = 1024
"""Columns of a block; vectors of at most this length take one block across."""


@dataclass(frozen=True)
class Whitening:
    """What was fitted: the number of vectors, the sum of each dimension, and the components by falling variance.

    `sums` are exact for vectors of whole numbers.  `directions` has one unit vector a column.
    `identity_error` is the largest difference between the covariance of the whitened rows and the identity.
    """

    n: int
    sums: list
    variances: np.ndarray
    explained: np.ndarray
    directions: np.ndarray
    identity_error: float


def _numbered(rows: DataFrame) -> DataFrame:
    """`rows` stored with an `index` from 0 without gaps; the driver holds one count for each written part."""
    placed = stored(rows.withColumn("row", F.monotonically_increasing_id()), "vectors")
    part = F.shiftright("row", 33)
    counts = sorted(tuple(r) for r in placed.groupBy(part.alias("part")).count().collect())
    before = np.cumsum([0] + [n for _, n in counts]).tolist()
    starts = rows.sparkSession.createDataFrame(
        [(p, b) for (p, _), b in zip(counts, before)], "part long, before long")
    index = F.col("before") + F.col("row").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(F.broadcast(starts), part == F.col("part")).select(index.alias("index"), "vec_id", "vector")


def _blocks(rows: DataFrame, n: int, size: int, rows_each: int, columns_each: int) -> BlockMatrix:
    """Block matrix of (index, vector) rows; `vector` is an array of doubles."""
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("index", array_to_vector("vector").alias("vector")), "vector")
    return IndexedRowMatrix(vectors, n, size).toBlockMatrix(rows_each, columns_each)


def _scatter(blocks: BlockMatrix, n_blocks: int) -> np.ndarray:
    """Transpose times matrix.  A plain multiplication would send all blocks to the task of the one result block,
    so the product is cut into parts of eight blocks, which are added up."""
    other = blocks._java_matrix_wrapper
    product = blocks.transpose()._java_matrix_wrapper.call("multiply", other._java_model, -(-n_blocks // 8))
    return BlockMatrix(product, COLUMNS, COLUMNS).toLocalMatrix().toArray()


def _identity_error(whitened: DataFrame, k: int) -> float:
    pairs = [(i, j) for i in range(k) for j in range(i + 1)]
    found = whitened.agg(*[F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j))).alias(f"{i}_{j}") for i, j in pairs]).head()
    return max(abs(c - (i == j)) for (i, j), c in zip(pairs, found))


def whiten(vectors: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "embedding",
           block_values: int = 1 << 20) -> tuple[DataFrame, Whitening]:
    """(vec_id, vector, whitened) rows, and the fitted whitening.

    `whitened` holds the coordinates on the `components` directions of largest
    variance (fewer if vectors are shorter), centred and scaled to variance one.  All
    usable vectors are fitted and projected, repeated ones each on its own.  Vectors
    that are null or empty, hold a null or non-finite number, or differ in length from
    most others are left out.  A direction without variance gives 0 for every row; an
    empty table gives no rows.  Blocks hold about `block_values` numbers; the driver
    holds one key for each block, and matrices of the vectors' length.
    """
    vector = F.col(vector_col)
    sound = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_col).alias("vec_id"), vector.alias("vector")).where(sound & (F.size(vector) > 0))
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).head()
    if usual is None:
        nothing = np.zeros(0)
        return (rows.withColumn("whitened", F.array().cast("array<double>")),
                Whitening(0, [], nothing, nothing, np.zeros((0, 0)), 0.0))
    size, n = usual["size"], usual["count"]
    rows = _numbered(rows.where(F.size("vector") == size))
    sums = [r["total"] for r in rows.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()]

    centred = F.zip_with("vector", F.lit([s / n for s in sums]), lambda x, m: x.cast("double") - m)
    rows_each = max(1, block_values // size)
    blocks = _blocks(rows.select("index", centred.alias("vector")), n, size, rows_each, COLUMNS)
    variances, directions = np.linalg.eigh(_scatter(blocks, -(-n // rows_each)) / n)
    k = min(components, size)
    total = float(np.clip(variances, 0, None).sum())
    variances, directions = variances[::-1][:k], directions[:, ::-1][:, :k]
    spread = variances > total * size * np.finfo(float).eps
    scale = np.where(spread, 1 / np.sqrt(np.where(spread, variances, 1.0)), 0.0)

    matrix = rows.sparkSession.createDataFrame(list(enumerate((directions * scale).tolist())), "index long, vector array<double>")
    projected = blocks.multiply(_blocks(matrix, size, k, COLUMNS, COLUMNS)).toIndexedRowMatrix()
    found = callMLlibFunc("getIndexedRows", projected._java_matrix_wrapper._java_model)
    whitened = stored(found.select("index", vector_to_array("vector").alias("whitened")), "whitened")
    fit = Whitening(n, sums, variances, variances / (total or 1.0), directions, _identity_error(whitened, k))
    return rows.join(whitened, "index").select("vec_id", "vector", "whitened"), fit
