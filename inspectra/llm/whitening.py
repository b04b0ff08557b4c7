"""Whitens embedding vectors with distributed block matrices.

Centred vectors become the rows of a matrix of blocks.  The matrix, transposed and multiplied by itself, gives
the scatter of the dimensions.  That small square is taken apart on the driver, and a second
multiplication projects all rows on its components, each scaled to a variance of one.
"""

from __future__ import annotations


import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import table, written

#: Rows of a block.
BLOCK_ROWS = 1024
COMPONENTS = 8
#: Entries become whole numbers, so that sums over all rows are exact.
SCALE, SHIFT = 1024, 100_000
#: Components with less than this share of the largest variance are rounding errors and have none.
LEAST_VARIANCE = 1e-12


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``x`` (whole numbers) of rows whose ``embedding`` is filled with finite numbers."""
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE).cast("long") + SHIFT)
    return vectors.where(F.coalesce(finite & (F.size("embedding") > 0), F.lit(False))).select("vec_id", x.alias("x"))


def _numbered(rows: DataFrame) -> DataFrame:
    """Adds ``index``, which counts a written table's rows from 0 without gaps."""
    per_part = rows.groupBy(F.shiftright("id", 33).alias("part")).agg(F.count("*").alias("n"))
    starts, at = {}, 0
    for part, n in sorted(per_part.collect()):  # one row for each task that wrote the table
        starts[part], at = at, at + n
    starts = rows.sparkSession.createDataFrame(list(starts.items()), "part long, start long")
    place = F.col("id").bitwiseAND((1 << 33) - 1)
    return rows.withColumn("part", F.shiftright("id", 33)).join(F.broadcast(starts), "part").withColumn("index", F.col("start") + place)


def _scatter(rows: BlockMatrix) -> np.ndarray:
    """The matrix, transposed, times itself.

    The product is one block.  Its sum is split along the rows, so that not all blocks meet in one task; Python's own
    ``multiply`` does not pass this number on.
    """
    splits = max(1, -(-rows.numRows() // rows.rowsPerBlock))
    product = rows.transpose()._java_matrix_wrapper.call("multiply", rows._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, rows.colsPerBlock, rows.colsPerBlock).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Projects every usable row of ``vectors`` (``vec_id``, ``embedding``) on the strongest components.

    One row for each row in and each ``component``, numbered from 1 by falling variance, with ``n`` (rows
    used), ``deviation`` (squared distance from the mean, exact, times n squared; null beyond 64 bits), ``whitened``,
    ``explained`` (the component's share of all variance) and ``identity_error`` (how far the covariance of
    the result is from the identity).

    Rows that share an id, or have none, are rows of their own.  Missing and empty vectors, and those with missing or infinite
    entries, are left out.  All others must have one length.  Components without variance are left out, so
    one row alone, or equal rows, give no result.  Other columns are left out, whatever their names.
    """
    spark = vectors.sparkSession
    rows = written(spark, usable_vectors(vectors).withColumn("id", F.monotonically_increasing_id()), "vectors")
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    n, size, longest = rows.agg(F.count("*"), F.min(F.size("x")), F.max(F.size("x"))).first()
    if not n:
        return spark.createDataFrame([], columns)
    if size != longest:
        raise ValueError(f"vectors have {size} to {longest} entries")
    sums = rows.agg(*[F.sum(F.get("x", F.lit(k))) for k in range(size)]).first()

    numbered = _numbered(rows)
    total = F.array(*[F.lit(s) for s in sums])
    apart = F.zip_with("x", total, lambda x, s: x * n - s)  # n times the distance from the mean, in whole numbers
    squares = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda so_far, d: (so_far + (d.cast("decimal(19,0)") * d.cast("decimal(19,0)"))).cast("decimal(38,0)"))
    centred = numbered.select("index", array_to_vector(F.transform(apart, lambda d: d / F.lit(float(n)))).alias("vector"))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector"), n, size).toBlockMatrix(BLOCK_ROWS, size)

    variance, axes = np.linalg.eigh(_scatter(matrix) / n)
    order = np.argsort(-variance, kind="stable")[:components]
    order = order[variance[order] > LEAST_VARIANCE * max(variance.max(), 0)]
    if not len(order):
        return spark.createDataFrame([], columns)
    whitening = axes[:, order] / np.sqrt(variance[order])
    block = Matrices.dense(size, len(order), whitening.ravel(order="F").tolist())
    projection = BlockMatrix(spark.sparkContext.parallelize([((0, 0), block)], 1), size, len(order))
    projected = matrix.multiply(projection).toIndexedRowMatrix().rows.map(lambda r: (r.index, r.vector.toArray().tolist()))
    projected = written(spark, spark.createDataFrame(projected, "index long, y array<double>"), "whitened")

    pairs = [(i, j) for i in range(len(order)) for j in range(i + 1)]
    y = lambda k: F.get("y", F.lit(k))
    means = projected.agg(*[F.avg(y(k)) for k in range(len(order))]).first()
    covariance = projected.agg(*[F.avg((y(i) - means[i]) * (y(j) - means[j])) for i, j in pairs]).first()
    error = max(abs(c - (i == j)) for c, (i, j) in zip(covariance, pairs))

    shares = F.array(*[F.lit(float(variance[k] / variance.sum())) for k in order])
    found = numbered.select("index", "vec_id", squares.try_cast("long").alias("deviation")).join(projected, "index")
    return found.select("vec_id", "deviation", F.posexplode("y").alias("k", "whitened")).select(
        "vec_id",
        (F.col("k") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, "k").alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable vector of ``embeddings`` on the eight strongest components."""
    return whiten(table(spark, tables_dir, "embeddings"))
