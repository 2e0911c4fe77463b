"""Whitening of vectors: new coordinates without correlation, each with variance 1.

The rows become distributed matrices of Spark's MLlib. Their product with
themselves gives the covariance, whose few eigenvectors are found on the driver,
and the product with these projects every row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tripzones.llm import tables


@dataclass
class Whitening:
    """What ``fit_whitening`` learned from ``count`` vectors."""

    count: int
    sums: list[int]  # exact, one for each dimension
    projection: np.ndarray  # dimensions x components: unit eigenvectors over the roots of their eigenvalues
    explained: list[float]  # each component's share of the variance


def number_rows(df: DataFrame, name: str) -> DataFrame:
    """``df``, stored, with a column ``name`` that counts its rows from 0 without gaps."""
    stored = tables.store(df.withColumn(name, F.monotonically_increasing_id()), "numbered-rows")
    # The upper bits of these numbers name the task, the lower 33 count its rows.
    task = F.shiftright(name, 33)
    sizes = stored.groupBy(task.alias("_task")).agg((F.max(name) % (1 << 33) + 1).alias("_size"))
    before = F.coalesce(F.sum("_size").over(W.orderBy("_task").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    offsets = F.broadcast(sizes.select("_task", before.alias("_before")))
    numbered = stored.join(offsets, task == F.col("_task")).withColumn(name, F.col(name) % (1 << 33) + F.col("_before"))
    return numbered.select(*df.columns, name)


def exact_sums(vectors: DataFrame, column: str) -> tuple[int, list[int]]:
    """How many rows there are, and the sum of each dimension over them. All rows are equally long."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums = 0, np.zeros(0, object)
        for batch in batches:
            if batch.num_rows:
                values = batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1)
                # Two halves, so that no sum leaves 64 bits.
                part = (values >> 32).sum(0).astype(object) * (1 << 32) + (values & 0xFFFFFFFF).sum(0).astype(object)
                count, sums = count + batch.num_rows, part + (sums if count else 0)
        if count:
            yield pa.record_batch([pa.array([count]), pa.array([[str(s) for s in sums]])], ["count", "sums"])

    parts = vectors.select(column).mapInArrow(add, "count bigint, sums array<string>")
    total = parts.select("count", F.posexplode("sums")).groupBy("pos").agg(F.sum("count"), F.sum(F.col("col").cast("decimal(38,0)"))).orderBy("pos")
    rows = total.collect()
    return (rows[0][1], [int(r[2]) for r in rows]) if rows else (0, [])


def _blocks(rows: DataFrame, row: str, vector: Column, size: tuple[int, int], rows_per_block: int) -> BlockMatrix:
    """The rows as a distributed matrix; numbers that no row has are rows of zeros."""
    table = MLUtils.convertVectorColumnsFromML(rows.select(F.col(row).alias("index"), array_to_vector(vector).alias("vector")), "vector")
    return IndexedRowMatrix(table, *size).toBlockMatrix(rows_per_block, size[1])


def _centred(vector: str, count: int, sums: list[int]) -> Column:
    return F.zip_with(vector, F.lit(np.array([s / count for s in sums])), lambda x, mean: x.cast("double") - mean)


def fit_whitening(rows: DataFrame, row: str, vector: str, n_rows: int, components: int, rows_per_block: int) -> Whitening:
    """Learns a whitening from integer vectors of one length, whose ``row`` numbers are below ``n_rows``."""
    count, sums = exact_sums(rows, vector)
    if not sums:
        return Whitening(count, sums, np.zeros((0, 0)), [])
    centred = _blocks(rows, row, _centred(vector, count, sums), (n_rows, len(sums)), rows_per_block)
    # The product is one small block. Spark would sum it up in one task; a further argument that
    # only the JVM's method takes spreads the sum, here over tasks of eight blocks of rows each.
    flipped, splits = centred.transpose(), -(-centred.numRowBlocks // 8)
    scatter = flipped._java_matrix_wrapper.call("multiply", centred._java_matrix_wrapper._java_model, splits)
    covariance = BlockMatrix(scatter, len(sums), len(sums)).toLocalMatrix().toArray() / count
    values, vectors = np.linalg.eigh((covariance + covariance.T) / 2)
    values, vectors = values[::-1], vectors[:, ::-1]
    real = values > max(values[0], 0) * len(sums) * np.finfo(float).eps
    scale = np.divide(1, np.sqrt(np.abs(values)), out=np.full(len(values), np.nan), where=real)
    explained = np.where(real, values, 0) / covariance.trace() if real.any() else np.zeros(len(values))
    return Whitening(count, sums, (vectors * scale)[:, :components], explained[:components].tolist())


def whiten(rows: DataFrame, row: str, vector: str, n_rows: int, model: Whitening, rows_per_block: int) -> DataFrame:
    """``row, whitened``: the coordinates of every row; null for components along which the fitted vectors don't vary."""
    spark, shape = rows.sparkSession, model.projection.shape
    projection = DenseMatrix(*shape, np.nan_to_num(model.projection).ravel("F"))
    projection = BlockMatrix(spark.sparkContext.parallelize([((0, 0), projection)], 1), *shape)
    projected = _blocks(rows, row, _centred(vector, model.count, model.sums), (n_rows, shape[0]), rows_per_block).multiply(projection)
    table = callMLlibFunc("getIndexedRows", projected.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    values = vector_to_array("vector")
    varied = np.isfinite(model.projection).all(0).tolist()
    return table.select(F.col("index").alias(row), F.array(*[values[i] if v else F.lit(None).cast("double") for i, v in enumerate(varied)]).alias("whitened"))


def whiten_vectors(rows: DataFrame, components: int = 4, rows_per_block: int = 8192, id_column: str = "vec_id", vector_column: str = "vector") -> tuple[DataFrame, Whitening, float | None]:
    """Every row's whitened coordinates, what was learned, and how far the result is from uncorrelated.

    The table has ``vec_id``, the integer ``vector`` and ``whitened``, an array
    of the ``components`` coordinates along which the vectors vary most. The
    mean and the covariance count each different vector once, however many
    rows hold it. The last value is the largest difference between the
    covariance of the whitened vectors and the identity matrix.

    Null vectors take no part. Shorter vectors are filled up with zeros.
    Coordinates along which nothing varies are null, as for a single vector;
    of vectors without dimensions or an empty table nothing comes back.
    Rows that repeat an id stay rows of their own.

    Spark's driver holds a square matrix of the dimensions and a short entry for
    each block of rows; use more ``rows_per_block`` for tables over ten billion rows.
    """
    spark = rows.sparkSession
    rows = rows.select(F.col(id_column).alias("vec_id"), F.col(vector_column).cast("array<bigint>").alias("vector")).where(F.col("vector").isNotNull())
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))))
    if not width:
        return spark.createDataFrame([], rows.schema).withColumn("whitened", F.array().cast("array<double>")), Whitening(0, [], np.zeros((0, 0)), []), None
    rows = number_rows(rows, "_row")
    n_rows = rows.count()
    distinct = tables.store(rows.groupBy("vector").agg(F.min("_row").alias("_row")), "distinct-vectors")
    model = fit_whitening(distinct, "_row", "vector", n_rows, components, rows_per_block)
    whitened = tables.store(whiten(rows, "_row", "vector", n_rows, model, rows_per_block), "whitened-vectors")
    varied = [i for i, share in enumerate(model.explained) if share > 0]
    pairs = [(i, j) for i in varied for j in varied if i <= j]
    error = None
    if pairs:
        fitted = whitened.join(distinct.select("_row"), "_row", "left_semi")
        products = fitted.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]).first()
        error = max(abs(c - (i == j)) for c, (i, j) in zip(products, pairs))
    return rows.join(whitened, "_row").drop("_row"), model, error
