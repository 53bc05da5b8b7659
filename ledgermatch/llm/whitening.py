"""Whitening of vectors: principal components with variance one and no correlation.

Centred vectors become the rows of a distributed block matrix. Its transpose
times itself is the scatter matrix, which has one row per dimension and is small
enough to take apart locally. The matrix times the whitening matrix then gives
the components of every row.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.staging import number_within
from ledgermatch.sources.staging import stage

BLOCK_ROWS = 2048
# A component with a smaller share of the variance than this is rounding error.
LEAST_SHARE = 1e-12
ADDED = {"component": "int", "whitened": "double", "explained": "double", "n": "long", "identity_error": "double"}


def finite_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` is there and has only finite entries, as doubles.

    Vectors of another length than most have (the longer one at a tie) go too.
    """
    entries = F.col("embedding").cast("array<double>")
    odd = F.exists(entries, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    rows = vectors.withColumn("embedding", entries).where(F.coalesce(~odd, F.lit(False)))
    sizes = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size("embedding") == (sizes["size"] if sizes else 0))


def moments(rows: DataFrame) -> tuple[int, np.ndarray]:
    """How many vectors there are, and their sum; exact for whole numbers up to 2^53."""
    first = rows.select(F.size("embedding")).first()
    size = first[0] if first else 0
    n, *sums = rows.agg(F.count("*"), *(F.sum(F.get("embedding", F.lit(i))) for i in range(size))).first()
    return n, np.array(sums)


def scatter(matrix: BlockMatrix) -> np.ndarray:
    """The matrix's transpose times itself.

    Row blocks are dealt over as many tasks as there are blocks, which sum their
    products; Python's own ``multiply`` has no setting for that and uses one.
    """
    blocks = -(-matrix.numRows() // matrix.rowsPerBlock)
    wrapped = matrix.transpose()._java_matrix_wrapper
    product = wrapped.call("multiply", matrix._java_matrix_wrapper._java_model, blocks)
    size = matrix.numCols()
    return BlockMatrix(product, size, size).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, components: int) -> DataFrame:
    """The first ``components`` whitened components of each vector, one row each.

    Adds ``component`` (from 1, by falling variance), ``whitened``, ``explained``
    (the component's share of all variance), ``n`` (vectors used) and
    ``identity_error``, the largest entry by which the covariance of the result
    differs from the identity. ``embedding`` is left out; other columns stay, but
    for those named like an added one.

    Rows that :func:`finite_vectors` drops have no result. Equal vectors count and
    return each. Components without variance don't exist, so an empty table, or
    one of equal vectors, gives no rows.
    """
    kept = [c for c in vectors.columns if c not in (*ADDED, "embedding")]
    rows = finite_vectors(vectors.select(*kept, "embedding")).withColumns(
        {
            "_size": F.size("embedding"),
            "task": F.spark_partition_id(),
            "seen": F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)),
        }
    )
    rows = stage(rows, "vectors")
    n, sums = moments(rows)
    nothing = rows.select(*kept, *(F.lit(None).cast(t).alias(c) for c, t in ADDED.items())).limit(0)
    if n == 0 or not len(sums):
        return nothing
    rows = number_within(rows, "_size", "_row")
    means = F.array(*(F.lit(float(m)) for m in sums / n))
    centred = rows.select("_row", array_to_vector(F.zip_with("embedding", means, lambda c, m: c - m)).alias("row"))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "row"), n, len(sums))
    matrix = matrix.toBlockMatrix(BLOCK_ROWS, len(sums))

    variances, axes = np.linalg.eigh(scatter(matrix) / n)
    total = variances.sum()
    best = [i for i in np.argsort(-variances)[:components] if variances[i] > LEAST_SHARE * total]
    if not best:
        return nothing
    whitening = axes[:, best] / np.sqrt(variances[best])
    block = ((0, 0), Matrices.dense(*whitening.shape, whitening.ravel(order="F").tolist()))
    projected = matrix.multiply(BlockMatrix(vectors.sparkSession.sparkContext.parallelize([block], 1), *whitening.shape))
    error = float(np.abs(scatter(projected) / n - np.eye(len(best))).max())

    by_row = projected.toIndexedRowMatrix()
    found = callMLlibFunc("getIndexedRows", by_row._java_matrix_wrapper._java_model)
    found = found.toDF("_row", "values").select("_row", F.posexplode(vector_to_array("values")).alias("at", "whitened"))
    shares = F.array(*(F.lit(float(variances[i] / total)) for i in best))
    return rows.join(found, "_row").select(
        *kept,
        (F.col("at") + 1).alias("component"),
        "whitened",
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(n).cast("long").alias("n"),
        F.lit(error).alias("identity_error"),
    )
