"""Nearest neighbours by inner product, through one-bit codes of randomly rotated vectors.

A vector is its norm, the signs of its rotated coordinates and one correction scalar: the inner product of
its direction with its own code. From these follow an estimate of its inner product with a query and a bound
on the error that holds with a chosen number of standard deviations. Only vectors whose upper bound reaches
the k-th best lower bound are compared exactly.

Queries and vectors are dealt into blocks of bounded size, and each query block meets each vector block once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import read_table, stored

#: Standard deviations that an estimate may be off.
DEVIATIONS = 4.0
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 1024


def rotation(dimensions: int, seed: int = 11) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, norms and correction scalars of the rows of a float64 matrix without zero rows."""
    norms = np.linalg.norm(vectors, axis=1)
    turned = vectors / norms[:, None] @ turn
    return np.packbits(turned > 0, axis=1), norms, np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])


def estimates(codes: np.ndarray, norms: np.ndarray, corrections: np.ndarray, queries: np.ndarray, turn: np.ndarray, deviations: float) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products (query, vector) and the bound of each one's error."""
    d = queries.shape[1]
    signs = np.unpackbits(codes, axis=1, count=d).astype(np.float32) * 2 - 1
    raw = (queries @ turn).astype(np.float32) @ signs.T / np.sqrt(d)
    spread = np.sqrt(np.maximum(0, 1 - corrections**2)) / corrections / np.sqrt(max(1, d - 1))
    return raw * (norms / corrections).astype(np.float32), deviations * np.linalg.norm(queries, axis=1)[:, None] * (spread * norms)[None]


def _matrix(values: pa.Array) -> np.ndarray:
    return np.stack(values.to_numpy(zero_copy_only=False)).astype(np.float64)


def _search(k: int, deviations: float):
    def run(key: tuple, vectors: pa.Table, queries: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if vectors.num_rows and queries.num_rows:
            order = np.argsort(vectors.column("id").to_numpy())  # ties go to the smaller id
            ids, data = vectors.column("id").to_numpy()[order], _matrix(vectors.column("vector"))[order]
            codes = np.frombuffer(b"".join(vectors.column("code").to_pylist()), dtype=np.uint8).reshape(len(ids), -1)[order]
            norms, corrections = (vectors.column(c).to_numpy()[order] for c in ("norm", "correction"))
            query_ids, asked = queries.column("id").to_numpy(), _matrix(queries.column("vector"))
            turn = rotation(data.shape[1])
            for at in range(0, len(asked), 128):
                guess, error = estimates(codes, norms, corrections, asked[at : at + 128], turn, deviations)
                lower, upper = guess - error, guess + error
                for n, (query, query_id) in enumerate(zip(asked[at : at + 128], query_ids[at : at + 128])):
                    others = ids != query_id
                    enough = np.partition(lower[n][others], -k)[-k] if others.sum() > k else -np.inf
                    near = np.flatnonzero(others & (upper[n] >= enough))
                    exact = (data[near] * query).sum(axis=1)
                    best = np.argsort(-exact, kind="stable")[:k]
                    out["query_id"].append(np.full(len(best), query_id))
                    out["vec_id"].append(ids[near][best])
                    out["score"].append(exact[best])
        kinds = {"query_id": np.int64, "vec_id": np.int64, "score": np.float64}
        return pa.table({c: np.concatenate([np.zeros(0, kinds[c]), *parts]).astype(kinds[c]) for c, parts in out.items()})

    return run


def _encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            data = _matrix(batch.column("vector"))
            codes, norms, corrections = encode(data, rotation(data.shape[1]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("vector"), pa.array([x.tobytes() for x in codes], pa.binary()), pa.array(norms), pa.array(corrections)], ["id", "vector", "code", "norm", "correction"])


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, not all of them 0."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", deviations: float = DEVIATIONS) -> DataFrame:
    """The k rows with the largest inner product for every row that `is_query` marks: (query_id, rank, vec_id, score).

    The row itself is no candidate; ties go to the smaller id; scores are exact, in double precision. Every
    vector is encoded and every code is compared with every query. A neighbour is missed only if its error
    exceeds the bound.

    Defined cases: ids are integers; rows with a null id or with a vector that is null, zero or not finite
    take no part; of rows with the same id one stays; vectors with another number of components than most
    are left out. Fewer than k candidates are all returned.
    """
    rows = vectors.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull())
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = stored(rows.groupBy("id").agg(F.min(F.struct("vector", "asks")).alias("own")).select("id", "own.*"))
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.count_if("asks").alias("asking")).orderBy(F.desc("n"), "size").first()
    size, n, asking = sizes or (0, 0, 0)
    rows = rows.where(F.size("vector") == size)
    vector_blocks, query_blocks = -(-n // BLOCK_VECTORS) or 1, -(-asking // BLOCK_QUERIES) or 1
    codes = rows.select("id", "vector").mapInArrow(_encoded, "id long, vector array<double>, code binary, norm double, correction double")

    def dealt(part: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Each row in its own block, once for each block of the other side."""
        return part.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    left = dealt(codes, "vector_block", vector_blocks, "query_block", query_blocks).groupBy("vector_block", "query_block")
    right = dealt(rows.where("asks").select("id", "vector"), "query_block", query_blocks, "vector_block", vector_blocks).groupBy("vector_block", "query_block")
    found = left.cogroup(right).applyInArrow(_search(k, deviations), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest(read_table(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0)
