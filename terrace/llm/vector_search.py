"""Exact search for the nearest vectors by inner product, term at a time.

Candidates lie in blocks as postings, one list of weights per dimension. A query scatters its non-zero
components into a dense array of scores, one dimension after another; the best of each block are selected
and then merged. Queries and candidates are both dealt out in blocks of bounded size, so no task holds
more than one block of each, and every query meets every candidate exactly once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrace.llm.common import saved

# Most rows of a block, on average. Few rows are dealt into smaller blocks, so that all cores have work.
CANDIDATE_BLOCK, QUERY_BLOCK, LEAST_BLOCK = 65_536, 4_096, 2_048
HITS_SCHEMA = "query_id long, vec_id long, score double"


def scaled_vector(vector: Column, scale: int = 256) -> Column:
    """Components times ``scale``, rounded down; null if the vector or any component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors as columns: one row per dimension; shorter vectors are filled with zeros."""
    vectors = vectors.combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    matrix = np.zeros((int(lengths.max(initial=0)), len(vectors)))
    rows = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    matrix[rows, np.repeat(np.arange(len(vectors)), lengths)] = vectors.flatten().to_numpy(zero_copy_only=False)
    return matrix


def best_places(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores; of equal ones, those that come first."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        above = np.flatnonzero(scores > least)
        return np.concatenate([above, np.flatnonzero(scores == least)[:k - len(above)]])
    return np.arange(len(scores))


def search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """The ``k`` best candidates of a block for every query of a block, by their ids and scores."""
    hits: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
    if queries.num_rows and candidates.num_rows:
        candidates = candidates.sort_by([("id", "ascending")])  # nulls come last
        ids = candidates["id"].combine_chunks()
        numbers, postings = ids.fill_null(-1).to_numpy(), _matrix(candidates["vector"])
        weights, known = _matrix(queries["vector"]), ~ids.is_null().to_numpy(zero_copy_only=False)
        part = np.empty(len(ids))
        for place, query_id in enumerate(queries["id"].to_pylist()):
            scores = np.zeros(len(ids))
            for term in np.flatnonzero(weights[:len(postings), place]):
                np.multiply(postings[term], weights[term, place], out=part)
                scores += part
            others = np.flatnonzero((numbers != query_id) | ~known)
            found = others[best_places(scores[others], k)]
            hits["query_id"] += [query_id] * len(found)
            hits["vec_id"].append(ids.take(pa.array(found)))
            hits["score"].append(scores[found])
    return pa.table({
        "query_id": pa.array(hits["query_id"], pa.int64()),
        "vec_id": pa.chunked_array(hits["vec_id"], pa.int64()),
        "score": pa.array(np.concatenate(hits["score"]) if hits["score"] else [], pa.float64())})


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, vec_id: str = "vec_id",
            vector: str = "embedding", candidate_block: int = CANDIDATE_BLOCK,
            query_block: int = QUERY_BLOCK) -> DataFrame:
    """For every row where ``is_query`` holds, the ``k`` other rows with the highest inner product.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller id, a null id
    last. Components are scaled as in `scaled_vector`; rows without a valid vector take no part. Rows with
    the query's own id are never its results. A query id that occurs more than once is asked once, with the
    smallest of its vectors; repeated candidates each count.
    """
    rows = saved(vectors.select(F.col(vec_id).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("asks"),
                                scaled_vector(F.col(vector), scale).alias("vector")).filter("vector is not null"))
    n, asked = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    parts, query_parts = max(n // candidate_block, min(n // LEAST_BLOCK, cores)) + 1, asked // query_block + 1
    spread = lambda count, seed: F.pmod(F.xxhash64("id", "vector", F.lit(seed)), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    candidates = rows.select("id", "vector", spread(parts, 0).alias("part"), every(query_parts).alias("query_part"))
    queries = (rows.filter("asks").groupBy("id").agg(F.min("vector").alias("vector"))
               .select("id", "vector", spread(query_parts, 1).alias("query_part"), every(parts).alias("part")))

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return search_block(queries, candidates, k)

    hits = (queries.groupBy("part", "query_part").cogroup(candidates.groupBy("part", "query_part"))
            .applyInArrow(search, HITS_SCHEMA))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col("vec_id").asc_nulls_last())
    return (hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score")))
