"""Approximate nearest neighbour search by inner product, with one vantage-point tree per shard.

Vectors are hash-partitioned into shards and queries into blocks by id, so a heavily duplicated vector does not cause
skew. Each task searches one shard with one block of queries; nothing is broadcast or collected.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from contactlake.llm.vantage_tree import TreeSearch, VantageTree, build_tree
from contactlake.operators.ordering import top_per_group
from contactlake.sources.scratch import materialize

_INDEX_SCHEMA = "shard bigint, dimensions int, ids binary, vectors binary, vantages binary, radii binary"
_STORED_DTYPES = {"ids": "<i8", "vectors": "<f8", "vantages": "<i8", "radii": "<f8"}
_MATCH_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)


def build_index(
    vectors: DataFrame, shard_rows: int = 16_384, leaf_size: int = 256
) -> DataFrame:
    """Build and materialize one tree per shard of about `shard_rows` rows of `vec_id` and `embedding`.

    Rows are skipped if the id is null, or if the vector is null, empty, all zeros or has a null or non-finite
    component. Vectors of different dimensions go into separate trees. Other columns are ignored.
    """
    if leaf_size < 2:
        raise ValueError("leaf_size must be at least 2")

    def build_shard(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        tree = build_tree(
            rows["vec_id"].to_numpy(), _to_embedding_matrix(rows), leaf_size
        )
        arrays = {
            name: [getattr(tree, name).astype(dtype).tobytes()]
            for name, dtype in _STORED_DTYPES.items()
        }
        return pa.table({"shard": [key[0]], "dimensions": [key[1]], **arrays})

    sharded, _ = _partition_vectors(vectors, "shard", shard_rows)
    return materialize(
        sharded.groupBy("shard", "dimensions").applyInArrow(build_shard, _INDEX_SCHEMA),
        "vantage-trees",
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    pruning_factor: float = 2.0,
    block_rows: int = 2048,
) -> DataFrame:
    """Return the top `k` neighbours found per query: `query_id`, one-based `rank`, `vec_id` and `score`.

    `score` is the exact inner product. A `pruning_factor` of 1 gives exact search; larger values prune more of each
    tree at the cost of recall (see `compute_recall`). Queries have the same columns as the indexed rows and are
    filtered by the same rules. A query is compared with vectors of the same dimension, excluding those with its own id.
    Ties go to the smaller `vec_id`. Duplicate indexed rows are separate candidates, and queries with the same id share
    one result list. If either input is empty, the result is empty.
    """
    if pruning_factor < 1 or k < 1:
        raise ValueError("pruning_factor and k must be at least 1")

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(block) or not len(shard):
            return _MATCH_SCHEMA.empty_table()
        ids, vectors, *nodes = (
            np.frombuffer(shard[name][0].as_py(), dtype)
            for name, dtype in _STORED_DTYPES.items()
        )
        tree = VantageTree(ids, vectors.reshape(len(ids), -1), *nodes)
        query_ids = block["vec_id"].to_numpy()
        top_k = TreeSearch(
            tree, query_ids, _to_embedding_matrix(block), k, pruning_factor
        )
        is_match = top_k.scores > -np.inf
        return pa.table(
            [
                query_ids[is_match.nonzero()[0]],
                top_k.ids[is_match],
                top_k.scores[is_match],
            ],
            _MATCH_SCHEMA,
        )

    blocks, n_blocks = _partition_vectors(
        queries.select("vec_id", "embedding").distinct(), "block", block_rows
    )
    max_shard = index.agg(zeroifnull(F.max("shard"))).first()[0]
    replicated_queries = blocks.withColumn(
        "shard", explode(sequence(lit(0), lit(max_shard).cast("bigint")))
    )
    replicated_index = index.withColumn(
        "block", explode(sequence(lit(0), lit(n_blocks - 1).cast("bigint")))
    )
    group_keys = ["shard", "block", "dimensions"]
    cogrouped = replicated_queries.groupBy(*group_keys).cogroup(
        replicated_index.groupBy(*group_keys)
    )
    candidates = cogrouped.applyInArrow(
        search_shard, "query_id bigint, vec_id bigint, score double"
    )
    nearest = top_per_group(candidates, ["query_id"], [desc("score"), "vec_id"], k)
    return nearest.select("query_id", "rank", "vec_id", "score")


def compute_recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of the exact neighbours that were retrieved, or 1 if `exact` is empty."""
    join_keys = ["query_id", "vec_id"]
    hits = exact.select(*join_keys).join(
        retrieved.select(*join_keys, lit(1).alias("hit")).distinct(), join_keys, "left"
    )
    return hits.agg(coalesce(avg(zeroifnull("hit")), lit(1.0))).first()[0]


def _partition_vectors(
    vectors: DataFrame, partition_column: str, rows_per_partition: int
) -> tuple[DataFrame, int]:
    """Return the valid rows with their `dimensions` and partition id, and the number of partitions."""
    vector = col("embedding").cast("array<double>")
    is_valid = forall(vector, lambda x: F.abs(x) < float("inf")) & exists(
        vector, lambda x: x != 0
    )
    rows = vectors.filter(is_valid & col("vec_id").isNotNull())
    rows = rows.select(
        col("vec_id").cast("bigint"), "embedding", size("embedding").alias("dimensions")
    )
    n_partitions = max(1, -(-vectors.count() // rows_per_partition))
    return (
        rows.withColumn(partition_column, pmod(xxhash64("vec_id"), lit(n_partitions))),
        n_partitions,
    )


def _to_embedding_matrix(rows: pa.Table) -> np.ndarray:
    return (
        rows["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(rows), -1)
    )
