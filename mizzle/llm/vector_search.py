"""Distributed top-k vector search for vector and query tables that are too large for one machine.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Each task
processes one tile (a shard and a block) by indexing the shard and searching it. Tasks emit only
the top matches per query, and Spark merges them with a top-k that also runs before the shuffle.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructType

from mizzle.llm.arrays import lookup_sorted
from mizzle.llm.runtime import configure_python_workers
from mizzle.llm.sphere import TopKNeighbours, project_vectors
from mizzle.operators.columns import union_by_name
from mizzle.operators.ordered import get_top_n_per_group
from mizzle.sources.folders import materialize

QUERIES_PER_BATCH = 1024


class Index(Protocol):
    """A nearest-neighbour index over the vectors of one shard."""

    def search(self, top_k: TopKNeighbours) -> None:
        """Submit each query's candidate neighbours to ``top_k`` for exact scoring."""


@dataclass(frozen=True)
class TilingConfig:
    """Shard and block sizes in vector components, and the number of query blocks per wave.

    Shards are replicated in the shuffle for every block, so blocks are processed in waves.
    """

    shard_values: int = 2**20
    block_values: int = 2**22
    blocks_per_wave: int = 2


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-empty and all of its components are finite."""

    def is_finite_component(component: Column) -> Column:
        return F.coalesce(F.abs(component.cast("double")) < float("inf"), F.lit(False))

    return F.coalesce(
        (F.size(vector) > 0) & F.forall(vector, is_finite_component), F.lit(False)
    )


def search_in_tiles(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    build_index: Callable[[np.ndarray], Index],
    exclude_self: bool,
    tiling: TilingConfig,
) -> DataFrame:
    """Search every shard and return the top k per query as ``query_id, rank, vec_id, score``."""
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (vectors_df, queries_df)
    ]
    score_type = (
        "long" if all(isinstance(t, IntegralType) for t in element_types) else "double"
    )
    schema = StructType.fromDDL(f"query_id long, vec_id long, score {score_type}")
    arrow_schema = to_arrow_schema(schema)
    sharded_df, n_shards = _hash_partition_vectors(
        vectors_df, "vec_id", "shard", tiling.shard_values
    )
    blocked_df, n_blocks = _hash_partition_vectors(
        queries_df, "query_id", "block", tiling.block_values
    )

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        dtype = arrow_schema.field("score").type.to_pandas_dtype()
        batches = _search_tile(shard, block, dtype, k, build_index, exclude_self)
        return pa.Table.from_batches(
            [pa.record_batch(batch, arrow_schema) for batch in batches], arrow_schema
        )

    configure_python_workers(vectors_df.sparkSession)
    order_by = [F.desc("score"), "vec_id"]
    wave_dfs = []
    for first_block in range(0, n_blocks, tiling.blocks_per_wave):
        last_block = min(first_block + tiling.blocks_per_wave, n_blocks) - 1
        shards_df = sharded_df.withColumn(
            "block", _explode_range(first_block, last_block)
        )
        wave_queries_df = blocked_df.where(
            F.col("block").between(first_block, last_block)
        )
        blocks_df = wave_queries_df.withColumn("shard", _explode_range(0, n_shards - 1))
        tiles = shards_df.groupBy("shard", "block").cogroup(
            blocks_df.groupBy("shard", "block")
        )
        top_k_df = get_top_n_per_group(
            tiles.applyInArrow(search_tile, schema), ["query_id"], order_by, k, "rank"
        )
        wave_dfs.append(materialize(top_k_df))
    return union_by_name(*wave_dfs).select("query_id", "rank", "vec_id", "score")


def recall(approx_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact results found in ``approx_df``, or 1 if there are none."""
    join_keys = ["query_id", "vec_id"]
    hits_df = exact_df.select(*join_keys).join(
        approx_df.select(*join_keys, F.lit(1).alias("hit")), join_keys, "left"
    )
    n_hits, n_expected = hits_df.agg(F.count("hit"), F.count("*")).first()
    return n_hits / n_expected if n_expected else 1.0


def _explode_range(first: int, last: int) -> Column:
    return F.explode(F.sequence(F.lit(first), F.lit(last)))


def _hash_partition_vectors(
    df: DataFrame, id_col: str, partition_col: str, target_size: int
) -> tuple[DataFrame, int]:
    """Deduplicate finite vectors by id and hash into partitions of about ``target_size`` values."""
    deduplicated_df = materialize(
        df.where(F.col(id_col).isNotNull() & is_finite(F.col("embedding")))
        .groupBy(F.col(id_col).cast("long").alias("id"))
        .agg(F.min("embedding").alias("vector"))
    )
    # Indexes have per-row memory overhead, so count each vector as at least 64 components.
    total_size = (
        deduplicated_df.agg(F.sum(F.greatest(F.size("vector"), F.lit(64)))).first()[0]
        or 1
    )
    n_partitions = math.ceil(total_size / target_size)
    return (
        deduplicated_df.withColumn(
            partition_col, F.pmod(F.xxhash64("id"), n_partitions).cast("int")
        ),
        n_partitions,
    )


def _search_tile(
    shard: pa.Table,
    block: pa.Table,
    dtype: type,
    k: int,
    build_index: Callable[[np.ndarray], Index],
    exclude_self: bool,
) -> Iterator[list[np.ndarray]]:
    vectors_by_dim = _group_by_dimension(shard, dtype)
    queries_by_dim = _group_by_dimension(block, dtype)
    for dim in vectors_by_dim.keys() & queries_by_dim.keys():
        (vector_ids, vectors), (query_ids, queries) = (
            vectors_by_dim[dim],
            queries_by_dim[dim],
        )
        _check_overflow(vectors, queries)
        excluded_idx = np.full(len(queries), -1)
        if exclude_self:
            is_in_shard, self_idx = lookup_sorted(vector_ids, query_ids)
            excluded_idx[is_in_shard] = self_idx
        index = build_index(project_vectors(vectors))
        for start in range(0, len(queries), QUERIES_PER_BATCH):
            batch = slice(start, start + QUERIES_PER_BATCH)
            top_k = TopKNeighbours(vectors, queries[batch], excluded_idx[batch], k)
            index.search(top_k)
            query_idx, vector_idx, scores = top_k.results()
            yield [query_ids[batch][query_idx], vector_ids[vector_idx], scores]


def _group_by_dimension(
    table: pa.Table, dtype: type
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each vector dimension to its ids in ascending order and the matching vector matrix."""
    dims = pc.list_value_length(table["vector"])
    groups = {}
    for dim in pc.unique(dims).to_pylist():
        rows = table.filter(pc.equal(dims, dim)).sort_by("id")
        values = pc.list_flatten(rows["vector"]).to_numpy()
        groups[dim] = rows["id"].to_numpy(), values.astype(dtype).reshape(-1, dim)
    return groups


def _check_overflow(vectors: np.ndarray, queries: np.ndarray) -> None:
    if vectors.dtype.kind == "i":
        max_norms = [
            np.linalg.norm(matrix, axis=1).max() for matrix in (vectors, queries)
        ]
        if math.prod(max_norms) >= 2.0**63:
            raise OverflowError(
                "the inner products of these integer vectors may exceed 64 bits"
            )
