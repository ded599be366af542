"""Approximate maximum inner product search (MIPS) over a sharded index with one pruned graph per shard."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aulario.llm.frames import AliasedFrame
from aulario.llm.pruned_graph import (
    GraphParams,
    beam_search,
    build_graph,
    get_insertion_order,
)
from aulario.llm.words import lengths_to_offsets, concat_ranges
from aulario.storage import materialize

# Expected number of queries that one task runs against one shard.
QUERY_BLOCK_ROWS = 8192

_NODE_SCHEMA = "shard int, dimension int, node int, vec_ids array<long>, embedding array<double>, edges array<int>"
_HIT_SCHEMA = "query_id long, vec_id array<long>, score array<double>"

# Maps (shard vectors, shard edges, query vectors) to one row of candidate nodes per query.
_CandidateGenerator = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding``, cast to doubles, for the rows that are valid for search.

    Drops rows with a null id and vectors that are null, empty or all zeros, or that contain a null or
    non-finite value. Deduplicates by id, keeping the smallest vector. Other columns are ignored.
    """
    aliased = AliasedFrame(df)
    vec_id = aliased["vec_id"].cast("long")
    vector = aliased["embedding"].cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    return (
        aliased.rows.where(
            vec_id.isNotNull() & is_finite & F.exists(vector, lambda value: value != 0)
        )
        .groupBy(vec_id.alias("vec_id"))
        .agg(F.min(aliased["embedding"]).cast("array<double>").alias("embedding"))
    )


@dataclass(frozen=True)
class GraphIndex:
    """A sharded graph index with one row per distinct vector in each shard. It can be persisted and reused."""

    nodes: DataFrame
    shards: int

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        params: GraphParams = GraphParams(),
        shard_rows: int = 8192,
    ) -> "GraphIndex":
        """Index the output of ``filter_valid_vectors``, sharding by id hash so duplicate vectors cause no skew."""
        n_shards = max(math.ceil(embeddings.count() / shard_rows), 1)

        def index_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("vec_id")
            vectors, row_to_node = np.unique(
                _to_matrix(shard["embedding"]), axis=0, return_inverse=True
            )
            order = get_insertion_order(vectors)
            vectors = vectors[order]
            row_to_node = np.argsort(order)[row_to_node.ravel()]
            vec_ids = shard["vec_id"].to_numpy()[np.argsort(row_to_node, kind="stable")]
            return pa.table(
                {
                    "shard": pa.repeat(key[0], len(vectors)),
                    "dimension": pa.repeat(key[1], len(vectors)),
                    "node": np.arange(len(vectors), dtype=np.int32),
                    "vec_ids": pa.ListArray.from_arrays(
                        lengths_to_offsets(np.bincount(row_to_node)), vec_ids
                    ),
                    "embedding": _to_list_array(vectors),
                    "edges": _to_list_array(build_graph(vectors, params)),
                }
            )

        sharded = filter_valid_vectors(embeddings).withColumns(
            {"shard": _hash_partition_id(n_shards), "dimension": F.size("embedding")}
        )
        by_shard = sharded.repartitionById(n_shards, "shard").groupBy(
            "shard", "dimension"
        )
        return cls(
            materialize(by_shard.applyInArrow(index_shard, _NODE_SCHEMA)), n_shards
        )

    def search(self, queries: DataFrame, k: int, beam_width: int = 128) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` beam search hits.

        All shards are searched. Scores are exact double-precision inner products, with ties going to the smaller id.
        A query never matches its own id or a vector of another dimension. If it has at most ``k`` candidates, all
        are returned. Queries dropped by ``filter_valid_vectors`` return no rows, as does an empty index or query table.
        """
        width = max(beam_width, k + 1)
        return self._top(
            queries,
            k,
            lambda vectors, edges, batch: beam_search(vectors, edges, batch, width),
        )

    def exact_search(self, queries: DataFrame, k: int) -> DataFrame:
        """Compute the ground truth for ``search`` with a blockwise brute-force scan."""

        def scan_all_nodes(
            vectors: np.ndarray, _: np.ndarray, batch: np.ndarray
        ) -> np.ndarray:
            return np.tile(np.arange(len(vectors)), (len(batch), 1))

        return self._top(queries, k, scan_all_nodes, queries_at_once=4)

    def recall(self, queries: DataFrame, k: int, beam_width: int = 128) -> float:
        """Return the recall@k of ``search`` against ``exact_search``, or 1 if there are no true neighbours."""
        retrieved = self.search(queries, k, beam_width).select(
            "query_id", "vec_id", F.lit(1.0).alias("found")
        )
        ground_truth = self.exact_search(queries, k).join(
            retrieved, ["query_id", "vec_id"], "left"
        )
        return ground_truth.agg(
            F.coalesce(F.avg(F.zeroifnull("found")), F.lit(1.0))
        ).first()[0]

    def _top(
        self,
        queries: DataFrame,
        k: int,
        search_fn: _CandidateGenerator,
        queries_at_once: int = 256,
    ) -> DataFrame:
        """Run every query block against every shard and merge the hits into a global top ``k`` per query."""
        if k < 1:
            raise ValueError("k must be at least 1")
        n_blocks = max(math.ceil(queries.count() / QUERY_BLOCK_ROWS), 1)

        def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
            return _search_shard(
                shard.sort_by("node"), query_block, k, search_fn, queries_at_once
            )

        def group_by_task(df: DataFrame):
            block_shard_id = F.col("block").cast("long") * self.shards + F.col("shard")
            n_tasks = min(n_blocks * self.shards, 100_000)
            partitioned = df.withColumn(
                "task", (block_shard_id % n_tasks).cast("int")
            ).repartitionById(n_tasks, "task")
            return partitioned.groupBy("task", "block", "shard", "dimension")

        valid_queries = filter_valid_vectors(queries).withColumns(
            {"block": _hash_partition_id(n_blocks), "dimension": F.size("embedding")}
        )
        hits = (
            group_by_task(
                self.nodes.withColumn("block", _explode_partition_ids(n_blocks))
            )
            .cogroup(
                group_by_task(
                    valid_queries.withColumn(
                        "shard", _explode_partition_ids(self.shards)
                    )
                )
            )
            .applyInArrow(search_shard, _HIT_SCHEMA)
            .select("query_id", F.inline(F.arrays_zip("vec_id", "score")))
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
            F.col("rank") <= k
        )


def _search_shard(
    shard: pa.Table,
    queries: pa.Table,
    k: int,
    search_fn: _CandidateGenerator,
    batch_size: int,
) -> pa.Table:
    """Return each query's top ``k`` ids and exact scores among one shard's candidate nodes."""
    schema = pa.schema(
        {
            "query_id": pa.int64(),
            "vec_id": pa.list_(pa.int64()),
            "score": pa.list_(pa.float64()),
        }
    )
    if not len(shard) or not len(queries):
        return schema.empty_table()
    vectors = _to_matrix(shard["embedding"])
    edges = _to_matrix(shard["edges"])
    vec_ids = pc.list_flatten(shard["vec_ids"]).to_numpy()
    id_counts = pc.list_value_length(shard["vec_ids"]).to_numpy()
    id_offsets = lengths_to_offsets(id_counts)
    hits = []
    for batch in queries.to_batches(batch_size):
        query_vecs = _to_matrix(batch["embedding"])
        for query_id, query, nodes in zip(
            batch["vec_id"].to_pylist(),
            query_vecs,
            search_fn(vectors, edges, query_vecs),
        ):
            # Sum sequentially so that identical vectors get exactly the same score in every shard.
            scores = np.cumsum(vectors[nodes] * query, axis=1)[:, -1]
            # A node's duplicate vectors tie on score, so only its smallest ids can reach the top k.
            counts = np.minimum(id_counts[nodes], k + 1)
            ids = vec_ids[concat_ranges(id_offsets[nodes], counts)]
            scores = np.repeat(scores, counts)
            top_k = np.lexsort((ids, -scores))[: k + 1]
            top_k = top_k[ids[top_k] != query_id][:k]
            hits.append(
                {"query_id": query_id, "vec_id": ids[top_k], "score": scores[top_k]}
            )
    return pa.Table.from_pylist(hits, schema)


def _hash_partition_id(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
