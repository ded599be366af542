"""Near-duplicate detection using MinHash LSH banding, sequential Bayesian pruning and exact verification.

Documents with identical shingle sets collapse into one *node*. Nodes that share an LSH bucket are candidate
pairs. These are checked in two passes to keep the cost of a large near-duplicate group linear in its size:

1. Compare each node with the *pivot* of each of its buckets, which connects most of a group.
2. In buckets that still span several components, compare all cross-component pairs in tiles of bounded
   size. No candidate is dropped, regardless of bucket size.

Pairs are pruned by signature before any text is shuffled for them. The remaining pairs are also verified in
tiles, so all pairs in a tile share a single copy of each text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aulario.llm.frames import AliasedFrame, chunked_udf
from aulario.llm.minhash import (
    SKETCH_SCHEMA,
    MinHash,
    to_signature_matrix,
    prune_candidate_pairs,
)
from aulario.llm.words import lengths_to_offsets
from aulario.operators.components import connected_components
from aulario.operators.joins import salted_join
from aulario.storage import materialize

# Expected size of one side of a tile. These bound per-task memory and don't affect the result.
TILE_NODES = 2048
TILE_WORDS = 400_000
_PAIR_BATCH_SIZE = 250_000

_TILE_KEY = ["low_block", "high_block"]
_REQUEST_SCHEMA = "low_block long, high_block long, nodes array<long>, left array<long>, right array<long>"


def find_near_duplicate_groups(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the document's connected component, and the document with
    that id is marked ``kept``. Other columns are ignored, and empty input returns no rows.

    Texts that are null or contain no words have no shingles and match nothing. Long texts are not truncated.
    Each row is evaluated on its own text, even when ids are duplicated, so duplicate rows produce duplicate
    results. Null ids sort last.
    """
    doc_id = F.col("key.doc_id")
    first_id = F.col("first_key.doc_id")
    return _find_group_first_keys(documents, minhash).select(
        doc_id,
        "n_shingles",
        first_id.alias("component_id"),
        doc_id.eqNullSafe(first_id).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Keep the first row of each group from ``find_near_duplicate_groups``, with all its columns.

    Exactly one row per group is kept, even when ids or entire rows are duplicated. Ties are broken by hash.
    """
    first_keys = (
        _find_group_first_keys(documents, minhash)
        .where(F.col("key") == F.col("first_key"))
        .select("key")
    )
    aliased = AliasedFrame(documents)
    row_hash = F.xxhash64(F.to_json(F.struct(*aliased.rows.columns)))
    # Matching the join key types lets the window reuse the join's partitioning and avoid another shuffle.
    deduplicated = (
        aliased.rows.withColumn(
            "key", _key(aliased).cast(first_keys.schema["key"].dataType)
        )
        .join(first_keys, "key", "semi")
        .withColumn(
            "copy", F.row_number().over(Window.partitionBy("key").orderBy(row_hash))
        )
        .where(F.col("copy") == 1)
    )
    return aliased.restore(deduplicated)


def _key(aliased: AliasedFrame) -> Column:
    """Build a composite key from the document id and text hash that sorts by id, nulls last."""
    doc_id = aliased["doc_id"]
    text = aliased["text"].cast("string")
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        F.xxhash64(text).alias("text"),
    )


def _find_group_first_keys(documents: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each row's ``key`` and ``n_shingles``, with the smallest key in its group as ``first_key``."""
    aliased = AliasedFrame(documents)
    texts = aliased.rows.select(
        _key(aliased).alias("key"), aliased["text"].cast("string").alias("text")
    )
    sketch_udf = chunked_udf(minhash.sketch, SKETCH_SCHEMA)
    sketches = materialize(
        texts.select("key", sketch_udf("text").alias("sketch")).select(
            "key", "sketch.*"
        )
    )
    sketch_aggs = [
        F.first(name).alias(name) for name in ("n_shingles", "signature", "buckets")
    ]
    nodes = materialize(
        sketches.where(F.col("n_shingles") > 0)
        .groupBy("set_key")
        .agg(F.min("key").alias("key"), F.max("n_words").alias("n_words"), *sketch_aggs)
        .withColumn("node", F.monotonically_increasing_id())
    )
    labeled = _with_component(
        nodes.select("node", "set_key", "key"), _find_components(nodes, texts, minhash)
    )
    first_keys = labeled.groupBy("component").agg(F.min("key").alias("first_key"))
    key_lookup = salted_join(
        labeled, first_keys, ["component"], split_left_by="node"
    ).select("set_key", "first_key")
    return salted_join(
        sketches, key_lookup, ["set_key"], "left", split_left_by="key"
    ).select("key", "n_shingles", F.coalesce("first_key", "key").alias("first_key"))


def _find_components(nodes: DataFrame, texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return ``node`` and ``component`` for nodes with at least one verified edge."""
    members = materialize(_find_shared_buckets(nodes))
    candidates = materialize(
        _assign_blocks(members, nodes).join(texts, "key").dropDuplicates(["node"])
    )
    pivot_edges = _verify_pairs(
        _screen_pivot_pairs(members, candidates, minhash), candidates, minhash
    )
    components = materialize(connected_components(pivot_edges))
    non_pivots = members.where(F.col("node") != F.col("pivot")).select("bucket", "node")
    requests = _screen_remaining_pairs(
        materialize(_with_component(non_pivots, components)), candidates, minhash
    )
    extra_edges = materialize(_verify_pairs(requests, candidates, minhash))
    return (
        components
        if extra_edges.isEmpty()
        else connected_components(extra_edges.union(components))
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node``, ``pivot`` and the pivot's ``first_id`` for members of multi-node buckets.

    The pivot is the member with the smallest id, which tends to be the original document.
    """
    doc_id = F.coalesce(F.col("key.doc_id").try_cast("long"), "node")
    members = nodes.select(
        "node", doc_id.alias("doc_id"), F.explode("buckets").alias("bucket")
    )
    shared_buckets = (
        members.groupBy("bucket")
        .agg(
            F.min_by("node", "doc_id").alias("pivot"),
            F.min("doc_id").alias("first_id"),
            F.count("*").alias("size"),
        )
        .where(F.col("size") > 1)
    )
    return salted_join(members, shared_buckets, ["bucket"], split_left_by="node").drop(
        "doc_id", "size"
    )


def _assign_blocks(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Assign each candidate node to a ``block`` of bounded size, co-locating likely matches.

    Near-duplicates usually share the same lowest-id pivot. Blocking on it keeps a group in few blocks,
    which matters because a text is replicated once for each block it is compared against.
    """
    min_pivot = F.min_by("pivot", F.struct("first_id", "pivot"))
    anchored = (
        members.groupBy("node").agg(min_pivot.alias("anchor")).join(nodes, "node")
    )
    load_factor = F.greatest(F.count("*") / TILE_NODES, F.sum("n_words") / TILE_WORDS)
    block_counts = anchored.groupBy("anchor").agg(F.ceil(load_factor).alias("parts"))
    block = F.xxhash64("anchor", F.pmod(F.xxhash64("node"), F.col("parts")))
    return salted_join(anchored, block_counts, ["anchor"], split_left_by="node").select(
        "node", "key", "signature", "buckets", block.alias("block")
    )


def _screen_pivot_pairs(
    members: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return verification requests for the node-pivot pairs that pass the sequential test."""
    bounds = minhash.pruning_bounds()

    def screen_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = pa.Table.from_struct_array(
                pa.concat_arrays([batch["own"], batch["other"]])
            )
            left = np.arange(len(batch))
            passed = prune_candidate_pairs(
                to_signature_matrix(endpoints["signature"]),
                left,
                left + len(batch),
                bounds,
            )
            yield from _build_verification_requests(
                endpoints, passed + len(batch), passed
            ).to_batches()

    sketches = candidates.select("node", F.struct("node", "block", "signature"))
    pairs = (
        members.where(F.col("node") != F.col("pivot"))
        .select("node", "pivot")
        .distinct()
    )
    with_pivot = salted_join(
        pairs, sketches.toDF("pivot", "other"), ["pivot"], split_left_by="node"
    )
    return with_pivot.join(sketches.toDF("node", "own"), "node").mapInArrow(
        screen_batches, _REQUEST_SCHEMA
    )


def _screen_remaining_pairs(
    members: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return verification requests for same-bucket, cross-component pairs that pass the sequential test."""
    bounds = minhash.pruning_bounds()

    def screen_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        bucket, low_part, high_part = (value.as_py() for value in key)
        component = tile["component"].to_numpy()
        order_key = (
            np.arange(len(tile)) if low_part == high_part else tile["part"].to_numpy()
        )
        signatures = to_signature_matrix(tile["signature"])
        bands = pc.list_flatten(tile["buckets"]).to_numpy().reshape(len(tile), -1).T
        pairs = []
        for rows in np.array_split(
            np.arange(len(tile)), len(tile) ** 2 // _PAIR_BATCH_SIZE + 1
        ):
            left, right = np.nonzero(
                (order_key[rows, None] < order_key)
                & (component[rows, None] != component)
            )
            left = rows[left]
            passed = prune_candidate_pairs(signatures, left, right, bounds)
            # Deduplicate pairs that share several buckets by emitting them only from the first.
            for band in bands[: np.argmax(bands[:, 0] == bucket)]:
                passed = passed[band[left[passed]] != band[right[passed]]]
            pairs.append(np.array([left[passed], right[passed]], np.int32))
        return _build_verification_requests(tile, *np.hstack(pairs))

    with_sketches = _parts(members).join(
        candidates.select("node", "block", "signature", "buckets"), "node"
    )
    return (
        with_sketches.withColumn(
            "met", F.explode(F.sequence(F.lit(0), F.col("parts_to_meet") - 1))
        )
        .withColumns(
            {"low_part": F.least("part", "met"), "high_part": F.greatest("part", "met")}
        )
        .groupBy("bucket", "low_part", "high_part")
        .applyInArrow(screen_tile, _REQUEST_SCHEMA)
    )


def _parts(members: DataFrame) -> DataFrame:
    """Split each bucket that spans several components into partitions of about ``TILE_NODES`` nodes.

    In a large bucket, the largest component gets the last partitions, which needn't be compared with each other.
    """
    size = F.sum("count")
    main_size = F.when(F.sum("count") > TILE_NODES, F.max("count")).otherwise(0)
    layouts = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.count("*").alias("components"),
            F.when(
                main_size > 0, F.max(F.struct("count", "component"))["component"]
            ).alias("main"),
            F.ceil(main_size / TILE_NODES).alias("main_parts"),
            F.ceil((size - main_size) / TILE_NODES).alias("other_parts"),
        )
        .where(F.col("components") > 1)
    )
    in_main = F.col("component") == F.col("main")
    salt = F.xxhash64("node")
    main_parts = F.col("main_parts")
    other_parts = F.col("other_parts")
    return salted_join(members, layouts, ["bucket"], split_left_by="node").select(
        *members.columns,
        F.when(in_main, other_parts + F.pmod(salt, main_parts))
        .otherwise(F.pmod(salt, other_parts))
        .alias("part"),
        F.when(in_main, other_parts)
        .otherwise(other_parts + main_parts)
        .alias("parts_to_meet"),
    )


def _build_verification_requests(
    nodes: pa.Table, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    """Group the row index pairs ``left``, ``right`` into one request per tile, listing the nodes it needs."""
    node_ids = nodes["node"].to_numpy()
    blocks, codes = np.unique(nodes["block"].to_numpy(), return_inverse=True)
    pair_tiles = np.minimum(codes[left], codes[right]) * len(blocks) + np.maximum(
        codes[left], codes[right]
    )
    tiles, sizes = np.unique(pair_tiles, return_counts=True)
    order = np.argsort(pair_tiles, kind="stable")
    endpoints = [
        pa.ListArray.from_arrays(lengths_to_offsets(sizes), node_ids[side[order]])
        for side in (left, right)
    ]
    required = [
        np.union1d(pc.unique(lhs.values), pc.unique(rhs.values))
        for lhs, rhs in zip(*endpoints)
    ]
    columns = [
        *blocks[np.array(np.divmod(tiles, len(blocks)))],
        pa.array(required, pa.list_(pa.int64())),
        *endpoints,
    ]
    return pa.table(columns, names=[*_TILE_KEY, "nodes", "left", "right"])


def _verify_pairs(
    requests: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return edges ``a``, ``b`` connecting all requested pairs whose exact similarity meets the threshold."""

    def verify(pairs: pa.Table, texts: pa.Table) -> pa.Table:
        nodes = texts["node"].combine_chunks()
        left, right = (
            pc.index_in(pc.list_flatten(pairs[side]), nodes).to_numpy()
            for side in ("left", "right")
        )
        edges = np.array(
            minhash.exact_links(texts["text"].combine_chunks(), left, right), np.int64
        )
        return pa.table(
            list(nodes.to_numpy()[edges.reshape(-1, 2).T]), names=["a", "b"]
        )

    requests = materialize(requests)
    # Each request lists a subset of its tile's nodes, so the size of their union is bounded too.
    union = F.array_distinct(F.flatten(F.collect_set("nodes")))
    tile_nodes = (
        requests.groupBy(*_TILE_KEY)
        .agg(union.alias("nodes"))
        .select(*_TILE_KEY, F.explode("nodes").alias("node"))
    )
    texts = tile_nodes.join(candidates.select("node", "text"), "node").toDF(
        "node", "low", "high", "text"
    )
    return (
        requests.groupBy(*_TILE_KEY)
        .cogroup(texts.groupBy("low", "high"))
        .applyInArrow(verify, "a long, b long")
    )
