"""Near-duplicate detection using SetSketch LSH bands, verified against the full shingle sets.

1. Sketch every text in one pass. Documents with identical shingle sets become one *node*.
2. Nodes that match on a band of registers share a *bucket*. Buckets with the same central node, the
   *hub*, are merged into a *cell*, so each set is shuffled about once rather than once per band.
3. Re-read only the texts assigned to cells. Within a cell, nodes that share a band get a joint
   similarity estimate and are then verified. Each task emits a spanning forest, never all pairs.
4. Cells too large for one task are pruned and tiled without losing matches; see ``crowded_cells``.
5. Contract the forests into connected components.

Every aggregation here uses a map-side combine. The lookup side of each join is checkpointed,
which lets adaptive query execution split skewed keys on the other side.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import blake2b
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mizzle.llm.components import connected_components
from mizzle.llm.crowded_cells import BLOCK_SHINGLES, TILE_KEYS, assign_tiles
from mizzle.llm.runtime import materialize_scratch_table, with_text_columns
from mizzle.llm.set_sketch import REGISTER_DTYPE, sketch
from mizzle.llm.shingles import SimilarityConfig, SketchedSets, compute_shingle_sets
from mizzle.operators.key_sets import KeySet
from mizzle.sources.folders import materialize


def find_near_duplicate_groups(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles``, ``component_id``, ``kept`` and ``n_rows``.

    ``component_id`` is the smallest id in a connected component of near duplicates, and identifies
    the document to keep. Null, empty or blank ``text`` has no shingles and never matches. Rows with
    the same id count as one document of ``n_rows`` rows, represented by the longest text. Rows with
    a null id and other columns are ignored. ``block_shingles`` bounds the data held by each task.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").filter(
        F.col("doc_id").isNotNull()
    )
    sketched = _with_shingle_sets(
        texts.withColumn("precedence", _dedup_sort_key()), rule, "digest binary"
    )
    sketches = materialize_scratch_table(sketched.drop("text"))
    canonical_set = F.max_by(F.struct("digest", "n_shingles"), "precedence").alias(
        "own"
    )
    documents = materialize(
        sketches.groupBy("doc_id")
        .agg(canonical_set, F.count("*").alias("n_rows"))
        .select("doc_id", "own.*", "n_rows")
    )
    non_empty_docs = documents.filter(F.col("n_shingles") > 0)
    nodes = materialize(
        non_empty_docs.groupBy("digest").agg(F.min("doc_id").alias("node"))
    )
    registers = sketches.select("digest", "registers").dropDuplicates(["digest"])

    cells = _assign_cells(_find_shared_buckets(registers.join(nodes, "digest"), rule))
    tiles, hub_edges = assign_tiles(
        _build_candidate_sets(texts, cells, rule), rule, block_shingles
    )
    sorted_tiles = tiles.repartition(*TILE_KEYS).sortWithinPartitions(
        *TILE_KEYS, "block"
    )
    tile_edges = sorted_tiles.mapInArrow(
        partial(_link_tiles, rule=rule), "node long, other long"
    )
    components = connected_components(tile_edges.unionByName(hub_edges))

    node_component = F.coalesce("component", "node").alias("component")
    digest_components = nodes.join(components, "node", "left").select(
        "digest", node_component
    )
    component = F.coalesce("component", "doc_id")
    return documents.join(digest_components, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == F.col("doc_id")).alias("kept"),
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per group from ``find_near_duplicate_groups``, preserving all columns.

    Rows with a null id are retained. Rows known to be unaffected are not shuffled.
    """
    groups = find_near_duplicate_groups(docs, rule)
    affected = materialize(groups.filter(~F.col("kept") | (F.col("n_rows") > 1)))
    candidates, unaffected = KeySet(affected, "doc_id").divide(
        docs.filter("doc_id IS NOT NULL")
    )
    deduped = candidates.groupBy("doc_id").agg(
        F.max_by(F.struct("*"), _dedup_sort_key()).alias("row")
    )
    retained = deduped.join(
        affected.filter("NOT kept").select("doc_id"), "doc_id", "left_anti"
    )
    return unaffected.union(retained.select("row.*")).union(
        docs.filter("doc_id IS NULL")
    )


def _dedup_sort_key() -> Column:
    return F.struct(
        F.octet_length("text").alias("size"), F.xxhash64("text").alias("hash")
    )


def _with_shingle_sets(
    texts: DataFrame, rule: SimilarityConfig, set_column_ddl: str
) -> DataFrame:
    """Add ``n_shingles``, ``registers``, and the shingle set as ``digest`` or ``shingles``."""

    def compute_columns(strings: pa.Array) -> dict[str, list]:
        sets = compute_shingle_sets(strings, rule.shingle_words)
        return {
            "n_shingles": [len(shingles) for shingles in sets],
            "registers": [row.tobytes() for row in sketch(sets, rule.n_registers)],
            "digest": [blake2b(shingles, digest_size=16).digest() for shingles in sets],
            "shingles": [shingles.view(np.int64) for shingles in sets],
        }

    return with_text_columns(
        texts, compute_columns, f"n_shingles long, registers binary, {set_column_ddl}"
    )


def _find_shared_buckets(sketches: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return one row per node and shared LSH bucket, with the node's centrality as ``standing``."""
    band_bytes = rule.band_registers * REGISTER_DTYPE.itemsize
    band_values = F.substring(
        "registers", F.col("band") * band_bytes + 1, F.lit(band_bytes)
    )
    banded = sketches.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(rule.bands - 1)))
    )
    node_buckets = banded.select(
        "node", F.xxhash64("band", band_values).alias("bucket")
    )
    bucket_sizes = materialize(
        node_buckets.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    candidates = materialize(
        node_buckets.join(bucket_sizes, "bucket")
        .groupBy("node")
        .agg(F.sum("count").alias("company"), F.collect_list("bucket").alias("buckets"))
    )
    centrality = F.struct("company", "node").alias("standing")
    return candidates.select("node", centrality, F.explode("buckets").alias("bucket"))


def _assign_cells(node_buckets: DataFrame) -> DataFrame:
    """Assign each node its ``cells``, at most one per band, so all nodes in a bucket share a cell.

    Each bucket maps to its most central node, the leader, and each node maps to the most central of
    its buckets' leaders. Two hops group near duplicates without chaining unrelated clusters.
    """
    bucket_leaders = materialize(
        node_buckets.groupBy("bucket").agg(F.max("standing").alias("leader"))
    )
    node_leaders = materialize(
        node_buckets.select("node", "bucket")
        .join(bucket_leaders, "bucket")
        .groupBy("node")
        .agg(F.collect_set("leader").alias("leaders"))
    )
    hubs = node_leaders.select(
        F.col("node").alias("leader"), F.array_max("leaders")["node"].alias("cell")
    )
    node_cells = node_leaders.select(
        "node", F.explode("leaders.node").alias("leader")
    ).join(hubs, "leader")
    return materialize(
        node_cells.groupBy("node").agg(F.collect_set("cell").alias("cells"))
    )


def _build_candidate_sets(
    texts: DataFrame, cells: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    candidates, _ = KeySet(cells, "node").divide(
        texts.withColumnRenamed("doc_id", "node")
    )
    deduped = candidates.groupBy("node").agg(
        F.max_by("text", _dedup_sort_key()).alias("text")
    )
    with_sets = _with_shingle_sets(
        deduped.join(cells, "node"), rule, "shingles array<long>"
    )
    return materialize_scratch_table(with_sets.drop("text"))


def _link_tiles(
    batches: Iterable[pa.RecordBatch], rule: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield near-duplicate edges between each tile's two blocks, or within its single block."""
    for (_, left_block, right_block), members in groupby(
        _iter_tile_members(batches), itemgetter(0)
    ):
        _, blocks, labels, sets, sketches = zip(*members)
        registers = np.frombuffer(b"".join(sketches), REGISTER_DTYPE).reshape(
            len(sets), -1
        )
        initial_labels = np.array(labels, np.int64)
        tile_sets = SketchedSets(sets, registers, initial_labels, rule)
        n_left = blocks.count(left_block)
        for i in range(n_left):
            tile_sets.link(
                i, np.arange(i + 1 if left_block == right_block else n_left, len(sets))
            )
        if edges := set(zip(labels, tile_sets.labels.tolist())) - set(
            zip(labels, labels)
        ):
            yield pa.record_batch(
                [pa.array(node_ids) for node_ids in zip(*edges)], ["node", "other"]
            )


def _iter_tile_members(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        values, offsets = (
            batch["shingles"].values.to_numpy(),
            batch["shingles"].offsets.to_numpy(),
        )
        yield from zip(
            zip(*[batch[name].to_pylist() for name in TILE_KEYS]),
            batch["block"].to_pylist(),
            batch["label"].to_pylist(),
            [values[start:end] for start, end in zip(offsets, offsets[1:])],
            batch["registers"].to_pylist(),
        )
