"""Partition cells of near-duplicate candidates into tiles that each fit in one task.

A small cell is a single tile. A skewed cell, such as a page with a million variants or a passage
quoted by a third of the corpus, is pruned in two steps that preserve connectivity:

* Every member is compared to the hub. Matches are marked ``joined`` and need not be compared to
  each other.
* A shingle unique to one member contributes to no intersection. Members with too many unique
  shingles cannot reach the similarity threshold and are dropped.

The rest are hashed into blocks, and each block of unmatched members is paired with every block.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mizzle.llm.shingles import SimilarityConfig
from mizzle.operators.key_sets import KeySet
from mizzle.sources.folders import materialize
from mizzle.sources.tables import create_empty_df

TILE_KEYS = ("cell", "low", "high")
BLOCK_SHINGLES = 2**20
# Fixed overhead per member, in shingles. Limits a block to about 2,000 members.
MEMBER_SHINGLES = 512

_CONTENT_COLUMNS = ("shingles", "registers")


def assign_tiles(
    shingle_sets: DataFrame, rule: SimilarityConfig, block_shingles: int
) -> tuple[DataFrame, DataFrame]:
    """Return tile members keyed by ``TILE_KEYS``, and the verified ``node, other`` edges to hubs.

    ``shingle_sets`` has columns ``node``, ``cells``, ``n_shingles``, ``shingles`` and
    ``registers``. A cell's ID is its hub's node ID. A member's ``label`` is the hub if the two
    match, otherwise its own node.
    """
    members = shingle_sets.withColumn("cell", F.explode("cells")).drop("cells")
    cell_sizes = members.groupBy("cell").agg(
        _n_blocks(F.lit(True), block_shingles).alias("n_blocks")
    )
    skewed_cells = materialize(cell_sizes.filter(F.col("n_blocks") > 1))
    if skewed_cells.isEmpty():
        return _assign_single_tiles(members), create_empty_df(
            shingle_sets.sparkSession, "node long, other long"
        )

    skewed_keys = KeySet(skewed_cells, "cell")
    skewed_members, _ = skewed_keys.divide(members)
    hubs = skewed_keys.inside(
        shingle_sets.select(F.col("node").alias("cell"), F.col("shingles").alias("hub"))
    )
    compared = _compare_to_hubs(skewed_members, materialize(hubs), rule)
    blocks = _assign_blocks(_filter_linkable_members(compared, rule), block_shingles)
    tiles = _expand_block_pairs(
        skewed_members.select("cell", "node", *_CONTENT_COLUMNS).join(
            blocks, ["cell", "node"]
        )
    )
    hub_edges = compared.filter("joined").select("node", F.col("cell").alias("other"))
    return (
        _assign_single_tiles(skewed_keys.outside(members)).unionByName(tiles),
        hub_edges,
    )


def _n_blocks(condition: Column, block_shingles: int) -> Column:
    weight = F.when(condition, F.col("n_shingles") + MEMBER_SHINGLES).otherwise(0)
    return F.ceil(F.sum(weight) / block_shingles)


def _assign_single_tiles(members: DataFrame) -> DataFrame:
    zeros = [F.lit(0).cast("long").alias(name) for name in ("low", "high", "block")]
    return members.select(
        "cell", *zeros, F.col("node").alias("label"), *_CONTENT_COLUMNS
    )


def _compare_to_hubs(
    members: DataFrame, hubs: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Find each member's shingles that its hub lacks, and flag members that match the hub."""
    paired = members.join(hubs, "cell").withColumn(
        "extra", F.array_except("shingles", "hub")
    )
    size = F.col("n_shingles")
    matches_hub = rule.holds(size - F.size("extra"), size, F.size("hub")).alias(
        "joined"
    )
    return materialize(
        paired.select("cell", "node", "n_shingles", "extra", matches_hub)
    )


def _filter_linkable_members(compared: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Keep members that share enough shingles with the rest of their cell for a possible match."""
    unique_counts = (
        compared.select("cell", "node", F.explode("extra").alias("shingle"))
        .groupBy("cell", "shingle")
        .agg(F.min("node").alias("node"), F.count("*").alias("holders"))
        .filter(F.col("holders") == 1)
        .groupBy("cell", "node")
        .agg(F.count("*").alias("n_alone"))
    )
    size = F.col("n_shingles")
    shared = F.col("n_shared")
    with_counts = compared.drop("extra").join(unique_counts, ["cell", "node"], "left")
    with_counts = with_counts.withColumn(
        "n_shared", size - F.coalesce("n_alone", F.lit(0))
    )
    # Upper-bound the similarity: the best possible match contains only the shared shingles, or is
    # the smallest remaining member.
    candidates = materialize(with_counts.filter(rule.holds(shared, size, shared)))
    min_sizes = materialize(
        candidates.groupBy("cell").agg(F.min(size).alias("smallest"))
    )
    can_match_smallest = rule.holds(shared, size, F.col("smallest"))
    return materialize(candidates.join(min_sizes, "cell").filter(can_match_smallest))


def _assign_blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each member a ``block`` and ``label``, to pair with blocks below ``n_partners``."""
    matches_hub = F.col("joined")
    n_unmatched_blocks = F.col("n_loose")
    n_matched_blocks = F.col("n_joined")
    block_counts = members.groupBy("cell").agg(
        _n_blocks(~matches_hub, block_shingles).alias("n_loose"),
        _n_blocks(matches_hub, block_shingles).alias("n_joined"),
    )
    node_hash = F.xxhash64("node")
    block = F.when(
        matches_hub, n_unmatched_blocks + F.pmod(node_hash, n_matched_blocks)
    ).otherwise(F.pmod(node_hash, n_unmatched_blocks))
    return members.join(
        materialize(block_counts.filter(n_unmatched_blocks > 0)), "cell"
    ).select(
        "cell",
        "node",
        block.alias("block"),
        F.when(matches_hub, F.col("cell")).otherwise(F.col("node")).alias("label"),
        F.when(matches_hub, n_unmatched_blocks)
        .otherwise(n_unmatched_blocks + n_matched_blocks)
        .alias("n_partners"),
    )


def _expand_block_pairs(members: DataFrame) -> DataFrame:
    partner_blocks = F.explode(F.sequence(F.lit(0), F.col("n_partners") - 1))
    pair = F.least("block", "partner").alias("low"), F.greatest(
        "block", "partner"
    ).alias("high")
    replicated = members.withColumn("partner", partner_blocks)
    return replicated.select("cell", *pair, "block", "label", *_CONTENT_COLUMNS)
