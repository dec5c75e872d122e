"""A multi-index Hamming self-join over signatures whose chunks are 64-bit integers of eight symbols each.

By the pigeonhole principle, two signatures of m chunks that differ in fewer than m * (e + 1) symbols have a chunk
that differs in at most e. Masking every combination of e symbols in every chunk therefore gives them a shared join key.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat_ws,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from ringtally.llm.skew import materialize_and_broadcast_if_small
from ringtally.session import spread

CHUNK_SYMBOLS = 8


def guaranteed_distance(num_symbols: int, chunk_errors: int) -> int:
    """Return the largest Hamming distance, in symbols, at which two signatures are guaranteed to share a join key."""
    return num_symbols // CHUNK_SYMBOLS * (chunk_errors + 1) - 1


def _masks(chunk_errors: int) -> Column:
    position_sets = combinations(range(CHUNK_SYMBOLS), chunk_errors)
    byte_masks = (
        bytes(0 if pos in masked else 0xFF for pos in range(CHUNK_SYMBOLS))
        for masked in position_sets
    )
    return array(
        *(
            lit(int.from_bytes(mask, "little", signed=True)).cast("long")
            for mask in byte_masks
        )
    )


def build_candidate_groups(signatures: DataFrame, chunk_errors: int) -> DataFrame:
    """Assign rows of `node` and `signature` to overlapping candidate groups, returned as `leader` and `node`.

    Any two signatures with a shared join key, including all pairs within `guaranteed_distance`, share a group. Keys
    with the same smallest node (the `leader`) form one group. Even a very large group takes one row per member rather
    than one per pair.
    """
    chunks = spread(signatures, "node").select(
        "node", posexplode("signature").alias("place", "chunk")
    )
    masked = chunks.withColumn("mask", explode(_masks(chunk_errors)))
    keys = masked.select(
        xxhash64("place", "mask", col("chunk").bitwiseAND(col("mask"))).alias("key"),
        "node",
    )
    node_ranges = keys.groupBy("key").agg(
        F.min("node").alias("leader"), F.max("node").alias("last")
    )
    shared_keys = materialize_and_broadcast_if_small(
        node_ranges.filter(col("leader") < col("last")).drop("last")
    )
    return keys.join(shared_keys, "key").select("leader", "node").distinct()


def assign_tiles(
    members: DataFrame, is_probe: Column, weight: Column, block_weight: int
) -> DataFrame:
    """Split groups into tiles so that each probe is paired with every other member of its group in exactly one tile.

    A group's probes and non-probes are hashed separately into blocks of about `block_weight`. A tile pairs a probe
    block with itself or with a later block. Two non-probes are never paired, and a group without probes has no tiles.
    Returns `tile`, `block` and the input columns, with the rows of each tile contiguous.
    """
    members = members.withColumns({"is_probe": is_probe, "weight": weight})

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, col("weight")).otherwise(0)) / block_weight)

    is_probe, num_probe_blocks, num_other_blocks, block = map(
        col, ("is_probe", "probing", "probed", "block")
    )
    counts = members.groupBy("leader").agg(
        count_blocks(is_probe).alias("probing"), count_blocks(~is_probe).alias("probed")
    )
    node_hash = xxhash64("node")
    block_id = when(is_probe, pmod(node_hash, num_probe_blocks)).otherwise(
        num_probe_blocks + pmod(node_hash, num_other_blocks)
    )
    paired_blocks = sequence(
        lit(0), num_probe_blocks + when(is_probe, num_other_blocks).otherwise(0) - 1
    )
    assigned = members.join(
        materialize_and_broadcast_if_small(counts.filter(num_probe_blocks > 0)),
        "leader",
    ).withColumn("block", block_id)
    tile_id = concat_ws(
        " ", "leader", least(block, "partner"), greatest(block, "partner")
    )
    replicated = assigned.withColumn("partner", explode(paired_blocks)).withColumn(
        "tile", tile_id
    )
    replicated = replicated.drop("is_probe", "weight", "probing", "probed", "partner")
    return spread(replicated, "tile").sortWithinPartitions("tile")
