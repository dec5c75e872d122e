"""Cluster near-duplicate documents using MinHash signatures and a multi-index Hamming join.

1. Collapse exact duplicates into one node, then use the join to build candidate groups of similar signatures.
2. Compare each member with its group's leader, which connects most of each duplicate cluster.
3. Compare members still outside their group's largest component with the whole group, tile by tile. Each pass
   samples more of them, and the last pass takes all. Pairs connected by an earlier pass are skipped, and a group
   is dropped once all of these members have been compared.

A pair found by the join is therefore skipped only if it is already connected, yet only likely matches are
materialized as rows. Each of those is verified against the full shingle sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from itertools import count, groupby
from math import comb
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    length,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from ringtally.llm import hamming, minhash
from ringtally.llm.corpus import select_utf8_texts, row_struct
from ringtally.llm.skew import (
    materialize_and_broadcast_if_small,
    broadcast_if_small,
    salted_left_join,
)
from ringtally.operators.components import find_connected_components
from ringtally.scratch import materialize
from ringtally.task_rows import map_rows

_EDGE_SCHEMA = "node long, linked long"
_PROBE_GROWTH = 64


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents match if the Jaccard similarity of their `shingle_words`-word shingles is at least `percent`.

    With one chunk error, the join is guaranteed to find signatures that differ in at most 31 of 128 symbols. It misses
    about one pair in 70,000 at exactly 80% similarity, and far fewer above. Lower thresholds need a higher
    `chunk_errors`. `block_bytes` limits the tile size.
    """

    shingle_words: int = 5
    percent: int = 80
    chunk_errors: int = 1
    block_bytes: int = 128 << 10

    def shingles(self, text: bytes) -> set[bytes]:
        return minhash.shingles(minhash.split_lowercase_words(text), self.shingle_words)

    def allows(self, total_size, diff_size):
        """Check whether two sets meet the threshold, given their total size and their symmetric difference size."""
        return 100 * (total_size - diff_size) >= self.percent * (total_size + diff_size)

    def plausible_distance(self) -> int:
        """Return the signature distance exceeded by fewer than one in a million pairs at the similarity threshold."""
        num_symbols = minhash.SYMBOLS
        p_mismatch = 1 - self.percent / 100
        p_tail = 0.0
        for distance in range(num_symbols, -1, -1):
            p_tail += (
                comb(num_symbols, distance)
                * p_mismatch**distance
                * (1 - p_mismatch) ** (num_symbols - distance)
            )
            if p_tail >= 1e-6:
                return max(
                    distance,
                    hamming.guaranteed_distance(num_symbols, self.chunk_errors),
                )


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def hash_documents(documents: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in documents:
            words = minhash.split_lowercase_words(text)
            hashes = minhash.hash_shingles(
                minhash.shingles(words, config.shingle_words)
            )
            digest = (
                blake2b(b" ".join(words), digest_size=16).digest()
                if words and doc_id is not None
                else None
            )
            yield doc_id, len(hashes), digest, minhash.signature(hashes)

    return map_rows(
        texts,
        hash_documents,
        "doc_id long, n_shingles long, digest binary, signature array<long>",
    )


def _compute_candidate_features(
    texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def extract_features(documents: Iterator[tuple]) -> Iterator[tuple]:
        for node, text in documents:
            hashes = minhash.hash_shingles(config.shingles(text))
            yield node, len(hashes), minhash.signature(
                hashes
            ).tobytes(), minhash.parity_bitmap(hashes), text

    return map_rows(
        texts,
        extract_features,
        "node long, size long, signature binary, bitmap binary, text binary",
    )


def _filter_candidate_pairs(
    tile: list[tuple], config: SimilarityConfig, max_distance: int
) -> Iterator[tuple[int, int]]:
    """Yield a tile's pairs that are in different components and pass the signature distance and bitmap filters."""
    _, *numeric_columns, signatures, bitmaps = zip(*tile)
    blocks, nodes, components, sizes = map(np.array, numeric_columns)
    signatures = np.frombuffer(b"".join(signatures), np.uint8).reshape(len(tile), -1)
    widths = np.array([len(bitmap) // 8 for bitmap in bitmaps])
    is_probe = blocks == blocks.min()
    is_target = blocks == blocks.max()
    for width in np.unique(widths):
        # Sets that differ in size by more than 2x are less than 50% similar, so bitmaps need at most one XOR fold.
        indices = np.flatnonzero((widths == width) | (widths == 2 * width))
        halves = (
            np.frombuffer(bitmaps[i], np.uint64).reshape(-1, width) for i in indices
        )
        folded = np.array([np.bitwise_xor.reduce(parts) for parts in halves])
        for probe_pos in np.flatnonzero(is_probe[indices]):
            probe = indices[probe_pos]
            matches = np.flatnonzero(
                is_target[indices] & (components[indices] != components[probe])
            )
            matches = matches[
                np.minimum(widths[indices[matches]], widths[probe]) == width
            ]
            matches = matches[
                np.count_nonzero(
                    signatures[indices[matches]] != signatures[probe], axis=1
                )
                <= max_distance
            ]
            min_diff_sizes = np.bitwise_count(folded[matches] ^ folded[probe_pos]).sum(
                axis=1, dtype=np.int64
            )
            for target in nodes[
                indices[
                    matches[
                        config.allows(
                            sizes[indices[matches]] + sizes[probe], min_diff_sizes
                        )
                    ]
                ]
            ]:
                yield max(nodes[probe], target), min(nodes[probe], target)


def _find_verified_edges(
    members: DataFrame, is_probe: Column, features: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the verified edges between each probe and the members of its group in a different `component`."""
    max_distance = config.plausible_distance()

    def generate_pairs(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, tile in groupby(rows, itemgetter(0)):
            yield from _filter_candidate_pairs(list(tile), config, max_distance)

    def verify_pairs(pairs: Iterator[tuple]) -> Iterator[tuple]:
        for node, linked, *texts in pairs:
            left, right = map(config.shingles, texts)
            if config.allows(len(left) + len(right), len(left ^ right)):
                yield node, linked

    sketches = features.drop("text").join(broadcast_if_small(members), "node")
    tiles = hamming.assign_tiles(
        sketches, is_probe, length("signature") + length("bitmap"), config.block_bytes
    )
    tiles = tiles.select(
        "tile", "block", "node", "component", "size", "signature", "bitmap"
    )
    pairs = materialize(map_rows(tiles, generate_pairs, _EDGE_SCHEMA).distinct())
    for endpoint in ("node", "linked"):
        pairs = pairs.join(
            features.select("node", "text").toDF(endpoint, f"{endpoint}_text"), endpoint
        )
    return map_rows(
        pairs.select("node", "linked", "node_text", "linked_text"),
        verify_pairs,
        _EDGE_SCHEMA,
    )


def _find_unresolved_groups(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the groups that span multiple components. `outsiders` counts the members outside the largest one."""
    component = coalesce("linked", "node").alias("component")
    labelled = members.join(broadcast_if_small(components), "node", "left").select(
        "leader", "node", component
    )
    largest = F.max(struct("count", "component")).component.alias("largest")
    component_sizes = labelled.groupBy("leader", "component").count().groupBy("leader")
    unresolved = component_sizes.agg(
        largest, (F.sum("count") - F.max("count")).alias("outsiders")
    ).filter("outsiders > 0")
    is_outside = col("component") != col("largest")
    return (
        labelled.join(materialize_and_broadcast_if_small(unresolved), "leader")
        .withColumn("is_outside", is_outside)
        .drop("largest")
    )


def _find_connected_components(
    texts: DataFrame, signatures: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Map each `node` to `linked`, the smallest node in its component. The smallest node itself is omitted."""
    members = materialize(
        hamming.build_candidate_groups(signatures, config.chunk_errors)
    )
    candidate_ids = materialize_and_broadcast_if_small(
        members.select(col("node").alias("doc_id")).distinct()
    )
    features = materialize(
        _compute_candidate_features(
            texts.join(candidate_ids, "doc_id", "left_semi"), config
        )
    )

    singletons = members.withColumn("component", col("node"))
    components = find_connected_components(
        _find_verified_edges(singletons, col("node") == col("leader"), features, config)
    )
    for iteration in count(1):
        num_probes = _PROBE_GROWTH**iteration
        unresolved = materialize(_find_unresolved_groups(members, components))
        (max_outside_count,) = unresolved.agg(
            coalesce(F.max("outsiders"), lit(0))
        ).first()
        if max_outside_count:
            is_sampled = (
                pmod(xxhash64("node", lit(iteration)), "outsiders") < num_probes
            )
            new_edges = _find_verified_edges(
                unresolved, col("is_outside") & is_sampled, features, config
            )
            components = find_connected_components(components.union(new_edges))
        if max_outside_count <= num_probes:
            return components
        members = unresolved.filter(col("outsiders") > num_probes)


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row whose text sorts first for each non-null id. No text is shuffled if the ids are already unique."""
    has_id = col("doc_id").isNotNull()
    if docs.filter(has_id).groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    by_id = docs.filter(has_id).select(row_struct()).groupBy("row.doc_id")
    return (
        by_id.agg(min_by("row", struct("row.text")).alias("row"))
        .select("row.*")
        .union(docs.filter(~has_id))
    )


def _assign_duplicate_groups(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    if not 50 <= config.percent <= 100:
        raise ValueError("the similarity must be between 50 and 100 percent")
    texts = select_utf8_texts(docs)
    signatures = materialize(_compute_signatures(texts, config))
    by_digest = signatures.filter(col("digest").isNotNull()).groupBy("digest")
    nodes = materialize(
        by_digest.agg(
            F.min("doc_id").alias("node"), first("signature").alias("signature")
        )
    )
    components = _find_connected_components(
        texts, nodes.select("node", "signature"), config
    )
    digest_components = nodes.join(components, "node", "left").select(
        "digest", coalesce("linked", "node").alias("smallest")
    )
    component = coalesce("smallest", "doc_id")
    return salted_left_join(
        signatures, digest_components, "digest", spread_by="doc_id"
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each document to a cluster of near-duplicates.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest id in the connected component) and `kept` (whether
    the document has that id).

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. Null, empty or blank text has no
    shingles and matches nothing. Rows that share an id are deduplicated, keeping the text that sorts first. A row with
    a null id matches nothing and is kept. Other columns are ignored.
    """
    return _assign_duplicate_groups(
        _deduplicate_by_id(docs.select("doc_id", "text")), config
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that `near_duplicate_groups` marks as `kept`, with all columns unchanged."""
    docs = _deduplicate_by_id(docs)
    return docs.join(
        materialize_and_broadcast_if_small(
            _assign_duplicate_groups(docs, config).filter("NOT kept").select("doc_id")
        ),
        "doc_id",
        "anti",
    )
