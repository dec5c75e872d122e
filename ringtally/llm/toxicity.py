"""Document toxicity scoring with a sparse linear model over word features, trained on labelled documents."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, pmod, xxhash64

from ringtally.llm.corpus import select_texts
from ringtally.llm.ftrl import FeatureHasher, FtrlLearner, sigmoid
from ringtally.scratch import materialize
from ringtally.task_rows import map_rows

# Prior log odds, and the prediction when there are no training examples. Negative because toxic text is rare.
_PRIOR = -2.0


@dataclass(frozen=True)
class Model:
    """Non-zero weights by hash bucket. There are at most 2 ** `hashing.bits`, and usually a few thousand."""

    hashing: FeatureHasher
    slots: np.ndarray
    weights: np.ndarray


def _sample_labels(labels: DataFrame, limit: int) -> DataFrame:
    """Sample `doc_id` and `label` for at most `limit` documents, pre-filtering by hash to keep the final sort small."""
    grouped = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    deduped = materialize(
        grouped.agg(F.max((col("toxic").cast("int") > 0).cast("int")).alias("label"))
    )
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    return materialize(
        deduped.filter(sample_key * deduped.count() <= 2 * limit)
        .orderBy(sample_key, "doc_id")
        .limit(limit)
    )


def fit_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 1_000_000,
    shard_bytes: int = 32 << 20,
    hasher: FeatureHasher = FeatureHasher(),
    learner: FtrlLearner = FtrlLearner(),
) -> Model:
    """Train a classifier for `labels.toxic` (0 or 1) using only the full text of the labelled documents.

    At most `max_examples` labels are sampled by a hash of `doc_id`. They are broadcast, so only the matching texts are
    shuffled, into shards of about `shard_bytes`. One model is trained per shard and the weights are averaged.

    Null and unmatched labels are ignored, and conflicting labels resolve to toxic. Duplicate documents count as
    separate examples. The model does not depend on how the input is partitioned.
    """
    examples = select_texts(docs).join(
        broadcast(_sample_labels(labels, max_examples)), "doc_id"
    )
    n_shards = math.ceil(
        (examples.agg(F.sum(octet_length("text"))).first()[0] or 1) / shard_bytes
    )

    def train_shard(rows: Iterator[tuple]) -> Iterator[tuple]:
        shard = [(hasher.features(text), label) for _, text, label in rows]
        return zip(*learner.fit(shard, hasher.bits, _PRIOR))

    id_hash = xxhash64("doc_id")
    sharded = examples.repartitionById(
        n_shards, pmod(id_hash, n_shards).cast("int")
    ).sortWithinPartitions(id_hash, "text")
    weights = map_rows(sharded, train_shard, "slot long, weight float")
    mean_weights = (
        weights.groupBy("slot")
        .agg((F.sum("weight") / n_shards).cast("float").alias("weight"))
        .toArrow()
    )
    return Model(
        hasher, mean_weights["slot"].to_numpy(), mean_weights["weight"].to_numpy()
    )


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """Return `doc_id` and `score`, the probability (0 to 1) that the full text is toxic, without a shuffle.

    Null and empty texts get the model's base rate. Each input row produces one output row, including duplicates and
    rows with a null id. Other columns are ignored.
    """
    hasher = model.hashing
    sparse_weights = docs.sparkSession.sparkContext.broadcast(
        (model.slots, model.weights)
    )

    def score_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        dense_weights = np.zeros(1 << hasher.bits, np.float32)
        dense_weights.put(*sparse_weights.value)
        for doc_id, text in rows:
            yield doc_id, sigmoid(
                _PRIOR + dense_weights[hasher.features(text)].sum(dtype=np.float64)
            )

    return map_rows(select_texts(docs), score_partition, "doc_id long, score double")
