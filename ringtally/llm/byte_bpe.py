"""Byte-level BPE using a merge ranks file, with long texts pre-tokenised in overlapping chunks.

A chunk that starts inside a pre-token has incorrect initial boundaries. The split pattern has no lookbehind, so once
a chunk shares one boundary with the correct parse, all later ones match. The overlap is used to find this sync point.
"""

import base64
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, col, explode, length, lit, sha2

from ringtally.llm.batches import WordCache
from ringtally.llm.corpus import read_vocabulary, select_texts
from ringtally.llm.merging import merge_pairs
from ringtally.task_rows import map_rows, slice_batches

# Pre-tokenisation regex for the 50k byte-level vocabularies: contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Maximum lookahead, in characters, needed to determine where a pre-token ends.
_LOOKAHEAD = 2


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunking parameters: a chunk starts every `stride` characters and overlaps the next by `overlap` characters."""

    stride: int = 16_384
    overlap: int = 256

    def __post_init__(self):
        if not _LOOKAHEAD < self.overlap <= self.stride:
            raise ValueError(
                f"the overlap must be more than {_LOOKAHEAD} and at most the stride"
            )

    def cut(self, text: str) -> Iterator[tuple[int, str]]:
        for start in range(0, max(len(text) - self.overlap, 1), self.stride):
            yield start, text[start : start + self.stride + self.overlap]

    def stitch(self, chunks: list[str], boundaries: list[np.ndarray]) -> Iterator[str]:
        """Reassemble a text's pre-tokens from its ordered chunks and their `pre_token_boundaries`.

        If a pre-token spans an entire overlap, there is no sync point and the remaining text is pre-tokenised again.
        """
        text = "".join(chunk[: self.stride] for chunk in chunks[:-1]) + chunks[-1]
        resolved, current = [], boundaries[0]
        for following in boundaries[1:]:
            stable = current[current <= current[-1] - _LOOKAHEAD]
            shared = np.intersect1d(
                stable[-self.overlap :], following[: self.overlap], assume_unique=True
            )
            sync_point = int(shared[0] if len(shared) else stable[-1])
            resolved.append(current[current < sync_point])
            if not len(shared):
                current = pre_token_boundaries(text[sync_point:], sync_point)
                break
            current = following[following >= sync_point]
        return (
            text[start:end]
            for start, end in pairwise(np.concatenate([*resolved, current]).tolist())
        )


def pre_token_boundaries(chunk: str, start: int) -> np.ndarray:
    """Return each pre-token's start and the last one's end as offsets in the full text, for a chunk at `start`."""
    return np.cumsum(
        [start, *map(len, regex.findall(SPLIT_PATTERN, chunk))], dtype=np.int32
    )


class Codec:
    """Encodes pre-tokens to token ids and decodes ids to bytes. Each task caches BPE merge results by pre-token."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self._ids = WordCache(self._merge)
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )

    def _merge(self, pre_token: str) -> bytes:
        piece, ranks = pre_token.encode(), self.ranks
        ends = [len(piece)] if piece in ranks else merge_pairs(piece, ranks)[1]
        return array(
            "i", [ranks[piece[start:end]] for start, end in enumerate(ends) if end]
        ).tobytes()

    def encode(self, documents: Iterable[Iterable[str]]) -> pa.ListArray:
        packed = [
            b"".join(map(self._ids.__getitem__, pre_tokens)) for pre_tokens in documents
        ]
        offsets = np.cumsum([0, *(len(ids) // 4 for ids in packed)], dtype=np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed), np.int32)
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        flat_ids = ids.flatten()
        valid_ids = pc.if_else(
            pc.and_(
                pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
            ),
            flat_ids,
            None,
        )
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        return pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, self._tokens.take(valid_ids), mask=ids.is_null()
            ),
            b"",
        )


def _broadcast_codec(spark: SparkSession, ranks_file: str) -> Callable[[], Codec]:
    """Return a getter that lazily creates one codec per task. Only the vocabulary is broadcast."""
    lines = map(bytes.split, read_vocabulary(ranks_file).splitlines())
    ranks = spark.sparkContext.broadcast(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )
    codec_cache = defaultdict(lambda: Codec(ranks.value))
    return lambda: codec_cache[ranks_file]


def encode_documents(
    docs: DataFrame,
    ranks_file: str,
    chunking: ChunkingConfig = ChunkingConfig(),
    round_trip: bool = False,
) -> DataFrame:
    """Encode each document in full, returning `doc_id` and token `ids` without special tokens.

    With `round_trip`, the ids are also decoded to bytes in `decoded`. Null and empty texts produce empty `ids`.
    Returns one row per input row, including duplicates and rows with a null id. Other columns are ignored.

    Texts that fit in one chunk are encoded without a shuffle. Longer texts are split into chunks, pre-tokenised
    in parallel across the cluster, then grouped by document to be reassembled and encoded.
    """
    get_codec = _broadcast_codec(docs.sparkSession, ranks_file)
    schema = "doc_id long, ids array<int>" + ", decoded binary" * round_trip

    def encode_batch(documents: Iterable[Iterable[str]]) -> dict[str, pa.Array]:
        ids = get_codec().encode(documents)
        return (
            {"ids": ids, "decoded": get_codec().decode(ids)}
            if round_trip
            else {"ids": ids}
        )

    def encode_short_docs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        split = regex.compile(SPLIT_PATTERN).findall
        for batch in slice_batches(batches, "text"):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    **encode_batch(map(split, batch["text"].to_pylist())),
                }
            )

    def encode_long_doc(chunks: pa.Table) -> pa.Table:
        chunks = chunks.sort_by("start")
        boundaries = [
            np.frombuffer(packed, np.int32)
            for packed in chunks["boundaries"].to_pylist()
        ]
        pre_tokens = chunking.stitch(chunks["chunk"].to_pylist(), boundaries)
        return pa.table(
            {
                "doc_id": chunks["doc_id"][:1],
                **encode_batch([pre_tokens]),
                "copies": chunks["copies"][:1],
            }
        )

    texts = select_texts(docs)
    is_short = length("text") <= chunking.stride + chunking.overlap
    short_df = texts.filter(is_short).mapInArrow(encode_short_docs, schema)
    chunks = _pre_tokenise_chunks(texts.filter(~is_short), chunking)
    long_df = chunks.groupBy("doc_id", "digest").applyInArrow(
        encode_long_doc, f"{schema}, copies int"
    )
    return short_df.unionByName(
        long_df.withColumn("copies", explode(array_repeat(lit(0), "copies"))).drop(
            "copies"
        )
    )


def _pre_tokenise_chunks(docs: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Chunk each text and compute pre-token boundaries. Duplicate rows are deduplicated and counted in `copies`."""
    schema = "doc_id long, digest string, start int, chunk string"

    def split_into_chunks(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, digest, text in rows:
            yield from ((doc_id, digest, *chunk) for chunk in chunking.cut(text))

    def pre_tokenise(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, digest, start, chunk, copies in rows:
            yield doc_id, digest, start, chunk, copies, pre_token_boundaries(
                chunk, start
            ).tobytes()

    chunks = map_rows(
        docs.select("doc_id", sha2("text", 256).alias("digest"), "text"),
        split_into_chunks,
        schema,
    )
    return map_rows(
        chunks.groupBy(chunks.columns).count(),
        pre_tokenise,
        f"{schema}, copies int, boundaries binary",
    )


def decode_documents(encoded_docs: DataFrame, ranks_file: str) -> DataFrame:
    """Decode each row's `ids`, returning `doc_id` and raw `decoded` bytes, which may contain partial UTF-8 characters.

    An empty array decodes to empty bytes. A null array, or one containing a null or unknown id, decodes to null.
    """
    get_codec = _broadcast_codec(encoded_docs.sparkSession, ranks_file)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids"):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "decoded": get_codec().decode(batch["ids"])}
            )

    ids_df = encoded_docs.select(
        col("doc_id").cast("long"), col("ids").cast("array<int>")
    )
    return ids_df.mapInArrow(decode_batches, "doc_id long, decoded binary")
