"""Test token counts, byte-level BPE and token files against the reference libraries they must match."""

import base64
import hashlib
import io
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from ringtally.llm import queries
from ringtally.llm.batches import WordCache
from ringtally.llm.byte_bpe import (
    SPLIT_PATTERN,
    ChunkingConfig,
    decode_documents,
    encode_documents,
    pre_token_boundaries,
)
from ringtally.llm.corpus import read_vocabulary
from ringtally.llm.merging import merge_pairs
from ringtally.llm.token_counts import TokenCounter, count_tokens
from ringtally.llm.token_files import (
    read_token_documents,
    read_token_index,
    write_token_files,
)
from ringtally.llm.word_encoder import WordEncoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    as_multiset,
    documents,
    make_edge_case_documents,
    generate_prose,
    table_rows,
    with_conflicting_columns,
)
from tests.support.tables import get_physical_plan

TRICKY_TEXT = st.text(st.sampled_from("alst'  \n\t1!.é漢😀▁~"), max_size=80)


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(read_vocabulary(queries.COUNTING_MODEL))


@pytest.fixture(scope="module")
def byte_encoding():
    lines = map(bytes.split, read_vocabulary(queries.BYTE_RANKS).splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def stored_ids():
    tokenizer = Tokenizer.from_buffer(read_vocabulary(queries.STORE_TOKENIZER))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        queries.END_ID,
    ]


@given(
    st.text("ab", max_size=14),
    st.dictionaries(st.text("ab", min_size=2, max_size=4), st.integers(0, 4)),
)
def test_heap_merge_matches_brute_force(piece, ranks):
    symbols = list(piece)
    while pairs := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(zip(symbols, symbols[1:]))
        if a + b in ranks
    ]:
        i = min(pairs)[1]
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    n_merges, ends = merge_pairs(piece, ranks)
    assert [piece[start:end] for start, end in enumerate(ends) if end] == symbols
    assert len(piece) - n_merges == len(symbols)


def test_word_cache_respects_size_limits():
    cache = WordCache(len, limit=3)
    assert [cache["x" * length] for length in range(100)] == list(range(100))
    assert len(cache) <= 3 and max(map(len, cache)) <= 64


@given(TRICKY_TEXT | st.text())
@settings(max_examples=300, deadline=None)
def test_token_count_matches_model_for_any_text(counter, text):
    assert counter.count(text) == len(counter.model.encode(text))


def test_counts_tokens_in_edge_case_documents_without_shuffle(spark, counter):
    rows = make_edge_case_documents("x" * 100_000)
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, rows)), queries.COUNTING_MODEL
    )
    expected = [
        (doc_id, len((text or "").encode()), len(counter.model.encode(text or "")))
        for doc_id, text in rows
    ]
    assert as_multiset(counts_df) == as_multiset(expected)
    assert "Exchange" not in get_physical_plan(counts_df)


def test_sample_token_counts_match_model(spark, sample_dir, counter):
    token_counts = {
        row["doc_id"]: len(counter.model.encode(row["text"]))
        for row in table_rows(sample_dir, "documents")
    }
    actual_df = queries.run_token_counts(spark, sample_dir).select(
        "doc_id", "n_tokens", "over_limit"
    )
    assert as_multiset(actual_df) == as_multiset(
        (doc_id, count, count > 4096) for doc_id, count in token_counts.items()
    )


@given(TRICKY_TEXT, st.integers(3, 8), st.integers(0, 6))
@settings(max_examples=1500, deadline=None)
def test_stitched_chunks_match_full_text_pre_tokens(text, overlap, extra_stride):
    chunking = ChunkingConfig(overlap + extra_stride, overlap)
    starts, chunks = zip(*chunking.cut(text))
    stitched = chunking.stitch(
        list(chunks), list(map(pre_token_boundaries, chunks, starts))
    )
    assert list(stitched) == regex.findall(SPLIT_PATTERN, text)


@pytest.mark.parametrize(
    "chunking", [ChunkingConfig(), ChunkingConfig(stride=24, overlap=12)]
)
def test_edge_case_encoding_matches_tiktoken_and_round_trips(
    spark, byte_encoding, chunking
):
    rows = make_edge_case_documents("z" * 70_000 + " tail", generate_prose(2, 8000))
    encoded_df = encode_documents(
        with_conflicting_columns(documents(spark, rows)), queries.BYTE_RANKS, chunking
    )
    assert as_multiset(encoded_df) == as_multiset(
        (doc_id, byte_encoding.encode_ordinary(text or "")) for doc_id, text in rows
    )
    decoded_df = decode_documents(encoded_df, queries.BYTE_RANKS)
    assert as_multiset(decoded_df) == as_multiset(
        (doc_id, (text or "").encode()) for doc_id, text in rows
    )


def test_decode_returns_raw_bytes_and_null_for_unknown_ids(spark, byte_encoding):
    partial_ids = byte_encoding.encode_ordinary("😀")[:1]
    rows = [
        (1, partial_ids),
        (2, []),
        (3, None),
        (4, [5, 50256]),
        (5, [-1]),
        (6, [5, None]),
    ]
    encoded_df = spark.createDataFrame(rows, "doc_id long, ids array<int>").coalesce(1)
    decoded_df = decode_documents(encoded_df, queries.BYTE_RANKS)
    assert dict(decoded_df.collect()) == {
        1: byte_encoding.decode_bytes(partial_ids),
        2: b"",
        3: None,
        4: None,
        5: None,
        6: None,
    }


def test_sample_digests_match_tiktoken(spark, sample_dir, byte_encoding):
    def build_expected_row(doc_id, text, **_):
        ids = byte_encoding.encode_ordinary(text)
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        )
        return doc_id, len(ids), *digests

    expected = [
        build_expected_row(**row) for row in table_rows(sample_dir, "documents")
    ]
    assert as_multiset(
        queries.run_byte_bpe_round_trip(spark, sample_dir)
    ) == as_multiset(expected)


@pytest.mark.parametrize("file", [queries.STORE_TOKENIZER, "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_tokenizer(file):
    tokenizer_json = read_vocabulary(file).decode()
    encoder = WordEncoder(tokenizer_json, end_id=70_000)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encoder.by_words == (file == queries.STORE_TOKENIZER)

    text_strategy = (
        TRICKY_TEXT
        | st.text()
        | st.text(st.characters(max_codepoint=0x460))
        | st.sampled_from(EDGE_CASE_TEXTS[1:])
    )

    @given(st.lists(text_strategy, min_size=1, max_size=4))
    @settings(max_examples=500, deadline=None)
    def assert_ids_match(texts):
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 70_000]
            for text in texts
        ]
        assert [
            np.frombuffer(ids, "<u4").tolist()
            for ids in encoder.encode(pa.array(["cut", *texts])[1:])
        ] == expected

    assert_ids_match()


@pytest.fixture
def store(spark, tmp_path, stored_ids):
    rows = make_edge_case_documents(generate_prose(3, 200))
    store_dir = tmp_path / "a store"
    docs_df = with_conflicting_columns(documents(spark, rows[::-1]))
    write_token_files(docs_df, str(store_dir), queries.STORE_TOKENIZER, queries.END_ID)
    return store_dir, sorted(
        rows, key=lambda row: (row[0] is None, row[0], len(stored_ids(row[1])))
    )


def test_store_contains_all_documents_in_order_as_standard_zstd(
    spark, store, stored_ids
):
    store_dir, rows = store
    ids_per_doc = [stored_ids(text) for _, text in rows]
    starts = accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (row[0], start, len(ids), np.array(ids, "<u4").tobytes())
        for row, start, ids in zip(rows, starts, ids_per_doc)
    ]
    assert as_multiset(
        read_token_documents(read_token_index(spark, str(store_dir)))
    ) == as_multiset(expected)

    compressed = io.BytesIO(
        b"".join(path.read_bytes() for path in sorted(store_dir.glob("*.zst")))
    )
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, "<u2").tolist() == [
        token for ids in ids_per_doc for token in ids
    ]
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, rows),
            str(store_dir),
            queries.STORE_TOKENIZER,
            queries.END_ID,
        )


def test_corrupted_frame_raises_only_when_read(spark, store):
    store_dir, rows = store
    index_df = read_token_index(spark, str(store_dir))
    target_entry = index_df.filter("doc_id = 6").first()
    path = store_dir / Path(target_entry.path).name
    content = bytearray(path.read_bytes())
    content[target_entry.offset + target_entry.frame_bytes - 3] ^= 1
    path.write_bytes(content)
    assert (
        read_token_documents(index_df.filter("NOT doc_id <=> 6")).count()
        == len(rows) - 1
    )
    with pytest.raises(PythonException, match="is damaged"):
        read_token_documents(index_df).collect()
    path.write_bytes(content[:-1])
    with pytest.raises(PythonException, match="seek table"):
        index_df.collect()


def test_stored_sample_ids_match_tokenizer(spark, sample_dir, stored_ids):
    expected, start = [], 0
    for row in sorted(
        table_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array(stored_ids(row["text"]), "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert as_multiset(
        queries.run_token_store_round_trip(spark, sample_dir)
    ) == as_multiset(expected)
