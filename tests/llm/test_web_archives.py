"""Test writing ZIP-packaged web archives, and reading archives written by this library or third-party tools."""

import gzip
import hashlib
import io
import json
import zipfile
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from ringtally.llm import queries
from ringtally.llm.archive_reader import list_members, read_index, read_records
from ringtally.llm.archive_writer import write_archives
from ringtally.llm.zip_directory import BadArchiveError, read_members
from ringtally.task_files import open_random_access
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    as_multiset,
    query_corpus,
    generate_prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.tables import assert_same_rows

PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2024, 1, 15, 12)


def test_edge_case_page_round_trip_matches_specification(spark, tmp_path):
    payloads = [
        *EDGE_CASE_TEXTS,
        "x" * 99,
        "x" * 100,
        "é" * 50,
        "a\r\n\r\nWARC/1.1\r\n" * 9,
        generate_prose(1, 200_000),
    ]
    urls = [
        None,
        "",
        "http://example.com/a b\r\nWARC-Type: x",
        "https://www.example.org:8080/é?q=1#part",
        "//[odd",
    ]
    pages = [
        {"page_id": 500 - i, "url": urls[i % len(urls)], "html": html}
        for i, html in enumerate(payloads * 2 + ["hot " * 30] * 900)
    ]
    data_dir = write_corpus(tmp_path, pages=[*pages, pages[-1], pages[-2]])
    expected = query_corpus(data_dir, queries.specification("archive_round_trip"))
    assert set(expected["record_type"].to_pylist()) == {"response", "revisit"}
    assert_same_rows(queries.run_archive_round_trip(spark, data_dir), expected)


def test_archives_are_valid_zip_files_and_revisit_records_have_no_payload(
    spark, tmp_path
):
    html = generate_prose(1, 100)
    pages_df = spark.createDataFrame(
        [(7, "http://b.example/", html), (None, "http://a.example/", html)],
        PAGES_SCHEMA,
    )
    assert (
        write_archives(
            with_conflicting_columns(pages_df).coalesce(1), str(tmp_path), CAPTURED_AT
        )
        == 2
    )
    (path,) = tmp_path.iterdir()
    with zipfile.ZipFile(path) as archive:
        assert archive.testzip() is None
        for resource in json.loads(archive.read("datapackage.json"))["resources"]:
            assert (
                resource["hash"]
                == "sha256:"
                + hashlib.sha256(archive.read(resource["path"])).hexdigest()
            )
        assert (
            gzip.decompress(archive.read("archive/data.warc.gz")).count(html.encode())
            == 1
        )
        assert archive.read("indexes/index.cdxj").startswith(
            b"example,a)/ 20240115120000 {"
        )
    records_df = read_records(read_index(list_members(spark, str(tmp_path))))
    expected = [("7", "response", html.encode()), (None, "revisit", b"")]
    assert as_multiset(
        records_df.select("page_id", "record_type", "payload")
    ) == as_multiset(expected)


def write_third_party_archive(
    path,
    page_ids,
    index_name,
    index_method=zipfile.ZIP_STORED,
    warc_method=zipfile.ZIP_STORED,
):
    """Write a third-party-style archive: two plain WARC files of resource records and a misleading ZIP comment."""
    index_lines = ["!meta 0 {}"]
    warc_files = {"one.warc": b"", "zwö.warc": b""}
    for page_id in page_ids:
        name = list(warc_files)[page_id % 2]
        body = b"page %d" % page_id
        record = (
            b"WARC/1.0\r\nwarc-type:\r\n resource\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
            % (len(body), body)
        )
        entry = dict(
            url=f"http://example.com/{page_id}",
            filename=name,
            offset=len(warc_files[name]),
            length=len(record),
        )
        index_lines.append(f"com,example)/{page_id} 20240115120000 {json.dumps(entry)}")
        warc_files[name] += record
    compress = gzip.compress if index_name.endswith(".gz") else bytes
    with zipfile.ZipFile(path, "w") as archive:
        archive.comment = b"PK\x05\x06 is what an end record starts with"
        archive.writestr(
            f"indexes/{index_name}",
            b"".join(compress(f"{line}\n".encode()) for line in index_lines),
            index_method,
        )
        for name, content in warc_files.items():
            archive.writestr(f"archive/{name}", content, warc_method)


@pytest.mark.parametrize("split_bytes", [11, 300])
def test_all_index_formats_return_each_record_once(spark, tmp_path, split_bytes):
    write_third_party_archive(tmp_path / "plain 100%.wacz", range(20), "index.cdxj")
    write_third_party_archive(tmp_path / "gzipped.wacz", range(20, 30), "index.cdx.gz")
    write_third_party_archive(
        tmp_path / "deflated.zip", range(30, 40), "index.cdx", zipfile.ZIP_DEFLATED
    )
    records_df = read_records(
        read_index(list_members(spark, str(tmp_path)), split_bytes), split_bytes
    )
    assert as_multiset(records_df.select("record_type", "payload")) == as_multiset(
        ("resource", b"page %d" % n) for n in range(40)
    )


def test_reads_only_requested_records(spark, tmp_path):
    write_third_party_archive(path := tmp_path / "damaged.wacz", range(4), "index.cdxj")
    path.write_bytes(path.read_bytes().replace(b"WARC/1.0", b"XXXX/1.0", 1))
    index_df = read_index(list_members(spark, str(tmp_path)))
    assert [
        row.payload for row in read_records(index_df.filter("url LIKE '%/2'")).collect()
    ] == [b"page 2"]
    with pytest.raises(
        PySparkException, match="damaged.wacz: the index does not point"
    ):
        read_records(index_df).collect()


def test_raises_on_deflated_warc_or_missing_index(spark, tmp_path):
    write_third_party_archive(
        tmp_path / "a.wacz", range(2), "index.cdxj", warc_method=zipfile.ZIP_DEFLATED
    )
    with pytest.raises(PySparkException, match="no stored WARC file"):
        read_index(list_members(spark, str(tmp_path))).collect()
    write_third_party_archive(tmp_path / "a.wacz", range(2), "notes.txt")
    with pytest.raises(BadArchiveError, match="no CDXJ index"):
        read_index(list_members(spark, str(tmp_path)))


def test_reads_members_at_offsets_beyond_four_gigabytes(tmp_path):
    # The file is sparse, so the first five gigabytes use no disk space.
    with open(path := tmp_path / "sparse.zip", "wb") as stream:
        stream.seek(5 << 30)
        with zipfile.ZipFile(stream, "w") as archive:
            archive.writestr("far", b"content")
    with open_random_access(str(path)) as file:
        (member,) = read_members(file)
        assert member.offset > 5 << 30
        assert file.read_at(member.stored_bytes, member.offset) == b"content"


@pytest.mark.parametrize("limit", [0, 40, zipfile.ZIP64_LIMIT])
def test_reads_sizes_and_offsets_from_zip_and_zip64_directories(monkeypatch, limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    contents = {"empty": b"", "long": b"x" * 100, "é": b"short"}
    with zipfile.ZipFile(stream := io.BytesIO(), "w") as archive:
        for name, content in contents.items():
            archive.writestr(name, content)
    file = pa.BufferReader(stream.getvalue())
    assert {
        member.name: file.read_at(member.stored_bytes, member.offset)
        for member in read_members(file)
    } == contents
    for invalid_bytes in (
        b"",
        b"no archive",
        stream.getvalue()[:-1],
        stream.getvalue()[1:],
    ):
        with pytest.raises(BadArchiveError):
            list(read_members(pa.BufferReader(invalid_bytes)))
