"""Tests for WARC archives: lossless round trips, file layout and corruption handling. All pages are synthetic."""

import base64
import hashlib
import random
import shutil
import struct

import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException

from swarmlens.llm import corpus, warc
from swarmlens.llm.queries import warc_round_trip
from swarmlens.llm.warc import read_archives, read_record, write_archives
from tests.llm.made_up_text import generate_prose, with_clashing_columns
from tests.made_up import make_dataframe
from tests.support import rows, require_sample_folder

PAGES_SCHEMA = "page_id bigint, url string, html string"
BOILERPLATE = "".join(
    f'<li><a href="/{word}">{word}</a></li>'
    for word in generate_prose(random.Random(0), 60).split()
)


def sha1(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    rng = random.Random(1)
    folder = tmp_path_factory.mktemp("site") / "an archive"
    pages = [
        (
            page_id,
            f"http://example.com/{page_id}",
            BOILERPLATE + generate_prose(rng, 40),
        )
        for page_id in range(300)
    ]
    index_df = write_archives(
        make_dataframe(spark, PAGES_SCHEMA, pages).coalesce(2),
        str(folder),
        dictionary_bytes=8000,
        file_bytes=30_000,
    )
    return folder, pages, rows(index_df)


@pytest.mark.parametrize(
    "min_bytes, broadcast_bytes", [(0, corpus.BROADCAST_BYTES), (3, -1)]
)
def test_edge_case_pages_round_trip_and_deduplicate_to_largest_id(
    spark, tmp_path, monkeypatch, min_bytes, broadcast_bytes
):
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", broadcast_bytes)
    injection_payload = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00\U0001f30d"
    pages = [
        (None, "http://example.com/", "é!"),
        (1, None, None),
        (2, "http://example.com/a b\r\nWARC-Type: revisit", ""),
        (3, "", "é!"),
        (4, "http://example.com/ü", injection_payload),
        (5, "http://example.com/", "long " * 1_000_000),
        (7, "http://example.com/", "é!"),
        (7, "http://example.com/", "é!"),
    ]
    refers_to = {None: 7, 3: 7, 1: None if min_bytes else 2}
    write_archives(
        with_clashing_columns(make_dataframe(spark, PAGES_SCHEMA, pages)),
        str(tmp_path),
        min_revisit_bytes=min_bytes,
    )
    captures = rows(read_archives(spark, str(tmp_path)))
    for (page_id, _, html), capture in zip(pages, captures, strict=True):
        payload = (html or "").encode()
        original_id = refers_to.get(page_id)
        assert capture[:5] == (
            page_id,
            len(payload),
            sha1(html),
            "revisit" if original_id else "response",
            original_id,
        )
        assert capture[6] == (None if original_id else payload)
    assert [capture[5] for capture in captures[1:3]] == [
        "about:blank",
        "http://example.com/a%20b%0D%0AWARC-Type:%20revisit",
    ]


def test_each_file_starts_with_dictionary_and_has_one_frame_per_record(site):
    folder, pages, index = site
    assert len({file for _, file, _, _ in index}) > 2
    size_without_dictionary = 0
    for page_id, file, offset, length in index:
        content = (folder / file).read_bytes()
        magic, size = struct.unpack("<II", content[:8])
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + size])
        )
        frame = content[offset : offset + length]
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            frame, allow_extra_data=False
        )
        assert (
            magic == 0x184D2A5D
            and zstandard.get_frame_parameters(frame).dict_id
            == dictionary.dict_id()
            != 0
        )
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(
            pages[page_id][2].encode() + b"\r\n\r\n"
        )
        size_without_dictionary += len(zstandard.compress(record, 6))
    assert (
        sum(path.stat().st_size for path in folder.glob("*.warc.zst"))
        < size_without_dictionary / 2
    )


def test_reads_record_by_index_entry(spark, site):
    folder, pages, index = site
    assert (
        read_record(spark, str(folder), *index[123][1:]).payload
        == pages[123][2].encode()
    )


def test_read_ignores_orphan_files_and_raises_on_truncated_file(spark, site, tmp_path):
    folder, pages, index = site
    archive_copy = shutil.copytree(folder, tmp_path / "copy")
    _, file, offset, length = index[50]
    shutil.copy(archive_copy / file, archive_copy / "pages-of-a-lost-executor.warc.zst")
    assert read_archives(spark, str(archive_copy)).count() == len(pages)
    (archive_copy / file).write_bytes(
        (archive_copy / file).read_bytes()[: offset + length // 2]
    )
    with pytest.raises(PythonException, match="records|cut off"):
        read_archives(spark, str(archive_copy)).count()


def test_existing_archive_is_not_overwritten(spark, site):
    with pytest.raises(AnalysisException, match="already exists"):
        write_archives(make_dataframe(spark, PAGES_SCHEMA, site[1][:1]), str(site[0]))


def test_dictionary_training_includes_large_pages(spark, tmp_path):
    rng = random.Random(2)
    shared_prefix = generate_prose(rng, 12_000)
    pages = [
        (page_id, "http://example.com/", shared_prefix + generate_prose(rng, 50))
        for page_id in range(40)
    ]
    index_df = write_archives(
        make_dataframe(spark, PAGES_SCHEMA, pages).coalesce(1), str(tmp_path)
    )
    assert (
        max(row.length for row in index_df.collect())
        < len(zstandard.compress(shared_prefix.encode(), 6)) / 4
    )


def test_path_without_scheme_resolves_to_default_file_system(spark, tmp_path):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    original_fs = hadoop_conf.get("fs.defaultFS")
    hadoop_conf.set("fs.viewfs.mounttable.cluster.link./archives", tmp_path.as_uri())
    hadoop_conf.set("fs.defaultFS", "viewfs://cluster")
    try:
        assert (
            warc._resolve_folder(spark, "/archives/first", create=True)
            == f"file:{tmp_path}/first"
        )
    finally:
        hadoop_conf.set("fs.defaultFS", original_fs)
    write_archives(
        make_dataframe(spark, PAGES_SCHEMA, [(1, "http://example.com/", "text")]),
        "viewfs://cluster/archives/second",
    )
    assert read_archives(spark, f"{tmp_path}/second").first().payload == b"text"


def test_uri_schemes_are_mapped_to_arrow_or_fail_fast(spark):
    assert warc._to_arrow_uri("s3a://bucket/a b%") == "s3://bucket/a%20b%25"
    with pytest.raises(ValueError, match="can't reach ftp"):
        write_archives(
            make_dataframe(spark, PAGES_SCHEMA, []), "ftp://example.com/archive"
        )


def test_sample_data_round_trips(spark):
    folder = require_sample_folder("sf0.01")
    pages = rows(
        spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "html")
    )
    response_id_by_html = {html: page_id for page_id, html in pages}
    expected = [
        (
            page_id,
            len(html.encode()),
            sha1(html),
            *(
                ("response", None)
                if response_id == page_id
                else ("revisit", response_id)
            ),
        )
        for page_id, html, response_id in (
            (*page, response_id_by_html[page[1]]) for page in pages
        )
    ]
    assert rows(warc_round_trip(spark, folder)) == expected


def test_empty_input_writes_no_archive_files(spark, tmp_path):
    assert (
        write_archives(make_dataframe(spark, PAGES_SCHEMA, []), str(tmp_path)).collect()
        == []
    )
    assert (
        read_archives(spark, str(tmp_path)).collect()
        == []
        == list(tmp_path.glob("*.zst"))
    )
