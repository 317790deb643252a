"""Read and write WARC archives whose records are compressed individually with a shared Zstandard dictionary.

Per-record compression allows random access by offset, but cannot exploit redundancy across pages. A dictionary
trained on the records recovers most of the lost compression. Each file embeds the dictionary in a leading skippable
frame, so it is self-contained.
"""

import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote, urlsplit

import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swarmlens.functions.sampling import uniform
from swarmlens.llm.batches import map_rows
from swarmlens.llm.corpus import (
    join_lookup,
    materialize_with_size,
    null_to_empty,
    read_table,
    sample_by_bytes,
)
from swarmlens.llm.warc_format import (
    CAPTURE_SCHEMA,
    Capture,
    build_dictionary_frame,
    build_warcinfo_record,
    build_page_record,
    read_captures,
    read_dictionary_frame,
)
from swarmlens.sources.files import Location
from swarmlens.workspace import default_partition_count

# Maps the Hadoop URI schemes that tasks can access to their PyArrow equivalents.
_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "viewfs": "viewfs",
    "s3": "s3",
    "s3a": "s3",
    "s3n": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}
_HEADER_BYTES = 512
# Approximate minimum number of samples that the Zstandard dictionary trainer accepts.
_MIN_SAMPLES = 32
_WRITE_BUFFER_BYTES = 2**20


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    sample_bytes: int = 12 * 2**20,
    dictionary_bytes: int = 110 * 2**10,
    level: int = 6,
    file_bytes: int = 2**30,
) -> DataFrame:
    """Write each ``page_id, url, html`` row to an archive in ``folder`` and return the record index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ID is written as a
    response and the others as revisit records. The dictionary is trained on ``sample_bytes`` of records. Pages of any
    size can be sampled, with very large ones truncated to leave room for a few dozen others.

    Each task writes its own ``.warc.zst`` files, rolling over at about ``file_bytes``. ``folder`` is resolved like any
    Spark path, so a path without a scheme uses the default file system. Storage that PyArrow can't access is rejected.

    The index (``page_id, file, offset, length``) is written to ``index.parquet``, which must not already exist. Writing
    it commits the archive: each task attempt uses unique file names, and only files from successful attempts are
    indexed. A lost executor leaves orphaned files that the index does not list.

    A null ``html`` becomes an empty payload, and archived pages are never truncated. A missing ``url`` becomes
    ``about:blank``, and invalid URI characters are percent-encoded. A page without an ID is never a revisit target.
    Rows that tie for the largest ID are all responses, empty input produces no archive files, and other columns are
    ignored.
    """
    date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    folder = _resolve_folder(pages.sparkSession, folder, create=True)
    pages = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        null_to_empty("html").cast("binary").alias("payload"),
    )
    dictionary = _train_dictionary(pages, date, sample_bytes, dictionary_bytes)
    write_partition = partial(_write_files, folder, dictionary, date, level, file_bytes)
    records = _mark_duplicate_payloads(pages, min_revisit_bytes)
    index = map_rows(
        records,
        write_partition,
        "page_id bigint, file string, offset bigint, length bigint",
    )
    index.write.parquet(f"{folder}/index.parquet")
    return read_table(pages.sparkSession, folder, "index")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read every :class:`Capture` from the indexed files. Files are streamed, and a corrupt file fails the job."""
    folder = _resolve_folder(spark, folder)
    files = (
        read_table(spark, folder, "index")
        .groupBy("file")
        .count()
        .repartition(default_partition_count(spark))
    )
    return map_rows(files, partial(_read_files, folder), CAPTURE_SCHEMA)


def read_record(
    spark: SparkSession, folder: str, file: str, offset: int, length: int
) -> Capture:
    """Fetch the record for one index entry, reading only that record and the dictionary."""
    filesystem, root = _get_filesystem(_resolve_folder(spark, folder))
    with filesystem.open_input_file(f"{root}/{file}") as archive:
        decompressor = read_dictionary_frame(archive)
        return next(read_captures(archive.read_at(length, offset), decompressor))


def _mark_duplicate_payloads(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Link each duplicate page to its ``original``. Uses SHA-256, since SHA-1 is vulnerable to collision attacks."""
    pages = pages.withColumn("content", F.unhex(F.sha2("payload", 256)))
    duplicates = materialize_with_size(
        pages.filter(F.length("payload") >= min_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1 AND original.page_id IS NOT NULL")
    )
    joined = join_lookup(
        pages, duplicates.rows, duplicates.metrics["bytes"], ["content"], "left"
    )
    return joined.selectExpr(
        "page_id",
        "url",
        "payload",
        "if(page_id <=> original.page_id, NULL, original) original",
    )


def _train_dictionary(
    pages: DataFrame, date: str, sample_bytes: int, dictionary_bytes: int
) -> bytes:
    truncated_pages = pages.withColumn(
        "payload", F.substring("payload", 1, sample_bytes // _MIN_SAMPLES)
    )
    record_size = (
        F.length("payload") + F.octet_length(null_to_empty("url")) + _HEADER_BYTES
    )
    sample = sample_by_bytes(
        truncated_pages, uniform("page_id", "url", "payload"), record_size, sample_bytes
    )
    records = [
        build_warcinfo_record("sample", date),
        *(build_page_record(page.asDict(), date) for page in sample),
    ]
    records *= -(-_MIN_SAMPLES // len(records))
    return zstandard.train_dictionary(dictionary_bytes, records, k=1024, d=8).as_bytes()


def _write_files(
    folder: str,
    dictionary: bytes,
    date: str,
    level: int,
    file_bytes: int,
    pages: Iterator[dict],
) -> Iterator[tuple]:
    filesystem, root = _get_filesystem(folder)
    compressor = zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    for first_page in pages:
        name = f"pages-{uuid.uuid4().hex}.warc.zst"
        with filesystem.open_output_stream(
            f"{root}/{name}", compression=None, buffer_size=_WRITE_BUFFER_BYTES
        ) as archive:
            offset = archive.write(
                build_dictionary_frame(dictionary)
                + compressor.compress(build_warcinfo_record(name, date))
            )
            for page in chain([first_page], pages):
                length = archive.write(
                    compressor.compress(build_page_record(page, date))
                )
                yield page["page_id"], name, offset, length
                offset += length
                if offset >= file_bytes:
                    break


def _read_files(folder: str, files: Iterator[dict]) -> Iterator[Capture]:
    filesystem, root = _get_filesystem(folder)
    for entry in files:
        n_records = 0
        with filesystem.open_input_stream(
            f"{root}/{entry['file']}", compression=None
        ) as archive:
            for capture in read_captures(archive, read_dictionary_frame(archive)):
                n_records += 1
                yield capture
        if n_records != entry["count"]:
            raise ValueError(
                f"{entry['file']} holds {n_records} of its {entry['count']} records"
            )


def _resolve_folder(spark: SparkSession, folder: str, create: bool = False) -> str:
    """Return the fully qualified folder path. Validating it on the driver fails fast instead of in every task."""
    if urlsplit(folder).scheme:
        _to_arrow_uri(folder)
    location = Location(spark, folder)
    if create:
        location.make_folder()
    _get_filesystem(resolved := location.resolved())
    return resolved


def _to_arrow_uri(folder: str) -> str:
    """Convert a Hadoop path to a PyArrow URI. PyArrow expects percent-encoding, which Hadoop paths don't use."""
    scheme, _, path = folder.partition(":")
    if scheme not in _SCHEMES:
        raise ValueError(
            f"tasks can't reach {folder}; the schemes for archives are {', '.join(_SCHEMES)}"
        )
    return f"{_SCHEMES[scheme]}:{quote(path, safe='/:@')}"


def _get_filesystem(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(_to_arrow_uri(folder))
