"""File-level change detection for incremental table reads."""

import re
import zlib
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maps each modification time to a digest of the paths and sizes of the files written then. JSON-serializable.
Listing = dict[str, int]


def read_changed_files(
    df: DataFrame, previous_listing: Listing
) -> tuple[DataFrame, Listing]:
    """Return the rows of files added or modified since ``previous_listing``, along with the current listing.

    Other files aren't opened. A file moved into the table counts as new even if its modification time is old. All
    rows are returned if ``df`` isn't file-based or its logical plan has changed.
    """
    try:
        modified_at = df.metadataColumn("_metadata")["file_modification_time"]
    except AnalysisException:
        return df, {}
    listing = _build_file_listing(df)
    changed_mtimes = ", ".join(
        mtime
        for mtime, digest in listing.items()
        if previous_listing.get(mtime) != digest
    )
    with_mtime = df.withColumn("_written", F.unix_millis(modified_at))
    return (
        with_mtime.filter(
            f"_written IN ({changed_mtimes})" if changed_mtimes else "false"
        ).drop("_written"),
        listing,
    )


def _build_file_listing(df: DataFrame) -> Listing:
    paths = [
        re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", unquote(uri)) for uri in df.inputFiles()
    ]
    if not paths:
        return {}
    plan_hash = zlib.crc32(
        re.sub(r"#\d+", "", df._jdf.queryExecution().analyzed().toString()).encode()
    )
    files = df.sparkSession.read.format("binaryFile").load(paths)
    by_mtime = files.groupBy(F.unix_millis("modificationTime").cast("string"))
    return dict(
        by_mtime.agg(
            F.bit_xor(F.xxhash64("path", "length", F.lit(plan_hash)))
        ).collect()
    )
