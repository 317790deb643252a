"""Directory layouts for parsing the cap and period from an edge file's path."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Limit to nine digits to avoid overflowing a 32-bit int.
_NUMBER = "([0-9]{1,9})"


@dataclass(frozen=True)
class Layout:
    """A ``pattern`` for a file's parent directories, with a ``#`` placeholder for each of the ``fields``."""

    pattern: str
    fields: tuple[str, ...]

    def parse(self, path_col: str) -> dict[str, Column]:
        """Extract the fields from a path column. All are null on a mismatch, and ``hour`` is null for daily paths."""
        pattern = self.pattern.replace("#", _NUMBER) + r"/[^/]+\z"
        capture_groups = enumerate(self.fields, 1)
        return {
            field: F.regexp_extract(path_col, pattern, group).try_cast("int")
            for group, field in capture_groups
        }


ARCHIVE_LAYOUT = Layout(
    "maxtorrents#/#/#(?:/#)?", ("max_torrents", "month", "day", "hour")
)
TREE_LAYOUT = Layout(
    "(?:max_torrents=#/)?year=#/month=#/day=#(?:/hour=#)?",
    ("max_torrents", "year", "month", "day", "hour"),
)
