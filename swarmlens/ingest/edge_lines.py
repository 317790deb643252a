"""Parse unvalidated edge files, quarantine invalid lines, and load or merge the resulting graphs."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swarmlens.functions.text import (
    split_leading_fields,
    parse_id,
    parse_weight,
    unescape,
)
from swarmlens.sources.edge_files import read_lines

ID_PARSERS = {"bigint": parse_id, "string": lambda field: field, "escaped": unescape}


class InvalidEdgeLine(ValueError):
    """Raised when a line in an edge file can't be parsed."""


def parse_edge_lines(lines: DataFrame, ids: str = "bigint") -> DataFrame:
    """Parse ``line`` into ``src, dst, weight`` in a batch or streaming DataFrame, with a ``reason`` for invalid lines.

    Fields after the third are ignored. Set ``ids`` to ``bigint`` for AS graphs, ``string`` for raw text, or
    ``escaped`` for text written by this library, in which tabs and line breaks are percent-encoded.
    """
    if ids not in ID_PARSERS:
        raise ValueError(f"ids must be one of {list(ID_PARSERS)}, not {ids!r}")
    # The explode blocks predicate pushdown below the split, which would re-evaluate the split for each field.
    tokenized = lines.withColumn(
        "_fields", F.explode(F.array(split_leading_fields(F.col("line"), 3)))
    )
    edge_struct = F.struct(
        ID_PARSERS[ids](F.get("_fields", 0)).alias("src"),
        ID_PARSERS[ids](F.get("_fields", 1)).alias("dst"),
        parse_weight(F.get("_fields", 2)).alias("weight"),
    )
    reason = F.expr("""CASE
            WHEN size(_fields) < 3 THEN 'too_few_fields'
            WHEN src IS NULL THEN 'bad_src'
            WHEN dst IS NULL THEN 'bad_dst'
            WHEN weight IS NULL THEN 'bad_weight'
        END""")
    return (
        tokenized.select("*", F.inline(F.array(edge_struct)))
        .withColumn("reason", reason)
        .drop("_fields")
    )


def filter_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the edges from successfully parsed lines."""
    return parsed.filter(F.col("reason").isNull()).drop("line", "reason")


def filter_invalid_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that failed to parse, with their original text and rejection ``reason``."""
    return parsed.filter(F.col("reason").isNotNull()).drop("src", "dst", "weight")


def validate_lines(parsed: DataFrame) -> None:
    """Raise :class:`InvalidEdgeLine` if any line failed to parse."""
    if invalid_row := filter_invalid_lines(parsed).first():
        raise InvalidEdgeLine(f"invalid edge line: {invalid_row.asDict()}")


def quarantine(rejected: DataFrame, out: str) -> DataFrame:
    """Write each distinct rejected row with its occurrence count in ``copies``, and return the stored table."""
    rejected_counts = rejected.groupBy(*rejected.columns).agg(
        F.count("*").alias("copies")
    )
    rejected_counts.write.parquet(str(out))
    return rejected.sparkSession.read.schema(rejected_counts.schema).parquet(str(out))


@dataclass(frozen=True)
class PropertyGraph:
    """Holds the loaded ``edges``, preserving direction, duplicates and self-loops, and the ``rejected`` lines."""

    edges: DataFrame
    rejected: DataFrame

    @property
    def vertices(self) -> DataFrame:
        """Return ``id, attr`` for each distinct endpoint, with the default attribute 1."""
        return self.vertices_with_edge_counts().select("id", "attr")

    def vertices_with_edge_counts(self) -> DataFrame:
        """Return ``id, attr, out_edges, in_edges`` for each vertex. A self-loop counts in both directions."""
        endpoints = self.edges.select(
            F.posexplode(F.array("src", "dst")).alias("end", "id")
        )
        return endpoints.groupBy("id").agg(
            F.lit(1).alias("attr"),
            F.count_if(F.col("end") == 0).alias("out_edges"),
            F.count_if(F.col("end") == 1).alias("in_edges"),
        )


def load_graph(
    spark: SparkSession,
    source: str | DataFrame,
    *,
    strict: bool = True,
    ids: str = "bigint",
) -> PropertyGraph:
    """Load a graph from a path to edge files or a DataFrame of their lines.

    In ``strict`` mode an invalid line raises :class:`InvalidEdgeLine`; otherwise it is returned in ``rejected``.
    """
    parsed = parse_edge_lines(
        source if isinstance(source, DataFrame) else read_lines(spark, source), ids
    )
    if strict:
        validate_lines(parsed)
    return PropertyGraph(
        filter_valid_lines(parsed).select("src", "dst", "weight"),
        filter_invalid_lines(parsed),
    )


def to_undirected(edges: DataFrame) -> DataFrame:
    """Normalize each edge so that ``src < dst``, and drop self-loops."""
    return edges.filter("src <> dst").withColumns(
        {"src": F.least("src", "dst"), "dst": F.greatest("src", "dst")}
    )


def merge_edges(*edge_lists: DataFrame) -> DataFrame:
    """Merge edge lists into one undirected ``src, dst, weight`` graph, summing the weights of each vertex pair."""
    edges = reduce(
        DataFrame.union, (edges.select("src", "dst", "weight") for edges in edge_lists)
    )
    return (
        to_undirected(edges).groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    )


def merge_edge_files(lines: DataFrame) -> DataFrame:
    """Merge ``path, line`` rows like :func:`merge_edges`, adding each edge's source ``lines`` and ``files`` counts."""
    per_file = (
        to_undirected(filter_valid_lines(parse_edge_lines(lines)))
        .groupBy("src", "dst", "path")
        .agg(F.sum("weight").alias("weight"), F.count("*").alias("lines"))
    )
    return per_file.groupBy("src", "dst").agg(
        F.sum("weight").alias("weight"),
        F.sum("lines").alias("lines"),
        F.count("*").alias("files"),
    )


def build_traffic_graph(lines: DataFrame) -> DataFrame:
    """Merge the valid lines with a positive weight into an undirected traffic graph."""
    return merge_edges(filter_valid_lines(parse_edge_lines(lines)).filter("weight > 0"))
