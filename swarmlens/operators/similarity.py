"""Set similarity joins that avoid comparing every pair of sets with a common element.

Both joins take ``members`` with one row per ``owner`` (the set ID) and ``element``. They return ``src, dst, common,
jaccard`` for owner pairs with at least ``min_common`` common elements and a Jaccard index of at least ``min_jaccard``.
Full sets are never collected into arrays, so they can be of any size.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swarmlens.operators.joins import attach
from swarmlens.operators.pairs import BLOCK_SIZE, generate_pairs
from swarmlens.operators.ranking import with_row_number, top_k
from swarmlens.workspace import (
    materialize,
    write_scratch_table,
    default_partition_count,
)

# Prevents floating-point error from excluding values that exactly meet an integer bound.
_FLOAT_TOLERANCE = 1e-9
_PAIR_COLUMNS = ("src", "dst", "src_size", "dst_size")
# Maximum number of sets in a band for which a single task can cheaply generate all pairs.
_SMALL_BAND = 2048
# A frequent-items sketch tracking 1,000 items never misses an item whose share of the rows exceeds this.
_OVERLOOKED_SHARE = 1 / 256


def similar_sets(
    members: DataFrame, owner: str, element: str, min_common: int, min_jaccard: float
) -> DataFrame:
    """Find all similar pairs using prefix and positional filtering (Xiao et al., WWW 2008).

    Each set is sorted by ascending element frequency. If a match must share t of a set's n elements, it shares one
    of the first n - t + 1. Only this prefix generates candidates, which excludes the most frequent elements. The
    smaller set of a pair must share a larger fraction of its elements, so its prefix is even shorter.
    """
    sets = _with_set_statistics(members, owner, element, min_common)
    ranked = with_row_number(sets, ["owner"], ["popularity", "element"]).withColumn(
        "left", F.expr("size - position + 1")
    )
    num_blocks = F.ceil(F.col("popularity") / BLOCK_SIZE).cast("int")

    def select_prefixes(
        side: str, min_overlap_ratio: float, block: Column
    ) -> DataFrame:
        prefixes = ranked.filter(
            F.col("left")
            >= F.greatest(
                F.lit(min_common), F.col("size") * min_overlap_ratio - _FLOAT_TOLERANCE
            )
        )
        salted = prefixes.select(
            "element", block.alias("block"), "owner", "size", "left"
        )
        repartitioned = salted.repartition(
            default_partition_count(members.sparkSession), "element", "block"
        )
        return repartitioned.toDF(
            "element", "block", side, f"{side}_size", f"{side}_left"
        )

    # Salt the join: hash each element's larger sets into blocks and replicate its smaller sets to every block.
    smaller_prefixes = select_prefixes(
        "src",
        2 * min_jaccard / (1 + min_jaccard),
        F.explode(F.sequence(F.lit(0), num_blocks - 1)),
    )
    larger_prefixes = select_prefixes(
        "dst", min_jaccard, F.pmod(F.hash("owner"), num_blocks)
    )
    candidates = (
        smaller_prefixes.join(larger_prefixes, ["element", "block"])
        .filter("src_size < dst_size OR src_size = dst_size AND src < dst")
        .filter(
            _meets_thresholds(F.least("src_left", "dst_left"), min_common, min_jaccard)
        )
    )
    return _verify_candidates(
        materialize(candidates.select(*_PAIR_COLUMNS).distinct()),
        sets,
        min_common,
        min_jaccard,
    )


def probably_similar_sets(
    members: DataFrame,
    owner: str,
    element: str,
    min_common: int,
    min_jaccard: float,
    miss_rate: float = 0.02,
) -> DataFrame:
    """Find similar pairs using banded signatures, with a false negative probability of at most ``miss_rate``.

    A set's signature is its k smallest element hashes (bottom-k MinHash), which takes one pass to compute and has
    a fixed size however large the set is. Each pair of hashes forms a band, or each single hash if one common
    element is enough. Sets that share a band are verified exactly. With two-hash bands, an element present in
    nearly all sets generates no candidates on its own.
    """
    if not (0 < min_jaccard <= 1 and miss_rate > 0):
        raise ValueError(
            "signatures need a Jaccard index above 0, and some room for misses"
        )
    width = 2 if min_common > 1 else 1
    # The count of the second most frequent element is an upper bound on the size of any two-element band.
    second_count_expr = "get(approx_top_k(xxhash64(element), 2, 1000), 1).count"
    largest_band = F.expr(
        f"greatest({second_count_expr}, count(*) * {_OVERLOOKED_SHARE}D)"
    )
    scratch_table = write_scratch_table(
        members.select(owner, element).toDF("owner", "element"),
        largest_band=largest_band,
    )
    sets = scratch_table.rows
    hashed = sets.select("owner", F.xxhash64("element").alias("mark"))
    min_hashes = top_k(
        hashed, ["owner"], ["mark"], _signature_size(width, min_jaccard, miss_rate)
    )
    sizes = (
        sets.groupBy("owner")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= min_common)
    )
    signatures = (
        min_hashes.groupBy("owner")
        .agg(F.collect_list("mark").alias("marks"))
        .join(sizes, "owner")
    )

    bands = signatures.withColumn("band", F.explode("marks"))
    if width == 2:
        bands = bands.withColumn("other", F.explode("marks")).filter("band < other")
        bands = bands.withColumn("band", F.xxhash64("band", "other"))
    candidates = _find_band_candidates(
        bands,
        are_small=width == 2 and scratch_table.metrics["largest_band"] <= _SMALL_BAND,
    )
    size_filter = _meets_thresholds(
        F.least("src_size", "dst_size"), min_common, min_jaccard
    )
    return _verify_candidates(
        candidates.filter(size_filter).select(*_PAIR_COLUMNS).distinct(),
        sets,
        min_common,
        min_jaccard,
    )


def _find_band_candidates(bands: DataFrame, are_small: bool) -> DataFrame:
    """Pair the sets that share a band, using tiles to avoid skew or a cheaper self-join if all bands are small."""
    bands = bands.select("band", "owner", "size")
    if not are_small:
        return generate_pairs(bands, ["band"], "owner", carry=["size"])
    src_bands, dst_bands = (
        bands.toDF("band", side, f"{side}_size") for side in ("src", "dst")
    )
    return src_bands.join(dst_bands.hint("merge"), "band").filter("src < dst")


def _signature_size(width: int, jaccard: float, miss_rate: float) -> int:
    """Return the smallest signature size whose miss probability is at most ``miss_rate``.

    A pair is missed if fewer than ``width`` of the elements sampled from its union are in both sets.
    """

    def miss_probability(size: int) -> float:
        return (1 - jaccard) ** size + (width > 1) * size * jaccard * (1 - jaccard) ** (
            size - 1
        )

    return next(size for size in count(width) if miss_probability(size) <= miss_rate)


def _with_set_statistics(
    members: DataFrame, owner: str, element: str, min_size: int
) -> DataFrame:
    """Return ``owner, element, size, popularity`` for sets with at least ``min_size`` elements."""
    elements = members.select(owner, element).toDF("owner", "element")
    sizes = (
        elements.groupBy("owner")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= min_size)
    )
    sets = write_scratch_table(attach(elements, sizes, ["owner"]))
    element_counts = sets.rows.groupBy("element").agg(F.count("*").alias("popularity"))
    return write_scratch_table(
        attach(sets.rows, element_counts, ["element"]), replaces=sets
    ).rows


def _jaccard(overlap: Column) -> Column:
    return overlap / (F.col("src_size") + F.col("dst_size") - overlap)


def _meets_thresholds(overlap: Column, min_common: int, min_jaccard: float) -> Column:
    return (overlap >= min_common) & (_jaccard(overlap) >= min_jaccard)


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, min_common: int, min_jaccard: float
) -> DataFrame:
    """Keep the candidate pairs whose exact overlap meets the thresholds.

    ``candidates`` must be distinct. Overlap is counted by looking up each element of the smaller set in the larger.
    """
    elements = sets.select("owner", "element")
    oriented_pairs = candidates.selectExpr(
        *_PAIR_COLUMNS,
        "if(src_size < dst_size, src, dst) AS smaller",
        "if(src_size < dst_size, dst, src) AS larger",
    )
    lookups = oriented_pairs.join(elements.toDF("smaller", "element"), "smaller")
    return (
        attach(
            lookups,
            elements.toDF("larger", "element"),
            ["larger", "element"],
            "left_semi",
        )
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.count("*").alias("common"))
        .filter(_meets_thresholds(F.col("common"), min_common, min_jaccard))
        .withColumns({"src": F.least("src", "dst"), "dst": F.greatest("src", "dst")})
        .select("src", "dst", "common", _jaccard(F.col("common")).alias("jaccard"))
    )
