"""A Merkle manifest of a dataset: a root digest covering all rows, and a compact inclusion proof for each row.

Each source has a Merkle tree over its rows, and a top-level tree combines the sources. Each level is built by a single
aggregation that pivots a parent's children into one column per slot. Concatenating the slots gives the parent's hash
input, and omitting a child's own slot gives its siblings. Group size is bounded by the fan-out, so skewed sources are
safe. Proofs are larger than most rows, so they are assembled on read and never stored or shuffled.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swarmlens.llm.corpus import read_table
from swarmlens.operators.joins import attach
from swarmlens.operators.ranking import with_row_number
from swarmlens.sources.files import Location
from swarmlens.workspace import materialize, write_scratch_table

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_EMPTY_PROOF_SQL = "CAST(array() AS array<struct<before: string, after: string>>)"


class Manifest:
    """Reader for a manifest written to ``folder`` by :func:`write_manifest`. Digests are lowercase hex SHA-256."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._about = json.loads(
            (Location(spark, folder) / "manifest.json").read_text()
        )
        self.root: str | None = self._about["root"]

    def subroots(self) -> DataFrame:
        """Return ``<group>, n_rows, subroot`` for each source."""
        source = F.when(F.col("tree") != "", F.expr("substr(tree, 2)")).alias(
            self._about["group"]
        )
        return self._table("sources").select(
            source, "n_rows", F.col("digest").alias("subroot")
        )

    def proofs(self) -> DataFrame:
        """Return ``<key>, leaf, subroot, root, proof`` for each row in the manifest.

        A ``proof`` has one step per level from the leaf to the root, holding the concatenated digests of the siblings
        ``before`` and ``after`` the node. Use :func:`compute_root_from_proof` to recompute the root from a leaf.
        """
        return self._with_proofs(self._table("leaves"))

    def verify(self, df: DataFrame) -> DataFrame:
        """Verify a copy of the dataset against the manifest. Returns :meth:`proofs` plus ``folded_root, verified``.

        ``folded_root`` is the root recomputed from a leaf's proof and the row of ``df`` with the same key, or null if
        that row is missing. For duplicate or null keys, a leaf matches an unchanged row if one exists, and otherwise
        the changed row with the smallest digest. A single copy of a duplicated row therefore verifies all of its
        leaves. See also :meth:`strangers`.
        """
        input_leaves = materialize(self._leaves_of(df).distinct())
        changed = (
            self._unlisted(input_leaves)
            .groupBy("key")
            .agg(F.min("digest").alias("changed"))
        )
        leaves = attach(
            self._table("leaves"),
            input_leaves.selectExpr("*", "true AS intact"),
            ["key", "digest"],
            "left",
        )
        matched = attach(leaves, changed, ["key"], "left").withColumn(
            "found", F.expr("if(intact, digest, changed)")
        )
        recomputed = self._with_proofs(matched, "found").withColumn(
            "folded_root", compute_root_from_proof(F.col("found"), F.col("proof"))
        )
        return recomputed.drop("found").withColumn(
            "verified", F.expr("folded_root <=> root")
        )

    def strangers(self, df: DataFrame) -> DataFrame:
        """Return ``<key>, leaf`` for rows of ``df`` that are not in the manifest because they were added or changed."""
        return self._unlisted(self._leaves_of(df)).selectExpr("key.*", "digest AS leaf")

    def _leaves_of(self, df: DataFrame) -> DataFrame:
        return df.select(
            F.struct(self._about["key"]), leaf_digest(self._about["fields"])
        ).toDF("key", "digest")

    def _unlisted(self, leaves: DataFrame) -> DataFrame:
        return attach(
            leaves,
            self._table("leaves").select("digest").distinct(),
            ["digest"],
            "left_anti",
        )

    def _with_proofs(self, leaves: DataFrame, *extra_cols: str) -> DataFrame:
        """Add proofs to ``leaves``, building them top-down so each level only carries the steps above its parent."""
        sources = self._table("sources").selectExpr(
            "tree AS source", "'' AS tree", "position", "digest AS subroot"
        )
        subroot_proofs = self._descend("trunk", sources, None).selectExpr(
            "source AS tree", "subroot", "proof"
        )
        root = F.lit(self.root).cast("string").alias("root")
        leaf_proofs = self._descend("branch", leaves, subroot_proofs)
        return leaf_proofs.select(
            "key.*",
            F.col("digest").alias("leaf"),
            "subroot",
            root,
            "proof",
            *extra_cols,
        )

    def _descend(
        self, prefix: str, leaves: DataFrame, subroot_proofs: DataFrame | None
    ) -> DataFrame:
        """Add a ``proof`` to each leaf, ending with its tree's proof from ``subroot_proofs`` if provided."""
        fanout = self._about["fanout"]
        *lower_levels, parents = (
            self._table(f"{prefix}_{level}") for level in range(self._about[prefix])
        )
        parents = (
            parents.withColumn("proof", F.expr(_EMPTY_PROOF_SQL))
            if subroot_proofs is None
            else attach(parents, subroot_proofs, ["tree"])
        )
        for nodes in [*reversed(lower_levels), leaves]:
            parents = _extend_proofs(parents, nodes, fanout)
        return parents

    def _table(self, name: str) -> DataFrame:
        return read_table(self._spark, self._folder, name)


def write_manifest(
    df: DataFrame,
    folder: str,
    *,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    key_col: str = "doc_id",
    group_col: str = "source",
    fanout: int = 16,
) -> Manifest:
    """Write Merkle trees over the ``fields`` of ``df`` to a new ``folder``. ``manifest.json`` is written last.

    Leaves are grouped by ``group_col`` and sorted by ``key_col``. Every ``fanout`` consecutive digests are concatenated
    and hashed into a parent until one node remains; the last parent may have fewer children. The groups' subroots,
    sorted bytewise by group name, are combined the same way. The root is independent of row order and partitioning.

    Null and the empty string hash differently in every field, and strings are never truncated. The null group and
    null keys sort first, ties on the key are broken by digest, and duplicate rows produce duplicate leaves. Empty
    input produces no leaves and no root. Other columns are ignored.
    """
    if fanout < 2:
        raise ValueError("a parent needs room for two children")
    spark = df.sparkSession
    # The prefix distinguishes null from every group name and makes it sort first.
    tree = F.coalesce(
        F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")
    ).alias("tree")
    hashed = write_scratch_table(
        df.select(
            tree, F.struct(key_col).alias("key"), leaf_digest(fields).alias("digest")
        )
    )
    leaves = _write(
        _in_order(hashed.rows, ["tree"], [F.col("key")[key_col], "digest"]),
        folder,
        "leaves",
    )
    hashed.discard()
    subroots, n_branch_levels = _write_tree_levels(leaves, folder, "branch", fanout)

    sources = _write(
        _in_order(subroots.select("tree", "digest", "n_rows"), [], ["tree"]),
        folder,
        "sources",
    )
    root_df, n_trunk_levels = _write_tree_levels(
        sources.withColumn("tree", F.lit("")), folder, "trunk", fanout
    )
    root = next((row.digest for row in root_df.collect()), None)
    settings = {
        "fields": list(fields),
        "key": key_col,
        "group": group_col,
        "fanout": fanout,
    }
    metadata = {
        "root": root,
        "branch": n_branch_levels,
        "trunk": n_trunk_levels,
        **settings,
    }
    (Location(spark, folder) / "manifest.json").publish_text(json.dumps(metadata))
    return Manifest(spark, folder)


def leaf_digest(fields: Sequence[str] = DOCUMENT_FIELDS) -> Column:
    """Return a row's digest. Each field is encoded as ``<UTF-8 byte length>:<value>``, or ``-`` if null."""
    values = (F.col(name).cast("string") for name in fields)
    return _digest(
        *(
            F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))
            for value in values
        )
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the Merkle root from a ``leaf`` and its ``proof``. Returns null if the leaf is null."""
    return F.aggregate(
        proof, leaf, lambda acc, step: _digest(step["before"], acc, step["after"])
    )


def proof_digest(proof: Column) -> Column:
    """Return the digest of all siblings in a ``proof``, concatenated level by level from left to right."""
    return _digest(
        F.array_join(
            F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""
        )
    )


def _digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def _slot_columns(fanout: int) -> list[str]:
    return [f"slot_{slot}" for slot in range(fanout)]


def _in_order(
    nodes: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each node's zero-based ``position`` and the ``width`` of its level."""
    numbered = with_row_number(nodes, partition_by, order_by).withColumnRenamed(
        "group_size", "width"
    )
    return numbered.withColumn("position", F.col("position") - 1)


def _write(df: DataFrame, folder: str, name: str) -> DataFrame:
    df.write.parquet(path := f"{folder}/{name}.parquet")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _write_tree_levels(
    leaves: DataFrame, folder: str, prefix: str, fanout: int
) -> tuple[DataFrame, int]:
    """Write the levels above ``leaves``. Returns the root node of each tree and the number of levels.

    Each stored row is a node with one slot per child. Roots of shorter trees propagate upward without being rehashed.
    """
    max_width = leaves.agg(F.max("width")).first()[0] or 0
    nodes = leaves.withColumn("n_rows", F.col("width"))
    level = 0
    slot_index = F.col("position") % fanout
    slots = [
        F.max(F.when(slot_index == index, F.col("digest"))).alias(slot)
        for index, slot in enumerate(_slot_columns(fanout))
    ]
    while level == 0 or fanout**level < max_width:
        pivoted = nodes.groupBy(
            "tree", F.expr(f"position DIV {fanout} AS parent"), "width", "n_rows"
        ).agg(*slots)
        parents = pivoted.selectExpr(
            "tree",
            "parent AS position",
            f"(width - 1) DIV {fanout} + 1 AS width",
            "n_rows",
            "width > 1 AS is_hashed",
            *_slot_columns(fanout),
        )
        digest = F.when(
            F.col("is_hashed"), _digest(F.concat_ws("", *_slot_columns(fanout)))
        ).otherwise(F.col("slot_0"))
        nodes = _write(parents, folder, f"{prefix}_{level}").withColumn(
            "digest", digest
        )
        level = level + 1
    return nodes, level


def _extend_proofs(parents: DataFrame, nodes: DataFrame, fanout: int) -> DataFrame:
    """Build each node's ``proof`` by prepending its sibling digests to its parent's proof."""
    inherited_cols = [name for name in ("subroot", "proof") if name in parents.columns]
    child_slots = F.struct("is_hashed", *_slot_columns(fanout)).alias("run")
    parent_lookup = parents.select(
        "tree", F.col("position").alias("parent"), child_slots, *inherited_cols
    )
    joined = attach(
        nodes.withColumn("parent", F.expr(f"position DIV {fanout}")),
        parent_lookup,
        ["tree", "parent"],
    )

    def concat_siblings(comparison: str) -> Column:
        sibling_exprs = (
            f"if({index} {comparison} position % {fanout}, run.slot_{index}, NULL)"
            for index in range(fanout)
        )
        return F.concat_ws("", *map(F.expr, sibling_exprs))

    step = F.struct(
        concat_siblings("<").alias("before"), concat_siblings(">").alias("after")
    )
    proof = F.when(F.col("run.is_hashed"), F.array_prepend("proof", step)).otherwise(
        F.col("proof")
    )
    return joined.withColumn("proof", proof).drop("parent", "run")
