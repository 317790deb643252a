"""A positional inverted index with phrase and proximity search, implemented using only DataFrame operations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swarmlens.llm.corpus import (
    KeepColumns,
    ascii_lower,
    join_lookup,
    materialize_with_size,
    null_to_empty,
)
from swarmlens.workspace import Stored, materialize, write_scratch_table

# Matches runs of anything except ASCII punctuation, whitespace and control characters. A-Z must be lowercased first.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Words are never empty, so the empty string is a safe end-of-document sentinel.
_END_SENTINEL = ""
# Posting lists are joined on buckets of 2 ** 5 positions, which bounds the join fan-out per posting in any document.
_POSITION_BUCKET_BITS = 5


def tokenize_for_index(column: str) -> Column:
    """Split a text column into the normalized words used by the index. Null yields an empty array."""
    return F.regexp_extract_all(
        ascii_lower(null_to_empty(column)), F.lit(_WORD_PATTERN), 0
    )


class PositionalIndex:
    """An index of ``term, doc, position`` postings for every word, materialized once and reused across searches.

    Postings are partitioned by document, so they are never shuffled and frequent words do not become hot keys. ``doc``
    is a generated row ID, and ``term`` is a word's 64-bit hash. The lexicon and document table are built in one scan of
    the postings and stored alongside them; a search takes two scans. Pass a ``vocabulary`` with a ``word`` column to
    build a smaller index that only supports phrases of those words.
    """

    def __init__(
        self,
        docs: DataFrame,
        keep: KeepColumns = ("doc_id",),
        vocabulary: DataFrame | None = None,
    ):
        keyed_docs = docs.select(
            F.monotonically_increasing_id().alias("doc"),
            F.struct(*keep).alias("row"),
            "text",
        )
        words = F.posexplode(
            F.array_append(tokenize_for_index("text"), _END_SENTINEL)
        ).alias("position", "word")
        sentinel_row = F.when(F.col("word") == _END_SENTINEL, F.col("row")).alias("row")
        postings = keyed_docs.select("doc", "row", words).select(
            _hash_term("word"), "doc", "position", sentinel_row
        )
        if vocabulary is not None:
            sentinel_df = docs.sparkSession.range(1).select(F.lit(_END_SENTINEL))
            allowed_terms = materialize_with_size(
                vocabulary.select("word")
                .union(sentinel_df)
                .select(_hash_term("word"))
                .distinct()
            )
            postings = join_lookup(
                postings,
                allowed_terms.rows,
                allowed_terms.metrics["bytes"],
                ["term"],
                "left_semi",
            )
        self._postings = write_scratch_table(postings)
        doc_end = F.when(
            F.col("term") == _hash_term(F.lit(_END_SENTINEL)),
            F.struct("doc", "row", "position"),
        ).alias("ending")
        self._summary = write_scratch_table(
            self._postings.rows.groupBy("term", doc_end).count()
        )

    @property
    def postings(self) -> DataFrame:
        return self._postings.rows.filter(
            F.col("term") != _hash_term(F.lit(_END_SENTINEL))
        ).select("term", "doc", "position")

    @property
    def lexicon(self) -> DataFrame:
        """``term, count``, where ``count`` is the length of the term's posting list."""
        return self._summary.rows.filter("ending IS NULL").select("term", "count")

    @property
    def documents(self) -> DataFrame:
        """``doc, row, n_words``, where ``row`` is a struct of the ``keep`` columns."""
        doc_ends = self._summary.rows.filter("ending IS NOT NULL")
        return doc_ends.selectExpr(
            "ending.doc", "ending.row", "bigint(ending.position) AS n_words"
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return ``phrase, length, doc, start, exact`` for each match of the distinct ``phrase, words`` input rows.

        Each posting of a phrase's rarest word defines a candidate ``start``. The candidate matches if every word is
        within ``slop`` positions of its expected position, and is ``exact`` if every word is at that position. Empty
        phrases never match.

        The first scan reads and intersects the posting lists of each phrase's two rarest words. The second reads those
        of the frequent words, which make up most of the index, only in position buckets that still have a candidate.
        """
        terms = self._by_rarity(phrases)
        rare_postings = materialize(self._lists(terms, "rarity <= 2"))
        anchor_postings = join_lookup(
            rare_postings,
            terms.rows.filter("rarity = 1"),
            terms.metrics["bytes"],
            ["term"],
        )
        candidates = anchor_postings.selectExpr(
            "phrase", "length", "doc", "position - offset AS start"
        )
        match_cols = candidates.columns
        probes = _build_probes(candidates, terms, "rarity = least(2, length)", slop)
        filtered_candidates = materialize(
            _join_postings(probes, rare_postings, slop).select(*match_cols).distinct()
        )

        buckets = materialize_with_size(
            filtered_candidates.select(
                "doc", _explode_position_buckets("start", "start + length - 1", slop)
            ).distinct()
        )
        postings = join_lookup(
            self._lists(terms, "true"),
            buckets.rows,
            buckets.metrics["bytes"],
            ["doc", "stretch"],
            "semi",
        )
        return (
            _join_postings(
                _build_probes(filtered_candidates, terms, "true", slop), postings, slop
            )
            .groupBy(*match_cols)
            .agg(
                F.count_distinct("offset").alias("near"),
                F.expr("count_if(position = due) AS in_place"),
            )
            .filter("near = length")
            .selectExpr(*match_cols, "in_place = length AS exact")
        )

    def discard(self) -> None:
        """Delete the stored index. DataFrames derived from it can no longer be read."""
        self._postings.discard()
        self._summary.discard()

    def _by_rarity(self, phrases: DataFrame) -> Stored:
        """Return ``phrase, length, offset, term, rarity``, where ``rarity`` 1 is a phrase's least frequent term."""
        words = phrases.select(
            "phrase",
            F.size("words").alias("length"),
            F.posexplode("words").alias("offset", "word"),
        )
        terms = materialize_with_size(
            words.select("phrase", "length", "offset", _hash_term("word"))
        )
        size_bytes = terms.metrics["bytes"]
        term_counts = join_lookup(
            self.lexicon,
            terms.rows.select("term").distinct(),
            size_bytes,
            ["term"],
            "left_semi",
        )
        with_counts = join_lookup(terms.rows, term_counts, size_bytes, ["term"], "left")
        rarity = F.row_number().over(
            Window.partitionBy("phrase").orderBy(F.asc_nulls_first("count"), "offset")
        )
        return materialize_with_size(
            with_counts.select(
                "phrase", "length", "offset", "term", rarity.alias("rarity")
            )
        )

    def _lists(self, terms: Stored, predicate: str) -> DataFrame:
        """Return the postings of the query terms matching ``predicate``, with their position bucket in ``stretch``."""
        selected_terms = terms.rows.filter(predicate).select("term").distinct()
        postings = join_lookup(
            self.postings, selected_terms, terms.metrics["bytes"], ["term"], "left_semi"
        )
        return postings.withColumn(
            "stretch", F.shiftright("position", _POSITION_BUCKET_BITS)
        )


def _build_probes(
    candidates: DataFrame, terms: Stored, predicate: str, slop: int
) -> DataFrame:
    """Return each candidate's expected positions and position buckets for the terms matching ``predicate``."""
    selected_terms = terms.rows.filter(predicate).select("phrase", "offset", "term")
    probes = join_lookup(
        candidates, selected_terms, terms.metrics["bytes"], ["phrase"]
    ).withColumn("due", F.expr("start + offset"))
    return probes.select("*", _explode_position_buckets("due", "due", slop))


def _hash_term(word: Column | str) -> Column:
    return F.xxhash64(word).alias("term")


def _join_postings(probes: DataFrame, postings: DataFrame, slop: int) -> DataFrame:
    return probes.join(postings, ["doc", "stretch", "term"]).filter(
        F.abs(F.col("position") - F.col("due")) <= slop
    )


def _explode_position_buckets(start_expr: str, end_expr: str, slop: int) -> Column:
    bounds = (
        F.shiftright(position, _POSITION_BUCKET_BITS)
        for position in (F.expr(start_expr) - slop, F.expr(end_expr) + slop)
    )
    return F.explode(F.sequence(*bounds)).alias("stretch")
