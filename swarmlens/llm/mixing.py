"""Mixing a corpus to target token shares by iterative proportional fitting.

Targets for sources, languages and topics pull against each other, since every document has all three. Raking
scales the table of tokens to each margin in turn until all of them hold. A document's sampling rate is then the
product of one factor for each margin, which departs from the corpus as little as the targets allow.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swarmlens.functions.sampling import uniform
from swarmlens.llm.corpus import (
    KeepColumns,
    document_key,
    join_lookup,
    materialize_with_size,
)
from swarmlens.llm.topics import fit_topics, extract_term_features
from swarmlens.llm.vocabularies import Vocabulary
from swarmlens.operators.joins import attach
from swarmlens.workspace import Stored, materialize, write_scratch_table

STANDARD_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# A table of cells up to this measured size is raked in memory. A larger one is raked by joins, with the same result.
IN_MEMORY_BYTES = 32 * 2**20
# A category is named by this mark and its value, so that the pooled rest has a join key that no value has.
_VALUE_PREFIX = "="
_OTHER_CATEGORY = ""
_MAX_LOG_FACTOR = 50.0


@dataclass(frozen=True)
class Margin:
    """The wanted token shares of the values of one column.

    Either name the ``shares``; the other values, and null, then get together what is left of 1. Or leave them out,
    to get shares in proportion to each value's tokens to the power ``exponent``; 1 keeps the corpus as it is and 0
    levels it. Then every value, and null, is a category of its own, however many there are. To pool the small ones
    with null instead, give the number of largest values to keep apart as ``max_values``.

    Where one column largely decides another, as a topic does the language, smoothed shares for both would contradict
    each other. Such a margin can lie ``within`` an earlier one, whose targets it then only divides up.
    """

    column: str
    shares: Mapping[str, float] | None = None
    exponent: float = 0.7
    max_values: int | None = None
    within: str | None = None

    def __post_init__(self):
        if self.shares is not None and (
            min(self.shares.values()) < 0 or sum(self.shares.values()) > 1 + 1e-9
        ):
            raise ValueError(
                f"the shares of {self.column} must be at least 0 and add up to at most 1"
            )
        if self.shares is not None and self.within:
            raise ValueError(
                f"the named shares of {self.column} are of the whole, so it can't lie within another"
            )


@dataclass(frozen=True)
class RakedMargin:
    """``factors`` holds ``category, target, factor``, and ``category`` gives that of a row."""

    category: Column
    factors: Stored


@dataclass(frozen=True)
class Mixture:
    """``gap`` is the largest miss of any target, as a share of the budget. It is near 0 unless targets conflict."""

    margins: Sequence[RakedMargin]
    max_copies: float
    gap: float
    neutral_factor: float

    def with_rate(self, rows: DataFrame) -> DataFrame:
        """Add ``rate``, how often a row is expected in the sample. An unseen category has the neutral factor."""
        axes = [f"axis_{index}" for index in range(len(self.margins))]
        others = [rows[f"`{name}`"] for name in rows.columns if name != "rate"]
        categories = (
            margin.category.alias(axis) for margin, axis in zip(self.margins, axes)
        )
        keyed = rows.select(F.struct(*others).alias("row"), *categories)
        for margin, axis in zip(self.margins, axes):
            factors = margin.factors.rows.selectExpr(
                f"category AS {axis}", f"factor AS {axis}_factor"
            )
            keyed = join_lookup(
                keyed, factors, margin.factors.metrics["bytes"], [axis], "left"
            )
        product = math.prod(
            F.coalesce(f"{axis}_factor", F.lit(self.neutral_factor)) for axis in axes
        )
        return keyed.select(
            "row.*", F.least(product, F.lit(float(self.max_copies))).alias("rate")
        )


STANDARD_MARGINS = (Margin("source"), Margin("lang"), Margin("topic", within="lang"))


def mix_documents(
    docs: DataFrame,
    margins: Sequence[Margin] = STANDARD_MARGINS,
    *,
    vocabulary: Vocabulary | None = None,
    n_topics: int = 16,
    keep: KeepColumns = ("doc_id",),
    seed: int = 0,
    **settings,
) -> DataFrame:
    """``<keep>, source, lang, topic, n_tokens, rate, copies, gap`` for each row of ``doc_id, text, source, lang``.

    Tokens are those of the ``vocabulary``, and topics are learned by :func:`fit_topics`. ``settings`` go to
    :func:`fit_mixture`, and ``gap`` is that of the :class:`Mixture`.

    A null or empty text has no tokens and no topic, and is drawn at about the average rate of its kind. A very long
    one counts whole. A null source or language is one more category, and a text between two topics goes to the larger.
    Repeated rows all count and are drawn together, no rows give no rows, and other columns are ignored.
    """
    about = extract_term_features(
        vocabulary or Vocabulary.load(STANDARD_VOCABULARY)
    ).alias("about")
    given = (F.col(name).cast("string") for name in ("source", "lang"))
    texts = docs.select(document_key(), F.struct(*keep).alias("row"), *given, about)
    described = write_scratch_table(texts.select("*", "about.*").drop("about"))
    topic = fit_topics(described.rows, n_topics).topic().alias("topic")
    rows = write_scratch_table(
        described.rows.select("document", "row", "source", "lang", topic, "n_tokens"),
        replaces=described,
    ).rows
    mixture = fit_mixture(rows, margins, **settings)
    drawn = sample_mixture(rows, mixture, key="document", seed=seed)
    return drawn.select("row.*", *drawn.columns[2:], F.lit(mixture.gap).alias("gap"))


def fit_mixture(
    rows: DataFrame,
    margins: Sequence[Margin],
    *,
    tokens: str = "n_tokens",
    budget_share: float = 0.5,
    max_copies: float = 1.0,
    tolerance: float = 1e-9,
    max_sweeps: int = 200_000,
) -> Mixture:
    """Rake the tokens of all ``rows`` to the ``margins``, for a sample of ``budget_share`` times the corpus.

    No row is expected more than ``max_copies`` times. A category that can't fill its share even so gives all it has,
    and the others make up for it. There is a cell for each combination of categories that occurs, and their table is
    collected only if it is small. Null and negative token counts count as 0, and a category without tokens gets the
    average rate. Of values that tie for ``max_values``, the first in text order is kept apart.

    Raking ends when a sweep moves at most the share ``tolerance`` of the budget. It is an error if ``max_sweeps`` pass
    before that. Targets that contradict each other end it too, with a ``gap``.
    """
    sizes = F.greatest(F.col(tokens), F.lit(0))
    axes = [f"axis_{index}" for index in range(len(margins))]
    keys = []
    parents = {}
    for margin, axis in zip(margins, axes):
        key = _category(margin.column, _get_category_values(rows, margin, sizes))
        if margin.within:
            outer = [earlier.column for earlier in margins[: len(keys)]].index(
                margin.within
            )
            key, parents[axis] = (
                F.concat(F.length(keys[outer]), F.lit(":"), keys[outer], key),
                axes[outer],
            )
        keys.append(key)
    grouped = rows.groupBy(*(key.alias(axis) for key, axis in zip(keys, axes)))
    cells = materialize_with_size(
        grouped.agg(F.sum(sizes).cast("double").alias("tokens"))
    )

    share = min(budget_share, max_copies)
    neutral = budget_share ** (1 / len(margins))
    raking = _Raking(
        dict(zip(axes, margins)),
        parents,
        share,
        neutral,
        max_copies,
        tolerance,
        max_sweeps,
    )
    fit = (
        raking.in_memory
        if cells.metrics["bytes"] <= IN_MEMORY_BYTES
        else raking.by_joins
    )
    factors, gap = fit(cells.rows)
    cells.discard()
    return Mixture(list(map(RakedMargin, keys, factors)), max_copies, gap, neutral)


def sample_mixture(
    rows: DataFrame, mixture: Mixture, *, key: Column | str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add each row's ``rate`` and the ``copies`` of it that the sample holds. Only huge margins need a shuffle.

    The draw depends only on ``key`` and ``seed``, so a retried task draws the same, and rows with the same key,
    null included, draw alike. Columns of those two names are replaced, and no rows give no rows.
    """
    rated = mixture.with_rate(rows)
    return rated.withColumn(
        "copies", F.ceil(F.col("rate") - uniform(key, seed=seed)).cast("int")
    )


@dataclass(frozen=True)
class _Raking:
    """Two ways to the same factors and gap, for cells with ``tokens`` and a column for each key of ``margins``.

    ``parents`` gives the key of the margin that another lies within.
    """

    margins: Mapping[str, Margin]
    parents: Mapping[str, str]
    budget_share: float
    neutral_factor: float
    max_copies: float
    tolerance: float
    max_sweeps: int

    def in_memory(self, cells: DataFrame) -> tuple[list[Stored], float]:
        table = cells.toArrow().sort_by([(axis, "ascending") for axis in self.margins])
        axes = [
            table[axis].combine_chunks().dictionary_encode() for axis in self.margins
        ]
        categories = np.array([axis.indices.to_numpy() for axis in axes], int)
        available = table["tokens"].to_numpy()
        budget = self.budget_share * available.sum()
        of_cells = dict(zip(self.margins, categories))
        targets = {}
        for (name, margin), axis in zip(self.margins.items(), axes):
            supply = np.bincount(of_cells[name], available)
            groups = np.zeros(len(supply), int)
            budgets = np.array([budget])
            if parent := self.parents.get(name):
                groups[of_cells[name]], budgets = of_cells[parent], targets[parent]
            targets[name] = _allocate_budgets(
                budgets,
                groups,
                _get_target_shares(margin, axis.dictionary, supply),
                self.max_copies * supply,
            )
        factors, miss = self._rake(
            categories, available, list(targets.values()), budget
        )
        tables = (
            pa.table({"category": axis.dictionary, "target": target, "factor": factor})
            for axis, target, factor in zip(axes, targets.values(), factors)
        )
        return [
            materialize_with_size(cells.sparkSession.createDataFrame(each))
            for each in tables
        ], miss / max(budget, 1)

    def by_joins(self, cells: DataFrame) -> tuple[list[Stored], float]:
        """Each cell carries the target and the factor of its categories, so a margin is scaled by one join."""
        budget = self.budget_share * (cells.agg(F.sum("tokens")).first()[0] or 0)
        for axis in self.margins:
            cells = attach(cells, self._targets(cells, axis, budget), [axis])
            cells = materialize(
                cells.withColumn(f"{axis}_factor", F.lit(self.neutral_factor))
            )
        product = math.prod(F.col(f"{axis}_factor") for axis in self.margins)
        drawn = F.col("tokens") * F.least(product, F.lit(float(self.max_copies)))

        state = None
        for _ in range(self.max_sweeps):
            cells = cells.withColumn("before", drawn)
            for axis in self.margins:
                reached = cells.groupBy(axis).agg(F.sum(drawn).alias("reached"))
                step = F.coalesce(F.try_divide(f"{axis}_target", "reached"), F.lit(1.0))
                factor = F.least(
                    F.col(f"{axis}_factor") * step, F.lit(math.exp(_MAX_LOG_FACTOR))
                )
                scaled = (
                    attach(cells, reached, [axis])
                    .withColumn(f"{axis}_factor", factor)
                    .drop("reached")
                )
                state = write_scratch_table(
                    scaled, replaces=state, moved=F.sum(F.abs(drawn - F.col("before")))
                )
                cells = state.rows
            if (state.metrics["moved"] or 0) <= self.tolerance * budget:
                break
        else:
            raise self._unsettled(state.metrics["moved"] / budget)

        tables, miss = [], 0.0
        for axis in self.margins:
            carried = (
                F.max(f"{axis}_{name}").alias(name) for name in ("target", "factor")
            )
            totals = cells.groupBy(F.col(axis).alias("category")).agg(
                *carried, F.sum(drawn).alias("reached")
            )
            miss = max(
                miss, totals.selectExpr("max(abs(reached - target))").first()[0] or 0
            )
            tables.append(materialize_with_size(totals.drop("reached")))
        return tables, miss / max(budget, 1)

    def _rake(
        self,
        categories: np.ndarray,
        available: np.ndarray,
        targets: Sequence[np.ndarray],
        budget: float,
    ) -> tuple[list[np.ndarray], float]:
        """The factors at which a sweep moves no cell any more, and the largest miss in tokens."""
        factors = [np.full(len(target), self.neutral_factor) for target in targets]

        def drawn() -> np.ndarray:
            return available * np.minimum(
                math.prod(map(np.ndarray.take, factors, categories)), self.max_copies
            )

        for _ in range(self.max_sweeps):
            before = drawn()
            for factor, of_cells, target in zip(factors, categories, targets):
                reached = np.bincount(of_cells, drawn(), len(target))
                factor *= np.divide(
                    target, reached, out=np.ones(len(target)), where=reached > 0
                )
                np.minimum(factor, math.exp(_MAX_LOG_FACTOR), out=factor)
            if (moved := np.abs(drawn() - before).sum()) <= self.tolerance * budget:
                misses = (
                    np.bincount(of_cells, drawn()) - target
                    for of_cells, target in zip(categories, targets)
                )
                return factors, float(
                    max(np.abs(miss).max(initial=0) for miss in misses)
                )
        raise self._unsettled(moved / budget)

    def _unsettled(self, moved: float) -> RuntimeError:
        return RuntimeError(
            f"raking didn't settle: sweep {self.max_sweeps} still moved {moved:.3g} of the budget"
        )

    def _targets(self, cells: DataFrame, axis: str, budget: float) -> DataFrame:
        """As :func:`_allot`."""
        margin = self.margins[axis]
        parent = self.parents.get(axis)
        supply = F.sum("tokens")
        if margin.shares is None:
            wanted = F.when(supply > 0, supply**margin.exponent).otherwise(0.0)
        else:
            shares = _named_shares(margin)
            wanted = F.map_from_arrays(
                F.lit(list(shares)), F.lit(list(shares.values()))
            )[F.col(axis)]
        group, of_group = (
            (F.max(parent), F.max(f"{parent}_target"))
            if parent
            else (F.lit(_OTHER_CATEGORY), F.lit(budget))
        )
        totals = cells.groupBy(axis).agg(
            group.alias("group"),
            of_group.alias("budget"),
            wanted.alias("wanted"),
            (self.max_copies * supply).alias("most"),
            F.lit(False).alias("is_full"),
        )
        state = None
        while state is None or state.metrics["overfull"]:
            sums = map(
                F.expr,
                (
                    "sum(if(is_full, most, 0)) AS given",
                    "sum(if(is_full, 0, wanted)) AS open",
                ),
            )
            target = "if(is_full, most, coalesce(try_divide(wanted, open), 0) * greatest(budget - given, 0)) AS target"
            allotted = attach(
                totals, totals.groupBy("group").agg(*sums), ["group"]
            ).selectExpr(*totals.columns, target)
            state = write_scratch_table(
                allotted,
                replaces=state,
                overfull=F.count_if(F.col("target") > F.col("most")),
            )
            totals = state.rows.withColumn(
                "is_full", F.expr("is_full OR target > most")
            ).drop("target")
        return state.rows.select(axis, F.col("target").alias(f"{axis}_target"))


def _category(column: str, values: Sequence[str] | None) -> Column:
    value = F.col(column).cast("string")
    stands_apart = (
        value.isNotNull() if values is None else value.isin([*map(str, values)])
    )
    return F.when(stands_apart, F.concat(F.lit(_VALUE_PREFIX), value)).otherwise(
        _OTHER_CATEGORY
    )


def _get_category_values(
    rows: DataFrame, margin: Margin, sizes: Column
) -> list[str] | None:
    if margin.shares is not None:
        return list(margin.shares)
    if margin.max_values is None:
        return None
    totals = rows.groupBy(F.col(margin.column).cast("string").alias("value")).agg(
        F.sum(sizes).alias("tokens")
    )
    return [
        row.value
        for row in totals.dropna()
        .orderBy(F.desc("tokens"), "value")
        .limit(margin.max_values)
        .collect()
    ]


def _named_shares(margin: Margin) -> dict[str, float]:
    named = {
        f"{_VALUE_PREFIX}{value}": float(share)
        for value, share in margin.shares.items()
    }
    return {_OTHER_CATEGORY: round(max(1 - sum(named.values()), 0.0), 9), **named}


def _get_target_shares(
    margin: Margin, categories: pa.Array, supply: np.ndarray
) -> np.ndarray:
    if margin.shares is None:
        return (supply > 0) * supply**margin.exponent
    return np.array([*map(_named_shares(margin).get, categories.to_pylist())], float)


def _allocate_budgets(
    budgets: np.ndarray, groups: np.ndarray, wanted: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Divide each group's budget in proportion to ``wanted``, passing on what exceeds a category's limit."""
    is_full = np.zeros(len(wanted), bool)
    while True:
        still_wanted, given = (
            np.bincount(groups, each)[groups]
            for each in (wanted * ~is_full, limits * is_full)
        )
        shares = wanted / np.where(still_wanted > 0, still_wanted, 1)
        allotted = np.where(
            is_full, limits, shares * np.maximum(budgets[groups] - given, 0)
        )
        if (allotted <= limits).all():
            return allotted
        is_full |= allotted > limits
