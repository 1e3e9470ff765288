"""Sample a corpus to target mixture weights using iterative proportional fitting (raking).

Tokens are aggregated per cell, a combination of source, language, topic or any other columns.
Raking scales the cells' sampling rates to each marginal in turn until all targets are met.
Documents are then sampled at their cell's rate. Texts are never shuffled as long as the cells can
be broadcast, and a hot source only increases a cell's token count, so it causes no skew.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    coalesce,
    col,
    create_map,
    explode,
    floor,
    greatest,
    least,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    struct,
    try_divide,
    try_element_at,
    when,
)

from tillwatch.errors import InputError
from tillwatch.frames import union_all
from tillwatch.functions.columns import column, random_fraction, ratio_or_zero
from tillwatch.llm.corpus import (
    WORD_PATTERN,
    broadcast_if_fits,
    document_key,
    temp_column_name,
    bind_once,
    store,
    text_or_empty,
)
from tillwatch.runtime import materialize

log = logging.getLogger(__name__)

# Keywords used to infer a topic for corpora without topic labels.
TOPIC_KEYWORDS = {
    "commerce": ("price", "order", "shipping", "customer", "payment", "invoice"),
    "computing": ("software", "server", "code", "password", "token", "http", "https"),
    "legal": (
        "copyright",
        "license",
        "licensed",
        "rights",
        "terms",
        "privacy",
        "court",
    ),
    "science": ("research", "study", "experiment", "theorem", "patients", "species"),
}
GENERAL_TOPIC = "general"

_SWEEPS_PER_CHECKPOINT = 4
_CELLS_IN_ONE_TASK = 200_000
# Cap the scale factor, which would otherwise diverge when a target is unreachable.
_MAX_SCALE_FACTOR = 1e9

_MarginalSumFn = Callable[[DataFrame, str, Column, int], DataFrame]


@dataclass(frozen=True)
class Marginal:
    """Target token shares for one column's values, which are compared as strings.

    Values listed in ``shares`` get the given share. All others, including null, split the remainder
    in proportion to their token count raised to ``exponent``: 1 preserves their proportions and 0
    makes them uniform. The shares of the values present in the data are then normalized to sum to 1.
    """

    column: str
    shares: Mapping[str, float] = field(default_factory=dict)
    exponent: float = 1.0

    def __post_init__(self) -> None:
        if (
            min(self.shares.values(), default=0) < 0
            or sum(self.shares.values()) > 1 + 1e-9
        ):
            raise InputError(
                f"shares of {self.column} can't be negative or sum to more than 1"
            )


MARGINALS = (
    Marginal("source", exponent=0.3),
    Marginal("lang", {"en": 0.5}, exponent=0.7),
    Marginal("topic", exponent=0.95),
)


def with_tokens_and_topic(
    docs: DataFrame, keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> DataFrame:
    """Add ``n_tokens`` (the word count) and the ``topic`` with the most distinct keyword matches.

    Ties are broken alphabetically. Texts with no matching keyword get the topic ``general``.
    """

    def infer_topic(matched_keywords: Column) -> Column:
        topic_scores = [
            struct(
                (-size(array_intersect(matched_keywords, lit(list(words))))).alias(
                    "order"
                ),
                lit(topic).alias("topic"),
            )
            for topic, words in keywords.items()
        ]
        best_topic = array_min(array(*topic_scores))["topic"]
        return when(size(matched_keywords) > 0, best_topic).otherwise(GENERAL_TOPIC)

    text = text_or_empty()
    all_keywords = lit([word for words in keywords.values() for word in words])
    matches = array_intersect(
        regexp_extract_all(lower(text), lit(r"\p{L}+"), 0), all_keywords
    )
    token_count = regexp_count(text, lit(WORD_PATTERN)).cast("bigint")
    return docs.withColumns(
        {"n_tokens": token_count, "topic": bind_once(matches, infer_topic)}
    )


@dataclass(frozen=True)
class Mixture:
    """Calibrated sampling rates: ``cells`` has ``cell``, ``tokens``, ``targets`` and ``rate``."""

    marginals: Sequence[Marginal]
    cells: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        marginals: Sequence[Marginal] = MARGINALS,
        budget_share: float = 0.5,
        max_rate: float = 1.0,
        tolerance: float = 1e-4,
        max_sweeps: int = 60,
    ) -> Mixture:
        """Fit sampling rates expected to retain ``budget_share`` of the ``n_tokens`` in ``docs``.

        Every row is counted, and null or negative token counts are treated as 0. Rates are capped
        at ``max_rate``; rates above 1 oversample documents. If the targets can't all be met, the
        first marginal takes priority and :meth:`report` shows the gaps. Raking converges when
        every rate changes by less than ``tolerance``.
        """
        if not marginals or budget_share <= 0 or max_rate <= 0:
            raise InputError(
                "mixing needs a marginal, a positive budget and a positive max_rate"
            )
        tokens = F.sum(greatest(col("n_tokens"), lit(0))).cast("double").alias("tokens")
        cells = materialize(
            docs.groupBy(_cell_key(marginals).alias("cell")).agg(tokens)
        )
        fits_one_task = cells.count() <= _CELLS_IN_ONE_TASK
        with_sums = _sums_by_window if fits_one_task else _sums_by_join

        def coalesce_if_small(df: DataFrame) -> DataFrame:
            """Coalesce a small table to one partition so the sweeps' windows need no shuffle."""
            return df.coalesce(1) if fits_one_task else df

        cells = coalesce_if_small(materialize(coalesce_if_small(cells)))
        cells = _with_targets(cells, marginals, budget_share, with_sums)
        initial_factor = lit(float(budget_share))
        cells = cells.withColumns(
            {"factor": initial_factor, "rate": least(initial_factor, lit(max_rate))}
        )
        for _ in range(0, max_sweeps, _SWEEPS_PER_CHECKPOINT):
            cells = coalesce_if_small(cells).withColumn("previous", col("rate"))
            for axis in [*reversed(range(len(marginals)))] * _SWEEPS_PER_CHECKPOINT:
                cells = _rake_axis(cells, axis, max_rate, with_sums)
            cells = materialize(cells)
            if cells.filter(
                F.abs(col("rate") - col("previous")) >= tolerance
            ).isEmpty():
                break
        else:
            log.warning("sampling rates still moved after %d sweeps", max_sweeps)
        return cls(marginals, cells.select("cell", "tokens", "targets", "rate"))

    def draw(
        self, docs: DataFrame, seed: int = 42, identity: str | None = None
    ) -> DataFrame:
        """Add the cell's ``rate`` and the number of ``copies`` sampled at that rate to every row.

        Sampling hashes the seed with the document, or its ``identity`` column, so duplicate rows
        and retries get the same result. Rows in cells not seen during fitting get rate 0.
        """
        cell_col = temp_column_name()
        rate_col = temp_column_name()
        rates = broadcast_if_fits(
            self.cells.select("cell", "rate").toDF(cell_col, rate_col)
        )
        joined = docs.withColumn(cell_col, _cell_key(self.marginals)).join(
            rates, cell_col, "left"
        )
        rate = coalesce(col(rate_col), lit(0.0))
        copies = floor(
            rate + random_fraction("mixing", seed, identity or document_key(joined))
        )
        return joined.withColumns({"rate": rate, "copies": copies.cast("int")}).drop(
            cell_col, rate_col
        )

    def sample(self, docs: DataFrame, seed: int = 42) -> DataFrame:
        """Return the mixed corpus: one row per copy from :meth:`draw`, numbered by ``copy_no``."""
        draws = self.draw(docs, seed)
        copy_numbers = when(col("copies") > 0, sequence(lit(1), "copies"))
        return draws.withColumn("copy_no", explode(copy_numbers))

    def report(self) -> DataFrame:
        """Return available, target and expected token counts per ``dimension`` and ``value``."""
        return union_all(
            self.cells.groupBy(
                lit(marginal.column).alias("dimension"),
                col("cell")[axis].alias("value"),
            ).agg(
                F.sum("tokens").alias("available_tokens"),
                F.max(col("targets")[axis]).alias("target_tokens"),
                F.sum(col("tokens") * col("rate")).alias("expected_tokens"),
            )
            for axis, marginal in enumerate(self.marginals)
        )


def _cell_key(marginals: Sequence[Marginal]) -> Column:
    return array(*[column(marginal.column).cast("string") for marginal in marginals])


def _sums_by_window(
    cells: DataFrame, name: str, amount: Column, axis: int
) -> DataFrame:
    """Add ``name``, the sum of ``amount`` over all cells with the same value on ``axis``."""
    return cells.withColumn(
        name, F.sum(amount).over(Window.partitionBy(col("cell")[axis]))
    )


def _sums_by_join(cells: DataFrame, name: str, amount: Column, axis: int) -> DataFrame:
    """Add marginal sums with a join, for when a window partition could be too large for one task."""
    keyed = materialize(cells.withColumn("value", F.slice("cell", axis + 1, 1)))
    sums = store(keyed.groupBy("value").agg(F.sum(amount).alias(name)), "marginal-sums")
    return keyed.join(broadcast_if_fits(sums), "value").drop("value")


def _with_targets(
    cells: DataFrame,
    marginals: Sequence[Marginal],
    budget_share: float,
    with_sums: _MarginalSumFn,
) -> DataFrame:
    """Add ``targets``, the target token count for the cell's value in each marginal."""
    tokens = col("tokens")
    for axis in range(len(marginals)):
        cells = with_sums(cells, f"available_{axis}", tokens, axis)

    def compute_target(axis: int, marginal: Marginal) -> Column:
        available = col(f"available_{axis}")
        entries = [
            lit(x) for k, v in marginal.shares.items() for x in (str(k), float(v))
        ]
        shares = create_map(*entries).cast("map<string, double>")
        fixed_share = try_element_at(shares, col("cell")[axis])
        weight = when(fixed_share.isNull(), F.pow(available, marginal.exponent))
        # Scale each cell by its fraction of the value's tokens so each value is counted once.
        fraction = ratio_or_zero(tokens, available)
        sums = cells.agg(
            F.sum(tokens), F.sum(fraction * fixed_share), F.sum(fraction * weight)
        ).first()
        total_tokens, total_fixed, total_weight = (total or 0.0 for total in sums)
        remainder = max(0.0, 1 - sum(marginal.shares.values())) if total_weight else 0.0
        share = when(
            available > 0,
            coalesce(fixed_share, ratio_or_zero(remainder * weight, lit(total_weight))),
        )
        return ratio_or_zero(share, lit(total_fixed + remainder)) * (
            budget_share * total_tokens
        )

    targets = array(
        *[compute_target(axis, marginal) for axis, marginal in enumerate(marginals)]
    )
    return cells.select("cell", "tokens", targets.alias("targets"))


def _rake_axis(
    cells: DataFrame, axis: int, max_rate: float, with_sums: _MarginalSumFn
) -> DataFrame:
    cells = with_sums(cells, "expected", col("tokens") * col("rate"), axis)
    adjustment = coalesce(try_divide(col("targets")[axis], "expected"), lit(1.0))
    scaled = cells.withColumn(
        "factor", least(col("factor") * adjustment, lit(_MAX_SCALE_FACTOR))
    )
    return scaled.withColumn("rate", least(col("factor"), lit(max_rate))).drop(
        "expected"
    )
