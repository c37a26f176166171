"""Mix sources to target weights using entropy balancing.

Among the sampling rates that meet each source's token target, entropy balancing (Hainmueller, 2012)
selects those with the smallest token-weighted KL divergence from the prior rates. They have the
form ``min(cap, prior * exp(tilt))``, where the per-source tilts minimise a convex dual. The rates
are then rounded to integer copy counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exp,
    explode,
    expr,
    least,
    lit,
    pmod,
    regexp_count,
    struct,
    to_json,
    when,
    xxhash64,
)

from tillhouse.llm.frames import (
    CheckpointWorkspace,
    attach,
    content_hash,
    text_or_empty,
)
from tillhouse.operators.frames import create_small_df
from tillhouse.operators.joins import join_null_safe
from tillhouse.sources.scratch import materialize

# A source-to-weight mapping, or a function from the source names (sorted by code point, nulls last) to their weights.
Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]

# Tilts are collected to the driver and broadcast, so inputs with more sources than this are rejected.
MAX_SOURCES = 200_000
MAX_NEWTON_STEPS = 100
# A Newton step changes a rate by at most a factor of exp(TRUST_RADIUS).
TRUST_RADIUS = 4.0
# Approximate number of documents per lot, a hash bucket whose rates are rounded together.
LOT_DOCUMENTS = 128

SOURCES = "source string, source_size long, target double, tilt double, lots long"
PLAN = "key binary, size long, source_size long, target double, rate double, copies int"


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(text, lit(r"[^\x20\x09-\x0D]+")).cast("bigint")


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    size: Column | None = None,
    prior: Column | None = None,
) -> DataFrame:
    """Add each row's ``size``, sampling ``rate`` and integer ``copies``, and its source's ``source_size`` and ``target``.

    ``budget`` times the total size is allocated to the sources by weight. Each source is capped at
    ``max_copies`` times its size, and the excess is redistributed to the others. ``size`` defaults to the word
    count. ``prior`` is a positive sampling weight within a source, such as a quality score.

    Null is treated as a separate source, and sources missing from a mapping get weight 0. Null text has size 0,
    and a null prior defaults to 1. The result depends only on each row's id, source, text, size and prior, so it is
    deterministic and duplicate rows get the same copy count. Existing columns with the same names are replaced.
    """
    size = coalesce(
        (word_count(text_or_empty()) if size is None else size).cast("bigint"), lit(0)
    )
    prior = coalesce((lit(None) if prior is None else prior).cast("double"), lit(1.0))
    source = col("source").cast("string")
    key = content_hash(
        to_json(
            struct(
                "doc_id",
                source.alias("source"),
                content_hash(text_or_empty()).alias("text"),
            )
        )
    )
    doc_stats = docs.select(
        key.alias("key"),
        source.alias("source"),
        size.alias("size"),
        prior.alias("prior"),
    )
    with CheckpointWorkspace(docs.sparkSession) as workspace:
        units = workspace.store(
            doc_stats.groupBy("key", "source").agg(
                expr("max(size) AS size"),
                expr("max(prior) AS prior"),
                expr("max(size) * count(*) AS tokens"),
            )
        )
        sources = _balance_sources(units, weights, budget, max_copies)
        rates = join_null_safe(units, broadcast(sources), ["source"]).withColumn(
            "rate", _sampling_rate(max_copies)
        )
        plan = materialize(_round_rates(rates))
    return attach(docs, key, plan)


def mix(
    docs: DataFrame, weights: Weights, budget: float = 1.0, max_copies: int = 2
) -> DataFrame:
    """Return each row, unchanged, repeated according to its copy count from ``plan_mix``."""
    packed = docs.select(
        "doc_id", "source", "text", struct("*").dropFields("text").alias("others")
    )
    plan = plan_mix(packed, weights, budget, max_copies)
    replicated = plan.withColumn("copy", explode(array_repeat(lit(0), "copies")))
    return replicated.select(
        *(
            name if name == "text" else col("others")[name].alias(name)
            for name in docs.columns
        )
    )


def allocate_capped_targets(
    weights: np.ndarray, limits: np.ndarray, total: float
) -> np.ndarray:
    """Allocate ``total`` by weight, capping each target at its limit and redistributing the excess to the others."""
    is_capped = np.zeros(len(weights), bool)
    while True:
        uncapped_weight = weights[~is_capped].sum()
        per_weight = (
            (total - limits[is_capped].sum()) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        targets = np.where(is_capped, limits, weights * per_weight)
        if not (targets > limits).any():
            return targets
        is_capped |= targets > limits


def _sampling_rate(max_copies: int) -> Column:
    return least(col("prior") * exp("tilt"), lit(float(max_copies)))


def _balance_sources(
    units: DataFrame, weights: Weights, budget: float, max_copies: int
) -> DataFrame:
    """Return one row per source with its size, target, tilt and number of lots for rounding."""
    totals = units.groupBy("source").agg(
        F.sum("tokens").alias("size"),
        count("*").alias("units"),
        F.min("prior").alias("lowest_prior"),
    )
    stats = totals.orderBy(asc_nulls_last("source")).limit(MAX_SOURCES + 1).toArrow()
    names, (sizes, counts, min_priors) = stats["source"].to_pylist(), (
        column.to_numpy() for column in stats.columns[1:]
    )
    if len(names) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources: group them before mixing")
    source_weights = np.array(
        (
            weights(names)
            if callable(weights)
            else [weights.get(name, 0) for name in names]
        ),
        float,
    )
    if not (
        (source_weights >= 0).all()
        and (min_priors > 0).all()
        and budget >= 0
        and max_copies >= 1
    ):
        raise ValueError(
            "weights and budget must not be negative, and priors and max_copies must be positive"
        )

    targets = allocate_capped_targets(
        source_weights, max_copies * sizes.astype(float), budget * sizes.sum()
    )
    tilts = _solve_dual(
        units, names, targets, np.log(max_copies / min_priors), max_copies
    )
    columns = (sizes, targets, tilts, -(-counts // LOT_DOCUMENTS))
    rows = zip(names, *(column.tolist() for column in columns), strict=True)
    return create_small_df(units.sparkSession, rows, SOURCES)


def _solve_dual(
    units: DataFrame,
    names: list,
    targets: np.ndarray,
    max_tilts: np.ndarray,
    max_copies: int,
) -> np.ndarray:
    """Solve for the tilts with Newton's method, computing the gradient and Hessian in one aggregation per step.

    The gradient is the expected token count minus the target. The Hessian is diagonal, since each document
    has one source, and equals the expected token count of uncapped documents. Steps are taken on the log
    of the expected token count, which is nearly linear in the tilt, and stay within a shrinking bracket.
    At or above ``max_tilts``, every document of a source is capped.
    """
    tilts = np.where(targets > 0, np.minimum(0, max_tilts), -np.inf)
    low = np.full(len(names), -np.inf)
    high = max_tilts
    expected = col("tokens") * _sampling_rate(max_copies)
    for _ in range(MAX_NEWTON_STEPS):
        tilts_df = create_small_df(
            units.sparkSession,
            zip(names, tilts.tolist(), strict=True),
            "source string, tilt double",
        )
        per_source = join_null_safe(units, broadcast(tilts_df), ["source"]).groupBy(
            "source"
        )
        sums = per_source.agg(
            F.sum(expected),
            F.sum(
                when(_sampling_rate(max_copies) < max_copies, expected).otherwise(0.0)
            ),
        )
        moments_by_source = {name: moments for name, *moments in sums.collect()}
        expected_totals, hessian = (
            np.array([moments_by_source[name] for name in names]).reshape(-1, 2).T
        )

        gradient = expected_totals - targets
        is_unconverged = np.abs(gradient) > 1e-7 * targets
        if not is_unconverged.any():
            # Floating-point sums vary slightly between runs. Round off the noise so copy counts stay deterministic.
            return tilts.round(9)
        low = np.where(gradient < 0, tilts, low)
        high = np.where(gradient > 0, tilts, high)
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.clip(
                np.log(targets / expected_totals) * expected_totals / hessian,
                -TRUST_RADIUS,
                TRUST_RADIUS,
            )
            proposed = np.minimum(tilts + step, max_tilts)
            bracketed = np.where(
                (low < proposed) & (proposed <= high), proposed, (low + high) / 2
            )
            tilts = np.where(is_unconverged, bracketed, tilts)
    raise ArithmeticError(f"the rates did not converge in {MAX_NEWTON_STEPS} steps")


def _round_rates(rates: DataFrame) -> DataFrame:
    """Round each rate down or up, keeping each lot's token count close to its expected value.

    Documents in a lot are processed from largest to smallest. The probability of rounding up is scaled by the
    lot's remaining token deficit, so small documents offset the rounding error of large ones.
    """

    def assign_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        deficit = 0.0
        for batch in batches:
            copies = []
            inputs = (
                batch.select(
                    ["turn", "tokens", "rate", "draw", "expected", "available"]
                )
                .to_pydict()
                .values()
            )
            for row_number, tokens, rate, draw, expected, available in zip(
                *inputs, strict=True
            ):
                deficit = expected if row_number == 1 else deficit
                base_copies, fraction = divmod(rate, 1)
                if not tokens or not fraction:
                    round_up = draw < fraction
                elif tokens > deficit or available - tokens < deficit:
                    round_up = max(tokens - deficit, 0) < max(
                        deficit - (available - tokens), 0
                    )
                else:
                    round_up = draw * expected < fraction * deficit
                deficit -= tokens * round_up
                copies.append(int(base_copies) + round_up)
            yield batch.select(output_cols).append_column(
                "copies", pa.array(copies, pa.int32())
            )

    output_cols = ["key", "size", "source_size", "target", "rate"]
    lot_window = Window.partitionBy("source", "lot").orderBy(desc("tokens"), "key")
    remaining_window = Window.partitionBy("source", "lot").orderBy(
        "tokens", desc("key")
    )
    fraction = col("rate") % 1
    ordered = (
        rates.withColumns(
            {"lot": pmod(xxhash64("key"), "lots"), "rate": F.round("rate", 7)}
        )
        .withColumn("expected", F.sum(col("tokens") * fraction).over(remaining_window))
        .withColumn(
            "available", F.sum(col("tokens") * ceil(fraction)).over(remaining_window)
        )
        .withColumns(
            {
                "turn": F.row_number().over(lot_window),
                "draw": pmod(xxhash64(lit(1), "key"), 2**32) / 2**32,
            }
        )
        .sortWithinPartitions("source", "lot", "turn")
    )
    return ordered.mapInArrow(assign_copies, PLAN)
