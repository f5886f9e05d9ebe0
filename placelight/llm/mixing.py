"""Mix sources to target weights using entropy balancing (Hainmueller, 2012).

Among all sampling rates that meet each source's token target, the following are the closest to
uniform in relative entropy per token:

    rate = min(max_copies, exp(source level + tilt . document features))

Features are quantities whose token-weighted mean is constrained, such as length or a quality
score, which reweighting the sources would otherwise shift. The levels (per-source intercepts) and
tilt (feature coefficients) minimise the convex dual. Each Newton iteration is one aggregation
over a narrow projection of all documents and collects only one row per source. Documents are
processed with built-in SQL functions only.
"""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from placelight.functions.vectors import array_literal
from placelight.operators.bounded import collect_at_most
from placelight.operators.joins import null_safe_join
from placelight.operators.ranking import with_exclusive_prefix_sum
from placelight.sources.scratch import materialize

Source = str | None
Weights = Mapping[Source, float] | Callable[[list[Source]], Sequence[float]]

_TOLERANCE = 1e-6
_MAX_PASSES = 200
# An intercept that dominates any tilt, fixing the rate at ``max_copies`` (or 0 when negated).
_PINNED = 1e6
# Maximum rounding passes, and the relative error from a source's target that triggers another.
_ROUNDING_PASSES, _CLOSE_ENOUGH = 5, 0.002
_NO_PRIORITY = -1.0


@dataclass(frozen=True)
class MomentConstraint:
    """Constrains a feature's token-weighted mean to ``mean``, or to its input mean if None.

    Source targets take precedence, so a conflicting constraint is only approximated. Null and
    non-finite feature values are imputed with the target mean.
    """

    feature: Column
    mean: float | None = None


@dataclass(frozen=True)
class MixResult:
    """The sampling plan and the resampled documents.

    Attributes:
        plan: For each input row, the key, ``size``, ``source_size``, its source's ``target``,
            sampled tokens (``taken``), ``source``, ``rate`` and ``copies``.
        documents: The input rows, each repeated ``copies`` times, without shuffling any text.
    """

    plan: DataFrame
    documents: DataFrame


class DualSums(NamedTuple):
    """Per-source, token-weighted sums of the dual's integrand and its first two derivatives.

    The derivatives are taken along the vector (1, features).
    """

    value: np.ndarray
    gradient: np.ndarray
    hessian: np.ndarray


def mix_sources(
    documents: DataFrame,
    size: Column,
    weights: Weights,
    *,
    volume: float = 1.0,
    max_copies: int = 4,
    moments: Sequence[MomentConstraint] = (),
    slack: float = 0.01,
    seed: int = 0,
    key: str = "doc_id",
    source: str = "source",
    max_sources: int = 100_000,
) -> MixResult:
    """Resample documents so that each source contributes its target share of tokens.

    Each source's token count is within half a document of its target, and results are
    deterministic. Null is treated as a regular source. Documents with a null or zero size are
    never sampled. Duplicate rows are rounded together as one longer document, and the rest of
    their source compensates where possible. Empty input gives an empty mix.

    Args:
        size: Token count of each document.
        weights: A mapping from source to weight (0 if missing), or a function that takes the
            sources, in code point order with null last, and returns their weights.
        volume: Output token count as a multiple of the input token count.
        max_copies: Maximum copies per document. Tokens that a source cannot supply within this
            limit are redistributed to the other sources by weight.
        slack: Allowed deviation of a moment from its target mean, in standard deviations per unit
            of tilt.
        max_sources: Maximum number of sources. Exceeding it raises an error, since per-source
            totals are collected to the driver.
    """
    features = [f"feature_{index}" for index in range(len(moments))]
    metadata_cols = [
        F.col(key).alias("key"),
        F.col(source).cast("string").alias("source"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        *(
            _finite_or_null(moment.feature).alias(name)
            for moment, name in zip(moments, features)
        ),
    ]
    metadata = materialize(documents.select(*metadata_cols), "mix-sizes")
    totals = dict(
        collect_at_most(metadata.groupBy("source").sum("size"), max_sources, "sources")
    )
    names = sorted(totals, key=lambda name: (name is None, name))
    sizes = [totals[name] for name in names]
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    targets = capped_targets(sizes, source_weights, volume, max_copies)
    source_ids = metadata.sparkSession.range(1).select(
        F.posexplode(array_literal(names, "string")).alias("number", "source")
    )
    standardised = _standardize_features(metadata, moments, features)

    def prepare_rows(df: DataFrame) -> DataFrame:
        return null_safe_join(df, F.broadcast(source_ids), ["source"]).withColumns(
            standardised
        )

    def compute_sums(intercepts: np.ndarray, tilt: np.ndarray) -> DualSums:
        return _dual_sums(
            prepare_rows(metadata), features, intercepts, tilt, max_copies
        )

    intercepts, tilt = solve_dual(
        compute_sums, sizes, targets, len(features), max_copies, slack
    )

    def with_rates(df: DataFrame) -> DataFrame:
        rate = _rate(_log_rate(features, intercepts, tilt), max_copies)
        df = prepare_rows(df).withColumn(
            "rate", F.when(F.col("size") > 0, rate).otherwise(0.0)
        )
        return df.withColumn("priority", _rounding_priority(seed))

    copies = (
        F.floor("rate") + _should_round_up(with_rates(metadata), targets).cast("int")
    ).cast("int")
    plan = with_rates(metadata).select(
        F.col("key").alias(key),
        "size",
        _lookup_by_source(sizes, "long").alias("source_size"),
        _lookup_by_source(targets).alias("target"),
        (copies * F.col("size")).alias("taken"),
        "source",
        "rate",
        copies.alias("copies"),
    )
    rows = with_rates(documents.select(F.struct("*").alias("row"), *metadata_cols))
    repeated = rows.select("row", F.explode(F.array_repeat(F.lit(0), copies)))
    return MixResult(plan, repeated.select("row.*"))


def capped_targets(
    sizes: Sequence[int], weights: Sequence[float], volume: float, max_copies: int
) -> list[float]:
    """Allocate ``volume`` times all tokens by weight, redistributing any over a source's cap."""
    if volume < 0 or max_copies < 1 or any(weight < 0 for weight in weights):
        raise ValueError(
            "Volume and weights cannot be negative, nor max_copies below 1"
        )
    shares = {
        index: Fraction(weight) for index, weight in enumerate(weights) if weight > 0
    }
    remaining_tokens = Fraction(volume) * sum(sizes)
    remaining_weight = sum(shares.values())
    targets = [0.0] * len(sizes)
    for index in sorted(shares, key=lambda index: sizes[index] / shares[index]):
        target = min(
            remaining_tokens * shares[index] / remaining_weight,
            max_copies * sizes[index],
        )
        targets[index] = float(target)
        remaining_tokens -= target
        remaining_weight -= shares[index]
    return targets


def solve_dual(
    compute_sums: Callable[[np.ndarray, np.ndarray], DualSums],
    sizes: Sequence[int],
    targets: Sequence[float],
    n_features: int,
    max_copies: int,
    slack: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Find the intercepts and tilt that minimise the dual, by Newton's method with step halving."""
    sizes = np.array(sizes, dtype=float)
    targets = np.array(targets, dtype=float)
    is_free = (targets > 0) & (targets < max_copies * sizes)
    intercepts = np.where(targets > 0, _PINNED, -_PINNED)
    tilt = np.zeros(n_features)
    if not is_free.any():
        return intercepts, tilt
    free_targets = targets[is_free]
    total = targets.sum()
    params = np.concatenate([np.log(free_targets / sizes[is_free]), tilt])
    step = np.zeros_like(params)
    best_objective = math.inf
    for _ in range(_MAX_PASSES):
        intercepts[is_free], tilt = np.split(params + step, [len(free_targets)])
        sums = compute_sums(intercepts, tilt)
        # Pinned sources have fixed rates, so their contribution to the dual is linear in the tilt.
        objective = (
            sums.value[is_free].sum() + sums.gradient[~is_free, 1:].sum(axis=0) @ tilt
        )
        objective += (
            slack * total * (tilt @ tilt) / 2 - intercepts[is_free] @ free_targets
        )
        if objective > best_objective + 1e-12 * total:
            step /= 2
            continue
        params, best_objective = params + step, objective
        intercept_grad = sums.gradient[is_free, 0] - free_targets
        tilt_grad = sums.gradient[:, 1:].sum(axis=0) + slack * total * tilt
        if (
            np.abs(
                np.concatenate([intercept_grad / free_targets, tilt_grad / total])
            ).max()
            <= _TOLERANCE
        ):
            # Round away floating-point noise from Spark's nondeterministic summation order.
            return intercepts.round(9), tilt.round(9)
        step = _newton_step(
            sums.hessian[is_free], intercept_grad, tilt_grad, slack * total
        )
    raise RuntimeError("The mix did not converge; allow its moments more slack")


def _newton_step(
    hessian: np.ndarray, intercept_grad: np.ndarray, tilt_grad: np.ndarray, ridge: float
) -> np.ndarray:
    """Compute a Newton step from a small Schur complement, as only the tilt couples sources."""
    curvature = np.maximum(hessian[:, 0, 0], 1e-9)
    means = hessian[:, 0, 1:] / curvature[:, None]
    schur = hessian[:, 1:, 1:].sum(axis=0) - means.T @ hessian[:, 0, 1:]
    tilt_step = np.linalg.solve(
        schur + ridge * np.eye(len(tilt_grad)), means.T @ intercept_grad - tilt_grad
    )
    tilt_step /= max(1.0, np.linalg.norm(tilt_step) / 4)
    # Rates are exponential in the intercept, so apply the linear step multiplicatively.
    intercept_step = np.log(np.clip(1 - intercept_grad / curvature, 0.25, 100))
    return np.concatenate([intercept_step - means @ tilt_step, tilt_step])


def _dual_sums(
    df: DataFrame,
    features: list[str],
    intercepts: np.ndarray,
    tilt: np.ndarray,
    max_copies: int,
) -> DualSums:
    overshoot = F.greatest(F.col("log_rate") - math.log(max_copies), F.lit(0.0))
    tokens = F.col("size") * _rate(F.col("log_rate"), max_copies)
    uncapped_tokens = F.when(overshoot == 0, tokens).otherwise(0.0)
    covariates = [F.lit(1.0), *map(F.col, features)]
    sums = (
        df.withColumn("log_rate", _log_rate(features, intercepts, tilt))
        .groupBy("number")
        .agg(
            F.sum(tokens * (1 + overshoot)),
            F.array(*(F.sum(tokens * covariate) for covariate in covariates)),
            F.array(
                *(
                    F.array(*(F.sum(uncapped_tokens * a * b) for b in covariates))
                    for a in covariates
                )
            ),
        )
    )
    _, *columns = zip(*sorted(sums.collect()), strict=True)
    return DualSums(*map(np.array, columns))


def _standardize_features(
    metadata: DataFrame, moments: Sequence[MomentConstraint], features: list[str]
) -> dict[str, Column]:
    """Centre each feature on its target mean and scale by its token-weighted standard deviation."""
    columns = {}
    for moment, name in zip(moments, features, strict=True):
        feature = F.col(name)
        power_sums = (F.sum(F.col("size") * feature**power) for power in range(3))
        tokens, sum_x, sum_x2 = (
            total or 0.0 for total in metadata.agg(*power_sums).first()
        )
        mean = sum_x / max(tokens, 1)
        variance = sum_x2 / max(tokens, 1) - mean**2
        stddev = math.sqrt(variance) if variance > 1e-12 * mean**2 else math.inf
        target_mean = mean if moment.mean is None else moment.mean
        target_mean, stddev = (float(f"{value:.9g}") for value in (target_mean, stddev))
        columns[name] = F.coalesce((feature - target_mean) / stddev, F.lit(0.0))
    return columns


def _rounding_priority(seed: int) -> Column:
    """Return the Pareto sampling priority for rounding a rate up, or null for an integer rate.

    Selecting the lowest priorities includes each document with a probability approximately equal
    to the fractional part of its rate.
    """
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key", "size"), 12)
    uniform_hash = (bits + 0.5) / 2.0**52
    fraction = F.col("rate") % 1
    return F.when(
        fraction > 1e-100, uniform_hash / (1 - uniform_hash) * (1 - fraction) / fraction
    )


@dataclass
class _RoundingState:
    """Search state for choosing which documents to round up to reach one source's target.

    Attributes:
        gap: Tokens needed from the queue, which still holds ``queued`` tokens.
        settled: Whether each document removed from the queue is rounded up, keyed by priority.
        miss: Absolute error of the best solution so far. That solution rounds up priorities up to
            and including ``cutoff``, with the decision inverted for ``exceptions``.
    """

    gap: float
    queued: int
    settled: dict[float, bool] = field(default_factory=dict)
    miss: float = math.inf
    cutoff: float = _NO_PRIORITY
    exceptions: list[float] = field(default_factory=list)

    def consider(self, candidate: Row) -> None:
        """Update the best solution if a `_find_rounding_cutoffs` row has a lower error."""
        error = candidate.filler.miss if candidate.filler else abs(candidate.left)
        if error < self.miss:
            decisions = self.settled | (
                {candidate.filler.priority: True} if candidate.filler else {}
            )
            self.miss, self.cutoff = error, candidate.cutoff
            self.exceptions = [
                priority
                for priority, round_up in decisions.items()
                if round_up != (priority <= candidate.cutoff)
            ]

    def settle_blocker(self, candidate: Row) -> None:
        """Round the first document that did not fit in the direction the rest can best offset."""
        priority, size = candidate.blocker
        self.queued -= size
        excess = max(size - self.gap, 0)
        shortfall = max(self.gap - self.queued, 0)
        self.settled[priority] = (excess, size - candidate.left) < (
            shortfall,
            candidate.left,
        )
        self.gap -= size * self.settled[priority]


def _should_round_up(rates: DataFrame, targets: list[float]) -> Column:
    """Return a boolean column that is true where a row gets ``floor(rate) + 1`` copies.

    For each source, select documents in priority order while they fit the target, then add the one
    that best fills the remaining gap. If a long or heavily duplicated document blocks the queue,
    round it separately and retry. The result is encoded as a few priorities per source, so each
    row can be evaluated independently.
    """
    sort_keys = ["number", "priority"]
    priority = F.col("priority")
    size = F.col("size")
    totals = rates.groupBy("number").agg(
        F.sum(F.floor("rate") * size).alias("certain"),
        F.sum(F.when(priority.isNotNull(), size).otherwise(0)).alias("queued"),
    )
    totals = sorted(totals.collect())
    states = [
        _RoundingState(targets[index] - base_tokens, queued)
        for index, base_tokens, queued in totals
    ]
    source_offset = _lookup_by_source(
        accumulate((total.queued for total in totals), initial=0), "long"
    )
    queue = (
        rates.filter(priority.isNotNull())
        .groupBy(*sort_keys)
        .agg(F.sum(size).alias("size"))
    )
    queue = with_exclusive_prefix_sum(queue, sort_keys, size, "before")
    queue = queue.select(
        *sort_keys, size, (F.col("before") - source_offset + size).alias("end")
    )
    for _ in range(_ROUNDING_PASSES):
        blocker_priorities = [_NO_PRIORITY] * len(states)
        blocker_sizes = [0] * len(states)
        for candidate in _find_rounding_cutoffs(queue, [state.gap for state in states]):
            state = states[candidate.number]
            state.consider(candidate)
            if (
                candidate.blocker
                and state.miss > _CLOSE_ENOUGH * targets[candidate.number]
            ):
                state.settle_blocker(candidate)
                (
                    blocker_priorities[candidate.number],
                    blocker_sizes[candidate.number],
                ) = candidate.blocker
        if not any(blocker_sizes):
            break
        blocker_priority = _lookup_by_source(blocker_priorities)
        new_end = F.col("end") - F.when(
            priority > blocker_priority, _lookup_by_source(blocker_sizes, "long")
        ).otherwise(0)
        queue = queue.filter(
            (blocker_priority > 0) & (priority != blocker_priority)
        ).withColumn("end", new_end)
    within_cutoff = priority <= _lookup_by_source(state.cutoff for state in states)
    exceptions = _lookup_by_source(
        (state.exceptions for state in states), "array<double>"
    )
    return F.coalesce(
        within_cutoff != F.array_contains(exceptions, priority), F.lit(False)
    )


def _find_rounding_cutoffs(queue: DataFrame, gaps: list[float]) -> list[Row]:
    """Find where each source's cumulative token count (``end``) exceeds its gap.

    Returns one row per source with the last priority that fits (``cutoff``), the remaining tokens
    (``left``), the first document that does not fit (``blocker``), and the document that most
    reduces the remaining error (``filler``), if any.
    """
    priority = F.col("priority")
    size = F.col("size")
    gap = _lookup_by_source(gaps)
    fits = F.col("end") <= gap
    cutoffs = queue.groupBy("number").agg(
        F.max(F.when(fits, priority).otherwise(_NO_PRIORITY)).alias("cutoff"),
        F.min(F.when(fits, gap - F.col("end")).otherwise(gap)).alias("left"),
        F.min(F.when(~fits, F.struct(priority, size))).alias("blocker"),
    )
    error = F.abs(size - F.col("left"))
    reduces_error = ~fits & (error < F.col("left"))
    best_fit = F.min(
        F.when(reduces_error, F.struct(error.alias("miss"), priority))
    ).alias("filler")
    return (
        queue.join(F.broadcast(cutoffs), "number")
        .groupBy(*cutoffs.columns)
        .agg(best_fit)
        .collect()
    )


def _log_rate(features: list[str], intercepts: np.ndarray, tilt: np.ndarray) -> Column:
    terms = (
        F.col(name) * float(slope) for name, slope in zip(features, tilt, strict=True)
    )
    return sum(terms, _lookup_by_source(intercepts.tolist()))


def _rate(log_rate: Column, max_copies: int) -> Column:
    return F.least(F.exp(log_rate), F.lit(float(max_copies)))


def _lookup_by_source(values: Iterable, element_type: str = "double") -> Column:
    return array_literal(values, element_type)[F.col("number")]


def _finite_or_null(feature: Column) -> Column:
    value = feature.cast("double")
    return F.when(F.abs(value) < math.inf, value)
