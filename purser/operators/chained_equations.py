"""Multiple imputation by chained equations (MICE), with results pooled by Rubin's rules.

Each incomplete column is regressed on all the others, with categorical columns one-hot encoded.
Least squares needs only Gram matrices, so one pass over the table refits every model of every
chain. Bayesian bootstrap weights propagate parameter uncertainty into the draws. A fitted
indicator is not a probability, so it is calibrated by histogram binning: a level's probability is
its observed frequency among rows with a similar fitted value.

Draws are deterministic given the row's seed, so each pass replays the earlier sweeps instead of
storing one copy of the table per chain and sweep, and a retried task produces the same values.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise, product
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    sqrt,
    try_divide,
    var_samp,
    when,
)
from pyspark.sql.types import StructType

from purser.functions.statistics import t_95
from purser.operators.numeric import batch_to_matrix, coalesce_batches, sum_over_blocks

# Added to the Gram matrix diagonal to keep it invertible with constant or duplicate predictors.
RIDGE_PENALTY = 1e-2

# Calibration bin centres. Each fitted indicator is rounded to the nearest one.
_QUANTILE_GRID = np.linspace(0, 1, 41)

# Rows are grouped by missingness pattern in blocks of _BLOCK_BYTES to amortise the overhead of rare
# patterns, then processed in chunks of _DESIGN_ROWS so the design matrix fits in the CPU cache.
_BLOCK_BYTES = 16 << 20
_DESIGN_ROWS = 4_000


class ImputationTarget(NamedTuple):
    """A double column to impute: either numeric, or categorical with codes from 1 to `levels`.

    `start` is the initial fill value, used until the first draw.
    """

    name: str
    levels: int = 0
    start: float = 0.0


def impute_chained(
    rows: DataFrame,
    seed: str,
    predictors: Sequence[str],
    targets: Sequence[ImputationTarget],
    chains: int,
    sweeps: int,
) -> DataFrame:
    """Return each row once per `chain`, with fully imputed `drawn_<target>` columns.

    `seed` names a double column that is unique per row, and the predictors must be non-null. The
    seed, predictor and target columns are dropped from the result. Each sweep scans the input once.
    """
    columns = [seed, *predictors, *[target.name for target in targets]]
    rows = rows.withColumns({name: col(name).cast("double") for name in columns})
    sampler = _Sampler(len(predictors), targets, chains)
    for _ in range(sweeps):
        sampler.add_sweep(
            sum_over_blocks(rows, columns, sampler.summarise, _BLOCK_BYTES)
        )

    schema = StructType(list(rows.drop(*columns).schema)).add("chain", "long")
    for target in targets:
        schema.add(f"drawn_{target.name}", "double")

    def impute_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, _BLOCK_BYTES):
            passthrough_cols = batch.drop_columns(columns).columns
            for chain, imputed in enumerate(
                sampler.draws(batch_to_matrix(batch.select(columns)))
            ):
                new_cols = [np.full(len(batch), chain), *imputed]
                yield pa.record_batch(
                    [*passthrough_cols, *new_cols], names=schema.names
                )

    return rows.mapInArrow(impute_partition, schema)


def pool_estimates(estimates: DataFrame, by: Sequence[str]) -> DataFrame:
    """Pool each group's `estimate` and `variance` across chains, with a 95% confidence interval.

    `filling_share` is the fraction of the total variance attributable to missing values.
    """
    chains = count("estimate")
    between = (1 + try_divide(lit(1), chains)) * coalesce(
        var_samp("estimate"), lit(0.0)
    )
    variance = avg("variance") + between
    share = when(variance == 0, 0.0).otherwise(between / variance)
    margin_of_error = t_95(share * share / greatest(chains - 1, lit(1))) * sqrt(
        variance
    )
    return estimates.groupBy(*by).agg(
        avg("estimate").alias("estimate"),
        sqrt(variance).alias("standard_error"),
        (avg("estimate") - margin_of_error).alias("low"),
        (avg("estimate") + margin_of_error).alias("high"),
        share.alias("filling_share"),
    )


class _Model(NamedTuple):
    """Regression weights for one target.

    Numeric targets use `spread`, the residual standard deviation. Categorical targets use
    `chances`, the calibrated probabilities per level and bin.
    """

    weights: np.ndarray
    spread: float
    chances: np.ndarray

    def slots(self, design: np.ndarray) -> np.ndarray:
        """Return the nearest bin for each level and row, as a flat index into `chances`."""
        fitted = self.weights.T @ design
        fitted.clip(0, 1, out=fitted)
        fitted /= _QUANTILE_GRID[1]
        bin_indices = np.rint(fitted, out=fitted).astype(int)
        bin_indices += len(_QUANTILE_GRID) * np.arange(len(bin_indices))[:, None]
        return bin_indices

    def tally(self, design: np.ndarray, indicators: np.ndarray) -> np.ndarray:
        """Count the total and positive rows for each level and calibration bin."""
        bin_indices = self.slots(design).ravel()
        size = self.chances.size
        positive_bins = bin_indices[np.flatnonzero(indicators == 1)]
        counts = np.bincount(bin_indices, None, size), np.bincount(
            positive_bins, None, size
        )
        return np.reshape(counts, (2, *self.chances.shape))


class _Sampler:
    """Holds the models from all completed sweeps and applies them to blocks of rows.

    A block's columns are the seed, the predictors and the targets. Its design matrix replaces the
    seed with an intercept and encodes the targets. The matrix is stored transposed so that each
    term is contiguous in memory.
    """

    def __init__(
        self, num_predictors: int, targets: Sequence[ImputationTarget], chains: int
    ):
        self._fixed = 1 + num_predictors
        self._targets = list(targets)
        self._chains = chains
        self._lay_out([1.0 + np.arange(target.levels or 1) for target in targets])
        self._full_width = self._width
        self._models: dict[tuple[int, int, int], _Model] = {}
        self._sweeps = 0

    def summarise(self, block: np.ndarray) -> np.ndarray:
        """Compute Gram matrices and bin counts per chain and target, over its observed rows."""
        grams, bin_counts = self._zero_sums()
        for row_indices, missing in self._patterns(block):
            rows = block[row_indices]
            for chain, (design, _) in enumerate(self._replay(rows, missing)):
                bootstrap_weight = -np.log(_draw_uniform(rows, chain, self._sweeps))
                weighted = design * np.sqrt(bootstrap_weight)
                grams[chain, ~missing] += weighted @ weighted.T
                for index, (target, term_slice) in enumerate(
                    zip(self._targets, self._places)
                ):
                    if target.levels and self._sweeps and not missing[index]:
                        model = self._models[chain, self._sweeps - 1, index]
                        bin_counts[chain, :, term_slice] += model.tally(
                            design, design[term_slice]
                        )
        return np.append(grams, bin_counts)

    def add_sweep(self, sums: np.ndarray) -> None:
        """Refit every model from the output of `summarise`, summed over the whole table."""
        grams, bin_counts = self._zero_sums()
        if sums.size:
            grams.flat, bin_counts.flat = np.split(sums, [grams.size])
        if not self._sweeps:
            term_mask = self._drop_absent_levels(grams)
            grams = grams[:, :, term_mask][..., term_mask]
            bin_counts = bin_counts[:, :, term_mask]
        for chain, (index, term_slice) in product(
            range(self._chains), enumerate(self._places)
        ):
            totals, positives = bin_counts[chain, :, term_slice]
            # Smooth sparse or empty bins towards the uncalibrated fitted value.
            probabilities = (positives + _QUANTILE_GRID) / (totals + 1)
            weights, residual_std = _fit_ridge(
                grams[chain, index], term_slice, self._full_width
            )
            self._models[chain, self._sweeps, index] = _Model(
                weights, residual_std, probabilities
            )
        self._sweeps += 1

    def draws(self, block: np.ndarray) -> np.ndarray:
        """Return the block's values per chain and target, with missing values imputed."""
        imputed = np.empty((self._chains, len(self._targets), len(block)))
        for indices, missing in self._patterns(block):
            imputed[:, :, indices] = [
                values for _, values in self._replay(block[indices], missing)
            ]
        return imputed

    def _lay_out(self, levels: list[np.ndarray]) -> None:
        """Assign each target a design matrix slice: one term per level, or one term if numeric."""
        offsets = list(accumulate(map(len, levels), initial=self._fixed))
        self._places, self._width = [
            slice(*pair) for pair in pairwise(offsets)
        ], offsets[-1]
        self._levels = levels

    def _drop_absent_levels(self, grams: np.ndarray) -> np.ndarray:
        """Drop unobserved levels from the design matrix and return a mask of the retained terms.

        An unobserved level has zero weight and zero probability. The first level is always retained
        because it is the fallback draw when all probabilities are zero.
        """
        mask = grams.diagonal(axis1=2, axis2=3).any(axis=(0, 1))
        mask[[*range(self._fixed), *[terms.start for terms in self._places]]] = True
        self._lay_out(
            [levels[mask[terms]] for levels, terms in zip(self._levels, self._places)]
        )
        return mask

    def _encode(self, index: int, values: np.ndarray) -> np.ndarray:
        """One-hot encode a categorical target, or return a numeric target as a single term."""
        is_categorical = self._targets[index].levels
        return (
            values == self._levels[index][:, None] if is_categorical else values[None]
        )

    def _zero_sums(self) -> tuple[np.ndarray, np.ndarray]:
        grams = np.zeros((self._chains, len(self._targets), self._width, self._width))
        return grams, np.zeros((self._chains, 2, self._width, len(_QUANTILE_GRID)))

    def _patterns(self, block: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of row indices by missingness pattern, with a mask of missing targets."""
        missing = np.isnan(block[:, self._fixed :])
        patterns = missing @ (1 << np.arange(len(self._targets)))
        for pattern in np.unique(patterns):
            row_indices = np.flatnonzero(patterns == pattern)
            for offset in range(0, len(row_indices), _DESIGN_ROWS):
                yield row_indices[offset : offset + _DESIGN_ROWS], missing[
                    row_indices[0]
                ]

    def _replay(
        self, rows: np.ndarray, missing: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Replay all sweeps and yield each chain's design matrix and target values.

        The rows must share a missingness pattern. Each chain overwrites the design matrix in place.
        """
        init = np.where(
            missing, [target.start for target in self._targets], rows[:, self._fixed :]
        )
        init = np.ascontiguousarray(init.T)
        encoded = [self._encode(index, values) for index, values in enumerate(init)]
        design = np.ones((self._width, len(rows)))
        np.concatenate([rows[:, 1 : self._fixed].T, *encoded], out=design[1:])
        # A single missing target depends on no other draw, so only the last sweep matters.
        sweeps = range(self._sweeps) if missing.sum() > 1 else range(self._sweeps)[-1:]
        for chain in range(self._chains):
            values = init.copy()
            for index in np.flatnonzero(missing):
                design[self._places[index]] = encoded[index]
            for sweep, index in product(sweeps, np.flatnonzero(missing)):
                values[index] = self._draw(rows, design, (chain, sweep, index))
                design[self._places[index]] = self._encode(index, values[index])
            yield design, values

    def _draw(
        self, rows: np.ndarray, design: np.ndarray, key: tuple[int, int, int]
    ) -> np.ndarray:
        model = self._models[key]
        uniform = _draw_uniform(rows, *key)
        if self._targets[key[-1]].levels:
            cumulative = model.chances.take(model.slots(design))
            for previous, current in pairwise(cumulative):
                current += previous
            return self._levels[key[-1]][
                (cumulative < uniform * cumulative[-1]).sum(axis=0)
            ]
        normal = np.sqrt(-2 * np.log(uniform)) * np.cos(
            2 * np.pi * _draw_uniform(rows, *key, 0)
        )
        return model.weights[:, 0] @ design + model.spread * normal


def _draw_uniform(rows: np.ndarray, *stream_ids: int) -> np.ndarray:
    """Draw one uniform value in (0, 1) per row, determined by the row's seed and the stream IDs."""
    key = np.random.SeedSequence([len(stream_ids), *stream_ids]).generate_state(
        1, np.uint64
    )
    return (
        (pd.util.hash_array(rows[:, 0].view(np.uint64) ^ key) >> 12) + 0.5
    ) / 2.0**52


def _fit_ridge(gram: np.ndarray, place: slice, terms: int) -> tuple[np.ndarray, float]:
    """Regress the terms at `place` on the rest; return the weights and residual standard deviation.

    `terms` is the full width of the design matrix, including unobserved levels. The standard
    deviation only applies to numeric targets.
    """
    predictors = np.delete(np.arange(len(gram)), place)
    xx = gram[np.ix_(predictors, predictors)] + RIDGE_PENALTY * np.eye(len(predictors))
    xy = gram[:, place]
    weights = np.zeros_like(xy)
    weights[predictors] = np.linalg.solve(xx, xy[predictors])
    rss = max(np.trace(gram[place, place]) - (weights * xy).sum(), 0.0)
    weighted_count = gram[0, 0]
    return weights, np.sqrt(rss / max(weighted_count - (terms - 1), 1.0))
