"""Report tables with confidence intervals that account for imputation uncertainty.

Missing values are imputed in two steps. Chained equations sample the fare, and a stratum for each
of age, cabin and port. The value itself is then sampled from all observed values in that stratum,
weighted by frequency, so any observed age, cabin or port can be selected.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    avg,
    coalesce,
    collect_list,
    concat,
    explode,
    expm1,
    floor,
    greatest,
    inline,
    lit,
    log,
    sequence,
    size,
    struct,
    try_divide,
    when,
)

from purser.functions.features import flag, log_scale
from purser.functions.statistics import clamp, hashed_gamma, hashed_uniform
from purser.operators.categories import (
    with_weighted_sample,
    with_target_encoding,
    with_strata,
)
from purser.operators.chained_equations import (
    ImputationTarget,
    impute_chained,
    pool_estimates,
)
from purser.operators.frequencies import aggregate_marginals, value_counts
from purser.plans.manifest.cleaning import merge_and_clean
from purser.plans.manifest.features import AGE_BOUNDS, with_features
from purser.plans.manifest.merging import load_inputs
from purser.plans.manifest.report import (
    REPORT_GROUPS,
    REPORT_KEY,
    REPORT_TABLES,
    ReportTable,
)
from purser.schema import AGE_RANGE, ID
from purser.sources.scratch import checkpoint, checkpoint_observed

CHAINS = 5
SWEEPS = 4

# Maximum number of strata for cabins (grouped by deck) and for ports.
STRATA = 12

# Ages are far from normally distributed, so they are modelled in bands that subdivide the report's
# age groups.
AGE_BAND_BOUNDS = sorted([*AGE_BOUNDS, 6, 25, 32, 40, 50])

# None of the standard report tables uses the deck, so add an eighth table for it.
POOLED_TABLES = REPORT_TABLES | {"survival_by_deck": ReportTable("deck")}
GROUP_COLUMNS = (*REPORT_GROUPS, "deck")
COUNT_MEASURES = ("total_passengers", "survived_count")

# Scale factor that converts sampled frequencies to integer weights.
_PARTS_PER_ROW = 1_000


def draw_imputations(
    cleaned_df: DataFrame, num_chains: int = CHAINS, num_sweeps: int = SWEEPS
) -> DataFrame:
    """Impute age, fare, cabin and port in cleaned data, with one row per passenger and `chain`.

    A column with no observed values can't be imputed and stays null.
    """
    log_fare = log_scale(F.col("fare"))
    deck = when(F.col("cabin").isNotNull(), F.col("deck"))
    features_df = with_features(cleaned_df).withColumn("deck", deck)
    columns = [ID, "survived", "age", "fare", "cabin", "is_alone", *GROUP_COLUMNS]
    base_df, means = checkpoint_observed(
        features_df.select(*columns), log_fare=avg(log_fare)
    )

    age_band = 1 + sum(
        (F.col("age") >= bound).cast("bigint") for bound in AGE_BAND_BOUNDS
    )
    encoded_df = with_strata(base_df, "deck", log_fare, STRATA, "cabin_stratum")
    encoded_df = with_strata(
        encoded_df, "embarked", log_fare, STRATA, "embarked_stratum"
    )
    encoded_df, predictors = _with_predictors(encoded_df, base_df)
    numeric_cols = {
        "age_stratum": age_band,
        "log_fare": log_fare,
        "seed": hashed_uniform(F.col(ID)),
    }
    encoded_df = checkpoint(
        encoded_df.withColumns(numeric_cols).drop("age_group", "deck")
    )

    strata_counts = {
        "age": len(AGE_BAND_BOUNDS) + 1,
        "cabin": STRATA,
        "embarked": STRATA,
    }
    targets = [
        ImputationTarget(f"{name}_stratum", count)
        for name, count in strata_counts.items()
    ]
    targets.append(ImputationTarget("log_fare", start=means["log_fare"] or 0.0))
    sampled_df = impute_chained(
        encoded_df, "seed", predictors, targets, num_chains, num_sweeps
    )
    fare = coalesce("fare", greatest(expm1("drawn_log_fare"), lit(0.0)))
    imputed_df = sampled_df.withColumn("fare", fare)
    # Sampling high-cardinality cabins needs a shuffle, so do it last, when the rows are narrowest.
    for name in ("age", "embarked", "cabin"):
        imputed_df = _impute_from_stratum(imputed_df, encoded_df, name, num_chains)
    return with_features(imputed_df, ["age_group", "deck"]).select("chain", *columns)


def _with_predictors(
    df: DataFrame, training_df: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Add non-null predictors, including the outcome so its associations aren't attenuated."""
    age = F.col("age")
    targets = {
        f"share_under_{bound}": (age < bound).cast("int") for bound in AGE_BOUNDS
    }
    targets |= {
        "usual_age": clamp(age, *AGE_RANGE),
        "usual_fare": log_scale(F.col("fare")),
    }
    conditions = {
        "lived": F.col("survived") == 1,
        "died": F.col("survived") == 0,
        "female": F.col("sex") == "female",
        "first_class": F.col("pclass") == 1,
        "second_class": F.col("pclass") == 2,
        "alone": F.col("is_alone") == 1,
    }
    row_features = {name: flag(condition) for name, condition in conditions.items()}
    row_features["log_family"] = log(clamp(coalesce("family_size", lit(1)), 1, 20))
    # Having relatives aboard suggests that a Miss is a child, but says little about a Mr.
    encoded_df = with_target_encoding(df, training_df, ["title", "is_alone"], targets)
    return encoded_df.withColumns(row_features), [*targets, *row_features]


def _impute_from_stratum(
    df: DataFrame, observed_df: DataFrame, column: str, num_chains: int
) -> DataFrame:
    """Impute a column's nulls, resampling frequencies per chain to reflect their uncertainty."""
    stratum = f"drawn_{column}_stratum"
    donors_df = observed_df.select(
        column, F.col(f"{column}_stratum").cast("double").alias(stratum)
    ).dropna()
    counts_df = value_counts(donors_df, [column], [stratum])
    chain = explode(sequence(lit(0), lit(num_chains - 1).cast("bigint")))
    frequency = hashed_gamma(F.col("occurrences"), F.col("value"), F.col("chain"))
    weights_df = counts_df.withColumn("chain", chain).select(
        "chain",
        stratum,
        "value",
        (1 + floor(_PARTS_PER_ROW * frequency)).alias("weight"),
    )
    uniform_draw = hashed_uniform(lit(column), F.col(ID), F.col("chain"))
    sampled_df = with_weighted_sample(
        df, weights_df, ["chain", stratum], uniform_draw, "drawn_value"
    )
    return sampled_df.withColumn(column, coalesce(column, "drawn_value")).drop(
        "drawn_value"
    )


def _compute_chain_estimates(imputed_df: DataFrame) -> DataFrame:
    """Compute a `figure` struct of estimate and variance for each chain, group and `measure`."""
    mean_measures = {
        "survival_rate_percent": F.col("survived") * 100.0,
        "avg_age": F.col("age"),
        "avg_fare": F.col("fare"),
    }
    aggs = {"total_passengers": F.count("*"), "survived_count": F.sum("survived")}
    # Counts describe this exact manifest, so imputation is their only source of variance.
    estimates = {
        name: _estimate_struct(F.sum(name).cast("double"), lit(0.0))
        for name in COUNT_MEASURES
    }
    for name, value in mean_measures.items():
        moments = {
            "n": F.count(value),
            "sum": F.sum(value),
            "squares": F.sum(value * value),
        }
        aggs |= {f"{name}_{moment}": expr for moment, expr in moments.items()}
        n, total, sum_squares = (F.sum(f"{name}_{moment}") for moment in moments)
        mean = try_divide(total, n)
        variance = F.abs(try_divide(sum_squares, n) - mean * mean)
        estimates[name] = _estimate_struct(mean, try_divide(variance, n - 1))

    groups_df = imputed_df.groupBy("chain", *GROUP_COLUMNS).agg(
        *[col.alias(name) for name, col in aggs.items()]
    )
    marginals_df = aggregate_marginals(
        groups_df,
        GROUP_COLUMNS,
        [col.alias(name) for name, col in estimates.items()],
        by=["chain"],
    )
    return marginals_df.unpivot(
        ["column_name", "group_value"], list(estimates), "measure", "figure"
    )


def _estimate_struct(estimate: Column, variance: Column) -> Column:
    return struct(estimate.alias("estimate"), variance.alias("variance"))


def build_pooled_report(imputed_df: DataFrame, num_chains: int = CHAINS) -> DataFrame:
    """Pool estimates across chains, returning one row per table, group and measure."""
    per_group_df = (
        _compute_chain_estimates(imputed_df)
        .groupBy("column_name", "group_value", "measure")
        .agg(collect_list("figure").alias("per_chain"))
    )

    # A group missing from a chain has a count of 0 in that chain, but no mean.
    pad_count = when(
        F.col("measure").isin(*COUNT_MEASURES), num_chains - size("per_chain")
    ).otherwise(0)
    zero = _estimate_struct(lit(0.0), lit(0.0))
    table_names = [
        when(
            (F.col("column_name") == table.group)
            & F.col("measure").isin(*table.measures),
            name,
        )
        for name, table in POOLED_TABLES.items()
    ]
    estimates_df = per_group_df.withColumn(
        "stat_table", explode(array_compact(array(*table_names)))
    ).select(
        *REPORT_KEY,
        "measure",
        inline(concat("per_chain", array_repeat(zero, pad_count))),
    )
    return pool_estimates(estimates_df, [*REPORT_KEY, "measure"])


def multiple_imputation_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return report tables pooled over five model-based imputations, with 95% intervals."""
    cleaned_df = merge_and_clean(load_inputs(spark, data_dir), fills=None)
    return build_pooled_report(draw_imputations(cleaned_df))
