"""Driver study: what explains line-month on-time performance.

The panel is the complete-case subset of the line reliability mart.  The
regression never moves rows to the driver: one aggregate computes the means,
population (co)variances and correlations of the three features and the
target; the 3 x 3 normal equations are solved on the driver.  Standardising
each feature by its population sigma turns raw slopes b into standardised
coefficients b * sigma with unchanged t statistics and R squared.

Cross-validation assigns each row to a fold by a hash of its key and computes,
in one ``groupBy(fold)``, the sums of products of [1, x, y] after centring on
the global means; the training Gram matrix of a fold is the total minus the
fold's own, so the five fits need no further pass over the data.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metroframe.functions import stats

TARGET = "otp_pct"
FEATURES = ("total_passengers", "wait_assessment_pct", "avg_fleet_mdbf")
LABELS = {
    "total_passengers": "Passengers per month",
    "wait_assessment_pct": "Trains at even intervals (%)",
    "avg_fleet_mdbf": "Miles between failures of the fleet",
}


def panel(mart: DataFrame, features: Sequence[str] = FEATURES, target: str = TARGET) -> DataFrame:
    """Complete-case rows of the mart: line, period, target and features."""
    cols = [target, *features]
    return mart.dropna(subset=cols).select("line_name", "period", *cols)


def panel_counts(mart: DataFrame, features: Sequence[str] = FEATURES, target: str = TARGET) -> DataFrame:
    """Kept and dropped row counts of the complete-case filter (one row)."""
    complete = None
    for c in (target, *features):
        cond = F.col(c).isNotNull()
        complete = cond if complete is None else complete & cond
    return mart.agg(F.count_if(complete).alias("kept"), F.count_if(~complete).alias("dropped"))


def _moments(df: DataFrame, features: Sequence[str], target: str) -> dict:
    aggs = [F.count(F.lit(1)).alias("n"), F.var_pop(target).alias("var_y")]
    for i, a in enumerate(features):
        aggs.append(F.stddev_pop(a).alias(f"sd_{i}"))
        aggs.append(F.covar_pop(a, target).alias(f"cy_{i}"))
        aggs.append(F.corr(a, target).alias(f"r_{i}"))
        for j in range(i, len(features)):
            aggs.append(F.covar_pop(a, features[j]).alias(f"c_{i}_{j}"))
    return df.agg(*aggs).first().asDict()


REGRESSION_SCHEMA = T.StructType([
    T.StructField("feature", T.StringType()),
    T.StructField("std_coef", T.DoubleType()),
    T.StructField("p_value", T.DoubleType()),
    T.StructField("corr_with_otp", T.DoubleType()),
    T.StructField("driver_rank", T.IntegerType()),
    T.StructField("n_observations", T.LongType()),
    T.StructField("r_squared", T.DoubleType()),
])


def regression(spark: SparkSession, panel_df: DataFrame, features: Sequence[str] = FEATURES,
               target: str = TARGET) -> DataFrame:
    """Standardised OLS coefficients, p-values, correlations, R squared and ranking."""
    m = _moments(panel_df, features, target)
    k = len(features)
    n = int(m["n"])
    if n <= k + 1:
        return spark.createDataFrame([], REGRESSION_SCHEMA)
    cov = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            cov[i, j] = cov[j, i] = m[f"c_{i}_{j}"]
    cxy = np.array([m[f"cy_{i}"] for i in range(k)])
    beta, se, _, r2 = stats.ols_from_moments(n, cov, cxy, m["var_y"])
    sd = np.array([m[f"sd_{i}"] for i in range(k)])
    std_coef = beta * sd
    pvals = [stats.t_two_sided_p(float(beta[i] / se[i]), n - k - 1) for i in range(k)]
    order = sorted(range(k), key=lambda i: (-abs(std_coef[i]), features[i]))
    rank = {i: r + 1 for r, i in enumerate(order)}
    rows = [(features[i], float(std_coef[i]), float(pvals[i]), m[f"r_{i}"], rank[i], n, float(r2))
            for i in range(k)]
    return spark.createDataFrame(rows, REGRESSION_SCHEMA)


CV_SCHEMA = T.StructType([
    T.StructField("n_folds", T.IntegerType()),
    T.StructField("n_observations", T.LongType()),
    T.StructField("cv_r_squared_mean", T.DoubleType()),
    T.StructField("cv_r_squared_std", T.DoubleType()),
    T.StructField("fold_r_squared", T.ArrayType(T.DoubleType())),
])


def fold_of(keys: Sequence[str], folds: int):
    """Deterministic fold id in 0..folds-1 from a hash of the row key."""
    return F.pmod(F.xxhash64(*keys), F.lit(folds)).cast("int")


def cross_validated_r2(spark: SparkSession, panel_df: DataFrame, folds: int = 5,
                       features: Sequence[str] = FEATURES, target: str = TARGET,
                       fold_keys: Sequence[str] = ("line_name", "period")) -> DataFrame:
    """k-fold out-of-sample R squared: mean and population std across folds."""
    cols = [*features, target]
    means = panel_df.agg(*[F.avg(c).alias(c) for c in cols]).first().asDict()
    centred = panel_df.select(fold_of(fold_keys, folds).alias("fold"),
                              *[(F.col(c) - F.lit(means[c])).alias(c) for c in cols])
    vec = ["_one", *cols]
    centred = centred.withColumn("_one", F.lit(1.0))
    sums = [F.sum(F.col(a) * F.col(b)).alias(f"{a}__{b}") for i, a in enumerate(vec) for b in vec[i:]]
    per_fold = centred.groupBy("fold").agg(*sums).collect()
    size = len(vec)
    grams = {}
    for row in per_fold:
        g = np.zeros((size, size))
        for i, a in enumerate(vec):
            for j in range(i, size):
                g[i, j] = g[j, i] = row[f"{a}__{vec[j]}"]
        grams[row["fold"]] = g
    total = sum(grams.values()) if grams else np.zeros((size, size))
    r2s = []
    for f in sorted(grams):
        test = grams[f]
        coef = stats.fit_with_intercept(total - test)
        sse = stats.sse_from_gram(test, coef)
        n_t = test[0, 0]
        sst = test[-1, -1] - test[0, -1] ** 2 / n_t if n_t else float("nan")
        r2s.append(1.0 - sse / sst if sst > 0 else float("nan"))
    n = int(total[0, 0])
    arr = np.array(r2s) if r2s else np.array([float("nan")])
    row = (len(r2s), n, float(arr.mean()), float(arr.std()), [float(x) for x in r2s])
    return spark.createDataFrame([row], CV_SCHEMA)


def system_correlation(mart: DataFrame) -> DataFrame:
    """Pearson r of monthly system passengers against monthly mean OTP."""
    monthly = (mart.groupBy("period")
               .agg(F.sum("total_passengers").alias("p"), F.avg("otp_pct").alias("o"))
               .where(F.col("p").isNotNull() & F.col("o").isNotNull()))
    return monthly.agg(
        F.count(F.lit(1)).alias("n_months"),
        F.when((F.count(F.lit(1)) >= 2) & (F.stddev_pop("p") > 0) & (F.stddev_pop("o") > 0),
               F.corr("p", "o")).alias("r"))
