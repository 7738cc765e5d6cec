"""Learned views of the portfolio, trained and applied with Spark ML.

* ``overdue_risk_score``: logistic regression of "any 30-day overdue balance at
  month on book 3" on early usage, limit and customer dimensions.
* ``utilization_d30_nowcast``: regression of 30-day utilization on the earlier
  horizons, for accounts too recent to have day 30 observed.
* ``utilization_curve_clusters``: k-means over the five-point utilization curve,
  clusters numbered by ascending centroid day-30 utilization.

Training and scoring are distributed (Spark ML estimators run as Spark jobs);
holdout membership is a hash of the account id, so it is reproducible, is
independent of any score and survives recomputation after an executor loss.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagelab.operators.prepare import (
    Labeler, eligible, filled_dimensions, one_per_account, utilization_columns, with_positive,
)
from vintagelab.spec import CohortSpec

HOLDOUT_PCT = 20
SEED = 20250401
# Size of the boosted ensemble of the nowcast.
GBT_PARAMS = {"maxIter": 40, "maxDepth": 5}


def holdout_flag(key: str = "account_id", pct: int = HOLDOUT_PCT, seed: int = SEED):
    """True for a pseudo-random ``pct`` percent of keys (hash of the key)."""
    return F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(100)) < F.lit(pct)


def _numeric_features(df: DataFrame, cols) -> tuple[DataFrame, list[str]]:
    """Each column as a value (NULL -> 0) plus a 0/1 "missing" indicator."""
    out = []
    for c in cols:
        df = df.withColumn(f"{c}__v", F.coalesce(F.col(c).cast("double"), F.lit(0.0)))
        df = df.withColumn(f"{c}__na", F.col(c).isNull().cast("double"))
        out += [f"{c}__v", f"{c}__na"]
    return df, out


def _categorical_stages(cols):
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}__ix", handleInvalid="keep") for c in cols]
    enc = OneHotEncoder(inputCols=[f"{c}__ix" for c in cols], outputCols=[f"{c}__oh" for c in cols],
                        handleInvalid="keep")
    return [*idx, enc], [f"{c}__oh" for c in cols]


def overdue_risk_score(accounts: DataFrame, labeler: Labeler, spec: CohortSpec,
                       use_dimensions: bool = False, reg_param: float = 0.1,
                       horizons: tuple[int, ...] = (0, 30)) -> DataFrame:
    """Score in [0, 1] for every eligible account; training uses mature, labeled accounts.

    Early usage (log utilization at ``horizons``, with missing-value flags)
    carries the signal. The customer dimensions and segment are optional
    features, off by default: on small portfolios their one-hot columns, like
    the limit and instant-transfer shares, overfit more than they add.
    """
    base = one_per_account(eligible(accounts, spec).select(
        "account_id", "credit_limit", "overdue30_mob3",
        *[F.col(f"spend_d{h}") for h in spec.spend_horizons],
        *[F.col(f"instant_d{h}") for h in spec.instant_horizons],
        *filled_dimensions(spec),
        labeler.segment().alias("segment"),
    ))
    feats = base.select(
        "account_id",
        F.when(F.col("overdue30_mob3").isNull(), F.lit(None).cast("double"))
        .otherwise((F.col("overdue30_mob3") > 0).cast("double")).alias("label"),
        F.log1p(F.col("credit_limit").cast("double")).alias("log_limit"),
        *utilization_columns(spec),
        *[F.try_divide(F.col(f"instant_d{h}").cast("double"), F.col(f"spend_d{h}").cast("double"))
          .alias(f"instant_share_d{h}") for h in spec.instant_horizons],
        *[F.col(d) for d in spec.dimension_names],
        "segment",
    )
    numeric = [f"util_d{h}" for h in horizons]
    feats, num_cols = _numeric_features(feats, numeric)
    for c in [f"util_d{h}__v" for h in horizons]:
        feats = feats.withColumn(c, F.log1p(F.greatest(F.col(c), F.lit(0.0))))
    cat_stages, cat_cols = _categorical_stages([*spec.dimension_names, "segment"]) if use_dimensions else ([], [])
    assembler = VectorAssembler(inputCols=[*num_cols, *cat_cols], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=reg_param)
    feats = feats.withColumn("in_holdout", F.col("label").isNotNull() & holdout_flag())
    train = feats.where(F.col("label").isNotNull() & ~F.col("in_holdout"))
    model = Pipeline(stages=[*cat_stages, assembler, lr]).fit(train)
    scored = model.transform(feats)
    return scored.select(
        "account_id",
        vector_to_array(F.col("probability"))[1].alias("score"),
        "in_holdout",
    )


def utilization_d30_nowcast(accounts: DataFrame, spec: CohortSpec) -> DataFrame:
    """Predicted 30-day utilization for every account with day 14 known."""
    early = [h for h in spec.spend_horizons if h < 30]
    base = one_per_account(with_positive(accounts).select("account_id", *utilization_columns(spec)))
    feats, cols = _numeric_features(base, [f"util_d{h}" for h in early])
    complete = F.lit(True)
    for h in spec.spend_horizons:
        complete = complete & F.col(f"util_d{h}").isNotNull()
    feats = feats.withColumn("complete", complete).withColumn("in_holdout", complete & holdout_flag())
    assembler = VectorAssembler(inputCols=cols, outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="util_d30", seed=SEED, **GBT_PARAMS)
    train = feats.where(F.col("complete") & ~F.col("in_holdout"))
    model = Pipeline(stages=[assembler, gbt]).fit(train)
    scored = model.transform(feats.where(F.col("util_d14").isNotNull()))
    return scored.select(
        "account_id",
        F.col("prediction").alias("predicted_util_d30"),
        F.col("util_d30").alias("observed_util_d30"),
        "in_holdout",
    )


def utilization_curve_clusters(accounts: DataFrame, spec: CohortSpec, k: int = 5, iterations: int = 300) -> DataFrame:
    """k-means clusters of the five-point utilization curve, numbered by centroid day-30 utilization."""
    curve = [f"util_d{h}" for h in spec.spend_horizons]
    base = one_per_account(eligible(accounts, spec).select("account_id", *utilization_columns(spec)))
    for c in curve:
        base = base.where(F.col(c).isNotNull())
    vec = VectorAssembler(inputCols=curve, outputCol="features").transform(base)
    # A run that stops at its limit hasn't converged: try again with a higher one.
    model = KMeans(k=k, seed=SEED, maxIter=iterations, tol=0.0, initMode="k-means||").fit(vec)
    while model.summary.numIter >= iterations:
        iterations *= 4
        model = KMeans(k=k, seed=SEED, maxIter=iterations, tol=0.0, initMode="k-means||").fit(vec)
    centers = model.clusterCenters()
    order = sorted(range(len(centers)), key=lambda i: (centers[i][-1], i))
    relabel = F.create_map(*[x for new, old in enumerate(order) for x in (F.lit(old), F.lit(new))])
    assigned = model.transform(vec)
    return assigned.select("account_id", relabel[F.col("prediction")].cast("int").alias("cluster"))
