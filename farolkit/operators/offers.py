"""Credit offers and their outcomes against the enriched client rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLIENT_FEATURES = (
    "credit_priority_score", "income_value", "age", "months_since_movement", "months_since_income_update",
    "max_delay_days", "potential_pct", "avg_balance", "products_count",
)
CLIENT_FLAGS = ("is_encarteiravel", "is_impedido", "credit_eligible", "has_restrictive", "is_in_loss",
                "has_valid_contact", "agency_is_main")


def offers_with_client_row(offers: DataFrame, rows: DataFrame) -> DataFrame:
    """Distinct offers with the client's enriched row at the latest month end before the
    offer date (null columns when there is none).

    An equi-join on (branch_code, client_id) with a range condition on ref_date: each
    offer meets at most one row per month of its client, then the latest is kept.
    """
    o = offers.dropDuplicates(["offer_id"])
    client = rows.select(
        F.col("branch_code").alias("_b"), F.col("client_id").alias("_c"), "ref_date", "farol",
        *CLIENT_FEATURES, *CLIENT_FLAGS,
    )
    cond = (o["branch_code"] == client["_b"]) & (o["client_id"] == client["_c"]) & (
        client["ref_date"] < F.to_date(o["offered_at"]))
    joined = o.join(client, cond, "left")
    row = F.struct("ref_date", "farol", *CLIENT_FEATURES, *CLIENT_FLAGS)
    latest = joined.groupBy("offer_id").agg(
        F.first(F.struct(*[F.col(c) for c in o.columns]), ignorenulls=True).alias("_o"),
        F.max_by(row, F.col("ref_date")).alias("_r"),
    )
    return latest.select("_o.*", *[F.col(f"_r.{c}").alias(c) for c in ("ref_date", "farol", *CLIENT_FEATURES, *CLIENT_FLAGS)]) \
        .withColumn("has_client_row", F.col("ref_date").isNotNull())


def offer_acceptance_by_score_band(joined: DataFrame) -> DataFrame:
    score = F.col("credit_priority_score")
    # least() skips nulls, so offers without a client row keep a null band explicitly.
    band = F.when(score.isNotNull(), F.least(F.floor(score / 10), F.lit(9))).cast("int")
    return joined.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).cast("long").alias("offers"),
        F.count_if(F.col("accepted")).cast("long").alias("accepted"),
    ).withColumn("rate", F.col("accepted") / F.col("offers"))


def score_calibration(joined: DataFrame) -> DataFrame:
    """Weighted isotonic (non-decreasing) fit of the acceptance share over score bins.

    The bins are at most twenty rows; Spark ML's pool-adjacent-violators fit runs on them
    with the offer counts as weights.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import IsotonicRegression

    with_row = joined.where(F.col("has_client_row"))
    bins = with_row.groupBy(F.least(F.floor(F.col("credit_priority_score") / 5), F.lit(19)).cast("int").alias("bin")).agg(
        F.count(F.lit(1)).cast("long").alias("offers"),
        F.avg(F.col("accepted").cast("double")).alias("observed"),
    )
    features = VectorAssembler(inputCols=["_x"], outputCol="_f").transform(
        bins.withColumn("_x", F.col("bin").cast("double")).withColumn("_w", F.col("offers").cast("double")))
    if features.limit(1).count() == 0:
        return bins.withColumn("calibrated", F.lit(None).cast("double"))
    model = IsotonicRegression(featuresCol="_f", labelCol="observed", weightCol="_w", isotonic=True,
                               predictionCol="calibrated").fit(features)
    return model.transform(features).select("bin", "offers", "observed", "calibrated")


def _feature_pipeline(categorical):
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler

    numeric = [*CLIENT_FEATURES, "offered_amount"]
    stages = [
        StringIndexer(inputCols=list(categorical), outputCols=[f"_{c}_i" for c in categorical], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"_{c}_i" for c in categorical], outputCols=[f"_{c}_v" for c in categorical],
                      handleInvalid="keep"),
        Imputer(inputCols=[f"_{c}_d" for c in numeric], outputCols=[f"_{c}_m" for c in numeric], strategy="median"),
        VectorAssembler(inputCols=[f"_{c}_m" for c in numeric] + [f"_{c}_null" for c in numeric]
                        + [f"_{c}_b" for c in (*CLIENT_FLAGS, "has_client_row")] + [f"_{c}_v" for c in categorical],
                        outputCol="_raw_features"),
        StandardScaler(inputCol="_raw_features", outputCol="features", withMean=False),
    ]
    return Pipeline(stages=stages), numeric


def _prepare(df: DataFrame, numeric, categorical) -> DataFrame:
    cols = {}
    for c in numeric:
        cols[f"_{c}_d"] = F.col(c).cast("double")
        cols[f"_{c}_null"] = F.col(c).isNull().cast("double")
    for c in (*CLIENT_FLAGS, "has_client_row"):
        cols[f"_{c}_b"] = F.coalesce(F.col(c), F.lit(False)).cast("double")
    for c in categorical:
        cols[c] = F.coalesce(F.col(c), F.lit("(none)"))
    return df.withColumns(cols)


def fit_and_score(train: DataFrame, test: DataFrame, label: str, out_col: str, learner: str = "logistic") -> DataFrame:
    """Logistic regression (or gradient-boosted trees) on the client row and offer
    features; returns (offer_id, out_col) with the probability of the positive label."""
    from pyspark.ml.classification import GBTClassifier, LogisticRegression
    from pyspark.ml.functions import vector_to_array

    categorical = ("channel", "product_offered", "farol")
    pipeline, numeric = _feature_pipeline(categorical)
    train = _prepare(train, numeric, categorical).withColumn("label", F.col(label).cast("double"))
    test = _prepare(test, numeric, categorical)
    features = pipeline.fit(train)
    if learner == "gbt":
        est = GBTClassifier(featuresCol="features", labelCol="label", maxIter=40, maxDepth=3, stepSize=0.1, seed=11)
    else:
        est = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    model = est.fit(features.transform(train))
    scored = model.transform(features.transform(test))
    return scored.select("offer_id", vector_to_array("probability")[1].alias(out_col))


def offer_acceptance_model(joined: DataFrame, cutoff: str = "2024-10-01") -> DataFrame:
    """Train on offers before `cutoff`; predict acceptance for offers from `cutoff` on."""
    ts = F.to_timestamp(F.lit(cutoff))
    train = joined.where(F.col("offered_at") < ts)
    test = joined.where(F.col("offered_at") >= ts)
    return fit_and_score(train, test, "accepted", "p_accept")


def default_risk_model(joined: DataFrame, cutoff: str = "2024-05-01", learner: str = "gbt") -> DataFrame:
    """Among accepted offers with a known outcome, train before `cutoff` and predict the
    probability of default within twelve months for offers from `cutoff` on.  Defaults
    depend on the features non-linearly, so boosted trees are the default learner."""
    labelled = joined.where(F.col("accepted") & F.col("defaulted_12m").isNotNull())
    ts = F.to_timestamp(F.lit(cutoff))
    return fit_and_score(labelled.where(F.col("offered_at") < ts), labelled.where(F.col("offered_at") >= ts),
                         "defaulted_12m", "p_default", learner)
