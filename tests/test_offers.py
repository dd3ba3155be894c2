"""Offer jobs: one prediction per held-out offer, a non-decreasing calibration, and band
counts that add up to the distinct offers."""

import datetime as dt
import os

from pyspark.sql import functions as F

from farolkit import jobs


def test_acceptance_predictions_cover_test_offers(spark, sf001):
    offers = spark.read.parquet(os.path.join(sf001, "offer_outcomes.parquet")).dropDuplicates(["offer_id"])
    test_ids = {r[0] for r in offers.where(F.col("offered_at") >= dt.datetime(2024, 10, 1)).select("offer_id").collect()}
    preds = jobs.offer_acceptance_model(spark, sf001).collect()
    assert {r["offer_id"] for r in preds} == test_ids
    assert len(preds) == len(test_ids)
    assert all(0.0 <= r["p_accept"] <= 1.0 for r in preds)


def test_calibration_is_non_decreasing_and_bands_add_up(spark, sf001):
    cal = sorted(jobs.score_calibration(spark, sf001).collect(), key=lambda r: r["bin"])
    values = [r["calibrated"] for r in cal]
    assert all(a <= b + 1e-12 for a, b in zip(values, values[1:]))
    total = sum(r["offers"] for r in cal)
    assert abs(sum(r["calibrated"] * r["offers"] for r in cal) - sum(r["observed"] * r["offers"] for r in cal)) < 1e-6 * total
    bands = jobs.offer_acceptance_by_score_band(spark, sf001).collect()
    distinct = spark.read.parquet(os.path.join(sf001, "offer_outcomes.parquet")).select("offer_id").distinct().count()
    assert sum(r["offers"] for r in bands) == distinct
    assert sum(r["offers"] for r in bands if r["band"] is not None) == total
