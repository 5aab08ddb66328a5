"""Tests that samples, sketches and models meet their accuracy guarantees."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tellerflow.catalog import QUERIES, load_sql
from tellerflow.operators.bloom import BloomTable
from tellerflow.plans.models.anomalies import score_anomalies
from tellerflow.plans.models.classifier import FraudModel
from tellerflow.plans.models.forecast import forecast_week
from tellerflow.plans.models.segments import FEATURES, segment_customers
from tellerflow.plans.reports.reviews import stratified_sample
from tellerflow.plans.sketches.frequencies import (
    compute_amount_quantiles,
    find_heavy_hitters,
)
from tellerflow.sources.dataset import Dataset
from tests.compare import assert_same_rows, run_sql
from tests.rows import (
    timestamp_at,
    collect_dicts,
    transaction,
    make_transaction_df,
    values,
)

CUTOFF = datetime(2025, 12, 22, tzinfo=UTC)


@pytest.fixture(params=["data_dir", "awkward_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["sf0.001", "sf0.01", "sf0.1"])
def scaled_dir(request, data_root) -> str:
    return str(data_root / request.param)


def read_stored_transactions(data_dir: str) -> list[dict]:
    return run_sql(data_dir, "FROM stored_txns").to_pylist()


def area_under_roc(scores: list[tuple[str, float]], data_dir: str) -> float:
    labels = run_sql(data_dir, load_sql("verdicts")).to_pandas()
    labeled = pd.DataFrame(scores, columns=["event_id", "score"]).merge(labels)
    n_pos = labeled.is_fraud.sum()
    n_neg = (~labeled.is_fraud).sum()
    return (labeled.score.rank()[labeled.is_fraud].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def test_review_sample_fills_every_stratum(spark, any_dir):
    strata = defaultdict(set)
    for row in read_stored_transactions(any_dir):
        strata[row["timestamp"].date(), row["fraud_status"] == "suspicious"].add(
            row["event_id"]
        )
    sample = QUERIES["review_sample"](spark, any_dir).collect()
    assert len({row.event_id for row in sample}) == len(sample)
    for stratum, event_ids in strata.items():
        sampled, size = [row for row in sample if row[:2] == stratum], min(
            25, len(event_ids)
        )
        assert sorted(row.draw_number for row in sampled) == list(range(1, size + 1))
        assert all(
            row.event_id in event_ids
            and row[-2:] == (len(event_ids), len(event_ids) / size)
            for row in sampled
        )


def test_stratified_sample_depends_on_seed_but_not_partitioning(spark):
    df = make_transaction_df(spark, [transaction(f"{i:04}", i) for i in range(4000)])
    baseline, repartitioned, reseeded = (
        values(stratified_sample(source_df, 400, seed), "event_id")
        for source_df, seed in ((df, 1), (df.repartition(7), 1), (df, 2))
    )
    assert baseline == repartitioned and len(set(baseline) & set(reseeded)) < 70
    assert all(
        70 < count < 130
        for count in Counter(event_id[0] for event_id in baseline).values()
    )


def test_distinct_estimates_are_within_five_percent(spark, scaled_dir):
    exact = (
        run_sql(scaled_dir, load_sql("distinct_rollup"))
        .to_pandas()
        .set_index(["grain", "period_label"])
    )
    estimates = QUERIES["approx_distinct_rollup"](spark, scaled_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(exact.index)
    for row in estimates:
        txn_count, *distinct_counts = exact.loc[row[:2]]
        assert row.txn_count == txn_count and list(row[3:]) == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


def test_quantiles_are_observed_amounts_within_rank_error(spark, any_dir):
    groups = defaultdict(list)
    for row in sorted(read_stored_transactions(any_dir), key=lambda row: row["amount"]):
        groups[row["currency"], row["transaction_type"]].append(row["amount"])
    quantiles = QUERIES["approx_amount_quantiles"](spark, any_dir).collect()
    assert Counter(row[:2] for row in quantiles) == dict.fromkeys(groups, 5)
    for row in quantiles:
        amounts = groups[row[:2]]
        ranks = range(
            bisect_left(amounts, row.amount) + 1, bisect_right(amounts, row.amount) + 1
        )
        assert row.txn_count == len(amounts)
        assert any(
            abs(rank - len(amounts) * row.percentile / 100) <= len(amounts) / 1000 + 1
            for rank in ranks
        )


def test_quantiles_preserve_decimal_precision_for_large_amounts(spark):
    amounts = [
        Decimal("999999999999999.9900") + Decimal("0.0001") * step
        for step in range(100)
    ]
    df = make_transaction_df(
        spark, [transaction(str(amount), amount=amount) for amount in amounts]
    )
    assert values(compute_amount_quantiles(df, ["currency"], [25, 99]), "amount") == [
        amounts[24],
        amounts[98],
    ]


def assert_heavy_hitters(reported, counts: Counter) -> None:
    total = counts.total()
    assert {row[0] for row in reported} >= {
        value for value, count in counts.items() if count >= 0.005 * total
    }
    for value, estimate, total_count in reported:
        assert (
            counts[value] >= 0.004 * total
            and abs(estimate - counts[value]) <= 0.001 * total
            and total_count == total
        )


def test_heavy_hitter_accounts_are_within_error_bounds(spark, any_dir):
    counts = Counter(
        row["to_account"]
        for row in read_stored_transactions(any_dir)
        if row["to_account"]
    )
    assert_heavy_hitters(
        QUERIES["approx_heavy_accounts"](spark, any_dir).collect(), counts
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    expr = "CASE WHEN id % 200 = 0 THEN 'just' WHEN id % 252 = 1 THEN 'not quite' ELSE CAST(id AS STRING) END AS value"
    df = spark.range(400_000, numPartitions=9).selectExpr(expr)
    assert_heavy_hitters(
        find_heavy_hitters(df, "value", 0.005, 0.001).collect(),
        Counter(df.toArrow()["value"].to_pylist()),
    )


def test_known_events_have_no_false_negatives(spark, any_dir):
    stored = {row["event_id"] for row in read_stored_transactions(any_dir)}
    pending = Counter(
        run_sql(any_dir, "FROM pending_txns WHERE event_id IS NOT NULL")[
            "event_id"
        ].to_pylist()
    )
    results = QUERIES["approx_known_events"](spark, any_dir).collect()
    positives = {row.event_id for row in results if row.maybe_stored}
    assert sorted(row[:2] for row in results) == sorted(pending.items())
    assert (
        positives >= stored & pending.keys()
        and len(positives - stored) <= len(pending.keys() - stored) / 100 + 5
    )


def test_bloom_filter_uses_under_four_bytes_per_event_id(spark, data_root, folder):
    transactions_df = Dataset(spark, str(data_root / "sf0.1")).transactions
    BloomTable.build(transactions_df, "event_id").save(folder / "filter")
    assert (
        sum(file.stat().st_size for file in Path(folder.path, "filter").iterdir())
        < 4 * transactions_df.count()
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_classifier_meets_auc_threshold_on_holdout(spark, data_root, scale):
    path = str(data_root / scale)
    scores = values(QUERIES["fraud_classifier"](spark, path), "event_id", "fraud_score")
    holdout_ids = sorted(
        row["event_id"]
        for row in read_stored_transactions(path)
        if row["timestamp"] >= CUTOFF
    )
    assert [event_id for event_id, _ in scores] == holdout_ids
    assert all(0 <= score <= 1 for _, score in scores)
    assert area_under_roc(scores, path) >= 0.85


def test_classifier_scores_are_unaffected_by_post_cutoff_reviews_and_partitioning(
    spark, data_dir
):
    dataset = Dataset(spark, data_dir)
    reviews_df = dataset.read("fraud_reviews")
    flipped_df = reviews_df.withColumn(
        "is_fraud", F.col("is_fraud") != (F.col("reviewed_at") >= CUTOFF)
    )
    baseline_model = FraudModel.train_before(dataset.transactions, reviews_df, CUTOFF)
    retrained_model = FraudModel.train_before(
        dataset.transactions.repartition(5), flipped_df.repartition(3), CUTOFF
    )
    assert_same_rows(
        baseline_model.score(dataset.transactions),
        retrained_model.score(dataset.transactions),
    )


def test_stream_scoring_meets_auc_threshold_on_unseen_events(spark, data_root):
    path = str(data_root / "sf0.1")
    stored_ids = {row["event_id"] for row in read_stored_transactions(path)}
    scores = values(
        QUERIES["stream_model_scoring"](spark, path), "event_id", "fraud_score"
    )
    assert (
        area_under_roc([row for row in scores if row[0] not in stored_ids], path) >= 0.8
    )


def test_stream_scoring_scores_every_edge_case_record(spark, awkward_dir):
    scored = values(
        QUERIES["stream_model_scoring"](spark, awkward_dir),
        "arrival_seq",
        "fraud_score",
    )
    assert [seq for seq, _ in scored] == values(
        Dataset(spark, awkward_dir).read("pending_txns"), "arrival_seq"
    )
    assert all(0 <= score <= 1 for _, score in scored)


def test_unsupervised_anomaly_scores_meet_auc_threshold(spark, data_dir):
    scores = values(
        QUERIES["anomaly_scores"](spark, data_dir), "event_id", "anomaly_score"
    )
    assert area_under_roc(scores, data_dir) >= 0.7


def test_anomaly_scores_are_finite_and_ignore_ids_and_flags(spark, awkward_dir):
    df = Dataset(spark, awkward_dir).transactions
    copies_df = df.withColumns(
        {
            "event_id": F.concat(F.lit("twin"), "event_id"),
            "fraud_status": F.lit("other"),
        }
    )
    scores = dict(
        values(score_anomalies(df.unionByName(copies_df)), "event_id", "anomaly_score")
    )
    assert np.isfinite(list(scores.values())).all()
    assert all(
        scores[event_id] == scores[f"twin{event_id}"]
        for event_id in values(df, "event_id")
    )


def test_customer_segments_converge_with_low_inertia(spark, scaled_dir):
    result_df = QUERIES["customer_segments"](spark, scaled_dir)
    assert_same_rows(
        result_df.drop("segment"), run_sql(scaled_dir, load_sql("customer_features"))
    )
    customers = result_df.toArrow().to_pandas()
    points = customers[list(FEATURES)] / customers[list(FEATURES)].std()
    centroids = points.groupby(customers.segment).mean()
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(points)), customers.segment]
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_sq_distances.sum()
        <= 0.6 * ((points - points.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize("amounts, segments", [([5, 5, 5], 1), ([5, 5, 900], 2)])
def test_segmentation_with_fewer_distinct_points_than_clusters(
    spark, amounts, segments
):
    rows = [
        transaction(str(i), customer_id=str(i), amount=Decimal(amount))
        for i, amount in enumerate(amounts)
    ]
    assert (
        len(
            set(
                values(
                    segment_customers(make_transaction_df(spark, rows), 5, seed=1),
                    "segment",
                )
            )
        )
        == segments
    )


def test_forecast_beats_seasonal_naive_baseline(spark, scaled_dir):
    hour = timedelta(hours=1)
    counts = Counter(
        (row["source_platform"], (row["timestamp"] - CUTOFF) // hour)
        for row in read_stored_transactions(scaled_dir)
    )
    forecast = collect_dicts(QUERIES["volume_forecast"](spark, scaled_dir))
    buckets = [
        (row["source_platform"], (row["hour_start"] - CUTOFF) // hour)
        for row in forecast
    ]
    assert len(set(buckets)) == 504 and [row["actual_count"] for row in forecast] == [
        counts[key] for key in buckets
    ]
    naive_error = sum(
        (counts[platform, offset] - counts[platform, offset - 168]) ** 2
        for platform, offset in buckets
    )
    assert (
        sum((row["actual_count"] - row["forecast_count"]) ** 2 for row in forecast)
        < naive_error
    )


@pytest.mark.parametrize("weeks", [1, 4])
def test_forecast_reproduces_weekly_seasonality_and_ignores_future_data(spark, weeks):
    past = [
        transaction(f"p{week}", timestamp=timestamp_at(hours=30, weeks=-week))
        for week in range(1, weeks + 1)
    ]
    future = [transaction(f"f{i}") for i in range(9)]
    forecast_df = forecast_week(
        make_transaction_df(spark, past + future), timestamp_at(), ["ATM", "silent"]
    )
    assert values(
        forecast_df.where("forecast_count <> 0 OR forecast_count IS NULL"),
        "hour_start",
        "forecast_count",
    ) == [(timestamp_at(hours=30), 1.0)]
