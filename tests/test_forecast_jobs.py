"""Whole forecast jobs on hand-made log files. Formula models stand in for trained ones, so every row is known."""

import datetime as dt
import tempfile

import pytest

from tillcast.operators import models as mdl
from tillcast.operators import training as trn
from tillcast.plans import common, model_jobs
from tillcast.plans import forecast_jobs as jobs

START = dt.date(2024, 1, 1)
A = [(5 * i) % 13 for i in range(40)]
B = [(3 * i) % 11 + 20 for i in range(45)]
SHORT = [7] * 10
LAST = START + dt.timedelta(days=44)
END = START + dt.timedelta(days=49)
REQUESTS = [(1, "S1", "A", START + dt.timedelta(days=42)), (2, "S1", "A", END), (3, "S2", "B", START), (4, "S1", "C", END), (5, "S9", "A", END)]


def day(i):
    return START + dt.timedelta(days=i)


def ahead(ys, n, back=8):
    """The next ``n`` medians: the value a week before the day whose features are used, forecasts included."""
    values = list(ys)
    for _ in range(n):
        values.append(values[-back])
    return values[len(ys) :]


def forecast_rows(key, ys, end=END, back=8):
    n = (end - START).days + 1 - len(ys)
    return [(*key, day(len(ys) + i), y - 1, y, y + 1, 1000) for i, y in enumerate(ahead(ys, n, back))]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def feed(spark):
    """Three files: two series of products, one of ten days only, and a late file with the last days of B."""
    folder = tempfile.mkdtemp(prefix="tillcast-test-")
    lines = [("a.txt", "S1", "A", i, y) for i, y in enumerate(A)] + [("a.txt", "S1", "C", i, y) for i, y in enumerate(SHORT)]
    lines += [("b.txt" if i < 40 else "late.txt", "S2", "B", i, y) for i, y in enumerate(B)]
    lines = [(path, n, f"{day(i):%d/%m/%Y},{store},{sku},text,{y},1.0") for n, (path, store, sku, i, y) in enumerate(lines)]
    spark.createDataFrame(lines, "path string, line_no int, line string").write.parquet(f"{folder}/log_lines.parquet")
    files = [(p, 1, dt.datetime(2024, m, 1)) for p, m in (("a.txt", 3), ("b.txt", 3), ("late.txt", 9))]
    spark.createDataFrame(files, "path string, size_bytes long, arrived_at timestamp").write.parquet(f"{folder}/log_files.parquet")
    spark.createDataFrame(REQUESTS, "request_id long, store string, sku string, end_date date").write.parquet(f"{folder}/forecast_requests.parquet")
    return folder


@pytest.fixture(autouse=True)
def formulas(monkeypatch):
    monkeypatch.setattr(trn, "train_forecast_models", lambda *args, **options: jobs.stub_models())
    monkeypatch.setattr(trn, "load_forecast_models", lambda *args, **options: jobs.stub_models())


def test_forecast_is_returned_and_written(spark, feed, scratch):
    want = sorted(forecast_rows(("S1", "A"), A) + forecast_rows(("S2", "B"), B), key=str)
    assert rows(jobs.forecast_job(spark, feed, END, out=scratch)) == [(*r[:3], *map(float, r[3:])) for r in want]
    assert rows(spark.read.parquet(f"{scratch}/skipped").select("store", "sku", "days")) == [("S1", "C", 10)]
    written = spark.read.option("header", True).csv(f"{scratch}/forecast")
    assert written.columns[:3] == ["store", "sku", "ds"] and written.count() == len(want)


def test_forecast_from_each_days_own_features(spark, feed):
    want = forecast_rows(("S1", "A"), A, back=7) + forecast_rows(("S2", "B"), B, back=7)
    assert rows(jobs.forecast_job_target_day(spark, feed, END)) == sorted(((*r[:3], *map(float, r[3:])) for r in want), key=str)


def test_totals_of_stores_and_of_everything(spark, feed):
    both = [(A[i] if i < 40 else 0) + (SHORT[i] if i < 10 else 0) + y for i, y in enumerate(B)]
    assert [(r.ds, r.pred_q50) for r in jobs.total_forecast(spark, feed, END).orderBy("ds").collect()] == [(r[0], r[2]) for r in forecast_rows((), both)]
    found = jobs.store_sku_coherence(spark, feed, END).collect()
    assert {(r.store, r.skus, r.gap_q50, r.gap_mean) for r in found} == {("S1", 1, 0.0, 0.0), ("S2", 1, 0.0, 0.0)}
    assert len(found) == 10 + 5


@pytest.fixture()
def scans(monkeypatch):
    """The folders whose log lines were read, one entry for each time."""
    found, scan = [], common.scanned_lines
    monkeypatch.setattr(common, "scanned_lines", lambda spark, folder: found.append(folder) or scan(spark, folder))
    return found


def test_levels_share_one_reading_of_the_feed(spark, feed, scratch, scans):
    jobs.store_sku_coherence(spark, feed, END, out=scratch)
    assert scans == [feed]
    for level, keys in (("stores", ["store"]), ("skus", ["store", "sku"])):
        assert rows(spark.read.parquet(f"{scratch}/{level}/series")) == rows(common.dense(spark, feed, keys))


def test_spikes_and_features_share_one_reading_of_the_feed(spark, feed, scans, monkeypatch):
    monkeypatch.setattr(mdl, "fit_squared", lambda *args, **options: mdl.ColumnModel("y_lag_7"))
    found = model_jobs.spike_adjusted_training(spark, feed).collect()
    assert scans == [feed]
    assert [(r.variant, r.n_train, r.n_test) for r in found] == [("raw", 20, 5), ("spike_adjusted", 20, 5)]


def test_each_request_gets_its_days(spark, feed):
    """Request 3 ends before its series does and gets 30 days; short and unknown series get none."""
    want = [(1, *r) for r in forecast_rows((), A, day(42))] + [(2, *r) for r in forecast_rows((), A)] + [(3, *r) for r in forecast_rows((), B, LAST + dt.timedelta(days=30))]
    assert rows(jobs.forecast_for_requests(spark, feed)) == sorted(((*r[:2], *map(float, r[2:])) for r in want), key=str)


def test_backtest_and_its_errors_by_day(spark, feed):
    want = {(k, len(ys) - 5 + i): (ys[len(ys) - 5 + i], y) for k, ys in (("A", A), ("B", B)) for i, y in enumerate(ahead(ys[:-5], 5))}
    found = jobs.backtest_forecast(spark, feed, 5).collect()
    assert {(r.sku, (r.ds - START).days): (r.y, r.pred_q50) for r in found} == want and len(found) == 10
    errors = {r.days_ahead: (r.series, r.mae_median) for r in jobs.forecast_accuracy_by_horizon(spark, feed, 5).collect()}
    gaps = {(k, i - (35 if k == "A" else 40) + 1): abs(y - p) for (k, i), (y, p) in want.items()}
    assert errors == {d: (2, pytest.approx((gaps["A", d] + gaps["B", d]) / 2)) for d in range(1, 6)}


def test_scores_and_chart_rows(spark, feed):
    scored = model_jobs.score_models(spark, feed).collect()
    assert {(r.sku, (r.ds - START).days): r.pred_q50 for r in scored} == {(k, i): ys[i - 7] for k, ys in (("A", A), ("B", B)) for i in range(30, len(ys))}
    band = jobs.forecast_band(spark, feed, 4).collect()
    assert sorted(r.actual for r in band if r.kind == "actual") == sorted(A + B + SHORT)
    future = sorted((r.sku, r.ds, r.lower, r.median, r.upper, r["mean"]) for r in band if r.kind == "forecast")
    assert future == [r for k, ys in (("A", A), ("B", B)) for r in forecast_rows((k,), ys, day(len(ys) + 3))]
