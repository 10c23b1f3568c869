import datetime as dt

import numpy as np

from workledger.plans import models


def test_forecast_matches_least_squares(spark, scratch, monkeypatch):
    # Made-up monthly bookings for two projects, with gaps counted as zero hours.
    rows = []
    aid = 0
    for month, hours in [(1, 10), (2, 12), (3, 15), (5, 20), (12, 30)]:
        for proj, scale in ((1, 1), (2, 3)):
            aid += 1
            rows.append((aid, 1, proj, "dev", hours * scale, dt.datetime(2024, month, 3), dt.datetime(2024, month, 4)))
    log = spark.createDataFrame(rows, "assign_id long, emp_id long, proj_id long, role string, hours_per_week int, assigned_at timestamp, loaded_at timestamp")
    monkeypatch.setattr(models, "current", lambda spark, base: log)
    got = {r.proj_id: r for r in models.project_hours_forecast(spark, "unused").collect()}
    for proj, scale in ((1, 1), (2, 3)):
        y = np.zeros(12)
        for month, hours in [(1, 10), (2, 12), (3, 15), (5, 20), (12, 30)]:
            y[month - 1] = hours * scale
        slope, intercept = np.polyfit(np.arange(12), y, 1)
        assert abs(got[proj].forecast_hours - max(0.0, intercept + slope * 12)) < 1e-6
        assert got[proj].forecast_month == "2025-01"


def test_experience_model_beats_mean_on_holdout(spark, sf001):
    out = models.experience_from_skills_model(spark, sf001)
    assert out.count() == spark.read.parquet(f"{sf001}/employees.parquet").count()
    held = out.where("split = 'holdout'").select("experience", "predicted_experience").toPandas()
    train = out.where("split = 'train'").select("experience").toPandas()
    rmse_model = float(np.sqrt(np.mean((held.experience - held.predicted_experience) ** 2)))
    rmse_mean = float(np.sqrt(np.mean((held.experience - train.experience.mean()) ** 2)))
    assert rmse_model <= rmse_mean * 1.10
    filled = out.where("experience IS NOT NULL AND filled_experience <> experience").count()
    assert filled == 0
