import numpy as np
import pandas as pd

from paceline.plans import models as M
from paceline.plans import sqlparts as Q
from tests.helpers import data_dir, duck


def test_classifier_beats_majority_on_holdout(spark):
    base = data_dir("sf0.01")
    got = M.activity_type_classifier(spark, base).toPandas()
    n = duck(base).execute("SELECT count(DISTINCT activity_id) FROM activities").fetchone()[0]
    assert len(got) == n
    hold = got[got.is_holdout]
    train = got[~got.is_holdout]
    assert 0.1 < len(hold) / len(got) < 0.3
    accuracy = (hold.type == hold.predicted_type).mean()
    majority = train.type.value_counts(normalize=True).iloc[0]
    assert accuracy > majority + 0.1, (accuracy, majority)
    assert ((got.confidence > 0) & (got.confidence <= 1)).all()


def test_race_forecast_matches_brute_force(spark):
    base = data_dir("odd")
    got = M.race_time_forecast(spark, base).toPandas().set_index("subject_id")
    runs = duck(base).execute("WITH " + Q.RUNS + " SELECT * FROM runs").df()
    runs["local_date"] = pd.to_datetime(runs.local_date)
    expected = {}
    for subject, g in runs.groupby("subject_id"):
        last = g.local_date.max()
        c = g[(g.distance >= 5000) & (g.moving_time > 0)
              & (g.local_date > last - pd.Timedelta(days=84))]
        if len(c) == 0:
            continue
        proj = c.moving_time / 60 * (42195 / c.distance) ** 1.06
        expected[subject] = (len(c), proj.min())
    assert set(got.index) == set(expected)
    for s, (n, best) in expected.items():
        assert got.loc[s, "runs_considered"] == n
        assert np.isclose(got.loc[s, "forecast_minutes"], best, rtol=1e-9)


def test_classifier_keeps_activities_of_unseen_types(spark, scratch_dir):
    import os
    from pyspark.sql import functions as F
    from paceline.plans.models import activity_features, type_estimator
    base = data_dir("odd")
    data = activity_features(spark.read.parquet(os.path.join(base, "activities.parquet")))
    train = data.where(~F.col("is_holdout") & (F.col("type") != "Yoga"))
    model = type_estimator().fit(train)
    scored = model.transform(data)
    assert scored.count() == data.count()
