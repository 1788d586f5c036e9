import pytest

from paceline.plans import daily
from tests.helpers import check_against_sql, data_dir

SCALES = ["sf0.001", "odd"]
KEY = ["subject_id", "local_date"]


@pytest.mark.parametrize("scale", SCALES)
def test_daily_weight(spark, scale):
    base = data_dir(scale)
    check_against_sql(daily.daily_weight(spark, base), base, daily.DAILY_WEIGHT_SQL, KEY)


@pytest.mark.parametrize("scale", SCALES)
def test_daily_distance(spark, scale):
    base = data_dir(scale)
    check_against_sql(daily.daily_distance(spark, base), base, daily.DAILY_DISTANCE_SQL, KEY)


@pytest.mark.parametrize("scale", SCALES)
def test_daily_steps(spark, scale):
    base = data_dir(scale)
    check_against_sql(daily.daily_steps(spark, base), base, daily.DAILY_STEPS_SQL, KEY)


@pytest.mark.parametrize("scale", SCALES)
def test_daily_stats(spark, scale):
    base = data_dir(scale)
    check_against_sql(daily.daily_stats(spark, base), base, daily.DAILY_STATS_SQL, KEY)


@pytest.mark.parametrize("scale", SCALES)
def test_daily_stats_with_steps(spark, scale):
    base = data_dir(scale)
    check_against_sql(daily.daily_stats_with_steps(spark, base), base,
                      daily.DAILY_STATS_WITH_STEPS_SQL, KEY)


@pytest.mark.parametrize("days", [14, 0, -2, 3])
def test_recent_daily_stats(spark, days):
    base = data_dir("odd")
    check_against_sql(daily.recent_daily_stats(spark, base, days), base,
                      daily.recent_daily_stats_sql(days), KEY)
