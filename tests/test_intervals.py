import pytest

from paceline.operators import intervals as I
from paceline.plans import intervals as P
from tests.helpers import check_against_sql, data_dir

CASES = [
    ("distance_sessions", P.DISTANCE_SESSIONS_SQL, ["subject_id", "session_start"]),
    ("distance_by_day_prorated", P.DISTANCE_BY_DAY_PRORATED_SQL, ["subject_id", "local_date"]),
    ("double_counted_distance", P.DOUBLE_COUNTED_DISTANCE_SQL, ["uuid_a", "uuid_b"]),
    ("daily_distance_counted_once", P.DAILY_DISTANCE_COUNTED_ONCE_SQL, ["subject_id", "local_date"]),
    ("run_interval_coverage", P.RUN_INTERVAL_COVERAGE_SQL, ["activity_id"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_interval_job_matches_sql(spark, scale, name, sql, key):
    base = data_dir(scale)
    check_against_sql(getattr(P, name)(spark, base), base, sql, key)


@pytest.mark.parametrize("width", [1, 7, 1000, 10**9])
def test_overlap_pairs_independent_of_bucket_width(spark, width):
    left = spark.createDataFrame(
        [(1, "a", 0, 10), (1, "b", 5, 6), (1, "c", 10, 20), (2, "d", 0, 100), (1, "e", 3, 3)],
        "k long, id string, l_start long, l_end long")
    right = spark.createDataFrame(
        [(1, "x", 9, 11), (1, "y", 20, 30), (1, "z", -5, 100), (2, "w", 99, 100)],
        "k long, rid string, r_start long, r_end long")
    got = sorted((r.id, r.rid, r.overlap_ms) for r in
                 I.overlap_pairs(left, right, ["k"], width).collect())
    assert got == [("a", "x", 1), ("a", "z", 10), ("b", "z", 1), ("c", "x", 1), ("c", "z", 10),
                   ("d", "w", 1)]


def test_sessions_merge_across_days(spark):
    day = I.DAY_MS
    rows = [(1, day - 10, day + 5, 1.0, "p"), (1, day + 5, day + 9, None, "q"),
            (1, 2 * day - 1, 2 * day + 1, 2.0, "p"), (1, day + 7, 2 * day - 1, 3.0, "p"),
            (1, 5 * day, 5 * day + 1, 4.0, "p"), (2, 0, 1, 1.0, "p")]
    df = spark.createDataFrame(rows, "subject_id long, start long, end long, value double, origin string")
    got = sorted((r.subject_id, r.session_start, r.session_end, r.record_count, r.total_value,
                  len(r.origins)) for r in I.sessions(df).collect())
    assert got == [(1, day - 10, 2 * day + 1, 4, 6.0, 2), (1, 5 * day, 5 * day + 1, 1, 4.0, 1),
                   (2, 0, 1, 1, 1.0, 1)]


def _brute_sessions(rows):
    out = {}
    for key in sorted({r[0] for r in rows}):
        ivs = sorted((s, e, v, o) for k, s, e, v, o in rows if k == key)
        cur = None
        for s, e, v, o in ivs:
            if cur is None or s > cur[1]:
                if cur:
                    out.setdefault(key, []).append(cur)
                cur = [s, e, 1, v or 0.0, {o}]
            else:
                cur[1] = max(cur[1], e)
                cur[2] += 1
                cur[3] += v or 0.0
                cur[4].add(o)
        out.setdefault(key, []).append(cur)
    return sorted((k, c[0], c[1], c[2], c[3], len(c[4])) for k, cs in out.items() for c in cs)


def test_sessions_match_brute_force_on_random_intervals(spark):
    import random
    rng = random.Random(11)
    day = I.DAY_MS
    rows = []
    for key in (1, 2, 3):
        for _ in range(300):
            s = rng.randrange(0, 20 * day, 1000 * 60 * 7)
            length = rng.choice([60_000, 3_600_000, day // 2, 3 * day]) if rng.random() < 0.1 else \
                rng.randrange(1, 3_600_000)
            rows.append((key, s, s + length, rng.choice([None, 1.0, 2.5]), rng.choice("pqr")))
    rows.append((4, day - 5, day, 1.0, "p"))
    rows.append((4, day, day + 5, 1.0, "q"))
    rows.append((4, 0, 5 * day, 1.0, "p"))
    rows.append((4, 4 * day + 1, 6 * day, 1.0, "p"))
    rows.append((4, 6 * day + 1, 6 * day + 2, 1.0, "p"))
    df = spark.createDataFrame(rows, "subject_id long, start long, end long, value double, origin string")
    got = sorted((r.subject_id, r.session_start, r.session_end, r.record_count, r.total_value or 0.0,
                  len(r.origins)) for r in I.sessions(df).collect())
    assert got == _brute_sessions(rows)


def test_covered_time_counts_each_moment_once(spark):
    pairs = spark.createDataFrame([("a", 0, 100, -5, 20), ("a", 0, 100, 10, 30), ("a", 0, 100, 12, 15),
                                   ("a", 0, 100, 90, 200), ("b", 5, 6, 0, 9)],
                                  "id string, l_start long, l_end long, r_start long, r_end long")
    assert {r.id: r.covered_ms for r in I.covered_time(pairs, "id").collect()} == {"a": 40, "b": 1}
