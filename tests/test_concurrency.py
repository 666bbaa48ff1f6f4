"""Trips of a vehicle that run at the same time."""

import datetime
import random

from roadtrace.operators.concurrency import concurrent_intervals
from roadtrace.plans import history

DAY = datetime.datetime(2024, 5, 1, tzinfo=datetime.timezone.utc)


def at(second):
    return DAY + datetime.timedelta(seconds=second)


def test_equals_count_at_every_second(spark):
    rng = random.Random(2)
    trips = []
    for _ in range(300):
        start = rng.randrange(400)
        trips.append((rng.choice([1, 1, 1, 2, 3]), start, start + rng.choice([0, 1, 30, 90])))
    trips += [(4, 5, 5), (5, 0, 10), (5, 4, 8), (5, 6, 12), (5, 12, 15), (5, 12, 15)]
    found = concurrent_intervals(spark.createDataFrame(
        [(key, at(a), at(b)) for key, a, b in trips], "vehicle long, start timestamp, end timestamp"),
        "vehicle", bucket_s=20).collect()
    assert len(found) == 5
    for row in found:
        own = [(a, b) for key, a, b in trips if key == row.vehicle]
        running = [sum(a <= second < b for a, b in own) for second in range(500)]
        assert tuple(row)[1:] == (len(own), max(running), sum(n > 1 for n in running))


def test_job_reads_times_with_offsets(spark, tmp_path):
    rows = [(1, 1, 7, "2024-05-01T08:00:00+08:00"), (2, 1, 7, "2024-05-01T00:00:10Z"),
            (2, 1, 7, "2024-05-01T00:00:10Z"), (3, 2, 7, "2024-05-01T00:00:04Z"),
            (4, 2, 7, "2024-05-01T00:00:08Z"), (5, 3, 7, ""), (6, 4, 8, None), (7, 5, 9, "soon"),
            (8, 6, 9, "2024-05-01T00:00:08Z")]
    spark.createDataFrame([(*row, None) for row in rows],
                          "point_id long, trajectory_id long, entity_id long, time string, "
                          "coordinates string").write.parquet(f"{tmp_path}/traj_points.parquet")
    found = history.concurrent_trips_per_vehicle(spark, str(tmp_path))
    assert found.columns == ["entity_id", "n_trips", "max_concurrent", "overlap_s"]
    assert sorted(map(tuple, found.collect())) == [(7, 2, 2, 4.0), (9, 1, 0, 0.0)]
