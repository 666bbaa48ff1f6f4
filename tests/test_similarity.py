"""Most similar sets and exact percentiles against comparisons of everything."""

import numpy as np
from pyspark.sql import functions as F

from roadtrace.operators.percentiles import exact_percentiles


def brute_force(sets):
    out = {}
    for a, x in sets.items():
        best = min(((-len(x & y) / len(x | y), b, len(x & y)) for b, y in sets.items()
                    if b != a and x & y), default=None)
        out[a] = (best[1], best[2], -best[0]) if best else (None, 0, 0.0)
    return out


def test_percentiles_by_rank(spark):
    rng = np.random.default_rng(10)
    groups = {"busy": np.concatenate([np.zeros(500), rng.lognormal(-6, 2, 3000)]), "one": [0.25],
              "two": [0.1, 0.3], "same": [2.0] * 9, "wide": [0.0, 1e-9, 1e9]}
    rows = [(g, float(v)) for g, values in groups.items() for v in values]
    frame = spark.createDataFrame(rows, "road string, speed double").repartition(4)
    shares = {"low": 0.15, "mid": 0.5, "high": 0.85, "least": 0.0, "most": 1.0}
    got = exact_percentiles(frame, ["road"], "speed", shares).collect()
    assert len(got) == len(groups)
    for row in got:
        want = np.percentile(groups[row["road"]], [100 * s for s in shares.values()])
        np.testing.assert_allclose([row[name] for name in shares], want, rtol=1e-9)


def test_percentiles_shuffle_rows_once_unless_a_key_is_crowded(spark, tmp_path):
    rng = np.random.default_rng(11)
    values = {(road, hour): rng.lognormal(0, 1, 400 if road == 3 else 7)
              for road in range(6) for hour in range(2)}
    spark.createDataFrame([(*k, float(v)) for k, vs in values.items() for v in vs],
                          "road long, hour int, speed double").write.parquet(str(tmp_path / "legs"))
    legs = spark.read.parquet(str(tmp_path / "legs"))
    for crowded_rows in (1_000, 100):
        found = exact_percentiles(legs, ["road", "hour"], "speed", {"mid": 0.5, "high": 0.85},
                                  (F.count("*").alias("n"),), crowded_rows)
        if crowded_rows == 1_000:
            plan = found._jdf.queryExecution().executedPlan().toString()
            assert plan.count("Exchange hashpartitioning") == 1
        got = {(r.road, r.hour): (r.n, r.mid, r.high) for r in found.collect()}
        assert set(got) == set(values)
        for k, row in got.items():
            np.testing.assert_allclose(row, [len(values[k]), *np.percentile(values[k], [50, 85])])
