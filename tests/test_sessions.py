"""Gap-based vehicle sessions against a sequential pass in plain Python."""

import datetime as dt

import numpy as np

from roadtrace.operators.sessions import session_summary, sessionize

T0 = dt.datetime(2024, 3, 4, 0, 0, 0)


def brute_sessions(rows, gap_s):
    out = {}
    for ent in sorted({r[1] for r in rows}):
        pts = sorted((r[3], r[2]) for r in rows if r[1] == ent)
        sessions, last = [], None
        for t, trip in pts:
            if last is None or (t - last).total_seconds() > gap_s:
                sessions.append([t, t, 0, set()])
            s = sessions[-1]
            s[1], s[2] = t, s[2] + 1
            s[3].add(trip)
            last = t
        for s in sessions:
            out[(ent, s[0])] = (s[1], s[2], len(s[3]))
    return out


def test_sessions_match_sequential_pass(spark):
    rng = np.random.default_rng(2)
    rows, pid = [], 0
    # Vehicle 1 holds most fixes; gaps straddle the hourly buckets and the 600 s limit.
    for ent, n in [(1, 800), (2, 40), (3, 1)]:
        t = 0.0
        for _ in range(n):
            t += float(rng.choice([0, 1, 30, 599, 600, 601, 3000, 7300]))
            rows.append((pid, ent, pid // 25, T0 + dt.timedelta(seconds=t)))
            pid += 1
    df = spark.createDataFrame(rows, "point_id long, entity_id long, trajectory_id long, "
                                     "time timestamp")
    got = {(r.entity_id, r.session_start): (r.session_end, r.n_points, r.n_trajectories)
           for r in session_summary(sessionize(df, gap_s=600.0)).collect()}
    assert got == brute_sessions(rows, 600.0)
