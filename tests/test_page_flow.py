"""Page-flow conversion against a plain sequential count."""

from mallpulse import schemas
from mallpulse.operators.pageflow import page_flow_conversion, page_jumps


def brute_force(rows, flow):
    by_session = {}
    for session, time, page in rows:
        by_session.setdefault(session, []).append((time, page))
    jumps = {}
    for steps in by_session.values():
        steps.sort()
        for (_, a), (_, b) in zip(steps, steps[1:]):
            jumps[(a, b)] = jumps.get((a, b), 0) + 1
    visits = {}
    for _, _, page in rows:
        visits[page] = visits.get(page, 0) + 1
    out = {}
    for a, b in zip(flow, flow[1:]):
        j, v = jumps.get((a, b), 0), visits.get(a, 0)
        out[(a, b)] = (j, v, j / v if v else None)
    return out


def test_page_flow_matches_sequential_count(spark):
    rows = []
    # One long session over several minutes, with repeated steps and ties.
    for i in range(200):
        minute, second = divmod(i * 7, 60)
        rows.append(("long", f"2026-03-01 10:{minute:02d}:{second:02d}", i % 4 + 1))
    rows += [("long", "2026-03-01 10:00:00", 2)] * 3
    rows += [("s2", "2026-03-01 23:59:59", 1), ("s2", "2026-03-02 00:00:00", 2), ("s2", "2026-03-02 00:00:00", 3)]
    rows += [("S2", "2026-03-01 09:00:00", 3), ("S2", "2026-03-01 09:00:01", 4)]
    # A minute made of identical steps between two other minutes.
    rows += [("s3", "2026-03-01 08:00:00", 1)] + [("s3", "2026-03-01 08:01:00", 2)] * 3
    rows += [("s3", "2026-03-01 08:02:00", 3)]
    full = [("2026-03-01", 1, s, p, t, None, -1, -1, None, None, None, None, 1) for s, t, p in rows]
    df = spark.createDataFrame(full, schemas.USER_VISIT_ACTION)
    flow = (1, 2, 3, 4, 5)
    got = {(r["from_page"], r["to_page"]): (r["jumps"], r["visits"], r["rate"])
           for r in page_flow_conversion(df, flow).collect()}
    assert got == brute_force(rows, flow)


def steps_df(spark, steps):
    return spark.createDataFrame(steps, "session_id string, action_time string, page_id bigint")


def shuffled_rows(node):
    """Rows written by all shuffles of a plan that has run."""
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        return shuffled_rows(node.executedPlan())
    if name.endswith("QueryStage"):
        return shuffled_rows(node.plan())
    written = node.metrics().apply("shuffleRecordsWritten").value() if name == "Exchange" else 0
    return written + sum(shuffled_rows(node.children().apply(i)) for i in range(node.children().size()))


def test_steps_of_a_short_visit_move_once(spark):
    visit = [("s", f"2026-03-01 10:0{i // 2}:{i % 2 * 30:02d}", i) for i in range(20)]
    jumps = page_jumps(steps_df(spark, visit))
    assert sorted(map(tuple, jumps.collect())) == [(i, i + 1, 1) for i in range(19)]
    steps, counts, last_step = 20, 19, 1
    assert shuffled_rows(jumps._jdf.queryExecution().executedPlan()) == steps + counts + last_step


def test_a_step_without_page_parts_its_neighbours(spark):
    rows = [("s", "2026-03-01 10:00:00", 1), ("s", "2026-03-01 10:01:00", None), ("s", "2026-03-01 10:02:00", 2),
            ("s", "2026-03-01 10:30:00", 3), (None, "2026-03-01 10:00:00", 4), (None, None, 5), (None, "x", 6)]
    jumps = {(r["from_page"], r["to_page"]): r["jumps"] for r in page_jumps(steps_df(spark, rows)).collect()}
    assert jumps == {(None, 2): 1, (2, 3): 1, (5, 4): 1, (4, 6): 1}
