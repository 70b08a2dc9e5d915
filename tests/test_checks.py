"""Checks and the health verdict on small rows built here."""

from __future__ import annotations

import datetime as dt

from sellerlake.plans import checks, monitor


def test_check_report_grades_counts(spark):
    one = spark.createDataFrame([(1,)], "x int")
    none = one.limit(0)
    values = spark.createDataFrame([("a", 2), ("b", 3)], "value string, rows bigint")
    lines = spark.createDataFrame([(i,) for i in range(4)], "x int")
    out = checks.check_report(
        errors={"e_hit": one, "e_clean": none},
        warnings={"w_hit": values},
        graded={"g_error": (lines, 0, 3), "g_warn": (lines.limit(2), 0, 3), "g_pass": (none, 0, 3)},
        count_column={"w_hit": "rows"},
    )
    got = {r["check"]: (r["violations"], r["status"]) for r in out.collect()}
    assert got == {
        "e_hit": (1, "error"), "e_clean": (0, "pass"), "w_hit": (5, "warn"),
        "g_error": (4, "error"), "g_warn": (2, "warn"), "g_pass": (0, "pass"),
    }


def test_grain_check_groups_null_key_parts(spark):
    df = spark.createDataFrame([("o1", None), ("o1", None), ("o1", 1), ("o2", 1)], "k string, m int")
    got = [tuple(r) for r in checks.repeated_keys(df, ["k", "m"], "t").collect()]
    assert got == [("t", "o1|null", 2)]


def _history(spark, rows):
    return spark.createDataFrame(
        rows, "aferido_em timestamp, tabela string, colunas bigint, assinatura string, linhas bigint, ultima_escrita timestamp"
    )


def test_health_verdict_reports_the_first_failing_class(spark):
    d1, d2 = dt.datetime(2026, 6, 1, 8), dt.datetime(2026, 6, 2, 8)
    history = _history(spark, [
        # t1 lost a column; t2 was renamed (same count); t3 is stale and empty; repeated rows are harmless
        (d1, "t1", 3, "a,b,c", 10, d1), (d2, "t1", 2, "a,b", 10, d2), (d2, "t1", 2, "a,b", 10, d2),
        (d1, "t2", 2, "a,b", 5, d1), (d2, "t2", 2, "a,x", 5, d2),
        (d1, "t3", 1, "a", 0, d1 - dt.timedelta(days=3)), (d2, "t3", 1, "a", 0, d1 - dt.timedelta(days=3)),
    ])
    regressions = monitor.schema_regressions(history)
    assert [tuple(r) for r in regressions.collect()] == [("t1", 3, 2)]
    stale = monitor.stale_or_empty_tables(history, as_of=d2)
    assert sorted((r["tabela"], r["problem"]) for r in stale.collect()) == [("t3", "empty"), ("t3", "stale")]
    dictionary = spark.createDataFrame([("t1", "a"), ("t1", "b"), ("t2", "a")], "tabela string, campo string")
    undocumented = monitor.undocumented_columns(monitor.newest_columns(history), dictionary)
    assert sorted(map(tuple, undocumented.collect())) == [("t2", "x"), ("t3", "a")]
    verdict = monitor.health_verdict(regressions, stale, undocumented)
    assert [tuple(r) for r in verdict.collect()] == [("regression", "t1")]
    healthy = monitor.health_verdict(regressions.limit(0), stale.limit(0), undocumented)
    assert [tuple(r) for r in healthy.collect()] == [("undocumented", "2")]
    assert monitor.health_verdict(regressions.limit(0), stale.limit(0), undocumented.limit(0)).count() == 0
