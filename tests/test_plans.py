"""Physical plans: work stays in the JVM, small sides broadcast, scans read only what is used."""

from emberflow.plans import marts, profiles
from emberflow.plans.checks import StarSchema
from emberflow.plans.dimensions import calendar_days
from emberflow.sources.tables import read_incidents


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_marts_run_without_python(spark, sf0001):
    star = StarSchema.from_raw(spark, read_incidents(spark, sf0001))
    for df in (marts.battalion_summary(star.fact, star.locations),
               marts.monthly_summary(star.fact, star.calendar, calendar_days())):
        plan = _plan(df)
        assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_calendar_join_is_broadcast(spark, sf0001):
    star = StarSchema.from_raw(spark, read_incidents(spark, sf0001))
    plan = _plan(marts.monthly_summary(star.fact, star.calendar, calendar_days()))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_fact_is_aggregated_before_the_location_join(spark, sf0001):
    star = StarSchema.from_raw(spark, read_incidents(spark, sf0001))
    df = marts.battalion_summary(star.fact, star.locations)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = optimized.find("Join Inner")
    assert join_at >= 0 and "Aggregate [location_id" in optimized[join_at:]


def test_cursor_reads_one_column(spark, sf0001):
    plan = _plan(profiles.raw_cursor(read_incidents(spark, sf0001)))
    assert "ReadSchema: struct<data_loaded_at:timestamp_ntz>" in plan
