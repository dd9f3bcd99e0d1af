"""The four questions and their full rankings, checked against independent SQL."""

import pytest

from farebox.plans import questions as q

from sql_comparison import check_against_sql

CASES = [
    (q.run_busiest_season, q.BUSIEST_SEASON_SQL),
    (q.run_busiest_period, q.BUSIEST_PERIOD_SQL),
    (q.run_busiest_weekday, q.BUSIEST_WEEKDAY_SQL),
    (q.run_season_ranking, q.SEASON_RANKING_SQL),
    (q.run_period_ranking, q.PERIOD_RANKING_SQL),
    (q.run_weekday_ranking, q.WEEKDAY_RANKING_SQL),
    (q.run_season_by_service, q.SEASON_BY_SERVICE_SQL),
    (q.run_zone_revenue_ranking, q.ZONE_REVENUE_RANKING_SQL),
    (q.run_top_revenue_zone, q.TOP_REVENUE_ZONE_SQL),
    (q.run_revenue_by_season, q.REVENUE_BY_SEASON_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_question_matches_sql(spark, odd, job, sql):
    check_against_sql(job(spark, odd), odd, sql)


def test_rankings_sum_to_trip_count(spark, sf001):
    from farebox.plans.trips import TripSource

    n = TripSource(spark, sf001).trips(columns=["season"]).count()
    for job, col in ((q.run_season_ranking, "tot"), (q.run_period_ranking, "total"), (q.run_weekday_ranking, "total")):
        assert sum(r[col] for r in job(spark, sf001).collect()) == n
