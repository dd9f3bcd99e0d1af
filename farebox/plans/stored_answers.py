"""The four questions, asked in SQL of the stored tables.

The tables are loaded once and then read by name. A question reads the one or two columns that it is about,
where questions to the raw records clean all of them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.plans import questions
from farebox.plans.loads import LOADABLE, load_services, register_tables
from farebox.session import run_dir

ANSWERS = """
WITH pickups AS (
  SELECT season, pickup_timeofday, day_of_week, count(pickup_time) AS trips
  FROM (
    SELECT season, pickup_timeofday, day_of_week, pickup_time FROM fhv_tripdata
    UNION ALL SELECT season, pickup_timeofday, day_of_week, pickup_time FROM green_tripdata
    UNION ALL SELECT season, pickup_timeofday, day_of_week, pickup_time FROM yellow_tripdata
  )
  GROUP BY season, pickup_timeofday, day_of_week
), paid AS (
  SELECT dropoff_location_id, total_amount FROM green_tripdata
  UNION ALL SELECT dropoff_location_id, total_amount FROM yellow_tripdata
), totals AS (
  SELECT 1 AS question, season AS answer, CAST(sum(trips) AS DOUBLE) AS total FROM pickups GROUP BY season
  UNION ALL SELECT 2, pickup_timeofday, sum(trips) FROM pickups GROUP BY pickup_timeofday
  UNION ALL SELECT 3, day_of_week, sum(trips) FROM pickups GROUP BY day_of_week
  UNION ALL SELECT 4, Zone, sum(CAST(rint(total_amount * 100) AS BIGINT)) / 100
  FROM paid JOIN zone ON dropoff_location_id = LocationID GROUP BY Zone
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY question ORDER BY total DESC NULLS LAST, answer NULLS LAST) AS place FROM totals
)
SELECT question, answer, total FROM ranked WHERE place = 1
"""


def answer_questions(spark: SparkSession) -> DataFrame:
    """question (1 season, 2 period, 3 weekday with the most pickups, 4 dropoff zone with the most revenue), answer, total.

    Reads the tables zone, fhv_tripdata, green_tripdata and yellow_tripdata of Spark's catalog.
    """
    return spark.sql(ANSWERS)


def run_answer_questions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all tables, then answer."""
    root = run_dir(spark, "tables")
    load_services(spark, source_dir, list(LOADABLE), root)
    register_tables(spark, root)
    return answer_questions(spark)


ANSWER_QUESTIONS_SQL = " UNION ALL ".join(
    f"SELECT {number} AS question, {label} AS answer, CAST({total} AS DOUBLE) AS total FROM ({sql})"
    for number, (label, total, sql) in enumerate((
        ("a", "tot", questions.BUSIEST_SEASON_SQL), ("period", "total", questions.BUSIEST_PERIOD_SQL),
        ("day", "total", questions.BUSIEST_WEEKDAY_SQL), ("zo", "total", questions.TOP_REVENUE_ZONE_SQL),
    ), 1)
)
