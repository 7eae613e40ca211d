"""Cinema jobs over a folder of tables (``booked_seats``, ``hall_rows``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import seats
from tillroll.session import read_table


def free_seat_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of three or more free seats after each booked seat, per cinema row and day."""
    return seats.free_seat_runs(read_table(spark, tables_dir, "booked_seats"),
                                read_table(spark, tables_dir, "hall_rows"))


def free_seat_runs_with_leading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Free seat runs including the seats before the first booking of a row."""
    return seats.free_seat_runs(read_table(spark, tables_dir, "booked_seats"),
                                read_table(spark, tables_dir, "hall_rows"), include_leading=True)


def theatre_day_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seats booked, capacity, occupancy, double bookings and invalid bookings per cinema and day."""
    return seats.theatre_day_occupancy(read_table(spark, tables_dir, "booked_seats"),
                                       read_table(spark, tables_dir, "hall_rows"))


_SEATS_BASE_SQL = """
WITH h AS (SELECT theatre_id, row, any_value(total_seats_in_row) AS capacity,
                  any_value(theatre_name) AS theatre_name FROM hall_rows GROUP BY 1, 2),
v AS (SELECT DISTINCT try_strptime(b.movie_date, '%Y-%m-%d')::DATE AS movie_date, b.theatre_id, b.row,
             b.seat_no
      FROM booked_seats b JOIN h ON h.theatre_id = b.theatre_id AND h.row = b.row
      WHERE b.seat_no BETWEEN 1 AND h.capacity
        AND try_strptime(b.movie_date, '%Y-%m-%d') IS NOT NULL),
busy AS (SELECT DISTINCT movie_date, theatre_id FROM v),
booked AS (SELECT v.movie_date, v.theatre_id, h.theatre_name, v.row, h.capacity, v.seat_no,
                  coalesce(lead(v.seat_no) OVER (PARTITION BY v.movie_date, v.theatre_id, v.row
                                                 ORDER BY v.seat_no), 0) AS next_seat
           FROM v JOIN h USING (theatre_id, row)),
runs AS (
  SELECT movie_date, theatre_id, theatre_name, row, capacity, seat_no, next_seat,
         CASE WHEN next_seat = 0 THEN capacity - seat_no ELSE next_seat - seat_no - 1 END AS free_run
  FROM booked
  UNION ALL
  SELECT busy.movie_date, busy.theatre_id, h.theatre_name, h.row, h.capacity, NULL, 0, h.capacity
  FROM busy JOIN h USING (theatre_id)
  WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.movie_date = busy.movie_date
                    AND v.theatre_id = busy.theatre_id AND v.row = h.row)
  {leading})
SELECT movie_date, theatre_id, theatre_name, row, capacity, CAST(seat_no AS INT) AS seat_no,
       CAST(next_seat AS INT) AS next_seat, CAST(free_run AS INT) AS free_run
FROM runs WHERE free_run >= 3
"""

FREE_SEAT_RUNS_SQL = _SEATS_BASE_SQL.format(leading="")

FREE_SEAT_RUNS_WITH_LEADING_SQL = _SEATS_BASE_SQL.format(leading="""
  UNION ALL
  SELECT v.movie_date, v.theatre_id, h.theatre_name, v.row, h.capacity, 0, min(v.seat_no),
         min(v.seat_no) - 1
  FROM v JOIN h USING (theatre_id, row)
  GROUP BY v.movie_date, v.theatre_id, h.theatre_name, v.row, h.capacity""")

THEATRE_DAY_OCCUPANCY_SQL = """
WITH h AS (SELECT theatre_id, row, any_value(total_seats_in_row) AS capacity FROM hall_rows GROUP BY 1, 2),
f AS (SELECT try_strptime(b.movie_date, '%Y-%m-%d')::DATE AS movie_date, b.theatre_id, b.row, b.seat_no,
             coalesce(b.seat_no BETWEEN 1 AND h.capacity, false) AS valid
      FROM booked_seats b LEFT JOIN h ON h.theatre_id = b.theatre_id AND h.row = b.row
      WHERE try_strptime(b.movie_date, '%Y-%m-%d') IS NOT NULL),
s AS (SELECT movie_date, theatre_id, row, seat_no, valid, count(*) AS n FROM f GROUP BY ALL),
d AS (SELECT movie_date, theatre_id, count(*) FILTER (WHERE valid) AS booked,
             count(*) FILTER (WHERE valid AND n > 1) AS double_booked,
             CAST(coalesce(sum(n) FILTER (WHERE NOT valid), 0) AS BIGINT) AS invalid_bookings
      FROM s GROUP BY 1, 2),
c AS (SELECT theatre_id, CAST(sum(capacity) AS BIGINT) AS capacity FROM h GROUP BY 1)
SELECT d.movie_date, d.theatre_id, d.booked, c.capacity,
       CAST(d.booked AS DOUBLE) / c.capacity AS occupancy, d.double_booked, d.invalid_bookings
FROM d JOIN c USING (theatre_id) WHERE d.booked > 0
"""
