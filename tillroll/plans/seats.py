"""Cinema seat analytics: runs of free seats and occupancy per cinema and day.

Bookings: ``booking_id, seat_no, row, theatre_id, movie_date`` ('yyyy-MM-dd' text).
Hall rows: ``theatre_id, row, total_seats_in_row, theatre_name`` (repeats are copies).

A booking is valid when its (theatre, row) exists and 1 <= seat_no <= capacity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numeric import safe_ratio


def hall_layout(halls: DataFrame) -> DataFrame:
    """One record per (theatre, row) with its capacity and theatre name."""
    return (halls.dropDuplicates(["theatre_id", "row"])
            .select("theatre_id", "row", F.col("total_seats_in_row").alias("capacity"),
                    "theatre_name"))


def _flag_bookings(bookings: DataFrame, layout: DataFrame) -> DataFrame:
    return (bookings.select(F.try_to_date("movie_date", "yyyy-MM-dd").alias("movie_date"),
                            "theatre_id", "row", "seat_no")
            .join(layout.select("theatre_id", "row", "capacity"), ["theatre_id", "row"], "left")
            .withColumn("valid", F.coalesce(F.col("seat_no").between(1, F.col("capacity")),
                                            F.lit(False))))


def free_seat_runs(bookings: DataFrame, halls: DataFrame, min_run: int = 3,
                   include_leading: bool = False) -> DataFrame:
    """Runs of at least ``min_run`` free seats per cinema row and day.

    For each busy (day, theatre) and every row of that theatre: a booked seat with the
    next booked seat n gives run n - s - 1; the last booked seat gives capacity - s; a
    row with no booking gives capacity (seat_no null).  ``include_leading`` adds the
    seats before the first booking (seat_no 0, next_seat = first booked seat).

    Each theatre's rows, and the seats taken there on a day, are lists no longer than the
    theatre has seats, so both inputs are read once.
    """
    theatres = (hall_layout(halls).groupBy("theatre_id")
                .agg(F.collect_list(F.struct("row", "capacity", "theatre_name")).alias("hall")))
    exists = F.exists("hall", lambda h: (h["row"] == F.col("row"))
                      & F.col("seat_no").between(1, h["capacity"]))
    busy = (bookings.select(F.try_to_date("movie_date", "yyyy-MM-dd").alias("movie_date"),
                            "theatre_id", "row", "seat_no")
            .join(theatres, "theatre_id").where(F.col("movie_date").isNotNull() & exists)
            .groupBy("movie_date", "theatre_id")
            .agg(F.collect_set(F.struct("row", "seat_no")).alias("taken"), F.first("hall").alias("hall")))
    rows = busy.select("movie_date", "theatre_id", "taken", F.inline("hall"))
    here = F.filter("taken", lambda s: s["row"] == F.col("row"))
    seats = F.array_sort(F.transform(here, lambda s: s["seat_no"]))
    if include_leading:
        seats = F.when(F.size(here) > 0, F.concat(F.array(F.lit(0)), seats)).otherwise(seats)
    rows = rows.withColumn("seats", F.when(F.size(here) > 0, seats).otherwise(
        F.array(F.lit(None).cast("int"))))
    runs = F.transform("seats", lambda s, i: F.struct(
        s.alias("seat_no"), F.coalesce(F.get(F.col("seats"), i + 1), F.lit(0)).alias("next_seat")))
    free = (F.when(F.col("seat_no").isNull(), F.col("capacity"))
            .when(F.col("next_seat") == 0, F.col("capacity") - F.col("seat_no"))
            .otherwise(F.col("next_seat") - F.col("seat_no") - 1))
    return (rows.select("movie_date", "theatre_id", "theatre_name", "row", "capacity", F.inline(runs))
            .withColumn("free_run", free.cast("int")).where(F.col("free_run") >= min_run))


def theatre_day_occupancy(bookings: DataFrame, halls: DataFrame) -> DataFrame:
    """Seats booked, capacity, occupancy, double-booked seats and invalid bookings per
    cinema and day with at least one valid booking."""
    layout = hall_layout(halls)
    flagged = _flag_bookings(bookings, layout).where(F.col("movie_date").isNotNull())
    per_seat = (flagged.groupBy("movie_date", "theatre_id", "row", "seat_no", "valid")
                .agg(F.count(F.lit(1)).alias("n")))
    per_day = (per_seat.groupBy("movie_date", "theatre_id")
               .agg(F.count_if("valid").alias("booked"),
                    F.count_if(F.col("valid") & (F.col("n") > 1)).alias("double_booked"),
                    F.coalesce(F.sum(F.when(~F.col("valid"), F.col("n"))), F.lit(0))
                    .cast("bigint").alias("invalid_bookings"))
               .where(F.col("booked") > 0))
    capacity = (layout.groupBy("theatre_id")
                .agg(F.sum("capacity").cast("bigint").alias("capacity")))
    return (per_day.join(capacity, "theatre_id")
            .select("movie_date", "theatre_id", "booked", "capacity",
                    safe_ratio(F.col("booked"), F.col("capacity")).alias("occupancy"),
                    "double_booked", "invalid_bookings"))
