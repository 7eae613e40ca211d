"""Hand-built rows for the rules that decide results: seat runs, session gaps, exact
rounding, hashtags, keyword tokens and the date parsers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.functions.dates import mixed_hire_date, month_name_timestamp, post_timestamp
from tillroll.functions.numeric import ratio_half_up
from tillroll.functions.text import hashtags
from tillroll.plans import behaviour, messages, seats


def test_free_seat_runs_worked_example(spark):
    # an invented cinema: a leading run in P, a late gap in S, and nobody in R
    halls = spark.createDataFrame([(42, "P", 12, "Kestrel Rooms"), (42, "Q", 7, "Kestrel Rooms"),
                                   (42, "R", 9, "Kestrel Rooms"), (42, "S", 8, "Kestrel Rooms")],
                                  "theatre_id int, row string, total_seats_in_row int, theatre_name string")
    taken = [(5, "P"), (6, "P"), (10, "P"), (1, "Q"), (2, "S"), (4, "S"), (4, "S"), (8, "S"),
             (13, "P"), (3, "Z"), (None, "Q")]  # S4 twice; then beyond the row, no such row, no seat
    bookings = spark.createDataFrame([(f"k{i}", seat, row, 42, "2024-02-17") for i, (seat, row) in enumerate(taken)],
                                     "booking_id string, seat_no int, row string, theatre_id int, movie_date string")

    def runs(**options):
        return {(r.row, r.seat_no, r.next_seat, r.free_run)
                for r in seats.free_seat_runs(bookings, halls, **options).collect()}

    expected = {("P", 6, 10, 3), ("Q", 1, 0, 6), ("R", None, 0, 9), ("S", 4, 8, 3)}
    assert runs() == expected
    assert runs(include_leading=True) == expected | {("P", 0, 5, 4)}
    day = seats.theatre_day_occupancy(bookings, halls).first()
    assert (day.booked, day.capacity, day.double_booked, day.invalid_bookings) == (7, 36, 1, 3)


def test_session_gaps_count_minute_boundaries(spark):
    t = dt.datetime(2024, 1, 1, 10, 0, 0)
    views = [  # user 1 on page 'home': gaps of 5, exactly 10 and 11 minutes
        (1, "home", t), (1, "home", t + dt.timedelta(minutes=5)),
        (1, "home", t + dt.timedelta(minutes=15)), (1, "home", t + dt.timedelta(minutes=26)),
        # user 2: 10:00:59 then 10:11:00 crosses 11 minute boundaries, so a new session
        (2, "home", t.replace(second=59)), (2, "home", t + dt.timedelta(minutes=11)),
        # user 3: across midnight never joins one session
        (3, "home", dt.datetime(2024, 1, 1, 23, 58)), (3, "home", dt.datetime(2024, 1, 2, 0, 1)),
        # repeated identical row does not change the count
        (1, "home", t)]
    df = spark.createDataFrame(views, "user_id long, event_type string, ts timestamp")
    v = behaviour.page_views(df)
    got = {(r.day, r.sessions) for r in behaviour.sessions_per_day(v).collect()}
    assert got == {(dt.date(2024, 1, 1), 2 + 2 + 1), (dt.date(2024, 1, 2), 1)}
    spans = sorted((r.user_id, r.views) for r in behaviour.session_spans(v).collect())
    assert spans == [(1, 1), (1, 4), (2, 1), (2, 1), (3, 1), (3, 1)]


def test_ratio_half_up_is_exact(spark):
    df = spark.createDataFrame(
        [(Decimal("1.005"), Decimal("1.00")), (Decimal("2.345"), Decimal("1.000")),
         (Decimal("-2.345"), Decimal("1.000")), (Decimal("1"), Decimal("3")),
         (Decimal("2"), Decimal("3")), (Decimal("1"), Decimal("0")), (None, Decimal("1"))],
        "n decimal(10,3), d decimal(10,3)")
    got = [r[0] for r in df.select(ratio_half_up(F.col("n"), F.col("d"), 2, in_scale=3)).collect()]
    assert got == [Decimal("1.01"), Decimal("2.35"), Decimal("-2.35"), Decimal("0.33"),
                   Decimal("0.67"), None, None]


def test_hashtags_and_keywords(spark):
    df = spark.createDataFrame([("#Sale! big #sale # and #Café, #", ),
                                (" leading blank #x\tand tab",), ("no tags",)], "text string")
    got = [r[0] for r in df.select(hashtags(F.col("text"))).collect()]
    assert got == [["Sale!", "sale", "", "Café,", ""], ["x"], []]
    terms = [r[0] for r in df.select(messages.matched_terms(F.col("text"), ["sale", "coupon"])).collect()]
    assert terms == [["sale"], [], []]


def test_date_parsers(spark):
    df = spark.createDataFrame(
        [("Jan  5 2024 10:15:00:000AM", "20-MAY-07", "Fri Feb 02 00:13:20 +0000 2024"),
         ("Dec 31 2023 12:00:00:500am", " 2017-02-22 ", "Fri Feb 02 00:13:20 2024"),
         ("Feb 30 2024  1:00:00:000PM", "31-FEB-99", None),
         ("2024-01-05 10:15", "bad", "")],
        "order_date string, hire string, created string")
    rows = df.select(month_name_timestamp(F.col("order_date")).alias("o"),
                     mixed_hire_date(F.col("hire")).alias("h"),
                     post_timestamp(F.col("created")).alias("p")).collect()
    assert [r.o for r in rows] == [dt.datetime(2024, 1, 5, 10, 15), dt.datetime(2023, 12, 31, 0, 0, 0, 500000),
                                   None, None]
    assert [r.h for r in rows] == [dt.date(2007, 5, 20), dt.date(2017, 2, 22), None, None]
    assert [r.p for r in rows] == [dt.datetime(2024, 2, 2, 0, 13, 20), None, None, None]


def test_operator_options(spark, tiny_dir):
    from tillroll.plans import shop

    lines = spark.read.parquet(f"{tiny_dir}/shop_lines.parquet")
    catalog = spark.read.parquet(f"{tiny_dir}/catalog.parquet")
    months = {r.month for r in shop.top_profit_per_month(lines, catalog, by_year=True).collect()}
    assert months and all(len(m) == 7 and m[4] == "-" for m in months)
    rules = shop.association_rules(lines, places=3)
    assert dict(rules.dtypes)["lift"] == "decimal(11,3)"
    # made-up price events: one bucket with a zero denominator
    ev = spark.createDataFrame([(dt.datetime(2024, 1, 1, 1, 5), 2.0, 0.0), (dt.datetime(2024, 1, 1, 2, 5), 3.0, 1.5)],
                               "event_ts timestamp, sell_price double, was_price double")
    got = {r.hour.hour: r.ratio for r in messages.rollup(
        ev, "event_ts", "hour", "2024-01-01", "2024-01-02", ["sell_price", "was_price"],
        [("ratio", "sell_price", "was_price")]).collect()}
    assert got == {1: None, 2: 2.0}


def test_rollup_fill_and_csv_null_marker(spark, scratch_dir):
    from tillroll.sources.files import scan_csv_inferred

    ev = spark.createDataFrame([(dt.datetime(2024, 1, 1, 1, 5), 2.0)], "event_ts timestamp, v double")
    got = sorted((r.hour.hour, r.v) for r in messages.rollup(
        ev, "event_ts", "hour", "2024-01-01 00:00:00", "2024-01-01 03:00:00", ["v"], fill=True).collect())
    assert got == [(0, 0.0), (1, 2.0), (2, 0.0)]
    # made-up pipe-separated extract with a header and literal NULL markers
    with open(f"{scratch_dir}/delta.txt", "w") as fh:
        fh.write("id|name|salary\n1|Ann|NULL\n2|NULL|300\n")
    df = scan_csv_inferred(spark, f"{scratch_dir}/delta.txt", sep="|", null_value="NULL")
    assert dict(df.dtypes) == {"id": "int", "name": "string", "salary": "int"}
    assert sorted(tuple(r) for r in df.collect()) == [(1, "Ann", None), (2, None, 300)]
