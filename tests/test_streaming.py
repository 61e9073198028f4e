"""Streaming jobs over landing folders, with a stop and restart in the middle."""

from __future__ import annotations

import datetime as dt
import os

from quotelens.sources.quotes import LINE_SCHEMA
from quotelens.streaming import feeds

T0 = dt.datetime(2026, 3, 1, 9, 0, 0)


def land(spark, folder, name, rows, order):
    """Write made-up feed lines as one landed file with a given arrival order."""
    staging = os.path.join(folder, "_staging", name)
    spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.parquet(staging)
    part = next(p for p in os.listdir(staging) if p.endswith(".parquet"))
    os.makedirs(os.path.join(folder, "landing"), exist_ok=True)
    target = os.path.join(folder, "landing", f"{name}.parquet")
    os.rename(os.path.join(staging, part), target)
    os.utime(target, (1_700_000_000 + order, 1_700_000_000 + order))


def line(i, text, when):
    return (i, "incoming/x.txt", i, text, when)


def test_ingest_is_exactly_once_across_a_restart(spark, scratch):
    first = [line(1, "土豆 1.2 2026-03-01 M1 山东 济南", T0), line(2, "bad line", T0), line(3, "土豆 1.2 2026-03-01 M1 山东 济南", T0)]
    second = [line(4, "白菜 0.8 2026-03-02 M2 山西 太原", T0 + dt.timedelta(days=1)), line(5, "", T0)]
    sink, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    land(spark, scratch, "a", first, 0)
    feeds.start_ingest(spark, os.path.join(scratch, "landing"), sink, ck).awaitTermination()
    feeds.start_ingest(spark, os.path.join(scratch, "landing"), sink, ck).awaitTermination()
    land(spark, scratch, "b", second, 1)
    feeds.start_ingest(spark, os.path.join(scratch, "landing"), sink, ck).awaitTermination()
    quotes = sorted(r.line_id for r in feeds.ingested_quotes(spark, sink).collect())
    rejects = {r.line_id: r.field_count for r in feeds.ingested_rejects(spark, sink).collect()}
    assert quotes == [1, 3, 4]
    assert rejects == {2: 2, 5: 0}


def test_markets_stream_never_counts_a_market_twice(spark, scratch):
    table, ck = os.path.join(scratch, "counts"), os.path.join(scratch, "ck")
    land(spark, scratch, "a", [line(1, "a 1 d M1 山东 c", T0), line(2, "b 1 d M2 山东 c", T0)], 0)
    feeds.start_markets_per_province(spark, os.path.join(scratch, "landing"), table, ck).awaitTermination()
    land(spark, scratch, "b", [line(3, "c 1 d M1 山东 c", T0), line(4, "a 1 d M3 山西 c", T0)], 1)
    feeds.start_markets_per_province(spark, os.path.join(scratch, "landing"), table, ck).awaitTermination()
    got = sorted(tuple(r) for r in feeds.published_market_counts(spark, table).collect())
    assert got == [("山东", 2), ("山西", 1)]


def test_daily_prices_wait_for_the_lateness_limit_and_drop_late_lines(spark, scratch):
    sink, ck = os.path.join(scratch, "daily"), os.path.join(scratch, "ck")
    day = dt.date(2026, 3, 1)
    limit = feeds.lateness_limit(day)
    first = [
        line(1, "土豆 1.00 2026-03-01 M1 山东 c", T0),
        line(2, "土豆 2.00 2026-03-01 M2 山东 c", T0 + dt.timedelta(days=3)),
    ]
    land(spark, scratch, "a", first, 0)
    feeds.start_daily_product_prices(spark, os.path.join(scratch, "landing"), sink, ck).awaitTermination()
    assert feeds.published_daily_prices(spark, sink).count() == 0
    later = [
        line(3, "土豆 4.00 2026-03-01 M3 山东 c", limit - dt.timedelta(seconds=1)),
        line(4, "土豆 100 2026-03-01 M4 山东 c", limit),
        line(5, "", limit + dt.timedelta(days=1)),
    ]
    land(spark, scratch, "b", later, 1)
    feeds.start_daily_product_prices(spark, os.path.join(scratch, "landing"), sink, ck).awaitTermination()
    rows = [tuple(r) for r in feeds.published_daily_prices(spark, sink).collect()]
    assert rows == [(day, "山东", "土豆", 3, 7.0 / 3)]


def test_daily_prices_do_not_depend_on_the_order_of_files(spark, scratch):
    day = dt.date(2026, 3, 1)
    limit = feeds.lateness_limit(day)
    files = {
        "a": [line(1, "土豆 1.00 2026-03-01 M1 山东 c", T0), line(2, "no quote", T0)],
        "b": [line(3, "土豆 2.00 2026-03-01 M2 山东 c", T0), line(4, "土豆 9.00 2026-03-01 M2 山东 c", limit)],
        "c": [line(5, "白菜 3.00 2026-04-01 M2 山东 c", limit + dt.timedelta(days=40))],
    }
    for order in ("abc", "cba"):
        folder = os.path.join(scratch, order)
        landing, sink, ck = (os.path.join(folder, name) for name in ("landing", "daily", "ck"))
        for at, name in enumerate(order):
            land(spark, folder, name, files[name], at)
            if at != 1:  # one restart, then two files in batches of their own
                feeds.start_daily_product_prices(spark, landing, sink, ck, max_files_per_trigger=1).awaitTermination()
        rows = sorted(tuple(r) for r in feeds.published_daily_prices(spark, sink).collect())
        assert rows == [(day, "山东", "土豆", 2, 1.5)]
        assert feeds.published_daily_prices(spark, sink, feed_ended=True).count() == 1
