"""Exports keep time order across pages and slots; erasing twice changes nothing."""

import datetime as dt

from pyspark.sql import functions as F

from eventide.plans.members import erase_members, member_activity_export, numbered


def test_positions_follow_time(spark):
    hour = dt.timedelta(hours=1)
    start = dt.datetime(2026, 3, 2)
    times = [start + hour * (i % 7) / 2 if i % 5 else None for i in range(60)]
    rows = [(i % 2, t, i) for i, t in enumerate(times)] + [(7, start, 99)]
    got = numbered(spark.createDataFrame(rows, "k int, at timestamp, id int"), "k", "at", ["id"]).collect()
    for key in (0, 1, 7):
        mine = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1] is None, r[1] or start, r[2]))
        found = sorted((r for r in got if r.k == key), key=lambda r: r.position)
        assert [r.id for r in found] == [r[2] for r in mine]
        assert [r.position for r in found] == list(range(len(mine))) and {r.total for r in found} == {len(mine)}


def test_entries_stay_in_order(spark, odd):
    pages = member_activity_export(spark, odd, page_size=3).collect()
    timelines = {}
    for page in sorted(pages, key=lambda p: (p.member_id, p.page_no)):
        assert len(page.entries) == 3 or page.page_no == page.pages
        timelines.setdefault(page.member_id, []).extend(page.entries)
    late = dt.datetime.max
    for entries in timelines.values():
        assert entries == sorted(entries, key=lambda e: (e.at or late, e.kind, e.id))


def test_erasing_is_by_id_or_key_and_repeatable(spark):
    rows = [(1, "1", 1), (None, " 007 ", 2), (7, None, 3), (2, "07", 4), (None, "", 5), (None, None, 6), (2, "70", 7), (2, "7", 4)]
    views = spark.createDataFrame(rows, "member_id long, member_key string, n int")
    gone = spark.createDataFrame([(7,), (9,)], "member_id long")
    once = erase_members(views, gone, ["member_id", "member_key"], "member_key")
    want = [(1, "1", 1), (None, None, 2), (None, None, 3), (None, None, 4), (None, None, 4), (None, "", 5), (None, None, 6), (2, "70", 7)]
    assert sorted(map(tuple, once.collect()), key=lambda r: r[2]) == want
    assert once.exceptAll(erase_members(once, gone, ["member_id", "member_key"], "member_key")).count() == 0
    assert erase_members(views, gone.where(F.lit(False)), ["member_id"]).exceptAll(views).count() == 0
