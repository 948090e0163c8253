"""Reports on completeness, pages and editors against their reference SQL, on real tables and on odd made-up rows."""

import duckdb
import pytest

from tests.helpers import bag
from wikipulse.operators import completeness, editors


def same(got, sql, **tables):
    """Whether a result equals that of the SQL over the given DataFrames."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name, table in tables.items():
        con.register(name, table.toArrow())
    rel = con.execute(sql)
    assert [d[0] for d in rel.description] == got.columns
    want = bag(rel.fetchall())
    assert bag(got.collect()) == want
    return sum(want.values())


def test_gaps_between_and_inside_chunks(spark):
    rows = [(p, o, o) for p in (0, 1) for o in (3, 4, 4, 9, 10, 19, 20, 57, 1000 * p + 58)]
    table = spark.createDataFrame(rows, "partition int, offset long, t long").selectExpr("partition", "offset", "timestamp_seconds(t) timestamp")
    for chunk in (1, 7, 10, 10_000):
        assert same(completeness.missing_offsets(table, chunk), completeness.MISSING_OFFSETS_SQL, messages=table) == 7
    assert completeness.missing_offsets(table.limit(0)).isEmpty()


def test_users_who_replace_each_other(spark):
    rows = [  # user, revision_old, revision_new of one page
        ("Ann", 0, 1), ("bob", 1, 2), ("Ann", 2, 3), ("Ann", 2, 3), ("bob", 3, 4), ("cid", 4, 5), ("cid", 5, 6), ("Ann", None, 7), (None, 4, 8), ("dot", 5, 4), ("eve", 4, None),
    ]
    edits = spark.createDataFrame([("w", "t", *r) for r in rows] + [(None, "t", *r) for r in rows], "wiki string, title string, user string, revision_old long, revision_new long")
    assert same(editors.back_and_forth_editors(edits), editors.BACK_AND_FORTH_EDITORS_SQL, events_edit=edits) == 2
    assert {tuple(r)[2:] for r in editors.back_and_forth_editors(edits).collect()} == {("Ann", "bob", 1, 2), ("cid", "dot", 1, 1)}


def test_lost_edits_match_nulls(spark):
    ddl = "event_time timestamp, wiki string, title string, user string, type string"
    base = spark.sql("select timestamp'2026-01-01' event_time, null wiki, 'a' title, null user, 'edit' type union all select timestamp'2026-01-01', 'w', 'a', null, 'edit' from range(2)")
    edits = spark.sql("select timestamp'2026-01-01' event_time, null wiki, 'a' title, null user from range(3)")
    got = completeness.lost_edits(base, edits).collect()
    assert [(r.wiki, r.missing_from, r["rows"]) for r in got] == [("w", "events_edit", 2)]
    assert completeness.lost_edits(spark.createDataFrame([], ddl), edits.limit(0)).isEmpty()
