"""Tests for reading feed folders. All file contents are synthetic, and many are intentionally malformed."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random

import pytest

from streetloom.analysis.feed_quality import detect_header_drift
from streetloom.functions.geometry import ENDS
from streetloom.plans.feed import folders_to_networks, store_feed
from streetloom.plans.loading import load_valid_records, load_feeds_atomically
from streetloom.settings import LAYER_SETTINGS
from streetloom.sources.feed_files import FeedFolders, unpack_files
from streetloom.sources.schemas import DEFAULT_SCHEMAS, parse_schema
from streetloom.sources.store import TableStore
from streetloom.streaming.feed_files import ingest_new_files, ingestion_report
from tests.helpers import STOP_TIMES_SCHEMA, create_df, write_files, collect_sorted

FILES_SCHEMA = "feed_name string, file_path string, file_text string"
SCHEMAS = {
    "agency": parse_schema("name"),
    "things": parse_schema("id text(3), n int, size float, at time"),
    "notes": parse_schema("title, body"),
}


def test_discovers_and_reads_files_under_any_folder_name(spark, tmp_path):
    loaded = [
        "a/notes.txt",
        "a/v1.2/notes.old.txt",
        "a/_old/notes.txt",
        "_b/notes.txt",
        "é +%20[1]/x=1/notes.txt",
    ]
    loaded += ["a/notes.2024-02-05T10:30.txt"]
    ignored = [
        "a/agency.txt",
        "a/Notes.txt",
        "a/notes.TXT",
        "a/notes.txt.bak",
        "a/notes.xtxt",
        "notes.txt",
    ]
    root = write_files(
        tmp_path / "my feeds",
        dict.fromkeys(loaded + ignored, "h\nt,é\n") | {"a/things.txt": ""},
    )
    folders = FeedFolders(spark, root, SCHEMAS)
    expected = [(*path.split("/", 1), "notes", "load", 7) for path in loaded] + [
        ("a", "things.txt", "things", "load", 0),
        ("a", "agency.txt", "agency", "skipped", 7),
        ("a", "Notes.txt", "Notes", "undeclared", 7),
    ]
    assert collect_sorted(
        folders.files(), "feed_name", "file_path", "table_name", "status", "n_bytes"
    ) == sorted(expected)
    assert collect_sorted(
        folders.checked_records(), "feed_name", "file_path"
    ) == sorted(row[:2] for row in expected[:6])


def test_parses_quoted_fields_across_file_splits(cramped, tmp_path):
    rng = random.Random(8)
    tokens = ["a", " ", ",", '"', "\n", "\r\n", "\n\n", "\\", "é", "007"]
    records = [
        ["".join(rng.choices(tokens, k=rng.randint(0, 5))) for _ in range(2)]
        for _ in range(200)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=csv.QUOTE_ALL).writerows(
        [["two\nlines", "header"], *records]
    )
    root = write_files(tmp_path, {"a/notes.txt": "\ufeff" + buffer.getvalue()})

    session = cramped.newSession()
    session.conf.set("spark.streetloom.fileSplitBytes", 100)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.streetloom.groupRows", 20)
    validated_df = FeedFolders(session, root, SCHEMAS).checked_records()
    assert collect_sorted(validated_df, "record_no", "fields") == list(
        enumerate(records, 1)
    )


def test_opening_quote_is_recognised_only_at_field_start(either, tmp_path):
    text = 'h\nThe "Old" Mill,a\n6" Pipe Rd,b\nx"y,"two\n""lines"""\n"a\n",b"\n"\n","\n"\nlast,c'
    validated_df = FeedFolders(
        either, write_files(tmp_path, {"a/notes.txt": text}), SCHEMAS
    ).checked_records()
    assert [
        fields for _, fields in collect_sorted(validated_df, "record_no", "fields")
    ] == [
        ['The "Old" Mill', "a"],
        ['6" Pipe Rd', "b"],
        ['x"y', 'two\n"lines"'],
        ["a\n", 'b"'],
        ["\n", "\n"],
        ["last", "c"],
    ]


def test_quarantines_invalid_records_with_leftmost_error(spark, store, tmp_path):
    valid = ["abc, +7 ,-1.5e2, 25:10:00", ",,,", '"","-2147483648",.5,5:10:00']
    invalid = {
        "a,1,1": ("field_count", None),
        "a,1,1,1:00:00,": ("field_count", None),
        "abcd,x,1,": ("length", "id"),
        "a,2147483648,x,": ("int", "n"),
        "a,1.0,1,": ("int", "n"),
        'a,"",1,': ("int", "n"),
        "a,1,1e39,": ("float", "size"),
        "a,1,NaN,": ("float", "size"),
        "a,1,1f,": ("float", "size"),
        "a,1,1,1:60:00": ("time", "at"),
        'a,"never closed,1,\r\na,1,1,': ("field_count", None),
    }
    root = write_files(
        tmp_path / "feeds",
        {"a/things.txt": "\r\n".join(["", "any header", *valid, "", *invalid])},
    )
    tables = load_valid_records(store, FeedFolders(spark, root, SCHEMAS))
    assert collect_sorted(tables["things"], "id", "n", "size", "at") == [
        ("", -(2**31), 0.5, dt.timedelta(seconds=18600)),
        ("abc", 7, -150.0, dt.timedelta(seconds=90600)),
        (None, None, None, None),
    ]
    quarantined = collect_sorted(
        tables["quarantine"], "record_no", "record", "reason", "column_name"
    )
    assert quarantined == [
        (record_no, text, *error)
        for record_no, (text, error) in enumerate(invalid.items(), len(valid) + 1)
    ]


def test_feeds_load_atomically_and_overwrite_only_their_own_rows(
    spark, store, tmp_path
):
    def load(folder: str, files: dict[str, str]):
        return load_feeds_atomically(
            store, FeedFolders(spark, write_files(tmp_path / folder, files), SCHEMAS)
        )

    load("first", {f"{feed}/notes.txt": "h\nold,1" for feed in "abc"})
    updated_files = {f"{feed}/notes.txt": "h\nnew,1" for feed in "ab"}
    report = load(
        "second",
        updated_files | {"a/extra.txt": "", "b/things.txt": "h\nx", "d/x.md": ""},
    )
    assert collect_sorted(store.read("notes"), "feed_name", "title") == [
        ("a", "new"),
        ("c", "old"),
    ]
    assert collect_sorted(report.filter("table_name = 'notes'").drop("table_name")) == [
        ("a", True, 1, 1),
        ("b", False, 1, 0),
        ("d", True, 0, 0),
    ]
    assert collect_sorted(store.read("undeclared_files"), "feed_name", "file_path") == [
        ("a", "extra.txt")
    ]
    assert collect_sorted(store.read("quarantine"), "feed_name", "record") == [
        ("b", "x")
    ]
    assert store.read("agency").columns == ["feed_name", "file_path", "name"]


def test_reload_failure_on_one_table_preserves_previous_feed(
    spark, store, tmp_path, monkeypatch
):
    def load(title: str) -> None:
        files = {"a/notes.txt": f"h\n{title},1", "a/things.txt": f"h\n{title},,,"}
        load_feeds_atomically(
            store, FeedFolders(spark, write_files(tmp_path / title, files), SCHEMAS)
        )

    def fail_on_things_table(name, *args):
        if name == "things":
            raise OSError("disk full")
        TableStore._finish(store, name, *args)

    load("old")
    monkeypatch.setattr(store, "_finish", fail_on_things_table)
    with pytest.raises(OSError, match="disk full"):
        load("new")
    assert (
        collect_sorted(store.read("notes"), "title")
        == collect_sorted(store.read("things"), "id")
        == [("old",)]
    )


def test_builds_one_network_per_feed(spark, store, tmp_path):
    street = "h\na,0,0,1\na,0,10,2\n"
    side_street = "h\nb,0,4,1\nb,6,4,2\n"
    files = {
        "one/shapes.txt": street,
        "two/shapes.txt": street,
        "two/x/shapes.2.txt": side_street,
        "bad/shapes.txt": "h\nx",
    }
    folders = FeedFolders(spark, write_files(tmp_path / "feeds", files))
    networks = folders_to_networks(
        store, folders, "streets", LAYER_SETTINGS.in_srid(32618)
    )
    assert collect_sorted(networks, "feed_name", "new_id", "segment_id", *ENDS) == [
        ("one", 0, "0", 0, 0, 10, 0),
        ("two", 0, "0-1", 0, 0, 4, 0),
        ("two", 1, "0-2", 10, 0, 4, 0),
        ("two", 2, "1", 4, 0, 4, 6),
    ]
    assert collect_sorted(store.read("rejected_feeds")) == [("bad",)]


def test_landed_files_are_ingested_exactly_once(spark, store, tmp_path):
    folders = FeedFolders(spark, str(tmp_path / "landing"), SCHEMAS)
    late_files = {"a/_old/notes.txt": "h\nt,1\nbad", "_b/.x/notes.txt": "h\nt,2"}
    for batch in ({"a/notes.txt": "h\nt,1\nbad", "a/things.txt": ""}, {}, late_files):
        write_files(tmp_path / "landing", batch)
        ingest_new_files(store, folders)
    assert collect_sorted(ingestion_report(store)) == [
        ("_b", "notes", 1, 1, 0),
        ("a", "notes", 2, 2, 2),
        ("a", "things", 1, 0, 0),
    ]
    assert (store.read("notes").count(), store.read("quarantine").count()) == (3, 2)


@pytest.mark.parametrize(
    "place", [("a", "../b/notes.txt"), ("..", "notes.txt"), ("a", "/notes.txt")]
)
def test_unpack_files_rejects_path_traversal(spark, tmp_path, place):
    with pytest.raises(Exception, match="unsafe path"):
        unpack_files(
            create_df(spark, [(*place, "text")], FILES_SCHEMA), str(tmp_path / "feeds")
        )
    assert not list(tmp_path.rglob("*.txt"))


def test_detects_header_drift(spark):
    headers = {
        "same/notes.txt": '\ufeff" Title",BODY\r\n1,2',
        "empty/notes.txt": "",
        "unread/agency.txt": "x",
        "short/notes.txt": "body",
        "long/notes.txt": 'title,,"a,b"\n',
    }
    drift = detect_header_drift(
        create_df(spark, headers.items(), "file_path string, file_text string"), SCHEMAS
    )
    assert collect_sorted(drift) == [
        ("long/notes.txt", 2, "body", "", "renamed"),
        ("long/notes.txt", 3, None, "a,b", "extra"),
        ("short/notes.txt", 1, "title", "body", "moved"),
        ("short/notes.txt", 2, "body", None, "missing"),
    ]


def test_store_feed_casts_types_sorts_rows_and_registers_view(spark, store):
    stop_times = [
        ("t2", "9:00:00", "soon", "s", 1),
        ("t1", "10:00:00", None, "s", 2),
        ("t1", "9:00:00", None, "s", 1),
    ]
    trips = create_df(
        spark,
        [(7, "weekday", "t1")],
        "route_id long, service_id string, trip_id string",
    )
    stored = store_feed(
        store,
        {"stop_times": create_df(spark, stop_times, STOP_TIMES_SCHEMA), "trips": trips},
    )
    assert stored["stop_times"].select("trip_id", "stop_sequence").collect() == [
        ("t1", 1),
        ("t1", 2),
        ("t2", 1),
    ]
    assert collect_sorted(spark.table("trip_arrivals")) == [
        ("t1", 7, "weekday", 32400),
        ("t1", 7, "weekday", 36000),
    ]
    assert collect_sorted(
        store.read("unreadable_times"), "table_name", "column_names"
    ) == [("stop_times", ["departure_time"])]


def test_parses_schema_declarations():
    assert (len(DEFAULT_SCHEMAS), sum(map(len, DEFAULT_SCHEMAS.values()))) == (11, 65)
    assert parse_schema("a, b int, c text(9)") == (
        ("a", "text", None),
        ("b", "int", None),
        ("c", "text", 9),
    )
    with pytest.raises(ValueError):
        parse_schema("a decimal")
