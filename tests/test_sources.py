"""Archive files, CSV export and the stream landing, written to a fresh folder and read back."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from aerolog.operators import archive as ops
from aerolog.sources import archive as files
from aerolog.sources.stream import stream_publish, stream_subscribe


@pytest.fixture()
def archive_root(scratch):
    # Made-up archive objects, one of them empty.
    root = os.path.join(scratch, "archive")
    objects = {
        "2026/03/01/07/b-object": '{"IdDrone":1,"DroneAltitude":2}{"IdDrone":1,"DroneAltitude":4}',
        "2026/03/01/07/a-object": '{"IdDrone":2,"DroneAltitude":6} {"IdDrone":"-1","DroneAltitude":"-1"}',
        "2026/03/01/07/c-empty": "",
        "2026/03/01/08/d-object": '{"IdDrone":3,"DroneAltitude":1}',
    }
    for rel, text in objects.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as f:
            f.write(text)
    return root


def test_listing_under_prefixes(spark, archive_root):
    month = {r.object_path: r.length for r in files.archive_file_list(spark, archive_root, "2026/03/").collect()}
    assert month == {"2026/03/01/07/a-object": 69, "2026/03/01/07/b-object": 62,
                     "2026/03/01/08/d-object": 31}
    hour = files.archive_file_list(spark, archive_root, "2026/03/01/08/").collect()
    assert [r.object_path for r in hour] == ["2026/03/01/08/d-object"]


def test_hour_scan_reads_every_object(spark, archive_root):
    objects = files.archive_hour_scan(spark, archive_root, "2026/03/01/07")
    msgs = ops.archive_messages(objects)
    assert sorted((r.object_path, r.msg_index) for r in msgs.collect()) == [
        ("2026/03/01/07/a-object", 0), ("2026/03/01/07/a-object", 1),
        ("2026/03/01/07/b-object", 0), ("2026/03/01/07/b-object", 1)]


def test_first_file_is_smallest_path(spark, archive_root):
    first = files.archive_first_object(spark, archive_root, "2026/03/01/07").collect()
    assert [r.object_path for r in first] == ["2026/03/01/07/a-object"]


def test_an_empty_or_oddly_named_first_file(spark, scratch):
    hour = os.path.join(scratch, "2026/03/01/07")
    os.makedirs(hour)
    for name, text in (("b {1}*[x], y", "{}"), ("c", "{}{}"), ("_SUCCESS", ""), (".hidden", "x")):
        with open(os.path.join(hour, name), "w", encoding="utf-8") as f:
            f.write(text)
    first = lambda hour: [tuple(r) for r in files.archive_first_object(spark, scratch, hour).collect()]
    assert first("2026/03/01/07") == [("2026/03/01/07/b {1}*[x], y", "{}")]
    open(os.path.join(hour, "a"), "w").close()
    assert first("2026/03/01/07") == first("2026/03/01/08") == []


def test_csv_export_round_trip(spark, scratch):
    df = spark.createDataFrame([("1", " a ", "007"), ("-1", "", "x,y")], "IdDrone string, PlateID string, SummonsNumber string")
    path = os.path.join(scratch, "export")
    files.csv_export(df, path)
    with pytest.raises(AnalysisException):
        files.csv_export(df, path)
    back = files.csv_string_scan(spark, path, ("IdDrone", "PlateID", "SummonsNumber")).collect()
    assert sorted((r.IdDrone, r.PlateID or "", r.SummonsNumber) for r in back) == [("-1", "", "x,y"), ("1", " a ", "007")]
    inferred = files.csv_infer_scan(spark, path)
    assert dict(inferred.dtypes)["IdDrone"] == "int"
    files.csv_export(df, path, mode="append")
    assert files.csv_string_scan(spark, path, ("IdDrone", "PlateID", "SummonsNumber")).count() == 4


def test_publish_then_subscribe(spark, scratch):
    landing = os.path.join(scratch, "landing")
    stream_publish(spark.createDataFrame([("{}",), ('{"a":1}',)], "value string"), landing, key="k")
    for name in os.listdir(landing):
        os.utime(os.path.join(landing, name), (1772409600, 1772409600))
    stream = stream_subscribe(spark, landing, spark.read.parquet(landing).schema)
    q = stream.writeStream.format("memory").queryName("landed").trigger(availableNow=True).start()
    q.awaitTermination()
    rows = spark.sql("SELECT seq, partition_key AS key, CAST(value AS STRING) AS v, "
                     "unix_seconds(arrival_time) AS t FROM landed").collect()
    assert sorted((r.key, r.v, r.t) for r in rows) == [("k", '{"a":1}', 1772409600), ("k", "{}", 1772409600)]
    assert len({r.seq for r in rows}) == 2


def test_ticket_csv_files(spark, scratch):
    from aerolog.sources.tickets import ticket_csv_scan
    folder = os.path.join(scratch, "tickets")
    os.makedirs(folder)
    # Made-up ticket lines: a header, a quoted comma, a repeated header, a blank and a short line.
    text = ("Summons Number,Plate ID,State\r\n"
            '1,P1,NY,PAS,01/02/2026,7,SDN,"ACME, INC",T,1,2,3,4,5,6,7,8,9,10,0101A,x\r\n'
            " Summons Number ,Plate ID\r\n"
            "\r\n"
            "2,P2,NJ\r\n")
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8", newline="") as f:
        f.write(text)
    rows = sorted(ticket_csv_scan(spark, folder).collect(), key=lambda r: r.c0)
    assert [(r.c0, r.c1, r.c7, r.c19) for r in rows] == [("1", "P1", "ACME, INC", "0101A"), ("2", "P2", "", "")]
