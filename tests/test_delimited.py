"""Delimited export and all-or-nothing load: exact round trips.

The events below are made up for the test and carry the awkward values a
delimited file must keep apart: NULL and empty text, edge spaces, quotes,
separators, line breaks and non-ASCII text.
"""

import datetime as dt
import os

import pytest

from tidemark.plans import io as IO
from tidemark.sources.delimited import export_delimited, load_delimited, read_delimited

from tests.conftest import data_dir

SCHEMA = (
    "event_seq bigint, index_code string, action string, company_name string, symbol string, "
    "effective_date date, effective_session string, announcement_date date, source_url string, "
    "source_title string, source_type string, notes string, sector string"
)

ODD = [
    (1, "TXC100", "ADD", None, "AAA", dt.date(2020, 1, 2), "UNKNOWN", None, "u1", None, "MANUAL", "", None),
    (2, "TXC100", "REMOVE", "", " bb ", dt.date(1900, 1, 1), "AFTER_CLOSE", dt.date(9999, 12, 31), "u2", '"q"', "ETF", "a,b", "  "),
    (3, "DVX50", "ADD", "Ünïcødé, Inc.", "C|D", dt.date(2024, 2, 29), "INTRADAY", None, "u3", "line\nbreak", "WIKIPEDIA", "tab\there", "Tech"),
    (4, "DVX50", "OTHER", 'say "hi"', None, dt.date(2010, 6, 30), "PRIOR_TO_OPEN", dt.date(2010, 6, 1), "u4", "", "PRESS_RELEASE", None, ""),
]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("sep", [",", "|", ";", "\t"])
def test_round_trip_keeps_nulls_blanks_and_spaces(spark, tmp_path, sep):
    df = spark.createDataFrame(ODD, SCHEMA)
    path = str(tmp_path / "out")
    export_delimited(df, path, sep)
    header = next(open(os.path.join(path, f)) for f in sorted(os.listdir(path)) if f.endswith(".csv")).readline()
    assert header.rstrip("\n").split(sep) == df.columns
    assert _rows(read_delimited(spark, path, df.schema, sep)) == _rows(df)


def test_export_csv_job_restores_landed_events(spark):
    folder = data_dir("odd")
    got = IO.export_csv(spark, folder)
    want = spark.read.parquet(os.path.join(folder, "change_events.parquet"))
    assert got.columns == want.columns
    assert _rows(got) == _rows(want)


def test_load_csv_job_restores_landed_events(spark):
    folder = data_dir("odd")
    got = IO.load_csv(spark, folder, sep=";")
    want = spark.read.parquet(os.path.join(folder, "change_events.parquet"))
    assert _rows(got) == _rows(want)


def test_load_fails_whole_on_one_bad_field(spark, tmp_path):
    df = spark.createDataFrame(ODD, SCHEMA)
    path = str(tmp_path / "bad")
    export_delimited(df, path)
    # corrupt one date field on purpose
    corrupted = 0
    for name in (f for f in os.listdir(path) if f.endswith(".csv")):
        text = open(os.path.join(path, name)).read()
        if "2024-02-29" in text:
            open(os.path.join(path, name), "w").write(text.replace("2024-02-29", "2024-02-30x"))
            # drop the local checksum so that the failure comes from parsing
            crc = os.path.join(path, f".{name}.crc")
            if os.path.exists(crc):
                os.remove(crc)
            corrupted += 1
    assert corrupted == 1
    target = str(tmp_path / "target")
    spark.createDataFrame([], SCHEMA).write.parquet(target)
    with pytest.raises(Exception):
        IO.append_delimited(spark, path, target, df.schema)
    assert spark.read.parquet(target).count() == 0


def test_export_raises_when_target_exists(spark, tmp_path):
    df = spark.createDataFrame(ODD, SCHEMA)
    path = str(tmp_path / "twice")
    export_delimited(df, path)
    with pytest.raises(Exception):
        export_delimited(df, path)
    assert _rows(load_delimited(spark, path, df.schema)) == _rows(df)
