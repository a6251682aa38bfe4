"""Strict parse of the behaviour CSV feed on hand-built lines."""

import pytest

from trendlens.sources.behavior_csv import classify_csv_lines, read_csv_files_as_lines
from trendlens.streaming.runner import session_conf

# Made-up feed lines for the test, covering every rejection reason and the odd lines
# that must still load.
LINES = [
    ("1,2,3,pv,10", None, (1, 2, 3, "pv", 10)),
    ("1,2,3,pv,10\r", None, (1, 2, 3, "pv", 10)),
    ("1,2,3,pv,10\r\r", "bad_ts", None),
    ("-1,-2,-3,buy,-10", None, (-1, -2, -3, "buy", -10)),
    ("007,2,3,fav,10", None, (7, 2, 3, "fav", 10)),
    ("1,2,3,,10", None, (1, 2, 3, None, 10)),
    ('1,2,3,"pv",10', None, (1, 2, 3, '"pv"', 10)),
    ("1,2,3,PV ,10", None, (1, 2, 3, "PV ", 10)),
    ("x,2,3,pv,10", "bad_user_id", None),
    ("u123,2,3,pv,10", "bad_user_id", None),
    ("user_id,item_id,category_id,behavior,timestamp", "bad_user_id", None),
    ("1,2,3,pv", "field_count", None),
    ("1,2,3,pv,10,extra", "field_count", None),
    ("", "field_count", None),
    ("1,,3,pv,10", "bad_item_id", None),
    ("1, 2,3,pv,10", "bad_item_id", None),
    ("1,+2,3,pv,10", "bad_item_id", None),
    ("1,2,2147483648,pv,10", "bad_category_id", None),
    ("1,2,-2147483648,pv,10", None, (1, 2, -2147483648, "pv", 10)),
    ("1,2,3,pv,10.0", "bad_ts", None),
    ("1,2,3,pv,1e3", "bad_ts", None),
    ("9223372036854775808,2,3,pv,10", "bad_user_id", None),
    ("9223372036854775807,2,3,pv,10", None, (9223372036854775807, 2, 3, "pv", 10)),
    ("x,,3,pv", "field_count", None),
    ("1,x,y,pv,z", "bad_item_id", None),
    ("1,2,3,pv,١٢", "bad_ts", None),
]


@pytest.fixture(scope="module")
def tagged(spark):
    df = spark.createDataFrame([("f.csv", i + 1, line) for i, (line, _, _) in enumerate(LINES)], "file_name string, line_no long, line string")
    return {r.line_no: r for r in classify_csv_lines(df).collect()}


@pytest.mark.parametrize("i", range(len(LINES)))
def test_line(tagged, i):
    line, reason, values = LINES[i]
    row = tagged[i + 1]
    assert row.reason == reason
    if values is not None:
        assert (row.user_id, row.item_id, row.category_id, row.behavior, row.ts) == values
    assert row.line == line


def test_lines_keep_their_numbers_when_a_file_is_read_in_splits(spark, tmp_path):
    # Blank lines, a carriage return and a last line without a newline.
    texts = {"a.csv": "".join(f"{i},2,3,pv,{i}\r\n\n" for i in range(500)), "b.csv": "1,2,3,pv,12", "c.csv": ""}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    want = sorted((name, i + 1, line) for name, text in texts.items() for i, line in enumerate(text.removesuffix("\n").split("\n")) if text)
    with session_conf(spark, **{"spark.sql.files.maxPartitionBytes": "1000", "spark.sql.files.openCostInBytes": "10"}):
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 3
        got = sorted(tuple(r) for r in read_csv_files_as_lines(spark, str(tmp_path), base=str(tmp_path)).collect())
    assert got == want


def _write(path, lines, mtime):
    import os

    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        for line in lines:
            fh.write(line + "\n")
    os.utime(path, (mtime, mtime))


# Made-up feed files for the test: a CRLF file with a header and a plain file.
FILES = {
    "behavior/dt=2025-06-07/part-000-00000.csv": ["user_id,item_id,category_id,behavior,timestamp\r", "1,2,3,pv,10\r", "1,2,3,pv,11\r"],
    "behavior/dt=2025-06-07/part-000-00001.csv": ["4,5,6,buy,12", "", "4,5,x,pv,13"],
    "behavior/dt=2025-06-07/part-000-00002.csv": ["7,8,9,pv,20"],
}


def test_raw_files_round_trip(spark, tmp_path):
    for i, (name, lines) in enumerate(FILES.items()):
        _write(str(tmp_path / name), lines, 1_700_000_000 + i)
    got = sorted(tuple(r) for r in read_csv_files_as_lines(spark, str(tmp_path), base=str(tmp_path)).collect())
    want = sorted((name, i + 1, line) for name, lines in FILES.items() for i, line in enumerate(lines))
    assert got == want


def test_stream_load_resumes_without_duplicates(spark, tmp_path):
    from trendlens.streaming.jobs import csv_behavior_stream_load

    names = list(FILES)
    landing = tmp_path / "landing"
    for i, name in enumerate(names[:2]):
        _write(str(landing / name), FILES[name], 1_700_000_000 + i)
    run = str(tmp_path / "run")
    csv_behavior_stream_load(spark, str(landing), run)
    _write(str(landing / names[2]), FILES[names[2]], 1_700_000_002)
    loaded = csv_behavior_stream_load(spark, str(landing), run)
    got = sorted((r.file_name, r.line_no, r.ts) for r in loaded.collect())
    assert got == [(names[0], 2, 10), (names[0], 3, 11), (names[1], 1, 12), (names[2], 1, 20)]
    quarantine = spark.read.parquet(f"{run}/quarantine")
    assert sorted((r.file_name, r.line_no, r.reason) for r in quarantine.collect()) == [
        (names[0], 1, "bad_user_id"), (names[1], 2, "field_count"), (names[1], 3, "bad_category_id")
    ]
