"""Tokenising, normalising and leaderboard rendering on hand-built values."""

import pytest
from pyspark.sql import functions as F

from trendlens.functions.report import render_leaderboard, render_time
from trendlens.functions.tokens import normalize_word, split_words

TOKEN_CASES = [
    ("a b", ["a", "b"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a  ", ["a"]),
    ("", [""]),
    (" ", []),
    ("\t \r", []),
    ("a\tb", ["a", "b"]),
    ("a\x0bb", ["a", "b"]),
    ("a\x0cb", ["a", "b"]),
    ("a\rb\n", ["a", "b"]),
    ("a\xa0b", ["a\xa0b"]),
    ("A a,", ["A", "a,"]),
    ("a \u0085", ["a", "\u0085"]),
    ("x  y", ["x ", "y"]),
]


def test_split_words_matches_whitespace_rule(spark):
    df = spark.createDataFrame([(v,) for v, _ in TOKEN_CASES], "value string")
    got = [r[0] for r in df.select(split_words("value")).collect()]
    assert got == [t for _, t in TOKEN_CASES]


@pytest.mark.parametrize(
    "word,expected",
    [("Word", "word"), ("word,", "word"), ("WORD", "word"), ("«¿Qué?»", "qué"), ("don't", "don't"), (",", ""), ("a\xa0b.", "a\xa0b")],
)
def test_normalize_word(spark, word, expected):
    got = spark.createDataFrame([(word,)], "word string").select(normalize_word("word")).first()[0]
    assert got == expected


def test_render_time_is_utc_whatever_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = spark.range(1).select(render_time(F.lit(1511658300000)).alias("t")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == "2017-11-26 01:05:00.0"


def test_leaderboard_block_is_exact(spark):
    entries = F.array(
        *[
            F.struct(F.lit(r).alias("rank"), F.lit(i).cast("long").alias("item_id"), F.lit(c).cast("long").alias("view_count"))
            for r, i, c in [(1, 1, 2), (2, 2, 1), (3, 3, 1)]
        ]
    )
    got = spark.range(1).select(render_leaderboard(F.lit(1511658300000), entries)).first()[0]
    rule = "=" * 41
    expected = (
        f"{rule}\n时间: 2017-11-26 01:05:00.0\n"
        "No0:   商品ID=1   浏览量=2\nNo1:   商品ID=2   浏览量=1\nNo2:   商品ID=3   浏览量=1\n"
        f"{rule}\n"
    )
    assert got == expected


def test_text_files_are_cut_at_newlines_only(spark, tmp_path):
    from trendlens.sources.text import read_text_files

    (tmp_path / "deep").mkdir()
    (tmp_path / "deep" / "a.txt").write_bytes("one\r\n\ntwo\rhalf\n".encode())
    (tmp_path / "b.txt").write_bytes("\x0bthree".encode())
    assert sorted(r.value for r in read_text_files(spark, str(tmp_path)).collect()) == ["", "\x0bthree", "one\r", "two\rhalf"]


def test_a_cluster_needs_a_shared_work_folder():
    from types import SimpleNamespace

    from trendlens.session import work_dir

    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda name, default: default), sparkContext=context)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        work_dir(session)
