"""Reminders for abandoned carts, on hand-worked landed files."""

from tests.test_hot_items import T
from tests.test_streams import land, rows_of
from trendlens.streaming.carts import abandoned_carts_stream

COLS = ["user_id", "item_id", "cart_ts"]


def test_reminders_come_while_the_stream_runs_and_only_once(spark, tmp_path):
    landing, run = str(tmp_path / "landing"), str(tmp_path / "run")

    def reminders(flush=False):
        return rows_of(abandoned_carts_stream(spark, landing, run, flush=flush, files_per_batch=1), COLS)

    land(landing, 0, T + 300, [(1, 7, 0, "cart", T), (1, 7, 0, "cart", T), (2, 7, 0, "cart", T), (3, 7, 0, "cart", T), (4, 7, 0, "cart", T + 9)])
    # Bought at the last second, one second late, before the cart, and by somebody else.
    land(landing, 1, T + 4000, [(1, 7, 0, "buy", T + 3600), (2, 7, 0, "buy", T + 3601), (3, 7, 0, "buy", T + 1), (5, 7, 0, "buy", T + 9)])
    assert reminders() == []
    # A view moves the clock, less the delay, past the first three waits and not the fourth.
    land(landing, 2, T + 5500, [(9, 9, 0, "pv", T + 5405)])
    land(landing, 3, T + 5600, [(4, 7, 0, "buy", T + 3610)])
    assert reminders() == [(2, 7, T)]
    land(landing, 4, T + 9000, [(6, 7, 0, "cart", T + 8000), (9, 9, 0, "pv", T + 8000)])
    assert reminders() == [(2, 7, T), (4, 7, T + 9)]
    assert reminders() == [(2, 7, T), (4, 7, T + 9)]
    assert reminders(flush=True) == [(2, 7, T), (4, 7, T + 9), (6, 7, T + 8000)]


def test_late_and_future_rows_count_nowhere(spark, tmp_path):
    landing = str(tmp_path / "landing")
    land(landing, 0, T + 4000, [(1, 1, 0, "cart", T + 2200), (1, 1, 0, "pv", T + 4000), (2, 2, 0, "cart", T + 4001)])
    # The newest row so far less the delay is T + 2200: a row of that second still counts.
    land(landing, 1, T + 4300, [(3, 3, 0, "cart", T + 2200), (4, 4, 0, "cart", T + 2199), (1, 1, 0, "buy", T + 2300), (3, 3, 0, "buy", T + 2199)])
    for files in (1, 50):
        got = abandoned_carts_stream(spark, landing, str(tmp_path / f"run{files}"), files_per_batch=files)
        assert rows_of(got, COLS) == [(3, 3, T + 2200)]


def test_nothing_has_landed(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    assert abandoned_carts_stream(spark, str(tmp_path / "landing"), str(tmp_path / "run")).count() == 0
