"""Column expressions shared by the operators and jobs."""

from trendlens.functions.event_time import (
    epoch_floor,
    event_time,
    hour_end_ms,
    sliding_window_ends,
    tumbling_end,
    window_end_ms_of_arrival,
)
from trendlens.functions.tokens import normalize_word, split_words
from trendlens.functions.report import render_leaderboard, render_time

__all__ = [
    "epoch_floor",
    "event_time",
    "hour_end_ms",
    "normalize_word",
    "render_leaderboard",
    "render_time",
    "sliding_window_ends",
    "split_words",
    "tumbling_end",
    "window_end_ms_of_arrival",
]
