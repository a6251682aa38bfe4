"""DuckDB SQL stating the results of the batch jobs, used to test them.

Each ``<query>.sql`` file is written over views named after the input tables
(``user_behavior``, ``behavior_csv``, ``text_lines``).
"""

from __future__ import annotations

from importlib import resources


def result_sql() -> dict[str, str]:
    """Query name to SQL text, for every ``.sql`` file of this package."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
