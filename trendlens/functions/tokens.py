"""Tokenising text lines.

A line splits at each single whitespace character of the set below (the ``\\s`` class of
Java regular expressions). Leading and inner empty tokens are kept, trailing ones are
dropped; an empty line is one empty token and a line of separators only has none. Other
space characters, such as the no-break space U+00A0, do not split.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The splitting characters: space, tab, newline, vertical tab, form feed, carriage return.
SEPARATOR_CLASS = r"[ \t\n\x0B\f\r]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_words(value="value") -> Column:
    """Array of the tokens of a line by the whitespace rule above.

    Spark's ``split`` keeps trailing empty tokens, so trailing separators are removed
    first; ``\\z`` anchors at the very end, where ``$`` would also match before a final
    line terminator.
    """
    v = _col(value)
    trimmed = F.regexp_replace(v, SEPARATOR_CLASS + r"+\z", "")
    return (
        F.when(v == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, SEPARATOR_CLASS, -1))
    )


def normalize_word(word="word") -> Column:
    """Lower-case a token and strip leading and trailing Unicode punctuation (``P*``).

    Spark's ``lower`` applies the locale-independent Unicode full case mapping; inner
    punctuation and no-break spaces stay.
    """
    return F.regexp_replace(F.lower(_col(word)), r"\A\p{P}+|\p{P}+\z", "")
