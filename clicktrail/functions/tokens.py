"""Tokenizing text columns the way ``java.lang.String.split`` does.

Logs in this project were written by JVM programs that split with ``String.split(d)``, which
drops trailing empty pieces. Spark's ``split`` keeps them, so ``"a;b;"`` would yield a phantom
third token. The expressions here reproduce the JVM rule with built-in functions only:

* ``""``            -> ``[""]``  (one empty token)
* only delimiters   -> ``[]``
* otherwise         -> split of the line with trailing delimiters removed; leading and inner
                      empty tokens stay, nothing is trimmed.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _check_delimiter(delimiter: str) -> None:
    if len(delimiter) != 1:
        raise ValueError(f"delimiter must be one character, got {delimiter!r}")


def _strip_trailing(line: Column, delimiter: str) -> Column:
    return F.rtrim(line, F.lit(delimiter))


def split_tokens(line: Column | str, delimiter: str = ";") -> Column:
    """ARRAY<STRING> of the tokens of ``line`` split at every ``delimiter`` (JVM rule).

    NULL stays NULL. ``delimiter`` must be a single character.
    """
    _check_delimiter(delimiter)
    line = F.col(line) if isinstance(line, str) else line
    stripped = _strip_trailing(line, delimiter)
    return (
        F.when(line == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, re.escape(delimiter), -1))
    )


def first_pieces(line: Column | str, delimiter: str = ":") -> tuple[Column, Column, Column]:
    """``(valid, piece1, piece2)`` of a ``key<d>value`` line under the JVM split rule.

    A line is valid when it has at least two pieces once trailing empty pieces are dropped, which
    holds exactly when the line, with trailing delimiters removed, still contains the delimiter.
    Later pieces are ignored and nothing is trimmed. The pieces are NULL for invalid lines.
    """
    _check_delimiter(delimiter)
    line = F.col(line) if isinstance(line, str) else line
    stripped = _strip_trailing(line, delimiter)
    valid = F.coalesce(F.instr(stripped, delimiter) > 0, F.lit(False))
    parts = F.split(stripped, re.escape(delimiter), 3)
    return (
        valid,
        F.when(valid, F.get(parts, 0)),
        F.when(valid, F.get(parts, 1)),
    )


def first_token(line: Column | str, delimiter: str = ":") -> Column:
    """First token under the JVM split rule, NULL when the line has no tokens (only delimiters)."""
    _check_delimiter(delimiter)
    line = F.col(line) if isinstance(line, str) else line
    stripped = _strip_trailing(line, delimiter)
    return F.when(
        (line == F.lit("")) | (stripped != F.lit("")),
        F.substring_index(stripped, delimiter, 1),
    )


def adjacent_joined(tokens: Column, joiner: str = ",") -> Column:
    """ARRAY of ``token[i] + joiner + token[i+1]`` for neighbouring tokens; empty below 2 tokens."""
    n = F.greatest(F.size(tokens) - 1, F.lit(0))
    return F.zip_with(
        F.slice(tokens, 1, n),
        F.slice(tokens, 2, n),
        lambda a, b: F.concat(a, F.lit(joiner), b),
    )


def adjacent_structs(tokens: Column) -> Column:
    """ARRAY<STRUCT<left, right>> of neighbouring tokens; empty below 2 tokens."""
    n = F.greatest(F.size(tokens) - 1, F.lit(0))
    return F.arrays_zip(
        F.slice(tokens, 1, n).alias("left"),
        F.slice(tokens, 2, n).alias("right"),
    )
