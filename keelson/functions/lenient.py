"""Standard JSON from leniently written payloads: bare keys and single quotes.

Only what is not standard is rewritten; numbers, repeated keys and the contents
of strings stay exactly as they were written.
"""

from __future__ import annotations

import json
import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The pieces of a payload: white space, strings in either quotes, words and numbers, punctuation.
_PIECE = re.compile(r"""([ \t\r\n]+)|("(?:[^"\\]|\\.)*")|'((?:[^'\\]|\\.)*)'|([\w$.@#*+-]+)|([{}\[\],:])""", re.DOTALL)
_BARE_KEY = re.compile(r"[\w$@#*+-]+")
_COLON = re.compile(r"[ \t\r\n]*:")
# What is written otherwise within double quotes than within single ones.
_QUOTES = re.compile(r"""\\.|\"""", re.DOTALL)


def _requoted(found: re.Match) -> str:
    return {"\\'": "'", '"': '\\"'}.get(found.group(), found.group())


def _no_constant(name: str) -> None:
    raise ValueError(name)


def standard_json(text: str | None) -> str | None:
    """``text`` as standard JSON, or None where it is not one value.

    Object keys may be bare and strings single-quoted; white space around the value is dropped."""
    if text is None:
        return None
    out, at, after_word = [], 0, False
    while at < len(text):
        piece = _PIECE.match(text, at)
        if piece is None:
            return None
        at = piece.end()
        space, double, single, word, mark = piece.groups()
        if single is not None:
            out.append(f'"{_QUOTES.sub(_requoted, single)}"')
        elif word and _BARE_KEY.fullmatch(word) and out and out[-1] in "{," and _COLON.match(text, at):
            out.append(f'"{word}"')
        elif word and after_word:
            return None
        elif not space:
            out.append(double or word or mark)
        after_word = bool(word) or (after_word and bool(space))
    found = "".join(out)
    try:
        # Only the form is checked: numbers need not fit any type.
        json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=_no_constant).decode(found)
    except (ValueError, RecursionError):
        return None
    return found


def lenient_json(data: Column) -> Column:
    """:func:`standard_json` of a column; half of a surrogate pair cannot occur in it."""
    return arrow_udf(lambda texts: pa.array([standard_json(t) for t in texts.to_pylist()], pa.string()), "string")(data)
