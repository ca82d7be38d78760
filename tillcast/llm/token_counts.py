"""Token counts of the fields and lines of documents, from one encoding of the whole."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tillcast.llm.tokens import load

RULES = ("first", "last")
SECTION = ["field", "line", "start", "end", "tokens", "crossing"]


def _sections(fields: Sequence[bytes], separator: bytes) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """The whole document, and where each line of each field begins in it."""
    whole = separator.join(fields)
    sizes = np.array([len(f) for f in fields])
    begins = np.cumsum(sizes + len(separator)) - sizes - len(separator)
    data = np.frombuffer(whole, np.uint8)
    breaks = np.flatnonzero(data == 10) + 1
    field = np.searchsorted(begins, breaks, "right") - 1
    inner = (breaks > begins[field]) & (breaks < (begins + sizes)[field])
    start = np.concatenate([begins, breaks[inner]])
    field = np.concatenate([np.arange(len(fields)), field[inner]])
    order = np.lexsort((start, field))
    start, field = start[order], field[order]
    return whole, start, field, np.arange(len(field)) - np.searchsorted(field, field)


def _counter(tokenizer: str, fields: Sequence[str], separator: str, rule: str) -> Callable[..., Column]:
    @arrow_udf("array<struct<field:string,line:int,start:long,end:long,tokens:long,crossing:long>>")
    def count(*columns: pa.Array) -> pa.Array:
        encoder, names, found, ends = load(tokenizer), pa.array(fields), [], [0]
        texts = [pc.fill_null(c.cast(pa.binary()), b"").to_pylist() for c in columns]
        for parts in zip(*texts, strict=True):
            whole, start, field, line = _sections(parts, separator.encode())
            size = encoder.n_bytes[encoder.ids(whole.decode())]
            until = np.cumsum(size)
            opens = np.searchsorted(start, until - size, "right") - 1
            closes = np.searchsorted(start, until - 1, "right") - 1
            tokens = np.bincount(opens if rule == "first" else closes, minlength=len(start))
            crossing = np.bincount(opens[opens != closes], minlength=len(start))
            characters = np.append(0, np.cumsum((np.frombuffer(whole, np.uint8) & 0xC0) != 0x80))
            at = characters[np.append(start, len(whole))]
            found.append((field, line, at[:-1], at[1:], tokens, crossing))
            ends.append(ends[-1] + len(start))
        field, *rest = (np.concatenate(x) for x in zip(*found, strict=True)) if found else [np.zeros(0, np.int64)] * 6
        items = [names.take(pa.array(field)), pa.array(rest[0].astype(np.int32)), *(pa.array(x.astype(np.int64)) for x in rest[1:])]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(items, SECTION))

    return count


def section_tokens(docs: DataFrame, tokenizer: str, fields: Sequence[str] = ("text",), separator: str = "\n", rule: str = "first") -> DataFrame:
    """Tokens of every line of every field, with one row for each.

    The fields are joined by ``separator`` and encoded once, as a model would read them, so
    the counts of a document add up to its true length. Every token's span of characters
    falls into the lines that it touches. A token that crosses a boundary counts for the
    line of its first character, or of its last with the ``rule`` "last"; ``crossing`` is
    the number of tokens that begin in a line and end after it. Line breaks and separators
    belong to the line before them.

    Adds ``field``, ``line`` (from 0 in its field), ``start`` and ``end`` (characters of the
    joined document), ``tokens`` and ``crossing``, and leaves the fields out. Null fields
    are empty, and an empty field has one empty line. Repeated rows are counted one by one.
    An empty table gives an empty one. Input columns named like the added ones are replaced.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    others = [c for c in docs.columns if c not in (*fields, *SECTION)]
    return docs.select(*others, F.inline(_counter(tokenizer, list(fields), separator, rule)(*[F.col(f) for f in fields])))
