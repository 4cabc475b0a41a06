"""Writing headerless delimited text.

:func:`write_delimited` writes the lossless layout described in
:mod:`snapflow.sources.delimited`, so :func:`snapflow.sources.delimited.delimited_scan`
reads back exactly the rows written.  Overwrite replaces a directory; append
adds files and leaves the existing ones alone.

:func:`write_escaped_text` writes the unquoted variant some warehouse
loaders expect: no quotes at all, with the separator, backslash, newline
and carriage return escaped by a backslash and NULL written as ``\\N``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapflow.sources.delimited import CTRL_A, NULL_MARKER, PIPE, DelimitedFormat, encode_text
from snapflow.sources.quoted_text import csv_options, plain_fields


def write_delimited(df: DataFrame, path: str, sep: str = PIPE, mode: str = "overwrite",
                    fmt: DelimitedFormat | None = None) -> None:
    """Write ``df`` as lossless headerless delimited text at ``path``."""
    fmt = fmt or DelimitedFormat(sep=sep)
    encode_text(df).write.mode(mode).options(**fmt.writer_options()).csv(path)


def write_pipe_delimited(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Pipe-separated text, replacing the directory by default."""
    write_delimited(df, path, PIPE, mode)


def write_ctrl_a_delimited(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """U+0001-separated text, the warehouse's default field separator."""
    write_delimited(df, path, CTRL_A, mode)


def append_delimited(df: DataFrame, path: str, sep: str = PIPE) -> None:
    """Add ``df``'s rows to a delimited directory, keeping the files already there."""
    write_delimited(df, path, sep, mode="append")


def write_quoted(df: DataFrame, path: str, sep: str, quote: str, mode: str = "overwrite") -> None:
    """Delimited text with any quote character; :func:`snapflow.sources.quoted_text.quoted_scan` reads it back."""
    plain_fields(df, sep, quote).write.mode(mode).options(**csv_options(sep, quote)).csv(path)


def write_escaped_text(df: DataFrame, path: str, sep: str = PIPE, mode: str = "overwrite") -> None:
    """Unquoted delimited text with backslash escapes and ``\\N`` for NULL."""
    fields = []
    for name in df.columns:
        text = F.col(f"`{name}`").cast("string")
        text = F.regexp_replace(text, r"\\", r"\\\\")
        text = F.replace(text, F.lit(sep), F.lit("\\" + sep))
        text = F.regexp_replace(text, "\n", r"\\n")
        text = F.regexp_replace(text, "\r", r"\\r")
        fields.append(F.coalesce(text, F.lit(NULL_MARKER)))
    df.select(F.concat_ws(sep, *fields).alias("value")).write.mode(mode).text(path)
