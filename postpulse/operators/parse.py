"""Decode, parse and flatten post messages.

These are ``DataFrame -> DataFrame`` steps that work unchanged on batch and
streaming input.  The message column may be binary (as a message bus delivers
it) or text (as a landed JSON-lines file holds it).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse import schema as S

STATUS_COL = "status"

STRICT_JSON = {"allowSingleQuotes": "false"}

#: Written behind a message to see where its first JSON value ends.
END_MARK = "end of message 7c1f"


def decode_text(value: Column) -> Column:
    """Message bytes as UTF-8 text.

    A binary column is cast as is; the JSON reader then reads it as UTF-8 and
    replaces invalid bytes with U+FFFD, as a UTF-8 decoder does.
    """
    return value.cast("string")


def is_one_object(text: Column) -> Column:
    """Whether a text opens an object and holds no second value or other text after it.

    With the message as the first element of an array, the next element is the
    end mark only if the message is a single value.
    """
    marked = F.concat(F.lit("["), text, F.lit(f',"{END_MARK}"]'))
    opens = text.startswith("{") | text.rlike(r"^\s*\{")
    return opens & (F.get_json_object(marked, "$[1]") == END_MARK)


def _envelope(fields: Sequence[str] | None) -> T.StructType:
    status = S.STATUS if fields is None else S.prune_status(list(fields))
    return T.StructType([T.StructField("payload", status, True)])


def parse_status(value: Column, fields: Sequence[str] | None = None) -> Column:
    """The ``payload`` struct of a JSON envelope, null when there is none.

    ``fields`` lists the dotted status paths the caller needs; only those are
    materialised by the parser.  Null, empty and malformed messages, messages
    with anything after the envelope, and bare statuses give null.

    The message is parsed once, as the first element of an array with an end
    mark behind it: the mark is the second element only if the message is a
    single JSON value.
    """
    text = decode_text(value)
    envelope = T.StructType([*_envelope(fields).fields, T.StructField(END_MARK, T.BooleanType())])
    marked = F.concat(F.lit("["), text, F.lit(f',{{"{END_MARK}":true}}]'))
    parsed = F.when(text.startswith("{") | text.rlike(r"^\s*\{"), F.from_json(marked, T.ArrayType(envelope), STRICT_JSON))
    whole = lambda values: (F.size(values) == 2) & F.get(values, F.lit(1)).getField(END_MARK)
    return F.transform(F.array(parsed), lambda values: F.when(whole(values), F.get(values, F.lit(0)).getField("payload")))[0]


def with_status(df: DataFrame, fields: Sequence[str] | None = None, value_col: str = "value",
                keep: Iterable[str] = ()) -> DataFrame:
    """Parse each message once and keep the status struct beside ``keep`` columns.

    The parse sits inside a generator (``inline`` over a one-element array) so
    that filters on parsed fields cannot be pushed below it and re-run the JSON
    parser; every message is parsed exactly once.
    """
    keep = list(keep)
    packed = F.array(F.struct(*[F.col(c) for c in keep],
                              parse_status(F.col(value_col), fields).alias(STATUS_COL)))
    return df.select(F.inline(packed))


def flat_columns(names: Iterable[str] | None = None) -> list[Column]:
    """The flat post columns, taken from the ``status`` struct."""
    wanted = set(S.FLAT_POST_NAMES if names is None else names)
    return [F.col(f"{STATUS_COL}.{path}").alias(name)
            for name, path in S.FLAT_POST_COLUMNS if name in wanted]


def flat_paths(names: Iterable[str] | None = None) -> list[str]:
    """Status paths needed to produce the given flat columns."""
    wanted = set(S.FLAT_POST_NAMES if names is None else names)
    return [path for name, path in S.FLAT_POST_COLUMNS if name in wanted]


def is_valid_post(text: Column, created_at: Column) -> Column:
    """A post is valid when it has text (possibly empty) and a creation time."""
    return text.isNotNull() & created_at.isNotNull()


def parse_posts(messages: DataFrame, columns: Iterable[str] | None = None, value_col: str = "value",
                keep: Iterable[str] = ()) -> DataFrame:
    """Flatten messages into the post table and keep the valid posts.

    One row per message whose payload has non-null ``Text`` and ``CreatedAt``;
    repeated messages give repeated rows.  ``columns`` selects a subset of the
    sixteen flat columns (all by default); ``keep`` carries message columns
    such as a file path through.
    """
    names = list(S.FLAT_POST_NAMES if columns is None else columns)
    paths = sorted(set(flat_paths(names)) | {"Text", "CreatedAt"})
    keep = list(keep)
    parsed = with_status(messages, paths, value_col, keep)
    st = F.col(STATUS_COL)
    return (parsed
            .where(is_valid_post(st.getField("Text"), st.getField("CreatedAt")))
            .select(*[F.col(c) for c in keep], *flat_columns(names)))


def as_posts(df: DataFrame, columns: Iterable[str], value_col: str = "value") -> DataFrame:
    """Valid flat posts with the given columns, from raw messages or an already parsed table.

    A DataFrame with a ``value_col`` column is parsed here; any other is taken
    to be the flat post table written earlier by ``parse_posts`` and only the
    columns are selected.  Parsing once and writing the flat table lets every
    later query read just the Parquet columns it needs instead of parsing
    JSON again.
    """
    columns = list(columns)
    if value_col in df.columns:
        return parse_posts(df, columns, value_col)
    return df.select(*columns)


def author_locations(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Author locations of every parsed message that carries one.

    This bypasses the validity filter: messages without text or time count.
    """
    parsed = with_status(messages, ["User.Location"], value_col)
    loc = F.col(f"{STATUS_COL}.User.Location")
    return parsed.where(loc.isNotNull()).select(loc.alias("Location"))
