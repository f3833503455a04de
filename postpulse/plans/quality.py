"""Message quality: keep unreadable bus records aside with a reason.

A record fails with the first reason that applies, in this order:

``null``
    the value is null;
``not_utf8``
    the value is not valid UTF-8;
``not_json``
    the value, empty included, is not one JSON object;
``no_payload``
    the object has no ``payload`` key, or the payload is not an object;
``type_mismatch``
    some payload field holds a value its declared type cannot hold (a JSON
    number in a text field is fine).

Missing fields are not failures.  Records that pass give no row.  The cheap
checks run first and a record that parses cleanly skips the rest, so the
extra JSON scans only touch failing records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse import schema as S
from postpulse.operators.parse import STRICT_JSON, is_one_object

CORRUPT = "_corrupt_record"

AUDIT_ENVELOPE = T.StructType([
    T.StructField("payload", S.AUDIT_STATUS, True),
    T.StructField(CORRUPT, T.StringType(), True),
])


def audit_parse(value_col: str = "value") -> F.Column:
    """The message parsed with the audit schema, with the raw text of any record that did not fit it."""
    text = F.col(value_col).cast("string")
    return F.from_json(text, AUDIT_ENVELOPE, STRICT_JSON | {"columnNameOfCorruptRecord": CORRUPT})


def failure_reason(value_col: str = "value", parsed_col: str = "parsed") -> F.Column:
    """The first failing reason of a message, or null when it reads cleanly.

    ``parsed_col`` holds the message's ``audit_parse``.
    """
    value = F.col(value_col)
    text = value.cast("string")
    parsed = F.col(parsed_col)
    clean = parsed.getField(CORRUPT).isNull() & parsed.getField("payload").isNotNull()
    one_object = F.coalesce(is_one_object(text), F.lit(False))
    # Read again only where the schema gave no payload.
    whole = F.try_parse_json(text)
    payload_type = F.schema_of_variant(F.try_variant_get(whole, "$.payload", "variant"))
    return (F.when(value.isNull(), "null")
            .when(~F.is_valid_utf8(text), "not_utf8")
            .when(~one_object, "not_json")
            .when(clean, F.lit(None))
            .when(parsed.getField("payload").isNotNull() | payload_type.startswith("OBJECT"), "type_mismatch")
            .when(whole.isNull(), "not_json")
            .otherwise("no_payload"))


def quarantine(records: DataFrame, value_col: str = "value",
               keep: tuple[str, ...] = ("topic", "partition", "offset")) -> DataFrame:
    """The failing records: ``keep`` columns, the value unchanged and the reason.

    Each step runs inside a generator so the optimizer cannot copy the parse
    or the reason into the filter: every message is parsed once.
    """
    cols = [F.col(c) for c in (*keep, value_col)]
    parsed = records.select(F.inline(F.array(F.struct(*cols, audit_parse(value_col).alias("parsed")))))
    reasoned = parsed.select(F.inline(F.array(F.struct(*cols, failure_reason(value_col).alias("reason")))))
    return reasoned.where(F.col("reason").isNotNull())
