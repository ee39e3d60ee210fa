"""Fallback parsing for valid JSON that exceeds Spark's parser limits.

Spark rejects keys over 50,000 characters, numbers over 1,000 digits, nesting over 1,000 levels and strings over
20 million characters. Only rejected payloads that could exceed one of these limits are reparsed in Python.
"""

import json
from collections.abc import Callable, Iterator
from decimal import ROUND_DOWN, Context
from types import NoneType

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from adtrail.schemas import WIRE_FIELDS
from adtrail.sources.scratch import materialize

_SUMMARY = "summary struct<document: binary, members: array<struct<field_name: string, json_type: string>>>"

# Below Spark's parser limit, but enough digits to represent any double exactly.
_MAX_DIGITS = 800


def may_be_oversized(payload: Column) -> Column:
    """Check whether a payload is long enough, or has enough brackets or digits, to approach a parser limit."""
    size = F.length(payload)
    stripped_size = F.octet_length(
        F.translate(payload.cast("string"), "[{0123456789", "")
    )
    return (size > 900) & ((size > 45_000) | (size - stripped_size > 900))


def reparse_oversized(
    parsed: DataFrame, needs_reparse: Column, parse: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Replace the rows matching ``needs_reparse`` by adding their ``summary`` and passing them through ``parse``."""
    reparsed = materialize(
        parse(with_summaries(parsed.where(needs_reparse))).select(*parsed.columns)
    )
    return parsed.where(~needs_reparse).union(reparsed)


def with_summaries(messages: DataFrame) -> DataFrame:
    """Add ``summary``: a compact ``document`` with equivalent event fields, and all top-level ``members``.

    It is null if the payload is not strict JSON. The helpers are nested so that executors don't need this package.
    """
    summary_field = StructType.fromDDL(_SUMMARY)["summary"]
    summary_type = to_arrow_type(summary_field.dataType)
    json_types = {
        str: "string",
        bytes: "number",
        bool: "boolean",
        NoneType: "null",
        list: "array",
        dict: "object",
    }

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    def to_compact_json(member: object) -> str:
        if not isinstance(member, bytes):
            return json.dumps(
                type(member)() if isinstance(member, (dict, list)) else member
            )
        if len(member) <= _MAX_DIGITS:
            return member.decode()
        return f"{Context(_MAX_DIGITS, ROUND_DOWN, traps=[]).create_decimal(member.decode()):e}"

    def summarize(payload: bytes) -> dict | None:
        try:
            # Keep numbers as raw bytes to avoid losing precision in a conversion to double.
            value = json.loads(
                payload.decode(),
                parse_int=str.encode,
                parse_float=str.encode,
                parse_constant=reject_constant,
            )
        except (ValueError, RecursionError):
            return None
        if not isinstance(value, dict):
            return {"document": b"null", "members": []}
        fields = ",".join(
            f'"{name}":{to_compact_json(value[name])}'
            for name in WIRE_FIELDS
            if name in value
        )
        members = [
            (name.encode(errors="replace"), json_types[type(member)])
            for name, member in value.items()
        ]
        return {"document": f"{{{fields}}}".encode(), "members": members}

    def add_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "summary",
                pa.array(map(summarize, batch["payload"].to_pylist()), summary_type),
            )

    return messages.mapInArrow(
        add_summaries, StructType([*messages.schema, summary_field])
    )
