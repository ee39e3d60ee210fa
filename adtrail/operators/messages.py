"""Serialize typed events to JSON messages and parse them back. No operator shuffles, and most support streaming."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from adtrail import schemas
from adtrail.functions import clock, payloads
from adtrail.functions.numbers import finite_or_null, parse_decimal
from adtrail.operators.cells import with_row_key
from adtrail.operators.columns import with_column_no_pushdown
from adtrail.operators.joins import union_by_name
from adtrail.operators.oversized import may_be_oversized, with_summaries

# Message outcomes. The first three go to neither sink, unkeyable messages only to the history, and keyed ones to both.
INVALID_UTF8 = "invalid_utf8"
MALFORMED_JSON = "malformed_json"
NOT_OBJECT = "not_object"
UNKEYABLE = "unkeyable"
KEYED = "keyed"
REJECTED = (INVALID_UTF8, MALFORMED_JSON, NOT_OBJECT)
ACCEPTED = (UNKEYABLE, KEYED)


def encode_events(events: DataFrame) -> DataFrame:
    """Serialize each event as a UTF-8 JSON object of the six wire fields, writing non-finite numbers as null."""
    sanitized = events.withColumns(
        {name: finite_or_null(F.col(name)) for name in ("event_timestamp", "revenue")}
    )
    payload = F.to_json(
        F.struct(*schemas.WIRE_FIELDS), {"ignoreNullFields": "false"}
    ).cast("binary")
    return sanitized.select(
        "seq", F.current_timestamp().alias("publish_ts"), payload.alias("payload")
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse each ``payload`` once, adding the ``tokens`` read by :func:`field_token` and a ``problem`` column.

    ``problem`` is null if the payload is exactly one strict UTF-8 JSON object; otherwise ``tokens`` is null. If
    present, a ``summary`` from :mod:`adtrail.operators.oversized` is parsed instead of the payload.
    """
    payload = parseable_payload(messages)
    parse_error = (
        F.when(F.col("tokens").isNotNull(), None)
        .when(~F.is_valid_utf8(payload.cast("string")), INVALID_UTF8)
        .when(payloads.is_json_value(payload), NOT_OBJECT)
        .otherwise(MALFORMED_JSON)
    )
    return with_column_no_pushdown(
        messages, "tokens", payloads.extract_wire_tokens(payload)
    ).withColumn("problem", parse_error)


def json_field_names(decoded: DataFrame) -> Column:
    """Return the top-level JSON keys of each accepted message in ``decoded``."""
    return _summary_field_or_default(
        decoded, "members.field_name", payloads.member_names(F.col("payload"))
    )


def json_field_types(decoded: DataFrame) -> Column:
    """Return the ``field_name`` and ``json_type`` of every top-level key of each accepted message in ``decoded``."""
    return _summary_field_or_default(
        decoded, "members", payloads.member_types(F.col("payload"))
    )


def parseable_payload(messages: DataFrame) -> Column:
    """Return ``summary.document`` if present, otherwise the raw payload."""
    return _summary_field_or_default(messages, "document", F.col("payload"))


def _summary_field_or_default(
    messages: DataFrame, field_path: str, default: Column
) -> Column:
    return (
        F.coalesce(F.col(f"summary.{field_path}"), default)
        if "summary" in messages.columns
        else default
    )


def summarize_oversized(messages: DataFrame) -> DataFrame:
    """Add a ``summary`` to each batch or streaming message that Spark's parser rejects only because of its size.

    Batch input is scanned for candidates first and returned unchanged if there are none.
    """
    payload = F.col("payload")
    needs_reparse = F.when(
        may_be_oversized(payload), ~payloads.is_json_value(payload)
    ).otherwise(False)
    if not messages.isStreaming and messages.filter(needs_reparse).isEmpty():
        return messages
    return union_by_name(
        messages.filter(~needs_reparse), with_summaries(messages.filter(needs_reparse))
    )


def get_accepted_messages(messages: DataFrame) -> DataFrame:
    """Decode messages and return the valid ones, including those that exceed Spark's parser limits."""
    return (
        decode_messages(summarize_oversized(messages))
        .filter(F.col("tokens").isNotNull())
        .drop("problem")
    )


def get_malformed_messages(decoded: DataFrame) -> DataFrame:
    """Return the decoded messages that are not JSON objects, with ``problem`` renamed to ``reason``."""
    return decoded.filter(F.col("problem").isNotNull()).withColumnRenamed(
        "problem", "reason"
    )


def field_token(name: str) -> Column:
    """Return a field's token for conversion by :mod:`adtrail.functions.payloads`; null if missing or JSON null."""
    return F.get("tokens", schemas.WIRE_FIELDS.index(name))


def with_event_fields(decoded: DataFrame) -> DataFrame:
    """Add the columns required by the sinks to decoded messages.

    These are the six typed wire fields, ``event_time`` for the history, and a ``<qualifier>_cell`` string for each
    cell in the keyed store. Only the cell columns distinguish a missing field from a null one.
    """
    text_columns = {
        name: payloads.as_text(field_token(name)) for name in schemas.WIRE_FIELDS
    }
    present_fields = json_field_names(decoded)
    cell_columns = {
        f"{name}_cell": F.coalesce(
            text_columns[name],
            F.when(F.array_contains(present_fields, name), schemas.NULL_TEXT).otherwise(
                default
            ),
        )
        for name, default in schemas.CELL_DEFAULTS.items()
    }
    time_token = field_token("event_timestamp")
    revenue_token = field_token("revenue")
    seconds = F.col("event_timestamp")
    typed_columns = {
        "event_timestamp": seconds,
        "event_time": F.coalesce(
            clock.from_epoch_seconds(seconds),
            clock.from_iso_text(payloads.as_string(time_token)),
        ),
        "revenue": F.coalesce(
            payloads.as_number(revenue_token),
            parse_decimal(payloads.as_string(revenue_token)),
        ),
    }
    timestamped = with_column_no_pushdown(
        decoded, "event_timestamp", payloads.as_number(time_token)
    )
    return timestamped.withColumns(
        {**text_columns, **cell_columns, **typed_columns}
    ).drop("tokens")


def parse_events(messages: DataFrame) -> DataFrame:
    """Parse batch or streaming messages into typed events, dropping payloads that are not JSON objects."""
    return with_event_fields(get_accepted_messages(messages))


def classify_messages(messages: DataFrame) -> DataFrame:
    """Add the event fields, ``row_key`` and ``outcome`` to every message."""
    keyed = with_row_key(with_event_fields(decode_messages(messages)))
    outcome = F.coalesce(
        F.col("problem"), F.when(F.col("row_key").isNull(), UNKEYABLE).otherwise(KEYED)
    )
    return keyed.withColumn("outcome", outcome).drop("problem")


def may_be_parser_limit_error(outcome_col: str = "outcome") -> Column:
    """Check whether ``outcome_col`` may mark a message as malformed only because it exceeds the parser's limits."""
    return F.coalesce(
        (F.col(outcome_col) == MALFORMED_JSON) & may_be_oversized(F.col("payload")),
        F.lit(False),
    )


def classify_table(messages: DataFrame) -> DataFrame:
    """Run :func:`classify_messages` on a table, handling oversized payloads and adding the JSON keys as ``names``."""
    classified = classify_messages(summarize_oversized(messages))
    return classified.withColumn("names", json_field_names(classified))


def to_history_rows(events: DataFrame) -> DataFrame:
    """Select the five history columns from parsed or typed events. Invalid timestamps become null."""
    is_parsed = "event_time" in events.columns
    event_time = (
        F.col("event_time")
        if is_parsed
        else clock.from_epoch_seconds(F.col("event_timestamp"))
    )
    return events.withColumn("event_timestamp", event_time).select(
        *schemas.HISTORY_SCHEMA.names
    )


def to_rejects(classified: DataFrame) -> DataFrame:
    """Return the messages excluded from both sinks (stage ``parse``) or only from the keyed store (stage ``key``)."""
    outcome = F.col("outcome")
    stage = F.when(outcome == UNKEYABLE, "key").otherwise("parse")
    return classified.filter(outcome.isin(*REJECTED, UNKEYABLE)).select(
        "seq", stage.alias("stage"), outcome.alias("reason"), "payload"
    )


def observe_event_count(df: DataFrame, observation: Observation | str) -> DataFrame:
    """Record the row count as the observed metric ``events``, without a second scan.

    For batch input, pass an ``Observation``. For a stream, pass a name; each micro-batch's progress reports the count.
    """
    return df.observe(observation, F.count(F.lit(1)).alias("events"))
