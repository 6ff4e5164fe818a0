"""File notifications and ingest-queue messages: from a blob event to a file to ingest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kosha.functions.parsing import json_object, json_string

def extract_blob_url(events: DataFrame) -> DataFrame:
    """Blob-created events to ``(received_at, blob_url)``.

    The URL is the top-level ``url`` when it is a non-empty string, else
    ``data.url``. Bodies that are not JSON objects, or have neither URL, give
    no row. Redeliveries are kept: the queue consumer is idempotent.
    """
    body = F.col("body")
    url = F.when(json_object(body).isNotNull(), F.coalesce(json_string(body, "$.url"), json_string(body, "$.data.url")))
    return events.select("received_at", url.alias("blob_url")).filter(F.col("blob_url").isNotNull())


def blob_event_messages(routed: DataFrame) -> DataFrame:
    """Queue messages ``{"blob_url": ...}`` for routed events."""
    return routed.select("blob_url")


def _decoded(messages: DataFrame) -> DataFrame:
    body = F.col("body").cast("string")
    return messages.withColumns({"_obj": json_object(body), "_url": F.when(
        json_object(body).isNotNull(), json_string(body, "$.blob_url"))})


def split_blob_url(url: Column) -> tuple[Column, Column]:
    """``(container, blob_name)`` of a blob URL.

    With a leading ``https://`` removed the URL splits on ``/``: host, container, then
    everything else as the blob name, query string kept, nothing decoded.
    """
    parts = F.split(F.regexp_replace(url, "^https://", ""), "/", 3)
    return F.try_element_at(parts, F.lit(2)), F.try_element_at(parts, F.lit(3))


def decode_ingest_messages(messages: DataFrame) -> DataFrame:
    """Queue messages to ``(message_id, enqueued_at, blob_url, container, blob_name)``.

    Only messages whose body is a JSON object with a non-empty ``blob_url`` are
    kept; redeliveries each give a row.
    """
    d = _decoded(messages)
    d = d.select("message_id", "enqueued_at", F.col("_url").alias("blob_url")).filter(F.col("blob_url").isNotNull())
    container, blob_name = split_blob_url(F.col("blob_url"))
    return d.select("message_id", "enqueued_at", "blob_url", container.alias("container"), blob_name.alias("blob_name"))


def ingest_message_rejects(messages: DataFrame) -> DataFrame:
    """Messages that cannot be acted on, with the reason, for the rejects output."""
    d = _decoded(messages)
    url = F.col("_obj").getItem("blob_url")
    reason = (
        F.when(F.col("_obj").isNull(), F.lit("malformed_json"))
        .when(url.isNull(), F.lit("missing_blob_url"))
        .when(url == "", F.lit("empty_blob_url"))
        .when(F.col("_url").isNull(), F.lit("blob_url_not_text"))
    )
    return d.select(
        "message_id", "enqueued_at", F.col("body").cast("string").alias("body"), reason.alias("reason")
    ).filter(F.col("reason").isNotNull())
