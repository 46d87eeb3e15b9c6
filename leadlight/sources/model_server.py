"""Build batch requests for an external model server and send them from the executors."""

import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from leadlight.operators.skew import with_window_measures, position
from leadlight.schema import INT, LONG, PREDICTORS, TEXT, struct

LEADS_PER_MESSAGE = 1_000
RETRIED_STATUSES = frozenset({408, 429, 500, 502, 503, 504})
RESPONSE_SCHEMA = struct(message_no=LONG, attempts=INT, http_status=INT, body=TEXT)

# Sends one request body and returns the response status and body.
Transport = Callable[[str], tuple[int, str]]


class Server(Protocol):
    """Interface for a server that handles batch scoring requests."""

    def send(self, messages: DataFrame) -> DataFrame:
        """Send (`message_no`, `attempt`, `body`) rows; return `message_no` and response `body`."""


@dataclass(frozen=True)
class HttpTransport:
    """Transport that posts JSON to a served model's batch endpoint."""

    url: str
    timeout_seconds: float = 60.0

    def __call__(self, body: str) -> tuple[int, str]:
        headers = {"Content-Type": "application/json"}
        request = urllib.request.Request(
            self.url, body.encode(), headers, method="POST"
        )
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as response:
                return response.status, response.read().decode(errors="replace")
        except urllib.error.HTTPError as error:
            return error.code, error.read().decode(errors="replace")


@dataclass(frozen=True)
class ModelServer:
    """Model server client with a configurable transport, retry policy and concurrency limit."""

    transport: Transport
    attempts: int = 4
    first_pause_seconds: float = 0.5
    connections: int = 8

    def exchange(self, body: str) -> tuple[int, int | None, str]:
        """Send one message, retrying transient failures with exponential backoff.

        Returns the attempt count and the last status and body. If the last attempt got no
        response, the status is None and the body describes the error.
        """
        for attempt in range(1, self.attempts + 1):
            try:
                status, response_body = self.transport(body)
            except (OSError, http.client.HTTPException) as error:
                status, response_body = None, repr(error)
            is_final = status is not None and status not in RETRIED_STATUSES
            if is_final or attempt == self.attempts:
                return attempt, status, response_body
            time.sleep(self.first_pause_seconds * 2 ** (attempt - 1))
        raise ValueError("at least one attempt is needed")

    def send(self, messages: DataFrame) -> DataFrame:
        """Return one response per message. Every action resends, so write the result first."""
        schema = to_arrow_schema(RESPONSE_SCHEMA)

        def send_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for message_no, body in zip(batch["message_no"], batch["body"]):
                    response_row = (message_no.as_py(), *self.exchange(body.as_py()))
                    yield pa.record_batch(
                        [[value] for value in response_row], schema=schema
                    )

        partitioned_df = messages.select("message_no", "body").repartition(
            self.connections, "message_no"
        )
        return partitioned_df.mapInArrow(send_partition, RESPONSE_SCHEMA)


def build_batch_requests(
    leads: DataFrame,
    batch_name: str,
    leads_per_message: int = LEADS_PER_MESSAGE,
    predictors: Sequence[str] = PREDICTORS,
) -> DataFrame:
    """Batch leads in id order into numbered JSON messages of up to `leads_per_message` requests."""
    if leads_per_message < 1:
        raise ValueError("a message holds at least one lead")
    request = F.struct(
        F.col("lead_id").alias("id"), F.struct(*predictors).alias("arguments")
    )
    numbered_df = with_window_measures(leads, [], ["lead_id"], place=position())
    messages = numbered_df.groupBy(
        F.expr(f"(place - 1) div {leads_per_message} + 1").alias("message_no")
    ).agg(F.sort_array(F.collect_list(request)).alias("requests"))
    body = F.struct(F.lit(batch_name).alias("id"), "requests")
    return messages.select(
        "message_no",
        F.lit(batch_name).alias("batch_name"),
        F.size("requests").alias("request_count"),
        F.element_at("requests.id", 1).alias("first_lead_id"),
        F.element_at("requests.id", -1).alias("last_lead_id"),
        F.to_json(body, {"ignoreNullFields": "false"}).alias("body"),
    )
