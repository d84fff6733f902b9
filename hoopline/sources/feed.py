"""Feeds that fetch responses from a remote endpoint or replay recorded ones.

A feed is a function ``(requests, timeout) -> responses``. ``requests`` has a string ``key`` and a
1-based ``attempt`` number. The result has one row of ``RESPONSE_COLUMNS`` per request, or one per
page for paginated documents. A request that gets no response never raises; its row has a null
``http_status`` and the cause in ``failure``.
"""

from __future__ import annotations

import http.client
import secrets
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

from hoopline.operators.documents import FETCH_ORDER, IS_USABLE, with_verdict
from hoopline.operators.picking import get_top_n_per_key
from hoopline.schemas import to_ddl
from hoopline.storage import checkpoint

Feed = Callable[[DataFrame, float], DataFrame]

RESPONSE_COLUMNS = {
    "key": "string",
    "attempt": "int",
    "fetch_id": "bigint",
    "fetched_at": "timestamp",
    "http_status": "int",
    "body": "string",
    "failure": "string",
}

DEFAULT_CONNECTIONS = 8

# Response bodies are large, so each task yields them in small batches.
_RESPONSES_PER_BATCH = 64


def make_url_feed(
    url_template: str,
    connections: int = DEFAULT_CONNECTIONS,
    open_url: Callable = urllib.request.urlopen,
) -> Feed:
    """Create a feed that fetches ``url_template`` using up to ``connections`` parallel tasks.

    ``{key}`` in the template is replaced with each request's key. Pass a custom ``open_url`` to
    add headers or a proxy.
    """
    columns = list(RESPONSE_COLUMNS)
    batch_size = _RESPONSES_PER_BATCH

    def send_request(
        key: str, timeout: float
    ) -> tuple[int | None, str | None, str | None]:
        url = url_template.format(key=urllib.parse.quote(key, safe=""))
        try:
            try:
                response = open_url(url, timeout=timeout)
            except urllib.error.HTTPError as http_error:
                response = http_error
            with response:
                return (
                    response.status or http.client.OK,
                    response.read().decode("utf-8"),
                    None,
                )
        except (OSError, http.client.HTTPException, UnicodeDecodeError) as exc:
            return None, None, f"{type(exc).__name__}: {exc}"

    def feed(requests: DataFrame, timeout: float) -> DataFrame:
        def fetch_row(key: str, attempt: int) -> tuple:
            response = send_request(key, timeout)
            return (
                key,
                attempt,
                secrets.randbits(63),
                pd.Timestamp.now("UTC"),
                *response,
            )

        def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for start in range(0, len(batch), batch_size):
                    chunk = batch.iloc[start : start + batch_size]
                    yield pd.DataFrame(
                        map(fetch_row, chunk["key"], chunk["attempt"]), columns=columns
                    )

        return requests.repartition(connections, "key").mapInPandas(
            fetch_partition, to_ddl(RESPONSE_COLUMNS)
        )

    return feed


def make_replay_feed(responses: DataFrame, key_col: str, max_attempts: int) -> Feed:
    """Create a feed that replays each key's nth recorded response on its nth attempt.

    Attempts beyond the last recorded response or ``max_attempts`` get no response.
    """
    deduplicated = responses.dropDuplicates(["fetch_id"])
    recorded = checkpoint(
        get_top_n_per_key(
            deduplicated, [key_col], FETCH_ORDER, max_attempts
        ).selectExpr(
            f"CAST({key_col} AS STRING) AS key",
            "CAST(position AS INT) AS attempt",
            *FETCH_ORDER,
            "http_status",
            "body",
        )
    )

    def feed(requests: DataFrame, _timeout: float) -> DataFrame:
        failure_expr = "IF(fetch_id IS NULL, 'the recording has no further response', NULL) AS failure"
        # Response bodies are large, so filter to the requested attempt numbers before the shuffle.
        candidates = recorded.join(
            requests.select("attempt").distinct().hint("broadcast"), "attempt", "semi"
        )
        return requests.join(candidates, ["key", "attempt"], "left").selectExpr(
            "* EXCEPT (fetch_id, fetched_at)",
            failure_expr,
            "coalesce(fetch_id, xxhash64(key, attempt)) AS fetch_id",
            "coalesce(fetched_at, current_timestamp()) AS fetched_at",
        )

    return feed


def make_paged_replay_feed(
    responses: DataFrame, key_col: str, max_attempts: int
) -> Feed:
    """Like ``make_replay_feed``, but a successful request gets all usable responses for its key."""
    base_feed = make_replay_feed(responses, key_col, max_attempts)
    usable = with_verdict(responses).where(IS_USABLE)
    pages = checkpoint(
        usable.selectExpr("*", f"string({key_col}) AS key", "string(NULL) AS failure")
    )

    def feed(requests: DataFrame, timeout: float) -> DataFrame:
        replayed = with_verdict(base_feed(requests, timeout))
        succeeded = pages.join(
            replayed.where(IS_USABLE).select("key", "attempt"), "key"
        )
        failed = replayed.where(f"NOT {IS_USABLE}")
        return succeeded.selectExpr(*RESPONSE_COLUMNS).union(
            failed.selectExpr(*RESPONSE_COLUMNS)
        )

    return feed
