"""Fetch one document per key from a feed, with bounded retries."""

from __future__ import annotations

from dataclasses import dataclass
from time import sleep

from pyspark.sql import DataFrame

from hoopline.functions import named_columns
from hoopline.functions.ordered import last_by
from hoopline.operators.documents import with_verdict
from hoopline.schemas import SCOREBOARDS, TableSpec
from hoopline.sources.feed import RESPONSE_COLUMNS, Feed
from hoopline.sources.landing import Landing
from hoopline.storage import checkpoint

# Retry policy: one attempt plus three retries, with a per-request timeout and a fixed delay.
MAX_ATTEMPTS = 4
TIMEOUT_SECONDS = 30.0
RETRY_DELAY_SECONDS = 5.0

# Request key for the scoreboard feed.
DAY_KEY = "date_format(board_date, 'yyyyMMdd')"

CALL_LOG = TableSpec(
    "calls", {**RESPONSE_COLUMNS, "verdict": "string", "body_bytes": "bigint"}
)


def _get_latest_calls(keys: DataFrame, log_zone: Landing) -> DataFrame:
    """Return each key with its latest logged ``call``, or null if it has not been requested."""
    call_struct = "struct(attempt, fetch_id, http_status, failure, verdict, body_bytes)"
    latest = (
        log_zone.read(CALL_LOG)
        .groupBy("key")
        .agg(*named_columns(call=last_by(call_struct, ["attempt"])))
    )
    return keys.join(latest, "key", "left")


def fetch(
    keys: DataFrame,
    feed: Feed,
    log_zone: Landing,
    *,
    timeout: float = TIMEOUT_SECONDS,
    pause: float = RETRY_DELAY_SECONDS,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Request each distinct ``key`` from ``feed``, retrying until it returns a valid document.

    All pending keys are requested in one pass, so the retry delay applies once per pass rather than
    per key inside a task. Every response is persisted to ``log_zone`` before it is used, so a
    restart with the same log resumes where it stopped without repeating any logged request.

    Returns one row per key with ``ok``, ``attempts``, and either the document's ``fetch_id`` and
    ``body_bytes`` or an ``error``.
    """
    keys = checkpoint(keys.select("key").dropna().distinct())
    for retry in range(max_attempts):
        pending_calls = checkpoint(
            _get_latest_calls(keys, log_zone)
            .filter(
                f"call IS NULL OR (call.verdict != 'ok' AND call.attempt < {max_attempts:d})"
            )
            .selectExpr("key", "coalesce(call.attempt, 0) + 1 AS attempt")
        )
        if pending_calls.isEmpty():
            break
        if retry:
            sleep(pause)
        responses = with_verdict(feed(pending_calls, timeout))
        size_expr = "CAST(octet_length(body) AS BIGINT) AS body_bytes"
        log_zone.deliver(CALL_LOG, responses.selectExpr("*", size_expr))
    return _build_fetch_report(keys, log_zone)


def _build_fetch_report(keys: DataFrame, log_zone: Landing) -> DataFrame:
    is_ok = "call.verdict = 'ok'"
    error_expr = "concat_ws(': ', call.verdict, concat('status ', call.http_status), call.failure)"
    return _get_latest_calls(keys, log_zone).selectExpr(
        "key",
        f"{is_ok} AS ok",
        "call.attempt AS attempts",
        f"IF({is_ok}, call.fetch_id, NULL) AS fetch_id",
        f"IF({is_ok}, call.body_bytes, NULL) AS body_bytes",
        f"IF({is_ok}, NULL, {error_expr}) AS error",
    )


@dataclass(frozen=True)
class FeedDownloader:
    """Downloads both feeds to ``landing`` for one run, logging requests in ``run_folder``."""

    scoreboard_feed: Feed
    summary_feed: Feed
    landing: Landing
    run_folder: str
    timeout: float = TIMEOUT_SECONDS
    pause: float = RETRY_DELAY_SECONDS

    def responses(self, spec: TableSpec, keys: DataFrame) -> DataFrame:
        """Fetch scoreboards by ``board_date`` or summaries by ``event_id`` into the landing zone.

        All responses are written and returned, including failures. A rerun writes only duplicates.
        """
        if spec is SCOREBOARDS:
            feed, key_expr = self.scoreboard_feed, DAY_KEY
        else:
            feed, key_expr = self.summary_feed, "event_id"
        request_keys = keys.distinct().selectExpr("*", f"{key_expr} AS key")
        log_zone = self._journal(spec)
        fetch(request_keys, feed, log_zone, timeout=self.timeout, pause=self.pause)
        responses = (
            log_zone.read(CALL_LOG).join(request_keys, "key").selectExpr(*spec.columns)
        )
        self.landing.deliver(spec, responses)
        return responses

    def report(self, spec: TableSpec) -> DataFrame:
        """Return the ``fetch`` report for all scoreboards or summaries requested in this run."""
        log_zone = self._journal(spec)
        return _build_fetch_report(
            log_zone.read(CALL_LOG).select("key").distinct(), log_zone
        )

    def _journal(self, spec: TableSpec) -> Landing:
        return Landing(self.landing.spark, f"{self.run_folder}/{spec.name}")
