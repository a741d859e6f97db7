"""Keyed HTTP source: fetch one current-weather document per key, as a Spark job.

Keys are hash-partitioned into a fixed number of tasks, which bounds how many requests
run at once against the service; each task fetches its keys with bounded retries and
yields key, status, raw body, attempt count and arrival time. A retried task can repeat
requests, so delivery is at least once: downstream steps deduplicate by request.
"""

from __future__ import annotations

import datetime as _dt
import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame

Fetch = Callable[[int], tuple[int | None, str | None]]

FETCHED_SCHEMA = (
    "city_key bigint, http_status int, body string, attempts int, fetched_at timestamp"
)

# Statuses worth another attempt: rate limiting and server-side errors.
RETRY_STATUSES = {429, 500, 502, 503, 504}


def fetch_documents(
    keys: DataFrame,
    fetch: Fetch,
    tasks: int = 8,
    max_attempts: int = 3,
    backoff_s: float = 0.5,
    key_column: str = "city_id",
) -> DataFrame:
    """Fetch one document per key with `fetch`, spread over `tasks` parallel tasks.

    `fetch` runs on the executors, so it must be picklable; a closure travels by value,
    while a module-level function or class needs its module importable on the workers.
    """
    if tasks < 1 or max_attempts < 1:
        raise ValueError("tasks and max_attempts must be positive")
    # Nested functions travel to the Python workers by value, so the workers need not be
    # able to import this package.
    retry_statuses = frozenset(RETRY_STATUSES)

    def attempt(key):
        status, body = None, None
        for n in range(1, max_attempts + 1):
            status, body = fetch(key)
            if status is not None and status not in retry_statuses:
                return status, body, n
            if n < max_attempts and backoff_s > 0:
                time.sleep(backoff_s * 2 ** (n - 1))
        return status, body, max_attempts

    def run(batches):
        for pdf in batches:
            rows = []
            for key in pdf[key_column].tolist():
                status, body, attempts = attempt(int(key))
                rows.append((int(key), status, body, attempts, _dt.datetime.now(_dt.timezone.utc)))
            out = pd.DataFrame(rows, columns=["city_key", "http_status", "body", "attempts", "fetched_at"])
            out["http_status"] = out["http_status"].astype("Int32")
            out["fetched_at"] = pd.to_datetime(out["fetched_at"], utc=True)
            yield out

    return keys.select(key_column).repartition(tasks, key_column).mapInPandas(run, FETCHED_SCHEMA)


class HttpFetch:
    """GET a URL built from a template with the key and an API key.

    The API key never appears in returned text: a failed request yields status None (a
    timeout or connection error) or the service's status and body.
    """

    def __init__(self, url_template: str, api_key: str, timeout_s: float = 10.0) -> None:
        self.url_template = url_template
        self.api_key = api_key
        self.timeout_s = timeout_s

    def __call__(self, key: int) -> tuple[int | None, str | None]:
        url = self.url_template.format(id=key, api_key=self.api_key)
        try:
            with urllib.request.urlopen(url, timeout=self.timeout_s) as reply:
                return reply.status, reply.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as error:
            return error.code, error.read().decode("utf-8", errors="replace")
        except (OSError, http.client.HTTPException):  # a broken reply is no OSError
            return None, None
