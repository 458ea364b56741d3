"""Live paging: follow each request's cursor chain inside Spark tasks.

Requests come from another DataFrame (one row per chain), so the fetch runs as
`mapInPandas`: each task walks its chains sequentially, yielding one row per
page. The HTTP transport is injected, which lets tests replay recorded pages
without a network. Spark may retry a task, so pages are meant to be landed
once and parsed from the landed copy.
"""

from __future__ import annotations

import json
import re
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, types as T

PAGE_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("page_index", T.IntegerType()),
        T.StructField("url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

_TOKEN = re.compile(r'(access_token=)[^&"\s]+')
_UNTIL = re.compile(r"[?&]until=(\d+)")

NO_ANSWER = 0

# A transport maps a URL to (HTTP status, body text).
Transport = Callable[[str], "tuple[int, str]"]


def _next_cursor(body: str, paging_key: str | None) -> str | None:
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    if paging_key and isinstance(doc, dict):
        doc = doc.get(paging_key, doc)  # only a chain's first page has the key
    paging = doc.get("paging") if isinstance(doc, dict) else None
    nxt = paging.get("next") if isinstance(paging, dict) else None
    return nxt if isinstance(nxt, str) else None


def _walk(transport: Transport, request_id: str, url: str, paging_key: str | None,
          until: int | None, pause_every: int, pause_s: float) -> Iterator[dict]:
    page = 0
    while url:
        page += 1
        if pause_every and page > 1 and page % pause_every == 0:
            time.sleep(pause_s)
        try:
            status, body = transport(url)
        except Exception as error:  # one request's failure is its own; the text could hold the URL with its token
            status, body = NO_ANSWER, json.dumps({"error": {"message": type(error).__name__}})
        yield {
            "request_id": request_id, "page_index": page, "url": _TOKEN.sub(r"\1REDACTED", url),
            "status": int(status), "fetched_at": pd.Timestamp.now(tz="UTC").tz_localize(None),
            "body": _TOKEN.sub(r"\1REDACTED", body),
        }
        if status != 200:
            return
        nxt = _next_cursor(body, paging_key)
        if nxt is None:
            return
        m = _UNTIL.search(nxt)
        if until is not None and m and int(m.group(1)) >= until:
            return
        url = nxt


def fetch_pages(
    requests: DataFrame,
    transport_factory: Callable[[], Transport],
    partitions: int | None = None,
    pause_every: int = 0,
    pause_s: float = 5.0,
) -> DataFrame:
    """Follow every request's cursors to the end, one output row per page.

    `requests` has `request_id`, `url`, and optionally `paging_key` (the key
    holding `paging`, e.g. `adaccounts`) and `requested_until` (epoch seconds;
    a cursor whose `until` reaches it ends the chain). A non-200 page ends its
    chain; a request that raises gives a page with status 0. Pages are handed on
    as they arrive. `partitions` caps the number of concurrent tasks, and so the
    request rate. Tokens are redacted from stored URLs and bodies.
    """
    cols = set(requests.columns)
    if partitions:
        requests = requests.repartition(partitions)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        for b in batches:
            for r in b.itertuples(index=False):
                d = r._asdict()
                key = d.get("paging_key") if "paging_key" in cols else None
                until = d.get("requested_until") if "requested_until" in cols else None
                until = None if until is None or pd.isna(until) else int(until)
                for page in _walk(transport, d["request_id"], d["url"], key, until, pause_every, pause_s):
                    yield pd.DataFrame([page], columns=PAGE_SCHEMA.fieldNames())

    return requests.mapInPandas(run, PAGE_SCHEMA)
