"""Keyed HTTP source: one GET per key, run on executors with ``mapInArrow``.

Each partition sends its keys' requests one after another over one connection that stays open, so the
number of partitions bounds both connections and concurrent requests. Every request yields one row (status, transport error, body,
elapsed time); nothing is retried and, unless asked for, no failure stops the batch. Responses must be
stored before reuse, since Spark may run a task again.
"""

from __future__ import annotations

import http.client
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame

RESPONSE_SCHEMA = "status_code int, error string, body string, elapsed_ms int"
RESPONSE_TYPES = {"status_code": pa.int32(), "error": pa.string(), "body": pa.string(), "elapsed_ms": pa.int32()}

# A transport takes (url, params, headers, timeout, row) and returns (status_code, error, body).
Transport = Callable[[str, Mapping[str, str], Mapping[str, str], float, Mapping[str, object]], tuple]


def urllib_transport(url: str, params: Mapping[str, str], headers: Mapping[str, str], timeout: float, row) -> tuple:
    """Plain HTTP GET with the standard library; a transport error is returned as text."""
    full = url + ("&" if "?" in url else "?") + urllib.parse.urlencode(params)
    req = urllib.request.Request(full, headers=dict(headers), method="GET")
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, None, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as exc:
        return exc.code, None, exc.read().decode("utf-8", errors="replace")
    except TimeoutError as exc:
        return None, f"ReadTimeout: {exc}", None
    except OSError as exc:
        reason = getattr(exc, "reason", exc)
        kind = "ReadTimeout" if "timed out" in str(reason) else "ConnectionError"
        return None, f"{kind}: {reason}", None


class KeptConnection:
    """Plain HTTP GETs over a connection that stays open from request to request.

    A connection that the server has closed meanwhile is opened anew. Redirected requests, and all of them
    where a proxy is set, go through :func:`urllib_transport`.
    """

    def __init__(self):
        self.server, self.connection = None, None

    def _get(self, parts, path: str, headers: Mapping[str, str], timeout: float) -> http.client.HTTPResponse:
        server = parts.scheme, parts.netloc, timeout
        if server != self.server:
            kind = http.client.HTTPSConnection if parts.scheme == "https" else http.client.HTTPConnection
            self.server, self.connection = server, kind(parts.netloc, timeout=timeout)
        self.connection.request("GET", path, headers=dict(headers))
        return self.connection.getresponse()

    def __call__(self, url: str, params: Mapping[str, str], headers: Mapping[str, str], timeout: float, row) -> tuple:
        if urllib.request.getproxies():
            return urllib_transport(url, params, headers, timeout, row)
        parts = urllib.parse.urlsplit(url)
        path = (parts.path or "/") + "?" + "&".join(filter(None, [parts.query, urllib.parse.urlencode(params)]))
        try:
            used = self.connection is not None
            try:
                answer = self._get(parts, path, headers, timeout)
            except (http.client.RemoteDisconnected, ConnectionResetError, BrokenPipeError):
                if not used:
                    raise
                self.server = None
                answer = self._get(parts, path, headers, timeout)
            status, body = answer.status, answer.read().decode("utf-8", errors="replace")
        except (OSError, http.client.HTTPException) as exc:
            self.server, self.connection = None, None
            kind = "ReadTimeout" if isinstance(exc, TimeoutError) else "ConnectionError"
            return None, f"{kind}: {exc}", None
        if status in (301, 302, 303, 307, 308):
            return urllib_transport(url, params, headers, timeout, row)
        return status, None, body


def fetch(
    keys: DataFrame,
    url: str,
    param: str,
    key_col: str = "team_id",
    headers: Mapping[str, str] | None = None,
    timeout: float = 15.0,
    transport: Transport | None = None,
    partitions: int | None = None,
    strict: bool = False,
    session: Callable[[], Transport] = KeptConnection,
) -> DataFrame:
    """Send one GET per row of ``keys`` with the key as query parameter ``param``.

    Returns the key columns plus ``status_code``, ``error``, ``body`` and ``elapsed_ms``. Keys are spread
    over ``partitions`` tasks (by default as many as the cluster has cores), which bounds the number of
    concurrent connections. Each task opens one ``session`` for all its requests; a ``transport`` is used
    instead if it is given. NULL keys send nothing. With ``strict``, any answer but a 200 fails the job.
    """
    hdrs = dict(headers or {})

    def ask(send: Transport, row: Mapping[str, object]) -> tuple:
        key, start = row[key_col], time.monotonic()
        code, error, body = (None, "no key", None) if key is None else send(url, {param: str(key)}, hdrs, timeout, row)
        if strict and code != 200:
            raise RuntimeError(f"request for {key_col} {key} failed: {error or code}")
        unsent = key is None or (code is None and "ConnectionError" in (error or ""))
        return code, error, body, None if unsent else int((time.monotonic() - start) * 1000)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        send = transport or session()
        for batch in batches:
            answers = [ask(send, row) for row in batch.to_pylist()]
            added = [pa.array([a[i] for a in answers], t) for i, t in enumerate(RESPONSE_TYPES.values())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, *RESPONSE_TYPES])

    source = keys.repartition(partitions or keys.sparkSession.sparkContext.defaultParallelism)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in keys.schema.fields)
    return source.mapInArrow(run, schema=f"{schema}, {RESPONSE_SCHEMA}")
