"""Clients that fetch linked files over HTTP or from a table of stored responses."""

from __future__ import annotations

import time
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from http.client import HTTPException
from itertools import chain
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import urlsplit
from urllib.request import BaseHandler, Request, build_opener

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lit, when

from sortroom.operators.python_steps import flat_map
from sortroom.operators.sizing import fits_broadcast
from sortroom.sources.large_files import (
    LARGE_FILE_TYPE,
    NULL_LARGE_FILE_SQL,
    store_large_file,
)
from sortroom.sources.tables import read_table
from sortroom.storage import ensure_folder, qualify_path, staged, create_staging_folder

RETRYABLE_STATUSES = (429, 500, 502, 503, 504)

_CHUNK_BYTES = 1 << 20


class WebClient(Protocol):
    def fetch(self, requests: DataFrame) -> DataFrame:
        """Add ``http_status``, ``content``, ``large_file`` and ``fetch_error`` to rows with distinct ``url`` values.

        A successful download has either inline ``content`` or a ``large_file`` reference. Requests
        that received no response may be omitted.
        """


@dataclass(frozen=True)
class StoredWebClient:
    """Serves responses from a table of ``url``, ``http_status`` and ``payload``, such as a mirror.

    Small request sets are broadcast to avoid shuffling payloads that were not requested.
    """

    responses: DataFrame

    def fetch(self, requests: DataFrame) -> DataFrame:
        responses = self.responses.select(
            "url",
            "http_status",
            when(col("http_status") == 200, col("payload")).alias("content"),
            expr(NULL_LARGE_FILE_SQL),
            lit(None).cast("string").alias("fetch_error"),
        )
        return responses.join(
            (
                broadcast(requests)
                if fits_broadcast(requests)
                else requests.hint("shuffle_hash")
            ),
            "url",
        )


def create_stored_web_client(spark: SparkSession, data_dir: str) -> StoredWebClient:
    return StoredWebClient(read_table(spark, data_dir, "hosted_files"))


@dataclass(frozen=True)
class LiveWeb:
    """Downloads files over HTTP on the executors.

    Links come from untrusted mail, so requests are restricted to ``allowed_domains`` and their subdomains,
    including after redirects. ``handlers`` are additional ``urllib`` handlers, e.g. for a proxy.

    There is no size limit. Downloads larger than ``inline_bytes`` are streamed to ``large_files_dir`` or,
    if it is unset, to a shared staging folder kept for the run. PyArrow must be able to access that file system.
    """

    allowed_domains: tuple[str, ...]
    timeout_seconds: float = 60
    attempts: int = 3
    pause_seconds: float = 1
    connections: int | None = None
    handlers: tuple[BaseHandler, ...] = ()
    inline_bytes: int = 32 << 20
    large_files_dir: str | None = None

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Download each URL and stage the results, so downstream steps or executor loss never repeat a download."""
        spark = requests.sparkSession
        persistent_dir = self.large_files_dir
        folder = qualify_path(
            spark,
            (
                ensure_folder(spark, persistent_dir)
                if persistent_dir
                else create_staging_folder(spark, "large-files")
            ),
        )
        partitioned_requests = requests.repartition(
            self.connections or spark.sparkContext.defaultParallelism, "url"
        )
        output_schema = f"http_status int, content binary, large_file {LARGE_FILE_TYPE}, fetch_error string"
        downloader = _Downloader(
            (_DomainAllowlistHandler(self.allowed_domains), *self.handlers),
            self.timeout_seconds,
            [self.pause_seconds * 2**retry for retry in range(self.attempts - 1)],
            self.inline_bytes,
            folder,
        )
        return staged(
            flat_map(partitioned_requests, downloader, ["url"], output_schema),
            "downloads",
        )


@dataclass(frozen=True)
class _Downloader:
    """The callable that ``LiveWeb`` serializes to executors. ``pauses`` are retry backoff delays in seconds."""

    handlers: tuple[BaseHandler, ...]
    timeout_seconds: float
    pauses: list[float]
    inline_bytes: int
    folder: str

    def __call__(self, url: str) -> Iterator[dict]:
        result = self._request(url)
        for backoff_seconds in self.pauses:
            if not result.get("is_temporary"):
                break
            time.sleep(backoff_seconds)
            result = self._request(url)
        yield result

    def _request(self, url: str) -> dict:
        """Make one download attempt. Errors omit the URL because its query string often contains credentials."""
        try:
            with build_opener(*self.handlers).open(
                url, timeout=self.timeout_seconds
            ) as response:
                if response.status != 200:
                    return {"http_status": response.status}
                size_bytes, body = self._body(
                    iter(partial(response.read, _CHUNK_BYTES), b"")
                )
                content_length = response.headers.get("Content-Length", "")
        except HTTPError as error:
            return {
                "http_status": error.code,
                "is_temporary": error.code in RETRYABLE_STATUSES,
            }
        except ValueError:
            return {
                "fetch_error": "the link is malformed or outside the allowed domains"
            }
        except (OSError, HTTPException) as error:
            return {"fetch_error": type(error).__name__, "is_temporary": True}
        if content_length.isdecimal() and size_bytes < int(content_length):
            return {
                "http_status": 200,
                "fetch_error": "the download was cut off",
                "is_temporary": True,
            }
        return {"http_status": 200, **body}

    def _body(self, chunks: Iterator[bytes]) -> tuple[int, dict]:
        buffered_chunks, size_bytes = [], 0
        for chunk in chunks:
            buffered_chunks.append(chunk)
            size_bytes += len(chunk)
            if size_bytes > self.inline_bytes:
                large_file = store_large_file(
                    self.folder, chain(buffered_chunks, chunks)
                )
                return large_file["size_bytes"], {"large_file": large_file}
        return size_bytes, {"content": b"".join(buffered_chunks), "weight": size_bytes}


class _DomainAllowlistHandler(BaseHandler):
    """Rejects requests, including redirects, to hosts outside the domain allowlist."""

    def __init__(self, domains: tuple[str, ...]) -> None:
        self.suffixes = tuple(f".{domain.lower()}" for domain in domains)

    def default_open(self, request: Request) -> None:
        parsed_url = urlsplit(request.full_url)
        is_allowed = (
            f".{parsed_url.hostname}".endswith(self.suffixes)
            and "@" not in parsed_url.netloc
        )
        if parsed_url.scheme not in ("http", "https") or not is_allowed:
            raise ValueError("not allowed")
