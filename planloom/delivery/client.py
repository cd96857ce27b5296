"""Posting one request to a catalog. Every task works with its own copy of these objects."""

import base64
import http.client
import time
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple
from urllib.parse import urlsplit

from planloom.session import register_module_by_value

register_module_by_value(__name__)


class Request(NamedTuple):
    """``attempt`` and ``replaces``, the definition that an update supersedes, aren't sent over HTTP."""

    method: str
    url: str
    headers: dict[str, str]
    body: str | None
    attempt: int = 1
    replaces: str | None = None


class Receipt(NamedTuple):
    """What became of an attempt. ``sent_at`` is in microseconds since 1970; no answer leaves ``status`` None."""

    attempt: int
    sent_at: int
    latency_ms: int
    status: int | None
    response: str | None
    error_text: str | None

    @property
    def acknowledged(self) -> bool:
        return self.status in range(200, 300) or self.status == 409


# A transport returns the status and text of the answer, or raises OSError if none comes.
Transport = Callable[[Request], tuple[int, str | None]]


class HttpTransport:
    """HTTP or HTTPS over one connection that stays open between requests. It follows no redirects."""

    def __init__(self, timeout_seconds: float = 60):
        self._timeout = timeout_seconds
        self._connection = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_connection": None}

    def __call__(self, request: Request) -> tuple[int, str]:
        reused = self._connection is not None
        try:
            return self._exchange(request)
        except ConnectionError:
            # A server may close an idle connection at any time, which says nothing about this request.
            if not reused:
                raise
            return self._exchange(request)

    def _exchange(self, request: Request) -> tuple[int, str]:
        address = urlsplit(request.url)
        if self._connection is None:
            connect = (
                http.client.HTTPSConnection
                if address.scheme == "https"
                else http.client.HTTPConnection
            )
            self._connection = connect(address.netloc, timeout=self._timeout)
        try:
            self._connection.request(
                request.method,
                address.path,
                (request.body or "").encode(),
                request.headers,
            )
            answer = self._connection.getresponse()
            return answer.status, answer.read().decode(errors="replace")
        except (OSError, http.client.HTTPException):
            self.close()
            raise

    def close(self) -> None:
        if self._connection is not None:
            self._connection.close()
            self._connection = None


@dataclass(frozen=True)
class CatalogClient:
    """Where requests go.

    url: the root of the catalog's API, to which the endpoints are appended.
    max_senders: how many tasks may send at once; None for as many as there are.
    attempts: how often to try a request that gets no answer, a 429 or a server error.
    backoff_seconds: the pause before the second attempt. It doubles for each further one.
    """

    url: str
    user: str
    password: str = field(repr=False)
    transport: Transport = field(default_factory=HttpTransport)
    max_senders: int | None = None
    attempts: int = 1
    backoff_seconds: float = 1.0

    def __post_init__(self):
        if urlsplit(self.url).scheme not in ("http", "https"):
            raise ValueError(
                f"The catalog's address must start with http:// or https://, not {self.url!r}."
            )

    @cached_property
    def _headers(self) -> dict[str, str]:
        login = base64.b64encode(f"{self.user}:{self.password}".encode()).decode()
        return {
            "Authorization": f"Basic {login}",
            "Content-Type": "application/json",
            "Accept": "application/json",
        }

    def post(self, endpoint: str, body: str | None) -> Receipt:
        """Send one body and report on the last attempt."""
        return self.send(endpoint, body)[-1]

    def send(
        self, endpoint: str, body: str | None, replaces: str | None = None
    ) -> list[Receipt]:
        """Post a body, or put one that ``replaces`` another, and report on every attempt.

        A refusal or a lost connection raises nothing.
        """
        method = "POST" if replaces is None else "PUT"
        url = f"{self.url.rstrip('/')}/{endpoint}"
        request = Request(method, url, self._headers, body, replaces=replaces)
        receipts = [self._attempt(request)]
        while len(receipts) < self.attempts and _is_transient(receipts[-1].status):
            time.sleep(self.backoff_seconds * 2 ** (len(receipts) - 1))
            receipts.append(self._attempt(request._replace(attempt=len(receipts) + 1)))
        return receipts

    def close(self) -> None:
        """Release whatever the transport holds open."""
        if hasattr(self.transport, "close"):
            self.transport.close()

    def _attempt(self, request: Request) -> Receipt:
        sent_at = time.time_ns() // 1000
        started = time.monotonic()
        status = response = error_text = None
        try:
            status, response = self.transport(request)
        except (OSError, http.client.HTTPException) as error:
            error_text = f"{type(error).__name__}: {error}"
        latency_ms = int((time.monotonic() - started) * 1000)
        return Receipt(
            request.attempt, sent_at, latency_ms, status, response, error_text
        )


def _is_transient(status: int | None) -> bool:
    return status is None or status == 429 or status >= 500
