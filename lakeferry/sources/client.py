"""Clients of open-data portals: one for live portals, one that answers from files.

Tasks get a client by value and ask it for pages and descriptors. An answer is a status, as in HTTP, and a body.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable
from functools import lru_cache
from itertools import zip_longest
from typing import NamedTuple, Protocol

from pyarrow.fs import FileSelector, FileSystem, FileType

from lakeferry.sources.files import open_store

NO_ANSWER = 0  # the status of a request that the portal did not answer at all


class Answer(NamedTuple):
    status: int
    body: str | None


class Portal(Protocol):
    content_type: str  # of pages: json (an array of records) or csv (with a header)

    def page(self, domain: str, dataset_id: str, offset: int, limit: int) -> Answer:
        """Up to ``limit`` rows from ``offset`` on; none past the last row."""

    def descriptor(self, domain: str, dataset_id: str) -> Answer:
        """The JSON document that describes a dataset."""


class HttpPortal:
    """Live portals. Rows are asked for in a stable order, so that pages do not overlap."""

    def __init__(self, app_token: str | None = None, timeout: float = 60, content_type: str = "json"):
        self.app_token, self.timeout, self.content_type = app_token, timeout, content_type

    def page(self, domain: str, dataset_id: str, offset: int, limit: int) -> Answer:
        return self.get(f"https://{domain}/resource/{dataset_id}.{self.content_type}?$limit={limit}&$offset={offset}&$order=:id")

    def descriptor(self, domain: str, dataset_id: str) -> Answer:
        return self.get(f"https://{domain}/api/views/{dataset_id}.json")

    def get(self, url: str) -> Answer:
        request = urllib.request.Request(url, headers={"X-App-Token": self.app_token} if self.app_token else {})
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as response:
                return Answer(response.status, response.read().decode())
        except urllib.error.HTTPError as error:
            return Answer(error.code, error.read().decode(errors="replace") or None)
        except OSError:
            return Answer(NO_ANSWER, None)


def page_files(root: str) -> tuple[FileSystem, dict[int, list[str]]]:
    """The files below a folder by the ``page_offset`` in their path (0 without one)."""
    store, path = open_store(root)
    found: dict[int, list[str]] = {}
    for info in store.get_file_info(FileSelector(path, allow_not_found=True, recursive=True)):
        if info.type == FileType.File and not info.base_name.startswith(("_", ".")):
            offset = info.path.rpartition("page_offset=")[2].partition("/")[0] if "page_offset=" in info.path else 0
            found.setdefault(int(offset), []).append(info.path)
    return store, dict(sorted(found.items()))


@lru_cache(maxsize=1024)
def cached_files(root: str) -> tuple[FileSystem, dict[int, list[str]]]:
    return page_files(root)


class RecordedPortal:
    """Portals whose answers lie in files, for tests, repeated runs and work without a network.

    ``rows/domain={domain}/dataset_id={id}/page_offset={n}/`` holds a dataset's records from row n on, one JSON object a
    line. ``descriptors/domain={domain}/dataset_id={id}/`` holds an answer as JSON with ``http_status`` and ``raw``.
    """

    content_type = "json"

    def __init__(self, root: str):
        self.root = root

    def page(self, domain: str, dataset_id: str, offset: int, limit: int) -> Answer:
        store, files = cached_files(f"{self.root}/rows/domain={domain}/dataset_id={dataset_id}")
        starts, records = list(files), []
        for start, after in zip_longest(starts, starts[1:]):
            if start < offset + limit and (after is None or after > offset):
                lines = [line for path in sorted(files[start]) for line in self.lines(store, path)]
                records += lines[max(0, offset - start): offset + limit - start]
        return Answer(200, f"[{','.join(records)}]")

    def descriptor(self, domain: str, dataset_id: str) -> Answer:
        store, files = cached_files(f"{self.root}/descriptors/domain={domain}/dataset_id={dataset_id}")
        if not files:
            return Answer(404, None)
        found = json.loads("".join(self.lines(store, files[0][0])))
        return Answer(found["http_status"], found.get("raw"))

    @staticmethod
    def lines(store: FileSystem, path: str) -> list[str]:
        with store.open_input_stream(path) as stream:
            return [line for line in stream.read().decode().split("\n") if line]


def ask(request: Callable[[], Answer], attempts: int = 5, wait: float = 1) -> Answer:
    """The answer to a request, which is repeated while the portal is busy or fails; waits double from ``wait`` seconds on."""
    for attempt in range(attempts):
        answer = request()
        if answer.status not in (NO_ANSWER, 429) and answer.status < 500:
            break
        if attempt < attempts - 1:
            time.sleep(wait * 2 ** attempt)
    return answer


def first_empty(has_rows: Callable[[int], bool]) -> int:
    """The first page without rows, numbered from 0, found in steps that double and then by halving."""
    low, high = -1, 0  # the page at low has rows, the one at high is next
    while has_rows(high):
        low, high = high, 2 * high + 1
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if has_rows(middle) else (low, middle)
    return high
