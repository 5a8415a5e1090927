"""The distributed paged reader, against pages served from files made here."""

from __future__ import annotations

import json
import os

import pytest

from presswire.sources.paging import read_paged_feed


class FilePages:
    """Serves made-up pages from a folder; the first call for a page marked
    ``rate_limited`` answers 429 (a marker file records that it happened)."""

    def __init__(self, folder: str, pages: dict, rate_limited: set):
        self.folder = folder
        for (feed, page), body in pages.items():
            with open(os.path.join(folder, f"{feed}-{page}.json"), "w") as f:
                f.write(body)
        self.rate_limited = {f"{feed}-{page}" for feed, page in rate_limited}

    def __call__(self, feed: str, page: int):
        key = f"{feed}-{page}"
        marker = os.path.join(self.folder, key + ".seen")
        if key in self.rate_limited and not os.path.exists(marker):
            open(marker, "w").close()
            return 429, None
        path = os.path.join(self.folder, key + ".json")
        if not os.path.exists(path):
            return 200, json.dumps({"count": 0, "next": None, "results": []})
        with open(path) as f:
            return 200, f.read()


def _page(ids):
    return json.dumps({"count": 9, "next": None, "results": [{"id": i, "title": f"t{i}"} for i in ids]})


def test_reader_stops_at_first_empty_page(spark, tmp_path):
    pages = {("articles", 1): _page([1, 2]), ("articles", 2): _page([]), ("articles", 3): _page([3]),
             ("blogs", 1): _page([5]), ("blogs", 2): _page([6]), ("blogs", 3): _page([7]),
             ("blogs", 4): _page([8]), ("blogs", 5): _page([9])}
    src = tmp_path / "src"
    src.mkdir()
    fetch = FilePages(str(src), pages, {("articles", 1)})
    out = read_paged_feed(spark, ["articles", "blogs"], fetch, str(tmp_path / "landing"),
                          first_round=2, wait_seconds=0.0)
    got = sorted((r.feed, r.page, r.status, r.attempts) for r in out.collect())
    assert got == [("articles", 1, 200, 2)] + [("blogs", p, 200, 1) for p in range(1, 6)]


def test_reader_reports_a_failing_page(spark, tmp_path):
    def fetch(feed, page):
        return (503, "busy") if page == 2 else (200, '{"results": [{"id": 1}]}')

    with pytest.raises(RuntimeError, match="articles failed on page 2"):
        read_paged_feed(spark, ["articles"], fetch, str(tmp_path / "landing"), first_round=2)


def test_a_damaged_page_is_an_error_and_not_the_end(spark, tmp_path):
    """Made-up pages: the second was cut off on the way."""
    folder = str(tmp_path / "pages")
    os.mkdir(folder)
    fetch = FilePages(folder, {("articles", 1): _page([1]), ("articles", 2): _page([2])[:-4], ("articles", 3): _page([3])}, set())
    with pytest.raises(RuntimeError, match="damaged page 2"):
        read_paged_feed(spark, ["articles"], fetch, str(tmp_path / "landing"), wait_seconds=0)
