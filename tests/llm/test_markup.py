"""Events of well-formed and broken pages; all pages are made up."""

from __future__ import annotations

import random
import time
from html.parser import HTMLParser

import pytest

from postpulse.llm.markup import Start, events
from postpulse.llm.page_text import Reader


def read(html: str) -> list:
    return [e if isinstance(e, str) else (e.name, e.attributes) if isinstance(e, Start) else f"/{e.name}" for e in events(html)]


class Plain(HTMLParser):
    """The same events from the standard library's parser, for pages that are not broken."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.events = []
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.events.append((tag, {k: v or "" for k, v in attrs}))

    def handle_endtag(self, tag):
        self.events.append(f"/{tag}")

    def handle_data(self, data):
        self.events.append(data)


def test_whole_pages_equal_the_standard_parser():
    rng = random.Random(6)
    parts = ["<p>", "</p>", "<DIV class='a b' id=x>", "</div >", "text &amp; more ", "<a href=\"?a=1&amp;b=2\" hidden>", "</a>", "5 < 6 ",
             "<!-- <p> -->", "<!DOCTYPE html>", "<script>if (a<b) '</p>'</script>", "<br>", "é\n"]
    for _ in range(300):
        html = "".join(rng.choices(parts, k=12))
        joined = lambda found: "".join(e if isinstance(e, str) and not e.startswith("/") else f"\0{e}\0" for e in found)
        assert joined(read(html)) == joined(Plain(html).events)


def test_broken_pages_have_defined_events():
    assert read("a<![foo[x]]>b<![ x>c<?php x ?>d") == ["a", "b", "c", "d"]
    assert read("a<!-- never closed <p>b") == ["a"]
    assert read("<p title=\"never closed>b") == [("p", {"title": "\"never", "closed": ""}), "b"]
    assert read("<b x=1 x=2 / y>z</>") == [("b", {"x": "1", "y": ""}), "z"]
    assert read("<title>a <b></title>c") == [("title", {}), "a <b>", "/title", "c"]
    assert read("a<") == ["a<"] and read("") == [] and read("<p") == []


@pytest.mark.parametrize("piece", ["<!--", "<a ", "<", "</", "<p x=\"", "<p x='\"'\" ", "<![ x>", "<script>", "&#", "<div>",
                                   "<td></td><x>", "<title></titl"])
def test_a_megabyte_of_unclosed_markup_takes_seconds(piece):
    began = time.monotonic()
    Reader(piece * (1_000_000 // len(piece)))
    assert time.monotonic() - began < 20
