"""A scanner for HTML pages as they are found: any text gives events, in time proportional to its length.

It follows how browsers read broken pages.  Comments, declarations and elements
of plain text that are never closed go on to the end; a quote that is never
closed is part of an unquoted value; a tag without an end is dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

NAME = re.compile(r"[^\s/>]*+")
ATTRIBUTE = re.compile(r"[\s/]*+([^\s/>][^\s/>=]*+)(\s*+=\s*+)?")
UNQUOTED = re.compile(r"[^\s>]*+")
SPACE = re.compile(r"[\s/]*+")
#: Elements whose content is text up to their end tag.
PLAIN = {name: re.compile(f"</{name}(?=[\\s/>])", re.IGNORECASE)
         for name in ("script", "style", "textarea", "title", "iframe", "xmp", "noembed", "noframes")}


class Start(NamedTuple):
    """A start tag with its attributes, the first of each name."""

    name: str
    attributes: dict[str, str]
    closed: bool


class End(NamedTuple):
    name: str


def events(html: str) -> Iterator[Start | End | str]:
    """Start tags, end tags and decoded texts of a page, in order."""
    at, size = 0, len(html)
    last = {quote: html.rfind(quote) for quote in "\"'"}
    while at < size:
        tag = html.find("<", at)
        if tag < 0 or tag + 1 == size:
            yield unescape(html[at:])
            return
        if tag > at:
            yield unescape(html[at:tag])
        at, opens = tag + 1, html[tag + 1]
        if html.startswith("!--", at):
            # "<!-->" is a whole comment.
            end = html.find("-->", at + 1)
            at = end + 3 if end >= 0 else size
        elif opens in "!?" or opens == "/" and not html[at + 1:at + 2].isalpha():
            end = html.find(">", at)
            at = end + 1 if end >= 0 else size
        elif opens == "/":
            end = html.find(">", at)
            if end < 0:
                return
            yield End(NAME.match(html, at + 1).group().lower())
            at = end + 1
        elif not (opens.isascii() and opens.isalpha()):
            yield "<"
        else:
            named = NAME.match(html, at)
            name, at, attributes = named.group().lower(), named.end(), {}
            while found := ATTRIBUTE.match(html, at):
                at, value = found.end(), ""
                if found.group(2):
                    quote = html[at:at + 1]
                    if quote in ('"', "'") and last[quote] > at:
                        end = html.find(quote, at + 1)
                        value, at = html[at + 1:end], end + 1
                    else:
                        plain = UNQUOTED.match(html, at)
                        value, at = plain.group(), plain.end()
                attributes.setdefault(found.group(1).lower(), unescape(value))
            at = SPACE.match(html, at).end()
            if at >= size:
                return
            closed = html[at - 1] == "/"
            at += 1
            yield Start(name, attributes, closed)
            if name in PLAIN and not closed:
                end = PLAIN[name].search(html, at)
                yield html[at:end.start() if end else size]
                at = end.start() if end else size
