"""Texts made up to slow pattern searches down take seconds, not hours."""

from __future__ import annotations

import time

import pytest

from tidemark.llm.secrets import scanner
from tidemark.llm.url_filter import host_links

SIZE = 5_000_000
HEADER, FOOTER = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"  # invented keys, for tests only


@pytest.mark.parametrize("part", [HEADER, HEADER + "\nabc\n", "-----BEGIN ", "password ", "password" + " " * 90, "AKIA", "0123 ", "a-"])
def test_secrets_of_long_texts(part):
    began = time.monotonic()
    scanner()(part * (SIZE // len(part)))
    assert time.monotonic() - began < 60


def test_private_keys_end_at_their_footer():
    body = "\nMIIE-ab+/=\nProc-Type: 4,ENCRYPTED\n"
    text = f"{HEADER} lost {HEADER}{body}{FOOTER} {HEADER}!{FOOTER}"
    start = text.index(HEADER, 1)
    assert scanner()(text) == [("private_key", start, start + len(HEADER + body + FOOTER))]


def test_links_of_long_pages(spark):
    parts = ["<a ", "<a href", "<a href=", '<a href="//', '<a class="x" href="//b.net/y">']
    pages = spark.createDataFrame([(f"h{i}", p * (SIZE // len(p))) for i, p in enumerate(parts)], "host string, html string")
    began = time.monotonic()
    links = {(r["source"], r["target"]): r["n"] for r in host_links(pages).collect()}
    assert links[("h4", "b.net")] == SIZE // len(parts[4]) and time.monotonic() - began < 60
