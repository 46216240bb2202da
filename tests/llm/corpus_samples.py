"""Fixtures of the corpus tests: a documents table built from texts, and odd texts. All texts are made up."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from texts; sources repeat a, b, null."""
    def build(texts, **extra):
        rows = [(i, text, "en", ("a", "b", None)[i % 3], len(text or "")) for i, text in enumerate(texts)]
        frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
        for name, value in extra.items():
            frame = frame.selectExpr("*", f"{value} as {name}")
        return frame

    return build


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank, one word, repeated rows, non-ASCII, a very long text and one long word."""
    prose = " ".join(f"word{i % 701} stands{i % 13} here" for i in range(120))
    return [None, "", " \n\t ", "word", prose, prose, prose + " end", "äöü ßé " * 30, "same line\nsame line\nsame line\n" * 9,
            " ".join(str(i * 7919 % 10007) for i in range(60_000)), "x" * 3_000, "a b c d e f g h " * 20, "\0 null byte   line"]
