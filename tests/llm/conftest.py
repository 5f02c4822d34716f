"""Documents for the corpus tests: ordinary texts and odd ones."""

from __future__ import annotations

import pytest

from llm_texts import prose


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    long = prose(1, 30_000)
    return [
        None, "", " \t\n", "a", "One.", "two words", "É ß ΑΣ Σ", "\x00nul\x00 and \x1c sep", "x" * 5000, long, long,
        "same same same same same same same same same same same same", "𝔘nicode 😀 beyond the plane", "tab\tand\r\nline\x0bfeeds\x0c",
        "UPPER lower MiXeD 123 4.5", "a\n\na\nb\n a\n", "<|endoftext|> in a text<|endoftext|>", "é combining ́mark",
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """Odd texts under ids of their own, with columns whose names the operators use themselves."""
    rows = [(i, t, "en" if i % 2 else None, i, "x", 7) for i, t in enumerate(odd_texts)]
    schema = "doc_id long, text string, lang string, n_words long, shard string, marks int"
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
