"""Texts of many lines or matches: results stay whole, and time grows with the length, not its square."""

import re
import time

from ridestats.llm import quoted_replies, secrets
from ridestats.sources.tables import TableStore


def _seconds(job) -> float:
    start = time.perf_counter()
    job()
    return time.perf_counter() - start


def _spans(spark, text):
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    return secrets.find_secrets(docs, secrets.candidates(docs)).first().spans


def test_secrets_of_texts_with_many_matches(spark):
    line = "0123456789abcdef" * 2  # a made-up hash
    for n in (127, 128, 129, 1000):
        assert [(s.start, s.end) for s in _spans(spark, "\n".join([line] * n))] == [(33 * k, 33 * k + 32) for k in range(n)]
    assert _seconds(lambda: _spans(spark, "\n".join([line] * 40_000))) < 20


def test_secrets_of_long_letter_runs(spark):
    # A made-up address with a password.
    text = "q" * 200_000 + " xhttp://user:pass@host.org"
    start = time.perf_counter()
    found = [(s.start, s.end) for s in _spans(spark, text)]
    assert found == [m.span() for m in re.finditer(r"xhttp\S+", text)]
    assert time.perf_counter() - start < 20


def test_passages_of_long_mail(spark, scratch):
    """Made-up mail: one long passage, then one that quotes it whole, then one that quotes its end."""
    lines = [f"line {k} of it" for k in range(40_000)]
    rows = [
        ("t", 1, 1, "a", "\n".join(lines)),
        ("t", 2, 2, "b", "\n".join("> " + s for s in lines) + "\nYes."),
        ("t", 3, 3, "c", "> " + "\n>  ".join(lines[-3:]) + "\n\n  \nNo:\n\tnever\r\n \nOr: so."),
    ]
    messages = spark.createDataFrame(rows, "thread string, message_id bigint, sent int, role string, text string")
    found = {}

    def link():
        found.update({r.message_id: r for r in quoted_replies.conversations(messages, TableStore(spark, scratch)).collect()})

    assert _seconds(link) < 40
    assert {k: r.reply_to for k, r in found.items()} == {1: None, 2: 1, 3: 1}
    assert found[1].text == rows[0][4]
    assert found[2].text == "Yes."
    assert found[3].text == "No:\n\tnever\n\nOr: so."
