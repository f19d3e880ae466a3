"""Blocks of pages with damaged tags against Python's own HTML parser. All pages are made up."""

import random
import re
import time
from html.parser import HTMLParser

from ridestats.llm import dom_blocks


def _text(page):
    return [b.text for b in dom_blocks.leaf_blocks(page)]


def test_stray_quotes_hide_no_text():
    assert _text("<p>one <img alt=Bob's src=x.png> two</p><p>it's three</p>") == ["one two", "it's three"]
    assert _text('<p class="a"">one</p><p>two</p>') == ["one", "two"]
    assert _text('<p title="a > b" class = \'c > d\'>one</p>') == ["one"]


class _Reader(HTMLParser):
    def __init__(self):
        super().__init__()
        self.words = []

    def handle_data(self, data):
        self.words += data.split()


def test_damaged_tags_end_where_another_parser_ends_them():
    rng = random.Random(8)
    parts = [" a", " b", "=", ' "', "'", '="x y"', "='u v'", '="p > q"', "=plain", " /", "\n", " c=d'e", ' "lone"', "=f\"g"]
    for _ in range(3000):
        tags = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 5))) for _ in range(3)]
        # Every quote and tag is closed somewhere, so none runs to the end of the page.
        page = "".join(f"<span {t}> w{k} </span>" for k, t in enumerate(tags)) + " \"> one '> two > end"
        if re.search(r"=\s*=", page):  # the other parser takes repeated signs as one
            continue
        other = _Reader()
        other.feed(page)
        other.close()
        assert " ".join(_text(page)).split() == other.words, page


def test_time_grows_with_the_length_of_a_tag_only():
    start = time.perf_counter()
    _text("<p " + "a='" * 200_000)
    _text("<p " + "ab = " * 200_000)
    assert time.perf_counter() - start < 5
