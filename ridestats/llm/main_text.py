"""The main text of web pages, by a conditional random field over their leaf blocks.

Each block is either main text or not. Its features are the tags and the names
(class, id, role) of the elements around it, its length, how much of it is
links, and how it ends; neighbouring blocks influence each other. Viterbi
decoding finds the likeliest labels of a whole page.

The model learns from labelled pages: texts of a bounded sample of the given
pages, laid out anew in many common page structures, where it is known which
block is which. A null page has no text; a page may have no main text at all.
"""

from __future__ import annotations

import html
import random
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ridestats.llm.dom_blocks import Block, leaf_blocks
from ridestats.tasks import ship_by_value

# Pages whose texts fill the labelled layouts, the longest page among them, and how many layouts are made.
SAMPLE_PAGES = 200
SAMPLE_CHARS = 50_000
LAYOUTS = 400

# Elements that commonly hold the article of a page, and those that hold anything else.
MAIN = (
    '<article>{}</article>',
    '<main>{}</main>',
    '<main role="main"><article class="post">{}</article></main>',
    '<div id="content"><div class="post-body entry-content">{}</div></div>',
    '<div class="article-text">{}</div>',
    '<section class="story">{}</section>',
    '<table><tr><td class="main-text">{}</td></tr></table>',
    '<div><div>{}</div></div>',
)
MAIN_PARTS = (
    '<p>{}</p>', '<p>{}</p>', '<p>{}</p>', '<p>{}</p>', '<p><b>{}<br>', '<h2>{}</h2>', '<blockquote><p>{}</p></blockquote>',
    '<ul><li>{}</li></ul>', '<pre>{}</pre>', '<figure><figcaption>{}</figcaption></figure>', '<div>{}</div>', '<p>{} <a href="/x">more</a></p>',
)
BEFORE = (
    '<nav><ul>{links}</ul></nav>', '<header><div class="logo">{short}</div></header>', '<header><p>{long}</p></header>',
    '<div class="menu"><ul>{links}</ul></div>', '<div class="breadcrumbs">{links}</div>', '<div class="ad">{long}</div>',
    '<div class="advert banner">{long}</div>', '<div class="cookie-notice"><p>{long}</p><button>{short}</button></div>',
    '<div role="alert" class="notice">{long}</div>', '<form class="search"><label>{short}</label><input name="q"></form>',
    '<div class="promo popup"><p>{long}</p></div>', '<aside><p>{long}</p></aside>', '<div id="sidebar"><h3>{short}</h3><ul>{links}</ul></div>', '<noscript>{long}</noscript>',
)
AFTER = (
    '<footer>&copy; {short} &middot; {long}</footer>', '<footer><p>{long}</p></footer>', '<div class="footer">{long}</div>',
    '<aside class="related"><h3>{short}</h3><p>{long}</p></aside>', '<div class="sponsored ads"><p>{long}</p></div>',
    '<div class="newsletter subscribe"><p>{long}</p><form><label>{short}</label></form></div>', '<div class="share social">{links}</div>',
    '<section id="comments"><h2>{short}</h2><div class="comment"><p>{long}</p></div><div class="comment"><p>{long}</p></div></section>',
    '<div class="comments"><article class="comment"><p>{long}</p></article></div>', '<ol class="comment-list"><li><p>{long}</p></li></ol>',
    '<div class="discussion replies"><p>{long}</p><p>{long}</p></div>', '<section class="responses"><div><p>{long}</p></div></section>',
    '<div class="sidebar widget"><p>{long}</p></div>', '<form action="/login"><p>{long}</p><button>{short}</button></form>',
)
INSIDE = (
    '<aside>{long}</aside>', '<div class="ad">{long}</div>', '<div class="share">{links}</div>', '<form><label>{short}</label></form>',
    '<div class="related">{links}</div>', '<section class="comments"><p>{long}</p></section>', '<header><span>{short}</span></header>',
    '<footer>{short}</footer>', '<nav>{links}</nav>',
)

_OTHER = "\x01"  # marks text that is not main text in a labelled page


def features(block: Block) -> list[str]:
    """What the model may know of a block."""
    around = {f"in {tag}" for tag, _ in block.path} | {f"named {n}" for _, names in block.path for n in names.split()}
    n_words = block.text.count(" ") + 1
    shape = f"{min(n_words.bit_length(), 7)} words, {round(block.linked * 3)}/3 links"
    return [*around, shape, f"ends in {block.text[-1]}" if block.text[-1] in ".!?:" else "ends open", "any"]


@dataclass
class Model:
    """Scores in favour of main text: of each feature, of the first block, and of a label after another."""

    weights: dict[str, float]
    start: float
    steps: list[list[float]]

    def labels(self, blocks: list[Block]) -> list[bool]:
        """The likeliest labels (Viterbi)."""
        (a, b), (c, d) = self.steps
        other, main, came = 0.0, self.start, []
        for k, block in enumerate(blocks):
            score = sum(self.weights.get(f, 0.0) for f in features(block))
            if k:
                came.append((main + c > other + a, main + d > other + b))
                other, main = max(other + a, main + c), max(other + b, main + d)
            main += score
        found = [main > other] if blocks else []
        for step in reversed(came):
            found.append(step[found[-1]])
        return found[::-1]

    def text(self, page: str) -> str:
        blocks = leaf_blocks(page)
        return "\n\n".join(b.text for b, main in zip(blocks, self.labels(blocks)) if main)


def labelled_pages(texts: list[str], count: int = LAYOUTS, seed: int = 3) -> list[tuple[list[Block], list[bool]]]:
    """Pages in common layouts, filled with ``texts``: their blocks, and which are main text."""
    rng = random.Random(seed)
    texts = texts or ["text"]

    def other(template: str) -> str:
        def some(low: int, high: int) -> str:
            parts = rng.choice(texts).split()
            return _OTHER + html.escape(" ".join(parts[: rng.randint(low, high)]))

        links = "".join(f'<li><a href="/">{some(1, 3)}</a></li>' for _ in range(rng.randint(1, 6)))
        while "{long}" in template:
            template = template.replace("{long}", some(3, 60), 1)
        return template.replace("{short}", some(1, 4)).replace("{links}", links)

    found = []
    for _ in range(count):
        body = [f"<h1>{html.escape(' '.join(rng.choice(texts).split()[:8]))}</h1>"] if rng.random() < 0.8 else []
        for _ in range(min(40, int(rng.expovariate(1 / 8)) + 1)):
            body.append(rng.choice(MAIN_PARTS).format(html.escape(rng.choice(texts)).replace("{", "").replace("}", "")))
            if rng.random() < 0.05:
                body.append(other(rng.choice(INSIDE)))
        before = [other(t) for t in rng.sample(BEFORE, rng.randint(0, 4))]
        after = [other(t) for t in rng.sample(AFTER, rng.randint(0, 4))]
        blocks = leaf_blocks("<body>" + "".join([*before, rng.choice(MAIN).replace("{}", "".join(body)), *after]))
        labels = [_OTHER not in b.text for b in blocks]
        for b in blocks:
            b.text = b.text.replace(_OTHER, "") or "-"
        found.append((blocks, labels))
    return found


def fit(pages: list[tuple[list[Block], list[bool]]], steps: int = 100, rate: float = 0.15, decay: float = 1e-4) -> Model:
    """Maximum likelihood by gradient ascent; the forward-backward sums run over all pages at once."""
    names: dict[str, int] = {}
    longest, count = max(len(b) for b, _ in pages), len(pages)
    cell, feature = [], []
    y, real = np.zeros((count, longest), dtype=int), np.zeros((count, longest), dtype=bool)
    for p, (blocks, labels) in enumerate(pages):
        y[p, : len(labels)], real[p, : len(labels)] = labels, True
        for k, block in enumerate(blocks):
            own = [names.setdefault(f, len(names)) for f in features(block)]
            feature += own
            cell += [p * longest + k] * len(own)
    cell, feature = np.array(cell), np.array(feature)

    size = len(names) + 5  # feature weights, start, four steps
    theta, mean, square = np.zeros(size), np.zeros(size), np.zeros(size)
    pairs = real[:, 1:]
    for t in range(1, steps + 1):
        emit = np.bincount(cell, theta[feature], minlength=count * longest).reshape(count, longest)
        emit = np.stack([np.zeros_like(emit), emit], axis=2)
        emit[:, 0, 1] += theta[-5]
        step = theta[-4:].reshape(2, 2)
        ahead, behind = emit.copy(), np.zeros_like(emit)
        for k in range(1, longest):
            ahead[:, k] += np.logaddexp.reduce(ahead[:, k - 1, :, None] + step, axis=1)
        for k in range(longest - 2, -1, -1):
            onward = np.logaddexp.reduce(step + (emit[:, k + 1] + behind[:, k + 1])[:, None, :], axis=2)
            behind[:, k] = np.where(pairs[:, k, None], onward, 0.0)
        both = ahead + behind
        total = np.logaddexp.reduce(both[:, 0], axis=1)
        chance = np.exp(both[:, :, 1] - np.logaddexp(both[:, :, 0], both[:, :, 1])) * real
        joint = np.exp(ahead[:, :-1, :, None] + step + (emit + behind)[:, 1:, None, :] - total[:, None, None, None])
        gain = np.zeros(size)
        surplus = np.where(real, y - chance, 0.0)
        gain[: len(names)] = np.bincount(feature, surplus.reshape(-1)[cell], minlength=len(names))
        gain[-5] = surplus[:, 0].sum()
        seen = np.zeros((2, 2))
        np.add.at(seen, (y[:, :-1][pairs], y[:, 1:][pairs]), 1)
        gain[-4:] = (seen - joint[pairs].sum(axis=0)).reshape(-1)
        gain = gain / real.sum() - decay * theta
        mean, square = 0.9 * mean + 0.1 * gain, 0.99 * square + 0.01 * gain**2
        theta += rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    return Model({n: float(theta[k]) for n, k in names.items()}, float(theta[-5]), theta[-4:].reshape(2, 2).tolist())


def train(pages: DataFrame) -> Model:
    """A model from labelled layouts filled with the texts of a bounded sample of ``pages`` (page_id, html)."""
    short = pages.where(F.length("html") <= SAMPLE_CHARS).select(F.xxhash64("page_id", "html").alias("order"), "html")
    # Which pages are in the sample follows from hashes alone; only their own text goes to the driver.
    last = short.select("order").distinct().orderBy("order").limit(SAMPLE_PAGES).agg(F.max("order")).first()[0]
    sample = short.where(F.col("order") <= F.lit(last)).distinct().toPandas().sort_values("order")["html"]
    return fit(labelled_pages([b.text for page in sample for b in leaf_blocks(page) if b.text.count(" ") > 1]))


def main_text(model: Model):
    """A column function: the main text of whole pages, blocks joined by an empty line."""

    @F.arrow_udf(StringType())
    def extract(page: pa.Array) -> pa.Array:
        return pa.array([model.text(p.as_py() or "") for p in page], pa.string())

    return extract


ship_by_value(__name__)
