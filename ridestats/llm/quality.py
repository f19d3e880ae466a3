"""Quality rules: text statistics and a decision list learned from labelled documents.

``text_statistics`` measures one whole text. ``learn_rules`` covers the
labelled low-quality documents one rule at a time (sequential covering): each
rule is grown as a conjunction of thresholds on two thirds of the rows, pruned
on the rest, and kept only if nearly all it covers is low quality. The result
is an ordered list of readable conditions, applied by Spark as one ``CASE``
expression.

A null text counts as empty. Repeated rows are judged alike, each on its own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ridestats.llm import words
from ridestats.tasks import ship_by_value

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_upper",
    "n_digits",
    "n_marks",
)

# What a document must have to be judged by the learned rules at all.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# At most this many labelled documents are used to learn rules; they are those with the lowest hash of their id.
MAX_LABELLED = 20_000

_REPEAT_WINDOW = 3


def _table(chars: bytes) -> np.ndarray:
    found = np.zeros(256, dtype=bool)
    found[list(chars)] = True
    return found


_SYMBOLS = _table(b"#*$%&|<>")
_UPPER = _table(bytes(range(ord("A"), ord("Z") + 1)))
_DIGITS = _table(b"0123456789")
_MARKS = _table(b"!?;:=~^_+\\/@{}[]\"'`")
_CHAR_START = np.arange(256) & 0xC0 != 0x80


def _between(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many entries of ``mask`` are set between each two neighbouring bounds."""
    sums = np.zeros(len(mask) + 1, dtype=np.int64)
    np.cumsum(mask, out=sums[1:])
    return np.diff(sums[bounds])


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Marks every entry whose value occurs more than once."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    found = np.zeros(len(keys), dtype=bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return found


def _statistics_of(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = words.text_bytes(texts)
    hasher = words.RunHasher(data)
    starts, ends, bounds = words.word_ranges(data, offsets)
    found = words.Words(hasher(starts, ends), starts, ends, bounds)
    in_word = np.zeros(len(data) + 1, dtype=np.int8)
    in_word[starts] = 1
    in_word[ends] -= 1
    in_word = np.cumsum(in_word[:-1], dtype=np.int8).astype(bool)

    runs, at = words.windows(found, _REPEAT_WINDOW)
    text_of = found.text_of()
    again = at[_repeated(words.mix(runs + text_of[at].astype(np.uint64)))]
    repeat = np.zeros(len(starts), dtype=bool)
    for k in range(_REPEAT_WINDOW):
        repeat[again + k] = True

    # Lines begin at the start of a text and after each line feed; those without a word don't count.
    feeds = np.flatnonzero(data == ord("\n"))
    line_starts = np.unique(np.concatenate([offsets[:-1], feeds + 1]))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data))[: len(line_starts)]
    line_ends = line_ends - (data[line_ends - 1] == ord("\n"))
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    line_text = np.searchsorted(offsets, line_starts, side="right") - 1
    n_lines = np.bincount(line_text, minlength=len(texts))
    keys = words.mix(hasher(line_starts, line_ends) + line_text.astype(np.uint64))
    distinct = np.bincount(line_text[np.unique(keys, return_index=True)[1]], minlength=len(texts))

    return [
        np.diff(bounds),
        _between(_CHAR_START[data] & in_word, offsets),
        _between(_SYMBOLS[data], offsets),
        n_lines,
        n_lines - distinct,
        _between(repeat, bounds),
        _between(_UPPER[data], offsets),
        _between(_DIGITS[data], offsets),
        _between(_MARKS[data], offsets),
    ]


@F.arrow_udf(StructType([StructField(name, LongType()) for name in STATISTICS]))
def text_statistics(text: pa.Array) -> pa.Array:
    """Counts over one whole text, as a struct of the fields in ``STATISTICS``."""
    parts = [_statistics_of(piece) for _, piece in words.slices(text)]
    columns = [np.concatenate(c) for c in zip(*parts)]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(STATISTICS))


def base_failed(s: Column) -> Column:
    """True for texts that are too short or mostly repeat themselves."""
    return (s["n_words"] < MIN_WORDS) | (100 * s["n_repeat_words"] > MAX_REPEAT_PERCENT * s["n_words"])


def features(s: Column) -> dict[str, Column]:
    """What the learned rules may test: shares that mean the same for short and long texts."""

    def share(part: str, whole: str) -> Column:
        return F.coalesce(s[part] / F.nullif(s[whole], F.lit(0)), F.lit(0.0))

    return {
        "symbol_share": share("n_symbols", "word_chars"),
        "mark_share": share("n_marks", "word_chars"),
        "upper_share": share("n_upper", "word_chars"),
        "digit_share": share("n_digits", "word_chars"),
        "repeat_share": share("n_repeat_words", "n_words"),
        "dup_line_share": share("n_dup_lines", "n_lines"),
        "mean_word_length": share("word_chars", "n_words"),
    }


@dataclass(frozen=True)
class Rule:
    """Rejects what meets every condition (feature, ">" or "<=", threshold)."""

    conditions: tuple[tuple[str, str, float], ...]

    def covers(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        met = [rows[f] > t if op == ">" else rows[f] <= t for f, op, t in self.conditions]
        return np.logical_and.reduce(met)

    def expression(self, columns: dict[str, Column]) -> Column:
        met = F.lit(True)
        for f, op, t in self.conditions:
            met = met & (columns[f] > t if op == ">" else columns[f] <= t)
        return met

    def __str__(self) -> str:
        return "reject if " + " and ".join(f"{f} {op} {t:.6g}" for f, op, t in self.conditions)


def _best_condition(rows: dict[str, np.ndarray], bad: np.ndarray) -> tuple[str, str, float] | None:
    """The threshold with the highest information gain for the rows still covered."""
    p0, n0 = bad.sum(), (~bad).sum()
    best, choice = 1e-9, None
    for name, values in rows.items():
        order = np.argsort(values, kind="stable")
        v, below = values[order], np.cumsum(bad[order])
        cut = np.flatnonzero(v[1:] > v[:-1])
        if not len(cut):
            continue
        for op, p, size in (("<=", below[cut], cut + 1), (">", p0 - below[cut], len(v) - cut - 1)):
            gain = p * (np.log2(np.maximum(p, 1e-9) / size) - np.log2(p0 / (p0 + n0)))
            k = int(np.argmax(gain))
            if gain[k] > best:
                best, choice = gain[k], (name, op, float((v[cut[k]] + v[cut[k] + 1]) / 2))
    return choice


def learn_rules(
    rows: dict[str, np.ndarray],
    bad: np.ndarray,
    min_precision: float = 0.95,
    min_covered: int = 5,
    max_conditions: int = 4,
    seed: int = 7,
) -> list[Rule]:
    """An ordered list of rejecting rules; empty if there is nothing to learn from."""
    bad = np.asarray(bad, dtype=bool)
    growing = np.random.default_rng(seed).random(len(bad)) < 2 / 3
    left, rules = np.ones(len(bad), dtype=bool), []
    while True:
        inside, conditions = left & growing, []
        while len(conditions) < max_conditions and bad[inside].any() and not bad[inside].all():
            condition = _best_condition({f: v[inside] for f, v in rows.items()}, bad[inside])
            if condition is None:
                break
            conditions.append(condition)
            inside &= Rule((condition,)).covers(rows)
        if not conditions:
            return rules

        def worth(rule: Rule) -> float:
            hit = rule.covers(rows) & left & ~growing
            return (bad[hit].sum() + 1) / (hit.sum() + 2)

        rule = max((Rule(tuple(conditions[:k])) for k in range(1, len(conditions) + 1)), key=worth)
        hit = rule.covers(rows) & left
        if hit.sum() < min_covered or bad[hit].mean() < min_precision:
            return rules
        rules.append(rule)
        left &= ~hit


def accepted(rules: list[Rule], s: Column) -> Column:
    """The rules as one ordered conditional expression; what no rule rejects is accepted."""
    columns, verdict = features(s), None
    for rule in rules:
        condition = rule.expression(columns)
        verdict = F.when(condition, False) if verdict is None else verdict.when(condition, False)
    return F.lit(True) if verdict is None else verdict.otherwise(True)


def kept(s: Column, rules: list[Rule]) -> Column:
    """Whether a document with these statistics passes the base limits and the rules."""
    return ~base_failed(s) & accepted(rules, s)


def labelled_rules(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> list[Rule]:
    """Learn rules from the documents that ``labels`` (doc_id, quality 0 or 1) covers.

    The sample is bounded, so it is broadcast to the documents and its
    statistics are collected. Labels without id or quality are left out; of
    several labels or texts of one id the lowest counts.
    """
    sample = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )
    judged = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"), F.min("quality").alias("quality"))
        .select("quality", text_statistics("text").alias("s"))
        .where(~base_failed(F.col("s")))
    )
    found = judged.select((F.col("quality") == 0).alias("bad"), *(c.alias(f) for f, c in features(F.col("s")).items())).toPandas()
    return learn_rules({f: found[f].to_numpy(float) for f in found.columns[1:]}, found["bad"].to_numpy(bool))


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """``docs`` with the statistics of ``text``, ``base_failed`` and ``kept``; columns of these names are replaced."""
    row = F.struct(*docs.columns)
    measured = docs.select(row.alias("row"), text_statistics("text").alias("s"))
    s = F.col("s")
    added = {name: s[name] for name in STATISTICS}
    added |= {"base_failed": base_failed(s), "kept": kept(s, rules)}
    return measured.select(*(F.col("row")[c].alias(c) for c in docs.columns if c not in added), *(v.alias(k) for k, v in added.items()))


ship_by_value(__name__)
