"""Find credentials in whole texts, with a trigram index in front of the patterns.

From each rule's pattern follows which trigrams a match must contain, as
alternatives of trigram sets. The index holds, for every such trigram, the
documents it occurs in; intersecting those lists gives the documents worth
searching. Rules whose pattern demands no trigram search every document.

Only Spark's own functions run on the executors. A null text counts as empty;
rows sharing an id, null included, are searched each on its own.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass
from re import _constants as kind
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """Text that matches ``pattern`` is a secret if its ``group`` has at least ``shortest`` characters.

    ``probe`` is a cheaper pattern that any text with such a secret contains.
    """

    name: str
    pattern: str
    group: int = 0
    shortest: int = 1
    probe: str | None = None


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=1,
        shortest=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", shortest=16),
    Rule("hex", r"[0-9a-f]+", shortest=32, probe=r"[0-9a-f]{32}"),
)

# Published formats of access tokens and keys.
TOKEN_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("git_token", r"gh[pousr]_[A-Za-z0-9]+", shortest=40),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", shortest=20),
    Rule("maps_key", r"AIza[A-Za-z0-9_-]+", shortest=39),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("url_password", r"(?<![a-z])[a-z]+://[A-Za-z0-9._-]+:[^\x20\x09-\x0D/@:]+@[A-Za-z0-9.-]+"),
)

RULES = BASE_RULES + TOKEN_RULES

_MOST_TEXTS = 64


def _members(items: list) -> list[str] | None:
    """The characters of a small character class, or None."""
    found: list[str] = []
    for op, value in items:
        if op is kind.LITERAL:
            found.append(chr(value))
        elif op is kind.RANGE and value[1] - value[0] < _MOST_TEXTS:
            found += map(chr, range(value[0], value[1] + 1))
        else:
            return None
    return found


def _texts(items) -> set[str] | None:
    """All texts that a part of a pattern can match, if they are few."""
    found = {""}
    for op, value in items:
        if op is kind.LITERAL:
            options = {chr(value)}
        elif op is kind.IN:
            options = set(_members(value) or ())
        elif op is kind.SUBPATTERN:
            options = _texts(value[-1])
        elif op is kind.BRANCH:
            parts = [_texts(branch) for branch in value[1]]
            options = None if None in parts else set().union(*parts)
        elif op is kind.MAX_REPEAT and value[:2] == (0, 1) and (inner := _texts(value[2])):
            options = inner | {""}
        else:
            options = None
        if not options or len(found) * len(options) > _MOST_TEXTS:
            return None
        found = {a + b for a, b in itertools.product(found, options)}
    return found


def trigram_query(pattern: str) -> frozenset[frozenset[str]]:
    """Alternatives of lower-case trigram sets, one of which occurs in any matching text; empty if none must."""
    query, run = {frozenset()}, []
    for item in [*_parser.parse(pattern), None]:
        if item is not None and _texts([*run, item]) is not None:
            run.append(item)
            continue
        texts = {t.lower() for t in _texts(run)}
        if all(len(t) >= 3 for t in texts):
            sets = {frozenset(t[i : i + 3] for i in range(len(t) - 2)) for t in texts}
            query = {a | b for a, b in itertools.product(query, sets)}
        run = [item] if item is not None and _texts([item]) is not None else []
    # An alternative that asks for more than another adds nothing to it.
    return frozenset(q for q in query if q and not any(other < q for other in query))


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The index: a row (trigram, doc_id) for each of ``trigrams`` that a text contains, in either case."""
    text = docs.select("doc_id", F.lower("text").alias("text"))
    found = F.array_compact(F.array(*(F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in trigrams)))
    return text.select("doc_id", F.explode(found).alias("trigram"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Rows (doc_id, rules): the rules whose trigrams all occur in the document, by intersected postings."""
    wanted = [
        (rule.name, n, trigram, len(trigrams))
        for rule in rules
        for n, trigrams in enumerate(sorted(trigram_query(rule.pattern), key=sorted))
        for trigram in sorted(trigrams)
    ]
    schema = "rule string, alternative int, trigram string, needed int"
    terms = docs.sparkSession.createDataFrame(wanted, schema)  # as small as the rules
    return (
        postings(docs, sorted({w[2] for w in wanted}))
        .join(F.broadcast(terms), "trigram")
        .groupBy("doc_id", "rule", "alternative", "needed")
        .agg(F.size(F.collect_set("trigram")).alias("found"))
        .where("found = needed")
        .groupBy("doc_id")
        .agg(F.collect_set("rule").alias("rules"))
    )


_NO_SPANS = "cast(array() as array<struct<start:int,kind:int,end:int>>)"
# Each addition to an array copies it, so matches are added up in blocks of this size.
# Time then grows with their number, not with its square.
_BLOCK = 128


def _spans(rule: Rule, number: int) -> Column:
    """Start, rule number and end of each match in ``text``, in characters; what is too short is left out.

    The texts between the matches and the matches themselves give the positions.
    """
    pattern = F.lit(rule.pattern)
    texts = F.arrays_zip(
        F.split("text", rule.pattern, -1).alias("gap"),
        F.regexp_extract_all("text", pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all("text", pattern, F.lit(rule.group)).alias("value"),
    )
    sizes = F.transform(
        texts,
        lambda t: F.struct(
            F.length(t["gap"]).alias("gap"),
            F.coalesce(F.length(t["match"]), F.lit(0)).alias("match"),
            F.coalesce(F.length(t["value"]) >= rule.shortest, F.lit(False)).alias("long_enough"),
        ),
    )

    def add(done: Column, piece: Column) -> Column:
        start = done["at"] + piece["gap"]
        end = start + piece["match"]
        span = F.struct(start.alias("start"), F.lit(number).alias("kind"), end.alias("end"))
        spans = F.when(piece["long_enough"], F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    def all_spans(pieces: Column) -> Column:
        def block(n: Column) -> Column:
            return F.slice(pieces, n * _BLOCK + 1, F.lit(_BLOCK))

        def next_start(starts: Column, n: Column) -> Column:
            end = F.aggregate(block(n), F.element_at(starts, -1), lambda at, piece: at + piece["gap"] + piece["match"])
            return F.concat(starts, F.array(end))

        def block_spans(n: Column, at: Column) -> Column:
            start = F.struct(at.alias("at"), F.expr(_NO_SPANS).alias("spans"))
            return F.coalesce(F.aggregate(block(n), start, add, lambda done: done["spans"]), F.expr(_NO_SPANS))

        blocks = F.sequence(F.lit(0), F.floor((F.size(pieces) - 1) / _BLOCK).cast("int"))
        starts = F.aggregate(blocks, F.array(F.lit(0)), next_start)
        return F.flatten(F.zip_with(blocks, starts, block_spans))

    # As the variable of a function, the pieces are computed once and not for each block.
    return F.get(F.transform(F.array(sizes), all_spans), F.lit(0))


def find_secrets(docs: DataFrame, found: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Rows (doc_id, spans): every match of every rule, by start, then in the order of ``rules``.

    ``found`` are the ``candidates`` of the same documents and rules; it decides which texts are searched.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.join(found.withColumnRenamed("doc_id", "of"), F.col("doc_id").eqNullSafe(F.col("of")), "left")
    spans = []
    for number, rule in enumerate(rules):
        worth = F.col("text").rlike(rule.probe or rule.pattern)
        if trigram_query(rule.pattern):
            worth = F.coalesce(F.array_contains("rules", rule.name), F.lit(False)) & worth
        spans.append(F.when(worth, _spans(rule, number)).otherwise(F.expr(_NO_SPANS)))
    return rows.select("doc_id", F.array_sort(F.concat(*spans)).alias("spans"))


def written(spans: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    names = F.array(*(F.lit(r.name) for r in rules))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
