"""Conversations from messages that quote each other.

Mail and forum replies repeat what they answer, marked by ">" at the start of
a line, once for each level. A run of lines of one level between empty lines is
a passage. Passages are compared by a hash of their words, so line breaks and
case don't matter. A message answers the earlier message of its thread that
first wrote a passage it quotes at the first level; of several, the latest.
A quote that is no whole passage of an earlier message, such as one sentence,
belongs to the first message with a passage that holds these words in a row.

From those links follows how deep in the conversation a message stands. Its
text is what it says itself, without quotes. Messages without id or thread are
left out, as nothing can be linked to them; of rows sharing an id one counts.
A message whose quotes match nothing starts a conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestats.sources.tables import TableStore

_MARKS = r"^(?:[ \t]*>)+"
# Signs, and letters of scripts that are written without spaces, count as words of their own.
_SINGLE = r"[^\p{L}\p{M}\p{N}\s]|[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]"
# Parts of passages are looked up by their first 8, 4, 2 or 1 words, as many as they have.
_RUNS = ("run_8", "run_4", "run_2", "run_1")


def _passages(text: Column) -> Column:
    """The passages of a text in order, as structs of level and text."""

    def read(line: Column) -> Column:
        marks = F.regexp_extract(line, _MARKS, 0)
        said = F.regexp_replace(F.regexp_replace(line, _MARKS, ""), r"^ |\r$", "")
        return F.struct(F.length(F.regexp_replace(marks, "[^>]", "")).alias("level"), said.alias("said"))

    def write(line: Column, before: Column) -> Column:
        """Lines of a passage are never empty, so an empty line can stand between passages."""
        goes_on = (line["level"] == before["level"]) & (F.trim(before["said"]) != "")
        start = F.when(goes_on, "\n").otherwise(F.concat(F.lit("\n\n"), line["level"].cast("string"), F.lit(":")))
        return F.when(F.trim(line["said"]) != "", F.concat(start, line["said"]))

    lines = F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), read)
    first = F.array(F.struct(F.lit(-1).alias("level"), F.lit("").alias("said")))
    passages = F.split(F.array_join(F.zip_with(lines, F.concat(first, lines), write), ""), "\n\n")
    return F.transform(
        F.filter(passages, lambda p: p != ""),
        lambda p: F.struct(F.substring_index(p, ":", 1).cast("int").alias("level"), F.substr(p, F.instr(p, ":") + 1).alias("said")),
    )


def _fingerprint(said: Column) -> Column:
    return F.xxhash64(F.lower(F.trim(F.regexp_replace(said, r"\s+", " "))))


def _words(said: Column) -> Column:
    return F.split(F.trim(F.regexp_replace(F.regexp_replace(F.lower(said), _SINGLE, " $0 "), r"\s+", " ")), " ")


def _with_runs(rows: DataFrame, said: str) -> DataFrame:
    """``rows`` with the hashes of all runs of 1, 2, 4 and 8 words of the column ``said``, each from two of half the length."""
    rows = rows.withColumn("run_1", F.transform(said, lambda w: F.xxhash64(w)))
    for half in (1, 2, 4):
        runs = F.col(f"run_{half}")
        later = F.slice(runs, half + 1, F.size(runs))
        both = F.zip_with(runs, later, lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)))
        rows = rows.withColumn(f"run_{2 * half}", F.array_compact(both))
    return rows


def _parts_of_passages(quotes: DataFrame, read: DataFrame) -> DataFrame:
    """Rows (thread, print, origin): who first wrote a passage that holds the words of a quote.

    ``quotes`` has thread, message_id and print. Each different quote and
    passage of a thread is compared once, and only if the first words of the
    quote stand in the passage.
    """
    said = read.select("thread", "message_id", "sent", F.explode("passages").alias("p"))
    said = said.select("thread", "message_id", "sent", "p.level", "p.said", _fingerprint(F.col("p.said")).alias("print"))
    asked = said.where("level = 1").join(quotes, ["thread", "message_id", "print"], "left_semi").groupBy("thread", "print")
    asked = asked.agg(_words(F.min("said")).alias("quoted"))
    first = F.coalesce(*(F.get(runs, F.lit(0)) for runs in _RUNS))
    asked = _with_runs(asked, "quoted").select("thread", "print", "quoted", first.alias("run"))

    passages = said.where("level = 0").join(quotes.select("thread").distinct(), "thread", "left_semi").groupBy("thread", F.col("print").alias("passage"))
    passages = passages.agg(F.min(F.struct("sent", "message_id")).alias("origin"), _words(F.min("said")).alias("written"))

    # The texts join again only where a run agrees.
    near = _with_runs(passages, "written").select("thread", "passage", F.explode(F.array_distinct(F.concat(*_RUNS))).alias("run"))
    near = near.join(asked.select("thread", "run", "print"), ["thread", "run"]).select("thread", "passage", "print")
    both = near.join(asked.select("thread", "print", "quoted"), ["thread", "print"]).join(passages, ["thread", "passage"])
    inside = F.contains(F.concat(F.lit(" "), F.array_join("written", " "), F.lit(" ")), F.concat(F.lit(" "), F.array_join("quoted", " "), F.lit(" ")))
    return both.where(inside).groupBy("thread", "print").agg(F.min("origin").alias("origin"))


def conversations(messages: DataFrame, store: TableStore) -> DataFrame:
    """Rows (thread, first_id, depth, message_id, reply_to, role, text) from ``messages``.

    ``messages`` has thread, message_id, sent (anything that grows with time),
    role and text. ``first_id`` names the conversation by its first message;
    ordered by depth and id, its messages stand in reply order.
    """
    known = messages.where("thread is not null and message_id is not null").groupBy("thread", "message_id")
    one = known.agg(F.min(F.struct("sent", "role", "text")).alias("m")).select("thread", "message_id", "m.*")
    read = store.materialize(one.select("thread", "message_id", "sent", "role", _passages(F.col("text")).alias("passages")), "read")

    parts = read.select("thread", "message_id", "sent", F.explode("passages").alias("p"))
    parts = parts.select("thread", "message_id", "sent", "p.level", _fingerprint(F.col("p.said")).alias("print"))
    # One first author for each passage: a passage that everybody writes joins each quote once.
    written = parts.where("level = 0").groupBy("thread", "print").agg(F.min(F.struct("sent", "message_id")).alias("origin"))
    earlier = F.when(F.col("origin.sent") < F.col("sent"), F.col("origin")).alias("origin")
    quotes = parts.where("level = 1").join(written, ["thread", "print"], "left")
    quotes = store.materialize(quotes.select("thread", "message_id", "sent", "print", earlier), "quotes")
    unknown = quotes.where("origin is null").drop("origin")
    quotes = quotes.where("origin is not null")
    if not unknown.isEmpty():
        partly = unknown.join(_parts_of_passages(unknown, read), ["thread", "print"])
        quotes = quotes.unionByName(partly.select("thread", "message_id", "sent", "print", earlier).where("origin is not null"))
    answers = quotes.groupBy("thread", "message_id").agg(F.max("origin").getField("message_id").alias("reply_to"))

    # Each round doubles how far up a message knows its chain; origins are earlier, so there are no circles.
    # Messages that know their first message only serve the others from then on.
    up = read.select("thread", "message_id").join(answers, ["thread", "message_id"], "left")
    first = F.isnull("reply_to")
    up = up.select("thread", "message_id", "reply_to", F.coalesce("reply_to", "message_id").alias("top"), F.when(first, 0).otherwise(1).alias("depth"), first.alias("done"))
    step = 0
    while True:
        up = store.materialize(up, f"chains_{step}")
        step += 1
        if up.where("not done").isEmpty():
            break
        above = up.select("thread", F.col("message_id").alias("top"), F.col("top").alias("higher"), F.col("depth").alias("more"), F.col("done").alias("ends"))
        moved = up.where("not done").join(above, ["thread", "top"])
        moved = moved.select("thread", "message_id", "reply_to", F.col("higher").alias("top"), (F.col("depth") + F.col("more")).alias("depth"), F.col("ends").alias("done"))
        up = up.where("done").union(moved)

    own = F.array_join(F.transform(F.filter("passages", lambda p: p["level"] == 0), lambda p: p["said"]), "\n\n")
    said = read.select("thread", "message_id", "role", own.alias("text"))
    return up.join(said, ["thread", "message_id"]).select("thread", F.col("top").alias("first_id"), "depth", "message_id", "reply_to", "role", "text")
