"""Document quality from rules that vote, weighed by expectation-maximisation.

Each rule looks at one property of a text and votes good (1) or poor (-1), or
abstains (0).  Expectation-maximisation estimates from the votes themselves how
often each rule votes which way on good and on poor documents, and how many
documents are good.  A document's quality is the probability of being good given
its votes, so one vote that good documents hardly ever get can outweigh the rest.

Documents vote in one pass over the texts.  What is estimated from are the counts
of the vote patterns, at most 3 to the power of the number of rules however many
documents there are.

A few documents fail outright: those under 20 words, and those of which more than
30 % of the words lie in repeated eight-word windows.  A NULL text has no words.
Only built-in functions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentkit.llm.common import bound, words_of
from incidentkit.session import staged

REPEAT_WINDOW = 8
#: Words among which the different ones are counted.
VARIETY_BLOCK = 500
MIN_WORDS, MAX_REPEAT_PERCENT = 20, 30
#: Estimates stop changing by more than this, or the rounds end.
TOLERANCE, ROUNDS = 0.02, 40
#: First guess of the quality of documents with and without a poor vote.
FIRST_GUESS = (0.1, 0.95)


def _covered(positions: Column) -> Column:
    """Words covered by windows that start at the sorted positions."""
    def step(done: Column, at: Column) -> Column:
        fresh = REPEAT_WINDOW - F.greatest(F.lit(0), done["until"] - at)
        return F.struct((done["words"] + fresh).alias("words"), (at + REPEAT_WINDOW).alias("until"))

    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("until"))
    return F.aggregate(positions, start, step, lambda done: done["words"])


def _repeat_words(words: Column) -> Column:
    """Words inside eight-word windows that the text has twice or more."""
    def count(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = bound(placed, lambda p: F.filter(
            p, lambda x, i: F.coalesce(x["h"] == F.get(p, i - 1)["h"], F.lit(False)) | F.coalesce(x["h"] == F.get(p, i + 1)["h"], F.lit(False))
        ))
        positions = F.sort_array(F.transform(twice, lambda x: x["i"]))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), _covered(positions)).otherwise(0)

    starts = F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1)
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, REPEAT_WINDOW)))
    return F.when(F.size(words) > REPEAT_WINDOW, bound(hashes, count)).otherwise(0)


def _different_words(words: Column) -> Column:
    """Different words of each block, added up, so that long texts measure like short ones."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words), F.lit(1)), F.lit(VARIETY_BLOCK))
    return F.aggregate(starts, F.lit(0), lambda n, at: n + F.size(F.array_distinct(F.slice(words, at, VARIETY_BLOCK))))


def measured(docs: DataFrame) -> DataFrame:
    """Per document, the numbers that the rules look at."""
    def numbers(row: Column) -> Column:
        words, lines, text = row["words"], row["lines"], row["text"]
        joined = F.array_join(words, "")
        return F.struct(
            row["doc_id"].alias("doc_id"),
            F.size(words).cast("long").alias("n_words"),
            F.length(joined).cast("long").alias("word_chars"),
            F.when(text.rlike(r"[#*$%&|<>]"), F.length(text) - F.length(F.translate(text, "#*$%&|<>", "")))
            .otherwise(0).cast("long").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            _repeat_words(words).cast("long").alias("n_repeat_words"),
            F.length(F.regexp_replace(joined, r"\p{L}+", "")).alias("n_not_letters"),
            F.size(lines).alias("n_lines"),
            F.size(F.filter(lines, lambda s: s.rlike(r"[.!?:;\"')]\s*$"))).alias("n_closed_lines"),
            F.size(F.filter(words, lambda w: (F.length(w) > 1) & (F.upper(w) == w) & (F.lower(w) != w))).alias("n_capital_words"),
            _different_words(words).alias("n_different_words"),
        )

    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda s: s.rlike(r"[^\x20\x09-\x0D]"))
    row = F.struct(F.col("doc_id"), text.alias("text"), words_of(F.col("text")).alias("words"), lines.alias("lines"))
    return docs.select(bound(row, numbers).alias("m")).select("m.*")


def _vote(value: Column, poor: Column, good: Column) -> Column:
    return F.when(value.isNull(), 0).when(poor, -1).when(good, 1).otherwise(0)


def rules() -> dict[str, Column]:
    """Each rule's vote, over the columns of ``measured``."""
    n = F.nullif(F.col("n_words"), F.lit(0))
    lines = F.nullif(F.col("n_lines"), F.lit(0))
    length, symbols = F.col("word_chars") / n, F.col("n_symbols") / n
    repeats, copies = F.col("n_repeat_words") / n, F.col("n_dup_lines") / lines
    closed, capitals = F.col("n_closed_lines") / lines, F.col("n_capital_words") / n
    signs = F.col("n_not_letters") / F.nullif(F.col("word_chars"), F.lit(0))
    variety = F.when(F.col("n_words") >= MIN_WORDS, F.col("n_different_words") / n)
    return {
        "word_length": _vote(length, (length < 2.5) | (length > 12), length.between(3, 10)),
        "symbols": _vote(symbols, symbols > 0.2, symbols < 0.05),
        "signs": _vote(signs, signs > 0.1, signs < 0.06),
        "repeats": _vote(repeats, repeats > 0.2, repeats < 0.02),
        "line_copies": _vote(copies, copies > 0.3, copies < 0.1),
        "closed_lines": _vote(closed, closed < 0.3, closed > 0.7),
        "capitals": _vote(capitals, capitals > 0.3, capitals < 0.1),
        "variety": _vote(variety, variety < 0.15, variety > 0.3),
    }


def _log_odds(votes: Column, weights: list[float]) -> Column:
    """Log odds of being good: ``weights`` has the odds before any vote, then -1, 0 and 1 of each rule.

    One array holds them all, so that every round runs the same compiled code.
    """
    table = F.array(*map(F.lit, weights))
    each = F.transform(votes, lambda v, rule: F.get(table, 3 * rule + v + 2))
    return F.aggregate(each, F.get(table, F.lit(0)), lambda total, w: total + w)


def _probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def estimated(votes: DataFrame, rules: int) -> list[float]:
    """What each vote of each rule adds to the log odds of being good; see ``_log_odds``.

    ``votes`` has an array of that name with one vote per rule.  The patterns are few,
    so one task adds them up.
    """
    patterns = staged(votes.groupBy("votes").agg(F.count(F.lit(1)).alias("n"))).coalesce(1)
    p = F.when(F.array_contains("votes", -1), FIRST_GUESS[0]).otherwise(FIRST_GUESS[1])
    weights = [0.0] * (3 * rules + 1)
    for _ in range(ROUNDS):
        cells = (
            patterns.select("n", p.alias("p"), F.posexplode("votes").alias("rule", "vote"))
            .groupBy("rule", "vote").agg(F.sum(F.col("n") * F.col("p")), F.sum(F.col("n") * (1 - F.col("p"))))
            .collect()
        )
        good, poor = (sum(c[side] for c in cells if c["rule"] == 0) for side in (2, 3))
        counts = {3 * rule + vote + 2: (g, b) for rule, vote, g, b in cells}
        new = [math.log((good + 1) / (poor + 1))]
        for at in range(1, 3 * rules + 1):
            g, b = counts.get(at, (0.0, 0.0))
            new.append(math.log((g + 1) / (good + 3) * (poor + 3) / (b + 1)))
        change = max(abs(x - y) for x, y in zip(new, weights))
        weights = new
        p = _probability(_log_odds(F.col("votes"), weights))
        if change < TOLERANCE:
            break
    return weights


def quality_scores(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Per document: the measured numbers, ``base_failed``, ``quality`` and ``kept``."""
    votes = rules()
    numbers = staged(measured(docs).withColumns(votes))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    all_votes = F.array(*votes)
    weights = estimated(numbers.where(~failed).select(all_votes.alias("votes")), len(votes))
    scored = numbers.withColumn("base_failed", failed).withColumn("quality", _probability(_log_odds(all_votes, weights)))
    return scored.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("quality") >= least)).alias("kept"), "quality", *votes,
    )
