"""Quality rules learned as a decision list from labelled documents.

Text statistics are Spark expressions. From the statistics of labelled documents, sequential covering grows
one conjunction of thresholds after another: each new threshold is the one that gains most information about
rejected documents, then thresholds that don't hold up on rows set aside are cut from its end. A rule is kept
if it is right almost always there; either way, the rows that it covers are put away. The list is applied as one
ordered conditional expression.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcast.llm import tables

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
FEWEST_WORDS, MOST_REPEATED = 10, 20  # words; percent of words in repeated windows
SAMPLE = 4000  # labelled documents that rules are learned from
CUTS, LONGEST_RULE, MOST_RULES, RIGHT = 24, 3, 12, 0.95
RATES = ["word_length", "symbol_rate", "duplicate_lines", "repeated_words", "distinct_words", "capitals", "line_words"]


def window_hashes(hashes: Column) -> Column:
    """A 64-bit hash for each run of five words, from the words' hashes; null for shorter texts."""
    places = F.sequence(F.lit(1), F.size(hashes) - (WINDOW - 1))
    return F.when(F.size(hashes) >= WINDOW, F.transform(places, lambda i: F.xxhash64(F.slice(hashes, i, WINDOW))))


def numbered(windows: Column) -> Column:
    """Windows with their places, sorted, so that equal ones are neighbours."""
    return F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))


def covered_words(windows: Column) -> Column:
    """How many words stand in windows that occur twice or more, the first occurrence included.

    ``windows`` come from ``numbered``. The places of equal neighbours are sorted again to count each word once.
    """
    before = F.concat(F.array(F.lit(None).cast("struct<w:bigint,i:int>")), windows)
    after = F.slice(windows, F.lit(2), F.size(windows))
    beside = F.arrays_zip(windows.alias("own"), before.alias("before"), after.alias("after"))
    twice = F.filter(beside, lambda x: (x["own"]["w"] == x["before"]["w"]) | (x["own"]["w"] == x["after"]["w"]))
    places = F.sort_array(F.transform(twice, lambda x: x["own"]["i"]))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))

    def add(done: Column, i: Column) -> Column:
        new = i + WINDOW - F.greatest(done["end"], i)
        return F.struct((i + WINDOW).alias("end"), (done["n"] + new).alias("n"))

    return F.aggregate(places, start, add, lambda done: done["n"])


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds counts (``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``) and ``RATES``.

    Words are runs of characters other than ASCII white space. A null or empty text has counts and rates of 0.
    Other columns stay; columns of these names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(body, F.lit(SPACES))
    lines = F.filter(F.split(body, "\n", -1), lambda line: line.rlike(f"[^{SPACES}]"))
    rate = lambda a, b: F.when(b > 0, a / b).otherwise(0.0)
    words, own_lines, capitals, n_lines, distinct, hashes, windows = tables.unused(
        docs, "words", "lines", "capitals_", "n_lines", "distinct", "hashes", "windows"
    )
    staged = docs.withColumns({
        words: F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{SPACES}]+", -1)),
        own_lines: lines,
        "n_symbols": F.length(F.regexp_replace(body, f"[^{SYMBOLS}]+", "")).cast("long"),
        capitals: F.length(F.regexp_replace(body, r"\P{Lu}+", "")).cast("long"),
    })
    staged = staged.withColumns({
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_dup_lines": (F.size(own_lines) - F.size(F.array_distinct(own_lines))).cast("long"),
        n_lines: F.size(own_lines).cast("long"),
        distinct: F.size(F.array_distinct(words)).cast("long"),
        hashes: F.transform(words, lambda w: F.xxhash64(w)),
    }).drop(words, own_lines)
    staged = staged.withColumn(windows, window_hashes(F.col(hashes))).drop(hashes)
    some = F.size(F.array_distinct(windows)) < F.size(windows)
    staged = staged.withColumn(windows, F.when(some, numbered(F.col(windows))))
    staged = staged.withColumn("n_repeat_words", F.coalesce(covered_words(F.col(windows)), F.lit(0)).cast("long"))
    return staged.withColumns({
        "word_length": rate(F.col("word_chars"), F.col("n_words")),
        "symbol_rate": rate(F.col("n_symbols"), F.col("word_chars")),
        "duplicate_lines": rate(F.col("n_dup_lines"), F.col(n_lines)),
        "repeated_words": rate(F.col("n_repeat_words"), F.col("n_words")),
        "distinct_words": rate(F.col(distinct), F.sqrt("n_words")),
        "capitals": rate(F.col(capitals), F.col("word_chars")),
        "line_words": rate(F.col("n_words"), F.col(n_lines)),
    }).drop(windows, n_lines, distinct, capitals)


class Threshold(NamedTuple):
    statistic: str
    above: bool
    value: float

    def holds(self, row: dict[str, float]) -> bool:
        return row[self.statistic] > self.value if self.above else row[self.statistic] <= self.value

    def column(self) -> Column:
        return F.col(self.statistic) > self.value if self.above else F.col(self.statistic) <= self.value


Rule = list[Threshold]


def covers(rule: Rule, row: dict[str, float]) -> bool:
    return all(t.holds(row) for t in rule)


def grow(rows: list[dict], statistics: list[str]) -> Rule:
    """Adds the threshold with the highest information gain until the rule covers only rejected rows."""
    rule: Rule = []
    bad = sum(r["rejected"] for r in rows)
    while len(rule) < LONGEST_RULE and 0 < bad < len(rows):
        best, gain = None, 0.0
        for name in statistics:
            ordered = sorted(rows, key=lambda r: r[name])
            below = bad_below = 0
            step = max(1, len(ordered) // CUTS)
            edges = set(range(step, len(ordered), step)) | {i for i in range(1, len(ordered)) if ordered[i]["rejected"] != ordered[i - 1]["rejected"]}
            for i, row in enumerate(ordered):
                if i in edges and row[name] > ordered[i - 1][name]:
                    value = (row[name] + ordered[i - 1][name]) / 2
                    for above, n, p in ((False, below, bad_below), (True, len(rows) - below, bad - bad_below)):
                        new = p * (math.log2(p / n) - math.log2(bad / len(rows))) if p else 0.0
                        if new > gain + 1e-9:
                            best, gain = Threshold(name, above, value), new
                below, bad_below = below + 1, bad_below + row["rejected"]
        if not best:
            break
        rule.append(best)
        rows = [r for r in rows if best.holds(r)]
        bad = sum(r["rejected"] for r in rows)
    return rule


def worth(rule: Rule, rows: list[dict]) -> tuple[float, int]:
    """Share of rejected rows among those that the rule covers, smoothed, and their number."""
    found = [r["rejected"] for r in rows if covers(rule, r)]
    return (sum(found) + 0.1) / (len(found) + 0.11), sum(found)


def learn_rules(rows: list[dict], statistics: list[str]) -> list[Rule]:
    """Conjunctions that reject documents, in their order. ``rows`` hold the statistics and ``rejected`` (0 or 1).

    Every third row is set aside for pruning. No rows, or only one class, give no rules.
    """
    growing, pruning = [r for i, r in enumerate(rows) if i % 3], rows[::3]
    rules: list[Rule] = []
    for _ in range(MOST_RULES):
        rule = grow(growing, statistics)
        if not rule:
            break
        rule = max((rule[:n] for n in range(len(rule), 0, -1)), key=lambda r: worth(r, pruning)[0])
        right, found = worth(rule, pruning)
        if found and right >= RIGHT and worth(rule, growing)[0] >= RIGHT:
            rules.append(rule)
        growing, pruning = ([r for r in part if not covers(rule, r)] for part in (growing, pruning))
    return rules


def decision(rules: list[Rule]) -> Column:
    """The number of the first rule that holds, from 1, or null."""
    chosen = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules, 1))):
        condition = rule[0].column()
        for threshold in rule[1:]:
            condition = condition & threshold.column()
        chosen = F.when(condition, F.lit(i)).otherwise(chosen)
    return chosen


def labelled_statistics(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> list[dict]:
    """Statistics of at most ``sample`` labelled documents, the same on every run. Null labels and ids are left out."""
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    found = with_statistics(docs.select("doc_id", "text").join(chosen, "doc_id"))
    rows = found.select("doc_id", *RATES, "n_words", (1 - F.col("quality")).alias("rejected")).collect()
    return [r.asDict() for r in sorted(rows, key=lambda r: (hash((r.doc_id, 7)), r.doc_id))]


def apply_rules(docs: DataFrame, rules: list[Rule], text: str = "text") -> DataFrame:
    """Adds the statistics and ``rule``, the number of the rule that rejects the document, or null."""
    return with_statistics(docs, text).withColumn("rule", decision(rules))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document: few words or many repeated ones fail at once, the learned list judges the rest."""
    docs = tables.documents(spark, folder).select("doc_id", "text")
    rules = learn_rules(labelled_statistics(docs, tables.labels(spark, folder)), [*RATES, "n_words"])
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return apply_rules(docs, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("rule").isNull()).alias("kept"),
    )
