"""Quality rules: a decision list learned from labelled documents.

Texts are reduced to a few statistics with Spark SQL functions.  Sequential
covering then grows conjunctions of thresholds that pick out labelled bad
documents, prunes each on documents it was not grown on, and keeps those that
stay precise.  The result reads top to bottom and becomes one ordered Spark
conditional expression.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

from quayside.llm.storage import stored

#: At most so many labelled documents teach the rules, those with the smallest hashed doc_id.
LABELLED_ROWS = 20_000
#: At most so many words, and so many word beginnings, that mark bad documents enter the marker statistics.
MARKER_WORDS = 60
#: Letters in the word beginnings that are compared.
BEGINNINGS = range(4, 9)
#: Standard errors by which a marker's share of a group's bad documents exceeds its share of the good ones.
CERTAIN = 5

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 8

QUANTILES = [i / 100 for i in (*range(1, 10), *range(10, 90, 4), *range(90, 100))]


class Markers(NamedTuple):
    """Whole words that good documents hardly ever have, and word beginnings that are only more frequent in bad ones."""

    words: list[str]
    beginnings: list[str]


class Condition(NamedTuple):
    """``statistic > bound`` if above, else ``statistic <= bound``."""

    statistic: str
    above: bool
    bound: float

    def column(self) -> Column:
        return F.col(self.statistic) > self.bound if self.above else F.col(self.statistic) <= self.bound

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.bound:.4g}"


Rule = tuple[Condition, ...]


def text_statistics(documents: DataFrame, markers: Markers = Markers([], []), carried: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Counts and rates of each text: the ``carried`` columns, the counts, and the columns of ``RATES``.

    Counts are over words between ASCII white space: n_words, word_chars (code
    points in words), n_symbols (``#*$%&|<>``), n_dup_lines (lines with a word
    that equal an earlier line) and n_repeat_words (words that lie in an
    eight-word window found at least twice).  A null text counts as empty; all
    its counts and rates are 0.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    marked = lambda found, after: F.regexp_count(F.lower(text), F.lit(rf"(?<!\p{{L}})(?:{'|'.join(found)}){after}")) if found else F.lit(0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = documents.select(
        *carried,
        F.array_remove(F.split(text, SPACE), "").alias("words"),
        lines.alias("lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        F.regexp_count(text, F.lit("!")).cast("long").alias("n_exclamations"),
        marked(markers.words, r"(?!\p{L})").cast("long").alias("n_markers"),
        marked(markers.beginnings, "").cast("long").alias("n_beginnings"))
    hashed = split.select(
        "*",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes")).drop("words", "lines")
    # Each array below is a column of its own and is read at least twice, so it
    # is computed once a row and not once for each element that a lambda visits.
    windows = F.when(F.size("hashes") >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.size("hashes") - (WINDOW - 1)),
        lambda i: F.xxhash64(F.slice("hashes", i, WINDOW)))).otherwise(F.array().cast("array<bigint>"))
    seen = hashed.select("*", windows.alias("windows")).drop("hashes")
    placed = F.when(F.size(F.array_distinct("windows")) < F.size("windows"),
                    F.sort_array(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i")))))
    ordered = seen.select("*", placed.alias("placed")).drop("windows")
    beside = lambda i: F.get("placed", i)["w"]
    twice = F.filter("placed", lambda e, i: F.coalesce(e["w"] == beside(i - 1), F.lit(False))
                     | F.coalesce(e["w"] == beside(i + 1), F.lit(False)))
    starts = ordered.select("*", F.when(F.size("placed") > 0, F.sort_array(
        F.transform(twice, lambda e: e["i"]))).alias("starts")).drop("placed")
    steps = F.transform("starts", lambda at, i: F.least(
        F.lit(WINDOW), F.coalesce(F.get("starts", i + 1) - at, F.lit(WINDOW))))
    covered = F.when(F.size("starts") > 0, F.aggregate(steps, F.lit(0), lambda a, b: a + b)).otherwise(0)
    counts = [c for c in starts.columns if c.startswith("n_")] + ["word_chars", covered.cast("long").alias("n_repeat_words")]
    # The generator keeps filters on these counts above them; pushed below, they would compute each array anew for every use.
    counted = starts.select(*carried, F.inline(F.array(F.struct(*counts))))
    rate = lambda n, of: F.when(F.col(of) > 0, F.col(n) / F.col(of)).otherwise(0.0)
    return counted.select(
        "*",
        rate("word_chars", "n_words").alias("word_length"),
        rate("n_symbols", "n_words").alias("symbols_per_word"),
        rate("n_dup_lines", "n_lines").alias("repeated_lines"),
        rate("n_repeat_words", "n_words").alias("repeated_words"),
        rate("n_capitals", "word_chars").alias("capitals"),
        rate("n_exclamations", "n_words").alias("exclamations_per_word"),
        rate("n_markers", "n_words").alias("markers_per_word"),
        rate("n_beginnings", "n_words").alias("beginnings_per_word"))


RATES = ["word_length", "symbols_per_word", "repeated_lines", "repeated_words", "capitals",
         "exclamations_per_word", "markers_per_word", "beginnings_per_word"]


def marker_words(labelled: DataFrame, limit: int = MARKER_WORDS) -> Markers:
    """Words and word beginnings that tell bad documents from good ones among similar texts.

    Texts are similar if the same word is the most widespread one in them, which
    mostly is an article or preposition of their language.  A marker needs support
    within such a group, so that languages with few documents have markers too.
    """
    # A whole word is marked by a sign before it, so that forms are strings, which Spark compares by hash.
    forms = lambda word: F.array(F.concat(F.lit("="), word), *[F.substring(word, 1, n) for n in BEGINNINGS])
    words = F.array_distinct(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}]+"))
    known = labelled.select("doc_id", "bad", words.alias("words"))
    single = known.select("doc_id", F.explode("words").alias("word")).where("word <> ''")
    # Most words are rare; only those in a hundredth of the documents can name a group, a few thousand at most.
    spread = (single.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= labelled.count() / 100))
    group = (single.join(F.broadcast(spread), "word").groupBy("doc_id")
             .agg(F.max(F.struct("n", "word"))["word"].alias("group")))
    # A document's distinct forms are built inside its row, so counting them needs no comparison of rows.
    grouped = stored(known.join(group, "doc_id").select("group", "doc_id", "bad", F.array_distinct(F.flatten(F.transform(
        F.filter("words", lambda w: F.char_length(w) >= BEGINNINGS[0]), forms))).alias("forms")), "labelled-forms")
    sizes = (grouped.groupBy("group").agg(F.count_distinct(F.when(F.col("bad") == 1, F.col("doc_id"))).alias("all_bad"),
                                          F.count_distinct(F.when(F.col("bad") == 0, F.col("doc_id"))).alias("all_good")))
    each = lambda bad: grouped.where(F.col("bad") == bad).select("group", F.explode("forms").alias("form"))
    form = ["group", "form"]
    in_bad_ones = stored(each(1).groupBy(*form).agg(F.count(F.lit(1)).alias("b")).where("b >= 5"), "marker-candidates")
    in_good_ones = each(0).join(in_bad_ones, form, "left_semi").groupBy(*form).agg(F.count(F.lit(1)).alias("g"))
    found = (in_bad_ones.join(in_good_ones, form, "left").withColumn("g", F.coalesce("g", F.lit(0)))
             .select("*", F.startswith("form", F.lit("=")).alias("whole"), F.ltrim("form", F.lit("=")).alias("marker"))
             .join(F.broadcast(sizes), "group"))
    in_bad, in_good = F.col("b") / F.col("all_bad"), F.col("g") / F.greatest("all_good", F.lit(1))
    share = (F.col("b") + F.col("g")) / (F.col("all_bad") + F.col("all_good"))
    error = F.sqrt(share * (1 - share) * (1 / F.col("all_bad") + 1 / F.greatest("all_good", F.lit(1))))
    certain = (found.withColumn("lead", in_bad - in_good)
               .where((F.col("lead") > CERTAIN * error)
                      & F.when(F.col("whole"), F.col("b") >= 0.95 * (F.col("b") + F.col("g"))).otherwise(in_bad >= 3 * in_good))
               .groupBy("whole", "marker").agg(F.max("lead").alias("lead")))
    best = lambda whole: sorted(r["marker"] for r in certain.where(F.col("whole") == whole).orderBy(F.desc("lead"), "marker").limit(limit).collect())
    beginnings = best(False)
    # A beginning counts all words that a longer one would.
    return Markers(best(True), [b for b in beginnings if not any(b != a and b.startswith(a) for a in beginnings)])


def labelled_documents(documents: DataFrame, labels: DataFrame, limit: int = LABELLED_ROWS) -> DataFrame:
    """The bounded table that rules are learned from: doc_id, text, bad (1: low quality or toxic)."""
    bad = F.when((F.col("quality") == 0) | (F.col("toxic") == 1), 1).when(F.col("quality") == 1, 0)
    known = (labels.select(F.col("doc_id").alias("labelled_id"), bad.alias("bad"))
             .where("labelled_id IS NOT NULL AND bad IS NOT NULL")
             .orderBy(F.xxhash64("labelled_id"), "labelled_id", "bad").limit(limit))
    return (documents.select("doc_id", "text").join(F.broadcast(known), F.col("doc_id") == F.col("labelled_id"))
            .select("doc_id", "text", "bad"))


def learn_rules(statistics: DataFrame, columns: list[str] = RATES, most_rules: int = 12,
                precision: float = 0.95, least_rows: int = 5) -> list[Rule]:
    """Sequential covering over labelled statistics (doc_id, bad, ``columns``), which must be a bounded table.

    Two thirds of the rows grow a rule: the threshold with the largest gain in
    information joins it until no good row is covered.  The other third prunes it,
    last conditions first, and the rule stays if at least ``precision`` of all rows
    it covers are bad.  Without bad rows the list is empty.
    """
    quantiles = statistics.agg(*[F.percentile_approx(c, QUANTILES, 10_000).alias(c) for c in columns]).first()
    bounds = {c: sorted(set(quantiles[c] or [])) for c in columns}
    level = lambda c: F.expr(f"size(filter(cast(array({', '.join(f'{b!r}D' for b in bounds[c])}) as array<double>), bound -> {c} > bound))")
    rows = (statistics.select(F.pmod(F.xxhash64("doc_id"), F.lit(3)).alias("part"), "bad", *[level(c).alias(c) for c in columns])
            .groupBy("part", "bad", *columns).count().collect())
    table = [(r["part"] == 0, r["bad"], r["count"], [r[c] for c in columns]) for r in rows]

    def holds(levels: list[int], tests: list[tuple[int, bool, int]]) -> bool:
        return all((levels[f] > k) == above for f, above, k in tests)

    def covered(data, tests) -> tuple[int, int]:
        bad = good = 0
        for _, is_bad, n, levels in data:
            if holds(levels, tests):
                bad, good = bad + n * is_bad, good + n * (1 - is_bad)
        return bad, good

    def grow(data) -> list[tuple[int, bool, int]]:
        tests: list[tuple[int, bool, int]] = []
        while len(tests) < 4:
            inside = [row for row in data if holds(row[3], tests)]
            bad, good = covered(inside, [])
            if not bad or not good:
                break
            before, best = math.log2(bad / (bad + good)), (0.0, None)
            for f, column in enumerate(columns):
                counts = [[0, 0] for _ in range(len(bounds[column]) + 1)]
                for _, is_bad, n, levels in inside:
                    counts[levels[f]][is_bad] += n
                low = [0, 0]
                for k in range(len(bounds[column])):
                    low = [low[0] + counts[k][0], low[1] + counts[k][1]]
                    for above, g, b in ((False, *low), (True, good - low[0], bad - low[1])):
                        if b:
                            best = max(best, (b * (math.log2(b / (b + g)) - before), (f, above, k)), key=lambda x: x[0])
            if best[1] is None:
                break
            tests.append(best[1])
        return tests

    rules: list[Rule] = []
    while len(rules) < most_rules:
        tests = grow([row for row in table if not row[0]])
        if not tests:
            break
        held_out = [row for row in table if row[0]]

        def worth(length: int) -> tuple[float, int]:
            bad, good = covered(held_out, tests[:length])
            return (bad - good) / max(1, bad + good), -length

        tests = tests[: max(range(1, len(tests) + 1), key=worth)]
        bad, good = covered(table, tests)
        if bad < least_rows or bad < precision * (bad + good):
            break
        rules.append(tuple(Condition(columns[f], above, bounds[columns[f]][k]) for f, above, k in tests))
        table = [row for row in table if not holds(row[3], tests)]
    return rules


def decision(rules: list[Rule]) -> Column:
    """The number of the first rule that a row meets, from 1; null if it meets none."""
    chain = None
    for i, rule in enumerate(rules, 1):
        test = rule[0].column()
        for condition in rule[1:]:
            test &= condition.column()
        chain = F.when(test, i) if chain is None else chain.when(test, i)
    return F.lit(None).cast("int") if chain is None else chain


def _learn(documents: DataFrame, labels: DataFrame) -> tuple[Markers, list[Rule]]:
    """Marker words and rules from the labelled part of ``documents``."""
    labelled = stored(labelled_documents(documents, labels), "labelled-texts")
    markers = marker_words(labelled)
    lessons = text_statistics(labelled, markers, ("doc_id", "bad")).select("doc_id", "bad", *RATES)
    return markers, learn_rules(stored(lessons, "labelled-statistics"))


def judge(documents: DataFrame, labels: DataFrame, carried: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Judge every document: its statistics, base_failed, rule (the one that rejects it) and kept.

    ``labels`` (doc_id, quality, toxic) teaches the rules.  A text of fewer than
    20 words, a null one included, or with over 30 % of its words in repeated
    windows fails at once.  Each input row gives one row, repeated rows too.
    """
    markers, rules = _learn(documents.select("doc_id", "text"), labels)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (text_statistics(documents, markers, carried)
            .withColumn("base_failed", failed)
            .withColumn("rule", decision(rules))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that ``judge`` keeps, with all their columns."""
    whole = documents.select("doc_id", "text", F.struct(*documents.columns).alias("document"))
    return judge(whole, labels, ("document",)).where("kept").select("document.*")
