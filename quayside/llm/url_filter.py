"""URL filtering by rules and a logistic regression on hashed character n-grams.

Rules on hosts and paths decide where they fit.  Every other URL is scored by
a logistic regression over the character n-grams of its host and path, hashed
into a fixed number of features and trained from a small labelled URL table.
Parsing, features and scores are Spark SQL functions; the model is one short
array of weights inside the expression.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

FEATURES = 2048
NGRAM = 4
#: The regression reads at most so many labelled URLs.
LABELLED_URLS = 5000

#: Rules as (verdict, host and path).  A rule fits its host, all subdomains, and paths that begin with its own.
RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
         ("block", "net/es/"), ("block", "net/fr/")]

#: Invented URLs that a filter should block: gambling, pills, adult pages, link farms and trackers.
BLOCKED_URLS = """
https://casino-royal.example/slots http://best-casino.example/bonus https://play.online-casino.example/win
https://big-win-jackpot.example/spin http://sports-bets.example/odds https://free-bets-now.example/football
https://poker-win.example/tables http://cheap-meds.example/pills https://www.pills-online.example/order
http://discount-pharmacy-pills.example/cheap https://cheap-viagra.example/buy http://diet-pills.example/offer
https://adult-videos.example/hot http://xxx-adult.example/cams https://adult-dating.example/join
http://free-porn-xxx.example/watch https://link-farm.example/seo http://spam-links.example/farm
https://seo-spam.example/backlinks http://content-farm.example/auto https://ads-server.example/banner
http://track-clicks.example/pixel https://ads.click-track.example/redirect http://popup-ads.example/track
https://replica-watches-cheap.example/sale http://payday-loans-fast.example/cash https://free-money-win.example/claim
http://prize-winner.example/claim https://warez-cracks.example/download http://keygen-cracks.example/free
""".split()

#: Invented URLs that a filter should let through.
ALLOWED_URLS = """
https://www.city-library.example/opening-hours https://blog.garden-notes.example/2021/spring http://news.daily-post.example/world
https://university.example/courses/history https://docs.software-project.example/guide/install https://m.weather-report.example/today
https://www.museum.example/exhibitions http://cooking-at-home.example/recipes/bread https://blog.travel-stories.example/norway
https://www.town-council.example/minutes https://science-journal.example/articles/12 http://www.music-school.example/lessons
https://forum.model-trains.example/thread/88 https://m.local-news.example/en/451 http://hospital.example/visitors
https://www.bookshop.example/fiction https://blog.mathematics.example/proofs http://birdwatching.example/species/robin
https://railway.example/timetable https://www.theatre.example/programme http://archive.newspaper.example/1954/06
https://blog.woodwork.example/joints https://chess-club.example/results http://www.primary-school.example/news
https://language-lessons.example/fr/verbs https://astronomy.example/planets/mars http://www.farm-shop-cheese.example/about
https://hiking-trails.example/map https://www.parliament.example/debates http://history-of-art.example/baroque
https://encyclopedia.example/wiki/Thorium https://www.nature-reserve.example/visit http://blog.knitting.example/patterns
https://law-library.example/statutes https://m.football-results.example/table http://www.observatory.example/data
https://recipes.example/es/sopa https://www.station.example/de/fahrplan http://poetry.example/fr/verlaine
https://www.institute.example/en/research.html https://blog.other-things.example/en/77 http://thornton.example/en/12
""".split()


class UrlModel(NamedTuple):
    weights: list[float]
    intercept: float


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL, both empty for a null or one without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, null where none does."""
    rule = verdict = None
    for decides, text in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        name, slash, start = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        rule = F.when(fits, text) if rule is None else rule.when(fits, text)
        verdict = F.when(fits, decides) if verdict is None else verdict.when(fits, decides)
    nothing = F.lit(None).cast("string")
    return (nothing, nothing) if rule is None else (rule, verdict)


def _features(host: Column, path: Column) -> Column:
    """Feature numbers of the character n-grams of host and path, which mark their own ends."""
    def grams(text: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - (NGRAM - 1), F.lit(1))),
                           lambda i: F.pmod(F.xxhash64(text.substr(i, F.lit(NGRAM))), F.lit(FEATURES)).cast("int"))
    return F.concat(grams(F.concat(F.lit("^"), host, F.lit("$"))), grams(F.concat(F.lit("/"), path, F.lit(" "))))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The small labelled table: url, label (1: block)."""
    return spark.createDataFrame([(u, 1.0) for u in BLOCKED_URLS] + [(u, 0.0) for u in ALLOWED_URLS],
                                 "url string, label double")


def train(labelled: DataFrame, regularisation: float = 0.002, steps: int = 300) -> UrlModel:
    """Fit the regression on a small table (url, label 0 or 1) by gradient descent.

    At most ``LABELLED_URLS`` rows are read; rows without a label teach nothing.
    Without labelled rows every URL scores one half.
    """
    host, path = url_parts(F.col("url"))
    grams = F.array_distinct(_features(host, path)).alias("grams")
    rows = [(r["label"], r["grams"]) for r in labelled.where("label IS NOT NULL").select("label", grams)
            .limit(LABELLED_URLS).collect()]
    weights, intercept, rate = [0.0] * FEATURES, 0.0, 0.5
    for _ in range(steps):
        slope, lean = [0.0] * FEATURES, 0.0
        for label, features in rows:
            miss = label - 1 / (1 + math.exp(-intercept - sum(weights[f] for f in features)))
            lean += miss
            for f in features:
                slope[f] += miss
        weights = [w + rate * (g / max(1, len(rows)) - regularisation * w) for w, g in zip(weights, slope)]
        intercept += rate * lean / max(1, len(rows))
    return UrlModel(weights, intercept)


def block_score(host: Column, path: Column, model: UrlModel) -> Column:
    """The probability that a URL should be blocked."""
    weights = F.lit(model.weights)
    total = F.aggregate(F.array_distinct(_features(host, path)), F.lit(model.intercept),
                        lambda total, f: total + F.get(weights, f))
    return 1 / (1 + F.exp(-total))


def judge_urls(pages: DataFrame, model: UrlModel, rules: list[tuple[str, str]] = RULES,
               threshold: float = 0.5) -> DataFrame:
    """Judge ``pages`` (page_id, url): page_id, host, path, rule, verdict, score.

    A null or malformed URL has an empty host and path, fits no rule and gets the
    model's verdict on them.  Rows are judged one by one, so repeats agree.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, decided = rule_for(F.col("host"), F.col("path"), rules)
    scored = parts.select("*", rule.alias("rule"), decided.alias("decided"),
                          block_score(F.col("host"), F.col("path"), model).alias("score"))
    learned = F.when(F.col("score") > threshold, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("decided", learned).alias("verdict"), "score")
