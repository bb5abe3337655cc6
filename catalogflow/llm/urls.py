"""Block or allow pages by URL: host and path rules first, a small trained model for the rest."""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.llm import tables

#: Rules as host and path prefix; the longest one that fits a URL decides.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

#: Invented URLs to train on, by verdict.
LABELLED_URLS = {
    "block": """
        https://spam-pages.example/en/12 http://www.link-farm.example/buy-links https://adult-movies.example/videos/9
        https://m.adult-cams.example/live http://xxx-tube.example/en/4.html https://free-porn.example/top
        https://casino-bonus.example/slots http://www.best-casino.example/en/free-spins https://bet-win.example/poker
        http://diet-pills.example/viagra https://pharma-discount.example/no-prescription https://win-prize.example/claim
        http://free-download-crack.example/keygen https://warez-torrent.example/full-crack.zip https://spam-links.example/a
        http://seo-spam.example/backlinks https://blog.content-farm.example/fr/77 https://www.adult-dating.example/en/310.html
        http://payday-loans.example/instant-cash https://crypto-doubler.example/giveaway https://phish-login.example/verify
        https://m.sex-chat.example/girls http://escort-x.example/city https://clickbait-farm.example/you-wont-believe
        https://malware-host.example/setup.exe http://gambling-x.example/en/8 https://nude-pics.example/gallery/5
        http://ads-server.example/banner/3 https://blog.ads-network.example/en/61.html http://click-tracker.example/pixel.gif
        https://sports-bets.example/odds https://www.free-casino.example/es/90 http://m.cheap-meds.example/de/7#top
    """.split(),
    "allow": """
        https://www.library.example/en/12 http://news.example/2021/05/city-council https://blog.gardener.example/fr/77
        https://m.weather.example/forecast?page=2 http://www.museum.example/en/310.html https://docs.python.example/tutorial
        https://university.example/physics/lecture-9 http://recipes.example/bread/sourdough https://shop.books.example/cart
        https://forum.linux.example/thread/8812 http://www.hospital.example/visitors https://maps.example/route/44
        https://blog.thatcher.example/en/323.html https://m.painting.example/de/20 http://www.restoration.example/es/41#top
        https://statistics.example/tables/1999 http://archive.example/letters/page/3 https://school.example/calendar
        https://parliament.example/debates/2019 http://railway.example/timetable https://www.therapist.example/fr/438
        http://blog.stationery.example/en/519 https://encounter.example/en/217?utm_source=feed https://travel.example/lisbon
        https://farmers-market.example/opening-hours http://adults-learning.example/courses https://chess.example/games/7
        http://www.nationalpark.example/en/7702.html https://blog.relationships.example/de/551#top https://m.thistle.example/en/12
        http://theatre.example/fr/903?page=2 https://www.thatch-roofs.example/en/64 https://health.example/es/18?page=2&ref=x
        https://blog.invention.example/en/3307.html http://m.northern-lights.example/fr/29 https://thinkers.example/de/4410?page=2
    """.split(),
}
HASH_BITS = 18
NGRAMS = (3, 4, 5)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z lower-cased) and the path of a URL; both empty without ``://``."""
    at = F.locate("://", F.coalesce(url, F.lit("")))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits the host or a domain above it and starts the path; null without one."""
    fitting = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        fitting.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*fitting) if fitting else F.lit(None).cast("string")


def features(host: str, path: str) -> np.ndarray:
    """Hashed character n-grams of a host and a path, each marked as such."""
    found = set()
    for mark, part in ((b"h", host.encode()), (b"p", path.encode())):
        part = b"^" + part + b"$"
        found.update(mark + part[i : i + n] for n in NGRAMS for i in range(len(part) - n + 1))
    return np.array([zlib.crc32(gram) & ((1 << HASH_BITS) - 1) for gram in found], np.int64)


class UrlModel:
    """Logistic regression on hashed n-grams."""

    def __init__(self, labelled: dict[str, list[str]], rounds: int = 300, rate: float = 2.0, decay: float = 1e-3) -> None:
        split = lambda url: url.partition("://")[2].partition("?")[0].partition("#")[0].partition("/")
        rows, wanted = [], []
        for verdict, urls in labelled.items():
            for url in urls:
                host, slash, path = split(url)
                rows.append(features(host.lower(), slash + path))
                wanted.append(float(verdict == "block"))
        seen = np.unique(np.concatenate(rows))
        matrix = np.zeros((len(rows), len(seen)))
        for row, found in zip(matrix, rows):
            row[np.searchsorted(seen, found)] = 1 / np.sqrt(len(found))
        weights, self.bias, truth = np.zeros(len(seen)), 0.0, np.array(wanted)
        for _ in range(rounds):
            error = 1 / (1 + np.exp(-(matrix @ weights + self.bias))) - truth
            weights -= rate * (matrix.T @ error / len(rows) * 10 + decay * weights)
            self.bias -= rate * float(error.mean())
        self.weights = np.zeros(1 << HASH_BITS, np.float32)
        self.weights[seen] = weights

    def score(self, host: str, path: str) -> float:
        """The probability that a page should be blocked."""
        found = features(host, path)
        return float(1 / (1 + np.exp(-(self.weights[found].sum() / np.sqrt(max(len(found), 1)) + self.bias))))


def judge_urls(
    pages: DataFrame, rules: dict[str, str] | None = None, labelled: dict[str, list[str]] | None = None
) -> DataFrame:
    """The verdict on each row of ``pages`` (page_id, url).

    Returns page_id, host, path, rule (null without one), verdict (the rule's,
    else ``block`` where the model's score is at least 0.5) and score.  A null url
    or one without ``://`` has an empty host and path and no rule, and is allowed.
    """
    rules = RULES if rules is None else rules
    model = UrlModel(LABELLED_URLS if labelled is None else labelled)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, paths = batch.column("host").to_pylist(), batch.column("path").to_pylist()
            scores = [model.score(h, p) if h else 0.0 for h, p in zip(hosts, paths)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=[*batch.schema.names, "score"])

    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    id_type = pages.schema["page_id"].dataType.simpleString()
    scored = parts.mapInArrow(score, f"page_id {id_type}, host string, path string, score double")
    ruled = scored.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])[F.col("rule")] if rules else F.lit(None)
    by_model = F.when(F.col("score") >= 0.5, "block").otherwise("allow")
    return ruled.select("page_id", "host", "path", "rule", F.coalesce(by_rule, by_model).alias("verdict"), "score")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge_urls(tables.pages(spark, tables_dir))
