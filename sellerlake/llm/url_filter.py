"""Allowing or blocking URLs: explicit rules first, a logistic regression on character n-grams for the rest.

The model reads hashed character n-grams of host and path and is trained from a small labelled table.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.session import run_folder

#: Labelled hosts and paths, made up for training: pages that a corpus should leave out (gambling, medicine and loans by
#: mail, adult pages, link farms, trackers, cracked software, fake prizes) ...
UNWANTED = """
royal-casino.example/slots  casinobonus.example/en/12  mobile-casino.example/spin  www.pokerstrike.example/tables/4
pokerchips.example/de/91  jackpot-city.example/play  megajackpot.example/fr/7  roulette-online.example/live
blackjackking.example/join  bettingtips.example/es/33  www.sportbet.example/odds/today  betmaster.example/en/801
lottery-winner.example/claim  bingo-bonus.example/rooms  slotmachine.example/free-spins  gamble4cash.example/start
cheapmeds.example/order  viagra-shop.example/buy  cialis-discount.example/en/5  www.pillstore.example/no-prescription
pharmacy-discount.example/de/62  weightloss-pills.example/offer  steroids-sale.example/cart  canadian-pills.example/fr/18
miracle-diet.example/trick  hair-growth-cure.example/buy-now  xxxvideos.example/watch/99  porn-tube.example/es/404
adultcams.example/live  sexchat.example/en/77  hot-singles.example/near-you  escort-girls.example/city/3
nude-pics.example/gallery  fetish-dating.example/join  milf-dating.example/de/15  erotic-cams.example/fr/260
payday-loans.example/apply  fastcash.example/en/9  easy-credit-loan.example/now  no-credit-check.example/loan
debt-trick.example/es/48  bitcoin-doubler.example/invest  cryptoprofit.example/signup  forex-robot.example/de/330
get-rich-quick.example/system  earn-money-fast.example/en/21  work-home-cash.example/secret  binary-options.example/trade
replica-watches.example/rolex  fake-handbags.example/fr/84  cheap-jerseys.example/wholesale  discount-outlet.example/sale/70
free-iphone.example/claim  prize-winner.example/en/3  giftcard-free.example/survey  you-won.example/congratulations
clickbait-buzz.example/shocking  buy-backlinks.example/package  link-exchange.example/de/2  seo-links.example/directory
spamblog.example/keyword/81  article-spinner.example/es/610  auto-content.example/generated/5  doorway-pages.example/en/940
adserver.example/banner/1  ads.popunder.example/click  tracker.example/pixel.gif  clicktrack.example/redirect
track.affiliate.example/go/15  adnetwork.example/fr/11  popup-ads.example/show  banner-exchange.example/de/29
crack-download.example/keygen  warez.example/serials  free-movies-torrent.example/hd  nulled-scripts.example/en/66
keygen-crack.example/es/8  torrent-pirate.example/top100  essay-writing-cheap.example/order  buy-followers.example/instant
buy-likes.example/fr/303  cheap-hosting-deal.example/coupon  coupon-spam.example/codes  hack-account.example/tool
"""
#: ... and pages that it should keep. Most hosts are names or everyday words that no filter knows.
WANTED = """
morningpost.example/news/2019  citygazette.example/en/12  www.tribune.example/politics/4  lokalzeitung.example/de/91
lejournal.example/fr/7  eldiario.example/es/33  weatherservice.example/forecast  stateuniversity.example/courses/math
physics.institute.example/papers/8  college-library.example/en/801  openarchive.example/records/17  bibliothek.example/de/62
nationalmuseum.example/visit  historysociety.example/fr/18  botanical-garden.example/plants  zoo.example/es/404
parliament.example/laws/2004  townhall.example/en/77  courts.example/rulings/3  statistics-office.example/de/15
publichealth.example/vaccines  hospital.example/fr/260  doctors-advice.example/sleep  nutrition.example/es/48
pythonguide.example/tutorial  developer-docs.example/en/9  linuxforum.example/thread/70  databases.example/de/330
compilers.example/lecture/5  opensource.example/fr/84  webstandards.example/specification  mathoverview.example/es/610
grandmas-recipes.example/soup  bakingbread.example/en/21  winecellar.example/fr/11  cheese.example/de/29
gardening.example/roses  woodworking.example/joints  knitting.example/en/3  beekeeping.example/es/8
birdwatching.example/owls  hikingtrails.example/alps  cyclingclub.example/de/2  sailing.example/en/940
chessclub.example/openings  football-results.example/season/81  swimming.example/fr/303  athletics.example/en/66
railways.example/timetable  airport.example/arrivals  cityguide.example/es/5  travelnotes.example/lisbon
mountain-huts.example/de/40  oldmaps.example/rivers  geology.example/en/512  oceanography.example/currents
classicalmusic.example/bach  theatre.example/plays  filmreview.example/fr/73  jazzfestival.example/program
poetry.example/sonnets  shortstories.example/en/118  bookreviews.example/de/205  grammar.example/verbs
dictionary.example/es/19  translation.example/fr/640  philosophy.example/kant  religion-studies.example/en/350
primaryschool.example/parents  teachers.example/lessons/6  kindergarten.example/de/77  scholarship.example/apply
electricians.example/wiring  carpentry.example/en/14  farmersmarket.example/apples  veterinary.example/cats
architecture.example/bridges  photography.example/lenses  astronomy.example/moon  chemistry.example/es/27
margaret-hill.example/about  johnwhitfield.example/en/630  schneider-familie.example/de/8  dupontlaurent.example/fr/451
blog.garcia-lopez.example/es/92  olivia.example/diary/3  henderson.example/en/205  petersen.example/de/118
ravenbrook.example/village  oakfield.example/en/47  stonebridge.example/church  westerham.example/fr/36
lindental.example/de/512  valmont.example/fr/29  montalban.example/es/744  greenwater.example/en/6
small-orchard.example/cider  bluelantern.example/en/390  quiet-harbour.example/tides  silverbirch.example/es/61
redcross-volunteers.example/help  fire-brigade.example/safety  charity.example/en/871  neighbours.example/meeting
insurance-law.example/de/14  bank-history.example/fr/550  economics.example/trade  labour-union.example/en/28
"""


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path of a URL; both empty if it is null or has no ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """(rule, verdict) of the longest of the (verdict, host, path) rules that fits, else null.

    A rule fits its host and all subdomains if the path starts with the rule's.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, of_host, of_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == of_host) | host.endswith(f".{of_host}")) & path.startswith(of_path)
        found = F.when(fits, F.struct(F.lit(of_host + of_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in training table: ``host``, ``path`` and ``label`` (1: leave out)."""
    rows = [(*u.partition("/")[::2], label) for text, label in ((UNWANTED, 1.0), (WANTED, 0.0)) for u in text.split()]
    return spark.createDataFrame([(host, f"/{path}", label) for host, path, label in rows], "host string, path string, label double")


def _grams(mark: str, part: Column, n: int) -> Column:
    """All runs of ``n`` characters of ``part``, each behind ``mark``; a shorter part is one."""
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(part) - n + 1))
    return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(part, i, F.lit(n))))


def _features(urls: DataFrame, shortest: int, longest: int, buckets: int) -> DataFrame:
    """Adds ``features``: hashed character n-grams; those of the host's name and of the path have different marks.

    A host's top-level domain and the value of numbers say nothing about a page and are left out.
    """
    name = F.regexp_replace(F.coalesce("host", F.lit("")), r"\.[^.]*$", "")
    path = F.concat(F.lit("/"), F.regexp_replace(F.coalesce("path", F.lit("")), "[0-9]+", "0"))
    marked = urls.withColumn("_parts", F.array(F.concat(F.lit("^"), name, F.lit("$")), path))
    grams = [
        _grams(mark, F.get("_parts", F.lit(at)), n) for at, mark in enumerate("hp") for n in range(shortest, longest + 1)
    ]
    terms = marked.withColumn("_terms", F.concat(*grams)).drop("_parts")
    return HashingTF(numFeatures=buckets, binary=True, inputCol="_terms", outputCol="features").transform(terms).drop("_terms")


class UrlFilter:
    """A logistic regression on hashed n-grams of ``shortest`` to ``longest`` characters."""

    def __init__(self, shortest: int = 3, longest: int = 5, buckets: int = 1 << 16, strength: float = 0.01) -> None:
        self.shape, self.strength = (shortest, longest, buckets), strength
        self.model: LogisticRegressionModel | None = None

    def fit(self, labelled: DataFrame) -> UrlFilter:
        """Learns from ``host``, ``path`` and ``label`` (1: leave out). The table is small and kept in one partition.

        The model is stored and read back: its training summary holds the session, which can't travel to the executors.
        """
        rows = _features(labelled.coalesce(1), *self.shape).select("features", "label")
        path = run_folder(labelled.sparkSession, "url-model")
        LogisticRegression(regParam=self.strength, maxIter=50).fit(rows).save(path)
        self.model = LogisticRegressionModel.load(path)
        return self

    def score(self, urls: DataFrame) -> DataFrame:
        """Adds ``blocked_score``, the probability (0 to 1) that the page should be left out."""
        scored = self.model.transform(_features(urls, *self.shape))
        chance = F.get(vector_to_array("probability"), F.lit(1))
        return scored.withColumn("blocked_score", chance).drop("features", "rawPrediction", "probability", "prediction")


def judge(pages: DataFrame, rules: Sequence[tuple[str, str, str]], model: UrlFilter, threshold: float = 0.5) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and ``blocked_score`` of every page.

    A rule decides where one fits, else the model. Null, empty and malformed URLs have an empty host and path
    and are judged by the model as such. Repeated rows are judged each on its own.
    """
    host, path = split_url(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    scored = model.score(parts).withColumn("_rule", rule_for(F.col("host"), F.col("path"), rules))
    learned = F.when(F.col("blocked_score") >= threshold, "block").otherwise("allow")
    return scored.select(
        "page_id", "host", "path", F.col("_rule.rule").alias("rule"),
        F.coalesce("_rule.verdict", learned).alias("verdict"), "blocked_score",
    )
