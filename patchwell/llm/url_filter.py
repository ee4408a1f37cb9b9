"""Verdicts on page addresses: listed rules first, then a model of how unwanted addresses look.

The model is a logistic regression on hashed character n-grams of host and path, trained from a
small table of labelled addresses. Each of them counts at several places of a host, as a site's own
name or below another's, so that the name tells and not its place.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GRAMS = (3, 4, 5)
FEATURES = 1 << 15

#: Host and path start, and the verdict for addresses below them.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

#: Hosts that a labelled name is put into.
PLACES = ("{}.test", "www.{}.test", "m.{}.test", "{}.sites.test", "www.{}.home.test", "blog.{}.pages.test")

#: Made-up addresses of the kinds that a curator labels first: sales of pills, betting, advertising
#: networks, link farms, adult and pirated content against ordinary sites.
UNWANTED = """
diet-pills.test/order/2 cheap-meds.test/en/31 discount-pills.test/fr/8 pills-shop.test/de/77 cheap-viagra.test/en/5 cheap-cialis.test/en/12
casino-royal.test/en/4 casino-vegas.test/en/117.html win-casino.test/en/35 casino-online.test/fr/8 mega-casino.test/fr/62 casino-jackpot.test/en/830 casino-bonus.test/de/19 live-casino.test/es/7 win-big.test/en/94
pills-for-less.test/buy/viagra buy-pills-online.test/order pharmacy-discount.test/pills/12 no-prescription-meds.test/
bets-today.test/bonus online-casino.test/slots/7 best-betting-odds.test/en/ poker-jackpot.test/spin win-casino-bonus.test/free
ad-clicks.test/click?id=3 ad-server.test/banner/9 track-click.test/pixel popup-ads.test/show adsnetwork.test/track/77
spam-links.test/links seo-link-farm.test/p/4 buy-backlinks.test/cheap spam-blog.test/spam/1 link-spam.test/page
adult-cams.test/live xxx-videos.test/watch/5 hot-porn.test/free sexy-singles.test/chat
free-warez.test/crack cracked-software.test/keygen torrent-movies.test/download/8 malware-download.test/exe
payday-loans.test/apply quick-cash-loans.test/now get-rich-quick.test/join free-gift-cards.test/claim replica-watches.test/shop
buy-viagra.test/en/6 viagra-online.test/fr/14 viagra-pills.test/de/3 generic-viagra.test/en/81 cialis-shop.test/en/7 meds-no-rx.test/es/20 weightloss-pills.test/en/9
sports-bets.test/en/4 bets-bonus.test/en/52 livebets.test/fr/8 betting-tips.test/en/61 bet-now.test/de/5 poker-room.test/en/17 pokerstakes.test/fr/2 free-spins.test/en/33 slots-free.test/es/6 roulette.test/en/90
adserver.test/en/2 ads-network.test/en/15 popads.test/fr/4 ads-exchange.test/de/70 banner-ads.test/en/8 clicktrack.test/en/31 tracker-pixel.test/en/5 ad-tracking.test/fr/19
spam-links.test/en/3 spamsite.test/en/44 link-farm.test/de/6 linkfarm-seo.test/en/12 spam-pages.test/fr/9 backlinks.test/en/27
porn-movies.test/en/5 free-porn.test/de/18 pornsite.test/en/70 porn-pics.test/fr/3 xxx-tube.test/en/11 xxx-live.test/es/2 adult-videos.test/en/36 adult-dating.test/de/4 sex-chat.test/en/8 nude-cams.test/en/29
warez-downloads.test/en/7 keygen-crack.test/en/13 torrents-free.test/fr/5 fast-loans.test/en/66 loans-no-check.test/de/2 replica-bags.test/en/10
""".split()
ORDINARY = """
daily-news.test/en/2021 gardener.test/post/14 weather.test/today library.city.test/books/9 museum.test/visit
docs.project.test/guide/install wiki.history.test/fr/rome university.test/de/courses forum.cycling.test/thread/77 recipes.kitchen.test/soup
thrernd.test/en/144.html onshthen.test/fr/52 erinthat.test/de/961 thandhest.test/es/33/ ounterha.test/en/870
ingerath.test/en/15 sherbleth.test/en/408 lyonther.test/fr/7.html hestrean.test/es/290 tionarles.test/de/66
news.hospital.test/en/3 railway.test/timetable travel.islands.test/en/81 science.journal.test/articles/5 school.test/about
maps.region.test/de/12 theatre.test/programme/4 music.archive.test/en/19 astronomy.test/mars council.test/services
city-bank.test/en/3 insurance.test/de/contact carpenter.test/en/22 butcher.test/fr/6 florist.test/shop/roses bookshop.test/en/190 pottery.test/es/4
chess-club.test/en/12 tennis.test/results/8 swimming.test/en/47 marathon.test/2020 basketball.test/en/5 rowing-club.test/join climbing.test/fr/71
encyclopedia.test/en/oak dictionary.test/en/go translate.test/de/9 times-herald.test/en/540 gazette.test/fr/33 evening-post.test/en/7 tribune.test/es/61
software.test/download developers.test/en/api codehub.test/project/2 linux-users.test/en/18 hardware.test/reviews/6 photos.test/en/300 mail.test/help
dentist.test/en/2 clinic.test/de/hours nursing.test/en/64 pharmacy.test/open vets.test/en/11 parish.test/en/1 charity.test/fr/donate
hotel-lakeside.test/en/rooms camping.test/de/15 airport.test/en/arrivals ferries.test/en/9 bus-lines.test/fr/28 cars.test/en/77 bicycles.test/es/3
cooking.test/en/410 wine-makers.test/fr/5 coffee.test/en/8 cheese.test/de/2 farmers.test/market/4 bees.test/en/36 trees.test/en/59
lawyers.test/en/4 parliament.test/acts/19 tax-office.test/de/forms embassy.test/en/visa police.test/en/advice courts.test/fr/12 statistics.test/en/2019
physics.test/en/87 chemistry.test/de/31 mathematics.test/en/6 geology.test/es/14 philosophy.test/fr/90 kindergarten.test/de/1 teachers.test/en/25
orchestra.test/en/5 cinema.test/fr/tonight painting.test/en/73 poetry.test/en/208 dance.test/es/7 radio.test/live games.test/en/16 toys.test/shop/3
thinghes.test/en/5 ourtheon.test/fr/71 whenters.test/de/8 anderith.test/es/16 stonthle.test/en/902 therming.test/en/38 lastreth.test/fr/240
""".split()


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), upper, upper.lower())


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host_: Column, path_: Column, rules: dict[str, str]) -> Column:
    """The longest rule for the host or a parent domain whose path starts the page's path, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, start = rule.partition("/")
        fits = ((host_ == domain) | host_.endswith("." + domain)) & path_.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _runs(mark: str, text: Column, n: int) -> Column:
    starts = F.when(F.length(text) >= n, F.sequence(F.lit(1), F.length(text) - n + 1))
    runs = F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(n))))
    return F.coalesce(runs, F.array().cast("array<string>"))


def grams(host_: Column, path_: Column) -> Column:
    """Character n-grams of the host without port and last label, and of the path without digits."""
    name = F.concat(F.lit("."), F.regexp_replace(host_, r"(?<=.)\.[^.:]+\.?(:\d*)?$", ""), F.lit("."))
    page = F.translate(path_, "0123456789", "")
    return F.when(host_ == "", F.array().cast("array<string>")).otherwise(
        F.concat(*[_runs(mark, part, n) for mark, part in (("h", name), ("p", page)) for n in GRAMS]))


def train(labelled: DataFrame) -> PipelineModel:
    """Fit the model to a small table ``url, blocked`` (0 or 1)."""
    rows = labelled.select(grams(host(F.col("url")), path(F.col("url"))).alias("grams"),
                           F.col("blocked").cast("double").alias("label"))
    return Pipeline(stages=[
        HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True),
        LogisticRegression(maxIter=40, regParam=0.001)]).fit(rows.coalesce(1))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The table ``url, blocked`` of all labelled addresses at all places."""
    rows = [(f"http://{place.format(name)}/{page}", blocked) for blocked, urls in ((1, UNWANTED), (0, ORDINARY))
            for name, page in (url.split(".test/") for url in urls) for place in PLACES]
    return spark.createDataFrame(rows, "url string, blocked int")


def judge_urls(pages: DataFrame, model: PipelineModel, rules: dict[str, str]) -> DataFrame:
    """``page_id, host, path, rule, verdict, blocked_probability`` for every row of ``pages``.

    A null address, or one without ``://``, has an empty host and path and is left to the model,
    which has nothing against it. ``rules`` is a short list; it becomes part of the plan.
    """
    rows = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    rows = rows.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)) \
        .withColumn("grams", grams(F.col("host"), F.col("path")))
    blocked = F.when(F.size("grams") > 0, vector_to_array("probability")[1]).otherwise(0.0)
    verdict = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()],
                         F.when(F.col("blocked_probability") >= 0.5, "block").otherwise("allow"))
    return model.transform(rows).withColumn("blocked_probability", blocked).select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "blocked_probability")


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's address."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return judge_urls(pages, train(labelled_urls(spark)), RULES)
