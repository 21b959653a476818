"""URL filter: host and path rules, and a logistic regression for the rest.

The model reads hashed character n-grams of the host and the path. It is
trained on a small labelled URL table and applied with DataFrame operations
only, so scoring is one projection over the pages.

A null URL, or one without ``://``, has an empty host and path, fits no rule
and gets the model's verdict on no n-grams, which is ``allow`` for a model whose
intercept is not positive. Repeated URLs get equal verdicts.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm.tables import read

#: (host and path prefix, verdict): a rule holds for its host and all subdomains.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))

FEATURES = 1 << 14
#: Training reads at most this many labelled rows.
MAX_LABELLED = 100_000

#: Names typical of sites to block and of ordinary sites; the labelled table combines them with host and path forms.
BLOCKED_NAMES = (
    "casino-win", "casino", "free-casino", "poker-slots", "bet-now", "free-bets", "sports-bets", "jackpot-win",
    "cheap-pills", "pills-online", "viagra-shop", "cheap-meds", "adult-x", "adult-cams", "xxx-videos", "porn-tube",
    "spam-farm", "link-farm", "seo-spam", "ads-track", "ad-tracker", "click-ads", "track-pixel", "payday-loans",
    "fast-loans", "win-prize", "free-money", "replica-watches", "warez-crack", "torrent-crack",
)
ALLOWED_NAMES = (
    "news", "weather", "library", "university", "history-museum", "city-council", "science", "garden", "recipes",
    "travel", "physics", "poetry", "school", "hospital", "theatre", "bakery", "football-club", "music", "nature",
    "openstreets", "dictionary", "thenation", "another", "anderson", "stationery", "therapy", "ontario", "winter",
    "interior", "heritage", "northern", "tradition", "edition", "thread", "leather", "institute", "adult-education",
    "betterworld", "spinach", "trackandfield",
)


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The small labelled table: every name in several host and path forms."""
    names = spark.createDataFrame([(n, 1.0) for n in BLOCKED_NAMES] + [(n, 0.0) for n in ALLOWED_NAMES],
                                  "name string, label double")
    forms = spark.createDataFrame([
        ("https://www.", ".example.com", "/en/101"), ("http://", ".example.org", "/de/7?page=2"),
        ("https://m.", ".example.com", "/fr/48.html"), ("http://blog.", ".example.net", "/es/9#top"),
        ("https://", ".com", "/"), ("http://www.", ".org", ""), ("https://", ".example.net", "/en/2040/"),
    ], "before string, after string, path string")
    return names.join(F.broadcast(forms)).select(F.concat("before", "name", "after", "path").alias("url"), "label")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A(?:(?!://).)*://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A(?:(?!://).)*://[^/?#]*([^?#]*)", 1)


def _grams(value: Column, mark: str, sizes: tuple[int, ...]) -> Column:
    """Character n-grams, marked with where they come from; ^ and $ stand for the ends."""
    framed = F.concat(F.lit("^"), value, F.lit("$"))
    parts = [F.when(F.length(framed) >= n,
                    F.transform(F.sequence(F.lit(1), F.length(framed) - (n - 1)),
                                lambda i, n=n: F.concat(F.lit(mark), F.substring(framed, i, F.lit(n)))))
             .otherwise(F.array().cast("array<string>")) for n in sizes]
    return F.when(value == "", F.array().cast("array<string>")).otherwise(F.flatten(F.array(*parts)))


def _features(urls: DataFrame) -> DataFrame:
    """Add the hashed n-gram vector of columns host and path."""
    grams = F.array_distinct(F.concat(_grams(F.col("host"), "h:", (3, 4, 5)), _grams(F.col("path"), "p:", (3,))))
    hashing = HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True)
    return hashing.transform(urls.withColumn("grams", grams))


def train(labelled: DataFrame) -> LogisticRegressionModel:
    """Fit on columns url and label; at most MAX_LABELLED rows are read."""
    url = F.col("url")
    rows = labelled.limit(MAX_LABELLED).select(host_of(url).alias("host"), path_of(url).alias("path"), "label")
    return LogisticRegression(regParam=0.01, maxIter=100, standardization=False).fit(_features(rows).coalesce(1))


def rule_for(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits host and path, as a struct of rule and verdict; null if none."""
    fitting = F.coalesce(*[
        F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}"),
               F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")))
        for rule, verdict in sorted(rules, key=lambda r: -len(r[0])) for name, _, start in [rule.partition("/")]
    ])
    return fitting


def judge(urls: DataFrame, model: LogisticRegressionModel, rules=RULES) -> DataFrame:
    """Columns of ``urls`` (with ``url``) kept as struct ``row``, plus host, path, rule, score and verdict."""
    url = F.col("row.url")
    split = urls.select(F.struct("*").alias("row")).withColumns({"host": host_of(url), "path": path_of(url)})
    scored = model.transform(_features(split)).withColumn("score", vector_to_array("probability")[1])
    rule = rule_for(F.col("host"), F.col("path"), rules)
    by_model = F.when(F.col("score") > 0.5, "block").otherwise("allow")
    return scored.select("row", "host", "path", rule["rule"].alias("rule"), "score",
                         F.coalesce(rule["verdict"], by_model).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page."""
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    return judge(pages, train(labelled_urls(spark))).select("row.page_id", "host", "path", "rule", "verdict")
