"""URL filter: a rule list first, then a classifier.

Rules name a host and a path prefix and decide for that host and its
subdomains; the longest rule that fits wins.  All other URLs go to a logistic
regression on hashed character n-grams of host and path, trained here from a
small table of labelled URLs.
"""

from __future__ import annotations

from importlib import resources

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagemart.llm.tables import read_table

#: (host and path prefix, verdict); a rule list is short, as people keep it by hand.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))

NGRAMS = (3, 4, 5)
BUCKETS = 1 << 14


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, or NULL for both."""
    def first(of):
        cases = F.lit(None).cast("string")
        for rule, verdict in sorted(rules, key=lambda r: (len(r[0]), r[0])):
            domain, _, prefix = rule.partition("/")
            fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + prefix)
            cases = F.when(fits, rule if of == "rule" else verdict).otherwise(cases)
        return cases
    return first("rule"), first("verdict")


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The labelled URLs that come with the package: url, label (1: block)."""
    lines = resources.files("usagemart.llm").joinpath("labelled_urls.txt").read_text().splitlines()
    return spark.createDataFrame([(url, float(verdict == "block")) for verdict, url in (line.split(" ", 1) for line in lines)], "url string, label double")


def with_letters(urls: DataFrame) -> DataFrame:
    """Characters of the site's own part of host and path: prefixes like ``www`` and the top-level domain say nothing."""
    site = F.regexp_replace(F.regexp_replace("host", r"^(www|m|blog)\.", ""), r"(\.example)?\.[a-z]+$", "")
    return urls.withColumn("_letters", F.split(F.concat(F.lit("^"), site, F.lit("$"), F.regexp_replace("path", r"\d+", "0")), ""))


def train(labelled: DataFrame) -> PipelineModel:
    """Fit the classifier on (url, label)."""
    data = with_letters(labelled.select("label", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))).coalesce(1)
    stages = [stage for n in NGRAMS for stage in (
        NGram(n=n, inputCol="_letters", outputCol=f"_grams{n}"),
        HashingTF(numFeatures=BUCKETS, binary=True, inputCol=f"_grams{n}", outputCol=f"_features{n}"))]
    return Pipeline(stages=[*stages, VectorAssembler(inputCols=[f"_features{n}" for n in NGRAMS], outputCol="_features"), LogisticRegression(
        featuresCol="_features", labelCol="label", probabilityCol="_probability", rawPredictionCol="_raw", predictionCol="_predicted",
        regParam=0.001, standardization=False, maxIter=50)]).fit(data)


def judge(pages: DataFrame, model: PipelineModel, rules=RULES) -> DataFrame:
    """Verdict for every row's url: a fitting rule's, else the classifier's.

    NULL, and text without ``://``, has an empty host and path, which no rule
    fits.  One row per input row; other columns are not read.
    """
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    scored = model.transform(with_letters(urls)).withColumn("score", vector_to_array("_probability")[1])
    return scored.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, F.when(F.col("score") >= 0.5, "block").otherwise("allow")).alias("verdict"), "score")


def job(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's URL."""
    return judge(read_table(spark, folder, "pages"), train(labelled_urls(spark)))
