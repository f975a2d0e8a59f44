"""Learned jobs over current listings: a price model and a brand-from-title classifier.

Both are Spark ML pipelines, trained and applied as distributed jobs; the fitted
pipeline is saved to the shared folder so it can be reloaded to score new feeds.
The held-out split is fixed by ``line_id`` modulo 5, so the same input always
gives the same model and the same predictions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    HashingTF, IndexToString, OneHotEncoder, RegexTokenizer, SQLTransformer,
    StringIndexer, VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.plans.feed import current
from listingflow.session import new_path

CATEGORICAL = ("make", "model", "fuel", "transmission", "trim_class", "body_style", "city")
MISSING = "(missing)"


def held_out(line_id="line_id", folds: int = 5):
    """True for rows kept out of training: ``line_id`` modulo ``folds`` is 0."""
    return F.pmod(F.col(line_id), F.lit(folds)) == 0


def price_pipeline() -> Pipeline:
    """Log-price regression on one-hot categories, year in use and log mileage."""
    idx = [StringIndexer(inputCols=list(CATEGORICAL),
                         outputCols=[f"{c}_i" for c in CATEGORICAL], handleInvalid="keep")]
    ohe = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL],
                        outputCols=[f"{c}_v" for c in CATEGORICAL], handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_v" for c in CATEGORICAL] + ["age", "log_km"],
                          outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="log_price",
                          predictionCol="log_pred", regParam=0.01, elasticNetParam=0.0,
                          solver="l-bfgs")
    return Pipeline(stages=[*idx, ohe, vec, lr])


def _price_rows(df: DataFrame) -> DataFrame:
    rows = df.filter(F.col("price").isNotNull()
                     & F.col("make").isNotNull() & F.col("model").isNotNull()
                     & F.col("used_since").isNotNull() & F.col("km").isNotNull())
    return rows.select(
        "link", "line_id", "price",
        *[F.coalesce(F.col(c), F.lit(MISSING)).alias(c) for c in CATEGORICAL],
        F.col("used_since").cast("double").alias("age"),
        F.log1p(F.col("km").cast("double")).alias("log_km"),
        F.log(F.col("price").cast("double")).alias("log_price"))


def fit_price_model(listings: DataFrame):
    """(fitted pipeline, held-out rows) from typed current listings."""
    rows = _price_rows(listings)
    train = rows.filter(~held_out() & (F.col("price") > 0))
    return price_pipeline().fit(train), rows.filter(held_out())


def price_model(spark: SparkSession, data_dir: str, save_to: str | None = None) -> DataFrame:
    """Predicted price of every held-out current listing, from a model fit on the rest.

    The model is saved to ``save_to``, by default a new folder."""
    model, test = fit_price_model(current(spark, data_dir))
    model.write().save(save_to or new_path(spark, "price_model"))
    scored = model.transform(test)
    return scored.select("link", "price", F.exp("log_pred").alias("predicted"))


def title_pipeline() -> Pipeline:
    """Multinomial naive Bayes over the title's words; label = the brand as written.

    The first word also counts as a token of its own, since titles lead with the brand.
    Words are hashed, so none is left out however many there are.
    """
    first_word = SQLTransformer(statement=(
        "SELECT *, concat(array(concat('^', coalesce(try_element_at(words, 1), ''))), words)"
        " AS tokens FROM __THIS__"))
    return Pipeline(stages=[
        RegexTokenizer(inputCol="title", outputCol="words", pattern=r"(?U)\W+", toLowercase=True),
        first_word,
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << 16),
        StringIndexer(inputCol="make", outputCol="label", handleInvalid="keep"),
        NaiveBayes(featuresCol="tf", labelCol="label", modelType="multinomial", smoothing=0.1),
    ])


def make_from_title(spark: SparkSession, data_dir: str, save_to: str | None = None) -> DataFrame:
    """Predicted brand of every current listing with a title, trained on known brands.

    The model is saved to ``save_to``, by default a new folder."""
    rows = current(spark, data_dir).filter(F.col("title").isNotNull()).select(
        "link", "make", "title",
        (F.col("make").isNotNull() & held_out()).alias("held_out"))
    train = rows.filter(F.col("make").isNotNull() & ~F.col("held_out"))
    model = title_pipeline().fit(train)
    model.write().save(save_to or new_path(spark, "make_model"))
    labels = model.stages[3].labels
    to_make = IndexToString(inputCol="prediction", outputCol="predicted_make", labels=labels)
    scored = to_make.transform(model.transform(rows))
    return scored.select("link", "make", "held_out", "predicted_make")
