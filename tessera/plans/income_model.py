"""A model of high income, read as odds per trait."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUMBERS = ["age", "education_num", "capital_gain", "capital_loss", "hours_per_week"]
CATEGORIES = ["workclass", "marital_status", "occupation", "relationship", "race", "sex", "native_country"]
PENALTY = 0.005


def income_model(census: DataFrame) -> DataFrame:
    """How each trait multiplies the odds of earning over 50K, all others staying equal.

    Logistic regression over the rows with a known salary class and no null trait.
    Numbers are standardised, so their odds are per standard deviation; every value of a
    category is an input of its own. The loss is the mean log loss plus ``PENALTY`` times
    the sum of squared weights. Returns (feature, value, odds), with a row "intercept";
    no rows if the input holds only one salary class. Only sums of the gradient and the
    lists of category values reach the driver.
    """
    rows = (census.where(F.col("salary").isin(">50K", "<=50K")).dropna(subset=NUMBERS + CATEGORIES)
            .select((F.col("salary") == ">50K").cast("double").alias("high"), *NUMBERS, *CATEGORIES))
    schema = "feature string, value string, odds double"
    if rows.select("high").distinct().count() < 2:
        return census.sparkSession.createDataFrame([], schema)

    indexed, coded = [f"{c}_index" for c in CATEGORIES], [f"{c}_code" for c in CATEGORIES]
    index = StringIndexer(inputCols=CATEGORIES, outputCols=indexed)
    stages = [VectorAssembler(inputCols=NUMBERS, outputCol="numbers"),
              StandardScaler(inputCol="numbers", outputCol="scaled", withMean=True),
              index, OneHotEncoder(inputCols=indexed, outputCols=coded, dropLast=False),
              VectorAssembler(inputCols=["scaled", *coded], outputCol="features"),
              LogisticRegression(labelCol="high", regParam=2 * PENALTY, standardization=False,
                                 maxIter=1000, tol=1e-10)]
    fitted = Pipeline(stages=stages).fit(rows).stages
    inputs = [(c, "") for c in NUMBERS]
    inputs += [(c, value) for c, values in zip(CATEGORIES, fitted[2].labelsArray) for value in values]
    weights = [*fitted[-1].coefficients.toArray().tolist(), fitted[-1].intercept]
    found = [(*key, weight) for key, weight in zip([*inputs, ("intercept", "")], weights, strict=True)]
    return census.sparkSession.createDataFrame(found, schema).withColumn("odds", F.exp("odds"))
