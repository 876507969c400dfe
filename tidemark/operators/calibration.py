"""Turn scores into probabilities that hold on average, by isotonic regression over bins of scores.

A model may rank rows well and still be far off with its probabilities, above all for rare events. Scored rows with a
known outcome are put into bins of equal size; the rates of the bins, made to rise with the score, are the
probabilities. Bins keep the regression small however many rows there are, and keep single lucky rows from making a step.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 40
#: Every bin counts this many more rows at the overall rate, so small tables give cautious probabilities.
PRIOR_ROWS = 5


def rate_by_score(scored: DataFrame, score: str, outcome: str, bins: int = BINS) -> DataFrame:
    """Mean ``score``, ``rate`` of the outcome and number of rows ``n`` of each bin."""
    shares = [k / bins for k in range(1, bins)]
    known = scored.agg(F.percentile_approx(score, shares, 10_000).alias("cuts"), F.avg(outcome).alias("overall")).first()
    cuts = F.array(*[F.lit(cut) for cut in sorted(set(known["cuts"]))])
    within = F.size(F.filter(cuts, lambda cut: cut < F.col(score)))
    return scored.groupBy(within.alias("bin")).agg(
        F.avg(score).alias("score"), F.count(F.lit(1)).cast("double").alias("n"),
        ((F.sum(outcome) + PRIOR_ROWS * known["overall"]) / (F.count(F.lit(1)) + PRIOR_ROWS)).alias("rate"))


def calibration(scored: DataFrame, score: str, outcome: str, output: str, bins: int = BINS) -> IsotonicRegressionModel:
    """A model that adds the probability ``output`` to rows with ``score``. ``scored`` must not be empty."""
    regression = IsotonicRegression(featuresCol="score", labelCol="rate", weightCol="n", predictionCol=output)
    return regression.fit(rate_by_score(scored, score, outcome, bins)).setFeaturesCol(score)
