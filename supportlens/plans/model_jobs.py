"""Predictive jobs: recontact risk of resolving contacts and contact volume.

The risk model learns from resolving contacts of earlier months whether the
merchant came back on the same product within the window. Its features only look
at the contact itself and at contacts before it, so a month can be scored as
soon as its contacts arrive. Category rates are target-encoded from the training
months with Spark aggregates and the classifier is Spark ML's distributed
logistic regression.
"""

from __future__ import annotations

import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlens.config import DEFAULT_MONTH, RECONTACT_WINDOW_DAYS
from supportlens.functions.ratios import is_true
from supportlens.operators.periods import date_lit, month_start, next_month
from supportlens.operators.threads import THREAD_KEYS, thread_days, with_thread_days
from supportlens.plans.common import current_contacts
from supportlens.workspace import checkpoint_root

CATEGORIES = ("interaction_channel", "classification_product", "agent_company", "merchant_country", "mcc_group")

#: Categories with more values than this are joined by a shuffle.
MAX_BROADCAST_RATES = 100_000


def _encoded(train: DataFrame, rows: DataFrame, col: str, prior: float, strength: float = 20.0) -> DataFrame:
    """Attach a smoothed recontact rate of ``col`` learned on ``train``."""
    rates = train.groupBy(col).agg(F.sum("label").alias("_k"), F.count(F.lit(1)).alias("_n"))
    rate = (F.col("_k") + F.lit(prior * strength)) / (F.col("_n") + F.lit(strength))
    rates = rates.select(F.col(col).alias("_key"), rate.alias(f"te_{col}")).checkpoint()
    if rates.count() <= MAX_BROADCAST_RATES:
        rates = F.broadcast(rates)  # or the rows would be shuffled before Spark knows how few rates there are
    joined = rows.join(rates, rows[col].eqNullSafe(rates["_key"]), "left").drop("_key")
    return joined.withColumn(f"te_{col}", F.coalesce(F.col(f"te_{col}"), F.lit(prior)))


def recontact_risk_model(
    spark: SparkSession,
    tables_dir: str,
    month: datetime.date | str = DEFAULT_MONTH,
    window_days: int = RECONTACT_WINDOW_DAYS,
) -> DataFrame:
    """Score each resolving contact of ``month`` with its risk of a recontact
    within ``window_days``, trained on resolving contacts of earlier months."""
    checkpoint_root(spark)
    start = month_start(month)
    # Versions loaded at the same time resolve by the first columns, so both reads see the same threads.
    cols = [*THREAD_KEYS, *[c for c in CATEGORIES if c not in THREAD_KEYS], "is_resolving_interaction", "interaction_handling_time",
            "interaction_response_time"]
    anchors = current_contacts(spark, tables_dir, cols).where(is_true("is_resolving_interaction") & (F.col("created_day") < date_lit(next_month(start))))
    features = with_thread_days(anchors, thread_days(current_contacts(spark, tables_dir, THREAD_KEYS)))
    since_prior, since_merchant = F.datediff("created_day", "prior_day"), F.datediff("created_day", "merchant_prior_day")
    features = features.withColumns(
        {
            "f_prior": F.log1p(F.col("prior_contacts").cast("double")),
            "f_recent": F.coalesce((since_prior <= 7).cast("double"), F.lit(0.0)),
            "f_gap": F.log1p(F.coalesce(since_prior, F.lit(400)).cast("double")),
            "f_m_prior": F.log1p(F.col("merchant_prior_contacts").cast("double")),
            "f_m_gap": F.log1p(F.coalesce(since_merchant, F.lit(400)).cast("double")),
            "f_handling": F.log1p(F.greatest(F.coalesce("interaction_handling_time", F.lit(0.0)), F.lit(0.0))),
            "f_response": F.log1p(F.greatest(F.coalesce("interaction_response_time", F.lit(0.0)), F.lit(0.0))),
            "f_no_merchant": F.col("merchant_code").isNull().cast("double"),
            "f_dom": F.dayofmonth("created_day").cast("double"),
        }
    )
    # Labels need the following contacts, so they are given to training rows only.
    days_to_next = F.when(F.col("interaction_id") < F.col("last_on_day"), 0).otherwise(F.datediff("next_day", "created_day"))
    label = F.coalesce(days_to_next <= window_days, F.lit(False)).cast("double")
    is_train = F.col("created_day") < date_lit(start)
    inputs = ["f_prior", "f_recent", "f_gap", "f_m_prior", "f_m_gap", "f_handling", "f_response", "f_no_merchant",
              "f_dom", *[f"te_{c}" for c in CATEGORIES]]
    table = features.select(
        "interaction_id", "created_day", *CATEGORIES, *[c for c in inputs if c.startswith("f_")], F.when(is_train, label).alias("label")
    ).checkpoint()
    train = table.where(is_train)
    prior = train.agg(F.avg("label")).first()[0] or 0.0
    for col in CATEGORIES:
        table = _encoded(train, table, col, prior)
    table = table.select("interaction_id", "label", is_train.alias("_train"), *inputs).checkpoint()
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=inputs, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=0.01),
        ]
    )
    model = pipeline.fit(table.where("_train"))
    scored = model.transform(table.where(~F.col("_train")))
    return scored.select("interaction_id", vector_to_array("probability")[1].alias("risk"))
