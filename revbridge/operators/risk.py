"""Learning which won deals are likely to be billed wrongly or not at all.

Labels come from the reconciliation: a won deal is a miss when billing never
picked it up or bills a wrong amount or term.  Features describe the deal and
its account only as the CRM knows them before billing: segment, region, deal
type, term, contract value and close month.  An MLlib pipeline (one-hot
encoding and a logistic regression) is trained on all reconciled won deals and
scores the open ones; training and scoring are distributed MLlib jobs.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MISS_STATUSES = ["Missing Subscription", "MRR Mismatch", "Term Mismatch"]
CATEGORICAL = ["segment", "region", "opportunity_type"]
NUMERIC = ["contract_term_months", "log_contract_value", "close_month_of_year", "is_multi_year"]


def deal_features(opportunities: DataFrame, accounts: DataFrame) -> DataFrame:
    """One feature row per staged deal (account attributes from its first account row)."""
    dims = accounts.groupBy("account_id").agg(
        F.min(F.struct("segment", "region")).alias("d")
    ).select(F.col("account_id").alias("crm_account_id"), F.col("d.segment").alias("segment"),
             F.col("d.region").alias("region"))
    value = F.coalesce(F.col("total_contract_value").cast("double"), F.lit(0.0))
    return opportunities.join(dims, "crm_account_id", "left").select(
        "opportunity_id",
        "crm_account_id",
        "stage_name",
        "close_date",
        *[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in CATEGORICAL],
        F.coalesce(F.col("contract_term_months"), F.lit(0)).cast("double").alias("contract_term_months"),
        F.log1p(F.greatest(value, F.lit(0.0))).alias("log_contract_value"),
        F.coalesce(F.month("close_date"), F.lit(0)).cast("double").alias("close_month_of_year"),
        F.coalesce(F.col("is_multi_year_contract"), F.lit(False)).cast("double").alias("is_multi_year"),
    )


def labelled_deals(fact: DataFrame, features: DataFrame) -> DataFrame:
    """Won deals with label 1 when any of their reconciliation rows is a miss."""
    labels = (
        fact.where(F.col("is_won"))
        .groupBy("opportunity_id")
        .agg(F.max(F.col("reconciliation_status").isin(MISS_STATUSES).cast("double")).alias("label"))
    )
    return features.join(labels, "opportunity_id")


def build_pipeline(reg_param: float = 0.01, max_iter: int = 50) -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    enc = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter)
    return Pipeline(stages=[*idx, enc, vec, lr])


def train(labelled: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    """Fit the pipeline.  The training set is persisted (memory, spilling to
    disk) for the several passes the fit makes, then released."""
    data = labelled.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return build_pipeline(reg_param).fit(data)
    finally:
        data.unpersist()


def score(model: PipelineModel, deals: DataFrame) -> DataFrame:
    """Probability of a miss for each deal."""
    scored = model.transform(deals)
    return scored.select(
        "opportunity_id",
        "crm_account_id",
        "stage_name",
        "close_date",
        "segment",
        "region",
        "opportunity_type",
        vector_to_array(F.col("probability"))[1].alias("risk_score"),
    )
