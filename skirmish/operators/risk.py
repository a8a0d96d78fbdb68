"""How likely a newly enrolled participant is to be knocked down.

One example per stay: the entity's baseline hit points, its armor class, its
initiative and the encounter's size right after the enrolment; the label is
whether the stay saw at least one knockdown. Encounters are split into
training and held-out sets by a hash of their id, so no encounter feeds both
sides. A logistic regression (Spark ML, distributed training) scores every
stay.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import KEY

FEATURES = ["hitpoints", "armor_class", "initiative", "encounter_size"]
HELD_OUT_BUCKETS = 5  # one in five encounters is held out


def encounter_size_at_enrolment(stays: DataFrame) -> DataFrame:
    """Participants in the encounter right after each enrolment (itself included)."""
    plus = stays.select("encounter_id", *KEY[1:], "enrol_request_id",
                        F.col("enrol_request_id").alias("at"), F.lit(1).alias("step"))
    minus = (stays.where(F.col("withdraw_request_id").isNotNull())
             .select("encounter_id", F.lit(None).cast("string").alias("kind"),
                     F.lit(None).cast("bigint").alias("entity_id"),
                     F.lit(None).cast("bigint").alias("enrol_request_id"),
                     F.col("withdraw_request_id").alias("at"), F.lit(-1).alias("step")))
    running = Window.partitionBy("encounter_id").orderBy("at").rowsBetween(
        Window.unboundedPreceding, 0)
    return (plus.unionByName(minus)
            .withColumn("encounter_size", F.sum("step").over(running))
            .where(F.col("step") == 1)
            .select(*KEY, "enrol_request_id", "encounter_size"))


def stay_examples(stays: DataFrame, baseline: DataFrame, known: DataFrame,
                  damage: DataFrame) -> DataFrame:
    """Features and label of every stay, with its split."""
    held_out = F.pmod(F.xxhash64("encounter_id"), F.lit(HELD_OUT_BUCKETS)) == 0
    stay = [*KEY, "enrol_request_id"]
    return (stays.select(*stay, "initiative")
            .join(baseline.select(*KEY, "hitpoints"), KEY, "inner")
            .join(known.select(*KEY, "armor_class"), KEY, "inner")
            .join(encounter_size_at_enrolment(stays), stay, "inner")
            .join(damage.select(*stay, "downs"), stay, "inner")
            .select(*stay, *FEATURES,
                    (F.col("downs") > 0).cast("double").alias("knocked_down"),
                    F.when(held_out, F.lit("held_out")).otherwise(F.lit("train")).alias("split")))


def knockout_risk(examples: DataFrame) -> DataFrame:
    """Fit on the training stays and score every stay with a knockdown probability."""
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="raw", handleInvalid="error")
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True)
    model = LogisticRegression(featuresCol="features", labelCol="knocked_down", maxIter=50,
                               regParam=0.01)
    fitted = Pipeline(stages=[assembled, scaled, model]).fit(
        examples.where(F.col("split") == "train"))
    scored = fitted.transform(examples)
    return scored.select(*KEY, "enrol_request_id", *FEATURES, "knocked_down", "split",
                         vector_to_array("probability")[1].alias("risk"))
