"""The risk model, measured on encounters it has not seen."""

from __future__ import annotations

import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator

from skirmish import jobs


def test_knockout_risk_beats_chance_on_held_out_encounters(spark, data_root):
    scored = jobs.knockout_risk_model(spark, os.path.join(data_root, "sf0.01")).cache()
    held = scored.where("split = 'held_out'")
    assert held.count() > 100
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk",
                                        labelCol="knocked_down").evaluate(held)
    assert auc > 0.6
    assert scored.where("risk < 0 or risk > 1").count() == 0
