"""Damaged records of a made-up replica are found, and nothing else."""

from skirmish.llm.fixity import damaged_records


def test_damage_is_located(spark):
    schema = "at bigint, node string"
    rows = [(i, f"r{i}") for i in range(300)] + [(7, "again"), (None, None), (10**6, None)]
    ours = spark.createDataFrame(rows, schema)
    damaged = [(i, "x" if i == 40 else t) for i, t in rows if i != 299] + [(500, "new")]
    found = damaged_records(ours, spark.createDataFrame(damaged, schema), "at")
    assert {tuple(r) for r in found.collect()} == {(40, "changed"), (299, "missing"), (500, "extra")}
    assert damaged_records(ours, ours, "at").count() == damaged_records(ours.limit(0), ours.limit(0), "at").count() == 0
