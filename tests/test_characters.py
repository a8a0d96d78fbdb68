"""Character names across encounters, and moves within turn orders, against plain versions."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skirmish import jobs
from skirmish.functions.names import name_key_text
from skirmish.operators import characters
from skirmish.operators.characters import companions, similar_characters
from skirmish.operators.turns import order_moves


def listed(df) -> list[dict]:
    return df.toArrow().to_pylist()


def expected_groups(rows: list[tuple[int, str]]) -> set[tuple]:
    encounters = defaultdict(set)
    for encounter, name in rows:
        if name_key_text(name):
            encounters[name_key_text(name)].add(encounter)
    pieces = {n: {f" {n} "[i:i + 3] for i in range(len(n))} for n in encounters}
    near = defaultdict(set)
    for a, b in combinations(sorted(pieces), 2):
        if 4 * len(pieces[a] & pieces[b]) >= 3 * len(pieces[a] | pieces[b]):
            near[a].add(b)
            near[b].add(a)
    out = set()
    for name in near:
        group, todo = {name}, [name]
        while todo:
            new = near[todo.pop()] - group
            group |= new
            todo += new
        out.add((name, min(group), len(near[name]), len(encounters[name])))
    return out


def test_similar_names(spark):
    """Made-up names: random ones, a long chain of small changes and the limit itself."""
    rng = random.Random(6)
    names = ["".join(rng.choices("ab é", k=rng.randint(1, 9))) for _ in range(150)] + [None, "", " ", "gapa", "gapapa"]
    chain = "abcdefghijklmnopqrstuvwxyz"
    names += [chain[i:] + chain[:i].upper() + "!" * i for i in range(20)]
    rows = [(rng.randint(1, 9), name) for name in names for _ in range(rng.randint(1, 3))]
    roster = spark.createDataFrame([(e, "character", n) for e, n in rows] + [(1, "creature", "gapa1")],
                                   "encounter_id long, kind string, name string")
    got = [tuple(r) for r in similar_characters(roster).collect()]
    assert set(got) == expected_groups(rows) and len(got) == len(set(got)) > 20
    assert similar_characters(roster.limit(0)).count() == 0


def test_many_names_with_the_same_pieces(spark, monkeypatch):
    """Made-up names of a few words each: all similar pairs are found, and no comparison takes in all names at once."""
    monkeypatch.setattr(characters, "BLOCK", 20)
    rng = random.Random(8)
    names = {" ".join(rng.choices(["salt", "gate", "lantern", "keeper", "seven"], k=rng.randint(3, 12))) for _ in range(150)}
    rows = [(n, name) for n, name in enumerate(sorted(names))]
    roster = spark.createDataFrame([(e, "character", n) for e, n in rows], "encounter_id long, kind string, name string")
    assert {tuple(r) for r in similar_characters(roster).collect()} == expected_groups(rows)
    monkeypatch.setattr(characters, "_similar_in_block", lambda key, table: pa.table(
        {"item": [str(table.num_rows)], "other": [""]}))
    most = max(int(r["item"]) for r in characters.similar_names(
        roster.select(F.col("name").alias("name_key"))).where("item <> ''").collect())
    assert most < 100


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_names_and_careers_of_stored_encounters(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    m = jobs._model(spark, data_dir)
    rows = [(r["encounter_id"], r["name"]) for r in listed(m.roster) if r["kind"] == "character"]
    assert {tuple(r) for r in jobs.similar_characters(spark, data_dir).collect()} == expected_groups(rows)
    names = {(r["encounter_id"], r["entity_id"]): name_key_text(r["name"]) for r in listed(m.known)
             if r["kind"] == "character"}
    careers = defaultdict(lambda: defaultdict(lambda: [0] * 5))
    for r in listed(jobs.participant_report(spark, data_dir)):
        name = names.get((r["encounter_id"], r["entity_id"])) if r["kind"] == "character" else None
        if name:
            sums = careers[name][r["encounter_id"]]
            for i, c in enumerate(["turns", "turn_damage", "turn_knockouts", "damage_taken", "times_down"]):
                sums[i] += r[c]
    expected = set()
    for name, encounters in careers.items():
        streak = longest = 0
        for _, sums in sorted(encounters.items()):
            streak = 0 if sums[4] else streak + 1
            longest = max(longest, streak)
        expected.add((name, len(encounters), *map(sum, zip(*encounters.values())), longest))
    assert {tuple(r) for r in jobs.character_careers(spark, data_dir).collect()} == expected


def test_order_moves(spark):
    """Made-up orders; the fewest moves found by trying all subsets."""
    rng = random.Random(7)
    before, after, expected = [], [], {}
    for encounter in range(60):
        old, new = (rng.sample("ABCDEFG", rng.randint(0, 7)) for _ in range(2))
        old, new = (list("ABCD"), list("BCDA")) if encounter == 0 else (old, new)
        if not old and not new:
            continue
        both = [x for x in old if x in new]
        stayed = max(k for k in range(len(both) + 1) for kept in combinations(both, k)
                     if list(kept) == [x for x in new if x in kept])
        expected[encounter] = (len(set(new) - set(old)), len(set(old) - set(new)), len(both) - stayed)
        for order, rows in ((old, before), (new, after)):
            rows += [(encounter, pos, "creature", ord(x)) for pos, x in enumerate(order, 1)]
    schema = "encounter_id long, pos long, kind string, entity_id long"
    moves = order_moves(spark.createDataFrame(before, schema), spark.createDataFrame(after, schema)).collect()
    assert {r[0]: tuple(r)[1:] for r in moves} == expected and expected[0] == (0, 0, 1)


def test_moves_agree_with_changed_orders(spark, small_dir):
    changed = {r.encounter_id: r.changed for r in jobs.order_changed(spark, small_dir).collect()}
    moves = {r[0]: any(r[1:]) for r in jobs.order_moves(spark, small_dir).collect()}
    assert moves == changed and any(moves.values())


def expected_companions(parties: list[set], least: int, min_confidence: float) -> set[tuple]:
    met = defaultdict(int)
    for party in parties:
        for size in range(1, len(party) + 1):
            for group in combinations(sorted(party), size):
                met[group] += 1
    out = set()
    for group, n in met.items():
        for name in group if n >= least and len(group) > 1 else ():
            rest = tuple(x for x in group if x != name)
            if n / met[rest] >= min_confidence:
                confidence = n / met[rest]
                out.add((rest, name, n, round(confidence, 9), round(confidence * len(parties) / met[name,], 9)))
    return out


def found_companions(df) -> list[tuple]:
    return [(tuple(r.present), r.joins, r.encounters, round(r.confidence, 9), round(r.lift, 9)) for r in df.collect()]


@pytest.mark.parametrize("share", [0.0, 0.1])
def test_companions(spark, share):
    """Made-up parties of up to five names, some of them unnamed or present twice."""
    rng = random.Random(8)
    names = ["Ana", "ana ", "Bo", "Cy", "Di", "Eve", "Flo", None]
    rows = [(e, "character", i, rng.choice(names)) for e in range(40) for i in range(rng.randint(0, 5))]
    rows += [(e, "creature", 1, "Bo") for e in range(40)]
    known = spark.createDataFrame(rows, "encounter_id long, kind string, entity_id long, name string")
    parties = defaultdict(set)
    for encounter, kind, _, name in rows:
        if kind == "character" and name:
            parties[encounter].add(name_key_text(name))
    least = max(2, math.ceil(share * len(parties)))
    got = found_companions(companions(known.union(known), known, min_share=share))
    assert set(got) == expected_companions(list(parties.values()), least, 0.5) and len(got) == len(set(got)) > 5
    assert companions(known.limit(0), known).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_companions_of_stored_encounters(spark, data_root, folder):
    m = jobs._model(spark, f"{data_root}/{folder}")
    names = {(r["encounter_id"], r["entity_id"]): name_key_text(r["name"]) for r in listed(m.known)
             if r["kind"] == "character"}
    parties = defaultdict(set)
    for r in listed(m.stays):
        name = names.get((r["encounter_id"], r["entity_id"])) if r["kind"] == "character" else None
        if name:
            parties[r["encounter_id"]].add(name)
    got = found_companions(jobs.companions(spark, f"{data_root}/{folder}"))
    print(folder, len(got))
    assert set(got) == expected_companions(list(parties.values()), 2, 0.5) and len(got) == len(set(got))
