"""The encounter model: every derived table of one data folder, built lazily.

Jobs share the same chain -- typed rosters, spawned creatures, known
entities, baselines, the membership replay, hit-point history -- so it is
built once here. Most tables are lazy DataFrames; those that many branches
read -- the current rosters, the distinct requests, known entities, the replayed membership
requests, the membership log, the hit-point history, the ends of the stays and the
attributed turns -- are written once as tables in the checkpoint folder when first used, so no plan
recomputes them and a lost executor does not replay their lineage.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..operators import board as bd
from ..operators import hitpoints as hp
from ..operators import membership as mb
from ..operators import replay as rp
from ..operators import spawning as sp
from ..operators import turns as tn
from ..plans.scan import DEFAULT_CHUNK_BITS
from .hp_index import HitpointIndex
from ..sources import rosters, snapshots
from ..sources.requests import distinct_requests, ingest_requests
from ..session import materialize, scratch_path
from ..sources.tables import Inputs


class EncounterModel:
    """Derived tables over the stored sheets and request logs of one folder."""

    def __init__(self, spark: SparkSession, data_dir: str,
                 chunk_bits: int = DEFAULT_CHUNK_BITS, inputs: Inputs | None = None,
                 roster: DataFrame | None = None, cursors: DataFrame | None = None):
        """``roster`` and ``cursors`` take the place of the stored sheets when play resumes from a saved state."""
        self.spark = spark
        self.opening_cursors = cursors
        if roster is not None:
            self.roster = roster
        self.inputs = inputs or Inputs(spark, data_dir)
        self.chunk_bits = chunk_bits

    # Stored state -----------------------------------------------------
    @cached_property
    def roster(self) -> DataFrame:
        return materialize(rosters.load_rosters(self.inputs.pool_rows), "roster")

    @cached_property
    def restored(self) -> DataFrame:
        return snapshots.restore_snapshots(self.inputs.snapshot_rows)

    # Requests ---------------------------------------------------------
    @cached_property
    def requests(self) -> DataFrame:
        return materialize(ingest_requests(self.inputs), "requests")

    @cached_property
    def spawn_requests(self) -> DataFrame:
        return distinct_requests(self.inputs.spawn_requests)

    @cached_property
    def spawned(self) -> DataFrame:
        return sp.spawn_creatures(self.roster, self.spawn_requests)

    @cached_property
    def known(self) -> DataFrame:
        return materialize(sp.known_entities(self.roster, self.spawned), "known")

    @cached_property
    def baseline(self) -> DataFrame:
        return sp.latest_baseline(self.known)

    @cached_property
    def replayed(self) -> DataFrame:
        i = self.inputs
        return materialize(mb.replay_membership(self.known, i.enrol_requests, i.withdraw_requests,
                                                i.delete_requests, chunk_bits=self.chunk_bits),
                           "membership_requests")

    @cached_property
    def stays(self) -> DataFrame:
        return materialize(mb.membership_log(self.replayed, chunk_bits=self.chunk_bits),
                           "membership_log")

    @cached_property
    def participants(self) -> DataFrame:
        return mb.open_stays(self.stays)

    @cached_property
    def deleted(self) -> DataFrame:
        return mb.deletions(self.replayed)

    @cached_property
    def available(self) -> DataFrame:
        return mb.available_entities(self.known, self.stays, self.deleted)

    # Hit points -------------------------------------------------------
    @cached_property
    def history(self) -> DataFrame:
        return materialize(hp.hp_history(self.stays, self.baseline, self.inputs.hp_changes,
                                         chunk_bits=self.chunk_bits), "hp_history")

    @cached_property
    def endings(self) -> DataFrame:
        """The last hit points of every stay that has changes."""
        return materialize(hp.stay_endings(self.stays, self.baseline, self.inputs.hp_changes,
                                           chunk_bits=self.chunk_bits), "stay_endings")

    @cached_property
    def hp_index(self) -> HitpointIndex:
        """Answers what anyone's hit points were at any moment."""
        index = HitpointIndex(self.spark, scratch_path(self.spark, "hp_index"), chunk_bits=self.chunk_bits)
        index.write(self.stays, self.inputs.hp_changes)
        return index

    @cached_property
    def final_hp(self) -> DataFrame:
        return hp.final_hitpoints(self.participants, self.baseline, self.endings)

    # Turns, board and the saved-sheet layout ----------------------------
    @cached_property
    def order(self) -> DataFrame:
        return tn.turn_order(self.participants)

    @cached_property
    def board(self) -> DataFrame:
        return bd.encounter_board(self.order, self.known, self.final_hp)

    @cached_property
    def turns(self) -> tuple[DataFrame, DataFrame]:
        advances, segments = tn.turn_segments(self.stays, self.inputs.turn_advances, self.opening_cursors,
                                              chunk_bits=self.chunk_bits)
        return advances, materialize(segments, "folded_segments")

    @cached_property
    def attributed(self) -> DataFrame:
        return materialize(tn.label_turns(*self.turns), "attributed_turns")

    @cached_property
    def cursors(self) -> DataFrame:
        """Where each encounter's turns stand after all requests."""
        return tn.closing_cursors(self.turns[1])

    @cached_property
    def exported(self) -> DataFrame:
        return bd.export_tagged_table(self.board, self.cursors)

    @cached_property
    def played(self) -> DataFrame:
        """Encounters that somebody has taken part in."""
        ids = self.stays.select("encounter_id")
        if self.opening_cursors is not None:
            ids = ids.union(self.opening_cursors.select("encounter_id"))
        return ids.distinct()

    def fold(self, logs: list[str]) -> DataFrame:
        """The replay that follows loads, saves and resets, over the named logs."""
        saved = self.inputs.snapshot_rows
        return rp.fold_requests(self.roster, saved, snapshots.restore_snapshots(saved, newest_only=False),
                                {name: self.inputs.table(name) for name in logs}, chunk_bits=self.chunk_bits)

    @cached_property
    def folded(self) -> DataFrame:
        return self.fold([*rp.MEMBERSHIP_LOGS, "turn_advances"])

    def checkpointed(self, saved: DataFrame) -> DataFrame:
        """The snapshot store after saving every encounter's final active list.

        ``saved`` holds the store's current rows in the saved-sheet layout.
        Encounters with any stay are replaced by their exported rows (none
        when every stay closed); the others keep what ``saved`` holds.
        """
        kept = saved.join(self.played, "encounter_id", "left_anti")
        return kept.unionByName(self.exported)
