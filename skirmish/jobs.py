"""Named jobs: one function ``(spark, data_dir) -> DataFrame`` per job.

``data_dir`` is a folder holding the stored sheets and request logs as
``<name>.parquet``. Each function builds a lazy plan over all encounters and
returns it; callers decide when to run it. Jobs that write stores put them
under the session's checkpoint folder and return what they read back.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime, timezone
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import activity as ac
from .operators import audit as au
from .operators import board as bd
from .operators import characters as ch
from .operators import entities as en
from .operators import hitpoints as hp
from .operators import lifecycle as lc
from .operators import membership as mb
from .operators import replay as rp
from .operators import report as re
from .operators import rewind as rw
from .operators import risk as rk
from .operators import rosters as ro
from .operators import turns as tn
from .operators.validation import validate_requests as _validate
from .plans.hp_index import HitpointIndex
from .plans.model import EncounterModel
from .plans.state import reset_states, resume, state_of, state_store
from .plans.updates import BOARD_STORE_SCHEMA, CHANGE_SCHEMA, publish_changes, read_changes, update_board
from .schemas import REQUEST_LOGS, TABLES
from .session import materialize, scratch_path
from .sources import rosters as rs
from .sources import snapshots as sn
from .sources import stores as st
from .sources import workbooks as wb
from .sources.requests import delivered_requests, distinct_requests
from .sources.tables import Inputs, table_path
from .streaming import hitpoints as sh
from .streaming import requests as sr
from .streaming import snapshot as st_snap
from .streaming import turns as st_turns
from .streaming.sinks import BatchLog


#: Tables whose encounters count as known; restarts alone make none.
ENCOUNTER_TABLES = ["pool_rows", "snapshot_rows", *REQUEST_LOGS]

BOARD_CUTOFFS = (datetime(2026, 5, 1, tzinfo=timezone.utc), datetime(2026, 9, 1, tzinfo=timezone.utc))

_MODELS: dict[tuple, EncounterModel] = {}


def _inputs_fingerprint(spark: SparkSession, data_dir: str) -> tuple:
    """Size and modification time of every input table, to notice changed inputs."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    marks = []
    for name in TABLES:
        path = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            marks.append((name, None))
            continue
        summary = fs.getContentSummary(path)
        status = fs.getFileStatus(path)
        marks.append((name, summary.getLength(), summary.getFileCount(),
                      status.getModificationTime()))
    return tuple(marks)


def _model(spark: SparkSession, data_dir: str) -> EncounterModel:
    """The encounter model of a data folder, shared by the jobs of one session.

    Its written tables (known entities, membership log, hit-point history)
    are computed by the first job that needs them and read by the others, as
    long as the input files are unchanged.
    """
    key = (spark.sparkContext.applicationId, data_dir, _inputs_fingerprint(spark, data_dir))
    if key not in _MODELS:
        for stale in [k for k in _MODELS if k[:2] == key[:2]]:
            del _MODELS[stale]
        _MODELS[key] = EncounterModel(spark, data_dir)
    return _MODELS[key]


# Stored sheets --------------------------------------------------------------

def load_rosters(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the current roster of every encounter, typed and partitioned by kind, and read it back.

    Refused rows go to the table ``rejects`` beside it below ``root`` (by
    default a fresh folder).
    """
    pool_rows = Inputs(spark, data_dir).pool_rows
    root = root or scratch_path(spark, "rosters")
    roster = rs.load_rosters(pool_rows)
    roster.write.partitionBy("kind").parquet(f"{root}/rosters")
    rs.roster_rejects(pool_rows).write.parquet(f"{root}/rejects")
    return spark.read.schema(roster.schema).parquet(f"{root}/rosters").select(*roster.columns)


def roster_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the current roster sheets that do not load, with the reason."""
    return rs.roster_rejects(Inputs(spark, data_dir).pool_rows)


def restore_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each encounter's newest saved active list as typed participants."""
    return sn.restore_snapshots(Inputs(spark, data_dir).snapshot_rows)


def snapshot_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the newest saved lists that do not restore, with the reason."""
    return sn.snapshot_rejects(Inputs(spark, data_dir).snapshot_rows)


def import_tagged_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every saved participant id split into kind and number."""
    return sn.import_tagged_table(Inputs(spark, data_dir).snapshot_rows)


# Requests -------------------------------------------------------------------

def ingest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one typed row per distinct request of the seven logs and read the table back."""
    return _model(spark, data_dir).requests


def validate_requests(spark: SparkSession, data_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Enrolment and spawn requests checked against the form bounds.

    The rejected ones are also written to ``rejects_path`` (by default a fresh
    folder), for whoever has to answer them.
    """
    i = Inputs(spark, data_dir)
    checked = _validate(distinct_requests(i.enrol_requests), distinct_requests(i.spawn_requests))
    checked.where("reason is not null").write.parquet(rejects_path or scratch_path(spark, "rejected_requests"))
    return checked


# Entities and membership ----------------------------------------------------

def spawn_creatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creatures created by accepted spawn requests, with consecutive ids."""
    return _model(spark, data_dir).spawned


def latest_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit points every known entity returns to when it leaves the active list."""
    return _model(spark, data_dir).baseline


def membership_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays in the active list replayed from membership requests."""
    return _model(spark, data_dir).stays


def membership_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Membership requests that changed nothing, with the reason."""
    return mb.membership_rejects(_model(spark, data_dir).replayed)


# Hit points -----------------------------------------------------------------

def hp_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit points after every applied change of every stay."""
    return _model(spark, data_dir).history.drop("enrol_request_id")


def final_hitpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current hit points and status of each final participant."""
    return _model(spark, data_dir).final_hp


# Turns and the board --------------------------------------------------------

def turn_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final participants ranked by initiative."""
    return tn.turn_order(_model(spark, data_dir).participants)


def encounter_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn order with who is still standing after all recorded changes."""
    m = _model(spark, data_dir)
    return bd.encounter_board(tn.turn_order(m.participants), m.known, m.final_hp)


def attribute_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actor and round of every advance while participants come and go."""
    return _model(spark, data_dir).attributed


def assign_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actor and round of every advance, taking the final participants as fixed."""
    m = _model(spark, data_dir)
    return tn.assign_turns(tn.turn_order(m.participants), m.inputs.turn_advances,
                           chunk_bits=m.chunk_bits)


def turn_lookahead(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Who acts ``k`` places after each participant."""
    return tn.turn_lookahead(tn.turn_order(_model(spark, data_dir).participants), k)


def participant_at(spark: SparkSession, data_dir: str, wanted: int = 3) -> DataFrame:
    """The participant at a wanted position of each turn order, capped at the last."""
    return tn.participant_at(tn.turn_order(_model(spark, data_dir).participants), wanted)


def advance_turn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each restored encounter's marker moved on by one step."""
    return tn.advance_turn(_model(spark, data_dir).restored)


def order_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters whose ordered participants differ from their newest save."""
    m = _model(spark, data_dir)
    return tn.order_changed(m.restored, tn.turn_order(m.participants))


def order_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who joined, who left and how few changed place since each encounter's newest save."""
    m = _model(spark, data_dir)
    return tn.order_moves(m.restored, tn.turn_order(m.participants))


def rounds_per_encounter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turns, rounds and actors per encounter."""
    return tn.rounds_per_encounter(_model(spark, data_dir).attributed)


def turn_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each participant's turns last."""
    return tn.turn_durations(_model(spark, data_dir).attributed)


def export_tagged_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The board in the saved-sheet layout with tagged ids and the turn marker."""
    return _model(spark, data_dir).exported


# More hit-point views -------------------------------------------------------

def apply_hp_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """One pending change applied to each restored participant."""
    m = _model(spark, data_dir)
    return hp.apply_hp_deltas(m.restored, m.inputs.hp_changes)


def resume_from_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restored participants brought up to date with every later change."""
    m = _model(spark, data_dir)
    return hp.resume_from_snapshot(m.restored, m.inputs.hp_changes, chunk_bits=m.chunk_bits)


def damage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Damage, overkill, healing and knockdowns per stay."""
    m = _model(spark, data_dir)
    return hp.damage_summary(m.stays, m.history)


def knockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes that knocked a standing participant down."""
    return hp.knockouts(_model(spark, data_dir).history)


def revivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes that brought a downed participant back."""
    return hp.revivals(_model(spark, data_dir).history)


def participant_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turns of everyone who took part, what happened in them, and what they suffered."""
    m = _model(spark, data_dir)
    return re.participant_report(m.stays, m.attributed, m.history, chunk_bits=m.chunk_bits)


def rewind_boards(spark: SparkSession, data_dir: str, moments: DataFrame | None = None) -> DataFrame:
    """The board at each of ``moments``: ``op``, ``request_id`` and ``encounter_id`` of distinct requests.

    By default these are all loads, saves, resets and restarts. The hit-point
    index that answers them is written once for all calls over one folder.
    """
    m = _model(spark, data_dir)
    if moments is None:
        restarts = m.inputs.restarts.withColumn("op", F.lit("restart"))
        moments = m.inputs.control_requests.select(*rw.MOMENT).union(restarts.select(*rw.MOMENT)).distinct()
    return rw.boards_at(moments, m.stays, m.baseline, m.known, m.hp_index)


def battle_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who was standing on each side, and with how many hit points, as every turn began."""
    m = _model(spark, data_dir)
    return rw.battle_timeline(m.stays, m.baseline, m.history, m.attributed, chunk_bits=m.chunk_bits)


def encounter_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standing and downed participants per encounter and kind."""
    return hp.encounter_outcomes(_model(spark, data_dir).final_hp)


# Entities -------------------------------------------------------------------

def enroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """The participant row of every successful enrolment."""
    m = _model(spark, data_dir)
    return en.enroll(m.stays, m.known, m.baseline)


def withdraw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Withdrawn participants with restored hit points and emptied encounters."""
    m = _model(spark, data_dir)
    return en.withdraw(m.stays, m.baseline, m.endings,
                       mb.emptied_by_withdrawal(m.stays))


def delete_creatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creatures deleted for good."""
    return en.delete_creatures(_model(spark, data_dir).deleted)


def available_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities available for enrolment after all requests."""
    return en.available_roster(_model(spark, data_dir).available)


def union_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of all live entities, available or active."""
    m = _model(spark, data_dir)
    return en.union_entities(m.available, m.participants)


def sort_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Available roster ranked by id."""
    return ro.sort_by_id(_model(spark, data_dir).available)


def sort_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Available roster ranked by name ignoring case."""
    return ro.sort_by_name(_model(spark, data_dir).available)


def _all_encounters(m: EncounterModel) -> DataFrame:
    return en.encounter_ids([m.inputs.table(n) for n in ENCOUNTER_TABLES])


def encounter_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Participants per encounter, zeros included."""
    m = _model(spark, data_dir)
    return en.encounter_size(_all_encounters(m), m.participants)


def idle_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters with nobody active."""
    m = _model(spark, data_dir)
    return en.idle_encounters(en.encounter_size(_all_encounters(m), m.participants))


def next_entity_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The id each encounter's next new creature would receive."""
    m = _model(spark, data_dir)
    ids = en.encounter_ids([m.inputs.pool_rows, m.inputs.spawn_requests])
    return en.next_entity_id(ids, m.known, m.deleted)


# Roster views ---------------------------------------------------------------

def list_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names on every current roster, repeats kept."""
    return ro.list_names(_model(spark, data_dir).roster)


def filter_by_name(spark: SparkSession, data_dir: str, name: str | None = "Tharvel") -> DataFrame:
    """Current roster rows whose name equals ``name`` (all rows for ``None``)."""
    return ro.filter_by_name(_model(spark, data_dir).roster, name)


def lookup_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster rows of entities named by some hit-point change."""
    m = _model(spark, data_dir)
    return ro.lookup_entities(m.roster, m.inputs.hp_changes)


def roster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, hit points and armor spread per roster."""
    return ro.roster_summary(_model(spark, data_dir).roster)


def roster_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names in one roster that players cannot tell apart."""
    return ro.roster_name_collisions(_model(spark, data_dir).roster)


def similar_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Character names that are probably spellings of one name."""
    return ch.similar_characters(_model(spark, data_dir).roster)


def character_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each character name's turns, damage, falls and longest streak over all encounters."""
    m = _model(spark, data_dir)
    return ch.character_careers(participant_report(spark, data_dir), m.known, chunk_bits=m.chunk_bits)


def companions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Characters who usually play together, over all encounters."""
    m = _model(spark, data_dir)
    return ch.companions(m.stays, m.known)


def roster_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities added, removed or changed between consecutive roster sheets."""
    return ro.roster_drift(Inputs(spark, data_dir).pool_rows)


# Request traffic ------------------------------------------------------------

def encounter_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request traffic per encounter."""
    return ac.encounter_activity(_model(spark, data_dir).requests)


def session_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request traffic per client session."""
    return ac.session_activity(_model(spark, data_dir).requests)


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per encounter and UTC hour."""
    return ac.hourly_activity(delivered_requests(Inputs(spark, data_dir)))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late requests per log and UTC day."""
    return ac.late_arrivals(_model(spark, data_dir).requests)


def top_encounters_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's ten busiest encounters."""
    return ac.top_encounters_daily(_model(spark, data_dir).requests)


def approx_distinct_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct sessions per UTC day."""
    i = Inputs(spark, data_dir)
    return ac.approx_distinct_sessions({n: i.table(n) for n in REQUEST_LOGS})


def approx_damage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and 95th percentile of damage per hit."""
    return ac.approx_damage_quantiles(Inputs(spark, data_dir).hp_changes)


def encounter_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every encounter's round, who acted last and who acts next."""
    m = _model(spark, data_dir)
    encounters = reduce(DataFrame.union, [m.inputs.table(name).select("encounter_id") for name in ENCOUNTER_TABLES])
    return tn.encounter_cursors(encounters.distinct(), m.stays, m.attributed, chunk_bits=m.chunk_bits)


# Lifecycle and stores -------------------------------------------------------

def restore_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rosters and active lists of encounters whose last control request is a load."""
    m = _model(spark, data_dir)
    return lc.restore_encounters(m.roster, m.restored,
                                 distinct_requests(m.inputs.control_requests))


def reset_encounters(spark: SparkSession, data_dir: str, store_path: str | None = None,
                     states_path: str | None = None) -> DataFrame:
    """Stored rosters of encounters whose last control request is a reset.

    The saved lists of those encounters are cleared in a new version of the
    snapshot store at ``store_path`` (by default a fresh one under the
    checkpoint folder); a list saved after the reset stays. The state store at
    ``states_path`` gets every encounter's state, with the participants,
    cursors and rounds of the reset ones cleared.
    """
    m = _model(spark, data_dir)
    control = distinct_requests(m.inputs.control_requests)
    store = st.snapshot_store(spark, store_path or scratch_path(spark, "snapshot_store"))
    chosen = lc.chosen_encounters(control, "reset").select("encounter_id")
    resets = lc.reset_requests(control).join(chosen, "encounter_id", "left_semi")
    states = state_store(spark, states_path or scratch_path(spark, "encounter_states"))
    states.write(reset_states(state_of(m), m.roster, chosen))
    saves = st.merge_saves(store.read(), m.inputs.snapshot_rows)
    store.write(st.clear_reset_encounters(saves, resets))
    return lc.reset_encounters(m.roster, control)


def write_rosters(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Store the current rosters as a new version and read them back."""
    store = st.roster_store(spark, store_path or scratch_path(spark, "roster_store"))
    return st.write_rosters(store, rs.load_rosters(Inputs(spark, data_dir).pool_rows))


def write_snapshot(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Merge all saved lists into a snapshot store; newest save per encounter wins."""
    store = st.snapshot_store(spark, store_path or scratch_path(spark, "snapshot_store"))
    store.write(st.merge_saves(store.read(), Inputs(spark, data_dir).snapshot_rows))
    return store.read()


def clear_snapshot(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Apply reset requests to the snapshot store."""
    i = Inputs(spark, data_dir)
    store = st.snapshot_store(spark, store_path or scratch_path(spark, "snapshot_store"))
    store.write(st.merge_saves(store.read(), i.snapshot_rows))
    store.write(st.clear_reset_encounters(store.read(), lc.reset_requests(i.control_requests)))
    return store.read()


def checkpoint_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save every encounter's final active list into the snapshot store."""
    m = _model(spark, data_dir)
    raw = st.snapshot_store(spark, scratch_path(spark, "snapshot_store"))
    raw.write(st.merge_saves(raw.read(), m.inputs.snapshot_rows))
    saved = raw.read().select(*st.EXPORT_STORE_SCHEMA.fieldNames())
    store = st.snapshot_store(spark, scratch_path(spark, "checkpoint_store"),
                              st.EXPORT_STORE_SCHEMA)
    store.write(m.checkpointed(saved))
    return store.read()


def resume_play(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Turns played after each encounter's first restart, resumed from the state saved when it closed.

    The state of every encounter, as of its first restart request, is written
    to the store at ``store_path`` (by default a fresh one). Play goes on from
    what the store holds and from later requests only. Each turn shows the
    hit points that its actor has then.
    """
    i = Inputs(spark, data_dir)
    closing = materialize(i.restarts.groupBy("encounter_id").agg(F.min("request_id").alias("closing")), "closing")
    logs = {name: i.table(name).join(closing, "encounter_id") for name in st_snap.LOGS}
    earlier = {name: log.where("request_id < closing").drop("closing") for name, log in logs.items()}
    later = {name: log.where("request_id > closing").drop("closing") for name, log in logs.items()}
    earlier["pool_rows"] = i.pool_rows.join(closing, "encounter_id", "left_semi")
    store = state_store(spark, store_path or scratch_path(spark, "encounter_states"))
    store.write(state_of(EncounterModel(spark, data_dir, inputs=Inputs(spark, data_dir, earlier))))
    m = resume(spark, store.read(), later)
    return hp.hitpoints_at(m.attributed.drop("ts"), m.stays, m.baseline, m.history, chunk_bits=m.chunk_bits).select(
        "request_id", "encounter_id", "turn_no", "round_no", "kind", "entity_id", "hitpoints")


def audit_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far every saved active list agrees with the requests made until it was saved."""
    m = _model(spark, data_dir)
    saved = m.inputs.snapshot_rows
    return au.audit_snapshots(saved, sn.restore_snapshots(saved, newest_only=False), m.stays, m.baseline, m.history)


def _update_runs(store: st.VersionedStore, data_dir: str, cutoffs: Sequence[datetime]) -> Iterator[int]:
    """Bring the stored board up to each cutoff in turn, and then to the end."""
    for run, (since, until) in enumerate(pairwise([None, *cutoffs, None]), 1):
        update_board(store, data_dir, run, since, until)
        yield run


def update_boards(spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = BOARD_CUTOFFS,
                  store_path: str | None = None) -> DataFrame:
    """Bring a stored board up to date in successive runs, one up to each cutoff and one for the rest.

    Runs that the store at ``store_path`` (by default a fresh one) already
    holds are not repeated.
    """
    store = st.VersionedStore(spark, store_path or scratch_path(spark, "board_store"), BOARD_STORE_SCHEMA)
    for _ in _update_runs(store, data_dir, cutoffs):
        pass
    return store.read()


def board_changes(spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = BOARD_CUTOFFS,
                  root: str | None = None) -> DataFrame:
    """What each run of ``update_boards`` changed, as rows to delete and to insert.

    The board store and the feed of changes are kept below ``root`` (by
    default a fresh folder).
    """
    root = root or scratch_path(spark, "board_changes")
    store = st.VersionedStore(spark, f"{root}/board", BOARD_STORE_SCHEMA)
    feed = BatchLog(spark, f"{root}/changes", CHANGE_SCHEMA)
    for run in _update_runs(store, data_dir, cutoffs):
        publish_changes(store, feed, run)
    return read_changes(feed)


def open_workbooks(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Export all encounters as workbooks and load rosters and active lists from these files alone.

    Refused rows go to the table ``rejects`` beside the files below ``root``
    (by default a fresh folder).
    """
    i = Inputs(spark, data_dir)
    root = root or scratch_path(spark, "workbooks")
    wb.write_workbooks(i.pool_rows, i.snapshot_rows, f"{root}/files")
    pool, saved = wb.read_workbooks(spark, f"{root}/files")
    wb.workbook_rejects(pool, saved).write.parquet(f"{root}/rejects")
    return wb.workbook_entities(pool, saved)


# Streams ----------------------------------------------------------------------
# Each job runs its stream over every request stored so far (an available-now
# trigger), waits for it, and returns the table the stream wrote, read back.
# ``root`` holds that table and the checkpoint: a second run on the same folder
# goes on where the first ended. By default it is a fresh one.

def _run(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def stream_ingest_requests(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Request table written by the streaming ingest."""
    root = root or scratch_path(spark, "stream_ingest_requests")
    _run(sr.start_ingest(spark, data_dir, f"{root}/requests", f"{root}/checkpoint"))
    return sr.read_ingested(spark, f"{root}/requests")


def stream_hourly_activity(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Hourly request counts maintained by the streaming aggregation."""
    root = root or scratch_path(spark, "stream_hourly_activity")
    _run(sr.start_hourly_activity(spark, data_dir, f"{root}/hourly", f"{root}/checkpoint"))
    return sr.read_hourly_activity(spark, f"{root}/hourly")


def _hitpoint_stream(spark: SparkSession, data_dir: str, root: str | None):
    """Run the hit-point stream, which writes the history and the alerts.

    Without a ``root`` of their own, the jobs of one model share one run.
    """
    m = _model(spark, data_dir)
    shared = getattr(m, "hitpoint_stream_root", None)
    if root is None and shared:
        return m, shared
    own = root or scratch_path(spark, "stream_hitpoints")
    _run(sh.start_hitpoints(spark, data_dir, m.stays, m.baseline, f"{own}/history",
                            f"{own}/alerts", f"{own}/checkpoint"))
    if root is None:
        m.hitpoint_stream_root = own
    return m, own


def stream_hitpoints(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Final participants' hit points kept by the streaming job."""
    m, root = _hitpoint_stream(spark, data_dir, root)
    return sh.read_final_hitpoints(spark, f"{root}/history", m.participants, m.baseline)


def stream_knockout_alerts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Knockout alerts raised by the streaming job."""
    _, root = _hitpoint_stream(spark, data_dir, root)
    return sh.read_alerts(spark, f"{root}/alerts")


def stream_turns(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Turn attributions emitted by the streaming job."""
    m = _model(spark, data_dir)
    root = root or scratch_path(spark, "stream_turns")
    _run(st_turns.start_turns(spark, data_dir, m.known, f"{root}/turns", f"{root}/checkpoint"))
    return st_turns.read_turns(spark, f"{root}/turns")


def stream_snapshot(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Snapshot store after the streaming job has saved every request."""
    root = root or scratch_path(spark, "stream_snapshot")
    _run(st_snap.start_snapshot(spark, data_dir, data_dir, root, f"{root}/checkpoint",
                                trigger={"availableNow": True}))
    return st_snap.read_snapshot_store(spark, root)


def knockout_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Knockdown probability of every stay from a model trained on other encounters."""
    m = _model(spark, data_dir)
    examples = materialize(rk.stay_examples(m.stays, m.baseline, m.known,
                                            hp.damage_summary(m.stays, m.history)))
    return rk.knockout_risk(examples)


def save_rosters_on_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster rows stored by every accepted save request, read back from the store."""
    m = _model(spark, data_dir)
    rows = rp.rosters_at_saves(m.folded)
    path = scratch_path(spark, "saved_rosters")
    rows.write.partitionBy("kind").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def replay_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final rosters, active lists, saved lists and cursors after every request, controls included."""
    m = _model(spark, data_dir)
    return rp.replay_encounters(m.folded, m.inputs.hp_changes, chunk_bits=m.chunk_bits)


def control_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each load, save, reset and restart took effect, and what it left."""
    m = _model(spark, data_dir)
    return rp.control_outcomes(m.fold([*rp.MEMBERSHIP_LOGS, "restarts"]))


def restart_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each restart cost its players: participants, hit points, creatures and rounds."""
    m = _model(spark, data_dir)
    folded = m.fold([*rp.MEMBERSHIP_LOGS, "turn_advances", "restarts"])
    return rp.restart_losses(folded, m.inputs.hp_changes, chunk_bits=m.chunk_bits)
