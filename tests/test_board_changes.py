"""The feed of board changes leads from each version of the board to the next."""

from __future__ import annotations

from skirmish import jobs
from skirmish.operators.board import BOARD_COLUMNS
from skirmish.plans.updates import BOARD_STORE_SCHEMA
from skirmish.session import scratch_path
from skirmish.sources.stores import VersionedStore


def test_feed_leads_from_version_to_version(spark, odd_dir):
    root = scratch_path(spark, "board_changes")
    feed = jobs.board_changes(spark, odd_dir, root=root).collect()
    store = VersionedStore(spark, f"{root}/board", BOARD_STORE_SCHEMA)
    board: set[tuple] = set()
    for run in store.versions():
        changes = {side: [tuple(r)[2:] for r in feed if r.run == run and r.change == side] for side in ("delete", "insert")}
        assert set(changes["delete"]) <= board and not set(changes["insert"]) & board
        board = board - set(changes["delete"]) | set(changes["insert"])
        assert board == {tuple(r) for r in store.read(run).select(*BOARD_COLUMNS).collect()}
        assert changes["insert"]
    assert len(store.versions()) == 3
    assert sorted(map(repr, jobs.board_changes(spark, odd_dir, root=root).collect())) == sorted(map(repr, feed))
