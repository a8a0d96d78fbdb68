"""What the stateful stream steps emit: new and corrected rows only."""

from __future__ import annotations

import tracemalloc

from pyspark.sql import Row

from skirmish.streaming import hitpoints, turns

HOUR_US = 3_600_000_000


class _Value:
    """One state variable of a key."""

    def __init__(self):
        self.value = None

    def get(self):
        return self.value

    def update(self, value):
        self.value = value

    def clear(self):
        self.value = None


class _List(_Value):
    def get(self):
        return iter(self.value or [])

    put = _Value.update

    def appendList(self, values):
        self.value = [*self.value, *values]


class _Keyed:
    """Runs a stateful processor for one key, as the streaming engine does."""

    def __init__(self, processor, key):
        self.variables, self.timers, self.watermark_ms, self.key = {}, set(), 0, key
        self.processor = processor
        processor.init(self)

    def getValueState(self, name, schema):
        return self.variables.setdefault(name, _Value())

    def getListState(self, name, schema):
        return self.variables.setdefault(name, _List())

    def registerTimer(self, at_ms):
        self.timers.add(at_ms)

    def getCurrentWatermarkInMs(self):
        return self.watermark_ms

    def send(self, *batch):
        return [r.asDict() for r in self.processor.handleInputRows(self.key, (Row(**b) for b in batch), self)]

    def advance(self, watermark_ms):
        self.watermark_ms = watermark_ms
        for at in sorted(t for t in self.timers if t <= watermark_ms):
            self.timers.remove(at)
            assert not list(self.processor.handleExpiredTimer(self.key, self, None))

    def stored(self):
        return [name for name, v in self.variables.items() if v.value]


def _change(rid, delta, end=None):
    return {"request_id": rid, "ts_us": rid * HOUR_US, "delta": delta, "start_hitpoints": 10,
            "end_us": end and end * HOUR_US}


def _stay():
    return _Keyed(hitpoints.StayHitpoints(), (1, "creature", 7, 1))


def _hitpoints(state, *batch):
    return [(r["request_id"], r["previous"], r["hitpoints"], r["change_no"]) for r in state.send(*batch)]


def test_changes_in_order_are_emitted_once():
    state = _stay()
    assert _hitpoints(state, _change(10, -4)) == [(10, 10, 6, 1)]
    assert _hitpoints(state, _change(11, -9), _change(10, -4)) == [(11, 6, 0, 2)]
    assert _hitpoints(state, _change(11, -9)) == []
    state.watermark_ms = 11 * HOUR_US // 1000
    assert _hitpoints(state, _change(13, 5)) == [(13, 0, 5, 3)]


def test_a_late_change_corrects_the_later_ones():
    state = _stay()
    _hitpoints(state, _change(10, -4), _change(12, -5), _change(14, 3))
    assert _hitpoints(state, _change(11, -6)) == [(11, 6, 0, 2), (12, 0, 0, 3), (14, 0, 3, 4)]


def test_settled_changes_stay_settled():
    state = _stay()
    _hitpoints(state, _change(10, -4), _change(12, -5))
    state.watermark_ms = 20 * HOUR_US // 1000
    assert _hitpoints(state, _change(30, 1)) == [(30, 1, 2, 3)]
    assert _hitpoints(state, _change(11, -6)) == []


def test_timers_settle_open_stays_and_forget_closed_ones():
    state = _stay()
    _hitpoints(state, _change(10, -4))
    state.advance(12 * HOUR_US // 1000)
    assert state.stored() == ["settled"]
    assert _hitpoints(state, _change(20, -1)) == [(20, 6, 5, 2)]
    closed = _stay()
    _hitpoints(closed, _change(10, -4, end=15))
    closed.advance(15 * HOUR_US // 1000 - 1)
    assert closed.stored()
    closed.advance(16 * HOUR_US // 1000)
    assert not closed.stored()


def test_a_stay_takes_few_exchanges_with_the_state_store():
    """One value per stay, and a timer only for closed stays and for many pending changes."""
    few, many, closed = _stay(), _stay(), _stay()
    _hitpoints(few, _change(10, -4), _change(11, 1))
    _hitpoints(closed, _change(10, -4, end=15))
    _hitpoints(many, *[_change(rid, 1) for rid in range(10, 11 + hitpoints.FEW_PENDING)])
    assert [list(s.variables) for s in (few, many, closed)] == [["settled"]] * 3
    assert [len(s.timers) for s in (few, many, closed)] == [0, 1, 1]
    pending = len(many.variables["settled"].value[-1])
    many.advance(200 * HOUR_US // 1000)
    assert pending and not many.variables["settled"].value[-1]
    assert _hitpoints(many, _change(300, -5)) == [(300, 11 + hitpoints.FEW_PENDING, 6 + hitpoints.FEW_PENDING,
                                                   2 + hitpoints.FEW_PENDING)]


def test_stays_share_a_state_value_and_a_timer():
    """Made-up changes of two participants; the second has left at hour 15."""
    state = _Keyed(hitpoints.SharedHitpoints(), (1,))

    def send(*changes):
        texts = [f"1,{entity},1,{rid},{rid * HOUR_US},{delta},10,{end},a, b" for entity, rid, delta, end in changes]
        rows = state.send(*[{"group": 1, "change": text} for text in texts])
        assert {r["kind"] for r in rows} == {"a, b"}
        return [(r["entity_id"], r["request_id"], r["previous"], r["hitpoints"]) for r in rows]

    assert send((7, 10, -4, ""), (8, 11, -12, 15 * HOUR_US), (7, 12, 1, "")) == [
        (7, 10, 10, 6), (7, 12, 6, 7), (8, 11, 10, 0)]
    assert list(state.variables) == ["group"] and len(state.timers) == 1
    both = len(state.variables["group"].value[0])
    state.advance(16 * HOUR_US // 1000)
    assert len(state.variables["group"].value[0]) < both and not state.timers
    assert send((7, 20, -1, "")) == [(7, 20, 7, 6)]


def _request(rid, op, entity=None, initiative=None):
    return dict(
        request_id=rid, ts_us=rid * HOUR_US, op=op, kind="creature" if entity else None, entity_id=entity,
        initiative=initiative, invalid=False, known=entity is not None, spawn_request_id=None)


def _encounter():
    return _Keyed(turns.EncounterTurns(), (1,))


def _turns(state, *batch):
    return [(r["request_id"], r["turn_no"], r["round_no"], r["entity_id"]) for r in state.send(*batch) if r["acting"]]


def test_turns_in_order_are_emitted_once():
    state = _encounter()
    assert _turns(state, _request(1, "enrol", 7, 5), _request(2, "enrol", 8, 9), _request(3, "advance")) == [(3, 1, 1, 8)]
    assert _turns(state, _request(4, "advance")) == [(4, 2, 1, 7)]
    state.watermark_ms = 4 * HOUR_US // 1000
    assert _turns(state, _request(5, "advance"), _request(4, "advance")) == [(5, 3, 2, 8)]


def test_a_late_enrolment_corrects_the_later_turns():
    state = _encounter()
    _turns(state, _request(1, "enrol", 7, 5), _request(3, "advance"), _request(6, "advance"))
    assert _turns(state, _request(4, "enrol", 9, 2)) == [(6, 2, 1, 9)]
    assert _turns(state, _request(5, "withdraw", 7)) == [(6, 2, 1, 9)]


def test_a_long_encounter_takes_little_memory():
    """Each pending turn request costs far less than a row, and reaches the state store in parts."""
    state, n, longest = _encounter(), 50_000, []
    _turns(state, _request(1, "enrol", 7, 5), _request(2, "enrol", 8, 9))
    pending = state.variables["pending"]
    pending.put = lambda values: longest.append(len(values))
    pending.appendList = pending.put
    tracemalloc.start()
    rows = (Row(**_request(rid, "advance")) for rid in range(n + 2, 2, -1))
    turns_taken = sum(r.acting for r in state.processor.handleInputRows(state.key, rows, state))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert turns_taken == n and sum(longest) == n + 2 and max(longest) <= turns.STORED_AT_ONCE
    assert peak < 150 * n


def test_ended_encounters_are_forgotten():
    state = _encounter()
    _turns(state, _request(1, "enrol", 7, 5), _request(2, "enrol", 8, 5), _request(3, "delete", 9), _request(4, "advance"))
    state.advance(60 * HOUR_US // 1000)
    assert state.stored() == ["sealed"]
    assert _turns(state, _request(70, "enrol", 9, 1), _request(71, "advance")) == [(71, 2, 1, 8)]
    state.advance((70 + 24 * turns.ENDED_AFTER_DAYS) * HOUR_US // 1000)
    assert state.stored()
    state.advance((73 + 24 * turns.ENDED_AFTER_DAYS) * HOUR_US // 1000)
    assert not state.stored()
