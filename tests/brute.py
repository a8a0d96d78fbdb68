"""Plain-Python versions of the stateful jobs, written straight from their rules.

They walk every request one at a time, which is what the Spark jobs avoid;
tests compare the two on small tables.
"""

from __future__ import annotations

import bisect
from collections import defaultdict


def attribute_turns(stays: list[dict], advances: list[dict]) -> list[tuple]:
    """Successor rule over one request at a time.

    ``stays`` are membership log rows, ``advances`` turn requests (copies
    allowed). Returns ``(request_id, encounter_id, ts, turn_no, round_no,
    kind, entity_id)`` rows.
    """
    events = defaultdict(list)
    for s in stays:
        key = (-s["initiative"], s["enrol_request_id"])
        who = (s["kind"], s["entity_id"])
        events[s["encounter_id"]].append((s["enrol_request_id"], "enrol", key, who))
        if s["withdraw_request_id"] is not None:
            events[s["encounter_id"]].append((s["withdraw_request_id"], "withdraw", key, who))
    seen = set()
    for a in advances:
        if a["request_id"] in seen:
            continue
        seen.add(a["request_id"])
        events[a["encounter_id"]].append((a["request_id"], "advance", a["ts"], None))
    out = []
    for encounter, evs in events.items():
        evs.sort(key=lambda e: e[0])
        members: dict[tuple, tuple] = {}
        cursor, rnd, turn_no = None, 1, 0
        for rid, op, payload, who in evs:
            if op == "enrol":
                members[payload] = who
            elif op == "withdraw":
                del members[payload]
                if not members:
                    cursor, rnd = None, 1
            else:
                if not members:
                    continue
                keys = sorted(members)
                if cursor is None:
                    nxt, rnd = keys[0], 1
                else:
                    i = bisect.bisect_right(keys, cursor)
                    if i < len(keys):
                        nxt = keys[i]
                    else:
                        nxt, rnd = keys[0], rnd + 1
                cursor = nxt
                turn_no += 1
                kind, entity_id = members[nxt]
                out.append((rid, encounter, payload, turn_no, rnd, kind, entity_id))
    return out


def floored(start: int, deltas: list[int]) -> list[int]:
    """Values after each change with the zero floor on negative changes."""
    values, v = [], start
    for d in deltas:
        v = max(0, v + d) if d < 0 else v + d
        values.append(v)
    return values


def replay(roster, save_times, saves, logs) -> tuple[list[tuple], list[tuple], list[tuple], list[tuple]]:
    """Every request of every encounter, one at a time, loads, saves, resets and restarts included.

    ``roster`` holds typed stored rows, ``save_times`` the ``encounter_id``
    and ``saved_at`` of every saved list, ``saves`` their restored rows (with
    ``saved_at``, ``pos``, ``is_current``) and ``logs`` the request logs as
    lists of dicts. Returns the final entities, saved lists and cursors as
    ``(encounter_id, kind, entity_id, state, name, armor_class, hitpoints,
    initiative, is_current, round_no)``, the outcomes of the control requests
    as ``(request_id, encounter_id, op, applied, available, active)``, the
    stored rosters as ``(encounter_id, request_id, saved_at, kind, entity_id,
    name, armor_class, hitpoints)``, and what each restart cost as
    ``(request_id, encounter_id, active_before, active_after, lost, returned,
    changed_hitpoints, creatures_gone, rounds_lost, saved_at)``.
    """
    requests = defaultdict(dict)
    for name, rows in logs.items():
        for r in rows:
            requests[r["encounter_id"]][(name, r["request_id"])] = r
    stored_by = defaultdict(dict)
    for r in roster:
        stored_by[r["encounter_id"]][(r["kind"], r["entity_id"])] = (
            r["name"], r["armor_class"], r["hitpoints"])
    saves_by = defaultdict(lambda: defaultdict(list))
    for r in save_times:
        saves_by[r["encounter_id"]][r["saved_at"]] = []
    for r in sorted(saves, key=lambda r: r["pos"]):
        saves_by[r["encounter_id"]][r["saved_at"]].append(r)
    out, outcomes, kept, costs = [], [], [], []
    for enc in set(requests) | set(stored_by) | set(saves_by):
        stored = dict(stored_by[enc])
        live = {k: [v[0], v[1], v[2], "available", None, None, None] for k, v in stored.items()}
        cursor, rnd, cleared, actor = None, 1, None, None

        def active():
            return {v[5]: k for k, v in live.items() if v[3] == "active"}
        for (name, rid), r in sorted(requests[enc].items(), key=lambda kv: kv[0][1]):
            if name == "turn_advances":
                members = active()
                if members:
                    keys = sorted(members)
                    if cursor is None:
                        cursor, rnd = keys[0], 1
                    else:
                        later = [k for k in keys if k > cursor]
                        cursor, rnd = (later[0], rnd) if later else (keys[0], rnd + 1)
                    actor = members[cursor]
            elif name == "hp_changes":
                e = live.get((r["kind"], r["entity_id"]))
                if e and e[3] == "active" and r["delta"] is not None:
                    e[6] = max(0, e[6] + r["delta"]) if r["delta"] < 0 else e[6] + r["delta"]
            elif name == "spawn_requests":
                ac = 10 if r["armor_class"] is None else r["armor_class"]
                hp = 10 if r["hitpoints"] is None else r["hitpoints"]
                n = 1 if r["amount"] is None else r["amount"]
                if not (1 <= ac <= 30 and hp >= 0 and n >= 1):
                    continue
                top = max((k[1] for k, v in live.items() if v[3] != "deleted"), default=0)
                base = r["name"] or ""
                for i in range(1, n + 1):
                    live[("creature", top + i)] = [base if n == 1 else f"{base} {i}", ac, hp,
                                                   "available", None, None, None]
            elif name == "enrol_requests":
                e = live.get((r["kind"], r["entity_id"]))
                ok = r["entity_id"] is not None and r["initiative"] is not None \
                    and 1 <= r["initiative"] <= 30
                if ok and e and e[3] == "available":
                    e[3:7] = ["active", r["initiative"], (-r["initiative"], rid, 0), e[2]]
            elif name == "withdraw_requests":
                e = live.get((r["kind"], r["entity_id"]))
                if e and e[3] == "active":
                    e[3], e[4] = "available", None
                    if not active():
                        cursor, rnd, actor = None, 1, None
            elif name == "delete_requests":
                e = live.get(("creature", r["entity_id"]))
                if e and e[3] == "available":
                    e[3] = "deleted"
            else:
                op, idle = r.get("op", "restart"), not active()
                old = {k: v[6] for k, v in live.items() if v[3] == "active"}
                creatures, old_round = {k for k, v in live.items() if k[0] == "creature" and v[3] != "deleted"}, rnd
                applied = op in ("reset", "restart") or idle and op in ("save", "load")
                if applied and op == "save":
                    stored = {k: (v[0], v[1], v[2]) for k, v in live.items() if v[3] != "deleted"}
                    kept += [(enc, rid, r["ts"], *k, *v) for k, v in stored.items()]
                elif applied:
                    live = {k: [v[0], v[1], v[2], "available", None, None, None] for k, v in stored.items()}
                    cursor, rnd, actor = None, 1, None
                    if op == "reset":
                        cleared = max(cleared or r["ts"], r["ts"])
                    usable = [s for s in saves_by[enc] if s <= r["ts"] and (cleared is None or s > cleared)]
                    for s in saves_by[enc][max(usable)] if usable and op != "reset" else []:
                        k, key = (s["kind"], s["entity_id"]), (-s["initiative"], rid, s["pos"])
                        leaves_with = live[k][2] if k in live else s["hitpoints"]
                        live[k] = [s["name"], s["armor_class"], leaves_with, "active", s["initiative"], key,
                                   s["hitpoints"]]
                        if s["is_current"]:
                            cursor, actor = key, k
                if name == "restarts":
                    new = {k: v[6] for k, v in live.items() if v[3] == "active"}
                    costs.append((rid, enc, len(old), len(new), len(old.keys() - new), len(new.keys() - old),
                                  sum(old[k] != new[k] for k in old.keys() & new), len(creatures - live.keys()),
                                  old_round - rnd, max(usable, default=None)))
                states = [v[3] for v in live.values()]
                outcomes.append((rid, enc, op, applied, states.count("available"), states.count("active")))
        for (kind, eid), v in live.items():
            if v[3] == "deleted":
                continue
            is_active = v[3] == "active"
            out.append((enc, kind, eid, v[3], v[0], v[1], v[6] if is_active else v[2],
                        v[4] if is_active else None, is_active and v[5] == cursor, rnd))
        usable = [s for s in saves_by[enc] if cleared is None or s > cleared]
        for s in saves_by[enc][max(usable)] if usable else []:
            out.append((enc, s["kind"], s["entity_id"], "saved", s["name"], s["armor_class"], s["hitpoints"],
                        s["initiative"], s["is_current"], None))
        out.append((enc, *(actor or (None, None)), "cursor", None, None, None, None, None, rnd))
    return out, outcomes, kept, costs
