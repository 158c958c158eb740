"""A record-at-a-time model of the users table, used as a brute-force check of the fold.

It applies every record to one dictionary in arrival order, scanning all rows
for each lookup. It is deliberately simple and shares no code with the
distributed fold.
"""

from __future__ import annotations

import json
from decimal import Decimal

IDENTITY = ("id", "first_id", "second_id")


def _num(text):
    if text is None:
        return None
    v = json.loads(text, parse_float=Decimal)
    if isinstance(v, bool) or not isinstance(v, (int, Decimal)):
        return None
    return Decimal(v)


def _text_list(text):
    v = json.loads(text)
    return isinstance(v, list) and all(isinstance(x, str) for x in v)


def run_model(stored: list[dict], records: list[dict], ids_only: bool = False):
    """Final rows (id -> dict) and resolution of each profile record (source_pos -> (id, method))."""
    table = {}
    for s in stored:
        table[s["id"]] = {"first_id": s["first_id"], "second_id": s["second_id"], "props": dict(s["props"]),
                          "last": (0, s["seq"]), "pos": s["source_pos"]}
    resolved = {}

    def latest(pred):
        best = None
        for rid, row in table.items():
            if pred(row) and (best is None or row["last"] > table[best]["last"]):
                best = rid
        return best

    def new_row():
        return {"first_id": None, "second_id": None, "props": {}, "last": None, "pos": None}

    for i, r in enumerate(records):
        now = (1, i)
        t = r["rtype"]
        if t == "identity":
            row = table.setdefault(r["uid"], new_row())
            row["second_id" if r["flag"] else "first_id"] = r["distinct_id"]
            row["last"], row["pos"] = now, r["source_pos"]
        elif t == "signup":
            found = latest(lambda row: row["first_id"] == r["original_id"])
            if found is not None:
                old = table.pop(found)
                row = table.setdefault(r["uid"], new_row())
                row["first_id"] = old["first_id"]
                row["second_id"] = r["distinct_id"]
                row["props"].update(old["props"])
            else:
                row = table.setdefault(r["uid"], new_row())
                row["first_id"], row["second_id"] = r["original_id"], r["distinct_id"]
            row["last"], row["pos"] = now, r["source_pos"]
        else:
            if r["uid"] is not None:
                rid, how = r["uid"], "user_id"
            else:
                rid, how = latest(lambda row: row["second_id"] == r["distinct_id"]), "second_id"
                if rid is None:
                    rid, how = latest(lambda row: row["first_id"] == r["distinct_id"]), "first_id"
                if rid is None:
                    how = "unknown_user"
            resolved[r["source_pos"]] = (rid, how)
            if rid is None:
                continue
            if t == "profile_delete":
                table.pop(rid, None)
                continue
            if ids_only:
                continue
            # Null values count in unsets only, where any value is a placeholder.
            named = {k: v for k, v in json.loads(r["payload"] or "{}").items() if k not in IDENTITY}
            payload = {k: v for k, v in named.items() if t == "profile_unset" or v != "null"}
            if t == "profile_unset":
                if rid in table:
                    for k in payload:
                        table[rid]["props"].pop(k, None)
                    table[rid]["last"], table[rid]["pos"] = now, r["source_pos"]
                continue
            row = table.setdefault(rid, new_row())
            props = row["props"]
            for k, v in payload.items():
                if t == "profile_set":
                    props[k] = v
                elif t == "profile_set_once" and k not in props:
                    props[k] = v
                elif t == "profile_append" and _text_list(v):
                    props[k] = v
                elif t == "profile_increment" and _num(v) is not None:
                    base = _num(props[k]) if k in props else Decimal(0)
                    if base is not None:
                        props[k] = str(base + _num(v))
            row["last"], row["pos"] = now, r["source_pos"]
    return table, resolved


def normalize(props: dict) -> dict:
    """Property values compared as parsed JSON, numbers as decimals."""
    return {k: json.loads(v, parse_float=Decimal) if isinstance(v, str) else v for k, v in props.items()}
