"""Ordered replay of identity steps onto the users table.

A signup reads which row currently holds its claimed device, and a profile
record without a user id reads which row currently holds its distinct id, so
the users table cannot be computed by independent keyed aggregates. What a
record can read or write is confined to its identity component (user ids and
distinct ids linked by records and stored rows), so the replay is partitioned
by component: Spark hash-partitions stored rows and records by component and
sorts each partition by (component, order), and one ``mapInPandas`` pass per
partition replays its components one after another. Different partitions
replay in parallel on all executors. What happens to each record is passed on
at once, so a partition holds the users of one component, not its records.

Property values stay out of the replay. It reports the stretches of each user's
life instead (see ``Stretches``), by which ``trackyard.operators.stretches``
folds the values with distributed aggregates. Only a replay that reports every
version of chosen properties carries their values along.
"""

from __future__ import annotations

import json
from collections import OrderedDict
from decimal import Decimal, InvalidOperation

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from trackyard.settings import IDENTITY_COLUMNS

REPLAY_INPUT_COLUMNS = [
    "component", "phase", "o0", "o1", "o2", "o3", "rtype", "uid", "flag", "distinct_id", "original_id",
    "source_pos", "payload", "first_id", "second_id",
]

# User ids cross into pandas as text: nullable 64-bit integers would become float64 there.
REPLAY_OUTPUT_SCHEMA = (
    "out STRING, id STRING, first_id STRING, second_id STRING, source_pos STRING, written BOOLEAN, "
    "props STRING, rec_pos STRING, method STRING, moved_id STRING, moved_second STRING, "
    "root STRING, first_step BIGINT, step BIGINT, w0 BIGINT, w1 BIGINT, w2 BIGINT, w3 BIGINT"
)

# Before every record and every stored row.
START = (-1, -1, -1, -1)


def _is_number_text(t: str) -> bool:
    return bool(t) and (t[0] == "-" or t[0].isdigit())


def _as_decimal(t: str | None) -> Decimal | None:
    """The number that a JSON text spells, if it is one."""
    if t is None or not _is_number_text(t):
        return None
    try:
        return Decimal(t)
    except InvalidOperation:
        return None


def _is_text_list(t: str) -> bool:
    if not t or t[0] != "[":
        return False
    try:
        v = json.loads(t)
    except ValueError:
        return False
    return isinstance(v, list) and all(isinstance(x, str) for x in v)


def _decimal_json(d: Decimal) -> str:
    """A number as JSON text without an exponent."""
    return format(d, "f")


class Stretches:
    """The stretches of users' lives between deletes and merges, and where their properties end up.

    A delete ends a user's stretch. A merge ends the stretches of both users and
    begins one that inherits from both, where the moved user's values win. Users
    that met neither have no stretch listed: their whole life is one.
    """

    def __init__(self):
        self.begun: list[tuple] = []  # (user, order of the record that began it, stretches it inherits from)
        self.current: dict[int, int] = {}

    def begin(self, rid: int, order: tuple, heirs_of: tuple = ()) -> None:
        self.current[rid] = len(self.begun)
        self.begun.append((rid, order, heirs_of))

    def now(self, rid: int) -> int:
        if rid not in self.current:
            self.begin(rid, START)
        return self.current[rid]

    def end(self, rid: int, order: tuple) -> int:
        """End a user's stretch; what is written to the same id later starts from nothing."""
        ended = self.now(rid)
        self.begin(rid, order)
        return ended

    def report(self, left: dict, out: list) -> None:
        """Append every stretch to ``out``, with the user ``left`` that holds its values at the end, if any.

        The stretches of one such user are numbered so that each comes after all
        it inherits from, which are the steps from ``first_step`` on, in rising precedence.
        """
        places = {}
        for rid, last in self.current.items():
            if rid not in left:
                continue
            order, todo = [], [last]
            while todo:
                at = todo.pop()
                order.append(at)
                todo.extend(self.begun[at][2])
            first = {}
            for step, at in enumerate(reversed(order)):
                first[at] = min([first[before] for before in self.begun[at][2]], default=step)
                places[at] = {"root": str(rid), "first_step": first[at], "step": step}
        for at, (rid, order, _) in enumerate(self.begun):
            out.append(_out_row("stretch", order, id=str(rid), **places.get(at, {})))


class UsersState:
    """Users table of one identity component while its records are replayed.

    Records arrive in order and every write moves its row to the end of the
    indexes, so the row last written for a device or login id is the last one
    listed, however many rows share that id.
    """

    def __init__(self, ids_only: bool):
        self.rows: dict[int, dict] = {}
        self.by_first: dict[str, OrderedDict] = {}
        self.by_second: dict[str, OrderedDict] = {}
        self.ids_only = ids_only
        self.changed: set[int] = set()
        self.stretches = Stretches()

    def _index(self, rid: int, col: str, old, new):
        idx = self.by_first if col == "first_id" else self.by_second
        if old is not None:
            holders = idx[old]
            del holders[rid]
            if not holders:
                del idx[old]
        if new is not None:
            idx.setdefault(new, OrderedDict())[rid] = None

    def set_identity(self, rid: int, col: str, value):
        row = self.rows[rid]
        self._index(rid, col, row[col], value)
        row[col] = value

    def ensure(self, rid: int) -> dict:
        if rid not in self.rows:
            self.rows[rid] = {"first_id": None, "second_id": None, "props": {}, "last": None, "pos": None, "written": False}
        return self.rows[rid]

    def delete(self, rid: int):
        row = self.rows.pop(rid, None)
        if row is not None:
            self._index(rid, "first_id", row["first_id"], None)
            self._index(rid, "second_id", row["second_id"], None)
            self.changed.add(rid)

    def touch(self, rid: int, order, pos):
        row = self.rows[rid]
        row["last"] = order
        row["pos"] = pos
        row["written"] = True
        self.changed.add(rid)
        if row["first_id"] is not None:
            self.by_first[row["first_id"]].move_to_end(rid)
        if row["second_id"] is not None:
            self.by_second[row["second_id"]].move_to_end(rid)

    def latest(self, holders: OrderedDict | None) -> int | None:
        """The row last written among those that hold an id."""
        return next(reversed(holders)) if holders else None


def _out_row(kind: str, order=(None, None, None, None), **values) -> tuple:
    """One output row; columns not given are NULL."""
    return (kind, *[values.get(column) for column in _OUT_COLUMNS[1:-4]], *[None if o is None else int(o) for o in order])


def _apply(st: UsersState, rec, out: list) -> None:
    """Apply one stored row or record to the component state and append what came of it to ``out``."""
    order = (rec.o0, rec.o1, rec.o2, rec.o3)
    t = rec.rtype
    pos = rec.source_pos
    if t == "stored":
        rid = int(rec.uid)
        row = st.ensure(rid)
        st.set_identity(rid, "first_id", rec.first_id)
        st.set_identity(rid, "second_id", rec.second_id)
        stored = json.loads(rec.payload) if rec.payload else {}
        row["props"] = {k: v for k, v in stored.items() if v is not None and v != "null"}
        row["last"] = order
        row["pos"] = pos
        row["written"] = False
        return
    if t == "identity":
        rid = int(rec.uid)
        st.ensure(rid)
        st.set_identity(rid, "second_id" if rec.flag else "first_id", rec.distinct_id)
        st.touch(rid, order, pos)
        return
    if t == "signup":
        u = int(rec.uid)
        found = st.latest(st.by_first.get(rec.original_id))
        if found is not None:
            old = st.rows[found]
            moved_first, moved_second = old["first_id"], old["second_id"]
            moved_props = dict(old["props"])
            if found != u:
                st.stretches.begin(u, order, (st.stretches.now(u), st.stretches.end(found, order)))
            st.delete(found)
            row = st.ensure(u)
            st.set_identity(u, "second_id", rec.distinct_id)
            st.set_identity(u, "first_id", moved_first)
            row["props"].update(moved_props)
            st.touch(u, order, pos)
            out.append(_out_row("merge", order, id=str(u), first_id=moved_first, second_id=rec.distinct_id, rec_pos=pos,
                                moved_id=str(found), moved_second=moved_second))
        else:
            st.ensure(u)
            st.set_identity(u, "first_id", rec.original_id)
            st.set_identity(u, "second_id", rec.distinct_id)
            st.touch(u, order, pos)
            out.append(_out_row("insert", order, id=str(u), first_id=rec.original_id, second_id=rec.distinct_id, rec_pos=pos))
        return
    # Profile records: resolve the row, then apply.
    if rec.uid is not None and not (isinstance(rec.uid, float) and pd.isna(rec.uid)):
        rid = int(rec.uid)
    else:
        rid = st.latest(st.by_second.get(rec.distinct_id))
        method = "second_id"
        if rid is None:
            rid = st.latest(st.by_first.get(rec.distinct_id))
            method = "first_id"
        if rid is None:
            method = "unknown_user"
        out.append(_out_row("resolve", order, id=None if rid is None else str(rid), rec_pos=pos, method=method))
    if rid is None:
        return
    if t == "profile_delete":
        if rid in st.rows:
            st.stretches.end(rid, order)
        st.delete(rid)
        return
    if st.ids_only:
        return
    payload = json.loads(rec.payload) if rec.payload else {}
    if t == "profile_unset":
        if rid in st.rows:
            row = st.rows[rid]
            for name in payload:
                if name not in IDENTITY_COLUMNS:
                    row["props"].pop(name, None)
            st.touch(rid, order, pos)
        return
    row = st.ensure(rid)
    props = row["props"]
    for name, vtext in payload.items():
        if name in IDENTITY_COLUMNS or vtext is None or vtext == "null":
            continue
        if t == "profile_set":
            props[name] = vtext
        elif t == "profile_set_once":
            if name not in props:
                props[name] = vtext
        elif t == "profile_append":
            if _is_text_list(vtext):
                props[name] = vtext
        elif t == "profile_increment":
            delta = _as_decimal(vtext)
            if delta is None:
                continue
            if name in props:
                base = _as_decimal(props[name])
                if base is None:
                    continue
            else:
                base = Decimal(0)
            props[name] = _decimal_json(base + delta)
    st.touch(rid, order, pos)


def _props_json(props: dict) -> str:
    """Properties as one JSON object whose values are the compact JSON texts."""
    return json.dumps(dict(sorted(props.items())), ensure_ascii=False, separators=(",", ":"))


def _finish(st: UsersState, out: list) -> None:
    """Append the component's final rows and its stretches to ``out``."""
    for rid, row in st.rows.items():
        out.append(_out_row("row", row["last"], id=str(rid), first_id=row["first_id"], second_id=row["second_id"],
                            source_pos=row["pos"], written=row["written"]))
    st.stretches.report(st.rows, out)


_OUT_COLUMNS = ["out", "id", "first_id", "second_id", "source_pos", "written", "props", "rec_pos", "method",
                "moved_id", "moved_second", "root", "first_step", "step", "w0", "w1", "w2", "w3"]


def _frame(out: list) -> pd.DataFrame:
    frame = pd.DataFrame(out, columns=_OUT_COLUMNS)
    for c in ("first_step", "step", "w0", "w1", "w2", "w3"):
        frame[c] = frame[c].astype("Int64")
    return frame


class Versions:
    """Reports a user's state after every record that changed it, in the watched columns."""

    def __init__(self, columns: tuple[str, ...]):
        self.columns = columns
        self.shown: dict[int, tuple | None] = {}

    def report(self, st: UsersState, rec, out: list) -> None:
        for rid in st.changed:
            row = st.rows.get(rid)
            props = {} if row is None else {c: row["props"][c] for c in self.columns if c in row["props"]}
            state = None if row is None else (row["first_id"], row["second_id"], props)
            if rid in self.shown and self.shown[rid] == state:
                continue
            self.shown[rid] = state
            first, second, _ = state or (None, None, None)
            out.append(_out_row("version", (rec.o0, rec.o1, rec.o2, rec.o3), id=str(rid), first_id=first, second_id=second,
                                rec_pos=rec.source_pos, written=row is not None, props=_props_json(props)))


def replay_partition(batches, ids_only: bool, watched: tuple[str, ...] = (), flush_rows: int = 10_000):
    """Replay every component of a partition whose rows arrive sorted by (component, phase, order).

    Components are replayed one after another in a single pass; only the
    state of the current component is held, and output is flushed in chunks.
    """
    component = None
    st = None
    versions = None
    out: list = []
    for pdf in batches:
        for rec in pdf.itertuples(index=False):
            if st is None or rec.component != component:
                if st is not None:
                    _finish(st, out)
                st, component = UsersState(ids_only), rec.component
                versions = Versions(watched) if watched else None
            st.changed.clear()
            _apply(st, rec, out)
            if versions is not None:
                versions.report(st, rec, out)
            if len(out) >= flush_rows:
                yield _frame(out)
                out = []
    if st is not None:
        _finish(st, out)
    yield _frame(out)


def replay(inputs: DataFrame, ids_only: bool = False, watched: tuple[str, ...] = ()) -> DataFrame:
    """Run the ordered replay per identity component (``component`` column of ``inputs``).

    The result holds one 'row' per user left, one 'stretch' per part of a life that
    a delete or merge bounds, and what came of the records: 'insert' or 'merge' for
    signups, 'resolve' for profile records without a user id, and a 'version' for
    every change of an id or of a ``watched`` property if any are named.

    Rows are hash-partitioned by component and sorted by (component, phase,
    order) inside each partition; one Python pass per partition replays its
    components back to back.
    """
    inp = inputs.select(*REPLAY_INPUT_COLUMNS).withColumn("uid", F.col("uid").cast("string"))
    # No fixed partition count: adaptive execution sizes the shuffle to the data.
    ordered = inp.repartition("component").sortWithinPartitions("component", "phase", "o0", "o1", "o2", "o3", "uid")
    out = ordered.mapInPandas(lambda it: replay_partition(it, ids_only, watched), REPLAY_OUTPUT_SCHEMA)
    return out.withColumns({c: F.col(c).cast("bigint") for c in ("id", "moved_id", "root")})


def payload_json(payload: F.Column) -> F.Column:
    """A payload map<string, variant> as one JSON object of compact JSON texts, for the replay."""
    return F.to_json(F.transform_values(payload, lambda k, v: F.to_json(v)))


def stored_props_json(columns: list[str]) -> F.Column:
    """Non-null stored property columns as one JSON object of compact JSON texts."""
    if not columns:
        return F.lit("{}")
    m = F.create_map(*[x for c in columns for x in (F.lit(c), F.to_json(F.col(f"`{c}`").cast("variant")))])
    return F.to_json(F.map_filter(m, lambda k, v: v.isNotNull()))
