"""Arrow batch kernels for many linear models at once.

Rows carry a small integer *group* (usually the class code).  The driver
ships a weight matrix ``W`` (one row per model slot) and, per group, the
slots that group takes part in with the sign (+1 or -1) its rows carry
there.  Rows of one group share slots and signs, so each kernel does one
matrix product per group and batch instead of per row and task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_SCHEMA = ("n int, grps array<int>, ids array<string>, codes binary, fmt int, "
                "indptr binary, indices binary, x binary")

# Block formats: dense float64 rows, or compressed rows (column indexes and
# values) with float32 values when every value is exactly a float32, else
# float64.  Feature vectors are mostly zeros, so compressed blocks are a
# fraction of the dense size.
DENSE, SPARSE32, SPARSE64 = 0, 1, 2


def pack_blocks(width: int, rows_per_block: int):
    """mapInArrow function: (id, grp, features) rows to dense blocks.

    A block holds up to ``rows_per_block`` rows as one float64 matrix in a
    binary column, so later passes read it without per-element conversion.
    """
    def fn(batches):
        ids, codes, mats, n = [], [], [], 0

        def flush():
            x = np.concatenate(mats) if len(mats) > 1 else mats[0]
            c = np.concatenate(codes) if len(codes) > 1 else codes[0]
            x = np.ascontiguousarray(x, dtype=np.float64)
            rows, cols = np.nonzero(x)
            fmt, indptr, indices, values = DENSE, b"", b"", x.tobytes()
            if rows.size * 1.5 < x.size:
                vals = x[rows, cols]
                v32 = vals.astype(np.float32)
                exact = np.array_equal(v32.astype(np.float64), vals)
                fmt = SPARSE32 if exact else SPARSE64
                counts = np.bincount(rows, minlength=x.shape[0])
                indptr = np.concatenate(([0], np.cumsum(counts))).astype(np.int32).tobytes()
                indices = cols.astype(np.int32).tobytes()
                values = (v32 if exact else vals).tobytes()
            return pa.RecordBatch.from_pydict({
                "n": pa.array([len(c)], pa.int32()),
                "grps": pa.array([sorted(set(int(v) for v in c))], pa.list_(pa.int32())),
                "ids": pa.array([sum(ids, [])], pa.list_(pa.string())),
                "codes": pa.array([c.astype(np.int32).tobytes()], pa.binary()),
                "fmt": pa.array([fmt], pa.int32()),
                "indptr": pa.array([indptr], pa.binary()),
                "indices": pa.array([indices], pa.binary()),
                "x": pa.array([values], pa.binary()),
            })

        for rb in batches:
            if rb.num_rows == 0:
                continue
            feats = rb.column("features")
            lengths = feats.value_lengths().to_numpy(zero_copy_only=False)
            if (lengths != width).any():
                raise ValueError(f"every vector must have {width} values")
            x = feats.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            g = rb.column("grp").to_numpy(zero_copy_only=False)
            rid = rb.column("id").to_pylist()
            start = 0
            while start < rb.num_rows:
                take = min(rows_per_block - n, rb.num_rows - start)
                mats.append(x[start:start + take])
                codes.append(g[start:start + take])
                ids.append(rid[start:start + take])
                n += take
                start += take
                if n == rows_per_block:
                    yield flush()
                    ids, codes, mats, n = [], [], [], 0
        if n:
            yield flush()
    return fn


def _blocks(batches, width):
    """(codes, matrix, ids) per block; plain (id, grp, features) rows are
    read as one block per Arrow batch."""
    for rb in batches:
        if "features" in rb.schema.names:
            if rb.num_rows == 0:
                continue
            feats = rb.column("features")
            lengths = feats.value_lengths().to_numpy(zero_copy_only=False)
            if (lengths != width).any():
                raise ValueError(f"every vector must have {width} values")
            x = feats.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            codes = rb.column("grp").to_numpy(zero_copy_only=False).astype(np.int32)
            yield codes, x, rb.column("id")
            continue
        ns = rb.column("n").to_numpy(zero_copy_only=False)
        cs = rb.column("codes")
        xs = rb.column("x")
        fmts = rb.column("fmt").to_numpy(zero_copy_only=False)
        ptrs, inds = rb.column("indptr"), rb.column("indices")
        idc = rb.column("ids") if "ids" in rb.schema.names else None
        for i in range(rb.num_rows):
            n = int(ns[i])
            codes = np.frombuffer(cs[i].as_buffer(), dtype=np.int32, count=n)
            if fmts[i] == DENSE:
                x = np.frombuffer(xs[i].as_buffer(), dtype=np.float64,
                                  count=n * width).reshape(n, width)
            else:
                indptr = np.frombuffer(ptrs[i].as_buffer(), dtype=np.int32)
                cols = np.frombuffer(inds[i].as_buffer(), dtype=np.int32)
                vals = np.frombuffer(xs[i].as_buffer(),
                                     dtype=np.float32 if fmts[i] == SPARSE32 else np.float64)
                x = np.zeros((n, width))
                x[np.repeat(np.arange(n), np.diff(indptr)), cols] = vals
            ids = idc[i].values if idc is not None else None
            yield codes, x, ids


def _groups(codes):
    order = np.argsort(codes, kind="stable")
    sc = codes[order]
    cuts = np.flatnonzero(np.diff(sc)) + 1
    starts = np.concatenate(([0], cuts))
    ends = np.concatenate((cuts, [len(sc)]))
    for s, e in zip(starts, ends):
        yield int(sc[s]), order[s:e]


# A row sent to the owner of a run: its nonzero positions and values.
ENTRY = np.dtype([("at", "<i4"), ("x", "<f8")])
# Steps ahead for which rows are judged; between them, what is free is interpolated.
AHEAD = np.array([1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 48, 64, 96, 128, 192, 256])
# How far, as a share of the way ahead, weights are expected to stray from it, and the greatest free distance.
STRAY, FAR = 0.125, 1e300


def _way_ahead(plan, runs: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The factors c and b of each run for each step of ``AHEAD``: weights w become
    c·w + b·g if the sum g of its violators' s·x stays as it is."""
    c, b, found = np.ones(len(runs)), np.zeros(len(runs)), []
    for ahead in range(1, AHEAD[-1] + 1):
        eta = plan.step[runs] / np.sqrt(steps + ahead)
        keep = 1.0 - eta * plan.reg[runs]
        c, b = keep * c, keep * b + eta / plan.n_train[runs]
        if ahead in AHEAD:
            found.append((c, b))
    return tuple(np.stack(factors, axis=1) for factors in zip(*found))


def _nearest(margin, slope, norms, c, b, length: float, count: int):
    """The ``count`` rows whose margin violation changes first on the way ahead; how far
    the weights may stray from it until another row's does, for each step of
    ``AHEAD``; and how many rows may have changed by then, and in all.

    With weights c·w + b·g + u a row's signed margin is c·m + b·slope + s·u·x, and |u·x| ≤ ‖u‖·‖x‖.
    """
    with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
        over = margin[:, None] * c + slope[:, None] * b - 1.0
        room = np.where(norms[:, None] > 0, np.where(margin[:, None] < 1.0, -over, over) / norms[:, None], FAR)
        due = np.column_stack([~(room > STRAY * length * np.abs(b)), np.ones(len(room), bool)]).argmax(axis=1)
    order = np.lexsort((room[np.arange(len(room)), np.minimum(due, len(AHEAD) - 1)], due))
    return (order[:count], room[order[count:]].min(axis=0, initial=FAR),
            np.bincount(due, minlength=len(AHEAD) + 1).cumsum())


def _entries(blocks: pa.Table, width: int, wanted: np.ndarray) -> pa.Array:
    """The rows at the sorted places ``wanted`` of a partition, each as packed entries."""
    out, start = [], 0
    for i, n in enumerate(blocks.column("n").to_pylist() if len(wanted) else []):
        here = wanted[(wanted >= start) & (wanted < start + n)] - start
        start += n
        fmt = blocks.column("fmt")[i].as_py()
        indptr, cols, vals = (np.frombuffer(blocks.column(name)[i].as_buffer(), kind) for name, kind in (
            ("indptr", np.int32), ("indices", np.int32), ("x", np.float32 if fmt == SPARSE32 else np.float64)))
        for row in here.tolist():
            if fmt == DENSE:
                x = vals[row * width:(row + 1) * width]
                at = np.flatnonzero(x)
                x = x[at]
            else:
                at, x = (v[indptr[row]:indptr[row + 1]] for v in (cols, vals))
            packed = np.empty(len(at), ENTRY)
            packed["at"], packed["x"] = at, x
            out.append(packed.tobytes())
    return pa.array(out, pa.binary())


def partial_gradients(bc, width: int, runs_per_part: int):
    """applyInArrow function for a partition of blocks and the weights sent to it:
    partial hinge-loss gradients of the runs that its rows take part in, and
    what :func:`descend` needs to go on without asking again.

    Broadcast value: a plan with ``n_dense``, ``dense_signs`` and ``group_runs``,
    and the partitions of each run.  The first ``n_dense`` runs take every row
    (one-against-all runs), with ``dense_signs[code]`` the signs of a group there
    (0 for no part), so they cost one matrix product per block and no gathering.
    ``group_runs`` {group: (run array, sign array)} lists the other runs of each
    group.  Weights come as (run, step, place, quota, weights, direction) rows, where
    the direction is a guess of the whole sum below.  Emits for each run the sum
    of s·x over margin violators (s·w·x < 1), the ``quota`` rows that change
    first if weights follow the direction, the distance free of other changes, how
    many rows are due to change, and from the first of its places its weights too.

    Blocks are sorted by group, so a group's weights are gathered once
    and its gradient is accumulated contiguously, then added to the run
    rows when the next group starts.
    """
    def fn(blocks: pa.Table, sent: pa.Table) -> pa.Table:
        plan, _ = bc.value
        sent = sent.take(pa.array(np.argsort(sent.column("run").to_numpy(), kind="stable"))).combine_chunks()
        runs = sent.column("run").to_numpy()
        w, ways = np.empty((len(runs), width)), np.zeros((len(runs), width))
        for i, (weights, direction) in enumerate(zip(sent.column("weights"), sent.column("direction"))):
            w[i] = np.frombuffer(weights.as_buffer(), np.float64)
            if direction.is_valid:
                ways[i] = np.frombuffer(direction.as_buffer(), np.float32)
        grad = np.zeros_like(w)
        n_rows = sum(blocks.column("n").to_pylist()) if blocks.num_rows else 0
        norms, margins, sides = np.empty(n_rows), np.empty((len(runs), n_rows)), np.zeros((len(runs), n_rows), np.int8)
        slopes = np.empty_like(margins)
        dense = runs[runs < plan.n_dense]
        nd, table = len(dense), plan.dense_signs[:, dense] if len(dense) else None
        slot = np.full(plan.n_runs, -1)
        slot[runs] = np.arange(len(runs))
        start, last, acc, slots, signs, wg, ahead = 0, None, None, None, None, None, None

        for codes, x, _ in _blocks(blocks.to_batches() if len(runs) else [], width):
            norms[start:start + len(x)] = np.sqrt(np.einsum("ij,ij->i", x, x))
            if nd:
                s = table[codes]
                m = x @ w[:nd].T * s
                grad[:nd] += ((m < 1.0) * s).T @ x
                margins[:nd, start:start + len(x)], sides[:nd, start:start + len(x)] = m.T, s.T
                slopes[:nd, start:start + len(x)] = (x @ ways[:nd].T * s).T
            for g, idx in _groups(codes):
                if g != last:
                    if acc is not None:
                        grad[slots] += acc
                    last, acc = g, None
                    members, signs = plan.group_runs.get(g, (np.zeros(0, np.int64), np.zeros(0)))
                    here = slot[members] >= 0
                    slots, signs = slot[members][here], signs[here]
                    if len(slots):
                        wg, ahead, acc = w[slots], ways[slots], np.zeros((len(slots), width))
                if acc is not None:
                    xg = x[idx] if len(idx) != x.shape[0] else x
                    m = xg @ wg.T * signs
                    acc += ((m < 1.0) * signs).T @ xg
                    at = np.ix_(slots, start + idx)
                    margins[at], sides[at], slopes[at] = m.T, signs[:, None], (xg @ ahead.T * signs).T
            start += len(x)
        if acc is not None:
            grad[slots] += acc

        near, free, due = [], [], []
        factors = zip(*_way_ahead(plan, runs, sent.column("step").to_numpy()))
        for i, ((c, b), quota) in enumerate(zip(factors, sent.column("quota").to_pylist())):
            mine = np.flatnonzero(sides[i])
            chosen, distance, counts = _nearest(
                margins[i, mine], slopes[i, mine], norms[mine], c, b, np.linalg.norm(ways[i]), quota)
            near.append(mine[chosen])
            free.append(distance.tobytes())
            due.append(counts.astype(np.int64).tobytes())
        places = np.unique(np.concatenate([np.zeros(0, np.int64), *near]))
        rows = _entries(blocks, width, places)
        ends = pa.array(np.cumsum([0, *map(len, near)]), pa.int32())
        taken = rows.take(pa.array(np.searchsorted(places, np.concatenate([np.zeros(0, np.int64), *near]))))
        first = pc.equal(sent.column("place"), 0)
        weights, direction = (pc.if_else(first, sent.column(name), pa.scalar(None, pa.binary()))
                              for name in ("weights", "direction"))
        return pa.table({
            "part": pa.array(runs // runs_per_part, pa.int32()), "run": sent.column("run"), "step": sent.column("step"),
            "place": sent.column("place"), "weights": weights, "direction": direction,
            "gradient": pa.array([g.tobytes() for g in grad], pa.binary()), "free": pa.array(free, pa.binary()),
            "due": pa.array(due, pa.binary()),
            "margins": pa.array([margins[i, at].tobytes() for i, at in enumerate(near)], pa.binary()),
            "sides": pa.array([sides[i, at].tobytes() for i, at in enumerate(near)], pa.binary()),
            "near": pa.ListArray.from_arrays(ends, taken)})
    return fn


def _steps(plan, run: int, t: int, w, direction, grad, free, m, near, counts, tol: float):
    """Steps of one run from step ``t`` while only rows of ``near`` can have changed
    sides.  Yields (count, step, stop, weights, gradient) for each of ``counts`` that
    is reached, and with count 0 where the run is then, unless it has ended.

    ``m`` are the signed margins of ``near``, whose rows carry their signs.
    """
    n, stop, start, first = plan.n_train[run], 0, w, t
    (c,), (b,) = _way_ahead(plan, np.array([run]), np.array([t]))
    below, slopes = m < 1.0, near @ grad
    while True:
        t += 1
        eta = plan.step[run] / math.sqrt(t)
        keep, old = 1.0 - eta * plan.reg[run], w
        w = keep * old + eta * (grad / n)
        if t >= 2 and np.linalg.norm(w - old) < tol * max(np.linalg.norm(w), 1.0):
            stop = t
        for count in counts:
            if count == t or stop and count > t:
                yield count, t, stop, w, None
        if stop or t >= counts[-1]:
            return
        m = keep * m + eta / n * slopes
        now = m < 1.0
        if (now != below).any():
            grad = grad + (now.astype(np.float64) - below) @ near
            below, slopes = now, near @ grad
        shrunk, pushed, room = (np.interp(t - first, AHEAD, values) for values in (c, b, free))
        if t - first > AHEAD[-1] or not np.linalg.norm(w - shrunk * start - pushed * direction) < room:
            yield 0, t, 0, w, grad
            return


def descend(bc, width: int, near_rows: int, counts: list[int], tol: float):
    """applyInArrow function: the next steps for one part of the runs, from their
    weights and all partial gradients.  Rows are read one batch at a time, so
    memory does not grow with the number of partial gradients.  Of the ``near_rows``
    rows that the next pass may send, each place gets as many as are due there."""
    def fn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (plan, homes), found = bc.value, {}
        for rb in batches:
            for i, run in enumerate(rb.column("run").to_pylist()):
                def values(name, dtype=np.float64):
                    return np.frombuffer(rb.column(name)[i].as_buffer(), dtype)
                here = found.setdefault(run, {
                    "grad": np.zeros(width), "way": np.zeros(width), "free": np.full(len(AHEAD), FAR), "near": [],
                    "due": np.zeros((len(homes[run]), len(AHEAD) + 2))})
                here["grad"] += values("gradient")
                here["free"] = np.minimum(here["free"], values("free"))
                here["due"][rb.column("place")[i].as_py(), 1:] = values("due", np.int64)
                here["near"].append((values("margins").copy(), values("sides", np.int8).copy(), rb.column("near")[i].as_py()))
                if rb.column("weights")[i].is_valid:
                    here["w"], here["t"] = values("weights").copy(), rb.column("step")[i].as_py()
                if rb.column("direction")[i].is_valid:
                    here["way"] = values("direction", np.float32).astype(np.float64)
        out = []
        for run, here in found.items():
            margins, sides, packed = zip(*here["near"])
            near = np.zeros((sum(map(len, packed)), width))
            for row, side, entries in zip(near, np.concatenate(sides), (e for part in packed for e in part)):
                values = np.frombuffer(entries, ENTRY)
                row[values["at"]] = side * values["x"]
            quotas = [1 + int(np.interp(near_rows, here["due"].sum(axis=0), due)) for due in here["due"]]
            for count, t, stop, w, grad in _steps(plan, run, here["t"], here["w"], here["way"], here["grad"],
                                                  here["free"], np.concatenate(margins), near, counts, tol):
                direction = None if grad is None else grad.astype(np.float32).tobytes()
                out.append((run, homes[run], quotas, count, t, stop, w.tobytes(), direction))
        columns = list(zip(*out))
        yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(columns, (
            pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.int32(), pa.int32(), pa.int32(), pa.binary(),
            pa.binary()))],
            names=["run", "homes", "quotas", "count", "step", "stop", "weights", "direction"])
    return fn


def count_kernel(bc, width: int):
    """Per model slot: rows scored, rows classified correctly (predicted
    index 1 when w·x > 0, and the row's index is 1 when its sign is +1),
    and rows with s·w·x < 1.  Emits one row per slot touched."""
    def fn(batches):
        w, gmap = bc.value
        acc = np.zeros((w.shape[0], 3), dtype=np.int64)
        for codes, x, _ in _blocks(batches, width):
            for g, idx in _groups(codes):
                entry = gmap.get(g)
                if entry is None:
                    continue
                slots, signs = entry
                m = x[idx] @ w[slots].T
                pos = signs > 0
                correct = np.where(pos, m > 0, m <= 0)
                acc[slots, 0] += len(idx)
                acc[slots, 1] += correct.sum(axis=0)
                acc[slots, 2] += ((m * signs) < 1.0).sum(axis=0)
        hit = np.flatnonzero(acc[:, 0])
        if hit.size:
            yield pa.RecordBatch.from_pydict({
                "slot": pa.array(hit.astype(np.int32)),
                "n": pa.array(acc[hit, 0]), "n_correct": pa.array(acc[hit, 1]),
                "n_violations": pa.array(acc[hit, 2])})
    return fn


def margin_kernel(bc, width: int):
    """Per row and model slot of its group: the margin w·x.
    Emits (slot, grp, id, margin) rows."""
    def fn(batches):
        w, gmap = bc.value
        for codes, x, ids in _blocks(batches, width):
            out_slot, out_id, out_m, out_g = [], [], [], []
            for g, idx in _groups(codes):
                entry = gmap.get(g)
                if entry is None:
                    continue
                slots, _ = entry
                m = x[idx] @ w[slots].T
                out_slot.append(np.broadcast_to(slots, m.shape).ravel())
                out_id.append(np.repeat(idx, len(slots)))
                out_m.append(m.ravel())
                out_g.append(np.full(m.size, g, dtype=np.int32))
            if not out_slot:
                continue
            rows = np.concatenate(out_id)
            yield pa.RecordBatch.from_pydict({
                "slot": pa.array(np.concatenate(out_slot).astype(np.int32)),
                "grp": pa.array(np.concatenate(out_g)),
                "id": ids.take(pa.array(rows)),
                "margin": pa.array(np.concatenate(out_m))})
    return fn


def multiclass_kernel(bc, width: int, mode: str):
    """One class per row from many binary models.

    Broadcast value: (W, first, second, n_classes).  ``mode='votes'``: model
    j votes for class ``first[j]`` when w·x > 0, else ``second[j]``; the
    class with most votes wins.  ``mode='margin'``: model j scores class
    ``first[j]`` with ``second[j]``·w·x; the highest score wins.  Ties go to
    the smallest class code (codes follow code-point order; models are
    sorted by class code for the margin mode).  Rows are (id, label,
    features); emits (id, label, predicted code or -1, value).
    """
    def fn(batches):
        w, first, second, n_classes = bc.value
        for rb in batches:
            if rb.num_rows == 0:
                continue
            feats = rb.column("features")
            lengths = feats.value_lengths().to_numpy(zero_copy_only=False)
            if (lengths != width).any():
                raise ValueError(f"every vector must have {width} values")
            x = feats.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            n = x.shape[0]
            if w.shape[0] == 0:
                pred = np.full(n, -1, dtype=np.int32)
                value = np.zeros(n) if mode == "votes" else np.full(n, np.nan)
            else:
                m = x @ w.T
                if mode == "votes":
                    winner = np.where(m > 0, first[None, :], second[None, :])
                    flat = (np.arange(n)[:, None] * n_classes + winner).ravel()
                    votes = np.bincount(flat, minlength=n * n_classes).reshape(n, n_classes)
                    pred = votes.argmax(axis=1).astype(np.int32)
                    value = votes.max(axis=1).astype(np.float64)
                else:
                    score = m * second[None, :]
                    best = score.argmax(axis=1)
                    pred = first[best].astype(np.int32)
                    value = score[np.arange(n), best]
            yield pa.RecordBatch.from_pydict({
                "id": rb.column("id"), "label": rb.column("label"),
                "pred": pa.array(pred), "value": pa.array(value, from_pandas=True)})
    return fn
