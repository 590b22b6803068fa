"""A small gated recurrent network over class codes, in numpy.

The output has two levels: the group of the next code, then the code within its
group. Each word needs two small softmaxes instead of one over all codes.

Documents run side by side in lanes. State starts at zero with each document
and is carried from window to window until its end.
"""

from __future__ import annotations

import numpy as np

UNITS = 32
WINDOW = 24
LANES = 128
RATE = 0.01
# Codes in a group of the output; the number of codes must be a multiple of it.
MEMBERS = 16


def start_weights(classes: int, share: np.ndarray, seed: int = 5) -> list[np.ndarray]:
    """Input, recurrent gate and recurrent candidate weights, then weights and bias of groups and of their members.

    The biases start at the logs of the codes' shares.
    """
    rng = np.random.default_rng(seed)
    draw = lambda *shape: (rng.normal(size=shape) / np.sqrt(UNITS)).astype(np.float32)
    by_group = (share + 1e-6).reshape(-1, MEMBERS)
    groups, small = len(by_group), np.float32(0.1)
    recurrent = [draw(classes, 3 * UNITS), draw(UNITS, 2 * UNITS), draw(UNITS, UNITS)]
    return [*recurrent, draw(UNITS, groups) * small, np.log(by_group.sum(axis=1)).astype(np.float32), draw(groups, UNITS, MEMBERS) * small, np.log(by_group).astype(np.float32)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """In place."""
    np.negative(x, out=x)
    np.exp(x, out=x)
    x += 1
    return np.reciprocal(x, out=x)


def _step(weights: list[np.ndarray], x: np.ndarray, h: np.ndarray, z_r: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The next state, from the input's part ``x``. Gates go to ``z_r`` and candidates to ``n``."""
    np.matmul(h, weights[1], out=z_r)
    z_r += x[:, : 2 * UNITS]
    _sigmoid(z_r)
    np.matmul(z_r[:, UNITS:] * h, weights[2], out=n)
    n += x[:, 2 * UNITS :]
    np.tanh(n, out=n)
    new = h - n
    new *= z_r[:, :UNITS]
    new += n
    return new


def _chances(h: np.ndarray, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """The softmax of one level of the output."""
    out = h @ weights
    out += bias
    # State lies between -1 and 1, so outputs only need a shift if the weights are very large.
    if (np.abs(weights).sum(axis=0) + np.abs(bias)).max() > 60:
        out -= out.max(axis=1, keepdims=True)
    np.exp(out, out=out)
    out /= (out @ np.ones(len(bias), dtype=np.float32))[:, None]
    return out


def _by_group(codes: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """An order that brings codes of one group together, and each present group with its slice of that order."""
    group = (codes // MEMBERS).astype(np.uint8)
    ends = np.cumsum(np.bincount(group))
    return np.argsort(group, kind="stable"), [(g, slice(a, b)) for g, (a, b) in enumerate(zip([0, *ends[:-1]], ends, strict=True)) if a < b]


def _output_errors(weights: list[np.ndarray], h: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """How the mean loss over these states changes with each state, and with the four output weights."""
    scale = np.float32(1 / len(h))

    def level(h: np.ndarray, w: np.ndarray, b: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        wrong = _chances(h, w, b)
        wrong[np.arange(len(h)), at] -= 1
        wrong *= scale
        return wrong @ w.T, h.T @ wrong, np.ones(len(h), dtype=np.float32) @ wrong

    order, groups = _by_group(target)
    h, target = h.take(order, axis=0), target[order]
    back, of_groups, of_bias = level(h, weights[3], weights[4], target // MEMBERS)
    of_members, of_member_bias = np.zeros_like(weights[5]), np.zeros_like(weights[6])
    for g, part in groups:
        more, of_members[g], of_member_bias[g] = level(h[part], weights[5][g], weights[6][g], target[part] % MEMBERS)
        back[part] += more
    out = np.empty_like(back)
    out[order] = back
    return out, [of_groups, of_bias, of_members, of_member_bias]


def in_lanes(codes: np.ndarray, bounds: np.ndarray, end: int, lanes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deal documents to lanes, longest first to the shortest lane: positions by lane and step, given codes, lane lengths.

    The given code at a document's first word is ``end``, which also tells that
    state starts anew there. Lanes come longest first; -1 fills their ends.
    """
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    filled = np.zeros(min(lanes, max(len(sizes), 1)), dtype=np.int64)
    parts: list[list[int]] = [[] for _ in filled]
    for doc in order:
        lane = int(filled.argmin())
        parts[lane].append(doc)
        filled[lane] += sizes[doc]
    by_length = np.argsort(-filled, kind="stable")
    places = np.full((int(filled.max(initial=0)), len(filled)), -1, dtype=np.int64)
    for column, lane in enumerate(by_length):
        if parts[lane]:
            places[: filled[lane], column] = np.concatenate([np.arange(bounds[d], bounds[d + 1]) for d in parts[lane]])
    given = np.empty(len(codes), dtype=np.int64)
    given[1:] = codes[:-1]
    given[bounds[:-1][sizes > 0]] = end
    return places, given, filled[by_length]


def train(weights: list[np.ndarray], codes: np.ndarray, bounds: np.ndarray, end: int) -> list[np.ndarray]:
    """One pass over the documents by back-propagation through windows of ``WINDOW`` steps, with Adam."""
    weights = [w.copy() for w in weights]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    places, given, lengths = in_lanes(codes, bounds, end, LANES)
    h, update = np.zeros((places.shape[1], UNITS), dtype=np.float32), 0
    for at in range(0, len(places), WINDOW):
        active = int((lengths > at).sum())
        window = places[at : at + WINDOW, :active]
        c = np.where(window >= 0, given[window], end)
        going = (c != end).astype(np.float32)[:, :, None]
        x, shape = weights[0].take(c, axis=0), (len(window), active, UNITS)
        old, new, n = np.empty(shape, np.float32), np.empty(shape, np.float32), np.empty(shape, np.float32)
        z_r = np.empty((*shape[:2], 2 * UNITS), np.float32)
        h = h[:active]
        for k in range(len(window)):
            np.multiply(h, going[k], out=old[k])
            new[k] = h = _step(weights, x[k], old[k], z_r[k], n[k])
        real = np.flatnonzero(window.ravel() >= 0)
        from_out = np.zeros((window.size, UNITS), dtype=np.float32)
        from_out[real], of_output = _output_errors(weights, new.reshape(-1, UNITS).take(real, axis=0), codes[window.ravel()[real]])
        from_out = from_out.reshape(shape)
        # What each step needs besides the error that comes back from later steps is worked out for the whole window.
        z, r = z_r[:, :, :UNITS], z_r[:, :, UNITS:]
        by_n, by_z, by_r = (1 - z) * (1 - n * n), (old - n) * z * (1 - z), old * r * (1 - r)
        to_gates, to_n = np.empty_like(z_r), np.empty_like(n)
        gates_back, n_back = np.ascontiguousarray(weights[1].T), np.ascontiguousarray(weights[2].T)
        back = np.zeros(shape[1:], dtype=np.float32)
        for k in range(len(window) - 1, -1, -1):
            back += from_out[k]
            np.multiply(back, by_z[k], out=to_gates[k, :, :UNITS])
            np.multiply(back, by_n[k], out=to_n[k])
            through_n = to_n[k] @ n_back
            np.multiply(through_n, by_r[k], out=to_gates[k, :, UNITS:])
            back *= z[k]
            through_n *= r[k]
            back += through_n
            back += to_gates[k] @ gates_back
            back *= going[k]
        c, to_gates, to_n = c.ravel(), to_gates.reshape(-1, 2 * UNITS), to_n.reshape(-1, UNITS)
        grads = [np.zeros_like(weights[0]), old.reshape(-1, UNITS).T @ to_gates, (r * old).reshape(-1, UNITS).T @ to_n, *of_output]
        order = np.argsort(c.astype(np.uint8), kind="stable")
        used, first_at = np.unique(c[order], return_index=True)
        grads[0][used, : 2 * UNITS] = np.add.reduceat(to_gates.take(order, axis=0), first_at, axis=0)
        grads[0][used, 2 * UNITS :] = np.add.reduceat(to_n.take(order, axis=0), first_at, axis=0)
        update += 1
        for w, g, m, v in zip(weights, grads, first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= RATE * (m / (1 - 0.9**update)) / (np.sqrt(v / (1 - 0.999**update)) + 1e-8)
    return weights


def log_likelihood(weights: list[np.ndarray], codes: np.ndarray, bounds: np.ndarray, end: int) -> np.ndarray:
    """The natural log probability of each document's codes."""
    places, given, lengths = in_lanes(codes, bounds, end, 4 * LANES)
    h, score = np.zeros((places.shape[1], UNITS), dtype=np.float32), np.zeros(len(codes) + 1)
    z_r, n = np.empty((len(h), 2 * UNITS), np.float32), np.empty_like(h)
    for at in range(0, len(places), WINDOW):
        hidden, rows = [], []
        for t in range(at, min(at + WINDOW, len(places))):
            active = int((lengths > t).sum())
            row = places[t, :active]
            c = given[row]
            h = h[:active] * (c != end)[:, None]
            h = _step(weights, weights[0].take(c, axis=0), h, z_r[:active], n[:active])
            hidden.append(h)
            rows.append(row)
        row, h_all = np.concatenate(rows), np.concatenate(hidden)
        order, groups = _by_group(codes[row])
        row, h_all = row[order], h_all.take(order, axis=0)
        target, each = codes[row], np.arange(len(row))
        chance = _chances(h_all, weights[3], weights[4])[each, target // MEMBERS]
        score[row] = np.log(np.maximum(chance, 1e-37))
        for g, part in groups:
            chance = _chances(h_all[part], weights[5][g], weights[6][g])[each[: part.stop - part.start], target[part] % MEMBERS]
            score[row[part]] += np.log(np.maximum(chance, 1e-37))
    total = np.concatenate(([0.0], np.cumsum(score[:-1])))
    return total[bounds[1:]] - total[bounds[:-1]]
