"""A small gated recurrent network over word numbers, in numpy.

The output softmax is factored into classes: a word's probability is that of
its class times that of the word within the class.  Documents run side by side
in lanes; a lane's state is carried from window to window until the document
ends, so a text is scored whole.  Only the current window of every lane is laid
out, and windows grow longer as lanes run out, so one very long text takes no
more memory than many short ones.  Training backpropagates within windows, and
cuts long texts into stretches that run side by side.
"""

from __future__ import annotations

import heapq

import numpy as np

#: Word numbers: 0 stands for all words outside the vocabulary, 1 ends a text.
OTHER, END = 0, 1
STATE = 16
WINDOW = 16
LANES = 768
#: Words of a text that training runs through in one go.
STRETCH = 1_000
RATE = 0.1
#: Sum of squared gradients to start from: it keeps the first steps small.
CAUTION = 1e-7


def new_model(counts: np.ndarray, seed: int = 7) -> dict[str, np.ndarray]:
    """A network that starts out with the words' overall frequencies.

    ``counts`` are by word number; there must be a square number of them, as
    there are as many classes as words in a class.
    """
    rng, side = np.random.default_rng(seed), round(len(counts) ** 0.5)

    def small(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) * 0.1).astype(np.float32)

    share = np.log((counts + 0.1) / (counts + 0.1).sum()).reshape(side, side)
    total = np.logaddexp.reduce(share, axis=1)
    return {
        "inputs": small(len(counts), 3 * STATE), "state": small(STATE, 3 * STATE),
        "classes": small(STATE, side) * 0, "class_bias": total.astype(np.float32),
        "members": small(side, STATE, side) * 0, "member_bias": (share - total[:, None]).astype(np.float32),
    }


def first_squares(model: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    return {name: np.full_like(value, CAUTION) for name, value in model.items()}


def in_lanes(lengths: np.ndarray, lanes: int = LANES) -> tuple[np.ndarray, np.ndarray]:
    """Deal texts to lanes of similar length.

    Returns the texts' order, lane by lane, and the lanes' lengths, longest first.
    """
    loads = [(0, lane) for lane in range(min(lanes, len(lengths)))]
    own: list[list[int]] = [[] for _ in loads]
    for i in np.argsort(-lengths, kind="stable").tolist():
        load, lane = loads[0]
        own[lane].append(i)
        heapq.heapreplace(loads, (load + int(lengths[i]), lane))
    loads.sort(reverse=True)
    return np.array([i for _, lane in loads for i in own[lane]]), np.array([load for load, _ in loads])


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places of the stretches that begin at ``starts``, one stretch after another."""
    stops = np.cumsum(lengths)
    return np.repeat(starts - stops + lengths, lengths) + np.arange(stops[-1] if len(stops) else 0)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = np.clip(x, -60, 60)
    return x - np.log(np.exp(x) @ np.ones((x.shape[1], 1), x.dtype))


def _window(model: dict, before: np.ndarray, words: np.ndarray, h: np.ndarray, learn: bool):
    """Log-probabilities of a window's words, the state after it, and the gradients if ``learn``."""
    steps, lanes = words.shape
    fed = model["inputs"][before]
    goes_on = (before != END).astype(np.float32)[:, :, None]
    states = np.empty((steps, lanes, STATE), np.float32)
    kept = []
    for t in range(steps):
        h = h * goes_on[t]
        from_state = h @ model["state"]
        gates = _sigmoid(fed[t, :, : 2 * STATE] + from_state[:, : 2 * STATE])
        z, r = gates[:, :STATE], gates[:, STATE:]
        new = np.tanh(fed[t, :, 2 * STATE :] + r * from_state[:, 2 * STATE :])
        if learn:
            kept.append((h, z, r, new, from_state[:, 2 * STATE :]))
        h = new + z * (h - new)
        states[t] = h
    n_classes, n_members = model["member_bias"].shape
    flat, target = states.reshape(-1, STATE), words.ravel()
    real = np.flatnonzero(target >= 0)
    real = real[np.argsort(target[real] // n_members, kind="stable")]
    seen, target = flat[real], target[real]
    group, member = np.divmod(target, n_members)
    by_class = _log_softmax(seen @ model["classes"] + model["class_bias"])
    row = np.arange(len(target))
    found = by_class[row, group]
    edges = np.searchsorted(group, np.arange(n_classes + 1))
    grads = {name: np.zeros_like(value) for name, value in model.items()} if learn else None
    back = np.zeros_like(seen) if learn else None
    for k in range(n_classes):
        a, b = edges[k], edges[k + 1]
        if a == b:
            continue
        within = _log_softmax(seen[a:b] @ model["members"][k] + model["member_bias"][k])
        found[a:b] += within[row[: b - a], member[a:b]]
        if learn:
            error = np.exp(within)
            error[row[: b - a], member[a:b]] -= 1
            grads["members"][k] = seen[a:b].T @ error
            grads["member_bias"][k] = error.sum(axis=0)
            back[a:b] = error @ model["members"][k].T
    logs = np.zeros(words.size, np.float32)
    logs[real] = found
    if learn and len(real):
        error = np.exp(by_class)
        error[row, group] -= 1
        grads["classes"], grads["class_bias"] = seen.T @ error, error.sum(axis=0)
        to_states = np.zeros_like(flat)
        to_states[real] = back + error @ model["classes"].T
        to_states = to_states.reshape(states.shape)
        to_fed = np.empty_like(fed)
        carried = np.zeros((lanes, STATE), np.float32)
        for t in reversed(range(steps)):
            last, z, r, new, from_state = kept[t]
            d = carried + to_states[t]
            d_new = d * (1 - z) * (1 - new * new)
            d_z = d * (last - new) * z * (1 - z)
            d_r = d_new * from_state * r * (1 - r)
            to_fed[t] = np.concatenate([d_z, d_r, d_new], axis=1)
            to_state = np.concatenate([d_z, d_r, d_new * r], axis=1)
            grads["state"] += last.T @ to_state
            carried = (d * z + to_state @ model["state"].T) * goes_on[t]
        order = np.argsort(before, axis=None, kind="stable")
        ordered = before.ravel()[order]
        first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
        grads["inputs"][ordered[first]] = np.add.reduceat(to_fed.reshape(-1, 3 * STATE)[order], first)
        for name in grads:
            grads[name] /= len(real)
    return logs.reshape(words.shape), h, grads


def run(model: dict, words: np.ndarray, ends: np.ndarray, squares: dict | None = None) -> np.ndarray:
    """Natural log-probability of every word, given the words before it in its text.

    ``words`` holds the numbers of all texts one after another, ``ends`` each
    text's end.  The model learns on the way if ``squares`` is given, which keeps
    the sums of squared gradients between calls.
    """
    if squares is not None:
        ends = np.union1d(ends, np.arange(STRETCH, len(words), STRETCH))
    lengths = np.diff(ends, prepend=0)
    order, loads = in_lanes(lengths)
    places = spread((ends - lengths)[order], lengths[order])
    laid, first = words[places], np.cumsum(loads) - loads
    logs = np.empty(len(words), np.float32)
    h, before = np.zeros((len(loads), STATE), np.float32), np.full(len(loads), END)
    at = 0
    while at < loads[0]:
        # Lanes that have run out are left behind.
        live = int(np.searchsorted(-loads, -at, side="left"))
        steps = np.arange(at, min(at + max(WINDOW, WINDOW * LANES // live), loads[0]))
        inside = steps[:, None] < loads[:live]
        where = np.where(inside, first[:live] + steps[:, None], 0)
        now = np.where(inside, laid[where], -1)
        fed = np.vstack([before[:live], np.where(inside, now, END)[:-1]])
        found, h[:live], grads = _window(model, fed, now, h[:live], squares is not None)
        before[:live] = np.where(inside, now, END)[-1]
        logs[where[inside]] = found[inside]
        at = steps[-1] + 1
        for name, grad in (grads or {}).items():
            squares[name] += grad * grad
            model[name] -= RATE * grad / np.sqrt(squares[name])
    out = np.empty_like(logs)
    out[places] = logs
    return out
