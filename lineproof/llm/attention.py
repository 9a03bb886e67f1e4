"""A small causal self-attention model of subword ids, trained and run in numpy.

Every id has a code of three digits, frequent ids first. The model predicts
one digit after the other, each given the context and the digits before it,
so a probability costs 96 exponentials instead of one for every known id.
"""

from __future__ import annotations

import numpy as np

CONTEXT, SCORED = 8, 24  # positions of a window that only give context, and those that are scored
LENGTH = CONTEXT + SCORED
WIDTH, HIDDEN, DIGITS = 16, 24, 32
PAD, FIRST, END = 0, 1, 2  # ids before a text, at its beginning and behind it
SPECIAL = 3
MOST_IDS = DIGITS**3

_EARLIER = (np.arange(LENGTH) <= np.arange(CONTEXT, LENGTH)[:, None]).astype(np.float32)


def code_ids(counts: np.ndarray) -> np.ndarray:
    """The code of each id: its place in the order of falling counts."""
    if len(counts) > MOST_IDS:
        raise ValueError(f"the model knows {MOST_IDS} ids at most")
    code = np.empty(len(counts), np.int64)
    code[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    return code


def new_parameters(counts: np.ndarray, seed: int = 3) -> dict[str, np.ndarray]:
    """Starting parameters; the digits' biases follow the given id counts."""
    draw = np.random.default_rng(seed)
    normal = lambda *shape, scale=0.1: (draw.standard_normal(shape) * scale).astype(np.float32)
    sizes = np.zeros(MOST_IDS)
    sizes[code_ids(counts)] = counts + 0.5
    share = lambda x: np.log((x + 1e-3) / (x + 1e-3).sum(-1, keepdims=True)).astype(np.float32)
    return {
        "embed": normal(len(counts), WIDTH), "place": normal(LENGTH, WIDTH),
        **{name: normal(WIDTH, WIDTH, scale=0.25) for name in ("query", "key", "value")},
        "mix": normal(2 * WIDTH, HIDDEN, scale=0.3), "mix_bias": np.zeros(HIDDEN, np.float32),
        **{f"gate{k}": np.ones((DIGITS**k, HIDDEN), np.float32) for k in (1, 2)},
        **{f"out{k}": normal(HIDDEN, DIGITS) for k in range(3)},
        "bias0": share(sizes.reshape(DIGITS, -1).sum(1))[None], "bias1": share(sizes.reshape(DIGITS, DIGITS, -1).sum(2)),
        "bias2": share(sizes.reshape(-1, DIGITS)),
    }


def windows(ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows over texts, so that each id, and the end of each text, is predicted once.

    ``ids``: all texts' ids, ``starts``: where each begins. Returns the
    windows' input ids, the ids to predict (PAD where there is none) and the
    text of each window.
    """
    texts = len(starts) - 1
    size = np.diff(starts) + 1  # with the end
    stream = np.insert(ids, np.repeat(starts[1:], 1), END)
    begins = starts[:-1] + np.arange(texts)
    count = -(-size // SCORED)
    text = np.repeat(np.arange(texts), count)
    step = (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * SCORED
    at = step[:, None] + np.arange(SCORED)
    targets = np.where(at < size[text][:, None], stream[np.minimum(begins[text][:, None] + at, len(stream) - 1)], PAD)
    at = step[:, None] + np.arange(-CONTEXT, SCORED) - 1  # the id before the one to predict
    inputs = stream[np.clip(begins[text][:, None] + at, 0, len(stream) - 1)]
    inputs = np.where(at >= size[text][:, None], PAD, np.where(at >= 0, inputs, np.where(at == -1, FIRST, PAD)))
    return inputs, targets, text


def _hidden(p: dict[str, np.ndarray], inputs: np.ndarray) -> tuple:
    """The hidden state of every position to score, and the steps towards it.

    Scores stay small, so exponentials need no shift, and a column of ones
    beside the values sums up the attention weights in the same product.
    """
    h = p["embed"].take(inputs.ravel(), axis=0).reshape(*inputs.shape, WIDTH)
    h += p["place"]
    own = np.ascontiguousarray(h[:, CONTEXT:]).reshape(-1, WIDTH)
    flat = h.reshape(-1, WIDTH)
    q = (own @ (p["query"] * np.float32(WIDTH**-0.5))).reshape(-1, SCORED, WIDTH)
    k = (flat @ p["key"]).reshape(-1, LENGTH, WIDTH)
    v = np.ones((*inputs.shape, WIDTH + 1), h.dtype)
    v[..., :WIDTH] = (flat @ p["value"]).reshape(-1, LENGTH, WIDTH)
    weight = q @ k.transpose(0, 2, 1)
    np.exp(weight, out=weight)
    weight *= _EARLIER
    attended = (weight @ v).reshape(-1, WIDTH + 1)
    total = attended[:, WIDTH:]
    both = np.concatenate([own, attended[:, :WIDTH] / total], axis=1)
    hidden = both @ p["mix"]
    hidden += p["mix_bias"]
    return h, q, k, v[..., :WIDTH], weight, total, both, np.tanh(hidden, out=hidden)


def _digits(code: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each digit of the codes, the number that the digits before it form, and the digit."""
    return [(code >> 15 - 5 * k, code >> 10 - 5 * k & DIGITS - 1) for k in range(3)]


def log_probabilities(p: dict[str, np.ndarray], code: np.ndarray, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Natural log-probability of each id to predict, 0 where there is none."""
    real = np.flatnonzero(targets.ravel() != PAD)
    hidden = _hidden(p, inputs)[-1].take(real, axis=0)
    total, ones = np.zeros(len(real), hidden.dtype), np.ones(DIGITS, hidden.dtype)
    rows = np.arange(len(real)) * DIGITS
    for k, (before, digit) in enumerate(_digits(code[targets.ravel()[real]])):
        z = (hidden * p[f"gate{k}"].take(before, axis=0) if k else hidden) @ p[f"out{k}"]
        z += p[f"bias{k}"].take(before, axis=0) if k else p["bias0"]
        total += z.ravel().take(rows + digit)
        total -= np.log(np.exp(z, out=z) @ ones)
    out = np.zeros(targets.size)
    out[real] = total
    return out.reshape(targets.shape)


def _sum_rows(at: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different places in ``at``, and the sum of the rows for each."""
    order = np.argsort(at, kind="stable")
    at = at[order]
    first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
    return at[first], np.add.reduceat(rows.take(order, axis=0), first, axis=0)


def _slopes(p: dict[str, np.ndarray], code: np.ndarray, inputs: np.ndarray, targets: np.ndarray) -> dict[str, tuple]:
    """Gradients of the mean negative log-probability: for each parameter the rows that have one (all: a full slice) and their values."""
    h, q, k_, v, weight, total, both, hidden = _hidden(p, inputs)
    weight /= total.reshape(*weight.shape[:2], 1)
    real = (targets.ravel() != PAD)[:, None] / np.float32(max((targets != PAD).sum(), 1))
    g, rows, back = {}, {}, np.zeros_like(hidden)
    each, ones = np.arange(targets.size), np.ones((DIGITS, 1), hidden.dtype)
    for k, (before, digit) in enumerate(_digits(code[targets.ravel()])):
        gate = p[f"gate{k}"].take(before, axis=0) if k else None
        gated = hidden * gate if k else hidden
        z = gated @ p[f"out{k}"]
        z += p[f"bias{k}"].take(before, axis=0) if k else p["bias0"]
        np.exp(z, out=z)
        z *= real / (z @ ones)
        z[each, digit] -= real[:, 0]
        g[f"out{k}"] = gated.T @ z
        through = z @ p[f"out{k}"].T
        back += through * gate if k else through
        if k:
            rows[f"gate{k}"] = _sum_rows(before, through * hidden)
            rows[f"bias{k}"] = _sum_rows(before, z)
        else:
            g["bias0"] = z.sum(0, keepdims=True)
    back *= 1 - hidden * hidden
    g["mix"], g["mix_bias"] = both.T @ back, back.sum(0)
    back = (back @ p["mix"].T).reshape(len(inputs), SCORED, 2 * WIDTH)
    attended, flat = back[..., WIDTH:], lambda x: x.reshape(-1, WIDTH)
    d_value = weight.transpose(0, 2, 1) @ attended
    d_weight = attended @ v.transpose(0, 2, 1)
    d_weight -= (d_weight * weight).sum(-1, keepdims=True)
    d_weight *= weight
    d_query, d_key = d_weight @ k_ * np.float32(WIDTH**-0.5), d_weight.transpose(0, 2, 1) @ q
    own = h[:, CONTEXT:]
    g["query"], g["key"], g["value"] = flat(own).T @ flat(d_query), flat(h).T @ flat(d_key), flat(h).T @ flat(d_value)
    d_h = d_key @ p["key"].T + d_value @ p["value"].T
    d_h[:, CONTEXT:] += back[..., :WIDTH] + d_query @ p["query"].T
    g["place"] = d_h.sum(0)
    rows["embed"] = _sum_rows(inputs.ravel(), flat(d_h))
    return {name: (slice(None), slope) for name, slope in g.items()} | rows


def gradients(p: dict[str, np.ndarray], code: np.ndarray, inputs: np.ndarray, targets: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean negative log-probability, in the shape of the parameters."""
    g = {name: np.zeros_like(value) for name, value in p.items()}
    for name, (rows, slope) in _slopes(p, code, inputs, targets).items():
        g[name][rows] = slope
    return g


class Learner:
    """Parameters that follow the gradients of one lot of windows after the other (Adagrad).

    ``squares`` sums up each parameter's squared gradients; a learner that
    starts with another's parameters and squares goes on where that one stopped.
    """

    def __init__(self, parameters: dict[str, np.ndarray], squares: dict[str, np.ndarray], code: np.ndarray, seed: int = 0):
        self.parameters = {name: value.copy() for name, value in parameters.items()}
        self.squares = {name: value.copy() for name, value in squares.items()}
        self.code, self.draw = code, np.random.default_rng(seed)

    def learn(self, inputs: np.ndarray, targets: np.ndarray, rate: float = 0.1, batch: int = 64) -> None:
        """One pass over the windows in random order. Rows without a gradient stay as they are."""
        order = self.draw.permutation(len(inputs))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            for name, (rows, slope) in _slopes(self.parameters, self.code, inputs[chosen], targets[chosen]).items():
                squares = self.squares[name][rows] + slope * slope
                self.squares[name][rows] = squares
                self.parameters[name][rows] -= np.float32(rate) * slope / np.sqrt(squares)


def new_squares(parameters: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    return {name: np.full_like(value, 1e-6) for name, value in parameters.items()}
