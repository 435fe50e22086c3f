"""A gated recurrent language model in NumPy with a class-factored output.

The chance of a word is that of its class times that of the word within the class, so
a step needs two small softmaxes instead of one over the vocabulary. Training cuts
backpropagation after a window of steps; the state itself runs on through windows, in
training and in scoring, and starts anew with each document. Token 0 ends a document
and is what the first word is predicted from.

States and gates lie in memory by column, so that work on single gates runs over
neighbouring numbers; large tables of chances are made in parts that fit the processor's cache.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

STATE, CLASSES, PER_CLASS = 16, 64, 64
WORDS = CLASSES * PER_CLASS
WINDOW, RATE = 32, 0.01
#: Tokens gathered before they are learned, side by side in at most so many streams of so many windows or more.
BLOCK, STREAMS, WINDOWS = 1 << 20, 256, 32
#: States gathered before their words are scored, and those whose chances are worked out at a time.
BUFFER, ROWS = 1 << 16, 1024


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def initial(counts: np.ndarray) -> dict[str, np.ndarray]:
    """Parameters that give every word its share of ``counts``."""
    draw = np.random.default_rng(0)
    share = np.log(counts + 1.0).reshape(CLASSES, PER_CLASS)
    return {k: v.astype(np.float32) for k, v in {
        "inputs": draw.normal(0, 0.1, (WORDS, 3 * STATE)), "state": draw.normal(0, 0.2, (STATE, 3 * STATE)),
        "classes": np.zeros((STATE, CLASSES)), "class_bias": np.log(np.exp(share).sum(1)),
        "words": np.zeros((CLASSES, STATE, PER_CLASS)), "word_bias": share}.items()}


def step(p: dict, tokens: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
    """The next state and the gate values that led to it."""
    x, u = np.asfortranarray(p["inputs"][tokens]), (p["state"].T @ h.T).T
    gates = _sigmoid(x[:, :2 * STATE] + u[:, :2 * STATE])
    z, r = gates[:, :STATE], gates[:, STATE:]
    n = np.tanh(x[:, 2 * STATE:] + r * u[:, 2 * STATE:])
    return n + z * (h - n), z, r, n, u[:, 2 * STATE:]


def _chances(weights: np.ndarray, bias: np.ndarray, h: np.ndarray, places: np.ndarray,
             grads: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
    """Log chance of each state's place in one softmax; with ``grads``, those of weights and bias, as ``word_scores``."""
    out = np.empty(len(h) if grads is None else h.shape, h.dtype)
    for low in range(0, len(h), ROWS):
        part = slice(low, low + ROWS)
        own = h[part]
        x = weights.T @ own.T + bias[:, None]
        x -= x.max(axis=0)
        at = places[part], np.arange(len(own))
        if grads is None:
            found = x[at]
            out[part] = found - np.log(np.exp(x, out=x).sum(axis=0))
        else:
            np.exp(x, out=x)
            x /= x.sum(axis=0)
            x[at] -= 1
            grads[0][:] += (x @ own).T
            grads[1][:] += x.sum(axis=1)
            out[part] = x.T @ weights.T
    return out


def word_scores(p: dict, h: np.ndarray, targets: np.ndarray, grads: dict | None = None) -> np.ndarray:
    """Log chance of each target after its state; with ``grads``, those of the negative sum are added and
    the gradient of the states is returned instead."""
    group, place = np.divmod(targets.astype(np.int16), np.int16(PER_CLASS))
    out = _chances(p["classes"], p["class_bias"], h, group, None if grads is None else (grads["classes"], grads["class_bias"]))
    order = np.argsort(group, kind="stable")
    cuts = np.searchsorted(group[order], np.arange(CLASSES + 1))
    for c in range(CLASSES):
        own = order[cuts[c]:cuts[c + 1]]
        if len(own):
            within = None if grads is None else (grads["words"][c], grads["word_bias"][c])
            out[own] += _chances(p["words"][c], p["word_bias"][c], h[own], place[own], within)
    return out


def _window_gradients(p: dict, tokens: np.ndarray, h: np.ndarray) -> tuple[dict, np.ndarray]:
    """Gradients over one window of all streams, and the state after it."""
    grads = {k: np.zeros_like(v) for k, v in p.items()}
    length = tokens.shape[1] - 1
    steps, states = [], np.empty((length, *h.shape), h.dtype)
    for t in range(length):
        goes_on = (tokens[:, t] != 0)[:, None]
        before = h * goes_on
        h, *gates = step(p, tokens[:, t], before)
        steps.append((goes_on, before, *gates))
        states[t] = h
    outer = word_scores(p, states.reshape(-1, STATE), tokens[:, 1:].T.ravel(), grads).reshape(states.shape)
    later, inputs = np.zeros_like(h), np.empty((length, len(h), 3 * STATE), h.dtype)
    for t in reversed(range(length)):
        goes_on, before, z, r, n, u = steps[t]
        d = np.asfortranarray(outer[t]) + later
        dn = d * (1 - z)
        dz, dn = dn * z * (before - n), dn * (1 - n * n)
        dr = dn * u * r * (1 - r)
        through = np.concatenate([dz, dr, dn * r], axis=1)
        grads["state"] += before.T @ through
        inputs[t, :, :2 * STATE], inputs[t, :, 2 * STATE:] = through[:, :2 * STATE], dn
        later = (d * z + (p["state"] @ through.T).T) * goes_on
    read = tokens[:, :-1].T.ravel().astype(np.int16)
    order = np.argsort(read, kind="stable")
    word, first = np.unique(read[order], return_index=True)
    grads["inputs"][word] = np.add.reduceat(inputs.reshape(-1, 3 * STATE)[order], first)
    return grads, h


def _blocks(documents: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """The documents' tokens in blocks that each begin with the end of a document."""
    held, size = [np.zeros(1, np.int64)], 1
    for tokens in documents:
        held.append(tokens)
        size += len(tokens)
        if size >= BLOCK:
            yield np.concatenate(held)
            held, size = [np.zeros(1, np.int64)], 1
    if size > 1:
        yield np.concatenate(held)


def _follow(p: np.ndarray, g: np.ndarray, size: int, mean: np.ndarray, spread: np.ndarray, turn: int) -> None:
    """One step of ``p`` against the gradient ``g`` of ``size`` tokens, scaled by its running mean and spread, all in place."""
    g /= size
    mean *= 0.9
    mean += 0.1 * g
    g *= g
    g *= 0.01
    spread *= 0.99
    spread += g
    np.sqrt(spread, out=g)
    g /= np.sqrt(1 - 0.99**turn)
    g += 1e-8
    np.divide(mean, g, out=g)
    g *= RATE / (1 - 0.9**turn)
    p -= g


def fitted(p: dict, documents: Iterable[np.ndarray]) -> tuple[dict[str, np.ndarray], int]:
    """The parameters after one pass from ``p`` over documents, token arrays that each end in 0, and their tokens' number."""
    p = {k: v.copy() for k, v in p.items()}
    mean, spread = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    turn = seen = 0
    for flat in _blocks(documents):
        seen += len(flat) - 1
        count = min(STREAMS, max(1, len(flat) // (WINDOW * WINDOWS)))
        length = -(-(len(flat) - 1) // count)
        flat = np.pad(flat, (0, count * length + 1 - len(flat)))
        streams = flat[np.arange(count)[:, None] * length + np.arange(length + 1)]
        h = np.zeros((count, STATE), np.float32, order="F")
        for low in range(0, length, WINDOW):
            grads, h = _window_gradients(p, streams[:, low:low + WINDOW + 1], h)
            turn += 1
            for k, g in grads.items():
                _follow(p[k], g, count * WINDOW, mean[k], spread[k], turn)
    return p, seen


def document_scores(p: dict, flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Log chance of each document ``flat[start:start + size]``, all read side by side."""
    order = np.argsort(-sizes, kind="stable")
    starts, left = starts[order], sizes[order]
    total, h = np.zeros(len(sizes)), np.zeros((len(sizes), STATE), np.float32, order="F")
    tokens, states, targets, owners, held = np.zeros(len(sizes), np.int64), [], [], [], 0
    alive = np.searchsorted(-left, -np.arange(1, (left[0] if len(left) else 0) + 1), side="right")
    for t, n in enumerate(alive):
        h = step(p, tokens[:n], h[:n])[0]
        tokens = flat[starts[:n] + t]
        states.append(np.ascontiguousarray(h))
        targets.append(tokens)
        owners.append(n)
        held += n
        if held >= BUFFER or t + 1 == len(alive):
            found = word_scores(p, np.concatenate(states), np.concatenate(targets))
            total += np.bincount(np.concatenate([np.arange(k) for k in owners]), found, len(total))
            states, targets, owners, held = [], [], [], 0
    back = np.empty_like(total)
    back[order] = total
    return back
