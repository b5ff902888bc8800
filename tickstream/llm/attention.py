"""A small causal self-attention model of word sequences, in numpy.

A word comes in as the classes of its first and last subword id.  The model looks
back over the words before it and predicts the class of the next word's first
subword id; class 0 stands for the start and the end of a text.  It does so in two
steps: first the group of ``MEMBERS`` classes, then the class within it.

Texts are scored in overlapping windows: ``SPAN`` words to predict, and as many before
them that only serve as context.  So every word is scored once.  To learn, windows of
the same length follow each other, and all their words are predicted.
"""

from __future__ import annotations

import numpy as np

SPAN = 32
WIDTH = 16
WINDOWS = 64
# To score, classes are chosen for so many batches of windows together.
CHOSEN = 16
MEMBERS = 32
LEARNING_RATE = 0.01

def new_model(first_counts: np.ndarray) -> dict[str, np.ndarray]:
    """A model that predicts the given frequencies of the classes, whatever the context."""
    rng, classes = np.random.default_rng(0), len(first_counts)
    some = lambda *shape: rng.normal(0, 0.2, shape).astype("f4")
    counts = np.zeros(-(-classes // MEMBERS) * MEMBERS)
    counts[:classes] = first_counts + 1
    counts = counts.reshape(-1, MEMBERS)
    # Each column of "group" and "member" ends with its bias.
    log = lambda shares: np.log(np.maximum(shares, 1e-9)).astype("f4")
    group, member = np.zeros((WIDTH + 1, len(counts)), "f4"), np.zeros((len(counts), WIDTH + 1, MEMBERS), "f4")
    group[WIDTH], member[:, WIDTH] = log(counts.sum(1) / counts.sum()), log(counts / counts.sum(1, keepdims=True))
    return {
        "first": some(classes, WIDTH), "last": some(classes, WIDTH), "query": some(WIDTH, WIDTH), "key": some(WIDTH, WIDTH), "value": some(WIDTH, WIDTH),
        "own": some(WIDTH, WIDTH), "distance": np.zeros(2 * SPAN, "f4"), "group": group, "member": member,
    }


def windows(starts: np.ndarray, ends: np.ndarray, context: int = SPAN) -> tuple[np.ndarray, np.ndarray]:
    """Positions of each window's words in a line of texts, and which of them belong to its text.

    The first ``context`` of the ``2 * SPAN`` words of a window are not predicted.
    """
    step = 2 * SPAN - context
    blocks = -(-(ends - starts) // step)
    text = np.repeat(np.arange(len(starts)), blocks)
    begin = starts[text] + step * (np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks))
    at = begin[:, None] + np.arange(-context, step)
    inside = (at >= starts[text, None]) & (at < ends[text, None])
    return np.where(inside, at, begin[:, None]), inside


def _nearness(model: dict, context: int) -> np.ndarray:
    """What is added to the match of each predicted word with each word of the window; later words are out of sight."""
    back = np.arange(context, 2 * SPAN)[:, None] - np.arange(2 * SPAN)
    return np.where(back < 0, np.float32(-1e9), model["distance"][np.maximum(back, 0)])


def _forward(model: dict, first: np.ndarray, last: np.ndarray, at: np.ndarray, inside: np.ndarray, context: int) -> dict[str, np.ndarray]:
    """What the model makes of the predicted words; the ``hidden`` states end with a one, for the biases.

    A further column of the keys hides words outside the text, and one of the values
    adds up the weights, so that no further pass over them is needed.
    """
    x = model["first"].take(first[at], 0)
    x += model["last"].take(last[at], 0)
    own = x[:, context:]
    column = lambda values, like: np.concatenate([like, np.broadcast_to(values, (*like.shape[:2], 1)).astype(like.dtype)], 2)
    query = column(1, own @ (model["query"] * np.float32(WIDTH**-0.5)))
    key = column(np.where(inside, 0, -1e9)[:, :, None], x @ model["key"])
    value = column(1, x @ model["value"])
    seen = query @ key.transpose(0, 2, 1)
    seen += _nearness(model, context)
    # No exponential may overflow.
    np.minimum(seen, 60, out=seen)
    np.exp(seen, out=seen)
    mixed = seen @ value
    total = mixed[:, :, WIDTH:]
    asked = inside[:, context:]
    hidden = np.tanh(own @ model["own"] + mixed[:, :, :WIDTH] / np.maximum(total, 1e-30))[asked]
    hidden = np.column_stack([hidden, np.ones(len(hidden), hidden.dtype)])
    return {"x": x, "query": query, "key": key, "value": value, "seen": seen, "total": total, "asked": asked, "hidden": hidden}


def _choose(hidden: np.ndarray, weights: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of all columns of ``weights``, and the logarithm of that of ``target``."""
    # No logit exceeds the absolute weights' sum, since hidden states lie between -1 and 1.
    logits = hidden @ weights - (weights[WIDTH] + np.abs(weights[:WIDTH]).sum(0)).max()
    picked = logits[np.arange(len(target)), target]
    shares = np.exp(logits, out=logits)
    total = shares @ np.ones(shares.shape[1], shares.dtype)
    shares /= total[:, None]
    return shares, picked - np.log(total)


def _by_group(target: np.ndarray, groups: int):
    """The numbers of all groups that occur in ``target``, each with its places."""
    group = target // MEMBERS
    order = np.argsort(group, kind="stable")
    cuts = np.searchsorted(group[order], np.arange(groups + 1))
    return [(g, order[cuts[g] : cuts[g + 1]]) for g in range(groups) if cuts[g] < cuts[g + 1]]


def log_probabilities(model: dict, first: np.ndarray, last: np.ndarray, target: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Natural logarithm of the probability of ``target`` at each position of the texts between ``starts`` and ``ends``."""
    at, inside = windows(starts, ends)
    found = np.zeros(len(first))
    for low in range(0, len(at), WINDOWS * CHOSEN):
        high = min(low + WINDOWS * CHOSEN, len(at))
        hidden = np.concatenate([_forward(model, first, last, at[i : min(i + WINDOWS, high)], inside[i : min(i + WINDOWS, high)], SPAN)["hidden"] for i in range(low, high, WINDOWS)])
        place = at[low:high, SPAN:][inside[low:high, SPAN:]]
        wanted = target[place]
        picked = _choose(hidden, model["group"], wanted // MEMBERS)[1]
        for group, rows in _by_group(wanted, len(model["member"])):
            picked[rows] += _choose(hidden[rows], model["member"][group], wanted[rows] % MEMBERS)[1]
        found[place] = picked
    return found


def gradients(model: dict, first: np.ndarray, last: np.ndarray, target: np.ndarray, at: np.ndarray, inside: np.ndarray, context: int = 0) -> dict[str, np.ndarray]:
    """How the mean of the negative log probabilities of some windows changes with each parameter."""
    run = _forward(model, first, last, at, inside, context)
    x, seen, hidden, asked, value = run["x"], run["seen"], run["hidden"], run["asked"], run["value"][:, :, :WIDTH]
    seen /= np.maximum(run["total"], 1e-30)
    wanted = target[at[:, context:][asked]]

    def missed(rows, weights, chosen):
        error = _choose(hidden[rows], weights, chosen)[0]
        error[np.arange(len(error)), chosen] -= 1
        error /= len(hidden)
        return hidden[rows].T @ error, error @ weights[:WIDTH].T

    of_group, back = missed(slice(None), model["group"], wanted // MEMBERS)
    of_member = np.zeros_like(model["member"])
    for group, rows in _by_group(wanted, len(of_member)):
        of_member[group], more = missed(rows, model["member"][group], wanted[rows] % MEMBERS)
        back[rows] += more
    inner = np.zeros((*asked.shape, WIDTH), x.dtype)
    inner[asked] = back * (1 - hidden[:, :WIDTH] ** 2)
    of_seen = inner @ value.transpose(0, 2, 1)
    of_seen -= (inner * (seen @ value)).sum(2, keepdims=True)
    of_seen *= seen
    of_value = seen.transpose(0, 2, 1) @ inner
    of_query, of_key = of_seen @ run["key"][:, :, :WIDTH] * np.float32(WIDTH**-0.5), of_seen.transpose(0, 2, 1) @ run["query"][:, :, :WIDTH]
    of_x = of_key @ model["key"].T + of_value @ model["value"].T
    of_x[:, context:] += of_query @ model["query"].T + inner @ model["own"].T
    flat = lambda a: a.reshape(-1, a.shape[-1])
    own, classes = flat(x[:, context:]), len(model["first"])
    rows = lambda c: np.bincount((c[at].reshape(-1, 1) * WIDTH + np.arange(WIDTH)).ravel(), of_x.ravel(), classes * WIDTH).reshape(classes, WIDTH)
    distance = np.maximum(np.arange(context, 2 * SPAN)[:, None] - np.arange(2 * SPAN), 0)
    return {
        "first": rows(first), "last": rows(last), "query": own.T @ flat(of_query), "key": flat(x).T @ flat(of_key), "value": flat(x).T @ flat(of_value),
        "own": own.T @ flat(inner), "distance": np.bincount(distance.ravel(), of_seen.sum(0).ravel(), 2 * SPAN), "group": of_group, "member": of_member,
    }


class Learner:
    """Improves a model by Adam steps over batches of windows."""

    def __init__(self, model: dict[str, np.ndarray], rate: float = LEARNING_RATE):
        self.model, self.rate, self.steps = {k: v.copy() for k, v in model.items()}, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in model.items()}
        self.square = {k: np.zeros_like(v) for k, v in model.items()}

    def learn(self, first: np.ndarray, last: np.ndarray, target: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        at, inside = windows(starts, ends, 0)
        order = np.random.default_rng(len(at)).permutation(len(at))
        for i in range(0, len(at), WINDOWS):
            some = order[i : i + WINDOWS]
            self.steps += 1
            rate = self.rate * (1 - 0.999**self.steps) ** 0.5 / (1 - 0.9**self.steps)
            for name, slope in gradients(self.model, first, last, target, at[some], inside[some]).items():
                mean, square = self.mean[name], self.square[name]
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                self.model[name] -= rate * mean / (np.sqrt(square) + 1e-8)
