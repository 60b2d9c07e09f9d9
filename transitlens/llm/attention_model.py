"""A small causal self-attention model of token ids, trained and applied in NumPy.

The next token's class is predicted from a window of the tokens before it, first its branch and then
the class in that branch; within its class a token has its share of the corpus. The most frequent tokens are a class each; the other classes group tokens
that stand in similar surroundings.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

#: Tokens that a window scores, and at least as many before them that it can look at.
SCORED, CONTEXT = 32, 16
FAR = np.float32(-1e9)
#: No chance counts as smaller, so that its logarithm is a number.
LEAST = np.finfo(np.float32).tiny
#: Groups of tokens by which a token's neighbours are counted.
GROUPS = 32
#: Classes are dealt to so many branches; the next branch is predicted first, then the class in it.
BRANCHES = 8
WEIGHTS = ("q", "k", "v", "gap", "branch", "leaf")
#: How far each input of a window lies before each scored one; below 0 if after it.
GAPS = np.arange(CONTEXT, SCORED + CONTEXT)[:, None] - np.arange(SCORED + CONTEXT)


def _powers(x: np.ndarray) -> np.ndarray:
    """The exponentials of ``x``, in place. Values far above 0 are held at 80, so that no sum overflows."""
    if x.size and not x.max() <= 80:
        np.minimum(x, np.float32(80), out=x)
    return np.exp(x, out=x)


def windows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows over texts that lie one after another.

    Returns (positions of a window's inputs, which of them exist, whose next token is scored). Each
    token but a text's first is scored in exactly one window.
    """
    counts = -(-(lengths - 1) // SCORED)
    text = np.repeat(np.arange(len(lengths)), counts)
    first = (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * SCORED
    place = first[:, None] + np.arange(-CONTEXT, SCORED)
    begin = (np.cumsum(lengths) - lengths)[text]
    exists = (place >= 0) & (place < lengths[text][:, None] - 1)
    return np.where(exists, begin[:, None] + place, 0), exists, exists[:, CONTEXT:]


def training_windows(ids: np.ndarray, lengths: np.ndarray, wanted: np.ndarray, phase: np.ndarray) -> np.ndarray:
    """``wanted`` windows of each text, spread evenly over it: rows of CONTEXT + SCORED + 1 ids, -1 where the text has none.

    Short texts give a window too. ``phase`` moves the choice, so that texts differ in the part they show.
    """
    counts = -(-(lengths - 1) // SCORED)
    text = np.repeat(np.arange(len(lengths)), counts)
    place, n = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts), counts[text]
    turned = (place + phase[text] % np.maximum(n, 1)) % np.maximum(n, 1)
    taken = (turned + 1) * wanted[text] // n > turned * wanted[text] // n
    text, at = text[taken], place[taken, None] * SCORED + np.arange(-CONTEXT, SCORED + 1)
    inside = (at >= 0) & (at < lengths[text][:, None])
    begin = (np.cumsum(lengths) - lengths)[text]
    return np.where(inside, ids[np.where(inside, begin[:, None] + at, 0)].astype(np.int32), -1)


def neighbours(ids: np.ndarray, lengths: np.ndarray, vocabulary: int) -> np.ndarray:
    """How often tokens of each of GROUPS random groups stand near each token, over texts one after another."""
    group = np.random.default_rng(3).integers(0, GROUPS, vocabulary)
    text, row, own = np.repeat(np.arange(len(lengths)), lengths), ids.astype(np.int64) * GROUPS, group[ids]
    near = np.zeros(vocabulary * GROUPS, np.int64)
    for gap in (1, 2, 3, 5, 8):
        same = text[gap:] == text[:-gap]
        near += np.bincount(np.r_[(row[gap:] + own[:-gap])[same], (row[:-gap] + own[gap:])[same]], minlength=len(near))
    return near.reshape(vocabulary, GROUPS)


@dataclass
class AttentionModel:
    """Settings and, once fitted, the learned tables; ``width`` is the length of a token's vector."""

    width: int = 16
    classes: int = 128
    single: int = 96
    steps: int = 2000
    batch: int = 64
    rate: float = 0.02
    seed: int = 9
    token_class: np.ndarray = field(default=None, repr=False)
    within: np.ndarray = field(default=None, repr=False)
    p: dict = field(default_factory=dict, repr=False)

    def group_tokens(self, near: np.ndarray, counts: np.ndarray) -> None:
        """Set classes and vectors from ``near`` (see ``neighbours``), and shares within classes from ``counts``."""
        usual = near.sum(0) / max(near.sum(), 1)
        around = (near / np.maximum(near.sum(1, keepdims=True), 1) - usual) / np.sqrt(usual + 1e-9)
        around[near.sum(1) == 0] = 0
        around = (around / (np.linalg.norm(around, axis=1, keepdims=True) + 1e-6)).astype(np.float32)
        often = np.argsort(-counts, kind="stable")[:4096]
        centres = around[often[self.single:self.classes]].copy()
        for _ in range(12):
            own = (around[often] @ centres.T).argmax(1)
            for c in range(len(centres)):
                if (own == c).any():
                    mean = (around[often[own == c]] * np.log1p(counts[often[own == c], None])).sum(0)
                    centres[c] = mean / (np.linalg.norm(mean) + 1e-6)
        self.token_class = self.single + (around @ centres.T).argmax(1).astype(np.int32)
        self.token_class[often[:self.single]] = np.arange(self.single)
        smoothed, rng = counts + 0.5, np.random.default_rng(self.seed)
        self.within = np.log(smoothed / np.bincount(self.token_class, smoothed, self.classes)[self.token_class]).astype(np.float32)
        basis = np.linalg.svd(around[often], full_matrices=False)[2][:self.width].T
        share = np.bincount(self.token_class, smoothed, self.classes).reshape(BRANCHES, -1) / smoothed.sum() + 1e-9
        self.p = {"x": (around @ basis).astype(np.float32), "gap": np.zeros(SCORED + CONTEXT, np.float32)} | {
            name: (rng.normal(size=shape) * 0.2).astype(np.float32) for name, shape in
            {"q": (self.width, self.width), "k": (self.width, self.width), "v": (self.width, self.width),
             "branch": (2 * self.width + 1, BRANCHES), "leaf": (BRANCHES, 2 * self.width + 1, self.classes // BRANCHES)}.items()}
        self.p["branch"][-1], self.p["leaf"][:, -1] = np.log(share.sum(1)), np.log(share / share.sum(1, keepdims=True))

    def forward(self, ids: np.ndarray, exists: np.ndarray) -> tuple[np.ndarray, ...]:
        """What the model knows at each scored input, a row each, and what the backward step needs.

        Keys and values are products of the token vectors, so queries are compared with the vectors themselves
        and values are taken of their weighted means. Shares of attention are left undivided by their sums.
        """
        p, width = self.p, self.width
        x = p["x"].take(ids, 0)
        across = np.ones((len(ids), width + 1, SCORED + CONTEXT), np.float32)
        across[:, :width] = x.transpose(0, 2, 1)
        late = x[:, CONTEXT:].reshape(-1, width)
        asked = (late @ (p["q"] @ p["k"].T / np.float32(width ** 0.5))).reshape(-1, SCORED, width)
        attention = np.matmul(asked, across[:, :width])
        attention += np.where(GAPS >= 0, p["gap"][GAPS], FAR)
        # Inputs are missing before a text's first window, or after its end, where no scored one looks.
        attention[~exists[:, 0], :, :CONTEXT] = FAR
        _powers(attention)
        part = 1 / (attention.reshape(-1, SCORED + CONTEXT) @ np.ones(SCORED + CONTEXT, np.float32) + LEAST)[:, None]
        seen = np.matmul(attention, x).reshape(-1, width)
        seen *= part
        state = np.ones((len(late), 2 * width + 1), np.float32)
        state[:, :width], state[:, width:-1] = seen @ p["v"], late
        return state, x, across, late, asked, attention, part, seen

    def chances(self, state: np.ndarray, following: np.ndarray) -> tuple[np.ndarray, ...]:
        """Chances of all branches, and of the classes in the branch of the token that follows, a column each.

        Columns are in the order of their branches, so that each branch is one product; rows of ``state`` followed by
        no token (-1) are left out. Returns the order, where branches begin, the states as columns, the branch and the
        place in it of what follows, and both chances.
        """
        leaves = self.classes // BRANCHES
        own = np.where(following < 0, self.classes, self.token_class.take(following)).astype(np.uint16)
        order = np.argsort(own, kind="stable")
        own = own[order]
        begin = np.searchsorted(own, np.arange(BRANCHES + 1, dtype=np.uint16) * np.uint16(leaves))
        order, own = order[:begin[-1]], own[:begin[-1]]
        state, low = np.ascontiguousarray(state.take(order, 0).T), np.empty((leaves, len(order)), np.float32)
        for b in range(BRANCHES):
            np.matmul(self.p["leaf"][b].T, state[:, begin[b]:begin[b + 1]], out=low[:, begin[b]:begin[b + 1]])
        high = self.p["branch"].T @ state
        for x in (high, low):
            _powers(x)
            x /= x.sum(0) + LEAST
        return order, begin, state, own // leaves, own % leaves, high, low

    def step(self, rows: np.ndarray, moments: dict, rate: float) -> None:
        """Improve weights and token vectors on ``rows`` of ``training_windows``."""
        p, width = self.p, self.width
        ids = np.maximum(rows[:, :-1], 0)
        state, x, across, late, asked, attention, part, seen = self.forward(ids, rows[:, :-1] >= 0)
        order, begin, state, branch, place, high, low = self.chances(state, rows[:, CONTEXT + 1:].ravel())
        each = np.arange(len(order))
        for error, own in ((high, branch), (low, place)):
            error[own, each] -= 1
            error /= np.float32(len(order))
        ordered, leaf = np.empty((2 * width, len(order)), np.float32), np.empty_like(p["leaf"])
        for b in range(BRANCHES):
            own = slice(begin[b], begin[b + 1])
            np.matmul(state[:, own], low[:, own].T, out=leaf[b])
            np.matmul(p["leaf"][b, :-1], low[:, own], out=ordered[:, own])
        ordered += p["branch"][:-1] @ high
        back = np.zeros((len(late), 2 * width), np.float32)
        back[order] = ordered.T
        # The last column takes off what a higher share of one input costs the others.
        grad_seen = np.empty((len(late), width + 1), np.float32)
        np.multiply(back[:, :width] @ p["v"].T, part, out=grad_seen[:, :width])
        grad_seen[:, width] = -np.einsum("ij,ij->i", grad_seen[:, :width], seen)
        grad_seen = grad_seen.reshape(-1, SCORED, width + 1)
        grad_attention = np.matmul(grad_seen, across)
        grad_attention *= attention
        grad_asked = np.matmul(grad_attention, x).reshape(-1, width)
        grad_x = np.matmul(grad_attention.transpose(0, 2, 1), asked)
        grad_x += np.matmul(attention.transpose(0, 2, 1), grad_seen[..., :width])
        scale = np.float32(width ** 0.5)
        grad_x[:, CONTEXT:] += (back[:, width:] + grad_asked @ (p["k"] @ p["q"].T / scale)).reshape(-1, SCORED, width)
        both = late.T @ grad_asked / scale
        grads = {"q": both @ p["k"], "k": both.T @ p["q"], "v": seen.T @ back[:, :width], "branch": state @ high.T, "leaf": leaf,
                 "gap": np.bincount(np.maximum(GAPS, 0).ravel(), np.where(GAPS >= 0, grad_attention.sum(0), 0).ravel(), SCORED + CONTEXT)}
        g = np.concatenate([grads[name].ravel() for name in WEIGHTS]).astype(np.float32)
        done = moments["steps"] = moments.get("steps", 0) + 1
        mean, square = moments.get("weights", (0, 0))
        mean, square = moments["weights"] = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        self.set_weights(self.weights() - rate * (mean / (1 - 0.9 ** done) / (np.sqrt(square / (1 - 0.99 ** done)) + 1e-8)))
        grad_x *= np.float32(-20 * self.rate)
        # Numbers are added in pairs, which takes half as many additions.
        pairs = np.arange(width // 2)
        np.add.at(p["x"].view(np.complex64).reshape(-1), (ids[..., None] * (width // 2) + pairs).ravel(), grad_x.view(np.complex64).ravel())

    def fit(self, samples: np.ndarray, near: np.ndarray, counts: np.ndarray) -> AttentionModel:
        """Take classes and first vectors from the whole corpus (``near``, ``counts``); train on ``samples`` of windows."""
        self.group_tokens(near, counts)
        rng, moments = np.random.default_rng(self.seed), {}
        for step in range(1, self.steps + 1 if len(samples) else 1):
            self.step(samples[rng.integers(0, len(samples), self.batch)], moments, self.rate * (1 - step / (self.steps + 1)))
        return self

    def weights(self) -> np.ndarray:
        """All weights but the token vectors, one after another."""
        return np.concatenate([self.p[name].ravel() for name in WEIGHTS])

    def set_weights(self, values: np.ndarray) -> None:
        values, at = values.astype(np.float32), 0
        for name in WEIGHTS:
            shape, size = self.p[name].shape, self.p[name].size
            self.p[name] = values[at:at + size].reshape(shape)
            at += size

    def log10_scores(self, ids: np.ndarray, lengths: np.ndarray, batch: int = 128) -> np.ndarray:
        """The log10 probability of each text's tokens after its first one."""
        place, exists, scored = windows(lengths)
        text = np.repeat(np.arange(len(lengths)), -(-(lengths - 1) // SCORED))
        total = np.zeros(len(lengths))
        for i in range(0, len(place), batch):
            at, here, ask = place[i:i + batch], exists[i:i + batch], scored[i:i + batch]
            following = np.where(ask, ids[at[:, CONTEXT:] + ask].astype(np.int32), -1).ravel()
            order, _, _, branch, leaf, high, low = self.chances(self.forward(ids[at], here)[0], following)
            each = np.arange(len(order))
            log_p = np.log(np.maximum(high[branch, each], LEAST)) + np.log(np.maximum(low[leaf, each], LEAST)) + self.within[following[order]]
            total += np.bincount(text[i + order // SCORED], log_p, len(lengths))
        return total / np.log(10)
