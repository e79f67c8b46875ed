"""Tag toxic words with a linear-chain conditional random field, and score documents by them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.tokens import Hasher, Tokens, groups, tokenise

BUCKETS = 1 << 20
PREFIXES = (4, 5, 6, 7, 8)
FOUND = "score double, spans array<struct<start: int, end: int>>"


def features(tokens: Tokens, data: np.ndarray, hasher: Hasher) -> np.ndarray:
    """For each token the buckets of its features: the word and its first bytes, since
    an inflected word keeps its stem. One row for each kind of feature."""
    prefix = hasher.prefix(data)
    kinds = [tokens.hashes] + [hasher.stretch(prefix, tokens.starts, np.minimum(tokens.starts + n, tokens.ends)) for n in PREFIXES]
    return np.stack([(h + np.uint64(i)) % np.uint64(BUCKETS) for i, h in enumerate(kinds)]).astype(np.int32)


def read_group(group: list[bytes], hasher: Hasher) -> tuple[Tokens, np.ndarray, np.ndarray]:
    """Tokens and features of a group of texts, and where its chains begin. Each line
    of a text is a chain."""
    tokens = tokenise(group, hasher)
    joined = np.frombuffer(b"\0".join(group) + b"\0", np.uint8)
    lower = np.where((joined >= 65) & (joined <= 90), joined + 32, joined).astype(np.uint8)
    breaks = np.flatnonzero((joined == 10) | (joined == 0))
    chains = np.unique(np.concatenate(([0], np.searchsorted(tokens.starts, breaks), [len(tokens.hashes)])))
    return tokens, features(tokens, lower, hasher), chains


def forward_backward(odds: np.ndarray, link: np.ndarray, chains: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token, the odds of toxic against clean given what comes before (and
    itself), and given what comes after. ``odds`` are the tokens' own, ``link[i, j]``
    is the potential of state j after state i. All chains go forward in step."""
    starts, lengths = chains[:-1], np.diff(chains)
    order = np.argsort(-lengths, kind="stable")
    starts, ends = starts[order], (starts + lengths)[order]
    going = np.searchsorted(-lengths[order], -np.arange(1, lengths.max(initial=0) + 1), "right")
    before, after = np.empty_like(odds), np.empty_like(odds)
    for t, n in enumerate(going):
        at, back = starts[:n] + t, ends[:n] - 1 - t
        if t:
            f, b = before[at - 1], after[back + 1] * odds[back + 1]
            before[at] = odds[at] * (link[0, 1] + link[1, 1] * f) / (link[0, 0] + link[1, 0] * f)
            after[back] = (link[1, 0] + link[1, 1] * b) / (link[0, 0] + link[0, 1] * b)
        else:
            before[at], after[back] = odds[at], 1.0
    return before, after


class Tagger:
    """The field: a weight for each feature, a bias, and the links between neighbours."""

    def __init__(self) -> None:
        self.weights, self.bias, self.links = np.zeros(BUCKETS), -4.0, np.zeros((2, 2))
        self.curve = np.array([1.0, 0.0, 0.0])

    def marginals(self, found: np.ndarray, chains: np.ndarray) -> np.ndarray:
        """How likely each token is toxic."""
        odds = np.exp(np.clip(self.weights[found].sum(0) + self.bias, -30, 30))
        before, after = forward_backward(odds, np.exp(self.links), chains)
        return before * after / (1 + before * after)

    def fit(self, found: np.ndarray, toxic: np.ndarray, chains: np.ndarray, rounds: int = 50, rate: float = 0.5, penalty: float = 0.01) -> None:
        """Climb the likelihood of the labelled tokens, with steps scaled by the
        gradients seen so far."""
        used, at = np.unique(found, return_inverse=True)
        at, n = at.reshape(found.shape), len(used)
        values = np.concatenate((np.zeros(n), [self.bias], self.links.ravel()))
        seen = np.full(len(values), 1e-3)
        next_ = np.setdiff1d(np.arange(len(toxic)), chains[:-1], assume_unique=True)  # tokens with one before them
        pairs = np.bincount(toxic[next_ - 1] * 2 + toxic[next_], minlength=4)
        for _ in range(rounds):
            odds = np.exp(np.clip(values[at].sum(0) + values[n], -30, 30))
            link = np.exp(values[n + 1 :]).reshape(2, 2)
            before, after = forward_backward(odds, link, chains)
            error = toxic - before * after / (1 + before * after)
            f, b = before[next_ - 1], (odds * after)[next_]
            joint = np.stack([np.full(len(next_), link[0, 0]), link[0, 1] * b, link[1, 0] * f, link[1, 1] * f * b])
            gradient = np.concatenate((sum(np.bincount(row, error, n) for row in at), [error.sum()], pairs - (joint / joint.sum(0)).sum(1)))
            gradient -= penalty * values
            seen += gradient**2
            values += rate * gradient / np.sqrt(seen)
        self.weights[used], self.bias, self.links = values[:n], values[n], values[n + 1 :].reshape(2, 2)

    def evidence(self, marginals: np.ndarray) -> tuple[float, float]:
        """What speaks for a toxic document: the log odds of its surest toxic word,
        and how many such words to expect."""
        p = np.clip(marginals.max(initial=0.0), 1e-6, 1 - 1e-6)
        return float(np.log(p / (1 - p))), float(np.log1p(marginals[marginals > 0.2].sum()))

    def calibrate(self, evidence: np.ndarray, toxic: np.ndarray, rounds: int = 100) -> None:
        """Fit the logistic curve from evidence to the share of toxic documents, with
        the labels drawn in a little, so that the curve stays finite."""
        n = toxic.sum()
        goal = np.where(toxic == 1, (n + 1) / (n + 2), 1 / (len(toxic) - n + 2))
        x = np.column_stack((evidence, np.ones(len(evidence))))
        w = np.array([0.5, 0.5, 0.0])
        for _ in range(rounds):
            p = 1 / (1 + np.exp(-x @ w))
            w += np.linalg.solve((x * (p * (1 - p) + 1e-4)[:, None]).T @ x + 1e-2 * np.eye(3), x.T @ (goal - p)) * 0.5
            w[:2] = np.maximum(w[:2], 1e-3)  # more evidence never lowers the score
        self.curve = w

    def score(self, evidence: tuple[float, float]) -> float:
        return float(1 / (1 + np.exp(-(self.curve @ (*evidence, 1.0)))))


def marked(toxic_in: np.ndarray, clean_in: np.ndarray, n_toxic: int, n_clean: int, purity: float = 0.8, chance: float = 0.05) -> np.ndarray:
    """Features that mark toxic documents: at least ``purity`` of the documents that
    have one are toxic, and that is unlikely to hold for any of the features by chance."""
    base = min(max(n_toxic / max(n_toxic + n_clean, 1), 1e-6), 1 - 1e-6)
    n = np.maximum(toxic_in + clean_in, 1)
    share = np.clip(toxic_in / n, 1e-9, 1 - 1e-9)
    surprise = toxic_in * np.log(share / base) + clean_in * np.log((1 - share) / (1 - base))
    return (share >= purity) & (surprise >= np.log(max(1, np.count_nonzero(toxic_in + clean_in)) / chance))


def train(texts: list[str | None], toxic: np.ndarray, max_chains: int = 10_000, longest: int = 200) -> Tagger:
    """A tagger from documents that are labelled as a whole. The tokens' labels come
    from the documents': in a toxic document, the words with a marking feature are
    toxic. The field then learns to tell them, also in other forms and places, from
    all chains with a toxic word and some without, in pieces of up to ``longest`` words."""
    hasher, tagger = Hasher(), Tagger()
    toxic_in, clean_in, read, d = np.zeros(BUCKETS), np.zeros(BUCKETS), [], 0
    for group in groups(texts):
        tokens, found, chains = read_group(group, hasher)
        for i in range(len(group)):
            (toxic_in if toxic[d + i] else clean_in)[np.unique(found[:, tokens.first[i] : tokens.first[i + 1]])] += 1
        read.append((found, chains, tokens.first, np.repeat(toxic[d : d + len(group)], np.diff(tokens.first))))
        d += len(group)
    marks = marked(toxic_in, clean_in, int(toxic.sum()), int(len(toxic) - toxic.sum()))
    n_chains, rng = sum(len(r[1]) for r in read), np.random.default_rng(0)
    parts, labels = [], []
    for found, chains, _, of_toxic in read:
        label = (marks[found].any(0) & (of_toxic == 1)).astype(np.int64)
        has = np.add.reduceat(label, chains[:-1]) > 0 if len(label) else np.zeros(0, bool)
        for c in np.flatnonzero(has | (rng.random(len(has)) < max_chains / 2 / n_chains)):
            for start in range(chains[c], chains[c + 1], longest):
                end = min(start + longest, chains[c + 1])
                parts.append(found[:, start:end])
                labels.append(label[start:end])
    if parts:
        chosen = np.sort(rng.permutation(len(parts))[:max_chains])
        labels = [labels[i] for i in chosen]
        tagger.fit(np.concatenate([parts[i] for i in chosen], 1), np.concatenate(labels), np.concatenate(([0], np.cumsum([len(x) for x in labels]))))
    evidence = []
    for found, chains, first, _ in read:
        p = tagger.marginals(found, chains)
        evidence += [tagger.evidence(p[a:b]) for a, b in zip(first[:-1], first[1:])]
    if evidence:
        tagger.calibrate(np.array(evidence), toxic)
    return tagger


def _spans(text: bytes, starts: np.ndarray, ends: np.ndarray) -> list[dict]:
    """Byte offsets as code point offsets."""
    points = np.concatenate(([0], np.cumsum(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)))
    return [{"start": int(points[a]), "end": int(points[b])} for a, b in zip(starts, ends)]


def toxicity_scorer(labelled: DataFrame, max_documents: int = 6_000) -> Callable[[Column | str], Column]:
    """A function of a text column that gives ``score`` (0 to 1: how likely the text
    is toxic) and ``spans`` (the offending words, in code points, end exclusive).

    It learns from ``labelled (doc_id, text, toxic)``, from at most
    ``max_documents`` rows, chosen by a hash of the id. Rows without a label or an
    id are left out. Null and empty texts get the score of a text without any
    offending word. With no labelled rows all scores are low and equal.
    """
    sample = labelled.where("toxic is not null and doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    rows = sample.select("text", F.col("toxic").cast("int").alias("toxic")).collect()
    tagger = train([r.text for r in rows], np.array([r.toxic for r in rows], np.int64))
    used = np.flatnonzero(tagger.weights)  # few of the buckets, so that the tasks get a small model
    model = (used, tagger.weights[used], tagger.bias, tagger.links, tagger.curve)

    @F.pandas_udf(FOUND)
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hasher, tagger = Hasher(), Tagger()
        tagger.weights[model[0]] = model[1]
        tagger.bias, tagger.links, tagger.curve = model[2:]
        for texts in batches:
            out = []
            for group in groups(texts):
                tokens, found, chains = read_group(group, hasher)
                p = tagger.marginals(found, chains)
                for i, text in enumerate(group):
                    a, b = tokens.first[i], tokens.first[i + 1]
                    hit = a + np.flatnonzero(p[a:b] >= 0.5)
                    spans = _spans(text, tokens.starts[hit] - tokens.offsets[i], tokens.ends[hit] - tokens.offsets[i]) if len(hit) else []
                    out.append((tagger.score(tagger.evidence(p[a:b])), spans))
            yield pd.DataFrame(out, columns=["score", "spans"])

    return score
