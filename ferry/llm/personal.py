"""Personal data found by patterns and by a character-level BiLSTM with CRF transitions.

The network is written in numpy and learns from labelled spans. It reads windows of a text that
overlap by half; each window is decoded as a whole, every character takes its label from the
window in which it lies most central, and the labels are joined to spans over the whole text.
Every kind of personal data sought here holds a digit or an @, so windows far from any such
character are known to hold none and aren't decoded.
"""

from __future__ import annotations

import re
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.texts import add_columns, bounded_sample, excerpt

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
MARK = re.compile(r"[0-9@]")

WINDOW = 64
HIDDEN = 16
#: Texts with a digit or an @ that the network may learn from, the characters read of each, and steps.
TRAIN_ROWS = 1500
TRAIN_CHARS = 20_000
STEPS = 250
Span = tuple[int, int, str]


def pattern_spans(text: str, luhn: bool = True) -> list[Span]:
    """(start, end, kind) of what the patterns mark, by start, then by kind as in KINDS.

    Without ``luhn``, card numbers with a wrong check digit count too.
    """
    if not MARK.search(text):
        return []
    found = []
    at, free = text.find("@"), 0
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            found.append((start, free, "email"))
        at = text.find("@", free)
    found += [(*m.span(), "ip") for m in IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255
                     for p in m[0].split("."))]
    found += [(*m.span(), "card") for m in CARD.finditer(text) if _is_card(_digits(m[0]), luhn)]
    found += [(*m.span(), "phone") for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _is_card(digits: str, luhn: bool = True) -> bool:
    """12 to 19 digits whose Luhn sum ends in 0."""
    if not 12 <= len(digits) <= 19 or not luhn:
        return 12 <= len(digits) <= 19
    doubled = sum(sum(divmod(2 * int(c), 10)) for c in digits[-2::-2])
    return (doubled + sum(int(c) for c in digits[-1::-2])) % 10 == 0


def character_classes() -> np.ndarray:
    """A small class for each code point: digits, letters by case, single signs, and the rest."""
    classes = np.full(0x110000, 1, np.int64)
    classes[ord("a"):ord("z") + 1], classes[ord("A"):ord("Z") + 1] = 2, 3
    classes[ord("0"):ord("9") + 1] = 4
    for i, sign in enumerate("@.+-() _%\n:/=\""):
        classes[ord(sign)] = 5 + i
    return classes


CLASSES = 19
LABELS = 1 + 2 * len(KINDS)  # none; for each kind its first character and the others


class Tagger:
    """Two LSTMs, one for each direction, below a linear chain of labels."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.weights = {"out": rng.normal(0, 0.2, (2 * HIDDEN, LABELS)), "bias": np.zeros(LABELS),
                        "moves": np.zeros((LABELS, LABELS))}
        for way in ("on", "back"):
            self.weights[f"{way}_in"] = rng.normal(0, 0.3, (CLASSES, 4 * HIDDEN))
            self.weights[f"{way}_self"] = rng.normal(0, 0.2, (HIDDEN, 4 * HIDDEN))
            self.weights[f"{way}_in"][:, HIDDEN:2 * HIDDEN] += 1  # remember at first
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _read(self, x: np.ndarray, way: str, keep: list | None = None) -> np.ndarray:
        """States after each character of the windows x (windows, characters)."""
        w_in, w_self = self.weights[f"{way}_in"], self.weights[f"{way}_self"]
        h = c = np.zeros((len(x), HIDDEN), np.float32)
        states = np.empty((x.shape[1], len(x), HIDDEN), np.float32)
        for t in range(x.shape[1]) if way == "on" else range(x.shape[1] - 1, -1, -1):
            z = w_in[x[:, t]] + h @ w_self
            gates = 1 / (1 + np.exp(-z[:, :3 * HIDDEN]))
            new = np.tanh(z[:, 3 * HIDDEN:])
            i, f, o = np.split(gates, 3, 1)
            before, c = (h, c), f * c + i * new
            squashed = np.tanh(c)
            h = o * squashed
            states[t] = h
            if keep is not None:
                keep.append((t, before, i, f, o, new, squashed))
        return states

    def emissions(self, x: np.ndarray) -> np.ndarray:
        """Label scores (characters, windows, labels)."""
        states = np.concatenate([self._read(x, "on"), self._read(x, "back")], 2)
        return states @ self.weights["out"] + self.weights["bias"]

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The best label sequence of each window (Viterbi)."""
        scores, moves = self.emissions(x), self.weights["moves"]
        best, came = scores[0], []
        for now in scores[1:]:
            paths = best[:, :, None] + moves
            came.append(paths.argmax(1))
            best = paths.max(1) + now
        labels = np.empty(x.shape, np.int64)
        labels[:, -1] = best.argmax(1)
        rows = np.arange(len(x))
        for t in range(x.shape[1] - 2, -1, -1):
            labels[:, t] = came[t][rows, labels[:, t + 1]]
        return labels

    def _slopes(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean negative log-likelihood of labels y."""
        w, size = self.weights, x.size
        kept: dict[str, list] = {"on": [], "back": []}
        states = np.concatenate([self._read(x, way, kept[way]) for way in kept], 2)
        scores, moves = states @ w["out"] + w["bias"], w["moves"]
        ahead, behind = [scores[0]], [np.zeros_like(scores[0])]
        for now in scores[1:]:
            ahead.append(_log_sum(ahead[-1][:, :, None] + moves, 1) + now)
        for now in scores[:0:-1]:
            behind.append(_log_sum(moves + (now + behind[-1])[:, None, :], 2))
        behind.reverse()
        total = _log_sum(ahead[-1], 1)
        error = np.exp(np.stack(ahead) + np.stack(behind) - total[:, None])
        error[np.arange(x.shape[1])[:, None], np.arange(len(x)), y.T] -= 1
        slopes = {k: np.zeros_like(v) for k, v in w.items()}
        for t in range(x.shape[1] - 1):
            pair = (ahead[t][:, :, None] + moves + (scores[t + 1] + behind[t + 1])[:, None, :]
                    - total[:, None, None])
            slopes["moves"] += np.exp(pair).sum(0)
        np.add.at(slopes["moves"], (y[:, :-1], y[:, 1:]), -1)
        slopes["out"] = np.einsum("tbh,tbl->hl", states, error)
        slopes["bias"] = error.sum((0, 1))
        back = error @ w["out"].T
        seen = np.eye(CLASSES, dtype=np.float32)[x]
        for way, part in (("on", back[..., :HIDDEN]), ("back", back[..., HIDDEN:])):
            dh = dc = np.zeros((len(x), HIDDEN), np.float32)
            for t, (h, c), i, f, o, new, squashed in reversed(kept[way]):
                dh = dh + part[t]
                dc = dc + dh * o * (1 - squashed ** 2)
                dz = np.concatenate([dc * new * i * (1 - i), dc * c * f * (1 - f),
                                     dh * squashed * o * (1 - o), dc * i * (1 - new ** 2)], 1)
                slopes[f"{way}_in"] += seen[:, t].T @ dz
                slopes[f"{way}_self"] += h.T @ dz
                dh, dc = dz @ w[f"{way}_self"].T, dc * f
        return {k: v / size for k, v in slopes.items()}

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = STEPS, batch: int = 64) -> None:
        rng = np.random.default_rng(5)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(x), batch)
            for name, slope in self._slopes(x[rows], y[rows]).items():
                first[name] += 0.1 * (slope - first[name])
                second[name] += 0.01 * (slope * slope - second[name])
                self.weights[name] -= (0.02 * first[name] / (1 - 0.9 ** step) / (
                    np.sqrt(second[name] / (1 - 0.99 ** step)) + 1e-7)).astype(np.float32)


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis)) + top.squeeze(axis)


def _windows(text: str, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and classes of the half-overlapping windows near a digit or @."""
    half = WINDOW // 2
    codes = classes[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
    pieces = -(-len(codes) // half)
    # A blank half window before and after the text: each character is central in one window.
    padded = np.zeros((pieces + 2) * half, np.int64)
    padded[half:half + len(codes)] = codes
    marked = np.isin(padded, (4, 5)).reshape(-1, half).any(1)
    near = marked.copy()
    near[1:] |= marked[:-1]
    near[:-1] |= marked[1:]
    starts = np.flatnonzero(near[:-1] | near[1:]) * half
    return starts - half, padded[starts[:, None] + np.arange(WINDOW)]


def labelled_windows(text: str, spans: list[Span], classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows of a text to learn from, with a label for each character."""
    labels = np.zeros(len(text) + 2 * WINDOW, np.int64)
    for start, end, kind in spans:
        label = 1 + 2 * KINDS.index(kind)
        labels[WINDOW + start:WINDOW + end] = label + 1
        labels[WINDOW + start] = label
    starts, x = _windows(text, classes)
    return x, labels[(WINDOW + starts)[:, None] + np.arange(WINDOW)]


def network_spans(texts: list[str], tagger: Tagger, classes: np.ndarray) -> list[list[Span]]:
    """Spans that the network marks in each text, all windows decoded together."""
    marked = [i for i, t in enumerate(texts) if MARK.search(t)]
    found: list[list[Span]] = [[] for _ in texts]
    cut = [_windows(texts[i], classes) for i in marked]
    if not cut:
        return found
    every = np.concatenate([x for _, x in cut])
    decoded = np.concatenate([tagger.decode(every[i:i + 4096]) for i in range(0, len(every), 4096)])
    at, quarter = 0, WINDOW // 4
    for i, (starts, _) in zip(marked, cut, strict=True):
        labels = np.zeros(len(texts[i]) + 2 * WINDOW, np.int64)
        places = (WINDOW + starts)[:, None] + np.arange(quarter, WINDOW - quarter)
        labels[places] = decoded[at:at + len(starts), quarter:WINDOW - quarter]
        at += len(starts)
        labels = labels[WINDOW:WINDOW + len(texts[i])]
        kind = (labels + 1) // 2
        cuts = np.flatnonzero(np.diff(kind, prepend=0) | ((labels % 2 == 1) & (kind > 0)))
        for start, end in pairwise([*cuts.tolist(), len(labels)]):
            if kind[start]:
                found[i].append((start, end, KINDS[kind[start] - 1]))
    return found


def is_plausible(text: str, kind: str) -> bool:
    """Whether marked text has what its kind can't do without."""
    digits = len(_digits(text))
    return {"email": "@" in text[1:-1], "ip": text.count(".") == 3 and 4 <= digits <= 12,
            "card": _is_card(_digits(text)), "phone": 7 <= digits <= 15}[kind]


def all_spans(text: str, marked: list[Span]) -> tuple[list[Span], list[Span]]:
    """Pattern spans, and these with the network's plausible spans that touch none of them."""
    base = pattern_spans(text)
    added = [s for s in marked if is_plausible(text[s[0]:s[1]], s[2])
             and not any(s[0] < b[1] and b[0] < s[1] for b in base)]
    return base, sorted(base + added, key=lambda s: (s[0], KINDS.index(s[2])))


def train(docs: DataFrame, rows: int = TRAIN_ROWS, chars: int = TRAIN_CHARS) -> Tagger:
    """A network that learns from the spans that the patterns label in (doc_id, text).

    Card numbers are learned by their shape, which a check digit doesn't show. It learns from at most
    about ``rows`` texts that hold a digit or an @, and of texts over ``chars`` characters from as many
    in pieces. Without any such text it marks nothing.
    """
    usable = docs.select("doc_id", "text").where(F.col("text").rlike("[0-9@]")).withColumn("all", F.lit(1))
    found = sorted(bounded_sample(usable, "all", rows).select("doc_id", excerpt("text", chars).alias("text")).collect(),
                   key=lambda r: (str(r.doc_id), r.text))
    tagger, classes = Tagger(), character_classes()
    if not found:
        tagger.weights["bias"][0] = 100
        return tagger
    pairs = [labelled_windows(r.text, pattern_spans(r.text, luhn=False), classes) for r in found]
    tagger.fit(np.concatenate([x for x, _ in pairs]), np.concatenate([y for _, y in pairs]))
    return tagger


def _find(tagger: Tagger):
    classes = character_classes()

    def find(texts: list[bytes | None]) -> list[tuple[str, list[Span], list[Span]]]:
        whole = [(t or b"").decode("utf-8", "replace") for t in texts]
        marked = network_spans(whole, tagger, classes)
        return [(t, *all_spans(t, m)) for t, m in zip(whole, marked, strict=True)]

    return find


def _joined(spans: list[Span]) -> str:
    return ",".join([f"{kind}:{start}:{end}" for start, end, kind in spans])


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """``docs`` with the personal data of each whole text.

    Adds n_email, n_ip, n_card, n_phone and base_spans for what the patterns mark, and spans for
    these and the network's further finds, both as kind:start:end joined by commas (code points,
    end exclusive). Spans of different kinds may overlap. A null text counts as empty: no spans.
    Repeated rows stay; input columns with the names of new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def worker():
        find = _find(shared.value)

        def compute(texts):
            found = find(texts)
            return [*([sum(s[2] == kind for s in base) for _, base, _ in found] for kind in KINDS),
                    [_joined(base) for _, base, _ in found], [_joined(every) for _, _, every in found]]

        return compute

    return add_columns(docs, "n_email long, n_ip long, n_card long, n_phone long, "
                             "base_spans string, spans string", worker)


def mask_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """``docs`` with each span of personal data in text replaced by its kind, as in <email>.

    Overlapping spans become one, named after the first. Null texts stay null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def worker():
        find = _find(shared.value)

        def mask(text: str, spans: list[Span]) -> str:
            parts, free = [], 0
            for start, end, kind in spans:
                if start >= free:
                    parts += [text[free:start], f"<{kind}>"]
                free = max(free, end)
            return "".join([*parts, text[free:]])

        return lambda texts: [[None if t is None else mask(text, spans) for t, (text, _, spans)
                               in zip(texts, find(texts), strict=True)]]

    columns = [F.col(f"`{c}`") for c in docs.columns]
    return add_columns(docs, "text string", worker).select(*columns)


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs, train(docs))
    return found.select("doc_id", *(f"n_{k}" for k in KINDS),
                        F.sha2(F.col("base_spans").cast("binary"), 256).alias("base_sha256"), "spans")
