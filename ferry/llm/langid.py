"""Language identification with interpolated Kneser-Ney character models.

Each language has a model of five-character sequences, kept as sorted arrays of packed sequences.
A text gets the language whose model needs the fewest nats per character. Limits learned from
texts that the models have not counted tell when even the best language fits too badly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.texts import add_columns, bounded_sample, excerpt, learnable

ORDER = 5
BITS = 12
UNKNOWN = "und"
#: Labelled texts that each language's model may learn from, and the characters read of each.
TRAIN_ROWS = 600
TRAIN_CHARS = 20_000
#: A text is rejected when it lies this many deviations above its language's usual entropy.
REJECT_DEVIATIONS = 8.0
#: Characters that are each held against their own best language before a text is rejected.
BLOCK = 64


def letter_classes() -> np.ndarray:
    """A symbol for every code point: 0 for non-letters, one of 4,095 for letters."""
    symbols = np.zeros(0x110000, np.int64)
    letters = np.array([c for c in range(0x110000) if chr(c).isalpha()])
    symbols[letters] = 1 + letters % ((1 << BITS) - 1)
    return symbols


def packed(text: str, classes: np.ndarray) -> np.ndarray:
    """The sequence that ends at each character, packed with that character lowest.

    Case is ignored. A run of non-letters counts as one gap, and so does the start of the text.
    """
    symbols = classes[np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)]
    symbols = np.concatenate([[0], symbols])
    symbols = symbols[np.concatenate([[True], (symbols[1:] != 0) | (symbols[:-1] != 0)])]
    codes = symbols[1:].copy()
    for back in range(1, ORDER):
        codes[back - 1:] |= symbols[:max(0, len(symbols) - back)] << (BITS * back)
    return codes


class Model:
    """Kneser-Ney estimates of one language."""

    def __init__(self, codes: np.ndarray):
        grams, counts = np.unique(codes, return_counts=True)
        self.levels = []
        for order in range(ORDER, 0, -1):
            twos = max(1, (counts == 2).sum())
            ones = max(1, (counts == 1).sum())
            discount = ones / (ones + 2 * twos)
            contexts, start = np.unique(grams >> BITS if order == ORDER else
                                        self._context(grams, order), return_inverse=True)
            total = np.bincount(start, counts)
            kinds = np.bincount(start)
            self.levels.append((order, grams, counts, contexts, total, kinds, discount))
            # A shorter sequence counts once for each character that it follows.
            grams, counts = np.unique(grams & ((1 << BITS * (order - 1)) - 1), return_counts=True)
        self.symbols = len(self.levels[-1][1]) + 1

    @staticmethod
    def _context(grams: np.ndarray, order: int) -> np.ndarray:
        return (grams & ((1 << BITS * order) - 1)) >> BITS

    def log_probability(self, codes: np.ndarray) -> np.ndarray:
        """Of the last character of each packed sequence, given those before it."""
        chance = np.full(len(codes), 1.0 / self.symbols)
        for order, grams, counts, contexts, total, kinds, discount in reversed(self.levels):
            own = codes & ((1 << BITS * order) - 1)
            at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
            count = np.where(grams[at] == own, counts[at], 0)
            context = own >> BITS
            at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            seen = contexts[at] == context
            higher = (np.maximum(count - discount, 0) + discount * kinds[at] * chance) / total[at]
            chance = np.where(seen, higher, chance)
        return np.log(chance)


class Identifier:
    """Models of all languages and the entropies that are usual for them."""

    def __init__(self, texts: list[str], languages: list[str]):
        classes = letter_classes()
        self.languages = sorted(set(languages))
        codes = {name: [packed(t, classes) for t, lang in zip(texts, languages, strict=True)
                        if lang == name] for name in self.languages}
        # Every fifth text is left out of the counts and shows what unseen texts need.
        self.models = [Model(np.concatenate([c for i, c in enumerate(codes[name])
                                             if i % 5 or len(codes[name]) < 5] or [np.zeros(1, int)]))
                       for name in self.languages]
        self.usual = []
        for name, model in zip(self.languages, self.models, strict=True):
            unseen = [-model.log_probability(c) for c in codes[name][::5] if len(c)]
            every = np.concatenate(unseen or [np.zeros(1)])
            long = [u.mean() for u in unseen if len(u) >= 200] or [every.mean()]
            self.usual.append((float(np.mean(long)), float(np.std(long)), float(every.std())))

    def __call__(self, texts: list[str], classes: np.ndarray) -> tuple[list, list, list]:
        """(language, posterior, rejected) of each text."""
        if not self.languages:
            return [UNKNOWN] * len(texts), [0.0] * len(texts), [True] * len(texts)
        codes = [packed(t, classes) for t in texts]
        sizes = np.array([len(c) for c in codes])
        names, scores, rejected = [], [], []
        which, distinct = pd.factorize(np.concatenate([*codes, np.zeros(0, np.int64)]))
        table = np.stack([m.log_probability(distinct) for m in self.models], 1)
        ends = np.cumsum(sizes)
        for start, end, code in zip(ends - sizes, ends, codes, strict=True):
            if not code.any():
                names.append(UNKNOWN)
                scores.append(0.0)
                rejected.append(True)
                continue
            n = end - start
            blocks = np.add.reduceat(table[which[start:end]], np.arange(0, n, BLOCK), axis=0)
            total = blocks.sum(0)
            best = int(total.argmax())
            mean, spread, single = self.usual[best]
            names.append(self.languages[best])
            scores.append(float(1 / np.exp(total - total[best]).sum()))
            rejected.append(bool(-blocks.max(1).sum() / n  # a text in two known languages fits too
                                 > mean + REJECT_DEVIATIONS * (spread + single / np.sqrt(n))))
        return names, scores, rejected


def train(labelled: DataFrame, rows: int = TRAIN_ROWS, chars: int = TRAIN_CHARS) -> Identifier:
    """Models from (doc_id, text, lang), from at most about ``rows`` texts for each language.

    Of texts over ``chars`` characters as many in pieces are read. Rows without text or lang are not
    learned from; without any labelled text no language is known, and every text is rejected.
    """
    usable = labelled.select("doc_id", "text", "lang").where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    found = bounded_sample(usable, "lang", rows).select(
        "doc_id", "lang", excerpt("text", chars).alias("text")).collect()
    found.sort(key=lambda r: (str(r.doc_id), r.text))
    return Identifier([r.text for r in found], [r.lang for r in found])


def identify(docs: DataFrame, identifier: Identifier) -> DataFrame:
    """``docs`` with lang_pred, score (0 to 1) and rejected.

    Only the text is read. A null text or one without a letter gets ``und``, score 0 and
    rejected. Repeated rows stay; input columns with the names of new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(identifier)

    def worker():
        classes = letter_classes()
        known = shared.value
        return lambda texts: list(known([(t or b"").decode("utf-8", "replace") for t in texts], classes))

    return add_columns(docs, "lang_pred string, score double, rejected boolean", worker)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document; a fifth of the documents is held out from learning."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = identify(docs.select("doc_id", "text"), train(docs.where(learnable())))
    return found.select("doc_id", (~learnable()).alias("held_out"), "lang_pred", "score", "rejected")
