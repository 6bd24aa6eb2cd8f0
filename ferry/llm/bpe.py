"""Byte-pair encoding with an index from each pair to all its positions.

A task collects the distinct pieces of its texts, lays their bytes out in one array and notes
for each adjacent pair that has a merge rank where it occurs. Ranks are applied in ascending
order, each at all its positions at once; the pairs that a merge creates rank later, so they
join the index before their turn. Texts are then put together from their encoded pieces.
"""

from __future__ import annotations

import heapq
import json
from hashlib import sha256

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession

from ferry.llm.texts import add_columns

#: How byte-level vocabularies of this kind cut texts into pieces, with Unicode white space.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: A word with the white space before it. Pieces end where such a run ends, and none depends on another run.
RUNS = regex.compile(r"\p{White_Space}*\P{White_Space}+|\p{White_Space}+")
#: A task remembers encoded runs of up to so many characters, in two generations of so many bytes.
MEMORY_CHARS = 80
MEMORY_BYTES = 24_000_000
#: What an entry of the memory takes beside its characters.
ENTRY_BYTES = 180
#: Bytes of text encoded at once: more share the work for each rank.
CHUNK_BYTES = 2_000_000


class Vocabulary:
    """Tokens and merges of a tokenizer file with a byte-level BPE model."""

    def __init__(self, source: str):
        data = json.loads(source)
        model = data["model"]
        # Printable bytes stand for themselves; the others follow from code point 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        symbols = {b: chr(b) for b in plain}
        symbols |= {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in symbols)}
        bytes_of = {s: b for b, s in symbols.items()}
        ids = model["vocab"]
        self.byte_ids = np.array([ids[symbols[b]] for b in range(256)], np.int64)
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.bytes = {i: bytes(bytes_of[c] for c in s) for s, i in ids.items()}
        self.bytes |= {i: s.encode() for s, i in self.special.items()}
        self.decimal = {i: str(i) for i in self.bytes}
        self.sizes = np.zeros(max(self.bytes) + 1, np.int64)
        self.sizes[list(self.bytes)] = [len(b) for b in self.bytes.values()]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.int64)
        self.made = np.array([ids[a + b] for a, b in pairs], np.int64)
        self.pair = keys
        self.order = np.argsort(keys)
        self.sorted = keys[self.order]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair, -1 without one; a negative token has no pairs."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.sorted, keys), len(self.sorted) - 1)
        return np.where((self.sorted[at] == keys) & (left >= 0) & (right >= 0), self.order[at], -1)


def _distinct(places: np.ndarray) -> np.ndarray:
    places.sort()
    first = np.ones(len(places), bool)
    np.not_equal(places[1:], places[:-1], out=first[1:])
    return places[first]


def encode_pieces(pieces: list[bytes], vocabulary: Vocabulary) -> np.ndarray:
    """Token ids of all pieces (at least one, none of them empty), in order."""
    # A gap of -1 after each piece keeps pairs from reaching over its end.
    raw = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8)
    ends = np.cumsum([len(p) + 1 for p in pieces]) - 1
    token = vocabulary.byte_ids[raw]
    token[ends] = -1
    n = len(token)
    after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
    after[-1] = n - 1
    index: dict[int, list[np.ndarray]] = {}
    active: list[int] = []

    def note(at: np.ndarray) -> None:
        ranks = vocabulary.ranks(token[at], token[after[at]])
        known = np.flatnonzero(ranks >= 0)
        if not len(known):
            return
        known = known[np.argsort(ranks[known])]
        at, ranks = at[known], ranks[known]
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, start, end in zip(ranks[starts].tolist(), starts, [*starts[1:], len(at)], strict=True):
            if rank not in index:
                index[rank] = []
                heapq.heappush(active, rank)
            index[rank].append(at[start:end])

    note(np.arange(n - 1))
    while active:
        rank = heapq.heappop(active)
        left, right = divmod(int(vocabulary.pair[rank]), 1 << 32)
        at = _distinct(np.concatenate(index.pop(rank)))
        at = at[(token[at] == left) & (token[after[at]] == right)]
        if left == right and len(at) > 1:  # in a run of equal tokens every other pair merges
            fresh = np.r_[True, after[at[:-1]] != at[1:]]
            place = np.arange(len(at))
            at = at[(place - np.maximum.accumulate(np.where(fresh, place, 0))) % 2 == 0]
        if not len(at):
            continue
        gone = after[at]
        token[at] = vocabulary.made[rank]
        token[gone] = -2
        after[at] = after[gone]
        before[after[at]] = at
        previous = before[at]
        note(np.concatenate([previous[previous >= 0], at]))
    return token[token >= 0]


class Codec:
    """Encodes and decodes texts, remembering the short runs of text that it met lately."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.special = {name: str(i) for name, i in vocabulary.special.items()}
        names = sorted(self.special, key=len, reverse=True)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
        # Ids of each run, joined by commas. What an older generation holds moves to the new one when used.
        self.known: dict[str, str] = dict(self.special)
        self.older: dict[str, str] = {}
        self.held = 0
        self.changed: dict[str, str] = {}  # runs that the vocabulary can't spell, as they are decoded

    def runs(self, text: str) -> list[str]:
        """The text cut into runs; special tokens are runs of their own."""
        if any(name in text for name in self.special):
            return [run for part in self.cut.split(text)
                    for run in ([part] if part in self.special else RUNS.findall(part))]
        if "\0" in text:
            return RUNS.findall(text)
        # Almost always, single spaces stand between words.
        return text.replace(" ", "\0 ").split("\0")

    def decode(self, ids: list[int]) -> str:
        return b"".join([self.vocabulary.bytes[i] for i in ids]).decode("utf-8", "replace")

    def learn(self, runs: set[str]) -> None:
        """Encode all runs that aren't known, at once."""
        new = [run for run in runs if run not in self.known]
        found = {run: self.older[run] for run in new if run in self.older}
        new = [run for run in new if run not in found]
        # Runs after a space follow each other as in a text, so they are cut into pieces together.
        plain = [run for run in new if run[0] == " " and not run[-1].isspace()]
        other = [run for run in new if run[0] != " " or run[-1].isspace()]
        pieces = PIECES.findall("".join(plain))
        for run in other:
            pieces += PIECES.findall(run)
        if pieces:
            order = [*plain, *other]
            tokens = encode_pieces([p.encode() for p in pieces], self.vocabulary)
            ends = np.cumsum([len(run.encode()) for run in order])
            cuts = (np.searchsorted(np.cumsum(self.vocabulary.sizes[tokens]), ends) + 1).tolist()
            tokens = tokens.tolist()
            decimal = [self.vocabulary.decimal[i] for i in tokens]
            for run, start, end in zip(order, [0, *cuts], cuts):
                found[run] = ",".join(decimal[start:end])
            if self.decode(tokens) != "".join(order):
                decoded = {run: self.decode(tokens[a:b]) for run, a, b in zip(order, [0, *cuts], cuts)}
                self.changed |= {run: text for run, text in decoded.items() if run != text}
        self.known |= found
        self.held += sum(map(len, found)) + sum(map(len, found.values())) + ENTRY_BYTES * len(found)

    def forget(self, runs: set[str]) -> None:
        """Drop long runs among ``runs``, and the older generation when the newer one is full."""
        for run in runs:
            if len(run) > MEMORY_CHARS and run not in self.special:
                self.held -= len(run) + len(self.known.pop(run)) + ENTRY_BYTES
        if self.held > MEMORY_BYTES:
            self.older, self.known, self.held = self.known, dict(self.special), 0

    def __call__(self, texts: list[bytes | None]) -> list[tuple[str, int, str]]:
        """(ids joined by commas, their number, decoded text) of each text."""
        whole = [(t or b"").decode("utf-8", "replace") for t in texts]
        cut = [self.runs(t) for t in whole]
        runs = set().union(*cut)
        # Pieces can reach over a cut beside other white space.
        loose = {r for r in runs if r[-1:].isspace() or r[:1] == " " and r[1:2].isspace()}
        if loose:
            cut = [c if loose.isdisjoint(c) or not self.special.keys().isdisjoint(c) else RUNS.findall(t)
                   for c, t in zip(cut, whole, strict=True)]
            runs = set().union(*cut)
        runs.discard("")
        self.learn(runs)
        known = self.known
        ids = [",".join([known[r] for r in c if r]) for c in cut]
        decoded = ["".join([self.changed.get(r, r) for r in c] if self.changed else c) for c in cut]
        self.forget(runs)
        return [(i, i.count(",") + 1 if i else 0, text) for i, text in zip(ids, decoded, strict=True)]


def encode_documents(docs: DataFrame, tokenizer_json: str, digests: bool = False) -> DataFrame:
    """``docs`` with n_tokens and the ids of each whole text, encoded and decoded again.

    ``tokenizer_json`` is the content of a tokenizer file with a byte-level BPE model; special
    tokens written out in a text become their ids. Adds n_tokens and either token_ids and decoded
    or, with ``digests``, ids_sha256 (of the decimal ids joined by commas) and decoded_sha256.
    Null texts count as empty: no tokens. Repeated rows stay; input columns with the names of new
    ones are replaced.
    """
    source = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def worker():
        codec = Codec(Vocabulary(source.value))

        def compute(texts):
            found = codec(texts)
            if digests:
                return [[n for _, n, _ in found],
                        [sha256(ids.encode()).hexdigest() for ids, _, _ in found],
                        [sha256(text.encode()).hexdigest() for _, _, text in found]]
            return [[n for _, n, _ in found],
                    [np.fromstring(ids, np.int32, sep=",") for ids, _, _ in found],
                    [text for _, _, text in found]]

        return compute

    added = ("ids_sha256 string, decoded_sha256 string" if digests
             else "token_ids array<int>, decoded string")
    return add_columns(docs, f"n_tokens long, {added}", worker, chunk_bytes=CHUNK_BYTES)


def read_tokenizer(path: str) -> str:
    """Content of a tokenizer file on the driver's own disk."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encoded_documents(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of the token ids and of the decoded text of every document.

    ``tokenizer`` is a tokenizer file; by default byte_bpe_50k.json in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    import os

    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return encode_documents(docs, read_tokenizer(path), digests=True).drop("text")
