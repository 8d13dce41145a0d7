"""Personal data by patterns and a skip-chain conditional random field.

Patterns find e-mail and IP addresses, card and phone numbers. A skip-chain
CRF then adds what patterns miss. Its nodes are the words that hold a digit or
an at sign. Neighbouring nodes share a potential, and so do distant nodes with
the same or a similar word, so a number that is written out once lends its
label to its later, incomplete mentions. Loopy message passing over all
documents of a batch settles the labels.

The model is trained piece by piece on the patterns' own finds in the whole
collection: label frequencies by word shape, and label pairs of neighbours and
of repeated words. Word shapes without a find share a fixed number of counters,
so what the driver sees doesn't grow with the collection.

Defined cases: a null or empty text has no spans; the patterns' spans always
stay, and an added span never overlaps one; a repeated word links only to its
previous mention, so links grow with the text; an empty table gives an empty
result.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlake.llm.words import WORD_PATTERN, small_slices, symbol_counts
from demandlake.shipping import ship_package

KINDS = ("email", "ip", "card", "phone")
SPANS = "doc_id bigint, spans array<struct<kind: string, start: int, end: int, added: boolean>>"
CLEAN_COUNTERS = 1 << 16
COUNTS = "factor string, value string, label int, n bigint"

# The part before the at sign is looked up backwards, which keeps long words linear.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(WORD_PATTERN)
_MARKED = re.compile(r"[0-9@]")

Span = tuple[int, int, int]


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Start, kind and end of what the patterns find, in order."""
    spans, free = [], 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > free and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        if start < match.start():
            spans.append((start, 0, match.end()))
            free = match.end()
    spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    for kind, pattern, low, high in ((2, _CARD, 14, 19), (3, _PHONE, 10, 15)):
        for m in pattern.finditer(text):
            digits = "".join(c for c in m[0] if "0" <= c <= "9")
            if low <= len(digits) <= high and (kind == 3 or passes_luhn(digits)):
                spans.append((m.start(), kind, m.end()))
    return sorted(spans)


def shape(word: str) -> str:
    """A word's outline: runs of letters and digits by kind and rough length, other characters as they are.

    Numbers as long as a card's also tell whether their check digit is right.
    """
    runs = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]+", lambda m: "9" * min(len(m[0]), 4), word.strip(".,;:!?\"'")))
    digits = "".join(c for c in word if "0" <= c <= "9")
    return runs[:24] + (f" {passes_luhn(digits)}" if 14 <= len(digits) <= 19 else "")


def likeness(word: str) -> str:
    """Equal for words that count as mentions of the same thing: the last seven digits, or the letters."""
    digits = "".join(c for c in word if "0" <= c <= "9")
    return digits[-7:] if len(digits) >= 7 else re.sub(r"\W", "", word.lower())


class Chains:
    """The nodes and links of all documents of a batch."""

    def __init__(self, texts: list[tuple[int, str]]) -> None:
        self.doc, self.start, self.end, self.shape, self.label = [], [], [], [], []
        self.base: dict[int, list[Span]] = {}
        links: list[tuple[int, int, int]] = []
        for doc, text in texts:
            spans = self.base[doc] = pattern_spans(text)
            seen: dict[str, int] = {}
            before, at = -2, 0
            for number, word in enumerate(_WORD.finditer(text)):
                if not _MARKED.search(word[0]):
                    continue
                while at < len(spans) and spans[at][2] <= word.start():
                    at += 1
                covered = at < len(spans) and spans[at][0] < word.end()
                node, like = len(self.doc), likeness(word[0])
                self.doc.append(doc)
                self.start.append(word.start())
                self.end.append(word.end())
                self.shape.append(shape(word[0]))
                self.label.append(spans[at][1] + 1 if covered else 0)
                if before == number - 1:
                    links.append((node - 1, node, 0))
                if seen.get(like, node - 1) < node - 1:
                    links.append((seen[like], node, 1))
                seen[like], before = node, number
        self.links = np.array(links, dtype=np.int64).reshape(-1, 3)

    def counts(self) -> Counter:
        """How often each label goes with each shape, and with each label over a link."""
        found = Counter(("shape", s, label) for s, label in zip(self.shape, self.label))
        label = np.array(self.label, dtype=np.int64)
        found.update((("next", "skip")[kind], str(label[a]), int(label[b])) for a, b, kind in self.links.tolist())
        return found


class SkipChainModel:
    """Potentials from counts, smoothed; label 0 is no personal data.

    A shape without a find starts at a chance of 1 % for each kind, which falls
    the more often the shape was seen. Rare shapes stay open to what their
    repeated mentions say; common ones, such as dates and prices, don't.
    """

    def __init__(self, counts: list[tuple[str, str, int, int]]) -> None:
        size = len(KINDS) + 1
        pairs, shapes = np.ones((2, size, size)), {}
        self.clean = np.zeros(CLEAN_COUNTERS)
        for factor, value, label, n in counts:
            if factor == "shape":
                shapes.setdefault(value, np.full(size, 0.05))[label] += n
            elif factor == "clean":
                self.clean[int(value)] += n
            else:
                pairs[int(factor == "skip"), int(value), label] += n
        joint = pairs / pairs.sum(axis=(1, 2), keepdims=True)
        alone = joint.sum(axis=2, keepdims=True) * joint.sum(axis=1, keepdims=True)
        self.pair = np.log(joint / alone)
        self.shape = {value: np.log(n / n.sum()) for value, n in shapes.items()}

    def shape_potential(self, value: str) -> np.ndarray:
        if value in self.shape:
            return self.shape[value]
        n = np.array([4.8 + self.clean[zlib.crc32(value.encode()) % CLEAN_COUNTERS]] + [0.05] * len(KINDS))
        return np.log(n / n.sum())

    def labels(self, chains: Chains, rounds: int = 50) -> np.ndarray:
        """The likeliest label of each node by damped loopy message passing.

        Labels that the patterns have fixed are given. Documents whose messages
        still move after ``rounds`` keep their last beliefs.
        """
        if not chains.doc:
            return np.zeros(0, dtype=np.int64)
        potentials = {s: self.shape_potential(s) for s in set(chains.shape)}
        local = np.array([potentials[s] for s in chains.shape])
        given = np.array(chains.label)
        local[given > 0] = -30.0
        local[given > 0, given[given > 0]] = 0.0
        a, b, kind = chains.links.T
        source, target = np.concatenate((a, b)), np.concatenate((b, a))
        potential = np.concatenate((self.pair[kind], self.pair[kind].transpose(0, 2, 1)))
        back = np.roll(np.arange(len(source)), len(a))
        messages = np.zeros((len(source), local.shape[1]))
        beliefs = local
        for _ in range(rounds if len(source) else 0):
            sent = (beliefs[source] - messages[back])[:, :, None] + potential
            new = sent.max(axis=1)
            new = 0.5 * messages + 0.5 * (new - new.max(axis=1, keepdims=True))
            moved = np.abs(new - messages).max()
            messages = new
            beliefs = local.copy()
            np.add.at(beliefs, target, messages)
            if moved < 1e-4:
                break
        return beliefs.argmax(axis=1)

    def added(self, chains: Chains) -> dict[int, list[Span]]:
        """Runs of neighbouring words with the same label that touch no pattern's span."""
        labels, joined = self.labels(chains), {b for _, b, kind in chains.links.tolist() if kind == 0}
        found: dict[int, list[Span]] = {}
        run_label = 0
        for node, label in enumerate(labels.tolist()):
            if chains.label[node] or not label:
                run_label = 0
                continue
            own = found.setdefault(chains.doc[node], [])
            if label == run_label and node in joined:
                own[-1] = (own[-1][0], own[-1][1], chains.end[node])
            else:
                own.append((chains.start[node], label - 1, chains.end[node]))
            run_label = label
        return found


def _marked_texts(batch: pa.RecordBatch) -> list[tuple[int, str]]:
    """Only texts with a digit or an at sign can hold a node or a span."""
    marked = np.flatnonzero(symbol_counts(batch.column("text"), "0123456789@"))
    return list(zip(marked.tolist(), batch.column("text").take(pa.array(marked)).to_pylist()))


def train(docs: DataFrame) -> SkipChainModel:
    """Count what the patterns find in all documents; shapes that never hold personal data share counters."""
    ship_package(docs.sparkSession)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            rows = [(*key, n) for key, n in Chains(_marked_texts(batch)).counts().items()]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.string(), pa.int32(), pa.int64()))],
                    names=["factor", "value", "label", "n"])

    counts = docs.select("text").mapInArrow(counted, COUNTS).groupBy("factor", "value").agg(
        *[F.sum(F.when(F.col("label") == k, F.col("n")).otherwise(0)).alias(str(k)) for k in range(len(KINDS) + 1)])
    clean = F.expr(" + ".join(f"`{k + 1}`" for k in range(len(KINDS))) + " = 0 and factor = 'shape'")
    counter = (F.crc32(F.col("value").cast("binary")) % CLEAN_COUNTERS).cast("string")
    labels = [str(k) for k in range(len(KINDS) + 1)]
    known = counts.select(F.when(clean, "clean").otherwise(F.col("factor")).alias("factor"),
                          F.when(clean, counter).otherwise(F.col("value")).alias("value"), *labels)
    known = known.groupBy("factor", "value").agg(*[F.sum(k).alias(k) for k in labels])
    return SkipChainModel([(r[0], r[1], k, n) for r in known.collect() for k, n in enumerate(r[2:]) if n])


def find_personal_data(docs: DataFrame, model: SkipChainModel) -> DataFrame:
    """Each document's spans in code points, in order of start and kind; ``added`` marks the model's own."""
    ship_package(docs.sparkSession)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            chains = Chains(_marked_texts(batch))
            added = model.added(chains)
            spans: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for doc, base in chains.base.items():
                both = [(*s, False) for s in base] + [(*s, True) for s in added.get(doc, [])]
                spans[doc] = [{"kind": KINDS[k], "start": a, "end": e, "added": new} for a, k, e, new in sorted(both)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, pa.list_(pa.struct([
                ("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("added", pa.bool_())])))],
                names=["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(found, SPANS)
