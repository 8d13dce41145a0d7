"""Repeated passages by collinear chaining of shared word seeds.

Seeds are hashes of six words in a row; those whose hash is divisible by four
are kept, and of every forty neighbouring seeds the smallest, so that long exact
passages always share one and changed ones nearly always do. Each occurrence of
a seed leads to an earlier one, by document id: inside a slice of texts to the
slice's first, and from there to the first of all. So a seed in very many
documents is folded before it is shuffled, and matches grow with the texts only.

Matches of two documents are chained in order with a cost for gaps, where a
Fenwick tree finds the best predecessor within reach. Chains are then aligned on
the words themselves, through changed words and past the outer seeds; where a
whole chain has too few equal words, its parts are judged by themselves. Only
the words around a chain are sent to be aligned; an alignment that reaches the
edge of them is repeated with more. What the alignments cover in a document is
put together, and stretches of at least fifty words are reported.

Defined cases: a null or empty text, or one of fewer than six words, has no
passage; passages repeated inside one document alone don't count; a document
that repeats as a whole is one passage; rows that share an id are told apart by
their texts, and rows without an id count as those with the largest; rows equal
in id and text are one document; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandlake.llm.bit_filter import bit_filter, known_rows
from demandlake.llm.words import find_words, shingle_hashes, small_slices, word_hashes
from demandlake.shipping import ship_package
from demandlake.sources.tables import materialize

SEED_WORDS = 6
SAMPLE = 4
NEIGHBOURS = 40
MIN_WORDS = 50
MIN_PART = 15
GAP = 30
JOIN_GAP = 5
STEP = 64
NO_ID = (1 << 63) - 1

# A document is named by its id and a checksum of its text.
MATCH = "seed bigint, id bigint, tie int, place int, other_id bigint, other_tie int, other_place int"
# Chains that need the same words of two documents; ``sizes`` cuts their matches ``x`` and ``y`` into chains.
CHAINS = ("id bigint, tie int, other_id bigint, other_tie int, low int, high int, other_low int, other_high int, "
          "sizes array<int>, x array<int>, y array<int>")
ALIGNED = f"{CHAINS}, start int, end int, other_start int, other_end int, same_words int"
TYPES = [pa.int64(), pa.int32(), pa.int64(), *[pa.int32()] * 5, *[pa.list_(pa.int32())] * 3]
NAMES = ["id", "tie", "other_id", "other_tie", "low", "high", "other_low", "other_high", "sizes", "x", "y"]


def _chosen_seeds(seeds: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which seeds are kept: a fixed share of all, and the smallest of each window of neighbours in a text."""
    chosen = (seeds >> np.uint64(20)) % np.uint64(SAMPLE) == 0
    if len(seeds) >= NEIGHBOURS:
        windows = np.lib.stride_tricks.sliding_window_view(seeds, NEIGHBOURS)
        smallest = np.arange(len(windows)) + windows.argmin(axis=1)
        chosen[smallest[doc[:len(windows)] == doc[NEIGHBOURS - 1:]]] = True
    return chosen


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each slice's first occurrence of every seed, and its later ones matched with the first."""
    for batch in small_slices(batches):
        words = find_words(batch.column("text"))
        runs = shingle_hashes(word_hashes(words), SEED_WORDS)
        at = np.flatnonzero(words.doc[:len(runs)] == words.doc[SEED_WORDS - 1:]) if len(runs) else np.zeros(0, dtype=np.int64)
        at = at[_chosen_seeds(runs[at], words.doc[at])]
        doc = words.doc[at]
        ids, ties = (batch.column(c).to_numpy()[doc] for c in ("id", "tie"))
        seeds, places = runs[at].view(np.int64), at - words.first_of_doc()[doc]
        order = np.lexsort((places, ties, ids, seeds))
        seeds, ids, ties, places = seeds[order], ids[order], ties[order], places[order].astype(np.int32)
        yield _with_firsts(seeds, ids, ties, places, _first_places(seeds))


def _first_places(seeds: np.ndarray) -> np.ndarray:
    """For each of the sorted seeds, where its run of equal ones starts."""
    starts = np.concatenate(([True], seeds[1:] != seeds[:-1])) if len(seeds) else np.zeros(0, dtype=bool)
    return np.maximum.accumulate(np.where(starts, np.arange(len(seeds)), 0)) if len(seeds) else np.zeros(0, dtype=np.int64)


def _with_firsts(seeds: np.ndarray, ids: np.ndarray, ties: np.ndarray, places: np.ndarray, first: np.ndarray) -> pa.RecordBatch:
    """Rows with the first occurrence beside each later one; those in the first's own document are left out."""
    alone = first == np.arange(len(seeds))
    kept = alone | (ids != ids[first]) | (ties != ties[first])
    others = [pa.array(c[first][kept], mask=alone[kept]) for c in (ids, ties, places)]
    return pa.RecordBatch.from_arrays([*[pa.array(c[kept]) for c in (seeds, ids, ties, places)], *others],
                                      names=["seed", "id", "tie", "place", "other_id", "other_tie", "other_place"])


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match the firsts of all slices, which come in order, with the first of all; pass other matches on."""
    last: list[np.ndarray] | None = None
    for batch in batches:
        is_first = batch.column("other_id").is_null()
        yield batch.filter(pa.compute.invert(is_first))
        firsts = batch.filter(is_first)
        columns = [firsts.column(c).to_numpy() for c in ("seed", "id", "tie", "place")]
        if last is not None:
            columns = [np.concatenate((a, b)) for a, b in zip(last, columns)]
        if len(columns[0]):
            first = _first_places(columns[0])
            matched = _with_firsts(*columns, first)
            yield matched.filter(matched.column("other_id").is_valid())
            last = [c[first[-1]:first[-1] + 1] for c in columns]


class _WithinReach:
    """The best entries by place, for the ``reach`` places before a given one.

    Places fall into strips as long as the reach. Such a range is then the end
    of one strip and the start of the next: each strip keeps a Fenwick tree of
    its starts and one of its ends.
    """

    def __init__(self, reach: int) -> None:
        self.reach = reach
        self.strips: dict[int, tuple[list, list]] = {}

    def add(self, place: int, entry: tuple[float, int]) -> None:
        strip, at = divmod(place, self.reach)
        if strip not in self.strips:
            self.strips[strip] = ([(0.0, -1)] * (self.reach + 1), [(0.0, -1)] * (self.reach + 1))
        for tree, i in zip(self.strips[strip], (at + 1, self.reach - at)):
            while i <= self.reach:
                if entry > tree[i]:
                    tree[i] = entry
                i += i & -i

    def best(self, place: int) -> tuple[float, int]:
        strip, at = divmod(place, self.reach)
        found = (0.0, -1)
        for trees, side, i in ((self.strips.get(strip), 0, at), (self.strips.get(strip - 1), 1, self.reach - at)):
            while trees and i:
                found = max(found, trees[side][i])
                i -= i & -i
        return found


def best_chains(x: np.ndarray, y: np.ndarray, gap_cost: float = 0.2) -> list[np.ndarray]:
    """Chains of matches that rise in both documents, as positions in the input, best first.

    ``x`` is in order, falling in ``y`` where it repeats. A chain gains a seed's
    words per match and pays for the words it skips in either document. At most
    ``GAP`` words may lie between two matches. The first document is cut into
    strips too: predecessors lie in a match's own strip, which fills up from the
    left, or in the one before, whose scores are final and which is gone through
    from the right.
    """
    if len(x) == 1:
        return [np.zeros(1, dtype=np.int64)]
    reach = GAP + SEED_WORDS
    xs, ys = x.tolist(), y.tolist()
    score, before = [float(SEED_WORDS)] * len(xs), [-1] * len(xs)
    cuts = np.searchsorted(x, np.arange(x[0] // reach, x[-1] // reach + 2) * reach).tolist()

    def entry(j: int) -> tuple[float, int]:
        return score[j] + gap_cost * (xs[j] + ys[j]), j

    previous = 0
    for low, high in zip(cuts, cuts[1:]):
        behind, own = _WithinReach(reach), _WithinReach(reach)
        from_behind, j = {}, low - 1
        for i in range(high - 1, low - 1, -1):
            while j >= previous and xs[j] >= xs[i] - reach:
                behind.add(ys[j], entry(j))
                j -= 1
            from_behind[i] = behind.best(ys[i])
        for i in range(low, high):
            value, j = max(from_behind[i], own.best(ys[i]))
            gain = value - gap_cost * (xs[i] + ys[i])
            if j >= 0 and gain > 0:
                score[i], before[i] = score[i] + gain, j
            own.add(ys[i], entry(i))
        previous = low
    chains, used = [], [False] * len(xs)
    for i in sorted(range(len(xs)), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = before[i]
        if chain:
            chains.append(np.array(chain[::-1]))
    return chains


def _around(places: np.ndarray, margin: int) -> tuple[int, int]:
    """The words around a chain, from one multiple of ``STEP`` to another, so that many chains need the same."""
    low = max(int(places[0]) - margin, 0) // STEP * STEP
    return low, -(-(int(places[-1]) + SEED_WORDS + margin) // STEP) * STEP


def _chain_pairs(batches: Iterator[pa.RecordBatch], margin: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        pairs = zip(*[batch.column(c).to_pylist() for c in ("id", "tie", "other_id", "other_tie")])
        for pair, matches in zip(pairs, batch.column("matches")):
            x, y = (matches.values.field(k).to_numpy() for k in (0, 1))
            order = np.lexsort((-y, x))
            x, y = x[order], y[order]
            together: dict[tuple, list[np.ndarray]] = {}
            for chain in best_chains(x, y):
                together.setdefault((*_around(x[chain], margin), *_around(y[chain], margin)), []).append(chain)
            for place, chains in together.items():
                every = np.concatenate(chains)
                rows.append((*pair, *place, list(map(len, chains)), x[every], y[every]))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), TYPES)], names=NAMES)


def _extend(a: np.ndarray, b: np.ndarray, drop: int = 4) -> tuple[int, int]:
    """How far two word sequences stay alike from their start, and how many words agree until there."""
    n = min(len(a), len(b))
    same = a[:n] == b[:n]
    total = np.cumsum(np.where(same, 1, -1))
    falls = np.flatnonzero(np.maximum.accumulate(np.maximum(total, 0)) - total >= drop) if n else []
    total = total[:falls[0]] if len(falls) else total
    length = int(total.argmax()) + 1 if len(total) and total.max() > 0 else 0
    return length, int(same[:length].sum())


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """Words that agree, in order, between two short gaps."""
    if len(a) == len(b):
        return int((a == b).sum())
    row = np.zeros(len(b) + 1, dtype=np.int64)
    for word in a:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (b == word)))
    return int(row[-1])


def _equal_words(a: np.ndarray, b: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """For each match of a chain, the words that agree from the chain's start to the match's end."""
    same, counts = 0, []
    at_x, at_y = int(x[0]), int(y[0])
    for next_x, next_y in zip(x.tolist(), y.tolist()):
        if next_x > at_x or next_y > at_y:
            same += _common(a[at_x:max(next_x, at_x)], b[at_y:max(next_y, at_y)])
        same += max(0, min(next_x + SEED_WORDS - at_x, SEED_WORDS))
        at_x, at_y = next_x + SEED_WORDS, next_y + SEED_WORDS
        counts.append(same)
    return np.array(counts)


def align(a: np.ndarray, b: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple[int, int, int, int, int]:
    """Align two texts along a chain; both ranges and the number of equal words."""
    same = int(_equal_words(a, b, x, y)[-1])
    at_x, at_y = int(x[-1]) + SEED_WORDS, int(y[-1]) + SEED_WORDS
    after, same_after = _extend(a[at_x:], b[at_y:])
    front, same_front = _extend(a[:x[0]][::-1], b[:y[0]][::-1])
    return (int(x[0]) - front, at_x + after, int(y[0]) - front, at_y + after, same + same_after + same_front)


def _gain(a: np.ndarray, b: np.ndarray, min_same: float) -> tuple[int, int]:
    """The start of two word sequences that lifts a stretch furthest above ``min_same``: its length and equal words."""
    n = min(len(a), len(b))
    if not n or not (a[:n] == b[:n]).any():
        return 0, 0
    same = np.cumsum(a[:n] == b[:n])
    above = same - min_same * np.arange(1, n + 1)
    best = int(above.argmax())
    return (best + 1, int(same[best])) if above[best] > 0 else (0, 0)


def passing_parts(a: np.ndarray, b: np.ndarray, x: np.ndarray, y: np.ndarray, min_same: float,
                  min_words: int = MIN_WORDS, join_gap: int = JOIN_GAP) -> list[tuple[int, int, int, int, int]]:
    """The parts of a chain that hold enough equal words by themselves, where the whole chain doesn't.

    Every stretch of ``min_words`` from one match to another with a share of
    ``min_same`` equal words is covered, by as few such stretches as it takes;
    they may overlap. Shorter stretches may continue in another document, so they are kept too, unless
    they lie so close to the next match that they would be joined with it again.
    """
    same, last = _equal_words(a, b, x, y), len(x) - 1
    ends = np.stack((x, y)).astype(np.int64) + SEED_WORDS
    starts = ends - SEED_WORDS
    after, front = np.zeros((2, last + 1), dtype=np.int64), np.zeros((2, last + 1), dtype=np.int64)
    for k in range(last):
        own, other = a[ends[0, k]:starts[0, k + 1]], b[ends[1, k]:starts[1, k + 1]]
        after[:, k] = _gain(own, other, min_same)
        front[:, k + 1] = _gain(own[::-1], other[::-1], min_same)
    own, other = a[ends[0, last]:], b[ends[1, last]:]
    reach = _extend(own, other)[0]
    after[:, last] = _gain(own[:reach], other[:reach], min_same)
    own, other = a[:starts[0, 0]][::-1], b[:starts[1, 0]][::-1]
    reach = _extend(own, other)[0]
    front[:, 0] = _gain(own[:reach], other[:reach], min_same)
    starts, ends = starts - front[0], ends + after[0]
    until, before = same + after[1], same - SEED_WORDS - front[1]
    # A stretch passes if, in both documents, its end lies no lower than its start.
    low, high = before - min_same * starts, until - min_same * ends + 1e-9
    highest = np.maximum.accumulate(high[:, ::-1], axis=1)[:, ::-1]
    furthest = np.min([np.searchsorted(-highest[d], -low[d], side="right") - 1 for d in (0, 1)], axis=0)
    clear = np.concatenate(([True], (starts[:, 1:] - ends[:, :-1] > join_gap).all(axis=0), [True]))
    long_parts: list[tuple[int, int]] = []
    short_parts: list[tuple[int, int]] = []
    for i in range(last + 1):
        covered = long_parts[-1][1] if long_parts else -1
        j = int(furthest[i])
        while j > max(covered, i - 1) and (high[:, j] < low[:, i]).any():
            j -= 1
        if j <= max(covered, i - 1):
            continue
        if (ends[:, j] - starts[:, i]).max() >= min_words:
            if len(long_parts) > 1 and i <= long_parts[-2][1]:
                long_parts.pop()
            long_parts.append((i, j))
        elif clear[i] and clear[j + 1] and i > max(covered, short_parts[-1][1] if short_parts else -1):
            short_parts.append((i, j))
    free = np.ones(last + 1, dtype=bool)
    for i, j in long_parts:
        free[i:j + 1] = False
    parts = [*long_parts, *((i, j) for i, j in short_parts if free[i:j + 1].all())]
    return [(int(starts[0, i]), int(ends[0, j]), int(starts[1, i]), int(ends[1, j]), int(until[j] - before[i]))
            for i, j in parts]


def _codes(batches: Iterator[pa.RecordBatch], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The words of documents that pass the filter, two bytes a word.

    Two different words look alike once in 65,536 times, which can't tip the
    balance of a passage.
    """
    for batch in small_slices(known_rows(batches, "key", wanted)):
        words = find_words(batch.column("text"))
        codes = (word_hashes(words) >> np.uint64(48)).astype("<u2")
        ends = pa.array(words.first_of_doc().astype(np.int32) * 2)
        binary = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, ends.buffers()[1], pa.py_buffer(codes)])
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("tie"), binary], names=["id", "tie", "codes"])


def _align_chains(batches: Iterator[pa.RecordBatch], min_same: float, min_words: int, join_gap: int) -> Iterator[pa.RecordBatch]:
    """Align chains on the words around them, the best first, as far as they lead to more.

    If an alignment is cut off by the end of these words, the chains come back
    as they were.
    """
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            own, other = (np.frombuffer(row[c], dtype="<u2") for c in ("codes", "other_codes"))
            low, other_low = row["low"], row["other_low"]
            xs, ys = np.array(row["x"]) - low, np.array(row["y"]) - other_low
            found: list[tuple] = []
            at, cut = 0, False
            for size in row["sizes"]:
                x, y = xs[at:at + size], ys[at:at + size]
                at += size
                if any(p[0] <= x[0] and x[-1] + SEED_WORDS <= p[1] for p in found):
                    continue
                parts = [align(own, other, x, y)]
                start, end, other_start, other_end, same = parts[0]
                cut = ((start == 0 < low) or (other_start == 0 < other_low) or (end == len(own) and not row["to_end"])
                       or (other_end == len(other) and not row["other_to_end"]))
                if cut:
                    break
                if same < min_same * max(end - start, other_end - other_start):
                    parts = passing_parts(own, other, x, y, min_same, min_words, join_gap)
                found += parts
            names = [row[c] for c in NAMES]
            if cut:
                rows.append((*names, *[None] * 5))
            else:
                rows += [(*names[:8], None, None, None, p[0] + low, p[1] + low, p[2] + other_low, p[3] + other_low, p[4])
                         for p in found if p[1] - p[0] >= MIN_PART]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [*TYPES, *[pa.int32()] * 5])], names=[
                *NAMES, "start", "end", "other_start", "other_end", "same_words"])


def _aligned(docs: DataFrame, chains: DataFrame, min_same: float, min_words: int, join_gap: int) -> DataFrame:
    """Fetch the words that chains need and align them."""
    place = ["id", "tie", "low", "high"]
    asked = materialize(chains.select(place).union(chains.select(*[f"other_{c}" for c in place])).distinct())
    wanted = bit_filter(asked.select(F.xxhash64("id", "tie")))
    codes = docs.withColumn("key", F.xxhash64("id", "tie")).mapInArrow(
        lambda b: _codes(b, wanted), "id bigint, tie int, codes binary")
    ranges = asked.groupBy("id", "tie").agg(F.collect_list(F.struct("low", "high")).alias("ranges"))
    # Written out, so that Spark can split a range that very many chains ask for.
    words = materialize(codes.join(ranges, ["id", "tie"]).select("id", "tie", "codes", F.inline("ranges")).select(
        *place, F.substring("codes", F.col("low") * 2 + 1, (F.col("high") - F.col("low")) * 2).alias("codes"),
        (F.octet_length("codes") <= F.col("high") * 2).alias("to_end")).dropDuplicates(place))
    others = words.select(*[F.col(c).alias(f"other_{c}") for c in words.columns])
    return chains.join(words, place).join(others, [f"other_{c}" for c in place]).mapInArrow(
        lambda b: _align_chains(b, min_same, min_words, join_gap), ALIGNED)


def aligned_passages(docs: DataFrame, min_same: float = 0.8, min_words: int = MIN_WORDS, join_gap: int = JOIN_GAP) -> DataFrame:
    """Fuzzy matches, of ``MIN_PART`` words and more, of each document (``id``, ``tie``, ``text``) with earlier ones."""
    found = docs.mapInArrow(_seeds, MATCH)
    # The firsts of a seed meet in one task; what is matched already goes anywhere.
    to = F.when(F.col("other_id").isNull(), F.col("seed")).otherwise(F.xxhash64("seed", "id", "tie", "place"))
    matches = found.repartition(to).sortWithinPartitions("seed", "id", "tie", "place").mapInArrow(_follow, MATCH)
    pairs = matches.groupBy("id", "tie", "other_id", "other_tie").agg(
        F.collect_list(F.struct("place", "other_place")).alias("matches"))
    margin = STEP
    chains = materialize(pairs.mapInArrow(lambda b: _chain_pairs(b, STEP), CHAINS))
    results = []
    while True:
        aligned = materialize(_aligned(docs, chains, min_same, min_words, join_gap))
        results.append(aligned.filter("start is not null").select(
            "id", "tie", "start", "end", "other_id", "other_tie", "other_start", "other_end", "same_words"))
        margin *= 16
        lower, higher = (lambda c: F.greatest(F.col(c) - margin, F.lit(0))), (lambda c: F.col(c) + margin)
        chains = aligned.filter("start is null").select(NAMES).withColumns({
            "low": lower("low"), "high": higher("high"), "other_low": lower("other_low"), "other_high": higher("other_high")})
        if chains.isEmpty():
            break
    passages = results[0]
    for more in results[1:]:
        passages = passages.union(more)
    return passages


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, join_gap: int = JOIN_GAP) -> DataFrame:
    """One row per document and stretch of repeated text: its word range and one document that has it too.

    ``original`` is true where no part of it is known from a document with a
    smaller id. Alignments of ``MIN_PART`` words and more with several documents
    count together if at most ``join_gap`` words lie between them, so a passage
    is found even if its halves first occur in different documents.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"),
                       F.hash(F.coalesce("text", F.lit(""))).alias("tie"), "text")
    aligned = aligned_passages(docs, min_words=min_words, join_gap=join_gap)
    copies = aligned.select("id", "tie", "start", "end", "other_id", F.lit(False).alias("original"))
    # Thousands of copies of one passage point at few ranges of its first document.
    originals = aligned.groupBy(F.col("other_id").alias("id"), F.col("other_tie").alias("tie"), F.col("other_start").alias("start"),
                                F.col("other_end").alias("end")).agg(F.min("id").alias("other_id"))
    ranges = copies.union(originals.select("id", "tie", "start", "end", "other_id", F.lit(True)))
    in_order = Window.partitionBy("id", "tie").orderBy("start", "end", "other_id")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    stretch = ranges.withColumn("opens", F.coalesce(F.col("start") > reached + join_gap, F.lit(True)).cast("int"))
    stretch = stretch.withColumn("stretch", F.sum("opens").over(in_order))
    known = F.lit(NO_ID)
    return (stretch.groupBy("id", "tie", "stretch")
            .agg(F.min("start").alias("start_word"), F.max("end").alias("end_word"), F.every("original").alias("original"),
                 F.max_by("other_id", F.struct(~F.col("original"), F.col("end") - F.col("start"))).alias("other_id"))
            .filter(F.col("end_word") - F.col("start_word") >= min_words)
            .select(F.nullif("id", known).alias("doc_id"), "start_word", "end_word", F.nullif("other_id", known).alias("other_id"),
                    "original"))
