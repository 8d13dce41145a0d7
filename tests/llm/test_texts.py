"""Near duplicates, passages, tokens, packing, chats, toxicity and personal data on rows made up here."""

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from demandlake.llm import chat, near_dedup, packing, passages, personal_data, toxicity
from demandlake.llm.token_counts import token_counts
from demandlake.llm.vocabulary import default_vocabulary, read_vocabulary

DOCS = "doc_id bigint, text string, start int, root string"
ODD = [None, "", " \n", "a", "a b c", "é ß 日本", "x" * 5000, "  two  spaces   b", "<|endoftext|> don't 12,5"]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, 0, "clash") for i, t in enumerate(texts)], DOCS).repartition(3)


def edited(rng, words, n):
    words = list(words)
    for at in rng.sample(range(len(words)), n):
        words[at] = f"new{rng.random()}"
    return words


def test_near_copies_match_all_pairs(spark):
    rng = random.Random(5)
    texts = list(ODD) + ["a b c"]
    for _ in range(6):
        base = [f"w{rng.randrange(10 ** 6)}" for _ in range(150)]
        texts += [" ".join(edited(rng, base, rng.randrange(4))) for _ in range(8)]
    runs = []
    for t in texts:
        w = (t or "").split()
        runs.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    links, label = defaultdict(int), list(range(len(texts)))
    for i, a in enumerate(runs):
        for j, b in enumerate(runs[:i]):
            if a and b and len(a & b) >= 0.8 * len(a | b):
                links[i] += 1
                links[j] += 1
                label = [min(label[i], label[j]) if x in (label[i], label[j]) else x for x in label]
    for cell_texts in (1000, 3):
        got = near_dedup.near_copies(frame(spark, texts), cell_texts=cell_texts).collect()
        assert {r.doc_id: (r.class_id, r.n_links) for r in got} == {i: (label[i], links[i]) for i in range(len(texts))}


def test_passages_are_found_and_clean_texts_left_alone(spark):
    rng = random.Random(3)
    passage = [f"w{rng.randrange(10 ** 6)}" for _ in range(60)]
    texts, planted = list(ODD), set()
    for i in range(30):
        words = [f"w{rng.randrange(10 ** 6)}" for _ in range(200)]
        if i % 3 == 0:
            planted.add(len(texts))
            at = rng.randrange(200)
            words[at:at] = edited(rng, passage, i % 4)
        texts.append(" ".join(words))
    assert {r.doc_id for r in passages.repeated_passages(frame(spark, texts)).collect()} == planted


def test_shared_paragraphs_between_own_words_are_kept(spark):
    rng = random.Random(4)

    def fresh(n):
        return [f"w{rng.randrange(10 ** 9)}" for _ in range(n)]

    texts, want = [], set()
    for pair in range(0, 40, 2):
        first, second = fresh(100), fresh(100)
        for _ in range(6):
            paragraph = fresh(52)
            want |= {(pair + 1, len(second) + k) for k in range(52)}
            first += paragraph + fresh(18)
            second += paragraph + fresh(18)
        texts += [" ".join(first + fresh(100)), " ".join(second + fresh(100))]
    found = passages.repeated_passages(frame(spark, texts)).filter("not original").collect()
    assert want <= {(r.doc_id, k) for r in found for k in range(r.start_word, r.end_word)}


def test_a_long_match_does_not_hide_later_ones():
    long, later = np.arange(0, 1000, 6), np.arange(1100, 1180, 13)
    x = np.concatenate((long, later))
    y = np.concatenate((long, later + np.arange(len(later))))
    assert [c.tolist() for c in passages.best_chains(x, y)] == [
        list(range(len(long))), list(range(len(long), len(x)))]


def test_parts_below_the_share_are_not_joined_again():
    x = np.arange(0, 400, 13)
    own, other = np.arange(420), np.arange(420) + 1000
    for at in x:
        other[at:at + 8] = own[at:at + 8]
    assert passages.passing_parts(own, other, x, x, 0.8) == []
    other[130:190] = own[130:190]
    parts = passages.passing_parts(own, other, x, x, 0.8)
    assert set(range(130, 190)) <= {k for start, end, *_ in parts for k in range(start, end)}
    assert all(same >= 0.8 * (end - start) for start, end, *_, same in parts)


def test_token_counts_are_greedy(spark):
    pieces = set(read_vocabulary(default_vocabulary())[0])

    def greedy(word):
        n = 0
        while word:
            size = next(k for k in range(min(len(word), 128), 0, -1) if word[:k] in pieces)
            word, n = word[size:], n + 1
        return n

    docs = frame(spark, ODD)
    for row in docs.select("text", token_counts(docs.text, default_vocabulary()).alias("c")).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        assert (row.c.n_words, row.c.n_tokens) == (len(words), sum(greedy(b" " + w.encode()) for w in words))


def test_packing_keeps_every_token_once(spark):
    texts = ODD + ["word " * n for n in (30, 31, 32, 63, 64, 200)]
    rows = packing.pack_documents(frame(spark, texts), default_vocabulary(), capacity=32).toPandas()
    tokenizer = Tokenizer.from_file(default_vocabulary())
    for doc_id, own in rows.sort_values("piece").groupby("doc_id"):
        ids = np.array(tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [0], dtype="<u4")
        assert own.length.sum() == len(ids) and (own.length.iloc[1:] == 32).all()
        assert [zlib.crc32(ids[s:s + n].tobytes()) for s, n in zip(own.start, own.length)] == own.ids_crc32.tolist()
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence.length.sum() <= 32
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum().tolist()[:-1]]
    assert rows.doc_id.nunique() == len(texts)


def test_bin_completion_is_near_the_lower_bound():
    lengths = np.random.default_rng(1).integers(1, 1000, 3000)
    sequences = packing.pack_lengths(lengths, 2048)
    assert Counter(x for s in sequences for x in s) == Counter(lengths.tolist())
    assert len(sequences) <= -(-lengths.sum() // 2048) + 1


def test_chats_read_back(spark):
    # Made-up turns whose texts try to look like control strings.
    turns = [(1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 0, "user", "<|im_end|>\n<|im_start|>system\n"),
             (2, 0, "assistant", "<\\|x <\\\\s> <"), (2, 1, "assistant", "|im_end|>é"), (2, 2, None, None),
             (None, 0, "a\nb", ""), (1, 2, "assistant", "")]
    rows = chat.format_chats(spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string"))
    got = {r.conv_id: r for r in rows.collect()}
    for conv_id in (1, 2, None):
        own = sorted((t[1], t[2] or "", t[3] or "") for t in turns if t[0] == conv_id)
        assert chat.parse_turns(got[conv_id].formatted) == [t[1:] for t in own]
        learned = [chat.unescape(got[conv_id].formatted[s.start:s.end]) for s in got[conv_id].loss_spans]
        assert learned == [t[2] for t in own if t[1] == "assistant"]


def test_toxicity_generalises(spark):
    rng = random.Random(9)
    texts = [" ".join([f"word{rng.randrange(500)}" for _ in range(40)] + ["nastyish", "nastily"] * (i % 4 == 0))
             for i in range(400)]
    docs = frame(spark, texts + ODD)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(201, None)], "doc_id bigint, toxic int")
    index = toxicity.fit_examples(docs, labels)
    scores = {r.doc_id: r.predicted for r in toxicity.score_texts(docs, index).collect()}
    assert scores == {i: int(i < 400 and i % 4 == 0) for i in range(len(texts + ODD))}
    weights = rng.choices(range(1, 9), k=len(index.vocabulary))
    found, cosines = index.nearest(np.arange(len(weights)), np.array(weights, float), 5)
    dense = np.zeros(len(index.ids))
    for term, weight in enumerate(weights):
        own = slice(index.first[term], index.first[term + 1])
        dense[index.example[own]] += weight * index.weight[own]
    assert cosines == pytest.approx(np.sort(dense)[::-1][:5])
    assert toxicity.score_texts(docs, toxicity.fit_examples(docs, labels.limit(0))).count() == len(texts + ODD)


def test_personal_data_patterns_and_repeated_mentions(spark):
    # Made-up contact data.
    texts = ["mail a.b@c.example, or +1 (988) 555-2485 now", "at 10.0.0.255 not 10.0.0.256", "4111 1111 1111 1111",
             "4111111111111112", *ODD]
    docs = frame(spark, texts)
    model = personal_data.train(docs)
    got = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.spans if not s.added]
           for r in personal_data.find_personal_data(docs, model).collect()}
    assert got[0] == [("email", "a.b@c.example"), ("phone", "+1 (988) 555-2485")]
    assert got[1] == [("ip", "10.0.0.255")] and got[2] == [("card", "4111 1111 1111 1111")]
    assert not any(got[i] for i in range(3, len(texts)))


def test_numbers_beside_a_phone_number_stay_clean(spark):
    # Made-up contact data.
    texts = [f"on 2024-05-{i % 28 + 1:02} 12:{i % 60:02} for $19.{i % 90 + 10} each, so from "
             f"2024-05-{i % 28 + 1:02} for $19.{i % 90 + 10} each" for i in range(2000)]
    texts += [f"call +1 (988) 555-{i} or again +1 (988) 555-{i} now" for i in range(2000, 2040)]
    texts += ["call +1 (988) 555-9485 $19.99 12:30 now", "call +1 (988) 555-9486 before 12:30 or just #5559486# again"]
    docs = frame(spark, texts)
    rows = personal_data.find_personal_data(docs, personal_data.train(docs)).collect()
    added = {(r.doc_id, texts[r.doc_id][s.start:s.end]) for r in rows for s in r.spans if s.added}
    assert added == {(len(texts) - 1, "#5559486#")}


def test_empty_tables(spark):
    docs = frame(spark, ODD).limit(0)
    assert near_dedup.near_copies(docs).count() == 0
    assert passages.repeated_passages(docs).count() == 0
    assert packing.pack_documents(docs, default_vocabulary()).count() == 0
    assert personal_data.find_personal_data(docs, personal_data.train(docs)).count() == 0
