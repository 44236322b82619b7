"""Spelling variants, conversation repair and exact copies against brute force.

All words, conversations and documents here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np

from touchline.llm import conversation_repair as repair
from touchline.llm import exact_dedup, spelling_variants

TURNS = "conv_id BIGINT, turn BIGINT, role STRING, text STRING, audit STRING, kept STRING"
DOCS = "doc_id BIGINT, text STRING, digest STRING, n BIGINT, block INT"


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_variants_equal_brute_force(spark):
    rng = random.Random(3)
    counts = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 6))): rng.randint(1, 40) for _ in range(400)}
    counts |= {"aaaa": 90, "aaaaa": 90, "x" * 300: 5, "x" * 299: 50, "alone|word": 4}
    rows = spark.createDataFrame([*counts.items(), (None, 7), ("", 7)], "word STRING, n BIGINT")
    got = {r.word: tuple(r)[1:] for r in spelling_variants.spelling_variants(rows).collect()}
    forms, near = {}, {}
    for w in counts:
        near[w] = [v for v in counts if one_edit(w, v)]
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= 2 * counts[w] else None
    for w, n in counts.items():
        root = w
        while forms[root]:
            root = forms[root]
        assert got.pop(w) == (forms[w], root, n, len(near[w]), counts.get(forms[w])), w
    assert not got


def test_word_counts_lower_ascii_letters_only(spark):
    long_text = "Stone " * 200_000 + "É" * 1_100_000
    texts = ["Rivér RIVÉR rivÉr, river", None, "", "12 ab", long_text]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text STRING, n BIGINT")
    got = {r.word: r.n for r in spelling_variants.word_counts(docs, min_count=1).collect()}
    assert got == {"rivér": 1, "rivÉr": 2, "river": 1, "stone": 200_000, "É" * 1_100_000: 1}
    assert spelling_variants.spelling_variants(spelling_variants.word_counts(docs.limit(0))).isEmpty()


def cheapest(kinds: tuple[int, ...]) -> tuple[int, str]:
    """The least (cost, initials) over all ways to make the roles sound, tried one by one."""
    best = (10**9, "")

    def go(i: int, place: int, cost: int, edits: str, inserted: int) -> None:
        nonlocal best
        if (cost, edits) > best and cost >= best[0]:
            return
        if i == len(kinds) and place in (repair.START, repair.ASSISTANT):
            best = min(best, (cost, edits))
        onward = repair.AFTER[repair.NEEDED[place]][place]
        if inserted < 3:
            go(i, onward, cost + 2, edits + "I", inserted + 1)
        if i < len(kinds):
            go(i + 1, place, cost + 3, edits + "D", 0)
            if kinds[i]:
                initial, cut_off = repair.KINDS[kinds[i]]
                go(i + 1, onward, cost + 2 + cut_off, edits + "R", 0)
                if place in repair.AFTER[initial]:
                    go(i + 1, repair.AFTER[initial][place], cost + cut_off, edits + "K", 0)

    go(0, repair.START, 0, "", 0)
    return best


def test_block_tables_find_the_first_of_the_cheapest_edits():
    every = range(len(repair.KINDS))
    rng = random.Random(1)
    cases = [*product(every, repeat=1), *product(every, repeat=2), *([rng.choice(every) for _ in range(n)]
                                                                   for n in (3, 4, 5, 6, 7) for _ in range(25))]
    for kinds in cases:
        assert repair.cheapest_edits(bytes(kinds)) == cheapest(tuple(kinds)), kinds
    assert repair.cheapest_edits(b"") == (0, "")
    assert repair.cheapest_edits(bytes([3, 5] * 50_000))[1] == "K" * 100_000


def test_conversations_become_sound(spark):
    user, assistant = "Who won?", "The home side."
    turns = [(1, 0, "user", user), (1, 1, "assistant", assistant),
             (2, 0, "user", user), (2, 0, "user", user), (2, 3, "assistant", "It broke o"), (2, 4, "user", " \t"),
             (3, None, None, None), (4, 7, "assistant", assistant), (5, 1, "tool", "0:1."), (5, 2, "assistant", assistant),
             (None, 1, "user", user)]
    rows = spark.createDataFrame([(*t, "x", "y") for t in turns], TURNS)
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 6, 6, None)], "conv_id BIGINT")
    got = {r.conv_id: tuple(r)[1:] for r in repair.repair_report(rows, ids).collect()}

    def digest(*lines: str) -> str:
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KK", digest(f"user:{user}", f"assistant:{assistant}")),
        2: (2, 1, 1, 1, 1, 7, "KDKD", digest(f"user:{user}", "assistant:It broke o")),
        3: (0, 1, 0, 0, 0, 3, "D", digest()),
        4: (0, 0, 0, 0, 0, 2, "IK", digest("user:", f"assistant:{assistant}")),
        5: (0, 0, 0, 0, 1, 2, "RK", digest("user:0:1.", f"assistant:{assistant}")),
        6: (0, 0, 0, 0, 0, 0, "", digest()),
    }
    repaired = repair.repaired_turns(rows, repair.audit_conversations(rows)).where("conv_id = 4").orderBy("turn")
    assert [tuple(r) for r in repaired.collect()] == [(4, 0, "user", ""), (4, 1, "assistant", assistant)]
    assert repair.repair_report(rows.limit(0)).isEmpty()


def test_long_conversation_is_read_in_order(spark):
    text = "concat('Turn ', id, '.')"
    rows = spark.range(30_001).selectExpr("7L AS conv_id", "id AS turn", f"{text} AS text",
                                          "IF(id % 2 = 0, 'user', 'assistant') AS role")
    (row,) = repair.repair_report(rows).collect()
    lines = [f"{('user', 'assistant')[i % 2]}:Turn {i}." for i in range(30_001)] + ["assistant:"]
    assert (row.cost, row.audit) == (2, "K" * 30_001 + "I")
    assert row.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()


def digests(numbers) -> np.ndarray:
    data = b"".join(hashlib.sha256(str(n).encode()).digest() for n in numbers)
    return np.frombuffer(data, np.uint64).reshape(-1, 4)


def test_index_keeps_up_with_insertions_and_deletions():
    rng = random.Random(2)
    index, expected = exact_dedup.CuckooIndex(buckets=2), {}
    for turn in range(60):
        numbers = [rng.randrange(3000) for _ in range(200)]
        if turn % 3 == 2:
            index.remove(digests(numbers))
            expected = {n: v for n, v in expected.items() if n not in numbers}
        else:
            index.add(digests(numbers), np.ones(200, np.int64), np.full(200, turn))
            for n, count in Counter(numbers).items():
                expected[n] = (expected.get(n, (0, 0))[0] + count, turn)
    rows = index.find(digests(range(3000)))
    assert {n: (index.counts[r], index.ids[r]) for n, r in enumerate(rows) if r >= 0} == expected


def test_copies_equal_brute_force(spark):
    rng = random.Random(4)
    texts = [rng.choice(["", None, "a", "A", "a ", "é", "é", "x" * 200_000]) for _ in range(50)] + ["copied"] * 900
    rows = [(i * 37 % 1009, t) for i, t in enumerate(texts)] + [(None, "a"), (None, "only without id")]
    docs = spark.createDataFrame([(*r, "d", 1, 2) for r in rows], DOCS)
    got = Counter(tuple(r) for r in exact_dedup.exact_copies(docs).collect())
    groups = defaultdict(list)
    for i, t in rows:
        groups[t or ""].append(i)
    keep = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    assert got == Counter((i, keep[t or ""], len(groups[t or ""]), i == keep[t or ""],
                           hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows)
    assert exact_dedup.exact_copies(docs.limit(0)).isEmpty()


def test_withdrawn_texts_do_not_stay(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "doc_id BIGINT, text STRING")
    gone = spark.createDataFrame([("a",), ("a",), ("never seen",)], "text STRING")
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_copies(docs, gone).collect()}
    assert got == {1: (None, 0, False), 2: (None, 0, False), 3: (3, 1, True)}


