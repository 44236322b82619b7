"""Operators for training text against brute force, round trips and held-out labels, with odd rows.

All documents, pages and conversations here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from touchline.llm import (
    bpe, chat, hashed_ngrams, language_id, merkle, packing, quality_classifier, quality_rules, simhash, suffix_dedup, tokenizers, warc)
from touchline.llm.induced_sort import repeats

DOCS = "doc_id BIGINT, text STRING, lang STRING, kept STRING, fp BIGINT, score DOUBLE, rest STRING"
WORDS = "the of and to in that for it was on river stone match goal team city night under open green".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed", "ing"]) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def odd_texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(5)
    base = [" ".join(sentence(rng, 9) for _ in range(12)) for _ in range(12)]
    texts = [*base, base[0], base[0], base[1].replace("river", "lake", 1), base[2] + "\n" + base[3][:300], None, "", " \t\n",
             "one", "two words", "a b c", "é" * 150, "x" * 40_000, "Ünïcödé  text\n\n  with   gaps\r\n\x1c", "\n\nfirst\n\nfirst\n",
             "same " * 400, "<|endoftext|> it's we'll 123 ¿qué?"]
    rows = [(7 * i % 101, t) for i, t in enumerate(texts)]
    return rows + [(None, base[4]), (None, None)]


@pytest.fixture(scope="module")
def docs(spark, odd_texts):
    """Odd rows, with further columns whose names clash with those that operators use."""
    return spark.createDataFrame([(i, t, "en", "k", 1, 0.5, "r") for i, t in odd_texts], DOCS).repartition(3)


def by_id(df) -> list:
    return sorted((tuple(r) for r in df.collect()), key=lambda r: (r[0] is None, r))


def test_tokens_equal_the_library_and_decode_back(docs, odd_texts):
    path = tokenizers.tokenizer_file(bpe.VOCABULARY)
    ranks = {t: i for i, t in enumerate(tokenizers.token_bytes(path)) if t}
    library = tiktoken.Encoding("t", pat_str=tokenizers.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = Counter((r.doc_id, bytes(r.ids), bytes(r.decoded)) for r in bpe.decode(bpe.encode(docs, path), path).collect())
    assert got == Counter((i, np.array(library.encode_ordinary(t or ""), "<u4").tobytes(), (t or "").encode())
                          for i, t in odd_texts)


def test_pieces_equal_the_library_and_fill_sequences(docs, odd_texts):
    path = tokenizers.tokenizer_file(packing.VOCABULARY)
    library = Tokenizer.from_file(tokenizers.tokenizer_file("byte_bpe_50k.json"))
    library.encode_special_tokens = True
    rows = packing.packed_documents(docs, path, capacity=256).collect()
    whole = Counter()
    for i, t in odd_texts:
        ids = np.array([*library.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        cuts = [0, *range(len(ids) % 256 or 256, len(ids) + 1, 256)] if len(ids) > 256 else [0, len(ids)]
        whole.update((i, k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:])))
    assert Counter(tuple(r)[:5] for r in rows) == whole
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256


@pytest.mark.parametrize("seed", range(8))
def test_packing_is_optimal_for_few_pieces(seed):
    rng = random.Random(seed)
    pieces = [rng.randint(1, 20) for _ in range(9)]

    def fewest(left: tuple, bins: tuple) -> int:
        if not left:
            return len(bins)
        head, rest = left[0], left[1:]
        best = fewest(rest, (*bins, head))
        for k in {b: i for i, b in enumerate(bins) if b + head <= 20}.values():
            best = min(best, fewest(rest, (*bins[:k], bins[k] + head, *bins[k + 1:])))
        return best

    packed = packing.pack_lengths(Counter(pieces), 20)
    assert Counter(x for f, n in packed for x in f * n) == Counter(pieces)
    assert all(sum(f) <= 20 for f, _ in packed)
    assert sum(n for _, n in packed) == fewest(tuple(sorted(pieces, reverse=True)), ())


def test_archives_round_trip(spark, scratch_dir):
    big = base64.b64encode(random.Random(1).randbytes(13_000_000)).decode()  # a record beyond 16 MiB
    rows = [(5, "u", "a"), (3, "u", "a"), (9, None, None), (8, "x\r\ny", ""), (2, "é", "é<p>\r\n\r\n"), (2, "é", "é<p>\r\n\r\n"),
            (None, "n", "a"), (11, "big", big)]
    pages = spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING")
    path = os.path.join(scratch_dir, "archives")
    warc.write_archives(pages, path)
    got = Counter((r.record_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest,
                   None if r.payload is None else hashlib.sha1(r.payload).digest())
                  for r in warc.read_archives(spark, path).collect())
    expected = Counter()
    for i, _, html in rows:
        data = (html or "").encode()
        first = min(j for j, _, h in rows if j is not None and (h or "") == (html or ""))
        digest = hashlib.sha1(data).digest()
        expected[f"urn:page:{'' if i is None else i}", "response" if i == first else "revisit",
                 None if i == first else f"urn:page:{first}", len(data), base64.b32encode(digest).decode(),
                 digest if i == first else None] += 1
    assert got == expected


def test_ordinary_archives_are_read(spark, scratch_dir):
    """Made-up records as other tools write them: without digests, without an HTTP message, a revisit without a length."""
    def record(kind: str, block: bytes, *fields: str) -> bytes:
        head = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{kind}>", f"Content-Length: {len(block)}", *fields]
        return warc._gzip("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")

    http = "Content-Type: application/http; msgtype=response"
    content = record("warcinfo", b"software: none\r\n", "Content-Type: application/warc-fields") + record(
        "response", b"HTTP/1.1 200 OK\r\n\r\nbody", http) + record("revisit", b"HTTP/1.1 200 OK\r\n\r\n", http) + record(
        "response", b"HTTP/1.1 200 OK\r\n\r\nbody", http, "WARC-Payload-Digest: md5:0")
    path = os.path.join(scratch_dir, "a.warc.gz")
    with open(path, "wb") as fh:
        fh.write(content)
    got = [(r.record_type, r.payload_bytes, r.payload_digest, r.payload) for r in warc.read_archives(spark, path).collect()]
    digest = base64.b32encode(hashlib.sha1(b"body").digest()).decode()
    assert got[1:] == [("response", 4, digest, b"body"), ("revisit", None, None, None), ("response", 4, "md5:0", b"body")]
    assert got[0][:2] == ("warcinfo", 16)


def test_archives_end_at_their_size(spark, scratch_dir):
    rng = random.Random(2)
    pages = [(i, "u", "".join(chr(rng.randrange(32, 1000)) for _ in range(40_000 if i == 5 else 3000))) for i in range(40)]
    path = os.path.join(scratch_dir, "w")
    warc.write_archives(spark.createDataFrame(pages, "page_id INT, url STRING, html STRING").coalesce(1), path,
                        archive_bytes=20_000)
    sizes = sorted(os.path.getsize(os.path.join(path, f)) for f in os.listdir(path) if f.startswith("part"))
    assert len(sizes) > 8 and sizes[-2] < 30_000
    assert {r.record_id: r.payload.decode() for r in warc.read_archives(spark, path).collect()} == {
        f"urn:page:{i}": text for i, _, text in pages}


def test_remembered_words_keep_to_their_limit(monkeypatch):
    monkeypatch.setattr(packing, "_REMEMBERED_BYTES", 50_000)
    words = packing._WordIds(tokenizers.tokenizer_file(packing.VOCABULARY))
    rng = random.Random(3)
    for _ in range(300):
        text = " ".join("".join(chr(rng.randrange(0x4E00, 0x9FFF)) for _ in range(rng.choice([3, 2000]))) for _ in range(3))
        assert words.of_text(text) == words.encode(text)
        assert words.held <= 50_000 and max(map(len, words), default=0) <= packing._LONGEST_WORD


def test_damaged_records_are_refused():
    whole = warc.record_bytes(1, "u", b"payload", None, "2020-01-01T00:00:00Z")
    [data] = warc.members(whole)
    assert warc.parse_record(data)["payload"] == b"payload"
    with pytest.raises(ValueError, match="digest"):
        warc.parse_record(data.replace(b"payload\r\n\r\n", b"pAyload\r\n\r\n"))
    with pytest.raises(ValueError, match="length"):
        warc.parse_record(data[:-5])
    with pytest.raises(ValueError, match="cut off"):
        list(warc.members(whole[:-9]))


def test_snapshots_collapse_into_the_longest_conversation(spark):
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "yes?"), (2, 0, "user", "hi"), (3, 0, "user", "hi"),
            (3, 1, "assistant", "yes?"), (3, 2, "user", None), (4, 0, "user", "hi"), (4, 1, "assistant", "no"),
            (5, 1, "assistant", "no"), (5, 0, "user", "hi"), (5, 0, "user", "hi"), (6, None, None, ""), (None, 0, "user", "x")]
    turns = spark.createDataFrame([(*r, 1) for r in rows], "conv_id INT, turn INT, role STRING, text STRING, h1 INT")
    got = {r.conv_id: (r.n_turns, r.text) for r in chat.format_conversations(turns).collect()}
    hi = "<|im_start|>user\nhi<|im_end|>\n"
    assert got == {3: (3, hi + "<|im_start|>assistant\nyes?<|im_end|>\n<|im_start|>user\n<|im_end|>\n"),
                   4: (2, hi + "<|im_start|>assistant\nno<|im_end|>\n"), 6: (1, "<|im_start|>unknown\n<|im_end|>\n")}


def test_rule_measures_equal_a_direct_count(docs, odd_texts):
    def direct(text: str | None) -> tuple:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
                len(covered))

    judged = quality_rules.apply_quality_rules(docs).collect()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert Counter((r.doc_id, *(r[n] for n in names)) for r in judged) == Counter((i, *direct(t)) for i, t in odd_texts)
    assert all(not r.kept for r in judged if r.base_failed)
    assert quality_rules.keep_good_documents(docs).count() == sum(r.kept for r in judged) > 0


def test_rules_reject_text_unlike_its_language(spark):
    rng = random.Random(2)
    good = [" ".join(sentence(rng, 10) for _ in range(15)) for _ in range(20)]
    rows = [(i, t, "en") for i, t in enumerate(good)] + [(50, re.sub(r"(\w+)", r"\1$$$", good[0]), "en"), (51, good[1].upper(), "en")]
    judged = quality_rules.apply_quality_rules(spark.createDataFrame(rows, "doc_id INT, text STRING, lang STRING"))
    assert {r.doc_id for r in judged.where("NOT kept").collect()} == {50, 51}


def test_rules_compare_texts_of_unknown_and_unlisted_languages(spark):
    rng = random.Random(3)
    good = [" ".join(sentence(rng, 10) for _ in range(15)) for _ in range(20)]
    # Made up for the test: letters of another script, and words with symbols attached.
    caseless = good[0].lower().translate({c: 0x5D0 + c - 97 for c in range(97, 123)})
    junk = re.sub(r"(\w+)", r"\1$$$", good[0])
    rows = [(i, t, ("en", "xx")[i % 2]) for i, t in enumerate(good)]
    rows += [(30, good[2], None), (31, good[3], "rare"), (32, caseless, None), (33, caseless, "rare")]
    rows += [(50, junk, None), (51, junk, "xx"), (52, junk, "rare"), (53, good[1].upper(), None)]
    judged = quality_rules.apply_quality_rules(spark.createDataFrame(rows, "doc_id INT, text STRING, lang STRING"))
    assert {r.doc_id for r in judged.where("NOT kept").collect()} == {50, 51, 52, 53}


def test_fingerprints_of_edited_texts(docs, odd_texts):
    rows = merkle.edited_fingerprints(docs).collect()
    named = sorted(((i, t or "") for i, t in odd_texts if i is not None), reverse=True)
    following = {i: t for (i, _), (_, t) in zip(named, named[1:] + named[:1])}
    text_of: dict[str, str] = {}
    for r in rows:
        if r.doc_id is None:
            continue
        own, other = dict(named)[r.doc_id], following[r.doc_id]
        edited = own[:len(own) - len(own) // 2] + other[:len(own) // 2]
        assert r.n_chars == len(own) and r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        for fp, text in ((r.fingerprint, own), (r.edited_fingerprint, edited)):
            assert text_of.setdefault(fp, text) == text  # equal fingerprints, equal texts
        assert 0 <= r.near_next <= 1 and (own != edited or r.near_edited == 1)
    assert len(set(text_of.values())) == len(text_of)


def test_differing_branches_locate_an_edit(spark):
    old = "One. Two.\nThree.\n\nFour.\nFive.\nSix.\n"
    edits = {"same": old, "changed": old.replace("Five", "5"), "inserted": old.replace("Four", "New.\nFour"),
             "section": "Zero.\n\n" + old.replace("One", "\nOne", 1)}
    df = spark.createDataFrame([(k, old, v) for k, v in edits.items()], "k STRING, a STRING, b STRING").select(
        "k", merkle.fingerprint(F.col("a")).alias("a"), merkle.fingerprint(F.col("b")).alias("b"))
    found = {r.k: ([tuple(x) for x in r.removed], [tuple(x) for x in r.added]) for r in df.select(
        "k", merkle.lost_paragraphs(df.a, df.b).alias("removed"), merkle.lost_paragraphs(df.b, df.a).alias("added")).collect()}
    assert found["same"] == ([], [])
    # A section's first line is the blank one before it.
    assert found["changed"] == ([(1, 2)], [(1, 2)])
    assert found["inserted"] == ([], [(1, 1)])
    assert found["section"][0] == [] and (0, 0) in found["section"][1]


def test_characters_of_any_length_have_one_number_each():
    text = "aé€😀b ".encode()
    data, owner = hashed_ngrams.joined([text, text[:2]])
    chars, of = hashed_ngrams.characters(data, owner)
    assert chars.tolist() == [int.from_bytes(c.encode()) for c in " aé€😀b  "] + [32, 97, 0xC3, 32]
    assert of.tolist() == [0] * 8 + [1] * 4


def test_repeats_equal_a_direct_search():
    rng = random.Random(4)
    for _ in range(60):
        window, letters = rng.choice([2, 3, 7, 20]), rng.choice([b"a", b"ab", b"\0\xffz"])
        base = [bytes(rng.choice(letters) for _ in range(rng.randint(1, 50))) for _ in range(6)]
        strings = [rng.choice(base) + rng.choice(base) for _ in range(8)]
        seen, expected = set(), []
        for s in strings:
            for i in range(len(s)):
                part = s[i:i + window]
                expected.append(len(part) == window and part in seen)
                seen.add(part)
        text = np.frombuffer(b"".join(strings), np.uint8)
        # A limit of 10 bytes sends every queue through its file.
        for memory in (10, 1 << 20):
            assert repeats(text, np.array(list(map(len, strings))), window, memory).tolist() == expected


def test_repeated_passages_go(docs, odd_texts):
    seen: set[bytes] = set()
    expected = {}
    for i, t in sorted((r for r in odd_texts if r[0] is not None), key=lambda r: r[0]):
        data = (t or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = b"\1" * 100
            seen.add(data[k:k + 100])
        expected[i] = bytes(b for b, g in zip(data, gone) if not g)
    rows = suffix_dedup.remove_repeats(docs).collect()
    assert len(rows) == len(odd_texts)
    assert {r.doc_id: bytes(r.kept) for r in rows if r.doc_id is not None} == expected
    assert all(r.rest.kept == "k" and r.rest.rest == "r" for r in rows)
    for r in suffix_dedup.remove_repeats(docs, whole_characters=True).collect():
        bytes(r.kept).decode()


def test_string_in_very_many_surroundings(spark):
    """A made-up menu line in thousands of texts: its anchors are given up, and shards stay small."""
    rng = random.Random(4)
    menu = "Home | News | Results | Contact | About us"
    letters = "abcdefghijklmnopqrstuvwxyz "
    noise = ["".join(rng.choices(letters, k=rng.randint(70, 160))) for _ in range(400)]
    texts = [rng.choice(noise) + menu * rng.choice([1, 1, 1, 4]) + "".join(rng.choices(letters, k=90)) for _ in range(1200)]
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        gone = bytearray(len(text))
        for k in range(len(text) - 99):
            if text[k:k + 100] in seen:
                gone[k:k + 100] = b"\1" * 100
            seen.add(text[k:k + 100])
        expected[i] = "".join(c for c, g in zip(text, gone) if not g)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING").repartition(4)
    cut = suffix_dedup.remove_repeats(docs, crowd=60, shard_bytes=20_000)
    assert {r.doc_id: bytes(r.kept).decode() for r in cut.collect()} == expected
    source = docs.selectExpr("doc_id", "text", "struct(1 AS none) AS rest")
    assert suffix_dedup._judged_blocks(source, 8, 60)[1].selectExpr("sum(crowded)").first()[0] < 300


def direct_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    size = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + size]), 42) for i in range(len(words) - size + 1)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(docs, odd_texts):
    rows = simhash.near_duplicate_groups(docs).collect()
    assert Counter((r.doc_id, int(r.fingerprint, 16)) for r in rows) == Counter((i, direct_simhash(t)) for i, t in odd_texts)
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert kept.where("doc_id IS NOT NULL").count() == len({r.component_id for r in rows if r.doc_id is not None})


@pytest.mark.parametrize("fingerprints,copies", [(200, 4), (1 << 30, 10), (1 << 40, 20)])
def test_index_joins_all_near_fingerprints_also_in_split_nodes(spark, monkeypatch, fingerprints, copies):
    layout = simhash.key_layout(fingerprints, 3)
    assert len(layout[0]) == copies
    monkeypatch.setattr(simhash, "key_layout", lambda *_: layout)
    rng = random.Random(9)
    hub = rng.getrandbits(64)
    codes = {hub ^ sum(1 << rng.randrange(48) for _ in range(rng.randint(0, 4))) for _ in range(150)}
    codes = sorted(codes | {rng.getrandbits(64) for _ in range(50)})
    signed = [c - (1 << 64) if c >> 63 else c for c in codes]
    prints = spark.createDataFrame(list(enumerate(signed)), "rep BIGINT, fp BIGINT")

    def groups(links) -> set:
        parent = list(range(len(codes)))

        def find(i: int) -> int:
            while parent[i] != i:
                i = parent[i]
            return i

        for a, b in links:
            parent[find(a)] = find(b)
        members: dict[int, set] = {}
        for i in range(len(codes)):
            members.setdefault(find(i), set()).add(i)
        return set(map(frozenset, members.values()))

    near = [(i, j) for i in range(len(codes)) for j in range(i) if (codes[i] ^ codes[j]).bit_count() <= 3]
    for node_rows in (8192, 16):
        links = [tuple(r) for r in simhash.near_links(prints, node_rows=node_rows).collect()]
        assert groups(links) == groups(near)


def test_classifiers_on_held_out_documents(spark, mid_dir):
    scored = quality_classifier.quality_scores(spark, mid_dir).join(spark.read.parquet(f"{mid_dir}/labels.parquet"), "doc_id")
    right = scored.where("held_out").selectExpr("avg(int(predicted = quality))").first()[0]
    assert right > 0.95
    found = language_id.document_languages(spark, mid_dir).join(
        spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "lang"), "doc_id")
    assert found.where("held_out AND lang IS NOT NULL").selectExpr("avg(int(lang_pred = lang))").first()[0] > 0.97


def test_rare_languages_are_learned(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(language_id, "SAMPLE_SIZE", 60)
    rng = random.Random(4)
    # Made up for the test: a rare language that writes the same words backwards.
    rows = [(i, sentence(rng, 30)[::-1 if i % 250 == 7 else 1], "rare" if i % 250 == 7 else "en") for i in range(3000)]
    spark.createDataFrame(rows, "doc_id LONG, text STRING, lang STRING").write.parquet(f"{scratch_dir}/documents.parquet")
    found = language_id.document_languages(spark, scratch_dir).collect()
    assert {r.doc_id for r in found if r.lang_pred == "rare"} == {i for i, _, lang in rows if lang == "rare"}


def test_classifiers_score_odd_texts(docs, odd_texts):
    sample = docs.selectExpr("doc_id", "text", "int(coalesce(doc_id, 0) % 2) AS label", "lang")
    scored = quality_classifier.score_quality(docs, quality_classifier.train(sample, epochs=1))
    assert scored.columns.count("score") == 1 and scored.count() == len(odd_texts)
    assert scored.where("score BETWEEN 0 AND 1").count() == len(odd_texts)
    idf = language_id.inverse_document_frequencies(sample)
    found = language_id.predict_language(docs, language_id.train(sample, idf)).collect()
    letters = sum(any(c.isalpha() for c in t or "") for _, t in odd_texts)
    assert Counter(r.lang_pred for r in found) == {"en": letters, "und": len(odd_texts) - letters}


def test_empty_tables(spark, docs, scratch_dir):
    none = docs.where("doc_id < 0")
    path = tokenizers.tokenizer_file(bpe.VOCABULARY)
    model = quality_classifier.train(none.selectExpr("doc_id", "text", "1 AS label"), epochs=1)
    idf = language_id.inverse_document_frequencies(none)
    results = [
        bpe.decode(bpe.encode(none, path), path), packing.packed_documents(none, path), quality_rules.apply_quality_rules(none),
        quality_rules.keep_good_documents(none), merkle.edited_fingerprints(none), suffix_dedup.remove_repeats(none),
        simhash.keep_one_of_each_group(none), quality_classifier.score_quality(none, model),
        language_id.predict_language(none, language_id.train(none, idf)),
        chat.format_conversations(spark.createDataFrame([], "conv_id INT, turn INT, role STRING, text STRING"))]
    assert [r.count() for r in results] == [0] * len(results)
    warc.write_archives(spark.createDataFrame([], "page_id INT, url STRING, html STRING"), os.path.join(scratch_dir, "a"))
    assert warc.read_archives(spark, os.path.join(scratch_dir, "a")).count() == 0
