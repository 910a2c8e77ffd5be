"""Byte and word repeats against brute force over every window."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from riskloom.llm.passages import remove_repeated_passages, repeated_passage_removal
from riskloom.llm.substrings import remove_repeated_bytes, repeated_substring_removal

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def covered(seqs, length, keep_first):
    """Indices under windows that also start elsewhere (or, with keep_first, earlier)."""
    places = defaultdict(list)
    for doc in sorted(seqs):
        for i in range(len(seqs[doc]) - length + 1):
            places[tuple(seqs[doc][i : i + length]) if keep_first else seqs[doc][i : i + length]].append((doc, i))
    gone = defaultdict(set)
    for found in places.values():
        for doc, i in found[1:] if keep_first else found if len(found) > 1 else []:
            gone[doc].update(range(i, i + length))
    return gone


def texts():
    """Made-up texts with shared passages, periodic runs, copies and odd rows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(1, 6)))
    passage = " ".join(word() for _ in range(40))
    rows = [(i, " ".join(word() for _ in range(rng.randint(0, 80)))) for i in range(40)]
    rows += [(100 + i, f"{word()} {passage[: 60 + 9 * i]} {word()}\n{word()}") for i in range(20)]
    rows += [(200, "ab " * 200), (201, "ba " * 90 + passage), (202, "a" * 500), (203, ""), (204, None), (205, passage), (206, passage)]
    return rows


def check_bytes(df, rows, length):
    seqs = {d: (t or "").encode() for d, t in rows}
    gone = covered(seqs, length, False)
    got = {r.doc_id: r for r in df.collect()}
    assert len(got) == len(seqs)
    for d, s in seqs.items():
        spans = sum(i - 1 not in gone[d] for i in gone[d])
        digest = hashlib.sha256(bytes(b for i, b in enumerate(s) if i not in gone[d])).hexdigest()
        kept = hashlib.sha256(got[d].kept).hexdigest() if "kept" in got[d] else got[d].kept_sha256
        assert (got[d].n_bytes, got[d].n_removed, got[d].n_spans, kept) == (len(s), len(gone[d]), spans, digest), d


def without(text, gone):
    """A text without the listed words and the white space between two of them."""
    at = [m.span() for m in WORD.finditer(text)]
    hidden = {b for i in gone for b in range(at[i][0], at[i + 1][0] if i + 1 in gone else at[i][1])}
    return bytes(c for b, c in enumerate(text) if b not in hidden)


def check_words(df, rows, length):
    whole = {d: (t or "").encode() for d, t in rows}
    seqs = {d: WORD.findall(t) for d, t in whole.items()}
    gone = covered(seqs, length, True)
    got = {r.doc_id: r for r in df.collect()}
    assert len(got) == len(seqs)
    for d, s in seqs.items():
        left = b" ".join(w for i, w in enumerate(s) if i not in gone[d])
        if "kept" in got[d]:
            assert got[d].kept == without(whole[d], gone[d]) and WORD.findall(got[d].kept) == left.split()
        else:
            assert hashlib.sha256(left).hexdigest() == got[d].kept_sha256
        assert (got[d].n_words, got[d].n_removed) == (len(s), len(gone[d])), d


def test_bytes_against_brute_force(documents):
    rows = texts()
    for length in (30, 60):
        check_bytes(remove_repeated_bytes(documents(rows), length), rows, length)


def test_words_against_brute_force(documents):
    rows = texts()
    for length in (3, 8, 20):
        check_words(remove_repeated_passages(documents(rows), length), rows, length)


def test_corpus_against_brute_force(spark, sf001, corpus):
    rows = [(r.doc_id, r.text) for r in corpus.collect()]
    check_bytes(repeated_substring_removal(spark, sf001), rows, 400)
    check_words(repeated_passage_removal(spark, sf001), rows, 20)


def test_empty_tables_missing_ids_and_repeated_rows(documents):
    assert remove_repeated_bytes(documents([])).count() == remove_repeated_passages(documents([])).count() == 0
    line = " ".join(f"w{i}" for i in range(30))
    rows = [(1, line), (1, line), (None, line)]
    got = remove_repeated_passages(documents(rows), 5).collect()
    assert [r.n_removed for r in got] == [0, 0, 0] and {r.kept for r in got} == {line.encode()}
    got = remove_repeated_bytes(documents(rows), 50).collect()
    assert [r.n_removed for r in got] == [0, 0, 0]


def test_columns_with_clashing_names_are_replaced(documents):
    docs = documents([(1, "a b c"), (2, "a b c")]).selectExpr("*", "'x' as kept", "1 as version", "2 as ranges", "3 as start")
    rows = {r.doc_id: r for r in remove_repeated_passages(docs, 3).collect()}
    assert (rows[1].kept, rows[2].kept, rows[2].version, rows[2].start) == (b"a b c", b"", 1, 3)
