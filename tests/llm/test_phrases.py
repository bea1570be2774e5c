"""Phrase mining against a plain count of all phrases."""

import re
from collections import Counter

import numpy as np
import pytest

from ridegrid.llm import phrases, words


def plain_phrases(rows, support, most, covered=80):
    """All phrases counted one by one."""
    counts, sizes = {}, Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            found = re.findall("[^ \t]+", piece)
            sizes[lang] += len(found)
            for n in range(1, 5):
                for i in range(len(found) - n + 1):
                    counts.setdefault(lang, Counter())[tuple(found[i:i + n])] += 1
    out = []
    for lang, all_counts in counts.items():
        frequent = {p: a for p, a in all_counts.items() if a >= support and len(p) > 1}
        best = []
        for phrase, a in frequent.items():
            inside = [f for longer, f in frequent.items() if len(longer) > len(phrase)
                      and any(longer[i:i + len(phrase)] == phrase for i in range(len(longer)))]
            if any(100 * f >= covered * a for f in inside):
                continue
            score, _, left, right = min(
                (2000000 * a // (all_counts[phrase[:k]] + all_counts[phrase[k:]]), k, all_counts[phrase[:k]],
                 all_counts[phrase[k:]]) for k in range(1, len(phrase)))
            best.append((-score, -a, " ".join(phrase).encode(), left, right))
        out += [(lang, rank, p.decode(), -a, left, right, sizes[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(best)[:most], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Invented texts with recurring phrases, words that are names of languages, odd separators, nulls, repeated rows."""
    random = np.random.default_rng(5)
    names = ["Alpha", "und", "en", "été", "d", "eps", "zeta", "中文"]
    made = []
    for i in range(400):
        picked = random.choice(names, 30, p=[.3, .2, .15, .1, .1, .05, .05, .05]).tolist()
        picked[7:7] = ["new", "york", "city", "hall"] if i % 3 else ["new", "york"]
        made.append((random.choice([" ", "  ", "\t", ", ", "\n", " "], 40), picked, [None, "en", "de", "en"][i % 4]))
    texts = [("".join(w + s for w, s in zip(picked, gaps)), lang) for gaps, picked, lang in made]
    return texts + texts[:50] + [(None, "en"), ("", None), (" \n ", "fr"), ("one", "fr"), ("x" * 70_000 + " y. z", "en")]


@pytest.mark.parametrize("most", [7, 2000])
def test_phrases_equal_a_plain_count(spark, rows, most):
    frame = spark.createDataFrame([(*r, "clash") for r in rows], "text string, lang string, phrase string").repartition(5)
    found = phrases.find_phrases(frame, 30, most)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    expected = plain_phrases(rows, 30, most)
    assert len(expected) > 15
    assert sorted(map(tuple, found.collect())) == expected


def test_no_phrases_without_texts(spark):
    assert phrases.find_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_blocks_end_behind_separators():
    data = np.frombuffer(b"ab cd efghijklmnop q  r", np.uint8)
    spaces = words.byte_table(b" ")
    cut = [b.tobytes() for b in words.blocks(data, spaces, 4)]
    assert b"".join(cut) == data.tobytes() and all(b.endswith(b" ") for b in cut[:-1])
    whole = words.find_words(data, spaces)
    parts = np.concatenate([words.find_words(np.frombuffer(b, np.uint8), spaces).hashes for b in cut])
    assert whole.hashes.tolist() == parts.tolist() and len(set(parts.tolist())) == 5
