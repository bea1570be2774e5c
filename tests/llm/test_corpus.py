"""Corpus operators on small invented tables, with odd rows, against plain versions of each result."""

import base64
import hashlib
import math
import os
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridegrid.llm import (archives, components, language, mixing, near_duplicates, quality, scoring, secrets,
                          similar_vectors, tokens)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, target string"
RANDOM = np.random.default_rng(3)


def prose(n, seed):
    random = np.random.default_rng(seed)
    return " ".join("".join(random.choice(list("abcdefghij"), random.integers(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    """Invented texts: null, empty, short, copies, a near copy, a passage in two places, one very long text."""
    long, passage = prose(300, 1), prose(120, 2)
    near = long.split()
    near[150] = "changed"
    texts = [None, "", "   \n", "one two", "one two", long, long, " ".join(near), prose(150, 3) + " " + passage + " end",
             "start " + passage + " " + prose(200, 4), prose(30_000, 5), "x <|endoftext|> y é 中文", "der " * 200]
    rows = [(i, t, "en" if i % 2 else None, ["a", "b", None][i % 3], None, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(frame, key="doc_id"):
    return {r[key]: r for r in frame.collect()}


def test_secret_spans_and_constants():
    # The credentials below are made up for the test.
    text = 'é password = "abcDEF123"\nKEY = "q8Zt5LmW0xR2"\nclient_token_value = KEY\nurl = "q8Zt5LmW0xR3"\nAKIA' + "Z" * 16
    spans = secrets.find_secrets(text)
    assert [s.kind for s in spans] == ["assign", "literal", "access"]
    assert text[spans[1].start:spans[1].end] == "q8Zt5LmW0xR2"
    assert text[spans[0].start:spans[0].end] == 'password = "abcDEF123'
    assert secrets.find_secrets(None) == [] and secrets.find_secrets("token = abc and the rest: of it") == []
    assert "abcDEF123" not in secrets.redact(text) and secrets.redact(None) is None


def test_whole_literals_and_names_with_digits():
    # The credentials below are made up for the test.
    assert secrets.redact('password = "Tr0ub4dor&3xyz!Q9"\n') == '[secret]"\n'
    text = 'DB1_VALUE = "q8Zt5LmW0xR2"\nDB2 = DB1_VALUE\npassword = DB2\nsigning_secret_v = q8Zt5LmW0xR7\n'
    literals = [text[s.start:s.end] for s in secrets.find_secrets(text) if s.kind == "literal"]
    assert literals == ["q8Zt5LmW0xR2", "q8Zt5LmW0xR7"]


def test_long_texts_of_assignments_and_long_chains_of_constants():
    # Invented secrets: each line has one, and a constant reaches its literal through twenty thousand others.
    lines = "".join(f'password = "q8Zt5LmW{i:08d}!x"\n' for i in range(20_000))
    chain = "".join(f"c{i} = c{i + 1}\n" for i in range(20_000)) + 'c20000 = "q8Zt5LmW0xR2"\npassword = c0\n'
    started = time.process_time()
    assert len(secrets.find_secrets(lines)) == 40_000
    assert [chain[s.start:s.end] for s in secrets.find_secrets(chain)] == ["q8Zt5LmW0xR2"]
    assert time.process_time() - started < 10
    assert list(secrets.follow_aliases({"a": 0}, [("x", "y"), ("y", "x"), ("p", "q"), ("q", "a"), ("a", "q")])) == [
        ("q", 0), ("a", 0), ("p", 0)]


def test_archives_round_trip(spark):
    same = "<p>" + "é" * 80
    rows = [(5, "u5", same), (3, None, same), (9, "u\n9", same), (1, "u1", None), (2, "u2", ""), (4, "u4", "short"),
            (6, "u6", "short")]
    files = archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"))
    found = by_id(archives.read_archives(files), "page_id")
    for page_id, _, html in rows:
        data = (html or "").encode()
        assert (found[page_id]["payload_bytes"], found[page_id]["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
    assert [found[i]["refers_to"] for i in (3, 5, 9, 4, 6)] == [None, 3, 3, None, None]
    assert bytes(found[3]["payload"]).decode() == same and found[5]["payload"] is None


def test_damaged_record_is_refused():
    from datetime import datetime
    record = next(archives.members([archives.warc_record(1, "u", b"payload", None, datetime(2025, 1, 1))]))
    assert archives.parse_record(record)["payload"] == b"payload"
    with pytest.raises(ValueError):
        archives.parse_record(record.replace(b"payload\r\n", b"paYload\r\n"))


def test_quality_statistics_against_plain_count():
    text = "a b c d e f a b c d e g\n# x\n# x\n \n \nα"
    words = [w for w in text.replace("\n", " ").split(" ") if w]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    assert quality.word_statistics(text) == (len(words), sum(map(len, words)), 2, 1, len(covered))
    assert not quality.compresses_like_text(b"der " * 500)
    assert quality.compresses_like_text(prose(500, 9).encode())
    assert not quality.compresses_like_text(np.random.default_rng(1).bytes(4000))


def test_base64_is_not_kept_and_short_chinese_is():
    for size in (300, 400, 800, 1100, 3000, 9000, 50_000):
        # Random bytes, encoded for the test.
        encoded = base64.encodebytes(np.random.default_rng(size).bytes(size))[:size]
        assert not quality.compresses_like_text(encoded)
        assert quality.compresses_like_text(prose(size // 6, size).encode())
    assert not quality.compresses_like_text(prose(3000, 1).encode() + encoded[:5000] + prose(3000, 2).encode())
    chinese = ("人人生而自由,在尊严和权利上一律平等。他们赋有理性和良心,并应以兄弟关系的精神相对待。"
               "人人有资格享有本宣言所载的一切权利和自由,不分种族、肤色、性别、语言、宗教、政治或其他见解。")
    assert quality.compresses_like_text(chinese.encode())


def test_language_is_learned_and_odd_texts_are_undetermined(spark):
    rows = [(i, t, lang) for i in range(40) for t, lang in [("the house and the garden " * 3, "en"), ("das haus und der garten " * 3, "de")]]
    model = language.fit(spark.createDataFrame([(i, t, lang) for i, (_, t, lang) in enumerate(rows)],
                                               "doc_id long, text string, lang string"), language.public_pieces())
    (a, score), (b, _), c, d, e = model.predict(["and the house", "UND DAS HAUS", None, "12 + ²", "a" * 100_000])
    assert (a, b, c, d) == ("en", "de", ("und", 0.0), ("und", 0.0)) and 0.5 < score <= 1 and e[0] in ("en", "de")


def test_forward_algorithm_sums_all_segmentations():
    pieces = ["▁", "a", "b", "ab", "▁a", "ba"]
    model = language.LanguageModel(pieces, ["x"], np.array([[5.0, 4, 3, 2, 1, 6]]))
    p = dict(zip(pieces, model.table[:-1, 0]))

    def total(rest):
        return 1.0 if not rest else sum(p[q] * total(rest[len(q):]) for q in pieces if rest.startswith(q))

    assert model.run_scores(["▁abab"])[0, 0] == pytest.approx(math.log(total("▁abab")))


def test_mix_targets_against_repeated_sharing(spark):
    sizes = {"a": 10, "b": 5000, "c": 300, "d": 40, None: 2000}
    found = {r["source"]: r["target"] for r in mixing.source_targets(
        spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()}
    weights = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2]))
    target, left, open_ = dict.fromkeys(sizes, 0.0), float(sum(sizes.values())), set(sizes)
    while left > 1e-9:
        share = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        for s in share:
            target[s] += share[s]
        left = sum(max(0, target[s] - 3 * sizes[s]) for s in open_)
        for s in list(open_):
            if target[s] >= 3 * sizes[s]:
                target[s] = 3 * sizes[s]
                open_.discard(s)
    assert found == pytest.approx(target)


def test_near_duplicates_against_all_pairs(documents):
    texts = {r["doc_id"]: r["text"] for r in documents.collect()}
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    label = {i: min(j for j in sets if j == i or sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]))
             for i in sets}
    found = by_id(near_duplicates.near_duplicates(documents))
    assert {i: r["component_id"] for i, r in found.items()} == label
    assert {i: r["n_shingles"] for i, r in found.items()} == {i: len(s) for i, s in sets.items()}


def test_single_partners_in_a_large_template_group_are_found(spark):
    # Invented documents of one template, alike by about 0.75; each has one partner, alike by about 0.81.
    template, texts = prose(170, 11), []
    for pair in range(1500):
        own = prose(7, 10_000 + pair)
        texts += [f"{template} {own} {prose(20, 20_000 + 2 * pair + k)}" for k in range(2)]
    sets = [set(near_duplicates.shingle_hashes(t, 5).tolist()) for t in texts[:4]]
    alike = [len(sets[0] & s) / len(sets[0] | s) for s in sets]
    assert alike[1] >= 0.8 > alike[2] > 0.7
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(near_duplicates.near_duplicates(frame))
    assert [found[i]["component_id"] for i in range(len(texts))] == [i - i % 2 for i in range(len(texts))]


def test_documents_edited_at_the_same_places_are_linked(spark):
    # Invented documents of one template.  Two at a time lack the same four words of it and have nothing else in
    # common that the others do not have; they are alike by about 0.83, the others by about 0.7.
    template, pairs, texts = [f"w{i}" for i in range(163)], 5000, []
    random = np.random.default_rng(5)
    for pair in range(pairs):
        places = random.choice(np.arange(0, 160, 4), 4, replace=False) + random.integers(0, 4)
        for k in range(2):
            words = list(template)
            for place in places:
                words[place] = f"e{pair}x{k}x{place}"
            texts.append(" ".join(words))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(near_duplicates.near_duplicates(frame, width=4))
    linked = sum(found[2 * i]["component_id"] == found[2 * i + 1]["component_id"] for i in range(pairs))
    assert linked >= 0.99 * pairs, linked


def edited_alike(pairs):
    """Invented documents of one template, two at a time without the same words of it and alike by about 0.83."""
    random = np.random.default_rng(7)
    for pair in range(pairs):
        places = random.choice(np.arange(0, 160, 4), 4, replace=False)
        for k in range(2):
            yield " ".join(f"e{pair}x{k}x{i}" if i in places else f"w{i}" for i in range(163))


def test_no_partner_is_lost_in_a_large_region(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 500)
    frame = spark.createDataFrame(list(enumerate(edited_alike(3000))), "doc_id long, text string")
    found = by_id(near_duplicates.near_duplicates(frame, width=4))
    sets = [set(near_duplicates.shingle_hashes(r.text, 4).tolist()) for r in frame.orderBy("doc_id").collect()]
    lost = [i for i in range(0, len(sets), 2) if 100 * len(sets[i] & sets[i + 1]) >= 80 * len(sets[i] | sets[i + 1])
            and found[i]["component_id"] != found[i + 1]["component_id"]]
    assert not lost


def test_links_of_a_dense_group_are_thinned(spark):
    pairs = [(a, b) for a in range(60) for b in range(a)] + [(100, 101), (101, 102), (102, 100), (59, 100)]
    links = spark.createDataFrame(pairs, "a long, b long").repartition(2)
    thinned = components.joining_links(links)
    assert thinned.count() <= 2 * 62 and {r.component for r in components.connected_components(thinned).collect()} == {0}
    assert components.connected_components(links).count() == 62


def test_odd_counts_tell_how_many_shingles_are_not_shared():
    values = RANDOM.integers(0, 1 << 63, 2200, dtype=np.uint64)
    for size in (9, 90, 900):
        # Eight ninths of either set are shared: 0.8 of the union.
        first, second = values[:size], values[size // 9:size + size // 9]
        differ = np.bitwise_count(near_duplicates.parities(first) ^ near_duplicates.parities(second)).sum()
        assert differ <= near_duplicates.most_odd(np.array([2 * size]), 80)[0]
        if size < 900:
            apart = np.bitwise_count(near_duplicates.parities(first) ^ near_duplicates.parities(values[-size:])).sum()
            assert apart > near_duplicates.most_odd(np.array([2 * size]), 80)[0]


def test_similar_vectors_against_all_pairs(spark):
    base = RANDOM.normal(size=(40, 16))
    rows = [*base, *(base[:10] + RANDOM.normal(size=(10, 16)) * 0.05), base[0], base[0]]
    vectors = [(i, [float(x) for x in v]) for i, v in enumerate(rows)]
    odd = [(90, None), (91, [0.0] * 16), (92, [float("nan")] * 16), (93, [None] * 16), (94, []), (95, [1.0])]
    frame = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    found = by_id(similar_vectors.near_vectors(frame), "vec_id")
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    assert [found[i]["n_links"] for i in range(len(rows))] == (linked.sum(1) - 1).tolist()
    assert [found[i]["component_id"] for i in range(len(rows))] == linked.argmax(1).tolist()
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i, _ in odd)


def test_scores_against_plain_counts(documents):
    found = by_id(scoring.score_texts(documents, documents.where("doc_id < 9")))
    words = {r["doc_id"]: [*(r["text"] or "").lower().split(), ""] for r in documents.collect()}
    counts = Counter(w for i, found_words in words.items() if i < 9 for w in found_words)
    total = sum(counts.values())
    for i, text in words.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in text)
        assert found[i]["base_score"] == pytest.approx(base) and found[i]["train_tokens"] == total
        assert (found[i]["n_tokens"], found[i]["n_known"]) == (len(text), sum(w in counts for w in text))
        assert found[i]["score"] < 0
    assert found[5]["score"] / found[5]["n_tokens"] > found[10]["score"] / found[10]["n_tokens"]


def test_scores_use_every_context_however_few_the_tasks_hold(documents, monkeypatch):
    training = documents.where("doc_id < 9")
    counts = {(r.length, r.context, r.symbol): r.n for r in scoring.context_counts(training).collect()}
    after = {}
    for (length, context, _), n in counts.items():
        seen, total = after.get((length, context), (0, 0))
        after[length, context] = seen + 1, total + n

    def probability(code):
        context, symbol = divmod(code, scoring.SYMBOLS)
        p = 1 / scoring.SYMBOLS
        for length in range(scoring.CONTEXT + 1):
            key = length, context % scoring.SYMBOLS ** length
            if key in after:
                seen, total = after[key]
                p = (counts.get((*key, symbol), 0) + seen * p) / (seen + total)
        return p

    want = {r["doc_id"]: sum(math.log10(probability(c)) for c in scoring.sequences(
        scoring.symbols([scoring.text_words(r["text"])])[0]).tolist()) for r in documents.collect()}
    for most in (scoring.MOST_CONTEXTS, 300, 0):
        monkeypatch.setattr(scoring, "MOST_CONTEXTS", most)
        found = by_id(scoring.score_texts(documents, training))
        assert {i: r["score"] for i, r in found.items()} == pytest.approx(want, rel=1e-5), most


def test_automaton_is_a_distribution_in_every_state(documents):
    model = scoring.BackoffAutomaton(scoring.kept_contexts(scoring.context_counts(documents)))
    assert np.allclose((10.0 ** model.weights.reshape(-1, scoring.SYMBOLS)).sum(1), 1, atol=1e-4)


def test_tokens_equal_the_tokenizers_library(documents, spark):
    from tokenizers import Tokenizer
    path = tokens.vocabulary_path()
    library = Tokenizer.from_file(path)
    ids = documents.select("doc_id", "text", tokens.token_ids(spark, F.col("text"), path).alias("ids"))
    for row in ids.select("*", tokens.decoded(spark, F.col("ids"), path).alias("back")).collect():
        assert row["ids"] == library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["back"] == (row["text"] or "")


def test_pipeline_keeps_columns_and_clean_documents(spark, small_dir):
    import corpus_pipeline
    documents = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).withColumn("of_source", F.lit(1))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.stored(stage(spark, documents, small_dir), "stage")
        assert after.columns == documents.columns and after.count() > 0.6 * documents.count()
        documents = after
    encoded = corpus_pipeline.STAGES[-1][1](spark, documents, small_dir)
    assert encoded.count() == documents.count()


def test_held_out_documents_follow_a_checksum(spark):
    rows = spark.range(50).withColumnRenamed("id", "doc_id").withColumn("aside", language.held_out(4, 2)).collect()
    assert all(r["aside"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in rows)
