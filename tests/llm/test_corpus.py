"""Corpus operators against brute force and round trips; all texts are made up for the tests."""

from __future__ import annotations

import base64
import gzip
import os
import random
import textwrap
import zlib
from collections import Counter
from urllib.parse import quote, quote_plus

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from podium.llm import near_duplicates as near
from podium.llm import top_k
from podium.llm.chat import chat_digests, format_chats, read_chats
from podium.llm.contamination import find_contamination
from podium.llm.language import labelled_sample, predict_languages, train_languages
from podium.llm.packing import END_OF_TEXT, best_fit, encode, pack_documents
from podium.llm.quality import score_quality, train_quality
from podium.llm.repeated_passages import remove_repeats
from podium.llm.secret_scan import scan_layers, scan_secrets
from podium.llm.top_k import nearest_vectors
from podium.llm.warc_archive import read_archive, record_bytes, write_archive
from podium.sources.store import store
from tests.llm import brute_force

EXTRA = "kept boolean, component_id string, row int, key int, part int, label string"


def documents(spark, texts: dict) -> "DataFrame":
    """Documents with further columns whose names the operators use themselves."""
    rows = [(key, text, None, None, None, None, None, None) for key, text in texts.items()]
    return spark.createDataFrame(rows, f"doc_id long, text string, {EXTRA}")


def prose(seed: int, words: int, stems: str = "ka lo mi ru te sa no vi de po") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(stems.split(), k=draw.randint(1, 4))) for _ in range(words))


def edited(text: str, seed: int, changes: int) -> str:
    draw, words = random.Random(seed), text.split()
    for _ in range(changes):
        words[draw.randrange(len(words))] = f"x{draw.randrange(10**6)}"
    return " ".join(words)


# --- chat -------------------------------------------------------------------------------------

CHATS = [(1, 0, "user", "Hi"), (1, 1, "user", "there <|end|>\n"), (1, 2, "assistant", "\\<|next|> \\\\"),
         (1, 3, "assistant", "<"), (1, 4, "assistant", "|x"), (2, 1, "assistant", None), (2, 0, None, "é 🎈"),
         (3, 0, "us<|text|>er", ""), (3, 0, "us<|text|>er", ""), (None, None, "user", "no id")]


def test_chats_read_back_as_they_went_in(spark):
    turns = spark.createDataFrame([(*row, 1) for row in CHATS],
                                  "conv_id long, turn long, role string, text string, turns int")
    read = {row.conv_id: row for row in read_chats(format_chats(turns)).collect()}
    for key in (1, 2, 3, None):
        own = sorted(((t or 0, r or "", x or "") for c, t, r, x in CHATS if c == key))
        assert [tuple(turn) for turn in read[key].turns] == [(r, x) for _, r, x in own]
        assert read[key].loss_text == "".join(x for _, r, x in own if r == "assistant")
    assert read[1].formatted.count("<|role|>") == 2  # turns of one role are one block
    assert chat_digests(turns.limit(0)).count() == 0


# --- secrets ----------------------------------------------------------------------------------

PLAIN = "password=hunter2hunter2"  # made up


@pytest.mark.parametrize("wrap", [
    lambda s: s.replace("=", "%3D"),
    lambda s: "".join(f"\\u{ord(c):04x}" for c in s),
    lambda s: base64.b64encode(s.encode()).decode(),
    lambda s: base64.b64encode(gzip.compress(s.encode())).decode(),
    lambda s: base64.b64encode(base64.b64encode(zlib.compress(s.encode()))).decode().replace("=", "%3D"),
])
def test_secrets_inside_encodings_map_to_the_original(wrap):
    text = f"é then {wrap(PLAIN)} and more"
    base, found, layers, unopened = scan_layers(text)
    added = set(found) - set(base)
    assert layers and not unopened
    assert any(text[start:end].rstrip("=") in wrap(PLAIN) and end - start >= len(wrap(PLAIN)) - 2
               for start, _, end in added)


def test_secret_spans_match_plain_patterns_and_are_cut_out(spark):
    texts = {1: f"x {PLAIN} y", 2: None, 3: "", 4: "PassWD: token=abcdefgh api_key='AKIA" + "Z9" * 9,
             5: "0123456789abcdef" * 3 + " token = 1beb58b8af68854f0e01b4ad40cdbb6ae7f578ae", 6: "ſecret=abcdefgh1"}
    for row in scan_secrets(documents(spark, texts)).collect():
        assert [(s.kind, s.start, s.end) for s in row.base] == brute_force.base_secrets(texts[row.doc_id])
        if row.redacted:
            assert not brute_force.base_secrets(row.redacted)
    assert scan_secrets(documents(spark, {})).count() == 0


@pytest.mark.parametrize("data", [
    zlib.compress(b"a" * 100_000 + b"\n" + PLAIN.encode()),
    zlib.compress(b"a, " * 50_000 + PLAIN.encode() + b", b" * 50_000),
    gzip.compress(b"first\n") + gzip.compress(PLAIN.encode()),
    gzip.compress(gzip.compress(b"a, " * 9_000) + gzip.compress(PLAIN.encode())),
    b"\x1b[31m" + PLAIN.encode() + b"\x1b[0m",
    b"caf\xe9 " + PLAIN.encode(),
    PLAIN.encode("utf-16"),
    PLAIN.encode("utf-16-be"),
])
def test_large_joined_and_odd_layers_are_scanned(data):
    text = f"see {base64.b64encode(data).decode()} there"
    base, found, _, unopened = scan_layers(text, 1_000)
    assert (4, 0, len(text) - 6) in set(found) - set(base) and not unopened


@pytest.mark.parametrize("text", [
    *[f"https://ex.org/{'files'[:n]}/{base64.b64encode(PLAIN.encode()).decode()}" for n in range(1, 5)],
    f"https://ex.org/files/{base64.b64encode(gzip.compress(PLAIN.encode())).decode()}",
    f"?q={quote(gzip.compress(PLAIN.encode()))}",
    f"?q={quote_plus(zlib.compress(PLAIN.encode() * 9 + bytes(range(256))))}",
    *["\n".join(textwrap.wrap(base64.b64encode(gzip.compress(bytes(range(256)) + b"\n" + PLAIN.encode())).decode(), n))
      for n in (64, 70, 75, 76)],
])
def test_layers_in_links_escapes_and_wrapped_lines_are_scanned(text):
    base, found, _, _ = scan_layers(text)
    assert set(found) - set(base)


def test_packed_layers_that_break_off_are_scanned_and_counted():
    # Made up: the data lacks its last bytes.
    packed = base64.b64encode(gzip.compress(f"{PLAIN}\n".encode())[:-6]).decode()
    _, found, _, unopened = scan_layers(packed)
    assert found and unopened == 1


# --- packing ----------------------------------------------------------------------------------

def test_best_fit_takes_the_tightest_room():
    assert best_fit([7, 6, 4, 3], 10) == [(0, 0), (1, 0), (1, 6), (0, 7)]
    lengths = sorted(np.random.default_rng(1).integers(1, 101, 500).tolist(), reverse=True)
    room = {}
    for length, (sequence, offset) in zip(lengths, best_fit(lengths, 100)):
        fits = [left for left in room.values() if left >= length]
        assert room.get(sequence, 100) == (min(fits) if fits else 100) == 100 - offset
        room[sequence] = 100 - offset - length


def test_packed_pieces_are_the_tokens_of_the_documents(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    texts = {1: prose(1, 900), 2: None, 3: "", 4: f"a {END_OF_TEXT} b's  \n\n x", 5: "日本 🎈 ½²", 6: prose(2, 60)}
    plain = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    packed = pack_documents(documents(spark, texts), folder, capacity=256).toPandas()
    for key, own in packed.sort_values("piece").groupby("doc_id"):
        ids = np.array(plain.encode(texts[key] or "", add_special_tokens=False).ids + [0], "<u4")
        assert own.length.sum() == len(ids) and (len(own) == 1 or len(ids) > 256)
        assert [zlib.crc32(ids[a:a + n]) for a, n in zip(own.start, own.length)] == own.ids_crc32.tolist()
    filled = packed.sort_values("offset").groupby("sequence_id").length
    assert (packed.sort_values("offset").offset == filled.cumsum() - packed.length).all()
    assert filled.sum().max() <= 256
    assert pack_documents(documents(spark, {}), folder).count() == 0


def test_long_runs_of_white_space_are_packed_whole(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    for text in ("a" + " " * 2_000_000 + "b's", f"\n{END_OF_TEXT}x" + "\t " * 60_000 + END_OF_TEXT):
        assert encode(text, folder) == plain.encode(text, add_special_tokens=False).ids


def test_pieces_of_odd_ids_keep_them(spark):
    rows = [(2 ** 60 + 1, prose(1, 50)), (None, prose(2, 50)), (None, None), (7, "a"), (7, "a")]
    packed = pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), os.environ["TOKENIZER_DIR"],
                            group_pieces=2).collect()
    assert Counter(row.doc_id for row in packed) == Counter(key for key, _ in rows)
    assert len({(row.sequence_id, row.offset) for row in packed}) == len(rows)


# --- language and quality ---------------------------------------------------------------------

STEMS = {"aa": "ka lo mi ru te", "bb": "sch ung ein pf ät", "cc": "eau que oi é tre"}


def test_languages_of_unseen_texts_and_mixtures(spark):
    rows = [(k, prose(k, 80, STEMS[lang]), lang) for k, lang in enumerate(list(STEMS) * 20)]
    model = train_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = {100 + k: prose(900 + k, 60, STEMS[lang]) for k, lang in enumerate(STEMS)}
    mixed = prose(7, 90, STEMS["aa"]) + " " + prose(8, 30, STEMS["bb"])
    found = {r.doc_id: r for r in predict_languages(
        documents(spark, texts | {1: None, 2: "", 3: "12 !? ½ ² Ⅷ", 4: mixed}), model).collect()}
    assert [found[100 + k].lang_pred for k in range(3)] == list(STEMS)
    assert [(found[k].lang_pred, found[k].score) for k in (1, 2, 3)] == [("und", 0.0)] * 3
    assert set(found[4].languages) == {"aa", "bb"} and found[4].lang_pred == "aa"
    nothing = train_languages(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert predict_languages(documents(spark, {1: "text"}), nothing).first().lang_pred == "und"


def test_language_samples_have_the_lowest_hashes(spark):
    rows = [(k, "x", "aa" if k % 3 else "bb") for k in range(900)] + [(1, "x", "aa")] * 5 + [(None, "x", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {row.doc_id for row in labelled_sample(table, "lang", 20).collect()}
    for lang in ("aa", "bb"):
        own = table.where(F.col("lang") == lang).select("doc_id").distinct().orderBy(F.xxhash64("doc_id"))
        assert {row.doc_id for row in own.limit(20).collect()} == {
            k for k in found if ("aa" if k % 3 else "bb") == lang}


def test_quality_tells_junk_from_prose_it_has_not_seen(spark):
    junk = lambda k: " | ".join(prose(k, 60).upper().split())
    rows = [(k, junk(k) if k % 4 == 0 else prose(k, 60)) for k in range(200)]
    labels = spark.createDataFrame([(k, int(k % 4 != 0)) for k in range(0, 200, 3)], "doc_id long, quality int")
    model = train_quality(spark.createDataFrame(rows, "doc_id long, text string"), labels)
    new = {k: junk(k) if k % 2 else prose(k, 60) for k in range(500, 540)} | {1: None, 2: ""}
    scores = {r.doc_id: r.score for r in score_quality(documents(spark, new), model).collect()}
    assert min(scores[k] for k in range(500, 540, 2)) > max(scores[k] for k in range(501, 540, 2))
    assert scores[1] == scores[2] and 0 <= scores[1] <= 1
    assert score_quality(documents(spark, {1: "a"}), train_quality(documents(spark, {}), labels.limit(0))
                         ).first().score == 0.5


# --- contamination ----------------------------------------------------------------------------

@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_benchmark_hits_match_brute_force(spark, block_bytes):
    items = [(k, prose(50 + k, 30)) for k in range(6)] + [(7, "Only Five words é here"), (8, None), (9, ""),
                                                          (10, "aa aa aa aa aa aa aa aa aa aa aa aa aa aa aa")]
    texts = {0: prose(50, 30).upper(), 1: prose(1, 600) + " " + " ".join(items[1][1].split()[5:25]),
             2: None, 3: "", 4: "x, only-FIVE words é here. aa", 5: "aa " * 40, 6: prose(3, 400),
             7: " ".join(items[2][1].split()[:12])}
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    # Rows that repeat an id or have none keep their own results, however many blocks there are.
    more = {0: texts[1], 5: texts[5], None: texts[0]}
    given = documents(spark, texts).union(documents(spark, more)).union(documents(spark, {None: texts[6]}))
    found = find_contamination(given, benchmark, block_bytes=block_bytes).collect()
    rows = [*texts.items(), *more.items(), (None, texts[6])]
    assert Counter((r.doc_id, r.n_words, len(r.hits), tuple(r["items"])) for r in found) == Counter(
        (key, words, hits, tuple(names)) for key, text in rows
        for words, hits, names in [brute_force.benchmark_hits(text, items)])
    assert find_contamination(documents(spark, texts), benchmark.limit(0)).where("size(hits) > 0").count() == 0


# --- top k ------------------------------------------------------------------------------------

@pytest.mark.parametrize("portion_bytes", [1 << 25, 100])
def test_nearest_vectors_match_brute_force(spark, monkeypatch, portion_bytes):
    monkeypatch.setattr(top_k, "PORTION_BYTES", portion_bytes)
    values = np.random.default_rng(3).normal(size=(300, 10))
    values[50:60] = values[0]  # ties
    rows = [(k, row.tolist()) for k, row in enumerate(values)]
    odd = [(300, None), (301, []), (302, [None] * 10), (303, [float("nan")] * 10), (350, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest_vectors(vectors, F.col("vec_id") % 50 == 0, block_rows=40).toPandas()
    whole = np.floor(256 * values).astype(int)
    for query in range(0, 300, 50):
        scores = whole @ whole[query]
        best = [k for k in np.lexsort([np.arange(300), -scores]) if k != query][:5]
        own = found[found.query_id == query].sort_values("rank")
        assert own.vec_id.tolist() == best and own.score.tolist() == scores[best].tolist()
    assert set(found.query_id) == set(range(0, 300, 50))


def test_nearest_vectors_of_repeated_rows_and_large_components(spark):
    draw = random.Random(5)
    rows = {k: [float(draw.randint(-2 ** 20, 2 ** 20)) for _ in range(6)] for k in range(30)}
    again = [(0, [9e5] * 6), (0, rows[0]), (3, rows[3]), (3, rows[3])]
    given = [(*row, 1) for row in [*rows.items(), *again]]
    found = nearest_vectors(spark.createDataFrame(given, "vec_id long, embedding array<double>, score int"),
                            F.col("vec_id") % 10 == 0, k=4, block_rows=8).collect()
    rows[0] = min(rows[0], [9e5] * 6)
    whole = {k: [256 * int(x) for x in row] for k, row in rows.items()}
    scores = {(a, b): sum(x * y for x, y in zip(whole[a], whole[b])) for a in (0, 10, 20) for b in whole if a != b}
    assert max(scores.values()) > 2 ** 53
    expected = [(a, rank, b, scores[a, b]) for a in (0, 10, 20) for rank, b in enumerate(
        sorted((b for b in whole if a != b), key=lambda b: (-scores[a, b], b))[:4], 1)]
    assert sorted(map(tuple, found)) == expected
    assert nearest_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>"), F.lit(True)).count() == 0


# --- archive ----------------------------------------------------------------------------------

def test_pages_come_back_from_the_archive(spark, tmp_path):
    large = "<p>é</p>" * 300
    pages = {1: large, 2: large, 3: "small", 4: "small", 5: None, 6: "WARC/1.1\r\n\r\n" * 200, 9: large}
    table = spark.createDataFrame([(k, f"http://x/{k}\r\nWARC-Type: no", html, "d") for k, html in pages.items()],
                                  "page_id long, url string, html string, digest string")
    write_archive(table, f"{tmp_path}/a")
    records = read_archive(spark, f"{tmp_path}/a")
    found = {row.page_id: row for row in records.collect()}
    assert {k: bytes(r.payload).decode() for k, r in found.items()} == {k: h or "" for k, h in pages.items()}
    assert {k: r.refers_to for k, r in found.items() if r.record_type == "revisit"} == {1: 9, 2: 9}
    assert all(r.intact for r in found.values())
    assert all("\r\nWARC-Date: 20" in r.header for r in found.values())
    assert spark.read.parquet(f"{tmp_path}/a/payloads").count() == 4
    record = bytes(record_bytes(records.where("page_id = 3")).first().record)
    assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\nsmall\r\n\r\n")


# --- duplicates -------------------------------------------------------------------------------

def copies() -> dict:
    """Exact and near copies, chains of edits, short and odd texts."""
    texts = {k: prose(k, 60 + k) for k in range(40)}
    texts |= {100 + k: edited(texts[k % 8], k, 1 + k % 4) for k in range(60)}
    texts |= {200: texts[3].upper(), 201: None, 202: "", 203: " \t", 204: "one two", 205: "One  two", 206: "two one"}
    return texts


@pytest.mark.parametrize("limits", [{}, {"node_rows": 6, "cluster_bytes": 4_000}])
def test_near_duplicate_components_match_brute_force(spark, limits):
    texts = copies()
    found = near.group_near_duplicates(documents(spark, texts), **limits).collect()
    expected = brute_force.near_components(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_borderline_copies_among_shared_boilerplate_are_linked(spark, monkeypatch):
    monkeypatch.setattr(near, "MOST_DEPTH", 4)  # fewer levels keep the test short
    shared, texts = prose(1, 85), {}
    for k in range(800):
        own = prose(1_000 + k, 15).split()
        texts[k] = " ".join([shared, *own])
        texts[1_000 + k] = " ".join([shared, *own[:10], *prose(5_000 + k, 5).split()])
    found = near.group_near_duplicates(documents(spark, texts), similarity=0.9, node_rows=100).collect()
    assert {r.doc_id: r.component_id for r in found} == {key: key % 1_000 for key in texts}


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("limits", [{}, {"anchor_strings": 60}])
def test_repeated_passages_match_brute_force(spark, keep_first, limits):
    texts = copies() | {300: "ab" * 200, 301: "x" + "ab" * 30 + "é" * 50, 302: prose(1, 40) + prose(2, 40)}
    found = remove_repeats(documents(spark, texts), length=50, keep_first=keep_first, **limits).collect()
    expected = brute_force.without_repeats(texts, 50, keep_first)
    assert {r.doc_id: (bytes(r.kept), len(r.removed)) for r in found} == expected


def test_empty_tables_give_no_rows(spark):
    assert near.group_near_duplicates(documents(spark, {})).count() == 0
    assert remove_repeats(documents(spark, {})).count() == 0


# --- pipeline ---------------------------------------------------------------------------------

def test_pipeline_stages_keep_clean_documents(spark, tmp_path):
    benchmark = prose(999, 40)
    texts = {k: prose(k, 120) for k in range(12)}
    texts |= {20: edited(texts[0], 1, 1), 21: benchmark, 22: f"{prose(70, 90)} {PLAIN} end", 23: "", 24: None}
    docs = spark.createDataFrame([(k, t, "aa", "made up", len(t or "")) for k, t in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, benchmark)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    gone = [{23, 24}, {20}, {21}, set()]
    left = set(texts)
    for (_, stage), drops in zip(corpus_pipeline.STAGES, gone):
        docs = spark.createDataFrame(stage(spark, docs, str(tmp_path)).toPandas(), docs.schema)
        left -= drops
        assert {row.doc_id for row in docs.collect()} == left
    assert PLAIN not in docs.where("doc_id = 22").first().text
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert {row.doc_id for row in packed.collect()} == left


def test_pipeline_keeps_clean_rows_with_odd_ids_and_no_labels(spark, tmp_path):
    texts = {k: prose(k, 120) for k in range(5)}
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (2 ** 60 + 1, f"{texts[4]} {PLAIN}")]
    docs = spark.createDataFrame([(key, text, None, "made up", len(text)) for key, text in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        docs = store(stage(spark, docs, str(tmp_path)), f"{tmp_path}/{number}")
    assert Counter((row.doc_id, row.text.split()[0]) for row in docs.collect()) == Counter(
        (key, text.split()[0]) for key, text in rows)
    assert docs.where(F.col("text").contains(PLAIN)).count() == 0
