"""Filter effects against applying the filters document by document."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from podium.llm import jobs

DOCUMENTS = "doc_id long, text string, lang string, part string, good int"


def _failures(text: str, copy: bool) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return "".join(name for name, fails in [
        ("A", len(words) < 200), ("B", 100 * len(set(words)) < 50 * len(words)),
        ("C", 100 * len(re.findall("[A-Z]", text)) > 3 * len(text)),
        ("D", re.search(r"[#$%&*|]", text)), ("E", copy)] if fails)


def _expected(documents, labels):
    smallest = {}
    for doc_id, text, *_ in documents:
        if doc_id is not None:
            smallest[text or ""] = min(doc_id, smallest.get(text or "", doc_id))
    quality = {doc_id for doc_id, good, _ in labels if good == 1} - {None}
    toxic = {doc_id for doc_id, _, bad in labels if bad == 1} - {None}
    rows = []
    for part in {lang or "" for _, _, lang, *_ in documents}:
        own = [(doc_id, _failures(text or "", doc_id is not None and doc_id > smallest[text or ""]))
               for doc_id, text, lang, *_ in documents if (lang or "") == part]
        steps, total = [], Counter()
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                gone = [doc for doc in left if name in doc[1]]
                left = [doc for doc in left if name not in doc[1]]
                total[name] += len(gone)
                failing = sum(name in fails for _, fails in own)
                steps.append((part, order, step, len(left), len(gone), failing - len(gone),
                              sum(fails == name for _, fails in own), sum(doc[0] in quality for doc in gone),
                              sum(doc[0] in toxic for doc in gone)))
        rows += [(*row, total[row[1][row[2] - 1]]) for row in steps]
    return sorted(rows)


def test_filter_effects_match_filtering_one_by_one(spark, tmp_path):
    draw, documents = random.Random(3), []
    for doc_id in range(120):
        words = draw.choice([3, 199, 200, 230])
        pool = [f"{draw.choice(['w', 'W', 'Ü', 'x'])}{n}" for n in range(draw.choice([60, 110, 400]))]
        text = draw.choice([" ", "\n", "  "]).join(draw.choice(pool) for _ in range(words))
        documents.append((doc_id, text + draw.choice(["", "", " 5 %"]), draw.choice(["en", "de", None, ""]), "x", 1))
    documents += [(200 + n, draw.choice(documents)[1], "en", "x", 1) for n in range(40)]
    # Texts without words, a row without an id, a row that repeats and a very long text.
    documents += [(900, None, "de", "x", 1), (901, "", "de", "x", 1), (902, " \t", "fr", "x", 1),
                  (None, documents[0][1], "en", "x", 1), documents[5], (903, "Ab " * 300_000, "en", "x", 1)]
    labels = [(doc_id, draw.choice([0, 1, None]), draw.choice([0, 1])) for doc_id in range(0, 240, 2)]
    labels += [(2, 1, 0), (2, 0, 1), (None, 1, 1)]
    spark.createDataFrame(documents, DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = jobs.filter_effects(spark, str(tmp_path))
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                             "good_lost", "toxic_lost", "shapley"]
    assert sorted(map(tuple, found.collect())) == _expected(documents, labels)


def test_no_documents_have_no_effects(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert jobs.filter_effects(spark, str(tmp_path)).count() == 0
