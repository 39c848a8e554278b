"""What each quality filter removes, alone and behind the others, for every order of the filters.

A document is reduced to one flag per filter. Per part of the corpus, counting the documents
by their flags gives a table with two places per filter, for pass and fail. The number that a
filter removes at its place in an order is a sum over that table: earlier filters passed, its
own failed, later ones either way. All orders and steps of a part are such sums, so the texts
are read once, however many orders there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.session import run_dir
from podium.sources.store import store

PASS, FAIL, ANY = (1, 0), (0, 1), (1, 1)
#: What is counted per cell: all documents, good ones and toxic ones.
MEASURES = ["documents", "good", "toxic"]
RESULT = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
          "unique_fails long, good_lost long, toxic_lost long, shapley long")


def text_flags(text: Column, least_words: int = 200, least_distinct: int = 50, most_capitals: int = 3
               ) -> dict[str, Column]:
    """Failures that one text alone decides: A short, B repetitive, C capitals, D special characters.

    Words are runs of anything but white space. B fails below ``least_distinct`` different words
    per hundred, C above ``most_capitals`` capitals A to Z per hundred characters.
    """
    words = F.regexp_extract_all(text, F.lit(r"([^\x20\x09-\x0D]+)"), F.lit(1))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {"A": F.size(words) < least_words,
            "B": 100 * F.size(F.array_distinct(words)).cast("long") < least_distinct * F.size(words).cast("long"),
            "C": 100 * capitals.cast("long") > most_capitals * F.length(text).cast("long"),
            "D": text.rlike("[#$%&*|]")}


def flag_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document its part, five failure flags A to E, and whether labels call it good or toxic.

    E marks a text that a document with a smaller doc_id has too. Copies of a common text are
    told apart by a join on text and id together, so they spread over all tasks. A document
    without an id never counts as a copy and has no labels.
    """
    text = F.coalesce("text", F.lit(""))
    rows = store(documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"),
                                  F.unhex(F.sha2(text, 256)).alias("digest"),
                                  *[flag.alias(name) for name, flag in text_flags(text).items()]),
                 f"{run_dir(documents.sparkSession, 'filter-flags')}/flags")
    first = (rows.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
             .withColumn("is_first", F.lit(True)))
    # A document with several rows of labels is good, or toxic, if one of them says so.
    judged = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                          F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    return (rows.join(first, ["digest", "doc_id"], "left").join(judged, "doc_id", "left")
            .select("part", "A", "B", "C", "D",
                    (F.col("doc_id").isNotNull() & F.col("is_first").isNull()).alias("E"),
                    *[F.coalesce(F.col(name), F.lit(0)).alias(name) for name in ("good", "toxic")]))


def audit_counts(counts: np.ndarray, filters: str) -> Iterator[pd.DataFrame]:
    """One frame per part of all orders and steps, in the order of ``RESULT`` without the part.

    ``counts`` is indexed by part, measure, and pass or fail of each filter.
    """
    orders = list(permutations(range(len(filters))))
    steps = [(order, place) for order in orders for place in range(len(filters))]
    own = np.array([order[place] for order, place in steps])

    def contract(choice) -> np.ndarray:
        """Counts by part, measure and step; ``choice`` says what each filter must do at a step."""
        picks = np.array([[choice(order.index(name), place) for name in range(len(filters))]
                          for order, place in steps], np.int64)
        axes = range(3, 3 + len(filters))
        picked = [term for name, axis in enumerate(axes) for term in (picks[:, name], [2, axis])]
        return np.einsum(counts, [0, 1, *axes], *picked, [0, 1, 2], optimize="greedy")

    removed = contract(lambda at, place: PASS if at < place else FAIL if at == place else ANY)
    kept = contract(lambda at, place: PASS if at <= place else ANY)
    failing = contract(lambda at, place: FAIL if at == place else ANY)
    alone = contract(lambda at, place: FAIL if at == place else PASS)
    total = np.stack([removed[:, 0, own == name].sum(axis=1) for name in range(len(filters))], axis=1)
    names = ["".join(filters[name] for name in order) for order, _ in steps]
    for part in range(len(counts)):
        yield pd.DataFrame({
            "filter_order": names, "step": [place + 1 for _, place in steps], "kept": kept[part, 0],
            "removed": removed[part, 0], "redundant": failing[part, 0] - removed[part, 0],
            "unique_fails": alone[part, 0], "good_lost": removed[part, 1], "toxic_lost": removed[part, 2],
            "shapley": total[part, own]})


def audit_filters(flagged: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """The effect of each filter at every place in every order of the filters.

    ``flagged`` needs part, a true-or-false column per letter of ``filters`` (true: fails; null:
    passes) and the 0-or-1 columns good and toxic. Returns one row per part, filter_order and
    step (from 1): documents kept after the step and removed by it; redundant, those that fail
    its filter but went earlier; unique_fails, those that fail no other filter; good_lost and
    toxic_lost among the removed; and shapley, the filter's removed summed over all orders.
    A null part counts as the empty one. No documents give no rows.
    """
    size = 2 ** len(filters)
    cell = sum((F.coalesce(F.col(name), F.lit(False)).cast("int") * (size >> place + 1)
                for place, name in enumerate(filters)), F.lit(0))
    cells = (flagged.groupBy(F.coalesce("part", F.lit("")).alias("part"), cell.alias("cell"))
             .agg(F.count(F.lit(1)).alias("documents"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")))
    # At most one entry per combination of flags comes together for a part.
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("cell", *MEASURES)).alias("cells"))

    def audit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = np.zeros((len(batch), len(MEASURES), size), np.int64)
            for part, entries in enumerate(batch["cells"]):
                for entry in entries:
                    counts[part, :, entry["cell"]] = [entry[name] for name in MEASURES]
            shaped = counts.reshape(len(batch), len(MEASURES), *[2] * len(filters))
            for part, found in zip(batch["part"], audit_counts(shaped, filters)):
                found.insert(0, "part", part)
                yield found

    assert factorial(len(filters)) <= 5040, "every order is listed: seven filters at most"
    return parts.mapInPandas(audit, RESULT)
