"""Finding license texts, with built-in column functions only.

Phrases are looked up word by word. Notices, which are often edited a little, are found by an
exact set-similarity join: texts are cut into overlapping blocks of words, and a block matches
a notice if it holds at least ``CONTAINMENT`` of the notice's distinct words. Words are
ordered from the rarest to the most frequent of the corpus. A match must then share one of a
notice's first words, and neither side may have too few words left after it; only pairs that
pass are compared in full. These filters never lose a match.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.license_notices import NOTICES, PHRASES
from funnelkit.llm.tables import lower_ascii, stored

#: What separates words once A to Z are in lower case.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Share of a notice's distinct words that a block must hold.
CONTAINMENT = 0.85


def split_words(text: str) -> list[str]:
    """The words of a phrase or notice."""
    return [w for w in re.split(SEPARATORS, re.sub("[A-Z]", lambda m: m[0].lower(), text)) if w]


def _array(words: list[str]) -> Column:
    return F.split(F.lit(" ".join(words)), " ") if words else F.array().cast("array<string>")


def _documents(docs: DataFrame) -> DataFrame:
    """doc_id, lowered text and words, the text's ends aside without empty ones."""
    lowered = docs.select("doc_id", lower_ascii(F.coalesce(docs["text"], F.lit(""))).alias("lowered"))
    return lowered.withColumn("words", F.array_remove(F.split("lowered", SEPARATORS), ""))


def _phrase_places(phrase: str, label: str) -> Column:
    """Where a phrase's words stand in a row: (start, label), counted in words from 0."""
    parts = split_words(phrase)
    same = [lambda i, k=k, w=w: F.get("words", i + k) == w for k, w in enumerate(parts)]

    def here(i: Column) -> Column:
        found = same[0](i)
        for test in same[1:]:
            found = found & test(i)
        return found

    # Most texts lack the phrase, which the pattern tells without looking at each word.
    starts = F.when(F.col("lowered").rlike(SEPARATORS.join(parts)),
                    F.filter(F.sequence(F.lit(0), F.greatest(F.size("words") - len(parts), F.lit(0))), here))
    places = F.transform(starts, lambda i: F.struct(i.cast("long").alias("start"), F.lit(label).alias("label")))
    return F.coalesce(places, F.array().cast("array<struct<start:bigint,label:string>>"))


def licenses(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, phrases: dict[str, str] = PHRASES,
             containment: float = CONTAINMENT) -> DataFrame:
    """Licenses that each document names or quotes, one row per input row.

    Returns doc_id, n_words, places (start in words and label of each phrase, in order),
    notices (distinct label and the largest share of one of its notices' words that a block
    holds). A null text counts as empty; repeated or null doc_ids change nothing. Further
    columns are ignored. A notice is found wherever it stands: of any run of words as long as
    the longest notice, one block holds all.
    """
    wanted = [(label, sorted(set(split_words(text)))) for label, text in notices]
    wanted = [(label, words) for label, words in wanted if words]
    step = max([len(split_words(text)) for _, text in notices], default=1) or 1
    vocabulary = sorted({w for _, words in wanted for w in words})

    # Bounded by the notices' words: how many documents hold each of them.
    held = _documents(docs).select(F.explode(F.array_intersect(_array(vocabulary), "words")).alias("word"))
    frequency = dict(held.groupBy("word").count().collect())
    order = {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w: (frequency.get(w, 0), w)))}

    templates = []
    for number, (label, words) in enumerate(wanted):
        words = sorted(words, key=order.get)
        least = math.ceil(containment * len(words) - 1e-9)
        templates += [(number, label, words, least, place, word) for place, word in enumerate(words[:len(words) - max(least, 1) + 1])]
    firsts = sorted({t[5] for t in templates}, key=order.get)

    def block(start: Column) -> Column:
        return F.array_intersect(_array(list(order)), F.slice("words", start + 1, F.lit(2 * step)))

    # A block without any notice's first words has no match.
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - step - 1, F.lit(0)), F.lit(step))
    blocks = F.when(F.arrays_overlap("words", _array(firsts)),
                    F.filter(F.transform(starts, block), lambda b: F.arrays_overlap(b, _array(firsts))))
    places = F.array_sort(F.concat(F.array().cast("array<struct<start:bigint,label:string>>"), *[_phrase_places(*p) for p in phrases.items()]))
    scanned = stored(_documents(docs).select("doc_id", F.size("words").cast("long").alias("n_words"), places.alias("places"),
                                             blocks.alias("blocks"), F.monotonically_increasing_id().alias("row")), "license_blocks")

    notice_words = docs.sparkSession.createDataFrame(
        templates, "notice int, label string, notice_words array<string>, least int, notice_place int, word string")
    each = scanned.select("row", F.explode("blocks").alias("block"))
    shared = F.size(F.array_intersect("block", "notice_words"))
    left = F.least(F.size("notice_words") - F.col("notice_place"), F.size("block") - F.col("place"))
    matches = (each.select("row", "block", F.posexplode("block").alias("place", "word")).join(notice_words, "word")
               .where((F.size("block") >= F.col("least")) & (left >= F.col("least")))
               .where(shared >= F.col("least"))
               .groupBy("row", "label").agg(F.max(shared / F.size("notice_words")).alias("share"))
               .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("label", "share"))).alias("notices")))
    return scanned.join(matches, "row", "left").select(
        "doc_id", "n_words", "places", F.coalesce("notices", F.array().cast("array<struct<label:string,share:double>>")).alias("notices"))
