"""Finding secrets in texts, with built-in column functions only.

Three patterns find assigned credentials, access keys and long hexadecimal strings. Other
long tokens are judged by two character Markov models, one of random strings and one of
ordinary identifiers: a token is a secret if it is clearly likelier under the first. Both
are trained from the labelled strings of ``secret_samples``, whatever the texts hold.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.llm.secret_samples import labelled_strings
from funnelkit.llm.tables import stored

#: Kinds in their order: pattern, the group that holds the value, and its least length.
PATTERNS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
#: Tokens that the models judge, and the kind that they are reported as.
TOKEN, RANDOM = r"[A-Za-z0-9+/_=-]{20,}+", "random"
#: Characters that the models tell apart; others count as the last one.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789-"
#: Natural log-likelihood ratio per pair of characters from which a token is a secret.
THRESHOLD = 0.5

#: Texts are searched in pieces of about this many characters, so that time grows with length alone.
PIECE = 4000
#: A piece ends where no match can go on: after a character that no pattern allows, or after a
#: space, unless next to a space, ":" or "=" (only there does an assignment hold spaces).
_PIECES = rf"""(?s)(?:.{{{PIECE},}}?(?:[^\x20:=]\x20(?=[^\x20:=])|[^A-Za-z0-9+/_.=:"'\x20-])|.+)"""

_SPANS = "array<struct<start:int,end:int,value:string>>"


def _matches(text: Column, at: Column, pattern: str, group: int, least: int, rough: str) -> Column:
    """Spans (code points, end exclusive) and values of a pattern's matches in a piece that starts ``at``.

    The texts between matches and the matches themselves alternate, so their lengths add
    up to positions. ``rough`` is a cheaper pattern without which there is no result.
    """
    whole, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(gaps.alias("gap"), whole.alias("whole"), values.alias("value"))
    start = F.struct(at.alias("at"), F.array().cast(_SPANS).alias("spans"))

    def step(done: Column, part: Column) -> Column:
        begin = done["at"] + F.length(part["gap"])
        end = begin + F.coalesce(F.length(part["whole"]), F.lit(0))
        span = F.struct(begin.alias("start"), end.alias("end"), part["value"].alias("value"))
        good = F.coalesce(F.length(part["value"]), F.lit(0)) >= least
        return F.struct(end.alias("at"), F.when(good, F.array_append(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return F.when(text.rlike(rough), F.aggregate(parts, start, step, lambda d: d["spans"])).otherwise(F.array().cast(_SPANS))


def find_spans(docs: DataFrame) -> DataFrame:
    """doc_id and the spans of each kind, with ``RANDOM`` for all long tokens outside the others."""
    rough = {"assign": PATTERNS["assign"][0], "access": "AKIA[A-Z0-9]{16}", "hex": "[0-9a-f]{24}"}

    def search(text: Column, at: Column) -> Column:
        return F.struct(*[_matches(text, at, p, g, n, rough[k]).alias(k) for k, (p, g, n) in PATTERNS.items()],
                        _matches(text, at, TOKEN, 0, 20, TOKEN).alias("tokens"))

    def free(piece: Column) -> Column:
        known = F.concat(*[piece[k] for k in PATTERNS])
        return F.filter(piece["tokens"], lambda t: ~F.exists(known, lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"])))

    pieces = F.regexp_extract_all(F.coalesce(docs["text"], F.lit("")), F.lit(_PIECES), F.lit(0))
    starts = F.aggregate("pieces", F.array(F.lit(0)), lambda done, p: F.array_append(done, F.element_at(done, -1) + F.length(p)))
    found = (docs.select("doc_id", pieces.alias("pieces"))
             .select("doc_id", "pieces", F.slice(starts, F.lit(1), F.size("pieces")).alias("starts"))
             .select("doc_id", F.zip_with("pieces", "starts", search).alias("found")))
    return found.select("doc_id", *[F.flatten(f"found.{k}").alias(k) for k in PATTERNS],
                        F.flatten(F.transform("found", free)).alias(RANDOM))


def _pairs(value: Column) -> Column:
    """Each pair of neighbouring characters as one number, 0 to len(ALPHABET) squared - 1."""
    n = len(ALPHABET)
    at = F.transform(F.split(value, ""), lambda c: F.coalesce(F.nullif(F.instr(F.lit(ALPHABET), c), F.lit(0)), F.lit(n)) - 1)
    return F.zip_with(F.slice(at, F.lit(1), F.size(at) - 1), F.slice(at, F.lit(2), F.size(at) - 1), lambda a, b: a * n + b)


def labelled_samples(spark: SparkSession) -> DataFrame:
    """The built-in labelled strings: value and is_secret."""
    drawn, identifiers = labelled_strings()
    kinds = [spark.range(1).select(F.explode(F.split(F.lit(" ".join(values)), " ")).alias("value"), F.lit(is_secret).alias("is_secret"))
             for values, is_secret in ((drawn, True), (identifiers, False))]
    return kinds[0].union(kinds[1])


def train_models(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each pair of characters, random strings over identifiers.

    ``samples``: value and is_secret. Repeated values count once, values with fewer than
    two characters not at all. Without samples of a kind, its model is uniform.
    """
    n = len(ALPHABET)
    counted = (samples.where("length(value) > 1 and is_secret is not null").distinct()
               .select("is_secret", F.explode(_pairs(F.col("value"))).alias("pair"))
               .groupBy("is_secret", "pair").count().collect())  # at most two tables of n * n
    tables = {True: [1.0] * (n * n), False: [1.0] * (n * n)}
    for is_secret, pair, count in counted:
        tables[is_secret][pair] += count
    chance = {k: [c / sum(t[i // n * n:i // n * n + n]) for i, c in enumerate(t)] for k, t in
              ((k, t) for k, t in tables.items())} if counted else tables
    return [math.log(a / b) for a, b in zip(chance[True], chance[False])]


def secrets(docs: DataFrame, samples: DataFrame | None = None) -> DataFrame:
    """All secrets of each document, one row per input row.

    Returns doc_id and secrets, an array of (start, place of the kind, kind, end, value)
    by start and kind. ``samples`` (value, is_secret) trains the models; by default these are
    the ``labelled_samples``. A null text counts as empty; repeated or null doc_ids change
    nothing. Further columns are ignored.
    """
    spans = stored(find_spans(docs), "secret_spans")
    samples = labelled_samples(docs.sparkSession) if samples is None else samples
    ratios = F.from_json(F.lit(json.dumps(train_models(samples))), "array<double>")

    def likely(token: Column) -> Column:
        pairs = _pairs(token["value"])
        total = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + F.get(ratios, p))
        return total >= THRESHOLD * F.size(pairs)

    def named(place: int, kind: str) -> Column:
        found = F.filter(kind, likely) if kind == RANDOM else F.col(kind)
        return F.transform(found, lambda s: F.struct(
            s["start"].alias("start"), F.lit(place).alias("place"), F.lit(kind).alias("kind"), s["end"].alias("end"), s["value"].alias("value")))

    return spans.select("doc_id", F.array_sort(F.concat(*[named(i, k) for i, k in enumerate([*PATTERNS, RANDOM])])).alias("secrets"))


def spans_text(found: Column) -> Column:
    """Secrets as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """doc_id and text with each secret replaced by ``mask``; needs unique ids."""
    found = secrets(docs).withColumnRenamed("doc_id", "found_id")
    cut = F.aggregate("secrets", F.struct(F.lit(0).alias("at"), F.lit("").alias("done")), lambda d, s: F.when(
        s["start"] >= d["at"], F.struct(s["end"].alias("at"), F.concat(d["done"], F.substring(F.col("text"), d["at"] + 1, s["start"] - d["at"]), F.lit(mask)).alias("done")))
        .otherwise(F.struct(F.greatest(d["at"], s["end"]).alias("at"), d["done"].alias("done"))))
    return (docs.select("doc_id", "text").join(found, F.col("doc_id") == F.col("found_id")).withColumn("cut", cut)
            .select("doc_id", F.concat("cut.done", F.substring(F.col("text"), F.col("cut.at") + 1, F.length("text"))).alias("text")))
