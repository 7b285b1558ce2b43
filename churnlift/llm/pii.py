"""Personal data in texts, with DataFrame functions only.

Addresses, network addresses, card and phone numbers of strict form always count.  Looser
candidates (keys and tokens, phone numbers without a country code) are judged by weak
supervision: a pattern, a list of known prefixes and the words before the candidate each
cast a vote.  Expectation-maximisation estimates from their agreement how reliable each
voter is, and the resulting soft labels train the logistic classifier that decides.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds in the order that breaks ties between spans with the same start.
STRICT_KINDS = ("email", "ip", "card", "phone")
KINDS = (*STRICT_KINDS, "secret")

# Possessive quantifiers and the look-behinds keep the search linear on very long runs; a run
# of address characters can only match from its start or from the end of the last match.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
VALID_IP = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$"

SECRET = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{16,}+(?![A-Za-z0-9_-])"
LOCAL_PHONE = r"(?<![\w+.-])(?<![0-9]\x20)\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![\w-])"

# Voters on a candidate: its form, a known prefix, and the words just before it.
VOTERS = {
    "secret": (r"^(?:[0-9a-f]{30,}|[A-Z0-9]{20}|[A-Za-z0-9_-]{36,})$",
               r"^(?:AKIA|ASIA|gh[pousr]_|github_pat_|sk-|xox[abprs]-|AIza|eyJ)",
               r"(?i)\b(?:token|key|secret|password|passwd|pwd|credential|bearer)s?\b[^A-Za-z]*$"),
    "phone": (r"^\(?[2-9][0-9]{2}\)?[\x20.-][2-9][0-9]{2}[\x20.-][0-9]{4}$",
              r"^\(?(?:800|888|877|866|555|212|310|415|617|646|718|917)\b",
              r"(?i)\b(?:phone|tel|telephone|call|mobile|cell|fax|contact|whatsapp|sms)\b[^A-Za-z]*$"),
}
CONTEXT = 32
BLOCK = 256
FEATURES = ("form", "prefix", "context", "long", "mixed")
_PLACES = "array<struct<start:int,end:int,value:string,before:string>>"
_SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _running_sums(numbers: Column) -> Column:
    """The sum of an array up to each entry; whole blocks are summed first, so long arrays stay cheap."""
    def total(part: Column) -> Column:
        return F.aggregate(part, F.lit(0), lambda a, b: a + b)

    def sums(n: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(1), F.greatest(F.size(n), F.lit(1)), F.lit(BLOCK)),
                             lambda at: total(F.slice(n, at, F.lit(BLOCK))))
        return _with(blocks, lambda b: F.transform(n, lambda _, i: total(F.slice(b, F.lit(1), F.floor(i / BLOCK).cast("int")))
                                                   + total(F.slice(n, i - i % BLOCK + 1, i % BLOCK + 1))))

    return _with(numbers, sums)


def _places(docs: DataFrame, column: str, pattern: str, needs: Column) -> DataFrame:
    """Adds the places of a pattern in ``text``: start, end, value and the text just before.

    Matches and the gaps between them alternate, so their lengths add up to positions.
    """
    found = F.when(needs, F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
    docs = docs.withColumn(column, found)
    parts = F.zip_with(column, F.slice(F.split("text", pattern, -1), F.lit(1), F.size(column)), lambda value, gap: F.struct(
        value.alias("value"), F.right(gap, F.lit(CONTEXT)).alias("before"), (F.length(gap) + F.length(value)).alias("size")))
    places = _with(parts, lambda p: F.zip_with(
        p, _running_sums(F.transform(p, lambda part: part["size"])), lambda part, end: F.struct(
            (end - F.length(part["value"])).alias("start"), end.alias("end"), part["value"].alias("value"),
            part["before"].alias("before"))))
    return docs.withColumn(column, F.when(F.size(column) > 0, places.cast(_PLACES)).otherwise(F.array().cast(_PLACES)))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    digits = _digits(value)

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _as_spans(places: Column, kind: str) -> Column:
    return F.transform(places, lambda p: F.struct(
        p["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), p["end"].alias("end"),
        F.lit(kind).alias("kind")))


def _features(place: Column, kind: str) -> list[Column]:
    form, prefix, context = VOTERS[kind]
    value = place["value"]
    return [f.cast("int") for f in (
        F.rlike(value, F.lit(form)), F.rlike(value, F.lit(prefix)), F.rlike(place["before"], F.lit(context)),
        F.length(value) >= 20, F.rlike(value, F.lit("[a-z]")) & F.rlike(value, F.lit("[A-Z]")))]


def locate(docs: DataFrame) -> DataFrame:
    """Adds ``strict`` spans and ``candidates`` with their features to every row; text is never null."""
    docs = docs.withColumn("text", F.coalesce("text", F.lit("")))
    has_digit = F.rlike("text", F.lit("[0-9]"))
    docs = _places(docs, "_email", EMAIL, F.contains("text", F.lit("@")))
    docs = _places(docs, "_ip", IP, has_digit)
    docs = _places(docs, "_card", CARD, has_digit)
    docs = _places(docs, "_phone", PHONE, F.contains("text", F.lit("+")))
    docs = _places(docs, "_secret", SECRET, has_digit)
    docs = _places(docs, "_local", LOCAL_PHONE, has_digit)
    docs = docs.withColumn("strict", F.array_sort(F.concat(
        _as_spans(F.col("_email"), "email"),
        _as_spans(F.filter("_ip", lambda p: F.rlike(p["value"], F.lit(VALID_IP))), "ip"),
        _as_spans(F.filter("_card", lambda p: _luhn(p["value"])), "card"),
        _as_spans(F.filter("_phone", lambda p: F.length(_digits(p["value"])).between(9, 15)), "phone"))))

    def candidates(column: str, kind: str) -> Column:
        free = F.filter(column, lambda p: ~F.exists("strict", lambda s: (s["start"] < p["end"]) & (p["start"] < s["end"])))
        return F.transform(free, lambda p: F.struct(
            p["start"].alias("start"), p["end"].alias("end"), F.lit(kind).alias("kind"),
            *(f.alias(name) for name, f in zip(FEATURES, _features(p, kind)))))

    return (docs.withColumn("candidates", F.concat(candidates("_secret", "secret"), candidates("_local", "phone")))
            .drop("_email", "_ip", "_card", "_phone", "_secret", "_local"))


class Pattern(NamedTuple):
    """Candidates that look alike to voters and classifier, and how many there are."""
    features: tuple[int, ...]
    count: int


def soft_labels(patterns: list[Pattern], rounds: int = 50) -> list[float]:
    """Probability that each pattern is personal data, from the agreement of its first three votes.

    Each voter has an unknown rate of yes votes on true and on false candidates.  The
    starting rates favour voters over chance, which fixes what "true" means.
    """
    share, hit, false = 0.5, [0.7] * 3, [0.1] * 3
    belief = [0.5] * len(patterns)
    total = sum(p.count for p in patterns)
    for _ in range(rounds):
        for n, p in enumerate(patterns):
            yes, no = share, 1 - share
            for vote, h, f in zip(p.features, hit, false):
                yes *= h if vote else 1 - h
                no *= f if vote else 1 - f
            belief[n] = yes / (yes + no)
        true = sum(p.count * b for p, b in zip(patterns, belief))
        share = (true + 1) / (total + 2)
        for v in range(3):
            # The starting rates stay in as ten pseudo-candidates.
            hit[v] = (7 + sum(p.count * b * p.features[v] for p, b in zip(patterns, belief))) / (10 + true)
            false[v] = (1 + sum(p.count * (1 - b) * p.features[v] for p, b in zip(patterns, belief))) / (
                10 + total - true)
    return belief


def fit_classifier(patterns: list[Pattern], belief: list[float], steps: int = 500) -> list[float]:
    """Logistic weights, the constant last, that reproduce the soft labels from all features."""
    weights = [0.0] * (len(FEATURES) + 1)
    total = sum(p.count for p in patterns)
    for _ in range(steps):
        slope = [0.01 * w for w in weights]
        for p, b in zip(patterns, belief):
            inputs = (*p.features, 1)
            miss = 1 / (1 + math.exp(-sum(w * x for w, x in zip(weights, inputs)))) - b
            slope = [s + miss * x * p.count / total for s, x in zip(slope, inputs)]
        weights = [w - 2.0 * s for w, s in zip(weights, slope)]
    return weights


def fit(docs: DataFrame) -> dict[str, list[float]]:
    """Classifier weights per kind of candidate, learned from all documents without labels.

    Candidates are counted by kind and features first, so at most 2 x 32 rows are collected.
    """
    rows = (locate(docs.select("text")).select(F.explode("candidates").alias("c")).select("c.kind", *(
        f"c.{name}" for name in FEATURES)).groupBy("kind", *FEATURES).count().collect())
    weights = {}
    for kind in VOTERS:
        patterns = sorted(Pattern(tuple(r[f] for f in FEATURES), r["count"]) for r in rows if r["kind"] == kind)
        if patterns:
            weights[kind] = fit_classifier(patterns, soft_labels(patterns))
    return weights


def find_pii(docs: DataFrame, weights: dict[str, list[float]] | None = None) -> DataFrame:
    """docs with ``strict`` and ``spans``: arrays of start, rank, end (exclusive) and kind.

    Positions count code points.  ``spans`` holds the strict spans and the candidates that
    the classifier accepts.  Null and empty texts have no spans (and a null text comes back
    empty); repeated rows are treated alike.  Columns named strict, spans or candidates are replaced.
    """
    weights = fit(docs) if weights is None else weights

    def accepted(c: Column) -> Column:
        verdict = F.lit(False)
        for kind, values in weights.items():
            score = sum((w * c[name] for w, name in zip(values, FEATURES)), F.lit(values[-1]))
            verdict |= (c["kind"] == kind) & (score >= 0)
        return verdict

    ranks = F.create_map(*(F.lit(x) for kind in VOTERS for x in (kind, KINDS.index(kind))))
    added = F.transform(F.filter("candidates", accepted), lambda c: F.struct(
        c["start"].alias("start"), ranks[c["kind"]].alias("rank"), c["end"].alias("end"), c["kind"].alias("kind")))
    return (locate(docs).withColumn("spans", F.array_sort(F.concat(F.col("strict").cast(_SPANS), added.cast(_SPANS))))
            .drop("candidates"))


def mask(spans: str = "spans") -> Column:
    """``text`` with each span replaced by its kind in angle brackets; overlapping spans count once."""
    def step(state: Column, span: Column) -> Column:
        gap = F.substring("text", state["at"] + 1, span["start"] - state["at"])
        return F.when(span["start"] >= state["at"], F.struct(
            F.concat(state["done"], gap, F.lit("<"), F.upper(span["kind"]), F.lit(">")).alias("done"),
            span["end"].alias("at"))).otherwise(F.struct(
                state["done"].alias("done"), F.greatest(state["at"], span["end"]).alias("at")))

    rest = F.aggregate(spans, F.struct(F.lit("").alias("done"), F.lit(0).alias("at")), step, lambda s: F.concat(
        s["done"], F.substring("text", s["at"] + 1, F.length("text"))))
    return F.when(F.size(spans) > 0, rest).otherwise(F.col("text"))


def _joined(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def pii_report(docs: DataFrame) -> DataFrame:
    """One row per document: counts of strict spans by kind, their digest, and all spans as text."""
    def count(kind: str) -> Column:
        return F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return find_pii(docs.select("doc_id", "text")).select(
        "doc_id", *map(count, STRICT_KINDS), F.sha2(_joined("strict"), 256).alias("base_sha256"), _joined("spans").alias("spans"))
