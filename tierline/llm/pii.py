"""Personal data: fixed formats, plus spans that weakly supervised labelers agree on.

Spans that follow one of the fixed formats (e-mail, IPv4 address, payment card, phone) are
always reported. Looser candidates (local phone numbers, long codes that may be
credentials) get votes from three labelers: one looks at the span's format, one compares
it with lists of known prefixes, one reads the words before it. Expectation-maximisation
estimates how reliable each labeler is without any labelled data, and its posteriors train
a logistic span classifier, which decides about the candidates.

All work on texts is done by Spark's own functions. Only one count per combination of
votes and traits, at most 2 to the power of their number, reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import product
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Marks the borders of matches while positions are read off. Texts that hold it get another
# control character in its place, so lengths stay as they are.
MARK, OTHER = "\x01", "\x02"

# Each format as a linear-time pattern: runs are taken whole, and a match starts at the
# start of a run or where the match before it ended.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
LOCAL_PHONE = r"(?<![0-9A-Za-z(+.-])(?<!\+[0-9]{1,3}[\x20.-]?)\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9A-Za-z]|[.-][0-9A-Za-z])"
# Codes are unbroken, except that Slack tokens and Google keys go on over hyphens, and JSON
# web tokens also over dots.
CODE = (r"(?<![A-Za-z0-9_.@%+-])(?:eyJ[A-Za-z0-9_]*+(?:[.-]++[A-Za-z0-9_]++)*+"
        r"|(?:xox[bp]|AIza)[A-Za-z0-9_]*+(?:-++[A-Za-z0-9_]++)*+|[A-Za-z0-9_]{12,}+)(?![A-Za-z0-9_.@%+-]*@)")

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "local_phone", "credential")

# Openings of access keys and tokens of common services.
KEY_PREFIXES = ("AKIA", "ASIA", "ghp_", "gho_", "sk_live_", "sk_test_", "xoxb", "xoxp", "AIza", "eyJ")
# Words before a value that announce it.
CREDENTIAL_WORDS = "password|passwd|pwd|token|secret|api[_ -]?key|access[_ -]?key|credential"
PHONE_WORDS = "phone|tel|telephone|mobile|cell|call|fax|telefon|téléphone|teléfono"
# First digits that no area code has.
NO_AREA = "^\\(?[01]"

#: Characters before a candidate that the context labeler reads.
CONTEXT = 24
#: Items, or characters of text, that are handled as one block while long lists and texts are put together.
BLOCK = 128
FEATURES = ("by_format", "by_list", "by_context", "mixed", "long")
VOTES = 3


def _bound(value: Column, use) -> Column:
    """``use(value)``, with the value computed once however often it is used, also inside lambdas."""
    return F.transform(F.array(value), use)[0]


def _positions(items: Column, after) -> Column:
    """The position before each item and, last, the one after all; ``after(position, item)`` leads on from 0.

    A fold copies what it has gathered at every step. It therefore first gathers one position
    per block of items, then those within each block, so that long lists stay cheap.
    """
    def last(found: Column) -> Column:
        return F.element_at(found, -1)

    def in_blocks(blocks: Column) -> Column:
        starts = F.aggregate(blocks, F.array(F.lit(0)), lambda found, block: F.array_append(
            found, F.aggregate(block, last(found), after)))
        return F.flatten(F.zip_with(blocks, starts, lambda block, start: F.coalesce(F.slice(F.aggregate(
            block, F.array(start), lambda found, item: F.array_append(found, after(last(found), item))),
            1, F.size(block)), F.array(start))))

    firsts = F.filter(F.sequence(F.lit(0), F.size(items), F.lit(BLOCK)), lambda at: at < F.size(items))
    return _bound(F.transform(firsts, lambda at: F.slice(items, at + 1, BLOCK)), in_blocks)


def _matches(text: Column, pattern: str, valid) -> Column:
    """Array of (start, end, value, before) of the matches of ``pattern`` for which ``valid(value)`` holds."""
    marked = F.regexp_replace(F.translate(text, MARK, OTHER), F.lit(pattern), F.lit(f"{MARK}$0{MARK}"))

    def spans(parts: Column, at: Column) -> Column:
        every = F.transform(parts, lambda part, i: F.struct(
            F.get(at, i).alias("start"), F.get(at, i + 1).alias("end"), part.alias("value"),
            F.right(F.get(parts, i - 1), F.lit(CONTEXT)).alias("before")))
        # Marks stand on both sides of a match, so every second part is one.
        return F.filter(every, lambda span, i: (i % 2 == 1) & valid(span["value"]))

    return _bound(F.split(marked, MARK, -1), lambda parts: _bound(
        _positions(parts, lambda at, part: at + F.length(part)), lambda at: spans(parts, at)))


def _where(condition: Column, found: Column) -> Column:
    """The matches of a text that can have any, else none; null texts have none."""
    return F.when(condition, found).otherwise(
        F.expr("CAST(array() AS array<struct<start:int,end:int,value:string,before:string>>)"))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _small_parts(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda part: F.regexp_like(part, F.lit("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")))


def _luhn(value: Column) -> Column:
    """13 to 19 digits whose Luhn sum, doubling every second digit from the right, ends in 0."""
    digits = F.reverse(_digits(value))
    doubled = F.transform(F.split(digits, ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    total = F.aggregate(doubled, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0)))
    return F.length(digits).between(13, 19) & (total % 10 == 0)


def candidates(text: Column) -> Column:
    """A struct with one array of matches per kind; fixed formats are final, the others candidates."""
    def any_match(value: Column) -> Column:
        return F.lit(True)

    found = {
        "email": _where(F.contains(text, F.lit("@")), _matches(text, EMAIL, any_match)),
        "ip": _where(text.rlike(r"[0-9]\.[0-9]++\.[0-9]"), _matches(text, IP, _small_parts)),
        "card": _where(text.rlike(r"[0-9](?:[\x20-]?[0-9]){12}"), _matches(text, CARD, _luhn)),
        "phone": _where(F.contains(text, F.lit("+")), _matches(
            text, PHONE, lambda value: F.length(_digits(value)).between(9, 15))),
        "local_phone": _where(text.rlike(r"[0-9]{3}[\x20.-][0-9]{4}"), _matches(text, LOCAL_PHONE, any_match)),
        "credential": _where(text.rlike(r"[A-Za-z0-9_.-]{12}"), _matches(
            text, CODE, lambda value: (F.length(value) >= 12) & value.rlike("[0-9]") & value.rlike("[A-Za-z]"))),
    }
    return F.struct(*[column.alias(kind) for kind, column in found.items()])


def _features(kind: str, span: Column) -> list[Column]:
    """Votes of the three labelers, then two traits that only the classifier sees."""
    value, before = span["value"], span["before"]
    if kind == "credential":
        return [value.rlike("^(?:[0-9a-f]{16,}|[A-Z0-9]{16,})$"),
                reduce(Column.__or__, [value.startswith(prefix) for prefix in KEY_PREFIXES]),
                before.rlike(f"(?i)(?:{CREDENTIAL_WORDS})[\"']?\\s*(?:[=:]|is)?\\s*[\"']?$"),
                F.length(F.regexp_replace(value, "[^0-9]", "")) >= 4, F.length(value) >= 20]
    return [value.rlike(r"^(?:\([0-9]{3}\) |[0-9]{3}[.-])[0-9]{3}[.-]"), ~value.rlike(NO_AREA),
            before.rlike(f"(?i)\\b(?:{PHONE_WORDS})\\b[^0-9]{{0,12}}$"), value.startswith("("), F.lit(False)]


@dataclass(frozen=True)
class SpanClassifier:
    """Per kind, the bias and the weight of each feature; spans above 0 are personal data."""

    weights: dict[str, tuple[float, ...]]

    def accepts(self, kind: str, span: Column) -> Column:
        bias, *weights = self.weights[kind]
        terms = [F.when(feature, F.lit(w)).otherwise(F.lit(0.0)) for feature, w in zip(_features(kind, span), weights)]
        return reduce(Column.__add__, terms, F.lit(bias)) > 0


def _posteriors(counts: dict[tuple, int], rounds: int = 50) -> dict[tuple, float]:
    """Probability that spans with these votes are personal data, by expectation-maximisation.

    Labelers are taken as independent given the truth. At the start a vote is right in
    eight of ten cases, which also fixes which of the two classes is which.
    """
    prior, hit, false = 0.5, [0.8] * VOTES, [0.2] * VOTES
    chance = {}
    for _ in range(rounds):
        for votes in counts:
            yes, no = prior, 1 - prior
            for vote, h, f in zip(votes, hit, false):
                yes, no = yes * (h if vote else 1 - h), no * (f if vote else 1 - f)
            chance[votes] = yes / (yes + no)
        total = sum(counts.values())
        good = sum(n * chance[v] for v, n in counts.items())
        prior = (good + 1) / (total + 2)
        for i in range(VOTES):
            voted = sum(n * chance[v] for v, n in counts.items() if v[i])
            all_voted = sum(n for v, n in counts.items() if v[i])
            hit[i] = (voted + 0.8) / (good + 1)
            false[i] = (all_voted - voted + 0.2) / (total - good + 1)
    return chance


def _logistic(rows: list[tuple[tuple, int, float]], rounds: int = 2000, rate: float = 2.0) -> tuple[float, ...]:
    """Weights of a logistic regression on (features, count, target probability)."""
    total = sum(n for _, n, _ in rows) or 1
    weights = [log(0.25)] + [0.0] * len(FEATURES)
    for _ in range(rounds if rows else 0):
        slope = [1e-3 * w for w in weights]
        for features, n, target in rows:
            z = weights[0] + sum(w for w, x in zip(weights[1:], features) if x)
            miss = (1 / (1 + exp(-max(-30.0, min(30.0, z)))) - target) * n / total
            for i, x in enumerate((True, *features)):
                slope[i] += miss if x else 0.0
        weights = [w - rate * s for w, s in zip(weights, slope)]
    return tuple(weights)


def fit_span_classifier(docs: DataFrame, text_column: str = "text") -> SpanClassifier:
    """Learn from all candidates of all documents; without candidates nothing is accepted."""
    kinds = KINDS[len(BASE_KINDS):]
    found = docs.select(candidates(F.col(text_column)).alias("found"))

    def rated(kind: str) -> Column:
        return F.transform(f"found.{kind}", lambda span: F.struct(
            F.lit(kind).alias("kind"), F.array(*_features(kind, span)).alias("features")))

    counted = found.select(F.explode(F.concat(*map(rated, kinds))).alias("span")).groupBy("span.kind", "span.features").count()
    rows = [(r["kind"], tuple(r["features"]), r["count"]) for r in counted.collect()]
    weights = {}
    for kind in kinds:
        own = [(features, n) for k, features, n in rows if k == kind]
        by_votes = {votes: sum(n for f, n in own if f[:VOTES] == votes) for votes in product((True, False), repeat=VOTES)}
        chance = _posteriors({votes: n for votes, n in by_votes.items() if n})
        weights[kind] = _logistic(sorted((f, n, chance[f[:VOTES]]) for f, n in own))
    return SpanClassifier(weights)


def find_personal_data(docs: DataFrame, classifier: SpanClassifier, text_column: str = "text") -> DataFrame:
    """Every row of ``docs`` with an array column ``personal`` of (kind, start, end), by kind
    and then start, in code points with the end exclusive. Null and empty texts have none.

    Spans of different kinds may overlap. A column ``personal`` that ``docs`` already has is
    replaced.
    """
    rows = docs.select(F.struct("*").alias("row")).withColumn("found", candidates(F.col("row")[text_column]))

    def accepted(kind: str) -> Column:
        own = F.col(f"found.{kind}")
        if kind not in BASE_KINDS:
            own = F.filter(own, lambda span: classifier.accepts(kind, span))
        return F.transform(own, lambda span: F.struct(
            F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end")))

    kept = [F.col("row")[c].alias(c) for c in docs.columns if c != "personal"]
    return rows.select(*kept, F.concat(*map(accepted, KINDS)).alias("personal"))


def _without(text: Column, personal: Column) -> Column:
    """``text`` with its spans replaced by their kinds. The text between spans is cut from short
    blocks, since cutting from the whole text counts its characters from the start each time."""
    def cut(blocks: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / BLOCK).cast("int")
        around = F.slice(blocks, first + 1, F.ceil(end / BLOCK).cast("int") - first)
        return F.when(end > start, F.substring(F.array_join(around, ""), start % BLOCK + 1, end - start)).otherwise("")

    def join(blocks: Column, spans: Column, at: Column) -> Column:
        # A span that starts before the end of an earlier one adds nothing.
        pieces = F.transform(spans, lambda span, i: F.when(span["start"] >= F.get(at, i), F.concat(
            cut(blocks, F.get(at, i), span["start"]), F.lit("<"), F.upper(span["kind"]), F.lit(">"))).otherwise(""))
        return F.concat(F.array_join(pieces, ""), cut(blocks, F.element_at(at, -1), F.length(text)))

    ordered = F.array_sort(F.transform(personal, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    return _bound(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0)), lambda blocks: _bound(
        ordered, lambda spans: _bound(_positions(spans, lambda at, span: F.greatest(at, span["end"])),
                                      lambda at: join(blocks, spans, at))))


def redact(docs: DataFrame, classifier: SpanClassifier, text_column: str = "text") -> DataFrame:
    """``docs`` with every span replaced by its kind, such as ``<EMAIL>``; spans that overlap
    are replaced as one. Null texts stay null."""
    rows = docs.select(F.struct("*").alias("row"), F.col(text_column).alias("text"))
    clean = F.when(F.size("personal") > 0, _without(F.col("text"), F.col("personal"))).otherwise(F.col("text"))
    return find_personal_data(rows, classifier).select(
        *[clean.alias(c) if c == text_column else F.col("row")[c].alias(c) for c in docs.columns])
