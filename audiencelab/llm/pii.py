"""Personal data in texts: fixed patterns, and more spans by weak supervision.

E-mail addresses, IP addresses, card and phone numbers of exact form are found
by rule. Looser candidates, such as numbers without a country code or check
digit, are judged by labelers that may be wrong: one looks at the form, one at
a list of known prefixes and endings, one at the words before the span, one at
the check digit. Each votes for, against or not at all. Expectation
maximisation over all candidates of the corpus estimates how reliable each
labeler is and how likely each pattern of votes means personal data; a
logistic classifier trained on that decides which candidates become spans.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("email", "ip", "card", "phone")
SPANS = T.ArrayType(
    T.StructType(
        [
            T.StructField("kind", T.StringType()),
            T.StructField("start", T.LongType()),
            T.StructField("end", T.LongType()),
            T.StructField("by_rule", T.BooleanType()),
        ]
    )
)

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match can only start where a run of digits does, so the others are not tried.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

_LOOSE_NUMBER = re.compile(r"\(?[0-9](?:[\x20()./-]{0,2}[0-9]){6,18}(?![0-9])")
_LOOSE_EMAIL = re.compile(r"\b[\w.+-]{1,64}\x20?[(\[]at[)\]]\x20?[\w-]{1,64}(?:\x20?(?:\.|[(\[]dot[)\]])\x20?\w{2,24}){1,4}", re.I)
_PHONE_FORM = re.compile(r"\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}|[0-9]{3}-[0-9]{4}|0[0-9]{2,4}[\x20/-][0-9]{5,8}")
_CARD_FORM = re.compile(r"[0-9]{14,16}|[0-9]{4}([\x20-])[0-9]{4}\1[0-9]{4}\1[0-9]{4}")
#: First digits of the large card issuers, toll-free and common dialling prefixes, and frequent top-level domains.
CARD_PREFIXES = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
PHONE_PREFIXES = ("800", "888", "877", "555", "0", "1")
MAIL_ENDINGS = ("com", "org", "net", "edu", "de", "fr", "es", "uk", "info")
_FOR = re.compile(r"\b(?:call|phone|tel|telefon|téléphone|teléfono|mobile|fax|card|visa|mastercard|karte|carte|tarjeta|mail|contact|reach)\b", re.I)
_AGAINST = re.compile(r"\b(?:isbn|issn|order|invoice|version|id|ref|no|nr|page|year|total)\b", re.I)
CONTEXT_CHARS = 40


def passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def rule_spans(text: str) -> list[tuple[int, int, str]]:
    """Spans of exact form as (start, end, kind), by start and then by kind as in ``KINDS``."""
    found = []
    if "@" in text:
        end = 0
        for domain in _DOMAIN.finditer(text):
            start = domain.start()
            while start > end and text[start - 1] in _LOCAL:
                start -= 1
            if start < domain.start():
                end = domain.end()
                found.append((start, end, "email"))
    for match in _CARD.finditer(text):
        digits = match.group().replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((*match.span(), "card"))
    for match in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in match.group().split(".")):
            found.append((*match.span(), "ip"))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 10 <= sum(c.isdigit() for c in match.group()) <= 15:
                found.append((*match.span(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def candidates(text: str, taken: list[tuple[int, int, str]]) -> Iterator[tuple[int, int, str, tuple[int, ...]]]:
    """Looser spans apart from the ``taken`` ones, each with the votes of the four labelers."""
    for pattern in (_LOOSE_NUMBER, _LOOSE_EMAIL) if "at" in text else (_LOOSE_NUMBER,):
        for match in pattern.finditer(text):
            start, end = match.span()
            if any(start < e and s < end for s, e, _ in taken):
                continue
            span, before = match.group(), text[max(0, start - CONTEXT_CHARS) : start]
            digits = "".join(c for c in span if c in "0123456789")
            context = 1 if _FOR.search(before) else -1 if _AGAINST.search(before) else 0
            if pattern is _LOOSE_EMAIL:
                yield start, end, "email", (1, 1 if span.lower().endswith(MAIL_ENDINGS) else 0, context, 0)
            elif len(digits) >= 14:
                form = 1 if _CARD_FORM.fullmatch(span) else -1
                yield start, end, "card", (form, 1 if digits.startswith(CARD_PREFIXES) else -1, context, 1 if passes_luhn(digits) else -1)
            else:
                form = 1 if _PHONE_FORM.fullmatch(span) else -1
                yield start, end, "phone", (form, 1 if digits.startswith(PHONE_PREFIXES) else 0, context, 0)


@dataclass(frozen=True)
class SpanModel:
    """Which patterns of votes mean personal data; patterns that were never seen do not."""

    accepted: frozenset[tuple[str, tuple[int, ...]]]
    reliability: tuple[float, ...]

    @classmethod
    def fit(cls, counts: dict[tuple[str, tuple[int, ...]], int], rounds: int = 50) -> "SpanModel":
        if not counts:
            return cls(frozenset(), ())
        keys = sorted(counts)
        votes, weight = np.array([v for _, v in keys]), np.array([counts[k] for k in keys], float)
        belief = 1 / (1 + np.exp(-votes.sum(1).astype(float)))
        for _ in range(rounds):
            prior = (belief @ weight + 1) / (weight.sum() + 2)
            odds = np.full(len(keys), np.log(prior / (1 - prior)))
            right = []
            for column in votes.T:
                agrees = np.where(column > 0, belief, 1 - belief) * weight * (column != 0)
                # Labelers are taken to be right more often than not, which also tells the two classes apart.
                right.append(float(np.clip((agrees.sum() + 7) / ((weight * (column != 0)).sum() + 10), 0.55, 0.99)))
                odds += column * np.log(right[-1] / (1 - right[-1]))
            belief = 1 / (1 + np.exp(-odds))
        kinds = np.array([[kind == k for k in KINDS] for kind, _ in keys], float)
        inputs = np.hstack([votes > 0, votes < 0, kinds]).astype(float)
        accepted = _logistic(inputs, belief, weight) >= 0.5
        return cls(frozenset(k for k, yes in zip(keys, accepted) if yes), tuple(right))


def _logistic(inputs: np.ndarray, target: np.ndarray, weight: np.ndarray, steps: int = 500) -> np.ndarray:
    """Fitted probabilities of a logistic regression on soft labels."""
    inputs, weight = np.hstack([inputs, np.ones((len(inputs), 1))]), np.sqrt(weight) / np.sqrt(weight).sum()
    factors = np.zeros(inputs.shape[1])
    for _ in range(steps):
        factors += 4 * (inputs.T @ (weight * (target - 1 / (1 + np.exp(-inputs @ factors)))) - 1e-4 * factors)
    return 1 / (1 + np.exp(-inputs @ factors))


def fit_spans(docs: DataFrame, text_col: str = "text") -> SpanModel:
    """Learn from the votes on all candidates. Only the counts of the few hundred vote patterns reach the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                if text:
                    seen.update((kind, votes) for _, _, kind, votes in candidates(text, rule_spans(text)))
        keys = list(seen)
        yield pa.RecordBatch.from_pydict(
            {
                "kind": pa.array([k for k, _ in keys], pa.string()),
                "votes": pa.array([list(v) for _, v in keys], pa.list_(pa.int32())),
                "n": pa.array([seen[k] for k in keys], pa.int64()),
            }
        )

    counts = docs.select(text_col).mapInArrow(count, "kind string, votes array<int>, n long").groupBy("kind", "votes").agg(F.sum("n").alias("n"))
    return SpanModel.fit({(r.kind, tuple(r.votes)): r.n for r in counts.collect()})


def find_personal_data(docs: DataFrame, model: SpanModel, text_col: str = "text", out: str = "spans") -> DataFrame:
    """``docs`` with the array column ``out`` of spans, by start and then by kind.

    Positions count code points from 0, ends are exclusive. ``by_rule`` tells
    spans of exact form from those that the model adds. A column of that name
    is replaced. NULL and empty texts have no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(SPANS)
    def run(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            exact = rule_spans(text) if text else []
            spans = [(s, e, k, True) for s, e, k in exact]
            if text:
                spans += [(s, e, k, False) for s, e, k, votes in candidates(text, exact) if (k, votes) in shared.value.accepted]
            spans.sort(key=lambda x: (x[0], KINDS.index(x[2]), x[1]))
            rows.append([{"kind": k, "start": s, "end": e, "by_rule": r} for s, e, k, r in spans])
        kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_rule", pa.bool_())])
        return pa.array(rows, pa.list_(kind))

    return docs.withColumn(out, run.asNondeterministic()(text_col))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
