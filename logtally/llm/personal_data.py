"""Find personal data in texts: exact patterns, and spans that weak labelers agree on.

E-mail addresses, IP addresses, card numbers and phone numbers of a fixed shape
are always reported. Other long numbers and random-looking keys are candidates.
Labelers built from patterns, word lists and context vote on each candidate or
abstain. Expectation-maximisation over the vote patterns of the whole corpus
estimates how reliable each labeler is and how likely each candidate is
private; on these probabilities a logistic classifier over the spans' shapes is
trained, which has the last word.

The corpus is read once. Votes and shapes are small codes, so the statistics
are counts of codes: a bounded table, whatever the size of the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm.texts import slices
from logtally.session import materialize

#: Kinds in the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone", "number", "secret")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never starts inside a run of digits, so the look-behind only saves time.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"\(?[0-9](?:[ ()-]{0,2}[0-9]){8,18}(?![0-9])")
_KEY = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+")
_DIGIT = re.compile("[0-9]")

#: Words before a span that speak for and against private data.
PRIVATE_WORDS = frozenset(
    "token password passwd secret key apikey api_key card account iban phone tel mobile fax ssn passport".split()
)
PUBLIC_WORDS = frozenset("version v page isbn issn doi commit rev chapter section figure table".split())
LABELERS = 4


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def exact_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, stop)`` of all data of a fixed shape, sorted."""
    found = []
    done = at = 0
    while (at := text.find("@", at)) >= 0:
        start = done + len(text[done:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, 0, domain.end()))
        at = done = domain.end() if domain else at + 1
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
                found.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
        for m in _PHONE.finditer(text):
            if 9 <= len(_DIGIT.findall(m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def _votes(text: str, start: int, stop: int, kind: int) -> list[int]:
    """What each labeler says: 2 private, 0 public, 1 nothing."""
    span, before = text[start:stop], text[max(0, start - 24) : start]
    digits = len(_DIGIT.findall(span))
    words = set(re.findall(r"[a-z_]+", before.lower())[-2:])
    if kind == 4:
        pattern = 2 if digits in (16, 15) or "-" in span and digits in (9, 10, 11) else 1
    else:
        pattern = 2 if re.fullmatch(r"[0-9a-fA-F]+", span) and digits else 0 if not digits else 1
    gazetteer = 2 if words & PRIVATE_WORDS else 0 if words & PUBLIC_WORDS else 1
    around = text[start - 1 : start] + text[stop : stop + 1]
    context = 0 if re.search(r"[./\\\w]\Z|\A[./\\\w]", around.strip()) else 2 if re.search("[\"'=:]", around) else 1
    variety = 2 if len(set(span)) >= min(7, digits) and digits * 5 >= len(span) else 0 if len(set(span)) <= 4 else 1
    return [pattern, gazetteer, context, variety]


def _shape(text: str, start: int, stop: int, kind: int) -> list[int]:
    """Length, share of digits, variety, separators and quotes of a span, in a few steps each."""
    span = text[start:stop]
    digits = len(_DIGIT.findall(span))
    return [
        min(7, len(span) // 6), 4 * digits // len(span), min(4, len(set(span)) // 3),
        int(bool(re.search("[ ()-]", span))), int(text[start - 1 : start] in ("'", '"')), kind - 4,
    ]


#: Steps of each part of a code: known or not, votes, shape.
_BASES = (2, *[3] * LABELERS, 8, 5, 5, 2, 2, 2)


def _code(parts: list[int]) -> int:
    value = 0
    for part, base in zip(parts, _BASES):
        value = value * base + part
    return value


def _parts(codes: np.ndarray) -> np.ndarray:
    columns = []
    for base in reversed(_BASES):
        columns.append(codes % base)
        codes = codes // base
    return np.stack(columns[::-1], axis=1)


def _candidates(text: str, exact: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int, int]]:
    """``(start, kind, stop, code)`` of possible private data; card numbers come as known examples."""
    for start, kind, stop in exact:
        if kind == 2:
            yield start, kind, stop, _code([1, *_votes(text, start, stop, 4), *_shape(text, start, stop, 4)])
    taken = [(start, stop) for start, _, stop in exact]
    for kind, pattern in ((4, _NUMBER), (5, _KEY)):
        for m in pattern.finditer(text):
            start, stop = m.span()
            span = m[0]
            if kind == 5 and (not _DIGIT.search(span) or re.fullmatch("[0-9_-]+", span)):
                continue
            if not any(start < b and a < stop for a, b in taken):
                taken.append((start, stop))
                yield start, kind, stop, _code([0, *_votes(text, start, stop, kind), *_shape(text, start, stop, kind)])


_SPAN = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("stop", pa.int32()), ("code", pa.int64())])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            rows = []
            for text in part.column("text").to_pylist():
                exact = exact_spans(text)
                more = list(_candidates(text, exact)) if _DIGIT.search(text) else []
                codes = {(s, k): c for s, k, _, c in more}
                spans = [(s, k, e, codes.get((s, k), -1)) for s, k, e in exact] + [x for x in more if x[1] > 3]
                rows.append([dict(zip(("start", "kind", "stop", "code"), x)) for x in sorted(spans)])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(rows, pa.list_(_SPAN))], ["doc_id", "spans"]
            )


def reliabilities(votes: np.ndarray, known: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple:
    """Probability that each vote pattern is private, and P(vote | private or not) of each labeler.

    ``votes`` holds 0, 1 or 2 for each pattern and labeler; ``known`` marks
    patterns that are private for sure.
    """
    private = np.where(known, 1.0, np.clip(0.5 + (votes - 1).sum(axis=1) / (2 * votes.shape[1]), 0.05, 0.95))
    tables = np.zeros((2, votes.shape[1], 3))
    for _ in range(rounds):
        share = (private @ counts + 1) / (counts.sum() + 2)
        evidence = np.stack([np.full(len(votes), np.log(1 - share)), np.full(len(votes), np.log(share))])
        for truth, weight in enumerate(((1 - private) * counts, private * counts)):
            for k in range(votes.shape[1]):
                # A prior of a few votes in each labeler's favour keeps the two classes from swapping.
                prior = np.array([0.5, 2.0, 3.5]) if truth else np.array([3.5, 2.0, 0.5])
                seen = np.bincount(votes[:, k], weight, 3) + prior
                tables[truth, k] = seen / seen.sum()
                evidence[truth] += np.log(tables[truth, k][votes[:, k]])
        private = np.where(known, 1.0, 1 / (1 + np.exp(np.clip(evidence[0] - evidence[1], -50, 50))))
    return private, tables


def private_codes(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The codes that a classifier of span shapes, trained on the labelers' consensus, calls private."""
    parts = _parts(codes)
    known, votes, shape = parts[:, 0] == 1, parts[:, 1 : 1 + LABELERS], parts[:, 1 + LABELERS :]
    private, _ = reliabilities(votes, known, counts)
    bases = _BASES[1 + LABELERS :]
    # Each shape step and each vote is an input of its own.
    columns = [np.eye(b)[shape[:, k]] for k, b in enumerate(bases)] + [np.eye(3)[votes[:, k]] for k in range(LABELERS)]
    x = np.concatenate([*columns, np.ones((len(codes), 1))], axis=1)
    weights, share = np.zeros(x.shape[1]), counts / counts.sum()
    for _ in range(500):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        weights -= 2.0 * (x.T @ (share * (p - private)) + 1e-4 * weights)
    return codes[(x @ weights > 0) & ~known]


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id, spans`` of every row of ``documents``.

    ``spans`` is a list of ``start, kind, stop`` in code points, ``stop``
    exclusive, ordered by start and then as in ``KINDS``. ``kind`` is a
    position in ``KINDS``; the first four kinds have a fixed shape, the others
    are what the classifier accepts.

    A null or empty text has no spans. Rows with a null or repeated ``doc_id``
    keep a row each. Without candidates nothing is trained. Other columns are
    ignored.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = materialize(
        texts.mapInArrow(
            _scan, f"doc_id {id_type}, spans array<struct<start: int, kind: int, stop: int, code: long>>"
        ),
        "personal-data",
    )
    codes = (
        found.select(F.explode("spans.code").alias("code")).where(F.col("code") >= 0)
        .groupBy("code").count().orderBy("code").toArrow()
    )
    private = np.zeros(0, np.int64)
    if codes.num_rows:
        private = private_codes(codes.column("code").to_numpy(), codes.column("count").to_numpy().astype(float))
    accepted = F.array(*[F.lit(c) for c in private.tolist()]).cast("array<long>")

    def keep(span: Column) -> Column:
        return (span["kind"] < 4) | F.array_contains(accepted, span["code"])

    def bare(span: Column) -> Column:
        return F.struct(span["start"].alias("start"), span["kind"].alias("kind"), span["stop"].alias("stop"))

    return found.select("doc_id", F.transform(F.filter("spans", keep), bare).alias("spans"))
