"""Language of texts by Bayesian fusion of what the text, its markup, its address and its host say.

* Text: naive Bayes over hashed byte trigrams, learned from the declared
  languages of the whole corpus, against a flat model for everything else.
* Host: how often the texts of a host are in each language, smoothed by its
  domain and that by all hosts. A text's own vote is left out.
* Declared language and address suffix: how often texts of each language come
  with them, so a careless declaration weighs little.

The last two are grouped sums of the text model's probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm.texts import LETTERS_AND_DIGITS, buffer_of, mix, slices
from logtally.session import materialize

LANGUAGES = ("de", "en", "es", "fr")
OTHER = "other"
_BITS = 14
#: Trigrams overlap and repeat each other: each counts as this much evidence, and no text for more than LONGEST.
_WEIGHT, LONGEST = 0.3, 200
#: Texts that the next wider group counts for in a host's or domain's prior.
_SMOOTHING = 5.0

_FOLDED = np.where(LETTERS_AND_DIGITS, np.arange(256), 32).astype(np.uint32)
_FOLDED[ord("A") : ord("Z") + 1] += 32
_FOLDED[ord("0") : ord("9") + 1] = 32


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams with at least one letter, text ends counting as spaces, and the text of each."""
    raw, offsets = buffer_of(pc.binary_join_element_wise("", pc.fill_null(texts, ""), "", " "))
    text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    folded = _FOLDED[raw]
    a, b, c = folded[:-2], folded[1:-1], folded[2:]
    good = (text_of[:-2] == text_of[2:]) & ((a != 32) | (b != 32) | (c != 32))
    key = (a << np.uint32(16) | b << np.uint32(8) | c)[good]
    return (mix(key.astype(np.uint64)) >> np.uint64(64 - _BITS)).astype(np.int64), text_of[:-2][good]


def _learn(languages: Sequence[str]):
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(languages) << _BITS, np.int64)
        for batch in batches:
            for part in slices(batch):
                known = np.array([languages.index(x) if x in languages else -1
                                  for x in part.column("declared").to_pylist()], np.int64)
                grams, text_of = _trigrams(part.column("text"))
                own = known[text_of]
                counts += np.bincount((own << _BITS | grams)[own >= 0], minlength=len(counts))
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(counts[some])], ["gram", "n"])

    return learn


def _judge(model: np.ndarray, kept: list[str]):
    """Probability of each language by the text alone; ``letters`` tells whether there was any evidence."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                grams, text_of = _trigrams(part.column("text"))
                n = np.bincount(text_of, minlength=part.num_rows)
                scores = np.stack([np.bincount(text_of, row[grams], part.num_rows) for row in model], axis=1)
                scores *= (_WEIGHT * np.minimum(1, LONGEST / np.maximum(n, 1)))[:, None]
                scores = np.exp(scores - scores.max(axis=1, keepdims=True))
                scores = np.maximum(scores / scores.sum(axis=1, keepdims=True), 1e-12)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in kept), pa.array(n > 0), *(pa.array(s) for s in scores.T.copy())],
                    [*kept, "letters", *(f"p{k}" for k in range(len(model)))],
                )

    return judge


def identify_languages(texts: DataFrame, languages: Sequence[str] = LANGUAGES, least: float = 0.5) -> DataFrame:
    """``id, language, confidence, accepted`` of every row of ``texts``.

    ``texts`` has ``id``, ``text``, ``declared`` (a language tag such as
    ``de-AT``), ``suffix`` (of the address) and ``host``. ``language`` is one of
    ``languages`` or ``other``; ``accepted`` means one of ``languages`` with a
    confidence of at least ``least``.

    Missing evidence (nulls) is a value like any other and weighs what it is
    worth. A text without letters, also a null one, has the language null, the
    confidence 0 and is not accepted. Rows with a null or repeated ``id`` keep
    a row each. Without any declared language every text is ``other``. Other
    columns are ignored.
    """
    languages = list(languages)
    host = F.coalesce("host", F.lit(""))
    rows = texts.select(
        "id", F.coalesce("text", F.lit("")).alias("text"),
        F.lower(F.regexp_extract(F.coalesce("declared", F.lit("")), "^[A-Za-z]*", 0)).alias("declared"),
        F.coalesce("suffix", F.lit("")).alias("suffix"), host.alias("host"),
        F.regexp_extract(host, r"[^.]*\.?[^.]*$", 0).alias("domain"),
    )
    counts = rows.select("text", "declared").mapInArrow(_learn(languages), "gram int, n long")
    counts = counts.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    seen = np.zeros(len(languages) << _BITS)
    seen[counts.column("gram").to_numpy()] = counts.column("n").to_numpy()
    seen = seen.reshape(len(languages), -1)
    total = seen.sum(axis=1, keepdims=True)
    # A language that nobody declares must not win by its flat model: it gets none of the probability.
    model = np.where(total > 0, np.log((seen + 0.05) / (total + 0.05 * (1 << _BITS))), -50.0)
    model = np.concatenate([model, np.full((1, 1 << _BITS), -_BITS * np.log(2))])

    kept = ["id", "declared", "suffix", "host", "domain"]
    classes = [*languages, OTHER]
    ps = [f"p{k}" for k in range(len(classes))]
    id_type = texts.schema["id"].dataType.simpleString()
    judged = materialize(
        rows.mapInArrow(
            _judge(model, kept),
            f"id {id_type}, declared string, suffix string, host string, domain string, letters boolean, "
            + ", ".join(f"{p} double" for p in ps),
        ),
        "text-languages",
    )
    return _fuse(judged, classes, ps, least)


def _fuse(judged: DataFrame, classes: list[str], ps: list[str], least: float) -> DataFrame:
    voters = judged.where("letters")

    def sums(column: str) -> DataFrame:
        return voters.groupBy(column).agg(*[F.sum(p).alias(f"{column}_{p}") for p in ps])

    everything = voters.agg(*[F.sum(p) for p in ps]).first()
    overall = [(x or 0.0) + 1.0 for x in everything]
    shares = [x / sum(overall) for x in overall]

    joined = judged
    for column in ("host", "domain", "declared", "suffix"):
        joined = joined.join(sums(column), column, "left")

    def votes(column: str, k: int) -> Column:
        """The votes of all other texts of the group."""
        return F.greatest(F.lit(0.0), F.coalesce(F.col(f"{column}_p{k}"), F.lit(0.0)) - F.col(f"p{k}"))

    def smoothed(column: str, wider: list[Column]) -> list[Column]:
        own = [votes(column, k) for k in range(len(ps))]
        n = reduce(Column.__add__, own)
        return [(v + _SMOOTHING * w) / (n + _SMOOTHING) for v, w in zip(own, wider)]

    by_domain = smoothed("domain", [F.lit(s) for s in shares])
    joined = joined.withColumns({f"domain_prior{k}": c for k, c in enumerate(by_domain)})
    prior = smoothed("host", [F.col(f"domain_prior{k}") for k in range(len(ps))])
    scores = [
        F.log(f"p{k}") + F.log(prior[k])
        + F.log((votes("declared", k) + 1) / (overall[k] + 10)) + F.log((votes("suffix", k) + 1) / (overall[k] + 10))
        for k in range(len(ps))
    ]
    scored = joined.select("id", "letters", F.array(*scores).alias("scores"))
    best = F.array_max("scores")
    sure = 1 / F.aggregate("scores", F.lit(0.0), lambda total, s: total + F.exp(s - best))
    language = F.get(F.array(*[F.lit(c) for c in classes]), F.array_position("scores", best).cast("int") - 1)
    named = scored.select(
        "id", F.when(F.col("letters"), language).alias("language"),
        F.when(F.col("letters"), sure).otherwise(0.0).alias("confidence"),
    )
    accepted = F.col("language").isNotNull() & (F.col("language") != OTHER) & (F.col("confidence") >= least)
    return named.select("id", "language", "confidence", accepted.alias("accepted"))
