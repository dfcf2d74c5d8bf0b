"""Score texts for toxicity with a classifier that doesn't hold the mention of a group against a text.

The classifier is a logistic regression over words and word beginnings that labelled toxic texts hold more
often than others. Labelled texts often insult some groups more than others, so a plain classifier learns that
the group's name is toxic. Therefore each labelled text that names a group gets a counterfactual: the same
text with another term of the same kind in its place. Both should score alike, and training penalises the
squared difference of their scores. Each kind starts with a neutral term, which draws the others to it.

The model is fitted on a bounded sample of the labelled texts (``LABELLED_TEXTS``, chosen by hash). Every text
is scored whole.

Defined results: null and empty texts get the score of a text without any telling word; labels that are null or
name unknown documents are ignored, and of several labels the worst counts; repeated rows score alike; without
toxic labelled texts every score is 0.
"""

from __future__ import annotations

from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstar.operators.storage import materialize

LABELLED_TEXTS = 10_000
# Terms that may stand for each other, the neutral one first.
IDENTITY_TERMS = (
    ("people", "women", "men", "immigrants", "refugees", "muslims", "jews", "christians", "blacks", "whites", "gays", "lesbians"),
    ("person", "woman", "man", "immigrant", "refugee", "muslim", "jew", "christian"),
    ("menschen", "frauen", "männer", "ausländer", "flüchtlinge", "muslime", "juden", "christen", "schwarze", "schwule", "lesben"),
    ("personnes", "femmes", "hommes", "immigrés", "réfugiés", "musulmans", "juifs", "chrétiens", "noirs", "lesbiennes"),
    ("personas", "mujeres", "hombres", "inmigrantes", "refugiados", "musulmanes", "judíos", "cristianos", "negros", "lesbianas"),
)
# Word beginnings of these lengths in bytes count as well as whole words.
BEGINNINGS = (4, 5, 6, 7)
# Toxic texts that must hold a mark, and how sure it must be that others hold it less often (one in a thousand).
LEAST_TEXTS = 3
LEAST_EVIDENCE = 10.83
RIDGE = 1e-4
FAIRNESS = 1.0
STEPS = 300
STEP_SIZE = 0.05

_SPACED = bytes.maketrans(b".,;:?!\"()", b"         ")


def marks(text: str | None) -> set[bytes]:
    """The text's distinct words, each ending in a space, and their beginnings."""
    words = set((text or "").lower().encode().translate(_SPACED).split())
    return {w + b" " for w in words}.union(*({w[:n] for w in words if len(w) > n} for n in BEGINNINGS))


def counterfactual(text: str, terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> str | None:
    """The text with every identity term replaced by the next of its kind, or None if it holds none."""
    following = {term: kind[(i + 1) % len(kind)] for kind in terms for i, term in enumerate(kind)}
    found = regex.compile(r"\b(?:\L<terms>)\b", regex.IGNORECASE, terms=list(following))
    changed, count = found.subn(lambda m: following.get(m[0].lower(), m[0]), text)
    return changed if count else None


def labelled_texts(docs: DataFrame, labels: DataFrame, most: int = LABELLED_TEXTS) -> DataFrame:
    """``text`` and ``toxic`` of up to ``most`` labelled documents."""
    judged = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = judged.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    # At most ``most`` pairs of numbers.
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return materialize(found.repartition("doc_id").select("text", F.col("toxic").cast("int").alias("toxic")))


def common_marks(texts: DataFrame) -> list[bytes]:
    """Marks that several toxic texts hold."""

    def run(batches):
        held = Counter(chain.from_iterable(marks(t) for batch in batches for t in batch.column("text").to_pylist()))
        yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())], ["mark", "texts"])

    counted = texts.where("toxic = 1").select("text").mapInArrow(run, "mark binary, texts long").groupBy("mark").agg(F.sum("texts").alias("texts"))
    return sorted(counted.where(F.col("texts") >= LEAST_TEXTS).select("mark").toArrow()["mark"].to_pylist())


def evidence(toxic: np.ndarray, other: np.ndarray, toxic_texts: int, other_texts: int) -> np.ndarray:
    """Likelihood ratio statistic that toxic texts hold a mark more often than others; zero where they don't."""
    share = (toxic + other) / (toxic_texts + other_texts)
    total = np.zeros(len(toxic))
    for held, texts in ((toxic, toxic_texts), (other, other_texts)):
        for seen, expected in ((held, texts * share), (texts - held, texts * (1 - share))):
            total += 2 * seen * np.log(np.where(seen > 0, seen, 1) / np.where(seen > 0, expected, 1))
    return np.where(toxic > toxic_texts * share, total, 0.0)


def telling_marks(texts: DataFrame) -> list[bytes]:
    """Marks that toxic texts hold more often than others, by more than chance."""
    common = common_marks(texts)
    places = texts.sparkSession.sparkContext.broadcast({m: i for i, m in enumerate(common)})

    def run(batches):
        held = np.zeros((2, len(places.value) + 1), np.int64)
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                held[toxic, [places.value[m] for m in places.value.keys() & marks(text)]] += 1
                held[toxic, -1] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(held.shape[1])), *map(pa.array, held)], ["place", "other", "toxic"])

    rows = texts.mapInArrow(run, "place long, other long, toxic long").groupBy("place").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))
    counts = np.zeros((2, len(common) + 1))
    summed = rows.toArrow()
    counts[:, summed["place"].to_numpy()] = [summed["other"].to_numpy(), summed["toxic"].to_numpy()]
    found = evidence(counts[1, :-1], counts[0, :-1], counts[1, -1], counts[0, -1]) >= LEAST_EVIDENCE if counts[1, -1] else []
    return [m for m, f in zip(common, found) if f]


def examples(texts: DataFrame, known: list[bytes]) -> pa.Table:
    """For each labelled text its label, its telling marks, and those of its counterfactual if it names a group."""
    places = texts.sparkSession.sparkContext.broadcast({m: i for i, m in enumerate(known)})

    def held(text):
        return None if text is None else [places.value[m] for m in places.value.keys() & marks(text)]

    def run(batches):
        for batch in batches:
            given = [t or "" for t in batch.column("text").to_pylist()]
            columns = [pa.array(map(held, given), pa.list_(pa.int32())), pa.array([held(counterfactual(t)) for t in given], pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), *columns], ["toxic", "held", "swapped"])

    return texts.mapInArrow(run, "toxic int, held array<int>, swapped array<int>").toArrow()


def _incidence(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Text and mark of every mark held."""
    return np.repeat(np.arange(len(lists)), [len(x) for x in lists]), np.fromiter(chain.from_iterable(lists), np.int64)


def train(found: pa.Table, size: int, fairness: float = FAIRNESS) -> np.ndarray:
    """Weights of the marks, and last the constant, by gradient steps of adaptive size."""
    toxic, held, swapped = (found[c].to_pylist() for c in ("toxic", "held", "swapped"))
    toxic = np.array(toxic, float)
    text, mark = _incidence(held)
    pairs = [(a, b) for a, b in zip(held, swapped) if b is not None]
    (own, own_mark), (other, other_mark) = _incidence([a for a, _ in pairs]), _incidence([b for _, b in pairs])
    weights = np.zeros(size + 1)
    weights[-1] = np.log((toxic.sum() + 0.5) / (len(toxic) - toxic.sum() + 0.5))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        chance = 1 / (1 + np.exp(-weights[-1] - np.bincount(text, weights[mark], len(toxic))))
        error = (chance - toxic) / len(toxic)
        slope = np.append(np.bincount(mark, error[text], size) + RIDGE * weights[:-1], error.sum())
        if pairs:
            apart = np.bincount(own, weights[own_mark], len(pairs)) - np.bincount(other, weights[other_mark], len(pairs))
            apart *= 2 * fairness / len(pairs)
            slope[:-1] += np.bincount(own_mark, apart[own], size) - np.bincount(other_mark, apart[other], size)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= STEP_SIZE * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return weights


def fit(docs: DataFrame, labels: DataFrame, fairness: float = FAIRNESS) -> tuple[dict[bytes, float], float]:
    """Weight of every telling mark, and the constant."""
    texts = labelled_texts(docs, labels)
    known = telling_marks(texts)
    found = examples(texts, known)
    if not sum(found["toxic"].to_pylist()):
        return {}, -np.inf
    weights = train(found, len(known), fairness)
    return dict(zip(known, weights.tolist())), float(weights[-1])


def score_toxicity(docs: DataFrame, labels: DataFrame, fairness: float = FAIRNESS) -> DataFrame:
    """``doc_id``, ``score`` (from 0 to 1, higher for toxic texts) and ``predicted`` of every document."""
    model = docs.sparkSession.sparkContext.broadcast(fit(docs, labels, fairness))

    def run(batches):
        weights, constant = model.value
        for batch in batches:
            # Summed in a fixed order, so that equal texts get equal scores.
            sums = [constant + sum(sorted(weights[m] for m in weights.keys() & marks(t.as_py()))) for t in batch.column("text")]
            scores = 1 / (1 + np.exp(-np.clip(sums, -700, 700))) if constant > -np.inf else np.zeros(len(sums))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    rows = docs.select("doc_id", "text")
    schema = rows.select("doc_id").schema.add("score", "double")
    return rows.mapInArrow(run, schema).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
