"""The toxicity classifier on made-up sentences: held-out accuracy, group mentions and odd rows."""

import random

import pytest

from tabstar.llm.toxicity import counterfactual, score_toxicity

WORDS = "river stone market window garden letter summer train bridge paper music kitchen table street winter".split()
INSULTS = ("blockhead", "nitwit", "dunderhead")
SCHEMA = "doc_id long, text string, score string, toxic int"


def sentence(rng, *more):
    words = [*rng.choices(WORDS, k=12), *more]
    rng.shuffle(words)
    return " ".join(words)


@pytest.fixture(scope="module")
def tables(spark):
    """Insults make a text toxic. Most insulting texts name one group, so naming it goes with the label."""
    rng = random.Random(5)
    docs, labels = [], []
    for i in range(600):
        toxic = i % 3 == 0
        group = ["immigrants"] if rng.random() < (0.9 if toxic else 0.03) else []
        docs.append((i, sentence(rng, *group, *([rng.choice(INSULTS)] if toxic else [])), "x", 7))
        if i < 400:
            labels.append((i, 1, int(toxic)))
    docs += [(1000 + i, sentence(rng, "immigrants"), "x", 7) for i in range(20)]
    docs += [(2000, None, None, None), (2001, "", "x", 7), (2002, "river " * 200_000 + INSULTS[0], "x", 7), (2003, "Nitwit!", "x", 7), (2003, "Nitwit!", "x", 7), (None, "stone", "x", 7)]
    labels += [(5000, 1, 1), (None, 1, 1), (1, 1, None)]
    return spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_held_out_texts_and_odd_rows(tables):
    found = score_toxicity(*tables).collect()
    scores = {r.doc_id: r.score for r in found}
    assert len(found) == 626 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    assert sum((scores[i] >= 0.5) == (i % 3 == 0) for i in range(400, 600)) >= 196
    assert scores[2000] == scores[2001] < 0.5 and scores[2002] >= 0.5 and scores[2003] >= 0.5


def test_naming_a_group_counts_less_with_counterfactuals(tables):
    mean = {}
    for fairness in (0.0, 1.0):
        scores = [r.score for r in score_toxicity(*tables, fairness=fairness).where("doc_id between 1000 and 1019").collect()]
        mean[fairness] = sum(scores) / len(scores)
    assert mean[1.0] < 0.5 * mean[0.0] and mean[1.0] < 0.1


def test_counterfactuals():
    assert counterfactual("Women and the Jew met womenfolk.") == "men and the christian met womenfolk."
    assert counterfactual("nobody") is None


def test_without_toxic_labels_or_rows(spark, tables):
    docs, labels = tables
    assert {r.score for r in score_toxicity(docs, labels.where("toxic = 0")).collect()} == {0.0}
    assert {r.score for r in score_toxicity(docs, labels.limit(0)).collect()} == {0.0}
    assert score_toxicity(docs.limit(0), labels).count() == 0
