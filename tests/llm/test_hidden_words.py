"""Insults kept apart by any separators or cut into parts.  The insults are made up."""

from __future__ import annotations

import random

import pytest

pytest.importorskip("pdforge.llm")

from pdforge.llm import toxicity

WORDS = [f"{a}{b}{c}" for a in "bdgklmnprst" for b in "aeiou" for c in ("", "n", "r", "st")]


@pytest.fixture(scope="module")
def score(spark):
    rng = random.Random(21)
    sentence = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    docs = [(k, sentence(40) + (" blorgface " if k % 4 == 0 else " ") + sentence(5)) for k in range(200)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(200)], "doc_id long, toxic int")
    return toxicity.fit_toxicity(table, labels).scorer()


@pytest.mark.parametrize("hidden", [
    "b  l  o  r  g  f  a  c  e", "b\nl\no\nr\ng\nf\na\nc\ne", "b.l-o r_g*f a.c e", "blorg face", "bl orgface", "b lorgfac e", "blo-rg-face",
    "b l o r g f @ c e", "b l 0 r g  f 4 c 3", "|3lorgface", "|3 l o r g f a c e", "BLORG\nFACE!", "a b  l  o  r  g  f  a  c  e", "b loorg faace",
])
def test_separators_are_optional(score, hidden):
    assert score(f"ban {hidden} den") >= 0.5


@pytest.mark.parametrize("clean", ["ban blorg den face", "blorg " + "." * 9 + " face", "zblorg face", "blorg faces", "bl org", "ban den\nbar gor"])
def test_other_texts_are_left_alone(score, clean):
    assert score(clean) < 0.5
