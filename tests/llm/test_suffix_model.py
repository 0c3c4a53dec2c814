"""The suffix tree against a plain version with dictionaries. All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from starloom.llm import suffix_model

WORDS = "ba ke lo mi nu pa re so ti zu été Ab".split()


def tokens(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), "<end>"]


class PlainTree:
    """The same states and distributions, looked up by the longest fitting context."""

    def __init__(self, texts):
        self.words = Counter(w for t in texts for w in tokens(t))
        self.size = self.words.total() + len(self.words) + 1
        followers = {1: defaultdict(Counter), 2: defaultdict(Counter)}
        for text in texts:
            stream = ["<start>", *tokens(text)]
            for i in range(1, len(stream)):
                for order in (1, 2):
                    if i >= order:
                        followers[order][tuple(stream[i - order : i])][stream[i]] += 1
        self.states = {}
        for order in (1, 2):
            for context, after in followers[order].items():
                entries = {w: n for w, n in after.items() if n >= suffix_model.LEAST_TIMES}
                total = after.total()
                if not entries or order == 2 and (total < suffix_model.LEAST_CONTEXT or context[1:] not in self.states):
                    continue
                state = (entries, total, total - sum(entries.values()) + suffix_model.SPARE)
                gain = sum(n * (math.log10(self.after(state, context, w)) - math.log10(self.probability(context[1:], w))) for w, n in entries.items())
                gain += (total - sum(entries.values())) * math.log10(state[2] / (total + suffix_model.SPARE))
                if gain > suffix_model.ENTRY_COST * (1 + len(entries)):
                    self.states[context] = state

    def after(self, state, context, word):
        entries, total, spare = state
        return (entries.get(word, 0) + spare * self.probability(context[1:], word)) / (total + suffix_model.SPARE)

    def probability(self, context, word):
        while context and context not in self.states:
            context = context[1:]
        return self.after(self.states[context], context, word) if context else (self.words[word] + 1) / self.size

    def score(self, text):
        stream = ["<start>", *tokens(text)]
        return sum(math.log10(self.probability(tuple(stream[max(0, i - 2) : i]), stream[i])) for i in range(1, len(stream)))


def texts(rng, number):
    follow = {(a, b): rng.choice(WORDS) for a in WORDS for b in WORDS}
    for _ in range(number):
        words = [rng.choice(WORDS), rng.choice(WORDS)]
        for _ in range(rng.randrange(50)):
            other = rng.choice(WORDS) + rng.choice(["", "", "x", str(rng.randrange(300))])
            words.append(follow.get((words[-2], words[-1]), other) if rng.random() < 0.6 else other)
        yield rng.choice([" ", "\n", " \t"]).join(words)


@pytest.mark.parametrize("held", [1 << 20, 10])
def test_scores_equal_a_plain_tree(spark, monkeypatch, held):
    monkeypatch.setattr(suffix_model, "HELD_WEIGHTS", held)
    monkeypatch.setattr(suffix_model, "WIDE_SHARE", 0.05)
    rng = random.Random(4)
    training = [*texts(rng, 300), None, "", "ba " * 20_000, *["ke lo mi"] * 50]
    scored = [*enumerate(texts(rng, 60)), (100, None), (100, ""), (None, "ba ke unheard"), (7, "ba"), (7, "ba"), (8, "ke lo " * 9_000)]
    schema = "doc_id long, text string, row long, key string"
    model = suffix_model.learn(spark.createDataFrame([(1, t, 1, "k") for t in training], schema))
    tree = PlainTree(training)
    assert {len(c) for c in tree.states} == {1, 2} and (model.tokens, model.vocabulary) == (tree.words.total(), len(tree.words))
    found = suffix_model.score_documents(spark.createDataFrame([(i, t, 1, "k") for i, t in scored], schema), model).collect()
    wanted = []
    for i, text in scored:
        words = tokens(text)
        base = sum(math.log10((tree.words[w] + 1) / tree.size) for w in words)
        wanted.append((str(i), len(words), sum(w in tree.words for w in words), base, tree.score(text)))
    assert len(found) == len(wanted)
    for a, b in zip(sorted((str(r[0]), *r[1:]) for r in found), sorted(wanted), strict=True):
        assert a[:3] == b[:3] and a[3:] == pytest.approx(b[3:], rel=1e-9)
    some = random.Random(1).sample(sorted(tree.states), 5)
    for context in some:
        unknown = tree.probability(context, "never seen")
        assert math.isclose(sum(tree.probability(context, w) for w in tree.words) + unknown, 1)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    model = suffix_model.learn(none)
    assert suffix_model.score_documents(none, model).collect() == []
    assert [tuple(r) for r in suffix_model.score_documents(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), model).collect()] == [(1, 3, 0, 0.0, 0.0)]
