"""Fill-in-the-middle outputs against a plain per-text version. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from starloom.llm import fill_middle

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * i : 8 * i + 8], 16) for i in range(4))
    units = UNIT.findall(text)
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return doc_id, n, "plain", None, None, text, text
    low, high = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    form = "spm" if h4 % 100 < 80 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, n, form, len(prefix), len(middle), output, text


def rows():
    rng = random.Random(1)
    alphabet = ["a", "é", "中", "😀", " ", "  ", "\n", "\t", "<", ">", "P", "<S>", "　", "x y "]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randrange(25))) for _ in range(3000)]
    texts = [None, "", " ", "<P", "<M>", "é" * 40_000 + " b", "word  " * 300_000, *texts]
    return [*enumerate(texts), (7, "same text"), (7, "same text"), (None, "a b c d"), (None, None)]


def test_outputs_equal_a_per_text_version_and_restore_exactly(spark):
    documents = spark.createDataFrame([(i, t, "f", 3) for i, t in rows()], "doc_id long, text string, form string, n int")
    wanted = Counter(expected(i, t) for i, t in rows())
    made = fill_middle.fill_in_middle(documents, restore=True)
    assert Counter(map(tuple, made.collect())) == wanted
    assert {form for _, _, form, *_ in wanted} == set(fill_middle.FORMS)
    restored = fill_middle.restore_documents(made.drop("restored").repartition(3))
    assert Counter(map(tuple, restored.collect())) == Counter((i, t or "") for i, t in rows())


def test_no_documents_give_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    made = fill_middle.fill_in_middle(none, restore=True)
    assert made.count() == 0 and fill_middle.restore_documents(made).count() == 0
