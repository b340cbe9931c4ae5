"""Term counting on made-up text with odd rows, and keyed snapshot merges."""

from __future__ import annotations

import os
import re
import string
import tempfile
from collections import Counter

from tallyfold.functions.columns import normalize_text
from tallyfold.operators import text


def test_term_counts_match_python(spark):
    docs = [
        (1, "The cat sat on the mat. THE END"),
        (2, ""),
        (3, None),
        (4, "a b cc dd_ee 12 x9"),
        (5, "naïve café — déjà vu"),
    ]
    df = spark.createDataFrame(docs, "article_id int, text string").withColumn("text", normalize_text("text"))
    got = {(r["article_id"], r["term"]): r["n"] for r in text.term_counts(df).collect()}
    want = {}
    punct = str.maketrans({c: " " for c in string.punctuation})
    for i, t in docs:
        for term, n in Counter(re.findall(r"\w{2,}", (t or "").lower().translate(punct))).items():
            want[(i, term)] = n
    assert got == want
