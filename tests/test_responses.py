"""Response scoring on small made-up logit deliveries, against direct Python."""

from __future__ import annotations

import math

from tallyfold.functions.columns import expected_answer
from tallyfold.plans import responses as rs

LOGIT_SCHEMA = "response_id long, step int, token string, logit float, chosen boolean"
RESPONSE_SCHEMA = "response_id long, response string"


def test_step_probabilities_merge_tokens_and_handle_minus_infinity(spark):
    rows = [
        (1, 0, "a", 2.0, True),
        (1, 0, "b", 1.0, False),
        (1, 0, "a", 0.5, False),
        (1, 0, "c", float("-inf"), False),
    ]
    got = {r["token"]: r["prob"] for r in rs.step_probabilities(spark.createDataFrame(rows, LOGIT_SCHEMA), 0.7).collect()}
    z = [math.exp(2.0 / 0.7), math.exp(1.0 / 0.7), math.exp(0.5 / 0.7)]
    total = sum(z)
    assert abs(got["a"] - (z[0] + z[2]) / total) < 1e-12
    assert abs(got["b"] - z[1] / total) < 1e-12
    assert got["c"] == 0.0


def test_logit_issues_find_each_problem(spark):
    rows = [
        # 1: clean, spells "hi there" then the end token
        (1, 0, "hi", 1.0, True), (1, 1, " there", 1.0, True), (1, 2, "<eos>", 1.0, True), (1, 2, "x", 0.0, False),
        # 2: step 1 missing, and step 0 has two chosen rows
        (2, 0, "a", 1.0, True), (2, 0, "b", 1.0, True), (2, 2, "c", 1.0, True),
        # 3: text differs from the response
        (3, 0, "yes", 1.0, True),
        # 4: no response row
        (4, 0, "z", 1.0, True),
    ]
    resp = [(1, "hi there"), (2, "ac"), (3, "no"), (5, "orphan")]
    got = {r["response_id"]: r["issues"] for r in rs.logit_issues(spark.createDataFrame(rows, LOGIT_SCHEMA), spark.createDataFrame(resp, RESPONSE_SCHEMA)).collect()}
    assert got == {
        2: ["chosen_count", "step_gap", "text_mismatch"],
        3: ["text_mismatch"],
        4: ["no_response"],
        5: ["no_logits"],
    }


def test_step_without_a_finite_logit_has_null_probabilities(spark):
    low = float("-inf")
    rows = [(1, 0, "a", low, True), (1, 0, "b", low, False), (1, 1, "a", 0.0, True)]
    got = {(r.step, r.token): r.prob for r in rs.step_probabilities(spark.createDataFrame(rows, LOGIT_SCHEMA)).collect()}
    assert got == {(0, "a"): None, (0, "b"): None, (1, "a"): 1.0}


def test_expected_answer_cases(spark):
    cases = {
        "####42": "42",
        "work\n#### 42  ": "42",
        "#### 1,200": "1200",
        "## 5": None,
        "#### 3 then ### 7": "7",
        "####   ": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "answer string")
    got = {r["answer"]: r["v"] for r in df.select("answer", expected_answer("answer").alias("v")).collect()}
    assert got == {**cases, None: None}
