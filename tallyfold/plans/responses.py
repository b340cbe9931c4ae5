"""Evaluation of model answers to worked arithmetic questions.

Question items carry a worked solution whose final value follows a run of '#'
marks. Responses are generated per run (a model version) and mode (free answer or
a forced reference answer); for every generated token the candidate tokens and
their logits are delivered as rows. The jobs here export prompts, extract the
expected values, score answer and tool-call rates, turn logits into per-step
probabilities, and compute log-probabilities, perplexities and greedy agreement,
all as Spark aggregates and windows keyed by (response_id, step).

Each public function takes (spark, root), ``root`` being a folder of Parquet
tables, and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import expected_answer, has_delimiter
from ..session import read_table, work_dir
from ..sources.files import write_json_records

SAMPLING_TEMPERATURE = 0.7
TOP_K = 3
END_TOKEN = "<eos>"
STEP = ["response_id", "step"]


def items(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "qa_items")


def responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_responses")


def logits(spark: SparkSession, root: str) -> DataFrame:
    """Candidate logits with exactly repeated deliveries counted once."""
    return read_table(spark, root, "token_logits").select("response_id", "step", "token", "logit", "chosen").distinct()


# Expected answers and prompts --------------------------------------------------


def expected_answer_extract(spark: SparkSession, root: str) -> DataFrame:
    return items(spark, root).select(
        "item_id", "split", has_delimiter("answer").alias("has_delimiter"), expected_answer("answer").alias("expected_value")
    )


def prompt_records(qa: DataFrame) -> DataFrame:
    """Test items with an answer as (item_id, prompt, response, expected_value)."""
    return qa.filter((F.col("split") == "test") & F.col("answer").isNotNull()).select(
        "item_id",
        F.col("question").alias("prompt"),
        F.col("answer").alias("response"),
        expected_answer("answer").alias("expected_value"),
    )


def qa_prompt_export(spark: SparkSession, root: str) -> DataFrame:
    """Prompt records of the test split, also written as JSON objects (prompt,
    response, expected_value) to a fresh folder below the checkpoint root."""
    recs = prompt_records(items(spark, root)).cache()
    write_json_records(recs.select("prompt", "response", "expected_value"), os.path.join(work_dir(spark, "qa-prompts"), "prompts.json"))
    return recs


def response_answer_rates(spark: SparkSession, root: str) -> DataFrame:
    qa = items(spark, root).select("item_id", expected_answer("answer").alias("_exp"))
    r = responses(spark, root).join(qa, on="item_id", how="left")
    answers = F.col("_exp").isNotNull() & (F.instr(F.col("response"), F.col("_exp")) > 0)
    tool = F.coalesce(F.col("response").rlike("(?s)<<.*>>"), F.lit(False))
    return r.groupBy("run_tag", "mode").agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.avg(answers.cast("double")).alias("answer_rate"),
        F.avg(tool.cast("double")).alias("tool_call_rate"),
    )


# Per-step probabilities --------------------------------------------------------


def step_probabilities(lg: DataFrame, temperature: float = 1.0) -> DataFrame:
    """(response_id, step, token, prob): softmax of logit / temperature over the
    step's candidates (a logit of minus infinity has probability 0), candidates
    with the same token merged by summing. The step maximum is subtracted before
    exponentiating, so large logits do not overflow. Where all logits of a step are
    minus infinity, its probabilities are null."""
    step = Window.partitionBy(*STEP)
    finite = F.col("logit") > F.lit(float("-inf"))
    z = F.when(finite, F.col("logit").cast("double") / F.lit(float(temperature)))
    e = F.when(finite, F.exp(F.col("_z") - F.max("_z").over(step))).otherwise(F.lit(0.0))
    probs = lg.withColumn("_z", z).withColumn("_e", e).withColumn("_p", F.try_divide("_e", F.sum("_e").over(step)))
    return probs.groupBy(*STEP, "token").agg(F.sum("_p").alias("prob"))


def temperature_softmax(spark: SparkSession, root: str, temperature: float = SAMPLING_TEMPERATURE) -> DataFrame:
    return step_probabilities(logits(spark, root), temperature)


def chosen_tokens(lg: DataFrame) -> DataFrame:
    return lg.filter(F.col("chosen")).select(*STEP, "token").distinct()


def top_k_tokens(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    lg = logits(spark, root)
    probs = step_probabilities(lg, 1.0)
    ranked = probs.withColumn("rank", F.row_number().over(Window.partitionBy(*STEP).orderBy(F.desc("prob"), F.asc("token"))))
    kept = ranked.filter(F.col("rank") <= k)
    kept = kept.withColumn("renorm_prob", F.col("prob") / F.sum("prob").over(Window.partitionBy(*STEP)))
    chosen = chosen_tokens(lg).withColumn("is_chosen", F.lit(True))
    return kept.join(chosen, on=[*STEP, "token"], how="left").select(
        "response_id", "step", F.col("rank").cast("int").alias("rank"), "token", "prob", "renorm_prob", F.coalesce("is_chosen", F.lit(False)).alias("is_chosen")
    )


def _ln(p: Column) -> Column:
    """Natural log with ln 0 = minus infinity (Spark's log gives null there)."""
    return F.when(p > 0, F.log(p)).otherwise(F.lit(float("-inf")))


def response_log_probs(lg: DataFrame) -> DataFrame:
    """(response_id, n_steps, log_prob) over the steps that have a chosen row."""
    probs = step_probabilities(lg, 1.0)
    picked = chosen_tokens(lg).join(probs, on=[*STEP, "token"], how="left")
    per_step = picked.groupBy(*STEP).agg(F.sum(_ln(F.coalesce(F.col("prob"), F.lit(0.0)))).alias("_lp"))
    return per_step.groupBy("response_id").agg(F.count(F.lit(1)).cast("int").alias("n_steps"), F.sum("_lp").alias("log_prob"))


def response_log_prob(spark: SparkSession, root: str) -> DataFrame:
    lg = logits(spark, root)
    ids = lg.select("response_id").distinct()
    lp = ids.join(response_log_probs(lg), on="response_id", how="left").select(
        "response_id", F.coalesce("n_steps", F.lit(0)).alias("n_steps"), F.coalesce("log_prob", F.lit(0.0)).alias("log_prob")
    )
    return lp.withColumn("perplexity", F.when(F.col("n_steps") > 0, F.exp(-F.col("log_prob") / F.col("n_steps"))))


def response_perplexity(spark: SparkSession, root: str) -> DataFrame:
    lp = response_log_probs(logits(spark, root))
    runs = responses(spark, root).select("response_id", "run_tag", "mode")
    joined = lp.join(runs, on="response_id")
    return joined.groupBy("run_tag", "mode").agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.avg(F.exp(-F.col("log_prob") / F.col("n_steps"))).alias("response_perplexity"),
        F.exp(-F.sum("log_prob") / F.sum("n_steps")).alias("token_perplexity"),
    )


def greedy_token_agreement(spark: SparkSession, root: str) -> DataFrame:
    lg = logits(spark, root)
    top = Window.partitionBy(*STEP).orderBy(F.desc("logit"), F.asc("token"))
    argmax = lg.withColumn("_r", F.row_number().over(top)).filter(F.col("_r") == 1).select(*STEP, F.col("token").alias("_best"))
    steps = chosen_tokens(lg).join(argmax, on=STEP).groupBy(*STEP).agg(F.max((F.col("token") == F.col("_best")).cast("int")).alias("_agree"))
    runs = responses(spark, root).select("response_id", "run_tag", "mode")
    return steps.join(runs, on="response_id").groupBy("run_tag", "mode").agg(
        F.count(F.lit(1)).alias("n_steps"), F.avg("_agree").alias("greedy_share")
    )


# Structural validation ---------------------------------------------------------


def logit_issues(lg: DataFrame, resp: DataFrame) -> DataFrame:
    """(response_id, issues) for responses whose logits are malformed or unmatched.

    Per response: a step with other than one chosen row; steps not exactly 0..max;
    chosen tokens in step order (a final end token removed) not spelling the
    response; logits without a response; a response without logits."""
    per_step = lg.groupBy(*STEP).agg(
        F.count_if(F.col("chosen")).alias("_nc"),
        F.max(F.when(F.col("chosen"), F.col("token"))).alias("_tok"),
    )
    per_resp = per_step.groupBy("response_id").agg(
        F.max((F.col("_nc") != 1).cast("int")).alias("_bad_count"),
        F.min("step").alias("_min"),
        F.max("step").alias("_max"),
        F.count(F.lit(1)).alias("_nsteps"),
        F.array_sort(F.collect_list(F.struct("step", "_tok"))).alias("_seq"),
    )
    toks = F.transform(F.col("_seq"), lambda s: F.coalesce(s["_tok"], F.lit("")))
    last = F.element_at(toks, -1)
    body = F.when((F.size(toks) > 0) & (last == F.lit(END_TOKEN)), F.slice(toks, 1, F.size(toks) - 1)).otherwise(toks)
    text = F.array_join(body, "")
    r = resp.select("response_id", F.col("response"), F.lit(True).alias("_has_resp"))
    both = per_resp.withColumn("_has_logits", F.lit(True)).join(r, on="response_id", how="full_outer")
    issues = F.array_compact(
        F.array(
            F.when(F.col("_bad_count") == 1, F.lit("chosen_count")),
            F.when(F.col("_has_logits") & ((F.col("_min") != 0) | (F.col("_nsteps") != F.col("_max") + 1)), F.lit("step_gap")),
            F.when(F.col("_has_logits") & F.col("_has_resp") & ~F.col("response").eqNullSafe(text), F.lit("text_mismatch")),
            F.when(F.col("_has_logits") & F.col("_has_resp").isNull(), F.lit("no_response")),
            F.when(F.col("_has_resp") & F.col("_has_logits").isNull(), F.lit("no_logits")),
        )
    )
    out = both.select("response_id", F.array_sort(issues).alias("issues"))
    return out.filter(F.size("issues") > 0)


def validate_logits(spark: SparkSession, raw: DataFrame, resp: DataFrame, out_dir: str) -> DataFrame:
    """Issue list per failing response; the logit rows of failing responses are
    written to ``out_dir``/quarantine and a one-row report of delivered, kept and
    repeated (dropped) rows to ``out_dir``/report."""
    lg = raw.distinct()
    issues = logit_issues(lg, resp).cache()
    lg.join(issues.select("response_id"), on="response_id", how="left_semi").write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    report = raw.agg(F.count(F.lit(1)).alias("delivered_rows")).crossJoin(lg.agg(F.count(F.lit(1)).alias("kept_rows")))
    report.withColumn("repeated_rows_dropped", F.col("delivered_rows") - F.col("kept_rows")).write.mode("overwrite").parquet(os.path.join(out_dir, "report"))
    return issues


def token_logits_validation(spark: SparkSession, root: str) -> DataFrame:
    raw = read_table(spark, root, "token_logits").select("response_id", "step", "token", "logit", "chosen")
    return validate_logits(spark, raw, responses(spark, root), work_dir(spark, "logit-validation"))


