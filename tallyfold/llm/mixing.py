"""Mixing sources to target weights by proportionate fair (Pfair) scheduling.

Each source is cut into blocks of equal text volume. With a weight w, block j of a
source is released at slot floor(j / w) and due by slot ceil((j + 1) / w); the earliest
deadline among the released blocks goes first. At every slot each source has then had
its share to within less than one block.

Weights are whole shares of a cycle of slots, so the schedule of one cycle, a table of
fixed size, places every block of the corpus. No row is dropped or repeated.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfold.session import read_table

#: Stands for documents without a source.
NO_SOURCE = "\0"


def whole_shares(weights: dict[str, float], cycle: int) -> dict[str, int]:
    """Weights as whole numbers of slots that add up to ``cycle``, at least one each."""
    total = sum(weights.values())
    exact = {s: max(w / total * cycle, 1e-9) for s, w in weights.items()}
    shares = {s: max(1, math.floor(x)) for s, x in exact.items()}
    while (rest := cycle - sum(shares.values())) != 0:
        step = 1 if rest > 0 else -1
        able = [s for s in shares if step > 0 or shares[s] > 1]
        shares[max(able, key=lambda s: (step * (exact[s] - shares[s]), s))] += step
    return shares


def cycle_schedule(shares: dict[str, int]) -> dict[str, list[int]]:
    """Slots of each source's blocks in one cycle, earliest deadline first."""
    cycle = sum(shares.values())
    slots: dict[str, list[int]] = {s: [] for s in shares}
    for slot in range(cycle):
        ready = [(-(-(len(slots[s]) + 1) * cycle // n), s) for s, n in shares.items() if len(slots[s]) < n and len(slots[s]) * cycle // n <= slot]
        slots[min(ready)[1]].append(slot)
    return slots


def tempered_weights(volumes: dict[str, int], power: float = 0.5) -> dict[str, float]:
    """Target weights that flatten the natural ones: text volume to a power below 1."""
    return {s: max(v, 1) ** power for s, v in volumes.items()}


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, block_bytes: int = 1 << 16, cycle: int = 1000, bucket_rows: int = 2000) -> DataFrame:
    """``docs`` with ``block``, ``slot``, ``place`` and ``on_target``; columns of these
    names are replaced. Reading by (slot, place) gives the mixture.

    ``weights`` are relative shares of text volume by source (default:
    ``tempered_weights``); a source that they lack is an error, as are more sources than
    ``cycle`` slots. ``on_target`` holds up to the slot at which the first source runs
    out; from there on the others go on at their own pace. Within a source, rows are in
    the order of a hash of their id and text. Rows without a source form a source of their
    own, and null and empty texts take no room in their block."""
    docs = docs.drop("block", "slot", "place", "on_target")
    source = F.coalesce(F.col("source"), F.lit(NO_SOURCE))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    totals = docs.groupBy(source.alias("s")).agg(F.sum(size).alias("bytes"), F.count("*").alias("rows")).limit(cycle + 1).collect()
    if len(totals) > cycle:
        raise ValueError(f"more than {cycle} sources; raise cycle")
    volumes = {r.s: r.bytes for r in totals}
    weights = weights or tempered_weights(volumes)
    if missing := volumes.keys() - weights.keys():
        raise ValueError(f"no weight for sources {sorted(missing)[:5]}")
    plan = cycle_schedule(whole_shares({s: weights[s] for s in volumes}, cycle)) if volumes else {}

    def slot_of(s: str, block: int) -> int:
        return block // len(plan[s]) * cycle + plan[s][block % len(plan[s])]

    end = min((slot_of(s, max(v - 1, 0) // block_bytes) + 1 for s, v in volumes.items()), default=0)
    buckets = max([r.rows for r in totals], default=0) // bucket_rows + 1
    order = F.xxhash64("doc_id", "text")
    marked = docs.select("*", source.alias("_source"), size.alias("_size"), order.alias("_order")).withColumn("_bucket", F.pmod("_order", F.lit(buckets)))
    sums = docs.select(source.alias("_source"), size.alias("_size"), F.pmod(order, F.lit(buckets)).alias("_bucket")).groupBy("_source", "_bucket").agg(F.sum("_size").alias("_bytes"))
    earlier = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_source", "_bucket", F.coalesce(F.sum("_bytes").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_source", "_bucket").orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    placed = marked.withColumn("_before", F.coalesce(F.sum("_size").over(within), F.lit(0))).join(offsets, ["_source", "_bucket"])
    placed = placed.withColumn("place", F.col("_offset") + F.col("_before")).withColumn("block", F.floor(F.col("place") / block_bytes))
    slot = _scheduled(plan, cycle) if plan else F.lit(0).cast("long")
    return placed.withColumn("slot", slot).select(*docs.columns, "block", "slot", "place", (F.col("slot") < end).alias("on_target"))


def _scheduled(plan: dict[str, list[int]], cycle: int) -> Column:
    """Slot of a row's block: whole cycles, then the place in the schedule of one."""
    table = F.create_map(*[x for s, slots in plan.items() for x in (F.lit(s), F.array(*map(F.lit, slots)))])
    own = F.element_at(table, F.col("_source"))
    length = F.size(own)
    return F.floor(F.col("block") / length) * cycle + F.get(own, (F.col("block") % length).cast("int"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document in the mixture of all sources."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).drop("text")
