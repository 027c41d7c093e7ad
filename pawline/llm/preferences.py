"""Preference pairs of conversations as one prompt and two masked completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LAST = (1 << 63) - 1


def formatted_pairs(turns: DataFrame, pair_col: str = "pair_id", template: tuple[str, str] = ("<|{role}|>\n", "<|end|>\n"),
                    trained_role: str = "assistant") -> DataFrame:
    """Chosen and rejected conversations of each pair, their common start rendered once.

    `turns` has the pair, `chosen` (true or false), `turn`, `role` and `text`.
    Returns one row per rendered turn, so that no conversation has to fit into one
    row: the pair, `part` (prompt, chosen or rejected), `turn`, `role`, `text`, and
    `trained_from`, the character from which the text counts for the loss, null
    if it does not. The prompt is the longest run of turns, from the first, that
    both conversations have; only turns of `trained_role` after it are trained.

    Repeated rows count once. Turns without a number come last; null roles and
    texts are empty. A pair whose sides are equal, or that lacks one side, has
    no turns in common to compare further: it gives only a prompt, or only one completion.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = (turns.groupBy(F.col(pair_col).alias("pair"), F.coalesce(F.col("turn").cast("long"), F.lit(LAST)).alias("turn"),
                          role.alias("role"), text.alias("text"))
            .agg(F.max(F.coalesce("chosen", F.lit(False))).alias("in_chosen"),
                 F.max(~F.coalesce("chosen", F.lit(False))).alias("in_rejected")))
    both = F.col("in_chosen") & F.col("in_rejected")
    parting = rows.groupBy(F.col("pair").alias("of")).agg(F.min(F.when(~both, F.col("turn"))).alias("parts_at"))
    parts = F.when(F.col("parts_at").isNull() | (F.col("turn") < F.col("parts_at")), F.array(F.lit("prompt"))).otherwise(
        F.array_compact(F.array(F.when(F.col("in_chosen"), F.lit("chosen")), F.when(F.col("in_rejected"), F.lit("rejected")))))
    head = _filled(template[0])
    trained = (F.col("part") != "prompt") & (F.col("role") == trained_role)
    return (rows.join(parting, F.col("pair").eqNullSafe(F.col("of"))).withColumn("part", F.explode(parts))
            .select(F.col("pair").alias(pair_col), "part", F.when(F.col("turn") < LAST, F.col("turn")).alias("turn"), "role",
                    F.concat(head, "text", _filled(template[1])).alias("text"),
                    F.when(trained, F.length(head)).alias("trained_from")))


def _filled(template: str) -> Column:
    before, _, after = template.partition("{role}")
    return F.concat(F.lit(before), "role", F.lit(after)) if "{role}" in template else F.lit(template)


def parted_pairs(pairs: DataFrame, pair_col: str = "pair_id") -> DataFrame:
    """Pairs of whole conversations as `prompt`, the turns both share, and two continuations.

    `chosen` and `rejected` hold turns as (role, content). `parts_at` is the first
    position where they differ; both must go on there with an answer of the
    assistant. Pairs that do not, such as equal ones and those with different
    questions, are left out, and so are those that lack a side, a turn, a role or a
    content. Rows with the same pair count once.
    """
    def whole(side: str) -> Column:
        return F.forall(side, lambda t: t.isNotNull() & t["role"].isNotNull() & t["content"].isNotNull())

    def answered(side: str) -> Column:
        return F.get(side, F.col("parts_at"))["role"] == "assistant"

    same = F.zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b))
    rows = (pairs.dropDuplicates([pair_col]).where(whole("chosen") & whole("rejected"))
            .withColumn("parts_at", (F.array_position(same, F.lit(False)) - 1).cast("int"))
            .where((F.col("parts_at") >= 0) & answered("chosen") & answered("rejected")))
    rest = F.col("parts_at") + 1
    return rows.select(pair_col, "parts_at", F.slice("chosen", 1, F.col("parts_at")).alias("prompt"),
                       *(F.slice(side, rest, F.size(side)).alias(side) for side in ("chosen", "rejected")))
