"""Sources mixed to target weights, none repeated too often.

Capped water-filling: a total is shared among the sources by weight.  A source
whose share exceeds what its documents give in the allowed number of epochs is
held there, and the excess is shared again among the others, until no share is
too large.  Every document is then repeated a whole number of times, and a
seeded draw gives part of the documents one more turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.common import table
from reelhouse.operators.numbering import ranked
from reelhouse.session import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Cells of the draw; only documents in the cell where a source's last words fall are put in order.
CELLS = 1 << 16


def water_fill(sources: DataFrame, total: float, epochs: float) -> DataFrame:
    """``sources`` (source_size, weight, ...) with ``target``, their shares of ``total``, none above ``epochs`` times its size.

    A total beyond what all sources can give leaves every source at its limit.
    """
    limit, share = F.col("source_size") * float(epochs), F.col("weight") * F.lit(0.0)
    held, level = F.lit(False), 0.0
    count = -1
    while True:
        state = sources.select(held.alias("held"), limit.alias("limit"), "weight").agg(
            F.count_if("held").alias("held"), F.sum(F.when(F.col("held"), F.col("limit")).otherwise(0.0)).alias("taken"),
            F.sum(F.when(F.col("held"), 0.0).otherwise(F.col("weight"))).alias("weight"),
        ).first()
        if state["held"] == count or not state["weight"]:
            break
        count, level = state["held"], (total - state["taken"]) / state["weight"]
        # What is held stays held: the level only rises when sources are taken out.
        share = F.col("weight") * level
        held = share >= limit
    return sources.withColumn("target", F.least(share, limit) if state["weight"] else limit)


def mix(
    docs: DataFrame, weights: list[float], share: float = 1.5, epochs: int = 2, size: Column | None = None, seed: int = 0,
    keep: list[str] | None = None,
) -> DataFrame:
    """One row for each document: ``document`` (its ``keep`` columns, all by default), size, source_size, target, taken.

    ``size`` is the number of words unless given, ``source_size`` and
    ``target`` are those of the document's source, and ``taken`` says how many
    words of the document the mix holds, repeats counted.  Sources in order of
    their code points, null last, have the ``weights`` in turn; together they
    aim at ``share`` times the size of all documents.  At most one document of
    a source is taken in part, so that the source meets its target to the
    word.  Null and empty texts have no size.  Repeated rows are documents of
    their own; which of two equal ones is taken more often does not matter.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)) if size is None else size
    draw = F.xxhash64(F.lit(seed), F.col("doc_id").cast("string"))
    sized = stored(docs.select(F.struct(*(keep or docs.columns)).alias("document"), F.col("source").alias("_source"), size.cast("long").alias("size"), draw.alias("_draw")), "sized")

    totals = stored(sized.groupBy("_source").agg(F.sum("size").alias("source_size")), "sources")
    placed = ranked(totals, [F.col("_source").isNull(), F.col("_source")], "_place")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.col("_place") - 1, F.lit(len(weights))) + 1).cast("int"))
    weighed = stored(placed.withColumn("weight", weight), "weights")
    everything = weighed.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    filled = water_fill(weighed, share * everything, epochs)
    whole = F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0))
    sources = filled.withColumn("_whole", whole).withColumn("_rest", F.round(F.col("target") - F.col("_whole") * F.col("source_size")).cast("long"))

    # The rest of a source is taken in the order of the draw: cells before its last one in full.
    cell = F.floor(F.col("_draw") / 2.0**64 * CELLS)
    sums = sized.groupBy("_source", cell.alias("_cell")).agg(F.sum("size").alias("_size"))
    before = Window.partitionBy("_source").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("_before", F.coalesce(F.sum("_size").over(before), F.lit(0)))
    last = sums.join(sources.select("_source", "_rest"), sums["_source"].eqNullSafe(sources["_source"])).where("_before <= _rest and _rest < _before + _size")
    last = last.select(sums["_source"].alias("_of"), F.col("_cell").alias("_last"), (F.col("_rest") - F.col("_before")).alias("_left"))
    plan = sources.join(last, sources["_source"].eqNullSafe(last["_of"]), "left").select(F.col("_source").alias("_of"), "source_size", "target", "_whole", "_rest", "_last", "_left")
    plan = stored(plan, "plan")

    rows = sized.withColumn("_cell", cell).join(plan, F.col("_source").eqNullSafe(F.col("_of")))
    # No last cell: the rest is nothing or, after rounding, the whole source.
    sure = F.when(F.col("_rest") == 0, 0).when(F.col("_last").isNull() | (F.col("_cell") < F.col("_last")), F.col("size")).otherwise(0)
    meets = F.coalesce((F.col("_cell") == F.col("_last")) & (F.col("_rest") > 0), F.lit(False))
    earlier = Window.partitionBy("_source").orderBy("_draw", "document").rowsBetween(Window.unboundedPreceding, -1)
    part = F.greatest(F.lit(0), F.least("size", F.col("_left") - F.coalesce(F.sum("size").over(earlier), F.lit(0))))
    taken = rows.where(~meets).withColumn("_extra", sure).unionByName(rows.where(meets).withColumn("_extra", part))
    return taken.select("document", "size", "source_size", "target", (F.col("_whole") * F.col("size") + F.col("_extra")).cast("long").alias("taken"))


def mixed_texts(mixture: DataFrame) -> DataFrame:
    """The documents of a mixture as often as they are taken, with ``turn`` from 0.

    ``mixture`` is a result of ``mix`` whose documents have a text.  Where the
    last turn takes part of a document, ``text`` holds its first words only.
    """
    turns = mixture.where("taken > 0").withColumn("turn", F.explode(F.sequence(F.lit(0), F.ceil(F.col("taken") / F.col("size")).cast("int") - 1)))
    left = F.col("taken") - F.col("turn") * F.col("size")
    words = F.slice(F.regexp_extract_all("document.text", F.lit(WORD), F.lit(0)), F.lit(1), left.cast("int"))
    return turns.select("document", "turn", F.when(left < F.col("size"), F.array_join(words, " ")).otherwise(F.col("document.text")).alias("text"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed to half as much again as they hold, sources weighing 5, 2 and 1 in turn."""
    mixed = mix(table(spark, folder, "documents"), [5, 2, 1], keep=["doc_id"])
    return mixed.select("document.doc_id", "size", "source_size", "target", "taken")
