"""Versions of landing rows over time, folded from an ordered change log.

Most records have few messages, which are run through in order at once. The messages of a
record with very many are cut into stretches of the log. What each stretch does to a row
is summed up in at most three changes: a delete, a patch and a create. Run through in
order, these few give the row at the start of every stretch, and the stretches are then
worked through side by side. So a record with a large share of all messages is never
ordered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covewise.operators.changes import Landing, with_default

STRETCH = 50_000  # offsets, and the most messages of a record that are run through at once
STORED = "_stored"  # marks a row that is older than the log, which gets no defaults


def _makes(op: Column) -> Column:
    """Whether a change creates its row where there is none; ``s`` is a row as it stood before."""
    return op.isin("c", "r", "s")


def _run(changes: DataFrame, by: list[str], fields: list[str]) -> DataFrame:
    """Add ``alive`` and ``row``, the row's values, after each change in the order of ``at``."""
    upto = lambda *keys: Window.partitionBy(*keys).orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lives = changes.withColumn("_life", F.count_if(F.col("op") == "d").over(upto(*by)))
    alive = lives.withColumn("alive", F.max(_makes(F.col("op"))).over(upto(*by, "_life")))
    value = lambda f: F.last(F.when(F.col("alive"), F.col(f)), True).over(upto(*by, "_life"))
    return alive.select(*changes.columns, "alive", *[value(f).alias(f"_v_{f}") for f in fields]).select(
        *changes.columns, "alive", F.struct(*[F.col(f"_v_{f}").alias(f) for f in fields]).alias("row"))


def _before_stretches(changes: DataFrame, keys: list[str], fields: list[str]) -> DataFrame:
    """``keys, stretch, row``: rows that are alive when a stretch begins."""
    whole = Window.partitionBy(*keys, "stretch")
    deleted = changes.withColumn("_d", F.max(F.when(F.col("op") == "d", F.col("at"))).over(whole))
    after = F.col("_d").isNull() | (F.col("at") > F.col("_d"))
    made = deleted.withColumn("_c", F.min(F.when(after & _makes(F.col("op")), F.col("at"))).over(whole))
    created = F.coalesce(F.col("at") >= F.col("_c"), F.lit(False))
    last = lambda f, part: F.max_by(f, F.when(after & part & F.col(f).isNotNull(), F.col("at"))).alias(f)
    # nested aggregates: one struct of values for the patch and one for the create
    summed = made.groupBy(*keys, "stretch").agg(
        F.max("_d").isNotNull().alias("_deletes"), F.max("_c").isNotNull().alias("_creates"),
        F.struct(*[last(f, ~created) for f in fields]).alias("_patch"), F.struct(*[last(f, created) for f in fields]).alias("_create"))
    nothing = F.when(F.lit(False), F.col("_patch"))
    change = lambda part, op, values, holds: F.when(holds, F.struct(F.lit(part).alias("part"), F.lit(op).alias("op"), values.alias("values")))
    parts = F.array_compact(F.array(change(0, "d", nothing, F.col("_deletes")), change(1, "u", F.col("_patch"), F.lit(True)),
                                    change(2, "c", F.col("_create"), F.col("_creates"))))
    few = summed.select(*keys, "stretch", F.explode(parts).alias("p")).select(
        *keys, "stretch", F.struct("stretch", "p.part").alias("at"), "p.op", "p.values.*")
    ends = _run(few, keys, fields).groupBy(*keys, "stretch").agg(F.max_by(F.struct("alive", "row"), "at").alias("end"))
    before = F.lag("end").over(Window.partitionBy(*keys).orderBy("stretch"))
    return ends.withColumn("end", before).where("end.alive").select(*keys, "stretch", "end.row")


def _openings(changes: DataFrame, by: list[str], fields: list[str], landing: Landing) -> tuple[DataFrame, DataFrame]:
    """The changes that open or close a version, and those that open one with its number ``_k`` and ``_to``, the next edge.

    Changes marked as ``_carried`` only bring along the row's values.
    """
    run = _run(changes, by, fields)
    values = F.struct(*[F.when(F.col(f"row.{STORED}"), F.col(f"row.{f}")).otherwise(with_default(F.col(f"row.{f}"), f, landing)).alias(f) for f in landing.fields])
    here = Window.partitionBy(*by).orderBy("at")
    was = F.coalesce(F.lag("alive").over(here), F.lit(False))
    steps = run.withColumn("row", values).select("*", was.alias("_was"), F.lag("row").over(here).alias("_old"))
    opens = F.col("alive") & (~F.col("_was") | ~F.col("row").eqNullSafe(F.col("_old")))
    edges = steps.withColumn("_opens", opens).where(~F.col("_carried") & (F.col("_opens") | (F.col("_was") & ~F.col("alive"))))
    number = F.count_if("_opens").over(here.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return edges, edges.select("*", number.alias("_k"), F.lead(F.struct("at", "timestamp")).over(here).alias("_to")).where("_opens")


def row_versions(state: DataFrame, changes: DataFrame, landing: Landing, stretch: int = STRETCH) -> DataFrame:
    """One row per version of every record: its values, and the messages that opened and closed it.

    ``state`` holds the rows before the log. ``changes`` are typed changes with their message's
    ``timestamp``, each once. A change that alters no column opens no version; a row created after a
    delete inherits nothing. Offsets decide the order.
    """
    keys, own = landing.keys, landing.fields
    fields = [*own, STORED]
    none = F.lit(None)
    log = changes.where(~F.col("refused")).select(
        *keys, F.col("offset").alias("at"), "op", "timestamp", *own, none.cast("boolean").alias(STORED), F.lit(False).alias("_carried"))
    first = state.dropna(subset=keys).select(*keys, F.lit(-1).cast("long").alias("at"), F.lit("s").alias("op"), none.cast("timestamp").alias("timestamp"),
                                             *own, F.lit(True).alias(STORED), F.lit(False).alias("_carried"))
    changes = first.unionByName(log)
    # one record for every ``stretch`` messages at most
    long = F.broadcast(log.groupBy(*keys).count().where(F.col("count") > stretch).select(*keys))

    _, opened = _openings(changes.join(long, keys, "left_anti"), keys, fields, landing)
    versions = lambda opened, number, to: opened.select(
        *keys, number.cast("int").alias("version"), F.when(F.col("at") >= 0, F.col("at")).alias("from_offset"),
        F.col("timestamp").alias("from_time"), to["at"].alias("to_offset"), to["timestamp"].alias("to_time"), "row.*")
    of_short = versions(opened, F.col("_k"), F.col("_to"))

    cut = changes.join(long, keys).withColumn("stretch", F.floor(F.col("at") / stretch))
    carried = _before_stretches(cut, keys, fields).select(
        *keys, "stretch", (F.col("stretch") * stretch - 1).alias("at"), F.lit("s").alias("op"), none.cast("timestamp").alias("timestamp"), "row.*",
        F.lit(True).alias("_carried"))
    edges, opened = _openings(cut.unionByName(carried), [*keys, "stretch"], fields, landing)
    # versions are numbered and the next edge is found within stretches; one row per stretch carries both on
    later = Window.partitionBy(*keys).orderBy("stretch")
    ends = edges.groupBy(*keys, "stretch").agg(F.count_if("_opens").alias("_n"), F.min(F.struct("at", "timestamp")).alias("_first")).select(
        *keys, "stretch", F.coalesce(F.sum("_n").over(later.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.lead("_first").over(later).alias("_next"))
    return of_short.unionByName(versions(opened.join(ends, [*keys, "stretch"]), F.col("_before") + F.col("_k"), F.coalesce("_to", "_next")))
