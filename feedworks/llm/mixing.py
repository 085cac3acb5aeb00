"""Interleave the documents of several sources by target weights.

Each source's documents are dealt into blocks. With whole-number weights the
schedule repeats after as many slots as the weights add up to, its frame. Within
a frame, block ``i`` of a source with weight ``w`` out of ``q`` may start at slot
``i * q / w`` and is due by slot ``(i + 1) * q / w``; the released block with the
earliest deadline takes each slot. So at any point of a full frame each source is
less than one block from its target share. When a source runs out, the others go
on in a frame of their own weights.

Only the frames are scheduled, one per set of sources that run together; a
document's position follows from its rank in its source by arithmetic. Ranks are
counted in hash buckets, so the largest source is spread over all tasks.
Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from feedworks.llm.common import read_table, row_key, stored

#: The web crawl is by far the largest source, so it weighs three times another one.
TARGET_WEIGHTS = {"src0": 15}
DEFAULT_WEIGHT = 5
BLOCK_ROWS = 32
RANK_BUCKETS = 1024

#: Earliest deadline first over one frame: which of ``active`` takes each slot.
FRAME_ORDER = """
aggregate(
  sequence(0, slots - 1),
  named_struct('done', transform(active, x -> 0), 'taken', cast(array() as array<int>)),
  (s, t) -> transform(
    array(array_min(filter(
      transform(active, (x, i) -> named_struct(
        'due', ((s.done[i] + 1) * slots + x.weight - 1) div x.weight,
        'who', i,
        'ready', s.done[i] < x.weight and (s.done[i] * slots) div x.weight <= t)),
      c -> c.ready)).who),
    who -> named_struct(
      'done', transform(s.done, (n, i) -> n + if(i = who, 1, 0)),
      'taken', concat(s.taken, array(who))))[0],
  s -> s.taken)
"""


def _ranked(docs: DataFrame, id_col: str, source_col: str) -> tuple[DataFrame, DataFrame]:
    """``docs`` with ``_source`` and ``_rank`` (from 0, in hash order), and rows per source."""
    keyed = docs.withColumns({"_source": row_key(source_col), "_order": row_key(id_col)}).withColumn(
        "_bucket", F.pmod("_order", F.lit(RANK_BUCKETS))
    )
    counts = stored(keyed.groupBy("_source", "_bucket").agg(F.count("*").alias("rows"), F.min(source_col).alias("name")), "mix-counts")
    earlier = W.partitionBy("_source").orderBy("_bucket").rowsBetween(W.unboundedPreceding, -1)
    starts = counts.select("_source", "_bucket", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("_start"))
    sources = counts.groupBy("_source").agg(F.sum("rows").alias("rows"), F.min("name").alias("name"))
    within = W.partitionBy("_source", "_bucket").orderBy("_order", id_col)
    ranked = (
        keyed.withColumn("_within", F.row_number().over(within) - 1)
        .join(starts, ["_source", "_bucket"])
        .withColumn("_rank", F.col("_start") + F.col("_within"))
        .drop("_order", "_bucket", "_within", "_start")
    )
    return ranked, sources


def _frames(sources: DataFrame, weights: dict[str, int], default_weight: int, block: int) -> DataFrame:
    """One row per set of sources that run together: its frames and who takes which slots."""
    weight = F.lit(default_weight)
    for name, value in weights.items():
        weight = F.when(F.col("name") == name, value).otherwise(weight)
    scheduled = (
        sources.withColumn("weight", weight)
        .withColumn("frames", F.ceil(F.col("rows") / (F.col("weight") * block)))
        .agg(F.sort_array(F.collect_list(F.struct("frames", "_source", "rows", "weight"))).alias("sources"))
        .select("sources", F.sort_array(F.array_distinct("sources.frames")).alias("ends"))
        .select("sources", "ends", F.posexplode("ends").alias("phase", "end"))
        .withColumns(
            {
                "first_frame": F.expr("if(phase = 0, 0, ends[phase - 1])"),
                "active": F.expr("filter(sources, x -> x.frames >= end)"),
                "finished": F.expr("aggregate(filter(sources, x -> x.frames < end), 0L, (n, x) -> n + x.rows)"),
            }
        )
        .withColumn("slots", F.expr("aggregate(active, 0, (n, x) -> n + x.weight)"))
        .withColumn("taken", F.expr(FRAME_ORDER))
        .drop("sources", "ends")
    )
    # Stored first, so that the schedule is not worked out again for each use below.
    return stored(scheduled, "mix-schedule").withColumn(
        "active",
        F.expr("""transform(active, (x, i) -> named_struct('_source', x._source, 'rows', x.rows, 'weight', x.weight,
                  'at', filter(sequence(0, slots - 1), t -> taken[t] = i)))"""),
    )


def mix_sources(
    docs: DataFrame,
    weights: dict[str, int] | None = None,
    default_weight: int = DEFAULT_WEIGHT,
    block: int = BLOCK_ROWS,
    id_col: str = "doc_id",
    source_col: str = "source",
    position_col: str = "position",
) -> DataFrame:
    """``docs`` with ``position_col``: each row's place, from 0, in the mixed order.

    No row is dropped or repeated. ``weights`` are whole numbers per source name,
    ``default_weight`` holds for every other source, and rows without a source count
    as one. Rows of one source come in the order of their id's hash; rows with equal
    or no id come together. An existing ``position_col`` is replaced. The schedule
    holds one entry per source and weight, so sources should be named collections,
    not single sites.
    """
    weights = TARGET_WEIGHTS if weights is None else weights
    if min([default_weight, block, *weights.values()]) < 1:
        raise ValueError("weights and block must be at least 1")
    ranked, sources = _ranked(docs.drop(position_col), id_col, source_col)
    frames = stored(_frames(sources, weights, default_weight, block), "mix-frames")
    own = frames.select(F.explode("active").alias("a"), "phase", "first_frame", "end", "finished", "active").select(
        F.col("a._source").alias("_source"), F.col("a.weight").alias("_weight"), F.col("a.at").alias("_at"),
        "phase", "first_frame", "end",
    )
    per_source = stored(
        own.groupBy("_source").agg(
            F.first("_weight").alias("_weight"),
            F.sort_array(F.collect_list(F.struct("end", "phase", "_at"))).alias("_phases"),
        ),
        "mix-sources",
    )
    block_no = F.floor(F.col("_rank") / block)
    placed = (
        ranked.join(per_source, "_source")
        .withColumns({"_frame": F.floor(block_no / F.col("_weight")), "_nth": (block_no % F.col("_weight")).cast("int")})
        .withColumn("_now", F.expr("filter(_phases, p -> p.end > _frame)[0]"))
        .withColumns({"phase": F.col("_now.phase"), "_slot": F.expr("_now._at[_nth]")})
        .drop("_phases", "_now", "_source", "_weight", "_nth")
    )
    before = F.expr(
        f"""finished + aggregate(active, 0L, (n, x) -> n + least(x.rows,
              {block} * (_frame * x.weight + size(filter(x.at, t -> t < _slot)))))"""
    )
    return (
        placed.join(frames.select("phase", "finished", "active"), "phase")
        .withColumn(position_col, before + F.col("_rank") % block)
        .select(*[c for c in docs.columns if c != position_col], position_col)
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place when the sources are mixed by their production weights."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source")
    return mix_sources(docs, TARGET_WEIGHTS)
