"""Mixing sources to target weights by pivotal dependent rounding.

Every source gets a share of the mix. A document's expected number of copies
is its source's target over the source's size, and dependent rounding makes
the copies whole numbers while the source's total stays at its target:

* The few documents that each hold a noticeable part of their source are
  settled largest first, each against the pool of all smaller ones: mass moves
  between the document and the pool until the document's copies are whole.
* The others are paired: mass moves from one to the other until one of them is
  whole, the other meets the next. This runs in groups of bounded size, and the
  one document that each group leaves unsettled goes to the next level of a
  reduction tree.

Every step uses DataFrame functions only. Random numbers are hashes of the
document ids, so a rerun takes the same copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlytics.llm.tables import WHITE_SPACE, written

# Documents above this part of their source are settled against the pool, so
# a source has fewer than LARGE_PART of them.
LARGE_PART = 400
# Documents that one group of the reduction tree settles, on average.
GROUP = 100

_ONE = "struct<doc_id:bigint,size:bigint,part:double,copies:int>"


def count_words(text: Column) -> Column:
    """Number of words in ``text``; 0 for null."""
    bare = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    return F.when(F.length(bare) > 0, F.regexp_count(bare, F.lit(WHITE_SPACE)) + 1).otherwise(0).cast("bigint")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), total: float = 1.5, most: float = 2.0
) -> DataFrame:
    """One row per source with its size and target.

    Sources in code-point order, null last, take ``weights`` in turn. Their
    targets share ``total`` times all sizes by weight; no target is above
    ``most`` times its source's size, and what that cuts off is shared by weight
    among the others. With sources ordered by size per weight, the capped ones
    come first, so running sums give the level at which the sharing settles.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row per source from here on: the windows without a key sort sources, not documents.
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    listed = F.array(*[F.lit(float(w)) for w in weights])
    weighed = sources.withColumn("weight", F.get(listed, turn % len(weights)))
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    capped_before = F.coalesce(F.sum("source_size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weight_left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    all_sizes = F.sum("source_size").over(Window.partitionBy())
    level = (total * all_sizes - most * capped_before) / weight_left
    levels = weighed.withColumn("level", level).withColumn(
        "free", F.col("level") * F.col("weight") <= most * F.col("source_size")
    )
    settled = F.min(F.when(F.col("free"), F.struct(F.col("source_size") / F.col("weight"), "level")))
    return levels.select(
        "source",
        "source_size",
        F.least(
            most * F.col("source_size"),
            F.coalesce(settled.over(Window.partitionBy())["level"] * F.col("weight"), most * F.col("source_size")),
        ).alias("target"),
    )


def uniform(*seed: Column) -> Column:
    """A repeatable random number in [0, 1) from the hash of ``seed``."""
    return F.shiftrightunsigned(F.xxhash64(*seed), 11) / float(1 << 53)


def _settle_large(most: int) -> Column:
    """Fold over a source's large documents, largest first, against the pool of smaller ones."""

    def step(state: Column, doc: Column) -> Column:
        pool = state["size"] - doc["size"]
        part = F.when(state["size"] > 0, state["mass"] / state["size"]).otherwise(0.0)
        drawn = F.floor(part) + F.when(uniform(F.lit("large"), doc["doc_id"]) < part - F.floor(part), 1).otherwise(0)
        # What the pool cannot give or take stays with the document.
        least_copies = F.when(doc["size"] > 0, F.ceil((state["mass"] - most * pool) / doc["size"] - 1e-9)).otherwise(0)
        most_copies = F.when(doc["size"] > 0, F.floor(state["mass"] / doc["size"] + 1e-9)).otherwise(0)
        nearest = F.round(state["mass"] / F.greatest(doc["size"], F.lit(1)))
        copies = F.when(least_copies <= most_copies, F.least(F.greatest(drawn, least_copies), most_copies))
        copies = F.least(F.greatest(F.coalesce(copies, nearest), F.lit(0)), F.lit(most)).cast("int")
        return F.struct(
            pool.alias("size"),
            F.greatest(state["mass"] - copies * doc["size"], F.lit(0.0)).alias("mass"),
            F.concat(
                state["done"],
                F.array(F.struct(doc["doc_id"].alias("doc_id"), doc["size"].alias("size"), copies.alias("copies"))),
            ).alias("done"),
        )

    start = F.struct(
        F.col("source_size").alias("size"),
        F.col("target").alias("mass"),
        F.array().cast("array<struct<doc_id:bigint,size:bigint,copies:int>>").alias("done"),
    )
    return F.aggregate(F.reverse(F.array_sort("docs")), start, step)


def _settle_pairs(level: int) -> Column:
    """Fold over a group: the unsettled document meets the next until one of the two is whole."""

    def step(state: Column, new: Column) -> Column:
        old = state["open"]
        up_old, up_new = old["size"] * (1 - old["part"]), new["size"] * (1 - new["part"])
        down_old, down_new = old["size"] * old["part"], new["size"] * new["part"]
        to_old, to_new = F.least(up_old, down_new), F.least(up_new, down_old)
        wins = uniform(F.lit(level), old["doc_id"], new["doc_id"]) * (to_old + to_new) < to_new
        mass_old = F.when(wins, down_old + to_old).otherwise(down_old - to_new)
        mass_new = F.when(wins, down_new - to_old).otherwise(down_new + to_new)
        # The limit that stopped the move tells which of the two is whole now.
        old_is_whole = F.when(wins, up_old <= down_new).otherwise(down_old <= up_new)

        def whole(doc: Column) -> Column:
            return F.struct(
                doc["doc_id"].alias("doc_id"),
                doc["size"].alias("size"),
                F.lit(0.0).alias("part"),
                (
                    doc["copies"]
                    + F.when(old_is_whole, F.when(wins, 1).otherwise(0)).otherwise(F.when(wins, 0).otherwise(1))
                )
                .cast("int")
                .alias("copies"),
            )

        def still_open(doc: Column, mass: Column) -> Column:
            part = F.when(doc["size"] > 0, F.least(F.greatest(mass / doc["size"], F.lit(0.0)), F.lit(1.0)))
            return F.struct(
                doc["doc_id"].alias("doc_id"),
                doc["size"].alias("size"),
                F.coalesce(part, F.lit(0.0)).alias("part"),
                doc["copies"].alias("copies"),
            )

        return F.struct(
            F.when(old_is_whole, still_open(new, mass_new)).otherwise(still_open(old, mass_old)).cast(_ONE).alias("open"),
            F.concat(
                state["done"], F.array(F.when(old_is_whole, whole(old)).otherwise(whole(new)).cast(_ONE))
            ).alias("done"),
        )

    docs = F.array_sort("docs")
    start = F.struct(docs[0].cast(_ONE).alias("open"), F.array().cast(f"array<{_ONE}>").alias("done"))
    return F.aggregate(F.slice(docs, 2, F.greatest(F.size(docs) - 1, F.lit(0))), start, step)


def mix_documents(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    total: float = 1.5,
    most: int = 2,
) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` needs doc_id, source and text; other columns are ignored. Returns
    doc_id, size (words), source_size, target, copies (0 to ``most``) and taken
    (copies times size), one row per input row. Null text has size 0; a null
    source is a source of its own; repeated rows count each; an empty table
    gives an empty result. Documents without words take no copy, for they
    cannot bring a source nearer to its target.
    """
    sizes = written(docs.select(F.col("doc_id").cast("bigint"), "source", count_words(F.col("text")).alias("size")))
    targets = written(source_targets(sizes, weights, total, most).coalesce(1))
    known = targets.select(F.col("source").alias("_source"), "source_size", "target")
    sized = sizes.join(known, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    is_large = F.col("size") * LARGE_PART > F.col("source_size")

    large = (
        sized.where(is_large)
        .groupBy("source", "source_size", "target")
        .agg(F.collect_list(F.struct("size", "doc_id")).alias("docs"))
        .withColumn("settled", _settle_large(most))
    )
    large = written(large.select("source", "source_size", "target", "settled"))
    pools = large.select(
        F.col("source").alias("_source"), F.col("settled.size").alias("_pool"), F.col("settled.mass").alias("_mass")
    )
    small = sized.where(~is_large).join(pools, F.col("source").eqNullSafe(F.col("_source")), "left")
    pool, mass = F.coalesce("_pool", "source_size"), F.coalesce("_mass", "target")
    ratio = F.when(pool > 0, F.least(mass / pool, F.lit(float(most)))).otherwise(0.0)
    whole = F.least(F.floor(ratio), F.lit(most)).cast("int")
    columns = ["doc_id", "source", "source_size", "target", "size", "part", "copies"]
    small = (
        small.withColumn("part", ratio - whole)
        .withColumn("copies", F.when(F.col("size") > 0, whole).otherwise(0))
        .select(*columns)
    )
    settled_already = (F.col("part") <= 0) | (F.col("size") == 0)
    done = [
        large.select("source", "source_size", "target", F.explode("settled.done").alias("d")).select(
            "d.doc_id", "source", "source_size", "target", "d.size", F.lit(0.0).alias("part"), "d.copies"
        ),
        small.where(settled_already),
    ]
    left, level = small.where(~settled_already), 0
    while True:
        counts = written(left.groupBy(F.col("source").alias("_source")).agg(F.count("*").alias("_n")).coalesce(1))
        most_groups = counts.agg(F.max(F.ceil(F.col("_n") / GROUP))).first()[0] or 0
        if not most_groups:
            break
        group = F.pmod(F.xxhash64(F.lit(level), "doc_id"), F.ceil(F.col("_n") / GROUP))
        groups = (
            left.join(counts, F.col("source").eqNullSafe(F.col("_source")))
            .groupBy("source", "source_size", "target", group.alias("_group"))
            .agg(
                F.collect_list(
                    F.struct(F.xxhash64(F.lit(level), "doc_id").alias("turn"), "doc_id", "size", "part", "copies")
                ).alias("docs")
            )
        )
        groups = groups.withColumn("docs", F.transform(F.array_sort("docs"), lambda d: d.dropFields("turn")))
        groups = written(groups.select("source", "source_size", "target", _settle_pairs(level).alias("settled")))
        kept = ["source", "source_size", "target"]
        done.append(groups.select(*kept, F.explode("settled.done").alias("d")).select("d.*", *kept).select(*columns))
        left = groups.select(*kept, "settled.open.*").select(*columns)
        if most_groups == 1:
            # The last document of each source is drawn with the share it has left.
            last = F.col("copies") + F.when(uniform(F.lit("last"), "doc_id") < F.col("part"), 1).otherwise(0)
            done.append(left.withColumn("copies", last.cast("int")))
            break
        level += 1
    result = done[0]
    for rows in done[1:]:
        result = result.unionByName(rows)
    return result.select(
        "doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )
