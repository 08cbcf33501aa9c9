"""Exact k-nearest-neighbour search and the city imputation built on it.

Readings without a city but with both coordinates ("candidates") take the
majority city of their k nearest readings that have a city ("voters"), by
Euclidean distance on raw degrees. Neighbours are rows, so one station with
many readings can fill all k places, and country plays no part.

The search is a grid equi-join, refined in rounds:

* Candidates are reduced to distinct coordinates, and voters to the first k
  rows of each exact coordinate in (city, record_id) order: no other row at
  that point can ever rank among anyone's k nearest.
* In each round both sides are bucketed into square cells of side ``s``; a
  candidate joins the voters of its 3 x 3 block of cells. A candidate is
  settled once it has k neighbours and the k-th is closer than ``s``, since
  anything outside the block is at least ``s`` away. The rest retry with a
  larger cell; the last round's cell spans all the data, so every
  candidate ends settled and the result is exact. The first cell holds about
  one voter site on average.
* Each round is checkpointed, so the loop's lineage stays one round deep.

Dense areas settle in the first, fine-grained rounds; only sparse areas reach
the coarse ones. A coarse cell can still hold most voters, so a full cell is split
by hash: its few pending queries meet each part in another task, and the nearest of
all parts are ranked together.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airlytics.operators.ordering import with_global_position
from airlytics.runtime import cut_lineage, sized_broadcast

K_NEIGHBORS = 3
GROWTH = 4
_MARGIN = 1.0 - 1e-9
# Voter rows of one cell that a task compares with the cell's queries.
FULL_CELL = 5_000

SITE = ["latitude", "longitude"]


def located(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def voters(parsed: DataFrame) -> DataFrame:
    """Rows that can vote: a city and both coordinates."""
    return located(parsed).where(F.col("city").isNotNull())


def candidates(parsed: DataFrame) -> DataFrame:
    """Rows to impute: no city but both coordinates."""
    return located(parsed).where(F.col("city").isNull())


def voter_slots(voter_rows: DataFrame, k: int = K_NEIGHBORS) -> DataFrame:
    """The first k voter rows of every exact coordinate by (city, record_id).

    ``row_number() <= k`` is planned with a partial group limit before the
    shuffle, so a coordinate holding a third of all rows sends at most k rows
    per map task.
    """
    w = Window.partitionBy(*SITE).orderBy("city", "record_id")
    return (
        voter_rows.select(*SITE, "city", "record_id")
        .withColumn("_slot", F.row_number().over(w))
        .where(F.col("_slot") <= k)
        .drop("_slot")
    )


def _cell(c: str, size: float):
    """Cell number of a coordinate; numbers beyond a long's range share the outermost cell."""
    return F.floor(F.greatest(F.least(F.col(c) / F.lit(size), F.lit(4e18)), F.lit(-4e18)))


def _cell_sizes(first: float, core: float, last: float) -> list[float]:
    """Cell sizes of the rounds: growing by ``GROWTH`` over the core, then by squares up to ``last``.

    However far the outermost coordinates lie, squaring reaches them in a few rounds.
    """
    sizes = [first]
    while sizes[-1] < last:
        grown = sizes[-1] * GROWTH
        sizes.append(min(last, grown if grown < core else max(grown, grown * grown)))
    return sizes


def _block_queries(sites: DataFrame, size: float, within: Sequence[str] = ()) -> DataFrame:
    """Each query point once per cell of its 3 x 3 block."""
    offsets = F.array(
        *[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]
    )
    cells = sites.select(
        *within,
        F.col("latitude").alias("q_lat"),
        F.col("longitude").alias("q_lon"),
        _cell("latitude", size).alias("qx"),
        _cell("longitude", size).alias("qy"),
    )
    return cells.select(
        *within,
        "q_lat",
        "q_lon",
        F.inline(
            F.transform(
                offsets,
                lambda o: F.struct((F.col("qx") + o["dx"]).alias("cx"), (F.col("qy") + o["dy"]).alias("cy")),
            )
        ),
    )


def _voter_cells(slots: DataFrame, size: float, within: Sequence[str] = ()) -> DataFrame:
    return slots.select(
        *within,
        F.col("latitude").alias("v_lat"),
        F.col("longitude").alias("v_lon"),
        F.col("city").alias("neighbor_city"),
        F.col("record_id").alias("neighbor_record_id"),
        _cell("latitude", size).alias("cx"),
        _cell("longitude", size).alias("cy"),
    )


def rank_neighbors(pairs: DataFrame, k: int, site: list[str] = SITE) -> DataFrame:
    """The k nearest of each site's voters, ranked by (distance, city, record_id)."""
    w = Window.partitionBy(*site).orderBy("distance", "neighbor_city", "neighbor_record_id")
    return pairs.withColumn("neighbor_rank", F.row_number().over(w)).where(F.col("neighbor_rank") <= k)


def _split_full_cells(queries: DataFrame, voters_in_cells: DataFrame,
                      cell: list[str]) -> tuple[DataFrame, DataFrame]:
    """Both sides with a column ``part``: full cells are cut into parts, and their queries go to each part."""
    in_cell = voters_in_cells.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / FULL_CELL).alias("parts"))
    full = sized_broadcast(in_cell.where("parts > 1"))
    parts = F.coalesce("parts", F.lit(1))
    split_voters = voters_in_cells.join(full, cell, "left").withColumn(
        "part", F.pmod(F.xxhash64("v_lat", "v_lon", "neighbor_record_id"), parts)
    )
    split_queries = queries.join(full, cell, "left").withColumn(
        "part", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1))
    )
    return split_queries.drop("parts"), split_voters.drop("parts")


def _fullest_cell(slots: DataFrame, size: float, within: Sequence[str] = ()) -> int:
    """Voter rows in the fullest cell of side ``size``."""
    cells = slots.groupBy(*within, _cell("latitude", size), _cell("longitude", size)).agg(F.count(F.lit(1)).alias("n"))
    return cells.agg(F.max("n")).first()[0]


def _ranked_pairs(queries: DataFrame, voters_in_cells: DataFrame, k: int, elsewhere: bool = False,
                  split: bool = False, within: Sequence[str] = ()) -> DataFrame:
    """The k nearest voters of each query among those of its block, by (distance, city, record_id)."""
    d_lat = F.col("q_lat") - F.col("v_lat")
    d_lon = F.col("q_lon") - F.col("v_lon")
    keys = [*within, "cx", "cy"]
    if split:
        queries, voters_in_cells = _split_full_cells(queries, voters_in_cells, keys)
        keys = [*keys, "part"]
    met = queries.join(voters_in_cells, keys)
    if elsewhere:
        met = met.where((F.col("q_lat") != F.col("v_lat")) | (F.col("q_lon") != F.col("v_lon")))
    pairs = met.select(
        *within,
        "q_lat",
        "q_lon",
        "neighbor_record_id",
        "neighbor_city",
        F.sqrt(d_lat * d_lat + d_lon * d_lon).alias("distance"),
    )
    return rank_neighbors(pairs, k, [*within, "q_lat", "q_lon"])


def nearest_sites(candidate_sites: DataFrame, slots: DataFrame, k: int = K_NEIGHBORS,
                  elsewhere: bool = False, within: Sequence[str] = ()) -> DataFrame:
    """For every distinct candidate coordinate, its k nearest voter rows.

    With ``elsewhere``, voters at the candidate's own position don't count. With
    ``within``, columns of both tables without nulls, only voters that are equal in
    them count, and the output begins with them.
    Output: latitude, longitude, neighbor_rank (1..k by distance, then city,
    then record_id), neighbor_record_id, neighbor_city, distance.
    """
    spark = candidate_sites.sparkSession
    schema = (
        "latitude double, longitude double, neighbor_rank int, neighbor_record_id bigint, "
        "neighbor_city string, distance double"
    )
    sites = candidate_sites.select(*within, *SITE).distinct().persist(StorageLevel.MEMORY_AND_DISK)
    slots = slots.select(*within, *SITE, "city", "record_id").persist(StorageLevel.MEMORY_AND_DISK)
    kept = [sites, slots]
    try:
        stats = (
            sites.select(*SITE, F.lit(False).alias("_voter"))
            .unionByName(slots.select(*SITE, F.lit(True).alias("_voter")))
            .agg(
                F.min("latitude").alias("lat0"),
                F.max("latitude").alias("lat1"),
                F.min("longitude").alias("lon0"),
                F.max("longitude").alias("lon1"),
                F.count_if(~F.col("_voter")).alias("queries"),
                F.count_if("_voter").alias("voters"),
                F.approx_count_distinct(F.when(F.col("_voter"), F.struct(*SITE))).alias("voter_sites"),
                F.percentile_approx(F.when(F.col("_voter"), F.col("latitude")), [0.05, 0.95]).alias("lat_core"),
                F.percentile_approx(F.when(F.col("_voter"), F.col("longitude")), [0.05, 0.95]).alias("lon_core"),
            )
            .first()
        )
        if stats["queries"] == 0 or stats["voter_sites"] == 0:
            keys = slots.select(*within).schema.fields
            return spark.createDataFrame([], StructType([*keys, *spark.createDataFrame([], schema).schema.fields]))

        extent = max(stats["lat1"] - stats["lat0"], stats["lon1"] - stats["lon0"])
        # The last round's cell is wider than all the data, so its 3 x 3 block is everything.
        final_size = extent * 1.001 + 1e-6
        if not math.isfinite(final_size):
            raise ValueError("coordinates span more than a double can hold")
        # First cell: about one voter site per cell if sites were spread evenly
        # over the central 90 percent of voter coordinates, so a few far-off
        # coordinates cannot inflate it. Clustered data settles most candidates
        # in this round or the next.
        lat_core, lon_core = stats["lat_core"], stats["lon_core"]
        area = max(lat_core[1] - lat_core[0], 1e-6) * max(lon_core[1] - lon_core[0], 1e-6)
        first_size = min(final_size, math.sqrt(area / stats["voter_sites"]))
        # Where a cell may be full, the rounds start from smaller cells: stations crowd in cities.
        split = stats["voters"] > FULL_CELL
        while split and first_size > 1e-9 * final_size and _fullest_cell(slots, first_size, within) > FULL_CELL:
            first_size /= GROWTH
        core = max(lat_core[1] - lat_core[0], lon_core[1] - lon_core[0])
        sizes = _cell_sizes(first_size, core, final_size)

        # A coordinate's cell is uncertain by the last digits of the coordinate.
        rounding = (F.abs("q_lat") + F.abs("q_lon")) * F.lit(1e-15)
        settled_parts: list[DataFrame] = []
        pending, pending_count = sites, stats["queries"]
        for size in sizes:
            ranked = cut_lineage(
                _ranked_pairs(_block_queries(pending, size, within), _voter_cells(slots, size, within), k, elsewhere,
                              split, within)
            )
            if size == sizes[-1]:
                settled_parts.append(ranked)
                break
            done = (
                ranked.groupBy(*within, "q_lat", "q_lon")
                .agg(F.count(F.lit(1)).alias("n"), F.max("distance").alias("kth"))
                .where((F.col("n") == k) & (F.col("kth") < F.lit(size * _MARGIN) - rounding))
                .select(*within, F.col("q_lat").alias("latitude"), F.col("q_lon").alias("longitude"))
                .persist(StorageLevel.MEMORY_AND_DISK)
            )
            kept.append(done)
            settled_parts.append(
                ranked.join(done.select(*within, F.col("latitude").alias("q_lat"), F.col("longitude").alias("q_lon")),
                            [*within, "q_lat", "q_lon"], "left_semi")
            )
            settled = done.count()
            if settled == pending_count:
                break
            pending = cut_lineage(pending.join(done, [*within, *SITE], "left_anti"))
            pending_count -= settled

        result = settled_parts[0]
        for part in settled_parts[1:]:
            result = result.unionByName(part)
        # The settled rows are read back from checkpoints, so nothing persisted is needed past here.
        return cut_lineage(
            result.select(
                *within,
                F.col("q_lat").alias("latitude"),
                F.col("q_lon").alias("longitude"),
                F.col("neighbor_rank").cast("int").alias("neighbor_rank"),
                "neighbor_record_id",
                "neighbor_city",
                "distance",
            )
        )
    finally:
        for df in kept:
            df.unpersist()


def site_neighbors(parsed: DataFrame, k: int = K_NEIGHBORS) -> DataFrame:
    """k nearest voter rows for every distinct candidate coordinate of ``parsed``.

    The four columns the search needs are read once and kept while both sides
    are derived from them.
    """
    # Kept before filtering, so parsing is not pulled into the scan ahead of any re-spreading.
    points = parsed.select(*SITE, "city", "record_id").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        located_points = located(points)
        return nearest_sites(
            located_points.where(F.col("city").isNull()).select(*SITE),
            voter_slots(located_points.where(F.col("city").isNotNull()), k),
            k,
        )
    finally:
        points.unpersist()


def nearest_neighbors(parsed: DataFrame, k: int = K_NEIGHBORS) -> DataFrame:
    """The k nearest voter rows of every distinct candidate record_id, with distances."""
    per_site = site_neighbors(parsed, k)
    cand = candidates(parsed).select("record_id", *SITE).distinct()
    return cand.join(per_site, SITE).select(
        "record_id", "neighbor_rank", "neighbor_record_id", "neighbor_city", "distance"
    )


def vote(per_site: DataFrame) -> DataFrame:
    """Majority city per candidate coordinate; a tie goes to the code-point-first city."""
    counts = per_site.groupBy(*SITE, "neighbor_city").agg(F.count(F.lit(1)).cast("int").alias("votes"))
    w = Window.partitionBy(*SITE).orderBy(F.desc("votes"), F.asc("neighbor_city"))
    return (
        counts.withColumn("_pick", F.row_number().over(w))
        .where(F.col("_pick") == 1)
        .select(*SITE, F.col("neighbor_city").alias("predicted_city"), "votes")
    )


def site_predictions(parsed: DataFrame, k: int = K_NEIGHBORS) -> DataFrame:
    """Predicted city and its vote count for every candidate coordinate that has voters."""
    return vote(site_neighbors(parsed, k))


def impute_city(parsed: DataFrame, k: int = K_NEIGHBORS) -> DataFrame:
    """One row per distinct candidate record_id with its predicted city and vote count.

    A candidate with no voter at all gets a null city and null votes.
    """
    cand = candidates(parsed).select("record_id", *SITE).distinct()
    return cand.join(site_predictions(parsed, k), SITE, "left").select(
        "record_id", *SITE, "predicted_city", "votes"
    )


def evaluate_city_imputation(parsed: DataFrame, k: int = K_NEIGHBORS) -> DataFrame:
    """How often the neighbour vote finds the right city: city, rows, correct, accuracy.

    Every located row with a city is a test. Its city is predicted as a missing one
    would be, but without the rows at its own position, so that a station can't vote
    for itself. A test without a voter elsewhere is not correct. Cities compare exactly.
    """
    tests = parsed.select(*SITE, "city", "record_id").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        labelled = voters(tests)
        at_site = cut_lineage(labelled.groupBy(*SITE, "city").agg(F.count(F.lit(1)).alias("n")))
        found = vote(nearest_sites(at_site.select(*SITE), voter_slots(labelled, k), k, elsewhere=True))
    finally:
        tests.unpersist()
    right = F.when(F.col("predicted_city") == F.col("city"), F.col("n")).otherwise(0)
    per_city = at_site.join(found, SITE, "left").groupBy("city").agg(
        F.sum("n").alias("rows"), F.sum(right).alias("correct")
    )
    return per_city.select("city", "rows", "correct", (F.col("correct") / F.col("rows")).alias("accuracy"))


def fill_cities(parsed: DataFrame, predictions: DataFrame) -> DataFrame:
    """Write predicted cities into the candidate rows, leaving every other row as is.

    The predictions, one row per position, are broadcast, so that the table is read
    once and not shuffled. If they are too many for that, only candidate rows take part
    in a join. Adds ``imputed``: whether the row received a city.
    """
    sites = predictions.select(*[F.col(c).alias(f"_{c}") for c in SITE], "predicted_city")
    looked_up = sized_broadcast(sites)
    if looked_up is not sites:
        # A row that has a city looks for a null latitude, which finds nothing.
        wanted = F.when(F.col("city").isNull(), F.col("latitude"))
        beside = parsed.join(looked_up, (wanted == F.col("_latitude")) & (F.col("longitude") == F.col("_longitude")), "left")
        return beside.select(
            *[F.coalesce("city", "predicted_city").alias(c) if c == "city" else F.col(c) for c in parsed.columns],
            F.col("predicted_city").isNotNull().alias("imputed"),
        )
    cand = candidates(parsed)
    others = parsed.where(
        F.col("city").isNotNull() | F.col("latitude").isNull() | F.col("longitude").isNull()
    ).withColumn("imputed", F.lit(False))
    filled = (
        cand.join(predictions.select(*SITE, "predicted_city"), SITE, "left")
        .withColumn("city", F.col("predicted_city"))
        .withColumn("imputed", F.col("predicted_city").isNotNull())
        .drop("predicted_city")
    )
    return others.unionByName(filled.select(*others.columns))


def impute(parsed: DataFrame, k: int = K_NEIGHBORS) -> DataFrame:
    """``parsed`` with missing cities of located rows filled by the neighbour vote."""
    return fill_cities(parsed, site_predictions(parsed, k))


def approx_site_predictions(parsed: DataFrame, cell_degrees: float = 0.5, k: int = K_NEIGHBORS) -> DataFrame:
    """Approximate vote: neighbours are searched in a 3 x 3 block of fixed cells.

    One grid equi-join and one grouped top-k settle all candidates that have a
    voter in their block, though a neighbour just outside it may be missed. The
    few sites whose block is empty take the exact search.
    """
    slots = voter_slots(voters(parsed), k)
    sites = candidates(parsed).select(*SITE).distinct()
    near = cut_lineage(
        _ranked_pairs(_block_queries(sites, cell_degrees), _voter_cells(slots, cell_degrees), k)
        .withColumnRenamed("q_lat", "latitude")
        .withColumnRenamed("q_lon", "longitude")
    )
    alone = nearest_sites(sites.join(near, SITE, "left_anti"), slots, k)
    return vote(near.select(*SITE, "neighbor_city").unionByName(alone.select(*SITE, "neighbor_city")))


def approx_impute_city(parsed: DataFrame, cell_degrees: float = 0.5, k: int = K_NEIGHBORS) -> DataFrame:
    """Approximate counterpart of :func:`impute_city` built on a single grid pass."""
    cand = candidates(parsed).select("record_id", *SITE).distinct()
    return cand.join(approx_site_predictions(parsed, cell_degrees, k), SITE, "left").select(
        "record_id", *SITE, "predicted_city", "votes"
    )


def encode_cities(parsed: DataFrame) -> DataFrame:
    """Number the distinct cities of located, labelled rows 0..n-1 in code-point order."""
    cities = voters(parsed).select("city").distinct()
    coded = with_global_position(cities, [F.col("city")], name="code")
    return coded.select((F.col("code") - 1).cast("int").alias("code"), "city")


def decode_cities(codes: DataFrame, encoding: DataFrame) -> DataFrame:
    """Map a ``code`` column back to its city through an encoding table."""
    return codes.join(encoding, "code", "left")


def cross_border_imputations(parsed: DataFrame, k: int = K_NEIGHBORS) -> DataFrame:
    """Imputed candidates whose chosen voters all carry another country label.

    One neighbour search feeds both the vote and the voters' labels. Labels
    compare exactly and null equals null; ``voter_countries`` lists the
    distinct non-null voter labels in code-point order.
    """
    per_site = site_neighbors(parsed, k)
    predictions = vote(per_site).where(F.col("predicted_city").isNotNull())
    chosen_ids = per_site.select("neighbor_record_id").distinct()
    voter_labels = (
        voters(parsed)
        .select(F.col("record_id").alias("neighbor_record_id"), F.col("country_label").alias("voter_label"))
        .join(chosen_ids, "neighbor_record_id", "left_semi")
        .distinct()
    )
    labelled = per_site.join(voter_labels, "neighbor_record_id")
    cand = candidates(parsed).select("record_id", *SITE, "country_label").distinct()
    joined = cand.join(predictions, SITE).join(labelled, SITE)
    per_candidate = joined.groupBy("record_id", "country_label", "predicted_city").agg(
        F.count_if(F.col("voter_label").eqNullSafe(F.col("country_label"))).alias("_same"),
        F.array_sort(F.collect_set("voter_label")).alias("voter_countries"),
    )
    return per_candidate.where(F.col("_same") == 0).select(
        "record_id", F.col("country_label").alias("own_country"), "predicted_city", "voter_countries"
    )
