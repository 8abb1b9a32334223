"""The stop network: stops linked by the trips that run between them.

Both jobs iterate a few DataFrame joins until nothing changes.  The node
tables are small next to the visits (one row per stop), every round is a
distributed join plus aggregation, and lineage is cut each round with
``checkpoint`` so a lost executor recomputes one round, not all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.clock import service_minute
from headway.functions.keys import stop_key, stop_number
from headway.operators.rows import TRIP_KEY, distinct_visits, join_trips, trip_window
from headway.session import cut_lineage, new_scratch_dir

def stop_links(stop_times: DataFrame) -> DataFrame:
    """Undirected links ``(src, dst)`` between stops visited one after the
    other by a trip, in both directions; stops are keyed across feeds."""
    w = trip_window()
    visits = distinct_visits(stop_times).withColumn("_stop", stop_key("stop_id"))
    pairs = (visits.withColumn("_next", F.lead("_stop").over(w))
             .where(F.col("_next").isNotNull() & (F.col("_next") != F.col("_stop")))
             .select(F.col("_stop").alias("a"), F.col("_next").alias("b")).dropDuplicates())
    both = pairs.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        pairs.select(F.col("b").alias("src"), F.col("a").alias("dst")))
    return both.dropDuplicates()


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    Each round takes, for every node, the smallest label among itself and
    its neighbours, then jumps pointers (a node adopts its label's label).
    Labels only decrease and stay inside the component, so the fixed point
    is the component minimum; pointer jumping keeps the number of rounds
    near the logarithm of the component diameter.
    """
    links = links.transform(cut_lineage)  # every round reads them
    labels = nodes.select(F.col("node"), F.col("node").alias("label")).transform(cut_lineage)
    while True:  # labels only decrease, so this ends
        from_neighbours = (links.join(labels.withColumnRenamed("node", "src"), "src")
                           .groupBy(F.col("dst").alias("node")).agg(F.min("label").alias("_nl")))
        lowered = (labels.join(from_neighbours, "node", "left")
                   .select("node", F.least("label", F.coalesce("_nl", "label")).alias("label")))
        parent = lowered.select(F.col("node").alias("label"), F.col("label").alias("_jump"))
        jumped = (lowered.join(parent, "label", "left")
                  .select("node", F.least("label", F.coalesce("_jump", "label")).alias("label")))
        jumped = jumped.transform(cut_lineage)
        changed = jumped.join(labels.withColumnRenamed("label", "_old"), "node").where(
            F.col("label") != F.col("_old")).limit(1).count()
        labels = jumped
        if changed == 0:
            break
    return labels


def stop_components(stop_times: DataFrame) -> DataFrame:
    """Every visited stop with its component (smallest stop by text) and size."""
    nodes = stop_times.select(stop_key("stop_id").alias("node")).dropDuplicates()
    labels = connected_components(nodes, stop_links(stop_times))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return (labels.join(sizes, "label")
            .select(F.col("node").alias("stop"), F.col("label").alias("component"), "size"))


def earliest_arrivals(stop_times: DataFrame, trips: DataFrame, origin: int = 9000001,
                      depart_minute: int = 420, service_id: str = "1") -> DataFrame:
    """Earliest arrival at every stop reachable from ``origin`` and the fewest
    rides achieving it.

    Round ``r`` finds, for every trip, the first visit (in ``stop_sequence``
    order) that a rider could board with at most ``r - 1`` earlier rides,
    and then every later visit of that trip is reachable with ``r`` rides.
    Rounds stop when no stop's arrival improves, so the round of the last
    improvement is the fewest rides for the earliest time.
    """
    spark = stop_times.sparkSession
    # Every round reads all visits, so they are kept as four numbers each.
    t = (trips.where(F.col("service_id") == service_id).select(*TRIP_KEY).dropDuplicates()
         .withColumn("trip", F.monotonically_increasing_id()).transform(cut_lineage))
    folder = new_scratch_dir(spark, "visits")
    (join_trips(stop_times.select(*TRIP_KEY, "stop_sequence", "stop_id", "arrival_time"), t)
     .select("trip", "stop_sequence", stop_number("stop_id").alias("stop"), service_minute("arrival_time").alias("minute"))
     .where(F.col("stop").isNotNull() & F.col("minute").isNotNull()).write.parquet(folder))
    visits = spark.read.parquet(folder)
    best = spark.createDataFrame([(origin, depart_minute, 0)], "stop long, arrival int, rides int")
    frontier = best
    ride = 0
    while True:  # arrivals only improve, so this ends
        ride += 1
        boards = (visits.join(frontier.select("stop", F.col("arrival").alias("_ready")), "stop")
                  .where(F.col("minute") >= F.col("_ready"))
                  .groupBy("trip").agg(F.min("stop_sequence").alias("_board_seq")))
        reached = (visits.join(boards.hint("shuffle_hash"), "trip")
                   .where(F.col("stop_sequence") > F.col("_board_seq"))
                   .groupBy("stop").agg(F.min("minute").alias("arrival")))
        improved = (reached.join(best.select("stop", F.col("arrival").alias("_best")), "stop", "left")
                    .where(F.col("_best").isNull() | (F.col("arrival") < F.col("_best")))
                    .select("stop", "arrival", F.lit(ride).alias("rides"))
                    .transform(cut_lineage))
        if improved.isEmpty():
            break
        best = (best.join(improved.select("stop"), "stop", "left_anti").unionByName(improved)
                .transform(cut_lineage))
        # Only stops whose arrival improved can open new boardings.
        frontier = improved
    return (best.where(F.col("rides") > 0)
            .select(F.col("stop").alias("stop_number"), F.col("arrival").cast("int"),
                    F.col("rides").cast("int")))
