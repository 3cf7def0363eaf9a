"""Registered customers that names outside the register may stand for."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastmile.operators.extract import distinct_deliveries

PIECE = 3
#: Longs in a signature.
WORDS = 4
BITS = [f"bits{i}" for i in range(WORDS)]
#: Names are looked up by their size in steps of this many pieces.
BAND = 4
#: Names take few bytes but much work, so they are dealt to this many tasks.
TASKS = 64
#: Keeps rounding from ruling out a pair; scores are compared exactly in the end.
SLACK = 1e-6


def plain_name(name: Column) -> Column:
    return F.trim(F.lower(name))


def pieces(name: Column) -> Column:
    """The distinct runs of three characters in a name."""
    starts = F.sequence(F.lit(1), F.char_length(name) - PIECE + 1)
    return F.when(F.char_length(name) >= PIECE, F.array_distinct(F.transform(starts, lambda i: F.substring(name, i, F.lit(PIECE)))))


def signature(piece: Column) -> list[Column]:
    """Aggregates of a name's pieces that tell how many pieces two names at least don't share.

    Each piece flips one of 256 bits, so two signatures differ in no more bits
    than there are pieces that only one of the names has.
    """
    bit = F.pmod(F.xxhash64(piece), F.lit(64 * WORDS))
    flipped = F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))
    return [F.bit_xor(F.when(bit.between(64 * i, 64 * i + 63), flipped).otherwise(F.lit(0).cast("long"))).alias(f"bits{i}") for i in range(WORDS)]


def similar_names(left: DataFrame, right: DataFrame, least: float = 0.5) -> DataFrame:
    """Pairs (``left``, ``right``, ``score``) of names that share enough of their pieces.

    The score is the share of common pieces among all pieces of the two; both
    inputs have distinct names in a column ``name``. Pieces are put in order,
    the rarest first. How many pieces two names must share follows from their
    sizes, and the first piece they share must leave room for the others. So
    names are looked up by their first few pieces and by the sizes for which
    there is room, and frequent pieces are hardly ever looked up. Signatures
    then rule out nearly all other pairs before any pieces are compared.
    """
    single = (left.select("name", F.lit(0).alias("side")).unionByName(right.select("name", F.lit(1).alias("side")))
              .repartition(TASKS, "name").select("name", "side", F.explode(pieces(F.col("name"))).alias("piece")))
    ordered = (single.join(single.groupBy("piece").agg(F.count(F.lit(1)).alias("n")), "piece").groupBy("name", "side")
               .agg(F.sort_array(F.collect_list(F.struct("n", "piece"))).alias("pieces"), F.count(F.lit(1)).alias("size"), *signature(F.col("piece"))))
    share = least / (1 + least)  # of the pieces of both names, counted twice where both have them

    def looked_up(side: int, name: str) -> DataFrame:
        """Names by piece, with the number of pieces from that one on (``room``)."""
        return (ordered.where(F.col("side") == side)
                .select(F.col("name").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in ("size", *BITS)], F.posexplode("pieces").alias("place", "found"))
                .withColumns({"piece": F.col("found.piece"), f"{name}_room": F.col(f"{name}_size") - F.col("place")})
                .where(F.col(f"{name}_room") >= F.col(f"{name}_size") * F.lit(least) - SLACK).drop("place", "found"))

    smallest, largest = F.col("left_size") * F.lit(least), F.col("left_room") / F.lit(share) - F.col("left_size")
    bands = F.sequence(F.floor((smallest - SLACK) / BAND), F.floor((largest + SLACK) / BAND))
    a = looked_up(0, "left").withColumn("band", F.explode(bands))
    b = looked_up(1, "right").withColumn("band", F.floor(F.col("right_size") / BAND))
    both = F.col("left_size") + F.col("right_size")
    needed = both * F.lit(share) - SLACK
    unshared = reduce(Column.__add__, [F.bit_count(F.col(f"left_{c}").bitwiseXOR(F.col(f"right_{c}"))) for c in BITS])
    # The score needs a grouped value, so it is computed for the pairs that are left and not within the join.
    pairs = (a.join(b, ["piece", "band"]).where((F.least("left_room", "right_room") >= needed) & (unshared <= both - 2 * needed))
             .groupBy("left", "right").agg(F.max(both).alias("both")))
    shared = F.size(F.array_intersect(pieces(F.col("left")), pieces(F.col("right"))))
    return pairs.select("left", "right", (shared / (F.col("both") - shared)).alias("score")).where(F.col("score") >= least)


def unregistered_customer_matches(customers: DataFrame, deliveries: DataFrame, legacy: DataFrame) -> DataFrame:
    """Names on deliveries that the register lacks, each with the registered names that are like it."""
    registered = customers.select(plain_name(F.col("customer_name")).alias("name")).distinct()
    used = (distinct_deliveries(deliveries.select("delivery_id", "customer_name")).select("customer_name")
            .unionByName(legacy.select("customer_name"))
            .groupBy(plain_name(F.col("customer_name")).alias("name")).agg(F.count(F.lit(1)).alias("deliveries")))
    unknown = used.join(registered, "name", "left_anti")
    return (similar_names(unknown, registered).join(unknown, F.col("left") == F.col("name"))
            .select(F.col("left").alias("unregistered_name"), F.col("right").alias("registered_name"), "score", "deliveries"))


# Reference SQL (DuckDB dialect) over tables registered under their own names.
UNREGISTERED_CUSTOMER_MATCHES_SQL = """
WITH r AS (SELECT DISTINCT trim(lower(customer_name), ' ') AS name FROM customers),
u AS (
  SELECT trim(lower(customer_name), ' ') AS name, count(*) AS deliveries
  FROM (SELECT customer_name FROM (SELECT DISTINCT * FROM deliveries) UNION ALL SELECT customer_name FROM legacy_deliveries)
  GROUP BY 1 HAVING name NOT IN (SELECT name FROM r)
),
p AS (SELECT name, list_distinct([name[i:i + 2] FOR i IN range(1, length(name) - 1)]) AS parts
      FROM (SELECT name FROM r UNION SELECT name FROM u) WHERE length(name) >= 3)
SELECT * FROM (
  SELECT u.name AS unregistered_name, r.name AS registered_name,
         len(list_intersect(a.parts, b.parts)) / len(list_distinct(a.parts || b.parts)) AS score, deliveries
  FROM u JOIN p a USING (name), r JOIN p b USING (name)
) WHERE score >= 0.5
"""
