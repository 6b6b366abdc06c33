"""The shape of the co-appearance graph: its dense core, the ties that hold it together and
how far heroes reach. Two heroes are linked when either is in a list on a line of the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.operators.graph import all_nodes, connected_components, core_numbers, undirected_edges
from countwise.operators.reach import reached_nodes
from countwise.plans.heroes import hero_pair_coappearance
from countwise.session import checkpoint_root
from countwise.sources.tables import read_table

REACH = 3


def _ids(hero_links: DataFrame) -> DataFrame:
    return all_nodes(hero_links).where(F.col("id").isNotNull())


def hero_core_numbers(hero_links: DataFrame) -> DataFrame:
    """The largest k for which a group of heroes contains the hero and links each of its members
    to at least k others in the group; 0 for a hero without links."""
    cores = core_numbers(undirected_edges(hero_links))
    return _ids(hero_links).join(cores, "id", "left").select(
        F.col("id").alias("hero_id"), F.coalesce("core", F.lit(0)).cast("int").alias("core")
    )


def hero_backbone(hero_links: DataFrame) -> DataFrame:
    """The strongest ties that still connect all that the graph connects, without a cycle.

    In each round every group of connected heroes takes its strongest tie to another group
    (ties of equal strength go by their ids), and groups that are tied become one. So the number of
    rounds grows with the logarithm of the number of heroes."""
    checkpoint_root(hero_links.sparkSession)
    pairs = hero_pair_coappearance(hero_links)
    tie = F.struct((-F.col("n")).alias("weakness"), "hero_a", "hero_b").alias("tie")
    open_ = pairs.select(F.col("hero_a").alias("src"), F.col("hero_b").alias("dst"), tie).checkpoint()
    taken = open_.limit(0).select("tie.*")
    while not open_.isEmpty():
        both = open_.unionByName(open_.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "tie"))
        strongest = both.groupBy("src").agg(F.min("tie").alias("tie"))
        chosen = open_.join(strongest.select("tie").distinct(), "tie").checkpoint()
        taken = taken.unionByName(chosen.select("tie.*"))
        groups = connected_components(both.select(F.col("src").alias("id")).distinct(), chosen).checkpoint()
        moved = open_.join(groups.select(F.col("id").alias("src"), F.col("label").alias("one")), "src").join(
            groups.select(F.col("id").alias("dst"), F.col("label").alias("two")), "dst"
        )
        apart = moved.where("one <> two").select(F.least("one", "two").alias("src"), F.greatest("one", "two").alias("dst"), "tie")
        open_ = apart.groupBy("src", "dst").agg(F.min("tie").alias("tie")).checkpoint()
    return taken.select("hero_a", "hero_b", (-F.col("weakness")).alias("n"))


def hero_reach(hero_links: DataFrame, distance: int = REACH) -> DataFrame:
    """About how many heroes a hero reaches over at most 1, 2, ... links, itself included.

    Each hero carries a small sketch of whom it reaches, and each round merges the sketches of its
    neighbours into its own (`reached_nodes`)."""
    found = reached_nodes(_ids(hero_links), undirected_edges(hero_links), distance)
    return found.select(F.col("id").alias("hero_id"), "distance", F.col("reached").alias("est_heroes"))


def hero_core_numbers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hero_core_numbers(read_table(spark, data_dir, "hero_links"))


def hero_backbone_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hero_backbone(read_table(spark, data_dir, "hero_links"))


def hero_reach_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hero_reach(read_table(spark, data_dir, "hero_links"))
