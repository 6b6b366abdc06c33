"""Co-appearance graph jobs: hero names, degrees, the most connected heroes,
neighbour and pair counts, degrees of separation, components and PageRank.

A hero's degree counts list entries, not distinct neighbours: repeats,
self-links and repeated lines all count, edges are not mirrored, and a bare id
has degree 0 (so degrees are summed list sizes; nothing is exploded).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.operators.aggregates import count_by, top_k, top_one
from countwise.operators.graph import (
    adjacency_entries,
    all_nodes,
    bfs_distances,
    connected_components,
    pagerank,
    undirected_edges,
)
from countwise.operators.lookup import pick_per_key, require_present
from countwise.session import checkpoint_root
from countwise.sources.tables import read_table
from countwise.sources.text_formats import parse_name_lines


def parse_hero_names(hero_names: DataFrame, on_malformed: str = "drop") -> DataFrame:
    """One name per hero id from raw ``id "NAME"`` lines; the valid line with the
    smallest line_no wins."""
    parsed = parse_name_lines(hero_names, on_malformed)
    return pick_per_key(parsed, "hero_id", "line_no", ["name"], latest=False)


def hero_degree(hero_links: DataFrame) -> DataFrame:
    """Summed list sizes per hero over all its lines."""
    return hero_links.groupBy("hero_id").agg(F.sum(F.size("co_heroes")).cast("long").alias("degree"))


HERO_DEGREE_SQL = "SELECT hero_id, CAST(sum(len(co_heroes)) AS BIGINT) AS degree FROM hero_links GROUP BY hero_id"

# DuckDB: the same name rules as parse_name_lines, over hero_names.
HERO_NAMES_SQL = r"""
WITH p AS (
  SELECT line_no, regexp_replace(split_part(line, '"', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS id_text,
         split_part(line, '"', 2) AS name
  FROM hero_names WHERE regexp_matches(line, '^[^"]*"+[^"]'))
SELECT CAST(id_text AS BIGINT) AS hero_id, arg_min(name, line_no) AS name
FROM p WHERE regexp_full_match(id_text, '[+-]?[0-9]+') GROUP BY 1
"""


def _names_of(winners: DataFrame, hero_names: DataFrame, on_missing: str) -> DataFrame:
    """Attach names to a handful of winners: the names are narrowed to the
    winners' ids first (a broadcast of at most a few rows), then joined back."""
    names = parse_hero_names(hero_names).join(F.broadcast(winners.select("hero_id")), "hero_id")
    out = winners.join(names, "hero_id", "left")
    if on_missing == "error":
        out = out.withColumn("name", require_present(F.col("name"), "the hero has no valid name line"))
    return out


def most_connected_hero(hero_links: DataFrame, hero_names: DataFrame, on_missing: str = "null") -> DataFrame:
    """The hero of highest degree (ties to the larger id), with its name."""
    best = top_one(hero_degree(hero_links), [F.desc("degree"), F.desc("hero_id")])
    return _names_of(best, hero_names, on_missing).select("hero_id", "name", "degree")


MOST_CONNECTED_HERO_SQL = f"""
WITH d AS ({HERO_DEGREE_SQL}), n AS ({HERO_NAMES_SQL}),
     b AS (SELECT * FROM d ORDER BY degree DESC, hero_id DESC LIMIT 1)
SELECT b.hero_id, n.name, b.degree FROM b LEFT JOIN n USING (hero_id)
"""


def top_connected_heroes(hero_links: DataFrame, hero_names: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` heroes of highest degree (ties to the larger id), with names."""
    best = top_k(hero_degree(hero_links), [F.desc("degree"), F.desc("hero_id")], k)
    return _names_of(best, hero_names, "null").select("rank", "hero_id", "name", "degree").orderBy("rank")


TOP_CONNECTED_HEROES_SQL = f"""
WITH d AS ({HERO_DEGREE_SQL}), n AS ({HERO_NAMES_SQL}),
     r AS (SELECT *, row_number() OVER (ORDER BY degree DESC, hero_id DESC) AS rank FROM d)
SELECT CAST(rank AS INTEGER) AS rank, r.hero_id, n.name, r.degree FROM r LEFT JOIN n USING (hero_id)
WHERE rank <= 10 ORDER BY rank
"""


def hero_distinct_neighbors(hero_links: DataFrame) -> DataFrame:
    """Distinct other ids over each hero's lists (0 for empty or self-only lists)."""
    entries = hero_links.select("hero_id", F.explode_outer("co_heroes").alias("x"))
    other = F.when(F.col("x") != F.col("hero_id"), F.col("x"))
    return entries.groupBy("hero_id").agg(F.countDistinct(other).alias("n_neighbors"))


HERO_DISTINCT_NEIGHBORS_SQL = """
WITH e AS (SELECT hero_id, unnest(CASE WHEN len(co_heroes) = 0 THEN [NULL::BIGINT] ELSE co_heroes END) AS x FROM hero_links)
SELECT hero_id, count(DISTINCT CASE WHEN x <> hero_id THEN x END) AS n_neighbors FROM e GROUP BY hero_id
"""


def hero_degree_histogram(hero_links: DataFrame) -> DataFrame:
    """Number of heroes per degree value."""
    return count_by(hero_degree(hero_links), "degree", "n_heroes")


HERO_DEGREE_HISTOGRAM_SQL = f"SELECT degree, count(*) AS n_heroes FROM ({HERO_DEGREE_SQL}) GROUP BY degree"


def hero_pair_coappearance(hero_links: DataFrame) -> DataFrame:
    """Entries linking each unordered pair ``hero_a < hero_b``, either direction."""
    e = adjacency_entries(hero_links).where(F.col("src") != F.col("dst"))
    pairs = e.select(F.least("src", "dst").alias("hero_a"), F.greatest("src", "dst").alias("hero_b"))
    return count_by(pairs, ["hero_a", "hero_b"])


HERO_PAIR_COAPPEARANCE_SQL = """
WITH e AS (SELECT hero_id AS s, unnest(co_heroes) AS d FROM hero_links)
SELECT least(s, d) AS hero_a, greatest(s, d) AS hero_b, count(*) AS n FROM e WHERE s <> d GROUP BY 1, 2
"""


def hero_separation_degrees(hero_links: DataFrame, start: int = 3) -> DataFrame:
    """Fewest co-appearance links from ``start`` to each reachable hero."""
    dist = bfs_distances(undirected_edges(hero_links), start)
    return dist.select(F.col("id").alias("hero_id"), F.col("distance").cast("int").alias("distance"))


def hero_connected_components(hero_links: DataFrame) -> DataFrame:
    """Smallest id of each hero's connected component, over all ids."""
    labels = connected_components(all_nodes(hero_links), undirected_edges(hero_links))
    return labels.select(F.col("id").alias("hero_id"), F.col("label").alias("component_id"))


def hero_pagerank(hero_links: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank over distinct directed links ``hero -> entry`` without self-links."""
    edges = adjacency_entries(hero_links).where(F.col("src") != F.col("dst")).distinct()
    ranks = pagerank(all_nodes(hero_links), edges, damping)
    return ranks.select(F.col("id").alias("hero_id"), "rank")


def hero_triangles(hero_links: DataFrame) -> DataFrame:
    """Linked heroes, closed trios and clustering of every hero.

    Each link points to its end with more links, so even a hub has few links going out and
    the pairs tested for a third link stay few."""
    checkpoint_root(hero_links.sparkSession)
    entries = adjacency_entries(hero_links).where(F.col("src") != F.col("dst"))
    links = entries.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct().checkpoint()
    degrees = count_by(links.select(F.explode(F.array("a", "b")).alias("id")), "id", "n_linked").checkpoint()
    ranked = links.join(degrees.select(F.col("id").alias("a"), F.col("n_linked").alias("na")), "a").join(
        degrees.select(F.col("id").alias("b"), F.col("n_linked").alias("nb")), "b"
    )
    one, other = F.struct(F.col("na").alias("n"), F.col("a").alias("id")), F.struct(F.col("nb").alias("n"), F.col("b").alias("id"))
    out = ranked.select(F.least(one, other)["id"].alias("low"), F.greatest(one, other)["id"].alias("high")).checkpoint()
    wedges = out.select("low", F.col("high").alias("x")).join(out.select("low", F.col("high").alias("y")), "low").where(
        F.col("x") < F.col("y")
    )
    closed = wedges.join(links, (F.col("x") == F.col("a")) & (F.col("y") == F.col("b")))
    triangles = count_by(closed.select(F.explode(F.array("low", "x", "y")).alias("id")), "id", "n_triangles")
    n, t = F.coalesce("n_linked", F.lit(0)), F.coalesce("n_triangles", F.lit(0))
    return all_nodes(hero_links).join(degrees, "id", "left").join(triangles, "id", "left").select(
        F.col("id").alias("hero_id"),
        n.alias("n_linked"),
        t.alias("n_triangles"),
        F.when(n >= 2, t / (n * (n - 1) / 2)).alias("clustering"),
    )


HERO_TRIANGLES_SQL = """
WITH e AS (SELECT hero_id AS s, unnest(co_heroes) AS d FROM hero_links),
     l AS (SELECT DISTINCT s, d FROM (SELECT s, d FROM e UNION ALL SELECT d, s FROM e) WHERE s <> d),
     ids AS (SELECT hero_id AS id FROM hero_links UNION SELECT d FROM e WHERE d IS NOT NULL),
     n AS (SELECT s AS id, count(*) AS n FROM l GROUP BY s),
     t AS (SELECT x.s AS id, count(*) AS t FROM l x JOIN l y ON x.s = y.s AND x.d < y.d
           JOIN l z ON z.s = x.d AND z.d = y.d GROUP BY x.s)
SELECT ids.id AS hero_id, coalesce(n, 0) AS n_linked, coalesce(t, 0) AS n_triangles,
       CASE WHEN n >= 2 THEN coalesce(t, 0) / (n * (n - 1) / 2) END AS clustering
FROM ids LEFT JOIN n USING (id) LEFT JOIN t USING (id)
"""


def _links(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hero_links")


def parse_hero_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_hero_names(read_table(spark, data_dir, "hero_names"))


def hero_degree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hero_degree(_links(spark, data_dir))


def most_connected_hero_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return most_connected_hero(_links(spark, data_dir), read_table(spark, data_dir, "hero_names"))


def top_connected_heroes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_connected_heroes(_links(spark, data_dir), read_table(spark, data_dir, "hero_names"))


def hero_distinct_neighbors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hero_distinct_neighbors(_links(spark, data_dir))


def hero_degree_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hero_degree_histogram(_links(spark, data_dir))


def hero_pair_coappearance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hero_pair_coappearance(_links(spark, data_dir))


def hero_separation_degrees_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hero_separation_degrees(_links(spark, data_dir))


def hero_connected_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hero_connected_components(_links(spark, data_dir))


def hero_pagerank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hero_pagerank(_links(spark, data_dir))


def hero_triangles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hero_triangles(_links(spark, data_dir))
