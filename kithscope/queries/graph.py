"""Follow graph structure and similarity queries."""

from pyspark.sql import DataFrame, SparkSession

from kithscope.operators.graph import cohesion, influence, neighbours, similarity
from kithscope.queries import sql_parts as sql
from kithscope.queries.dataset import read

_FRIENDS = (
    "friends AS (SELECT id1, id2 FROM follows INTERSECT SELECT id2, id1 FROM follows)"
)


def co_visited_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's five most similar pages by Jaccard similarity of their visitors."""
    return neighbours.co_visited_pages(*read(spark, data_dir, "activity_log"))


CO_VISITED_PAGES_SQL = """
WITH visits AS (
    SELECT by_who, what_page, count(*) OVER (PARTITION BY what_page) AS size
    FROM activity_log WHERE by_who IS NOT NULL AND what_page IS NOT NULL GROUP BY 1, 2)
SELECT what_page, (row_number() OVER (PARTITION BY what_page ORDER BY similarity DESC, other_page))::INT AS place,
       other_page, common_visitors, similarity
FROM (SELECT a.what_page, b.what_page AS other_page, count(*) AS common_visitors,
             count(*) / (max(a.size + b.size) - count(*)) AS similarity
      FROM visits a JOIN visits b ON a.by_who = b.by_who AND a.what_page <> b.what_page GROUP BY 1, 2)
WHERE common_visitors >= 3 QUALIFY place <= 5"""


def follow_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to five accounts per user from those followed by the people they follow."""
    return neighbours.follow_suggestions(*read(spark, data_dir, "follow_edges"))


FOLLOW_SUGGESTIONS_SQL = f"""
WITH {sql.FOLLOWS_CTE}
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY n_links DESC, suggested_id))::INT AS place, suggested_id,
       n_links
FROM (SELECT a.id1 AS id, b.id2 AS suggested_id, count(*) AS n_links
      FROM follows a JOIN follows b ON a.id2 = b.id1 AND a.id1 <> b.id2 GROUP BY 1, 2)
ANTI JOIN follows ON id1 = id AND id2 = suggested_id QUALIFY place <= 5"""


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user pairs whose followed accounts have high Jaccard similarity, with no false negatives."""
    return similarity.similar_users(*read(spark, data_dir, "follow_edges"))


APPROX_SIMILAR_USERS_SQL = f"""
WITH {sql.FOLLOWS_CTE}, sized AS (SELECT *, count(*) OVER (PARTITION BY id1) AS size FROM follows QUALIFY size >= 5)
SELECT a.id1 AS a_id, b.id1 AS b_id, count(*) AS common_follows,
       count(*) / (max(a.size + b.size) - count(*)) AS similarity
FROM sized a JOIN sized b ON a.id2 = b.id2 AND a.id1 < b.id1 GROUP BY 1, 2 HAVING similarity >= 0.5"""


def follow_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's triangle count and local clustering coefficient."""
    return cohesion.follow_triangles(*read(spark, data_dir, "follow_edges"))


FOLLOW_TRIANGLES_SQL = f"""
WITH {sql.FOLLOWS_CTE}, links AS (SELECT id1, id2 FROM follows UNION SELECT id2, id1 FROM follows),
corners AS (
    SELECT unnest([a.id1, a.id2, b.id2]) AS id
    FROM links a JOIN links b ON b.id1 = a.id2 JOIN links c ON c.id1 = a.id1 AND c.id2 = b.id2
    WHERE a.id1 < a.id2 AND b.id1 < b.id2)
SELECT id, neighbours, coalesce(n, 0) AS triangles,
       CASE WHEN neighbours > 1 THEN 2 * triangles / (neighbours * (neighbours - 1)) ELSE 0 END AS coefficient
FROM (SELECT id1 AS id, count(*) AS neighbours FROM links GROUP BY 1)
LEFT JOIN (SELECT id, count(*) AS n FROM corners GROUP BY 1) USING (id)"""


def influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's PageRank after twenty iterations."""
    return influence.influence_rank(*read(spark, data_dir, "follow_edges"))


_RANK_STEPS = "".join(f""",
scores{n + 1} AS MATERIALIZED (
    SELECT id, n_follows, 0.15 + 0.85 * (coalesce(received, 0) + avg(if(n_follows = 0, score, 0)) OVER ()) AS score
    FROM scores{n} LEFT JOIN (
        SELECT id2 AS id, sum(score / n_follows) AS received FROM follows JOIN scores{n} ON id = id1
        GROUP BY 1) USING (id))""" for n in range(20))
INFLUENCE_RANK_SQL = f"""
WITH {sql.FOLLOWS_CTE},
scores0 AS MATERIALIZED (
    SELECT id, (SELECT count(*) FROM follows WHERE id1 = id) AS n_follows, 1::DOUBLE AS score
    FROM (SELECT id1 AS id FROM follows UNION SELECT id2 FROM follows)){_RANK_STEPS}
SELECT id, score FROM scores20"""


def friend_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the mutual-follow graph."""
    return cohesion.friend_groups(*read(spark, data_dir, "follow_edges"))


FRIEND_GROUPS_SQL = f"""
WITH RECURSIVE {sql.FOLLOWS_CTE}, {_FRIENDS},
reached(id, origin) AS (
    SELECT id1, id1 FROM friends GROUP BY 1 HAVING id1 < min(id2)
    UNION SELECT id2, origin FROM reached JOIN friends ON id1 = id WHERE origin < id2)
SELECT id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size FROM reached GROUP BY 1"""


def follower_reach_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum hop count from the most followed user to each user reachable through followers."""
    return influence.follower_reach_hops(*read(spark, data_dir, "follow_edges"))


FOLLOWER_REACH_HOPS_SQL = f"""
WITH RECURSIVE {sql.FOLLOWS_CTE},
reached(id, hops, via_id) USING KEY (id) AS (
    (SELECT id2, 0, NULL::BIGINT FROM follows GROUP BY 1 ORDER BY count(*) DESC, id2 LIMIT 1)
    UNION ALL
    SELECT id1, min(hops) + 1, min(id2) FROM reached JOIN follows ON id2 = id
    WHERE id1 NOT IN (SELECT id FROM recurring.reached) GROUP BY 1)
SELECT * FROM reached"""


def follow_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the mutual-follow graph using ten iterations of label propagation."""
    return cohesion.follow_communities(*read(spark, data_dir, "follow_edges"))


_LABEL_STEPS = "".join(
    f""",
labels{n + 1} AS MATERIALIZED (
    SELECT id1 AS id, first(community ORDER BY votes DESC, community) AS community
    FROM (SELECT id1, community, count(*) AS votes FROM voters JOIN labels{n} ON id = id2 GROUP BY 1, 2) GROUP BY 1)"""
    for n in range(10)
)
FOLLOW_COMMUNITIES_SQL = f"""
WITH {sql.FOLLOWS_CTE}, {_FRIENDS},
labels0 AS (SELECT DISTINCT id1 AS id, id1 AS community FROM friends),
voters AS MATERIALIZED (FROM friends UNION ALL FROM labels0){_LABEL_STEPS}
SELECT id, community, count(*) OVER (PARTITION BY community) AS community_size FROM labels10"""
