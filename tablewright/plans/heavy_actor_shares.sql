-- DuckDB reference for actors with at least one percent of distinct events.
WITH n AS (SELECT count(DISTINCT event_id) AS n FROM activity_log),
c AS (SELECT actor.id AS actor_id, count(DISTINCT event_id) AS events FROM activity_log WHERE actor.id IS NOT NULL GROUP BY 1)
SELECT actor_id, events, CAST(events AS DOUBLE) / n AS share FROM c, n WHERE events >= 0.01 * n
