"""Gap-free hourly counts, and jobs that compare the sites of the network with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countflow.operators import network
from countflow.sources import tables

COMPLETED_HOURS = "completed_hourly_counts"


def _hours(spark: SparkSession, source_dir: str) -> DataFrame:
    return network.completed_hours(tables.counter_readings(spark, source_dir))


def completed_hourly_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish ``completed_hourly_counts``: every hour of every site, with marked estimates for missing counts."""
    return tables.publish(_hours(spark, source_dir), COMPLETED_HOURS, sort_by=["site_id", "hour_start"])


def network_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly growth of the whole network on a year earlier, over sites counted in both months."""
    return network.network_growth(_hours(spark, source_dir))


def similar_sites(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every site, the five whose daily traffic moves most like its own."""
    return network.similar_sites(_hours(spark, source_dir))


def traffic_level_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each site's traffic changed most against the rest of the network, and by how much."""
    return network.level_shifts(_hours(spark, source_dir))


# Expected-result SQL (DuckDB dialect) over the raw tables registered as views.

COMPLETED_HOURS_SQL = r"""
WITH files AS (
  SELECT source_file, max(exported_at) AS exported_at FROM counter_readings GROUP BY source_file
), readings AS (
  SELECT r.site_id, date_trunc('hour', try_cast(replace(r.record_time, 'T', ' ') AS TIMESTAMP)) AS hour_start,
         f.exported_at, r.source_file,
         CASE WHEN r.count_outgoing = 0 THEN r.count_incoming END AS incoming,
         CASE WHEN r.count_incoming = 0 THEN r.count_outgoing END AS outgoing
  FROM counter_readings r JOIN files f ON r.source_file IS NOT DISTINCT FROM f.source_file
  WHERE regexp_full_match(r.record_time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}')
), valid AS (
  SELECT * FROM readings WHERE hour_start IS NOT NULL
), counts AS (
  SELECT site_id, hour_start, 'in' AS way, incoming AS n, exported_at, source_file FROM valid WHERE incoming IS NOT NULL
  UNION ALL SELECT site_id, hour_start, 'out', outgoing, exported_at, source_file FROM valid WHERE outgoing IS NOT NULL
), recorded AS (
  SELECT site_id, hour_start, way, n FROM counts
  QUALIFY row_number() OVER (PARTITION BY site_id, hour_start, way
                             ORDER BY exported_at DESC NULLS LAST, source_file DESC NULLS LAST, n DESC) = 1
), grid AS (
  SELECT site_id, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM valid GROUP BY site_id
), around AS (
  SELECT site_id, hour_start + to_days(CAST(7 * k AS INTEGER)) AS hour_start, way, avg(n) AS n
  FROM recorded, (SELECT unnest([-4, -3, -2, -1, 1, 2, 3, 4]) AS k) GROUP BY ALL
)
SELECT g.site_id, g.hour_start, CAST(coalesce(i.n, ei.n) AS DOUBLE) AS count_incoming, CAST(coalesce(o.n, eo.n) AS DOUBLE) AS count_outgoing,
       i.n IS NULL AND ei.n IS NOT NULL AS incoming_estimated, o.n IS NULL AND eo.n IS NOT NULL AS outgoing_estimated
FROM grid g
LEFT JOIN recorded i ON i.site_id IS NOT DISTINCT FROM g.site_id AND i.hour_start = g.hour_start AND i.way = 'in'
LEFT JOIN recorded o ON o.site_id IS NOT DISTINCT FROM g.site_id AND o.hour_start = g.hour_start AND o.way = 'out'
LEFT JOIN around ei ON ei.site_id IS NOT DISTINCT FROM g.site_id AND ei.hour_start = g.hour_start AND ei.way = 'in'
LEFT JOIN around eo ON eo.site_id IS NOT DISTINCT FROM g.site_id AND eo.hour_start = g.hour_start AND eo.way = 'out'
"""

NETWORK_GROWTH_SQL = f"""
WITH hours AS ({COMPLETED_HOURS_SQL}), months AS (
  SELECT site_id, date_trunc('month', hour_start) AS m, count(count_incoming + count_outgoing) AS n, sum(count_incoming + count_outgoing) AS trips
  FROM hours GROUP BY ALL
), complete AS (
  SELECT * FROM months WHERE n = 24 * day(last_day(m))
), pairs AS (
  SELECT a.m, a.trips, b.trips AS previous
  FROM complete a JOIN complete b ON a.site_id IS NOT DISTINCT FROM b.site_id AND b.m = a.m - INTERVAL 1 YEAR
)
SELECT CAST(year(m) AS INTEGER) AS year, CAST(month(m) - 1 AS INTEGER) AS month,
       (SELECT count(*) FROM complete c WHERE c.m = x.m) AS complete_sites,
       coalesce((SELECT sum(trips) FROM complete c WHERE c.m = x.m), 0) AS trips,
       (SELECT count(*) FROM pairs p WHERE p.m = x.m) AS compared_sites,
       coalesce((SELECT sum(trips) FROM pairs p WHERE p.m = x.m), 0) AS compared_trips,
       coalesce((SELECT sum(previous) FROM pairs p WHERE p.m = x.m), 0) AS previous_trips,
       (SELECT CASE WHEN sum(previous) <> 0 THEN sum(trips) / sum(previous) - 1 END FROM pairs p WHERE p.m = x.m) AS growth
FROM (SELECT DISTINCT m FROM months) x
"""

SIMILAR_SITES_SQL = f"""
WITH hours AS ({COMPLETED_HOURS_SQL}), days AS (
  SELECT site_id, CAST(hour_start AS DATE) AS date, sum(count_incoming + count_outgoing) AS total
  FROM hours GROUP BY ALL HAVING count(count_incoming + count_outgoing) = 24
), pairs AS (
  SELECT a.site_id, b.site_id AS other_site_id, count(*) AS common_days,
         CASE WHEN max(a.total) - min(a.total) > 1e-6 AND max(b.total) - min(b.total) > 1e-6 THEN round(corr(a.total, b.total), 10) END AS correlation
  FROM days a JOIN days b ON a.date = b.date AND a.site_id <> b.site_id GROUP BY ALL HAVING count(*) >= 28
)
SELECT site_id, CAST(row_number() OVER (PARTITION BY site_id ORDER BY correlation DESC, other_site_id) AS INTEGER) AS rank,
       other_site_id, correlation, common_days
FROM pairs WHERE correlation IS NOT NULL QUALIFY rank <= 5
"""
