"""Reference SQL (DuckDB dialect) stating what each job returns.

Each statement reads the raw input tables as views named after them
(daily_cases, gdp_years, region_dict, posts, country_borders, landlocked,
age_cases) and restates a job's definition directly, including the full
case/economy panel with its repeated rows, which the Spark jobs avoid
building.  The tests run both and compare.  Jobs whose result is approximate
or made by a stream are checked in other ways and have no statement here.
"""

from __future__ import annotations

# Prepared inputs shared by the statements below, as common table expressions.
_PREPARED = r"""
WITH dim AS (
    SELECT DISTINCT region, country FROM (
        SELECT name AS region, unnest(countries) AS country FROM region_dict)
    WHERE country IS NOT NULL AND country <> ''
),
cases AS (
    SELECT country, CAST(date_text AS DATE) AS date, total_cases, total_cases_per_million,
           new_cases, new_cases_per_million
    FROM (
        SELECT country,
               CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    THEN try_cast(date AS DATE) END AS date_text,
               CASE WHEN total_cases = 'NULL' THEN 0.0
                    WHEN regexp_full_match(total_cases, '[+-]?[0-9]+(\.[0-9]+)?')
                    THEN CAST(total_cases AS DOUBLE) END AS total_cases,
               CASE WHEN total_cases_per_million = 'NULL' THEN 0.0
                    WHEN regexp_full_match(total_cases_per_million, '[+-]?[0-9]+(\.[0-9]+)?')
                    THEN CAST(total_cases_per_million AS DOUBLE) END AS total_cases_per_million,
               CASE WHEN new_cases = 'NULL' THEN 0.0
                    WHEN regexp_full_match(new_cases, '[+-]?[0-9]+(\.[0-9]+)?')
                    THEN CAST(new_cases AS DOUBLE) END AS new_cases,
               CASE WHEN new_cases_per_million = 'NULL' THEN 0.0
                    WHEN regexp_full_match(new_cases_per_million, '[+-]?[0-9]+(\.[0-9]+)?')
                    THEN CAST(new_cases_per_million AS DOUBLE) END AS new_cases_per_million
        FROM daily_cases)
    WHERE date_text IS NOT NULL
),
economy AS (
    SELECT * FROM (
        SELECT name AS country,
               CASE WHEN regexp_full_match(year, '[0-9]+') THEN try_cast(year AS INTEGER) END AS year,
               CASE WHEN regexp_full_match(gdp_currentprices, '[+-]?[0-9]+(\.[0-9]+)?')
                    THEN CAST(gdp_currentprices AS DOUBLE) END AS current_prices_gdp,
               CASE WHEN regexp_full_match(gdp_percap_currentprices, '[+-]?[0-9]+(\.[0-9]+)?')
                    THEN CAST(gdp_percap_currentprices AS DOUBLE) END AS gdp_per_capita
        FROM gdp_years)
    WHERE year IS NOT NULL
),
cases_r AS (
    SELECT d.region, c.country, c.date, c.total_cases, c.total_cases_per_million,
           c.new_cases, c.new_cases_per_million
    FROM cases c JOIN dim d ON c.country = d.country
),
economy_r AS (
    SELECT d.region, e.country, e.year, e.current_prices_gdp, e.gdp_per_capita
    FROM economy e JOIN dim d ON e.country = d.country
),
panel AS (
    SELECT e.year, c.region, c.country, e.current_prices_gdp, e.gdp_per_capita, c.total_cases,
           c.new_cases, c.new_cases_per_million, c.total_cases_per_million, c.date
    FROM cases_r c JOIN economy_r e ON c.country = e.country AND c.region = e.region
),
-- Tags are lower-cased as Java does: capital dotted I becomes i with a
-- combining dot, and a word-final capital sigma becomes final sigma.
posts_flat AS (
    SELECT id, created_at, CASE WHEN place IS NULL THEN NULL ELSE place.country END AS country,
           coalesce(list_filter(list_transform(entities.hashtags, lambda h: lower(
               regexp_replace(replace(h.text, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))),
                                lambda t: t IS NOT NULL), []) AS tags,
           place IS NOT NULL AS located,
           CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day
    FROM posts
),
post_regions AS (
    SELECT p.id, p.created_at, p.country, coalesce(d.region, 'Country Not Found') AS region,
           p.tags, p.day
    FROM posts_flat p LEFT JOIN dim d ON p.country = d.country
    WHERE p.located
),
topic_flags AS (
    SELECT *, len(list_filter(tags, lambda t: contains(t, 'covid') OR contains(t, 'corona'))) AS n_topic
    FROM posts_flat
),
population AS (
    SELECT region, sum(p) AS population FROM (
        SELECT region, country, max(total_cases / total_cases_per_million) AS p
        FROM panel
        WHERE total_cases IS NOT NULL AND total_cases_per_million IS NOT NULL
          AND total_cases_per_million <> 0
        GROUP BY region, country)
    GROUP BY region
),
case_population AS (
    SELECT region, sum(p) AS population FROM (
        SELECT region, country, max(total_cases / total_cases_per_million) AS p
        FROM cases_r
        WHERE total_cases IS NOT NULL AND total_cases_per_million IS NOT NULL
          AND total_cases_per_million <> 0
        GROUP BY region, country)
    GROUP BY region
)
"""


def _mean_rollup(source: str, metric: str, name: str) -> str:
    """Mean of rounded non-zero values over distinct daily rows, summed per region."""
    return f"""
    SELECT region, sum(m) AS {name} FROM (
        SELECT region, country, avg(v) AS m FROM (
            SELECT DISTINCT region, country, date, round({metric}) AS v FROM {source})
        WHERE v IS NOT NULL AND v <> 0
        GROUP BY region, country)
    GROUP BY region"""


def _max_rollup(source: str, metric: str) -> str:
    return f"""
    SELECT region, sum(m) AS {metric} FROM (
        SELECT region, country, max({metric}) AS m FROM {source} GROUP BY region, country)
    WHERE m IS NOT NULL
    GROUP BY region"""


def _kept_max_rollup(source: str, pop: str) -> str:
    return f"""
    SELECT t.region, t.s / nullif(p.population, 0) AS total_cases_per_million
    FROM (
        SELECT region, sum(m) AS s FROM (
            SELECT region, country, max(v) AS m FROM (
                SELECT region, country, round(total_cases) AS v FROM {source})
            WHERE v IS NOT NULL AND v <> 0
            GROUP BY region, country)
        GROUP BY region) t
    LEFT JOIN {pop} p ON t.region = p.region"""


def _per_population(inner: str, column: str, pop: str) -> str:
    return f"""
    SELECT t.region, t.{column} / nullif(p.population, 0) AS new_cases_per_million
    FROM ({inner}) t LEFT JOIN {pop} p ON t.region = p.region"""


def _panel_change(metric: str) -> str:
    return f"""
    SELECT region, (s_later - s_base) / nullif(s_later, 0) * 100 AS delta_gdp FROM (
        SELECT region,
               sum(CASE WHEN year = 2019 THEN {metric} END) AS s_base,
               count(CASE WHEN year = 2019 THEN {metric} END) AS n_base,
               sum(CASE WHEN year = 2020 THEN {metric} END) AS s_later,
               count(CASE WHEN year = 2020 THEN {metric} END) AS n_later
        FROM panel GROUP BY region)
    WHERE n_base > 0 AND n_later > 0"""


def _peak_points(source: str, value: str, extra_order: str = "") -> str:
    """Distinct daily points with the window columns both peak rules need."""
    order = f"date, {value}{extra_order}"
    ahead = " + ".join(f"lead(y, {j}) OVER o" for j in range(1, 8))
    behind = " + ".join(f"lag(y, {j}) OVER o" for j in range(7, 0, -1))
    return f"""
    SELECT region, country, date, y, date - DATE '2020-01-01' AS day,
           row_number() OVER o AS i,
           count(*) OVER (PARTITION BY region, country) AS n,
           max(y) OVER (PARTITION BY region, country) AS ymax,
           lag(y, 1) OVER o AS prev_y, lead(y, 1) OVER o AS next_y,
           ({ahead}) / 7 AS ahead_mean,
           ({behind}) / 7 AS behind_mean
    FROM {source}
    WINDOW o AS (PARTITION BY region, country ORDER BY {order})"""


def _major_peaks(points: str) -> str:
    return f"""
    SELECT region, country,
           count(*) FILTER (WHERE cand) > 0 AS found,
           arg_min(day, i) FILTER (WHERE cand) AS peak_day,
           arg_min(y, i) FILTER (WHERE cand) AS peak_value,
           arg_min(day, i) AS first_day, arg_min(y, i) AS first_value
    FROM (
        SELECT *, started = 1 AND ahead_mean IS NOT NULL AND y - ahead_mean > 0.1 * y AS cand
        FROM (
            SELECT *, max(CASE WHEN y > ymax * 0.05 THEN 1 ELSE 0 END) OVER (
                PARTITION BY region, country ORDER BY i
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS started
            FROM ({points})))
    GROUP BY region, country"""


def _local_peaks(points: str) -> str:
    return f"""
    SELECT region, country,
           count(*) FILTER (WHERE cand) > 0 AS found,
           arg_min(day, i) FILTER (WHERE cand) AS peak_day,
           arg_min(y, i) FILTER (WHERE cand) AS peak_value,
           arg_min(day, i) AS first_day, arg_min(y, i) AS first_value
    FROM (
        SELECT *, coalesce(
            (i = 1 AND n > 1 AND y > next_y AND y - ahead_mean >= 50)
            OR (i = n AND n > 1 AND y > prev_y AND y - behind_mean >= 50)
            OR (i > 1 AND i < n AND y > prev_y AND y > next_y AND y - ahead_mean >= 50),
            false) AS cand
        FROM ({points}))
    GROUP BY region, country"""


_CORR = ("regr_sxy(y, x) / nullif(sqrt(regr_sxx(y, x) * regr_syy(y, x)), 0)")

_TOPIC = "(contains(t, 'covid') OR contains(t, 'corona'))"

_LATEST_RATE = """
    latest AS (
        SELECT country, arg_max(total_cases_per_million, (date, total_cases_per_million)) AS rate
        FROM cases_r WHERE total_cases_per_million IS NOT NULL GROUP BY country),
    pairs AS (
        SELECT DISTINCT least(country, neighbor) AS a, greatest(country, neighbor) AS b
        FROM country_borders WHERE country <> neighbor)"""

INGEST_DAILY_CASES_SQL = _PREPARED + """
    SELECT country, date, total_cases, total_cases_per_million, new_cases, new_cases_per_million
    FROM cases"""

INGEST_GDP_YEARS_SQL = _PREPARED + "SELECT country, year, current_prices_gdp, gdp_per_capita FROM economy"

REGION_DIMENSION_SQL = _PREPARED + "SELECT region, country FROM dim"

CASES_WITH_REGION_SQL = _PREPARED + "SELECT * FROM cases_r"

ECONOMY_WITH_REGION_SQL = _PREPARED + "SELECT * FROM economy_r"

CASE_ECONOMY_PANEL_SQL = _PREPARED + "SELECT * FROM panel"

STAGE_PANEL_TABLE_SQL = _PREPARED + "SELECT * FROM panel"

REGION_POPULATION_SQL = _PREPARED + "SELECT region, population FROM population WHERE population IS NOT NULL"

PANEL_WITH_POPULATION_SQL = _PREPARED + """
    SELECT panel.*, p.population FROM panel JOIN population p ON panel.region = p.region
    WHERE p.population IS NOT NULL"""

AVG_NEW_CASES_SQL = _PREPARED + _mean_rollup("panel", "new_cases", "new_cases")

AVG_NEW_CASE_RATES_SUMMED_SQL = _PREPARED + _mean_rollup("panel", "new_cases_per_million",
                                              "new_cases_per_million")

AVG_NEW_CASES_PER_MILLION_SQL = _PREPARED + _per_population(
        _mean_rollup("panel", "new_cases", "new_cases"), "new_cases", "population")

TOTAL_CASES_SQL = _PREPARED + _max_rollup("panel", "total_cases")

TOTAL_CASE_RATES_SUMMED_SQL = _PREPARED + _max_rollup("panel", "total_cases_per_million")

TOTAL_CASES_PER_MILLION_SQL = _PREPARED + _kept_max_rollup("panel", "population")

GDP_CHANGE_SQL = _PREPARED + _panel_change("current_prices_gdp")

GDP_PER_CAPITA_CHANGE_SQL = _PREPARED + _panel_change("gdp_per_capita")

RANK_AVG_SQL = _PREPARED + """
    SELECT region, avg(new_cases_per_million) AS new_cases_per_million FROM cases_r GROUP BY region"""

RANK_LATEST_SQL = _PREPARED + """
    SELECT region, total_cases FROM cases_r WHERE date = (SELECT max(date) FROM cases_r)"""

RANK_MAX_SQL = _PREPARED + """
    SELECT region, max(total_cases_per_million) AS total_cases_per_million
    FROM cases_r GROUP BY region"""

RANK_SUM_SQL = _PREPARED + "SELECT region, sum(new_cases) AS new_cases FROM cases_r GROUP BY region"

ROLLUP_AVG_SQL = _PREPARED + _mean_rollup("cases_r", "new_cases", "new_cases")

ROLLUP_MAX_SQL = _PREPARED + _max_rollup("cases_r", "total_cases")

ROLLUP_AVG_PER_MILLION_SQL = _PREPARED + _per_population(
        _mean_rollup("cases_r", "new_cases", "new_cases"), "new_cases", "case_population")

ROLLUP_MAX_PER_MILLION_SQL = _PREPARED + _kept_max_rollup("cases_r", "case_population")

PERIOD_CHANGE_SQL = _PREPARED + """
    SELECT region, (s_later - s_base) / nullif(s_base, 0) * 100 AS change_pct FROM (
        SELECT region,
               sum(CASE WHEN year = 2019 THEN current_prices_gdp END) AS s_base,
               count(CASE WHEN year = 2019 THEN current_prices_gdp END) AS n_base,
               sum(CASE WHEN year = 2020 THEN current_prices_gdp END) AS s_later,
               count(CASE WHEN year = 2020 THEN current_prices_gdp END) AS n_later
        FROM economy_r GROUP BY region)
    WHERE n_base > 0 AND n_later > 0"""

PAIR_YEARS_SQL = _PREPARED + """
    SELECT region, gdp_2019, gdp_2020 FROM (
        SELECT region,
               sum(CASE WHEN year = 2019 THEN gdp_per_capita END) AS gdp_2019,
               count(CASE WHEN year = 2019 THEN gdp_per_capita END) AS n_base,
               sum(CASE WHEN year = 2020 THEN gdp_per_capita END) AS gdp_2020,
               count(CASE WHEN year = 2020 THEN gdp_per_capita END) AS n_later
        FROM economy_r GROUP BY region)
    WHERE n_base > 0 AND n_later > 0"""

DAILY_NORMALIZED_SQL = _PREPARED + """
    SELECT c.region, c.date,
           round(sum(c.new_cases / nullif(p.population / 1.0, 0)), 2) AS new_cases_per_million
    FROM cases_r c JOIN population p ON c.region = p.region
    WHERE p.population IS NOT NULL
    GROUP BY c.region, c.date"""

DAILY_SCALED_SQL = _PREPARED + """
    SELECT region, date,
           CAST(round(CAST(sum(new_cases) AS DECIMAL(38, 6)) * CAST(0.001 AS DECIMAL(4, 3)), 2)
                AS DOUBLE) AS new_cases_thousands
    FROM cases_r GROUP BY region, date"""

REGION_SERIES_SQL = _PREPARED + """
    SELECT region, date, CAST(date - DATE '2020-01-01' AS INTEGER) AS day,
           sum(new_cases) AS new_cases
    FROM cases_r WHERE date < DATE '2020-11-20' GROUP BY region, date"""

REGION_SERIES_PER_MILLION_SQL = _PREPARED + """
    SELECT s.region, s.date, s.day, s.new_cases / nullif(p.population, 0) AS new_cases_per_million
    FROM (SELECT region, date, CAST(date - DATE '2020-01-01' AS INTEGER) AS day,
                 sum(new_cases) AS new_cases
          FROM cases_r WHERE date < DATE '2020-11-20' GROUP BY region, date) s
    JOIN population p ON s.region = p.region
    WHERE p.population IS NOT NULL"""

FIRST_MAJOR_PEAK_SQL = _PREPARED + _major_peaks(_peak_points(
        "(SELECT DISTINCT region, country, date, new_cases, new_cases AS y FROM cases_r "
        "WHERE new_cases IS NOT NULL)", "new_cases"))

FIRST_LOCAL_PEAK_SQL = _PREPARED + _local_peaks(_peak_points(
        "(SELECT DISTINCT region, country, date, new_cases, new_cases AS y FROM cases_r "
        "WHERE new_cases IS NOT NULL)", "new_cases"))

DAYS_TO_FIRST_PEAK_SQL = _PREPARED + f"""
    SELECT r.region, k.avg_days FROM (SELECT DISTINCT region FROM panel) r
    LEFT JOIN (
        SELECT region, avg(peak_day) FILTER (WHERE found) AS avg_days
        FROM ({_major_peaks(_peak_points(
            "(SELECT DISTINCT region, country, date, new_cases, new_cases AS y FROM panel "
            "WHERE new_cases IS NOT NULL)", "new_cases"))})
        GROUP BY region) k ON r.region = k.region"""

GDP_PEAK_CORRELATION_SQL = _PREPARED + f"""
    SELECT r.region, c.correlation FROM (SELECT DISTINCT region FROM panel) r
    LEFT JOIN (
        SELECT region, {_CORR} AS correlation FROM (
            SELECT p.region, p.country, coalesce(p.peak_value, p.first_value) AS y, g.x
            FROM ({_major_peaks(_peak_points(
                "(SELECT DISTINCT region, country, date, new_cases_per_million, gdp_per_capita, "
                "new_cases_per_million AS y FROM panel WHERE year = 2020 "
                "AND new_cases_per_million IS NOT NULL AND gdp_per_capita IS NOT NULL)",
                "new_cases_per_million", ", gdp_per_capita"))}) p
            JOIN (SELECT region, country, avg(gdp_per_capita) AS x FROM (
                      SELECT DISTINCT region, country, date, new_cases_per_million, gdp_per_capita
                      FROM panel WHERE year = 2020 AND new_cases_per_million IS NOT NULL
                        AND gdp_per_capita IS NOT NULL)
                  GROUP BY region, country) g
              ON p.region = g.region AND p.country = g.country)
        GROUP BY region) c ON r.region = c.region"""

COUNTRY_MEAN_GDP_SQL = _PREPARED + """
    SELECT region, country, avg(gdp_per_capita) AS gdp_per_capita FROM (
        SELECT DISTINCT region, country, date, new_cases_per_million, gdp_per_capita
        FROM panel WHERE year = 2020 AND new_cases_per_million IS NOT NULL
          AND gdp_per_capita IS NOT NULL)
    GROUP BY region, country"""

GROUPED_CORRELATION_SQL = _PREPARED + f"""
    SELECT r.region, c.correlation, coalesce(c.countries, 0) AS countries
    FROM (SELECT DISTINCT region FROM panel) r
    LEFT JOIN (
        SELECT region, {_CORR} AS correlation, count(*) AS countries FROM (
            SELECT g.region, g.country, g.x, m.y FROM (
                SELECT region, country, avg(gdp_per_capita) AS x FROM (
                    SELECT DISTINCT region, country, date, new_cases_per_million, gdp_per_capita
                    FROM panel WHERE year = 2020 AND new_cases_per_million IS NOT NULL
                      AND gdp_per_capita IS NOT NULL)
                GROUP BY region, country) g
            JOIN (SELECT region, country, max(total_cases_per_million) AS y FROM panel
                  GROUP BY region, country) m
              ON g.region = m.region AND g.country = m.country
            WHERE m.y IS NOT NULL)
        GROUP BY region) c ON r.region = c.region"""

DISTINCT_OBSERVATIONS_SQL = _PREPARED + "SELECT DISTINCT region, country, date, new_cases FROM panel"

LIST_REGIONS_SQL = _PREPARED + "SELECT DISTINCT name AS region FROM region_dict"

REGION_COUNTRIES_SQL = _PREPARED + "SELECT DISTINCT region, country FROM panel"

COUNTRY_SERIES_SQL = _PREPARED + """
    SELECT DISTINCT date, new_cases FROM panel WHERE country = 'Port d''Ambre'"""

UNKNOWN_COUNTRIES_SQL = _PREPARED + """
    SELECT 'daily_cases' AS source, country, count(*) AS rows FROM daily_cases
    WHERE country NOT IN (SELECT country FROM dim) GROUP BY country
    UNION ALL
    SELECT 'gdp_years', name, count(*) FROM gdp_years
    WHERE name NOT IN (SELECT country FROM dim) GROUP BY name
    UNION ALL
    SELECT 'posts', place.country, count(*) FROM posts
    WHERE place IS NOT NULL AND place.country IS NOT NULL
      AND place.country NOT IN (SELECT country FROM dim)
    GROUP BY place.country"""

INGEST_POSTS_SQL = _PREPARED + "SELECT id, created_at, country, tags, located FROM posts_flat"

POST_REGIONS_SQL = _PREPARED + "SELECT id, created_at, country, region, tags FROM post_regions"

TAG_COUNTS_SQL = _PREPARED + """
    SELECT hashtag, count(*) AS count FROM (SELECT unnest(tags) AS hashtag FROM posts_flat)
    GROUP BY hashtag"""

TAG_COUNTS_BY_REGION_SQL = _PREPARED + """
    SELECT region, hashtag, count(*) AS count FROM (
        SELECT region, unnest(tags) AS hashtag FROM post_regions)
    GROUP BY region, hashtag"""

MULTI_TAG_POSTS_SQL = _PREPARED + "SELECT id, len(tags) AS n_tags FROM posts_flat WHERE len(tags) >= 2"

POSTS_WITH_TOPIC_SQL = _PREPARED + "SELECT id, created_at, n_topic AS topic_tags FROM topic_flags WHERE n_topic > 0"

HASHTAGS_BY_REGION_SQL = _PREPARED + """
    SELECT region, hashtag, count(*) AS count FROM (
        SELECT region, unnest(tags) AS hashtag FROM post_regions)
    GROUP BY region, hashtag ORDER BY count DESC, region, hashtag LIMIT 100"""

HASHTAGS_EACH_REGION_SQL = _PREPARED + """
    , counts AS (
        SELECT region, hashtag, count(*) AS count FROM (
            SELECT region, unnest(tags) AS hashtag FROM post_regions)
        GROUP BY region, hashtag)
    SELECT * FROM (SELECT 'all' AS scope, region, hashtag, count FROM counts
                   ORDER BY count DESC, region, hashtag LIMIT 100)
    UNION ALL
    SELECT region AS scope, region, hashtag, count FROM counts
    WHERE region IN (SELECT name FROM region_dict)
    QUALIFY row_number() OVER (PARTITION BY region ORDER BY count DESC, hashtag) <= 100"""

COOCCURRING_HASHTAGS_SQL = _PREPARED + f"""
    SELECT hashtag, count(*) AS count FROM (
        SELECT unnest(list_filter(tags, lambda t: NOT {_TOPIC})) AS hashtag
        FROM topic_flags WHERE len(tags) >= 2 AND n_topic > 0)
    GROUP BY hashtag ORDER BY count DESC, hashtag LIMIT 100"""

DAILY_TOPIC_POSTS_SQL = _PREPARED + """
    SELECT day, count(DISTINCT id) AS posts, count(DISTINCT id) FILTER (WHERE n_topic > 0) AS topic_posts,
           100.0 * count(DISTINCT id) FILTER (WHERE n_topic > 0) / count(DISTINCT id) AS share_pct
    FROM topic_flags GROUP BY day"""

TOPIC_SHARE_BY_REGION_SQL = _PREPARED + f"""
    SELECT region, count(DISTINCT id) AS posts,
           count(DISTINCT id) FILTER (WHERE len(list_filter(tags, lambda t: {_TOPIC})) > 0) AS topic_posts,
           100.0 * count(DISTINCT id) FILTER (WHERE len(list_filter(tags, lambda t: {_TOPIC})) > 0)
               / count(DISTINCT id) AS share_pct
    FROM post_regions GROUP BY region"""

WEEKLY_TAG_TREND_BY_REGION_SQL = _PREPARED + """
    SELECT region, CAST(date_trunc('week', day) AS DATE) AS week, hashtag, count(*) AS count FROM (
        SELECT region, day, unnest(tags) AS hashtag FROM post_regions)
    GROUP BY region, week, hashtag"""

DISCUSSION_TREND_SQL = _PREPARED + """
    SELECT CASE WHEN count(*) >= 2 THEN regr_slope(y, x) END AS slope,
           CASE WHEN count(*) >= 2 AND regr_slope(y, x) > 0 THEN 'rising'
                WHEN count(*) >= 2 AND regr_slope(y, x) < 0 THEN 'falling'
                ELSE 'flat' END AS trend,
           count(*) AS days
    FROM (SELECT CAST(day - DATE '2020-01-01' AS DOUBLE) AS x, CAST(count(DISTINCT id) AS DOUBLE) AS y
          FROM topic_flags WHERE n_topic > 0 GROUP BY day)"""

PEAK_DISCUSSION_DAYS_SQL = _PREPARED + """
    SELECT day, count(DISTINCT id) AS topic_posts FROM topic_flags WHERE n_topic > 0
    GROUP BY day ORDER BY topic_posts DESC, day LIMIT 10"""

COHORT_DISCUSSION_CORRELATION_SQL = _PREPARED + f"""
    SELECT {_CORR.replace('(y, x)', '(t, c)')} AS correlation, count(*) AS weeks FROM (
        SELECT a.c, CAST(p.t AS DOUBLE) AS t FROM (
            SELECT date AS week, sum(new_cases) AS c FROM age_cases
            WHERE age BETWEEN 5 AND 30 GROUP BY date) a
        JOIN (SELECT CAST(date_trunc('week', day) AS DATE) AS week, count(DISTINCT id) AS t
              FROM topic_flags WHERE n_topic > 0 GROUP BY week) p ON a.week = p.week
        WHERE a.c IS NOT NULL)"""

SHARE_RISING_SQL = _PREPARED + """
    SELECT count(*) AS countries, count(*) FILTER (WHERE last7 > prev7) AS rising,
           100.0 * count(*) FILTER (WHERE last7 > prev7) / nullif(count(*), 0) AS share_pct
    FROM (
        SELECT region, country, avg(new_cases) FILTER (WHERE r <= 7) AS last7,
               avg(new_cases) FILTER (WHERE r > 7 AND r <= 14) AS prev7, max(r) AS n
        FROM (SELECT *, row_number() OVER (PARTITION BY region, country
                                           ORDER BY date DESC, new_cases DESC) AS r
              FROM (SELECT DISTINCT region, country, date, new_cases FROM cases_r
                    WHERE new_cases IS NOT NULL))
        GROUP BY region, country)
    WHERE n >= 14"""

CASE_DISCUSSION_DAILY_SQL = _PREPARED + f"""
    SELECT coalesce(c.region, p.region) AS region, coalesce(c.date, p.date) AS date,
           c.new_cases, coalesce(p.topic_posts, 0) AS topic_posts
    FROM (SELECT region, date, sum(new_cases) AS new_cases FROM cases_r GROUP BY region, date) c
    FULL OUTER JOIN (
        SELECT region, day AS date,
               count(DISTINCT id) FILTER (WHERE len(list_filter(tags, lambda t: {_TOPIC})) > 0)
                   AS topic_posts
        FROM post_regions GROUP BY region, day) p
      ON c.region = p.region AND c.date = p.date"""

BORDER_RATE_GAPS_SQL = _PREPARED + f"""
    , {_LATEST_RATE.strip()}
    SELECT a AS country_a, b AS country_b, abs(la.rate - lb.rate) AS gap
    FROM pairs JOIN latest la ON la.country = a JOIN latest lb ON lb.country = b
    ORDER BY gap DESC, country_a, country_b LIMIT 5"""

LANDLOCKED_RATE_GAPS_SQL = _PREPARED + f"""
    , {_LATEST_RATE.strip()},
    edges AS (SELECT a AS country, b AS neighbor FROM pairs UNION SELECT b, a FROM pairs)
    SELECT e.country, max(abs(lo.rate - ln.rate)) AS max_gap
    FROM edges e JOIN latest lo ON lo.country = e.country JOIN latest ln ON ln.country = e.neighbor
    WHERE e.country IN (SELECT country FROM landlocked)
    GROUP BY e.country ORDER BY max_gap DESC, e.country LIMIT 5"""

LIVE_REGION_TOTALS_SQL = _PREPARED + """
    SELECT region, sum(latest) AS total_cases FROM (
        SELECT region, country, arg_max(total_cases, (date, total_cases)) AS latest
        FROM cases_r WHERE total_cases IS NOT NULL GROUP BY region, country)
    GROUP BY region"""

LIVE_HASHTAG_COUNTS_SQL = _PREPARED + """
    SELECT region, hashtag, count(*) AS count FROM (
        SELECT region, unnest(tags) AS hashtag FROM post_regions)
    GROUP BY region, hashtag"""

LIVE_POST_ARCHIVE_SQL = _PREPARED + """
    SELECT id, any_value(day) AS day, any_value(created_at) AS created_at, min(country) AS country,
           any_value(tags) AS tags, any_value(located) AS located
    FROM posts_flat GROUP BY id"""

# One row for each country and day: the largest value reported.
_DAILY_VALUES = """
    daily AS (SELECT region, country, date, max(new_cases) AS new_cases FROM cases_r
              WHERE new_cases IS NOT NULL GROUP BY region, country, date),
    country_weeks AS (SELECT region, country, CAST(date_trunc('week', date) AS DATE) AS week,
                             sum(new_cases) AS new_cases FROM daily GROUP BY ALL)"""

LIVE_COUNTRY_TRENDS_SQL = _PREPARED + f"""
    , {_DAILY_VALUES.strip()}
    SELECT *, last_week > week_before AS rising FROM (
        SELECT region, country, latest, avg(new_cases) FILTER (WHERE latest - date <= 6) AS last_week,
               avg(new_cases) FILTER (WHERE latest - date BETWEEN 7 AND 13) AS week_before
        FROM (SELECT *, max(date) OVER (PARTITION BY region, country) AS latest FROM daily)
        GROUP BY region, country, latest)"""

RELATED_HASHTAGS_SQL = _PREPARED + """
    , tags_of AS (SELECT DISTINCT id, unnest(tags) AS hashtag FROM posts_flat),
    counts AS (SELECT hashtag, count(*) AS n FROM tags_of GROUP BY hashtag)
    SELECT p.hashtag_a, p.hashtag_b, p.posts, p.posts / (a.n + b.n - p.posts) AS overlap FROM (
        SELECT a.hashtag AS hashtag_a, b.hashtag AS hashtag_b, count(*) AS posts
        FROM tags_of a JOIN tags_of b ON a.id = b.id AND a.hashtag < b.hashtag GROUP BY ALL) p
    JOIN counts a ON a.hashtag = p.hashtag_a JOIN counts b ON b.hashtag = p.hashtag_b"""

HASHTAG_SPREAD_SQL = _PREPARED + """
    , seen AS (SELECT hashtag, region, min(created_at) AS first_seen, count(DISTINCT id) AS posts FROM (
        SELECT region, id, created_at, unnest(tags) AS hashtag FROM post_regions
        WHERE region <> 'Country Not Found') GROUP BY hashtag, region)
    SELECT hashtag, region, first_seen,
           (SELECT 1 + count(*) FROM seen o WHERE o.hashtag = s.hashtag AND o.first_seen < s.first_seen) AS position,
           CAST(first_seen AT TIME ZONE 'UTC' AS DATE) - CAST((
               SELECT min(first_seen) FROM seen o WHERE o.hashtag = s.hashtag) AT TIME ZONE 'UTC' AS DATE)
               AS days_after_start, posts
    FROM seen s"""

DISCUSSION_LAG_BY_REGION_SQL = CASE_DISCUSSION_DAILY_SQL.replace("SELECT coalesce(c.region", """
    , days AS (SELECT coalesce(c.region""", 1) + f"""
      WHERE c.new_cases IS NOT NULL)
    SELECT region, lag, count(y) AS days, {_CORR} AS correlation FROM (
        SELECT d.region, l.lag, d.new_cases AS x, CAST(o.topic_posts AS DOUBLE) AS y
        FROM days d CROSS JOIN (SELECT CAST(unnest(range(29)) AS INTEGER) AS lag) l
        LEFT JOIN days o ON o.region = d.region AND o.date = d.date + l.lag)
    GROUP BY region, lag"""

CASE_FEED_AUDIT_SQL = r"""
    WITH typed AS (
        SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date AS DATE) END AS day,
               CASE WHEN new_cases = 'NULL' THEN 0.0 WHEN regexp_full_match(new_cases, '[+-]?[0-9]+(\.[0-9]+)?')
                    THEN CAST(new_cases AS DOUBLE) END AS value
        FROM daily_cases),
    kept AS (SELECT * FROM typed WHERE day IS NOT NULL)
    SELECT country, count(*) AS rows, count(*) FILTER (WHERE day IS NULL) AS rejected_rows,
           count(*) FILTER (WHERE day IS NOT NULL AND 'NULL' IN (
               coalesce(total_cases, ''), coalesce(new_cases, ''), coalesce(total_cases_per_million, ''),
               coalesce(new_cases_per_million, ''))) AS placeholder_rows,
           count(day) - (SELECT count(*) FROM (SELECT DISTINCT * FROM kept) k WHERE k.country = t.country) AS repeated_rows,
           (SELECT count(*) FROM (SELECT day FROM kept k WHERE k.country = t.country GROUP BY day
                                  HAVING count(DISTINCT value) > 1)) AS conflicting_days,
           count(DISTINCT day) FILTER (WHERE value < 0) AS negative_days,
           coalesce(max(day) - min(day) + 1 - count(DISTINCT day), 0) AS missing_days
    FROM typed t GROUP BY country"""

WEEKLY_SITUATION_REPORT_SQL = _PREPARED + f"""
    , {_DAILY_VALUES.strip()},
    weeks AS (SELECT region, week, sum(new_cases) AS new_cases, count(*) AS countries FROM country_weeks GROUP BY ALL),
    tags_used AS (SELECT region, CAST(date_trunc('week', day) AS DATE) AS week, hashtag, count(*) AS n FROM (
        SELECT region, day, unnest(tags) AS hashtag FROM post_regions) GROUP BY ALL)
    SELECT w.region, w.week, w.new_cases, w.countries,
           CASE WHEN b.new_cases > 0 THEN 100 * (w.new_cases - b.new_cases) / b.new_cases END AS change_pct,
           w.new_cases / nullif(p.population, 0) AS cases_per_million,
           (SELECT hashtag FROM tags_used t WHERE t.region = w.region AND t.week = w.week
            ORDER BY n DESC, hashtag LIMIT 1) AS top_hashtag
    FROM weeks w LEFT JOIN weeks b ON b.region = w.region AND b.week = w.week - 7
    LEFT JOIN case_population p ON p.region = w.region"""

CASE_WAVES_SQL = _PREPARED + f"""
    , {_DAILY_VALUES.strip()},
    rising AS (SELECT w.* FROM country_weeks w JOIN country_weeks b
               ON b.region = w.region AND b.country = w.country AND b.week = w.week - 7 AND w.new_cases > b.new_cases),
    starts AS (SELECT region, country, week AS first_week FROM rising r WHERE NOT EXISTS (
        SELECT 1 FROM rising b WHERE b.region = r.region AND b.country = r.country AND b.week = r.week - 7))
    SELECT region, country, first_week, max(week) AS last_week, CAST(count(*) AS INTEGER) AS weeks,
           sum(new_cases) AS new_cases, arg_max(new_cases, week) AS peak_cases
    FROM (SELECT r.*, (SELECT max(first_week) FROM starts s WHERE s.region = r.region AND s.country = r.country
                       AND s.first_week <= r.week) AS first_week FROM rising r)
    GROUP BY region, country, first_week"""

GDP_AS_OF_REPORT_SQL = _PREPARED + """
    , rates AS (SELECT country, CAST(year(date) AS INTEGER) AS year, sum(rate) AS rate FROM (
        SELECT country, date, max(new_cases_per_million) AS rate FROM cases_r GROUP BY country, date)
        WHERE rate IS NOT NULL GROUP BY ALL),
    figures AS (SELECT country, year AS gdp_year, max(gdp_per_capita) AS gdp FROM economy_r
                WHERE gdp_per_capita IS NOT NULL GROUP BY ALL),
    placed AS (SELECT *, CAST(1 + (4 * (row_number() OVER (PARTITION BY year ORDER BY gdp, r.country) - 1))
                              // count(*) OVER (PARTITION BY year) AS INTEGER) AS income_group
               FROM rates r ASOF JOIN figures f ON r.country = f.country AND r.year >= f.gdp_year)
    SELECT year, income_group, count(*) AS countries, count(*) FILTER (WHERE gdp_year < year) AS older_figures,
           min(gdp) AS gdp_from, max(gdp) AS gdp_to, median(rate) AS median_rate
    FROM placed GROUP BY year, income_group"""

_PERIOD = _PREPARED.replace(
    "WHERE date_text IS NOT NULL", "WHERE date_text BETWEEN DATE '2020-01-01' AND DATE '2020-10-31'")

REGIONS_HANDLING_BEST_SQL = _PERIOD + f"""
    , infections AS ({AVG_NEW_CASES_PER_MILLION_SQL[len(_PREPARED):]}),
    gdp AS ({GDP_CHANGE_SQL[len(_PREPARED):]}),
    both_values AS (SELECT region, new_cases_per_million AS infection_rate, delta_gdp FROM infections FULL JOIN gdp USING (region)),
    ranked AS (SELECT *, rank() OVER (ORDER BY infection_rate) AS infection_rank, rank() OVER (ORDER BY delta_gdp DESC) AS gdp_rank
               FROM both_values WHERE infection_rate IS NOT NULL AND delta_gdp IS NOT NULL)
    SELECT b.*, r.infection_rank, r.gdp_rank, r.place FROM both_values b LEFT JOIN (
        SELECT *, rank() OVER (ORDER BY infection_rank + gdp_rank) AS place FROM ranked) r USING (region)"""

BORDER_STEPS_FROM_FIRST_CASE_SQL = _PREPARED.replace("WITH dim", "WITH RECURSIVE dim") + """
    , first_cases AS (SELECT country, min(date) AS first_case FROM cases_r WHERE new_cases > 0 GROUP BY country),
    links AS (SELECT country AS a, neighbor AS b FROM country_borders UNION SELECT neighbor, country FROM country_borders),
    reached AS (
        SELECT country, 0 AS steps FROM first_cases WHERE first_case = (SELECT min(first_case) FROM first_cases)
        UNION SELECT l.b, r.steps + 1 FROM reached r JOIN links l ON l.a = r.country
        WHERE r.steps < (SELECT count(DISTINCT a) FROM links))
    SELECT c.country, f.first_case, min(r.steps) AS steps
    FROM (SELECT country FROM first_cases UNION SELECT a FROM links) c
    LEFT JOIN first_cases f ON f.country = c.country LEFT JOIN reached r ON r.country = c.country
    WHERE c.country IS NOT NULL GROUP BY c.country, f.first_case"""

_SCORECARD = ("avg_new_cases", "avg_new_case_rates_summed", "avg_new_cases_per_million",
              "total_cases", "total_case_rates_summed", "total_cases_per_million",
              "gdp_change", "gdp_per_capita_change")


def _scorecard() -> str:
    parts = []
    for name in _SCORECARD:
        body = globals()[f"{name.upper()}_SQL"][len(_PREPARED):]
        parts.append(f"SELECT '{name}' AS report, s.* FROM ({body}) s(region, value)")
    return _PREPARED + "\nUNION ALL\n".join(parts)


REGIONAL_SCORECARD_SQL = _scorecard()


def reference_sql(name: str) -> str:
    """The DuckDB statement for job ``name``."""
    return globals()[f"{name.upper()}_SQL"]


def reference_names() -> list[str]:
    """Names of the jobs that have a statement here."""
    return [key[:-4].lower() for key in globals() if key.endswith("_SQL") and key.isupper()]
