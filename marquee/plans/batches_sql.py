"""DuckDB SQL stating what the two-run jobs of ``batches.py`` and ``star.py`` return.

Run 1 sees files modified before 2021-01-01, run 2 sees everything. The SQL
states the results directly from the two snapshots (suffixes ``_1`` and
``_2``), without any merge machinery, as an independent check.
"""

from marquee.plans.model_sql import SNAPSHOT_PRELUDE, TWO_RUNS_PRELUDE, day_date, field
from marquee.plans.staging_sql import imdb_sql, score_sql

_FIRST_AT = "TIMESTAMP '2021-01-01 00:00:00'"
_SECOND_AT = "TIMESTAMP '2026-01-15 00:00:00'"
_REVENUE_COLUMNS = [
    "stg_created_date", "source_name", "source_modified_date", "title", "revenue", "theaters", "distributor",
]

_REVENUE_PAIRS = (
    TWO_RUNS_PRELUDE
    + """,
revenue_pairs AS (
  SELECT coalesce(n.id, o.id) AS id, coalesce(n.date, o.date) AS date,
         o.id IS NOT NULL AS in_old, n.id IS NOT NULL AS in_new,
         ("""
    + " OR ".join(f"o.{c} IS DISTINCT FROM n.{c}" for c in _REVENUE_COLUMNS)
    + """) AS differs,
         o.source_modified_date AS o_smd, o.title AS o_title, o.revenue AS o_revenue, o.distributor AS o_distributor,
         n.source_modified_date AS n_smd, n.title AS n_title, n.revenue AS n_revenue, n.distributor AS n_distributor,
         n.theaters AS n_theaters
  FROM latest_revenues_1 o FULL OUTER JOIN latest_revenues_2 n ON o.id = n.id AND o.date = n.date
),
movie_pairs AS (
  SELECT coalesce(n.title, o.title) AS title, o.title IS NOT NULL AS in_old, n.title IS NOT NULL AS in_new,
         (o.source_name IS DISTINCT FROM n.source_name OR o.position IS DISTINCT FROM n.position
          OR CAST(o.element AS VARCHAR) IS DISTINCT FROM CAST(n.element AS VARCHAR)) AS differs,
         o.source_name AS o_source, n.source_name AS n_source
  FROM latest_movies_1 o FULL OUTER JOIN latest_movies_2 n ON o.title = n.title
),
touched AS (
  SELECT DISTINCT n_title AS title, date FROM revenue_pairs WHERE in_new AND (NOT in_old OR differs)
  UNION
  SELECT DISTINCT title, date FROM fact_rows_2 WHERE title NOT IN (SELECT title FROM latest_movies_1)
),
fact_keys AS (SELECT title, date FROM fact_rows_1 UNION SELECT title, date FROM fact_rows_2),
incremental_fact AS (
  SELECT k.title, k.date,
         CASE WHEN t.title IS NOT NULL AND f2.title IS NOT NULL THEN f2.revenue ELSE f1.revenue END AS revenue,
         CASE WHEN t.title IS NOT NULL AND f2.title IS NOT NULL THEN f2.theaters ELSE f1.theaters END AS theaters,
         CASE WHEN t.title IS NOT NULL AND f2.title IS NOT NULL THEN f2.distributor ELSE f1.distributor END
           AS distributor
  FROM fact_keys k
  LEFT JOIN touched t ON t.title = k.title AND t.date = k.date
  LEFT JOIN fact_rows_1 f1 ON f1.title = k.title AND f1.date = k.date
  LEFT JOIN fact_rows_2 f2 ON f2.title = k.title AND f2.date = k.date
)"""
)

REVENUE_CHANGE_FEED = (
    _REVENUE_PAIRS
    + """
SELECT id, date, 'DELETE' AS _action, in_new AS _is_update, o_smd AS source_modified_date, o_title AS title,
       o_revenue AS revenue, o_distributor AS distributor
FROM revenue_pairs WHERE in_old AND (NOT in_new OR differs)
UNION ALL
SELECT id, date, 'INSERT', in_old, n_smd, n_title, n_revenue, n_distributor
FROM revenue_pairs WHERE in_new AND (NOT in_old OR differs)"""
)

REVENUE_CHANGE_IMAGES = (
    _REVENUE_PAIRS
    + """
SELECT id, date, n_title AS title, n_revenue AS revenue, n_theaters AS theaters, n_distributor AS distributor,
       in_old AS _is_update
FROM revenue_pairs WHERE in_new AND (NOT in_old OR differs)"""
)

MOVIE_CHANGE_FEED = (
    _REVENUE_PAIRS
    + """
SELECT title, 'DELETE' AS _action, in_new AS _is_update, o_source AS source_name
FROM movie_pairs WHERE in_old AND (NOT in_new OR differs)
UNION ALL
SELECT title, 'INSERT', in_old, n_source FROM movie_pairs WHERE in_new AND (NOT in_old OR differs)"""
)

REFRESH_GATE = (
    _REVENUE_PAIRS
    + """,
counts AS (
  SELECT (SELECT count(*) FROM revenue_pairs WHERE in_new AND (NOT in_old OR differs)) AS revenue_changes,
         (SELECT count(*) FROM movie_pairs WHERE in_new AND (NOT in_old OR differs)) AS movie_changes
)
SELECT revenue_changes, movie_changes, revenue_changes > 0 OR movie_changes > 0 AS run FROM counts"""
)

MERGE_FACT_REVENUES = (
    _REVENUE_PAIRS
    + """
SELECT title, date, revenue, theaters, nullif(distributor, '-') AS distributor FROM incremental_fact"""
)
WAREHOUSE_BATCH_REFRESH = MERGE_FACT_REVENUES

REBUILD_DRIFT_REPORT = (
    _REVENUE_PAIRS
    + """
SELECT coalesce(i.title, r.title) AS title, coalesce(i.date, r.date) AS date,
       i.revenue AS incremental_revenue, r.revenue AS rebuild_revenue
FROM incremental_fact i FULL OUTER JOIN fact_rows_2 r ON i.title = r.title AND i.date = r.date
WHERE i.revenue IS DISTINCT FROM r.revenue"""
)

AUDIT_STAMP = (
    _REVENUE_PAIRS
    + f"""
SELECT title,
       CASE WHEN in_old THEN {_FIRST_AT} ELSE {_SECOND_AT} END AS created_date,
       CASE WHEN in_old AND NOT differs THEN {_FIRST_AT} ELSE {_SECOND_AT} END AS updated_date
FROM movie_pairs WHERE in_new"""
)

INCREMENTAL_MARTS = (
    _REVENUE_PAIRS
    + f""",
incremental_totals AS (
  SELECT title, CAST(sum(revenue) AS BIGINT) AS revenue FROM incremental_fact GROUP BY title
),
with_movie AS (
  SELECT t.title, t.revenue, m.element FROM incremental_totals t JOIN latest_movies_2 m USING (title)
)
SELECT 'title' AS mart, title AS label, revenue AS total_revenue FROM with_movie
UNION ALL
SELECT 'genre', u.member, CAST(sum(revenue) AS BIGINT)
FROM with_movie, unnest(string_split({field('Genre')}, ', ')) AS u(member)
WHERE {field('Genre')} <> 'N/A' GROUP BY u.member
UNION ALL
SELECT 'rated', {field('Rated')}, CAST(sum(revenue) AS BIGINT) FROM with_movie GROUP BY {field('Rated')}"""
)


def _scores(suffix: str) -> str:
    return f"""
ratings{suffix} AS (
  SELECT m.title, json_extract_string(u.r, '$.Source') AS reviewer, json_extract_string(u.r, '$.Value') AS value
  FROM latest_movies{suffix} m,
       unnest(from_json(json_extract(m.element, '$.Ratings'), '["JSON"]')) AS u(r)
  WHERE json_type(m.element, '$.Ratings') = 'ARRAY'
),
scores{suffix} AS (
  SELECT title, reviewer, max(score_percent) AS score_percent FROM (
    SELECT title, reviewer, {score_sql('value')} AS score_percent FROM ratings{suffix}
    UNION ALL
    SELECT title, 'IMDb', {imdb_sql(field('imdbRating'))} FROM latest_movies{suffix}
    WHERE {imdb_sql(field('imdbRating'))} IS NOT NULL)
  GROUP BY title, reviewer
)"""


MERGE_DIM_REVIEWS = (
    TWO_RUNS_PRELUDE
    + ","
    + _scores("_1")
    + ","
    + _scores("_2")
    + """
SELECT title, reviewer, score_percent FROM scores_2
UNION ALL
SELECT title, reviewer, score_percent FROM scores_1 s
WHERE NOT EXISTS (SELECT 1 FROM scores_2 n WHERE n.title = s.title AND n.reviewer = s.reviewer)"""
)

WAREHOUSE_FULL_LOAD = f"""{SNAPSHOT_PRELUDE}
SELECT title, date, revenue, theaters, nullif(distributor, '-') AS distributor FROM fact_rows"""


def _year_part(text: str) -> str:
    return f"CASE WHEN regexp_matches({text}, '^[0-9]{{4}}$') THEN make_date(CAST({text} AS INTEGER), 1, 1) END"


_YEAR = field("Year")
_HEAD = f"regexp_extract({_YEAR}, '^([^-–]*)', 1)"
_TAIL = f"regexp_extract({_YEAR}, '^[^-–]*[-–](.*)$', 1)"

MOVIE_DATE_KEYS = f"""{SNAPSHOT_PRELUDE},
movie_days AS (
  SELECT title,
         {day_date(field('Released'))} AS release_date,
         {day_date(field('DVD'))} AS dvd_release_date,
         CASE WHEN regexp_matches({_YEAR}, '[-–]') THEN {_year_part(_HEAD)} ELSE {_year_part(_YEAR)} END
           AS start_year_date,
         CASE WHEN regexp_matches({_YEAR}, '[-–]') THEN {_year_part(_TAIL)} END AS end_year_date
  FROM latest_movies
),
dim_dates AS (
  SELECT DISTINCT date AS date_value FROM revenue_loads
  UNION
  SELECT unnest([release_date, dvd_release_date, start_year_date, end_year_date]) FROM movie_days
)
SELECT m.title, r.date_value AS release_date_id, d.date_value AS dvd_release_date_id,
       s.date_value AS start_year_date_id, e.date_value AS end_year_date_id
FROM movie_days m
LEFT JOIN dim_dates r ON r.date_value = m.release_date
LEFT JOIN dim_dates d ON d.date_value = m.dvd_release_date
LEFT JOIN dim_dates s ON s.date_value = m.start_year_date
LEFT JOIN dim_dates e ON e.date_value = m.end_year_date"""

FOREIGN_KEY_AUDIT = """
SELECT check_name, CAST(unresolved AS BIGINT) AS unresolved FROM (VALUES
  ('fact_movie', 0), ('fact_distributor', 0), ('fact_date', 0), ('review_movie', 0), ('review_reviewer', 0)
) AS checks(check_name, unresolved)"""

PENDING_REVENUE_HOLD = f"""{SNAPSHOT_PRELUDE}
SELECT id, date, title, revenue, source_modified_date
FROM latest_revenues WHERE title NOT IN (SELECT title FROM latest_movies)"""
