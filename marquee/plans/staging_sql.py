"""DuckDB SQL stating what the staging jobs of ``staging.py`` return.

Each constant is a complete query over views named like the staged input
tables, written independently of the Spark plan, for checking the jobs.
"""

from marquee.plans.model_sql import SNAPSHOT_PRELUDE, day_date, field

_DECIMAL = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'"
_INTEGER = r"'^[+-]?[0-9]+$'"


def _integer(text: str) -> str:
    return f"CASE WHEN regexp_matches({text}, {_INTEGER}) THEN try_cast({text} AS BIGINT) END"


def _decimal_double(text: str) -> str:
    return f"CASE WHEN regexp_matches({text}, {_DECIMAL}) THEN CAST(try_cast({text} AS DECIMAL(38,9)) AS DOUBLE) END"


def _year_part(text: str) -> str:
    return f"CASE WHEN regexp_matches({text}, '^[0-9]{{4}}$') THEN make_date(CAST({text} AS INTEGER), 1, 1) END"


def score_sql(v: str) -> str:
    left = _decimal_double(f"split_part({v}, '/', 1)")
    right = _decimal_double(f"substr({v}, instr({v}, '/') + 1)")
    quotient = f"try_cast(trunc({left} / nullif({right}, 0) * 100) AS BIGINT)"
    without_percent = f"replace({v}, '%', '')"
    return (
        f"coalesce(CASE WHEN contains({v}, '%') THEN {_integer(without_percent)} "
        f"WHEN contains({v}, '/') THEN {quotient} ELSE {_integer(v)} END, -1)"
    )


def imdb_sql(text: str) -> str:
    return (
        f"CASE WHEN regexp_matches({text}, {_DECIMAL}) "
        f"THEN CAST(round(CAST({text} AS DECIMAL(38,9)) * 10) AS BIGINT) END"
    )


REVENUE_LATEST_REFRESH = f"{SNAPSHOT_PRELUDE}\nSELECT * FROM latest_revenues"

MOVIE_LATEST_REFRESH = f"""{SNAPSHOT_PRELUDE}
SELECT title, source_name, source_modified_date, {field('Title')} AS full_title FROM latest_movies"""

_TEXT_FIELDS = [
    ("Title", "title_full"), ("Year", "year"), ("Rated", "rated"), ("Released", "released"),
    ("Runtime", "runtime"), ("Genre", "genre"), ("Director", "director"), ("Writer", "writer"),
    ("Actors", "actors"), ("Plot", "plot"), ("Language", "language"), ("Country", "country"),
    ("Awards", "awards"), ("Poster", "poster"), ("imdbVotes", "imdbvotes"), ("imdbID", "imdbid"),
    ("Type", "type"), ("DVD", "dvd"), ("BoxOffice", "boxoffice"), ("Production", "production"),
]

MOVIE_FIELD_EXTRACT = (
    f"{SNAPSHOT_PRELUDE}\nSELECT title, "
    + ", ".join(f"{field(k)} AS {n}" for k, n in _TEXT_FIELDS)
    + " FROM latest_movies"
)


def _list(key: str) -> str:
    return f"string_split(nullif({field(key)}, 'N/A'), ', ')"


def _year_start(text: str) -> str:
    head = f"regexp_extract({text}, '^([^-–]*)', 1)"
    return f"CASE WHEN regexp_matches({text}, '[-–]') THEN {_year_part(head)} ELSE {_year_part(text)} END"


def _year_end(text: str) -> str:
    tail = f"regexp_extract({text}, '^[^-–]*[-–](.*)$', 1)"
    return f"CASE WHEN regexp_matches({text}, '[-–]') THEN {_year_part(tail)} END"


_IS_SERIES = f"CASE WHEN {field('Type')} IS NOT NULL AND {field('Type')} <> 'series' THEN FALSE ELSE TRUE END"

MOVIE_ATTRIBUTES = f"""{SNAPSHOT_PRELUDE}
SELECT title,
       nullif({field('Title')}, 'N/A') AS full_title,
       {_year_start(field('Year'))} AS start_year_date,
       {_year_end(field('Year'))} AS end_year_date,
       {field('Rated')} AS rated,
       {day_date(field('Released'))} AS release_date,
       {_integer(f"regexp_replace({field('Runtime')}, ' min$', '')")} AS length_min,
       {_list('Genre')} AS genre,
       {_list('Director')} AS directors,
       {_list('Writer')} AS writers,
       {_list('Actors')} AS actors,
       {field('Plot')} AS plot,
       {_list('Language')} AS languages,
       {_list('Country')} AS countries,
       {field('Awards')} AS awards,
       {field('Poster')} AS poster_url,
       {field('imdbID')} AS imdb_id,
       {_IS_SERIES} AS is_series,
       {day_date(field('DVD'))} AS dvd_release_date,
       {_integer(f"translate({field('BoxOffice')}, '$,', '')")} AS boxoffice,
       nullif({field('Production')}, 'N/A') AS production,
       CASE WHEN NOT ({_IS_SERIES}) THEN {_integer(f"replace({field('imdbVotes')}, ',', '')")} END AS votes
FROM latest_movies"""

RELEASE_DATE_PARSE = f"""{SNAPSHOT_PRELUDE}
SELECT title, {field('Released')} AS released, {day_date(field('Released'))} AS release_date,
       {field('DVD')} AS dvd, {day_date(field('DVD'))} AS dvd_release_date
FROM latest_movies"""

YEAR_RANGE_PARSE = f"""{SNAPSHOT_PRELUDE}
SELECT title, {field('Year')} AS year, {_year_start(field('Year'))} AS start_year_date,
       {_year_end(field('Year'))} AS end_year_date
FROM latest_movies"""

VOTE_COUNT_PARSE = f"""{SNAPSHOT_PRELUDE}
SELECT title, {field('Type')} AS type,
       CASE WHEN NOT ({_IS_SERIES}) THEN {_integer(f"replace({field('imdbVotes')}, ',', '')")} END AS votes
FROM latest_movies"""

IMDB_RATING_PERCENT = f"""{SNAPSHOT_PRELUDE}
SELECT title, {imdb_sql(field('imdbRating'))} AS score_percent
FROM latest_movies WHERE {imdb_sql(field('imdbRating'))} IS NOT NULL"""

_RATINGS_CTE = """,
ratings AS (
  SELECT m.title, CAST(u.pos - 1 AS INTEGER) AS position,
         json_extract_string(u.r, '$.Source') AS source, json_extract_string(u.r, '$.Value') AS value
  FROM latest_movies m,
       unnest(from_json(json_extract(m.element, '$.Ratings'), '["JSON"]')) WITH ORDINALITY AS u(r, pos)
  WHERE json_type(m.element, '$.Ratings') = 'ARRAY'
)"""

REVIEW_SCORE_NORMALIZE = f"""{SNAPSHOT_PRELUDE}{_RATINGS_CTE}
SELECT title, position, source, value, {score_sql('value')} AS score_percent FROM ratings"""

REVIEW_SCORES = f"""{SNAPSHOT_PRELUDE}{_RATINGS_CTE}
SELECT title, source AS reviewer, {score_sql('value')} AS score_percent FROM ratings
UNION ALL
SELECT title, 'IMDb' AS reviewer, {imdb_sql(field('imdbRating'))} AS score_percent
FROM latest_movies WHERE {imdb_sql(field('imdbRating'))} IS NOT NULL"""

REVIEWER_LIST = f"""{SNAPSHOT_PRELUDE}{_RATINGS_CTE}
SELECT DISTINCT reviewer FROM (
  SELECT source AS reviewer FROM ratings WHERE source IS NOT NULL
  UNION ALL SELECT 'IMDb')"""

MOVIE_LIST_MEMBERS = f"""{SNAPSHOT_PRELUDE},
lists AS (
  SELECT title, lower(k) AS list_name, string_split(nullif(json_extract_string(element, '$.' || k), 'N/A'), ', ') AS members
  FROM latest_movies, (VALUES ('Genre'), ('Director'), ('Writer'), ('Actors'), ('Language'), ('Country')) AS f(k)
)
SELECT title, list_name, CAST(u.pos - 1 AS INTEGER) AS position, u.member
FROM lists, unnest(members) WITH ORDINALITY AS u(member, pos)"""

MOVIE_FILE_FLATTEN = f"""{SNAPSHOT_PRELUDE}
SELECT source_name, position,
       CASE WHEN json_type(element, '$.APICallTitle') = 'VARCHAR' THEN {field('APICallTitle')} END AS api_call_title,
       {field('Response')} AS response_flag
FROM movie_elements"""

MOVIE_JSON_LOAD = f"""{SNAPSHOT_PRELUDE}
SELECT source_name, source_modified_date, CAST(json_array_length(response) AS BIGINT) AS element_count
FROM valid_movie_files"""

DISTRIBUTOR_LIST = f"""{SNAPSHOT_PRELUDE}
SELECT DISTINCT distributor FROM latest_revenues WHERE distributor <> '-'"""

MISSING_TITLES = f"""{SNAPSHOT_PRELUDE}
SELECT DISTINCT title FROM latest_revenues WHERE title NOT IN (SELECT title FROM latest_movies)"""

FETCH_WORKLIST = f"""{SNAPSHOT_PRELUDE}
SELECT title FROM (
  SELECT DISTINCT title FROM latest_revenues WHERE title NOT IN (SELECT title FROM latest_movies))
ORDER BY title LIMIT 100"""

TITLE_COLLISION_REPORT = f"""{SNAPSHOT_PRELUDE}
SELECT title, date, count(*) AS ids, CAST(sum(revenue) AS BIGINT) AS total_revenue,
       arg_max(id, (source_modified_date, revenue, theaters, distributor, source_name, id)) AS kept_id
FROM latest_revenues GROUP BY title, date HAVING count(*) > 1"""

FACT_RECONCILIATION = f"""{SNAPSHOT_PRELUDE},
current AS (SELECT title, CAST(sum(revenue) AS BIGINT) AS current_revenue FROM latest_revenues GROUP BY title),
parts AS (
  SELECT c.title, c.current_revenue, coalesce(t.revenue, 0) AS fact_revenue,
         CASE WHEN c.title IN (SELECT title FROM latest_movies) THEN 0 ELSE c.current_revenue END AS pending_revenue
  FROM current c LEFT JOIN movie_totals t USING (title)
)
SELECT title, current_revenue, CAST(fact_revenue AS BIGINT) AS fact_revenue,
       CAST(pending_revenue AS BIGINT) AS pending_revenue,
       CAST(current_revenue - fact_revenue - pending_revenue AS BIGINT) AS collapsed_revenue
FROM parts"""

# Every landed metadata file, and what became of its elements.
METADATA_RECONCILIATION = f"""{SNAPSHOT_PRELUDE},
answers AS (
  SELECT source_name, count(*) AS elements,
         count(*) FILTER (json_type(element, '$.APICallTitle') = 'VARCHAR'
                          AND coalesce(json_extract_string(element, '$.Response') <> 'False', TRUE)) AS usable
  FROM movie_elements GROUP BY source_name
),
chosen AS (SELECT source_name, count(*) AS current FROM latest_movies GROUP BY source_name)
SELECT source_name,
       CASE WHEN NOT json_valid(response) THEN 'not JSON'
            WHEN json_type(response) = 'ARRAY' THEN 'loaded' ELSE 'not an array' END AS status,
       coalesce(elements, 0) AS elements, coalesce(elements - usable, 0) AS unusable,
       coalesce(current, 0) AS current, coalesce(usable, 0) - coalesce(current, 0) AS superseded
FROM movie_files LEFT JOIN answers USING (source_name) LEFT JOIN chosen USING (source_name)"""
