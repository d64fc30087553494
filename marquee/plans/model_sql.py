"""DuckDB SQL that states the snapshot tables of ``model.py`` independently.

Used as an independent check of the Spark jobs: the constants and builders
here produce the common-table-expression prelude that a check query starts
from, over views named like the staged input tables. Sums are cast to
``BIGINT`` and month names use ``strftime('%b')`` so types and labels match
the Spark output.
"""

# Files modified before this time form the first of the two runs.
FIRST_RUN_CUTOFF_SQL = "TIMESTAMP '2021-01-01 00:00:00'"


def latest_revenues_cte(name: str = "latest_revenues", source: str = "revenue_loads") -> str:
    """Latest version of each (id, date): newest file, then payload descending."""
    return f"""
{name} AS (
  SELECT stg_created_date, source_name, source_modified_date, id, date, title, revenue, theaters, distributor
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id, date
      ORDER BY source_modified_date DESC, revenue DESC, theaters DESC, distributor DESC,
               title DESC, source_name DESC, stg_created_date DESC) AS rn
    FROM {source})
  WHERE rn = 1
)"""


def movie_ctes(suffix: str = "", source: str = "movie_responses") -> str:
    """Files, valid files, elements and the latest usable element per APICallTitle."""
    return f"""
movie_files{suffix} AS (
  SELECT source_name, any_value(source_modified_date) AS source_modified_date,
         any_value(stg_created_date) AS stg_created_date, any_value(response) AS response
  FROM {source} GROUP BY source_name
),
valid_movie_files{suffix} AS (
  SELECT * FROM movie_files{suffix} WHERE json_valid(response) AND json_type(response) = 'ARRAY'
),
movie_elements{suffix} AS (
  SELECT f.source_name, f.source_modified_date, f.stg_created_date,
         CAST(u.pos - 1 AS INTEGER) AS position, u.element
  FROM valid_movie_files{suffix} f,
       unnest(from_json(f.response, '["JSON"]')) WITH ORDINALITY AS u(element, pos)
),
latest_movies{suffix} AS (
  SELECT title, source_name, source_modified_date, stg_created_date, position, element
  FROM (
    SELECT e.*, json_extract_string(element, '$.APICallTitle') AS title,
           row_number() OVER (
             PARTITION BY json_extract_string(element, '$.APICallTitle')
             ORDER BY source_modified_date DESC, source_name DESC, position DESC) AS rn
    FROM movie_elements{suffix} e
    WHERE json_type(element, '$.APICallTitle') = 'VARCHAR'
      AND coalesce(json_extract_string(element, '$.Response') <> 'False', TRUE))
  WHERE rn = 1
)"""


def fact_rows_cte(suffix: str = "", revenues: str = "latest_revenues", movies: str = "latest_movies") -> str:
    """Revenues of known movies, one row per (title, date), and per-movie totals."""
    return f"""
fact_rows{suffix} AS (
  SELECT stg_created_date, source_name, source_modified_date, id, date, title, revenue, theaters, distributor
  FROM (
    SELECT r.*, row_number() OVER (
      PARTITION BY title, date
      ORDER BY source_modified_date DESC, revenue DESC, theaters DESC, distributor DESC,
               source_name DESC, id DESC, stg_created_date DESC) AS rn
    FROM {revenues} r
    WHERE title IN (SELECT title FROM {movies}))
  WHERE rn = 1
),
movie_totals{suffix} AS (
  SELECT title, CAST(sum(revenue) AS BIGINT) AS revenue, count(*) AS days FROM fact_rows{suffix} GROUP BY title
)"""


SNAPSHOT_PRELUDE = "WITH " + ",".join([latest_revenues_cte(), movie_ctes(), fact_rows_cte()])

# Both runs: suffix 1 for the first run (files before the cutoff), 2 for all.
TWO_RUNS_PRELUDE = "WITH " + ",".join(
    [
        f"\nrevenue_loads_1 AS (SELECT * FROM revenue_loads WHERE source_modified_date < {FIRST_RUN_CUTOFF_SQL})",
        f"\nmovie_responses_1 AS (SELECT * FROM movie_responses WHERE source_modified_date < {FIRST_RUN_CUTOFF_SQL})",
        latest_revenues_cte("latest_revenues_1", "revenue_loads_1"),
        latest_revenues_cte("latest_revenues_2", "revenue_loads"),
        movie_ctes("_1", "movie_responses_1"),
        movie_ctes("_2", "movie_responses"),
        fact_rows_cte("_1", "latest_revenues_1", "latest_movies_1"),
        fact_rows_cte("_2", "latest_revenues_2", "latest_movies_2"),
    ]
)


def field(name: str, element: str = "element") -> str:
    """SQL text of a metadata field of an element, as a string."""
    return f"json_extract_string({element}, '$.{name}')"


def day_date(text: str) -> str:
    """SQL for a ``d MMM yyyy`` date, NULL for any other form."""
    return (
        f"CASE WHEN regexp_matches({text}, '^[0-9]{{1,2}} [A-Za-z]{{3}} [0-9]{{4}}$') "
        f"THEN CAST(try_strptime({text}, '%d %b %Y') AS DATE) END"
    )


def rounded_mean(total: str, count: str) -> str:
    """SQL for ``total / count`` rounded half away from zero."""
    return (
        f"CAST(sign({total}) * ((2 * abs(CAST({total} AS HUGEINT)) + {count}) // (2 * {count})) AS BIGINT)"
    )
