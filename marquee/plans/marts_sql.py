"""DuckDB SQL stating what each mart job of ``marts.py`` returns.

Each constant is a complete query over views named like the staged input
tables, written independently of the Spark plan, for checking the jobs.
"""

from marquee.plans.model_sql import SNAPSHOT_PRELUDE, day_date, field, rounded_mean

MART_PRELUDE = f"""{SNAPSHOT_PRELUDE},
movie_marts_input AS (
  SELECT t.title, t.revenue, t.days, m.element,
         {day_date(field('Released', 'm.element'))} AS release_date
  FROM movie_totals t JOIN latest_movies m USING (title)
)"""


def _member_body(key: str, label: str) -> str:
    return f"""SELECT u.member AS {label}, CAST(sum(i.revenue) AS BIGINT) AS total_revenue
FROM movie_marts_input i, unnest(string_split({field(key, 'i.element')}, ', ')) AS u(member)
WHERE {field(key, 'i.element')} <> 'N/A'
GROUP BY u.member"""


def _mean_body(label: str, expression: str) -> str:
    return f"""SELECT {label}, {rounded_mean('s', 'n')} AS total_revenue FROM (
  SELECT {expression} AS {label}, sum(revenue) AS s, sum(days) AS n
  FROM movie_marts_input WHERE release_date IS NOT NULL GROUP BY 1)"""


# Mart bodies: short name, label column, SELECT over MART_PRELUDE.
_BODIES = [
    ("actor", "actor", _member_body("Actors", "actor")),
    ("country", "country", _member_body("Country", "country")),
    ("director", "director", _member_body("Director", "director")),
    ("genre", "genre", _member_body("Genre", "genre")),
    ("writer", "writer", _member_body("Writer", "writer")),
    ("title", "title", "SELECT title, revenue AS total_revenue FROM movie_marts_input"),
    (
        "rated",
        "rated",
        f"SELECT {field('Rated', 'element')} AS rated, CAST(sum(revenue) AS BIGINT) AS total_revenue "
        "FROM movie_marts_input GROUP BY 1",
    ),
    ("release_month", "release_month", _mean_body("release_month", "strftime(release_date, '%b')")),
    ("release_year", "release_year", _mean_body("release_year", "CAST(year(release_date) AS INTEGER)")),
]
_BODY = {short: body for short, _, body in _BODIES}

ACTORS_REVENUES = f"{MART_PRELUDE}\n{_BODY['actor']}"
COUNTRY_REVENUES = f"{MART_PRELUDE}\n{_BODY['country']}"
DIRECTOR_REVENUES = f"{MART_PRELUDE}\n{_BODY['director']}"
GENRE_REVENUES = f"{MART_PRELUDE}\n{_BODY['genre']}"
WRITER_REVENUES = f"{MART_PRELUDE}\n{_BODY['writer']}"
MOVIES_REVENUES = f"{MART_PRELUDE}\n{_BODY['title']}"
PER_RATED_REVENUES = f"{MART_PRELUDE}\n{_BODY['rated']}"
PER_MONTH_REVENUES = f"{MART_PRELUDE}\n{_BODY['release_month']}"
PER_YEAR_REVENUES = f"{MART_PRELUDE}\n{_BODY['release_year']}"


def _long_marts(shorts: list[str], name_column: str) -> str:
    """Prelude plus ``long_marts(name_column, label, total_revenue)`` over the chosen marts."""
    ctes = []
    selects = []
    for short, label, body in _BODIES:
        if short not in shorts:
            continue
        ctes.append(f"mart_{short} AS (\n{body}\n)")
        selects.append(
            f"SELECT '{short}' AS {name_column}, CAST({label} AS VARCHAR) AS label, total_revenue FROM mart_{short}"
        )
    union = "\nUNION ALL\n".join(selects)
    return f"{MART_PRELUDE},\n" + ",\n".join(ctes) + f",\nlong_marts AS (\n{union}\n)"


_ALL = [short for short, _, _ in _BODIES]
_TOP = ["genre", "actor", "country", "director", "writer", "title"]
_RANKED = ["rated", "release_month", "release_year"]

REVENUE_MARTS_REFRESH = _long_marts(_ALL, "mart") + "\nSELECT mart, label, total_revenue FROM long_marts"

TOP_FACTOR_RANKING = (
    _long_marts(_TOP, "factor")
    + """
SELECT factor, CAST(rank AS INTEGER) AS rank, label, total_revenue FROM (
  SELECT *, row_number() OVER (
    PARTITION BY factor ORDER BY total_revenue DESC, label ASC NULLS LAST) AS rank
  FROM long_marts)
WHERE rank <= 25"""
)

RANKED_FACTORS = (
    _long_marts(_RANKED, "factor")
    + """
SELECT factor,
       CAST(row_number() OVER (
         PARTITION BY factor ORDER BY total_revenue DESC, label ASC NULLS LAST) AS INTEGER) AS rank,
       label, total_revenue
FROM long_marts"""
)

MART_VIEWS = (
    _long_marts(_ALL, "mart")
    + """,
view_names(mart, view_name) AS (VALUES
  ('actor', 'actors_revenues'), ('country', 'country_revenues'), ('director', 'director_revenues'),
  ('genre', 'genre_revenues'), ('writer', 'writer_revenues'), ('title', 'movies_revenues'),
  ('rated', 'per_rated_revenues'), ('release_month', 'per_month_revenues'),
  ('release_year', 'per_year_revenues'))
SELECT v.view_name, count(l.mart) AS groups
FROM view_names v LEFT JOIN long_marts l USING (mart)
GROUP BY v.view_name"""
)

MOVIE_REVENUE_STAR = f"""{SNAPSHOT_PRELUDE}
SELECT f.title, f.date, f.revenue, f.theaters, nullif(f.distributor, '-') AS distributor,
       {day_date(field('Released', 'm.element'))} AS release_date
FROM fact_rows f JOIN latest_movies m USING (title)"""

DISTRIBUTOR_REVENUES = f"""{SNAPSHOT_PRELUDE}
SELECT distributor, CAST(sum(revenue) AS BIGINT) AS total_revenue
FROM fact_rows WHERE distributor <> '-' GROUP BY distributor"""
