"""Reference SQL (DuckDB dialect) stating what some film jobs return."""

from __future__ import annotations

_FILM_COLS = (
    "film_id, name, rating, genre, year, released, score, votes, director, writer, star, country, "
    "budget, gross, company, runtime"
)

# Prepared films: NaN read as missing, money filled with column means and
# truncated toward zero.  NaN is recognised by its text form: DuckDB's
# isnan() misses NaN values stored with a sign bit.
PREPARED_FILMS_SQL = """
WITH clean AS (
  SELECT film_id, name, rating, genre, year, released,
    CASE WHEN lower(CAST(score AS VARCHAR)) LIKE '%nan' THEN NULL ELSE score END AS score,
    CASE WHEN lower(CAST(votes AS VARCHAR)) LIKE '%nan' THEN NULL ELSE votes END AS votes,
    director, writer, star, country,
    CASE WHEN lower(CAST(budget AS VARCHAR)) LIKE '%nan' THEN NULL ELSE budget END AS budget,
    CASE WHEN lower(CAST(gross AS VARCHAR)) LIKE '%nan' THEN NULL ELSE gross END AS gross,
    company,
    CASE WHEN lower(CAST(runtime AS VARCHAR)) LIKE '%nan' THEN NULL ELSE runtime END AS runtime
  FROM movie_titles
),
prepared AS (
  SELECT film_id, name, rating, genre, year, released, score, votes, director, writer, star, country,
    CAST(trunc(coalesce(budget, mb)) AS BIGINT) AS budget,
    CAST(trunc(coalesce(gross, mg)) AS BIGINT) AS gross,
    company, runtime
  FROM clean, (SELECT avg(budget) AS mb, avg(gross) AS mg FROM clean)
)
"""

MOVIE_NAME_SURPLUS_SQL = """
SELECT CAST(count(*) - count(DISTINCT name) - (CASE WHEN count_if(name IS NULL) > 0 THEN 1 ELSE 0 END) AS BIGINT)
  AS surplus_rows
FROM movie_titles
"""

MOVIE_DUPLICATE_NAMES_SQL = f"""
SELECT {_FILM_COLS} FROM (
  SELECT *, count(*) OVER (PARTITION BY name) AS n FROM movie_titles) WHERE n > 1
"""

TRUNCATE_MOVIE_MONEY_SQL = PREPARED_FILMS_SQL + f"SELECT {_FILM_COLS} FROM prepared"

MOVIES_BY_GROSS_SQL = PREPARED_FILMS_SQL + f"""
SELECT {_FILM_COLS}, CAST(row_number() OVER (ORDER BY gross DESC NULLS LAST, film_id ASC) AS BIGINT) AS position
FROM prepared
"""

TOP_MOVIES_BY_GROSS_SQL = f"SELECT * FROM ({MOVIES_BY_GROSS_SQL}) WHERE position <= 5"

MOVIE_QUERIES = {
    "movie_name_surplus": MOVIE_NAME_SURPLUS_SQL,
    "movie_duplicate_names": MOVIE_DUPLICATE_NAMES_SQL,
    "truncate_movie_money": TRUNCATE_MOVIE_MONEY_SQL,
    "movies_by_gross": MOVIES_BY_GROSS_SQL,
    "top_movies_by_gross": TOP_MOVIES_BY_GROSS_SQL,
}
