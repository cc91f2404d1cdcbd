"""Film jobs: each takes a session and the folder holding ``movie_titles.parquet``.

Prepared films are the catalogue with NaN read as missing, budget and gross
filled with their column means and then truncated toward zero to whole
numbers.  The correlation jobs run on prepared films, with text columns
replaced by sorted category codes where all columns are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import correlation as R
from tillroll.operators import encoding as E
from tillroll.operators import ordering as O
from tillroll.operators import prediction
from tillroll.operators import profiling as P
from tillroll.operators import trends as T
from tillroll.plans.invoice_jobs import table_path
from tillroll.plans.snapshots import derived_path
from tillroll.session import new_work_path
from tillroll.sources.tables import materialize, scan_table, write_table

ID_COL = "film_id"
MONEY = ("budget", "gross")


def movie_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, table_path(data_dir, "movie_titles"))


def prepare_films(films: DataFrame, money: tuple[str, ...] = MONEY) -> DataFrame:
    """NaN as NULL everywhere, means filled into the money columns, truncated."""
    return E.truncate_to_long(E.impute_mean(E.nans_to_nulls(films), money), money)


def prepared_films(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_films(movie_titles(spark, data_dir))


def write_encoded(films: DataFrame, path: str) -> None:
    """Write the category dictionary, then the encoded films, under ``path``.

    The dictionary is written first so that every film reads one fixed
    numbering (its positions come from a sampled range partitioning), with a
    folder for each column, so that a column's join reads its own part only."""
    cols = E.text_columns(films)
    write_table(E.category_dictionary(films, cols), f"{path}/categories", partition_by=("column",))
    dictionary = films.sparkSession.read.parquet(f"{path}/categories")
    write_table(E.encode_categories(films, cols, dictionary), f"{path}/films")


def encoded_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared films with text columns coded, written once per input."""
    path = derived_path(
        spark, "encoded_films", table_path(data_dir, "movie_titles"), lambda p: write_encoded(prepared_films(spark, data_dir), p)
    )
    return spark.read.parquet(f"{path}/films")


def _features(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c != ID_COL]


def _numeric_features(df: DataFrame) -> list[str]:
    return E.numeric_columns(df, exclude=(ID_COL,))


# Profiling ------------------------------------------------------------------------


def movie_missing_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.missing_percent(movie_titles(spark, data_dir))


def impute_movie_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.impute_mean(movie_titles(spark, data_dir), MONEY)


def movie_missing_after_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.missing_percent(E.impute_mean(movie_titles(spark, data_dir), MONEY))


def truncate_movie_money(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared_films(spark, data_dir)


def movie_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.schema_profile(movie_titles(spark, data_dir), nan_is_missing=True, with_nullable=False)


def movie_name_surplus(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.surplus_rows(movie_titles(spark, data_dir), ("name",))


def movie_duplicate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    from tillroll.operators.cleaning import duplicate_rows

    return duplicate_rows(movie_titles(spark, data_dir), ("name",), "_copies").drop("_copies")


# Ordering -------------------------------------------------------------------------


def _gross_order():
    return [F.col("gross").desc_nulls_last(), F.col(ID_COL).asc()]


def movies_by_gross(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.with_position(prepared_films(spark, data_dir), _gross_order(), "position")


def top_movies_by_gross(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.head_rows(prepared_films(spark, data_dir), _gross_order(), 5, "position")


# Encoding and correlation -----------------------------------------------------------


def encode_movie_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return encoded_films(spark, data_dir)


def movie_corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    films = prepared_films(spark, data_dir)
    return R.corr_matrix(films, _numeric_features(films))


def movie_corr_matrix_encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    films = encoded_films(spark, data_dir)
    return R.corr_matrix(films, _features(films))


def movie_corr_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    films = encoded_films(spark, data_dir)
    return R.corr_pairs(films, _features(films))


def movie_corr_pairs_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.corr_pairs_sorted(movie_corr_pairs(spark, data_dir))


def strong_movie_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    films = prepared_films(spark, data_dir)
    return R.strong_correlations(R.corr_pairs(films, _numeric_features(films)))


def corr_heatmap_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    films = encoded_films(spark, data_dir)
    feats = _features(films)
    return R.heatmap_cells(R.corr_pairs(films, feats), feats)


def movie_correlation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw films -> missing profile before and after imputing -> prepared,
    encoded films -> full pair table (written) -> strong pairs ranked.

    The two missing-value profiles and the full pair table are written to
    the work folder as the job's reports; the encoded films are the shared
    table written once per input.
    """
    raw = movie_titles(spark, data_dir)
    work = new_work_path(spark, "movie_correlation_report")
    write_table(P.missing_percent(raw).coalesce(1), f"{work}/missing_before")
    write_table(P.missing_percent(E.impute_mean(raw, MONEY)).coalesce(1), f"{work}/missing_after")
    encoded = encoded_films(spark, data_dir)
    pairs = materialize(R.corr_pairs(encoded, _features(encoded)).coalesce(1), f"{work}/pairs")
    return R.corr_pairs_sorted(R.strong_correlations(pairs))


def movie_corr_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.corr_by_group(prepared_films(spark, data_dir), "genre", "budget", "gross")


# Plot data and models ---------------------------------------------------------------


def budget_gross_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.scatter_density(prepared_films(spark, data_dir), "budget", "gross", 50)


def budget_gross_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.linear_fit(prepared_films(spark, data_dir), "budget", "gross")


def budget_gross_trend_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.trend_band(prepared_films(spark, data_dir), "budget", "gross", 100)


def bootstrap_trend_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.bootstrap_band(prepared_films(spark, data_dir), "budget", "gross", ID_COL, replicates=1000, points=100)


def gross_model_budget_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.linear_model_two(prepared_films(spark, data_dir), "gross", "budget", "votes")


def predict_movie_gross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every film's gross as predicted by a model that has not seen it."""
    films = movie_titles(spark, data_dir)
    return prediction.predict_unseen(films, "gross", ("budget", "votes"), ("score", "runtime", "year"), ID_COL)


def movie_gross_prediction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far those predictions are off, over films with known gross."""
    return prediction.prediction_error(predict_movie_gross(spark, data_dir), "gross")
