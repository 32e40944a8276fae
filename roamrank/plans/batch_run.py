"""End-to-end batch pipeline, from two CSV inputs to named recommendations for every traveler."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamrank import parallel, report
from roamrank.functions.ratings import is_valid
from roamrank.model import ALSSettings
from roamrank.operators import (
    evaluation,
    popularity,
    profile,
    recommend,
    sizing,
    splits,
    tuning,
)
from roamrank.sources import csv_files, files, model_store, scratch
from roamrank.sources.outputs import output_root, output_table
from roamrank.sources.tables import Tables


@dataclass(frozen=True)
class RunOptions:
    """Tuning and output options for a batch run. ``split`` returns the training and test sets."""

    split: splits.Split = splits.by_hash
    default: ALSSettings = ALSSettings()
    grid: Sequence[ALSSettings] = tuning.DEFAULT_GRID
    num_recs: int = recommend.DEFAULT_NUM_RECS
    exclude_seen: bool = False
    sample_travelers: Sequence[int] = (1, 10)


@dataclass(frozen=True)
class RunResult:
    """The trials, selected model and two output tables of a batch run."""

    selection: tuning.Selection
    recommendations: DataFrame
    sample_plans: DataFrame


def recommend_end_to_end(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile, split, train, tune and recommend five destinations per traveler from CSV exports.

    Exports the ratings and the catalog, then passes both to :func:`run_batch`. The model with the
    lowest test error is used without refitting. Recommendations may include destinations that the
    traveler has already rated, and a destination missing from the catalog leaves a gap in the ranks.

    Returns one row per recommendation: ``user_id, rank, dest_id, name, predicted_rating``.
    """
    tables = Tables(spark, data_dir)
    root = output_root(spark, out_dir)
    ratings_path, catalog_path = csv_files.write_inputs(
        tables["ratings"], tables["destinations"], root
    )
    return run_batch(spark, ratings_path, catalog_path, root).recommendations


def run_batch(
    spark: SparkSession,
    ratings_path: str,
    catalog_path: str,
    out_dir: str | None = None,
    options: RunOptions = RunOptions(),
) -> RunResult:
    """Run the pipeline on a ratings CSV and a catalog CSV, logging each step as it finishes.

    Columns are resolved by header name. Overwrites ``model``, ``recommendations``,
    ``rating_distribution`` and ``sample_plans`` in ``out_dir``. The last two are stored in full
    because they are the only reports that can grow too long to print.
    """
    root = output_root(spark, out_dir)
    # Stage the CSVs so they are parsed once and later steps scan only the columns they need.
    inputs = (
        csv_files.read_ratings(spark, ratings_path),
        csv_files.read_catalog(spark, catalog_path, keep_empty=True),
    )
    ratings, destinations = parallel.map_concurrently(spark, scratch.stage, inputs)
    overview, (train, test) = parallel.run(
        spark,
        lambda: _report_profile(ratings, destinations, root),
        lambda: options.split(ratings.filter(is_valid())),
    )
    selection = tuning.select_model(train, test, options.grid, options.default)
    model = selection.kept.model
    settings = selection.kept.settings
    n = options.num_recs

    def write_recommendations() -> DataFrame:
        recs = recommend.recommend_with_names(
            model, destinations, n, ratings if options.exclude_seen else None
        )
        return output_table(spark, root, "recommendations").replace(recs)

    def write_sample_plans() -> DataFrame:
        sample_ratings = ratings.filter(
            F.col("user_id").isin(*options.sample_travelers)
        )
        sample_ratings = sizing.stage_unless_small(sample_ratings)
        plans = recommend.build_plans(
            model, sample_ratings, destinations, n, options.exclude_seen
        )
        return output_table(spark, root, "sample_plans").replace(plans)

    recommendations, sample_plans, *_ = parallel.run(
        spark,
        write_recommendations,
        write_sample_plans,
        lambda: model_store.save_model(model, settings, files.join(root, "model")),
        lambda: _report_selection(selection, test, overview.first().num_ratings),
    )
    result = RunResult(selection, recommendations, sample_plans)
    _report_results(result, overview, options.sample_travelers)
    return result


def _report_profile(
    ratings: DataFrame, destinations: DataFrame, out_dir: str
) -> DataFrame:
    """Log a profile of the ratings, write their distribution and return the one-row overview."""
    spark = ratings.sparkSession
    weight = F.col("count")
    overview, histogram = parallel.run(
        spark,
        lambda: spark.createDataFrame(profile.overview(ratings).toArrow()),
        lambda: scratch.stage(ratings.groupBy("dest_id", "rating").count()),
    )
    distribution = profile.distribution(histogram, weight)
    saved_distribution = output_table(spark, out_dir, "rating_distribution").replace(
        distribution
    )
    most_rated = popularity.most_rated(histogram, destinations, weight=weight)
    highest_rated = popularity.highest_rated(histogram, destinations, weight=weight)
    report.schema("Schema of ratings", ratings)
    report.log_tables(
        {
            "Overview": overview,
            "First ratings": profile.preview(ratings),
            "Rating distribution": saved_distribution.orderBy("rating"),
            "Most-rated destinations": most_rated,
            "Highest-rated destinations": highest_rated,
        }
    )
    return overview


def _report_selection(
    selection: tuning.Selection, test: DataFrame, num_ratings: int
) -> None:
    default = selection.default
    selected = selection.kept
    num_train = default.num_train
    num_test = default.error.num_test
    num_excluded = num_ratings - num_train - num_test
    report.log_metrics("Rows", left_out=num_excluded, training=num_train, test=num_test)
    report.log_metrics(
        "Default model", rmse=default.error.rmse, grade=default.error.band
    )
    predictions = evaluation.predict(default.model, test).orderBy(
        "user_id", "dest_id", "rating"
    )
    trials = tuning.trials_table(test.sparkSession, selection.trials)
    report.log_tables(
        {
            "Predicted and actual ratings": predictions.limit(15),
            "Trials": trials.select(*tuning.TRIAL_SUMMARY),
        }
    )
    report.log_metrics(
        f"Kept the {selection.label} model",
        rank=selected.settings.rank,
        reg_param=selected.settings.reg_param,
        rmse=selected.error.rmse,
    )


def _report_results(
    result: RunResult, overview: DataFrame, user_ids: Sequence[int]
) -> None:
    tables = {}
    for user_id in user_ids:
        for section, title in (
            ("history", "Already rated by"),
            ("suggestion", "Suggested for"),
        ):
            rows = result.sample_plans.filter(F.col("user_id") == user_id)
            rows = rows.filter(F.col("section") == section).drop("user_id", "section")
            tables[f"{title} traveler {user_id}"] = rows.orderBy("rank")
    report.log_tables(
        {**tables, "Summary": tuning.summarize(overview, result.selection)}
    )
