"""Recurring maintenance jobs for personal data erasure and model retraining."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamrank import parallel
from roamrank.functions.errors import rmse
from roamrank.model import ALSSettings
from roamrank.operators import erasure, evaluation, recommend, training, uploads
from roamrank.plans import sql_parts as sql
from roamrank.plans.modeling import BEST_KNOWN_SETTINGS
from roamrank.sources import files, model_store, scratch
from roamrank.sources.exports import export_table
from roamrank.sources.outputs import output_path, output_root
from roamrank.sources.tables import Tables

# The tables that hold personal data.
_PERSONAL_DATA_TABLES = ("ratings", "rating_lines", "plan_requests", "user_factors")


def erase_closed_accounts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Copy the personal data tables, dropping and counting rows of travelers with no open account.

    Writes ``ratings``, ``rating_lines``, ``plan_requests`` and ``user_factors`` as input tables in
    ``out_dir``, which must differ from ``data_dir``. A rerun overwrites all previous output files,
    so no erased rows remain. The user id of a raw line is its first field. Rows without a user id
    are retained.

    Returns one row per table: ``table_name, num_kept, num_erased, num_users_erased``.
    """
    tables = Tables(spark, data_dir)
    output_tables = Tables(spark, output_root(spark, out_dir))
    if files.qualify_path(spark, data_dir) == files.qualify_path(
        spark, output_tables.folder
    ):
        raise ValueError("The cleaned tables need a folder of their own")

    def erase_from_table(name: str) -> DataFrame:
        df = tables.as_written(name)
        user_id = (
            uploads.extract_user_id() if name == "rating_lines" else F.col("user_id")
        )
        closed_accounts = scratch.stage(
            erasure.find_closed_accounts(df, user_id, tables["travelers"])
        )
        retained = export_table(
            erasure.without(df, user_id, closed_accounts), output_tables.path(name)
        )
        return closed_accounts.agg(
            F.lit(name).alias("table_name"),
            F.lit(retained.count()).cast("bigint").alias("num_kept"),
            F.zeroifnull(F.sum("num_rows")).alias("num_erased"),
            F.count("*").alias("num_users_erased"),
        )

    return reduce(
        DataFrame.union,
        parallel.map_concurrently(spark, erase_from_table, _PERSONAL_DATA_TABLES),
    )


ERASE_CLOSED_ACCOUNTS_SQL = f"""
WITH {sql.FIELDS},
named AS (
    SELECT 'ratings' AS source, user_id FROM ratings
    UNION ALL SELECT 'plan_requests', user_id FROM plan_requests
    UNION ALL SELECT 'user_factors', user_id FROM user_factors
    UNION ALL
    SELECT 'rating_lines', if(regexp_full_match(f[1], '[0-9]{{1,18}}'), f[1]::BIGINT, NULL)
    FROM fields
),
judged AS (
    SELECT *, if(user_id IN (SELECT user_id FROM travelers), NULL, user_id) AS erased FROM named
)
SELECT table_name, count(source) - count(erased) AS num_kept, count(erased) AS num_erased,
       count(DISTINCT erased) AS num_users_erased
FROM unnest({list(_PERSONAL_DATA_TABLES)}) AS names(table_name) LEFT JOIN judged ON source = table_name
GROUP BY table_name
"""


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Retrain on all valid ratings and promote the candidate if it outperforms the stored model.

    Both models are evaluated on the same holdout set: the accepted uploaded lines, which are newer
    than the ratings and never used for training. The candidate's RMSE must be strictly lower. The
    selected model's factors are saved to ``release`` exactly as evaluated, with each traveler's top
    five unseen destinations as ``recommendations``. This atomically replaces the previous release
    and can be used as the ``model_dir`` of any job.

    Returns one row: ``num_train, num_scored, stored_rmse, candidate_rmse, released``.
    """
    tables = Tables(spark, data_dir)
    stored_model = tables.stored_model(model_dir)
    with training.Trainer(tables.valid_ratings()) as trainer:
        candidate_model = trainer.fit(BEST_KNOWN_SETTINGS)
    accepted_lines = uploads.select_accepted(uploads.parse(tables["rating_lines"]))
    holdout = scratch.stage(accepted_lines.select("user_id", "dest_id", "rating"))

    stored_predictions = evaluation.predict(stored_model, holdout).withColumnRenamed(
        "prediction", "stored"
    )
    metrics = evaluation.predict(candidate_model, stored_predictions, like=holdout).agg(
        F.lit(trainer.num_rows).cast("bigint").alias("num_train"),
        F.count("*").alias("num_scored"),
        rmse(F.col("stored")).alias("stored_rmse"),
        rmse(F.col("prediction")).alias("candidate_rmse"),
    )
    winner = F.when(
        F.col("candidate_rmse") < F.col("stored_rmse"), "candidate"
    ).otherwise("stored")
    summary = scratch.stage(metrics.withColumn("released", winner))

    if summary.first().released == "candidate":
        model = candidate_model
        settings = BEST_KNOWN_SETTINGS
    elif model_dir:
        model = stored_model
        settings = model_store.load_model(spark, model_dir)[1]
    else:
        model = stored_model
        settings = ALSSettings(rank=stored_model.rank)
    seen = tables["ratings"].select(*holdout.columns).union(holdout)
    release_dir = output_path(spark, out_dir, "release")
    recs = recommend.top_scores(model, seen=seen)
    model_store.save_model(model, settings, release_dir, recommendations=recs)
    return summary
