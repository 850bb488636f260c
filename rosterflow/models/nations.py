"""Predict a nation from coordinates.

The model is a set of nested spatial grids storing the most frequent nation in each cell. A location gets the
prediction of its highest-confidence cell, measured by the Wilson lower bound on that nation's share. Fine
cells therefore take precedence near borders where there is enough data, and coarse cells everywhere else.
"""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.geo import grid_index
from rosterflow.operators import accounts
from rosterflow.operators.joins import LookupTable
from rosterflow.schemas import DOUBLE, LONG, STRING, make_struct
from rosterflow.sinks.commits import SnapshotTable, replace_table
from rosterflow.storage import materialize

logger = logging.getLogger(__name__)

_CELL_DEGREES = (10, 2.5, 0.625)
_GLOBAL_CELL_ID = -1
_CONFIDENCE_Z = 2.5

_CELL_SCHEMA = make_struct(cell=LONG, guess=STRING, certainty=DOUBLE)


class NationModel:
    """Grid-based nation classifier loaded from ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._cells = LookupTable(
            SnapshotTable(spark, path, _CELL_SCHEMA).read(), ["cell"]
        )

    @classmethod
    def fit(cls, training_df: DataFrame, path: str) -> "NationModel":
        """Train on rows with a ``nation`` and valid coordinates, and save the model to ``path``."""
        cell_id = F.explode(F.array(F.lit(_GLOBAL_CELL_ID), *_cells()))
        counts = (
            training_df.select(cell_id.alias("cell"), "nation")
            .groupBy("cell", "nation")
            .count()
        )
        cell_predictions = counts.groupBy("cell").agg(
            F.min(F.struct(-F.col("count"), "nation"))["nation"].alias("guess"),
            _wilson_lower_bound(F.max("count"), F.sum("count")).alias("certainty"),
        )
        SnapshotTable(training_df.sparkSession, path, _CELL_SCHEMA).replace(
            cell_predictions
        )
        return cls(training_df.sparkSession, path)

    def predict(self, locations: DataFrame) -> DataFrame:
        """Add ``predicted_nation``, defaulting to the most frequent nation where no cell has training data."""
        df, prediction_columns = locations, []
        for level, cell_id in enumerate(_cells()):
            prediction = F.when(
                F.col("guess").isNotNull(), F.struct("certainty", "guess")
            ).alias(f"_answer_{level}")
            df = self._cells.join(df.withColumn("cell", cell_id)).select(
                *df.columns, prediction
            )
            prediction_columns.append(df.columns[-1])
        fallback = (
            self._cells.table.where(F.col("cell") == _GLOBAL_CELL_ID)
            .select("guess")
            .scalar()
        )
        best_prediction = F.greatest(*prediction_columns)["guess"]
        return df.select(
            *locations.columns,
            F.coalesce(best_prediction, fallback).alias("predicted_nation"),
        )


def predict_nations(
    landed: DataFrame, countries: DataFrame, training_cutoff: datetime, output_dir: str
) -> DataFrame:
    """Train on labelled accounts landed before ``training_cutoff`` and predict for all others.

    An account is labelled if its nation is in ``countries``. Labelled accounts not used for training are
    ``held_out``. The ``model`` and its holdout ``accuracy`` report are written under ``output_dir``.
    """
    nation_lookup = LookupTable(
        countries.select("nation", F.lit(True).alias("labelled")), ["nation"]
    )
    locations = nation_lookup.join(
        accounts.get_current_locations(landed, "nation", "landed_at")
    )
    locations = materialize(locations.fillna({"labelled": False}), "located-accounts")

    is_training = F.col("labelled") & (F.col("landed_at") < training_cutoff)
    model = NationModel.fit(locations.where(is_training), f"{output_dir}/model")
    predictions = model.predict(locations.where(~is_training)).select(
        "username", "nation", F.col("labelled").alias("held_out"), "predicted_nation"
    )
    report = replace_table(
        _compute_holdout_accuracy(predictions), f"{output_dir}/accuracy"
    ).first()
    logger.info(
        "accuracy on %d held-out accounts: %s",
        report.held_out_accounts,
        report.accuracy,
    )
    return predictions


def _compute_holdout_accuracy(predictions: DataFrame) -> DataFrame:
    is_correct = F.col("predicted_nation").eqNullSafe(F.col("nation"))
    return predictions.where("held_out").select(
        F.count("*").alias("held_out_accounts"),
        F.avg(is_correct.cast("double")).alias("accuracy"),
    )


def _cells() -> list[Column]:
    """Return the row's cell ID at each grid level. IDs are unique across levels."""
    return [
        (F.lit(level).cast("bigint") * 2000 + grid_index("latitude", degrees) + 1000)
        * 2000
        + grid_index("longitude", degrees)
        + 1000
        for level, degrees in enumerate(_CELL_DEGREES)
    ]


def _wilson_lower_bound(successes: Column, total: Column) -> Column:
    z = _CONFIDENCE_Z
    return (
        successes
        + z * z / 2
        - z * F.sqrt(successes * (1 - successes / total) + z * z / 4)
    ) / (total + z * z)
