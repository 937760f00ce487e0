"""Report missing expected publishers and suggest publishers for entities that have none."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelake.functions.text import null_if_blank
from placelake.geometry.zones import parse_point_coordinates
from placelake.operators.catalogue import Catalogue, expected_publishers
from placelake.operators.editions import current_rows
from placelake.operators.extracts import extract_register
from placelake.runtime import join_skewed, materialize

CELLS_PER_DEGREE = 10
HOLDOUT_MODULUS = 5
# Each neighbourhood level merges 2**shift grid cells along both axes.
_NEIGHBOURHOOD_SHIFTS = (0, 1, 3)


def missing_publishers(catalogue: Catalogue) -> DataFrame:
    """Find organisations that are expected to publish a dataset but have no endpoint for it."""
    expected = expected_publishers(catalogue).dropna(subset=["dataset", "organisation"])
    dataset_counts = expected.groupBy("organisation").agg(
        F.count_if("publishes").alias("other_datasets")
    )
    register = extract_register(catalogue.registers["organisation"], "organisation")
    organisations = dataset_counts.join(register, "organisation", "left")
    missing = join_skewed(
        expected.filter(~F.col("publishes")), organisations, "organisation"
    )
    return missing.select(
        "dataset", "organisation", "name", "region", "sources", "other_datasets"
    )


def _neighbourhoods() -> Column:
    """Explode a row into its neighbourhoods, narrowest first: grid cell, two coarser cells, dataset and global."""
    cell_keys = [
        F.concat_ws(" ", F.shiftright("cell_x", shift), F.shiftright("cell_y", shift))
        for shift in _NEIGHBOURHOOD_SHIFTS
    ]
    return F.posexplode(F.array(*cell_keys, F.col("dataset"), F.lit(""))).alias(
        "width", "neighbourhood"
    )


def _most_frequent_publishers(train: DataFrame) -> DataFrame:
    """Return each neighbourhood's most frequent publisher, with a smoothed confidence of ``count / (total + 1)``."""
    counts = (
        train.groupBy("dataset", "cell_x", "cell_y", "label")
        .count()
        .select("label", "count", _neighbourhoods())
    )
    votes = counts.groupBy("width", "neighbourhood", "label").agg(
        F.sum("count").alias("votes")
    )
    return votes.groupBy("width", "neighbourhood").agg(
        F.min(F.struct(-F.col("votes"), "label"))["label"].alias("suggested"),
        (F.max("votes") / (F.sum("votes") + 1)).alias("confidence"),
    )


def suggest_missing_publishers(entities: DataFrame) -> DataFrame:
    """Suggest an ``organisation_entity`` for geolocated entities that lack one (``split`` is ``missing``).

    Publishers cover geographic areas, so the suggestion is the most frequent one in the narrowest neighbourhood
    with training data. One labelled entity in five is held out of training and also gets a suggestion
    (``split`` is ``test``), so that accuracy can be measured.
    """
    label = null_if_blank("organisation_entity")
    split = (
        F.when(label.isNull(), "missing")
        .when(F.col("entity") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    cell = {f"cell_{axis}": F.floor(F.col(axis) * CELLS_PER_DEGREE) for axis in "xy"}
    geolocated = parse_point_coordinates(current_rows(entities)).withColumns(
        {**cell, "split": split, "label": label}
    )
    samples = materialize(
        geolocated.select("dataset", "entity", *cell, "split", "label"), "located"
    )
    is_training = F.col("split") == "train"
    join_keys = ["dataset", *cell]

    to_predict = samples.filter(~is_training)
    candidates = (
        to_predict.select(join_keys).distinct().select(*join_keys, _neighbourhoods())
    )
    predictions = (
        join_skewed(
            candidates,
            _most_frequent_publishers(samples.filter(is_training)),
            ["width", "neighbourhood"],
        )
        .groupBy(join_keys)
        .agg(F.min_by(F.struct("suggested", "confidence"), "width").alias("answer"))
    )
    suggested = join_skewed(to_predict, predictions, join_keys, "left").select(
        "dataset", "entity", "split", "answer.*"
    )
    return suggested.fillna({"confidence": 0.0})
