"""Read the external specification."""

from pyspark.sql import DataFrame, SparkSession

from placelake.sources.files import escape_glob, list_data_files
from placelake.sources.pipe_csv import inspect_extract_file

_COLUMNS = ["dataset", "collection"]


def scan_specification(spark: SparkSession, folder: str) -> DataFrame:
    """``dataset`` and ``collection`` from the folder's ``dataset.csv``, bound by header; other columns are ignored."""
    path = f"{folder}/dataset.csv"
    if not (files := list_data_files(path)):
        raise FileNotFoundError(f"no specification at {path}")
    df = spark.read.options(
        header=True, escape='"', **inspect_extract_file(files[0]).lossless_options
    ).csv(escape_glob(path))
    if missing_columns := [name for name in _COLUMNS if name not in df.columns]:
        raise ValueError(
            f"the specification in {folder} lacks {' and '.join(missing_columns)}"
        )
    return df.select(_COLUMNS).dropna(subset="dataset")
