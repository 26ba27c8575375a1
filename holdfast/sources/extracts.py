"""Training data extracts, stored as CSV files and as rows of the saved extracts table."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.sql import literal

FINAL_CHURN_MODELS = "classification/final"
IS_TRAIN_FILE = "endswith(file_name, '_train.csv')"
IS_TEST_FILE = "endswith(file_name, '_test.csv')"


class ExtractFile(NamedTuple):
    """Composite key of a file in the saved extracts table."""

    folder: str
    saved_on: date
    file_name: str

    def __str__(self) -> str:
        return f"{self.folder}/{self.saved_on}/{self.file_name}"

    def rows(self, extracts_df: DataFrame) -> DataFrame:
        """Return this file's rows. The filter is pushed down to the scan."""
        file_filter = (
            f"folder = {literal(self.folder)} AND file_name = {literal(self.file_name)}"
        )
        return extracts_df.filter(
            f"{file_filter} AND saved_on = DATE '{self.saved_on}'"
        )


def find_train_file(
    extracts_df: DataFrame, folder: str = FINAL_CHURN_MODELS, *, newest: bool = True
) -> ExtractFile:
    """Return the newest (or oldest) training extract by save date, breaking ties by ascending file name."""
    files_df = extracts_df.filter(
        f"folder = {literal(folder)} AND {IS_TRAIN_FILE}"
    ).select(*ExtractFile._fields)
    first_row = files_df.orderBy(
        F.desc("saved_on") if newest else "saved_on", "file_name"
    ).first()
    if first_row is None:
        raise LookupError(f"no training extract was saved in {folder}")
    return ExtractFile(*first_row)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a CSV dataset with a directory of part files, each with a header, so tasks can write in parallel."""
    df.write.csv(
        path,
        mode="overwrite",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv(spark: SparkSession, path: str, *, multi_line: bool = False) -> DataFrame:
    """Read a CSV file or directory as string columns named by the header. `multi_line` makes files unsplittable."""
    return spark.read.csv(
        path, header=True, escape='"', enforceSchema=False, multiLine=multi_line
    )
