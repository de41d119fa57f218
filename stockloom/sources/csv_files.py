"""Read and write CSV files with headers, using a dialect that round-trips every value.

Embedded quotes are doubled, backslashes are literal and whitespace is preserved. Null is written
as an empty field.
"""

import csv
import io

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockloom.functions.dates import parse_week
from stockloom.schemas import PANEL, STRING, build_schema
from stockloom.sources import markers
from stockloom.sources.joined_files import concat_parts_with_headers, concat_parts

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession, path: str, schema: StructType, multiline: bool = False
) -> DataFrame:
    """Read a CSV file or directory, failing if a header or value does not match the schema.

    ``multiline`` allows line breaks inside quoted fields. Record boundaries can then only be found
    by parsing from the start, so files are not splittable and each is read by one task.
    """
    strict_options = {"mode": "FAILFAST", "enforceSchema": False}
    return spark.read.csv(
        path, schema, multiLine=multiline, **strict_options, **_CSV_OPTIONS
    )


def read_csv_as_strings(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read a CSV file or directory as string columns, taking their names from the header."""
    names = spark.read.csv(path, multiLine=multiline, **_CSV_OPTIONS).columns
    return read_csv(
        spark, path, build_schema(**dict.fromkeys(names, STRING)), multiline
    )


def read_inventory_csv(
    spark: SparkSession, path: str, infer: bool = False, multiline: bool = False
) -> DataFrame:
    """Read weekly snapshots as a panel. An unparseable week fails the job; expiry stays a string.

    ``infer`` takes an extra pass to infer the schema, for files with additional or reordered
    columns. ``multiline`` is for files with line breaks inside quoted fields.
    """
    schema = PANEL
    if infer:
        schema = spark.read.csv(
            path, inferSchema=True, multiLine=multiline, **_CSV_OPTIONS
        ).schema
    string_cols = {field.name: STRING for field in PANEL if field.dataType == STRING}
    raw_df = read_csv(
        spark,
        path,
        build_schema(schema, week_start_date=STRING, **string_cols),
        multiline,
    )
    parsed_df = raw_df.withColumn(
        "week_start_date", parse_week(F.col("week_start_date"))
    )
    if not infer:
        return parsed_df
    return parsed_df.select(
        *(F.col(field.name).cast(field.dataType) for field in PANEL)
    )


def export_csv(
    df: DataFrame,
    output_dir: str,
    name: str,
    single_file: bool = False,
    gzip: bool = False,
) -> str:
    """Write ``df`` as the export ``name``, replacing any previous version, and return its path.

    An export is a directory of part files, each with a header; sort order is preserved in file name
    order. With ``single_file`` it is the file ``<name>.csv``. The previous export is kept until the
    new one is complete, so ``find_export`` resolves to one of them even if the job is interrupted.

    ``gzip`` compresses the part files. The CSV content is the same, and ``read_csv`` reads either.
    """
    if single_file and gzip:
        raise ValueError(
            "A single file is not compressed, as only one task could then read it"
        )
    output_name = f"{name}.csv" if single_file else name
    with markers.replacing(df.sparkSession, output_dir, output_name) as staging_path:
        if single_file:
            write_csv_file(df, staging_path, output_dir)
        else:
            df.write.csv(
                staging_path, compression="gzip" if gzip else None, **_CSV_OPTIONS
            )
    return markers.child_path(output_dir, output_name)


def find_export(
    spark: SparkSession, output_dir: str, name: str, single_file: bool = False
) -> str:
    """Return the path of a complete export, even if an overwrite stopped between renames."""
    return markers.resolve_read_path(
        spark, output_dir, f"{name}.csv" if single_file else name
    )


def write_csv_file(
    df: DataFrame, path: str, work_dir: str, export_path: str | None = None
) -> None:
    """Write ``df`` to a single new CSV file, formatting rows in parallel and preserving order.

    Temporary part files go in the library's internal directory under ``work_dir``, which must be on
    the same file system as ``path``. ``export_path`` is an existing export of the same rows. If its
    part files can be concatenated as they are, no new ones are written.
    """
    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(df.columns)
    if export_path and concat_parts_with_headers(
        df.sparkSession, export_path, header.getvalue(), path
    ):
        return
    with markers.working_folder(df.sparkSession, work_dir) as temp_dir:
        df.write.csv(
            f"{temp_dir}/parts", **_CSV_OPTIONS | {"header": False, "lineSep": "\n"}
        )
        concat_parts(df.sparkSession, f"{temp_dir}/parts", header.getvalue(), path)
