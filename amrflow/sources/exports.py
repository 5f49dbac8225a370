"""CSV exports of the genome and assay databases, read into typed tables.

Every value is read as text first, so ids such as ``90471.1000`` keep their
zeros, and a value that does not fit its column's type is seen, not lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from amrflow.sources.tables import TABLES

# Whole values that stand for a missing one.
MISSING = ["", "NA", "N/A", "n/a", "NULL", "null", "None", "nan", "NaN", "<NA>", "#N/A"]


def read_export(spark: SparkSession, path: str, table: str) -> tuple[DataFrame, DataFrame]:
    """The rows of a CSV export as ``table`` has them, and the rows set aside.

    Columns are found by header name, blanks around it ignored, and take the
    types of ``TABLES[table]``; others are left out.  A row with a value that
    its column's type can't hold is set aside, all as text.  ``path`` is a file
    or a folder of files with the same header; values may hold line breaks, so
    each file is read by one task.
    """
    raw = spark.read.csv(path, header=True, multiLine=True, quote='"', escape='"', enforceSchema=False,
                         ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    headers = {name.strip(): name for name in raw.columns}
    fields = StructType.fromDDL(TABLES[table]).fields
    if absent := [f.name for f in fields if f.name not in headers]:
        raise ValueError(f"{path} has no column {', '.join(absent)}")

    def text(name: str):
        value = F.col("`" + headers[name].replace("`", "``") + "`")
        return F.when(~value.isin(MISSING), value).alias(name)

    rows = raw.select(*(text(f.name) for f in fields))
    typed = {f.name: F.trim(f.name).try_cast(f.dataType) for f in fields if f.dataType != StringType()}
    unfit = F.lit(False)
    for name, value in typed.items():
        unfit = unfit | (F.col(name).isNotNull() & value.isNull())
    return rows.where(~unfit).select(*(typed.get(f.name, F.col(f.name)).alias(f.name) for f in fields)), rows.where(unfit)
