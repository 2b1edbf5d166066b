"""CSV exports in the collectors' layouts, rendered with built-in string functions.

Each row becomes one rendered line in the JVM; the lines are written with Spark's text
writer, and the first line of every task's output carries the header, so every output
file starts with it. The first file holds the header alone, so an empty export has one too.
No row passes through Python.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from resalelens.layouts import (BROWSER_FIELDS, FLAG_COLUMNS, HEADERS, MONEY_COLUMNS, SCRIPT_FIELDS,
                                SEPARATOR)
from resalelens.sinks.names import current, folder_of, replace

# monotonically_increasing_id() keeps the record number within a partition in its lower
# 33 bits, so a zero there marks the first row a task writes.
_RECORD_BITS = 1 << 33


def _money_text(c: Column) -> Column:
    return F.coalesce(c.cast("decimal(18,2)").cast("string"), F.lit(""))


def _script_text(c: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(c.rlike('[;"\r\n]'), quoted).otherwise(c), F.lit(""))


def _browser_text(c: Column) -> Column:
    return F.concat(F.lit('"'), F.replace(F.coalesce(c, F.lit("")), F.lit('"'), F.lit("")), F.lit('"'))


def _flag(c: Column, true: str, false: str) -> Column:
    return F.when(c, F.lit(true)).when(~c, F.lit(false)).otherwise(F.lit(""))


def script_line(df: DataFrame) -> Column:
    """The scripted layout: minimal quoting with doubled quotes, booleans True/False."""
    parts = []
    for col, _ in SCRIPT_FIELDS:
        c = F.col(col)
        if col in MONEY_COLUMNS:
            parts.append(_money_text(c))
        elif col in FLAG_COLUMNS:
            parts.append(_flag(c, "True", "False"))
        else:
            parts.append(_script_text(c.cast("string")))
    return F.concat_ws(SEPARATOR, *parts)


def browser_line(df: DataFrame) -> Column:
    """The browser layout: every text field quoted with inner quotes removed, true/false."""
    parts = []
    for col, _ in BROWSER_FIELDS:
        c = F.col(col)
        if col in MONEY_COLUMNS:
            parts.append(_money_text(c))
        elif col in FLAG_COLUMNS:
            parts.append(_flag(c, "true", "false"))
        else:
            parts.append(_browser_text(c.cast("string")))
    return F.concat_ws(SEPARATOR, *parts)


def render_lines(df: DataFrame, layout: str) -> DataFrame:
    """One rendered CSV line per row, in column `line`."""
    line = script_line(df) if layout == "script" else browser_line(df)
    return df.select(line.alias("line"))


def write_lines(lines: DataFrame, path: str, header: str) -> None:
    """Write rendered lines as UTF-8 text files into a new folder; each file starts with the header."""
    first = (F.monotonically_increasing_id() % _RECORD_BITS) == 0
    out = lines.select(F.when(first, F.concat(F.lit(header + "\n"), F.col("line")))
                       .otherwise(F.col("line")).alias("value"))
    alone = lines.sparkSession.range(0, 1, 1, 1).select(F.lit(header).alias("value"))
    alone.unionByName(out).write.option("maxRecordsPerFile", 0).text(path)


def export_csv(df: DataFrame, path: str, layout: str = "script") -> DataFrame:
    """Write `df` (listing columns) in a collector layout and return the rendered lines."""
    lines = render_lines(df, layout)
    write_lines(lines, path, HEADERS[layout])
    return lines


def publish_export(df: DataFrame, name: str, layout: str = "script", source: str = "") -> tuple[str, DataFrame]:
    """Export `df` under a lasting name, replacing the previous export; returns its folder and the lines."""
    lines = render_lines(df, layout)

    def write(folder: str) -> dict:
        write_lines(lines, folder, HEADERS[layout])
        return {"layout": layout}

    return replace(df.sparkSession, folder_of(df.sparkSession, "exports", name, source), write), lines


def publish_shared(df: DataFrame, name: str, source: str = "") -> DataFrame:
    """Write `df` as ';'-separated CSV with a header under a lasting name and return the written rows.

    Quotes are doubled; an empty text is written as "" and NULL as nothing, so both survive.
    """
    layout = dict(sep=SEPARATOR, header=True, quote='"', escape='"', encoding="UTF-8", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)

    def write(folder: str) -> dict:
        df.write.csv(folder, emptyValue='""', nullValue="", **layout)
        return {"layout": "shared"}

    folder = replace(df.sparkSession, folder_of(df.sparkSession, "exports", name, source), write)
    # with a null value of "", Spark would read "" as NULL as well
    return df.sparkSession.read.schema(df.schema).csv(folder, multiLine=True, emptyValue="", nullValue="\0", **layout)


def current_export(spark: SparkSession, name: str, source: str = "") -> str | None:
    """The folder with the files of the current export of that name."""
    base = folder_of(spark, "exports", name, source)
    _, entry = current(spark, base)
    return entry and f"{base}/{entry['folder']}"
