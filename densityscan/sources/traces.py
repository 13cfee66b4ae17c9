"""Tracker CSV exports: parsing, validation and quarantine.

Exports are ``;``-separated with fields normally in double quotes:
``ts;lat;lon;alt;heading;speed`` and sometimes more (``rpm``). Real files are
messy: byte-order marks, ``\\r`` line ends, headers repeated mid-file, blank
lines, decimal commas, truncated lines and junk. Every line is classified with
built-in string functions, so parsing runs inside whole-stage code generation
and scales with the number of lines; there is no Python per row.

The input is a *line table* ``line_id, file_name, line_no, line``;
:func:`~densityscan.sources.lines.read_lines` builds one from text files.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from densityscan.sources.fixes import clean_speed, finite, usable_position
from densityscan.sources.lines import folder_files, read_lines

# A field after its semicolon: plain characters and quoted parts; a quote that never closes runs to the line's end.
_FIELD = r';((?:[^";]++|"[^"]*+(?:"|$))*+)'
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Timestamps of the exports: date, time and up to six fraction digits, read as UTC.
TS_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]X"
# Zero-based positions of the fields the readers use.
LAT_FIELD, LON_FIELD, ALT_FIELD, HEADING_FIELD, SPEED_FIELD = 1, 2, 3, 4, 5
MIN_FIELDS = 6


def _stripped(f: Column) -> Column:
    return F.regexp_replace(f, r"^\s+|\s+$", "")


def _unquote(f: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(_stripped(f), r'^"(.*)"$', "$1"), '""', '"')


def _to_double(f: Column) -> Column:
    """Null unless the field is written as a plain decimal number."""
    cleaned = F.regexp_replace(_stripped(f), ",", ".")
    return F.when(cleaned.rlike(_NUMBER), cleaned.try_cast("double"))


def _once(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with more columns, computed once per row however often later steps use them.

    They go through a one-row generator, which the optimizer does not copy into filters and selects.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def split_fields(lines: DataFrame) -> DataFrame:
    """Add ``text`` (line without BOM and trailing CR), ``fields`` (unquoted), ``numbers`` and ``kind``.

    ``numbers`` holds the fields' values, null where a field is not a number.
    ``kind`` is ``blank``, ``header`` (first field is ``ts``, case ignored) or ``data``.
    """
    text = F.regexp_replace(F.regexp_replace(F.col("line"), "\r$", ""), "^\ufeff", "")
    fields = F.transform(F.regexp_extract_all(F.concat(F.lit(";"), text), F.lit(_FIELD), F.lit(1)), _unquote)
    with_fields = _once(_once(lines, text=text, fields=fields), numbers=F.transform("fields", _to_double))
    first = _header_name(F.col("fields")[0])
    kind = (
        F.when(_stripped(F.col("text")) == "", F.lit("blank"))
        .when(first == "ts", F.lit("header"))
        .otherwise(F.lit("data"))
    )
    return with_fields.withColumn("kind", kind)


def _field(i: int) -> Column:
    return F.get(F.col("fields"), i)


def _number(i: int) -> Column:
    return F.get(F.col("numbers"), i)


def classify_trace_lines(lines: DataFrame) -> DataFrame:
    """Every line with its kind and, for data lines, typed values and a verdict.

    Columns added: ``kind, ok, reason, ts, lat, lon, altitude, heading, speed,
    decimal_comma``. ``reason`` is ``fields`` (fewer than six), ``timestamp`` or
    ``number`` (lat, lon or speed not a finite number).
    """
    s = _once(split_fields(lines), time=F.try_to_timestamp(F.concat(_field(0), F.lit("Z")), F.lit(TS_FORMAT)))
    n, ts = F.size("fields"), F.col("time")
    lat, lon, speed = _number(LAT_FIELD), _number(LON_FIELD), _number(SPEED_FIELD)
    data = F.col("kind") == "data"
    reason = (
        F.when(~data, F.lit(None).cast("string"))
        .when(n < MIN_FIELDS, F.lit("fields"))
        .when(ts.isNull(), F.lit("timestamp"))
        .when(~(finite(lat) & finite(lon) & finite(speed)), F.lit("number"))
    )
    s = s.withColumn("reason", reason).withColumn("ok", data & F.col("reason").isNull())
    ok = F.col("ok")
    comma = F.exists(
        F.slice("fields", 1, MIN_FIELDS), lambda x: F.contains(x, F.lit(","))
    )
    return s.select(
        *lines.columns,
        "kind",
        "ok",
        "reason",
        F.when(ok, ts).alias("ts"),
        F.when(ok, lat).alias("lat"),
        F.when(ok, lon).alias("lon"),
        F.when(ok, _number(ALT_FIELD)).alias("altitude"),
        F.when(ok, _number(HEADING_FIELD)).alias("heading"),
        F.when(ok, speed).alias("speed"),
        (ok & comma).alias("decimal_comma"),
    )


def ingest_trace_exports(lines: DataFrame) -> DataFrame:
    """Typed fix rows for every non-blank, non-header line, with ``ok`` and ``reason``."""
    c = classify_trace_lines(lines)
    return c.where(F.col("kind") == "data").select(
        "line_id", "file_name", "ok", "reason", "ts", "lat", "lon", "altitude", "heading", "speed"
    )


def trace_points(ingested: DataFrame) -> DataFrame:
    """Accepted export rows as points, cleaned like decoded messages.

    ``point_id, file_name, ts, lat, lon, measure``: rows of one file that agree
    in time, position and speed are one fix, with the smallest line id.
    """
    fixes = ingested.where("ok").groupBy("file_name", "ts", "lat", "lon", "speed").agg(F.min("line_id").alias("point_id"))
    return fixes.where(usable_position(F.col("lat"), F.col("lon"))).select(
        "point_id", "file_name", "ts", "lat", "lon", clean_speed(F.col("speed")).alias("measure")
    )


_LOADED = (
    "file_name string, line_no long, ok boolean, reason string, ts timestamp, lat double, lon double,"
    " altitude double, heading double, speed double"
)


def _table(spark: SparkSession, path: str) -> DataFrame | None:
    """The loaded lines at ``path``; None before the first load."""
    try:
        return spark.read.schema(_LOADED).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def load_trace_folder(spark: SparkSession, folder: str, table_path: str) -> DataFrame:
    """Add the tracker exports below ``folder`` that are not yet in the table at ``table_path``; return the table.

    The table has one row per line that is neither blank nor a header:
    ``file_name, line_no, ok, reason`` and the typed columns of
    :func:`ingest_trace_exports`. It is partitioned by ``ok``, so that the rejected
    lines lie apart with their reason. All new files are added in one write,
    which either succeeds as a whole or leaves nothing that a reader sees; files
    delivered later are picked up by the next run. One run at a time.
    """
    columns = "file_name", "line_no", "ok", "reason", "ts", "lat", "lon", "altitude", "heading", "speed"
    files = folder_files(spark, folder)
    known = _table(spark, table_path)
    if known is not None:
        files = files.join(known.select("file_name").distinct(), "file_name", "left_anti")
    paths = [r.path for r in files.select("path").collect()]
    if paths:
        # all files at the first load, where listing them one by one would take as long as reading them
        lines = read_lines(spark, folder, None if known is None else paths)
        rows = classify_trace_lines(lines).where(F.col("kind") == "data").select(*columns)
        rows.write.mode("append").partitionBy("ok").parquet(table_path)
    table = _table(spark, table_path)
    return spark.createDataFrame([], _LOADED) if table is None else table.select(*columns)


def write_ingested(ingested: DataFrame, fix_path: str, quarantine_path: str) -> None:
    """Write accepted rows to the fix table and rejects (with reason) to the quarantine.

    Both writes overwrite their folder as a whole, so a rerun after a stop
    replaces a partial result instead of adding to it: no line twice, none missing.
    """
    ingested.where("ok").drop("ok", "reason").write.mode("overwrite").parquet(fix_path)
    ingested.where(~F.col("ok")).select("line_id", "file_name", "reason").write.mode(
        "overwrite"
    ).parquet(quarantine_path)


def export_quality_report(lines: DataFrame) -> DataFrame:
    """Per export file: lines, headers, blanks, accepted and rejected lines, decimal comma use."""
    c = classify_trace_lines(lines)
    return c.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("kind") == "header").alias("n_headers"),
        F.count_if(F.col("kind") == "blank").alias("n_blank"),
        F.count_if(F.col("ok")).alias("n_ok"),
        F.count_if((F.col("kind") == "data") & ~F.col("ok")).alias("n_rejected"),
        F.bool_or("decimal_comma").alias("decimal_comma"),
    )


def _geo_reason(lat: Column, lon: Column, speed: Column) -> Column:
    return F.when(F.size("fields") < MIN_FIELDS, F.lit("fields")).when(
        ~(finite(lat) & finite(lon) & finite(speed)), F.lit("number")
    )


def read_geo_csv_with_rejects(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """2-D points ``point_id, lat, lon, measure`` and the rejected data lines with a reason.

    A data line is accepted with at least six fields and finite numbers in
    fields 1, 2 (lat, lon) and 5 (speed, the measure); other fields need not parse.
    """
    s = split_fields(lines).where(F.col("kind") == "data")
    lat, lon, speed = _number(LAT_FIELD), _number(LON_FIELD), _number(SPEED_FIELD)
    s = s.select(
        "line_id", "file_name", lat.alias("lat"), lon.alias("lon"), speed.alias("measure"),
        _geo_reason(lat, lon, speed).alias("reason"),
    )
    points = s.where(F.col("reason").isNull()).select(
        F.col("line_id").alias("point_id"), "lat", "lon", "measure"
    )
    rejects = s.where(F.col("reason").isNotNull()).select("line_id", "file_name", "reason")
    return points, rejects


def read_geo_csv(lines: DataFrame) -> DataFrame:
    """Accepted 2-D points of an export line table (see :func:`read_geo_csv_with_rejects`)."""
    return read_geo_csv_with_rejects(lines)[0]


def _header_name(f: Column) -> Column:
    return F.lower(F.regexp_replace(f, '["\ufeff\\s]', ""))


def read_geo3_csv_with_rejects(lines: DataFrame, param: str = "rpm") -> tuple[DataFrame, DataFrame]:
    """3-D points ``point_id, coords [lat, lon, speed], measure`` and rejected lines.

    The measure is the field named ``param`` in the header of the line's own
    file (names compared without quotes, BOM or white space, case ignored).
    """
    name = param.strip().lower()
    s = split_fields(lines)
    headers = s.where(F.col("kind") == "header").select(
        "file_name",
        "line_no",
        F.array_position(F.transform("fields", _header_name), F.lit(name)).alias("pos"),
    )
    per_file = headers.groupBy("file_name").agg(F.min_by("pos", "line_no").alias("measure_pos"))
    data = s.where(F.col("kind") == "data").join(per_file, "file_name", "left")
    lat, lon, speed = _number(LAT_FIELD), _number(LON_FIELD), _number(SPEED_FIELD)
    pos = F.coalesce(F.col("measure_pos"), F.lit(0))
    measure = F.when(pos > 0, F.get(F.col("numbers"), (pos - 1).cast("int")))
    reason = (
        F.when(F.size("fields") < MIN_FIELDS, F.lit("fields"))
        .when(pos <= 0, F.lit("no_measure_field"))
        .when(~(finite(lat) & finite(lon) & finite(speed) & finite(measure)), F.lit("number"))
    )
    d = data.select(
        "line_id", "file_name", lat.alias("lat"), lon.alias("lon"), speed.alias("speed"),
        measure.alias("measure"), reason.alias("reason"),
    )
    points = d.where(F.col("reason").isNull()).select(
        F.col("line_id").alias("point_id"), F.array("lat", "lon", "speed").alias("coords"), "measure"
    )
    rejects = d.where(F.col("reason").isNotNull()).select("line_id", "file_name", "reason")
    return points, rejects


def read_geo3_csv(lines: DataFrame, param: str = "rpm") -> DataFrame:
    return read_geo3_csv_with_rejects(lines, param)[0]
