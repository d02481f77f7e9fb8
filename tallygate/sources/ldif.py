"""LDIF directory dumps as DataFrames.

Input is a table of physical lines ``(file, line_no, line)``.  Parsing
follows RFC 2849 as far as dumps need it:

* one trailing carriage return is removed, so CRLF files parse like LF files;
* a line starting with one space continues the previous line;
* ``#`` comment lines are dropped (after unfolding);
* a record is a run of non-blank lines starting with a ``dn`` line;
* ``attr: value`` splits at the first colon, ``attr:: b64`` is base64 text
  (invalid UTF-8 gives NULL), ``attr:< url`` gives NULL (never fetched);
* records holding a ``changetype`` line are change records, not entries.

Every step is a Spark expression or a blocked running scan, so a large file
or a huge group record is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallygate.functions.scan import scan_markers


def ldif_lines_from_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read LDIF text files in ``paths`` and the folders below into ``(file, line_no, line)`` rows.

    Spark splits a large file among many tasks.  Each of them counts its own lines; how many lines the
    splits before it hold comes from a table with one row per split, so no line is shuffled to be numbered.
    """
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True)
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    lines = reader.text(paths).select(
        path.alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"),
    )
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (
        lines.groupBy("file", "split").agg(F.min("at").alias("first"), F.count("*").alias("n"))
        .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    )
    line_no = F.col("before") + F.col("at") - F.col("first") + 1
    return lines.join(splits, ["file", "split"]).select("file", line_no.alias("line_no"), "line")


def _decode_value(rest: Column) -> Column:
    """The value of an attribute line from the text after its first colon."""
    b64 = F.regexp_replace(F.substr(rest, F.lit(2)), "^ ", "")
    decoded = F.try_validate_utf8(F.try_to_binary(b64, F.lit("base64")).cast("string"))
    plain = F.regexp_replace(rest, "^ ", "")
    return (
        F.when(rest.isNull(), F.lit(None).cast("string"))
        .when(rest.startswith(":"), decoded)
        .when(rest.startswith("<"), F.lit(None).cast("string"))
        .otherwise(plain)
    )


def logical_lines(lines: DataFrame) -> DataFrame:
    """Unfold continuation lines: (file, line_no, text), line_no of the first physical line."""
    d = lines.select("file", "line_no", F.regexp_replace("line", "\r$", "").alias("line"))
    d = d.withColumn("__cont", F.col("line").startswith(" "))
    d = scan_markers(d, ["file"], "line_no", marker=~F.col("__cont"), carry=F.col("line_no"), last_name="__owner")
    tails = (
        d.filter(F.col("__cont") & F.col("__owner").isNotNull())
        .groupBy("file", F.col("__owner").alias("line_no"))
        .agg(F.sort_array(F.collect_list(F.struct("line_no", F.expr("substring(line, 2)").alias("t")))).alias("__parts"))
        .select("file", "line_no", F.array_join(F.transform("__parts", lambda p: p["t"]), "").alias("__tail"))
    )
    base = d.filter(~F.col("__cont")).select("file", "line_no", "line")
    return base.join(tails, ["file", "line_no"], "left").select(
        "file", "line_no", F.concat(F.col("line"), F.coalesce("__tail", F.lit(""))).alias("text")
    )


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Every line that belongs to a record, with its record.

    Columns: file, line_no, record_no (1-based per file, change records
    counted), dn, is_dn, pos (0-based index after the dn line; NULL on the dn
    line), attr (lower-cased), value, is_change (the record holds a
    changetype line).
    """
    d = logical_lines(lines).filter(~F.col("text").startswith("#"))
    colon = F.instr("text", ":")
    d = d.select(
        "file",
        "line_no",
        (F.col("text") == "").alias("is_blank"),
        F.lower(F.when(colon > 0, F.expr("substring(text, 1, instr(text, ':') - 1)")).otherwise(F.col("text"))).alias(
            "attr"
        ),
        F.when(colon > 0, F.expr("substring(text, instr(text, ':') + 1)")).alias("rest"),
    )
    d = d.withColumn("value", _decode_value(F.col("rest"))).drop("rest")
    d = d.withColumn("is_dn", ~F.col("is_blank") & (F.col("attr") == "dn"))
    d = scan_markers(d, ["file"], "line_no", counts={"__idx": F.lit(True), "record_no": F.col("is_dn")})
    d = scan_markers(
        d,
        ["file"],
        "line_no",
        marker=F.col("is_blank") | F.col("is_dn"),
        carry=F.struct(F.col("is_dn").alias("in_record"), F.col("__idx").alias("idx"), F.col("value").alias("dn")),
        last_name="__start",
    )
    d = d.filter(~F.col("is_blank") & F.coalesce(F.col("__start.in_record"), F.lit(False)))
    d = d.select(
        "file",
        "line_no",
        F.col("record_no").cast("int").alias("record_no"),
        F.col("__start.dn").alias("dn"),
        "is_dn",
        F.when(~F.col("is_dn"), (F.col("__idx") - F.col("__start.idx") - 1).cast("int")).alias("pos"),
        "attr",
        "value",
    )
    change = d.filter(~F.col("is_dn") & (F.col("attr") == "changetype")).select("file", "record_no").distinct()
    change = change.withColumn("is_change", F.lit(True))
    return d.join(change, ["file", "record_no"], "left").withColumn("is_change", F.coalesce("is_change", F.lit(False)))


def ldif_records(parsed: DataFrame) -> DataFrame:
    """One row per record: file, record_no, dn, is_change."""
    return parsed.filter("is_dn").select("file", "record_no", "dn", "is_change")


def ldif_scan(lines: DataFrame) -> DataFrame:
    """Attribute rows of entry records: (file, record_no, dn, pos, attr, value)."""
    return (
        parsed_lines(lines)
        .filter(~F.col("is_dn") & ~F.col("is_change"))
        .select("file", "record_no", "dn", "pos", "attr", "value")
    )
