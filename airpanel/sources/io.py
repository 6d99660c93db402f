"""Generic sources and sinks: CSV, JSON, Parquet datasets partitioned by key."""

from __future__ import annotations

import csv
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv(spark: SparkSession, path: str | list[str], schema: T.StructType, sep: str = ",",
             header: bool = True, columns: Sequence[str] | None = None,
             limit: int | None = None, multi_line: bool = True, null: str = " ",
             line_end: str | None = None) -> DataFrame:
    """Typed CSV scan; a field that holds ``null`` alone, by default a single blank, reads as null.

    Quoted fields may hold line breaks and doubled quotes. Files are then read
    whole by one task each; for large files whose fields hold no line breaks,
    ``multi_line=False`` lets Spark split them.

    ``columns`` keeps a subset (pruned at the scan) and ``limit`` gives a
    preview of the first rows. With ``line_end`` given, other line breaks in quoted
    fields stay as they are.
    """
    reader = spark.read.option("lineSep", line_end) if line_end else spark.read
    df = (reader.schema(schema).option("sep", sep).option("header", header)
          .option("nullValue", null).option("emptyValue", None)
          .option("multiLine", multi_line).option("escape", '"').csv(path))
    if columns:
        df = df.select(*columns)
    if limit is not None:
        df = df.limit(limit)
    return df


def matching_files(spark: SparkSession, folder: str, tokens: Sequence[str] = ()) -> list[str]:
    """Paths of the files under ``folder`` whose names hold every token (case-sensitive); hidden files don't count."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    listed = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
    found = []
    while listed.hasNext():
        file = listed.next().getPath()
        if not file.getName().startswith(("_", ".")) and all(t in file.getName() for t in tokens):
            found.append(file.toString())
    return sorted(found)


def _first_line(spark: SparkSession, path: str) -> str:
    """The first line of a text file, with a carriage return if lines end in one."""
    jvm = spark.sparkContext._jvm
    file = jvm.org.apache.hadoop.fs.Path(path)
    stream = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(file)
    try:
        lines = jvm.java.util.Scanner(stream, "UTF-8").useDelimiter("\n")
        return lines.next().removeprefix("\ufeff") if lines.hasNext() else ""
    finally:
        stream.close()


def read_landed_csv(spark: SparkSession, folder: str, schema: T.StructType, tokens: Sequence[str] = (),
                    sep: str = ",") -> DataFrame:
    """One typed table of the CSV files under ``folder`` whose names hold every token.

    Other files are never opened. Columns are matched by the names in each file's header: their order is free,
    those that a file lacks are null, and unknown ones are left out. Files with equal headers are read by one
    scan. Numbers and times that are blank, NaN or unreadable are null; text keeps its blanks, quotes and
    line breaks. No matching file gives an empty table.
    """
    headers: dict[str, list[str]] = {}
    for path in matching_files(spark, folder, tokens):
        headers.setdefault(_first_line(spark, path), []).append(path)
    frames = []
    for line, paths in sorted(headers.items()):
        names = next(csv.reader([line.rstrip("\r")], delimiter=sep), [])
        # A name that the schema lacks, or that occurs again, still takes its place in the line.
        places = {n: f"c{i}" for i, n in reversed(list(enumerate(names))) if n in schema.names}
        fields = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(names))])
        if places:
            rows = read_csv(spark, paths, fields, sep, null="", line_end="\r\n" if line.endswith("\r") else "\n")
            frames.append(rows.select(*[_typed(F.col(places[f.name]), f.dataType).alias(f.name) for f in schema if f.name in places]))
    return union_batches(frames, schema, spark)


def _typed(text: F.Column, kind: T.DataType) -> F.Column:
    """CSV text as a value of ``kind``; what can't be read, and NaN, is null."""
    if isinstance(kind, T.StringType):
        return text
    value = F.trim(text).try_cast(kind)
    return F.when(~F.isnan(value), value) if isinstance(kind, (T.DoubleType, T.FloatType)) else value


def read_dataset(spark: SparkSession, root: str, layer: str, source: str,
                 cities: Sequence[str] | None = None) -> DataFrame:
    """Scan the stored table ``root/layer/source``, partitioned by ``city``.

    With ``cities`` only their partitions are listed and read (partition
    pruning); a city that has no partition contributes no rows. City names
    stay text, also where they look like numbers or dates.
    """
    path = f"{root.rstrip('/')}/{layer}/{source}"
    found = spark.read.parquet(path).schema
    df = spark.read.schema(T.StructType([
        T.StructField("city", T.StringType()) if f.name == "city" else f for f in found])).parquet(path)
    if cities is not None:
        df = df.where(F.col("city").isin(list(cities)))
    return df


def _partition_files(spark: SparkSession, path: str) -> dict[str, set[str]]:
    """Names of the files in each partition folder of a stored table."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parts = [p.getPath() for p in files.listStatus(folder) if p.isDirectory()] if files.exists(folder) else []
    return {p.getName(): {f.getPath().getName() for f in files.listStatus(p)} for p in parts if "=" in p.getName()}


def write_dataset(df: DataFrame, root: str, layer: str, source: str,
                  partition_by: str = "city", covered: DataFrame | None = None) -> str:
    """Write ``df`` to ``root/layer/source``, replacing only the partitions written.

    Relies on dynamic partition overwrite, so earlier cities stay untouched. Those in the column
    ``partition_by`` of ``covered``, the input that ``df`` describes, are emptied if ``df`` has no rows for
    them. Returns the path written.
    """
    path = f"{root.rstrip('/')}/{layer}/{source}"
    before = {} if covered is None else _partition_files(df.sparkSession, path)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_by).parquet(path))
    if before:
        after = _partition_files(df.sparkSession, path)
        values = {str(r[0]) for r in covered.select(partition_by).distinct().collect()}
        for part, files in before.items():
            if after[part] == files and unquote(part.split("=", 1)[1]) in values:
                df.drop(partition_by).limit(0).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{path}/{part}")
    return path


def write_csv(df: DataFrame, path: str) -> str:
    """Write a CSV folder with a header line, replacing earlier content."""
    (df.write.mode("overwrite").option("header", True).option("sep", ",")
     .option("nullValue", "").option("emptyValue", '""').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return path


def union_batches(frames: Sequence[DataFrame], schema: T.StructType,
                  spark: SparkSession) -> DataFrame:
    """Union frames by column name, keeping duplicates; no frame gives an empty table.

    Columns a frame lacks become null, and every column is cast to ``schema``.
    """
    out = spark.createDataFrame([], schema)
    for frame in frames:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
