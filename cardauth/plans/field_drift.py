"""The shape of JSON logs over time: which fields and types each log file brings for the first time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardauth.session import checkpoint_root
from cardauth.sources.inputs import table
from cardauth.sources.lines import one_value, read_auth_lines

FIELDS = """
    SELECT log_file, line_no, field.value, schema_of_variant(field.value) AS shape,
           concat(path, '/', replace(replace(field.key, '~', '~0'), '/', '~1')) AS path
    FROM {objects} AS parent, LATERAL variant_explode(parent.value) AS field
"""


def json_type(shape: str):
    """The JSON name of a variant's type; null for a JSON null."""
    shape = F.col(shape)
    return (
        F.when(shape.startswith("OBJECT"), "object")
        .when(shape.startswith("ARRAY"), "array")
        .when(shape == "STRING", "string")
        .when(shape == "BOOLEAN", "boolean")
        .when(shape != "VOID", "number")
    )


def field_types(lines: DataFrame) -> DataFrame:
    """Per file, each field with each type: the number of lines and the first one.

    ``path`` is the field's JSON Pointer. Objects are taken apart level by level, to
    any depth; arrays are not. Lines that aren't one JSON value are left out.
    """
    spark = lines.sparkSession
    checkpoint_root(spark)
    value = one_value(F.col("line"))
    objects = lines.select("log_file", "line_no", F.lit("").alias("path"), value.alias("value"))
    objects = objects.withColumn("shape", F.schema_of_variant("value"))
    levels = []
    while True:
        objects = objects.where(F.col("shape").startswith("OBJECT")).drop("shape").checkpoint()
        fields = spark.sql(FIELDS, objects=objects)
        levels.append(
            fields.withColumn("json_type", json_type("shape"))
            .where("json_type IS NOT NULL")
            .groupBy("log_file", "path", "json_type")
            .agg(F.count("*").alias("lines"), F.min("line_no").alias("first_line"))
        )
        if objects.isEmpty():
            return reduce(DataFrame.unionByName, levels)
        objects = fields


def first_appearances(types: DataFrame) -> DataFrame:
    """For each field and type, the first file that has them, and whether the field itself is new there."""
    first = types.groupBy("path", "json_type").agg(
        F.min_by(F.struct("log_file", "lines", "first_line"), "log_file").alias("first")
    )
    new = F.col("first.log_file") == F.min("first.log_file").over(Window.partitionBy("path"))
    return first.select(
        "first.log_file",
        "path",
        "json_type",
        F.when(new, "new_field").otherwise("new_type").alias("change"),
        "first.lines",
        "first.first_line",
    )


def log_field_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per log file, the fields and types of values that no earlier file had."""
    return first_appearances(field_types(read_auth_lines(spark, table(sf_dir, "auth_lines"))))
