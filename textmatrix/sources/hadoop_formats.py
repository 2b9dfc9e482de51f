"""I/O for two Hadoop formats with no DataFrame connector: SequenceFiles and lines with offsets.

Both contain ``(LongWritable, Text)`` records. Reads and writes use Spark's Scala API to avoid
pickling records for Python workers. PySpark's own writer also infers the key class from each
number's magnitude, so it cannot write small and large counts to the same file.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, input_file_name

from textmatrix.cluster.filesystem import jvm_class, require_absent


def _pair_encoder(spark: SparkSession):
    encoders = jvm_class(spark, "org.apache.spark.sql.Encoders")
    return encoders.tuple(encoders.LONG(), encoders.STRING())


def _to_dataframe(spark: SparkSession, pair_rdd, *column_names: str) -> DataFrame:
    dataset = spark._jsparkSession.createDataset(pair_rdd, _pair_encoder(spark))
    return DataFrame(dataset.toDF(), spark).toDF(*column_names)


def write_counts_seqfile(counts: DataFrame, path: str) -> None:
    """Write ``(cnt, word)`` records, which must be non-null, as SequenceFiles in a new folder."""
    spark = counts.sparkSession
    require_absent(spark, path)
    class_tags = jvm_class(spark, "scala.reflect.ClassTag")
    factories = jvm_class(spark, "org.apache.spark.WritableFactory")
    records = counts.select(col("cnt").cast("long"), "word")
    jvm_class(spark, "org.apache.spark.rdd.RDD").rddToSequenceFileRDDFunctions(
        getattr(records._jdf, "as")(_pair_encoder(spark)).rdd(),
        class_tags.Long(),
        class_tags.AnyRef(),
        factories.longWritableFactory(),
        factories.stringWritableFactory(),
    ).saveAsSequenceFile(path, jvm_class(spark, "scala.Option").empty())


def read_counts_seqfile(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(cnt, word)`` records from the SequenceFiles in a folder or matching a glob."""
    class_tags = jvm_class(spark, "scala.reflect.ClassTag")
    converters = jvm_class(spark, "org.apache.spark.WritableConverter")
    pair_rdd = spark._jsc.sc().sequenceFile(
        path,
        spark.sparkContext.defaultMinPartitions,
        class_tags.Long(),
        class_tags.AnyRef(),
        converters.longWritableConverterFn(),
        converters.stringWritableConverterFn(),
    )
    return _to_dataframe(spark, pair_rdd, "cnt", "word")


def read_split_lines(
    spark: SparkSession, paths: Sequence[str], split_bytes: int
) -> DataFrame:
    """Read ``(file, byte_offset, line)`` from files, folders or globs, splitting large files."""
    conf = jvm_class(spark, "org.apache.hadoop.conf.Configuration")(
        spark._jsc.hadoopConfiguration()
    )
    escaped_paths = (re.sub(r"[\\,]", r"\\\g<0>", path) for path in paths)
    conf.set("mapreduce.input.fileinputformat.inputdir", ",".join(escaped_paths))
    conf.setBoolean(
        "mapreduce.input.fileinputformat.input.dir.nonrecursive.ignore.subdirs", True
    )
    conf.setLong("mapreduce.input.fileinputformat.split.maxsize", split_bytes)
    hadoop_rdd = spark._jsc.sc().newAPIHadoopRDD(
        conf,
        jvm_class(
            spark, "org.apache.hadoop.mapreduce.lib.input.TextInputFormat"
        )._java_lang_class,
        jvm_class(spark, "org.apache.hadoop.io.LongWritable")._java_lang_class,
        jvm_class(spark, "org.apache.hadoop.io.Text")._java_lang_class,
    )
    converter = jvm_class(spark, "org.apache.spark.api.python.WritableToJavaConverter")(
        None
    )
    pair_rdd = jvm_class(
        spark, "org.apache.spark.api.python.PythonHadoopUtil"
    ).convertRDD(hadoop_rdd, converter, converter)
    lines = _to_dataframe(spark, pair_rdd, "byte_offset", "line")
    return lines.select(input_file_name().alias("file"), "byte_offset", "line")
