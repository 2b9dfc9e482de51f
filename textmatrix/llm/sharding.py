"""Shuffle a corpus into shards with equal row counts, using only DataFrame functions.

The first pass partitions records by a seeded hash into buckets that fit in a task's memory. The
second applies a Fisher-Yates shuffle to each bucket and writes it. The concatenated buckets form a
uniformly random permutation (Rao, 1961; Sandelius, 1962), which is split into shards.
Records cross the network once; only their hashes and sizes are aggregated beforehand.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    concat,
    count,
    expr,
    get,
    lit,
    log2,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from textmatrix.cluster.filesystem import require_absent
from textmatrix.cluster.partitioning import estimate_row_bytes
from textmatrix.cluster.scratch import materialize, shuffle_cleanup, temporary_scratch
from textmatrix.operators.joins import attach
from textmatrix.operators.ranges import expand_range

# Upper bounds on the mean bucket size, in bytes of memory and in rows.
BUCKET_BYTES, BUCKET_ROWS = 64 << 20, 1 << 17


def write_shards(
    records: DataFrame,
    path: str,
    n_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write ``records`` in random order to new ``path/shard=N`` directories and read them back.

    Each record is assigned a ``shard`` and a ``slot``, a contiguous zero-based index that increases
    across the shard's numbered files. Shard row counts differ by at most one. The order depends
    only on the records and the arguments, not on partitioning or the cluster.

    All columns are preserved, including nulls and very long texts, except that existing ``shard``
    or ``slot`` columns are replaced. Duplicate rows are kept and shuffled independently. With fewer
    records than shards, some shards are empty. Empty input returns no rows.
    """
    if min(n_shards, bucket_bytes) < 1:
        raise ValueError("n_shards and bucket_bytes must be positive")
    spark, records = records.sparkSession, records.drop("shard", "slot")
    require_absent(spark, path)
    fields = [f"field{k}" for k in range(len(records.columns))]
    with temporary_scratch(spark), shuffle_cleanup(spark):
        shuffled, n_rows = _shuffle_records(
            records.toDF(*fields), n_shards, seed, bucket_bytes
        )
        shard = f"position * {n_shards} div {max(n_rows, 1)}L"
        shard_start = f"({shard} * {n_rows}L + {n_shards - 1}) div {n_shards}"
        sharded = (
            shuffled.selectExpr(
                *fields, f"position - {shard_start} AS slot", f"int({shard}) AS shard"
            )
            .sortWithinPartitions("shard", "slot")
            .toDF(*records.columns, "slot", "shard")
        )
        sharded.write.partitionBy("shard").parquet(path)
    return spark.read.schema(sharded.schema).parquet(path)


def fisher_yates(draws: Column) -> Column:
    """Return each element's final index when step ``i`` swaps indices ``i`` and ``draws[i] <= i``.

    Spark arrays are immutable, so the swaps are traced rather than applied. Step ``i`` creates two
    placements: element ``i`` moves to the drawn index, and the displaced element moves to index
    ``i``. A placement lasts until the next step that draws its index, so it points to that step's
    displaced placement. Pointer doubling resolves all these chains in O(n log n) operations.
    """

    def make_placement(index: Column, step: Column, drawn: bool) -> Column:
        return struct(
            index.alias("place"), step.alias("step"), lit(drawn).alias("drawn")
        )

    def make_pointer(current: Column, successor: Column) -> Column:
        # A negative target encodes the final index as -1 - index.
        target = when(successor.place == current.place, successor.step).otherwise(
            -1 - current.place
        )
        return struct(current.drawn, current.step, target.alias("target"))

    def double_pointers(targets: Column, _: Column) -> Column:
        return transform(
            targets, lambda ptr: when(ptr < 0, ptr).otherwise(get(targets, ptr))
        )

    n = size(draws)
    placements = sort_array(
        concat(
            transform(draws, lambda _, step: make_placement(step, step, drawn=False)),
            transform(
                draws,
                lambda index, step: make_placement(index.cast("int"), step, drawn=True),
            ),
        )
    )
    targets = sort_array(
        zip_with(placements, F.slice(placements, 2, 2 * n), make_pointer)
    ).target
    resolved = aggregate(sequence(lit(0), ceil(log2(n + 1))), targets, double_pointers)
    return transform(F.slice(resolved, n + 1, n), lambda ptr: -1 - ptr)


def _shuffle_records(
    records: DataFrame, min_buckets: int, seed: int, bucket_bytes: int
) -> tuple[DataFrame, int]:
    """Return the records with a contiguous random ``position``, and the row count.

    Each bucket is processed by one task.
    """
    hashed = records.withColumns(
        {"hash": _record_hash(records), "n_bytes": estimate_row_bytes(records)}
    )
    hash_stats = materialize(
        hashed.groupBy("hash").agg(
            count("*").alias("n"), F.sum("n_bytes").alias("n_bytes")
        )
    )
    totals = hash_stats.selectExpr("sum(n)", "sum(n_bytes)", "max(n)").first()
    n_rows, n_bytes, max_copies = (total or 0 for total in totals)
    n_buckets = max(
        min_buckets, math.ceil(n_bytes / bucket_bytes), math.ceil(n_rows / BUCKET_ROWS)
    )

    rows = hashed.selectExpr(*records.columns, "hash", "0L AS copy")
    keys = hash_stats.filter("n = 1").selectExpr("hash", "0L AS copy")
    if max_copies > 1:
        duplicate_hashes = hash_stats.filter("n > 1").select("hash")
        duplicates = _number_duplicates(
            attach(rows.drop("copy"), duplicate_hashes, ["hash"], "semi")
        )
        rows = attach(rows, duplicate_hashes, ["hash"], "anti").unionByName(duplicates)
        keys = keys.union(duplicates.select("hash", "copy"))

    bucket = expr(f"int(pmod(xxhash64({seed}L, hash, copy), {n_buckets})) AS bucket")
    draw_sql = f"pmod(xxhash64({seed}L, bucket, step), step + 1)"
    permutations = (
        _with_bucket_offsets(materialize(keys.groupBy(bucket).count()), n_buckets)
        .repartitionById(n_buckets, "bucket")
        .withColumn(
            "draws", expr(f"transform(sequence(0, count - 1), step -> {draw_sql})")
        )
        .select("bucket", "first", fisher_yates(col("draws")).alias("places"))
    )
    # Row order after a Spark shuffle is nondeterministic, so sort each bucket before permuting it.
    row_index = (
        row_number().over(Window.partitionBy("bucket").orderBy("hash", "copy")) - 1
    )
    shuffled = (
        rows.select("*", bucket)
        .repartitionById(n_buckets, "bucket")
        .withColumn("arrival", row_index)
        .join(permutations.hint("merge"), "bucket")
        .selectExpr(*records.columns, "first + places[arrival] AS position")
    )
    return shuffled, n_rows


def _record_hash(records: DataFrame) -> Column:
    """Hash all columns. Spark cannot hash maps, so columns containing them are cast to strings."""
    return xxhash64(
        *(
            col(name).cast("string") if "map<" in dtype else name
            for name, dtype in records.dtypes
        )
    )


def _number_duplicates(rows: DataFrame) -> DataFrame:
    """Add a ``copy`` index to duplicate rows by counting and re-expanding, not collecting, them.

    Spark's hash skips nulls, so any number of distinct input rows may share a hash. Each row is
    rehashed from its string representation, which includes nulls.
    """
    string_hash = xxhash64(struct(*rows.columns).cast("string"))
    distinct = materialize(
        rows.groupBy(*rows.columns).count().withColumn("hash", string_hash)
    )
    return expand_range(distinct, "count", "copy").drop("count")


def _with_bucket_offsets(sizes: DataFrame, n_buckets: int) -> DataFrame:
    """Add the start offset ``first`` to ``(bucket, count)`` rows, using a two-level prefix sum."""
    sizes = sizes.withColumn("run", expr(f"bucket div {math.isqrt(n_buckets)}"))
    runs = sizes.groupBy("run").agg(F.sum("count").alias("total"))
    runs = runs.selectExpr("run", "sum(total) OVER (ORDER BY run) - total AS before")
    return sizes.join(runs.hint("merge"), "run").selectExpr(
        "bucket",
        "count",
        "before + sum(count) OVER (PARTITION BY run ORDER BY bucket) - count AS first",
    )
