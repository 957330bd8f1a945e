"""Two-pass external shuffle into shards, using only built-in DataFrame functions.

The first pass distributes rows uniformly into buckets that fit in memory. The second applies a
Fisher-Yates shuffle to each bucket. Concatenating the buckets gives a uniform random permutation of
the input, which is split into equally sized shards.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from rungwise.functions.columns import floor_div
from rungwise.llm.buckets import assign_buckets
from rungwise.llm.corpus import unpack_rows
from rungwise.operators.series import with_cumulative_offsets
from rungwise.sources.scratch import checkpoint


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it in a loop."""
    return transform(array(value), body)[0]


def _sort_by(items: Column, field: str) -> Column:
    """Sort an array of structs by one field. The other fields need not be orderable."""

    def compare(a: Column, b: Column) -> Column:
        return when(a[field] < b[field], -1).when(a[field] > b[field], 1).otherwise(0)

    return array_sort(items, compare)


def fisher_yates_order(swap_indices: Column) -> Column:
    """Permute 0..n-1 by swapping index ``i`` with ``swap_indices[i] <= i`` for each i in order.

    Spark arrays are immutable, so n swaps would make n copies. Instead, the swaps are traced with
    pointer jumping in O(n log n). Step ``i`` makes two writes: item ``i`` goes to the swap index,
    and the displaced item goes to index ``i``. An item therefore stays where it was written unless
    a later step ``t`` selects that index, which moves it to index ``t``.
    """

    def make_write(index: Column, step: Column, is_new: bool) -> Column:
        return struct(
            index.alias("cell"), step.alias("step"), lit(is_new).alias("is_new")
        )

    def link_writes(writes: Column) -> Column:
        def add_next_move(write: Column, position: Column) -> Column:
            next_write = get(writes, position + 1)
            return write.withField(
                "moves_to", when(next_write.cell == write.cell, next_write.step)
            )

        return transform(writes, add_next_move)

    def resolve_permutation(writes: Column) -> Column:
        next_indices = transform(
            F.filter(writes, lambda w: ~w.is_new),
            lambda w: coalesce(w.moves_to, w.cell),
        )
        final_indices = aggregate(
            sequence(lit(1), ceil(log2(size(writes)))),
            next_indices,
            lambda pointers, _: transform(pointers, lambda index: pointers[index]),
        )

        def sort_by_final_index(pointers: Column) -> Column:
            def set_final_index(w: Column) -> Column:
                return w.withField("cell", coalesce(pointers[w.moves_to], w.cell))

            return sort_array(
                transform(F.filter(writes, lambda w: w.is_new), set_final_index)
            )["step"]

        return _let(final_indices, sort_by_final_index)

    steps = transform(
        swap_indices,
        lambda j, i: array(make_write(j, i, True), make_write(i, i, False)),
    )
    return _let(_let(sort_array(flatten(steps)), link_writes), resolve_permutation)


def shuffle_into_shards(
    df: DataFrame,
    shards: int,
    seed: int = 0,
    key_cols: Sequence[str] = ("doc_id", "text"),
    payload_col: str = "text",
    bucket_bytes: int = 8 << 20,
) -> DataFrame:
    """Add ``shard`` and ``slot`` columns giving each row's position in a seeded random order.

    Slots are consecutive from 0, and shard row counts differ by at most one. The order depends on
    the seed, ``key_cols`` and ``bucket_bytes``, not on the input partitioning. The only exception
    is rows with duplicate keys, which are assigned in read order.

    Every row gets a unique position, including duplicates and rows with nulls. A ``payload_col``
    value larger than a bucket only enlarges its bucket. If there are fewer rows than shards, some
    shards are empty.
    """
    buckets = assign_buckets(df, key_cols, payload_col, bucket_bytes, seed)
    counts = checkpoint(buckets.counts)
    total_rows = lit(counts.agg(F.sum("count")).first()[0] or 1).cast("long")
    # A task holds all its buckets in memory, so use at least as many partitions as buckets.
    default_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = max(default_partitions, buckets.total_bytes // bucket_bytes)

    def shuffle_bucket(items: Column) -> Column:
        def pick_swap_index(_: Column, step: Column) -> Column:
            return pmod(xxhash64(lit(seed), "bucket", step), step + 1).cast("int")

        return transform(
            fisher_yates_order(transform(items, pick_swap_index)),
            lambda i: items[i].row,
        )

    shuffled = (
        buckets.rows.repartition(n_partitions, "bucket")
        .groupBy("bucket")
        .agg(collect_list(struct("draw", "row")).alias("members"))
        .join(
            with_cumulative_offsets(counts, "bucket", "count", "offset").hint(
                "shuffle_hash"
            ),
            "bucket",
        )
        .select(
            "offset", posexplode(_let(_sort_by(col("members"), "draw"), shuffle_bucket))
        )
    )
    position = col("offset") + col("pos")
    shard = floor_div(position * shards, total_rows)
    slot = position - floor_div(shard * total_rows + shards - 1, shards)
    return unpack_rows(
        shuffled.select("col", shard.cast("int"), slot).toDF("row", "shard", "slot")
    )


def write_shards(df: DataFrame, path: str) -> DataFrame:
    """Write sharded rows to the new directory ``path`` and return a DataFrame that reads them back.

    The output is Parquet, partitioned into ``shard=N`` directories, with each file sorted by slot.
    """
    df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
