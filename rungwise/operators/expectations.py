"""Declarative data quality tests that report failures as rows instead of raising."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from rungwise.operators.keyed import apply_with_single_shuffle


@dataclass(frozen=True)
class Expectations:
    """Data quality tests for one table. Nulls fail only the ``not_null`` test.

    ``relationships`` maps each foreign key column to the parent table and column it references.
    """

    not_null: Sequence[str] = ()
    unique: Sequence[str] = ()
    accepted_values: Mapping[str, Sequence] = field(default_factory=dict)
    relationships: Mapping[str, tuple[str, str]] = field(default_factory=dict)

    def run(
        self, df: DataFrame, parents: Mapping[str, DataFrame] | None = None
    ) -> DataFrame:
        """Return one row per test with ``column_name``, ``test``, ``failures`` and ``passed``.

        ``failures`` counts rows for ``not_null`` and ``relationships``, and distinct values for
        ``unique`` and ``accepted_values``. All tests except ``unique`` share a single scan.
        """
        results = self._shared_pass(df, parents or {})
        for column in self.unique:
            # Map-side aggregation would buffer every value in an input split without reducing them.
            non_null = df.select(column).where(col(column).isNotNull())
            counts = apply_with_single_shuffle(
                non_null, non_null, lambda v: v.groupBy(*v.columns).count()
            )
            result_expr = _test_result(column, "unique", count_if(col("count") > 1))
            results = results.union(
                counts.agg(result_expr.alias("outcome")).select("outcome.*")
            )
        return results.withColumn("passed", col("failures") == 0)

    def violations(self) -> Column:
        """Return the row-level failures as an array of (column_name, test, bad_value) structs."""
        checks = [(c, "not_null", col(c).isNull()) for c in self.not_null]
        checks += [
            (c, "accepted_values", self._is_unlisted(c)) for c in self.accepted_values
        ]
        violation_exprs = [
            when(
                fails,
                _test_struct(
                    column, test, col(column).cast("string").alias("bad_value")
                ),
            )
            for column, test, fails in checks
        ]
        return array_compact(array(*violation_exprs))

    def is_violated(self) -> Column:
        """Return whether a row has any :meth:`violations`. The result is never null."""
        violated = lit(False)
        for column in self.not_null:
            violated |= col(column).isNull()
        for column in self.accepted_values:
            violated |= self._is_unlisted(column)
        return violated

    def _is_unlisted(self, column: str) -> Column:
        return col(column).isNotNull() & ~col(column).isin(
            *self.accepted_values[column]
        )

    def _shared_pass(
        self, df: DataFrame, parents: Mapping[str, DataFrame]
    ) -> DataFrame:
        """Pre-aggregate by invalid values and foreign keys, then count failures on the result."""
        invalid_values = [
            when(self._is_unlisted(column), col(column)).alias(f"unlisted_{column}")
            for column in self.accepted_values
        ]
        profile = df.groupBy(*invalid_values, *self.relationships).agg(
            count("*").alias("row_count"),
            *(count(column).alias(f"filled_{column}") for column in self.not_null),
        )
        result_exprs = [
            _test_result(
                column, "not_null", F.sum(col("row_count") - col(f"filled_{column}"))
            )
            for column in self.not_null
        ]
        result_exprs += [
            _test_result(
                column, "accepted_values", count_distinct(f"unlisted_{column}")
            )
            for column in self.accepted_values
        ]
        for column, (table, key) in self.relationships.items():
            parent_col = f"parent_{column}"
            parent_keys = parents[table].select(col(key).alias(parent_col)).distinct()
            profile = profile.join(parent_keys, col(column) == col(parent_col), "left")
            is_orphan = col(column).isNotNull() & col(parent_col).isNull()
            orphan_count = F.sum(when(is_orphan, col("row_count")))
            result_exprs.append(_test_result(column, "relationships", orphan_count))
        results_array = array(*result_exprs).cast(_TEST_RESULTS_SCHEMA)
        return profile.agg(results_array.alias("outcomes")).select(inline("outcomes"))


_TEST_RESULTS_SCHEMA = "array<struct<column_name:string,test:string,failures:bigint>>"


def find_orphan_values(
    child: DataFrame, column: str, parent: DataFrame, key: str
) -> DataFrame:
    """Return each unmatched non-null foreign key (``missing_value``) with its ``child_rows``."""
    counts = child.where(col(column).isNotNull()).groupBy(column).count()
    return counts.join(
        parent.select(col(key).alias(column)).distinct(), column, "anti"
    ).select(
        col(column).cast("string").alias("missing_value"),
        col("count").alias("child_rows"),
    )


def _test_struct(column: str, test: str, value: Column) -> Column:
    return struct(lit(column).alias("column_name"), lit(test).alias("test"), value)


def _test_result(column: str, test: str, failures: Column) -> Column:
    return _test_struct(column, test, coalesce(failures, lit(0)).alias("failures"))
