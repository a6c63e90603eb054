"""Profiles of raw source tables.

Every profile reads each table in full and computes all of its columns in
**one aggregate per table** (one scan, partial aggregation before the
shuffle), then reshapes the single result row into one row per column with
``explode``. Column lists come from ``df.columns``, so the same code profiles
any table layout, including names such as ``CODE.x``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.columns import as_col
from cohortkit.functions.parse import SENTINEL, date_prefix, na_to_null, parse_date, parse_timestamp

# Inferred types, narrowest first.
TYPE_ORDER = ("BOOLEAN", "BIGINT", "DOUBLE", "DATE", "TIMESTAMP")


def _reshape(agg_row: DataFrame, table: str, fields: Mapping[str, Sequence[tuple[str, Column]]], out_cols: Sequence[str]) -> DataFrame:
    """Turn a one-row aggregate into one row per column via an exploded array of structs."""
    structs = [
        F.struct(F.lit(col).alias("column_name"), F.lit(pos).alias("column_position"), *[expr.alias(n) for n, expr in exprs])
        for pos, (col, exprs) in enumerate(fields.items())
    ]
    return agg_row.select(F.lit(table).alias("table_name"), F.explode(F.array(*structs)).alias("x")).select(
        "table_name", *[F.col("x." + c).alias(c) for c in out_cols]
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count (repeats included) and column count of each table."""
    return _union(
        [
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("dataset"), "row_count", F.lit(len(df.columns)).cast("int").alias("column_count")
            )
            for name, df in tables.items()
        ]
    )


def column_contents(tables: Mapping[str, DataFrame]) -> DataFrame:
    """What each text column holds: cells, non-null and empty ones, characters and extremes. Equal tables give equal rows."""
    parts = []
    for name, df in tables.items():
        aggs, fields = [F.count(F.lit(1)).alias("rows")], {}
        for i, col in enumerate(df.columns):
            c = as_col(col)
            measures = {
                "filled_count": F.count(c),
                "empty_count": F.count_if(c == ""),
                "char_count": F.coalesce(F.sum(F.length(c)), F.lit(0)),
                "min_value": F.min(c),
                "max_value": F.max(c),
            }
            aggs += [m.alias(f"c{i}_{n}") for n, m in measures.items()]
            fields[col] = [("row_count", F.col("rows")), *[(n, F.col(f"c{i}_{n}")) for n in measures]]
        parts.append(_reshape(df.agg(*aggs), name, fields, ["column_name", *[n for n, _ in next(iter(fields.values()))]]))
    return _union(parts).withColumnRenamed("table_name", "dataset")


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows, unchanged; no order is implied."""
    return df.limit(n)


def _fits(c: Column, t: str) -> Column:
    if t == "BOOLEAN":
        return c.rlike(r"^(?i)(true|false)\z")
    if t == "BIGINT":
        return c.rlike(r"^-?\d{1,18}\z")
    if t == "DOUBLE":
        return c.rlike(r"^-?\d{1,18}\z") | c.rlike(r"^-?\d+\.\d+\z")
    if t == "DATE":
        return parse_date(c).isNotNull()
    if t == "TIMESTAMP":
        return parse_timestamp(c, allow_bare_date=False).isNotNull()
    raise ValueError(t)


def schema_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Narrowest type every non-null value of each column fits, inferred from all rows.

    For each column and candidate type one ``min`` of a 0/1 fit flag over the
    non-null values is computed; all of a table's flags come from one scan.
    """
    parts = []
    for name, df in tables.items():
        aggs = []
        for i, col in enumerate(df.columns):
            c = as_col(col)
            for t in TYPE_ORDER:
                aggs.append(F.min(F.when(c.isNotNull(), _fits(c, t).cast("int"))).alias(f"c{i}_{t}"))
        row = df.agg(*aggs)
        fields = {}
        for i, col in enumerate(df.columns):
            typ = F.lit("VARCHAR")
            for t in reversed(TYPE_ORDER):
                typ = F.when(F.col(f"c{i}_{t}") == 1, F.lit(t)).otherwise(typ)
            fields[col] = [("inferred_type", typ)]
        parts.append(_reshape(row, name, fields, ["column_position", "column_name", "inferred_type"]))
    out = _union(parts)
    return out.select("table_name", F.col("column_position").cast("int"), "column_name", "inferred_type")


def summarize_columns(tables: Mapping[str, DataFrame], lg_config_k: int = 14) -> DataFrame:
    """One statistics row per column: extremes, approximate distinct count, non-null count and null share.

    All columns here are text, so mean, deviation and quartiles are null.
    ``approx_unique`` comes from a mergeable HLL sketch with 2**``lg_config_k``
    buckets (about 0.8% standard error at 14; near exact for small counts), so
    it costs no shuffle of distinct values per column. The sketch skips empty
    text, which is added as one more value.
    """
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for i, col in enumerate(df.columns):
            c = as_col(col)
            aggs += [
                F.min(c).alias(f"c{i}_min"),
                F.max(c).alias(f"c{i}_max"),
                (F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_config_k)) + F.max(F.when(c == "", 1).otherwise(0))).alias(f"c{i}_ndv"),
                F.count_if(c.isNull()).alias(f"c{i}_nulls"),
            ]
        row = df.agg(*aggs)
        rows = F.col("__rows")
        fields = {}
        for i, col in enumerate(df.columns):
            pct = F.when(rows == 0, F.lit(0.0)).otherwise(F.round(F.col(f"c{i}_nulls") * 100.0 / rows, 2))
            fields[col] = [
                ("column_type", F.lit("VARCHAR")),
                ("min", F.col(f"c{i}_min").cast("string")),
                ("max", F.col(f"c{i}_max").cast("string")),
                ("approx_unique", F.col(f"c{i}_ndv").cast("long")),
                ("avg", F.lit(None).cast("double")),
                ("std", F.lit(None).cast("double")),
                ("q25", F.lit(None).cast("string")),
                ("q50", F.lit(None).cast("string")),
                ("q75", F.lit(None).cast("string")),
                ("count", rows.cast("long")),
                ("null_percentage", pct.cast("double")),
            ]
        parts.append(
            _reshape(
                row,
                name,
                fields,
                ["column_name", "column_type", "min", "max", "approx_unique", "avg", "std", "q25", "q50", "q75", "count", "null_percentage"],
            )
        )
    return _union(parts)


def sentinel_counts(tables: Mapping[str, DataFrame], sentinel: str = SENTINEL) -> DataFrame:
    """Cells exactly equal to the sentinel, per column of every table, zeros included."""
    parts = []
    for name, df in tables.items():
        row = df.agg(*[F.count_if(as_col(c) == F.lit(sentinel)).alias(f"c{i}") for i, c in enumerate(df.columns)])
        fields = {c: [("na_count", F.col(f"c{i}").cast("long"))] for i, c in enumerate(df.columns)}
        parts.append(_reshape(row, name, fields, ["column_name", "na_count"]).withColumnRenamed("table_name", "dataset"))
    return _union(parts)


def parse_failures(columns: Sequence[tuple[str, DataFrame, str, bool]]) -> DataFrame:
    """Per (table, column): present values (not null, not ``NA``), those failing to parse, and the smallest failure.

    ``columns`` lists (table name, table, column, whether times are accepted).
    Columns of one table are computed in one aggregate.
    """
    by_table: dict[str, tuple[DataFrame, list[tuple[str, bool]]]] = {}
    for table, df, col, times in columns:
        by_table.setdefault(table, (df, []))[1].append((col, times))
    parts = []
    for table, (df, cols) in by_table.items():
        aggs = []
        for i, (col, times) in enumerate(cols):
            c = as_col(col)
            present = c.isNotNull() & (c != F.lit(SENTINEL))
            ok = parse_date(c).isNotNull()
            if times:
                ok = ok | parse_timestamp(c, allow_bare_date=False).isNotNull()
            failed = present & ~ok
            aggs += [
                F.count_if(present).alias(f"c{i}_p"),
                F.count_if(failed).alias(f"c{i}_f"),
                F.min(F.when(failed, c)).alias(f"c{i}_s"),
            ]
        row = df.agg(*aggs)
        fields = {
            col: [
                ("present_count", F.col(f"c{i}_p").cast("long")),
                ("failed_count", F.col(f"c{i}_f").cast("long")),
                ("sample_failure", F.col(f"c{i}_s")),
            ]
            for i, (col, _) in enumerate(cols)
        }
        parts.append(_reshape(row, table, fields, ["column_name", "present_count", "failed_count", "sample_failure"]))
    return _union(parts)


def key_profile(df: DataFrame, dataset: str, key: str, date: Column) -> DataFrame:
    """Uniqueness of a single-column key (non-null texts) and the coverage of a parsed date."""
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(as_col(key)).alias("distinct_pk"),
        F.min(date).alias("min_date"),
        F.max(date).alias("max_date"),
        F.count_if(date.isNull()).alias("null_date_count"),
    ).select(
        F.lit(dataset).alias("dataset"),
        "row_count",
        "distinct_pk",
        (F.col("row_count") - F.col("distinct_pk")).alias("duplicate_count"),
        "min_date",
        "max_date",
        F.col("null_date_count").cast("long"),
    )


def composite_key_profile(df: DataFrame, dataset: str, parts: Sequence[str], date_col: str) -> DataFrame:
    """As :func:`key_profile` for a key of several columns joined by ``|`` (null parts skipped).

    The date is the valid ``yyyy-MM-dd`` prefix of the date text; ``NA`` and
    unparsable text count as null dates.
    """
    key = F.concat_ws("|", *[as_col(c) for c in parts])
    date = date_prefix(na_to_null(date_col))
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(key).alias("distinct_pk_candidate"),
        F.min(date).alias("min_date"),
        F.max(date).alias("max_date"),
        F.count_if(date.isNull()).alias("null_date_count"),
    ).select(
        F.lit(dataset).alias("dataset"),
        "row_count",
        "distinct_pk_candidate",
        (F.col("row_count") - F.col("distinct_pk_candidate")).alias("duplicate_count"),
        "min_date",
        "max_date",
        F.col("null_date_count").cast("long"),
    )
