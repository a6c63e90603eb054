"""Reading CSV files of any size in parallel, with every row and cell kept."""

from __future__ import annotations

import csv
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.functions.columns import as_col
from cohortkit.functions.parse import parse_date, parse_timestamp
from cohortkit.operators.profile import schema_report
from cohortkit.session import stored_table

QUOTE = '"'
#: What the parser returns for nothing between two commas, so that ``""`` stays empty text. No cell may read like this.
NOTHING = "\x00nothing\x00"
PARSER = {"escape": QUOTE, "multiLine": "true", "nullValue": NOTHING, "emptyValue": "", "maxCharsPerColumn": "-1"}
PIECES = "file long, block long, part int, opens boolean, closes boolean, first boolean, value string"


def read_csv(spark: SparkSession, path: str, mode: str = "FAILFAST") -> DataFrame:
    """The rows of a headered CSV file, or a folder of them, all columns text.

    Cells in quotes may hold commas, line breaks and doubled quotes. Nothing
    between two commas is null, ``""`` is empty text. Columns are matched by
    name, so files may order them differently; a column that a file lacks is
    null there. Blank lines are skipped, unless there is one column, where they are
    nulls. So is a byte order mark. Lines may
    end in CR LF. A row with more or fewer cells than its header stops the job,
    unless ``mode`` is ``PERMISSIVE``.

    A large file is read by many tasks. Whether a block of it starts inside
    quotes follows from the number of quotes in all blocks before it, so one
    pass counts them. In the next pass every task finds the ends of its records
    by itself. Only a record that runs over the end of a block is put together
    from pieces, of which each block has two at most.
    """
    records = csv_records(spark, path)
    headers = records.where("first").select("file", F.regexp_replace("value", "^\ufeff", "").alias("header"))
    headers = stored_table(headers)
    kinds = [r.header for r in headers.select("header").distinct().limit(1000).collect()]
    names = {header: next(csv.reader([header], strict=True)) for header in kinds}
    for header, columns in names.items():
        if len(set(columns)) < len(columns):
            raise ValueError(f"a column name occurs twice in the header {header!r}")
    rows = records.where("not first")
    parsed = [
        _parsed(rows if len(names) == 1 else rows.join(headers.where(F.col("header") == header), "file", "left_semi"), columns, mode)
        for header, columns in names.items()
    ]
    if not parsed:
        raise ValueError(f"no header in {path}")
    out = parsed[0]
    for more in parsed[1:]:
        out = out.unionByName(more, allowMissingColumns=True)
    return out


def read_csv_with_nulls(spark: SparkSession, path: str, null_text: str = "NA") -> DataFrame:
    """As :func:`read_csv`, with cells equal to ``null_text`` read as null."""
    rows = read_csv(spark, path)
    return rows.select(*[F.nullif(as_col(c), F.lit(null_text)).alias(c) for c in rows.columns])


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """As :func:`read_csv`, each column in the narrowest type that all of its cells fit; ``NA`` stays text.

    This costs a full extra pass over the file, so it is for profiling only.
    """
    rows = read_csv(spark, path)
    casts = {
        "BOOLEAN": lambda c: c.cast("boolean"),
        "BIGINT": lambda c: c.cast("long"),
        "DOUBLE": lambda c: c.cast("double"),
        "DATE": parse_date,
        "TIMESTAMP": parse_timestamp,
        "VARCHAR": lambda c: c,
    }
    types = {r.column_name: r.inferred_type for r in schema_report({"rows": rows}).collect()}
    return rows.select(*[casts[types[c]](as_col(c)).alias(c) for c in rows.columns])


def _parsed(rows: DataFrame, columns: list[str], mode: str) -> DataFrame:
    schema = ", ".join(f"`{c.replace('`', '``')}` string" for c in columns)
    row = F.from_csv("value", schema, PARSER | {"mode": mode})
    if len(columns) == 1:
        return rows.select(F.when(F.col("value") != "", row).alias("row")).select("row.*")
    return rows.where("value <> ''").select(row.alias("row")).select("row.*")


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """(file, first, value): the text of every record, and whether it is the first of its file."""
    lines = spark.read.option("lineSep", "\n").text(path)
    file, block = F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block")
    lines = lines.select("value", file, block)

    quotes = F.length("value") - F.length(F.translate("value", QUOTE, ""))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counts = lines.groupBy("file", "block").agg(F.sum(quotes).alias("quotes"))
    inside = counts.withColumn("before", F.sum("quotes").over(before)).where("before % 2 = 1")
    # One number per block of the input, at most.
    inside = {tuple(r) for r in inside.select("file", "block").collect()}

    pieces = lines.mapInArrow(_pieces(inside), PIECES)
    whole = pieces.where("opens and closes").select("file", "first", "value")
    broken = pieces.where("not (opens and closes)")
    in_file = Window.partitionBy("file").orderBy("block", "part")
    joined = (
        broken.withColumn("record", F.count_if("opens").over(in_file))
        .groupBy("file", "record")
        .agg(F.bool_or("first").alias("first"), F.array_sort(F.collect_list(F.struct("block", "part", "value"))).alias("parts"))
        .select("file", "first", _record_text(F.array_join(F.col("parts.value"), "\n")).alias("value"))
    )
    return whole.union(joined)


def _record_text(text):
    """A record without the CR of a CR LF line end."""
    return F.regexp_replace(text, r"\r\z", "")


def _pieces(inside: set[tuple[int, int]]):
    """Cuts the lines of each block into records. ``inside`` names the blocks that start within quotes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held, odd, opens, part = None, [], False, True, 0

        def rest() -> list[tuple]:
            # What the block leaves open. Its continuation is the next block's first piece.
            return [(*now, part, opens, False, now[1] == 0 and part == 0, "\n".join(held))] if held else []

        for batch in batches:
            value = batch.column("value")
            keys = np.stack([batch.column("file").to_numpy(), batch.column("block").to_numpy()])
            starts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
            for a, b in zip(starts, starts[1:]):
                if a == b:
                    continue
                rows = []
                key = tuple(keys[:, a].tolist())
                if key != now:
                    rows += rest()
                    now, held, odd, part = key, [], key in inside, 0
                    opens = not odd
                lines = value.slice(a, b - a)
                state = (np.cumsum(pc.count_substring(lines, QUOTE).to_numpy(zero_copy_only=False)) + odd) % 2
                ends = np.flatnonzero(state == 0)
                firsts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
                single = firsts == ends
                if len(ends) and (held or not opens or part == 0):
                    single[0] = False
                for x, y in zip(firsts[~single].tolist(), ends[~single].tolist()):
                    text = "\n".join([*held, *lines.slice(x, y - x + 1).to_pylist()])
                    rows.append((*now, part, opens, True, now[1] == 0 and part == 0, text.removesuffix("\r") if opens else text))
                    held, opens, part = [], True, 1
                held += lines.slice(int(ends[-1]) + 1 if len(ends) else 0).to_pylist()
                odd = bool(state[-1])
                if rows:
                    yield _batch(*zip(*rows))
                if single.any():
                    plain = pc.replace_substring_regex(lines.take(pa.array(ends[single])), r"\r\z", "")
                    n = len(plain)
                    yield _batch([now[0]] * n, [now[1]] * n, [1] * n, [True] * n, [True] * n, [False] * n, plain)
        if now and held:
            yield _batch(*zip(*rest()))

    return cut


def _batch(*columns) -> pa.RecordBatch:
    types = {"file": pa.int64(), "block": pa.int64(), "part": pa.int32(), "opens": pa.bool_(), "closes": pa.bool_(), "first": pa.bool_(), "value": pa.string()}
    arrays = [c.cast(t) if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, types.values(), strict=True)]
    return pa.RecordBatch.from_arrays(arrays, list(types))
