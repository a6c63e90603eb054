"""Text that only looks right, long identity chains, tables of many files, and exports of odd ids."""

import os
import shutil

from cohortkit.functions.parse import parse_date, parse_timestamp
from cohortkit.operators.audit import identity_clusters
from cohortkit.operators.profile import schema_report, summarize_columns
from cohortkit.plans import cohort, job
from cohortkit.sources.export import write_export
from cohortkit.streaming.encounters import stream_normalize_encounters


def test_trailing_newline_is_not_a_date_and_empty_text_is_a_value(spark):
    df = spark.createDataFrame([("2015-03-10\n",), ("2015-03-10",)], "a string")
    assert [r[0] is None for r in df.select(parse_date("a")).collect()] == [True, False]
    assert [r[0] is None for r in df.select(parse_timestamp("a")).collect()] == [True, False]
    assert schema_report({"t": df}).first().inferred_type == "VARCHAR"
    assert summarize_columns({"t": spark.createDataFrame([("",), ("a",), (None,)], "a string")}).first().approx_unique == 2


def test_long_chain_of_shared_documents_is_one_cluster(spark):
    rows = [(f"p{i:03}", f"doc{i // 2}", f"pass{(i + 1) // 2}") for i in range(300)]
    found = identity_clusters(spark.createDataFrame(rows, "Id string, SSN string, PASSPORT string"), "Id", ["SSN", "PASSPORT"]).collect()
    assert {(r.cluster_id, r.cluster_size) for r in found} == {("p000", 300)} and len(found) == 300


def test_stream_reads_a_table_of_part_files(spark, data_dir, tmp_path):
    source, root = os.path.join(data_dir, "sf0.001"), str(tmp_path / "parts")
    os.mkdir(root)
    for name in ("patients", "medications"):
        shutil.copy(f"{source}/{name}.parquet", root)
    spark.read.parquet(f"{source}/encounters.parquet").repartition(4).write.parquet(f"{root}/encounters.parquet")
    streamed = stream_normalize_encounters(spark, root)
    assert sorted(map(str, streamed.collect())) == sorted(map(str, cohort.normalize_encounters(spark, source).select(*streamed.columns).collect()))


def test_exports_of_two_datasets_stay_readable_and_keep_outer_spaces(spark, data_dir, tmp_path):
    first = job.export_overdose_cohort(spark, os.path.join(data_dir, "sf0.001"))
    n = first.count()
    job.export_overdose_cohort(spark, os.path.join(data_dir, "sf0.01"))
    rows = first.collect()
    assert len(rows) == n and rows == sorted(rows, key=lambda r: (r[2], r[0], r[1]))
    built = cohort.build_overdose_cohort(spark, os.path.join(data_dir, "sf0.001")).limit(1)
    write_export(built.replace(built.first().encounter_id, " e1 ", "encounter_id"), str(tmp_path / "out"))
    assert ", e1 ," in "".join(p.read_text() for p in (tmp_path / "out").glob("part-*")).replace('"', "")
