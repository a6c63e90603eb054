import os

from pyspark.sql import functions as F

import corpus_pipeline
from cohortkit.llm.tables import read_table, run_stages, stored
from cohortkit.session import checkpoint_dir


def test_stages_on_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    docs = read_table(spark, root, "documents")
    columns, sizes = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, root))
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] >= sizes[2] >= sizes[3] > 0.5 * sizes[0]
    pieces = stored(corpus_pipeline.STAGES[-1][1](spark, docs, root))
    ends = pieces.where(F.col("start") + F.col("length") == F.col("doc_tokens"))
    assert ends.count() == docs.count()


def test_stages_on_rows_with_nulls_and_repeats(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    if os.path.isdir(root):
        assert corpus_pipeline.run(spark, root).count() > 0


def test_only_the_last_table_of_a_run_stays(spark):
    folder = checkpoint_dir(spark)
    before = set(os.listdir(folder.removeprefix("file:")))
    out = run_stages(spark, spark.range(10), [lambda d: d.where("id > 2"), lambda d: d.where("id > 4"), lambda d: d.where("id > 6")])
    assert out.count() == 3
    assert len(set(os.listdir(folder.removeprefix("file:"))) - before) == 1
