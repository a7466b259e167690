import zlib

from pyspark.sql import functions as F

import corpus_pipeline
from gridcast.llm.decontamination import drop_contaminated
from gridcast.llm.folds import held_out


def test_held_out_documents(spark):
    ids = [0, 1, 2, 17, -5, 10**12, *range(100, 400)]
    df = spark.createDataFrame([(i,) for i in [*ids, None]], "doc_id long")
    got = {r.doc_id: r.out for r in df.select("doc_id", held_out(2, 7).alias("out")).collect()}
    assert got == {**{i: zlib.crc32(str(i).encode()) % 7 == 2 for i in ids}, None: False}


def test_all_stages_over_odd_documents(spark, odd, tmp_path):
    """Nulls, repeated rows and a column that the last stage would add itself."""
    docs = spark.read.parquet(f"{odd}/documents.parquet").withColumn("mix_pass", F.lit("own"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{odd}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path)).cache()
    assert sorted(out.columns) == sorted(docs.columns) and dict(out.dtypes)["mix_pass"] == "int"
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    kept = {r.doc_id for r in out.select("doc_id").collect()}
    assert kept <= ids and len(kept) > len(ids) / 2
    once = out.filter("mix_pass = 1")
    texts = once.join(docs.select("doc_id", F.col("text").alias("before")), "doc_id").filter("before = text and length(text) > 100")
    assert texts.select("doc_id", "text").distinct().groupBy("text").count().filter("count > 1").count() == 0
    assert drop_contaminated(once, spark.read.parquet(f"{odd}/benchmark.parquet")).count() == once.count()
