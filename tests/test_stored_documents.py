"""How match documents are stored (made-up matches)."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
from golden import golden
from listing import file_row, listing
from pyspark.sql import functions as F

from wicketline.plans import build


def test_documents_are_stored_in_one_piece(spark, work_dir):
    layout = build.Layout(work_dir)
    build.load_raw(spark, listing(spark, [file_row("0.json", golden())]), layout)
    columns = {"meta", "info", "innings"}
    for file in glob.glob(f"{layout.path('units')}/*.parquet"):
        stored = [c.path for c in map(pq.ParquetFile(file).schema.column, range(len(pq.ParquetFile(file).schema)))]
        parts = {c for c in stored if c.split(".")[0] in columns}
        assert parts == {f"{c}.{part}" for c in columns for part in ("metadata", "value")}
    assert spark.conf.get(build.INFER_LAYOUT, None) is None
    assert build.read(spark, layout, "raw").count() == 1


def test_readers_of_documents_hold_few_at_once(spark, work_dir):
    # 400 made-up documents of 38 kB that don't compress.
    noise = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(600)), lambda i: F.sha2(F.concat_ws("-", "id", i), 256)), "")
    documents = spark.range(0, 400, 1, 1).select("id", F.parse_json(F.concat(F.lit('"'), noise, F.lit('"'))).alias("doc"))
    before = spark.conf.get(build.READ_AT_ONCE)
    build.write(documents, f"{work_dir}/documents")
    (file,) = glob.glob(f"{work_dir}/documents/*.parquet")
    stored = pq.ParquetFile(file).metadata
    assert stored.num_rows == 400
    assert max(stored.row_group(i).num_rows for i in range(stored.num_row_groups)) <= 200
    assert spark.conf.get(build.READ_AT_ONCE) == before
