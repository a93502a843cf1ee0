"""Files of large rows are written in small pages, so that writing them takes little memory."""

from __future__ import annotations

import glob

import numpy as np

from labprep.streaming.store import write_batch


def test_a_page_holds_few_large_rows(spark, tmp_path):
    noise = np.random.default_rng(0)
    rows = [(i, bytearray(noise.bytes(1_500_000))) for i in range(12)]  # made-up image bytes
    write_batch(spark.createDataFrame(rows, "id int, pixels binary").coalesce(1), str(tmp_path), 0)
    jvm, (file,) = spark.sparkContext._jvm, glob.glob(f"{tmp_path}/batch_id=0/*.parquet")
    source = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(
        jvm.org.apache.hadoop.fs.Path(file), spark.sparkContext._jsc.hadoopConfiguration())
    reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(source)
    try:
        pixels = reader.getFooter().getBlocks().get(0).getColumns().get(1)
        assert reader.readOffsetIndex(pixels).getPageCount() >= 6
    finally:
        reader.close()
