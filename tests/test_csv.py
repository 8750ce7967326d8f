"""CSV export with a byte order mark and the text round trip."""

import glob
import math
import os
import random
import zlib

import pytest

from tests.support import data_dir
from vitrina import jobs
from vitrina.sources.csv_file import csv_file_figures, joined_crc32, write_csv_file


def csv_bytes(header, rows):
    def field(value):
        if value is None:
            return ""
        text = str(value)
        return '"' + text.replace('"', '""') + '"' if text == "" or set(text) & set(',"\r\n') else text
    return ("\ufeff" + "".join(",".join(map(field, row)) + "\n" for row in [header, *rows])).encode()


def test_joined_checksums():
    draw = random.Random(5)
    for sizes in [(0, 0), (0, 5), (7, 0), (1, 1), (300, 70_000)]:
        a, b = (draw.randbytes(size) for size in sizes)
        assert joined_crc32(zlib.crc32(a), zlib.crc32(b), len(b)) == zlib.crc32(a + b)


def test_one_file_from_many_tasks(spark, scratch):
    draw = random.Random(11)
    texts = ["", None, "plain", " spaces ", 'a "quote"', "x,y", "line\nbreak", "cr\rhere", '"\n"\n', "ñandú €"]
    rows = [(n, draw.choice(texts), draw.choice(texts)) for n in range(3000)]
    path = os.path.join(scratch, "out.csv")
    shuffled = spark.createDataFrame(draw.sample(rows, len(rows)), "n long, a string, b string").repartition(7)
    # Small pieces, so that quoted line breaks fall on their borders.
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        for wanted in (rows, rows[:0], rows[5:900]):  # each takes the place of the one before
            kept = {r[0] for r in wanted}
            write_csv_file(shuffled.where(shuffled.n.isin(list(kept))) if kept else shuffled.limit(0), path, {"a": "A, a", "b": "B"}, ["n"])
            with open(path, "rb") as file:
                found = file.read()
            assert found == csv_bytes(["A, a", "B"], [r[1:] for r in wanted])
            assert csv_file_figures(spark, path) == (len(wanted), len(found), zlib.crc32(found))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [name for name in os.listdir(scratch) if not name.startswith(".")] == ["out.csv"]


def test_exported_catalog_comes_back_unchanged(spark, scratch):
    source = data_dir("odd")
    manifest = {r.archivo: r.filas for r in jobs.export_erp_files(spark, source, scratch).collect()}
    catalog = spark.read.parquet(os.path.join(source, "product_catalog.parquet")).orderBy("product_id").collect()
    assert manifest["productos.csv"] == len(catalog)
    back = jobs.import_catalog_files(spark, os.path.join(scratch, "productos.csv"), "catalog_of_the_export").orderBy("product_id").collect()
    assert [tuple(r)[1:] for r in back] == [tuple(r)[1:] for r in catalog]
