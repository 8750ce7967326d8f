"""One CSV file written by many tasks, and the figures that prove it complete.

Systems that take uploads want a single file, while Spark writes a folder of parts. Here the
parts are written in order by many tasks and then joined under one byte order mark and one
header. A storage that can join files (HDFS) does so without moving their bytes; elsewhere
they are copied as a stream.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.sources.csv import BOM

_CRC_POLYNOMIAL = 0xEDB88320  # CRC-32 as in ZIP, lowest power in the highest bit


def _field(value: Column) -> Column:
    """A CSV field: quoted only for a comma, quote or line break; "" is an empty text, nothing a null."""
    text = value.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when((text == "") | text.rlike('[,"\r\n]'), quoted).otherwise(text), F.lit(""))


def write_csv_file(df: DataFrame, path: str, columns: Mapping[str, str], order_by: Sequence[str]) -> None:
    """Write ``df`` as the single file ``path``, in ``order_by`` order, in place of an earlier one.

    ``columns`` maps column names to headers. Readers see the earlier file until the new one is
    whole; a stopped run leaves only its own parts behind, beside ``path``.
    """
    spark = df.sparkSession
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    hadoop = jvm.org.apache.hadoop.fs
    target = hadoop.Path(path)
    files = target.getFileSystem(conf)
    work = hadoop.Path(target.getParent(), f"_{target.getName()}-{uuid.uuid4().hex}")

    line = F.concat_ws(",", *[_field(F.col(c)) for c in columns])
    (df.repartitionByRange(*order_by).sortWithinPartitions(*order_by).select(line.alias("line"))
     .write.option("lineSep", "\n").text(hadoop.Path(work, "parts").toString()))
    parts = sorted((s.getPath() for s in files.listStatus(hadoop.Path(work, "parts"))
                    if s.getPath().getName().startswith("part-") and s.getLen() > 0), key=lambda part: part.getName())

    whole = hadoop.Path(work, "whole")
    header = spark.range(1).select(F.concat_ws(",", *[_field(F.lit(h)) for h in columns.values()])).first()[0]
    out = files.create(whole)
    out.write(bytearray(f"{BOM}{header}\n".encode()))
    can_join = files.hasPathCapability(whole, "fs.capability.paths.concat")
    if not can_join:
        for part in parts:
            source = files.open(part)
            jvm.org.apache.hadoop.io.IOUtils.copyBytes(source, out, conf, False)
            source.close()
    out.close()
    if can_join and parts:
        sources = spark.sparkContext._gateway.new_array(hadoop.Path, len(parts))
        for n, part in enumerate(parts):
            sources[n] = part
        files.concat(whole, sources)

    replace = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    replace[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(files.getUri(), conf).rename(files.makeQualified(whole), files.makeQualified(target), replace)
    files.delete(work, True)


# --------------------------------------------------------------------------- manifest

def _times(a: int, b: int) -> int:
    """Product of two CRC remainders."""
    product = 0
    for power in range(31, -1, -1):
        if a >> power & 1:
            product ^= b
        b = b >> 1 ^ (_CRC_POLYNOMIAL if b & 1 else 0)
    return product


def joined_crc32(first: int, second: int, second_length: int) -> int:
    """CRC-32 of two byte strings in a row, from the CRC-32 of each."""
    shift, square = 1 << 31, 1 << 23  # 1, and the eighth power of x: one byte
    while second_length:
        if second_length & 1:
            shift = _times(shift, square)
        square = _times(square, square)
        second_length >>= 1
    return _times(first, shift) ^ second


def csv_file_figures(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Records without the header, bytes and CRC-32 of a file that :func:`write_csv_file` wrote.

    The file is read back in pieces, and one row per piece is put together here. An error is
    raised when the pieces do not add up to the file's size.
    """
    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Bytes, CRC-32 and line ends of each piece of a file, the latter apart for even and odd numbers of quotes before."""
        pieces: dict[int, list[int]] = {}
        for batch in batches:
            starts = batch.column("start").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(starts)) + 1), len(starts)]
            for begin, end in zip(cuts, cuts[1:]):
                if begin == end:
                    continue
                start = int(starts[begin])
                # Spark's reader leaves out the byte order mark at the start of a file.
                piece = pieces.setdefault(start, [3, zlib.crc32(BOM.encode()), 0, 0, 0] if start == 0 else [0, 0, 0, 0, 0])
                data = b"\n".join(batch.column("line").slice(begin, end - begin).to_pylist()) + b"\n"
                symbols = np.frombuffer(data, np.uint8)
                open_quote = (np.cumsum(symbols == ord('"'), dtype=np.uint8) + piece[4]) % 2
                odd = int(open_quote[symbols == ord("\n")].sum())
                lines = int((symbols == ord("\n")).sum())
                pieces[start] = [piece[0] + len(data), zlib.crc32(data, piece[1]), piece[2] + lines - odd, piece[3] + odd, int(open_quote[-1])]
        yield pa.RecordBatch.from_pydict({"start": pa.array(list(pieces), pa.int64()), **{
            name: pa.array([piece[n] for piece in pieces.values()], pa.int64())
            for n, name in enumerate(("bytes", "crc32", "closed", "open", "quotes"))}})

    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").cast("binary").alias("line"), F.col("_metadata.file_block_start").alias("start"))
    pieces = lines.mapInArrow(sum_up, "start long, bytes long, crc32 long, closed long, open long, quotes long").collect()
    records = size = crc = quotes = 0
    for piece in sorted(pieces, key=lambda p: p.start):
        records += piece.open if quotes else piece.closed
        crc = joined_crc32(crc, piece.crc32, piece.bytes)
        size += piece.bytes
        quotes ^= piece.quotes
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    stored = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(file).getLen()
    if stored != size:
        raise ValueError(f"{path} has {stored} bytes, of which {size} could be read")
    return records - 1, size, crc
