"""Read and write web archive files through Spark, so any Hadoop-compatible file system is supported."""

import io
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import collect_list, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallywise.errors import DataCheckError
from tallywise.plans.staging import materialise, setting
from tallywise.sources.files import change_suffix

GZIP_MAGIC = b"\x1f\x8b"
BATCH_BYTES = 8 << 20
GZIP_LEVEL = 1
MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"


def read_archives(
    spark: SparkSession,
    path: str,
    parse: Callable[[str, BinaryIO], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Read records from each plain or gzipped file under `path` using `parse(file_path, stream)`.

    A task loads one file's raw bytes into memory and decompresses it record by record. Spark rejects files over 2 GB.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                stream = _open_decompressed(content.as_buffer())
                for records in _batch_by_size(
                    parse(file_path, stream),
                    lambda record: len(record.get("payload") or b"") + 512,
                ):
                    yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return _read_binary_files(spark, path).mapInArrow(parse_partition, schema)


def write_archives(
    df: DataFrame,
    output_dir: str,
    suffix: str,
    serialise: Callable[[Iterator[dict]], Iterable[bytes]],
) -> None:
    """Write one file per partition to a new directory, with one gzip member per record from `serialise(rows)`."""

    def serialise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"value": [line]})
            for line in _to_gzip_lines(serialise(_rows(batches)))
        )

    _write_lines(df.mapInArrow(serialise_partition, "value binary"), output_dir, suffix)


def rewrite_archives(
    source_path: str,
    annotations: DataFrame,
    output_dir: str,
    suffix: str,
    serialise: Callable[[Iterator[tuple[str, BinaryIO, list[Row]]]], Iterable[bytes]],
) -> None:
    """Rewrite the archives under `source_path` in the same output format as `write_archives`.

    `serialise` receives each file's path, decompressed stream and matching `annotations` rows. Annotations are
    joined on `file` and co-partitioned with the file scan, so no archive is shuffled and nothing is broadcast.
    RDDs are zipped because the DataFrame API cannot pair a file scan's partitions with those of another table.
    """
    spark = annotations.sparkSession
    # Pin this setting: its default depends on the core count, so losing an executor could make the two scans differ.
    min_partitions = spark.conf.get(MIN_PARTITIONS_CONF, None) or str(
        spark.sparkContext.defaultParallelism
    )
    with setting(spark, MIN_PARTITIONS_CONF, min_partitions):
        files = _read_binary_files(spark, source_path)
        contents_rdd = files.rdd.map(tuple)
        num_partitions = contents_rdd.getNumPartitions()
        file_positions = materialise(
            files.selectExpr(
                "path AS file",
                "spark_partition_id() AS task",
                "monotonically_increasing_id() AS place",
            )
        )
    if not num_partitions:
        return _write_lines(files.selectExpr("content AS value"), output_dir, suffix)
    by_file = annotations.groupBy("file").agg(
        collect_list(struct(*annotations.drop("file").columns)).alias("notes")
    )
    aligned = file_positions.join(
        by_file.hint("merge"), "file", "left"
    ).repartitionById(num_partitions, "task")

    def open_files(pairs: Iterable[tuple]) -> Iterator[tuple[str, BinaryIO, list[Row]]]:
        for (file_path, content), (annotated_path, rows) in pairs:
            if file_path != annotated_path:
                raise DataCheckError(
                    f"The notes on {annotated_path} reached the reader of {file_path}."
                )
            yield file_path, _open_decompressed(content), rows or []

    pairs = contents_rdd.zip(
        aligned.sortWithinPartitions("place").select("file", "notes").rdd.map(tuple)
    )
    lines = pairs.mapPartitions(
        lambda partition: zip(_to_gzip_lines(serialise(open_files(partition))))
    )
    return _write_lines(
        spark.createDataFrame(lines, "value binary", verifySchema=False),
        output_dir,
        suffix,
    )


def _read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
        .select("path", "content")
    )


def _open_decompressed(content: bytes | pa.Buffer) -> BinaryIO:
    data = memoryview(content)
    return io.BufferedReader(
        (
            _MultiMemberGzipReader(data)
            if bytes(data[:2]) == GZIP_MAGIC
            else io.BytesIO(data)
        ),
        1 << 16,
    )


def _to_gzip_lines(records: Iterable[bytes]) -> Iterator[bytes]:
    """Yield chunks of concatenated gzip members, omitting the final zero byte that `_write_lines` restores."""
    for members in _batch_by_size(
        (zlib.compress(record, GZIP_LEVEL, 31) for record in records), len
    ):
        if members[-1][-1]:
            members.append(zlib.compress(b"", GZIP_LEVEL, 31))
        yield b"".join(members)[:-1]


def _write_lines(lines: DataFrame, output_dir: str, suffix: str) -> None:
    """Write gzip chunks with Spark's text writer, whose commit protocol prevents duplicates on task retries.

    The line separator supplies each chunk's final zero byte.
    """
    lines.selectExpr("string(value)").write.text(output_dir, "none", lineSep="\0")
    change_suffix(lines.sparkSession, output_dir, ".txt", suffix)


class _MultiMemberGzipReader(io.RawIOBase):
    """Decompress concatenated gzip members. `gzip.GzipFile` is slow at parsing the headers of many small members."""

    def __init__(self, data: memoryview):
        self.data = data
        self.member = None
        self.unpacked = 0

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self.unpacked

    def readinto(self, buffer: memoryview) -> int:
        output = b""
        while not output and (self.member or self.data):
            decompressor = self.member or zlib.decompressobj(31)
            chunk = self.data[:8192]
            output = decompressor.decompress(chunk, len(buffer))
            if not (output or chunk):
                raise EOFError("the file ends inside a gzip member")
            self.data = self.data[
                len(chunk)
                - len(
                    decompressor.unused_data
                    if decompressor.eof
                    else decompressor.unconsumed_tail
                ) :
            ]
            self.member = None if decompressor.eof else decompressor
        buffer[: len(output)] = output
        self.unpacked += len(output)
        return len(output)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for chunk in (
        batch[start : start + 256]
        for batch in batches
        for start in range(0, len(batch), 256)
    ):
        columns = (
            c.to_pylist() if pa.types.is_primitive(c.type) else c.to_numpy(False)
            for c in chunk.columns
        )
        yield from map(dict, map(partial(zip, chunk.schema.names), zip(*columns)))


def _batch_by_size[Item](
    items: Iterable[Item], size_of: Callable[[Item], int]
) -> Iterator[list[Item]]:
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += size_of(item)
        if size >= BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
