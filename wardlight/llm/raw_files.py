"""Stream raw bytes from files of any size into Spark tasks and decompress gzip members there."""

import zlib
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from wardlight.sources import files

GZIP_WBITS = 16 + zlib.MAX_WBITS

_GZIP_MAGIC = b"\x1f\x8b\x08"

# Input bytes per decompression step, which bounds the size of each step's output.
_DECOMPRESS_STEP_BYTES = 1 << 14

# Up to this size, a member's content is buffered until its checksum has been verified.
_MAX_BUFFERED_BYTES = 16 << 20


def read_raw_chunks(
    spark: SparkSession, path: str, suffix: str, separator: str
) -> DataFrame:
    """Read the raw bytes of files under ``path`` ending in ``suffix`` as rows of ``file``, ``file_size`` and ``chunk``.

    Every chunk ends with ``separator``, even the last chunk of a file that does not. Hadoop's pass-through codec
    prevents a file from being decompressed or split, so its chunks arrive in order and in a single task.
    """
    reader = spark.read.option(
        "io.compression.codecs", "org.apache.hadoop.io.compress.PassthroughCodec"
    )
    # The Hadoop client bundled with Spark reads this config key with a shaded prefix.
    for prefix in ("", "org.apache.hadoop.shaded."):
        reader = reader.option(f"{prefix}io.compress.passthrough.extension", suffix)
    reader = reader.options(pathGlobFilter=f"*{suffix}", recursiveFileLookup=True)
    text = reader.text(files.escape_glob(path), lineSep=separator)
    chunk = concat(col("value").cast("binary"), lit(separator.encode()))
    return text.select(
        col("_metadata.file_path").alias("file"),
        "_metadata.file_size",
        chunk.alias("chunk"),
    )


def truncate_chunks(size: int, chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Truncate a file's chunks to ``size`` bytes in total, dropping any separator appended to the last chunk."""
    for chunk in chunks:
        yield chunk[:size]
        size -= len(chunk)


def decompress_gzip_members(chunks: Iterable[bytes]) -> Iterator[bytes | str]:
    """Yield the content of concatenated gzip members, and an error string for each truncated or corrupt one."""
    decompressor = None
    buffer = bytearray()
    pending = b""
    resyncing = False
    for segment in (
        chunk[offset : offset + _DECOMPRESS_STEP_BYTES]
        for chunk in chunks
        for offset in range(0, len(chunk), _DECOMPRESS_STEP_BYTES)
    ):
        pending += segment
        while pending:
            if resyncing:
                if (start := pending.find(_GZIP_MAGIC)) < 0:
                    pending = pending[1 - len(_GZIP_MAGIC) :]
                    break
                pending, resyncing = pending[start:], False
            decompressor = decompressor or zlib.decompressobj(GZIP_WBITS)
            try:
                buffer += decompressor.decompress(pending)
            except zlib.error as error:
                yield f"a gzip member is broken: {error}"
                decompressor, buffer, pending, resyncing = (
                    None,
                    bytearray(),
                    pending[1:],
                    True,
                )
                continue
            pending = decompressor.unused_data
            decompressor = None if decompressor.eof else decompressor
            if decompressor is None or len(buffer) > _MAX_BUFFERED_BYTES:
                yield bytes(buffer)
                buffer.clear()
    if decompressor:
        yield bytes(buffer)
        yield "the file ends inside a gzip member"


def split_after(separator: bytes, chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Rechunk a byte stream so that it is split after every ``separator`` and nowhere else."""
    buffer = bytearray()
    for chunk in chunks:
        search_start = max(0, len(buffer) - len(separator))
        buffer += chunk
        if buffer.find(separator, search_start) >= 0:
            *parts, remainder = bytes(buffer).split(separator)
            yield from (part + separator for part in parts)
            buffer = bytearray(remainder)
    if buffer:
        yield bytes(buffer)
