"""Reading one large CSV file in parallel, whatever its quoted values hold.

A line break ends a record only outside quotes, and whether a byte lies in quotes depends on all quotes before it. So the file
is read twice, in blocks of bytes:

1. Each block counts its quotes, and the records that end in it both for a start inside and outside quotes.
2. A running sum over the blocks tells how each one really starts, and the number of its first record.
3. Each block reads the records that begin in it, the last one to its end even where that lies in a later block.

Dialect: fields separated by commas, quoted where needed with double quotes, which are doubled inside; records end with LF
or CRLF. Blank lines are no records. A byte-order mark is skipped.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import NativeFile
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeferry.functions.csv_text import CHUNK_BYTES, csv_reader
from lakeferry.sources.files import open_store

BLOCK = 1 << 25  # bytes
STEP = 1 << 20  # bytes read at a time behind a block, to end its last record
QUOTE, LINE, RETURN = b'"\n\r'


def record_ends(data: bytes, inside: bool, before: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The places of line breaks outside quotes, and which of them end a record that is no blank line.

    ``inside`` says whether the data starts in quotes; ``before`` are the two bytes in front of it.
    """
    found = np.frombuffer(before + data, np.uint8)
    quotes = np.cumsum(found[2:] == QUOTE, dtype=np.uint8) + np.uint8(inside)  # only odd or even counts, also past 255
    places = np.flatnonzero((found[2:] == LINE) & (quotes % 2 == 0))
    blank = (found[places + 1] == LINE) | ((found[places + 1] == RETURN) & (found[places] == LINE))
    return places, ~blank


def bytes_before(file: NativeFile, start: int) -> bytes:
    """The two bytes before a place; the file's start follows a line break, as it were."""
    return (b"\n\n" + (file.read_at(min(start, 2), max(0, start - 2)) if start else b""))[-2:]


def owned_text(file: NativeFile, start: int, size: int, inside: bool) -> tuple[int, str]:
    """How many records end in the block before the first one that begins in it, and the text of those that begin in it."""
    data, before = file.read_at(size, start), bytes_before(file, start)
    places, full = record_ends(data, inside, before)
    skipped = 0
    if start == 0 or (before[1] == LINE and not inside):
        begin = 0
    elif len(places):
        begin, skipped = int(places[0]) + 1, int(full[0])
    else:
        return 0, ""
    if begin >= len(data):
        return 0, ""
    parts = [data[begin:]]
    inside = (inside + data.count(b'"')) % 2 == 1
    at, last = start + len(data), data[-1]
    while inside or last != LINE:
        more = file.read_at(STEP, at)
        if not more:
            break
        places, _ = record_ends(more, inside, b"  ")
        parts.append(more[: int(places[0]) + 1] if len(places) else more)
        if len(places):
            break
        inside, at, last = (inside + more.count(b'"')) % 2 == 1, at + len(more), b" "[0]
    return skipped, b"".join(parts).decode()


def read_large_csv(spark: SparkSession, path: str, block_size: int = BLOCK) -> tuple[list[str], DataFrame]:
    """The header of a CSV file, and its data records: ``record``, numbered from 1, and ``values``, with empty ones null.

    No task holds more of the file than one block and one record. An empty file has no header and no records.
    """
    store, inner = open_store(path)
    size = store.get_file_info(inner).size
    blocks = -(-size // block_size)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, inner = open_store(path)
        with store.open_input_file(inner) as file:
            for batch in batches:
                for block in batch["block"]:
                    data, before = file.read_at(block_size, block * block_size), bytes_before(file, block * block_size)
                    outside, inside = (int(record_ends(data, start, before)[1].sum()) for start in (False, True))
                    yield pd.DataFrame({"block": [block], "quotes": data.count(b'"'), "outside": outside, "inside": inside})

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, inner = open_store(path)
        with store.open_input_file(inner) as file:
            for batch in batches:
                for row in batch.itertuples():
                    skipped, text = owned_text(file, row.block * block_size, block_size, row.starts_inside)
                    first, held, size = row.records + skipped, [], 0
                    for number, record in enumerate(filter(None, csv_reader(text.removeprefix("\ufeff") if row.block == 0 else text)), first):
                        held.append((number, [value or None for value in record]))
                        size += sum(map(len, record))
                        if len(held) == 10_000 or size >= CHUNK_BYTES:
                            yield pd.DataFrame(held, columns=["record", "values"])
                            held, size = [], 0
                    yield pd.DataFrame(held, columns=["record", "values"])

    scanned = spark.range(0, blocks, 1, max(1, blocks)).withColumnRenamed("id", "block").mapInPandas(
        scan, "block long, quotes long, outside long, inside long")
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)  # one small row per block
    started = scanned.withColumn("starts_inside", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 1)
    counted = started.withColumn("ends", F.when(F.col("starts_inside"), F.col("inside")).otherwise(F.col("outside")))
    placed = counted.select("block", "starts_inside", F.coalesce(F.sum("ends").over(earlier), F.lit(0)).alias("records"))
    records = placed.repartition(max(1, blocks)).mapInPandas(read, "record long, values array<string>")
    return header(path), records.where("record > 0")


def header(path: str) -> list[str]:
    """The first record of a CSV file."""
    store, inner = open_store(path)
    with store.open_input_stream(inner) as file:
        text, decoder = "", codecs.getincrementaldecoder("utf-8")()
        while True:
            more = file.read(STEP)
            text += decoder.decode(more, final=not more)
            start = text.removeprefix("\ufeff").lstrip("\r\n")
            if not more or record_ends(start.encode(), False, b"  ")[0].size:
                return next(filter(None, csv_reader(start)), [])
