"""Flat token files, and token counts found again by their separators.

A flat token file is one run of 16-bit token ids, every document closed by an end-of-document id;
nothing says where a document begins. ``count_tokens`` reads such files in blocks: each task looks
for the separators of its block, and a prefix scan over the blocks of a file gives the documents that
cross a block's edge their full length.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.llm import tokenizer
from lakeferry.llm.storage import stored
from lakeferry.session import fresh_dir
from lakeferry.sources.files import open_store

WIDTH = 2  # bytes of a token id


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Write every text to flat token files, one per task, and return where each went.

    The result has ``doc_id``, ``file``, ``ordinal`` (place among the file's documents, from 0) and
    ``size`` (bytes of the file, on its last document only). A null text is an empty document. A task
    that runs again writes a new file, and only files of finished tasks are listed.
    """
    folder = fresh_dir(docs.sparkSession, "tokens")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = tokenizer.load(tokenizer_path)
        store, path = open_store(folder)
        store.create_dir(path, recursive=True)
        name, ordinal, size, last = f"{uuid.uuid4().hex}.bin", 0, 0, None
        with store.open_output_stream(f"{path}/{name}") as out:
            for batch in batches:
                if last is not None:
                    yield last
                for text in batch["text"]:
                    ids = np.array([*encoding.encode_ordinary(text or ""), end_id], f"<u{WIDTH}")
                    size += out.write(ids.tobytes())
                last = pd.DataFrame({"doc_id": batch["doc_id"], "file": f"{folder}/{name}",
                                     "ordinal": range(ordinal, ordinal + len(batch)), "size": None})
                ordinal += len(batch)
        if last is not None:
            yield last.assign(size=[None] * (len(last) - 1) + [size])

    placed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        write, "doc_id long, file string, ordinal long, size long")
    return stored(placed, "token-places")


def count_tokens(files: DataFrame, end_id: int, block: int = 1 << 22) -> DataFrame:
    """The documents of flat token files: ``file``, ``ordinal``, ``start`` and ``n_tokens``.

    ``files`` has ``file`` and ``size`` in bytes. The separator is not counted. Tokens after the last
    separator of a file are no document. ``block`` is the number of tokens that a task reads at once.
    """
    step = block * WIDTH

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, begin in zip(batch["file"], batch["begin"], strict=True):
                store, path = open_store(file)
                with store.open_input_file(path) as stream:
                    ids = np.frombuffer(stream.read_at(step, begin), f"<u{WIDTH}")
                ends = np.flatnonzero(ids == end_id) + begin // WIDTH
                yield pd.DataFrame({"file": [file], "begin": [begin], "ends": [ends]})

    begins = F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(step).cast("long")))
    blocks = files.where("size > 0").select("file", begins.alias("begin"))
    blocks = blocks.repartition("file", "begin").mapInPandas(search, "file string, begin long, ends array<long>")
    earlier = Window.partitionBy("file").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    scanned = blocks.select(
        "file", "ends",
        F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)).alias("documents"),
        F.coalesce(F.max(F.array_max("ends")).over(earlier), F.lit(-1)).alias("last_end"))
    starts = F.transform(F.concat(F.array("last_end"), "ends"), lambda end: end + 1)
    return (scanned.select("file", "documents", F.posexplode(F.arrays_zip(starts.alias("start"), "ends")))
            .where("col.ends is not null")
            .select("file", (F.col("documents") + F.col("pos")).alias("ordinal"), "col.start",
                    (F.col("col.ends") - F.col("col.start")).alias("n_tokens")))
