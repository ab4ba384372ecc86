"""SentencePiece encoding and decoding of whole texts.

No piece of the model holds a white-space marker after another character, so a text can be cut
before each run of markers. Each distinct chunk is encoded and decoded once for a task, and its ids
are joined back by position.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.llm.chunks import ChunkTable
from logscope.llm.texts import narrow, slices
from logscope.sources.tables import table_path

MARK = "▁"
MODEL = "piece_bpe_32k.model"


class PieceEncoder:
    """Ids and decoded texts, from the model file's content."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        if any(MARK in p.lstrip(MARK) for p in pieces):
            raise ValueError("the model has pieces that cross white space")
        if self.model.decode(self.model.encode("  a  b ")) != "  a  b ":
            raise ValueError("the model changes white space")
        self.mark = self.model.piece_to_id(MARK)
        self.cut = re.compile("(?<=[^ ]) ")
        self.table = ChunkTable(self._encode)

    def _encode(self, chunks: list[str]) -> list[tuple[bytes, str]]:
        """The encoder puts a marker before each chunk, in place of the space that was cut out."""
        ids = [x or [self.mark] for x in self.model.encode(chunks, num_threads=1)] if chunks else []
        texts = self.model.decode(ids, num_threads=1) if ids else []
        return [(np.array(x, np.int32).tobytes(), t) for x, t in zip(ids, texts, strict=True)]

    def texts(self, texts: list[str]) -> tuple[list[bytes], list[str]]:
        """Each text's ids as 32-bit integers, and the text that they decode to."""
        split = []
        for t in texts:
            t = t.replace(MARK, " ")
            split.append([] if not t else self.cut.split(t) if "  " in t or t[0] == " " else t.split(" "))
        values = self.table.values(split)
        return [b"".join([v[0] for v in x]) for x in values], [" ".join([v[1] for v in x]) for x in values]


def encode(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id``, ``ids`` (array of int) and ``decoded``, as the sentencepiece library gives them.

    ``model`` is the path of the model file. No begin or end ids are added. A null or empty text has
    no ids and decodes to the empty text. Repeated rows and null ids stay as they are. Further
    columns are ignored.
    """
    with open(model, "rb") as file:
        content = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(content)
        for batch in batches:
            for part in slices(batch):
                ids, decoded = encoder.texts(part["text"].to_pylist())
                offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])]).astype(np.int32)
                yield pa.record_batch({"doc_id": part["doc_id"], "ids": pa.ListArray.from_arrays(
                    offsets, np.frombuffer(b"".join(ids), np.int32)), "decoded": pa.array(decoded, pa.string())})

    return narrow(docs).select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of ids of each document, with digests of the ids and of the text decoded from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    coded = encode(spark.read.parquet(table_path(data_dir, "documents")), model)
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))
