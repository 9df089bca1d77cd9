"""Token ids as Parquet files for training readers.

Documents are stored in ascending order of their id, one row each, with their
ids as a list column. The vocabulary fits a dictionary page, so an id takes as
many bits as the vocabulary needs; document ids are delta-encoded. Row groups
have a set size and pages are indexed, so a reader can fetch a range of
documents, or only the token counts, without reading the rest.
"""

from __future__ import annotations

import json
import os
import sys
import zlib
from array import array
from pathlib import Path
from types import ModuleType
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from strata.llm.storage import prepare
from strata.session import ship_with_tasks, work_path
from strata.sources.files import read_table

#: Words whose ids a Python worker remembers.
CACHED_WORDS = 1_000_000
#: Marks at the end of a word that are encoded apart from it.
MARKS = b".,;:!?|*#$%&"


#: The characters that stand for the bytes 0 to 255 in byte-level vocabularies: printable ones for themselves.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
OTHERS = sorted(set(range(256)) - PRINTABLE)
BYTE_CHARACTERS = {b: b if b in PRINTABLE else 256 + OTHERS.index(b) for b in range(256)}


#: How text is split for which the ids of words can be put together: single digits, and runs of letters or of marks.
WORD_PIECES = r"[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def _joined(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Lists of 32-bit ids put in a row, and the offsets between them."""
    sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
    return np.frombuffer(b"".join(parts), "<i4"), np.append(0, np.cumsum(sizes))


def joins_words(definition: dict) -> bool:
    """Whether a text's ids are those of its lower-case words in a row: case and white space must not matter."""
    normal = [n["type"] for n in (definition.get("normalizer") or {}).get("normalizers", [])]
    pieces = (definition.get("pre_tokenizer") or {}).get("pretokenizers", [])
    split = pieces[0].get("pattern", {}).get("Regex", "") if pieces else ""
    byte_level = [p for p in pieces[1:] if p["type"] == "ByteLevel" and not p["add_prefix_space"] and not p["use_regex"]]
    plain = all(not t["normalized"] and not t["lstrip"] and not t["rstrip"] for t in definition["added_tokens"])
    return normal == ["NFC", "Replace", "Lowercase"] and split.endswith(WORD_PIECES) and len(byte_level) == len(pieces) - 1 == 1 and plain


class WordEncoder:
    """Token ids of texts as little-endian 32-bit integers.

    Where a tokenizer ignores case and drops white space, no piece crosses a
    space: a text's ids are those of its words in a row, and a word is encoded
    once. Nor does a piece join letters and the marks that end their word. Words
    of lower-case letters go straight to the vocabulary; all others take the
    tokenizer's full way, as do texts with special tokens in any case, and all
    texts of tokenizers of another kind.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        settings = json.loads(definition)
        self.by_words = joins_words(settings)
        self.special = [t["content"].lower() for t in settings["added_tokens"]]
        self.known: dict[bytes, bytes] = {b"": b""}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the n + 1 offsets between them; NULL is empty."""
        texts = texts.fill_null("")
        lower = pc.ascii_lower(texts)
        if not self.by_words or any(pc.any(pc.match_substring(lower, token)).as_py() for token in self.special):
            return _joined([self._in_full(text) for text in texts.to_pylist()])
        words = pc.ascii_split_whitespace(lower)
        coded = words.flatten().dictionary_encode()
        different = coded.dictionary.cast(pa.binary()).to_pylist()
        self._learn({word for word in different if word not in self.known})
        ids, bounds = _joined([self.known[word] for word in different])
        placed = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids)).take(coded.indices)
        ends = placed.offsets.to_numpy()
        return placed.flatten().to_numpy(), ends[words.offsets.to_numpy() - words.offsets[0].as_py()].astype(np.int64)

    def forget(self) -> None:
        """Start anew when the remembered words are too many."""
        if len(self.known) > CACHED_WORDS:
            self.known = {b"": b""}

    def _in_full(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _learn(self, words: set[bytes]) -> None:
        known, tokenize = self.known, self.tokenizer.model.tokenize
        for word in words:
            if word.isalpha():
                known[word] = array("I", [t.id for t in tokenize(word.decode())]).tobytes()
                continue
            stem = word.rstrip(MARKS)
            letters = stem.decode()
            end = word[len(stem) :]
            # Lower-casing can leave a combining mark at the end, which belongs to the marks behind it.
            if end and not letters.lower()[-1:].isalnum():
                stem, letters, end = word, word.decode(), b""
            ids = known.get(stem)
            if ids is None:
                if stem.isalpha():
                    ids = array("I", [t.id for t in tokenize(letters)]).tobytes()
                elif letters.isalpha() and letters.lower() == letters and is_normalized("NFC", letters):
                    ids = array("I", [t.id for t in tokenize(stem.decode("latin-1").translate(BYTE_CHARACTERS))]).tobytes()
                else:
                    ids = self._in_full(letters)
                known[stem] = ids
            if end:
                if end not in known:
                    known[end] = self._in_full(end.decode())
                known[word] = ids + known[end]


def worker_encoder(definition: str) -> WordEncoder:
    """This Python worker's encoder, with the words that earlier tasks taught it.

    Functions come to a worker with globals of their own, so that the encoder is
    kept among the worker's modules.
    """
    name = f"word encoder {zlib.crc32(definition.encode())}"
    if name not in sys.modules:
        sys.modules[name] = ModuleType(name)
        sys.modules[name].encoder = WordEncoder(definition)
    return sys.modules[name].encoder


def _encoded(batches, definition: str, end_id: int):
    """Rows (id, part, before, n_tokens, ids); ``before`` counts the ids of earlier rows of the same part."""
    encoder, part, before = worker_encoder(definition), TaskContext.get().partitionId(), 0
    for batch in batches:
        encoder.forget()
        found, bounds = encoder.encode(batch.column(1))
        found, ends = np.insert(found, bounds[1:], end_id), bounds[1:] + np.arange(1, len(bounds))
        counts = np.diff(ends, prepend=0)
        ids = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(found))
        yield pa.record_batch(
            {
                "doc_id": batch.column(0),
                "part": pa.array(np.full(len(counts), part, np.int32)),
                "before": before + ends - counts,
                "n_tokens": counts,
                "ids": ids,
            }
        )
        before += int(ends[-1]) if len(ends) else 0


def write_tokens(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", row_group_bytes: int = 32 << 20
) -> None:
    """Encode every text, add ``end_id`` and write the ids in ascending order of the document id.

    NULL and empty texts give the end id alone; NULL document ids come first.
    ``tokenizer_file`` is a definition of the tokenizers library; it travels with
    the tasks, so executors need no file.
    """
    ship_with_tasks(sys.modules[__name__])
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    encoded = ordered.mapInArrow(
        lambda batches: _encoded(batches, definition, end_id), "doc_id bigint, part int, before bigint, n_tokens bigint, ids array<int>"
    )
    encoded.write.options(
        **{
            "compression": "zstd",
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.block.size": str(row_group_bytes),
            "parquet.enable.dictionary": "true",
            "parquet.enable.dictionary#doc_id": "false",
            "parquet.enable.dictionary#before": "false",
        }
    ).parquet(path)


def read_tokens(spark: SparkSession, path: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """The stored documents, or those with ids from ``first`` to ``last``: doc_id, start, n_tokens, ids.

    ``start`` counts the ids of all documents before. Columns that a query does
    not use are not read, and row groups and pages outside the range are skipped.
    """
    rows = spark.read.parquet(path)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("size"))  # one row for each file
    earlier = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(earlier, F.lit(0)).alias("base"))
    if first is not None:
        rows = rows.where(F.col("doc_id") >= first)
    if last is not None:
        rows = rows.where(F.col("doc_id") <= last)
    # One row for each file: small enough for every executor, and the ids stay where they are.
    return rows.join(F.broadcast(parts), "part").select("doc_id", (F.col("base") + F.col("before")).alias("start"), "n_tokens", "ids")


@F.arrow_udf(T.LongType())
def ids_checksum(ids: pa.Array) -> pa.Array:
    """CRC-32 of each list of ids as little-endian 32-bit integers."""
    bounds = ids.offsets.to_numpy()
    data = memoryview(np.ascontiguousarray(ids.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False))).cast("B")
    return pa.array([zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)], pa.int64())


def token_files_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, end_id: int = 2) -> DataFrame:
    """Write all documents as token ids, read the files back and describe each document's ids.

    ``tokenizer_dir`` defaults to the folder that TOKENIZER_DIR names.
    """
    prepare(spark)
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = work_path(spark, "token-ids")
    write_tokens(read_table(spark, tables_dir, "documents"), path, f"{tokenizer_dir}/word_bpe_49k.json", end_id)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", ids_checksum("ids").alias("ids_crc32"))
