"""Token ids of a corpus in flat binary files that trainers can map into memory.

A folder holds, for each part N, three files of little-endian numbers:

    part-N.ids      the ids of its documents one after another, uint16 or uint32
    part-N.offsets  uint64: where each document starts in it, and its length at the end
    part-N.docs     int64: the document ids

and the table ``parts`` with one row per part: ``part, n_docs, n_tokens, width,
base``. ``base`` is the number of ids in all parts before, so a document's place
in the corpus is its part's base plus its offset. Documents ascend by id.
"""

from __future__ import annotations

import json
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnrisk.llm.textbytes import mix, powers, text_slices

_PARTS = "part string, first_id long, n_docs long, n_tokens long, width int"
_BASE = np.uint64(0xD1342543DE82EF95)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
#: Pieces whose ids a task remembers before it starts afresh.
_REMEMBERED = 400_000
#: Bytes of text encoded at a time; the arrays over them take some 50 times as much.
_ENCODED_BYTES = 1 << 19


class PieceEncoder:
    """Encodes texts piece by piece, and every distinct piece only once.

    Byte-level BPE with the usual split pattern never merges across certain places:
    before white space that follows ASCII or Latin-1 text, between a single line
    break and what follows, and between an ASCII letter and punctuation. Texts are cut
    there. Tokenizers of other kinds get each text whole.
    """

    def __init__(self, spec: str, end_id: int):
        from tokenizers import Tokenizer

        self.tokenizer, self.end_id = Tokenizer.from_str(spec), end_id
        parsed = json.loads(spec)
        pre, added = parsed.get("pre_tokenizer") or {}, parsed.get("added_tokens") or []
        self.cuts = (pre.get("type") == "ByteLevel" and pre.get("use_regex", True) and not pre.get("add_prefix_space")
                     and not parsed.get("normalizer") and parsed["model"]["type"] == "BPE"
                     and not any(re.search(r"[ \n]|[A-Za-z][^A-Za-z|]", a["content"]) or a["lstrip"] or a["rstrip"]
                                 or a["single_word"] for a in added))
        # Byte-level vocabularies write each byte as a printable character.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        self.letters = {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.flat, self.begin = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts with the end id after each, and the number of ids of each text."""
        n = len(offsets) - 1
        if not len(data):
            return np.full(n, self.end_id, np.uint32), np.ones(n, np.int64)
        start = self._pieces(offsets, data)
        end = np.append(start[1:], len(data))
        # In place, as these arrays are eight times the text.
        sums = np.zeros(len(data) + 1, np.uint64)
        sums[1:] = data
        sums[1:] += np.uint64(1)
        sums[1:] *= powers(_BASE, len(data))
        np.cumsum(sums, out=sums)
        names = sums[end] - sums[start]
        del sums
        names = mix(names * powers(_INVERSE, len(data))[start])
        names, first, which = np.unique(names, return_index=True, return_inverse=True)
        if len(self.known) > _REMEMBERED:
            self._forget()
        new = [i for i, name in enumerate(names.tolist()) if name not in self.known]
        raw = data.tobytes()
        self._learn([raw[a:b].decode() for a, b in zip(start[first[new]].tolist(), end[first[new]].tolist())],
                    names[new].tolist())
        row = np.fromiter(map(self.known.__getitem__, names.tolist()), np.int64, len(names))[which]
        length = self.begin[row + 1] - self.begin[row]
        # The end ids take one place after each text.
        text = np.searchsorted(offsets, start, "right") - 1
        counts = np.bincount(text, length, n).astype(np.int64) + 1
        place = np.cumsum(length) - length
        ids = np.full(int(counts.sum()), self.end_id, np.uint32)
        within = np.arange(int(length.sum())) - np.repeat(place, length)
        ids[np.repeat(place + text, length) + within] = self.flat[np.repeat(self.begin[row], length) + within]
        return ids, counts

    def _pieces(self, offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
        cut = np.zeros(len(data), bool)
        if self.cuts:
            blank = (data == 32) | (data == 10)
            letter = ((data | 32) >= 97) & ((data | 32) <= 122) & (data < 128)
            plain = (data > 32) & (data < 127)
            plain[1:] |= data[:-1] == 0xC3
            mark = (data > 32) & (data < 127) & ~letter & (data != 124) & ~((data >= 48) & (data <= 57))
            white = blank | ((data >= 9) & (data <= 13))
            cut[1:] = (blank[1:] & plain[:-1]) | (mark[1:] & letter[:-1])
            cut[1:] |= cut[:-1] & (data[:-1] == 10) & ~white[1:] & (data[1:] < 128)
        cut[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
        return np.flatnonzero(cut)

    def _learn(self, pieces: list[str], names: list[int]) -> None:
        model, found, hard = self.tokenizer.model, [None] * len(pieces), []
        for i, piece in enumerate(pieces):
            if self.cuts and piece[piece[0] == " ":].isalpha():
                found[i] = [t.id for t in model.tokenize(piece.encode().decode("latin-1").translate(self.letters))]
            else:
                hard.append(i)
        for i, encoded in zip(hard, self.tokenizer.encode_batch([pieces[i] for i in hard], add_special_tokens=False)):
            found[i] = encoded.ids
        self.known.update(zip(names, range(len(self.begin) - 1, len(self.begin) - 1 + len(names))))
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        self.begin = np.append(self.begin, self.begin[-1] + np.cumsum(lengths))
        self.flat = np.append(self.flat, np.fromiter((x for ids in found for x in ids), np.uint32, int(lengths.sum())))


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder named as Spark names it."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", folder))


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode all texts into ``folder`` (shared storage, new or empty); return its parts table.

    ``tokenizer`` is a tokenizer file's content; special tokens are not added, and
    ``end_id`` follows every document. Null texts are empty and have only that id;
    repeated rows are documents of their own; null document ids come first, as the
    smallest integer. A task that runs again replaces its own files.
    """
    vocabulary = len(json.loads(tokenizer)["model"]["vocab"]) + len(json.loads(tokenizer).get("added_tokens") or [])
    width = 2 if max(vocabulary, end_id + 1) <= 1 << 16 else 4
    spec = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, encoder, docs, lengths = f"part-{TaskContext.get().partitionId():05d}", None, [], []
        system, root = _open(folder)
        mine = f"{root}/{part}.{uuid.uuid4().hex}"
        for batch in batches:
            if encoder is None:
                encoder = PieceEncoder(spec.value, end_id)
                system.create_dir(root)
                out = system.open_output_stream(f"{mine}.ids")
            docs.append(batch.column(0).to_numpy(zero_copy_only=False))
            for _, offsets, data in text_slices(batch.column(1), _ENCODED_BYTES):
                ids, counts = encoder.encode(offsets, data)
                out.write(ids.astype(f"<u{width}").tobytes())
                lengths.append(counts)
        if encoder is not None:
            out.close()
            ids, ends = np.concatenate(docs), np.cumsum(np.concatenate(lengths))
            for kind, numbers in (("offsets", np.append(0, ends).astype("<u8")), ("docs", ids.astype("<i8"))):
                with system.open_output_stream(f"{mine}.{kind}") as file:
                    file.write(numbers.tobytes())
            for kind in ("ids", "offsets", "docs"):
                system.move(f"{mine}.{kind}", f"{root}/{part}.{kind}")
            yield pa.RecordBatch.from_arrays(
                [pa.array([x], t) for x, t in ((part, pa.string()), (int(ids[0]), pa.int64()), (len(ids), pa.int64()),
                                               (int(ends[-1]), pa.int64()), (width, pa.int32()))],
                names=["part", "first_id", "n_docs", "n_tokens", "width"])

    order = F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63)))
    ordered = (documents.select(order.alias("id"), F.col(text_col).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id"))
    parts = ordered.mapInArrow(write, _PARTS).checkpoint()
    number = F.substring_index("part", "-", -1).cast("int")  # as text, part 100000 would come before part 99999
    before = Window.orderBy(number).rowsBetween(Window.unboundedPreceding, -1)  # one row per part
    parts.select("part", "n_docs", "n_tokens", "width",
                 F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("base")).write.parquet(f"{folder}/parts")
    return documents.sparkSession.read.parquet(f"{folder}/parts")


def open_part(folder: str, part: str, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, offsets and document ids of a part. Local files are mapped, not read."""
    system, root = _open(folder)
    local = isinstance(system, fs.LocalFileSystem)

    def numbers(kind: str, form: str) -> np.ndarray:
        path = f"{root}/{part}.{kind}"
        if local:
            return np.memmap(path, form, "r")
        with system.open_input_file(path) as file:
            return np.frombuffer(file.read_buffer(), form)

    return numbers("ids", f"<u{width}"), numbers("offsets", "<u8"), numbers("docs", "<i8")


def read_documents(spark: SparkSession, folder: str, id_col: str = "doc_id") -> DataFrame:
    """One row per document, read from the files: where it starts in the corpus, and its ids' checksum.

    ``id_col, start, n_tokens, ids_crc32``; the checksum is over 32-bit little-endian ids.
    """
    parts = spark.read.parquet(f"{folder}/parts")

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                ids, offsets, docs = open_part(folder, row.part, row.width)
                at = offsets.astype(np.int64)
                sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(at[:-1], at[1:])]
                yield pd.DataFrame({"id": docs, "start": at[:-1] + row.base, "n_tokens": np.diff(at), "crc": sums})

    return (parts.repartition(max(1, parts.count()), "part").mapInPandas(read, "id long, start long, n_tokens long, crc long")
            .select(F.col("id").alias(id_col), "start", "n_tokens", F.col("crc").alias("ids_crc32")))
