"""Token ids of a SentencePiece model, and the texts that ids stand for.

SentencePiece marks the start of a word by writing its space as ``▁``. Where no
piece of the vocabulary holds that mark behind another character, no piece can
reach from one marked word into the next, so each word is cut into pieces by
itself. Words repeat: a block of texts is turned into a table of its different
words, each is segmented once, and the ids are joined back by the words' positions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from razao.llm.text import runs, text_column

MARK = "▁"
#: Bytes of text, or ids, that a task works on at a time.
BLOCK = 4_000_000
#: The space that begins a marked word; further spaces in a row belong to the word.
WORD_START = re.compile("(?<=[^ ]) ")

_models: dict[str, SentencePieceProcessor] = {}


def piece_model(path: str) -> SentencePieceProcessor:
    """The model, loaded once for each Python worker; an error if its pieces can cross marked words."""
    if path not in _models:
        model = SentencePieceProcessor(model_file=path)
        pieces = map(model.id_to_piece, range(model.get_piece_size()))
        if crossing := [p for p in pieces if MARK in p.lstrip(MARK)]:
            raise ValueError(f"{path} has pieces that reach into the next word, such as {crossing[0]!r}")
        _models[path] = model
    return _models[path]


def marked_words(text: str) -> list[str]:
    """The text's words without the mark that each begins with; the model puts one before the text."""
    text = text.replace(MARK, " ")
    if "  " in text or text.startswith(" "):
        return WORD_START.split(text)
    return text.split(" ") if text else []


def segment(texts: list[str], model: SentencePieceProcessor) -> pa.ListArray:
    """The ids of each text, from one segmentation of each different marked word."""
    parts = list(map(marked_words, texts))
    words = pa.array([w for p in parts for w in p], pa.string()).dictionary_encode()
    # The model puts no mark before an empty text, but the last word may be a mark alone.
    table = [ids or [model.piece_to_id(MARK)] for ids in model.encode(words.dictionary.to_pylist(), num_threads=1)]
    joined = pa.array(table, pa.list_(pa.int32())).take(words.indices)
    ends = joined.offsets.to_numpy()
    at = [0]
    for p in parts:
        at.append(at[-1] + len(p))
    return pa.ListArray.from_arrays(pa.array(ends[at]), joined.values)


def piece_texts(model: SentencePieceProcessor) -> pa.StringArray:
    """What each id stands for by itself; NULL for parts of characters, control pieces and the unknown piece."""

    def text(i: int) -> str | None:
        piece = model.id_to_piece(i)
        if model.is_byte(i):  # such as <0x0A>
            byte = int(piece[1:-1], 16)
            return chr(byte) if byte < 0x80 else None
        return None if model.is_control(i) or model.is_unknown(i) else piece.replace(MARK, " ")

    return pa.array(map(text, range(model.get_piece_size())), pa.string())


def decode(ids: pa.ListArray, model: SentencePieceProcessor, texts: pa.StringArray) -> pa.StringArray:
    """The text of each list of ids, joined from ``texts``; the model itself decodes lists for which these don't suffice."""
    ids = ids.fill_null([])
    joined = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, texts.take(ids.values)), "")
    plain = pc.replace_substring_regex(joined, r"\A ", "", max_replacements=1)
    others = joined.is_null()
    return pc.replace_with_mask(plain, others, pa.array(model.decode(ids.filter(others).to_pylist()), pa.string()))


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array<int>) for every row, without begin and end ids.

    Whole texts are encoded, as the ``sentencepiece`` library does. NULL and empty
    texts have no ids; repeated rows and rows without ``doc_id`` are encoded like any other.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_path)
        for batch in batches:
            texts = text_column(batch)
            for run in runs(texts, BLOCK):
                ids = segment([t.decode("utf-8", "replace") for t in texts[run]], model)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[run], ids], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and ``ids`` with the ``text`` that the ids stand for; NULL ids give an empty text."""

    def decode_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_path)
        texts = piece_texts(model)
        for batch in batches:
            lengths = batch.column("ids").value_lengths().fill_null(0).to_pylist()
            for run in runs([range(n) for n in lengths], BLOCK // 4):
                # Copied, since the offsets of a slice don't begin at 0.
                part = pa.concat_arrays([batch.column("ids")[run]])
                yield pa.RecordBatch.from_arrays([*batch[run].columns, decode(part, model, texts)], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode_all, "doc_id long, ids array<int>, text string")
