"""SentencePiece tokenization through the multithreaded ``tokenizers`` library.

A SentencePiece model file is a protobuf message. Its pieces, scores, normaliser rules
and flags are read here and rebuilt as an equivalent tokenizer: character map, white
space as the ``▁`` marker, unigram scores or byte-pair merges in score order, and byte
fallback for characters outside the vocabulary. Texts are then encoded in batches on
all threads of a task; where no piece runs across words, a task encodes each distinct word
once. ``check_parity`` compares the rebuilt tokenizer with the
SentencePiece library itself.

Defined cases: a null text encodes like an empty one, to no ids; repeated rows give
repeated results. Decoding returns the normalised text, which equals the original
wherever the model's normaliser leaves text unchanged.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from normcraft.llm.words import fingerprints, gather, mix, slices, text_bytes

MARK = "▁"
_MARK_BYTES = MARK.encode()
THREADS = 2  # per task, unless RAYON_NUM_THREADS says otherwise; each thread keeps memory of its own
# Piece types of the model format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2

# Texts that exercise spaces, accents, scripts, control pieces and byte fallback.
PROBES = (
    "", " ", "  two  spaces ", "Tabs\tand\nlines\n\n", "naïve café – Größe, señor", "e\u0301 combines", "日本語の文章です。",
    "🙂🙃 \u200b", "<s> is text </s>", "x = [1, 22, 333];  // ====", " " * 40 + "indented", "▁ marks ▁▁ stay", "a" * 60,
)


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and raw values of one protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        number, wire = divmod(varint(), 8)
        if wire == 0:
            yield number, varint()
        else:
            size = varint() if wire == 2 else {1: 8, 5: 4}[wire]
            yield number, message[at:at + size]
            at += size


@dataclass
class PieceModel:
    """What a SentencePiece model file says about its tokenizer."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = UNIGRAM
    byte_fallback: bool = False
    charsmap: bytes = b""
    dummy_prefix: bool = True
    squeeze_spaces: bool = True
    mark_spaces: bool = True

    @classmethod
    def parse(cls, data: bytes) -> "PieceModel":
        model = cls()
        for number, value in _fields(data):
            if number == 1:
                entry = dict(_fields(value))
                score = struct.unpack("<f", entry[2])[0] if 2 in entry else 0.0
                model.pieces.append((entry.get(1, b"").decode(), score, entry.get(3, NORMAL)))
            elif number == 2:
                trainer = dict(_fields(value))
                model.kind, model.byte_fallback = trainer.get(3, UNIGRAM), bool(trainer.get(35, 0))
            elif number == 3:
                rules = dict(_fields(value))
                model.charsmap = rules.get(2, b"")
                model.dummy_prefix, model.squeeze_spaces, model.mark_spaces = (bool(rules.get(n, 1)) for n in (3, 4, 5))
        return model


def _merges(scores: dict[str, float]) -> list[tuple[str, str]]:
    """Every pair of pieces that joins to a piece, best score first.

    Pieces of equal score (runs of spaces, say) merge from the left, so among the ways
    to form one piece that with the longest left part comes first.
    """
    found = []
    for piece, score in scores.items():
        for cut in range(1, len(piece)):
            left, right = piece[:cut], piece[cut:]
            if left in scores and right in scores:
                found.append((-score, -cut, left, right))
    return [(left, right) for *_, left, right in sorted(found)]


def build_tokenizer(model_bytes: bytes):
    """The equivalent ``tokenizers.Tokenizer`` of a SentencePiece model."""
    spec = PieceModel.parse(model_bytes)
    unknown = next(i for i, (_, _, kind) in enumerate(spec.pieces) if kind == UNKNOWN)
    if spec.kind == BPE:
        vocabulary = {piece: i for i, (piece, _, _) in enumerate(spec.pieces)}
        scores = {piece: score for piece, score, kind in spec.pieces if kind in (NORMAL, USER_DEFINED)}
        tokenizer = Tokenizer(models.BPE(
            vocabulary, _merges(scores), unk_token=spec.pieces[unknown][0],
            fuse_unk=True, byte_fallback=spec.byte_fallback,
        ))
    elif spec.kind == UNIGRAM:
        scores = {piece: score for piece, score, _ in spec.pieces}
        tokenizer = Tokenizer(models.Unigram(
            [(piece, score) for piece, score, _ in spec.pieces], unk_id=unknown, byte_fallback=spec.byte_fallback
        ))
    else:
        raise ValueError(f"unsupported model type {spec.kind}: only unigram and byte-pair models encode subwords")

    steps = [normalizers.Precompiled(spec.charsmap)] if spec.charsmap else []
    if spec.squeeze_spaces:
        steps += [normalizers.Replace(Regex("^ +| +$"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
    if spec.dummy_prefix:
        steps.append(normalizers.Prepend(MARK))
    if spec.mark_spaces:
        steps.append(normalizers.Replace(" ", MARK))
    tokenizer.normalizer = normalizers.Sequence(steps)
    if not any(MARK in piece.lstrip(MARK) for piece in scores):
        # No piece runs on into a next word, so words can be encoded on their own and cached.
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{MARK}*[^{MARK}]+|{MARK}+"), "isolated")
    after = [decoders.Strip(" ", 1, 0)] if spec.dummy_prefix else []
    tokenizer.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(), *after])
    return tokenizer


def load_model(path: str) -> bytes:
    """The model file, read where the job is started; tasks receive its bytes."""
    with open(path, "rb") as file:
        return file.read()


def check_parity(model_bytes: bytes, texts: list[str]) -> list[str]:
    """The texts whose ids differ from those of the SentencePiece library."""
    import sentencepiece

    reference = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
    rebuilt = build_tokenizer(model_bytes).encode_batch(texts, add_special_tokens=False)
    return [text for text, ids, own in zip(texts, reference.encode(texts), rebuilt) if ids != own.ids]


def words_stand_alone(spec: PieceModel) -> bool:
    """Whether a word with the spaces before it always encodes to the same ids."""
    across = any(MARK in piece.lstrip(MARK) for piece, _, kind in spec.pieces if kind in (NORMAL, USER_DEFINED))
    return spec.mark_spaces and not (across or spec.charsmap or spec.squeeze_spaces)


def encode_texts(tokenizer, texts: pa.Array) -> pa.Array:
    """Ids of whole texts, encoded on all threads of the task."""
    found = tokenizer.encode_batch_fast(pc.fill_null(texts, "").to_pylist(), add_special_tokens=False)
    return pa.array([e.ids for e in found], pa.list_(pa.int32()))


class WordEncoder:
    """Encodes texts word by word, and each word only when it is first met.

    ``tokenizer`` adds no prefix of its own; the first word of a text gets the marker here.
    """

    def __init__(self, tokenizer, dummy_prefix: bool, most_words: int = 250_000) -> None:
        self._tokenizer, self._dummy_prefix, self._most_words = tokenizer, dummy_prefix, most_words
        self._forget()

    def _forget(self) -> None:
        self._keys, self._first = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self._counts, self._ids = np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        encoded: list[list[int]] = []
        for at in range(0, len(words), 10_000):  # encodings take far more memory than their ids
            encoded += [e.ids for e in self._tokenizer.encode_batch_fast(words[at:at + 10_000], add_special_tokens=False)]
        counts = np.fromiter(map(len, encoded), np.int64, len(encoded))
        first = len(self._ids) + np.cumsum(counts) - counts
        order = np.argsort(all_keys := np.concatenate([self._keys, keys]))
        self._keys = all_keys[order]
        self._first, self._counts = (np.concatenate(p)[order] for p in ((self._first, first), (self._counts, counts)))
        self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(encoded), np.int32, int(counts.sum()))])

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        space = np.concatenate([[False], data == 32])
        cut = space[1:] & ~space[:-1]
        marks = np.flatnonzero((data[:-2] == _MARK_BYTES[0]) & (data[1:-1] == _MARK_BYTES[1]) & (data[2:] == _MARK_BYTES[2]))
        cut[marks[marks + 3 < len(data)] + 3] = False  # a marker in the text counts as a space
        opening = np.zeros(len(data), bool)
        opening[offsets[:-1][np.diff(offsets) > 0]] = True
        start = np.flatnonzero(cut | opening)
        end, opens = np.append(start[1:], len(data)), opening[start]
        keys, example, word = np.unique(
            mix(fingerprints(data, start, end) + opens.astype(np.uint64)), return_index=True, return_inverse=True
        )
        if len(self._keys) > self._most_words:
            self._forget()
        new = np.isin(keys, self._keys, assume_unique=True, invert=True)
        raw, example = data.tobytes(), example[new]
        prefix = np.where(opens[example] & self._dummy_prefix, MARK, "").tolist()
        self._learn(keys[new], [p + raw[a:b].decode() for p, a, b in zip(prefix, start[example].tolist(), end[example].tolist())])
        place = np.searchsorted(self._keys, keys)[word]
        ids = gather(self._ids, self._first[place], self._counts[place])
        before = np.concatenate([[0], np.cumsum(self._counts[place])])
        return pa.ListArray.from_arrays(pa.array(before[np.searchsorted(start, offsets)].astype(np.int32)), pa.array(ids))


@lru_cache(maxsize=1)
def _id_encoder(model_bytes: bytes):
    """The fastest exact encoder of a model; a worker keeps it, and its words, for its next task."""
    os.environ.setdefault("RAYON_NUM_THREADS", str(THREADS))
    spec, tokenizer = PieceModel.parse(model_bytes), build_tokenizer(model_bytes)
    if not words_stand_alone(spec):
        return partial(encode_texts, tokenizer)
    tokenizer.normalizer = normalizers.Replace(" ", MARK)
    return WordEncoder(tokenizer, spec.dummy_prefix)


def decoder(model_bytes: bytes):
    """Pandas UDF from token ids to text."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = build_tokenizer(model_bytes)
        for ids in batches:
            yield pd.Series(tokenizer.decode_batch([[] if i is None else list(i) for i in ids]), index=ids.index)

    return decode


def encode(docs: DataFrame, model_bytes: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, token ids and their number for every text.

    Refuses a model whose rebuilt tokenizer disagrees with SentencePiece on the probes.
    """
    if wrong := check_parity(model_bytes, list(PROBES)):
        raise ValueError(f"the rebuilt tokenizer disagrees with the model on {wrong}")
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids = _id_encoder(model_bytes)
        for rows in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), to_ids(rows.column("text"))], ["doc_id", "token_ids"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, f"doc_id {id_type}, token_ids array<int>").withColumn("n_tokens", F.size("token_ids").cast("long"))


def decode(model_bytes: bytes, token_ids: Column) -> Column:
    """Text of an array of token ids."""
    return decoder(model_bytes)(token_ids)
