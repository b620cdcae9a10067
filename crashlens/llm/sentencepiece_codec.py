"""SentencePiece models run by the ``tokenizers`` library.

The model file is a protobuf message. It is read here and rebuilt as a
tokenizer: the normaliser's character map, the marker that stands for spaces,
unigram scores or BPE merges, and the byte pieces for unknown characters.

Where no piece goes on past a space, words are encoded on their own. Each task
then encodes every distinct word once, in batches, and looks the words of its
texts up. Before a job starts, the rebuilt tokenizer is compared
with the SentencePiece library on texts that cover its special cases.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain

import pyarrow as pa

from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from crashlens.llm.words import text_slices

#: Stands for a space inside pieces.
MARKER = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE = 1, 2, 3, 4, 6
#: Distinct words remembered by a worker before it forgets those that its latest texts lack.
REMEMBERED = 500_000
#: A word with the spaces before it, once spaces are written as markers.
WORD = re.compile(f"{MARKER}*[^{MARKER}]+|{MARKER}+")
#: Texts on which the rebuilt tokenizer must agree with the SentencePiece library.
PARITY_TEXTS = (
    "",
    " ",
    "A plain sentence, with 1,234 numbers.",
    "  two  spaces   and a tail  ",
    "lines\nand\r\n\ttabs",
    "naïve façade, größer, señor, où",
    "Ελληνικά, русский, 漢字かな, العربية",
    "emoji 😀👩‍👩‍👧 and \u0001 control",
    "aaaaaaaaaaaaaaaaaaaa bbbbb ---------- ======",
    "<s> </s> <unk> <0x0A>",
)


def read_model(data: bytes) -> sentencepiece_model_pb2.ModelProto:
    model = sentencepiece_model_pb2.ModelProto()
    model.ParseFromString(data)
    return model


def merges_of(pieces: list[str], scores: dict[str, float]) -> list[tuple[str, str]]:
    """BPE merges in the order of the pieces they make, best score first."""
    found = []
    for piece in pieces:
        for cut in range(1, len(piece)):
            left, right = piece[:cut], piece[cut:]
            if left in scores and right in scores:
                found.append((-scores[piece], -scores[left], -scores[right], left, right))
    found.sort(key=lambda m: m[:3])
    return [m[3:] for m in found]


def rebuild(data: bytes) -> Tokenizer:
    """The tokenizer of a SentencePiece model file."""
    model = read_model(data)
    names = [p.piece for p in model.pieces]
    trained, spec = model.trainer_spec, model.normalizer_spec
    if trained.model_type == UNIGRAM:
        scored = [(p.piece, p.score) for p in model.pieces]
        core = models.Unigram(scored, trained.unk_id, trained.byte_fallback)
    elif trained.model_type == BPE:
        scores = {p.piece: p.score for p in model.pieces if p.type in (NORMAL, USER_DEFINED)}
        core = models.BPE(
            {name: i for i, name in enumerate(names)},
            merges_of([p.piece for p in model.pieces if p.type == NORMAL], scores),
            unk_token=names[trained.unk_id],
            fuse_unk=True,
            byte_fallback=trained.byte_fallback,
        )
    else:
        raise ValueError("only unigram and BPE models are supported")
    tokenizer = Tokenizer(core)
    steps = []
    if spec.precompiled_charsmap:
        steps.append(normalizers.Precompiled(spec.precompiled_charsmap))
    if spec.remove_extra_whitespaces:
        steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Replace(Regex("^ | $"), "")]
    if spec.add_dummy_prefix:
        steps.append(normalizers.Prepend(" "))
    if spec.escape_whitespaces:
        steps.append(normalizers.Replace(" ", MARKER))
    tokenizer.normalizer = normalizers.Sequence(steps)
    parts = [decoders.Replace(MARKER, " "), decoders.ByteFallback(), decoders.Fuse()]
    if spec.add_dummy_prefix:
        parts.append(decoders.Strip(" ", 1, 0))
    tokenizer.decoder = decoders.Sequence(parts)
    return tokenizer


class Codec:
    """Encodes texts to piece ids and back."""

    def __init__(self, data: bytes):
        model = read_model(data)
        self.tokenizer = rebuild(data)
        self.words = Tokenizer(self.tokenizer.model)
        spec = model.normalizer_spec
        self.plain = spec.escape_whitespaces and not (spec.precompiled_charsmap or spec.remove_extra_whitespaces)
        self.prefix = MARKER if spec.add_dummy_prefix else ""
        self.by_word = spec.escape_whitespaces and not any(
            MARKER in p.piece.lstrip(MARKER) for p in model.pieces if p.type in (NORMAL, USER_DEFINED)
        )
        self.known: dict[str, tuple[int, ...]] = {}
        # Remembered words share these numbers to save memory.
        self.numbers = list(range(len(model.pieces)))
        # Unigram models of the tokenizers library also match the names of special pieces where a text spells them out.
        self.names = self.library = None
        if model.trainer_spec.model_type == UNIGRAM:
            special = [re.escape(p.piece) for p in model.pieces if p.type not in (NORMAL, USER_DEFINED)]
            self.names, self.library = re.compile("|".join(special)), SentencePieceProcessor(model_proto=data)
        # Byte pieces below 0x80 are whole characters; longer ones need the library.
        self.shown: dict[int, str] = {}
        for i, p in enumerate(model.pieces):
            if p.type == BYTE and int(p.piece[3:5], 16) < 0x80:
                self.shown[i] = chr(int(p.piece[3:5], 16))
            elif p.type in (NORMAL, USER_DEFINED):
                self.shown[i] = p.piece.replace(MARKER, " ")

    def normalise(self, text: str) -> str:
        if self.plain:
            return (self.prefix + text.replace(" ", MARKER)) if text else ""
        return self.tokenizer.normalizer.normalize_str(text)

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Piece ids of each text, without begin and end pieces."""
        if self.names and any(map(self.names.search, texts)):
            return [self.library.encode(t) if self.names.search(t) else self.encode([t])[0] for t in texts]
        if not self.by_word:
            return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        cut = [WORD.findall(self.normalise(text)) for text in texts]
        present = set(chain.from_iterable(cut))
        new = list(present.difference(self.known))
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {word: self.known[word] for word in present.intersection(self.known)}
        for word, e in zip(new, self.words.encode_batch_fast(new, add_special_tokens=False), strict=True):
            self.known[word] = tuple(map(self.numbers.__getitem__, e.ids))
        return [list(chain.from_iterable(map(self.known.__getitem__, words))) for words in cut]

    def decode(self, ids: list[list[int]]) -> list[str]:
        """The normalised text behind each list of piece ids."""
        texts = []
        for row in ids:
            try:
                text = "".join(map(self.shown.__getitem__, row))
                texts.append(text[1:] if self.prefix and text[:1] == " " else text)
            except KeyError:
                texts.append(self.tokenizer.decode(row, skip_special_tokens=False))
        return texts


@cache
def codec_of(data: bytes) -> Codec:
    """One codec a worker, kept with the words it has encoded."""
    return Codec(data)


def check_parity(data: bytes, texts: Iterable[str] = PARITY_TEXTS) -> None:
    """Raise unless the rebuilt tokenizer and the SentencePiece library agree."""
    library, codec = SentencePieceProcessor(model_proto=data), codec_of(data)
    texts = list(texts)
    ids = library.encode(texts)
    if codec.encode(texts) != ids or codec.decode(ids) != library.decode(ids):
        raise ValueError("the rebuilt tokenizer differs from the SentencePiece library")


def encode_texts(docs: DataFrame, model_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_pieces, piece_ids, lossless) for every row of ``docs``.

    ``lossless`` says whether decoding the pieces gives the text back. A NULL
    text counts as an empty one: no pieces, lossless. Repeated rows stay, keys
    may be NULL, further columns are ignored and an empty table gives none.
    ``model_path`` is read where the job is started.
    """
    with open(model_path, "rb") as file:
        data = file.read()
    check_parity(data)
    model = docs.sparkSession.sparkContext.broadcast(data)
    kind = docs.schema[key].dataType.simpleString()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark runs a task on every core already; threads of the library would compete with them.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        codec = codec_of(model.value)
        for part in text_slices(batches):
            texts = [t or "" for t in part.column("text").to_pylist()]
            ids = codec.encode(texts)
            same = [a == b for a, b in zip(codec.decode(ids), texts, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.array(map(len, ids), pa.int64()), pa.array(ids, pa.list_(pa.int32())), pa.array(same)],
                ["key", "n_pieces", "piece_ids", "lossless"],
            )

    encoded = docs.select(docs[key].alias("key"), docs[text].alias("text")).mapInArrow(
        encode, f"key {kind}, n_pieces bigint, piece_ids array<int>, lossless boolean"
    )
    return encoded.withColumnRenamed("key", key)


def sentencepiece_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document as SentencePiece ids of the public 32,000-piece model."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
