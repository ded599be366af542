"""SentencePiece tokenization using Unigram Viterbi search (Kudo, 2018), with lossless decoding."""

import os
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from aulario.llm.frames import AliasedFrame, chunked_udf
from aulario.llm.trie import END_OF_TEXT, DoubleArrayTrie
from aulario.llm.words import lengths_to_offsets, concat_ranges

SPACE_MARKER = "▁"
DEFAULT_MODEL = "piece_bpe_32k.model"


class PieceModel:
    """A vocabulary with log scores, where ``byte_ids`` holds the ids of the 256 byte-fallback pieces.

    ``pieces`` has None for ids that encoding must never emit, such as control tokens. As in SentencePiece,
    a space is prepended to the text. No normalisation is applied, and a literal ``▁`` uses byte fallback,
    so decoding is lossless.
    """

    def __init__(
        self,
        pieces: Sequence[str | None],
        scores: Sequence[float],
        byte_ids: Sequence[int],
    ):
        surfaces = [
            (piece or "").replace(SPACE_MARKER, " ").encode() for piece in pieces
        ]
        if len(byte_ids) != 256 or any(
            b" " in surface.lstrip(b" ") for surface in surfaces
        ):
            raise ValueError(
                "the model needs all 256 byte pieces, and no piece that spans words"
            )
        self.trie = DoubleArrayTrie.build(
            {surface: piece_id for piece_id, surface in enumerate(surfaces) if surface}
        )
        self.scores = np.array(scores, float)
        self.byte_ids = np.array(byte_ids, np.int32)
        for byte, piece_id in enumerate(byte_ids):
            surfaces[piece_id] = bytes([byte])
        self.surfaces = pa.array(surfaces, pa.binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text's best-scoring segmentation. Each distinct word is segmented once."""
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
        data, text_offsets = _as_bytes(prefixed.fill_null(""))
        is_space = data == ord(" ")
        is_boundary = np.append(is_space & ~np.roll(is_space, 1), True)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        ids, id_offsets = self._viterbi(words.dictionary)
        codes = words.indices.to_numpy()
        lengths = np.diff(id_offsets)[codes]
        offsets = lengths_to_offsets(lengths)[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return pa.ListArray.from_arrays(
            offsets,
            ids[concat_ranges(id_offsets[codes], lengths)],
            mask=texts.is_null(),
        )

    def decode(self, id_lists: pa.Array) -> pa.StringArray:
        """Decode each id list to text. Control, null and unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        surfaces = self.surfaces.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.surfaces)))
        ).fill_null(b"")
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, surfaces), b"")
        texts = [
            raw.removeprefix(b" ").decode(errors="replace")
            for raw in joined.to_pylist()
        ]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )

    def _viterbi(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Segment ``words`` and return the flattened token ids with per-word offsets."""
        data, offsets = _as_bytes(words)
        data = np.insert(data, offsets[1:], END_OF_TEXT)
        offsets = offsets + np.arange(len(offsets))
        starts, stops, pieces = self._lattice(data)
        scores = np.where(pieces >= 0, self.scores[pieces], self.scores.min() - 10)
        path = _find_viterbi_path(starts, stops, scores, len(data))
        known = path[pieces[path] >= 0]
        unknown = path[pieces[path] < 0]
        id_by_position = np.full(len(data), -1, np.int32)
        id_by_position[starts[known]] = pieces[known]
        fallback = concat_ranges(starts[unknown], stops[unknown] - starts[unknown])
        id_by_position[fallback] = self.byte_ids[data[fallback]]
        token_starts = np.flatnonzero(id_by_position >= 0)
        return id_by_position[token_starts], np.searchsorted(token_starts, offsets)

    def _lattice(self, data: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, stop and id of every piece in ``data``, plus out-of-vocabulary characters as id -1."""
        char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        char_stop = np.zeros(len(data), np.int64)
        char_stop[char_offsets[:-1]] = char_offsets[1:]
        char_starts = char_offsets[data[char_offsets] != END_OF_TEXT]
        starts, stops, pieces = self.trie.matches(data, char_starts)
        is_piece = np.zeros(len(data), bool)
        is_piece[starts[stops == char_stop[starts]]] = True
        unknown = char_starts[~is_piece[char_starts]]
        fallbacks = unknown, char_stop[unknown], np.full(len(unknown), -1, np.int32)
        return tuple(map(np.concatenate, zip((starts, stops, pieces), fallbacks)))


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load the vocabulary from a SentencePiece model file, by default ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

    Unigram log scores are used unchanged. A BPE model stores only integer ranks, which are converted to log
    scores using Zipf's law. The resulting segmentations are similar in length to BPE's, but not identical.
    """
    model = SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    ids = list(range(model.get_piece_size()))
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    normal_mask = ~np.any([check(ids) for check in special_checks], axis=0)
    scores = np.array(model.get_score(ids))
    if np.all(scores == np.round(scores)):
        ranks = np.maximum(np.cumsum(normal_mask), 1)
        scores = -np.log(ranks * np.sum(1 / ranks[normal_mask]))
    pieces = [
        piece if is_normal else None
        for piece, is_normal in zip(model.id_to_piece(ids), normal_mask)
    ]
    return PieceModel(
        pieces, scores, [piece_id for piece_id in ids if model.is_byte(piece_id)]
    )


def encode_texts(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Add untruncated ``token_ids``, ``n_tokens`` and ``round_trips`` (whether the ids decode back to the text).

    Null text gives null ids and empty text gives an empty list; both have 0 tokens and round-trip. Segmentation
    ties go to the longer final piece. Rows are encoded independently, so there is no shuffle, duplicate rows get
    identical results and empty input stays empty. Existing columns with the same names are replaced.
    """

    def encode(texts: pa.Array) -> pa.StructArray:
        ids = model.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, pc.equal(model.decode(ids), texts).fill_null(True)], ["ids", "same"]
        )

    aliased = AliasedFrame(documents)
    encoded = chunked_udf(encode, "ids array<int>, same boolean")(
        aliased["text"].cast("string")
    )
    return aliased.restore(
        aliased.rows.withColumn("encoded", encoded),
        token_ids=F.col("encoded.ids"),
        n_tokens=F.coalesce(F.array_size("encoded.ids"), F.lit(0)).cast("long"),
        round_trips=F.col("encoded.same"),
    )


def decode_tokens(sequences: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``token_ids`` into ``text``, replacing any existing column of that name. Null input gives null."""
    aliased = AliasedFrame(sequences)
    return aliased.restore(
        aliased.rows, text=chunked_udf(model.decode, "string")(aliased["token_ids"])
    )


def _as_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``values`` and their offsets."""
    values = values.cast(pa.large_binary())
    offsets = np.frombuffer(values.buffers()[1], np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _find_viterbi_path(
    starts: np.ndarray, stops: np.ndarray, scores: np.ndarray, size: int
) -> np.ndarray:
    """Return the edge indices of the highest-scoring path through a lattice with ``size`` positions.

    The lattice splits into independent segments at positions that no edge spans. All segments are processed
    in lockstep, one position per step, and no two edges in a step have the same stop position.
    """
    spanned = (
        np.cumsum(
            np.bincount(starts + 1, minlength=size) - np.bincount(stops, minlength=size)
        )
        > 0
    )
    depth = (
        starts - np.maximum.accumulate(np.where(spanned, 0, np.arange(size)))[starts]
    )
    order = np.argsort(
        depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable"
    )
    best_scores = np.full(size, -np.inf)
    backpointers = np.full(size, -1)
    for step, edges in enumerate(
        np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)
    ):
        path_scores = (
            scores[edges] + best_scores[starts[edges]] if step else scores[edges]
        )
        improved = path_scores > best_scores[stops[edges]]
        improved_stops = stops[edges[improved]]
        best_scores[improved_stops], backpointers[improved_stops] = (
            path_scores[improved],
            edges[improved],
        )
    path = [backpointers[~spanned & (backpointers >= 0)]]
    while len(path[-1]):
        prev_positions = starts[path[-1]]
        path.append(backpointers[prev_positions[spanned[prev_positions]]])
    return np.concatenate(path)
