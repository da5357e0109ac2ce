"""SentencePiece encoding and decoding as column functions. Neither shuffles data or truncates text."""

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from storepulse.llm.arrays import lengths_to_offsets
from storepulse.llm.piece_model import PieceType, PieceModel
from storepulse.llm.prefix_table import PrefixTableEncoder
from storepulse.llm.texts import map_texts, slice_by_size

_ENCODE_BATCH_BYTES = 2**19
_DECODE_BATCH_IDS = 2**18
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def encode(text: Column | str, model: PieceModel) -> Column:
    """Encode the full text to the same token ids as the SentencePiece library, without BOS or EOS ids.

    Null and empty texts produce no ids. Out-of-vocabulary characters use byte fallback.
    Rows are encoded independently, so duplicate rows get identical ids and other columns are ignored.
    """
    return map_texts(
        text,
        lambda batches: map(PrefixTableEncoder(model).encode, batches),
        "array<int>",
        _ENCODE_BATCH_BYTES,
    )


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of token ids to the same text as the SentencePiece library.

    A null or empty array decodes to an empty string. Control ids are skipped, and each invalid UTF-8
    byte becomes U+FFFD. Null or out-of-range ids are treated as the unknown piece.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _Decoder(model)
        for batch in batches:
            yield from map(
                decoder.decode,
                slice_by_size(batch, pc.list_value_length(batch), _DECODE_BATCH_IDS),
            )

    return F.arrow_udf(decode_batches, "string")(ids)


def round_trip(text: Column | str, model: PieceModel) -> Column:
    """Encode and decode text in a single Python UDF, returning a struct of ``ids`` and the ``decoded`` text."""

    def encode_and_decode(batches: Iterator[list[str]]) -> Iterator[pa.Array]:
        decoder = _Decoder(model)
        for ids in map(PrefixTableEncoder(model).encode, batches):
            yield pa.StructArray.from_arrays(
                [ids, decoder.decode(ids)], ["ids", "decoded"]
            )

    return map_texts(
        text,
        encode_and_decode,
        "struct<ids: array<int>, decoded: string>",
        _ENCODE_BATCH_BYTES,
    )


class _Decoder:
    def __init__(self, model: PieceModel) -> None:
        kinds = np.array(model.kinds)
        self._surfaces = pa.array(map(model.surface, range(len(kinds))), pa.binary())
        self._unknown_id = model.kinds.index(PieceType.UNKNOWN)
        self._is_visible = kinds != PieceType.CONTROL
        starts_with_space = pc.starts_with(self._surfaces, " ").to_numpy(
            zero_copy_only=False
        )
        self._holds_dummy_prefix = (
            starts_with_space & (kinds == PieceType.NORMAL) & model.dummy_prefix
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        ids = id_lists.flatten().fill_null(self._unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        is_visible = self._is_visible[ids]

        # A UTF-8 sequence never spans a control id, so split there and decode each segment separately.
        boundaries = np.union1d(offsets, np.flatnonzero(~is_visible))
        segment_bytes = pc.binary_join(
            pa.ListArray.from_arrays(boundaries, self._surfaces.take(ids)), b""
        )
        segments = [
            _decode_utf8_lossy(segment) for segment in segment_bytes.to_pylist()
        ]
        texts = (
            "".join(segments[start:stop])
            for start, stop in pairwise(np.searchsorted(boundaries, offsets))
        )

        # Strip the dummy prefix. A text with no visible piece checks a later text's first piece, but is empty anyway.
        visible = np.flatnonzero(is_visible)
        has_prefix = np.append(self._holds_dummy_prefix[ids[visible]], False)[
            np.searchsorted(visible, offsets[:-1])
        ]
        return pa.array(
            [
                text[skip:]
                for text, skip in zip(texts, has_prefix.tolist(), strict=True)
            ],
            pa.string(),
        )


def _decode_utf8_lossy(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", data.decode(errors="surrogateescape"))
