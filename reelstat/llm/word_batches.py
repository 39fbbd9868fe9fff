"""The words of a whole Arrow batch of texts at once, as numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def word_codes(texts: pa.Array, byte_map: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Codes of all words in order, where each text's words start (and the last
    end), and the distinct words by code.

    Words are separated by ASCII white space, after every byte of the texts was
    replaced by its entry in ``byte_map``. A NULL text has no words.
    """
    texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    if byte_map is not None and data is not None:
        mapped = pa.py_buffer(byte_map[np.frombuffer(data, np.uint8)])
        texts = pa.Array.from_buffers(texts.type, len(texts), [None, offsets, mapped], offset=texts.offset)
    pieces = pc.ascii_split_whitespace(texts)
    words = pieces.flatten()
    filled = np.asarray(pc.greater(pc.binary_length(words), 0))
    before = np.concatenate([[0], np.cumsum(filled)])
    starts = np.concatenate([[0], np.cumsum(np.asarray(pieces.value_lengths(), dtype=np.int64))])
    coded = words.filter(pa.array(filled)).dictionary_encode()
    return np.asarray(coded.indices, dtype=np.int64), before[starts], coded.dictionary
