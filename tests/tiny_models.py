"""Minimal hand-built ONNX models used as test doubles for pretrained models."""

from pathlib import Path

import numpy as np
from tokenizers import Tokenizer, models, pre_tokenizers

_FLOAT, _INT64 = 1, 7


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + _encode_varint(value // 128)
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Serialize (field number, value) pairs as a protobuf message."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number * 8) + _encode_varint(value)
        else:
            value = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number * 8 + 2)
                + _encode_varint(len(value))
                + value
            )
    return encoded


def _encode_tensor(name: str, values: np.ndarray, data_type: int) -> bytes:
    return _encode_message(
        *((1, size) for size in values.shape),
        (2, data_type),
        (8, name),
        (9, values.tobytes()),
    )


def _encode_value_info(name: str, data_type: int) -> bytes:
    return _encode_message(
        (1, name), (2, _encode_message((1, _encode_message((1, data_type)))))
    )


def write_word_model(
    model_dir: Path, word_vectors: dict[str, list[float]], sum_pooling: bool
) -> str:
    """Write a tokenizer and an ONNX word embedding model with optional sum pooling, and return their directory.

    Out-of-vocabulary words map to the zero vector.
    """
    model_dir.mkdir()
    tokenizer = Tokenizer(
        models.WordLevel(
            {word: n for n, word in enumerate(["[PAD]", *word_vectors])}, "[PAD]"
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(str(model_dir / "tokenizer.json"))

    embeddings = np.array(list(word_vectors.values()), np.float32)
    output_node_fields = (
        [(1, "axes"), (4, "ReduceSum")] if sum_pooling else [(4, "Identity")]
    )
    graph = _encode_message(
        (
            1,
            _encode_message(
                (1, "table"), (1, "input_ids"), (2, "words"), (4, "Gather")
            ),
        ),
        (1, _encode_message((1, "words"), *output_node_fields, (2, "output"))),
        (2, "word model"),
        (
            5,
            _encode_tensor(
                "table", np.vstack([np.zeros_like(embeddings[0]), embeddings]), _FLOAT
            ),
        ),
        *([(5, _encode_tensor("axes", np.array([1]), _INT64))] if sum_pooling else []),
        (11, _encode_value_info("input_ids", _INT64)),
        (12, _encode_value_info("output", _FLOAT)),
    )
    (model_dir / "model.onnx").write_bytes(
        _encode_message((1, 8), (7, graph), (8, _encode_message((2, 17))))
    )
    return str(model_dir)
