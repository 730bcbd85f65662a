"""Pretrained encoder and pair scorer for the second matching pass.

Each task loads a model once and then streams its names through it. No weights ship with this package.
"""

import logging
import os
from collections.abc import Callable

import numpy as np
from pyspark.sql import SparkSession

from spendlink.matching.semantic import PairScorer
from spendlink.matching.vectors import Encoder

ENCODER_CONFIG_KEY = "spendlink.encoder_model"
SCORER_CONFIG_KEY = "spendlink.scorer_model"

_INFERENCE_BATCH_SIZE = 64

_log = logging.getLogger(__name__)


def get_configured_models(
    spark: SparkSession,
) -> tuple[Encoder | None, PairScorer | None]:
    """Return the encoder and scorer from the Spark config. An unset model is ``None``, which selects the fallback."""
    models = []
    for config_key, factory in (
        (ENCODER_CONFIG_KEY, pretrained_encoder),
        (SCORER_CONFIG_KEY, pretrained_scorer),
    ):
        location = spark.conf.get(config_key, None)
        if not location:
            _log.warning(
                "%s is not set; using the built-in stand-in, which compares spelling only",
                config_key,
            )
        models.append(factory(location) if location else None)
    return tuple(models)


def get_model_names(spark: SparkSession) -> dict[str, str]:
    """Return the ``encoder_model`` and ``scorer_model`` that ``get_configured_models`` selects, for link lineage."""
    return {
        "encoder_model": spark.conf.get(ENCODER_CONFIG_KEY, None)
        or "stand-in: character trigrams",
        "scorer_model": spark.conf.get(SCORER_CONFIG_KEY, None) or "stand-in: cosine",
    }


def pretrained_encoder(model: str, pooling: str = "first") -> Encoder:
    """Return a loader for a sentence encoder.

    ``model`` is a directory on the executors containing ``model.onnx`` and ``tokenizer.json``, or anything that the
    ``sentence-transformers`` package can load. For ONNX models that output token embeddings, ``pooling`` selects the
    ``first`` token or the ``mean``.
    """
    if pooling not in ("first", "mean"):
        raise ValueError(f"Unknown pooling: {pooling!r}")

    def pool(output: np.ndarray, mask: np.ndarray) -> np.ndarray:
        if output.ndim == 2:
            return output
        if pooling == "first":
            return output[:, 0]
        return (output * mask[:, :, None]).sum(axis=1) / np.maximum(
            mask.sum(axis=1, keepdims=True), 1
        )

    def load() -> Callable:
        if _is_onnx(model):
            encode = _build_onnx_runner(model, pool)
        else:
            from sentence_transformers import SentenceTransformer

            encode = SentenceTransformer(model).encode
        return lambda names: encode(names.tolist())

    return load


def pretrained_scorer(model: str) -> PairScorer:
    """Return a loader for a cross-encoder that scores pair relevance. See ``pretrained_encoder`` for ``model``."""

    def load() -> Callable:
        if _is_onnx(model):
            score = _build_onnx_runner(
                model, lambda output, mask: output.reshape(len(mask), -1)[:, -1]
            )
        else:
            from sentence_transformers import CrossEncoder

            score = CrossEncoder(model).predict
        return lambda merchants, companies: score(
            list(zip(merchants.tolist(), companies.tolist()))
        )

    return load


def _is_onnx(model: str) -> bool:
    return os.path.isfile(os.path.join(model, "model.onnx"))


def _build_onnx_runner(
    model_dir: str, postprocess: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> Callable:
    """Build a function that tokenizes texts or text pairs, runs the model, and calls ``postprocess(output, mask)``."""
    import onnxruntime
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(model_dir, "tokenizer.json"))
    if tokenizer.padding is None:
        tokenizer.enable_padding()
    options = onnxruntime.SessionOptions()
    # Spark already runs one task per core.
    options.intra_op_num_threads = 1
    available = onnxruntime.get_available_providers()
    providers = [
        name
        for name in ("CUDAExecutionProvider", "CPUExecutionProvider")
        if name in available
    ]
    session = onnxruntime.InferenceSession(
        os.path.join(model_dir, "model.onnx"), options, providers
    )
    fields = {
        "input_ids": "ids",
        "attention_mask": "attention_mask",
        "token_type_ids": "type_ids",
    }

    def run_batch(texts: list) -> np.ndarray:
        tokens = tokenizer.encode_batch(texts)
        inputs = {
            name: np.array([getattr(t, field) for t in tokens], np.int64)
            for name, field in fields.items()
        }
        output = session.run(
            None,
            {
                input_spec.name: inputs[input_spec.name]
                for input_spec in session.get_inputs()
            },
        )[0]
        return postprocess(output, inputs["attention_mask"])

    return lambda texts: np.concatenate(
        [
            run_batch(texts[start : start + _INFERENCE_BATCH_SIZE])
            for start in range(0, len(texts), _INFERENCE_BATCH_SIZE)
        ]
    )
