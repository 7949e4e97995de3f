"""Weighted MinHash document fingerprints using consistent weighted sampling (Ioffe, 2010).

Each text is a bag of lower-cased words weighted by 1 + ln(count). The probability that two signatures match in any one
sample equals the weighted Jaccard similarity: the sum of the minimum weights over the sum of the maximum weights.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import GOLDEN_GAMMA, factorize, mix64
from holdfast.llm.text import TokenizedText, make_text_udf

SAMPLE_BYTES = 4

# Batch sizes for terms and samples, chosen so that the arrays fit in the CPU cache.
_TERMS_AT_ONCE, _SAMPLES_AT_ONCE = 512, 32


def add_fingerprints(docs: DataFrame, n_samples: int = 64, seed: int = 42) -> DataFrame:
    """Add or overwrite a `signature` column with the MinHash signature of `text`. Empty input returns no rows."""
    return docs.withColumn("signature", minhash_signature("text", n_samples, seed))


def minhash_signature(
    text: Column | str, n_samples: int = 64, seed: int = 42
) -> Column:
    """Return a deterministic binary signature with `SAMPLE_BYTES` per sample; all zeros if text is null or has no words."""
    sample_seeds = mix64(
        (np.arange(n_samples, dtype=np.uint64) + mix64(np.array([seed + 1], np.uint64)))
        * GOLDEN_GAMMA
    )
    return make_text_udf(
        lambda texts: _compute_signatures(texts, sample_seeds), "binary"
    )(text)


def signature_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of samples that match between two signatures."""
    n_bytes = F.length(left)
    positions = F.sequence(F.lit(1), n_bytes, F.lit(SAMPLE_BYTES))
    matches = F.filter(
        positions,
        lambda pos: F.substring(left, pos, SAMPLE_BYTES)
        == F.substring(right, pos, SAMPLE_BYTES),
    )
    return F.size(matches) * SAMPLE_BYTES / n_bytes


def _compute_signatures(texts: pa.Array, sample_seeds: np.ndarray) -> pa.Array:
    bags, counts = TokenizedText(texts).hashes(fold_case=True).distinct()
    # A (word, count) term yields the same samples in every text, so sample each distinct term only once.
    unique_indices, term_ids = factorize(bags.values + counts.astype(np.uint64))
    word_hashes = bags.values[unique_indices]
    log_weights = np.log(1 + np.log(counts[unique_indices])).astype(np.float32)
    nonempty_rows = np.flatnonzero(bags.sizes)
    terms_by_text = [
        term_ids[start:end]
        for start, end in pairwise(bags.offsets.tolist())
        if end > start
    ]

    samples = np.zeros((len(bags), len(sample_seeds)), ">u4")
    for offset in range(
        0, len(sample_seeds) if len(nonempty_rows) else 0, _SAMPLES_AT_ONCE
    ):
        seeds = sample_seeds[offset : offset + _SAMPLES_AT_ONCE]
        ranks = np.empty((len(word_hashes), len(seeds)), np.float32)
        for start in range(0, len(word_hashes), _TERMS_AT_ONCE):
            batch = slice(start, start + _TERMS_AT_ONCE)
            ranks[batch] = _sample_rank_and_level(
                word_hashes[batch, None] ^ seeds, log_weights[batch, None]
            )[0]
        min_terms = np.array(
            [terms[ranks.take(terms, axis=0).argmin(axis=0)] for terms in terms_by_text]
        )
        levels = _sample_rank_and_level(
            word_hashes[min_terms] ^ seeds, log_weights[min_terms]
        )[1]
        samples[nonempty_rows, offset : offset + len(seeds)] = (
            mix64(word_hashes[min_terms] + levels.astype(np.uint64) * GOLDEN_GAMMA)
            >> 32
        )
    return pa.array([row.tobytes() for row in samples], pa.binary())


def _sample_rank_and_level(
    seeds: np.ndarray, log_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rank (ln a in the paper) and level (t) of each weight, using random draws determined by `seeds`.

    Each Gamma(2, 1) variate is the negative logarithm of the product of two uniform variates.
    """
    bits = mix64(seeds)
    bits32 = bits.view(np.uint32).reshape(*seeds.shape, 2)
    bits16 = mix64(bits + GOLDEN_GAMMA).view(np.uint16).reshape(*seeds.shape, 4)
    scale = -np.log(
        _to_uniform(bits32[..., 0] >> 9, 23) * _to_uniform(bits32[..., 1] >> 9, 23)
    )
    step = -np.log(_to_uniform(bits16[..., 0], 16) * _to_uniform(bits16[..., 1], 16))
    shift = _to_uniform(bits16[..., 2], 16)
    levels = np.floor(log_weights / step + shift)
    return np.log(scale) - step * (levels - shift + 1), levels


def _to_uniform(values: np.ndarray, n_bits: int) -> np.ndarray:
    return (values.astype(np.float32) + 0.5) * 2.0**-n_bits
