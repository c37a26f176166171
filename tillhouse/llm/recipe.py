"""Production settings shared by the queries and the corpus pipeline."""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32

from tillhouse.llm.labels import sample_labelled_docs
from tillhouse.llm.quality import QualityModel, fit_quality
from tillhouse.llm.toxicity import ToxicityModel, fit_toxicity

# Minimum length of the repeated passages the pipeline removes: 50 words of four letters plus a space.
PASSAGE_BYTES = 250
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_COPIES = 2
TOKENIZER_FILENAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def source_weights(sources: Sequence[str | None]) -> list[int]:
    """Return one weight per source, cycling through ``SOURCE_WEIGHTS`` in order."""
    return list(islice(cycle(SOURCE_WEIGHTS), len(sources)))


def resolve_tokenizer_path(folder: str | None = None) -> str:
    """Return the tokenizer path in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME)


def toxicity_hold_out() -> Column:
    return _assign_fold(5).eqNullSafe(0)


def quality_hold_out() -> Column:
    return _assign_fold(3).eqNullSafe(1)


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    return fit_toxicity(
        sample_labelled_docs(docs, labels.filter(~toxicity_hold_out()), "toxic")
    )


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    return fit_quality(
        sample_labelled_docs(docs, labels.filter(~quality_hold_out()), "quality")
    )


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds
