"""Token counts of whole documents without keeping any token ids.

Each text is cut into pre-tokens.  The pieces of a distinct pre-token are
counted once per worker process, the counts are joined to the pre-tokens of
each document and summed.  Everything happens in the task that reads the
text: the table of counts is bounded, and nothing is shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import sliced, text_bytes, text_offsets
from .pretokens import KnownPretokens, cuts_after_words

TOKEN_LIMIT = 4096
#: The mark that stands for a blank inside pieces; in a text it counts as one.
_PIECE_BLANK = "▁"


@lru_cache(maxsize=2)
def piece_counts(model_file: str) -> KnownPretokens:
    """Pre-tokens met by this process under a sentencepiece model.

    The model puts a blank before every text, so a pre-token goes in without
    its first one; a lone blank is a piece of its own.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return KnownPretokens(cuts_after_words, lambda parts: model.encode(
        [part.decode()[1:] or " " for part in parts], num_threads=1))


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every row, without begin or end tokens.

    Null and empty texts have no bytes and no tokens.  ``model_file`` must be
    readable under the same path on every executor.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = piece_counts(model_file)
        for batch in sliced(batches):
            text = batch.column("text").fill_null("")
            n_bytes = np.diff(text_offsets(text))
            marked = pc.replace_substring(text, _PIECE_BLANK, " ")
            lead = pa.array(np.where(n_bytes > 0, " ", ""), marked.type)
            numbers, counts = known.look_up(*text_bytes(pc.binary_join_element_wise(lead, marked, "")))
            owner = np.repeat(np.arange(len(counts)), counts)
            tokens = np.bincount(owner, weights=known.lengths[numbers], minlength=len(counts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_bytes), pa.array(tokens.astype(np.int64))],
                names=["doc_id", "n_bytes", "n_tokens"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long"))


def document_token_counts(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Count every document's tokens and mark those over the context limit."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return (count_tokens(docs, os.path.join(folder, "piece_bpe_32k.model"))
            .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT))
