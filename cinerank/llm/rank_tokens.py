"""Token counts by a file of byte-pair ranks.

This counts each text directly, which takes less than half the time of a
``tokenizers`` JSON file with the same vocabulary.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from cinerank.llm.token_counts import load_encoder

# How the public byte-level vocabularies split a text before they merge bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A run of white space as long as this can exhaust the stack of the pattern matcher.
LONG_SPACE = 50_000


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@functools.lru_cache(maxsize=4)
def load_ranks(path: str) -> Callable[[str], int]:
    """A function from a text to its number of tokens; special strings are ordinary text."""
    import tiktoken

    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    encode = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    long_space = re.compile(rf"\s{{{LONG_SPACE}}}")

    def count(text: str) -> int:
        if len(text) >= LONG_SPACE and long_space.search(text):
            return load_encoder(path.removesuffix(".tiktoken") + ".json")([text])[0]
        return len(encode(text))

    return count


def ranked_token_count(text: Column, path: str) -> Column:
    """Number of tokens of each text; null counts as empty.

    A text with a run of more than ``LONG_SPACE`` white-space characters is
    counted by the JSON file of the same name, which must lie beside ``path``.
    """

    @F.arrow_udf("long")
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = load_ranks(path)
        for batch in batches:
            yield pa.array([count(t.as_py() or "") for t in batch], pa.int64())

    return counts(text)
