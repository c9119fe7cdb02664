"""Token counts of whole texts under a given tokenizer.

Texts reach the tokenizer as Arrow arrays and only their lengths come back.
Texts are cut where no token can span the cut, and the pieces are encoded in
batches of about the same number of characters, so that memory depends neither
on the longest text nor on the number of rows in an Arrow batch.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.text import read_table

BATCH_CHARS = 1 << 20
PIECE_CHARS = 1 << 16
MOST_WORDS = 500_000
# A single space between two visible characters starts a new word, and so a
# new token, in the tokenizers that split at white space before they merge.
SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def load_encoder(path: str) -> Callable[[list[str]], list[int]]:
    """A function from texts to token counts for a ``tokenizers`` JSON file."""
    # One task has one core; the library would start a thread for each core of the machine.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def split_text(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Pieces of at least ``size`` characters that encode to the same tokens as the whole."""
    start = 0
    while len(text) - start > size and (cut := SAFE_CUT.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


class TokenCounter:
    """Counts tokens through the distinct words of many texts.

    Where every space of a text is a safe cut, its count is the sum over its
    words, so each distinct word is encoded once and remembered. Any other
    text is encoded whole, in pieces of about ``PIECE_CHARS``.
    """

    def __init__(self, encode: Callable[[list[str]], list[int]], batch_chars: int = BATCH_CHARS,
                 most_words: int = MOST_WORDS):
        self.encode, self.batch_chars, self.most_words = encode, batch_chars, most_words
        self.lengths: dict[str, int] = {}  # of " word"; 0 where a neighbouring space is no safe cut

    def encode_balanced(self, texts: Iterable[str]) -> Iterator[int]:
        """Lengths of ``texts``, encoded in batches of about ``batch_chars`` characters."""
        batch: list[str] = []
        chars = 0
        for text in texts:
            batch.append(text)
            chars += len(text)
            if chars >= self.batch_chars:
                yield from self.encode(batch)
                batch, chars = [], 0
        if batch:
            yield from self.encode(batch)

    def learn(self, words: set[str]) -> None:
        if len(self.lengths) > self.most_words:
            self.lengths.clear()
        new = [w for w in words if w not in self.lengths]
        safe = [w for w in new if w and not w[0].isspace() and not w[-1].isspace()]
        self.lengths.update(dict.fromkeys(new, 0))
        self.lengths.update(zip(safe, self.encode_balanced(" " + w for w in safe)))

    def count(self, texts: list[str]) -> list[int]:
        """Token counts of a batch of texts that fits into memory several times."""
        split = [text.split(" ") for text in texts]
        heads = [words.pop(0) for words in split]
        self.learn(set().union(*split))
        lengths = self.lengths
        counts = []
        for text, words, head, first in zip(texts, split, heads, self.encode_balanced(heads)):
            each = list(map(lengths.__getitem__, words))
            if words and (0 in each or not head or head[-1].isspace()):
                counts.append(sum(self.encode_balanced(split_text(text))))
            else:
                counts.append(first + sum(each))
        return counts

    def count_all(self, texts: Iterable[str | None]) -> Iterator[int]:
        batch: list[str] = []
        chars = 0
        for text in texts:
            batch.append(text or "")
            chars += len(batch[-1])
            if chars >= self.batch_chars:
                yield from self.count(batch)
                batch, chars = [], 0
        if batch:
            yield from self.count(batch)


@functools.lru_cache(maxsize=4)
def load_counter(path: str) -> TokenCounter:
    """One counter for each tokenizer and worker process, which keeps its words from task to task."""
    return TokenCounter(load_encoder(path))


def token_count(text: Column, tokenizer_path: str) -> Column:
    """Number of tokens of each text, without begin, end or padding tokens; null counts as empty."""

    @F.arrow_udf("long")
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = load_counter(tokenizer_path)
        for batch in batches:
            yield pa.array(counter.count_all(batch.to_pylist()), pa.int64())

    return counts(text)


def document_token_counts(spark: SparkSession, base_dir: str, tokenizer_path: str | None = None,
                          limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens.

    Null and empty texts have zero of both. Repeated rows are counted one by one.
    """
    path = tokenizer_path or default_tokenizer()
    docs = read_table(spark, base_dir, "documents")
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), path).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
