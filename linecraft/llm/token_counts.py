"""Count a text's tokens as a tokenizer library does, huge documents in pieces.

A huge document is encoded in overlapping chunks. A chunk may begin or end
inside a word, so its counts near the border can be wrong. Two neighbours are
spliced at a stable common boundary: a word that starts at the same place in
both, after white space that lies in both. Tokens never reach over white
space with these vocabularies, so both encode the rest alike. Without such a
boundary the overlap is widened until there is one or the text ends.

Within a chunk each distinct word is given to the library once.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linecraft.llm.common import WORD, read_documents

WORDS = re.compile(WORD)
CHUNK_CHARS, OVERLAP_CHARS = 32_768, 256
TOKEN_LIMIT = 2048
# Distinct words whose counts a Python worker remembers.
MAX_REMEMBERED = 400_000


class TokenCounter:
    """Token counts of texts under the tokenizer file ``path``.

    The tokenizer must treat white space as a mere separator.
    """

    def __init__(self, path: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.chunk, self.overlap = chunk, overlap
        self.known: dict[str, int] = {}
        if len(self._encode(["a b"])[0]) != sum(map(len, self._encode(["a", "b"]))):
            raise ValueError("this tokenizer does not split at white space")

    def _encode(self, texts: list[str]) -> list:
        return self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)

    def learn(self, texts: list[str]) -> None:
        """Encode all words of ``texts`` that are not known yet."""
        if len(self.known) > MAX_REMEMBERED:
            self.known.clear()
        new = list({w for text in texts for w in WORDS.findall(text)} - self.known.keys())
        for i in range(0, len(new), 20_000):
            part = new[i:i + 20_000]
            self.known.update(zip(part, map(len, self._encode(part))))

    def count(self, text: str) -> int:
        """The number of tokens of a text whose words are known or few."""
        if len(text) <= self.chunk:
            return sum(map(self._of_word, WORDS.findall(text)))
        total, begin, cut = 0, 0, 0
        starts, counts = self._words(text, 0, self.chunk)
        end = self.chunk
        while end < len(text):
            overlap = self.overlap
            while True:
                begin = max(cut, end - overlap)
                stop = min(len(text), begin + self.chunk + overlap)
                next_starts, next_counts = self._words(text, begin, stop)
                common = np.intersect1d(starts[starts > cut], next_starts[next_starts > begin])
                if len(common) or begin == cut:
                    break
                overlap *= 2
            if len(common):
                splice = common[len(common) // 2]
                total += counts[(starts >= cut) & (starts < splice)].sum()
                cut = splice
            elif stop == end:
                break
            starts, counts, end = next_starts, next_counts, stop
        return int(total + counts[starts >= cut].sum())

    def _of_word(self, word: str) -> int:
        if word not in self.known:
            self.known[word] = len(self._encode([word])[0])
        return self.known[word]

    def _words(self, text: str, begin: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Offsets and token counts of the words in one chunk."""
        found = [(m.start(), self._of_word(m.group())) for m in WORDS.finditer(text, begin, end)]
        both = np.array(found, np.int64).reshape(-1, 2)
        return both[:, 0], both[:, 1]


@lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounter:
    """The counter for ``path``, loaded once per Python worker."""
    return TokenCounter(path)


def default_vocabulary(folder: str | None = None) -> str:
    """The word-level vocabulary file in ``folder``, by default that of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def n_tokens(text: Column, path: str) -> Column:
    """The number of tokens of a text column; null and empty texts have none."""
    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counter, values, out = token_counter(path), texts.fillna("").tolist(), []
        for i in range(0, len(values), 1000):
            counter.learn(values[i:i + 1000])
            out += [counter.count(text) for text in values[i:i + 1000]]
        return pd.Series(out, dtype="int64")

    return count(text)


def with_token_counts(docs: DataFrame, path: str | None = None,
                      limit: int = TOKEN_LIMIT) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens, and whether the tokens exceed ``limit``."""
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
                          .alias("n_bytes"),
                          n_tokens(F.col("text"), path or default_vocabulary()).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents."""
    return with_token_counts(read_documents(spark, tables_dir))
