"""Token counts by a longest-match automaton.

Greedy word pieces take the longest vocabulary entry at each place. A trie of
the vocabulary with failure links finds them in one pass over a word: where no
longer entry can follow, the link says which pieces are settled and where to go
on. Only their number matters here, so each link stores that number and no
piece is ever built.
"""

from __future__ import annotations

import os
import re
from collections import deque
from collections.abc import Iterator

import pandas as pd
import pyspark.sql.functions as F
from pyspark.sql import DataFrame

from mailsift.llm.common import bound_arrow_batches, with_fields

#: Characters of scripts that write words without spaces between them (Han and Kana); each counts as a word.
UNSPACED = "\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"

#: A word or a single other sign, with the white space character before it, if any.
TOKEN = re.compile(rf"\s?(?:[{UNSPACED}]|[^\W{UNSPACED}]+|[^\w\s])")

#: Stands for the white space before a word in the vocabulary file.
WORD_START = "▁"


def vocabulary(path: str | None = None) -> set[str]:
    """The pieces of a SentencePiece model file.

    The default is ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    from sentencepiece import SentencePieceProcessor

    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError("Token counts need a vocabulary: pass its path, or name its folder in TOKENIZER_DIR.")
        path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    return {model.id_to_piece(i) for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}


class PieceCounter(dict):
    """Number of greedy word pieces of each token, as ``TOKEN`` finds them.

    A character that begins no piece counts as many as it has bytes in UTF-8,
    since vocabularies spell it by byte pieces. Works as a mapping that
    remembers tokens of up to ``LONGEST`` characters.
    """

    LONGEST = 64

    def __init__(self, pieces: set[str], keep: int = 300_000) -> None:
        super().__init__()
        self.keep = keep
        self.next: list[dict[str, int]] = [{}]  # node 0 is the root
        whole = [False]
        for piece in pieces:
            at = 0
            for char in piece:
                if char not in self.next[at]:
                    self.next[at][char] = len(self.next)
                    self.next.append({})
                    whole.append(False)
                at = self.next[at][char]
            whole[at] = True
        self.link, self.settled = [0] * len(self.next), [0] * len(self.next)
        queue = deque([0])
        while queue:
            above = queue.popleft()
            for char, node in self.next[above].items():
                queue.append(node)
                if whole[node]:
                    self.settled[node] = 1
                elif above == 0:
                    self.settled[node] = _n_bytes(char)
                else:
                    self.link[node], more = self._follow(self.link[above], char)
                    self.settled[node] = self.settled[above] + more

    def _follow(self, at: int, char: str) -> tuple[int, int]:
        """The node after one more character, and the number of pieces that this settles."""
        settled = 0
        while char not in self.next[at]:
            if at == 0:
                return 0, settled + _n_bytes(char)
            settled += self.settled[at]
            at = self.link[at]
        return self.next[at][char], settled

    def __reduce__(self):
        return _rebuilt, (self.keep, self.next, self.link, self.settled)

    def __missing__(self, token: str) -> int:
        at = count = 0
        for char in WORD_START + token[1:] if token[:1].isspace() else token:
            at, settled = self._follow(at, char)
            count += settled
        while at:
            count += self.settled[at]
            at = self.link[at]
        if len(token) <= self.LONGEST:
            if len(self) >= self.keep:
                self.clear()
            self[token] = count
        return count


def _n_bytes(char: str) -> int:
    return len(char.encode("utf-8", "surrogatepass"))


def _rebuilt(keep: int, follow: list, link: list, settled: list) -> PieceCounter:
    out = PieceCounter(set(), keep)
    out.next, out.link, out.settled = follow, link, settled
    return out


def token_counts(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Add ``n_words`` (words and single signs) and ``n_tokens``.

    Null and empty texts have none; equal texts have equal counts. Texts of any
    length are counted whole. Columns of these two names are replaced, all
    others stay.
    """
    bound_arrow_batches(docs.sparkSession)
    held = docs.sparkSession.sparkContext.broadcast(PieceCounter(vocabulary(vocabulary_path)))

    @F.pandas_udf("n_words long, n_tokens long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pieces = held.value
        for texts in batches:
            found = [TOKEN.findall(f" {t}") if t else [] for t in texts]
            yield pd.DataFrame({"n_words": [len(w) for w in found], "n_tokens": [sum(map(pieces.__getitem__, w)) for w in found]}, dtype="int64")

    return with_fields(docs, count("text"), ["n_words", "n_tokens"])
